"""Reading NDJSON files from a landing folder laid out as
`<root>/landing/<entity>/dt=<run date>/<name>.json`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_RELATIVE = r"(landing/[^/]+/dt=[^/]+/[^/]+)$"


def _whole_files(reader, root: str) -> DataFrame:
    # One row per file: a landed file is one page of records, so it fits a row.
    return reader.option("recursiveFileLookup", "true").text(
        f"{root.rstrip('/')}/landing", wholetext=True)


def _plain_path(uri):
    """A file's path as it was named: blanks and other signs are escaped in its URI."""
    return F.url_decode(F.replace(uri, F.lit("+"), F.lit("%2B")))


def file_lines(files: DataFrame) -> DataFrame:
    """Split whole files into (path, line_no, line); line_no counts from 1. `path` is
    relative to the landing root, as in the landing log."""
    return files.select(
        F.regexp_extract(_plain_path(F.col("_metadata.file_path")), _RELATIVE, 1).alias("path"),
        F.col("_metadata.file_modification_time").alias("landed_at"),
        F.posexplode(F.split(F.col("value"), "\n")).alias("_pos", "line"),
    ).select("path", "landed_at", (F.col("_pos") + 1).cast("int").alias("line_no"), "line")


def read_landing_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every line of every file currently in the landing folder (a batch read)."""
    return file_lines(_whole_files(spark.read, root))


def stream_landing_lines(spark: SparkSession, root: str) -> DataFrame:
    """Lines of files as they appear in the landing folder (a file stream). A file is
    read once; a later rewrite of the same path is not read again."""
    return file_lines(_whole_files(spark.readStream, root))
