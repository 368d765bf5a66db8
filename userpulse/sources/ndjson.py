"""Newline-delimited JSON tables: write typed rows, read them back strictly."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def write_ndjson(df: DataFrame, path: str, mode: str = "overwrite") -> str:
    """Write one JSON object per line (UTF-8); null fields are written as null."""
    df.write.mode(mode).option("ignoreNullFields", "false").json(path)
    return path


def read_ndjson(spark: SparkSession, path: str, schema: T.StructType | str | None = None,
                strict: bool = True) -> DataFrame:
    """Read NDJSON files. With `strict`, a malformed line or a value that does not fit
    the schema fails the read (FAILFAST) instead of becoming null. Without a schema,
    column types are inferred (columns come out in name order)."""
    reader = spark.read.option("mode", "FAILFAST" if strict else "PERMISSIVE")
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)
