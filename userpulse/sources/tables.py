"""Table folders: one Parquet table per name under a folder, read and written with Spark."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from userpulse.model import ENTITIES, RAW_TABLES


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table `name` stored as `<folder>/<name>.parquet` (a file or a folder of parts)."""
    return spark.read.parquet(table_path(folder, name))


def read_raw_tables(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The four raw tables keyed by entity: users, carts, posts, todos."""
    return {entity: read_table(spark, folder, RAW_TABLES[entity]) for entity in ENTITIES}


def _versions(spark: SparkSession, path: str) -> dict[int, bool]:
    """Number of every version of a table that was begun, and whether it was finished."""
    hadoop = spark._jvm.org.apache.hadoop.fs.Path
    fs = hadoop(path).getFileSystem(spark._jsc.hadoopConfiguration())
    if not fs.exists(hadoop(path)):
        return {}
    names = [status.getPath().getName() for status in fs.listStatus(hadoop(path))]
    return {int(n[2:]): fs.exists(hadoop(f"{path}/{n}/_SUCCESS")) for n in names if n.startswith("v=")}


def replace_table(df: DataFrame, path: str) -> str:
    """Make `df` the contents of the table at `path`: a new version, `<path>/v=<n>`, whose
    folder is returned. `current_table` reads the last finished one. So a stop at any point
    leaves the version before it, and who reads that one can read on."""
    version = f"{path}/v={max(_versions(df.sparkSession, path), default=0) + 1}"
    df.write.parquet(version)
    return version


def current_table(spark: SparkSession, path: str) -> DataFrame | None:
    """The table that `replace_table` last finished at `path`, or None."""
    done = [n for n, finished in _versions(spark, path).items() if finished]
    return spark.read.parquet(f"{path}/v={max(done)}") if done else None


def name_table(spark: SparkSession, version: str, dataset: str, name: str) -> None:
    """Let `<dataset>.<name>` stand for the table version in the folder `version`. The dataset is
    created if absent. The name switches at once: a query sees the old or the new rows, whole."""
    spark.sql(f"create database if not exists `{dataset}`")
    spark.sql(f"create or replace view `{dataset}`.`{name}` as select * from parquet.`{version}`")


def stored(df: DataFrame, path: str, *partition: str) -> DataFrame:
    """`df` written once to the new folder `path` and read from there: later steps read only
    the columns (and, with `partition`, the partitions) that they need."""
    df.write.partitionBy(*partition).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
