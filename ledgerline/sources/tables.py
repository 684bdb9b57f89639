"""The landed feeds as Parquet tables, read whole or as a stream of appends."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

CUSTOMER_FEED = "customer_feed"
TXN_FEED = "account_txns"
USERS = "app_users"


def table_path(folder: str, name: str) -> str:
    """Where table ``name`` of ``folder`` is stored."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A whole table of ``folder`` (one Parquet dataset per table name), as it is scanned."""
    return spark.read.parquet(table_path(folder, name))


def stream_table(spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The same table as a streaming source; files added later arrive as new batches.

    The path is given as a one-name glob so that a table stored as a single
    file and a table stored as a folder of files are both valid sources.
    """
    schema = spark.read.parquet(table_path(folder, name)).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{folder.rstrip('/')}/{{{name}.parquet}}")
