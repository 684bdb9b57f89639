"""Reporting calendar and the publishing helper shared by the jobs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ledgerline.session import run_folder
from ledgerline.sources import sinks

# Published tables are computed for a fixed reporting day so that a rerun gives
# the same rows; pass another ``as_of`` / ``clock`` to report for another day.
REPORT_DATE = dt.date(2026, 1, 15)
LOAD_CLOCK = dt.datetime(2026, 1, 15, 0, 0, 0, tzinfo=dt.timezone.utc)


def publish(spark: SparkSession, df: DataFrame, table: str, comment: str | None = None,
            partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as a fresh table under the shared root and return it as read back."""
    path = f"{run_folder(spark, table)}/table"
    sinks.write_new(df, path, partition_by)
    sinks.register_table(spark, table, path, comment)
    return spark.read.parquet(path)


def publish_stream(spark: SparkSession, stream: DataFrame, table: str, comment: str | None = None) -> DataFrame:
    """Append everything ``stream`` has now to a fresh table and return that table."""
    folder = run_folder(spark, table)
    path = f"{folder}/table"
    sinks.append_stream(stream, path, f"{folder}/checkpoint")
    sinks.register_table(spark, table, path, comment)
    return spark.read.parquet(path)
