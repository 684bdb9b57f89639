"""Top-1 row per key, the building block of de-duplication and change capture."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def desc_nulls_lowest(columns: list[str | Column]) -> list[Column]:
    """Ordering that puts greater values first and NULL after every value."""
    return [(F.col(c) if isinstance(c, str) else c).desc_nulls_last() for c in columns]


def dealt_by_key(df: DataFrame, keys: list[str]) -> DataFrame:
    """The same rows, dealt to tasks of an even size that each hold few keys.

    A task that scans a well-compressed file gets millions of rows, and ranking
    sorts all rows of a task in memory. Dealt first, a task sorts one even share,
    whatever the size of the table or its files. Rows go by a hash of the key
    instead of the key itself, so that adaptive execution may split the rows of a
    hot key over several tasks; a ranking after it still brings each key together.
    """
    return df.withColumn("_deal", F.hash(*keys)).hint("rebalance", "_deal").drop("_deal")


def top_per_key(df: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    """Keep the first row of each key under ``order`` (which should break all ties).

    Planned as ``row_number() = 1``, which Spark turns into a partial group limit
    before the shuffle, so a hot key ships at most one row per map task.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("_rank", rank).where(F.col("_rank") == 1).drop("_rank")
