"""Schema conformance, trimming and audit stamps for the bronze layer."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.functions import trim_spaces, utc_date


def conform_columns(df: DataFrame, required: dict[str, T.DataType]) -> DataFrame:
    """Append every required column the frame lacks as a typed NULL.

    Existing columns keep their type and values; extra columns are kept. The
    required columns come first, in the order given, then the others.
    """
    missing = {name: F.lit(None).cast(dtype) for name, dtype in required.items() if name not in df.columns}
    if missing:
        df = df.withColumns(missing)
    extras = [c for c in df.columns if c not in required]
    return df.select(*required, *extras)


def trim_columns(df: DataFrame, columns: list[str]) -> DataFrame:
    """Strip U+0020 padding from the given text columns in one projection."""
    return df.withColumns({c: trim_spaces(c) for c in columns})


def clock_literal(clock: dt.datetime | None) -> Column:
    """The processing time: a fixed instant when given, else the batch's current time."""
    if clock is None:
        return F.current_timestamp()
    if clock.tzinfo is None:
        clock = clock.replace(tzinfo=dt.timezone.utc)
    return F.lit(clock).cast(T.TimestampType())


def stamp_ingestion(
    df: DataFrame,
    time_column: str,
    load_id_column: str,
    clock: dt.datetime | None,
    load_id_type: T.DataType = T.StringType(),
) -> DataFrame:
    """Add the ingestion timestamp and the processing day (UTC) as a ``yyyyMMdd`` load id."""
    now = clock_literal(clock)
    return df.withColumns({
        time_column: now,
        load_id_column: F.date_format(utc_date(now), "yyyyMMdd").cast(load_id_type),
    })
