"""Bronze layer: landed rows conformed, trimmed, keyed and stamped; no row dropped."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline import schemas
from ledgerline.functions import digits_key, strict_date
from ledgerline.operators.conform import conform_columns, stamp_ingestion, trim_columns
from ledgerline.plans.common import LOAD_CLOCK, publish_stream
from ledgerline.sources.tables import CUSTOMER_FEED, TXN_FEED, read_table, stream_table

CUSTOMER_REQUIRED = {c: T.StringType() for c in schemas.CUSTOMER_COLUMNS}


def bronze_customers_frame(landed: DataFrame, clock: dt.datetime | None = None) -> DataFrame:
    """Conform to the 13 customer columns, parse the key, trim text, stamp the load.

    ``customer_id`` becomes a bigint when its text is ASCII digits with optional
    surrounding spaces, else NULL (trailer rows, blank rows). ``dob`` and
    ``join_date`` are left as given; later layers parse them.
    """
    df = conform_columns(landed, CUSTOMER_REQUIRED)
    df = df.withColumn("customer_id", digits_key("customer_id"))
    df = trim_columns(df, schemas.CUSTOMER_TRIMMED)
    return stamp_ingestion(df, "ingestion_time", "customers_load_id", clock, T.StringType())


def bronze_transactions_frame(landed: DataFrame, clock: dt.datetime | None = None) -> DataFrame:
    """Conform to the 9 transaction columns, trim text columns, stamp the load.

    Numeric columns keep their types and values (NaN included).
    """
    df = conform_columns(landed, schemas.TXN_TYPES)
    df = trim_columns(df, schemas.TXN_TRIMMED)
    return stamp_ingestion(df, "ingesttime", "accounts_load_id", clock, T.IntegerType())


def bronze_customers_batch(spark: SparkSession, folder: str, clock: dt.datetime | None = LOAD_CLOCK) -> DataFrame:
    """Bronze customer rows computed from the whole customer feed."""
    return bronze_customers_frame(read_table(spark, folder, CUSTOMER_FEED), clock)


def bronze_transactions_batch(spark: SparkSession, folder: str, clock: dt.datetime | None = LOAD_CLOCK) -> DataFrame:
    """Bronze transaction rows computed from the whole transaction feed."""
    return bronze_transactions_frame(read_table(spark, folder, TXN_FEED), clock)


def bronze_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the customer feed into the bronze customer table and return it."""
    stream = bronze_customers_frame(stream_table(spark, folder, CUSTOMER_FEED), LOAD_CLOCK)
    return publish_stream(spark, stream, "bronze_customers", schemas.COMMENT_BRONZE_CUSTOMERS)


def bronze_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the transaction feed into the bronze transaction table and return it."""
    stream = bronze_transactions_frame(stream_table(spark, folder, TXN_FEED), LOAD_CLOCK)
    return publish_stream(spark, stream, "bronze_transactions", schemas.COMMENT_BRONZE_TRANSACTIONS)


def bronze_transactions_titlecase(spark: SparkSession, folder: str) -> DataFrame:
    """Bronze transactions with title-cased account type, transaction type and channel, and parsed dates."""
    return bronze_transactions_batch(spark, folder).withColumns({
        **{c: F.initcap(c) for c in schemas.TXN_UPPERCASED},
        "txn_date": strict_date("txn_date"),
    })


# Reference SQL (DuckDB, over the feed tables registered as views) for the two
# bronze tables at the fixed load clock; also the first layer of later references.
BRONZE_CUSTOMERS_SQL = """
SELECT CASE WHEN regexp_full_match(customer_id, ' *[0-9]+ *') THEN TRY_CAST(trim(customer_id, ' ') AS BIGINT) END
         AS customer_id,
       trim(name, ' ') AS name, dob, trim(gender, ' ') AS gender, trim(city, ' ') AS city, join_date,
       trim(status, ' ') AS status, trim(email, ' ') AS email, trim(phone_number, ' ') AS phone_number,
       trim(preferred_channel, ' ') AS preferred_channel, trim(occupation, ' ') AS occupation,
       trim(income_range, ' ') AS income_range, trim(risk_segment, ' ') AS risk_segment,
       source_file, landed_at, TIMESTAMPTZ '2026-01-15 00:00:00+00' AS ingestion_time,
       '20260115' AS customers_load_id
FROM customer_feed
"""

BRONZE_TRANSACTIONS_SQL = """
SELECT account_id, customer_id, trim(account_type, ' ') AS account_type, balance, txn_id,
       trim(txn_date, ' ') AS txn_date, trim(txn_type, ' ') AS txn_type, txn_amount,
       trim(txn_channel, ' ') AS txn_channel, source_file, landed_at,
       TIMESTAMPTZ '2026-01-15 00:00:00+00' AS ingesttime, 20260115 AS accounts_load_id
FROM account_txns
"""


def _duck_title_case(c: str) -> str:
    return f"array_to_string(list_transform(string_split(lower({c}), ' '), lambda w: upper(w[1]) || w[2:]), ' ') AS {c}"


BRONZE_TRANSACTIONS_TITLECASE_SQL = f"""
SELECT * REPLACE ({", ".join(_duck_title_case(c) for c in schemas.TXN_UPPERCASED)},
                  CASE WHEN regexp_full_match(txn_date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
                       THEN TRY_CAST(txn_date AS DATE) END AS txn_date)
FROM ({BRONZE_TRANSACTIONS_SQL})
"""
