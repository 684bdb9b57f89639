"""Audits of the landed feeds: files, repeated rows, reused ids, key spellings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline import schemas
from ledgerline.functions import digits_key
from ledgerline.functions.cleaning import KEY_TEXT
from ledgerline.sources.tables import CUSTOMER_FEED, TXN_FEED, read_table


def duplicate_transaction_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of landed transaction rows equal in all nine business columns.

    Grouping treats NULL as equal to NULL and NaN as equal to NaN.
    """
    txns = read_table(spark, folder, TXN_FEED)
    groups = txns.groupBy(*schemas.TXN_COLUMNS).agg(
        F.count(F.lit(1)).alias("copies"),
        F.count_distinct("source_file").alias("files"),
        F.min("landed_at").alias("first_landed_at"),
        F.max("landed_at").alias("last_landed_at"),
    )
    return groups.where(F.col("copies") > 1)


def conflicting_txn_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Transaction ids carried by more than one distinct transaction.

    Two-level aggregation: distinct (id, other columns) combinations first,
    then per id, so no row set of one id is ever gathered in one place.
    """
    others = [c for c in schemas.TXN_COLUMNS if c != "txn_id"]
    txns = read_table(spark, folder, TXN_FEED).where(F.col("txn_id").isNotNull())
    combos = txns.groupBy("txn_id", *others).agg(F.count(F.lit(1)).alias("n"))
    per_id = combos.groupBy("txn_id").agg(F.count(F.lit(1)).alias("versions"), F.sum("n").alias("rows"))
    return per_id.where(F.col("versions") > 1)


def ingest_file_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per landed file of both feeds: landing time, rows and rows without a usable key.

    A customer row lacks a usable key when its key text is NULL or is not
    ASCII digits with optional surrounding spaces.
    """
    customers = read_table(spark, folder, CUSTOMER_FEED).select(
        F.lit("customers").alias("feed"), "source_file", "landed_at",
        (~F.coalesce(F.col("customer_id").rlike(KEY_TEXT), F.lit(False))).alias("_no_key"))
    txns = read_table(spark, folder, TXN_FEED).select(
        F.lit("transactions").alias("feed"), "source_file", "landed_at",
        F.col("customer_id").isNull().alias("_no_key"))
    return customers.unionByName(txns).groupBy("feed", "source_file").agg(
        F.min("landed_at").alias("landed_at"),
        F.count(F.lit(1)).alias("rows"),
        F.count_if("_no_key").alias("null_key_rows"),
    )


def key_text_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Integer customer keys written in more than one raw text form."""
    feed = read_table(spark, folder, CUSTOMER_FEED).select(
        digits_key("customer_id").alias("key"), F.col("customer_id").alias("text"))
    keyed = feed.where(F.col("key").isNotNull())
    texts = keyed.groupBy("key", "text").agg(F.count(F.lit(1)).alias("n"))
    per_key = texts.groupBy(F.col("key").alias("customer_id")).agg(
        F.count(F.lit(1)).alias("text_variants"), F.sum("n").alias("rows"))
    return per_key.where(F.col("text_variants") > 1)


# Reference SQL (DuckDB) over the landed feed tables.
DUPLICATE_TRANSACTION_ROWS_SQL = """
SELECT account_id, customer_id, account_type, balance, txn_id, txn_date, txn_type, txn_amount, txn_channel,
       count(*) AS copies, count(DISTINCT source_file) AS files, min(landed_at) AS first_landed_at,
       max(landed_at) AS last_landed_at
FROM account_txns
GROUP BY account_id, customer_id, account_type, balance, txn_id, txn_date, txn_type, txn_amount, txn_channel
HAVING count(*) > 1
"""
CONFLICTING_TXN_IDS_SQL = """
SELECT txn_id, count(*) AS versions, CAST(sum(n) AS BIGINT) AS rows
FROM (SELECT txn_id, count(*) AS n FROM account_txns WHERE txn_id IS NOT NULL
      GROUP BY txn_id, account_id, customer_id, account_type, balance, txn_date, txn_type, txn_amount, txn_channel)
GROUP BY txn_id HAVING count(*) > 1
"""
INGEST_FILE_AUDIT_SQL = """
SELECT 'customers' AS feed, source_file, min(landed_at) AS landed_at, count(*) AS rows,
       count(*) FILTER (WHERE customer_id IS NULL OR NOT regexp_full_match(customer_id, ' *[0-9]+ *'))
         AS null_key_rows
FROM customer_feed GROUP BY source_file
UNION ALL
SELECT 'transactions', source_file, min(landed_at), count(*), count(*) FILTER (WHERE customer_id IS NULL)
FROM account_txns GROUP BY source_file
"""
KEY_TEXT_VARIANTS_SQL = """
SELECT key AS customer_id, count(DISTINCT customer_id) AS text_variants, count(*) AS rows
FROM (SELECT customer_id, CASE WHEN regexp_full_match(customer_id, ' *[0-9]+ *')
                               THEN TRY_CAST(trim(customer_id, ' ') AS BIGINT) END AS key FROM customer_feed)
WHERE key IS NOT NULL GROUP BY key HAVING count(DISTINCT customer_id) > 1
"""
