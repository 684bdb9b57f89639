"""Copies of the transactions for analysts, without the numbers that identify customers and accounts."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.plans.history import latest_record_frame
from ledgerline.plans.silver import silver_customers_batch, silver_transactions_batch

TRAITS = ["gender", "city", "status", "income_range", "risk_segment"]


def keyed_token(kind: str, number: Column, key: bytes) -> Column:
    """HMAC-SHA256 of ``kind`` and a number under a secret key, in hex; NULL stays NULL.

    Without the key nobody can try out numbers to find the one behind a token. ``kind`` keeps equal numbers of
    different things apart.
    """
    block = (hashlib.sha256(key).digest() if len(key) > 64 else key).ljust(64, b"\0")
    inner, outer = (F.lit(bytes(byte ^ pad for byte in block)) for pad in (0x36, 0x5C))
    message = F.encode(F.concat(F.lit(f"{kind} "), number.cast("string")), "UTF-8")
    return F.sha2(F.concat(outer, F.unhex(F.sha2(F.concat(inner, message), 256))), 256)


def pseudonymised_frame(silver_txns: DataFrame, latest_records: DataFrame, key: bytes) -> DataFrame:
    """Every transaction with tokens for customer and account, and traits of the customer's latest record.

    Transactions without a customer number, or with an unknown one, have NULL traits. The key appears in the query's
    plan: keep plans and event logs of this job as safe as the key.
    """
    if len(key) < 16:
        raise ValueError("the secret key needs at least 16 bytes")
    traits = latest_records.select("customer_id", F.year("dob").alias("birth_year"), *TRAITS)
    return silver_txns.join(traits.hint("shuffle_hash"), "customer_id", "left").select(
        keyed_token("customer", F.col("customer_id"), key).alias("customer_token"),
        keyed_token("account", F.col("account_id"), key).alias("account_token"),
        "account_type", "balance", "txn_date", "txn_type", "txn_amount", "txn_channel", "birth_year", *TRAITS)


def pseudonymised_transactions(spark: SparkSession, folder: str, key: bytes) -> DataFrame:
    """A copy of all transactions in which customers and accounts can be followed but not identified by number."""
    latest = latest_record_frame(silver_customers_batch(spark, folder))
    return pseudonymised_frame(silver_transactions_batch(spark, folder), latest, key)
