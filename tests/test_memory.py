"""Joins and batches that must not take more memory the more rows a customer or a first load has."""

from __future__ import annotations

from pyspark.sql import functions as F
from ledgerline.plans.history import (
    _transaction_changes,
    merged_txn_history,
    txn_current_frame,
    txn_history_by_landing_frame,
    txn_history_frame,
)
from ledgerline.plans.privacy import TRAITS, pseudonymised_frame
from ledgerline.plans.silver import silver_transactions_batch
from ledgerline.session import run_folder
from ledgerline.sources.tables import read_table


def test_pseudonyms_are_given_without_sorting_the_transactions(spark):
    names = ["account_type", "balance", "txn_date", "txn_type", "txn_amount", "txn_channel"]
    txns = spark.range(4).select(F.col("id").alias("customer_id"), F.col("id").alias("account_id"), *[F.lit("x").alias(n) for n in names])
    traits = spark.range(2).select(F.col("id").alias("customer_id"), F.lit("2000-01-01").cast("date").alias("dob"),
                                   *[F.lit("y").alias(n) for n in TRAITS])
    # The key is made up for the test.
    made = pseudonymised_frame(txns, traits, b"made up for a test")
    plan = made._jdf.queryExecution().executedPlan().toString()
    assert "ShuffledHashJoin" in plan and "Sort" not in plan
    assert sorted(r.birth_year or 0 for r in made.collect()) == [0, 0, 2000, 2000]


def stages_that_rank(df):
    """The sides of a plan's exchanges, from its result down to its scan."""
    plan = df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[-1]
    return plan.split("Exchange ")


def test_ranking_sorts_dealt_rows_and_not_those_of_a_scan(spark, sf0001):
    changes = _transaction_changes(spark, sf0001)
    for frame in (txn_current_frame, txn_history_frame, txn_history_by_landing_frame):
        scan = stages_that_rank(frame(changes))[-1]
        assert "FileScan" in scan and "Sort" not in scan


def test_merged_history_brings_customers_together_once(spark, sf0001):
    silver = silver_transactions_batch(spark, sf0001)
    early = F.col("txn_id") % 2 == 0
    versions = txn_history_frame(silver.where(early))
    path = f"{run_folder(spark, 'merged_history')}/versions"
    versions.write.parquet(path)
    merged = merged_txn_history(spark.read.parquet(path), silver.where(~early | early.isNull()))
    # One exchange reduces the new rows, one brings them to the stored versions.
    assert len(stages_that_rank(merged)) == 3
    assert sorted(map(str, merged.collect())) == sorted(map(str, txn_history_frame(silver).collect()))
