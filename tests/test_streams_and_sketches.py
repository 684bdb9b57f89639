"""Streaming jobs and approximate reports, checked against exact brute-force answers."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.sql import functions as F

from ledgerline.plans import accounts, silver
from ledgerline.plans.silver import silver_transactions_batch
from tests.conftest import data_root


def test_quantiles_are_group_values_within_rank_tolerance(spark, sf001):
    got = {(r.account_type, r.txn_type): r for r in accounts.amount_quantiles(spark, sf001).collect()}
    amounts = silver_transactions_batch(spark, sf001).where(F.col("txn_amount").isNotNull())
    groups = amounts.groupBy("account_type", "txn_type").agg(F.sort_array(F.collect_list("txn_amount")).alias("a"))
    assert len(got) == groups.count()
    for row in groups.collect():
        values, result = row.a, got[(row.account_type, row.txn_type)]
        n = len(values)
        assert result.rows == n
        for q, value in [(0.5, result.p50), (0.9, result.p90), (0.99, result.p99)]:
            target = math.ceil(q * n)
            positions = [i + 1 for i, v in enumerate(values) if v == value]
            assert positions and min(abs(p - target) for p in positions) <= 0.01 * n


def test_daily_active_customers_within_five_percent(spark, sf001):
    got = {r.landing_date: r for r in accounts.daily_active_customers_approx(spark, sf001).collect()}
    exact = silver_transactions_batch(spark, sf001).groupBy(F.to_date("landed_at").alias("d")).agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("customer_id").alias("n")).collect()
    assert len(got) == len(exact)
    for row in exact:
        assert got[row.d].rows == row.rows
        assert abs(got[row.d].active_customers - row.n) <= 0.05 * row.n


def test_silver_customer_table_fails_on_kept_null_key(spark):
    with pytest.raises(Exception, match="valid customer_id"):
        silver.silver_customers(spark, os.path.join(data_root(), "odd"))
