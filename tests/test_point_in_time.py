"""Laws of the jobs that look at a moment in the past, on small made-up rows and on the tables."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from ledgerline.plans import accounts, dormancy, history
from ledgerline.plans.silver import silver_transactions_batch


def _day(n: int) -> dt.datetime:
    return dt.datetime(2025, 1, 1) + dt.timedelta(days=n)


def test_december_balance_is_the_latest_one(spark, sf001):
    latest = accounts.account_latest_balance(spark, sf001).where("balance_date <= DATE'2025-12-31'")
    december = accounts.month_end_balances(spark, sf001).where("month_end = DATE'2025-12-31'")
    same = latest.select("account_id", "balance", "balance_date")
    assert same.count() > 0 and same.exceptAll(december.select(same.columns)).isEmpty()


@pytest.mark.parametrize("truncated", [False, True])
def test_dormant_customers_score_higher(spark, sf001, truncated):
    txns = silver_transactions_batch(spark, sf001)
    known = txns.where(F.col("landed_at") < F.lit(dt.datetime(2025, 7, 1)))
    scores = {r.customer_id: r.dormancy_probability
              for r in dormancy.dormancy_scores(known if truncated else txns).collect()}
    expected = known.where("customer_id IS NOT NULL AND txn_date < DATE'2025-07-01'").select("customer_id").distinct()
    assert set(scores) == {r[0] for r in expected.collect()}
    active = {r[0] for r in txns.where("txn_date BETWEEN DATE'2025-07-01' AND DATE'2025-12-31'").select("customer_id").collect()}
    dormant, others = ([p for key, p in scores.items() if (key in active) == stayed] for stayed in (False, True))
    right = sum((a > b) + (a == b) / 2 for a in dormant for b in others)
    assert right >= 0.78 * len(dormant) * len(others)
    assert abs(sum(scores.values()) / len(scores) - len(dormant) / len(scores)) < 0.15
