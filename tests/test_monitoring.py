"""Debit and overdraft watches and pseudonymised copies, on small made-up rows."""

from __future__ import annotations

import datetime as dt
import hashlib
import hmac
from decimal import Decimal

import pytest

from ledgerline.plans import monitoring, privacy
from ledgerline.plans.history import latest_record_frame
from ledgerline.plans.silver import silver_customers_batch, silver_transactions_batch
from tests.conftest import  spark_rows

KEY = b"made up for this test"
TXN = ("account_id long, customer_id long, account_type string, balance decimal(10,2), txn_id long, txn_date date, "
       "txn_type string, txn_amount decimal(10,2), txn_channel string")


def test_unusual_debits_compare_with_the_year_before(spark):
    day = dt.date(2025, 1, 1)

    def debit(n, amount, after):
        return (n % 2, 7, "SAVINGS", None, n, day + dt.timedelta(days=after), "DEBIT", Decimal(amount), None)

    usual = [debit(n, n + 1, n) for n in range(10)]
    cases = [debit(90, "120.01", 300), debit(91, "120.00", 301), debit(92, "5000", 5), debit(93, "5000", 376)]
    got = monitoring.unusual_debits_frame(spark.createDataFrame([*usual, *usual, *cases, cases[0]], TXN)).collect()
    assert [(r.txn_id, r.history_count, r.usual_amount) for r in got] == [(90, 11, 6)]


def test_pseudonymised_copy_keeps_everything_but_numbers(spark, sf0001):
    txns, latest = silver_transactions_batch(spark, sf0001), latest_record_frame(silver_customers_batch(spark, sf0001))
    got = privacy.pseudonymised_transactions(spark, sf0001, KEY)

    def token(kind, number):
        return None if number is None else hmac.new(KEY, f"{kind} {number}".encode(), hashlib.sha256).hexdigest()

    records = {r.customer_id: r for r in latest.collect()}
    want = []
    for row in txns.collect():
        record = records.get(row.customer_id) if row.customer_id is not None else None
        want.append((token("customer", row.customer_id), token("account", row.account_id), row.account_type, row.balance,
                     row.txn_date, row.txn_type, row.txn_amount, row.txn_channel,
                     record and record.dob and record.dob.year, *(record and record[name] for name in privacy.TRAITS)))
    schema = got.schema
    assert spark_rows(got) == spark_rows(spark.createDataFrame(want, schema))
    other = privacy.pseudonymised_transactions(spark, sf0001, KEY[::-1])
    tokens = ["customer_token", "account_token"]
    assert spark_rows(other.drop(*tokens)) == spark_rows(got.drop(*tokens))
    assert got.select("customer_token").intersect(other.where("customer_token IS NOT NULL").select("customer_token")).isEmpty()
    with pytest.raises(ValueError):
        privacy.pseudonymised_transactions(spark, sf0001, b"short")
