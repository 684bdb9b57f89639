"""Edge cases of the cleaning expressions and table operators, on small hand-built rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.functions import (
    age_in_years,
    days_between,
    digits_key,
    email_is_valid,
    money,
    strict_date,
    strict_email_flag,
    trim_spaces,
    uk_mobile,
)
from ledgerline.operators.conform import conform_columns
from ledgerline.plans.silver import silver_transactions_frame

AS_OF = dt.date(2026, 1, 15)


def one_column(spark, values, dtype="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {dtype}")


def values(df):
    return [r[0] for r in df.collect()]


def test_trim_only_strips_spaces(spark):
    df = one_column(spark, ["  a ", "   ", "\ta", None])
    assert values(df.select(trim_spaces("v"))) == ["a", "", "\ta", None]


def test_digits_key(spark):
    df = one_column(spark, ["007", " 12 ", "END OF FILE", "1 2", "12\n", "-1", "99999999999999999999", None])
    assert values(df.select(digits_key("v"))) == [7, 12, None, None, None, None, None, None]


def test_strict_date(spark):
    df = one_column(spark, ["2020-01-05", "2020-1-5", "2021-02-30", " 2020-01-05", "05/02/2024", "2024-02-29", None])
    assert values(df.select(strict_date("v"))) == [dt.date(2020, 1, 5), None, None, None, None, dt.date(2024, 2, 29),
                                                   None]


def test_money_rounds_shortest_text_half_away_from_zero(spark):
    df = one_column(spark, [1.005, 12345678.9, 99999999.995, float("nan"), float("inf"), -12.345, 1e8, None],
                    "double")
    assert values(df.select(money("v"))) == [Decimal("1.01"), Decimal("12345678.90"), None, None, None,
                                             Decimal("-12.35"), None, None]


def test_uk_mobile(spark):
    # Made-up numbers for the test, in the range set aside for fiction.
    df = one_column(spark, ["+44 7700-900123", "07700 900123", "442079460000", "abc", "(+44) 7700-900-123", None])
    assert values(df.select(uk_mobile("v"))) == ["447700900123", None, None, None, "447700900123", None]


def test_email_rules(spark):
    # Made-up addresses for the test.
    df = one_column(spark, ["a.b@example.com", "A+b@example.org", "a@example", None, "a@example.com\n", "a b@x.com"])
    assert values(df.select(email_is_valid("v"))) == [True, True, False, False, False, False]
    assert values(df.select(strict_email_flag("v"))) == [True, False, False, None, False, False]


def test_age_and_tenure(spark):
    df = one_column(spark, [dt.date(2000, 1, 15), dt.date(2000, 1, 16), dt.date(2026, 6, 1), None], "date")
    assert values(df.select(age_in_years("v", AS_OF))) == [26, 25, -1, None]
    joins = one_column(spark, [dt.date(2026, 1, 1), dt.date(2026, 1, 20)], "date")
    assert values(joins.select(days_between("v", AS_OF))) == [14, -5]


def test_conform_appends_missing_typed_null_and_keeps_extras(spark):
    df = spark.createDataFrame([("a", 1)], "name string, x int")
    out = conform_columns(df, {"name": T.StringType(), "city": T.StringType()})
    assert out.columns == ["name", "city", "x"]
    assert out.schema["city"].dataType == T.StringType()
    assert out.collect()[0].asDict() == {"name": "a", "city": None, "x": 1}


def test_transaction_type_repair_channel_and_direction(spark):
    rows = [("DEBITT", "atm"), ("CREDIIT", "BRANCH"), ("FEE", "mobile"), (None, None)]
    bronze = spark.createDataFrame(
        [(1, 2, "savings", 1.0, 3, "2024-01-02", t, 5.0, c) for t, c in rows],
        "account_id long, customer_id long, account_type string, balance double, txn_id long, txn_date string, "
        "txn_type string, txn_amount double, txn_channel string")
    out = silver_transactions_frame(bronze).select("txn_type", "channel", "txn_direction").collect()
    assert [tuple(r) for r in out] == [("DEBIT", "Walk-In", "out"), ("CREDIT", "Walk-In", "in"),
                                       ("FEE", "Online", "in"), (None, "Online", "in")]


@pytest.mark.parametrize("value,expected", [("null", "unknown"), ("NULL", "NULL"), (None, None)])
def test_status_sentinel(spark, value, expected):
    from ledgerline.functions import recode
    df = spark.createDataFrame([(value,)], "v string")
    assert values(df.select(recode("v", {"null": "unknown"}))) == [expected]


def test_gender_recode_is_case_sensitive(spark):
    from ledgerline.functions import recode
    df = one_column(spark, ["M", "F", "X", "m", None])
    assert values(df.select(recode("v", {"M": "Male", "F": "Female", "X": "Cross"}))) == [
        "Male", "Female", "Cross", "m", None]


def test_key_guard_survives_a_later_join(spark):
    """A NULL key on a kept row fails the job even when a join would drop the row."""
    from ledgerline.operators.quality import fail_on_violation, not_null_rule

    kept = spark.createDataFrame([(None, "a"), (1, "b")], "customer_id long, v string")
    guarded = fail_on_violation(kept, not_null_rule("valid customer_id", "customer_id"), "customer_id")
    other = spark.createDataFrame([(1, "x")], "customer_id long, w string")
    with pytest.raises(Exception, match="valid customer_id"):
        guarded.join(other, "customer_id").collect()
    with pytest.raises(Exception, match="valid customer_id"):
        guarded.where(F.col("customer_id").isNotNull()).collect()
