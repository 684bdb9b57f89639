"""Silver layer: standardised, validated and enriched customers and transactions.

Customer rows pass three allowed-value filters first (so rules never see the
rows they remove), then are standardised; a NULL key on a kept row fails the
whole update, and twelve warn rules count incomplete rows without removing them.
Transactions keep every row: money becomes decimal(10,2), dates are parsed
strictly, type typos are repaired and channel and direction are derived.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline import schemas
from ledgerline.functions import age_in_years, days_between, money, recode, strict_date, uk_mobile
from ledgerline.operators.quality import (
    fail_on_violation,
    not_null_rule,
    observe_rules,
    rule_report,
)
from ledgerline.plans.bronze import (
    BRONZE_CUSTOMERS_SQL,
    BRONZE_TRANSACTIONS_SQL,
    bronze_customers_batch,
    bronze_customers_frame,
    bronze_transactions_batch,
    bronze_transactions_frame,
)
from ledgerline.plans.common import LOAD_CLOCK, REPORT_DATE, publish, publish_stream
from ledgerline.sources.tables import CUSTOMER_FEED, TXN_FEED, stream_table

# The fail rule and the twelve warn rules of the silver customer table.
KEY_RULE = not_null_rule("valid customer_id", "customer_id")
WARN_RULES = [
    not_null_rule("valid name", "name"),
    not_null_rule("valid dob", "dob"),
    not_null_rule("valid gender", "gender"),
    not_null_rule("valid city", "city"),
    not_null_rule("valid join_date", "join_date"),
    not_null_rule("valid status", "status"),
    not_null_rule("valid email", "email"),
    not_null_rule("valid phone", "phone_number"),
    not_null_rule("valid preferred_channel", "preferred_channel"),
    not_null_rule("valid occupation", "occupation"),
    not_null_rule("valid income_range", "income_range"),
    not_null_rule("valid risk_segment", "risk_segment"),
]


def allowed(column: str, values: list[str]) -> Column:
    """Case-insensitive membership; NULL is not allowed."""
    return F.coalesce(F.lower(F.col(column)).isin(values), F.lit(False))


def keep_allowed_segments(df: DataFrame) -> DataFrame:
    """Apply the three allowed-value filters in order (channel, income range, risk segment)."""
    for column, values in schemas.DOMAIN_FILTERS:
        df = df.where(allowed(column, values))
    return df


def standardise_customers(df: DataFrame, as_of: dt.date) -> DataFrame:
    """Recode, upper-case, validate phones, flag completeness, parse dates, derive ages.

    ``is_valid`` is taken after phone validation and before date parsing, so an
    unparseable date can still be complete; the warn rules report it.
    """
    df = df.withColumns({
        "gender": recode("gender", schemas.GENDER_CODES),
        **{c: F.upper(c) for c in schemas.CUSTOMER_UPPERCASED},
        "status": recode("status", dict([schemas.STATUS_SENTINEL])),
        "phone_number": uk_mobile("phone_number"),
    })
    complete = F.lit(True)
    for c in schemas.CUSTOMER_COLUMNS:
        complete = complete & F.col(c).isNotNull()
    df = df.withColumns({
        "is_valid": complete,
        "email": F.lower(F.trim("email")),
        "dob": strict_date("dob"),
        "join_date": strict_date("join_date"),
    })
    return df.withColumns({
        "customer_age": age_in_years("dob", as_of),
        "tenure_days": days_between("join_date", as_of),
        "dob_out_of_range": (F.col("dob") < F.lit(schemas.EARLIEST_DOB).cast("date")) | (F.col("dob") > F.lit(as_of)),
    })


def silver_customers_frame(bronze: DataFrame, as_of: dt.date = REPORT_DATE,
                           observation: object | None = None, enforce_key: bool = True) -> DataFrame:
    """Bronze customers to silver: filters, standardisation, key guard, warn counts."""
    df = standardise_customers(keep_allowed_segments(bronze), as_of)
    if enforce_key:
        df = fail_on_violation(df, KEY_RULE, "customer_id")
    if observation is not None:
        df = observe_rules(df, WARN_RULES, observation)
    return df


def silver_transactions_frame(bronze: DataFrame) -> DataFrame:
    """Bronze transactions to silver; one output row per input row."""
    df = bronze.withColumns({
        "balance": money("balance"),
        "txn_id": F.col("txn_id").cast("bigint"),
        "txn_date": strict_date("txn_date"),
        "txn_amount": money("txn_amount"),
        **{c: F.upper(c) for c in schemas.TXN_UPPERCASED},
    })
    df = df.withColumn("txn_type", recode("txn_type", schemas.TXN_TYPE_REPAIRS))
    walk_in = F.coalesce(F.upper("txn_channel").isin(schemas.WALK_IN_CHANNELS), F.lit(False))
    return df.withColumns({
        "channel": F.when(walk_in, F.lit(schemas.WALK_IN)).otherwise(F.lit(schemas.ONLINE)),
        "month_of_transaction": F.month("txn_date"),
        "year_of_transaction": F.year("txn_date"),
        "day_of_transaction": F.dayofmonth("txn_date"),
        "txn_direction": F.when(F.col("txn_type") == "DEBIT", F.lit("out")).otherwise(F.lit("in")),
    })


def silver_customers_batch(spark: SparkSession, folder: str, as_of: dt.date = REPORT_DATE,
                           clock: dt.datetime | None = LOAD_CLOCK, enforce_key: bool = False) -> DataFrame:
    """Silver customer rows computed from the feed, as input of reports.

    The key guard belongs to publishing the silver table (``silver_customers``
    and the pipeline); reports take the rows as the table defines them and
    exclude NULL keys where their own definition says so.
    """
    return silver_customers_frame(bronze_customers_batch(spark, folder, clock), as_of, enforce_key=enforce_key)


def silver_transactions_batch(spark: SparkSession, folder: str, clock: dt.datetime | None = LOAD_CLOCK) -> DataFrame:
    """Silver transaction rows computed from the whole transaction feed."""
    return silver_transactions_frame(bronze_transactions_batch(spark, folder, clock))


def silver_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Stream bronze customers into the silver customer table and return it.

    The warn-rule counts of the run are observed on the stream and reported by
    ``customer_rule_report``; a NULL key on a kept row fails the run with
    nothing committed.
    """
    bronze = bronze_customers_frame(stream_table(spark, folder, CUSTOMER_FEED), LOAD_CLOCK)
    stream = silver_customers_frame(bronze, REPORT_DATE, observation="silver_customer_rules")
    return publish_stream(spark, stream, "silver_customers", schemas.COMMENT_SILVER_CUSTOMERS)


def silver_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Stream bronze transactions into the silver transaction table and return it."""
    stream = silver_transactions_frame(bronze_transactions_frame(stream_table(spark, folder, TXN_FEED), LOAD_CLOCK))
    return publish_stream(spark, stream, "silver_transactions")


def customer_rule_report(spark: SparkSession, folder: str) -> DataFrame:
    """Violations of each warn rule over the rows the silver customer table keeps."""
    return rule_report(silver_customers_batch(spark, folder), WARN_RULES)


def domain_filter_report(spark: SparkSession, folder: str) -> DataFrame:
    """Rows each allowed-value filter removes, in filter order, in one pass over bronze."""
    bronze = bronze_customers_batch(spark, folder)
    reached = F.lit(True)
    counts = []
    for step, (column, values) in enumerate(schemas.DOMAIN_FILTERS, start=1):
        passes = allowed(column, values)
        counts += [
            F.count_if(reached).alias(f"in_{step}"),
            F.count_if(reached & ~passes).alias(f"drop_{step}"),
            F.count_if(reached & F.col(column).isNull()).alias(f"null_{step}"),
        ]
        reached = reached & passes
    stack = ", ".join(
        f"{step}, '{column}', in_{step}, drop_{step}, null_{step}"
        for step, (column, _) in enumerate(schemas.DOMAIN_FILTERS, start=1)
    )
    rows = bronze.agg(*counts).selectExpr(
        f"stack({len(schemas.DOMAIN_FILTERS)}, {stack}) AS (step, filter_name, rows_in, rows_dropped, null_dropped)"
    )
    return rows.select(
        F.col("step").cast("int"), "filter_name",
        *[F.col(c).cast("bigint") for c in ("rows_in", "rows_dropped", "null_dropped")],
    )


def cast_null_report(spark: SparkSession, folder: str) -> DataFrame:
    """Values that typing and validation turned into NULL, per table and column."""
    txns = bronze_transactions_batch(spark, folder)
    txn_pairs = [("balance", money("balance")), ("txn_amount", money("txn_amount")),
                 ("txn_date", strict_date("txn_date"))]
    kept = keep_allowed_segments(bronze_customers_batch(spark, folder))
    customer_pairs = [("dob", strict_date("dob")), ("join_date", strict_date("join_date")),
                      ("phone_number", uk_mobile("phone_number"))]

    def pair_counts(df: DataFrame, table: str, pairs: list[tuple[str, Column]]) -> DataFrame:
        aggs = []
        for column, out in pairs:
            aggs += [F.count(column).alias(f"in_{column}"),
                     F.count_if(F.col(column).isNotNull() & out.isNull()).alias(f"null_{column}")]
        stack = ", ".join(f"'{table}', '{c}', in_{c}, null_{c}" for c, _ in pairs)
        return df.agg(*aggs).selectExpr(f"stack({len(pairs)}, {stack}) AS (table_name, column_name, non_null_in, nulled)")

    both = pair_counts(txns, "silver_transactions", txn_pairs).unionByName(
        pair_counts(kept, "silver_customers", customer_pairs))
    return both.select("table_name", "column_name", F.col("non_null_in").cast("bigint"), F.col("nulled").cast("bigint"))


def valid_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the silver customer rows that passed every completeness check."""
    good = silver_customers_batch(spark, folder).where(F.col("is_valid"))
    return publish(spark, good, "good_data_silver")


def quarantined_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the silver customer rows that failed a completeness check."""
    bad = silver_customers_batch(spark, folder).where(~F.col("is_valid"))
    return publish(spark, bad, "bad_data_silver")



# Reference SQL (DuckDB) of the silver layer over the bronze layer, and the
# layered prefix the other references start from.
DUCK_MONEY = "TRY_CAST(CAST({c} AS VARCHAR) AS DECIMAL(10,2))"
DUCK_DATE = "CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN TRY_CAST({c} AS DATE) END"
DUCK_KEPT = (
    "coalesce(lower(preferred_channel) IN ('mobile', 'online', 'atm', 'branch'), false)"
    " AND coalesce(lower(income_range) IN ('low', 'medium', 'high', 'veryhigh'), false)"
    " AND coalesce(lower(risk_segment) IN ('low', 'medium', 'high'), false)"
)
DUCK_PHONE = "regexp_replace(phone_number, '[^0-9]', '', 'g')"

SILVER_CUSTOMERS_SQL = f"""
SELECT customer_id, upper(name) AS name, {DUCK_DATE.format(c='dob')} AS dob,
       CASE gender WHEN 'M' THEN 'Male' WHEN 'F' THEN 'Female' WHEN 'X' THEN 'Cross' ELSE gender END AS gender,
       upper(city) AS city, {DUCK_DATE.format(c='join_date')} AS join_date,
       CASE WHEN status = 'null' THEN 'unknown' ELSE status END AS status,
       lower(trim(email, ' ')) AS email, phone AS phone_number, upper(preferred_channel) AS preferred_channel,
       upper(occupation) AS occupation, upper(income_range) AS income_range, upper(risk_segment) AS risk_segment,
       source_file, landed_at, ingestion_time, customers_load_id,
       (customer_id IS NOT NULL AND name IS NOT NULL AND dob IS NOT NULL AND gender IS NOT NULL
        AND city IS NOT NULL AND join_date IS NOT NULL AND status IS NOT NULL AND email IS NOT NULL
        AND phone IS NOT NULL AND preferred_channel IS NOT NULL AND occupation IS NOT NULL
        AND income_range IS NOT NULL AND risk_segment IS NOT NULL) AS is_valid,
       CAST(2026 - year({DUCK_DATE.format(c='dob')})
            - CASE WHEN strftime({DUCK_DATE.format(c='dob')}, '%m%d') > '0115' THEN 1 ELSE 0 END AS BIGINT)
         AS customer_age,
       CAST(date_diff('day', {DUCK_DATE.format(c='join_date')}, DATE '2026-01-15') AS BIGINT) AS tenure_days,
       ({DUCK_DATE.format(c='dob')} < DATE '1900-01-01' OR {DUCK_DATE.format(c='dob')} > DATE '2026-01-15')
         AS dob_out_of_range
FROM (SELECT *, CASE WHEN regexp_full_match({DUCK_PHONE}, '447[0-9]{{9}}') THEN {DUCK_PHONE} END AS phone
      FROM bronze_customers WHERE {DUCK_KEPT})
"""

SILVER_TRANSACTIONS_SQL = f"""
SELECT account_id, customer_id, upper(account_type) AS account_type, {DUCK_MONEY.format(c='balance')} AS balance,
       txn_id, {DUCK_DATE.format(c='txn_date')} AS txn_date, clean_type AS txn_type,
       {DUCK_MONEY.format(c='txn_amount')} AS txn_amount, upper(txn_channel) AS txn_channel, source_file, landed_at,
       ingesttime, accounts_load_id,
       CASE WHEN upper(txn_channel) IN ('ATM', 'BRANCH') THEN 'Walk-In' ELSE 'Online' END AS channel,
       CAST(month({DUCK_DATE.format(c='txn_date')}) AS INTEGER) AS month_of_transaction,
       CAST(year({DUCK_DATE.format(c='txn_date')}) AS INTEGER) AS year_of_transaction,
       CAST(day({DUCK_DATE.format(c='txn_date')}) AS INTEGER) AS day_of_transaction,
       CASE WHEN clean_type = 'DEBIT' THEN 'out' ELSE 'in' END AS txn_direction
FROM (SELECT *, CASE upper(txn_type) WHEN 'DEBITT' THEN 'DEBIT' WHEN 'CREDIIT' THEN 'CREDIT'
                ELSE upper(txn_type) END AS clean_type
      FROM bronze_transactions)
"""


def with_layers(final: str) -> str:
    """Prefix ``final`` with the bronze and silver layers as named subqueries."""
    return (f"WITH bronze_customers AS ({BRONZE_CUSTOMERS_SQL}), bronze_transactions AS ({BRONZE_TRANSACTIONS_SQL}),"
            f" silver_customers AS ({SILVER_CUSTOMERS_SQL}), silver_transactions AS ({SILVER_TRANSACTIONS_SQL})\n"
            f"{final}")


SILVER_CUSTOMERS_QUERY_SQL = with_layers("SELECT * FROM silver_customers")
SILVER_TRANSACTIONS_QUERY_SQL = with_layers("SELECT * FROM silver_transactions")
VALID_CUSTOMERS_SQL = with_layers("SELECT * FROM silver_customers WHERE is_valid")
QUARANTINED_CUSTOMERS_SQL = with_layers("SELECT * FROM silver_customers WHERE NOT is_valid")
CUSTOMER_RULE_REPORT_SQL = with_layers(" UNION ALL ".join(
    f"SELECT '{r.name}' AS rule, '{r.column}' AS column_name, count(*) FILTER (WHERE {r.column} IS NULL) AS violations,"
    f" count(*) AS rows_checked FROM silver_customers" for r in WARN_RULES))
DOMAIN_FILTER_REPORT_SQL = with_layers("""
SELECT 1 AS step, 'preferred_channel' AS filter_name, count(*) AS rows_in,
       count(*) FILTER (WHERE NOT coalesce(lower(preferred_channel) IN ('mobile', 'online', 'atm', 'branch'), false))
         AS rows_dropped,
       count(*) FILTER (WHERE preferred_channel IS NULL) AS null_dropped
FROM bronze_customers
UNION ALL
SELECT 2, 'income_range', count(*),
       count(*) FILTER (WHERE NOT coalesce(lower(income_range) IN ('low', 'medium', 'high', 'veryhigh'), false)),
       count(*) FILTER (WHERE income_range IS NULL)
FROM bronze_customers WHERE coalesce(lower(preferred_channel) IN ('mobile', 'online', 'atm', 'branch'), false)
UNION ALL
SELECT 3, 'risk_segment', count(*),
       count(*) FILTER (WHERE NOT coalesce(lower(risk_segment) IN ('low', 'medium', 'high'), false)),
       count(*) FILTER (WHERE risk_segment IS NULL)
FROM bronze_customers WHERE coalesce(lower(preferred_channel) IN ('mobile', 'online', 'atm', 'branch'), false)
  AND coalesce(lower(income_range) IN ('low', 'medium', 'high', 'veryhigh'), false)
""")
CAST_NULL_REPORT_SQL = with_layers(f"""
SELECT 'silver_transactions' AS table_name, 'balance' AS column_name, count(balance) AS non_null_in,
       count(*) FILTER (WHERE balance IS NOT NULL AND {DUCK_MONEY.format(c='balance')} IS NULL) AS nulled
FROM bronze_transactions
UNION ALL SELECT 'silver_transactions', 'txn_amount', count(txn_amount),
       count(*) FILTER (WHERE txn_amount IS NOT NULL AND {DUCK_MONEY.format(c='txn_amount')} IS NULL)
FROM bronze_transactions
UNION ALL SELECT 'silver_transactions', 'txn_date', count(txn_date),
       count(*) FILTER (WHERE txn_date IS NOT NULL AND {DUCK_DATE.format(c='txn_date')} IS NULL)
FROM bronze_transactions
UNION ALL SELECT 'silver_customers', 'dob', count(dob),
       count(*) FILTER (WHERE dob IS NOT NULL AND {DUCK_DATE.format(c='dob')} IS NULL)
FROM bronze_customers WHERE {DUCK_KEPT}
UNION ALL SELECT 'silver_customers', 'join_date', count(join_date),
       count(*) FILTER (WHERE join_date IS NOT NULL AND {DUCK_DATE.format(c='join_date')} IS NULL)
FROM bronze_customers WHERE {DUCK_KEPT}
UNION ALL SELECT 'silver_customers', 'phone_number', count(phone_number),
       count(*) FILTER (WHERE phone_number IS NOT NULL AND NOT regexp_full_match({DUCK_PHONE}, '447[0-9]{{9}}'))
FROM bronze_customers WHERE {DUCK_KEPT}
""")
