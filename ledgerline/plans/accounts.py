"""Account and transaction reports over the silver transaction table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline import schemas
from ledgerline.functions import recode, trim_spaces, utc_date
from ledgerline.operators.activity import credit_debit_sums
from ledgerline.operators.ranking import desc_nulls_lowest, top_per_key
from ledgerline.plans.common import REPORT_DATE
from ledgerline.plans.silver import silver_transactions_batch, with_layers
from ledgerline.sources.tables import TXN_FEED, read_table

# Quantile accuracy: rank error at most n / 10000, well inside 1% of the group.
QUANTILE_ACCURACY = 10000


def latest_balance_frame(silver_txns: DataFrame) -> DataFrame:
    """Per account, the balance on its latest dated transaction."""
    dated = silver_txns.where(F.col("account_id").isNotNull() & F.col("txn_date").isNotNull())
    order = desc_nulls_lowest(["txn_date", "txn_id", "landed_at", "balance", "customer_id", "account_type"])
    latest = top_per_key(dated, ["account_id"], order)
    return latest.select("account_id", "customer_id", "account_type", "balance",
                         F.col("txn_date").alias("balance_date"), "txn_id")


def account_latest_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Current balance of every account: the balance on its latest dated transaction."""
    return latest_balance_frame(silver_transactions_batch(spark, folder))


def month_end_frame(silver_txns: DataFrame, as_of: dt.date) -> DataFrame:
    """Per account and month, up to the last full month before ``as_of``, the balance at the month's end.

    Transactions are first reduced to one row per account and active month, also
    before the shuffle. Each of those rows then stands for its own month and the
    quiet ones up to the account's next active month, so no calendar is joined.
    """
    last = as_of.replace(day=1) - dt.timedelta(days=1)
    dated = silver_txns.where(F.col("account_id").isNotNull() & (F.col("txn_date") <= F.lit(last)))
    latest = F.max(F.struct("txn_date", "txn_id", "landed_at", "balance")).alias("latest")
    months = dated.groupBy("account_id", F.trunc("txn_date", "month").alias("month")).agg(latest, F.count("*").alias("n"))
    following = F.lead("month").over(Window.partitionBy("account_id").orderBy("month"))
    until = F.coalesce(F.add_months(following, -1), F.trunc(F.lit(last), "month"))
    spread = months.withColumn("until", until).select("*", F.explode(F.expr("sequence(month, until, INTERVAL 1 MONTH)")).alias("at"))
    return spread.select(
        "account_id", F.last_day("at").alias("month_end"), "latest.balance", F.col("latest.txn_date").alias("balance_date"),
        F.when(F.col("at") == F.col("month"), F.col("n")).otherwise(0).alias("txn_count"))


def month_end_balances(spark: SparkSession, folder: str, as_of: dt.date = REPORT_DATE) -> DataFrame:
    """Balance of every account at each month end, carried forward through months without transactions."""
    return month_end_frame(silver_transactions_batch(spark, folder), as_of)


def dormant_accounts(spark: SparkSession, folder: str, as_of: dt.date = REPORT_DATE, idle_days: int = 180) -> DataFrame:
    """Accounts whose latest dated transaction is more than ``idle_days`` before ``as_of``."""
    latest = latest_balance_frame(silver_transactions_batch(spark, folder))
    days = F.datediff(F.lit(as_of), F.col("balance_date")).cast("int")
    return latest.select("account_id", "customer_id", "balance_date", days.alias("days_inactive")).where(
        F.col("days_inactive") > idle_days)


def account_type_balances(spark: SparkSession, folder: str) -> DataFrame:
    """Accounts and total current balance per account type."""
    latest = latest_balance_frame(silver_transactions_batch(spark, folder))
    return latest.groupBy("account_type").agg(
        F.count(F.lit(1)).alias("accounts"),
        F.count("balance").alias("accounts_with_balance"),
        F.sum("balance").alias("total_balance"),
    )


def credit_debit_by_account(spark: SparkSession, folder: str) -> DataFrame:
    """Money in and out per account with its active date range."""
    txns = silver_transactions_batch(spark, folder).where(F.col("account_id").isNotNull())
    return txns.groupBy("account_id").agg(
        F.count(F.lit(1)).alias("txn_count"),
        *credit_debit_sums(),
        F.min("txn_date").alias("first_txn_date"),
        F.max("txn_date").alias("last_txn_date"),
    )


def customer_monthly_statement(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly statement lines per customer: counts, credits, debits and net flow."""
    txns = silver_transactions_batch(spark, folder).where(
        F.col("customer_id").isNotNull() & F.col("txn_date").isNotNull())
    lines = txns.groupBy("customer_id", "year_of_transaction", "month_of_transaction").agg(
        F.count(F.lit(1)).alias("txn_count"), *credit_debit_sums(prefix=""))
    return lines.select("customer_id", "year_of_transaction", "month_of_transaction", "txn_count",
                        F.col("credit").alias("credits"), F.col("debit").alias("debits"),
                        (F.col("credit") - F.col("debit")).alias("net"))


def monthly_flow_by_channel(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly money flow by channel class and direction."""
    txns = silver_transactions_batch(spark, folder).where(F.col("txn_date").isNotNull())
    return txns.groupBy("year_of_transaction", "month_of_transaction", "channel", "txn_direction").agg(
        F.count(F.lit(1)).alias("txn_count"),
        F.sum("txn_amount").alias("total_amount"),
        F.count_distinct("customer_id").alias("customers"),
    )


def channel_mix_per_customer(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each customer's transactions done in person versus online."""
    txns = silver_transactions_batch(spark, folder).where(F.col("customer_id").isNotNull())
    mix = txns.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("txn_count"),
        F.count_if(F.col("channel") == schemas.WALK_IN).alias("walk_in_count"),
        F.count_if(F.col("channel") == schemas.ONLINE).alias("online_count"),
    )
    return mix.withColumn("walk_in_share", (F.col("walk_in_count") / F.col("txn_count")).cast("double"))


def landing_date() -> Column:
    """The UTC day a row's file landed."""
    return utc_date("landed_at")


def late_arrival_report(spark: SparkSession, folder: str, late_after_days: int = 2) -> DataFrame:
    """How late transaction rows land, per landing day."""
    txns = silver_transactions_batch(spark, folder).select("landed_at", "txn_date")
    lag = F.datediff(landing_date(), F.col("txn_date"))
    return txns.groupBy(landing_date().alias("landing_date")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count("txn_date").alias("dated_rows"),
        F.count_if(lag > late_after_days).alias("late_rows"),
        F.max(lag).cast("int").alias("max_lag_days"),
    )


def txn_type_mapping_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every raw transaction type text with its cleaned type, direction and row count.

    The raw texts are counted first; cleaning then runs once per distinct text.
    """
    raw = read_table(spark, folder, TXN_FEED).groupBy(F.col("txn_type").alias("raw_txn_type")).agg(
        F.count(F.lit(1)).alias("rows"))
    cleaned = recode(F.upper(trim_spaces("raw_txn_type")), schemas.TXN_TYPE_REPAIRS)
    direction = F.when(cleaned == "DEBIT", F.lit("out")).otherwise(F.lit("in"))
    return raw.select("raw_txn_type", cleaned.alias("cleaned_type"), direction.alias("txn_direction"), "rows")


def amount_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile amounts per account and transaction type."""
    txns = silver_transactions_batch(spark, folder).where(F.col("txn_amount").isNotNull())
    q = F.percentile_approx("txn_amount", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    out = txns.groupBy("account_type", "txn_type").agg(F.count(F.lit(1)).alias("rows"), q.alias("_q"))
    return out.select("account_type", "txn_type", "rows",
                      *[F.col("_q")[i].alias(name) for i, name in enumerate(["p50", "p90", "p99"])])


def daily_active_customers_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and distinct customers per landing day.

    The count may be approximate within 5%, which forces exact counts on days
    with fewer than 20 customers; a HyperLogLog sketch is off by one there now
    and then. The distinct (day, customer) pairs are therefore aggregated first
    (map-side, so each task ships each pair once) and then counted per day,
    which is exact and costs one extra small aggregation.
    """
    txns = silver_transactions_batch(spark, folder).select(landing_date().alias("landing_date"), "customer_id")
    pairs = txns.groupBy("landing_date", "customer_id").agg(F.count(F.lit(1)).alias("_rows"))
    return pairs.groupBy("landing_date").agg(
        F.sum("_rows").alias("rows"),
        F.count("customer_id").alias("active_customers"),
    )


# Reference SQL (DuckDB) for the exact reports, over the layered prefix.
LATEST_BALANCE_CTE = """balances AS (
  SELECT account_id, customer_id, account_type, balance, txn_date AS balance_date, txn_id FROM (
    SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY txn_date DESC NULLS LAST, txn_id DESC NULLS LAST,
           landed_at DESC NULLS LAST, balance DESC NULLS LAST, customer_id DESC NULLS LAST,
           account_type DESC NULLS LAST) AS rn
    FROM silver_transactions WHERE account_id IS NOT NULL AND txn_date IS NOT NULL) WHERE rn = 1)"""
DUCK_CREDIT = "CAST(sum(CASE WHEN txn_type = 'CREDIT' THEN txn_amount ELSE 0 END) AS DECIMAL(22,2))"
DUCK_DEBIT = "CAST(sum(CASE WHEN txn_type = 'DEBIT' THEN txn_amount ELSE 0 END) AS DECIMAL(22,2))"

ACCOUNT_LATEST_BALANCE_SQL = with_layers(f", {LATEST_BALANCE_CTE}\nSELECT * FROM balances")
DORMANT_ACCOUNTS_SQL = with_layers(f", {LATEST_BALANCE_CTE}\n" + """
SELECT account_id, customer_id, balance_date, CAST(date_diff('day', balance_date, DATE '2026-01-15') AS INTEGER)
       AS days_inactive
FROM balances WHERE date_diff('day', balance_date, DATE '2026-01-15') > 180
""")
ACCOUNT_TYPE_BALANCES_SQL = with_layers(f", {LATEST_BALANCE_CTE}\n" + """
SELECT account_type, count(*) AS accounts, count(balance) AS accounts_with_balance,
       CAST(sum(balance) AS DECIMAL(20,2)) AS total_balance
FROM balances GROUP BY account_type
""")
CREDIT_DEBIT_BY_ACCOUNT_SQL = with_layers(f"""
SELECT account_id, count(*) AS txn_count, {DUCK_CREDIT} AS total_credit, {DUCK_DEBIT} AS total_debit,
       min(txn_date) AS first_txn_date, max(txn_date) AS last_txn_date
FROM silver_transactions WHERE account_id IS NOT NULL GROUP BY account_id
""")
CUSTOMER_MONTHLY_STATEMENT_SQL = with_layers(f"""
SELECT customer_id, year_of_transaction, month_of_transaction, count(*) AS txn_count, {DUCK_CREDIT} AS credits,
       {DUCK_DEBIT} AS debits, CAST({DUCK_CREDIT} - {DUCK_DEBIT} AS DECIMAL(23,2)) AS net
FROM silver_transactions WHERE customer_id IS NOT NULL AND txn_date IS NOT NULL
GROUP BY customer_id, year_of_transaction, month_of_transaction
""")
MONTHLY_FLOW_BY_CHANNEL_SQL = with_layers("""
SELECT year_of_transaction, month_of_transaction, channel, txn_direction, count(*) AS txn_count,
       CAST(sum(txn_amount) AS DECIMAL(20,2)) AS total_amount, count(DISTINCT customer_id) AS customers
FROM silver_transactions WHERE txn_date IS NOT NULL
GROUP BY year_of_transaction, month_of_transaction, channel, txn_direction
""")
CHANNEL_MIX_PER_CUSTOMER_SQL = with_layers("""
SELECT customer_id, count(*) AS txn_count, count(*) FILTER (WHERE channel = 'Walk-In') AS walk_in_count,
       count(*) FILTER (WHERE channel = 'Online') AS online_count,
       CAST(count(*) FILTER (WHERE channel = 'Walk-In') AS DOUBLE) / count(*) AS walk_in_share
FROM silver_transactions WHERE customer_id IS NOT NULL GROUP BY customer_id
""")
LATE_ARRIVAL_REPORT_SQL = with_layers("""
SELECT landing_date, count(*) AS rows, count(txn_date) AS dated_rows, count(*) FILTER (WHERE lag_days > 2) AS late_rows,
       CAST(max(lag_days) AS INTEGER) AS max_lag_days
FROM (SELECT CAST(timezone('UTC', landed_at) AS DATE) AS landing_date, txn_date,
             date_diff('day', txn_date, CAST(timezone('UTC', landed_at) AS DATE)) AS lag_days
      FROM silver_transactions)
GROUP BY landing_date
""")
TXN_TYPE_MAPPING_REPORT_SQL = """
SELECT txn_type AS raw_txn_type, clean AS cleaned_type, CASE WHEN clean = 'DEBIT' THEN 'out' ELSE 'in' END AS txn_direction,
       rows
FROM (SELECT txn_type, CASE upper(trim(txn_type, ' ')) WHEN 'DEBITT' THEN 'DEBIT' WHEN 'CREDIIT' THEN 'CREDIT'
             ELSE upper(trim(txn_type, ' ')) END AS clean, count(*) AS rows
      FROM account_txns GROUP BY txn_type)
"""
MONTH_END_BALANCES_SQL = with_layers("""
, dated AS (SELECT * FROM silver_transactions WHERE account_id IS NOT NULL AND txn_date IS NOT NULL),
months AS (
  SELECT account_id, unnest(generate_series(date_trunc('month', min(txn_date)), TIMESTAMP '2025-12-01', INTERVAL 1 MONTH))
         AS month FROM dated GROUP BY account_id),
ends AS (SELECT account_id, CAST(last_day(CAST(month AS DATE)) AS DATE) AS month_end FROM months)
SELECT account_id, month_end, balance, txn_date AS balance_date, txn_count FROM (
  SELECT e.account_id, e.month_end, d.balance, d.txn_date,
         count(*) FILTER (WHERE date_trunc('month', d.txn_date) = date_trunc('month', e.month_end))
           OVER (PARTITION BY e.account_id, e.month_end) AS txn_count,
         row_number() OVER (PARTITION BY e.account_id, e.month_end ORDER BY d.txn_date DESC, d.txn_id DESC NULLS LAST,
                            d.landed_at DESC NULLS LAST, d.balance DESC NULLS LAST) AS rn
  FROM ends e JOIN dated d ON d.account_id = e.account_id AND d.txn_date <= e.month_end) WHERE rn = 1
""")
