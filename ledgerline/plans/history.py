"""Keyed current-state and history tables over the silver change feeds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline import schemas
from ledgerline.functions import as_text
from ledgerline.operators import history as scd
from ledgerline.operators.ranking import dealt_by_key, desc_nulls_lowest, top_per_key
from ledgerline.plans.common import publish
from ledgerline.plans.silver import silver_customers_batch, silver_transactions_batch, with_layers

# Transaction change capture: key, sequences and the tie-breakers that make the
# winner of a key (or of a key and sequence value) unique.
TXN_KEY = ["customer_id"]
TXN_CURRENT_TIES = ["txn_id", "txn_amount", "balance", "account_id", "txn_date", "txn_type", "txn_channel",
                    "account_type"]
TXN_BY_ACCOUNT_TIES = ["txn_id", "landed_at", "txn_amount", "balance", "txn_date", "txn_type", "txn_channel",
                       "account_type"]
TXN_BY_LANDING_TIES = ["txn_id", "txn_amount", "balance", "account_id", "txn_date", "txn_type", "txn_channel",
                       "account_type"]
CUSTOMER_KEY = ["customer_id"]


def customer_text_ties() -> list[Column]:
    """The 13 business columns as text, in feed order: the customer tie-breakers."""
    return [as_text(c) for c in schemas.CUSTOMER_COLUMNS]


def key_first(df: DataFrame, key: str = "customer_id") -> DataFrame:
    """The same frame with ``key`` moved to the first column."""
    return df.select(key, *[c for c in df.columns if c != key])


def txn_current_frame(silver_txns: DataFrame) -> DataFrame:
    """Type 1: the latest-landed transaction row per customer."""
    return key_first(scd.current_state(silver_txns, TXN_KEY, "landed_at", TXN_CURRENT_TIES))


def txn_history_frame(silver_txns: DataFrame) -> DataFrame:
    """Type 2 versioned by account number: one version per (customer, account)."""
    return key_first(scd.history(silver_txns, TXN_KEY, "account_id", TXN_BY_ACCOUNT_TIES))


def merged_txn_history(versions: DataFrame, new: DataFrame) -> DataFrame:
    """The history of :func:`txn_history_frame` after ``new`` silver transactions have joined its ``versions``.

    The new rows are first reduced to one per customer and account. What is left is
    small per customer, so it is brought together by customer once, for the choice
    of versions and for their intervals.
    """
    live = new.where(F.col("customer_id").isNotNull() & F.col("account_id").isNotNull())
    best = top_per_key(live, [*TXN_KEY, "account_id"], desc_nulls_lowest(TXN_BY_ACCOUNT_TIES))
    return txn_history_frame(versions.drop("valid_from", "valid_to").unionByName(best).repartition(*TXN_KEY))


def txn_history_by_landing_frame(silver_txns: DataFrame) -> DataFrame:
    """Type 2 versioned by landing time, so late files split intervals."""
    return key_first(scd.history(silver_txns, TXN_KEY, "landed_at", TXN_BY_LANDING_TIES))


def latest_record_frame(silver_customers: DataFrame) -> DataFrame:
    """One record per customer: the latest join date (NULL loses), then latest landing."""
    live = silver_customers.where(F.col("customer_id").isNotNull())
    order = desc_nulls_lowest(["join_date", "landed_at", *customer_text_ties()])
    return top_per_key(live, CUSTOMER_KEY, order)


def customer_current_frame(silver_customers: DataFrame) -> DataFrame:
    """Type 1 customer dimension: the latest-landed record per customer."""
    return scd.current_state(silver_customers, CUSTOMER_KEY, "landed_at", customer_text_ties())


def customer_history_frame(silver_customers: DataFrame) -> DataFrame:
    """Type 2 customer dimension; an unchanged re-delivery opens no version."""
    return scd.collapsed_history(silver_customers, CUSTOMER_KEY, "landed_at", schemas.CUSTOMER_COLUMNS,
                                 customer_text_ties())


def _transaction_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Silver transactions as a change feed, dealt to tasks by customer."""
    return dealt_by_key(silver_transactions_batch(spark, folder), TXN_KEY)


def txn_current_per_customer(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the type 1 transaction table: the latest-landed row per customer."""
    return publish(spark, txn_current_frame(_transaction_changes(spark, folder)), "silver_accounts_transactions_scd1")


def txn_history_per_customer(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the type 2 transaction table versioned by account number."""
    return publish(spark, txn_history_frame(_transaction_changes(spark, folder)), "silver_accounts_transaction_scd2")


def txn_history_by_landing(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the type 2 transaction table versioned by landing time."""
    return publish(spark, txn_history_by_landing_frame(_transaction_changes(spark, folder)),
                   "silver_transactions_history_by_landing")


def latest_customer_record(spark: SparkSession, folder: str) -> DataFrame:
    """One record per customer: the one with the latest join date."""
    return latest_record_frame(silver_customers_batch(spark, folder))


def customer_current(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the type 1 customer dimension."""
    return publish(spark, customer_current_frame(silver_customers_batch(spark, folder)), "customer_current")


def customer_history(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the type 2 customer dimension."""
    return publish(spark, customer_history_frame(silver_customers_batch(spark, folder)), "customer_history")


def customer_change_log(spark: SparkSession, folder: str) -> DataFrame:
    """Every changed attribute of every customer version, with old and new values."""
    versions = customer_history_frame(silver_customers_batch(spark, folder))
    return scd.change_log(versions, CUSTOMER_KEY, "valid_from", schemas.CUSTOMER_COLUMNS[1:])


def change_capture_exclusions(spark: SparkSession, folder: str) -> DataFrame:
    """Rows each change-capture target leaves out for a NULL key or sequence."""
    txns = silver_transactions_batch(spark, folder).select("customer_id", "account_id", "landed_at")
    customers = silver_customers_batch(spark, folder).select("customer_id", "landed_at")
    parts = [
        scd.exclusion_counts(txns, "txn_current_per_customer", TXN_KEY, "landed_at"),
        scd.exclusion_counts(txns, "txn_history_per_customer", TXN_KEY, "account_id"),
        scd.exclusion_counts(customers, "customer_current", CUSTOMER_KEY, "landed_at"),
        scd.exclusion_counts(customers, "customer_history", CUSTOMER_KEY, "landed_at"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


AGE_BANDS = [(25, "under 25"), (35, "25-34"), (45, "35-44"), (55, "45-54"), (65, "55-64")]


def age_band(age: Column) -> Column:
    """'under 25', ten-year bands from 25 to 64, then '65+'."""
    out = None
    for upper, label in AGE_BANDS:
        out = F.when(age < upper, F.lit(label)) if out is None else out.when(age < upper, F.lit(label))
    return out.otherwise(F.lit("65+"))


def customer_age_bands(spark: SparkSession, folder: str) -> DataFrame:
    """Customers and average tenure by age band and gender, from latest records."""
    latest = latest_record_frame(silver_customers_batch(spark, folder))
    eligible = latest.where(F.col("customer_age").isNotNull() & (F.col("dob_out_of_range") == F.lit(False)))
    return eligible.groupBy(age_band(F.col("customer_age")).alias("age_band"), "gender").agg(
        F.count(F.lit(1)).alias("customers"),
        F.avg("tenure_days").cast("double").alias("avg_tenure_days"),
    )


# Reference SQL (DuckDB) for the keyed tables, over the layered prefix.
def _duck_desc(columns: list[str]) -> str:
    return ", ".join(f"{c} DESC NULLS LAST" for c in columns)


DUCK_CUSTOMER_TEXT_TIES = _duck_desc([f"CAST({c} AS VARCHAR)" for c in schemas.CUSTOMER_COLUMNS])
TXN_COLUMNS_KEY_FIRST = ("customer_id, account_id, account_type, balance, txn_id, txn_date, txn_type, txn_amount, "
                         "txn_channel, source_file, landed_at, ingesttime, accounts_load_id, channel, "
                         "month_of_transaction, year_of_transaction, day_of_transaction, txn_direction")
LATEST_RECORD_CTE = f"""latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY join_date DESC NULLS LAST,
                                 landed_at DESC NULLS LAST, {DUCK_CUSTOMER_TEXT_TIES}) AS rn
    FROM silver_customers WHERE customer_id IS NOT NULL) WHERE rn = 1)"""

TXN_CURRENT_PER_CUSTOMER_SQL = with_layers(f"""
SELECT {TXN_COLUMNS_KEY_FIRST} FROM (
  SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY landed_at DESC NULLS LAST,
         {_duck_desc(TXN_CURRENT_TIES)}) AS rn
  FROM silver_transactions WHERE customer_id IS NOT NULL) WHERE rn = 1
""")
TXN_HISTORY_PER_CUSTOMER_SQL = with_layers(f"""
SELECT {TXN_COLUMNS_KEY_FIRST}, account_id AS valid_from,
       lead(account_id) OVER (PARTITION BY customer_id ORDER BY account_id) AS valid_to
FROM (
  SELECT *, row_number() OVER (PARTITION BY customer_id, account_id ORDER BY {_duck_desc(TXN_BY_ACCOUNT_TIES)}) AS rn
  FROM silver_transactions WHERE customer_id IS NOT NULL AND account_id IS NOT NULL) WHERE rn = 1
""")
TXN_HISTORY_BY_LANDING_SQL = with_layers(f"""
SELECT {TXN_COLUMNS_KEY_FIRST}, landed_at AS valid_from,
       lead(landed_at) OVER (PARTITION BY customer_id ORDER BY landed_at) AS valid_to
FROM (
  SELECT *, row_number() OVER (PARTITION BY customer_id, landed_at ORDER BY {_duck_desc(TXN_BY_LANDING_TIES)}) AS rn
  FROM silver_transactions WHERE customer_id IS NOT NULL AND landed_at IS NOT NULL) WHERE rn = 1
""")
LATEST_CUSTOMER_RECORD_SQL = with_layers(f", {LATEST_RECORD_CTE}\nSELECT * FROM latest")
CUSTOMER_CURRENT_SQL = with_layers(f"""
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY landed_at DESC NULLS LAST,
                               {DUCK_CUSTOMER_TEXT_TIES}) AS rn
  FROM silver_customers WHERE customer_id IS NOT NULL) WHERE rn = 1
""")
_SAME_AS_PREVIOUS = " AND ".join(
    f"{c} IS NOT DISTINCT FROM lag({c}) OVER w" for c in schemas.CUSTOMER_COLUMNS)
CUSTOMER_HISTORY_VERSIONS = f"""
SELECT * EXCLUDE (rn, same_as_previous, has_previous), landed_at AS valid_from,
       lead(landed_at) OVER (PARTITION BY customer_id ORDER BY landed_at) AS valid_to
FROM (
  SELECT *, {_SAME_AS_PREVIOUS} AS same_as_previous, lag(landed_at) OVER w IS NOT NULL AS has_previous
  FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id, landed_at ORDER BY {DUCK_CUSTOMER_TEXT_TIES}) AS rn
    FROM silver_customers WHERE customer_id IS NOT NULL AND landed_at IS NOT NULL)
  WHERE rn = 1
  WINDOW w AS (PARTITION BY customer_id ORDER BY landed_at))
WHERE NOT (has_previous AND same_as_previous)
"""
CUSTOMER_HISTORY_SQL = with_layers(CUSTOMER_HISTORY_VERSIONS)
CUSTOMER_CHANGE_LOG_SQL = with_layers(
    ", versions AS (" + CUSTOMER_HISTORY_VERSIONS + "), pairs AS (SELECT customer_id, valid_from AS changed_at, "
    + ", ".join(f"CAST(lag({c}) OVER w AS VARCHAR) AS old_{c}, CAST({c} AS VARCHAR) AS new_{c}"
                for c in schemas.CUSTOMER_COLUMNS[1:])
    + ", lag(valid_from) OVER w AS previous FROM versions WINDOW w AS (PARTITION BY customer_id ORDER BY valid_from))\n"
    + " UNION ALL ".join(
        f"SELECT customer_id, changed_at, '{c}' AS column_name, old_{c} AS old_value, new_{c} AS new_value FROM pairs "
        f"WHERE previous IS NOT NULL AND old_{c} IS DISTINCT FROM new_{c}" for c in schemas.CUSTOMER_COLUMNS[1:]))
CHANGE_CAPTURE_EXCLUSIONS_SQL = with_layers("""
SELECT 'txn_current_per_customer' AS target, 'null_key' AS reason, count(*) FILTER (WHERE customer_id IS NULL) AS rows
FROM silver_transactions
UNION ALL SELECT 'txn_current_per_customer', 'null_sequence',
       count(*) FILTER (WHERE customer_id IS NOT NULL AND landed_at IS NULL) FROM silver_transactions
UNION ALL SELECT 'txn_history_per_customer', 'null_key', count(*) FILTER (WHERE customer_id IS NULL)
FROM silver_transactions
UNION ALL SELECT 'txn_history_per_customer', 'null_sequence',
       count(*) FILTER (WHERE customer_id IS NOT NULL AND account_id IS NULL) FROM silver_transactions
UNION ALL SELECT 'customer_current', 'null_key', count(*) FILTER (WHERE customer_id IS NULL) FROM silver_customers
UNION ALL SELECT 'customer_current', 'null_sequence',
       count(*) FILTER (WHERE customer_id IS NOT NULL AND landed_at IS NULL) FROM silver_customers
UNION ALL SELECT 'customer_history', 'null_key', count(*) FILTER (WHERE customer_id IS NULL) FROM silver_customers
UNION ALL SELECT 'customer_history', 'null_sequence',
       count(*) FILTER (WHERE customer_id IS NOT NULL AND landed_at IS NULL) FROM silver_customers
""")
CUSTOMER_AGE_BANDS_SQL = with_layers(f", {LATEST_RECORD_CTE}\n" + """
SELECT CASE WHEN customer_age < 25 THEN 'under 25' WHEN customer_age < 35 THEN '25-34'
            WHEN customer_age < 45 THEN '35-44' WHEN customer_age < 55 THEN '45-54'
            WHEN customer_age < 65 THEN '55-64' ELSE '65+' END AS age_band,
       gender, count(*) AS customers, CAST(avg(tenure_days) AS DOUBLE) AS avg_tenure_days
FROM latest WHERE customer_age IS NOT NULL AND dob_out_of_range = false
GROUP BY ALL
""")
