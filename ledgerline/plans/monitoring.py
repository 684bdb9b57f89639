"""Watching accounts: debits far above a customer's habit, and alerts when a balance falls below zero."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline import schemas
from ledgerline.plans.silver import silver_transactions_batch, with_layers
from ledgerline.plans.streams import silver_transaction_stream
from ledgerline.session import run_folder
from ledgerline.sources import sinks
from ledgerline.streaming.ingest import run_batches
from ledgerline.streaming.keyed import KeyedTable

HISTORY_DAYS = 365
MIN_HISTORY = 10
TIMES_USUAL = 20

# Amounts of at least 4**n and under 4**(n + 1) cents have magnitude n; decimal(10,2) has 17 magnitudes.
MAGNITUDES = 17


def _magnitude(amount: Column) -> Column:
    cents = (amount * 100).cast("long")
    return F.floor((F.length(F.bin(cents)) - 1) / 2).cast("int")


def _usual_magnitudes(debits: DataFrame) -> DataFrame:
    """Customers' days with a debit that may be unusual: the history's size, and the magnitude of its median.

    Debits are counted per customer, day and magnitude first, so a customer's history is at most one row a day,
    however many transactions it stands for. ``nth`` is the median's place among the amounts of its magnitude.
    """
    columns = [f"up_to_{n}" for n in range(MAGNITUDES)]
    daily = debits.withColumn("magnitude", _magnitude(F.col("txn_amount"))).groupBy("customer_id", "txn_date").agg(
        F.max("txn_amount").alias("largest"),
        *[F.count_if(F.col("magnitude") <= n).alias(name) for n, name in enumerate(columns)])
    days = Window.partitionBy("customer_id").orderBy(F.unix_date("txn_date"))
    before = days.rangeBetween(Window.unboundedPreceding, -1)
    too_old = days.rangeBetween(Window.unboundedPreceding, -HISTORY_DAYS - 1)
    all_before, all_too_old = (F.array(*[F.coalesce(F.sum(name).over(frame), F.lit(0)) for name in columns])
                               for frame in (before, too_old))
    history = daily.select("customer_id", "txn_date", "largest", all_before.alias("all"), all_too_old.alias("old")).select(
        "customer_id", "txn_date", "largest", F.zip_with("all", "old", lambda a, b: a - b).alias("up_to"))
    half = F.ceil(F.col("history_count") / 2)
    return history.withColumn("history_count", F.element_at("up_to", -1)).where(
        F.col("history_count") >= MIN_HISTORY).withColumn(
        "magnitude", F.size(F.filter("up_to", lambda count: count < half))).withColumn(
        "nth", half - F.when(F.col("magnitude") == 0, 0).otherwise(F.get("up_to", F.col("magnitude") - 1))).where(
        F.col("largest") * 100 > F.pow(F.lit(4), "magnitude") * TIMES_USUAL).drop("up_to", "largest")


def unusual_debits_frame(silver_txns: DataFrame) -> DataFrame:
    """Debits of more than ``TIMES_USUAL`` times the median of the customer's debits in the year before.

    Rows equal in all business columns count once, so re-deliveries change nothing, and debits of the same day are not
    part of the history. A first pass over counts by magnitude leaves the few days that may hold such a debit. Only for
    those are the amounts around the median read, month by month, so that no task holds a customer's whole history.
    """
    debits = silver_txns.where(
        F.col("customer_id").isNotNull() & F.col("txn_date").isNotNull() & (F.col("txn_type") == "DEBIT")
        & (F.col("txn_amount") > 0)).select(*schemas.TXN_COLUMNS).distinct()
    suspects = _usual_magnitudes(debits)
    months = F.expr(f"sequence(trunc(txn_date - {HISTORY_DAYS}, 'month'), trunc(txn_date - 1, 'month'), INTERVAL 1 MONTH)")
    amounts = debits.groupBy("customer_id", F.col("txn_date").alias("day"), "txn_amount").agg(
        F.count("*").alias("n")).withColumns({"magnitude": _magnitude(F.col("txn_amount")), "month": F.trunc("day", "month")})
    age = F.datediff("txn_date", "day")
    near_median = suspects.withColumn("month", F.explode(months)).join(
        amounts, ["customer_id", "magnitude", "month"]).where(age.between(1, HISTORY_DAYS)).groupBy(
        "customer_id", "txn_date", "history_count", "nth", "txn_amount").agg(F.sum("n").alias("n"))
    rising = Window.partitionBy("customer_id", "txn_date").orderBy("txn_amount")
    usual = near_median.withColumn("place", F.sum("n").over(rising)).where("place >= nth").groupBy(
        "customer_id", "txn_date", "history_count").agg(F.min("txn_amount").alias("usual_amount"))
    return debits.join(usual, ["customer_id", "txn_date"]).where(
        F.col("txn_amount") > F.col("usual_amount") * TIMES_USUAL).select(
        "customer_id", "account_id", "txn_id", "txn_date", "txn_amount", "txn_channel", "history_count", "usual_amount")


def unusual_debits(spark: SparkSession, folder: str) -> DataFrame:
    """Debits far above what the same customer usually spends, for fraud review."""
    return unusual_debits_frame(silver_transactions_batch(spark, folder))


# An account's current row is the greatest of these; NULL is the least value.
CURRENT = ["txn_date", "txn_id", "landed_at", "balance"]


def new_overdrafts(landed: DataFrame, known: DataFrame | None) -> DataFrame:
    """Accounts whose current balance falls below zero with one of the landings in ``landed``.

    ``known`` holds each account's current row before them (``account_id``, ``latest``). Rows are first reduced to one
    per account and landing, also before the shuffle.
    """
    steps = landed.groupBy("account_id", "landed_at").agg(F.max(F.struct(*CURRENT)).alias("latest"))
    if known is not None:
        touched = known.join(steps.select("account_id").distinct(), "account_id", "left_semi")
        steps = steps.unionByName(touched.withColumn("landed_at", F.lit(None).cast("timestamp")))
    in_order = Window.partitionBy("account_id").orderBy(F.asc_nulls_first("landed_at"))
    now = steps.withColumn("now", F.max("latest").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
    was_below = F.coalesce(F.col("previous_balance") < 0, F.lit(False))
    return now.withColumn("previous_balance", F.lag("now.balance").over(in_order)).where(
        F.col("landed_at").isNotNull() & (F.col("now.balance") < 0) & ~was_below).select(
        "account_id", "landed_at", "now.balance", F.col("now.txn_date").alias("balance_date"), "previous_balance")


def run_overdraft_alerts(silver_txns: DataFrame, alerts_path: str, state: KeyedTable, checkpoint: str) -> None:
    """Append an alert to ``alerts_path`` each time newly landed rows take an account below zero, then stop.

    ``silver_txns`` is a stream in landing order; the rows of one landing (one file) come in one batch. ``state`` keeps
    every account's current row. A batch writes its alerts to a folder of its own and moves the state on afterwards, so
    a batch replayed after a crash writes the same alerts again in their place, or nothing if the state has moved on.
    """
    def step(batch: DataFrame, epoch: int) -> None:
        if state.has_merged(epoch):
            return
        dated = batch.where(F.col("account_id").isNotNull() & F.col("txn_date").isNotNull())
        sinks.write_batch(new_overdrafts(dated, state.read()), alerts_path, epoch)
        state.merge(dated.groupBy("account_id").agg(F.max(F.struct(*CURRENT)).alias("latest")), lambda current, new: (
            current.unionByName(new).groupBy("account_id").agg(F.max("latest").alias("latest"))), epoch=epoch)

    run_batches(silver_txns, step, checkpoint)


def overdraft_alerts_stream(spark: SparkSession, folder: str) -> DataFrame:
    """One alert each time newly landed transactions take an account's current balance below zero."""
    work = run_folder(spark, "overdraft_alerts")
    state = KeyedTable(spark, f"{work}/state", ["account_id"])
    run_overdraft_alerts(silver_transaction_stream(spark, folder), f"{work}/alerts", state, f"{work}/checkpoint")
    return spark.read.parquet(f"{work}/alerts").drop("batch")


# Reference SQL (DuckDB).
UNUSUAL_DEBITS_SQL = with_layers("""
, debits AS (
  SELECT DISTINCT account_id, customer_id, account_type, balance, txn_id, txn_date, txn_type, txn_amount, txn_channel
  FROM silver_transactions
  WHERE customer_id IS NOT NULL AND txn_date IS NOT NULL AND txn_type = 'DEBIT' AND txn_amount > 0),
days AS (SELECT DISTINCT customer_id, txn_date FROM debits),
usual AS (
  SELECT d.customer_id, d.txn_date, count(*) AS history_count,
         list_sort(list(h.txn_amount))[(count(*) + 1) // 2] AS usual_amount
  FROM days d JOIN debits h ON h.customer_id = d.customer_id AND h.txn_date BETWEEN d.txn_date - 365 AND d.txn_date - 1
  GROUP BY d.customer_id, d.txn_date)
SELECT customer_id, account_id, txn_id, txn_date, txn_amount, txn_channel, history_count, usual_amount
FROM debits JOIN usual USING (customer_id, txn_date) WHERE history_count >= 10 AND txn_amount > 20 * usual_amount
""")
OVERDRAFT_ALERTS_SQL = with_layers("""
, dated AS (SELECT * FROM silver_transactions WHERE account_id IS NOT NULL AND txn_date IS NOT NULL),
landings AS (SELECT DISTINCT account_id, landed_at FROM dated),
current_rows AS (
  SELECT l.account_id, l.landed_at, d.balance, d.txn_date AS balance_date,
         row_number() OVER (PARTITION BY l.account_id, l.landed_at ORDER BY d.txn_date DESC, d.txn_id DESC NULLS LAST,
                            d.landed_at DESC, d.balance DESC NULLS LAST) AS rn
  FROM landings l JOIN dated d ON d.account_id = l.account_id AND d.landed_at <= l.landed_at),
steps AS (
  SELECT account_id, landed_at, balance, balance_date,
         lag(balance) OVER (PARTITION BY account_id ORDER BY landed_at) AS previous_balance
  FROM current_rows WHERE rn = 1)
SELECT account_id, landed_at, balance, balance_date, previous_balance
FROM steps WHERE balance < 0 AND (previous_balance IS NULL OR previous_balance >= 0)
""")
