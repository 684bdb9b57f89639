"""The risk that a customer makes no transaction in the coming half-year, learned from the half-year before."""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.plans.silver import silver_transactions_batch

CUT_OFF = dt.date(2025, 7, 1)
HORIZON_MONTHS = 6
# Windows, in days before the cut-off, in which activity is counted.
WINDOWS = [30, 90, 180, 365]
FEATURES = ["idle_days", "log_idle_days", "tenure_days", "log_txn_count", "log_per_month",
            *[f"log_last_{days}" for days in WINDOWS]]


def activity_before(txns: DataFrame, cut_off: dt.date) -> DataFrame:
    """Per customer, features of the transactions dated before ``cut_off``."""
    idle = F.datediff(F.lit(cut_off), F.col("txn_date"))
    counts = txns.where(F.col("customer_id").isNotNull() & (F.col("txn_date") < F.lit(cut_off))).groupBy("customer_id").agg(
        F.min(idle).alias("idle_days"), F.max(idle).alias("tenure_days"), F.count("*").alias("txn_count"),
        *[F.count_if(idle <= days).alias(f"last_{days}") for days in WINDOWS])
    return counts.withColumns({
        "log_idle_days": F.log1p("idle_days"), "log_txn_count": F.log1p("txn_count"),
        "log_per_month": F.log1p(F.col("txn_count") * 30 / (F.col("tenure_days") + 1)),
        **{f"log_last_{days}": F.log1p(f"last_{days}") for days in WINDOWS}})


def dormancy_scores(silver_txns: DataFrame, cut_off: dt.date = CUT_OFF) -> DataFrame:
    """Each customer's estimated chance of no transaction in the half-year from ``cut_off``.

    Only rows that landed before the cut-off are read. A logistic regression is
    fitted to all customers as they were half a year earlier, with the time since
    as the outcome, and then applied to them as they are at the cut-off. Without
    any earlier activity to learn from, every chance is one half.
    """
    known = silver_txns.where(F.col("landed_at") < F.lit(f"{cut_off} 00:00:00").cast("timestamp"))
    start = F.add_months(F.lit(cut_off), -HORIZON_MONTHS)
    earlier = cut_off.replace(month=cut_off.month - HORIZON_MONTHS) if cut_off.month > HORIZON_MONTHS else cut_off.replace(
        year=cut_off.year - 1, month=cut_off.month + 12 - HORIZON_MONTHS)
    active = known.where((F.col("txn_date") >= start) & (F.col("txn_date") < F.lit(cut_off))).select("customer_id").distinct()
    past = activity_before(known, earlier).join(active.withColumn("active", F.lit(1)), "customer_id", "left").withColumn(
        "dormant", F.col("active").isNull().cast("double"))
    now = activity_before(known, cut_off)
    if past.isEmpty():
        return now.select("customer_id", F.lit(0.5).alias("dormancy_probability"))
    model = Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True),
        LogisticRegression(labelCol="dormant", regParam=0.001),
    ]).fit(past)
    return model.transform(now).select("customer_id", vector_to_array("probability")[1].alias("dormancy_probability"))


def dormancy_risk_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every customer's risk of making no transaction in the second half of 2025, as known on 1 July 2025."""
    return dormancy_scores(silver_transactions_batch(spark, folder))
