"""The users table projection and its email quality report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions import email_is_valid
from ledgerline.plans.common import publish
from ledgerline.sources.tables import USERS, read_table

USER_COLUMNS = ["user_id", "email", "name", "user_type"]
REPORT_TABLE = "sample_aggregation_users"


def users_projection_frame(users: DataFrame) -> DataFrame:
    """The four user columns the email report needs."""
    return users.select(*USER_COLUMNS)


def email_report_frame(projection: DataFrame) -> DataFrame:
    """Users (non-NULL user_id) and well-formed emails (any row) per user type."""
    return projection.groupBy("user_type").agg(
        F.count("user_id").alias("total_count"),
        F.count_if(email_is_valid("email")).alias("count_valid_emails"),
    )


def users_projection(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the users projection table."""
    return publish(spark, users_projection_frame(read_table(spark, folder, USERS)), "sample_users")


def user_email_report(spark: SparkSession, folder: str) -> DataFrame:
    """Publish users and well-formed emails per user type."""
    report = email_report_frame(users_projection_frame(read_table(spark, folder, USERS)))
    return publish(spark, report, REPORT_TABLE)


def email_report_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the email report, then query the published table with SQL."""
    user_email_report(spark, folder)
    return spark.sql(f"SELECT * FROM {REPORT_TABLE}")


def invalid_user_emails(spark: SparkSession, folder: str) -> DataFrame:
    """Users whose email fails the format check (NULL emails included)."""
    projection = users_projection_frame(read_table(spark, folder, USERS))
    return projection.where(~email_is_valid("email")).select("user_id", "email", "user_type")


# Reference SQL (DuckDB) over the users table.
DUCK_VALID_EMAIL = "coalesce(regexp_full_match(email, '[a-zA-Z0-9._%+-]+@[a-zA-Z0-9.-]+\\.[a-zA-Z]{2,}'), false)"
USERS_PROJECTION_SQL = "SELECT user_id, email, name, user_type FROM app_users"
USER_EMAIL_REPORT_SQL = f"""
SELECT user_type, count(user_id) AS total_count, count(*) FILTER (WHERE {DUCK_VALID_EMAIL}) AS count_valid_emails
FROM app_users GROUP BY user_type
"""
INVALID_USER_EMAILS_SQL = f"SELECT user_id, email, user_type FROM app_users WHERE NOT {DUCK_VALID_EMAIL}"
