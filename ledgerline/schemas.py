"""Column lists, landing schemas, allowed values and table comments.

These are the business constants of the banking feeds; every job takes them from
here so that bronze, silver, reports and tests agree.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 13 business columns of a customer record, in feed order.
CUSTOMER_COLUMNS = [
    "customer_id", "name", "dob", "gender", "city", "join_date", "status", "email",
    "phone_number", "preferred_channel", "occupation", "income_range", "risk_segment",
]

# The 9 business columns of an account transaction, in feed order, with landing types.
TXN_TYPES = {
    "account_id": T.LongType(),
    "customer_id": T.LongType(),
    "account_type": T.StringType(),
    "balance": T.DoubleType(),
    "txn_id": T.LongType(),
    "txn_date": T.StringType(),
    "txn_type": T.StringType(),
    "txn_amount": T.DoubleType(),
    "txn_channel": T.StringType(),
}
TXN_COLUMNS = list(TXN_TYPES)

# Fixed CSV schemas of the two landed feeds; CSV binds them by position.
CUSTOMER_LANDING_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in CUSTOMER_COLUMNS])
TXN_LANDING_SCHEMA = T.StructType([T.StructField(c, t, True) for c, t in TXN_TYPES.items()])

# The customer number of a landed row, as the bronze layer reads it: ASCII digits with optional spaces around.
CUSTOMER_KEY_SQL = r"CASE WHEN rows.customer_id RLIKE r'^ *[0-9]+ *\z' THEN try_cast(trim(rows.customer_id) AS BIGINT) END"

# Feed file bookkeeping columns carried next to the business columns.
SOURCE_FILE = "source_file"
LANDED_AT = "landed_at"

# Customer text columns trimmed in bronze (every business column but the key and dates).
CUSTOMER_TRIMMED = [
    "name", "gender", "city", "status", "email", "phone_number",
    "preferred_channel", "occupation", "income_range", "risk_segment",
]
# Transaction text columns trimmed in bronze.
TXN_TRIMMED = ["account_type", "txn_date", "txn_type", "txn_channel"]

# Allowed values of the silver customer domain filters, compared in lower case.
ALLOWED_CHANNELS = ["mobile", "online", "atm", "branch"]
ALLOWED_INCOME_RANGES = ["low", "medium", "high", "veryhigh"]
ALLOWED_RISK_SEGMENTS = ["low", "medium", "high"]
DOMAIN_FILTERS = [
    ("preferred_channel", ALLOWED_CHANNELS),
    ("income_range", ALLOWED_INCOME_RANGES),
    ("risk_segment", ALLOWED_RISK_SEGMENTS),
]

# Gender codes recoded in silver; any other value passes through unchanged.
GENDER_CODES = {"M": "Male", "F": "Female", "X": "Cross"}
# Status text that stands for an unknown status.
STATUS_SENTINEL = ("null", "unknown")
# Customer columns upper-cased in silver.
CUSTOMER_UPPERCASED = ["name", "occupation", "city", "income_range", "risk_segment", "preferred_channel"]
# A valid phone number once punctuation is removed: a UK mobile, 447 then nine digits.
UK_MOBILE_PATTERN = r"^447[0-9]{9}$"

# Transaction columns upper-cased in silver, and the transaction-type typo repairs.
TXN_UPPERCASED = ["txn_channel", "txn_type", "account_type"]
TXN_TYPE_REPAIRS = {"DEBITT": "DEBIT", "CREDIIT": "CREDIT"}
# Channels served in person; every other channel, NULL included, counts as online.
WALK_IN_CHANNELS = ["ATM", "BRANCH"]
WALK_IN, ONLINE = "Walk-In", "Online"

# Email format of the user report: local part, '@', domain, '.', two or more letters.
# Anchored with \z so that a trailing line break does not pass.
EMAIL_PATTERN = r"^[a-zA-Z0-9._%+-]+@[a-zA-Z0-9.-]+\.[a-zA-Z]{2,}\z"
# Strict lower-case '.com' address rule of the strict bronze load.
STRICT_EMAIL_PATTERN = r"^[a-z0-9._]+@[a-z]+\.com\z"

# Earliest plausible birth date.
EARLIEST_DOB = "1900-01-01"

# Table comments of the published tables.
COMMENT_LANDING_CUSTOMERS = "landing customers data"
COMMENT_LANDING_TRANSACTIONS = "landing transactions of the customers"
COMMENT_BRONZE_CUSTOMERS = "taking data from landing and cleaning the data in bronze layer"
COMMENT_BRONZE_TRANSACTIONS = "loading data from landing to bronze"
COMMENT_SILVER_CUSTOMERS = "taking data from bronze to silver"
