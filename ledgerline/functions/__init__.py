"""Column expressions used by the cleaning and reporting jobs.

Everything here is a built-in Spark expression, so it stays inside whole-stage
code generation and runs the same on batch and streaming frames.
"""

from ledgerline.functions.cleaning import (
    age_in_years,
    as_text,
    days_between,
    digits_key,
    email_is_valid,
    money,
    recode,
    strict_date,
    strict_email_flag,
    trim_spaces,
    uk_mobile,
    utc_date,
)

__all__ = [
    "age_in_years", "as_text", "days_between", "digits_key", "email_is_valid", "money",
    "recode", "strict_date", "strict_email_flag", "trim_spaces", "uk_mobile", "utc_date",
]
