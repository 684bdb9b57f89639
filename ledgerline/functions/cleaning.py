"""Value cleaning and validation as Spark column expressions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline import schemas

DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
KEY_TEXT = r"^ *[0-9]+ *\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c: str | Column) -> Column:
    """Strip leading and trailing U+0020 spaces; tabs and line breaks stay."""
    return F.trim(_col(c))


def digits_key(c: str | Column) -> Column:
    """Integer value of a key written as ASCII digits with optional surrounding spaces.

    Leading zeros are allowed. Anything else (text, signs, inner spaces, a value
    beyond the bigint range) gives NULL.
    """
    c = _col(c)
    return F.when(c.rlike(KEY_TEXT), F.trim(c).try_cast(T.LongType()))


def strict_date(c: str | Column) -> Column:
    """A date only when the text is exactly ``yyyy-MM-dd`` and names a real day."""
    c = _col(c)
    return F.when(c.rlike(DATE_TEXT), c.try_cast(T.DateType()))


def money(c: str | Column) -> Column:
    """decimal(10,2) of a double or text amount, rounded half away from zero.

    NaN, infinity and values of 10^8 or more in magnitude after rounding give NULL.
    """
    return _col(c).try_cast(T.DecimalType(10, 2))


def recode(c: str | Column, mapping: dict[str, str]) -> Column:
    """Replace exact values by their mapping; every other value, NULL included, passes."""
    c = _col(c)
    out = None
    for source, target in mapping.items():
        out = (F.when(c == source, F.lit(target)) if out is None else out.when(c == source, F.lit(target)))
    return c if out is None else out.otherwise(c)


def uk_mobile(c: str | Column) -> Column:
    """Digits of a phone number, kept only when they form a UK mobile number."""
    digits = F.regexp_replace(_col(c), r"[^0-9]", "")
    return F.when(digits.rlike(schemas.UK_MOBILE_PATTERN), digits)


def email_is_valid(c: str | Column) -> Column:
    """The report's email format check on the value as stored; NULL gives false."""
    return F.coalesce(_col(c).rlike(schemas.EMAIL_PATTERN), F.lit(False))


def strict_email_flag(c: str | Column) -> Column:
    """The strict lower-case '.com' address rule; NULL stays NULL."""
    return _col(c).rlike(schemas.STRICT_EMAIL_PATTERN)


def age_in_years(dob: str | Column, as_of: dt.date) -> Column:
    """Completed years from ``dob`` to ``as_of``; negative for a future date."""
    dob = _col(dob)
    birthday_pending = (F.month(dob) * 100 + F.dayofmonth(dob)) > (as_of.month * 100 + as_of.day)
    return (F.lit(as_of.year) - F.year(dob) - birthday_pending.cast("int")).cast(T.LongType())


def days_between(start: str | Column, as_of: dt.date) -> Column:
    """Days from ``start`` to ``as_of`` as a bigint; negative when start is later."""
    return F.datediff(F.lit(as_of), _col(start)).cast(T.LongType())


def utc_date(ts: str | Column) -> Column:
    """The UTC calendar day of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(ts)) / 86400).cast("int"))


def as_text(c: str | Column) -> Column:
    """Text form of any value for ordering and change reports (dates as yyyy-MM-dd)."""
    return _col(c).cast(T.StringType())
