"""Text-to-value conversion of extract fields, strict and JVM-side.

A number is accepted only as a plain decimal (optional minus, digits, at most
one point) that fits its column after rounding half away from zero. A date is
accepted only as a real calendar date written month/day/four-digit year with
one or two digits for month and day. Anything else converts to NULL, so the
caller can tell "missing" (text NULL) from "unconvertible" (text present,
value NULL).
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F
from pyspark.sql.types import DecimalType

PLAIN_DECIMAL = r"^-?([0-9]+\.?[0-9]*|\.[0-9]+)\z"
MONTH_DAY_YEAR = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\z"


def to_decimal(text: Column, precision: int, scale: int) -> Column:
    """Plain decimal text rounded half away from zero to ``scale`` places.

    NULL when the text is NULL, is not a plain decimal, or does not fit
    ``decimal(precision, scale)`` after rounding.
    """
    return F.when(text.rlike(PLAIN_DECIMAL), text.try_cast(DecimalType(precision, scale)))


def to_date_mdy(text: Column) -> Column:
    """A month/day/yyyy date, or NULL when the text is not one."""
    return F.when(text.rlike(MONTH_DAY_YEAR), F.try_to_date(text, "M/d/yyyy"))


def date_key(date: Column) -> Column:
    """yyyyMMdd integer key of a date."""
    return (F.year(date) * 10000 + F.month(date) * 100 + F.dayofmonth(date)).cast("int")


def month_label(date: Column) -> Column:
    """'yyyy-MM' label of a date."""
    return F.date_format(date, "yyyy-MM")
