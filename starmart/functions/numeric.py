"""Exact decimal arithmetic for reports and measures.

Means and ratios are computed as ``sum / count`` on decimals (never through
``avg``, whose intermediate scale can misround ties) and rounded half away
from zero from the exact value as the last step.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F
from pyspark.sql.types import DecimalType


def resum(amount: str) -> Column:
    """The sum of sums of money, in the type of the parts.

    A second sum would widen the decimal further, and a quotient of wider
    decimals keeps fewer places before the final rounding.
    """
    return F.sum(amount).cast(DecimalType(20, 2))


def exact_ratio(numerator: Column, denominator: Column, places: int, precision: int = 12) -> Column:
    """numerator / denominator rounded half away from zero once, from the exact value; NULL on a zero or NULL denominator.

    Both must be whole numbers of at most 37 digits together with ``places``
    more; scale amounts of money to cents first. A decimal quotient keeps few
    places of its own, so rounding it would be a second rounding.
    """
    n, d = numerator.cast(DecimalType(38, 0)), F.nullif(denominator.cast(DecimalType(38, 0)), F.lit(0))
    doubled = (F.abs(n) * F.lit(2 * 10 ** places) + F.abs(d)).cast(DecimalType(38, 0))
    whole = (2 * F.abs(d)).cast(DecimalType(38, 0))
    # Without its remainder, the dividend divides exactly.
    quotient = ((doubled - doubled % whole) / whole).cast(DecimalType(38 - places, 0))
    return (F.sign(n).cast("int") * F.sign(d).cast("int") * quotient * F.lit(10 ** -places).cast(DecimalType(places + 1, places))).cast(DecimalType(precision, places))


def cents(amount: Column) -> Column:
    """An amount with two places as a whole number."""
    return (amount * 100).cast(DecimalType(28, 0))


def ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator, NULL when the denominator is zero or NULL."""
    return F.try_divide(numerator, denominator)


def div0(numerator: Column, denominator: Column) -> Column:
    """0 when the denominator is zero or NULL, else numerator / denominator.

    A NULL numerator over a nonzero denominator stays NULL.
    """
    return F.when(denominator.isNull() | (denominator == 0), F.lit(0)).otherwise(
        F.try_divide(numerator, denominator)
    )


def percent(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator * 100, NULL on a zero or NULL denominator.

    Multiplies first so the decimal quotient keeps its precision.
    """
    return ratio(numerator * F.lit(100), denominator)


def rounded(value: Column, places: int, precision: int = 12) -> Column:
    """Round half away from zero to ``places`` and type as decimal(precision, places)."""
    return F.round(value, places).cast(DecimalType(precision, places))


def scaled(value: Column, divisor: int, places: int, precision: int = 20) -> Column:
    """value / divisor rounded to ``places`` (for thousands or millions)."""
    return rounded(value / F.lit(divisor), places, precision)
