"""Small column helpers shared by the SQL-only operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, functions as F

# Words are runs of anything but ASCII white space.
SPACES = r"[\x20\x09-\x0D]+"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row, however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def words(text: Column) -> Column:
    """The words of ``text``, in order; null text has none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACES), "")


def total(numbers: Column) -> Column:
    """Sum of an array of integers, 0 when empty."""
    return F.aggregate(numbers, F.lit(0).cast("long"), lambda a, x: a + x)


def with_computed(rows: DataFrame, **values: Column) -> DataFrame:
    """``rows`` with the given columns, each computed exactly once per row.

    Columns of the same names are replaced. Unlike ``withColumns``, later
    selections cannot pull a costly expression up and repeat it.
    """
    kept = [F.col(f"`{c}`") for c in rows.columns if c.lower() not in {v.lower() for v in values}]
    return rows.select(*kept, F.inline(F.array(F.struct(*[v.alias(k) for k, v in values.items()]))))
