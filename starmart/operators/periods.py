"""Period comparison over monthly totals.

Comparisons shift dates, not rows: the month before 2011-03 is 2011-02
even when 2011-02 has no sales, so a plain ``lag`` over months with sales
would be wrong after a gap. Monthly totals are joined to a gap-free month
list and to themselves shifted by whole months. All of it runs on one row
per month, bounded by the calendar, after the facts are aggregated.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, functions as F

from starmart.operators.matching import join_same


def month_spine(groups: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Each row of ``groups`` once per calendar month from ``start`` to ``end``, with month_start (date)."""
    first = dt.date(start.year, start.month, 1)
    last = dt.date(end.year, end.month, 1)
    return groups.select(
        "*", F.explode(F.sequence(F.lit(first), F.lit(last), F.expr("interval 1 month"))).alias("month_start")
    )


def compare_months(
    spine: DataFrame, monthly: DataFrame, months_back: int, prefix: str, by: Sequence[str] = ()
) -> DataFrame:
    """Attach to ``spine`` the totals of the same ``by`` group ``months_back`` months earlier.

    ``monthly`` has month_start, S (sales) and N (rows); the attached
    columns are ``<prefix>_S`` and ``<prefix>_N`` (NULL when that month has
    no facts).
    """
    shifted = monthly.select(
        *by,
        F.add_months("month_start", months_back).alias("month_start"),
        F.col("S").alias(f"{prefix}_S"),
        F.col("N").alias(f"{prefix}_N"),
    )
    return join_same(spine, shifted, [*by, "month_start"], "left")


def growth_pct(current_s: str, current_n: str, prior_s: str, prior_n: str):
    """Growth of the current period over the prior one, in percent.

    NULL when neither period has facts; 0 when the prior period has no
    facts or zero sales; otherwise (S - S') / S' * 100 with S = 0 for a
    current period without facts.
    """
    has_now = F.coalesce(F.col(current_n), F.lit(0)) > 0
    has_before = F.coalesce(F.col(prior_n), F.lit(0)) > 0
    now = F.when(has_now, F.col(current_s)).otherwise(F.lit(0))
    before = F.col(prior_s)
    return (
        F.when(~has_now & ~has_before, F.lit(None))
        .when(~has_before | before.isNull() | (before == 0), F.lit(0))
        .otherwise(F.try_divide((now - before) * 100, before))
    )


def year_to_date(s: str, by: Sequence[str] = ()):
    """Running sum of ``s`` from January through the current month of its year, per ``by`` group."""
    w = Window.partitionBy(*by, F.year("month_start")).orderBy("month_start").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return F.sum(s).over(w)
