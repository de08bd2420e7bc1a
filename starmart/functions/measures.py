"""Reusable measures: named aggregates evaluated under any grouping.

A measure is a Column expression over the base aggregates of
``plans.star.totals`` (S, P, Q, SH, D, N, C). ``evaluate`` computes the base
aggregates once for the requested grouping and then every requested
measure from them, so a scorecard of many measures is one aggregation.

Guarded ratios use div0: 0 when the divisor is zero or NULL, NULL when only
the numerator is NULL. Values are exact decimals; callers round as the last
step. ``sales_performance`` compares a group's sales with the sales of all
categories under the same other filters and groupings.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, functions as F

from starmart.functions.numeric import div0, rounded

# Inclusive lower bounds of the margin bands, in percent.
MARGIN_HIGH = 15
MARGIN_MEDIUM = 10


@dataclass(frozen=True)
class Measure:
    """A named measure: its expression, output type and whether it needs C."""

    build: Callable[[list[str]], Column]
    places: int | None = 2  # rounding places of the output; None for labels and counts
    precision: int = 12
    customers: bool = False


def _margin_pct(by: list[str]) -> Column:
    return div0(F.col("P") * 100, F.col("S"))


def _sales_of_all(by: list[str]) -> Column:
    # Sales with the category filter removed (see ``ALL_SALES``), 0 when there are none.
    return F.coalesce(F.col(ALL_SALES), F.lit(0))


# Column holding sales with the category filter removed, supplied by the evaluator.
ALL_SALES = "_all_sales"
# The attribute whose filter the sales-performance comparison removes.
PERFORMANCE_ATTRIBUTE = "category"


MEASURES: dict[str, Measure] = {
    "total_sales": Measure(lambda by: F.col("S"), 2, 20),
    "total_profit": Measure(lambda by: F.col("P"), 2, 20),
    "profit_margin_pct": Measure(_margin_pct),
    "total_transactions": Measure(lambda by: F.col("N"), None),
    "avg_transaction": Measure(lambda by: div0(F.col("S"), F.col("N"))),
    "total_quantity": Measure(lambda by: F.col("Q"), 2, 20),
    "customer_count": Measure(lambda by: F.col("C"), None, customers=True),
    "sales_per_customer": Measure(lambda by: div0(F.col("S"), F.col("C")), customers=True),
    "avg_profit_per_transaction": Measure(lambda by: div0(F.col("P"), F.col("N"))),
    "discount_rate_pct": Measure(lambda by: div0(F.col("D") * 100, F.col("N"))),
    "total_shipping_cost": Measure(lambda by: F.col("SH"), 2, 20),
    "shipping_cost_pct": Measure(lambda by: div0(F.col("SH") * 100, F.col("S"))),
    "margin_band": Measure(
        lambda by: F.when(_margin_pct(by) >= MARGIN_HIGH, "High")
        .when(_margin_pct(by) >= MARGIN_MEDIUM, "Medium")
        .otherwise("Low"),
        None,
    ),
    "sales_performance": Measure(
        lambda by: F.when(F.coalesce(F.col("S"), F.lit(0)) > _sales_of_all(by), "Above Average").otherwise(
            "Below Average"
        ),
        None,
    ),
}

# The category scorecard's measures, in column order.
SCORECARD = [
    "total_sales", "total_profit", "profit_margin_pct", "total_transactions", "avg_transaction",
    "total_quantity", "customer_count", "sales_per_customer", "avg_profit_per_transaction",
    "discount_rate_pct", "total_shipping_cost", "shipping_cost_pct", "margin_band",
    "sales_performance",
]


def needs_customers(names: list[str]) -> bool:
    return any(MEASURES[n].customers for n in names)


def measure_columns(names: list[str], by: list[str]) -> list[Column]:
    """Output columns of ``names`` over base aggregates grouped by ``by``."""
    cols = []
    for n in names:
        m = MEASURES[n]
        value = m.build(by)
        cols.append((rounded(value, m.places, m.precision) if m.places is not None else value).alias(n))
    return cols


def apply_measures(base: DataFrame, names: list[str], by: list[str]) -> DataFrame:
    """``by`` columns and the measures ``names`` from grouped base aggregates."""
    return base.select(*by, *measure_columns(names, by))
