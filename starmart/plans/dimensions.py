"""The four dimensions of the star.

Entity dimensions come from every extract row that has the natural key,
whether or not the row becomes a fact. They are rebuilt whole on each
refresh. The calendar is generated from its bounds.

- customer: one row per distinct (customer_id, customer_name, segment);
  an id on two rows is a conflict that fails a refresh.
- product: one row per product_id, with name, category and sub-category
  taken together from its row with the lowest product_name, then category,
  then sub-category (binary order, NULLs last).
- location: one row per (city, state, country), NULLs equal, with region
  and market from the row with the lowest region, then market.
- time: one row per calendar day.

Surrogate keys are added by ``plans.facts.keyed_dimensions``, numbering each
dimension 1..n in natural-key order with ``operators.keys``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, functions as F

from starmart.functions.parsing import date_key
from starmart.operators.best_row import best_row
from starmart.plans.load import CALENDAR_END, CALENDAR_START


def customer_rows(extract: DataFrame) -> DataFrame:
    """Distinct (customer_id, customer_name, segment) with a customer id."""
    return (
        extract.where(F.col("customer_id").isNotNull())
        .select("customer_id", "customer_name", "segment")
        .distinct()
    )


def product_rows(extract: DataFrame) -> DataFrame:
    """One row per product id with the attributes of its lowest product name."""
    return best_row(
        extract.where(F.col("product_id").isNotNull()),
        ["product_id"],
        ["product_name", "category", "sub_category"],
        dedupe=True,
    )


def location_rows(extract: DataFrame) -> DataFrame:
    """One row per (city, state, country) with a city, with its lowest region and market."""
    return best_row(
        extract.where(F.col("city").isNotNull()),
        ["city", "state", "country"],
        ["region", "market"],
        dedupe=True,
    )


def customer_lookup(customers: DataFrame) -> DataFrame:
    """One row per customer id: the variant that numbers first.

    Equals the dimension when ids are unique; when an id has conflicting
    variants the lookup still resolves each fact to exactly one customer.
    """
    return best_row(customers, ["customer_id"], ["customer_name", "segment"])


def dim_time(
    spark: SparkSession,
    start: dt.date = CALENDAR_START,
    end: dt.date = CALENDAR_END,
) -> DataFrame:
    """One row per day from ``start`` to ``end``, both included.

    Calendar year and quarter, ISO week, day of week with Sunday = 1, full
    English month and day names, weekend = Saturday or Sunday.
    """
    days = spark.range(1).select(
        F.explode(F.sequence(F.lit(start), F.lit(end), F.expr("interval 1 day"))).alias("full_date")
    )
    d = F.col("full_date")
    return days.select(
        date_key(d).alias("date_key"),
        d,
        F.year(d).alias("year"),
        F.quarter(d).alias("quarter"),
        F.month(d).alias("month"),
        F.date_format(d, "MMMM").alias("month_name"),
        F.weekofyear(d).alias("week_of_year"),
        F.dayofmonth(d).alias("day_of_month"),
        F.dayofweek(d).alias("day_of_week"),
        F.date_format(d, "EEEE").alias("day_name"),
        F.when(F.dayofweek(d).isin(1, 7), "Y").otherwise("N").alias("is_weekend"),
    )
