"""Classify extract rows for the fact load and convert their fields.

Every extract row gets exactly one outcome, first match wins:

- ``missing_required``: customer_id, product_id, city, order_date or
  ship_date is NULL;
- ``quarantined``: a date is not a real month/day/yyyy date, or a non-NULL
  measure is not a plain decimal fitting its column after rounding;
- ``outside_calendar``: a date lies outside the calendar;
- ``no_location``: state or country is NULL (the location exists in the
  dimension but plain equality never matches it);
- ``loaded``: the row becomes a fact.

All of it is column expressions over one scan, so the classification runs
inside whole-stage code generation with no shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, functions as F

from starmart.functions.parsing import to_date_mdy, to_decimal
from starmart.schemas import MEASURE_TYPES, REQUIRED_COLUMNS

CALENDAR_START = dt.date(2011, 1, 1)
CALENDAR_END = dt.date(2014, 12, 31)

OUTCOMES = ["missing_required", "quarantined", "outside_calendar", "no_location", "loaded"]


def _any(conds: list[Column]) -> Column:
    out = F.lit(False)
    for c in conds:
        out = out | c
    return out


def bad_date(text: Column) -> Column:
    """Present text that is not a month/day/yyyy date."""
    return text.isNotNull() & to_date_mdy(text).isNull()


def bad_number(text: Column, precision: int, scale: int) -> Column:
    """Present text that is not a plain decimal fitting decimal(precision, scale)."""
    return text.isNotNull() & to_decimal(text, precision, scale).isNull()


def classify(
    extract: DataFrame,
    start: dt.date = CALENDAR_START,
    end: dt.date = CALENDAR_END,
) -> DataFrame:
    """Add typed columns and the load outcome to extract rows.

    Adds ``order_day`` and ``ship_day`` (dates), ``v_<measure>`` for each
    measure (decimals), ``outcome`` and ``reason`` (``bad_date`` or
    ``bad_number`` for quarantined rows, else NULL).
    """
    od = to_date_mdy(F.col("order_date"))
    sd = to_date_mdy(F.col("ship_date"))
    typed = extract.withColumns(
        {"order_day": od, "ship_day": sd}
        | {f"v_{m}": to_decimal(F.col(m), p, s) for m, (p, s) in MEASURE_TYPES.items()}
    )
    missing = _any([F.col(c).isNull() for c in REQUIRED_COLUMNS])
    dates_bad = F.col("order_day").isNull() | F.col("ship_day").isNull()
    numbers_bad = _any([F.col(m).isNotNull() & F.col(f"v_{m}").isNull() for m in MEASURE_TYPES])
    lo, hi = F.lit(start), F.lit(end)
    outside = _any([
        F.col("order_day") < lo, F.col("order_day") > hi,
        F.col("ship_day") < lo, F.col("ship_day") > hi,
    ])
    no_location = F.col("state").isNull() | F.col("country").isNull()
    outcome = (
        F.when(missing, "missing_required")
        .when(dates_bad | numbers_bad, "quarantined")
        .when(outside, "outside_calendar")
        .when(no_location, "no_location")
        .otherwise("loaded")
    )
    reason = F.when(~missing & dates_bad, "bad_date").when(~missing & numbers_bad, "bad_number")
    return typed.withColumns({"outcome": outcome, "reason": reason})


def loaded_facts(classified: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Loaded rows with natural keys, typed measures and dates (and the ``keep`` columns)."""
    return classified.where(F.col("outcome") == "loaded").select(
        *(keep or []),
        "customer_id", "product_id", "city", "state", "country", "order_id",
        F.col("order_day").alias("order_date"),
        F.col("ship_day").alias("ship_date"),
        *[F.col(f"v_{m}").alias(m) for m in MEASURE_TYPES],
    )


def outcome_counts(classified: DataFrame) -> DataFrame:
    """One row per outcome (all five, zero included) with its row count."""
    spark = classified.sparkSession
    names = spark.createDataFrame([(o, i) for i, o in enumerate(OUTCOMES)], "outcome string, _ord int")
    counts = classified.groupBy("outcome").agg(F.count(F.lit(1)).alias("row_count"))
    return (
        F.broadcast(names)
        .join(counts, "outcome", "left")
        .select("outcome", F.coalesce("row_count", F.lit(0)).cast("long").alias("row_count"), "_ord")
        .orderBy("_ord")
        .drop("_ord")
    )


def outcomes_by_file(classified: DataFrame) -> DataFrame:
    """Per extract file: rows read and rows per load outcome, to find the deliveries that lose rows.

    The outcome list is fixed, so the pivot needs no extra pass to find its values.
    """
    counts = classified.groupBy("extract_file").pivot("outcome", OUTCOMES).agg(F.count(F.lit(1)))
    return counts.select(
        "extract_file",
        sum((F.coalesce(F.col(o), F.lit(0)) for o in OUTCOMES), F.lit(0)).cast("long").alias("rows_read"),
        *[F.coalesce(F.col(o), F.lit(0)).cast("long").alias(o) for o in OUTCOMES],
    ).orderBy("extract_file")
