"""Merge the customers of an extract into a stored customer dimension.

Known customers keep their surrogate keys. For every customer id in the
extract, name and segment come from its row with the latest extracted_at,
ties broken by the greatest (name, segment) in binary order with NULLs
lowest; ids only in the stored dimension keep their stored values. New ids
get keys above the largest stored key. Rows whose values change, and new
rows, carry the run's load_date; unchanged rows keep theirs. Merging the
same extract into the result again changes nothing.

The latest-row pick is a map-side-combined ``max(struct)`` aggregate, so an
account on a third of all lines still ships one partial row per task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, functions as F

from starmart.operators.best_row import best_row
from starmart.operators.keys import assign_keys
from starmart.sources.tables import materialize

DIMENSION_COLUMNS = ["customer_key", "customer_id", "customer_name", "segment", "load_date"]


def latest_customers(extract: DataFrame) -> DataFrame:
    """One row per customer id: name and segment of its latest extract row."""
    return best_row(
        extract.where(F.col("customer_id").isNotNull()),
        ["customer_id"],
        ["extracted_at", "customer_name", "segment"],
        lowest=False,
        dedupe=True,
    ).select("customer_id", "customer_name", "segment")


def upsert_customers(stored: DataFrame, extract: DataFrame, load_date: dt.datetime) -> DataFrame:
    """The merged dimension with an ``action`` per row: inserted, updated or unchanged."""
    stamp = F.lit(load_date).cast("timestamp")
    latest = latest_customers(extract).select(
        "customer_id", F.col("customer_name").alias("_name"), F.col("segment").alias("_segment"),
        F.lit(True).alias("_seen"),
    )
    merged = stored.select(*DIMENSION_COLUMNS).join(latest, "customer_id", "full_outer")
    known = F.col("customer_key").isNotNull()
    seen = F.coalesce(F.col("_seen"), F.lit(False))
    changed = seen & ~(
        F.col("customer_name").eqNullSafe(F.col("_name")) & F.col("segment").eqNullSafe(F.col("_segment"))
    )
    action = F.when(~known, "inserted").when(changed, "updated").otherwise("unchanged")
    rows = merged.select(
        "customer_key",
        "customer_id",
        F.when(seen, F.col("_name")).otherwise(F.col("customer_name")).alias("customer_name"),
        F.when(seen, F.col("_segment")).otherwise(F.col("segment")).alias("segment"),
        "load_date",
        action.alias("action"),
    ).withColumn("load_date", F.when(F.col("action") == "unchanged", F.col("load_date")).otherwise(stamp))
    # Stored once: both the kept rows and the new ids below read the merge.
    rows = materialize(rows, "customer_merge")
    # The largest stored key is one value; new ids are numbered above it.
    top = stored.agg(F.max("customer_key")).first()[0] or 0
    new = assign_keys(
        rows.where(F.col("action") == "inserted").drop("customer_key"), ["customer_id"], "customer_key", offset=top
    )
    old = rows.where(F.col("action") != "inserted")
    return old.unionByName(new).select(*DIMENSION_COLUMNS, "action")
