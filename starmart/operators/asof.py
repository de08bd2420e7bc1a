"""Joining each row with the latest earlier row of another table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, functions as F


def as_of_join(left: DataFrame, right: DataFrame, by: Sequence[str], at: str, since: str, value: str) -> DataFrame:
    """``left`` with ``value`` of the ``right`` row of the same ``by`` that has the highest ``since`` not after ``at``.

    NULL where there is none. Both tables are sorted together, so a row meets
    no other ones than its neighbour, unlike in a join on a range of times.
    All rows of a ``by`` group pass through one task, one at a time; bring
    groups without a bound down to one row per time before.
    """
    kept = [c for c in left.columns if c not in (*by, at)]
    sides = left.select(*by, F.col(at).alias("_at"), F.lit(1).alias("_side"), F.struct(F.lit(0).alias("_"), *kept).alias("_row"), F.lit(None).alias("_value"))
    known = right.where(F.col(since).isNotNull()).select(
        *by, F.col(since).alias("_at"), F.lit(0).alias("_side"), F.lit(None).alias("_row"), F.struct(F.col(value).alias("v")).alias("_value")
    )
    order = Window.partitionBy(*by).orderBy("_at", "_side").rowsBetween(Window.unboundedPreceding, 0)
    latest = sides.unionByName(known).withColumn("_value", F.last("_value", ignorenulls=True).over(order))
    return latest.where("_side = 1").select(*by, F.col("_at").alias(at), *[F.col(f"_row.{c}").alias(c) for c in kept], F.col("_value.v").alias(value))
