"""Distributed surrogate keys: number rows 1..n in a total order.

A window with no partition (``row_number().over(Window.orderBy(...))``)
moves every row into one task. Instead the rows are range-partitioned on the
ordering columns and sorted inside each partition; each row gets its
position inside its partition, each partition counts its rows, and a running
sum over the (few) partition counts gives every partition its offset. The
partitioned rows are stored with their partition and position first,
because range bounds come from a sample and a recomputation could cut the
ranges differently.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F

from starmart.sources.tables import materialize


def _order_columns(order: Sequence[Column | str]) -> list[Column]:
    cols = []
    for c in order:
        cols.append(F.col(c).asc_nulls_last() if isinstance(c, str) else c)
    return cols


def assign_keys(
    df: DataFrame,
    order: Sequence[Column | str],
    key: str,
    offset: int | Column = 0,
    partitions: int | None = None,
) -> DataFrame:
    """Add ``key`` numbering the rows offset+1..offset+n in ``order``.

    ``order`` holds column names (ascending, NULLs last) or sort Columns.
    Rows tied on the whole order get consecutive keys in no set order.
    The rows are stored once in the shared folder.
    """
    spark = df.sparkSession
    cols = _order_columns(order)
    start = offset if isinstance(offset, Column) else F.lit(offset)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Stored with their partition and position, so re-reading cannot re-cut the ranges.
    tagged = materialize(
        df.repartitionByRange(n, *cols)
        .sortWithinPartitions(*cols)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_pos", F.monotonically_increasing_id()),
        "ranked",
    )
    # One row per non-empty partition: bounded by the partition count.
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"), F.min("_pos").alias("_base"))
    offsets = counts.withColumn(
        "_before",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ),
    ).select("_part", "_base", "_before")
    keyed = tagged.join(F.broadcast(offsets), "_part").withColumn(
        key, (start + F.col("_before") + (F.col("_pos") - F.col("_base")) + 1).cast("long")
    )
    return keyed.drop("_part", "_pos", "_base", "_before")
