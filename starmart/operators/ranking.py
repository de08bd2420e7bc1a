"""Ranking over many rows without a single-partition window.

``dense_rank().over(Window.orderBy(...))`` without a partition moves every
row into one task, and a partition by region still moves a large region into
one. Here the distinct values are numbered with the distributed surrogate keys
(range partitioning plus offsets), which is exactly a dense rank, and the
numbers are joined back by value. Spark splits the join where one value is
shared by very many rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, functions as F

from starmart.operators.keys import assign_keys
from starmart.operators.matching import join_same
from starmart.sources.tables import materialize


def dense_rank_desc(df: DataFrame, value: str, rank: str, within: Sequence[str] = ()) -> DataFrame:
    """``df`` with ``rank``: 1 for the largest ``value`` of its ``within`` group, equal values share a rank."""
    df = materialize(df, "ranked-totals")  # read for the values and again for the rows
    ranks = assign_keys(df.select(*within, value).distinct(), [*within, F.col(value).desc_nulls_last()], rank)
    if within:
        # Groups are numbered one after another, so each group's ranks count from its first number.
        first = ranks.groupBy(*within).agg(F.min(rank).alias("_first"))
        ranks = join_same(ranks, first, within).withColumn(rank, F.col(rank) - F.col("_first") + 1).drop("_first")
    return join_same(df, ranks.withColumn(rank, F.col(rank).cast("int")), [*within, value])


def count_lower(df: DataFrame, value: str, name: str) -> DataFrame:
    """``df`` with ``name``: how many of its rows have a strictly lower ``value`` (not NULL)."""
    numbered = assign_keys(df.select(value), [value], name)
    lower = numbered.groupBy(value).agg((F.min(name) - 1).alias(name))
    return df.join(lower, value)


def running_total(df: DataFrame, value: str, order: Sequence[str], name: str, within: Sequence[str] = ()) -> DataFrame:
    """``df`` with ``name``: the sum of ``value`` over the rows of the same ``within`` group up to this one in ``order``.

    Ranges of rows are summed on their own, and each adds the sums of the
    ranges before it, so a very large group is spread over all tasks. Rows
    must differ in ``within`` and ``order`` together.
    """
    numbered = materialize(assign_keys(df, [*within, *order], "_n"), "running-total")
    # Blocks of the numbering, of which there are few however many rows there are.
    block = F.floor(F.col("_n") / F.greatest(F.lit(1000), F.lit(numbered.count() / 10_000)))
    blocks = numbered.withColumn("_block", block)
    sums = blocks.groupBy(*within, "_block").agg(F.sum(value).alias("_s"))
    earlier = Window.partitionBy(*within).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    before = sums.select(*within, "_block", F.coalesce(F.sum("_s").over(earlier), F.lit(0)).alias("_before"))
    inside = Window.partitionBy(*within, "_block").orderBy("_n").rowsBetween(Window.unboundedPreceding, 0)
    return join_same(blocks.withColumn(name, F.sum(value).over(inside)), before, [*within, "_block"]).withColumn(
        name, F.col(name) + F.col("_before")
    ).drop("_n", "_block", "_before")
