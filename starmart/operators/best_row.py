"""Keep one row per key: the row whose chosen columns sort lowest.

Expressed as ``min(struct(...))`` in a grouped aggregate, so Spark combines
map-side before the shuffle: a key held by a third of all rows still sends
one partial row per task, never its whole group to one place.

A struct of text cannot live in a hash-aggregation buffer, so Spark runs
this aggregate sort-based. When the input repeats the same values many
times (an extract repeats each product on every line), ``dedupe`` first
drops repeats with a hash aggregate, and only the distinct variants are
sorted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, functions as F


def best_row(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    carry: Sequence[str] | None = None,
    lowest: bool = True,
    dedupe: bool = False,
) -> DataFrame:
    """One row per ``keys`` holding the ``order`` (and ``carry``) values of its best row.

    The best row has the lowest ``order`` values (or the highest when
    ``lowest`` is False), compared column by column in binary order with
    NULLs after every value when ``lowest`` and before every value otherwise.
    ``carry`` columns come from the same row and only break remaining ties.
    """
    if dedupe:
        df = df.select(*keys, *order, *(carry or [])).distinct()
    parts = []
    for c in order:
        flag = F.col(c).isNull() if lowest else F.col(c).isNotNull()
        parts += [flag.alias(f"_null_{c}"), F.col(c).alias(c)]
    for c in carry or []:
        parts.append(F.col(c).alias(c))
    pick = F.min if lowest else F.max
    best = df.groupBy(*keys).agg(pick(F.struct(*parts)).alias("_best"))
    return best.select(*keys, *[F.col(f"_best.{c}").alias(c) for c in [*order, *(carry or [])]])
