"""Connected components of very large graphs, by contracting stars.

Rounds of two steps: every node points its larger neighbours at the smallest
node around it, then every node does the same for its smaller ones. Edges never
multiply, chains shorten by about half in each round, and each round is stored,
so a lost executor repeats one round at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from starmart.sources.tables import materialize


def _star(edges: DataFrame, larger: bool) -> DataFrame:
    """Point the neighbours of every node (its larger, or its smaller ones and itself) at the smallest of them."""
    if larger:
        around = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        around = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    lowest = around.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("low"))
    pointed = around.join(lowest, "a")
    if larger:
        return pointed.where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
    own = lowest.select("a", F.col("low").alias("b"))
    return pointed.select(F.col("b").alias("a"), F.col("low").alias("b")).unionByName(own).where("a != b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """For every node of ``edges`` (``a``, ``b``: comparable, not null): ``node`` and ``root``, the smallest node it is connected to.

    Edges have no direction and may repeat; an edge from a node to itself only lists the node.
    """
    edges = materialize(edges.select("a", "b").distinct(), "edges")
    alone = edges.where("a = b").select(F.col("a").alias("node"), F.col("b").alias("root"))
    now, before = edges.where("a != b"), None
    while True:
        now = materialize(_star(_star(now, True), False), "stars")
        # Unchanged edges mean that every node points at its root.
        state = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    pointing = now.select(F.col("a").alias("node"), F.col("b").alias("root"))
    roots = now.select(F.col("b").alias("node"), F.col("b").alias("root"))
    return pointing.unionByName(roots).unionByName(alone).groupBy("node").agg(F.min("root").alias("root"))
