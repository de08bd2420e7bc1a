"""Operators that work on any table, on small inputs."""

from __future__ import annotations

from pyspark.sql import Window, functions as F

from starmart.operators.best_row import best_row
from starmart.operators.keys import assign_keys
from starmart.operators.ranking import dense_rank_desc


def test_distributed_keys_follow_the_order(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7919 % 5000).alias("v"), (F.col("id") % 3).alias("g"))
    keyed = assign_keys(df.repartition(13), ["g", F.col("v").desc()], "k", partitions=7)
    expected = df.withColumn("k", F.row_number().over(Window.orderBy("g", F.col("v").desc())))
    assert keyed.count() == 5000
    assert keyed.select("g", "v", "k").exceptAll(expected.select("g", "v", F.col("k").cast("long"))).count() == 0


def test_keys_with_offset_and_nulls_last(spark):
    df = spark.createDataFrame([("b",), (None,), ("a",)], "x string")
    got = [(r.x, r.k) for r in assign_keys(df, ["x"], "k", offset=10).orderBy("k").collect()]
    assert got == [("a", 11), ("b", 12), (None, 13)]


def test_dense_rank_desc(spark):
    df = spark.createDataFrame([("a", 5), ("b", 7), ("c", 5), ("d", 0), ("e", 0)], "n string, v int")
    got = {r.n: r.r for r in dense_rank_desc(df, "v", "r").collect()}
    assert got == {"b": 1, "a": 2, "c": 2, "d": 3, "e": 3}


def test_best_row_prefers_values_over_nulls(spark):
    df = spark.createDataFrame(
        [("p", None, "x"), ("p", "B", "y"), ("p", "A", None), ("p", "A", "z"), ("q", None, None)],
        "k string, a string, b string",
    )
    got = {r.k: (r.a, r.b) for r in best_row(df, ["k"], ["a", "b"]).collect()}
    assert got == {"p": ("A", "z"), "q": (None, None)}
    top = {r.k: (r.a, r.b) for r in best_row(df, ["k"], ["a", "b"], lowest=False).collect()}
    assert top == {"p": ("B", "y"), "q": (None, None)}
