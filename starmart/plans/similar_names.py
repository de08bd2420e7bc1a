"""Product names that differ only by a slip of typing.

Two names at most ``k`` edits apart share a piece: cut one into ``k + 1``
pieces, and an edit can spoil one each, so the other name holds at least one of
them unchanged, at most ``k`` places away. Names are therefore joined on their
pieces, and only names that share one are compared letter by letter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from starmart.operators.matching import join_same
from starmart.plans.measures import product_rank
from starmart.plans.star import Star
from starmart.sources.tables import materialize

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _piece(text: Column, length: Column, number: int, pieces: int, shift: int = 0) -> Column:
    """What stands in ``text`` where a text of ``length`` has its piece ``number``, moved by ``shift``; NULL outside of ``text``."""
    start = F.floor(length * number / pieces).cast("int")
    size = F.floor(length * (number + 1) / pieces).cast("int") - start
    inside = (start + shift >= 0) & (start + shift + size <= F.char_length(text))
    return F.when(inside, F.substring(text, start + shift + 1, size))


def similar_texts(texts: DataFrame, text: str, edits: int = 2) -> DataFrame:
    """Every pair of different values of ``text`` that at most ``edits`` changed characters set apart: ``a``, ``b`` and ``distance``.

    A-Z equals a-z, all else counts. Both have the same digits in the same
    order: other digits name another thing. ``a`` is the lower one in binary order.
    """
    plain = F.translate("value", UPPER, LOWER)
    values = materialize(texts.select(F.col(text).alias("value")).where("value is not null").distinct().select(
        "value", plain.alias("plain"), F.regexp_replace("value", "[^0-9]", "").alias("digits"), F.char_length("value").alias("length")
    ), "names")
    pieces = edits + 1
    cut = values.select("value", "plain", "digits", "length", F.posexplode(F.array(*[
        _piece(F.col("plain"), F.col("length"), n, pieces) for n in range(pieces)
    ])).alias("number", "piece"))
    # The pieces that a name of equal length, or a shorter one, would have in common with this one.
    probes = values.select(
        F.col("value").alias("other"), F.col("plain").alias("other_plain"), "digits",
        F.explode(F.sequence(F.greatest(F.lit(0), F.col("length") - edits), F.col("length"))).alias("length"),
    )
    found = probes.select("other", "other_plain", "digits", "length", F.inline(F.array(*[
        F.struct(F.lit(n).alias("number"), _piece(F.col("other_plain"), F.col("length"), n, pieces, shift).alias("piece"))
        for n in range(pieces) for shift in range(-edits, edits + 1)
    ]))).where("piece is not null").distinct()
    distance = F.levenshtein("plain", "other_plain", edits)
    near = cut.join(found, ["digits", "length", "number", "piece"]).where("value != other").select("value", "other", distance.alias("distance")).where("distance >= 0")
    return near.select(F.least("value", "other").alias("a"), F.greatest("value", "other").alias("b"), "distance").distinct()


def similar_product_names(star: Star, edits: int = 2) -> DataFrame:
    """Pairs of product names that a slip of typing may have set apart, with the sales of each."""
    sales = materialize(product_rank(star).select("product_name", "total_sales"), "name-sales")
    pairs = similar_texts(star.products, "product_name", edits)
    for side in "ab":
        pairs = join_same(pairs, sales.select(F.col("product_name").alias(side), F.col("total_sales").alias(f"sales_{side}")), [side])
    return pairs.select(F.col("a").alias("name_a"), F.col("b").alias("name_b"), "distance", "sales_a", "sales_b").orderBy("name_a", "name_b")
