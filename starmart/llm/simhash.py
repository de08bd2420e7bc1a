"""Near-duplicate documents by SimHash fingerprints and vantage-point trees.

Fingerprints that differ in few bits belong to near-duplicates. To find all
such pairs, the fingerprints are spread over vantage-point trees: each level
splits them by their Hamming distance to a vantage point, and the triangle
bound says on which side a match can lie. Every tree looks at one band of the
bits only. Two fingerprints within the maximum distance are closer than that
within at least one band, so the trees search a smaller radius (none at all for
up to three bits and four bands) and few fingerprints have to visit leaves on
both sides of a border. Leaves are compared exactly. Copies and chains of links
are joined to groups on fingerprints, not on documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import LongType, StructField, StructType

from starmart.llm.components import connected_components
from starmart.sources.tables import materialize

BITS, BANDS = 64, 4
# Fingerprints compared with each other in one go; larger leaves are dealt out in parts.
LEAF = 2000
# Shingles hashed at a time.
CHUNK = 100_000


def fingerprint(text: str | None, size: int) -> int:
    """The SimHash of a text's ``size``-word shingles, unsigned; 0 for a text without words."""
    import xxhash

    words = (text or "").encode().lower().split()  # bytes: only A-Z and ASCII white space
    if not words:
        return 0
    shingles = zip(*[words[k:] for k in range(size)]) if len(words) >= size else [words]
    ones, n, digest = np.zeros(BITS, np.int64), 0, xxhash.xxh64_intdigest
    hashes = [digest(b" ".join(s), 42) for s in shingles]
    for at in range(0, len(hashes), CHUNK):
        part = np.array(hashes[at:at + CHUNK], ">u8")
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
        n += len(part)
    return int.from_bytes(np.packbits(2 * ones > n).tobytes(), "big")


def fingerprints(documents: DataFrame, size: int = 3, text: str = "text", id_column: str = "doc_id") -> DataFrame:
    """``id`` and ``fingerprint`` (as a signed long) of every document."""
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(t.as_py(), size) for t in batch.column("text")], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(found.view(np.int64))], names=["id", "fingerprint"])

    rows = documents.select(F.col(id_column).alias("id"), F.col(text).alias("text"))
    return rows.mapInArrow(hashed, StructType([rows.schema["id"], StructField("fingerprint", LongType())]))


def leaves(prints: np.ndarray, levels: int, distance: int) -> tuple[np.ndarray, ...]:
    """The leaves that each fingerprint lives in or has to visit: its index, the tree, the leaf, and whether it lives there."""
    width, radius = BITS // BANDS, distance // BANDS
    points = np.random.default_rng(0).integers(0, 1 << width, (BANDS, levels))  # the same trees in every task
    found = []
    for band in range(BANDS):
        part = prints >> np.uint64(band * width) & np.uint64((1 << width) - 1)
        index, leaf, home = np.arange(len(prints)), np.zeros(len(prints), np.int64), np.ones(len(prints), bool)
        for level in range(levels):
            away = np.bitwise_count(part[index] ^ np.uint64(points[band, level])).astype(np.int64)
            border = width // 2 - level % 2
            near, far = away - radius <= border, away + radius > border
            index, leaf, home = (np.concatenate(x) for x in (
                (index[near], index[far]), (leaf[near] * 2, leaf[far] * 2 + 1), ((home & (away <= border))[near], (home & (away > border))[far])
            ))
        found.append((index, np.full(len(index), band), leaf, home))
    return tuple(np.concatenate(x) for x in zip(*found))


def close_pairs(a: np.ndarray, b: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Indices of the pairs from ``a`` and ``b`` that differ in at most ``distance`` bits."""
    left, right = [], []
    for at in range(0, len(a), 256):
        i, j = np.nonzero(np.bitwise_count(a[at:at + 256, None] ^ b[None, :]) <= distance)
        left.append(i + at)
        right.append(j)
    return np.concatenate([np.zeros(0, np.int64), *left]), np.concatenate([np.zeros(0, np.int64), *right])


def lowest_connected(n: int, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """For each of ``n`` nodes the smallest one it is connected to."""
    low = np.arange(n)
    while True:
        new = low.copy()
        np.minimum.at(new, i, low[j])
        np.minimum.at(new, j, low[i])
        new = new[new]
        if (new == low).all():
            return low
        low = new


def links(prints: DataFrame, distance: int = 3) -> DataFrame:
    """Edges ``a``, ``b`` that connect all distinct fingerprints (column ``fingerprint``) within ``distance`` bits of each other.

    Instead of all pairs of a dense group, each leaf gives one edge per member.
    """
    levels = max(0, int(np.ceil(np.log2(max(1, prints.count()) / LEAF))))

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column("fingerprint").to_numpy()
            index, tree, leaf, home = leaves(values.view(np.uint64), levels, distance)
            yield pa.RecordBatch.from_arrays([pa.array(values[index]), pa.array(tree), pa.array(leaf), pa.array(home)], names=["fingerprint", "tree", "leaf", "home"])

    def compare(rows: pa.Table) -> pa.Table:
        values = rows.column("fingerprint").to_numpy()
        home, part = rows.column("home").to_numpy(), rows.column("part").to_numpy()
        prints, i, j = values.view(np.uint64), rows.column("i")[0].as_py(), rows.column("j")[0].as_py()
        # Parts i and j of the leaf; at least one of a pair lives here.
        one, other = np.flatnonzero((part == i) & home), np.flatnonzero(part == j)
        a, b = close_pairs(prints[one], prints[other], distance)
        a, b = one[a], other[b]
        if i != j:
            one, other = np.flatnonzero((part == j) & home), np.flatnonzero((part == i) & ~home)
            c, d = close_pairs(prints[one], prints[other], distance)
            a, b = np.concatenate([a, one[c]]), np.concatenate([b, other[d]])
        low = lowest_connected(len(values), a, b)
        linked = values[low] != values
        return pa.table({"a": values[linked], "b": values[low[linked]]})

    placed = prints.select("fingerprint").mapInArrow(spread, "fingerprint long, tree long, leaf long, home boolean")
    parts = placed.groupBy("tree", "leaf").agg(F.ceil(F.count("*") / (2 * LEAF)).alias("parts"))
    part = F.pmod(F.xxhash64("fingerprint"), F.col("parts"))
    dealt = placed.join(parts, ["tree", "leaf"]).withColumn("part", part).withColumn("with", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    return (
        dealt.withColumns({"i": F.least("part", "with"), "j": F.greatest("part", "with")})
        .groupBy("tree", "leaf", "i", "j").applyInArrow(compare, "a long, b long")
    )


def group(documents: DataFrame, distance: int = 3, size: int = 3, text: str = "text", id_column: str = "doc_id") -> DataFrame:
    """``id``, ``fingerprint`` and ``component_id`` of every document.

    Documents are linked when their fingerprints differ in at most ``distance``
    bits, and grouped over any chain of links; ``component_id`` is the smallest
    id of the group. Null and empty texts have fingerprint 0 and are linked
    like any other. Null ids are kept; a group of nothing else has a null
    ``component_id``.
    """
    hashed = materialize(fingerprints(documents, size, text, id_column), "fingerprints")
    distinct = materialize(hashed.select("fingerprint").distinct(), "distinct-fingerprints")
    roots = connected_components(links(distinct, distance)).withColumnRenamed("node", "fingerprint")
    rooted = hashed.join(roots, "fingerprint", "left").select("id", "fingerprint", F.coalesce("root", "fingerprint").alias("root"))
    return rooted.join(rooted.groupBy("root").agg(F.min("id").alias("component_id")), "root").drop("root")


def keep_one(documents: DataFrame, distance: int = 3, size: int = 3, text: str = "text", id_column: str = "doc_id") -> DataFrame:
    """One document of every group of near-duplicates: the one with the smallest id.

    Rows with a null id stay. Rows that share an id stay or go together.
    """
    groups = group(documents.where(F.col(id_column).isNotNull()), distance, size, text, id_column)
    dropped = groups.where("id != component_id").select(F.col("id").alias("_dropped"))
    return documents.join(dropped, F.col(id_column) == F.col("_dropped"), "left_anti")
