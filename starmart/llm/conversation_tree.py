"""The tree of all conversation beginnings, to see what a shared prefix saves.

Every distinct sequence of first turns is a node; conversations that begin with
it are its members. Identical conversations are collapsed into one sequence
with a weight first, so a conversation copied a million times costs what one
does. Sequences that begin another one are dropped by an anti-join to find the
leaves. The sequences' beginnings then pass their weights on to the nodes.

Turns are compared by 128-bit hashes, so no text is shuffled. A node's hash
combines its turns by exclusive or, each mixed with its place; it is a running
aggregate over a conversation's turns, of which a task holds one at a time.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from starmart.sources.tables import materialize

NODE = ["h1", "h2"]
# Ids of 2^CHUNK neighbouring conversations are listed together.
CHUNK = 12
NOTHING = hashlib.sha256().hexdigest()


def _beginnings(turns: DataFrame) -> DataFrame:
    """Every turn with its place ``depth``, its node's hash, the parent's (``p1``, ``p2``) and the text's bytes."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    hashed = turns.where("conv_id is not null").select(
        "conv_id", "turn", F.xxhash64(role, text).alias("t1"), F.xxhash64(F.lit(1), role, text).alias("t2"), F.octet_length(text).cast("long").alias("bytes")
    )
    order = Window.partitionBy("conv_id").orderBy("turn", "t1", "t2")
    placed = hashed.withColumn("depth", F.row_number().over(order))
    mixed = placed.withColumns({"t1": F.xxhash64("depth", "t1"), "t2": F.xxhash64("depth", "t2")})
    so_far = Window.partitionBy("conv_id").orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    return mixed.withColumns({"h1": F.bit_xor("t1").over(so_far), "h2": F.bit_xor("t2").over(so_far)}).select(
        "conv_id", "depth", "h1", "h2", F.col("h1").bitwiseXOR(F.col("t1")).alias("p1"), F.col("h2").bitwiseXOR(F.col("t2")).alias("p2"), "bytes"
    )


def _digest_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One SHA-256 per node over its parts, which follow one another; only its state is kept."""
    node, state = None, None
    for batch in batches:
        found = []
        for h1, h2, part in zip(*(batch.column(c).to_pylist() for c in ("h1", "h2", "part"))):
            if (h1, h2) != node:
                if node:
                    found.append((*node, state.hexdigest()))
                node, state = (h1, h2), hashlib.sha256(part.encode())
            else:
                state.update(b"," + part.encode())
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*found)], names=["h1", "h2", "ends_sha256"])
    if node:
        yield pa.RecordBatch.from_arrays([pa.array([v]) for v in (*node, state.hexdigest())], names=["h1", "h2", "ends_sha256"])


def _end_lists(whole: DataFrame) -> DataFrame:
    """Per sequence the digest of its conversations' ids, ascending and joined by commas.

    Ids are joined in parts of bounded length before the shuffle, so even the
    list of a very common conversation reaches its task in few rows.
    """
    parts = whole.groupBy(*NODE, F.shiftright("conv_id", CHUNK).alias("chunk")).agg(
        F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("part")
    )
    return parts.repartition(*NODE).sortWithinPartitions(*NODE, "chunk").mapInArrow(_digest_lists, "h1 long, h2 long, ends_sha256 string")


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct beginning of the conversations in ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    ``conv_id`` is the node's smallest member and, with ``depth``, its key;
    ``parent_conv_id`` is the parent's (null for the root, which every
    conversation belongs to). ``n_convs`` counts members, ``n_children``
    children and ``n_leaves`` the childless nodes of the subtree, itself
    included. ``saved_tokens`` is what storing each turn of the subtree once
    saves, in bytes of text. ``ends_sha256`` digests the ids of the members
    that end here.

    Turns follow ``turn``, null first; turns of the same number follow one
    another in a fixed order. Null roles and texts equal empty ones. Rows
    without an id are left out. ``conversations`` may list ids (integers in
    ``conv_id``) of which some have no turns: they are members of the root.
    Without any conversation the tree is empty. Other columns are ignored.
    """
    begun = materialize(_beginnings(turns), "beginnings")
    ids = (turns if conversations is None else conversations).where("conv_id is not null").select("conv_id")
    nothing = F.lit(0).cast("long")
    last = begun.select("conv_id", F.struct("depth", *NODE).alias("end")).unionByName(
        ids.select("conv_id", F.struct(F.lit(0).alias("depth"), nothing.alias("h1"), nothing.alias("h2")).alias("end"))
    )
    whole = materialize(last.groupBy("conv_id").agg(F.max("end").alias("end")).select("conv_id", "end.*"), "whole-conversations")

    # Identical conversations become one sequence, known by its smallest conversation.
    sequences = materialize(whole.groupBy(*NODE).agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("weight"), F.max("depth").alias("length")
    ), "sequences")
    root = sequences.select(
        "conv_id", F.lit(0).alias("depth"), *[nothing.alias(c) for c in ("h1", "h2")],
        *[F.lit(None).cast("long").alias(c) for c in ("p1", "p2")], nothing.alias("bytes"), "weight", "length",
    )
    prefixes = materialize(begun.join(sequences.drop(*NODE), "conv_id").unionByName(root), "sequence-prefixes")
    inner = prefixes.where("depth < length").select(*NODE).distinct()
    leaves = sequences.join(inner, NODE, "left_anti").select("conv_id", F.lit(1).alias("leaf"))

    nodes = materialize(prefixes.groupBy(*NODE).agg(
        F.min("conv_id").alias("conv_id"), F.max("depth").alias("depth"), F.sum("weight").alias("n_convs"),
        F.max("p1").alias("p1"), F.max("p2").alias("p2"), F.max("bytes").alias("bytes"),
    ), "nodes")
    # Each node's saving is booked on one sequence: that of its smallest member. With the member in the join's
    # key, the rows of a node that very many sequences share spread over all tasks.
    saving = nodes.select(*NODE, "conv_id", ((F.col("n_convs") - 1) * F.col("bytes")).alias("saved"))
    below = Window.partitionBy("conv_id").orderBy(F.desc("depth")).rowsBetween(Window.unboundedPreceding, 0)
    passed = prefixes.join(saving, [*NODE, "conv_id"], "left").join(leaves, "conv_id", "left").select(
        *NODE, F.coalesce("leaf", F.lit(0)).alias("leaf"), F.sum(F.coalesce("saved", F.lit(0))).over(below).alias("saved")
    )
    subtrees = passed.groupBy(*NODE).agg(F.sum("leaf").alias("n_leaves"), F.sum("saved").alias("saved_tokens"))
    children = nodes.where("depth > 0").groupBy(F.col("p1").alias("h1"), F.col("p2").alias("h2")).agg(F.count("*").alias("n_children"))
    described = nodes.join(subtrees, NODE).join(children, NODE, "left").join(_end_lists(whole), NODE, "left")
    parents = nodes.select(F.col("h1").alias("p1"), F.col("h2").alias("p2"), F.col("conv_id").alias("parent_conv_id"))
    # Last, so that Spark can split the children of a very common parent over several tasks.
    return described.join(parents, ["p1", "p2"], "left").select(
        "conv_id", F.col("depth").cast("long").alias("depth"), "parent_conv_id", "n_convs",
        F.coalesce("n_children", nothing).alias("n_children"), "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.lit(NOTHING)).alias("ends_sha256"),
    )
