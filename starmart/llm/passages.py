"""Removing passages that an earlier document already has.

A passage is a run of ``WINDOW`` words. Every window has an anchor, its
``GRAM``-word sequence with the smallest hash, and equal windows have equal
anchors. Stretches of text around anchors that occur more than once are brought
together by anchor. Exact copies of a document or a stretch are counted once,
their first occurrence stands for all. For the remaining stretches of a shard a
compressed full-text index is built, and every window is searched in it; those
that start earlier elsewhere are reported. All work grows with the text and its
repeats, whatever the number of shards. To spare disk, whole texts are shuffled
compressed, and a task stores the words of equal stretches once.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import md5

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

from starmart.llm.fm_index import earlier_occurrence
from starmart.sources.tables import materialize

WINDOW, GRAM = 20, 6
# Words in a shard's index, and stretches around one anchor before its windows are dealt out one by one.
SHARD_WORDS, HOT = 1 << 21, 20_000
# Stretches that a task remembers as stored; beyond that, it forgets them and stores words again.
REMEMBERED = 1 << 18


def _pack(text: str) -> bytes:
    whole = text.encode()
    return len(whole).to_bytes(8, "little") + pa.compress(whole, codec="zstd", asbytes=True)


def _unpack(packed: bytes) -> bytes:
    return pa.decompress(packed[8:], int.from_bytes(packed[:8], "little"), codec="zstd", asbytes=True)


def _packed(documents: DataFrame, text: str) -> DataFrame:
    """``documents`` with compressed texts: a shuffle compresses small blocks, and less well."""
    at = documents.columns.index(text)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [None if t is None else _pack(t) for t in batch.column(at).to_pylist()]
            columns = [*batch.columns[:at], pa.array(texts, pa.binary()), *batch.columns[at + 1:]]
            yield pa.RecordBatch.from_arrays(columns, names=batch.schema.names)

    fields = list(documents.schema.fields)
    fields[at] = StructField(text, BinaryType(), fields[at].nullable)
    return documents.mapInArrow(pack, StructType(fields))


def _hashes(words: list[bytes], length: int) -> np.ndarray:
    """A hash of every ``length`` words in a row."""
    import xxhash

    each = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    n = max(0, len(words) - length + 1)
    found = np.zeros(n, np.uint64)
    for k in range(length):
        found = (found ^ each[k:k + n]) * np.uint64(0x9E3779B97F4A7C15)
        found ^= found >> np.uint64(31)
    return found


def anchors(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The anchor of every window: its position and hash. Of equal hashes the first counts."""
    hashes = _hashes(words, GRAM)
    span = WINDOW - GRAM + 1
    if len(hashes) < span:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    low, at = hashes[:len(hashes) - span + 1].copy(), np.zeros(len(hashes) - span + 1, np.int64)
    for k in range(1, span):
        smaller = hashes[k:k + len(low)] < low
        low[smaller], at[smaller] = hashes[k:k + len(low)][smaller], k
    return at + np.arange(len(at)), low


def _anchor_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in range(0, batch.num_rows, 500):
            found = []
            for text in batch.column("text")[part:part + 500].to_pylist():
                at, hashes = anchors(text.encode().split())
                found.append(hashes[np.diff(at, prepend=-1) != 0].view(np.int64))
            names = np.repeat(batch.column("id")[part:part + 500].to_numpy(), [len(f) for f in found])
            yield pa.RecordBatch.from_arrays([pa.array(names), pa.array(np.concatenate(found))], names=["id", "anchor"])


def _stretch_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Stretches around repeated anchors. Of equal ones, the first that a task meets has the words."""
    stored = set()
    for batch in batches:
        for part in range(0, batch.num_rows, 200):
            rows = []
            for name, text, repeated in zip(*[batch.column(c)[part:part + 200].to_pylist() for c in ("id", "text", "repeated")]):
                words = _unpack(text).split()
                at, hashes = anchors(words)
                hots = {r["anchor"]: r["hot"] for r in repeated}
                edges = np.flatnonzero(np.diff(at, prepend=-1))
                for begin, end in zip(edges.tolist(), [*edges[1:].tolist(), len(at)]):
                    anchor = int(hashes[begin].view(np.int64))
                    if (hot := hots.get(anchor)) is None:
                        continue
                    step = 1 if hot else end - begin
                    for a in range(begin, end, step):
                        stop = min(a + step, end) + WINDOW - 1
                        stretch = b" ".join(words[a:stop])
                        digest = md5(stretch).digest()
                        rows.append((name, a, stop, anchor, hot, digest, None if hot or digest in stored else stretch))
                        if not hot:
                            stored.add(digest)
            if len(stored) > REMEMBERED:
                stored.clear()
            columns = list(zip(*rows)) or [[]] * 7
            types = (pa.int64(), pa.int32(), pa.int32(), pa.int64(), pa.bool_(), pa.binary(), pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=["id", "start", "end", "anchor", "hot", "digest", "words"])


def _repeated_windows(rows: pa.Table) -> pa.Table:
    """Spans of a shard's stretches whose windows start earlier: whole later copies, and single windows found in another stretch."""
    rows = rows.sort_by([("id", "ascending"), ("start", "ascending")])
    ids, starts, ends = (rows.column(c).to_numpy() for c in ("id", "start", "end"))
    kind = pa.array(rows.column("digest").to_pylist(), pa.binary()).dictionary_encode().indices.to_numpy()
    first = np.unique(kind, return_index=True)[1]  # kinds are numbered as they appear
    # Of equal stretches, all windows of the later ones start earlier.
    later = (ids > ids[first[kind]]) | (starts > starts[first[kind]])
    spelled = np.flatnonzero(rows.column("words").is_valid().to_numpy())
    with_words = np.zeros(len(first), np.int64)
    with_words[kind[spelled]] = spelled
    texts = [w.split() for w in rows.column("words").take(pa.array(with_words)).to_pylist()]
    flat = pa.array([w for t in texts for w in (b"", *t)], pa.binary()).dictionary_encode()  # b"" keeps stretches apart
    text = flat.indices.to_numpy().astype(np.int64)
    sizes = np.array([len(t) + 1 for t in texts])
    begins = np.cumsum(sizes) - sizes + 1
    counts = sizes - WINDOW
    owner = np.repeat(np.arange(len(texts)), counts)
    at = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts) + begins[owner]
    found = earlier_occurrence(text, len(flat.dictionary), at, WINDOW)
    owner, at = owner[found], at[found]
    start = starts[first[owner]] + (at - begins[owner])
    return pa.table({
        "id": np.concatenate([ids[later], ids[first[owner]]]),
        "start": np.concatenate([starts[later], start]).astype(np.int32),
        "end": np.concatenate([ends[later], start + WINDOW]).astype(np.int32),
    })


def repeated_spans(documents: DataFrame) -> DataFrame:
    """Spans of words (``id``, ``start``, ``end``) covered by windows that start earlier; ``documents`` has ``id`` and ``text``, neither null."""
    digests = documents.select("id", F.md5("text").alias("digest"))
    copies = materialize(
        digests.join(digests.groupBy("digest").agg(F.min("id").alias("first")), "digest").where("id > first").select("id"), "copies"
    )
    found = materialize(documents.mapInArrow(_anchor_rows, "id long, anchor long"), "anchors").join(copies, "id", "left_anti")
    often = found.groupBy("anchor").agg(F.count("*").alias("often")).where("often > 1")
    repeated = found.join(often, "anchor").groupBy("id").agg(F.collect_set(F.struct("anchor", (F.col("often") > HOT).alias("hot"))).alias("repeated"))
    stretches = materialize(_packed(documents, "text").join(repeated, "id").mapInArrow(
        _stretch_rows, "id long, start int, end int, anchor long, hot boolean, digest binary, words binary"
    ), "stretches", compression="zstd")
    # Around a hot anchor, each window is a stretch of its own, so equal ones are all there is to find.
    hot = stretches.where("hot").select("id", "start", "end", "digest")
    first = hot.groupBy("digest").agg(F.min(F.struct("id", "start")).alias("first"))
    later = hot.join(first, "digest").where("struct(id, start) > first").select("id", "start", "end")
    others = stretches.where("not hot")
    words = others.agg(F.sum(F.col("end") - F.col("start"))).first()[0] or 0
    sharded = others.select("id", "start", "end", "digest", "words", F.pmod(F.xxhash64("anchor"), F.lit(2 * words // SHARD_WORDS + 16)).alias("shard"))
    inside = sharded.groupBy("shard").applyInArrow(_repeated_windows, "id long, start int, end int")
    whole = copies.select("id", F.lit(0).alias("start"), F.lit(2**31 - 1).alias("end"))
    # Stored, so that the shuffled stretches can go before the texts are shuffled again.
    return materialize(later.unionByName(inside).unionByName(whole), "repeated-spans")


def remove_repeats(documents: DataFrame, text: str = "text", id_column: str = "doc_id") -> DataFrame:
    """``documents`` with ``n_words``, ``n_removed`` and ``kept_text``.

    A word is removed if it lies in a window of ``WINDOW`` words that also
    starts earlier: in a document with a smaller id, or earlier in the same
    one. ``kept_text`` joins the other words by one space. Words lie between
    ASCII white space; null text has none. Rows with a null id are neither
    compared nor cut; rows that share an id count as one document's versions,
    none of them earlier. Input columns of the three names are replaced.
    """
    usable = documents.select(F.col(id_column).cast("long").alias("id"), F.coalesce(text, F.lit("")).alias("text")).where("id is not null")
    spans = repeated_spans(usable).groupBy(F.col("id").alias("_id")).agg(F.collect_set(F.struct("start", "end")).alias("_spans"))
    rows = documents.select(*[F.col(f"`{c}`") for c in documents.columns if c.lower() not in ("n_words", "n_removed", "kept_text")])
    kept = rows.columns

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 500):
                batch, results = whole.slice(at, 500), []
                bodies = [None if t is None else _unpack(t) for t in batch.column(text).to_pylist()]
                for body, removed in zip(bodies, batch.column("_spans").to_pylist()):
                    words = (body or b"").split()
                    cover = np.zeros(len(words) + 1, np.int64)
                    for span in (removed or []) if len(words) >= WINDOW else []:
                        cover[span["start"]] += 1
                        cover[min(span["end"], len(words))] -= 1
                    left = np.flatnonzero(np.cumsum(cover[:-1]) == 0).tolist()
                    results.append((len(words), len(words) - len(left), b" ".join(map(words.__getitem__, left)).decode()))
                n, gone, texts = zip(*results)
                unpacked = pa.array(bodies, pa.binary()).cast(pa.string())
                yield pa.RecordBatch.from_arrays(
                    [*[unpacked if c == text else batch.column(c) for c in kept], pa.array(n, pa.int64()), pa.array(gone, pa.int64()), pa.array(texts, pa.string())],
                    names=[*kept, "n_words", "n_removed", "kept_text"],
                )

    schema = StructType([*rows.schema.fields]).add("n_words", "long").add("n_removed", "long").add("kept_text", "string")
    return _packed(rows, text).join(spans, F.col(id_column).cast("long") == F.col("_id"), "left").select(*[F.col(f"`{c}`") for c in kept], "_spans").mapInArrow(cut, schema)
