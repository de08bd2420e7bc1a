"""Removing benchmark passages from training texts.

The benchmark's ``WINDOW``-word sequences go to every task as a hash set, in
slices of bounded size. Documents are scanned window by window; a window whose
hash is in the set is compared word by word before it counts. Texts are only
read past, never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructType

WINDOW = 10
# Benchmark words sent to each task at a time; a larger benchmark is matched in several slices.
SLICE_WORDS = 8_000_000

# Lower-cases A-Z; everything in ASCII but letters and digits separates words.
_NORMAL = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256))


def normal_words(texts: list[str | None]) -> tuple[pa.Array, np.ndarray]:
    """The normalised words of all texts, one after another, and where each text's words begin and end."""
    words = [(t or "").encode().translate(_NORMAL).split() for t in texts]
    edges = np.concatenate([[0], np.cumsum([len(w) for w in words])]).astype(np.int64)
    return pa.array([w for x in words for w in x], pa.binary()), edges


def _hashes(ids: np.ndarray, length: int) -> np.ndarray:
    """A hash of every ``length`` ids in a row; 0 where an id is 0."""
    n = len(ids) - length + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    mixed = ids.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    found, known = np.zeros(n, np.uint64), np.ones(n, bool)
    for k in range(length):
        found = found * np.uint64(0x100000001B3) + (mixed[k:k + n] ^ mixed[k:k + n] >> np.uint64(29))
        known &= ids[k:k + n] > 0
    return np.where(known, found | np.uint64(1), np.uint64(0))


def index_windows(items: list[tuple[str, str]]) -> dict:
    """The windows of some benchmark items, ready for look-up: plain arrays that a broadcast can carry."""
    words, edges = normal_words([text for _, text in items])
    vocabulary = pc.unique(words)
    ids = pc.index_in(words, vocabulary).to_numpy(zero_copy_only=False).astype(np.int32) + 1 if len(words) else np.zeros(0, np.int32)
    windows = {}  # by length: sorted hashes, and the words and item behind each
    sizes = np.diff(edges)
    for length in np.unique(np.minimum(sizes[sizes > 0], WINDOW)).tolist():
        whole = sizes >= WINDOW if length == WINDOW else sizes == length
        starts = np.concatenate([np.arange(a, b - length + 1) for a, b in zip(edges[:-1][whole], edges[1:][whole])])
        owner = np.repeat(np.flatnonzero(whole), sizes[whole] - length + 1)
        hashes = _hashes(ids, length)[starts]
        order = np.argsort(hashes, kind="stable")
        windows[length] = (hashes[order], ids[starts[order, None] + np.arange(length)], owner[order])
    return {"vocabulary": vocabulary, "names": [name or "" for name, _ in items], "windows": windows}


def find_windows(index: dict, words: pa.Array, edges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which words lie in an occurring window, and (text, item) for each item that occurs in a text."""
    ids = pc.fill_null(pc.index_in(words, index["vocabulary"]), -1).to_numpy(zero_copy_only=False).astype(np.int32) + 1
    change, pairs = np.zeros(len(ids) + 1, np.int32), []
    text_of = np.repeat(np.arange(len(edges) - 1), np.diff(edges))
    for length, (known, rows, owner) in index["windows"].items():
        hashes = _hashes(ids, length)
        at = np.flatnonzero(hashes)
        at = at[text_of[at] == text_of[at + length - 1]]
        first = np.searchsorted(known, hashes[at], "left")
        at, first = at[first < len(known)], first[first < len(known)]
        same = known[first] == hashes[at]
        at, first = at[same], first[same]
        last = np.searchsorted(known, hashes[at], "right")
        while len(at):  # every item that shares the hash, one step at a time
            right = (rows[first] == ids[at[:, None] + np.arange(length)]).all(1)
            np.add.at(change, at[right], 1)
            np.add.at(change, at[right] + length, -1)
            pairs.append(np.unique(np.stack([text_of[at[right]], owner[first[right]]], 1), axis=0))
            first = first + 1
            more = first < last
            at, first, last = at[more], first[more], last[more]
    found = np.unique(np.concatenate([np.zeros((0, 2), np.int64), *pairs]), axis=0)
    return np.cumsum(change[:-1]) > 0, found


def _slices(benchmark: DataFrame, text: str, item: str) -> Iterator[list[tuple[str, str]]]:
    """The benchmark's items in groups of at most ``SLICE_WORDS`` words, or of one item."""
    rows = benchmark.where(F.col(text).isNotNull()).select(F.col(item).cast("string"), text).distinct()
    held, size = [], 0
    for name, body in rows.toLocalIterator():
        held.append((name, body))
        size += len(body) // 2 + 1  # a word takes two characters at least
        if size >= SLICE_WORDS:
            yield held
            held, size = [], 0
    if held:
        yield held


def scan(documents: DataFrame, benchmark: DataFrame, text: str = "text", item: str = "item_id") -> DataFrame:
    """``documents`` with ``n_words``, ``hits`` and ``items``.

    ``hits`` lists the numbers of the words that lie in a benchmark window,
    ``items`` the ids of the items found, as strings in order. An item shorter
    than a window is matched whole; one without words never. Null texts have no
    words; items with a null id count as the item ``""``. Input columns of the
    three names are replaced.
    """
    result = documents.select(
        *[F.col(f"`{c}`") for c in documents.columns if c.lower() not in ("n_words", "hits", "items")],
        F.lit(0).cast("long").alias("n_words"), F.array().cast("array<bigint>").alias("hits"), F.array().cast("array<string>").alias("items"),
    )
    kept = result.columns[:-3]
    schema = StructType([*result.schema.fields[:-3]]).add("n_words", LongType()).add("hits", ArrayType(LongType())).add("items", ArrayType(StringType()))
    context = documents.sparkSession.sparkContext

    def scanning(index):
        def scan_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for whole in batches:
                for at in range(0, whole.num_rows, 500):
                    batch = whole.slice(at, 500)
                    words, edges = normal_words(batch.column(text).to_pylist())
                    hit, pairs = find_windows(index.value, words, edges)
                    hits, items = batch.column("hits").to_pylist(), batch.column("items").to_pylist()
                    for n in np.unique(pairs[:, 0]):
                        hits[n] = np.union1d(hits[n], np.flatnonzero(hit[edges[n]:edges[n + 1]])).astype(np.int64)
                        items[n] = sorted({*items[n], *(index.value["names"][i] for i in pairs[pairs[:, 0] == n, 1])})
                    yield pa.RecordBatch.from_arrays([
                        *[batch.column(c) for c in kept], pa.array(np.diff(edges)), pa.array(hits, pa.list_(pa.int64())), pa.array(items, pa.list_(pa.string())),
                    ], names=[*kept, "n_words", "hits", "items"])

        return scan_texts

    # With no usable item there is still one scan, which counts words.
    for group in list(_slices(benchmark, "text", item)) or [[]]:
        result = result.mapInArrow(scanning(context.broadcast(index_windows(group))), schema)
    return result


def drop_contaminated(documents: DataFrame, benchmark: DataFrame, text: str = "text") -> DataFrame:
    """``documents`` without those that contain a benchmark passage."""
    return scan(documents, benchmark, text).where(F.size("hits") == 0).select(*[F.col(f"`{c}`") for c in documents.columns])


def cut_passages(documents: DataFrame, benchmark: DataFrame, text: str = "text") -> DataFrame:
    """``documents`` with the benchmark passages cut out of their texts and the rest unchanged."""
    scanned = scan(documents, benchmark, text)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(text).to_pylist()
            for n, hits in enumerate(batch.column("hits").to_pylist()):
                if hits:
                    texts[n] = without_words(texts[n], np.array(hits))
            columns = [pa.array(texts, pa.string()) if c == text else batch.column(c) for c in documents_columns]
            yield pa.RecordBatch.from_arrays(columns, names=documents_columns)

    documents_columns = documents.columns
    return scanned.mapInArrow(cut, documents.schema)


def without_words(text: str, hits: np.ndarray) -> str:
    """``text`` without the words of the given numbers and what stands between neighbours of them."""
    data = text.encode()
    inside = np.frombuffer(data.translate(_NORMAL), np.uint8) != 32
    change = np.diff(inside.astype(np.int8), prepend=0, append=0)
    starts, ends = np.flatnonzero(change == 1), np.flatnonzero(change == -1)
    drop = np.zeros(len(data) + 1, np.int32)
    joined = np.isin(hits + 1, hits)
    np.add.at(drop, starts[hits], 1)
    np.add.at(drop, np.where(joined, starts[np.minimum(hits + 1, len(starts) - 1)], ends[hits]), -1)
    return np.frombuffer(data, np.uint8)[np.cumsum(drop[:-1]) == 0].tobytes().decode()
