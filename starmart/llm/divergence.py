"""How the sources of a corpus differ in their words, language by language.

The word index is built in a single pass. A task counts the terms of its
documents in memory until the block holds ``BLOCK`` entries, then writes them
out as a run, sorted by term and cut into hash shards. One task per shard merges
the runs on a heap into frequencies by source. The texts are read once and never
shuffled.

Comparing two sources over a whole vocabulary needs no pass over it: most terms
are missing in both and add the same value. What the other terms change is
added as corrections, from how many terms a source has with each count, and
from the terms that both sources have.
"""

from __future__ import annotations

import heapq
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window, functions as F

from starmart.sources.tables import materialize

MIN_DOCUMENTS = 3
TOP_TERMS = 200
SCALE = 1_000_000_000

BLOCK = 1_000_000  # entries of a block in memory
PAGE = 1_000  # terms of a run in one row
PIECE = 100_000  # words of a text split at a time

# Lower-cases A-Z; all other ASCII characters but letters separate terms.
_TERMS = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 97 <= b <= 122 else 32 for b in range(256))

PAGES = "shard int, lang string, first binary, terms array<binary>, sizes array<int>, names array<string>, postings binary"
POSTINGS = "lang string, term string, sources array<string>, counts array<bigint>"


def _pieces(text: bytes) -> Iterator[list[bytes]]:
    """The terms of ``text``, a bounded number at a time."""
    rest = text.translate(_TERMS)
    while rest:
        words = rest.split(None, PIECE)
        rest = words.pop() if len(words) > PIECE else b""
        yield words


def _run(counts: dict, documents: dict, shards: int) -> Iterator[pa.RecordBatch]:
    """A block as pages of terms, sorted by shard, language and term.

    A page lists its terms, how many postings each has, and the postings:
    number of the source in ``names``, count and documents, as whole numbers.
    """
    names = sorted({source for _, source in counts})
    tables = [pa.table({
        "shard": pa.array([crc32(t) % shards for t in found], pa.int32()), "lang": pa.array([lang] * len(found), pa.string()), "term": pa.array(found, pa.binary()),
        "source": pa.array([names.index(source)] * len(found), pa.int64()), "count": pa.array(found.values(), pa.int64()),
        "documents": pa.array([*map(documents[lang, source].__getitem__, found)], pa.int64()),
    }) for (lang, source), found in counts.items()]
    block = pa.concat_tables(tables).sort_by([("shard", "ascending"), ("lang", "ascending"), ("term", "ascending")]).combine_chunks()
    postings = np.stack([block[c].to_numpy() for c in ("source", "count", "documents")], 1)
    keys = [block[c].combine_chunks() for c in ("shard", "lang", "term")]

    def changes(columns: list[pa.Array]) -> np.ndarray:
        """Where one of the columns has another value than before; the first and the end included."""
        differ = [pc.not_equal(c[1:], c[:-1]).to_numpy(zero_copy_only=False) for c in columns]
        return np.concatenate([[0], np.flatnonzero(np.logical_or.reduce(differ)) + 1, [len(block)]])

    starts, rows = changes(keys), []
    groups = np.searchsorted(starts, changes(keys[:2]))  # terms of one shard and language
    for low, high in zip(groups[:-1], groups[1:]):
        for at in range(low, high, PAGE):
            edges = starts[at:min(at + PAGE, high) + 1]
            terms = keys[2].take(pa.array(edges[:-1]))
            rows.append((keys[0][edges[0]].as_py(), keys[1][edges[0]].as_py(), terms[0].as_py(), terms.to_pylist(), np.diff(edges), names,
                         postings[edges[0]:edges[-1]].tobytes()))
            if len(rows) == 100:
                yield _pages(rows)
                rows = []
    if rows:
        yield _pages(rows)


def _pages(rows: list[tuple]) -> pa.RecordBatch:
    types = [pa.int32(), pa.string(), pa.binary(), pa.list_(pa.binary()), pa.list_(pa.int32()), pa.list_(pa.string()), pa.binary()]
    names = ["shard", "lang", "first", "terms", "sizes", "names", "postings"]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)


def _indexing(shards: int):
    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, documents, size = defaultdict(Counter), defaultdict(Counter), 0
        for batch in batches:
            for lang, source, text in zip(*(batch.column(c) for c in ("lang", "source", "text"))):
                group, seen = (lang.as_py(), source.as_py()), set()
                held = len(counts[group])
                for words in _pieces(text.as_buffer().to_pybytes()):
                    counts[group].update(words)
                    seen.update(words)
                documents[group].update(seen)
                size += len(counts[group]) - held
                if size >= BLOCK:
                    yield from _run(counts, documents, shards)
                    counts, documents, size = defaultdict(Counter), defaultdict(Counter), 0
        if size:
            yield from _run(counts, documents, shards)

    return index


def _merge(pages: Iterable[dict], places: dict[str, int]) -> Iterator[tuple]:
    """The terms of all pages in order, each with its postings; the pages come in the order of their first terms.

    A page is opened only when its first term is due, so of each run about one
    is in memory. ``places`` gives the sources numbers that hold for all pages.
    """
    heap = []

    def opened(page: dict) -> Iterator[tuple]:
        found = np.frombuffer(page["postings"], np.int64).reshape(-1, 3).copy()
        found[:, 0] = np.array([places.setdefault(name, len(places)) for name in page["names"]])[found[:, 0]]
        data, at = found.tobytes(), 0
        for term, size in zip(page["terms"], page["sizes"]):
            yield (page["shard"], page["lang"], term), data[at:(at := at + 24 * size)]

    def step(entries: Iterator[tuple], n: int) -> None:
        if entry := next(entries, None):
            heapq.heappush(heap, (*entry, n, entries))

    for n, page in enumerate(pages):
        due = (page["shard"], page["lang"], page["first"])
        while heap and heap[0][0] < due:
            key, postings, k, entries = heapq.heappop(heap)
            yield key, postings
            step(entries, k)
        step(opened(page), n)
    while heap:
        key, postings, k, entries = heapq.heappop(heap)
        yield key, postings
        step(entries, k)


def _summed(terms: list[tuple], places: dict[str, int]) -> pa.RecordBatch:
    """Terms with enough documents, and their counts by source."""
    found = np.frombuffer(b"".join(data for _, _, data in terms), np.int64).reshape(-1, 3)
    owner = np.repeat(np.arange(len(terms)), [len(data) // 24 for _, _, data in terms])
    enough = np.zeros(len(terms), np.int64)
    np.add.at(enough, owner, found[:, 2])
    found, owner = found[enough[owner] >= MIN_DOCUMENTS], owner[enough[owner] >= MIN_DOCUMENTS]
    cells, cell = np.unique(owner * len(places) + found[:, 0], return_inverse=True)
    counts = np.zeros(len(cells), np.int64)
    np.add.at(counts, cell, found[:, 1])
    kept, starts = np.unique(cells // max(len(places), 1), return_index=True)
    edges = pa.array(np.append(starts, len(cells)), pa.int32())
    sources = pa.array(list(places), pa.string()).take(pa.array(cells % max(len(places), 1)))
    return pa.RecordBatch.from_arrays([
        pa.array([terms[n][0] for n in kept], pa.string()), pa.array([terms[n][1] for n in kept], pa.binary()).cast(pa.string()),
        pa.ListArray.from_arrays(edges, sources), pa.ListArray.from_arrays(edges, pa.array(counts)),
    ], names=["lang", "term", "sources", "counts"])


def _frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per term of a language that enough of its documents have, with its count in each source."""
    pages = (page for batch in batches for n in range(batch.num_rows) for page in batch.slice(n, 1).to_pylist())
    places, terms = {}, []
    for (_, lang, term), entries in groupby(_merge(pages, places), itemgetter(0)):
        terms.append((lang, term, b"".join(postings for _, postings in entries)))
        if len(terms) == 10 * PAGE:
            yield _summed(terms, places)
            terms = []
    if terms:
        yield _summed(terms, places)


def postings(documents: DataFrame) -> DataFrame:
    """The terms that at least ``MIN_DOCUMENTS`` documents of a language have, with their count in each source that has them."""
    shards = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    runs = documents.select("lang", "source", "text").mapInArrow(_indexing(shards), PAGES)
    # Spark brings the pages of a shard together in the order of their first terms.
    sorted_runs = runs.repartition("shard").sortWithinPartitions("shard", "lang", "first")
    return sorted_runs.mapInArrow(_frequencies, POSTINGS)


def share(count: Column, total: Column, terms: Column) -> Column:
    """A term's smoothed share of all terms, in billionths and at least 1."""
    whole = F.lit(SCALE).cast("decimal(10,0)") * (count + 1).cast("decimal(18,0)")
    return (F.lit(1) + F.floor(F.call_function("div", whole, (total + terms).cast("decimal(18,0)")))).cast("long")


def distance(p: Column, q: Column) -> Column:
    """How far the share ``p`` lies from ``q``."""
    return F.call_function("div", (p - q) * (p - q), q)


def _distance(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // q


def _common_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What the terms that two sources share add to the distance of every pair, summed up per task."""
    places, sums = {}, {}
    for batch in batches:
        lists = batch.column("source")
        names = lists.flatten().dictionary_encode()
        place = np.array([places.setdefault(name, len(places)) for name in names.dictionary.to_pylist()], np.int64)[names.indices.to_numpy()]
        values = np.stack([place, *(batch.column(c).flatten().to_numpy() for c in ("p", "none"))])
        sizes = pc.list_value_length(lists).to_numpy()
        starts, langs = np.cumsum(sizes) - sizes, np.array(batch.column("lang").to_pylist(), object)
        for lang in set(langs):
            if lang not in sums or len(sums[lang]) < len(places):
                grown = np.zeros((2 * len(places), 2 * len(places)), np.int64)
                if lang in sums:
                    grown[:len(sums[lang]), :len(sums[lang])] = sums[lang]
                sums[lang] = grown
            # Terms with equally many sources are worked on together.
            for n in np.unique(sizes[langs == lang]):
                rows = starts[(langs == lang) & (sizes == n)]
                step = max(1, 1_000_000 // n ** 2)
                for at in range(0, len(rows), step):
                    source, p, none = values[:, rows[at:at + step, None] + np.arange(n)]
                    a, b, a0, b0 = p[:, :, None], p[:, None, :], none[:, :, None], none[:, None, :]
                    change = _distance(a, b) - _distance(a, b0) - _distance(a0, b) + _distance(a0, b0)
                    np.add.at(sums[lang], (source[:, :, None], source[:, None, :]), change)
    names = list(places)
    for lang, found in sums.items():
        for k in np.flatnonzero(found.any(1)):
            to = np.flatnonzero(found[k])
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(to)), pa.array([names[k]] * len(to)), pa.array([names[n] for n in to]), pa.array(found[k, to])],
                names=["lang", "source", "item", "value"],
            )


def _ranked(rows: DataFrame, part: str) -> DataFrame:
    place = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    return rows.select("lang", "source", F.lit(part).alias("part"), "item", "value", place.alias("rank"))


def compare_sources(documents: DataFrame, top: int = TOP_TERMS) -> DataFrame:
    """For each source of a language, the distance to every other one (part ``pair``) and its ``top`` most typical terms (part ``term``).

    A source is described by the smoothed shares of the language's terms in its
    texts (see ``share``). The distance of two sources adds up ``distance`` over
    all terms; a term is typical if the source uses it more than the language
    as a whole. ``rank`` counts from the largest value, equal ones by item.

    ``documents`` has ``text``, ``lang`` and ``source``, where null equals
    empty; other columns are ignored. Sources without terms are compared too.
    Memory grows with the pairs of sources in a language, which the result
    lists anyway.
    """
    given = documents.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("text", "lang", "source")])
    index = materialize(postings(given), "postings")
    sizes = index.groupBy("lang").agg(F.count("*").alias("terms"), F.sum(F.aggregate("counts", F.lit(0).cast("long"), lambda a, x: a + x)).alias("lang_total"))
    each = index.select("lang", "term", F.inline(F.arrays_zip("sources", "counts")).alias("source", "count"))
    totals = each.groupBy("lang", "source").agg(F.sum("count").alias("total"))
    groups = given.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(sizes, "lang", "left")
    groups = materialize(groups.na.fill(0, ["total", "terms", "lang_total"]).withColumn(
        "none", F.when(F.col("terms") > 0, share(F.lit(0), F.col("total"), F.col("terms"))).otherwise(1)
    ), "sources")
    everywhere = F.aggregate("counts", F.lit(0).cast("long"), lambda a, x: a + x)
    used = index.select("lang", "term", everywhere.alias("all"), F.inline(F.arrays_zip("sources", "counts")).alias("source", "count")).join(
        groups, ["lang", "source"]
    ).select("lang", "source", "term", "count", "none", share(F.col("count"), F.col("total"), F.col("terms")).alias("p"),
             share(F.col("all"), F.col("lang_total"), F.col("terms")).alias("q"))
    used = materialize(used, "shares")
    typical = _ranked(used.where("p > q").select("lang", "source", F.col("term").alias("item"), distance(F.col("p"), F.col("q")).alias("value")), "term")

    other = groups.select("lang", F.col("source").alias("item"), F.col("none").alias("item_none"))
    pairs = groups.join(other, "lang").where("source != item")
    empty = pairs.select("lang", "source", "item", (F.col("terms") * distance(F.col("none"), F.col("item_none"))).alias("value"))
    alike = used.groupBy("lang", "source", "none", "p").agg(F.count("*").alias("n")).join(other, "lang").where("source != item")
    p, none, item_none = F.col("p"), F.col("none"), F.col("item_none")
    one = alike.select("lang", "source", "item", (F.col("n") * (distance(p, item_none) - distance(none, item_none))).alias("value"))
    reverse = alike.select("lang", F.col("item").alias("source"), F.col("source").alias("item"), (F.col("n") * (distance(item_none, p) - distance(item_none, none))).alias("value"))
    shared = used.groupBy("lang", "term").agg(F.collect_list(F.struct("source", "p", "none")).alias("found")).where(F.size("found") > 1)
    both = shared.select("lang", "found.source", "found.p", "found.none").mapInArrow(_common_terms, "lang string, source string, item string, value long").where("source != item")
    parts = empty.unionByName(one).unionByName(reverse).unionByName(both)
    # Parts of either sign can be larger than their sum.
    summed = parts.groupBy("lang", "source", "item").agg(F.sum(F.col("value").cast("decimal(28,0)")).cast("long").alias("value"))
    return _ranked(summed, "pair").unionByName(typical.where(F.col("rank") <= top))
