"""Operators that compare documents with each other, against brute force on small made-up corpora."""

from __future__ import annotations

import collections
import hashlib
import importlib
import math
import random
import re
from pathlib import Path
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F

from starmart.llm import attention, byte_bpe, fm_index, jobs, lm_score, passages, simhash, slots
from starmart.session import shared_dir

LOWER = {65 + i: 97 + i for i in range(26)}
WORDS = re.compile("[^\x20\x09-\x0D]+")


def _lowest(values, distance):
    """For each value the lowest index that it is linked to over steps of at most ``distance`` bits."""
    values, low = np.array(values, np.uint64), list(range(len(values)))

    def root(i):
        while low[i] != i:
            i = low[i]
        return i

    for i in range(len(values)):
        for j in np.flatnonzero(np.bitwise_count(values[i + 1:] ^ values[i]) <= distance) + i + 1:
            a, b = root(i), root(j)
            low[max(a, b)] = min(a, b)
    return [root(i) for i in range(len(values))]


def _fingerprint(text):
    import xxhash

    words = WORDS.findall((text or "").translate(LOWER))
    shingles = [" ".join(words[k:k + 3]) for k in range(len(words) - 2)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("leaf, distance", [(2000, 3), (20, 3), (20, 6)])
def test_links_connect_all_close_fingerprints(spark, monkeypatch, leaf, distance):
    monkeypatch.setattr(simhash, "LEAF", leaf)
    pick, found = random.Random(5), set()
    for _ in range(120):
        value = pick.getrandbits(64)
        for _ in range(pick.randrange(1, 12)):
            for bit in pick.sample(range(64), pick.randrange(1, 6)):
                value ^= 1 << bit
            found.add(value - (1 << 64) if value >> 63 else value)
    values = sorted(found)
    from starmart.llm.components import connected_components

    edges = simhash.links(spark.createDataFrame([(v,) for v in values], "fingerprint long"), distance)
    roots = {r.node: r.root for r in connected_components(edges).collect()}
    expected = _lowest([v % (1 << 64) for v in values], distance)
    assert [roots.get(v, v) for v in values] == [values[i] for i in expected]


def test_near_duplicates(spark):
    pick = random.Random(2)
    texts = [" ".join(pick.choices("abcdefghij", k=60)) for _ in range(40)]
    texts += [t.upper() for t in texts[:5]] + [t + " end" for t in texts[5:15]] + [None, "", "one", "one two"]
    documents = spark.createDataFrame([(n, t, 1) for n, t in enumerate(texts)], "doc_id long, text string, root int")
    prints = [_fingerprint(t) for t in texts]
    rows = {r.id: r for r in simhash.group(documents).collect()}
    assert [rows[n].fingerprint % (1 << 64) for n in range(len(texts))] == prints
    assert [rows[n].component_id for n in range(len(texts))] == _lowest(prints, 3)
    assert {r.doc_id for r in simhash.keep_one(documents).collect()} == set(_lowest(prints, 3))
    assert simhash.group(documents.limit(0)).count() == 0


def test_full_text_index_finds_earlier_windows():
    rng = np.random.default_rng(0)
    for _ in range(10):
        text, seen = rng.integers(0, 5, 400), set()
        for at, earlier in enumerate(fm_index.earlier_occurrence(text, 5, np.arange(395), 6)):
            assert earlier == (tuple(text[at:at + 6]) in seen)
            seen.add(tuple(text[at:at + 6]))


@pytest.mark.parametrize("hot", [20_000, 5])
def test_repeated_passages(spark, monkeypatch, hot):
    monkeypatch.setattr(passages, "HOT", hot)
    pick = random.Random(0)
    sources = [pick.choices("abcdefgh", k=60) for _ in range(10)]
    texts = []
    for _ in range(200):
        words = []
        for _ in range(pick.randrange(5)):
            start = pick.randrange(40)
            words += pick.choice(sources)[start:start + pick.randrange(5, 60)] + pick.choices("abcdefgh", k=pick.randrange(6))
        texts.append(" ".join(words))
    texts += [*texts[:10], "x " * 50, None, ""]
    seen, expected = set(), {}
    for name, text in enumerate(texts):
        words, gone = (text or "").split(), set()
        for k in range(len(words) - 19):
            window = tuple(words[k:k + 20])
            gone |= set(range(k, k + 20)) if window in seen else set()
            seen.add(window)
        expected[name] = (len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone))
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in passages.remove_repeats(documents).collect()} == expected


def test_repeated_passages_are_stored_in_less_than_the_texts(spark):
    pick = random.Random(3)
    words = ["".join(pick.choices("abcdefghijklmnopqrstuvwxyz", k=6)) for _ in range(20_000)]
    sources = [pick.choices(words, k=200) for _ in range(1000)]
    texts = [" ".join(w for s in pick.sample(sources, 3) for w in s[pick.randrange(50):]) for _ in range(3000)]
    folder = Path(shared_dir(spark).removeprefix("file:"))
    before = set(folder.rglob("*.parquet"))
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert passages.remove_repeats(documents).where("n_removed > 0").count() > 2000
    assert sum(f.stat().st_size for f in set(folder.rglob("*.parquet")) - before) < sum(map(len, texts))


def test_attention_is_causal_and_its_gradient_right():
    rng = np.random.default_rng(1)
    texts = [rng.integers(0, attention.SYMBOLS, n) for n in (0, 1, 16, 17, 50)]
    inputs, targets = attention.windows(texts)
    assert (targets >= 0).sum() == sum(map(len, texts))
    parameters = attention.initial(np.ones(attention.SYMBOLS))
    values = attention.flat(parameters)

    def loss(v):
        logits, _ = attention.forward({k: x.astype(float) for k, x in attention.shaped(v).items()}, inputs)
        return -np.take_along_axis(logits, np.maximum(targets, 0)[..., None], 2)[..., 0][targets >= 0].mean()

    slope = attention.flat(attention.gradient(parameters, inputs, targets))
    for at in rng.integers(0, len(values), 10):
        step = np.zeros_like(values)
        step[at] = 1e-2
        assert abs((loss(values + step) - loss(values - step)) / 2e-2 - slope[at]) < 3e-3
    changed = [t.copy() for t in texts]
    changed[4][40] = (changed[4][40] + 1) % attention.SYMBOLS
    before, after = attention.score(parameters, texts)[4], attention.score(parameters, changed)[4]
    assert np.allclose(before[:40], after[:40]) and not np.allclose(before[41:], after[41:])


def test_likelihood_counts_and_held_out_gain(spark):
    # Two made-up languages: context tells which words to expect.
    pick = random.Random(4)
    texts = [" ".join(pick.choices(["Red", "green", "blue", "grey"] if n % 2 else ["one", "two", "Three", "four"], k=80)) for n in range(600)]
    texts += [None, "", "never seen before"]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = {r.doc_id: r for r in lm_score.score(documents, "doc_id % 5 = 2 or text like 'never%'", byte_bpe.load_ranks()).collect()}
    split = [[*WORDS.findall((t or "").translate(LOWER)), None] for t in texts]
    counts = collections.Counter(w for n, words in enumerate(split) if not rows[n].held_out for w in words)
    total = sum(counts.values())
    for n, words in enumerate(split):
        r = rows[n]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(words), sum(counts[w] > 0 for w in words), total)
        assert math.isclose(r.base_score, sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in words), rel_tol=1e-9)
    held = [r for r in rows.values() if r.held_out]
    assert sum(r.score for r in held) > sum(r.base_score for r in held) + len(held)


def test_slots_even_out_and_keep_their_place(spark, tmp_path):
    pick = random.Random(0)
    records = spark.createDataFrame([(n, pick.randrange(1, 2000)) for n in range(5000)], "id long, size long").withColumn("slot", slots.slot_of("id")).cache()
    totals = records.groupBy("slot").agg({"size": "sum"}).toDF("slot", "bytes")
    version, first = slots.save_map(slots.rebalance(slots.even_map(spark, 8), totals, 8), str(tmp_path / "map"))
    grown_version, grown = slots.save_map(slots.rebalance(first, totals, 9), str(tmp_path / "map"))
    assert (version, grown_version) == (1, 2)
    for slot_map, shards in ((slots.load_map(spark, str(tmp_path / "map"), 1)[1], 8), (grown, 9)):
        rows = slots.place(records, slot_map, ["id"]).collect()
        by_shard = collections.defaultdict(list)
        for r in rows:
            by_shard[r["shard"]].append(r)
        assert sorted(by_shard) == list(range(shards))
        assert all(sorted(r.position for r in v) == list(range(len(v))) for v in by_shard.values())
        sizes = [sum(r["size"] for r in v) for v in by_shard.values()]
        assert max(sizes) - min(sizes) <= 2000
    moved = first.withColumnRenamed("shard", "before").join(grown, "slot").where("before != shard").count()
    assert moved < slots.SLOTS / 3


def test_jobs_cover_all_documents(spark, sf0001):
    size = spark.read.parquet(f"{sf0001}/documents.parquet").count()
    for job in (jobs.shards, jobs.secret_scan, jobs.license_scan, jobs.benchmark_overlap, jobs.quality_rules):
        assert job(spark, sf0001).select("doc_id").distinct().count() == size


def test_pipeline(spark, sf0001):
    pipeline = importlib.import_module("corpus_pipeline")
    documents = spark.read.parquet(f"{sf0001}/documents.parquet")
    kept = documents
    for name, stage in pipeline.STAGES[:-1]:
        after = stage(spark, kept, sf0001)
        assert after.columns == documents.columns
        assert 0 < after.count() <= kept.count()
        kept = after
    result = pipeline.run(spark, sf0001)
    assert {r.doc_id for r in result.collect()} == {r.doc_id for r in kept.collect()}


def test_pipeline_keeps_columns_with_names_that_operators_use(spark, sf0001):
    pipeline = importlib.import_module("corpus_pipeline")
    names = ["spans", "kept", "hits", "items", "N_words", "clean_text"]
    documents = spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", "text", *[F.lit(n).alias(n) for n in names])
    for name, stage in pipeline.STAGES[:-1]:
        after = stage(spark, documents, sf0001)
        assert after.columns == documents.columns
        assert after.select(*names).distinct().collect() == [tuple(names)]


def test_shard_digests(spark, sf0001):
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect()}
    for r in jobs.shards(spark, sf0001).collect():
        assert (r["size"], r.text_crc32) == (len(texts[r.doc_id].encode()) + 1, crc32(texts[r.doc_id].encode()))
    for r in jobs.bpe_round_trip(spark, sf0001).collect():
        assert r.decoded_sha256 == hashlib.sha256(texts[r.doc_id].encode()).hexdigest()
