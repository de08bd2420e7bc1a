"""Repeated lines, conversation prefixes and word differences of sources, against plain Python on small made-up corpora."""

from __future__ import annotations

import collections
import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from starmart.llm import divergence, seen_lines
from starmart.llm.conversation_tree import prefix_tree

LOWER = {65 + i: 97 + i for i in range(26)}
SPACES = " \t\n\x0b\x0c\r"


def _key(line):
    return line.strip(SPACES).translate(LOWER)


def _without_repeats(rows):
    """(n_lines, n_dropped, text) per row; the lowest document that has a line keeps it."""
    first = {}
    for doc, text in rows:
        for line in (text or "").split("\n"):
            if doc is not None:
                first[_key(line)] = min(doc, first.get(_key(line), doc))
    for doc, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if doc is None or len(_key(x)) < 10 or first[_key(x)] == doc]
        yield doc, len(lines), len(lines) - len(kept), "\n".join(kept)


def _documents():
    pick, line = random.Random(3), "line number {} of the made-up text"
    rows = [(n * 7 % 41, "\n".join(pick.choice(["short", " ", line.format(pick.randrange(60)), line.format(pick.randrange(9)).upper() + " \t"])
                                   for _ in range(pick.randrange(1, 12)))) for n in range(41)]
    # No text, an empty one, no id, a repeated row, an id with two texts, and one frequent line in a long text.
    rows += [(50, None), (51, ""), (None, line.format(1)), rows[0], (52, line.format(1)), (52, "own words here\n" + line.format(2))]
    return rows + [(60, "\n".join([line.format(1), "x"] * 3000)), (61, "\n" + line.format(1) + "\n"), (62, "Ünïcödé zeile   \n")]


@pytest.mark.parametrize("batches", [1, 6])
def test_lines_stay_in_the_lowest_document(spark, tmp_path, batches):
    rows = _documents()
    documents = spark.createDataFrame([(*r, 1, "x") for r in rows], "doc_id long, text string, line int, N_Lines string").repartition(5)
    found = seen_lines.drop_repeated_lines(documents, str(tmp_path / "index"), batches)
    assert sorted(found.columns) == sorted(["doc_id", "text", "line", "n_lines", "n_dropped", "clean_text"])
    got = found.select("doc_id", "n_lines", "n_dropped", F.coalesce("clean_text", F.lit(""))).collect()
    assert sorted(map(tuple, got), key=str) == sorted(_without_repeats(rows), key=str)


def test_a_batch_added_again_changes_nothing(spark, tmp_path):
    index = seen_lines.LineIndex(spark, str(tmp_path / "index"))
    lines = seen_lines.line_keys(spark.createDataFrame(_documents(), "doc_id long, text string"))
    first = [sorted(index.add(lines.where(F.col("doc") % 5 == k), str(k)).collect()) for k in range(5)]
    assert [sorted(index.add(lines.where(F.col("doc") % 5 == k), str(k)).collect()) for k in range(5)] == first
    # Four runs of the lowest level have become one.
    assert sorted(n[:6] for n in index.store.current() if n.startswith("level")) == ["level0", "level1"]


def test_no_documents(spark, tmp_path):
    none = spark.createDataFrame([], "doc_id long, text string, lang string, source string")
    assert seen_lines.drop_repeated_lines(none, str(tmp_path / "index")).count() == 0
    assert divergence.compare_sources(none).count() == 0


def _tree(conversations):
    members = collections.defaultdict(list)
    for conversation, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conversation)
    children = collections.Counter(node[:-1] for node in members if node)
    leaves, saved = collections.Counter(), collections.Counter()
    for node, ids in members.items():
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += node not in children
            saved[node[:depth]] += (len(ids) - 1) * len(node[-1][1].encode()) if node else 0
    for node, ids in members.items():
        ends = ",".join(str(c) for c in sorted(ids) if len(conversations[c]) == len(node))
        yield (min(ids), len(node), min(members[node[:-1]]) if node else None, len(ids), children[node], leaves[node], saved[node],
               hashlib.sha256(ends.encode()).hexdigest())


def test_prefix_tree(spark):
    pick = random.Random(4)
    made = {n * 997: [(pick.choice(["user", "assistant", ""]), pick.choice(["hé", "yes", ""])) for _ in range(pick.randrange(1, 6))] for n in range(300)}
    made |= {400_000 + n: made[0] for n in range(500)} | {7: []}  # many copies, and a conversation without turns
    rows = [(c, t or None, role or None, text or None, c) for c, turns in made.items() for t, (role, text) in enumerate(turns)]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, depth long").repartition(7)
    ids = spark.createDataFrame([(c,) for c in made], "conv_id long")
    assert sorted(map(tuple, prefix_tree(turns, ids).collect())) == sorted(_tree(made))
    assert prefix_tree(turns.limit(0)).count() == 0
    odd = spark.createDataFrame([(None, 1, "user", "x", 1), (3, 1, "user", "a", 1), (3, 1, "user", "a", 1)], turns.schema)
    assert sorted(r.depth for r in prefix_tree(odd).collect()) == [0, 1, 2]


def _differences(rows, top):
    counts, documents = collections.defaultdict(collections.Counter), collections.defaultdict(collections.Counter)
    for text, lang, source in rows:
        terms = re.findall("[^\x00-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
        counts[lang or "", source or ""].update(terms)
        documents[lang or ""].update(set(terms))

    def shares(count, kept):
        total = sum(count[t] for t in kept)
        return {t: 1 + 10 ** 9 * (count[t] + 1) // (total + len(kept)) for t in kept}

    for lang in documents:
        kept = [t for t, n in documents[lang].items() if n >= 3]
        sources = {s: counts[lang, s] for n, s in counts if n == lang}
        own, whole = {s: shares(c, kept) for s, c in sources.items()}, shares(sum(sources.values(), collections.Counter()), kept)
        for s, p in own.items():
            pairs = [(-sum((p[t] - q[t]) ** 2 // q[t] for t in kept), o) for o, q in own.items() if o != s]
            terms = [(-((p[t] - whole[t]) ** 2 // whole[t]), t) for t in kept if sources[s][t] and p[t] > whole[t]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                yield from ((lang, s, part, item, -value, n + 1) for n, (value, item) in enumerate(found))


def test_sources_are_compared_over_all_terms(spark, monkeypatch):
    # Small enough for several runs and pages per task; tasks get these functions by value.
    for name, value in (("BLOCK", 150), ("PAGE", 4), ("PIECE", 7)):
        monkeypatch.setattr(divergence, name, value)
    pick = random.Random(6)
    words = ["Über", "été", "日本"] + [a + b for a in "abcdefgh" for b in "XYZuvw"]
    rows = [(" ".join(pick.choices(words[n % 5 * 4:], k=pick.randrange(40))) + "9-a", pick.choice(["en", "de", None]), f"s{n % 5}") for n in range(120)]
    rows += [("once only", "xx", "a"), (None, "xx", "b"), ("", "xx", None), ("aa " * 5000, "en", "s0")]
    documents = spark.createDataFrame([(*r, "n") for r in rows], "text string, lang string, source string, term string").repartition(3)
    got = sorted(map(tuple, divergence.compare_sources(documents, top=9).collect()))
    assert got == sorted(_differences(rows, 9))
