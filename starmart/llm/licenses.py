"""Finding licence texts and notices in documents.

Each template's ``GRAM``-word sequences are winnowed: of every ``WINNOW`` in a
row the smallest hash is kept. The kept ones form an inverted index, some
thousand entries that go to every task. A document position found in the index
proposes a template. The proposal is settled by aligning the template with the
document's words before and after that place, nearest words first, allowing
``BAND`` words of drift for inserted and missing words. Of proposals that
overlap, the one with the most template words found and the fewest missing is
reported.

Words of a template in braces, such as ``{version 2}``, tell it from its
siblings: they must all be found, in a row.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import ArrayType, StructType

from starmart.llm import license_texts
from starmart.llm.decontaminate import _hashes, normal_words

GRAM, WINNOW, BAND = 3, 4, 16
# Share of a template's words that must be found, in order.
LEAST_COVERAGE = 0.8
# Templates of more words are only aligned where this share of their fingerprints lies close together, in steps
# that each start where the last one ended.
LONG, LEAST_SEEDS, STEP = 4 * BAND, 0.05, 128

MATCH = "struct<license: string, matched: int, coverage: double, start: int, end: int>"

# Notices and texts by licence and part.
TEMPLATES = license_texts.load()


def _winnowed(hashes: np.ndarray) -> np.ndarray:
    """Positions of the smallest of every ``WINNOW`` hashes in a row; all of fewer."""
    if len(hashes) <= WINNOW:
        return np.arange(len(hashes))
    rows = np.lib.stride_tricks.sliding_window_view(hashes, WINNOW)
    return np.unique(rows.argmin(1) + np.arange(len(rows)))


def build_index(templates: dict[str, str]) -> dict:
    """The templates' words as ids and the inverted index of their winnowed fingerprints, as plain arrays."""
    names = sorted(templates)
    words, edges = normal_words([templates[n] for n in names])
    needed = []
    for name in names:
        _, ends = normal_words(re.split("[{}]", templates[name]))  # every second piece stood in braces
        needed.append([(int(a), int(b)) for a, b in zip(ends[1::2], ends[2::2])])
    vocabulary = pc.unique(words)
    ids = pc.index_in(words, vocabulary).to_numpy(zero_copy_only=False).astype(np.int32) + 1
    rows = []
    for number, (a, b) in enumerate(zip(edges, edges[1:])):
        hashes = _hashes(ids[a:b], GRAM)
        chosen = _winnowed(hashes) if b - a > LONG else range(len(hashes))
        rows += [(int(hashes[at]), number, int(at)) for at in chosen]
    rows.sort()
    return {
        "names": names, "needed": needed, "seeds": np.bincount([r[1] for r in rows], minlength=len(names)), "vocabulary": vocabulary, "texts": [ids[a:b] for a, b in zip(edges, edges[1:])],
        "hashes": np.array([r[0] for r in rows], np.uint64), "template": np.array([r[1] for r in rows]), "at": np.array([r[2] for r in rows]),
    }


def _aligned(template: np.ndarray, text: np.ndarray, start: int) -> list[tuple[int, int]]:
    """Most template words found in order near ``start``, as places in ``template`` and ``text``; the first such places.

    Word ``i`` of the template is looked for within ``BAND`` words of ``start + i``.
    """
    size = 2 * BAND + 1
    best = np.zeros((len(template) + 1, size + 1), np.int32)  # last column: outside of the band
    at = start - BAND + np.arange(len(template))[:, None] + np.arange(size)
    inside = (at >= 0) & (at < len(text))
    same = inside & (text[np.clip(at, 0, len(text) - 1)] == template[:, None]) if len(text) else inside
    for i in range(len(template)):
        # One row down, the band lies one word further on: same column is the diagonal, next column is above.
        best[i + 1, :size] = np.maximum.accumulate(np.maximum(best[i, :size] + same[i], best[i, 1:]))
    i, j, found = len(template), int(best[-1, :size].argmax()), []
    while i and best[i, j]:
        if j and best[i, j - 1] == best[i, j]:
            j -= 1
        elif best[i - 1, j + 1] == best[i, j]:
            i, j = i - 1, j + 1
        else:
            found.append((i - 1, start + i - 1 - BAND + j))
            i -= 1
    return found[::-1]


def align(template: np.ndarray, text: np.ndarray, start: int) -> tuple[int, int, int]:
    """Most template words found in order near ``start``: their number and the span of ``text`` from first to last."""
    found = _aligned(template, text, start)
    return (len(found), found[0][1], found[-1][1] + 1) if found else (0, 0, 0)


def _onward(template: np.ndarray, text: np.ndarray, missing: float) -> list[tuple[int, int]]:
    """``template`` aligned with ``text`` from its start on, step by step; given up when more than ``missing`` words are."""
    found, at = [], 0
    for begin in range(0, len(template), STEP):
        part = template[begin:begin + STEP]
        step = _aligned(part, text[at:at + len(part) + BAND], 0)
        found += [(begin + i, at + j) for i, j in step]
        at = found[-1][1] + 1 if step else at + len(part)
        if begin + len(part) - len(found) > missing:
            break
    return found


def _settle(template: np.ndarray, needed: list[tuple[int, int]], text: np.ndarray, place: int, at: int) -> tuple[int, int, int] | None:
    """The template's words in ``text`` and their span, given that the words from ``at`` on stand at ``place``; None if too few are found."""
    size, missing = len(template), len(template) - LEAST_COVERAGE * len(template)
    if size <= LONG:
        near = set(text[max(0, place - at - BAND):place - at + size + BAND].tolist())
        if sum(w not in near for w in template.tolist()) > missing or any(w not in near for a, b in needed for w in template[a:b].tolist()):
            return None
    before = _onward(template[:at][::-1], text[:place][::-1], missing)
    after = _onward(template[at:], text[place:], missing)
    where = {at - 1 - i: place - 1 - j for i, j in before} | {at + i: place + j for i, j in after}
    if len(where) < LEAST_COVERAGE * size or any(where.get(i, -1) != where.get(a, -size) + i - a for a, b in needed for i in range(a, b)):
        return None
    return len(where), min(where.values()), max(where.values()) + 1


def find_templates(index: dict, texts: list[str | None]) -> list[list[dict]]:
    """The templates found in each text."""
    words, edges = normal_words(texts)
    ids = pc.fill_null(pc.index_in(words, index["vocabulary"]), -1).to_numpy(zero_copy_only=False).astype(np.int32) + 1
    hashes = _hashes(ids, GRAM)
    places = np.flatnonzero(hashes)
    first, last = (np.searchsorted(index["hashes"], hashes[places], side) for side in ("left", "right"))
    several = last - first
    entries = np.repeat(first, several) + np.arange(several.sum()) - np.repeat(np.cumsum(several) - several, several)
    places = np.repeat(places, several)
    numbers, ats = index["template"][entries], index["at"][entries]
    owners = np.searchsorted(edges, places, "right") - 1
    places = places - edges[owners]
    # Copies of a long template start at least its length apart: of the starts within half of that, the one with most fingerprints is aligned.
    sizes = np.array([len(t) for t in index["texts"]])
    long = sizes[numbers] > LONG
    starts = places - ats
    regions = starts // (sizes[numbers] // 2 + 1)
    seeds, close = Counter(), defaultdict(Counter)
    for text, number, region, start in zip(*(x[long].tolist() for x in (owners, numbers, regions, starts))):
        seeds[text, number, region] += 1
        close[text, number, region][start] += 1
    chosen = {
        (*key, c.most_common(1)[0][0]) for key, c in close.items()
        if sum(seeds[key[0], key[1], key[2] + d] for d in (-1, 0, 1)) >= LEAST_SEEDS * index["seeds"][key[1]]
    }
    usable = ~long
    usable[long] = [key in chosen for key in zip(*(x[long].tolist() for x in (owners, numbers, regions, starts)))]
    proposed, spans, tried = defaultdict(list), defaultdict(list), set()
    for text, number, place, at, region, big in zip(*(x[usable].tolist() for x in (owners, numbers, places, ats, regions, long))):
        known = spans[text, number]
        if (big and (text, number, region) in tried) or any(a <= place < b and (big or b - a == sizes[number]) for a, b in known[-3:]):
            continue
        if big:
            tried.add((text, number, region))
        template = index["texts"][number]
        if match := _settle(template, index["needed"][number], ids[edges[text]:edges[text + 1]], place, at):
            known.append(match[1:])
            proposed[text].append((len(template) - 2 * match[0], match[2] - match[1], match[1], number, match[0]))
    found: list[list[dict]] = [[] for _ in texts]
    for text, matches in proposed.items():
        taken = np.zeros(edges[text + 1] - edges[text], bool)
        for _, length, start, number, matched in sorted(matches):
            if not taken[start:start + length].any():
                taken[start:start + length] = True
                found[text].append({
                    "license": index["names"][number], "matched": matched, "coverage": matched / int(sizes[number]), "start": start, "end": start + length,
                })
    return [sorted(f, key=lambda m: m["start"]) for f in found]


def scan(documents: DataFrame, templates: dict[str, str] | None = None, text: str = "text") -> DataFrame:
    """``documents`` with ``licenses``: the templates found, their coverage and their spans in words.

    Words are runs of letters and digits in lower case, counted from 0; ends
    are exclusive. Null and empty texts have none. An input column named
    ``licenses`` is replaced.
    """
    index = documents.sparkSession.sparkContext.broadcast(build_index(templates or TEMPLATES))
    rows = documents.select(*[F.col(f"`{c}`") for c in documents.columns if c.lower() != "licenses"])
    kept = rows.columns
    match = documents.sparkSession.sql(f"select cast(null as {MATCH}) m").schema["m"].dataType
    arrow = pa.list_(pa.struct({"license": pa.string(), "matched": pa.int32(), "coverage": pa.float64(), "start": pa.int32(), "end": pa.int32()}))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 500):
                batch = whole.slice(at, 500)
                found = find_templates(index.value, batch.column(text).to_pylist())
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, arrow)], names=[*kept, "licenses"])

    return rows.mapInArrow(find, StructType([*rows.schema.fields]).add("licenses", ArrayType(match)))
