"""Byte-level BPE encoding and decoding of whole corpora.

Texts are cut into stretches that no token crosses, each distinct stretch is
encoded once for the whole corpus, and the ids are joined back to the places
where it occurs. Decoding joins the table of token bytes to the ids.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructType

from starmart.llm import dictionary
from starmart.llm.dictionary import codes_of, pack_numbers, unpack_numbers

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Documents whose ids are put together, or decoded, at a time.
SLICE = 500

# Unicode white space, which is what \s means in the split pattern.
_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_TWO_SPACES = "[" + re.sub(r"\\[ux]([0-9a-f]{2,4})", r"\\x{\1}", _SPACE) + "]{2}"  # in Arrow's notation
# No match of the split pattern crosses the border between two of these stretches.
_STRETCH = re.compile(f" ?[^{_SPACE}]+|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+")


def load_ranks(path: str | None = None) -> dict[bytes, int]:
    """Token bytes and their ids from a rank file; by default ``byte_bpe_50k.tiktoken`` in ``TOKENIZER_DIR``."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def stretches(texts: pa.Array) -> pa.ListArray:
    """Cut texts where no token can cross: before each single space, or finer where white space comes in runs.

    The stretches of a text join back to the text.
    """
    single = pc.split_pattern(texts, " ")
    found = single.flatten()
    starts = single.offsets.to_numpy()[:-1] - single.offsets[0].as_py()
    filled = np.diff(single.offsets.to_numpy()) > 0
    spaced = np.ones(len(found), bool)
    spaced[starts[filled]] = False
    led = pc.binary_join_element_wise(pc.if_else(pa.array(spaced), " ", ""), found, "")
    cut = pa.ListArray.from_arrays(pa.array(single.offsets.to_numpy() - single.offsets[0].as_py(), pa.int32()), led)
    runs = np.flatnonzero(pc.match_substring_regex(texts, _TWO_SPACES).to_numpy(zero_copy_only=False))
    if not len(runs):
        return cut
    finer = pa.array([_STRETCH.findall(t) for t in texts.take(pa.array(runs)).to_pylist()], pa.list_(pa.string()))
    chosen = np.arange(len(texts))
    chosen[runs] = len(texts) + np.arange(len(runs))
    return pa.concat_arrays([cut, finer]).take(pa.array(chosen))


def _ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Indices start, start + 1, ... for each pair of a start and a length, one after another."""
    ends = np.cumsum(lengths)
    return np.repeat(starts - (ends - lengths), lengths) + np.arange(ends[-1] if len(ends) else 0)


def encode(documents: DataFrame, ranks: dict[bytes, int], text: str = "text") -> DataFrame:
    """``documents`` with ``ids`` (array of int) in place of the text, as the tiktoken library encodes ordinary text.

    Null text is encoded like empty text, to no ids. An input column named
    ``ids`` is replaced; all others are kept.
    """
    shared = documents.sparkSession.sparkContext.broadcast(ranks)
    width = 2 if max(ranks.values()) < 1 << 16 else 4  # bytes of an id

    def encode_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import tiktoken
        import zstandard

        compress = zstandard.ZstdCompressor(level=1).compress
        encoding = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=shared.value, special_tokens={})
        known: dict[bytes, bytes] = {}  # equal words meet in one task
        for batch in batches:
            rows = []
            for n, packed in zip(batch.column("n").to_pylist(), batch.column("packed").to_pylist()):
                data, ids = zstandard.decompress(packed), []
                edges = (8 * n + np.cumsum([0, *unpack_numbers(data, n, 4 * n)])).tolist()
                for start, end in zip(edges, edges[1:]):
                    word = data[start:end]
                    if (found := known.get(word)) is None:
                        found = known[word] = np.array(encoding.encode_ordinary(word.decode()), f"<u{width}").tobytes()
                    ids.append(found)
                # The ids take the place of the words.
                rows.append(compress(data[:4 * n] + pack_numbers(np.fromiter(map(len, ids), np.int64, n)) + b"".join(ids)))
            yield pa.RecordBatch.from_arrays([batch.column("block"), batch.column("n"), pa.array(rows, pa.binary())], names=["block", "n", "packed"])

    def assemble(rows: pa.Table, values: pa.Table) -> pa.Table:
        import zstandard

        total = sum(values.column("n").to_pylist())
        lengths, where, parts, reached = np.zeros(total, np.int64), np.zeros(total, np.int64), [], 0
        for n, packed in zip(values.column("n").to_pylist(), values.column("packed").to_pylist()):
            data = zstandard.decompress(packed)
            codes, sizes = np.cumsum(unpack_numbers(data, n, 0)), unpack_numbers(data, n, 4 * n) // width
            lengths[codes], where[codes] = sizes, reached + np.cumsum(sizes) - sizes
            parts.append(np.frombuffer(data, f"<u{width}", offset=8 * n))
            reached += len(parts[-1])
        flat = np.concatenate([*parts, np.zeros(0, f"<u{width}")])
        done = []
        for part in rows.select(["row", "codes"]).to_batches(SLICE):
            ids = [np.zeros(0, np.int32)]
            for stored in part.column("codes").to_pylist():
                codes = codes_of(stored)
                ids.append(flat[_ragged(where[codes], lengths[codes])].astype(np.int32))
            offsets = np.cumsum([len(x) for x in ids]).astype(np.int32)
            done.append(pa.RecordBatch.from_arrays([part.column("row"), pa.ListArray.from_arrays(offsets, np.concatenate(ids))], names=["row", "ids"]))
        return pa.Table.from_batches(done, pa.schema([rows.schema.field("row"), ("ids", pa.list_(pa.int32()))]))

    kept = documents.select(*[F.col(f"`{c}`") for c in documents.columns if c.lower() != "ids"])
    table = dictionary.coded(kept, stretches, text, name="stretches")
    found = dictionary.packed_entries(table).repartition("bucket").mapInArrow(encode_words, "block long, n int, packed binary")
    schema = StructType().add(table.schema["row"]).add("ids", ArrayType(IntegerType()))
    return dictionary.rejoin(table, found, assemble, schema).select("row.*", "ids")


def decode(encoded: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """``encoded`` with ``decoded``, the bytes that its ``ids`` stand for. Null ids give null."""
    table = [b""] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        table[rank] = token
    shared = encoded.sparkSession.sparkContext.broadcast(table)  # one entry per token of the vocabulary

    def join_bytes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token = shared.value.__getitem__
        for batch in batches:
            for part in (batch.slice(start, SLICE) for start in range(0, batch.num_rows, SLICE)):
                decoded = [b"".join(map(token, x.values.to_numpy().tolist())) if x.is_valid else None for x in part.column("ids")]
                columns = [part.column(c) for c in kept]
                yield pa.RecordBatch.from_arrays([*columns, pa.array(decoded, pa.binary())], names=[*kept, "decoded"])

    rows = encoded.drop("decoded")
    kept = rows.columns
    return rows.mapInArrow(join_bytes, StructType([*rows.schema.fields]).add("decoded", "binary"))
