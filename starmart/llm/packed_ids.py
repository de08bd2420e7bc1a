"""Token ids in packed files, in document order.

Files hold rows of whole documents' ids in blocks of ``BLOCK`` values. Each
block stores its smallest value and the differences to it, packed at the bit
width that fits most of them (``FITTING`` percent); the few larger ones are
patched from an exception list. An index of block starts allows reading from
any block on. Rows travel through Spark's own writer, so the files can lie on
any storage that Spark reaches, and a failed task leaves nothing behind.
"""

from __future__ import annotations

import re
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from starmart.llm.byte_bpe import SPLIT_PATTERN, stretches

BLOCK = 256
FITTING = 90
# Ids per stored row, but for the rest of a document that is longer.
ROW_IDS = 1 << 18
# Matches of the split pattern whose ids a worker keeps; the rest are encoded again.
REMEMBERED = 400_000

STORED = "file int, number int, doc_ids array<bigint>, lengths array<bigint>, n_ids bigint, minima binary, widths binary, starts binary, packed binary, patch_at binary, patches binary"


def _overlaps(width: int) -> Iterator[tuple[int, int, int]]:
    """How eight values of ``width`` bits lie in ``width`` bytes: value, byte, and how far the value's last bit is left of the byte's."""
    for value in range(8):
        for byte in range(value * width // 8, ((value + 1) * width + 7) // 8):
            yield value, byte, (value + 1) * width - 8 * (byte + 1)


def _shifted(numbers: np.ndarray, left: int) -> np.ndarray:
    return numbers << np.uint32(left) if left >= 0 else numbers >> np.uint32(-left)


def _pack_bits(values: np.ndarray, width: int) -> np.ndarray:
    """The low ``width`` bits of each value, first value and highest bit first. Takes and returns a row per block."""
    eighths = np.ascontiguousarray((values & np.uint32((1 << width) - 1)).reshape(-1, 8).T)
    octets = np.zeros((width, eighths.shape[1]), np.uint8)
    for value, byte, left in _overlaps(width):
        octets[byte] |= _shifted(eighths[value], -left).astype(np.uint8)
    return octets.T.reshape(len(values), -1)


def _unpack_bits(data: np.ndarray, width: int) -> np.ndarray:
    """The values that ``_pack_bits`` was given, a row per block."""
    octets = np.ascontiguousarray(data.reshape(-1, width).T).astype(np.uint32)
    eighths = np.zeros((8, octets.shape[1]), np.uint32)
    for value, byte, left in _overlaps(width):
        eighths[value] |= _shifted(octets[byte], left)
    return (eighths & np.uint32((1 << width) - 1)).T.reshape(len(data), -1)


def pack(ids: np.ndarray) -> dict[str, bytes]:
    """Non-negative ids below 2**32 as patched frame-of-reference blocks."""
    blocks = np.zeros(-(-len(ids) // BLOCK) * BLOCK, np.uint32)
    blocks[:len(ids)] = ids
    if len(ids):
        blocks[len(ids):] = ids[-1]
    blocks = blocks.reshape(-1, BLOCK)
    minima = blocks.min(1) if len(blocks) else np.zeros(0, np.uint32)
    above = blocks - minima[:, None]
    fitting = np.partition(above, BLOCK * FITTING // 100, axis=1)[:, BLOCK * FITTING // 100] if len(blocks) else minima
    widths = np.frexp(fitting.astype(np.float64))[1].astype(np.uint8)
    sizes = widths.astype(np.int64) * (BLOCK // 8)
    starts = np.cumsum(sizes) - sizes
    packed = np.zeros(int(sizes.sum()), np.uint8)
    for width in np.unique(widths[widths > 0]):
        chosen = np.flatnonzero(widths == width)
        packed[starts[chosen, None] + np.arange(int(width) * BLOCK // 8)] = _pack_bits(above[chosen], int(width))
    over = np.flatnonzero((above.astype(np.uint64) >> widths[:, None].astype(np.uint64)).ravel())
    return {
        "minima": minima.astype("<u4").tobytes(), "widths": widths.tobytes(), "starts": starts.astype("<u4").tobytes(),
        "packed": packed.tobytes(), "patch_at": over.astype("<u4").tobytes(), "patches": above.ravel()[over].astype("<u4").tobytes(),
    }


def unpack(stored: dict[str, bytes], n_ids: int) -> np.ndarray:
    """The ids that ``pack`` was given."""
    minima, starts, patch_at, patches = (np.frombuffer(stored[k], "<u4") for k in ("minima", "starts", "patch_at", "patches"))
    widths, packed = np.frombuffer(stored["widths"], np.uint8), np.frombuffer(stored["packed"], np.uint8)
    above = np.zeros((len(widths), BLOCK), np.uint32)
    for width in np.unique(widths[widths > 0]):
        chosen = np.flatnonzero(widths == width)
        above[chosen] = _unpack_bits(packed[starts[chosen, None].astype(np.int64) + np.arange(int(width) * BLOCK // 8)], int(width))
    above.ravel()[patch_at] = patches
    return (above + minima[:, None]).ravel()[:n_ids]


# Byte-level BPE writes each byte as a character: printable Latin-1 as itself, the rest from code point 256 on.
_PRINTABLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
_REST = [b for b in range(256) if b not in _PRINTABLE]
ALPHABET = {b: b if b in _PRINTABLE else 256 + _REST.index(b) for b in range(256)}
_SPACE = chr(ALPHABET[ord(" ")])

# The split pattern for text of ASCII characters alone, where Python's own engine finds the same matches several times faster.
_ASCII_PATTERN = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?[A-Za-z]+| ?[0-9]+| ?[^\sA-Za-z0-9]+|\s+(?!\S)|\s+", re.ASCII)

_tokenizers: dict = {}


class _Encoder:
    """Encodes stretches of text by a byte-level BPE file of the tokenizers library, each match of the split pattern once."""

    def __init__(self, definition: str):
        import regex
        from tokenizers import Tokenizer

        self.model, self.find = Tokenizer.from_str(definition).model, regex.compile(SPLIT_PATTERN).findall
        self.known: dict[str, bytes] = {}

    def encode(self, words: list[str]) -> list[bytes]:
        """The ids of each word as little-endian bytes."""
        if len(self.known) > REMEMBERED:
            self.known.clear()
        known, new, ids = self.known, self._encode_match, []
        for word in words:
            if (found := known.get(word)) is None:
                parts = _ASCII_PATTERN.findall(word) if word.isascii() else self.find(word)
                found = b"".join([known.get(part) or new(part) for part in parts])
            ids.append(found)
        return ids

    def _encode_match(self, part: str) -> bytes:
        plain = part.isascii() and part.isprintable()
        written = part.replace(" ", _SPACE) if plain else part.encode().decode("latin1").translate(ALPHABET)
        found = self.known[part] = array("I", [token.id for token in self.model.tokenize(written)]).tobytes()
        return found


def _encoder(definition: str) -> _Encoder:
    """The encoder of a tokenizer file, kept by each Python worker between its tasks."""
    if definition not in _tokenizers:
        _tokenizers.clear()
        _tokenizers[definition] = _Encoder(definition)
    return _tokenizers[definition]


def write(documents: DataFrame, tokenizer_path: str, folder: str, end_id: int = 0, text: str = "text", id_column: str = "doc_id") -> None:
    """Tokenize ``documents`` by a byte-level BPE file of the tokenizers library and store the ids in ``folder``, in ascending order of document.

    ``end_id`` closes every document. Null and empty texts have that id alone.
    Documents with a null id come first; repeated ids are all kept.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        shared = documents.sparkSession.sparkContext.broadcast(file.read())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(shared.value)
        end, place = np.array([end_id], "<u4").tobytes(), TaskContext.get().partitionId()
        held: list[bytes] = []
        names: list[int | None] = []
        number = size = 0

        def row() -> pa.RecordBatch:
            ids = np.frombuffer(b"".join(held), "<u4")
            values = {"file": place, "number": number, "doc_ids": names, "lengths": [len(x) // 4 for x in held], "n_ids": len(ids)} | pack(ids)
            return pa.RecordBatch.from_pylist([values], schema)

        for batch in batches:
            for at in range(0, batch.num_rows, 2000):
                part = batch.slice(at, 2000)
                cut = stretches(part.column("text"))
                coded = cut.flatten().dictionary_encode()
                ids = encoder.encode(coded.dictionary.to_numpy(zero_copy_only=False).tolist())
                codes, edges = coded.indices.to_numpy(zero_copy_only=False).tolist(), cut.offsets.to_pylist()
                for name, a, b in zip(part.column("id").to_pylist(), edges, edges[1:]):
                    held.append(b"".join(map(ids.__getitem__, codes[a - edges[0]:b - edges[0]])) + end)
                    names.append(name)
                    size += len(held[-1]) // 4
                    if size >= ROW_IDS:
                        yield row()
                        held, names, number, size = [], [], number + 1, 0
        if held:
            yield row()

    schema = _arrow_schema()
    ordered = documents.select(F.col(id_column).cast("long").alias("id"), F.coalesce(text, F.lit("")).alias("text"))
    ordered.repartitionByRange("id").sortWithinPartitions("id").mapInArrow(encode, STORED).write.parquet(folder)


def _arrow_schema() -> pa.Schema:
    numbers = {"file": pa.int32(), "number": pa.int32(), "doc_ids": pa.list_(pa.int64()), "lengths": pa.list_(pa.int64()), "n_ids": pa.int64()}
    return pa.schema([*numbers.items(), *[(k, pa.binary()) for k in ("minima", "widths", "starts", "packed", "patch_at", "patches")]])


def read(spark: SparkSession, folder: str) -> DataFrame:
    """The stored documents: ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens``, ``ids_crc32``, ``ids`` (little-endian bytes)."""
    stored = spark.read.parquet(folder)

    def unpack_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for r in batch.to_pylist():
                ids = unpack(r, r["n_ids"]).astype("<u4")
                edges = np.cumsum([0, *r["lengths"]])
                parts = [ids[a:b].tobytes() for a, b in zip(edges, edges[1:])]
                yield pa.RecordBatch.from_arrays([
                    pa.array([r["file"]] * len(parts), pa.int32()), pa.array([r["number"]] * len(parts), pa.int32()), pa.array(r["doc_ids"], pa.int64()),
                    pa.array(edges[:-1], pa.int64()), pa.array(r["lengths"], pa.int64()), pa.array(map(zlib.crc32, parts), pa.int64()), pa.array(parts, pa.binary()),
                ], names=["file", "number", "doc_id", "at", "n_tokens", "ids_crc32", "ids"])

    # Where each row starts: a running sum over the rows' own totals, first by file, then within it.
    before = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)  # one row per file
    files = stored.groupBy("file").agg(F.sum("n_ids").alias("n")).select("file", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("file_start"))
    inside = Window.partitionBy("file").orderBy("number").rowsBetween(Window.unboundedPreceding, -1)
    starts = stored.select("file", "number", F.coalesce(F.sum("n_ids").over(inside), F.lit(0)).alias("row_start")).join(files, "file")
    documents = stored.mapInArrow(unpack_rows, "file int, number int, doc_id long, at long, n_tokens long, ids_crc32 long, ids binary")
    return documents.join(starts, ["file", "number"]).select(
        "doc_id", (F.col("file_start") + F.col("row_start") + F.col("at")).alias("start"), "n_tokens", "ids_crc32", "ids"
    )
