"""Dictionary-coded documents, for work that is done once per distinct word.

A corpus repeats its words, so a costly step per word is worth doing once per
distinct word. ``coded`` splits each document into pieces, replaces them by
codes into a dictionary per block of documents, and stores both. ``entries``
lists the dictionaries' words for a shuffle by word, and ``rejoin`` brings what
was found for each word back to the documents, block by block. What is
shuffled grows with the distinct words of blocks, not with the text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructType

from starmart.sources.tables import materialize_bucketed

# Text per block. A block's documents and dictionary are held in memory by one task.
BLOCK_BYTES = 32 << 20

Split = Callable[[pa.Array], pa.ListArray]


def _narrow(codes: np.ndarray) -> bytes:
    """Codes below 2**24 as three planes of bytes: the upper planes are nearly constant and compress well."""
    return codes.astype("<u4").view(np.uint8).reshape(-1, 4)[:, :3].T.tobytes()


def pack_numbers(numbers: np.ndarray) -> bytes:
    """Numbers below 2**32 as four planes of bytes."""
    return numbers.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes()


def unpack_numbers(data: bytes, n: int, at: int) -> np.ndarray:
    """The ``n`` numbers packed from byte ``at`` of ``data`` on."""
    return np.ascontiguousarray(np.frombuffer(data, np.uint8, 4 * n, at).reshape(4, n).T).view("<u4").ravel().astype(np.int64)


def codes_of(stored: bytes) -> np.ndarray:
    """The inverse of the stored form of a document's codes."""
    import zstandard

    flat = np.frombuffer(zstandard.decompress(stored) if stored else b"", np.uint8).reshape(3, -1).astype(np.uint32)
    return flat[0] | flat[1] << 8 | flat[2] << 16


def _blocks(batches: Iterable[pa.RecordBatch], limit: int) -> Iterator[pa.Table]:
    held, size = [], 0
    for batch in batches:
        # A batch may itself be larger than a block.
        lengths = np.cumsum(pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy(zero_copy_only=False))
        start = 0
        while start < batch.num_rows:
            done = lengths[start - 1] if start else 0
            end = max(start + 1, int(np.searchsorted(lengths, done + limit - size, "right")))
            held.append(batch.slice(start, end - start))
            size += int(lengths[end - 1] - done)
            start = end
            if size >= limit:
                yield pa.Table.from_batches(held)
                held, size = [], 0
    if held:
        yield pa.Table.from_batches(held)


def coded(documents: DataFrame, split: Split, text: str = "text", weight: str = "1", name: str = "coded") -> DataFrame:
    """Split, code and store ``documents``.

    ``split`` turns an array of strings into a list array of pieces. ``weight``
    is an integer SQL expression per document; dictionary words carry the sum
    of the weights of their occurrences. The stored table has, per document,
    its ``block``, its other columns in ``row`` and its ``codes``, and per
    block one row with the dictionary: ``words`` and ``weights``.
    """
    kept = [F.col(f"`{c}`") for c in documents.columns if c != text] or [F.lit(None).cast("int").alias("none")]
    packed = documents.select(F.struct(*kept).alias("row"), F.coalesce(F.col(text), F.lit("")).alias("text"), F.expr(weight).cast("int").alias("weight"))
    row = packed.schema["row"].dataType
    schema = StructType().add("block", "long").add("row", row).add("codes", "binary").add("words", ArrayType(StringType())).add("weights", ArrayType(LongType()))

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import zstandard

        compress = zstandard.ZstdCompressor(level=1, write_checksum=False).compress
        block = TaskContext.get().partitionId() << 32
        for table in _blocks(batches, BLOCK_BYTES):
            # A few documents at a time, so that only codes and distinct words of a block are in memory beside its text.
            parts, counts, pieces = table.to_batches(1000), [], []
            for part in parts:
                lists = split(part.column("text"))
                counts.append(pc.list_value_length(lists).to_numpy(zero_copy_only=False))
                pieces.append(lists.flatten().dictionary_encode())
            pieces = pa.chunked_array(pieces, pa.dictionary(pa.int32(), pa.string())).unify_dictionaries()
            words = pieces.chunk(0).dictionary
            codes = [chunk.indices.to_numpy(zero_copy_only=False) for chunk in pieces.chunks]
            times, weights = np.zeros(len(words), np.int64), np.zeros(len(words), np.int64)
            for part, n, c in zip(parts, counts, codes):
                times += np.bincount(c, minlength=len(words))
                weights += np.bincount(c, np.repeat(part.column("weight").to_numpy(), n), len(words)).astype(np.int64)
            # Frequent words get small codes.
            order = np.argsort(-times, kind="stable")
            rank = np.empty(len(words), np.uint32)
            rank[order] = np.arange(len(words), dtype=np.uint32)
            for part, n, c in zip(parts, counts, codes):
                ends = np.cumsum(n)
                stored = [compress(_narrow(rank[c[end - size:end]])) if size else b"" for end, size in zip(ends, n)]
                yield pa.RecordBatch.from_arrays([
                    pa.array([block] * len(stored), pa.int64()), part.column("row"), pa.array(stored, pa.binary()),
                    pa.nulls(len(stored), pa.list_(pa.string())), pa.nulls(len(stored), pa.list_(pa.int64())),
                ], names=["block", "row", "codes", "words", "weights"])
            yield pa.RecordBatch.from_arrays([
                pa.array([block], pa.int64()), pa.nulls(1, table.schema.field("row").type), pa.array([None], pa.binary()),
                pa.ListArray.from_arrays([0, len(words)], words.take(pa.array(order))),
                pa.ListArray.from_arrays([0, len(words)], pa.array(weights[order])),
            ], names=["block", "row", "codes", "words", "weights"])
            block += 1
            del table, parts, pieces, codes, words
            pa.default_memory_pool().release_unused()

    return materialize_bucketed(packed.mapInArrow(code, schema), name, "block", "zstd")


def entries(table: DataFrame) -> DataFrame:
    """The dictionary words of all blocks: ``block``, ``code``, ``word``, ``weight``."""
    both = table.where("words is not null").select("block", F.posexplode(F.arrays_zip("words", "weights")).alias("code", "e"))
    return both.select("block", "code", F.col("e.words").alias("word"), F.col("e.weights").alias("weight"))


def packed_entries(table: DataFrame) -> DataFrame:
    """The dictionary words of all blocks, packed: ``bucket``, ``block``, number of words ``n`` and ``packed``.

    Equal words have equal buckets. A row holds a block's words of one bucket,
    so a shuffle by bucket moves few rows. Buckets grow in number with the
    corpus, so that each holds a bounded share of its words; few large rows
    compress better than many small ones. ``packed`` is compressed and holds the steps between the words' codes, their lengths in
    bytes, and their bytes.
    """
    dictionaries = table.where("words is not null").select("block", "words")
    buckets = 256 + dictionaries.select("block").count()

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import xxhash
        import zstandard

        digest, compress = xxhash.xxh3_64_intdigest, zstandard.ZstdCompressor(level=1).compress
        for batch in batches:
            for block, words in zip(batch.column("block").to_pylist(), batch.column("words")):
                words = words.values.cast(pa.large_binary())
                bucket = np.fromiter(map(digest, words.to_pylist()), np.uint64, len(words)) % np.uint64(buckets)
                order = np.argsort(bucket, kind="stable")  # codes stay in order within a bucket
                found, starts = np.unique(bucket[order], return_index=True)
                dealt = words.take(pa.array(order))
                offsets, data = np.frombuffer(dealt.buffers()[1], np.int64)[:len(dealt) + 1], memoryview(dealt.buffers()[2] or b"")
                edges = [*starts.tolist(), len(order)]
                packed = [
                    compress(pack_numbers(np.diff(order[a:b], prepend=0)) + pack_numbers(np.diff(offsets[a:b + 1])) + bytes(data[offsets[a]:offsets[b]]))
                    for a, b in zip(edges, edges[1:])
                ]
                yield pa.RecordBatch.from_arrays([
                    pa.array(found.astype(np.int64)), pa.array([block] * len(found), pa.int64()), pa.array(np.diff(edges), pa.int32()), pa.array(packed, pa.binary()),
                ], names=["bucket", "block", "n", "packed"])

    return dictionaries.mapInArrow(deal, "bucket long, block long, n int, packed binary")


def rejoin(table: DataFrame, found: DataFrame, assemble: Callable[[pa.Table, pa.Table], pa.Table], schema: str | StructType) -> DataFrame:
    """Bring ``found`` (``block``, ``code`` or packed rows, and more) back to the documents of each block.

    ``assemble`` gets a block's documents (``row`` and ``codes``) and its
    entries of ``found``, in order of code if they have one, and returns rows
    of ``schema``.
    """
    def by_code(documents: pa.Table, values: pa.Table) -> pa.Table:
        return assemble(documents, values.sort_by("code") if "code" in values.column_names else values)

    documents = table.where("codes is not null").select("block", "row", "codes")
    return documents.groupBy("block").cogroup(found.groupBy("block")).applyInArrow(by_code, schema)
