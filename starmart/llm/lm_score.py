"""How likely each text is under a language model trained on the corpus.

A word's probability has two factors. A causal self-attention model predicts,
from the subword ids that the words before it begin with, the one that the next
word begins with (rare ones together count as one). The word's share among all
words of that beginning comes from its count in the training texts. The counts
cover every training text, and so does the attention model's single pass of
training: each task trains on its own documents from the common parameters,
and the results are averaged after each of ``ROUNDS`` rounds.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window, functions as F
from pyspark.sql.types import StructType

from starmart.llm import attention, dictionary
from starmart.llm.attention import SYMBOLS, score as attention_score, shaped, train as train_attention, flat
from starmart.llm.byte_bpe import SPLIT_PATTERN
from starmart.llm.dictionary import codes_of
from starmart.sources.tables import materialize

ROUNDS = 4
# The last symbol closes a text, symbol 0 stands for all rare beginnings.
END, RARE = SYMBOLS - 1, 0


def lower_words(texts: pa.Array) -> pa.ListArray:
    """Words between ASCII white space, with A-Z in lower case."""
    cut = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    words = cut.flatten()
    filled = pc.greater(pc.binary_length(words), 0)
    before = np.concatenate([[0], np.cumsum(filled.to_numpy(zero_copy_only=False))])
    edges = cut.offsets.to_numpy() - cut.offsets[0].as_py()
    return pa.ListArray.from_arrays(pa.array(before[edges], pa.int32()), words.filter(filled))


def _with_beginnings(entries: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Per block and word: its count in all training texts, its first subword id, and whether this is the word's first row."""
    shared = entries.sparkSession.sparkContext.broadcast(ranks)

    def begin(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import tiktoken

        encoding = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=shared.value, special_tokens={})
        last, lead = None, 0
        for batch in batches:
            leads, first = [], []
            for word in batch.column("word").to_pylist():  # equal words follow each other
                first.append(word != last)
                if word != last:
                    last, lead = word, encoding.encode_ordinary(" " + word)[0]
                leads.append(lead)
            yield pa.RecordBatch.from_arrays(
                [*[batch.column(c) for c in ("block", "code", "count")], pa.array(leads, pa.int32()), pa.array(first)],
                names=["block", "code", "count", "lead", "first"],
            )

    counted = entries.withColumn("count", F.sum("weight").over(Window.partitionBy("word")))
    return counted.select("block", "code", "word", "count").mapInArrow(begin, "block long, code int, count long, lead int, first boolean")


def _average(models: DataFrame, before: np.ndarray) -> np.ndarray:
    """The mean of the tasks' parameters, weighted by the words they trained on; one row per parameter reaches the driver."""
    each = models.select("words", F.posexplode("parameters").alias("at", "value"))
    mean = each.groupBy("at").agg((F.sum(F.col("value") * F.col("words")) / F.sum("words")).alias("value")).collect()
    after = before.copy()
    for r in mean:
        after[r["at"]] = r["value"]
    return after


def _train(sequences: DataFrame, frequencies: np.ndarray) -> np.ndarray:
    """Attention parameters after one pass over all training sequences."""
    values = flat(attention.initial(frequencies))

    def training(start: np.ndarray):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            parameters, moments, words = shaped(start), (np.zeros_like(start), np.zeros_like(start), 0), 0
            for batch in batches:
                for at in range(0, batch.num_rows, 1000):
                    texts = [np.frombuffer(s, np.uint8) & 127 for s in batch.column("symbols")[at:at + 1000].to_pylist()]
                    parameters, moments = train_attention(parameters, texts, moments)
                    words += sum(map(len, texts))
            if words:
                yield pa.RecordBatch.from_arrays([pa.array([float(words)]), pa.array([flat(parameters)], pa.list_(pa.float64()))], names=["words", "parameters"])

        return run

    for part in range(ROUNDS):
        rows = sequences.where(~F.col("held_out") & (F.pmod(F.xxhash64("symbols"), F.lit(ROUNDS)) == part)).select("symbols")
        values = _average(rows.mapInArrow(training(values), "words double, parameters array<double>"), values)
    return values


def score(documents: DataFrame, held_out: str, ranks: dict[bytes, int], text: str = "text") -> DataFrame:
    """Score the texts of ``documents``, learning from those for which the SQL condition ``held_out`` is false.

    Returns the other columns of ``documents`` with ``held_out``, ``n_tokens``
    (words and one end), ``n_known`` (those seen in training),
    ``train_tokens``, ``base_score`` (log10 probability by word counts alone)
    and ``score`` (by the model). Null and empty texts consist of their end.
    Input columns of these names are replaced.
    """
    added = ["held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"]
    held = F.coalesce(F.expr(held_out), F.lit(False))
    kept = [F.col(f"`{c}`") for c in documents.columns if c.lower() not in added]
    table = dictionary.coded(documents.select(*kept, held.alias("held_out")), lower_words, text, "if(held_out, 0, 1)", "words")
    found = materialize(_with_beginnings(dictionary.entries(table), ranks), "word-counts")

    ends = table.where("codes is not null and not row.held_out").count()
    by_lead = found.where("first and count > 0").groupBy("lead").agg(F.sum("count").alias("count"), F.count("*").alias("words"))
    leads = sorted(by_lead.collect(), key=lambda r: (-r["count"], r["lead"]))  # one row per subword id at most
    tokens = sum(r["count"] for r in leads) + ends
    distinct = sum(r["words"] for r in leads) + (ends > 0)
    symbol = np.full(max(ranks.values()) + 1, RARE, np.uint8)
    frequencies = np.zeros(SYMBOLS)
    frequencies[END] = ends + 1 if ends else 0
    for place, r in enumerate(leads):
        symbol[r["lead"]] = place + 1 if place + 1 < END else RARE
        frequencies[symbol[r["lead"]]] += r["count"] + r["words"]

    def assemble(rows: pa.Table, values: pa.Table) -> pa.Table:
        count = values.column("count").to_numpy()
        signs = symbol[values.column("lead").to_numpy()] | np.where(count > 0, 0, 128).astype(np.uint8)  # 128 marks unknown words
        weight = np.log10(count + 1.0)
        texts = [codes_of(c) for c in rows.column("codes").to_pylist()]
        end = np.array([END | (0 if ends else 128)], np.uint8)
        signed = [np.concatenate([signs[t], end]) for t in texts]
        row = rows.column("row").combine_chunks()
        return pa.table({
            "row": row.chunk(0) if isinstance(row, pa.ChunkedArray) else row,
            "n_tokens": pa.array([len(s) for s in signed], pa.int64()), "n_known": pa.array([int((s < 128).sum()) for s in signed], pa.int64()),
            "counts": pa.array([float(weight[t].sum() + np.log10(ends + 1.0)) for t in texts]), "symbols": pa.array([s.tobytes() for s in signed], pa.binary()),
        })

    schema = StructType().add(table.schema["row"]).add("n_tokens", "long").add("n_known", "long").add("counts", "double").add("symbols", "binary")
    sequences = materialize(
        dictionary.rejoin(table, found.select("block", "code", "count", "lead"), assemble, schema)
        .select("row", F.col("row.held_out").alias("held_out"), "n_tokens", "n_known", "counts", "symbols"), "symbol-sequences",
    )
    parameters = _train(sequences, frequencies)
    overall = np.log(np.maximum(frequencies, 1) / max(1.0, frequencies.sum()))

    def by_model(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        p = shaped(parameters)
        for whole in batches:
            for at in range(0, whole.num_rows, 1000):
                batch = whole.slice(at, 1000)
                signed = [np.frombuffer(s, np.uint8) for s in batch.column("symbols").to_pylist()]
                found = attention_score(p, [s & 127 for s in signed])
                gain = [float((f - overall[s & 127])[s < 128].sum() / np.log(10)) for f, s in zip(found, signed)]
                yield pa.RecordBatch.from_arrays([*[batch.column(c) for c in carried], pa.array(gain, pa.float64())], names=[*carried, "gain"])

    carried = ["row", "n_tokens", "n_known", "counts"]
    scored = sequences.select(*carried).schema
    base = F.col("counts") - F.col("n_tokens") * F.lit(float(np.log10(tokens + distinct + 1)))
    return sequences.select(*carried, "symbols").mapInArrow(by_model, StructType([*scored.fields]).add("gain", "double")).select(
        "row.*", "n_tokens", "n_known", F.lit(tokens).cast("long").alias("train_tokens"), base.alias("base_score"), (base + F.col("gain")).alias("score")
    )
