"""Turning raw documents into token ids for training.

``STAGES`` runs in order. Every stage takes ``(spark, docs, data_dir)`` and
returns what it keeps of ``docs``; all but the last return the columns of the
``documents`` table. ``run`` applies them to that table and stores each result,
so that a lost executor repeats one stage at most.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, functions as F

from starmart.llm import byte_bpe, credentials, decontaminate, quality, simhash
from starmart.sources.extract import read_table
from starmart.sources.tables import materialize


def _on_texts(docs: DataFrame, step: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """What ``step`` keeps of ``docs``, with all their columns.

    Columns other than ``doc_id`` and ``text`` travel under names that no
    operator uses, so an operator's own columns cannot replace them.
    ``n_chars`` is counted anew, as texts may change.
    """
    hidden = {c: c if c in ("doc_id", "text") else f"_column{n}" for n, c in enumerate(docs.columns)}
    done = step(docs.select(*[F.col(f"`{c}`").alias(name) for c, name in hidden.items()]))
    kept = done.select(*[F.col(name).alias(c) for c, name in hidden.items()])
    return kept.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else kept


def apply_quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents of low quality; take navigation, boilerplate and noise lines out of the rest."""
    return _on_texts(docs, lambda given: quality.assess(given).where("kept").withColumn("text", F.col("clean_text")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the first document of each group of near-duplicates."""
    return simhash.keep_one(docs, distance=3, size=3)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that contain a passage of the ``benchmark`` table."""
    return _on_texts(docs, lambda given: decontaminate.drop_contaminated(given, read_table(spark, data_dir, "benchmark")))


def remove_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Put a mark in place of every credential; no document is dropped."""
    return _on_texts(docs, lambda given: credentials.redact(credentials.scan(given)))


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The token ids of every document, in place of its text."""
    encoded = byte_bpe.encode(docs.select("doc_id", "lang", "source", "text"), byte_bpe.load_ranks())
    return encoded.withColumn("n_tokens", F.size("ids").cast("long"))


STAGES = [
    ("quality rules", apply_quality_rules),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("secrets", remove_secrets),
    ("token ids", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of ``data_dir``."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
