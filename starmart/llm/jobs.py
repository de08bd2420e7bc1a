"""The operators applied to the tables of a data folder, one function per job.

Each takes ``(spark, data_dir)``, works on the whole ``documents`` table and
returns one row per document. Texts and spans are summed up as counts and
digests, so that a result can be compared without copying the corpus.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from starmart.llm import (
    byte_bpe, credentials, decontaminate, divergence, licenses, lm_score, packed_ids, passages, quality, seen_lines, simhash, slots,
)
from starmart.session import run_id, store_dir
from starmart.sources.extract import read_table
from starmart.sources.tables import materialize

SHARDS = 16


def _documents(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text", *columns)


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line-first quality measures and verdict of every document."""
    return quality.assess(_documents(spark, data_dir)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"
    )


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials in every document: counts of the plain kinds, all spans, and a digest of the plain ones."""
    spans = F.col("spans")

    def listed(chosen: Column) -> Column:
        return F.array_join(F.transform(chosen, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")

    return credentials.scan(_documents(spark, data_dir)).select(
        "doc_id", count("assign").alias("n_assign"), count("access").alias("n_access"), count("hex").alias("n_hex"),
        F.sha2(listed(F.filter(spans, lambda s: s["strong"])), 256).alias("base_sha256"), listed(spans).alias("spans"),
    )


def shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's shard of sixteen and its position there; the shards hold nearly equal bytes.

    Each run edits the stored slot map of the folder for the present sizes and keeps the new version.
    """
    sized = _documents(spark, data_dir).select(
        "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
    )
    placed = materialize(sized.withColumn("virtual_slot", slots.slot_of("doc_id", "text_crc32")), "slot-records")
    folder = store_dir(spark, "slot_map", data_dir)
    stored = slots.load_map(spark, folder)
    totals = placed.groupBy(F.col("virtual_slot").alias("slot")).agg(F.sum("size").alias("bytes"))
    edited = slots.rebalance(stored[1] if stored else slots.even_map(spark, SHARDS), totals, SHARDS)
    version, slot_map = slots.save_map(edited, folder)
    return slots.place(placed, slot_map, ["doc_id", "text_crc32"], "virtual_slot").select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", F.col("position").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"), "virtual_slot", F.lit(version).alias("map_version"),
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token ids of every document and the bytes they decode to, as a count and digests."""
    ranks = byte_bpe.load_ranks()
    return byte_bpe.decode(byte_bpe.encode(_documents(spark, data_dir), ranks), ranks).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def packed_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the token ids of all documents to packed files and return each document's place in them, as read back."""
    folder = f"{store_dir(spark, 'packed_ids', data_dir)}/{run_id()}"
    packed_ids.write(_documents(spark, data_dir), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), folder)
    return packed_ids.read(spark, folder).drop("ids")


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document stands in the benchmark, and in which items."""
    scanned = decontaminate.scan(_documents(spark, data_dir), read_table(spark, data_dir, "benchmark"))
    return scanned.select(
        "doc_id", "n_words", F.size("hits").cast("long").alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.size("hits") > 0).alias("contaminated"),
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's SimHash fingerprint and the group of near-duplicates it belongs to."""
    groups = simhash.group(_documents(spark, data_dir), distance=3, size=3)
    return groups.select(F.col("id").alias("doc_id"), F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def text_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log10 probability of every document under word counts and under the attention model; a seventh is held out."""
    held_out = "crc32(cast(cast(doc_id as string) as binary)) % 7 = 2"
    return lm_score.score(_documents(spark, data_dir), held_out, byte_bpe.load_ranks())


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licence texts and notices in every document, with coverage and word spans."""
    return licenses.scan(_documents(spark, data_dir)).select("doc_id", F.size("licenses").alias("n_licenses"), "licenses")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document is left without the passages that earlier text already has."""
    return passages.remove_repeats(_documents(spark, data_dir)).select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document is left without the lines that documents of lower id have."""
    folder = f"{store_dir(spark, 'line_index', data_dir)}/{run_id()}"
    return seen_lines.drop_repeated_lines(_documents(spark, data_dir), folder).select(
        "doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("clean_text", F.lit("")), 256).alias("kept_sha256")
    )


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the sources of each language differ in their words, and the most typical words of each."""
    return divergence.compare_sources(_documents(spark, data_dir, "lang", "source"))
