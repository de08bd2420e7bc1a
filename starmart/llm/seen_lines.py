"""Dropping lines that an earlier document already has, batch after batch.

The index remembers the hash of every line seen so far in sorted runs: Parquet
tables bucketed and sorted by hash. Each batch of documents is grouped by line
once and merge-anti-joined with the runs in turn, which needs no shuffle of
theirs; what is left is new and becomes a run of the lowest level. When a level
has ``FANOUT`` runs, they are merged into one of the next, so a batch meets few
runs however many came before it.

A line is compared by its key: the line without ASCII white space at both ends,
A-Z in lower case. Keys of under ``MIN_KEY`` characters are never looked at.
"""

from __future__ import annotations

import hashlib
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, functions as F

from starmart.llm.expressions import let
from starmart.sources.store import TableStore
from starmart.sources.tables import materialize

MIN_KEY = 10
FANOUT = 4
BATCHES = 6

SPACES = " \t\n\x0b\x0c\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
KEY = ["h1", "h2"]


def line_keys(documents: DataFrame, text: str = "text", doc: str = "doc_id") -> DataFrame:
    """Every line with a long enough key: ``doc``, ``body`` (hash of the whole text), ``line`` (its number from 0) and the key's two hashes.

    Documents without an id have no rows, so their lines neither count as seen nor get dropped.
    """
    body = F.col(f"`{text}`")
    lines = documents.where(F.col(f"`{doc}`").isNotNull()).select(
        F.col(f"`{doc}`").alias("doc"), F.xxhash64(body).alias("body"), F.posexplode(F.split(body, "\n")).alias("line", "words")
    )
    key = F.translate(F.btrim("words", F.lit(SPACES)), UPPER, LOWER)
    return lines.select("doc", "body", "line", key.alias("key")).where(F.char_length("key") >= MIN_KEY).select(
        # Two hashes of different seeds, since one of 64 bits would mix up lines of a very large corpus.
        "doc", "body", "line", F.xxhash64("key").alias("h1"), F.xxhash64(F.lit(1), "key").alias("h2")
    )


class LineIndex:
    """The lines seen so far, in a folder; batches are recorded, so one that is added again has the same result."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.store = TableStore(spark, folder)

    def _open(self, path: str) -> DataFrame:
        """A run as a bucketed table. The session's catalog has to know it; its rows stay in the folder."""
        name = f"line_run_{hashlib.sha1(path.encode()).hexdigest()}"
        if not self.spark.catalog.tableExists(name):
            stored = self.spark.read.parquet(path)
            buckets = int(path.rsplit("-", 1)[1])
            columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in stored.schema)
            self.spark.sql(
                f"CREATE TABLE {name} ({columns}) USING parquet CLUSTERED BY (h1, h2) SORTED BY (h1, h2) INTO {buckets} BUCKETS LOCATION '{path}'"
            )
        return self.spark.table(name)

    def _write(self, rows: DataFrame, run: str, name: str) -> str:
        buckets = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        path = f"{self.store.run_path(run, name)}-{buckets}"
        table = f"line_run_{hashlib.sha1(path.encode()).hexdigest()}"
        rows.write.bucketBy(buckets, *KEY).sortBy(*KEY).option("path", path).format("parquet").saveAsTable(table)
        return path

    def add(self, lines: DataFrame, batch: str) -> DataFrame:
        """Remember the ``lines`` (as from ``line_keys``) of a batch; return those that are to be dropped.

        A line is dropped if an earlier batch has it, or a document of this
        batch with a lower id. It stays in the lowest document that has it,
        there as often as it stands. Run and result are published together: a
        batch that stops half way leaves no trace.
        """
        result, current = f"dropped-{batch}", self.store.current()
        if result in current:
            return self.spark.read.parquet(current[result])
        run, runs = self.store.new_run(), {name: path for name, path in current.items() if name.startswith("level")}
        # Combined before the shuffle, so a line that stands everywhere sends one row per task.
        new = lines.groupBy(*KEY).agg(F.min("doc").alias("doc"))
        new = reduce(lambda rows, path: rows.join(self._open(path).hint("merge"), KEY, "left_anti"), runs.values(), new)
        runs[f"level0-{run}"] = self._write(new, run, "level0")
        # With the document in the key, the rows of a frequent line spread over all tasks.
        dropped = lines.join(self._open(runs[f"level0-{run}"]), [*KEY, "doc"], "left_anti").select("doc", "body", "line")
        path = self.store.run_path(run, result)
        dropped.write.parquet(path)
        merged = self._merge_full_levels(runs, run)
        self.store.publish(run, {f"level0-{run}": runs[f"level0-{run}"], result: path} | merged)
        return self.spark.read.parquet(path)

    def _merge_full_levels(self, runs: dict[str, str], run: str) -> dict[str, str]:
        """Merge the runs of every full level into one of the next; the changes to publish, with an empty path for merged runs."""
        changes, level = {}, 0
        while len(full := {name: path for name, path in runs.items() if name.startswith(f"level{level}-")}) >= FANOUT:
            level += 1
            merged = reduce(DataFrame.unionByName, [self._open(path) for path in full.values()])
            path = self._write(merged.repartition(*KEY), run, f"level{level}")
            runs = {name: path for name, path in runs.items() if name not in full} | {f"level{level}-{run}": path}
            changes |= {f"level{level}-{run}": path} | dict.fromkeys(full, "")
        return changes


def without_lines(documents: DataFrame, dropped: DataFrame, text: str = "text", doc: str = "doc_id") -> DataFrame:
    """``documents`` with ``n_lines``, ``n_dropped`` and ``clean_text``: the text without its ``dropped`` lines.

    Null text is one empty line. Input columns of the three names are replaced.
    Documents that share an id keep their own texts apart.
    """
    numbers = dropped.groupBy("doc", "body").agg(F.sort_array(F.collect_set("line")).alias("numbers"))
    kept = [c for c in documents.columns if c.lower() not in ("n_lines", "n_dropped", "clean_text")]
    # The input's columns travel as one struct, so that none can clash.
    rows = documents.select(F.struct(*[F.col(f"`{c}`") for c in kept]).alias("row"))
    found = rows.join(numbers, (F.col(f"row.`{doc}`") == F.col("doc")) & (F.xxhash64(F.col(f"row.`{text}`")) == F.col("body")), "left")
    lines = F.split(F.coalesce(F.col(f"row.`{text}`"), F.lit("")), "\n")
    gone = F.coalesce("numbers", F.array().cast("array<int>"))

    def between(lines, gone):
        # What stands after each dropped line, up to the next; linear in the number of lines.
        edges = F.concat(F.array(F.lit(-1)), gone, F.array(F.size(lines)))
        return let(edges, lambda e: F.flatten(F.transform(
            F.sequence(F.lit(0), F.size(e) - 2), lambda i: F.slice(lines, F.get(e, i) + 2, F.get(e, i + 1) - F.get(e, i) - 1)
        )))

    parts = let(F.struct(lines.alias("lines"), gone.alias("gone")), lambda x: F.struct(
        F.size(x["lines"]).cast("long").alias("n_lines"), F.size(x["gone"]).cast("long").alias("n_dropped"),
        F.when(F.size(x["gone"]) == 0, F.col(f"row.`{text}`")).otherwise(F.array_join(between(x["lines"], x["gone"]), "\n")).alias("clean_text"),
    ))
    return found.select("row.*", F.inline(F.array(parts)))


def drop_repeated_lines(documents: DataFrame, folder: str, batches: int = BATCHES) -> DataFrame:
    """``documents`` without the lines that documents of lower id have; see ``without_lines`` for the columns.

    Numeric ids cut the table into ``batches`` of about equal size that follow
    one another, so the document that keeps a line is the lowest one of all.
    """
    lines = materialize(line_keys(documents), "line-keys")
    index = LineIndex(documents.sparkSession, folder)
    shares = F.array(*[F.lit(k / batches) for k in range(1, batches)])
    cuts = lines.agg(F.percentile_approx("doc", shares, 10_000)).first()[0] or []
    limits = [None, *sorted(set(cuts)), None]
    dropped = []
    for n, (low, high) in enumerate(zip(limits[:-1], limits[1:])):
        part = lines if low is None else lines.where(F.col("doc") > low)
        dropped.append(index.add(part if high is None else part.where(F.col("doc") <= high), str(n)))
    return without_lines(documents, reduce(DataFrame.unionByName, dropped))
