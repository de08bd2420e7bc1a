"""Writing tables to the shared folder and reading them back."""

from __future__ import annotations

import itertools
import json

from pyspark.sql import DataFrame, SparkSession, functions as F

from starmart.session import run_id, shared_dir

_RUN = run_id()
_COUNTER = itertools.count()


def literal_rows(spark: SparkSession, rows: list[dict], schema: str) -> DataFrame:
    """A few given rows as a DataFrame of ``schema``, without starting a Python worker."""
    value = F.from_json(F.lit(json.dumps(rows)), f"array<struct<{schema}>>")
    return spark.range(1).select(F.inline(value))


def write_parquet(
    df: DataFrame, path: str, mode: str = "overwrite", compression: str | None = None, partition_by: str | None = None
) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` and return the stored table.

    With ``partition_by``, rows of each value of that column get a folder of
    their own, and readers of one value skip the others.
    """
    df.write.mode(mode).parquet(path, compression=compression, partitionBy=partition_by)
    reader = df.sparkSession.read
    # A table without rows has no folders to tell its columns from.
    return (reader.schema(df.schema) if partition_by else reader).parquet(path)


def materialize(df: DataFrame, name: str, compression: str | None = None, partition_by: str | None = None) -> DataFrame:
    """Compute ``df`` once into Parquet in the shared folder and return the stored table.

    Cuts the lineage (a lost executor recomputes nothing upstream), and
    later scans read only the columns and row groups they need. Written
    in a single job, unlike ``checkpoint``, which computes its input twice
    unless it is cached first.
    """
    return write_parquet(df, _new_path(df.sparkSession, name), compression=compression, partition_by=partition_by)


def materialize_bucketed(df: DataFrame, name: str, key: str, compression: str | None = None) -> DataFrame:
    """Like ``materialize``, in buckets of ``key``: joins and groups by it read the stored rows where they lie, without a shuffle."""
    spark = df.sparkSession
    path = _new_path(spark, name)
    # Only tables of the catalog have buckets. The entry is needed until the table is resolved; its files stay.
    entry = f"stored_{run_id().replace('-', '_')}"
    writer = df.write.bucketBy(int(spark.conf.get("spark.sql.shuffle.partitions")), key)
    writer.saveAsTable(entry, format="parquet", path=path, **({"compression": compression} if compression else {}))
    stored = spark.table(entry)
    spark.sql(f"DROP TABLE {entry}")
    return stored


def _new_path(spark: SparkSession, name: str) -> str:
    return f"{shared_dir(spark)}/starmart/materialized/{_RUN}/{next(_COUNTER):05d}-{name}"
