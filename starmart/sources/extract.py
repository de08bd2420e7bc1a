"""Reading the delivered tables.

Each table is a Parquet dataset named ``<table>.parquet`` inside a data
folder. Reads are lazy, so Catalyst prunes columns and pushes filters into
the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The table ``name`` of ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))


def table_state(spark: SparkSession, data_dir: str, name: str) -> tuple:
    """A value that changes when files of the table are added, replaced or removed. Reads no file."""
    files = spark.read.format("binaryFile").load(table_path(data_dir, name))
    return tuple(files.agg(
        F.count("*"), F.max("modificationTime"), F.sum("length"),
        F.sum(F.xxhash64("path", "modificationTime", "length").cast("decimal(38,0)")),
    ).first())
