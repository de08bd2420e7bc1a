"""Load raw delivery-feed lines into staging and reject tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, functions as F

from starmart.schemas import STAGING_COLUMNS
from starmart.sources import feed
from starmart.sources.tables import write_parquet


@dataclass
class IngestResult:
    staging: DataFrame
    rejects: DataFrame


def ingest_feed(lines: DataFrame, target: str) -> IngestResult:
    """Parse ``lines`` and store them under ``target``/lines, readable rows apart from the rest.

    Earlier rows there are replaced; any number of rejects lets the load go on.
    Each line is parsed once, in the task that writes it.
    """
    readable = F.col("reason").isNull()
    parsed = feed.parse_lines(lines).select(
        "line_id", "file_name", "line_no", *[F.when(readable, F.get("_fields", F.lit(n))).alias(c) for n, c in enumerate(STAGING_COLUMNS)],
        F.when(~readable, F.col("raw_line")).alias("raw_line"), "reason", readable.alias("readable"),
    )
    stored = write_parquet(parsed, f"{target}/lines", partition_by="readable")
    return IngestResult(
        stored.where("readable").select("line_id", "file_name", "line_no", *STAGING_COLUMNS),
        stored.where("not readable").select("line_id", "file_name", "line_no", "raw_line", "reason"),
    )
