"""Dropping feed lines that are delivered again, as they stream in.

A line is remembered by a digest of its fields and the time of its last
delivery. Portions are compared with the memory of the ones before, which is
kept as one small table per portion; memories older than the time limit are not
read again. Each portion's rows and memory stand in folders named by its number,
so a portion that Spark repeats after a stop replaces its own output.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window, functions as F
from pyspark.sql.streaming import StreamingQuery

from starmart.schemas import STAGING_COLUMNS
from starmart.sources import feed
from starmart.streaming.feed import trigger

LIMIT = dt.timedelta(days=60)
MEMORY = "d1 bigint, d2 bigint, received_at timestamp_ntz, batch bigint"


def _digests(lines: DataFrame) -> DataFrame:
    """The staging rows of ``lines`` with two hashes of their fields and the time they arrived."""
    fields = F.to_json(F.struct(*STAGING_COLUMNS))
    arrived = lines.select("line_id", "received_at")
    return feed.staging_rows(feed.parse_lines(lines)).join(arrived, "line_id").select(
        "*", F.xxhash64(fields).alias("d1"), F.xxhash64(F.lit(1), fields).alias("d2")
    )


def start_repeat_removal(
    lines: DataFrame, target: str, checkpoint: str, limit: dt.timedelta = LIMIT, available_now: bool = True
) -> StreamingQuery:
    """Append streaming feed ``lines`` to ``target``/rows, but for those delivered at most ``limit`` before with the same fields.

    The delivery before counts whether or not it was dropped itself. Portions
    must follow one another in the order of ``received_at``; within a portion
    any order is right, equal times count by ``line_id``.
    """
    spark = lines.sparkSession
    span = F.make_dt_interval(secs=F.lit(limit.total_seconds()))

    def write_batch(batch: DataFrame, number: int) -> None:
        first = batch.agg(F.min("received_at")).first()[0]
        if first is None:
            return
        rows = _digests(batch)
        columns = ["d1", "d2", "received_at", "line_id"]
        seen = rows.select(*columns)
        if number:
            # A portion replayed after a stop must not meet its own memory.
            earlier = spark.read.schema(MEMORY).parquet(f"{target}/memory").where((F.col("batch") < number) & (F.col("received_at") >= F.lit(first - limit)))
            seen = seen.unionByName(earlier.groupBy("d1", "d2").agg(F.max("received_at").alias("received_at")).withColumn("line_id", F.lit(None).cast("long")))
        # Deliveries of one line only: a window over few rows, memories before new ones.
        before = F.lag("received_at").over(Window.partitionBy("d1", "d2").orderBy("received_at", F.col("line_id").asc_nulls_first()))
        repeats = seen.select("line_id", (F.col("received_at") <= before + span).alias("repeat")).where("repeat and line_id is not null")
        kept = rows.join(repeats, "line_id", "left_anti")
        kept.select("line_id", "file_name", "line_no", *STAGING_COLUMNS).write.mode("overwrite").parquet(f"{target}/rows/batch={number}")
        rows.groupBy("d1", "d2").agg(F.max("received_at").alias("received_at")).write.mode("overwrite").parquet(f"{target}/memory/batch={number}")

    writer = lines.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    return trigger(writer, available_now).start()


def read_rows(spark: SparkSession, target: str) -> DataFrame:
    """The rows that ``start_repeat_removal`` has kept so far."""
    return spark.read.parquet(f"{target}/rows").select("line_id", "file_name", "line_no", *STAGING_COLUMNS)


_FIELDS = ", ".join(f"{feed.field_sql(c)} AS {c}" for c in STAGING_COLUMNS)
REPEAT_REMOVAL_SQL = feed.PARSED_LINES_SQL + f"""
, s AS (SELECT r.line_id, r.file_name, r.line_no, {_FIELDS}, l.received_at FROM r JOIN extract_lines l ON l.line_id = r.line_id WHERE reason IS NULL),
  t AS (SELECT *, lag(received_at) OVER (PARTITION BY {", ".join(STAGING_COLUMNS)} ORDER BY received_at, line_id) AS before FROM s)
SELECT line_id, file_name, line_no, {", ".join(STAGING_COLUMNS)} FROM t WHERE before IS NULL OR received_at > before + INTERVAL 60 DAY
"""
