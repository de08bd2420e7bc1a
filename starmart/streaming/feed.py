"""Structured Streaming over the delivery feed.

``start_feed_ingest`` parses lines as they arrive into staging rows and
rejects, with the same rules as the batch parse. Each micro-batch writes to
folders named by its batch id, replacing them, so a batch replayed after a
restart (Spark replays the last uncommitted batch from the checkpoint with
the same data) overwrites its own output instead of adding to it: no line is
lost or repeated. Lateness never drops a line; nothing waits on event time.

``start_monthly_sales`` keeps running totals per order month in Spark's
state store (bounded by the number of months). Every batch writes the
complete table to its own folder; readers take the newest complete folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery

from starmart.functions.parsing import month_label, to_date_mdy, to_decimal
from starmart.sources import feed
from starmart.sources.extract import table_path

EXTRACT_LINES_SCHEMA = "line_id bigint, file_name string, line_no int, line string, received_at timestamp_ntz"


def read_lines_stream(
    spark: SparkSession, folder: str, pattern: str = "*.parquet", files_per_batch: int | None = None
) -> DataFrame:
    """Delivery-feed lines in the Parquet files of ``folder`` matching ``pattern``, as an unbounded stream.

    New files landing in the folder are picked up as they arrive.
    """
    reader = spark.readStream.schema(EXTRACT_LINES_SCHEMA).option("pathGlobFilter", pattern)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def read_table_stream(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The lines of table ``name`` in ``data_dir`` as a stream, whether it is stored as one file or as a folder of files."""
    path = table_path(data_dir, name)
    files = spark.read.parquet(path).inputFiles()
    if len(files) == 1 and files[0].endswith(f"/{name}.parquet"):
        return read_lines_stream(spark, data_dir, f"{name}.parquet")
    return read_lines_stream(spark, path)


def trigger(writer, available_now: bool):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")


def start_feed_ingest(
    lines: DataFrame, target: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Parse streaming ``lines`` into ``target``/staging and ``target``/rejects."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        parsed = feed.parse_lines(batch).persist()
        try:
            feed.staging_rows(parsed).write.mode("overwrite").parquet(f"{target}/staging/batch={batch_id}")
            feed.reject_rows(parsed).write.mode("overwrite").parquet(f"{target}/rejects/batch={batch_id}")
        finally:
            parsed.unpersist()

    writer = lines.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    return trigger(writer, available_now).start()


def read_ingested(spark: SparkSession, target: str, table: str, columns: list[str]) -> DataFrame:
    """Rows the ingest stream has written to ``table`` (staging or rejects)."""
    return spark.read.parquet(f"{target}/{table}").select(*columns)


def monthly_sales(lines: DataFrame) -> DataFrame:
    """Running totals per order month over readable lines with a real order date.

    Kept rows have a month/day/yyyy order date and sales that are NULL or a
    plain decimal fitting decimal(10,2). Other fields do not matter here.
    """
    rows = feed.staging_rows(feed.parse_lines(lines))
    day = to_date_mdy(F.col("order_date"))
    sales = to_decimal(F.col("sales"), 10, 2)
    kept = rows.where(day.isNotNull() & (F.col("sales").isNull() | sales.isNotNull()))
    return kept.groupBy(month_label(day).alias("month")).agg(
        F.count(F.lit(1)).alias("lines"), F.sum(sales).alias("sales")
    )


def start_monthly_sales(
    lines: DataFrame, target: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Maintain monthly totals of streaming ``lines``; each batch writes ``target``/batch=<id>."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{target}/batch={batch_id}")

    writer = (
        monthly_sales(lines)
        .writeStream.outputMode("complete")
        .foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint)
    )
    return trigger(writer, available_now).start()


def read_monthly_sales(spark: SparkSession, target: str) -> DataFrame:
    """The newest complete monthly totals written by ``start_monthly_sales``."""
    batches = spark.read.parquet(target)
    # One value: the newest batch id among the (few) written batch folders.
    newest = batches.agg(F.max("batch")).first()[0]
    return batches.where(F.col("batch") == newest).select(
        "month", F.col("lines").cast("long"), F.col("sales").cast("decimal(20,2)")
    )


# Reference SQL (DuckDB dialect): the monthly totals once every line has arrived.
_NUM = r"'-?([0-9]+\.?[0-9]*|\.[0-9]+)'"
_MDY = r"'[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}'"
STREAMING_MONTHLY_SALES_SQL = feed.PARSED_LINES_SQL + f"""
, s AS (SELECT fields[9] AS order_date, fields[18] AS sales FROM r WHERE reason IS NULL),
  t AS (SELECT CASE WHEN regexp_full_match(order_date, {_MDY}) THEN try_strptime(order_date, '%m/%d/%Y') END AS d,
               sales,
               CASE WHEN regexp_full_match(sales, {_NUM}) THEN TRY_CAST(sales AS DECIMAL(10,2)) END AS v
        FROM s)
SELECT strftime(d, '%Y-%m') AS month, count(*)::BIGINT AS lines, sum(v)::DECIMAL(20,2) AS sales
FROM t WHERE d IS NOT NULL AND (sales IS NULL OR v IS NOT NULL)
GROUP BY 1 ORDER BY 1
"""
