"""Exact conversion, rounding and round trips, with hand-worked values."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from starmart import jobs
from starmart.functions.numeric import exact_ratio, percent, resum, rounded
from starmart.functions.parsing import to_date_mdy, to_decimal
from starmart.plans import export
from starmart.sources import feed
from starmart.sources.store import TableStore


def test_trailing_line_ends_are_not_part_of_values(spark):
    rows = spark.createDataFrame([("12.5", "1/2/2013"), ("12.5\n", "1/2/2013\n")], "n string, d string")
    got = [tuple(r) for r in rows.select(to_decimal(F.col("n"), 10, 2), to_date_mdy(F.col("d"))).collect()]
    assert got == [(Decimal("12.50"), dt.date(2013, 1, 2)), (None, None)]


def test_only_the_last_carriage_return_ends_a_line(spark):
    lines = spark.createDataFrame([(1, "f", 2, "\r"), (2, "f", 3, "\r\r")], "line_id long, file_name string, line_no int, line string")
    assert [r.line_id for r in feed.parse_lines(lines).collect()] == [2]


def test_percentages_of_sums_of_sums_are_rounded_once(spark):
    # Growth of 0.004999999995 percent rounds to 0.00; six places on the way would make it 0.01.
    parts = spark.createDataFrame([(Decimal("20000000000.00"), Decimal("999999.99"))], "before decimal(20,2), more decimal(20,2)")
    growth = parts.agg(resum("before").alias("b"), resum("more").alias("m")).select(rounded(percent(F.col("m"), F.col("b")), 2))
    assert growth.first()[0] == Decimal("0.00")


def test_quotients_are_rounded_once_from_the_exact_value(spark):
    # (dividend, divisor, quotient to 2 places): ties go away from zero, and just under a tie stays under it.
    cases = [(1, 8, "0.13"), (-1, 8, "-0.13"), (1, -8, "-0.13"), (499999995, 10 ** 11, "0.00"), (5, 1000, "0.01"), (4999999999999999999999999, 10 ** 27, "0.00"),
             (7, 0, None), (None, 3, None), (0, 5, "0.00")]
    rows = spark.createDataFrame([(n, None if a is None else Decimal(a), Decimal(b)) for n, (a, b, _) in enumerate(cases)], "n int, a decimal(30,0), b decimal(30,0)")
    got = [r.q for r in rows.select("n", exact_ratio(F.col("a"), F.col("b"), 2).alias("q")).orderBy("n").collect()]
    assert got == [None if q is None else Decimal(q) for _, _, q in cases]


def test_exported_text_reads_back_unchanged(spark, tmp_path):
    values = [" outer spaces ", "", None, 'a "quoted", part', "two\nlines", "\\N?", "\\N", "\\\\N", "\\"]
    rows = spark.createDataFrame([(n, v) for n, v in enumerate(values)], "n int, v string")
    export.write_csv(rows.coalesce(1), str(tmp_path / "csv"))
    assert [r.v for r in export.read_csv(spark, str(tmp_path / "csv"), rows.schema).orderBy("n").collect()] == values


def test_a_new_extract_is_used_at_once(spark, sf0001, tmp_path):
    extract, path = spark.read.parquet(f"{sf0001}/order_extract.parquet"), str(tmp_path / "order_extract.parquet")
    for size in (300, 600):
        extract.limit(size).write.mode("overwrite").parquet(path)
        assert sum(r.row_count for r in jobs.warehouse_refresh(spark, str(tmp_path)).collect()) == size
        assert sum(r.rows_read for r in jobs.load_outcomes_by_file(spark, str(tmp_path)).collect()) == size


def test_the_last_published_version_is_current(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    store.publish("2", {"t": "late start"})
    store.publish("1", {"t": "early start, later publication"})
    assert store.current() == {"t": "early start, later publication"}


def test_streams_read_tables_stored_as_folders(spark, sf0001, tmp_path):
    lines = spark.read.parquet(f"{sf0001}/extract_lines.parquet")
    lines.repartition(3).write.parquet(str(tmp_path / "extract_lines.parquet"))
    assert jobs.streaming_feed_ingest(spark, str(tmp_path)).count() == jobs.extract_csv_ingest(spark, sf0001).count()
