"""Jobs that read feeds, write tables, stream or resume."""

from __future__ import annotations

import dataclasses
import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from starmart import jobs
from starmart.plans import customers, export, facts, incremental, refresh
from starmart.plans.star import build_star
from starmart.sources import feed
from starmart.sources.extract import read_table
from starmart.sources.store import TableStore
from starmart.streaming import feed as stream

from .compare import assert_same, duck
from .edge import RECORDS, extract_frame


def scratch() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_ingest_and_rejects_match_reference(spark, sf001):
    con = duck(sf001)
    assert_same(jobs.extract_csv_ingest(spark, sf001), con, feed.EXTRACT_CSV_INGEST_SQL)
    assert_same(jobs.extract_csv_rejects(spark, sf001), con, feed.EXTRACT_CSV_REJECTS_SQL)


def test_every_data_line_is_staged_or_rejected_once(spark, sf001):
    lines = read_table(spark, sf001, "extract_lines")
    parsed = feed.parse_lines(lines)
    staged = feed.staging_rows(parsed).select("line_id")
    rejected = feed.reject_rows(parsed).select("line_id")
    assert staged.join(rejected, "line_id").count() == 0
    data = lines.where((F.col("line_no") > 1) & (F.regexp_replace("line", "\r$", "") != ""))
    assert staged.count() + rejected.count() == data.count()


def test_refresh_publishes_and_matches_outcomes(spark, sf001):
    store = TableStore(spark, scratch())
    out = refresh.refresh_warehouse(read_table(spark, sf001, "order_extract"), store)
    assert_same(out, duck(sf001), refresh.WAREHOUSE_REFRESH_SQL, ordered=True)
    current = store.current()
    assert set(current) == {"dim_customer", "dim_product", "dim_location", "dim_time", "fact_sales", "fact_quarantine"}
    loaded = dict((r.outcome, r.row_count) for r in out.collect())["loaded"]
    assert store.read("fact_sales").count() == loaded
    assert store.read("fact_sales").select("load_date").distinct().count() == 1


def test_failed_refresh_keeps_previous_tables(spark):
    store = TableStore(spark, scratch())
    refresh.refresh_warehouse(extract_frame(spark), store)
    before = store.current()
    conflict = [RECORDS[0], RECORDS[1].replace("Consumer,1/9/2011", "Corporate,1/9/2011"), *RECORDS[2:]]
    with pytest.raises(refresh.RefreshFailed):
        refresh.refresh_warehouse(extract_frame(spark, conflict), store)
    assert store.current() == before


def test_export_round_trip(spark, sf001):
    star = build_star(read_table(spark, sf001, "order_extract"))
    target = scratch()
    counts = {r.dataset: r.row_count for r in export.export_reports(star, target).collect()}
    for name, build in export.EXPORTS.items():
        df = build(star)
        back = export.read_csv(spark, os.path.join(target, name), df.schema)
        assert counts[name] == df.count()
        assert back.exceptAll(df).count() == 0 and df.exceptAll(back).count() == 0


def test_customer_upsert(spark, sf001):
    master = read_table(spark, sf001, "customer_master")
    extract = read_table(spark, sf001, "order_extract")
    run1 = dt.datetime(2020, 1, 1)
    merged = customers.upsert_customers(master, extract, run1).cache()
    actions = {r.action: r["count"] for r in merged.groupBy("action").count().collect()}
    assert set(actions) <= {"inserted", "updated", "unchanged"} and actions.get("inserted", 0) > 0
    assert merged.select("customer_id").distinct().count() == merged.count()
    assert merged.select("customer_key").distinct().count() == merged.count()
    top = master.agg(F.max("customer_key")).first()[0]
    assert merged.where("action = 'inserted' AND customer_key <= %d" % top).count() == 0
    kept = merged.join(master.select("customer_id", F.col("customer_key").alias("old")), "customer_id")
    assert kept.where("customer_key <> old").count() == 0
    assert merged.where(f"action <> 'unchanged' AND load_date <> timestamp'{run1}'").count() == 0
    again = customers.upsert_customers(merged.drop("action"), extract, dt.datetime(2021, 1, 1))
    assert again.where("action <> 'unchanged'").count() == 0


def test_incremental_equals_full_load_and_resumes(spark):
    files = [f"extract_2015_0{i}.csv" for i in (1, 1, 2, 2, 3, 1, 3, 2, 3, 1)]
    extract = extract_frame(spark, files=files).cache()
    strict = incremental.IncrementalLoad(spark, scratch())
    strict.run(extract, max_files=1)
    ledger = strict.run(extract)  # resumes after a stop
    assert [r.extract_file for r in ledger.collect()] == ["extract_2015_01.csv", "extract_2015_02.csv", "extract_2015_03.csv"]
    assert ledger.agg(F.sum("rows_read")).first()[0] == 9
    grouped = incremental.IncrementalLoad(spark, scratch())
    grouped.run(extract, files_per_step=3)
    for name in incremental.DIMENSIONS:
        a, b = strict.dimension(name), grouped.dimension(name)
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    cols = ["customer_id", "product_id", "order_id", "sales", "profit", "quantity", "discount", "shipping_cost"]
    full = build_star(extract).facts.select(*cols)
    inc = strict.facts().select(*cols)
    assert inc.exceptAll(full).count() == 0 and full.exceptAll(inc).count() == 0
    assert strict.run(extract).count() == 3  # nothing applied twice
    assert strict.facts().count() == 6


def test_new_ids_are_numbered_file_by_file(spark):
    files = ["extract_2015_02.csv"] * 3 + ["extract_2015_01.csv"] * 7
    extract = extract_frame(spark, files=files)
    load = incremental.IncrementalLoad(spark, scratch())
    load.run(extract, files_per_step=2)
    keys = {r.product_id: r.product_key for r in load.dimension("product").collect()}
    # File 01 (rows 4-10) brings P1, P2, P4, P3, P5; file 02 (rows 1-3) adds nothing new.
    assert keys == {"P1": 1, "P2": 2, "P3": 3, "P4": 4, "P5": 5}


def test_streaming_ingest_survives_restart(spark, sf001):
    lines = read_table(spark, sf001, "extract_lines")
    source = scratch()
    # Deliver the feed as several files, one per arrival day.
    days = [r[0] for r in lines.select(F.to_date("received_at").alias("d")).distinct().orderBy("d").collect()]
    for i, day in enumerate(days):
        lines.where(F.to_date("received_at") == F.lit(day)).write.parquet(os.path.join(source, f"part{i:04d}"))
    folder = scratch()
    landing = os.path.join(folder, "landing")
    os.makedirs(landing)
    parts = sorted(os.listdir(source))
    out, ckpt = os.path.join(folder, "out"), os.path.join(folder, "ckpt")
    half = len(parts) // 2

    def land(names):
        for n in names:
            for f in os.listdir(os.path.join(source, n)):
                if f.endswith(".parquet"):
                    os.link(os.path.join(source, n, f), os.path.join(landing, f"{n}-{f}"))

    land(parts[:half])
    stream.start_feed_ingest(stream.read_lines_stream(spark, landing), out, ckpt).awaitTermination()
    land(parts[half:])
    stream.start_feed_ingest(stream.read_lines_stream(spark, landing, files_per_batch=3), out, ckpt).awaitTermination()
    staged = spark.read.parquet(os.path.join(out, "staging")).drop("batch")
    assert staged.count() == staged.select("line_id").distinct().count()
    assert_same(staged.orderBy("line_id"), duck(sf001), feed.EXTRACT_CSV_INGEST_SQL)
    totals_dir = os.path.join(folder, "monthly")
    stream.start_monthly_sales(stream.read_lines_stream(spark, landing, files_per_batch=5), totals_dir,
                               os.path.join(folder, "ckpt2")).awaitTermination()
    assert_same(stream.read_monthly_sales(spark, totals_dir), duck(sf001), stream.STREAMING_MONTHLY_SALES_SQL)


def test_approximate_customers_within_five_percent(spark, sf001):
    from starmart.plans.measures import approx_monthly_customer_count
    from starmart.plans.star import star_for
    star = star_for(spark, sf001)
    approx = approx_monthly_customer_count(star)
    exact = star.facts.groupBy(F.date_format("order_date", "yyyy-MM").alias("month")).agg(
        F.count_distinct("customer_id").alias("exact"), F.count(F.lit(1)).alias("n")
    )
    rows = approx.join(exact, "month").collect()
    assert len(rows) == exact.count()
    for r in rows:
        assert r.lines == r.n
        assert abs(r.customers_approx - r.exact) <= 0.05 * r.exact


def test_keyed_fact_has_resolvable_keys(spark, sf001):
    from starmart.plans.star import star_for
    from starmart.plans import dimensions, quality
    keyed = facts.keyed_for(star_for(spark, sf001))
    orphans = quality.check_foreign_keys(keyed, dimensions.dim_time(spark))
    assert orphans.where("orphans > 0").count() == 0
    # Without one product, exactly its facts are reported.
    gone = keyed.fact_sales().first()["product_key"]
    broken = dataclasses.replace(keyed, dim_product=keyed.dim_product.where(F.col("product_key") != gone))
    found = {r["constraint"]: r["orphans"] for r in quality.check_foreign_keys(broken, dimensions.dim_time(spark)).collect()}
    assert found.pop("product_key") == keyed.fact_sales().where(F.col("product_key") == gone).count() > 0
    assert not any(found.values())


def test_create_and_reset_warehouse(spark):
    store = TableStore(spark, scratch())
    refresh.create_warehouse(store)
    assert set(store.current()) == set(refresh.STAR_SCHEMAS)
    fact = store.read("fact_sales")
    assert fact.count() == 0 and fact.columns[0] == "sales_key" and fact.columns[-1] == "load_date"
    refresh.refresh_warehouse(extract_frame(spark), store)
    assert store.read("fact_sales").count() == 6
    assert store.read("dim_time").count() == 1461  # the declared empty calendar is filled once
    refresh.reset_warehouse(store)
    assert store.current() == {}


def test_read_feed_files_numbers_lines_across_splits(spark):
    from .edge import HEADER

    folder = scratch()
    body = [HEADER, *RECORDS]
    # Two made-up delivery files; the second repeats its header inside and ends lines with CR.
    with open(os.path.join(folder, "feed_01.csv"), "w", encoding="utf-8") as f:
        f.write("\n".join(body) + "\n")
    with open(os.path.join(folder, "feed_02.csv"), "w", encoding="utf-8") as f:
        f.write("\r\n".join([HEADER, RECORDS[0], HEADER, RECORDS[1]]) + "\r\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "300")
    try:
        lines = feed.read_feed_files(spark, folder).cache()
        assert lines.rdd.getNumPartitions() >= 1
        got = {(r.file_name, r.line_no): r.line for r in lines.collect()}
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert len(got) == 15
    assert [got[("feed_01.csv", i + 1)] for i in range(11)] == body
    assert got[("feed_02.csv", 3)].startswith("Category,") and got[("feed_02.csv", 4)] == RECORDS[1]
    parsed = feed.parse_lines(lines)
    assert feed.staging_rows(parsed).count() == 9 + 3
    assert [r.reason for r in feed.reject_rows(parsed).collect()] == ["quoting"]


def test_reports_over_the_published_star_match(spark, sf001):
    from starmart.plans import insights, measures, reports
    from starmart.plans.star import star_for, star_from_store

    store = TableStore(spark, scratch())
    star = star_for(spark, sf001)
    refresh.refresh_warehouse(read_table(spark, sf001, "order_extract"), store, star=star,
                              keyed=facts.keyed_for(star))
    published = star_from_store(store)
    for fn in [reports.overall_metrics, reports.sales_by_segment, reports.export_top_customers,
               reports.export_regional_performance, reports.chart_monthly_trend, measures.category_scorecard,
               measures.customer_rank, measures.monthly_time_intelligence, insights.executive_summary,
               insights.items_per_order]:
        a, b = fn(star), fn(published)
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0, fn.__name__
