"""A warehouse that grows by deliveries equals one full load, whatever the order and the parts."""

from __future__ import annotations

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from starmart import jobs
from starmart.plans import facts, growing, measures
from starmart.plans.growing import GrowingWarehouse, append_by_month
from starmart.plans.incremental import DIMENSIONS
from starmart.plans.star import build_star
from starmart.schemas import STAGING_COLUMNS
from starmart.sources import feed
from starmart.sources.extract import read_table
from starmart.sources.store import TableStore

from .compare import assert_same, duck

VALUES = ["customer_id", "product_id", "city", "order_id", "order_date", "ship_date", "sales", "quantity", "discount", "profit", "shipping_cost"]


@pytest.fixture(scope="module")
def tables(spark, sf0001):
    return read_table(spark, sf0001, "order_extract"), read_table(spark, sf0001, "extract_lines")


def _facts(keyed):
    return sorted(map(tuple, keyed.facts.select(*[F.col(c).cast("string") for c in VALUES]).collect()), key=str)


def _dimension(rows, name):
    keys, attributes, _ = DIMENSIONS[name]
    return sorted(map(tuple, rows.select(*keys, *attributes).collect()), key=str)


def test_parts_in_any_order_equal_one_load(spark, tables, tmp_path, monkeypatch):
    monkeypatch.setattr(growing, "CHANGES", 2)  # merge changes on the way
    extract, lines = tables
    fed = feed.staging_rows(feed.parse_lines(lines)).select(*STAGING_COLUMNS, F.col("file_name").alias("extract_file"))
    whole = build_star(extract.select(*fed.columns).unionByName(fed))
    grown = GrowingWarehouse(TableStore(spark, str(tmp_path / "grown")))
    odd = F.col("line_id") % 2 == 1
    grown.append_lines(lines.where(odd))
    before = {r[0]: tuple(r) for r in grown.facts().drop("order_month").collect()}
    keys = {name: {tuple(r) for r in grown.dimension(name).select(key, *ids).collect()} for name, (ids, _, key) in DIMENSIONS.items()}
    grown.append_extract(extract)
    assert grown.append_extract(extract) == 0
    grown.append_lines(lines)
    assert grown.append_lines(lines.where(~odd)) == 0

    keyed = grown.keyed()
    stored = whole.facts.select(*[F.col(c).cast("string") for c in VALUES]).collect()
    assert _facts(keyed) == sorted(map(tuple, stored), key=str)
    for name, (ids, _, key) in DIMENSIONS.items():
        assert _dimension(grown.dimension(name), name) == _dimension(whole.dimension(name), name)
        assert keys[name] <= {tuple(r) for r in grown.dimension(name).select(key, *ids).collect()}
        assert grown.dimension(name).select(key).distinct().count() == grown.dimension(name).count()
    after = {r[0]: tuple(r) for r in grown.facts().drop("order_month").collect()}
    assert len(after) == len(keyed.facts.collect()) and before.items() <= after.items()
    assert facts.sales_detail(keyed).count() == 10
    assert measures.category_scorecard(grown.star()).collect() == measures.category_scorecard(whole).collect()
    assert len(grown.store.parts("members")) <= 3


def test_reports_over_months_read_only_these(spark, tables, tmp_path):
    grown = GrowingWarehouse(TableStore(spark, str(tmp_path)))
    grown.append_extract(tables[0])
    first, last = dt.date(2012, 11, 1), dt.date(2013, 2, 1)
    star = grown.star(first, last)
    plan = star.facts._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"PartitionFilters: \[[^\]]*order_month", plan) or "order_month" in str(plan.split("PartitionFilters: [")[1:3])
    months = {r.month for r in measures.monthly_time_intelligence(star).where("sales is not null").collect()}
    assert months == {"2012-11", "2012-12", "2013-01", "2013-02"}


def test_empty_deliveries(spark, tables, tmp_path):
    grown = GrowingWarehouse(TableStore(spark, str(tmp_path)))
    assert grown.append_extract(tables[0].limit(0)) == 0
    append_by_month(grown, tables[1].limit(0))
    assert growing.late_lines(grown).count() == 0 and grown.facts().count() == 0


def test_late_feed_load(spark, sf001):
    first = jobs.late_feed_load(spark, sf001)
    assert_same(first, duck(sf001), growing.LATE_LINES_SQL)
    assert jobs.late_feed_load(spark, sf001).collect() == first.collect()


def test_months_written_together_equal_one_load_after_another(spark, sf001, tmp_path):
    lines = read_table(spark, sf001, "extract_lines")
    together, apart = (GrowingWarehouse(TableStore(spark, str(tmp_path / name))) for name in ("together", "apart"))
    append_by_month(together, lines)
    months = [r[0] for r in lines.select(F.trunc("received_at", "month").alias("m")).distinct().orderBy("m").collect()]
    for month in months:
        apart.append_lines(lines.where(F.trunc("received_at", "month") == F.lit(month)))

    assert len(months) > 1 and together.store.read("loads").select("run").distinct().count() == 1
    for rows in (
        lambda w: w.store.read("loads").drop("run"), lambda w: w.facts().drop("order_month"), lambda w: w.lines(),
        lambda w: growing.late_lines(w), *[lambda w, name=name: w.dimension(name) for name in DIMENSIONS],
    ):
        assert sorted(map(str, rows(together).collect())) == sorted(map(str, rows(apart).collect()))
