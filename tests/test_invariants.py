"""Invariants that hold whatever the data."""

from __future__ import annotations

import tempfile
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F

from starmart.functions.parsing import to_decimal
from starmart.plans import facts, measures, refresh, reports
from starmart.plans.star import build_star, star_for
from starmart.schemas import STAGING_COLUMNS
from starmart.sources import feed
from starmart.sources.extract import read_table
from starmart.sources.store import TableStore


def test_group_totals_add_up(spark, sf001):
    star = star_for(spark, sf001)
    total = reports.overall_metrics(star).first().total_revenue
    for report in (reports.sales_by_category, reports.sales_by_region, reports.sales_by_segment):
        assert report(star).agg(F.sum("total_sales")).first()[0] == total
    months = reports.export_monthly_trend(star).agg(F.sum("transactions")).first()[0]
    assert months == reports.overall_metrics(star).first().total_transactions


def test_keys_are_one_to_n(spark, sf001):
    keyed = facts.keyed_for(star_for(spark, sf001))
    for df, key in [(keyed.fact_sales(), "sales_key"), (keyed.dim_customer, "customer_key"),
                    (keyed.dim_product, "product_key"), (keyed.dim_location, "location_key")]:
        lo, hi, n, distinct = df.agg(F.min(key), F.max(key), F.count(F.lit(1)), F.count_distinct(key)).first()
        assert (lo, hi, distinct) == (1, n, n)


def test_december_ytd_is_the_year_total(spark, sf001):
    star = star_for(spark, sf001)
    ytd = {r.month[:4]: r.ytd_sales for r in measures.monthly_time_intelligence(star).collect() if r.month.endswith("-12")}
    years = {r.year: r.quarterly_sales for r in reports.export_quarterly_performance(star)
             .groupBy("year").agg(F.sum("quarterly_sales").alias("quarterly_sales")).collect()}
    assert {int(y): v for y, v in ytd.items() if v is not None} == years


def test_input_order_and_partitioning_do_not_matter(spark, sf001):
    extract = read_table(spark, sf001, "order_extract")
    shuffled = extract.withColumn("_r", F.rand(7)).repartition(11, "_r").sortWithinPartitions("_r").drop("_r")
    a, b = facts.build_keyed(build_star(extract)), facts.build_keyed(build_star(shuffled))
    for x, y in [(a.fact_sales(), b.fact_sales()), (a.dim_customer, b.dim_customer), (a.dim_product, b.dim_product)]:
        assert x.exceptAll(y).count() == 0 and y.exceptAll(x).count() == 0


def test_second_refresh_changes_nothing(spark, sf0001):
    store = TableStore(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    extract = read_table(spark, sf0001, "order_extract")
    refresh.refresh_warehouse(extract, store)
    first = {t: store.read(t).drop("load_date") for t in store.current()}
    refresh.refresh_warehouse(extract, store)
    for t, df in first.items():
        again = store.read(t).drop("load_date")
        assert df.exceptAll(again).count() == 0 and again.exceptAll(df).count() == 0, t


def _quote(field: str) -> str:
    return '"' + field.replace('"', '""') + '"'


# Made-up field text: commas, quotes, spaces, accents and symbols.
FIELD = st.text(alphabet=st.sampled_from(list('ab ,"xé¾”\'-.09')), min_size=1, max_size=12)


@settings(max_examples=25, deadline=None)
@given(st.lists(FIELD, min_size=27, max_size=27), st.lists(st.booleans(), min_size=27, max_size=27))
def test_parse_round_trips_quoted_fields(spark, fields, quote_all):
    cells = [_quote(f) if (q or "," in f or '"' in f) else f for f, q in zip(fields, quote_all)]
    line = ",".join(cells)
    lines = spark.createDataFrame([(1, "f.csv", 2, line)], "line_id bigint, file_name string, line_no int, line string")
    rows = feed.staging_rows(feed.parse_lines(lines)).collect()
    assert len(rows) == 1
    assert [rows[0][c] for c in STAGING_COLUMNS] == fields


@settings(max_examples=25, deadline=None)
@given(st.decimals(min_value=Decimal("-99999999.999"), max_value=Decimal("99999999.999"), places=3,
                   allow_nan=False, allow_infinity=False))
def test_decimal_conversion_rounds_half_away_from_zero(spark, value):
    text = format(value, "f")
    got = spark.createDataFrame([(text,)], "t string").select(to_decimal(F.col("t"), 10, 2).alias("v")).first().v
    expected = value.quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    assert got == (expected if abs(expected) < Decimal("100000000") else None)
