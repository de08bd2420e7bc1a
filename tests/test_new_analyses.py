"""Analyses of customers, shipments and products on made-up order lines with hand-worked results."""

from __future__ import annotations

import datetime as dt
import itertools
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from starmart import jobs
from starmart.operators.asof import as_of_join
from starmart.operators.ranking import running_total
from starmart.plans import customer_periods, facts, measures, product_insights, shipping
from starmart.plans.similar_names import similar_texts
from starmart.plans.star import build_star, star_for
from starmart.sources.store import TableStore
from starmart.streaming import repeats
from starmart.streaming.feed import read_lines_stream

from .edge import HEADER, extract_frame

LINE = "{category},Alton,Aland,{customer},Ana Roe,{discount},M1,1,{order},O1,High,{product},Cable,1,{quantity},{region},1,{sales},Consumer,{ship},Road,1,East,Cables,2011,MX,2"
USUAL = dict(category="Tech", customer="C1", discount="0", order="3/1/2013", ship="3/1/2013", product="P1", quantity="1", region="North", sales="10")


def _star(spark, *lines, **bounds):
    records = [LINE.format(**USUAL | line) for line in lines]
    return build_star(extract_frame(spark, records, ["extract_2013_01.csv"] * len(records)), **bounds)


def test_weekends_are_no_working_days(spark):
    # 1 March 2013 was a Friday: shipped the same day, on Saturday, Monday and the Monday after; once before it was ordered.
    days = ["3/1/2013", "3/2/2013", "3/4/2013", "3/11/2013", "2/28/2013"]
    row = shipping.shipping_working_days(_star(spark, *[dict(ship=d) for d in days])).first()
    assert tuple(row) == ("North", 4, 1, Decimal("1.75"), 0, 6, 6)


def test_open_orders_and_shipments_after_the_old_calendar(spark):
    lines = [dict(order="12/30/2014", ship="1/3/2015", sales="70"), dict(order="1/2/2015", ship="3/1/2015", sales="5"), dict(order="3/9/2014", ship="2/1/2014", sales="2")]
    rows = {r.month: r for r in shipping.monthly_shipped_sales(_star(spark, *lines, end=dt.date(2015, 12, 31))).collect()}
    assert len(rows) == 60
    assert [rows[m].open_sales for m in ("2014-02", "2014-12", "2015-01", "2015-02", "2015-03")] == [0, 70, 5, 5, 0]
    assert rows["2015-01"].shipped_sales == 70 and rows["2014-12"].shipped_sales is None and rows["2015-03"].ytd_sales == 75


def test_growth_is_reported_over_the_whole_calendar(spark):
    star = _star(spark, dict(order="5/1/2014", ship="5/1/2014"), dict(order="5/2/2015", ship="5/4/2015", sales="15"), end=dt.date(2015, 12, 31))
    months = {r.month: r for r in measures.monthly_time_intelligence(star).collect()}
    assert months["2015-05"].yoy_growth_pct == 50 and len(months) == 60


def test_planted_outliers_are_suspicious(spark):
    lines = [dict(sales=str(s)) for s in (10, 10, 10.5, 11, 0)] + [dict(sales="9", discount="0.1"), dict(sales="200", quantity="20")]
    others = [dict(product="P2", sales=s) for s in ("1", "1000")] + [dict(product="P3", quantity="0", sales="5"), dict(product="P3", sales="")]
    found = product_insights.suspicious_sales(facts.build_keyed(_star(spark, *lines, *others))).collect()
    assert [(r.product_id, r.sales, r.unit_price, r.lower_limit, r.upper_limit) for r in found] == [("P1", 0, 0, Decimal("8.5"), Decimal("12"))]


def test_effects_add_up_to_the_growth(spark):
    def sold(year, product, quantity, sales):
        return dict(order=f"5/1/{year}", ship=f"5/1/{year}", product=product, quantity=str(quantity), sales=str(sales))

    # A doubles its price, B sells twice the units, C is new and D ends.
    lines = [sold(2012, "A", 10, 100), sold(2013, "A", 10, 200), sold(2012, "B", 10, 300), sold(2013, "B", 20, 600), sold(2013, "C", 1, 7), sold(2012, "D", 1, 9)]
    row = product_insights.growth_drivers(_star(spark, *lines)).where("year = 2013").first()
    assert tuple(row) == ("Tech", 2013, 398, 100, 200, 100, 7, -9)


def test_segment_counts_at_its_time(spark):
    star = _star(spark, *[dict(order=d, ship=d) for d in ("1/5/2012", "6/1/2013", "6/2/2013")], dict(customer="C2", order="6/2/2013", sales="3"))
    version = [("C1", 1, "Corporate", dt.datetime(2012, 6, 1, 9)), ("C1", 2, None, dt.datetime(2013, 6, 2, 23))]
    history = spark.createDataFrame(version, "customer_id string, version int, segment string, valid_from timestamp_ntz")
    rows = sorted(map(tuple, customer_periods.segment_sales_at_order_time(star, history).collect()), key=str)
    assert rows == sorted([(2012, "Corporate", 1, 1, 10, 0), (2012, None, 0, 0, 0, 10), (2013, "Corporate", 1, 1, 10, 0),
                           (2013, None, 1, 1, 10, 20), (2013, "Consumer", 1, 1, 3, 3)], key=str)


def test_as_of_join_and_running_total(spark):
    left = spark.createDataFrame([("a", 1, "x"), ("a", 5, "y"), ("b", 5, "z"), ("a", 5, "y")], "k string, t int, v string")
    right = spark.createDataFrame([("a", 2, 20), ("a", 5, None), ("a", 9, 90), ("b", None, 7)], "k string, s int, w int")
    assert sorted(map(tuple, as_of_join(left, right, ["k"], "t", "s", "w").collect())) == [("a", 1, "x", None), ("a", 5, "y", None), ("a", 5, "y", None), ("b", 5, "z", None)]
    rows = spark.range(5000).select((F.col("id") % 3).alias("g"), "id", F.lit(2).alias("n"))
    wrong = running_total(rows, "n", ["id"], "total", ["g"]).where("total != 2 * (id div 3 + 1)")
    assert wrong.count() == 0


def test_customers_of_any_period(spark, sf001, tmp_path):
    star = star_for(spark, sf001)
    store = TableStore(spark, str(tmp_path))
    # In two parts that share months: nothing is read again.
    part = F.crc32(F.col("order_id").cast("binary")) % 2
    for k in (0, 1):
        customer_periods.add_customer_sketches(store, star.facts.where(F.coalesce(part, F.lit(0)) == k))
    counted = {(r.first_month, r.last_month): r for r in customer_periods.period_customer_counts(store, star.calendar).collect()}
    assert len(counted) == 1176
    bought = [(r[0], r[1]) for r in star.facts.select("customer_id", F.date_format("order_date", "yyyy-MM")).collect()]
    for (first, last), r in counted.items():
        inside = [c for c, m in bought if first <= m <= last]
        assert r.lines == len(inside) and abs(r.customers_approx - len(set(inside))) <= 0.05 * len(set(inside))


def test_similar_names_are_all_found(spark):
    pick = random.Random(8)
    names = {"Zip cable 5 m", "zip Cable 5 m", "Zip cabel 5 m", "Zip cable 6 m", "a", "b", "", "12", "1-2", "Café desk", "Cafe desk", "x" * 300, "x" * 299}
    for name in [n for n in names if 3 < len(n) < 50] * 12:
        changed = list(name)
        for _ in range(pick.randrange(1, 4)):
            at = pick.randrange(len(changed))
            changed[at:at + pick.randrange(2)] = pick.choice(["", "é", "b", "Q"])
        names.add("".join(changed))

    def distance(a, b):
        row = range(len(b) + 1)
        for n, x in enumerate(a, 1):
            last, row = row, [n]
            for k, y in enumerate(b, 1):
                row.append(min(last[k] + 1, row[-1] + 1, last[k - 1] + (x != y)))
        return row[-1]

    lower = {65 + n: 97 + n for n in range(26)}
    expected = [(a, b, d) for a, b in itertools.combinations(sorted(names, key=str.encode), 2)
                if [c for c in a if c in "0123456789"] == [c for c in b if c in "0123456789"] and (d := distance(a.translate(lower), b.translate(lower))) <= 2]
    given = spark.createDataFrame([(n,) for n in [*names, *names, None]], "name string")
    assert sorted(map(tuple, similar_texts(given, "name").collect())) == sorted(expected)


@pytest.mark.parametrize("portions", [1, 3])
def test_repeats_in_a_stream(spark, tmp_path, portions):
    start = dt.datetime(2013, 1, 1)
    # The same line on days 0, 50, 100, 170 and twice on day 171: only gaps of over 60 days let it through.
    arrived = [(1, "A", 0), (2, "B", 1), (3, "A", 50), (4, "A", 100), (5, "A", 170), (6, "A", 171), (7, "A", 171), (8, "B", 61), (9, "B", 122)]
    arrived.sort(key=lambda r: r[2])
    folder = tmp_path / "lines"
    for k in range(portions):
        part = arrived[k * len(arrived) // portions:(k + 1) * len(arrived) // portions]
        rows = [(n, "feed.csv", n + 1, HEADER.replace("Category", name), start + dt.timedelta(days=day)) for n, name, day in part]
        spark.createDataFrame(rows, "line_id long, file_name string, line_no int, line string, received_at timestamp_ntz").coalesce(1).write.mode("append").parquet(str(folder))
        # A run per portion: each goes on from the saved progress.
        repeats.start_repeat_removal(read_lines_stream(spark, str(folder)), str(tmp_path / "out"), str(tmp_path / "progress")).awaitTermination()
    assert sorted(r.line_id for r in repeats.read_rows(spark, str(tmp_path / "out")).collect()) == [1, 2, 5, 9]


def test_similar_product_names_have_sales(spark, sf001):
    found = jobs.similar_product_names(spark, sf001)
    assert found.columns == ["name_a", "name_b", "distance", "sales_a", "sales_b"]
    assert found.where("name_a >= name_b or sales_a is null or sales_b is null").count() == 0
