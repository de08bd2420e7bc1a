"""Analyses and warehouse extensions: laws, exact fits and repeated runs."""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import functions as F

from starmart import jobs
from starmart.plans import customer_insights, measures
from starmart.plans.star import build_star, star_for

from .edge import extract_frame


def test_forecast_equals_a_least_squares_fit(spark, sf0001):
    got = {(r.category, r.sub_category, r.month): r for r in jobs.seasonal_demand_forecast(spark, sf0001).collect()}
    facts = star_for(spark, sf0001)
    sold = facts.facts.join(facts.products, "product_id").groupBy("category", "sub_category", F.year("order_date"), F.month("order_date")).agg(F.sum("quantity"))
    units: dict = {}
    for category, sub, year, month, n in sold.collect():
        units.setdefault((category, sub), np.zeros(48))[(year - 2011) * 12 + month - 1] = n or 0
    t = np.arange(60)
    design = np.column_stack([t, *[(t % 12 == m).astype(float) for m in range(12)]])
    assert len(got) == 12 * len(units)
    for group, values in units.items():
        fit = design @ np.linalg.lstsq(design[:48], values, rcond=None)[0]
        for m in range(12):
            row = got[(*group, f"2015-{m + 1:02d}")]
            assert abs(row.forecast_units - max(fit[48 + m], 0)) < 1e-5
            assert float(row.last_year_units) == values[36 + m]


def test_time_measures_follow_groups_and_filters(spark):
    star = build_star(extract_frame(spark))
    rows = {(r.category, r.month): r for r in measures.category_monthly_growth(star).collect()}
    # Furniture sells 300 in March 2011, nothing in 2012 but 200 in March; supplies only a zero sale.
    assert float(rows["Furniture", "2012-03"].yoy_growth_pct) == -33.33
    assert float(rows["Furniture", "2011-04"].mom_growth_pct) == -100
    assert float(rows["Furniture", "2011-12"].ytd_sales) == 300 and len(rows) == 3 * 48
    north = measures.monthly_time_intelligence(star, where={"region": F.col("region") == "South"}).where("sales is not null")
    assert [(r.month, float(r.sales)) for r in north.collect()] == [("2011-03", 300.0), ("2012-03", 200.0)]


def test_a_return_to_an_earlier_name_is_a_new_version(spark):
    # Customers made up for the test.
    day = [dt.datetime(2013, 1, d) for d in range(1, 6)]
    master = spark.createDataFrame([(1, "C1", "Ana", "Home", day[0])], "customer_key long, customer_id string, customer_name string, segment string, load_date timestamp_ntz")
    line = ",,,{},{},,,,,,,,,,,,,,{},,,,,,,,"
    texts = [("C1", "Ana", "Home"), ("C1", "ANA", "Home"), ("C1", "Ana", "Home"), ("C2", "", "")]
    lines = spark.createDataFrame(
        [(i, "f", i + 2, line.format(*t), day[i + 1]) for i, t in enumerate(texts)],
        "line_id long, file_name string, line_no int, line string, received_at timestamp_ntz",
    )
    got = [tuple(r) for r in customer_insights.customer_history(master, lines).orderBy("customer_id", "version").collect()]
    assert got == [
        ("C1", 1, "Ana", "Home", day[0], day[2], False), ("C1", 2, "ANA", "Home", day[2], day[3], False),
        ("C1", 3, "Ana", "Home", day[3], None, True), ("C2", 1, None, None, day[4], None, True),
    ]


def test_repeated_runs_add_nothing(spark, sf0001):
    for job in (jobs.calendar_extension_backfill, jobs.feed_warehouse_append):
        assert job(spark, sf0001).collect() == job(spark, sf0001).collect()
