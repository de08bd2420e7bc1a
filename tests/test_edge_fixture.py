"""Hand-checked results on the ten-record edge file."""

from __future__ import annotations

from decimal import Decimal

import pytest

from starmart.plans import dimensions, facts, measures, quality, reports
from starmart.plans.load import outcome_counts
from starmart.plans.star import build_star
from starmart.sources import feed

from .edge import extract_frame, lines_frame


@pytest.fixture(scope="module")
def star(spark):
    return build_star(extract_frame(spark))


def test_parse_accepts_nine_and_rejects_the_open_quote(spark):
    parsed = feed.parse_lines(lines_frame(spark))
    assert feed.staging_rows(parsed).count() == 9
    rejects = feed.reject_rows(parsed).collect()
    assert [(r.line_no, r.reason) for r in rejects] == [(11, "quoting")]
    first = feed.staging_rows(parsed).where("line_no = 2").first()
    assert first.product_name == 'Cable, 6" black'
    short = feed.staging_rows(parsed).where("line_no = 10").first()
    assert (short.year, short.market2, short.weeknum) == (None, None, None)


def test_outcomes(star):
    got = {r.outcome: r.row_count for r in outcome_counts(star.outcomes()).collect()}
    assert got == {"missing_required": 1, "quarantined": 0, "outside_calendar": 1, "no_location": 1, "loaded": 6}


def test_calendar(spark):
    cal = dimensions.dim_time(spark)
    assert cal.count() == 1461
    assert cal.where("is_weekend = 'Y'").count() == 418
    first = cal.where("full_date = date'2011-01-01'").first()
    assert (first.day_of_week, first.week_of_year, first.day_name, first.month_name) == (7, 52, "Saturday", "January")
    assert cal.where("full_date = date'2014-12-31'").first().week_of_year == 1


def test_dimension_sizes(star):
    assert star.customer_rows.count() == 4
    assert star.products.count() == 5
    assert star.locations.count() == 4
    p1 = star.products.where("product_id = 'P1'").first()
    assert (p1.product_name, p1.category) == ('Cable, 6" black', "Tech")


def test_overall_metrics(star):
    r = reports.overall_metrics(star).first()
    assert (r.total_transactions, r.total_orders) == (6, 5)
    assert (r.total_revenue, r.total_profit) == (Decimal("1100.00"), Decimal("140.00"))
    assert r.total_units_sold == Decimal("13")
    assert r.profit_margin_pct == Decimal("12.73")


def test_sales_by_category(star):
    got = {r.category: (r.total_sales, r.total_profit, r.profit_margin_pct)
           for r in reports.sales_by_category(star).collect()}
    assert got == {
        "Tech": (Decimal("600.00"), Decimal("90.00"), Decimal("15.00")),
        "Furniture": (Decimal("500.00"), Decimal("50.00"), Decimal("10.00")),
        "Supplies": (Decimal("0.00"), Decimal("0.00"), None),
    }


def test_monthly_trend_and_top_customers(star):
    months = [(r.year_month, r.monthly_sales) for r in reports.export_monthly_trend(star).collect()]
    assert months == [("2011-01", Decimal("200.00")), ("2011-03", Decimal("300.00")),
                      ("2012-01", Decimal("400.00")), ("2012-02", Decimal("0.00")),
                      ("2012-03", Decimal("200.00"))]
    top = [(r.customer_name, r.total_sales, r.num_orders) for r in reports.export_top_customers(star).collect()]
    assert top == [("Ana Roe", Decimal("700.00"), 4), ("Bo Lin", Decimal("400.00"), 2)]


def test_duplicate_products(spark):
    got = [tuple(r) for r in quality.duplicate_products(extract_frame(spark)).collect()]
    assert got == [("P1", 2, 2, 1), ("P2", 3, 1, 1), ("P3", 2, 1, 1)]


def test_time_measures(star):
    t = {r.month: r for r in measures.monthly_time_intelligence(star).collect()}
    assert t["2012-01"].yoy_growth_pct == Decimal("100.00")
    assert t["2012-03"].yoy_growth_pct == Decimal("-33.33")
    assert t["2011-02"].mom_growth_pct == Decimal("-100.00")
    assert t["2011-03"].mom_growth_pct == Decimal("0.00")
    assert t["2012-03"].mom_growth_pct == Decimal("0.00")
    assert t["2011-02"].ytd_sales == Decimal("200.00")
    assert t["2011-03"].ytd_sales == Decimal("500.00")
    assert t["2012-03"].ytd_sales == Decimal("600.00")
    # No sales in 2013-01 against sales a year before: -100; nothing yet that year: no YTD.
    assert t["2013-01"].yoy_growth_pct == Decimal("-100.00") and t["2013-01"].ytd_sales is None
    # Neither the month nor the month before has sales.
    assert t["2013-02"].mom_growth_pct is None


def test_product_rank(star):
    got = {r.product_name: r.product_rank for r in measures.product_rank(star).collect()}
    assert got == {'Cable, 6" black': 1, "Desk": 1, "Stand 5 ¾”": 2, "Hub": 3}


def test_margin_band_and_performance(star):
    got = {r.category: (r.margin_band, r.sales_performance) for r in measures.category_scorecard(star).collect()}
    assert got == {
        "Tech": ("High", "Below Average"),
        "Furniture": ("Medium", "Below Average"),
        "Supplies": ("Low", "Below Average"),
    }


def test_keyed_fact(star):
    keyed = facts.build_keyed(star)
    rows = keyed.fact_sales().orderBy("sales_key").collect()
    assert [r.sales_key for r in rows] == [1, 2, 3, 4, 5, 6]
    assert [r.order_id for r in rows] == ["O1", "O1", "O2", "O3", "O4", "O8"]
    assert rows[0].profit == Decimal("20.01") and rows[2].profit == Decimal("-20.01")


def test_repeated_line_gives_distinct_keys(spark):
    from .edge import RECORDS
    star = build_star(extract_frame(spark, [RECORDS[0], *RECORDS], ["extract_2015_01.csv"] * 11))
    keyed = facts.build_keyed(star)
    assert keyed.fact_sales().count() == 7
    assert keyed.fact_sales().select("sales_key").distinct().count() == 7


def test_empty_sales_changes_means(spark):
    from .edge import RECORDS
    damaged = [RECORDS[0].replace(",100,Consumer", ",,Consumer"), *RECORDS[1:]]
    star = build_star(extract_frame(spark, damaged))
    assert round(reports.overall_metrics(star).first().avg_transaction_value, 2) == 200.00
    avg = measures.evaluate(star, ["avg_transaction"], []).first().avg_transaction
    assert avg == Decimal("166.67")


def test_column_limits_find_planted_faults(spark):
    from .edge import RECORDS
    damaged = [RECORDS[0].replace(",100,Consumer", ",abc,Consumer").replace(",C1,", "," + "C" * 51 + ","),
               *RECORDS[1:]]
    got = {r.column_name: r.violations for r in quality.check_column_limits(extract_frame(spark, damaged)).collect()}
    assert got["sales"] == 1 and got["customer_id"] == 1
    assert sum(got.values()) == 2


def test_yearly_and_quarterly_growth(star):
    years = {r.year: r.yoy_growth_pct for r in measures.yearly_time_intelligence(star).collect()}
    assert years == {"2011": Decimal("0.00"), "2012": Decimal("20.00"), "2013": Decimal("-100.00"), "2014": None}
    q = {r.quarter: r for r in measures.quarterly_time_intelligence(star).collect()}
    assert len(q) == 16
    assert q["2012-Q1"].sales == Decimal("600.00") and q["2012-Q1"].yoy_growth_pct == Decimal("20.00")
    assert q["2011-Q2"].qoq_growth_pct == Decimal("-100.00") and q["2011-Q3"].qoq_growth_pct is None
    assert q["2012-Q1"].ytd_sales == Decimal("600.00") and q["2012-Q2"].ytd_sales == Decimal("600.00")


def test_measures_under_filters(star):
    from pyspark.sql import functions as F

    in_2012 = {"year": F.col("year") == 2012}
    got = {r.category: (r.total_sales, r.sales_performance)
           for r in measures.evaluate(star, ["total_sales", "sales_performance"], ["category"], in_2012).collect()}
    assert got == {"Tech": (Decimal("400.00"), "Below Average"), "Supplies": (Decimal("0.00"), "Below Average"),
                   "Furniture": (Decimal("200.00"), "Below Average")}
    # The category filter narrows the groups but not the total they are compared with.
    only_tech = {"category": F.col("category") == "Tech"}
    base = measures.evaluate(star, ["total_sales", "sales_performance"], ["category"], only_tech).collect()
    assert [(r.category, r.total_sales) for r in base] == [("Tech", Decimal("600.00"))]


def test_rank_under_filters(star):
    from pyspark.sql import functions as F

    furniture = {"category": F.col("category") == "Furniture"}
    got = {r.product_name: r.product_rank for r in measures.product_rank(star, furniture).collect()}
    assert got == {"Desk": 1, 'Cable, 6" black': 2, "Stand 5 ¾”": 2, "Hub": 2}
    hub = measures.product_rank(star, {"product_name": F.col("product_name") == "Hub"}).collect()
    assert [(r.product_name, r.product_rank) for r in hub] == [("Hub", 3)]


def test_previews(spark, star):
    from .edge import lines_frame

    staged = facts.preview(feed.staging_rows(feed.parse_lines(lines_frame(spark))), ["line_id"], 5)
    assert [r.line_no for r in staged.collect()] == [2, 3, 4, 5, 6]
    calendar = facts.preview(dimensions.dim_time(spark), ["date_key"], 10).collect()
    assert [r.date_key for r in calendar] == list(range(20110101, 20110111))
    assert facts.table_preview(facts.build_keyed(star)).count() == 5
