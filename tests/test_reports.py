"""Reports against their reference SQL at sf0.01."""

from __future__ import annotations

import pytest

from starmart import jobs
from starmart.plans import reports

from .compare import assert_same, duck

CASES = {
    "overall_metrics": reports.OVERALL_METRICS_SQL,
    "sales_by_category": reports.SALES_BY_CATEGORY_SQL,
    "sales_by_region": reports.SALES_BY_REGION_SQL,
    "sales_by_segment": reports.SALES_BY_SEGMENT_SQL,
    "chart_category_performance": reports.CHART_CATEGORY_PERFORMANCE_SQL,
    "chart_regional_sales": reports.CHART_REGIONAL_SALES_SQL,
    "chart_segment_share": reports.CHART_SEGMENT_SHARE_SQL,
    "chart_monthly_trend": reports.CHART_MONTHLY_TREND_SQL,
    "chart_top_products": reports.CHART_TOP_PRODUCTS_SQL,
    "chart_category_margin": reports.CHART_CATEGORY_MARGIN_SQL,
    "chart_quarterly_sales": reports.CHART_QUARTERLY_SALES_SQL,
    "export_category_performance": reports.EXPORT_CATEGORY_PERFORMANCE_SQL,
    "export_regional_performance": reports.EXPORT_REGIONAL_PERFORMANCE_SQL,
    "export_monthly_trend": reports.EXPORT_MONTHLY_TREND_SQL,
    "export_customer_segments": reports.EXPORT_CUSTOMER_SEGMENTS_SQL,
    "export_quarterly_performance": reports.EXPORT_QUARTERLY_PERFORMANCE_SQL,
    "export_top_products": reports.EXPORT_TOP_PRODUCTS_SQL,
    "export_top_customers": reports.EXPORT_TOP_CUSTOMERS_SQL,
}

ORDERED = {"chart_monthly_trend", "chart_category_margin", "chart_quarterly_sales",
           "export_monthly_trend", "export_quarterly_performance", "chart_top_products",
           "export_top_products", "export_top_customers", "sales_by_category"}


@pytest.mark.parametrize("name", sorted(CASES))
def test_report_matches_reference(spark, sf001, name):
    df = getattr(jobs, name)(spark, sf001)
    assert_same(df, duck(sf001), CASES[name], ordered=name in ORDERED)
