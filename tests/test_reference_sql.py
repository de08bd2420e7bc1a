"""Every job with reference SQL against that SQL at sf0.01."""

from __future__ import annotations

import pytest

from starmart import jobs
from starmart.plans import (
    customer_insights, customer_periods, extension, facts, incremental, insights, measures, product_insights, quality, refresh, repeats, restatement,
    shipping,
)
from starmart.streaming import repeats as repeat_stream

from .compare import assert_same, duck

CATEGORY = [
    "total_sales", "total_profit", "profit_margin_pct", "total_transactions", "avg_transaction",
    "total_quantity", "customer_count", "sales_per_customer", "avg_profit_per_transaction",
    "discount_rate_pct", "total_shipping_cost", "shipping_cost_pct", "margin_band", "sales_performance",
]
TIME = ["previous_year_sales", "yoy_growth_pct", "mom_growth_pct", "ytd_sales"]

CASES = {f"measure_{n}": measures.category_measure_sql(n) for n in CATEGORY}
CASES |= {f"measure_{n}": measures.time_measure_sql(n) for n in TIME}
CASES |= {
    "category_scorecard": measures.CATEGORY_SCORECARD_SQL,
    "measure_product_rank": measures.PRODUCT_RANK_SQL,
    "measure_customer_rank": measures.CUSTOMER_RANK_SQL,
    "monthly_time_intelligence": measures.MONTHLY_TIME_INTELLIGENCE_SQL,
    "quarterly_time_intelligence": measures.QUARTERLY_TIME_INTELLIGENCE_SQL,
    "yearly_time_intelligence": measures.YEARLY_TIME_INTELLIGENCE_SQL,
    "items_per_order": insights.ITEMS_PER_ORDER_SQL,
    "category_share": insights.CATEGORY_SHARE_SQL,
    "region_concentration": insights.REGION_CONCENTRATION_SQL,
    "yearly_monthly_profile": insights.YEARLY_MONTHLY_PROFILE_SQL,
    "seasonal_extremes": insights.SEASONAL_EXTREMES_SQL,
    "quarter_yoy_growth": insights.QUARTER_YOY_GROWTH_SQL,
    "quarter_over_quarter_growth": insights.QUARTER_OVER_QUARTER_GROWTH_SQL,
    "executive_summary": insights.EXECUTIVE_SUMMARY_SQL,
    "dim_customer": facts.DIM_CUSTOMER_SQL,
    "dim_product": facts.DIM_PRODUCT_SQL,
    "dim_location": facts.DIM_LOCATION_SQL,
    "fact_sales": facts.FACT_SALES_SQL,
    "table_preview": facts.TABLE_PREVIEW_SQL,
    "sales_detail": facts.SALES_DETAIL_SQL,
    "zero_value_sales": facts.ZERO_VALUE_SALES_SQL,
    "fact_quarantine": facts.FACT_QUARANTINE_SQL,
    "dimension_row_counts": facts.DIMENSION_ROW_COUNTS_SQL,
    "fact_row_count": facts.FACT_ROW_COUNT_SQL,
    "check_not_null": quality.CHECK_NOT_NULL_SQL,
    "check_column_limits": quality.CHECK_COLUMN_LIMITS_SQL,
    "check_unique": quality.CHECK_UNIQUE_SQL,
    "duplicate_products": quality.DUPLICATE_PRODUCTS_SQL,
    "check_foreign_keys": quality.CHECK_FOREIGN_KEYS_SQL,
    "load_outcomes_by_file": refresh.LOAD_OUTCOMES_BY_FILE_SQL,
    "region_margin_drivers": insights.REGION_MARGIN_DRIVERS_SQL,
    "month_of_year_profile": insights.MONTH_OF_YEAR_PROFILE_SQL,
    "category_monthly_growth": measures.CATEGORY_MONTHLY_GROWTH_SQL,
    "category_vs_average": measures.CATEGORY_VS_AVERAGE_SQL,
    "regional_product_ranks": measures.REGIONAL_PRODUCT_RANKS_SQL,
    "customer_retention": customer_insights.CUSTOMER_RETENTION_SQL,
    "customer_rfm_scores": customer_insights.CUSTOMER_RFM_SCORES_SQL,
    "customer_dimension_history": customer_insights.CUSTOMER_HISTORY_SQL,
    "discount_margin_profile": product_insights.DISCOUNT_MARGIN_PROFILE_SQL,
    "product_affinity": product_insights.PRODUCT_AFFINITY_SQL,
    "dashboard_cube": product_insights.DASHBOARD_CUBE_SQL,
    "repeated_line_audit": repeats.REPEATED_LINE_AUDIT_SQL,
    "calendar_extension_backfill": extension.CALENDAR_EXTENSION_SQL,
    "feed_warehouse_append": incremental.FEED_APPEND_SQL,
    "segment_sales_at_order_time": customer_periods.SEGMENT_SALES_SQL,
    "customer_concentration": measures.CUSTOMER_CONCENTRATION_SQL,
    "shipping_working_days": shipping.SHIPPING_WORKING_DAYS_SQL,
    "monthly_shipped_sales": shipping.MONTHLY_SHIPPED_SALES_SQL,
    "suspicious_sales": product_insights.SUSPICIOUS_SALES_SQL,
    "growth_drivers": product_insights.GROWTH_DRIVERS_SQL,
    "sales_restatement": restatement.SALES_RESTATEMENT_SQL,
    "streaming_repeat_removal": repeat_stream.REPEAT_REMOVAL_SQL,
}

ORDERED = {f"measure_{n}" for n in TIME} | {"region_margin_drivers", "month_of_year_profile",
    "monthly_time_intelligence", "quarterly_time_intelligence", "yearly_time_intelligence", "table_preview", "sales_detail", "duplicate_products",
    "quarter_over_quarter_growth", "fact_sales",
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference(spark, sf001, name):
    df = getattr(jobs, name)(spark, sf001)
    assert_same(df, duck(sf001), CASES[name], ordered=name in ORDERED)


def test_fact_numbering_of_a_fresh_star(spark, sf001):
    from starmart.plans.star import build_star
    from starmart.sources.extract import read_table

    keyed = facts.build_keyed(build_star(read_table(spark, sf001, "order_extract")))
    con = duck(sf001)
    assert_same(keyed.fact_sales(), con, facts.FACT_SALES_SQL)
    assert_same(keyed.dim_customer, con, facts.DIM_CUSTOMER_SQL)
    assert_same(keyed.dim_location, con, facts.DIM_LOCATION_SQL)
