"""One function per named job, each taking ``(spark, data_dir)``.

``data_dir`` is a folder holding the delivered tables as
``<table>.parquet``. Every job reads those tables (or data Spark derives
from them) and returns a DataFrame; jobs that write tables also return what
they wrote. Reports share the star of ``plans.star.star_for``, built once per
session and data folder.
"""

from __future__ import annotations

import datetime
import hashlib

from pyspark.sql import DataFrame, SparkSession

from starmart.plans import (
    customer_insights,
    customer_periods,
    customers,
    dimensions,
    export,
    extension,
    facts,
    growing,
    incremental,
    ingest,
    insights,
    load,
    measures,
    product_insights,
    quality,
    refresh,
    repeats,
    reports,
    restatement,
    shipping,
    similar_names,
)
from starmart.plans.star import build_star, star_for
from starmart.schemas import STAGING_COLUMNS
from starmart.session import store_dir
from starmart.sources import feed
from starmart.sources.extract import read_table, table_state
from starmart.sources.store import TableStore
from starmart.streaming import feed as stream, repeats as stream_repeats


def _report(fn):
    def run(spark: SparkSession, data_dir: str) -> DataFrame:
        return fn(star_for(spark, data_dir))

    run.__name__ = fn.__name__
    run.__doc__ = fn.__doc__
    return run


overall_metrics = _report(reports.overall_metrics)
sales_by_category = _report(reports.sales_by_category)
sales_by_region = _report(reports.sales_by_region)
sales_by_segment = _report(reports.sales_by_segment)
chart_category_performance = _report(reports.chart_category_performance)
chart_regional_sales = _report(reports.chart_regional_sales)
chart_segment_share = _report(reports.chart_segment_share)
chart_monthly_trend = _report(reports.chart_monthly_trend)
chart_top_products = _report(reports.chart_top_products)
chart_category_margin = _report(reports.chart_category_margin)
chart_quarterly_sales = _report(reports.chart_quarterly_sales)
export_category_performance = _report(reports.export_category_performance)
export_regional_performance = _report(reports.export_regional_performance)
export_monthly_trend = _report(reports.export_monthly_trend)
export_customer_segments = _report(reports.export_customer_segments)
export_quarterly_performance = _report(reports.export_quarterly_performance)
export_top_products = _report(reports.export_top_products)
export_top_customers = _report(reports.export_top_customers)


def _category_measure(name: str):
    def run(spark: SparkSession, data_dir: str) -> DataFrame:
        return measures.category_measure(star_for(spark, data_dir), name)

    run.__name__ = f"measure_{name}"
    run.__doc__ = f"Measure {name} per product category."
    return run


def _time_measure(name: str):
    def run(spark: SparkSession, data_dir: str) -> DataFrame:
        return measures.time_measure(star_for(spark, data_dir), name)

    run.__name__ = f"measure_{name}"
    run.__doc__ = f"Measure {name} per calendar month."
    return run


measure_total_sales = _category_measure("total_sales")
measure_total_profit = _category_measure("total_profit")
measure_profit_margin_pct = _category_measure("profit_margin_pct")
measure_total_transactions = _category_measure("total_transactions")
measure_avg_transaction = _category_measure("avg_transaction")
measure_total_quantity = _category_measure("total_quantity")
measure_customer_count = _category_measure("customer_count")
measure_sales_per_customer = _category_measure("sales_per_customer")
measure_avg_profit_per_transaction = _category_measure("avg_profit_per_transaction")
measure_discount_rate_pct = _category_measure("discount_rate_pct")
measure_total_shipping_cost = _category_measure("total_shipping_cost")
measure_shipping_cost_pct = _category_measure("shipping_cost_pct")
measure_margin_band = _category_measure("margin_band")
measure_sales_performance = _category_measure("sales_performance")
category_scorecard = _report(measures.category_scorecard)
measure_product_rank = _report(measures.product_rank)
measure_customer_rank = _report(measures.customer_rank)
measure_previous_year_sales = _time_measure("previous_year_sales")
measure_yoy_growth_pct = _time_measure("yoy_growth_pct")
measure_mom_growth_pct = _time_measure("mom_growth_pct")
measure_ytd_sales = _time_measure("ytd_sales")
monthly_time_intelligence = _report(measures.monthly_time_intelligence)
quarterly_time_intelligence = _report(measures.quarterly_time_intelligence)
yearly_time_intelligence = _report(measures.yearly_time_intelligence)

items_per_order = _report(insights.items_per_order)
category_share = _report(insights.category_share)
region_concentration = _report(insights.region_concentration)
yearly_monthly_profile = _report(insights.yearly_monthly_profile)
seasonal_extremes = _report(insights.seasonal_extremes)
quarter_yoy_growth = _report(insights.quarter_yoy_growth)
quarter_over_quarter_growth = _report(insights.quarter_over_quarter_growth)
executive_summary = _report(insights.executive_summary)
region_margin_drivers = _report(insights.region_margin_drivers)
month_of_year_profile = _report(insights.month_of_year_profile)

category_monthly_growth = _report(measures.category_monthly_growth)
category_vs_average = _report(measures.category_vs_average)
regional_product_ranks = _report(measures.regional_product_ranks)
customer_retention = _report(customer_insights.customer_retention)
customer_rfm_scores = _report(customer_insights.customer_rfm_scores)
discount_margin_profile = _report(product_insights.discount_margin_profile)
product_affinity = _report(product_insights.product_affinity)
similar_product_names = _report(similar_names.similar_product_names)
growth_drivers = _report(product_insights.growth_drivers)
customer_concentration = _report(measures.customer_concentration)
shipping_working_days = _report(shipping.shipping_working_days)
seasonal_demand_forecast = _report(product_insights.seasonal_demand_forecast)


def _keyed(fn):
    def run(spark: SparkSession, data_dir: str) -> DataFrame:
        return fn(facts.keyed_for(star_for(spark, data_dir)))

    run.__name__ = fn.__name__
    run.__doc__ = fn.__doc__
    return run


def _extract(fn):
    def run(spark: SparkSession, data_dir: str) -> DataFrame:
        return fn(read_table(spark, data_dir, "order_extract"))

    run.__name__ = fn.__name__
    run.__doc__ = fn.__doc__
    return run


def dim_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """The customer dimension with surrogate keys."""
    return facts.keyed_for(star_for(spark, data_dir)).dim_customer


def dim_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """The product dimension with surrogate keys."""
    return facts.keyed_for(star_for(spark, data_dir)).dim_product


def dim_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """The location dimension with surrogate keys."""
    return facts.keyed_for(star_for(spark, data_dir)).dim_location


def fact_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sales fact: surrogate keys, typed measures, sales_key 1..n, in order of sales_key."""
    return facts.keyed_for(star_for(spark, data_dir)).fact_sales().orderBy("sales_key")


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact rows whose dimension keys do not resolve, per key."""
    return quality.check_foreign_keys(facts.keyed_for(star_for(spark, data_dir)), dimensions.dim_time(spark))


table_preview = _keyed(facts.table_preview)
sales_detail = _keyed(facts.sales_detail)
zero_value_sales = _keyed(facts.zero_value_sales)
suspicious_sales = _keyed(product_insights.suspicious_sales)
fact_quarantine = _report(facts.fact_quarantine)
dimension_row_counts = _report(facts.dimension_row_counts)
fact_row_count = _report(facts.fact_row_count)
check_not_null = _extract(quality.check_not_null)
check_column_limits = _extract(quality.check_column_limits)
check_unique = _extract(quality.check_unique)
duplicate_products = _extract(quality.duplicate_products)
repeated_line_audit = _extract(repeats.repeated_line_audit)


def extract_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the delivery-feed lines; store staging rows and rejects; return the staging rows."""
    target = store_dir(spark, "feed_ingest", data_dir)
    return ingest.ingest_feed(read_table(spark, data_dir, "extract_lines"), target).staging


def extract_csv_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """The delivery-feed lines that cannot be read, with the reason."""
    return feed.reject_rows(feed.parse_lines(read_table(spark, data_dir, "extract_lines")))


def warehouse_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild and publish the star from order_extract; row counts per load outcome."""
    store = TableStore(spark, store_dir(spark, "warehouse", data_dir))
    return refresh.refresh_warehouse(read_table(spark, data_dir, "order_extract"), store)


def report_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the seven export datasets as CSV folders; rows per dataset."""
    return export.export_reports(star_for(spark, data_dir), store_dir(spark, "exports", data_dir))


def customer_dimension_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge order_extract's customers into customer_master and store the result."""
    store = TableStore(spark, store_dir(spark, "customers", data_dir))
    run = store.new_run()
    merged = customers.upsert_customers(
        read_table(spark, data_dir, "customer_master"),
        read_table(spark, data_dir, "order_extract"),
        datetime.datetime.now(datetime.timezone.utc).replace(tzinfo=None),
    )
    path = store.run_path(run, "dim_customer")
    merged.write.parquet(path)
    store.publish(run, {"dim_customer": path})
    return spark.read.parquet(path)


def incremental_extract_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply order_extract file by file, resuming where a previous run stopped; one row per file."""
    load = incremental.IncrementalLoad(spark, store_dir(spark, "incremental", data_dir))
    return load.run(read_table(spark, data_dir, "order_extract"), files_per_step=12)


approx_monthly_customer_count = _report(measures.approx_monthly_customer_count)


def streaming_feed_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest extract_lines as a stream into staging rows and rejects; the staging rows once all lines are in."""
    target = store_dir(spark, "feed_ingest_stream", data_dir)
    lines = stream.read_table_stream(spark, data_dir, "extract_lines")
    stream.start_feed_ingest(lines, f"{target}/out", f"{target}/checkpoint").awaitTermination()
    columns = ["line_id", "file_name", "line_no", *STAGING_COLUMNS]
    return stream.read_ingested(spark, f"{target}/out", "staging", columns)


def streaming_monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly sales over extract_lines read as a stream; the totals once all lines are in."""
    target = store_dir(spark, "monthly_sales_stream", data_dir)
    lines = stream.read_table_stream(spark, data_dir, "extract_lines")
    stream.start_monthly_sales(lines, f"{target}/out", f"{target}/checkpoint").awaitTermination()
    return stream.read_monthly_sales(spark, f"{target}/out")


def load_outcomes_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per extract file of order_extract: rows read and rows per load outcome."""
    return load.outcomes_by_file(star_for(spark, data_dir).outcomes())


def _state_dir(spark: SparkSession, job: str, data_dir: str, *tables: str) -> str:
    """A folder for ``job`` over the present files of ``tables``; replaced tables start anew."""
    state = repr([table_state(spark, data_dir, t) for t in tables])
    return f"{store_dir(spark, job, data_dir)}/{hashlib.sha1(state.encode()).hexdigest()[:12]}"


def dashboard_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the totals and subtotals that dashboards read, in place of the earlier ones; return them."""
    store = TableStore(spark, store_dir(spark, "dashboards", data_dir))
    store.write(store.new_run(), {"dashboard_cube": product_insights.dashboard_cube(star_for(spark, data_dir))})
    return store.read("dashboard_cube")


def customer_dimension_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return every version of each customer's name and segment."""
    store = TableStore(spark, store_dir(spark, "customer_history", data_dir))
    history = customer_insights.customer_history(read_table(spark, data_dir, "customer_master"), read_table(spark, data_dir, "extract_lines"))
    store.write(store.new_run(), {"customer_history": history})
    return store.read("customer_history")


def calendar_extension_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extend the warehouse's calendar by 2015 and load what its old end kept out; the sales added per order date."""
    extract = read_table(spark, data_dir, "order_extract")
    store = TableStore(spark, _state_dir(spark, "calendar_extension", data_dir, "order_extract"))
    if store.read("dim_time") is None:
        extension.load_warehouse(extract, store)
    extension.extend_calendar(extract, store, extension.NEW_END)
    return extension.sales_added_after(store, load.CALENDAR_END)


def feed_warehouse_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load order_extract, append the daily feeds, and report both together per category."""
    target = incremental.IncrementalLoad(spark, _state_dir(spark, "feed_append", data_dir, "order_extract", "extract_lines"))
    star = incremental.append_feed(target, read_table(spark, data_dir, "order_extract"), read_table(spark, data_dir, "extract_lines"))
    return incremental.sales_by_source(star)


def late_feed_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load order_extract, append the feed lines month by month as they arrived, and report how many came late."""
    warehouse = growing.GrowingWarehouse(TableStore(spark, _state_dir(spark, "growing_warehouse", data_dir, "order_extract")))
    warehouse.append_extract(read_table(spark, data_dir, "order_extract"))
    growing.append_by_month(warehouse, read_table(spark, data_dir, "extract_lines"))
    return growing.late_lines(warehouse)


def segment_sales_at_order_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly sales by the segment of the customer when ordering, beside those by the current segment."""
    return customer_periods.segment_sales_at_order_time(star_for(spark, data_dir), customer_dimension_history(spark, data_dir))


def period_customer_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a sketch of each month's customers, and estimate from them how many bought in every period of months."""
    star = star_for(spark, data_dir)
    store = TableStore(spark, _state_dir(spark, "customer_sketches", data_dir, "order_extract"))
    if store.read("customer_sketches") is None:
        customer_periods.add_customer_sketches(store, star.facts)
    return customer_periods.period_customer_counts(store, star.calendar)


def monthly_shipped_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales by month of shipment and orders still open, over a calendar that holds the last shipments."""
    star = build_star(read_table(spark, data_dir, "order_extract"), end=shipping.SHIPPING_END)
    return shipping.monthly_shipped_sales(star)


def streaming_repeat_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read extract_lines as a stream and drop lines delivered again within 60 days; what is left once all lines are in."""
    target = _state_dir(spark, "repeat_removal_stream", data_dir, "extract_lines")
    lines = stream.read_table_stream(spark, data_dir, "extract_lines")
    stream_repeats.start_repeat_removal(lines, f"{target}/out", f"{target}/checkpoint").awaitTermination()
    return stream_repeats.read_rows(spark, f"{target}/out")


def sales_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each month's sales grew with every extract file, to tell when a month is final."""
    return restatement.sales_restatement(star_for(spark, data_dir), read_table(spark, data_dir, "order_extract"))
