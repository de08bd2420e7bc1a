"""Overview reports, chart datasets and export datasets.

Each report is a short declaration over ``star.totals``: one grouped
aggregate of the facts, then ratios and rounding. Notation: S, P, Q are
the sums of sales, profit and quantity, N the number of fact rows, A the
mean of non-NULL sales (S over their count), margin = P / S * 100. Ratios
are exact decimals rounded half away from zero at the end; a zero or NULL
divisor gives NULL.

Top-k reports keep ``orderBy`` next to ``limit`` so Spark plans a
``TakeOrderedAndProject`` (a per-task top-k, then a merge) and never sorts
the whole table; ties break on the grouping columns so results repeat.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from starmart.functions.numeric import percent, ratio, rounded, scaled
from starmart.plans.star import STAR_SQL, Star, exact_ratio_sql, totals


def _mean_sale() -> Column:
    return ratio(F.col("S"), F.col("NS"))


def _margin() -> Column:
    return percent(F.col("P"), F.col("S"))


def _with_grand_total(grouped: DataFrame) -> DataFrame:
    """Add _ALL, the sales of all groups, from the grouped rows themselves.

    The window runs over one row per group, after the facts are aggregated,
    so the grand total costs no second scan of the facts.
    """
    return grouped.withColumn("_ALL", F.sum("S").over(Window.partitionBy()))


def _by_sales(df: DataFrame, *ties: str) -> DataFrame:
    return df.orderBy(F.col("S").desc_nulls_last(), *[F.col(t).asc_nulls_last() for t in ties])


# Overview reports


def overall_metrics(star: Star) -> DataFrame:
    """Headline totals of all facts: lines, orders, revenue, profit, units, means, extremes, margin."""
    # One aggregate: Spark groups by order_id for the distinct count and
    # carries the other sums as partial aggregates through the same shuffle.
    t = star.facts.agg(
        F.count(F.lit(1)).alias("N"),
        F.count_distinct("order_id").alias("total_orders"),
        F.sum("sales").cast("decimal(20,2)").alias("S"),
        F.sum("profit").cast("decimal(20,2)").alias("P"),
        F.sum("quantity").cast("decimal(28,4)").alias("Q"),
        F.count("sales").alias("NS"),
        F.count("profit").alias("NP"),
        F.min("sales").alias("MIN_SALE"),
        F.max("sales").alias("MAX_SALE"),
    )
    return t.select(
        F.col("N").alias("total_transactions"),
        "total_orders",
        F.col("S").alias("total_revenue"),
        F.col("P").alias("total_profit"),
        F.col("Q").alias("total_units_sold"),
        _mean_sale().cast("double").alias("avg_transaction_value"),
        ratio(F.col("P"), F.col("NP")).cast("double").alias("avg_profit_per_transaction"),
        F.col("MIN_SALE").alias("smallest_sale"),
        F.col("MAX_SALE").alias("largest_sale"),
        rounded(_margin(), 2).alias("profit_margin_pct"),
    )


def sales_by_category(star: Star) -> DataFrame:
    """Lines, sales, profit, units, mean sale and margin per product category."""
    t = totals(star, ["category"])
    return _by_sales(t, "category").select(
        "category",
        F.col("N").alias("num_transactions"),
        F.col("S").alias("total_sales"),
        F.col("P").alias("total_profit"),
        F.col("Q").alias("units_sold"),
        rounded(_mean_sale(), 2).alias("avg_sale"),
        rounded(_margin(), 2).alias("profit_margin_pct"),
    )


def sales_by_region(star: Star) -> DataFrame:
    """Lines, sales, profit, mean sale, margin and share of all sales per region."""
    t = _with_grand_total(totals(star, ["region"]))
    return _by_sales(t, "region").select(
        "region",
        F.col("N").alias("num_transactions"),
        F.col("S").alias("total_sales"),
        F.col("P").alias("total_profit"),
        rounded(_mean_sale(), 2).alias("avg_sale"),
        rounded(_margin(), 2).alias("profit_margin_pct"),
        rounded(percent(F.col("S"), F.col("_ALL")), 2).alias("pct_of_total_sales"),
    )


def sales_by_segment(star: Star) -> DataFrame:
    """Lines, customers, sales, profit, mean sale and sales per customer per segment."""
    t = totals(star, ["segment"], customers=True)
    return _by_sales(t, "segment").select(
        "segment",
        F.col("N").alias("num_transactions"),
        F.col("C").alias("num_customers"),
        F.col("S").alias("total_sales"),
        F.col("P").alias("total_profit"),
        rounded(_mean_sale(), 2).alias("avg_transaction"),
        rounded(ratio(F.col("S"), F.col("C")), 2).alias("sales_per_customer"),
    )


# Chart datasets


def chart_category_performance(star: Star) -> DataFrame:
    """Sales and profit in millions and margin per category, for a chart."""
    t = totals(star, ["category"])
    return _by_sales(t, "category").select(
        "category",
        scaled(F.col("S"), 1_000_000, 1).alias("sales_m"),
        scaled(F.col("P"), 1_000_000, 1).alias("profit_m"),
        rounded(_margin(), 1).alias("margin_pct"),
    )


def chart_regional_sales(star: Star) -> DataFrame:
    """Revenue in millions and lines per region, for a chart."""
    t = totals(star, ["region"])
    return _by_sales(t, "region").select(
        "region",
        scaled(F.col("S"), 1_000_000, 1).alias("revenue_m"),
        F.col("N").alias("transactions"),
    )


def chart_segment_share(star: Star) -> DataFrame:
    """Sales in millions and share of all sales per segment, for a chart."""
    t = _with_grand_total(totals(star, ["segment"]))
    return _by_sales(t, "segment").select(
        "segment",
        scaled(F.col("S"), 1_000_000, 1).alias("sales_m"),
        rounded(percent(F.col("S"), F.col("_ALL")), 1).alias("pct_of_total"),
    )


def chart_monthly_trend(star: Star) -> DataFrame:
    """Sales in thousands per order month with facts, for a chart."""
    t = totals(star, ["month"])
    return t.orderBy("month").select("month", scaled(F.col("S"), 1000, 1).alias("sales_k"))


def chart_top_products(star: Star, n: int = 10) -> DataFrame:
    """The ``n`` product names with the most sales, with units sold."""
    t = totals(star, ["product_name"])
    return _by_sales(t, "product_name").limit(n).select(
        "product_name",
        scaled(F.col("S"), 1000, 1).alias("revenue_k"),
        F.col("Q").alias("units_sold"),
    )


def chart_category_margin(star: Star) -> DataFrame:
    """Margin per category, sorted by the rounded margin."""
    t = totals(star, ["category"]).withColumn("profit_margin_pct", rounded(_margin(), 2))
    return t.orderBy(F.col("profit_margin_pct").desc_nulls_last(), F.col("category").asc_nulls_last()).select(
        "category", "profit_margin_pct"
    )


def chart_quarterly_sales(star: Star) -> DataFrame:
    """Sales in millions per year and quarter of the order date."""
    t = totals(star, ["year", "quarter"])
    return t.orderBy("year", "quarter").select(
        "year", "quarter", scaled(F.col("S"), 1_000_000, 2).alias("sales_m")
    )


# Export datasets


def export_category_performance(star: Star) -> DataFrame:
    """Rounded sales, profit, margin, lines and units per category, for export."""
    t = totals(star, ["category"])
    return _by_sales(t, "category").select(
        "category",
        rounded(F.col("S"), 2, 20).alias("total_sales"),
        rounded(F.col("P"), 2, 20).alias("total_profit"),
        rounded(_margin(), 2).alias("margin_percent"),
        F.col("N").alias("transactions"),
        F.col("Q").alias("units_sold"),
    )


def export_regional_performance(star: Star) -> DataFrame:
    """Sales, profit, lines and mean sale per region and market, for export."""
    t = totals(star, ["region", "market"])
    return _by_sales(t, "region", "market").select(
        "region",
        "market",
        rounded(F.col("S"), 2, 20).alias("total_sales"),
        rounded(F.col("P"), 2, 20).alias("total_profit"),
        F.col("N").alias("transactions"),
        rounded(_mean_sale(), 2).alias("avg_transaction"),
    )


def export_monthly_trend(star: Star) -> DataFrame:
    """Sales, profit and lines per order month with month labels, for export."""
    t = totals(star, ["year", "month_num", "month_name", "month"])
    return t.orderBy("year", "month_num").select(
        "year",
        "month_num",
        "month_name",
        F.col("month").alias("year_month"),
        rounded(F.col("S"), 2, 20).alias("monthly_sales"),
        rounded(F.col("P"), 2, 20).alias("monthly_profit"),
        F.col("N").alias("transactions"),
    )


def export_customer_segments(star: Star) -> DataFrame:
    """Customers, sales, profit and per-customer and per-line values per segment, for export."""
    t = totals(star, ["segment"], customers=True)
    return _by_sales(t, "segment").select(
        "segment",
        F.col("C").alias("num_customers"),
        rounded(F.col("S"), 2, 20).alias("total_sales"),
        rounded(F.col("P"), 2, 20).alias("total_profit"),
        F.col("N").alias("transactions"),
        rounded(ratio(F.col("S"), F.col("C")), 2).alias("sales_per_customer"),
        rounded(_mean_sale(), 2).alias("avg_transaction"),
    )


def quarter_label(year: Column, quarter: Column) -> Column:
    """'Q<quarter> <year>', e.g. 'Q1 2011'."""
    return F.concat(F.lit("Q"), quarter.cast("string"), F.lit(" "), year.cast("string"))


def export_quarterly_performance(star: Star) -> DataFrame:
    """Sales, profit and lines per year and quarter with a label, for export."""
    t = totals(star, ["year", "quarter"])
    return t.orderBy("year", "quarter").select(
        "year",
        "quarter",
        quarter_label(F.col("year"), F.col("quarter")).alias("quarter_label"),
        rounded(F.col("S"), 2, 20).alias("quarterly_sales"),
        rounded(F.col("P"), 2, 20).alias("quarterly_profit"),
        F.col("N").alias("transactions"),
    )


def export_top_products(star: Star, n: int = 20) -> DataFrame:
    """The ``n`` (name, category, sub-category) groups with the most sales, for export."""
    t = totals(star, ["product_name", "category", "sub_category"])
    return _by_sales(t, "product_name", "category", "sub_category").limit(n).select(
        "product_name",
        "category",
        "sub_category",
        rounded(F.col("S"), 2, 20).alias("total_sales"),
        rounded(F.col("P"), 2, 20).alias("total_profit"),
        F.col("Q").alias("units_sold"),
        rounded(_margin(), 2).alias("margin_percent"),
    )


def export_top_customers(star: Star, n: int = 20) -> DataFrame:
    """The ``n`` (name, segment) groups with the most sales; lines are counted as orders."""
    t = totals(star, ["customer_name", "segment"])
    return _by_sales(t, "customer_name", "segment").limit(n).select(
        "customer_name",
        "segment",
        rounded(F.col("S"), 2, 20).alias("total_sales"),
        rounded(F.col("P"), 2, 20).alias("total_profit"),
        F.col("N").alias("num_orders"),
        rounded(_mean_sale(), 2).alias("avg_order_value"),
    )


# The seven export datasets under their saved names.
EXPORTS = {
    "category_performance": export_category_performance,
    "regional_performance": export_regional_performance,
    "monthly_trend": export_monthly_trend,
    "customer_segments": export_customer_segments,
    "quarterly_performance": export_quarterly_performance,
    "top_products": export_top_products,
    "top_customers": export_top_customers,
}


# Reference SQL (DuckDB dialect) for each report, over the star of
# ``star.STAR_SQL``; tests compare the Spark reports with these.

_BASE = (
    "count(*) AS N, sum(sales) AS S, sum(profit) AS P, sum(quantity) AS Q, "
    "count(sales) AS NS, count(profit) AS NP"
)


def _r(num: str, den: str, places: int, t: str = "DECIMAL(12,{p})") -> str:
    return f"{exact_ratio_sql(num, den, places)}::{t.format(p=places)}"


_MARGIN2 = _r("P * 100", "S", 2)
_MEAN2 = _r("S", "NS", 2)

OVERALL_METRICS_SQL = STAR_SQL + f"""
SELECT N::BIGINT AS total_transactions, O::BIGINT AS total_orders,
       S::DECIMAL(20,2) AS total_revenue, P::DECIMAL(20,2) AS total_profit,
       Q::DECIMAL(28,4) AS total_units_sold,
       (S / NS)::DOUBLE AS avg_transaction_value, (P / NP)::DOUBLE AS avg_profit_per_transaction,
       MN AS smallest_sale, MX AS largest_sale, {_MARGIN2} AS profit_margin_pct
FROM (SELECT {_BASE}, count(DISTINCT order_id) AS O, min(sales) AS MN, max(sales) AS MX FROM star)
"""

SALES_BY_CATEGORY_SQL = STAR_SQL + f"""
SELECT category, N::BIGINT AS num_transactions, S::DECIMAL(20,2) AS total_sales,
       P::DECIMAL(20,2) AS total_profit, Q::DECIMAL(28,4) AS units_sold,
       {_MEAN2} AS avg_sale, {_MARGIN2} AS profit_margin_pct
FROM (SELECT category, {_BASE} FROM star GROUP BY category)
ORDER BY S DESC NULLS LAST, category
"""

SALES_BY_REGION_SQL = STAR_SQL + f"""
SELECT region, N::BIGINT AS num_transactions, S::DECIMAL(20,2) AS total_sales,
       P::DECIMAL(20,2) AS total_profit, {_MEAN2} AS avg_sale, {_MARGIN2} AS profit_margin_pct,
       {_r("S * 100", "T", 2)} AS pct_of_total_sales
FROM (SELECT region, {_BASE} FROM star GROUP BY region), (SELECT sum(sales) AS T FROM star)
ORDER BY S DESC NULLS LAST, region
"""

SALES_BY_SEGMENT_SQL = STAR_SQL + f"""
SELECT segment, N::BIGINT AS num_transactions, C::BIGINT AS num_customers,
       S::DECIMAL(20,2) AS total_sales, P::DECIMAL(20,2) AS total_profit,
       {_MEAN2} AS avg_transaction, {_r("S", "C", 2)} AS sales_per_customer
FROM (SELECT segment, {_BASE}, count(DISTINCT customer_id) AS C FROM star GROUP BY segment)
ORDER BY S DESC NULLS LAST, segment
"""

CHART_CATEGORY_PERFORMANCE_SQL = STAR_SQL + f"""
SELECT category, {_r("S", "1000000", 1, t="DECIMAL(20,{p})")} AS sales_m,
       {_r("P", "1000000", 1, t="DECIMAL(20,{p})")} AS profit_m,
       {_r("P * 100", "S", 1)} AS margin_pct
FROM (SELECT category, {_BASE} FROM star GROUP BY category)
ORDER BY S DESC NULLS LAST, category
"""

CHART_REGIONAL_SALES_SQL = STAR_SQL + f"""
SELECT region, {_r("S", "1000000", 1, t="DECIMAL(20,{p})")} AS revenue_m, N::BIGINT AS transactions
FROM (SELECT region, {_BASE} FROM star GROUP BY region)
ORDER BY S DESC NULLS LAST, region
"""

CHART_SEGMENT_SHARE_SQL = STAR_SQL + f"""
SELECT segment, {_r("S", "1000000", 1, t="DECIMAL(20,{p})")} AS sales_m,
       {_r("S * 100", "T", 1)} AS pct_of_total
FROM (SELECT segment, {_BASE} FROM star GROUP BY segment), (SELECT sum(sales) AS T FROM star)
ORDER BY S DESC NULLS LAST, segment
"""

CHART_MONTHLY_TREND_SQL = STAR_SQL + f"""
SELECT month, {_r("S", "1000", 1, t="DECIMAL(20,{p})")} AS sales_k
FROM (SELECT month, {_BASE} FROM star GROUP BY month)
ORDER BY month
"""

CHART_TOP_PRODUCTS_SQL = STAR_SQL + f"""
SELECT product_name, {_r("S", "1000", 1, t="DECIMAL(20,{p})")} AS revenue_k, Q::DECIMAL(28,4) AS units_sold
FROM (SELECT product_name, {_BASE} FROM star GROUP BY product_name)
ORDER BY S DESC NULLS LAST, product_name
LIMIT 10
"""

CHART_CATEGORY_MARGIN_SQL = STAR_SQL + f"""
SELECT category, {_MARGIN2} AS profit_margin_pct
FROM (SELECT category, {_BASE} FROM star GROUP BY category)
ORDER BY profit_margin_pct DESC NULLS LAST, category
"""

CHART_QUARTERLY_SALES_SQL = STAR_SQL + f"""
SELECT year, quarter, {_r("S", "1000000", 2, t="DECIMAL(20,{p})")} AS sales_m
FROM (SELECT year, quarter, {_BASE} FROM star GROUP BY year, quarter)
ORDER BY year, quarter
"""

EXPORT_CATEGORY_PERFORMANCE_SQL = STAR_SQL + f"""
SELECT category, S::DECIMAL(20,2) AS total_sales, P::DECIMAL(20,2) AS total_profit,
       {_MARGIN2} AS margin_percent, N::BIGINT AS transactions, Q::DECIMAL(28,4) AS units_sold
FROM (SELECT category, {_BASE} FROM star GROUP BY category)
ORDER BY S DESC NULLS LAST, category
"""

EXPORT_REGIONAL_PERFORMANCE_SQL = STAR_SQL + f"""
SELECT region, market, S::DECIMAL(20,2) AS total_sales, P::DECIMAL(20,2) AS total_profit,
       N::BIGINT AS transactions, {_MEAN2} AS avg_transaction
FROM (SELECT region, market, {_BASE} FROM star GROUP BY region, market)
ORDER BY S DESC NULLS LAST, region, market
"""

EXPORT_MONTHLY_TREND_SQL = STAR_SQL + f"""
SELECT year, month_num, month_name, month AS year_month, S::DECIMAL(20,2) AS monthly_sales,
       P::DECIMAL(20,2) AS monthly_profit, N::BIGINT AS transactions
FROM (SELECT year, month_num, month_name, month, {_BASE} FROM star
      GROUP BY year, month_num, month_name, month)
ORDER BY year, month_num
"""

EXPORT_CUSTOMER_SEGMENTS_SQL = STAR_SQL + f"""
SELECT segment, C::BIGINT AS num_customers, S::DECIMAL(20,2) AS total_sales,
       P::DECIMAL(20,2) AS total_profit, N::BIGINT AS transactions,
       {_r("S", "C", 2)} AS sales_per_customer, {_MEAN2} AS avg_transaction
FROM (SELECT segment, {_BASE}, count(DISTINCT customer_id) AS C FROM star GROUP BY segment)
ORDER BY S DESC NULLS LAST, segment
"""

EXPORT_QUARTERLY_PERFORMANCE_SQL = STAR_SQL + f"""
SELECT year, quarter, 'Q' || quarter || ' ' || year AS quarter_label,
       S::DECIMAL(20,2) AS quarterly_sales, P::DECIMAL(20,2) AS quarterly_profit,
       N::BIGINT AS transactions
FROM (SELECT year, quarter, {_BASE} FROM star GROUP BY year, quarter)
ORDER BY year, quarter
"""

EXPORT_TOP_PRODUCTS_SQL = STAR_SQL + f"""
SELECT product_name, category, sub_category, S::DECIMAL(20,2) AS total_sales,
       P::DECIMAL(20,2) AS total_profit, Q::DECIMAL(28,4) AS units_sold, {_MARGIN2} AS margin_percent
FROM (SELECT product_name, category, sub_category, {_BASE} FROM star
      GROUP BY product_name, category, sub_category)
ORDER BY S DESC NULLS LAST, product_name, category, sub_category
LIMIT 20
"""

EXPORT_TOP_CUSTOMERS_SQL = STAR_SQL + f"""
SELECT customer_name, segment, S::DECIMAL(20,2) AS total_sales, P::DECIMAL(20,2) AS total_profit,
       N::BIGINT AS num_orders, {_MEAN2} AS avg_order_value
FROM (SELECT customer_name, segment, {_BASE} FROM star GROUP BY customer_name, segment)
ORDER BY S DESC NULLS LAST, customer_name, segment
LIMIT 20
"""
