"""Analyses of the sales write-ups, re-expressed as queries.

Each works on base aggregates of the star (per month, quarter, year,
category, region or segment), so after one map-side-combined aggregation
of the facts everything else touches at most one row per period or group;
the windows below without a partition run over those few rows only. Ties
go to the lowest name or the earliest period.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from starmart.functions.numeric import cents, exact_ratio, percent, ratio, resum, rounded
from starmart.plans.reports import quarter_label
from starmart.plans.star import STAR_SQL, Star, exact_ratio_sql, totals


def items_per_order(star: Star) -> DataFrame:
    """Fact lines, distinct orders and lines per order."""
    return star.facts.agg(
        F.count(F.lit(1)).alias("lines"), F.count_distinct("order_id").alias("orders")
    ).select("lines", "orders", rounded(ratio(F.col("lines"), F.col("orders")), 2).alias("items_per_order"))


def category_share(star: Star) -> DataFrame:
    """Each category's sales and share of all sales."""
    t = totals(star, ["category"])
    # Over one row per category: the grand total without a second scan.
    w = Window.partitionBy()
    return t.select(
        "category",
        rounded(F.col("S"), 2, 20).alias("total_sales"),
        rounded(percent(F.col("S"), F.sum("S").over(w).cast("decimal(20,2)")), 2).alias("pct_of_total"),
    ).orderBy(F.col("total_sales").desc_nulls_last(), "category")


def region_concentration(star: Star, k: int = 3) -> DataFrame:
    """Share of all sales held by the ``k`` largest and the ``k`` smallest regions."""
    t = totals(star, ["region"])
    ranked = t.select(
        "S",
        F.row_number().over(Window.orderBy(F.col("S").desc_nulls_last(), F.col("region"))).alias("_top"),
        F.row_number().over(Window.orderBy(F.col("S").asc_nulls_last(), F.col("region"))).alias("_bottom"),
    )
    agg = ranked.agg(
        F.sum(F.when(F.col("_top") <= k, F.col("S"))).cast("decimal(20,2)").alias("_t"),
        F.sum(F.when(F.col("_bottom") <= k, F.col("S"))).cast("decimal(20,2)").alias("_b"),
        resum("S").alias("_all"),
    )
    return agg.select(
        rounded(percent(F.col("_t"), F.col("_all")), 2).alias("top_pct"),
        rounded(percent(F.col("_b"), F.col("_all")), 2).alias("bottom_pct"),
    )


def _monthly(star: Star) -> DataFrame:
    return totals(star, ["year", "quarter", "month"]).select("year", "quarter", "month", "S")


def yearly_monthly_profile(star: Star) -> DataFrame:
    """Per year: smallest, largest and mean monthly sales, and growth of the mean over the first year."""
    per_year = _monthly(star).groupBy("year").agg(
        F.min("S").alias("_min"),
        F.max("S").alias("_max"),
        resum("S").alias("_sum"),
        F.count(F.lit(1)).alias("_n"),
    )
    whole = Window.orderBy("year").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    first_sum, first_n = F.first("_sum").over(whole), F.first("_n").over(whole)
    # mean / first mean - 1, over whole numbers of months, so that nothing is rounded on the way.
    scaled_first = (first_sum * F.col("_n")).cast("decimal(26,2)")
    change = (F.col("_sum") * first_n).cast("decimal(26,2)") - scaled_first
    return per_year.select(
        "year",
        rounded(F.col("_min"), 2, 20).alias("min_month_sales"),
        rounded(F.col("_max"), 2, 20).alias("max_month_sales"),
        rounded(ratio(F.col("_sum"), F.col("_n")), 2, 20).alias("mean_month_sales"),
        exact_ratio(cents(change) * 100, cents(scaled_first), 2).alias("growth_pct"),
    ).orderBy("year")


def _extreme(df: DataFrame, period: str, best: bool) -> DataFrame:
    order = F.col("S").desc_nulls_last() if best else F.col("S").asc_nulls_last()
    w = Window.partitionBy("year").orderBy(order, F.col(period))
    return df.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")


def seasonal_extremes(star: Star) -> DataFrame:
    """Per year: best and worst month and quarter by sales, ties to the earliest."""
    months = _monthly(star).cache()
    quarters = months.groupBy("year", "quarter").agg(resum("S").alias("S"))
    bm = _extreme(months, "month", True).select(
        "year", F.col("month").alias("best_month"), rounded(F.col("S"), 2, 20).alias("best_month_sales")
    )
    wm = _extreme(months, "month", False).select(
        "year", F.col("month").alias("worst_month"), rounded(F.col("S"), 2, 20).alias("worst_month_sales")
    )
    bq = _extreme(quarters, "quarter", True).select("year", F.col("quarter").alias("best_quarter"))
    wq = _extreme(quarters, "quarter", False).select("year", F.col("quarter").alias("worst_quarter"))
    return (
        bm.join(wm, "year")
        .join(bq, "year")
        .join(wq, "year")
        .select("year", "best_month", "best_month_sales", "worst_month", "worst_month_sales",
                "best_quarter", "worst_quarter")
        .orderBy("year")
    )


def quarter_yoy_growth(star: Star) -> DataFrame:
    """Sales of each quarter with facts and its growth over the same quarter a year before."""
    q = totals(star, ["year", "quarter"]).select("year", "quarter", "S")
    prior = q.select((F.col("year") + 1).alias("year"), "quarter", F.col("S").alias("_prior"))
    return (
        q.join(prior, ["year", "quarter"], "left")
        .select(
            "year",
            "quarter",
            rounded(F.col("S"), 2, 20).alias("sales"),
            rounded(percent(F.col("S") - F.col("_prior"), F.col("_prior")), 2).alias("growth_pct"),
        )
        .orderBy("year", "quarter")
    )


def quarter_over_quarter_growth(star: Star) -> DataFrame:
    """Every quarter from the first to the last with facts: sales, growth and multiple of the first."""
    q = totals(star, ["year", "quarter"]).select(
        (F.col("year") * 4 + F.col("quarter") - 1).alias("_idx"), "S"
    )
    bounds = q.agg(F.min("_idx").alias("_lo"), F.max("_idx").alias("_hi"))
    spine = bounds.select(F.explode(F.sequence("_lo", "_hi")).alias("_idx"))
    t = spine.join(q, "_idx", "left").withColumn("S", F.coalesce(F.col("S"), F.lit(0)).cast("decimal(20,2)"))
    w = Window.orderBy("_idx")
    prev = F.lag("S").over(w)
    first = F.first("S").over(w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    return t.select(
        F.floor(F.col("_idx") / 4).cast("int").alias("year"),
        (F.col("_idx") % 4 + 1).cast("int").alias("quarter"),
        rounded(F.col("S"), 2, 20).alias("sales"),
        rounded(percent(F.col("S") - prev, prev), 2).alias("growth_pct"),
        rounded(ratio(F.col("S"), first), 2).alias("multiple_of_first"),
    ).orderBy("year", "quarter")


def region_margin_drivers(star: Star) -> DataFrame:
    """Per region: sales, margin and the usual margin drivers, discounting and shipping cost.

    discount_rate_pct is the mean discount per line, discounted_line_pct the
    share of lines with any discount, shipping_cost_pct shipping cost as a
    share of sales. Sorted by margin, lowest first, so problem regions lead.
    """
    t = totals(star, ["region"])
    return t.select(
        "region",
        rounded(F.col("S"), 2, 20).alias("total_sales"),
        rounded(percent(F.col("P"), F.col("S")), 2).alias("profit_margin_pct"),
        rounded(percent(F.col("D"), F.col("N")), 2).alias("discount_rate_pct"),
        rounded(percent(F.col("ND"), F.col("N")), 2).alias("discounted_line_pct"),
        rounded(percent(F.col("SH"), F.col("S")), 2).alias("shipping_cost_pct"),
        F.col("N").alias("transactions"),
    ).orderBy(F.col("profit_margin_pct").asc_nulls_last(), "region")


def month_of_year_profile(star: Star) -> DataFrame:
    """Seasonality: per calendar month (1-12), sales over all years, mean per year and share of all sales.

    years counts the years with facts in that month; mean_sales divides by it.
    """
    per = totals(star, ["year", "month_num", "month_name"]).select("year", "month_num", "month_name", "S")
    months = per.groupBy("month_num", "month_name").agg(
        resum("S").alias("S"), F.count(F.lit(1)).alias("years")
    )
    # Over twelve rows: the grand total without a second scan.
    everything = F.sum("S").over(Window.partitionBy()).cast("decimal(20,2)")
    return months.select(
        "month_num",
        "month_name",
        F.col("years").cast("long").alias("years"),
        rounded(F.col("S"), 2, 20).alias("total_sales"),
        rounded(ratio(F.col("S"), F.col("years")), 2, 20).alias("mean_sales"),
        rounded(percent(F.col("S"), everything), 2).alias("pct_of_total"),
    ).orderBy("month_num")


def _top(df: DataFrame, value: str, label: str, highest: bool = True) -> DataFrame:
    order = F.col(value).desc() if highest else F.col(value).asc()
    w = Window.orderBy(order, F.col(label).asc_nulls_last())
    return df.where(F.col(value).isNotNull()).withColumn("_rn", F.row_number().over(w)).where("_rn = 1")


def executive_summary(star: Star) -> DataFrame:
    """One row: revenue, margin, best and worst margin category, peak quarter, fastest-growing year, top region and segment."""
    # One scan of the facts at the finest grain the summary needs; every part
    # below re-aggregates this small table (categories x quarters x regions x segments).
    base = totals(star, ["category", "year", "quarter", "region", "segment"]).select(
        "category", "year", "quarter", "region", "segment", "S", "P"
    ).cache()

    def by(*cols: str) -> DataFrame:
        return base.groupBy(*cols).agg(resum("S").alias("S"), resum("P").alias("P"))

    overall = base.agg(resum("S").alias("S"), resum("P").alias("P")).select(
        rounded(F.col("S"), 2, 20).alias("total_revenue"),
        rounded(percent(F.col("P"), F.col("S")), 2).alias("margin_pct"),
    )
    cats = by("category").select("category", percent(F.col("P"), F.col("S")).alias("_m"))
    best_cat = _top(cats, "_m", "category").select(F.col("category").alias("best_margin_category"))
    worst_cat = _top(cats, "_m", "category", highest=False).select(
        F.col("category").alias("worst_margin_category")
    )
    quarters = by("year", "quarter").select(
        "S", (F.col("year") * 10 + F.col("quarter")).alias("_period"), "year", "quarter"
    )
    peak = _top(quarters, "S", "_period").select(
        quarter_label(F.col("year"), F.col("quarter")).alias("peak_quarter")
    )
    years = by("year").select("year", "S")
    prior = years.select((F.col("year") + 1).alias("year"), F.col("S").alias("_prior"))
    growth = (
        years.join(prior, "year")
        .where(F.col("_prior") != 0)
        .select("year", percent(F.col("S") - F.col("_prior"), F.col("_prior")).alias("_g"))
    )
    fastest = _top(growth, "_g", "year").select(F.col("year").alias("fastest_growth_year"))
    top_region = _top(by("region"), "S", "region").select(F.col("region").alias("top_region"))
    top_segment = _top(by("segment"), "S", "segment").select(F.col("segment").alias("top_segment"))
    # Each side is at most one row; left joins keep the row when a side is empty.
    out = overall.withColumn("_k", F.lit(1))
    for side in [best_cat, worst_cat, peak, fastest, top_region, top_segment]:
        out = out.join(side.withColumn("_k", F.lit(1)), "_k", "left")
    return out.select(
        "total_revenue", "margin_pct", "best_margin_category", "worst_margin_category",
        "peak_quarter", "fastest_growth_year", "top_region", "top_segment",
    )


# Reference SQL (DuckDB dialect) for the analyses, over ``star.STAR_SQL``.


def _r2(num: str, den: str, t: str = "DECIMAL(12,2)") -> str:
    return f"{exact_ratio_sql(num, den, 2)}::{t}"


ITEMS_PER_ORDER_SQL = STAR_SQL + f"""
SELECT L::BIGINT AS lines, O::BIGINT AS orders, {_r2('L', 'O')} AS items_per_order
FROM (SELECT count(*) AS L, count(DISTINCT order_id) AS O FROM star)
"""

CATEGORY_SHARE_SQL = STAR_SQL + f"""
SELECT category, S::DECIMAL(20,2) AS total_sales, {_r2('S * 100', 'T')} AS pct_of_total
FROM (SELECT category, sum(sales) AS S FROM star GROUP BY category), (SELECT sum(sales) AS T FROM star)
ORDER BY S DESC NULLS LAST, category
"""

REGION_CONCENTRATION_SQL = STAR_SQL + f"""
, r AS (SELECT region, sum(sales) AS S FROM star GROUP BY region),
  ranked AS (SELECT S, row_number() OVER (ORDER BY S DESC NULLS LAST, region) AS top,
                    row_number() OVER (ORDER BY S ASC NULLS LAST, region) AS bottom FROM r)
SELECT {_r2('TS * 100', 'A')} AS top_pct, {_r2('BS * 100', 'A')} AS bottom_pct
FROM (SELECT sum(CASE WHEN top <= 3 THEN S END) AS TS, sum(CASE WHEN bottom <= 3 THEN S END) AS BS,
             sum(S) AS A FROM ranked)
"""

_MONTHLY = "SELECT year, quarter, month, sum(sales) AS S FROM star GROUP BY year, quarter, month"

YEARLY_MONTHLY_PROFILE_SQL = STAR_SQL + f"""
, y AS (SELECT year, min(S) AS mn, max(S) AS mx, sum(S) AS tot, count(*) AS k FROM ({_MONTHLY}) GROUP BY year),
  f AS (SELECT tot AS ftot, k AS fk FROM y ORDER BY year LIMIT 1)
SELECT year, mn::DECIMAL(20,2) AS min_month_sales, mx::DECIMAL(20,2) AS max_month_sales,
       {exact_ratio_sql('tot', 'k', 2)}::DECIMAL(20,2) AS mean_month_sales,
       {_r2('(tot * fk - ftot * k) * 100', 'ftot * k')} AS growth_pct
FROM y, f ORDER BY year
"""

SEASONAL_EXTREMES_SQL = STAR_SQL + f"""
, m AS ({_MONTHLY}),
  q AS (SELECT year, quarter, sum(sales) AS S FROM star GROUP BY year, quarter),
  bm AS (SELECT year, month, S, row_number() OVER (PARTITION BY year ORDER BY S DESC NULLS LAST, month) AS rb,
                row_number() OVER (PARTITION BY year ORDER BY S ASC NULLS LAST, month) AS rw FROM m),
  bq AS (SELECT year, quarter, row_number() OVER (PARTITION BY year ORDER BY S DESC NULLS LAST, quarter) AS rb,
                row_number() OVER (PARTITION BY year ORDER BY S ASC NULLS LAST, quarter) AS rw FROM q)
SELECT b.year, b.month AS best_month, b.S::DECIMAL(20,2) AS best_month_sales,
       w.month AS worst_month, w.S::DECIMAL(20,2) AS worst_month_sales,
       qb.quarter AS best_quarter, qw.quarter AS worst_quarter
FROM bm b JOIN bm w ON w.year = b.year AND w.rw = 1
JOIN bq qb ON qb.year = b.year AND qb.rb = 1
JOIN bq qw ON qw.year = b.year AND qw.rw = 1
WHERE b.rb = 1 ORDER BY b.year
"""

QUARTER_YOY_GROWTH_SQL = STAR_SQL + f"""
, q AS (SELECT year, quarter, sum(sales) AS S FROM star GROUP BY year, quarter)
SELECT c.year, c.quarter, c.S::DECIMAL(20,2) AS sales, {_r2('(c.S - p.S) * 100', 'p.S')} AS growth_pct
FROM q c LEFT JOIN q p ON p.year = c.year - 1 AND p.quarter = c.quarter
ORDER BY c.year, c.quarter
"""

QUARTER_OVER_QUARTER_GROWTH_SQL = STAR_SQL + f"""
, q AS (SELECT year * 4 + quarter - 1 AS idx, sum(sales) AS S FROM star GROUP BY 1),
  spine AS (SELECT generate_series AS idx FROM generate_series((SELECT min(idx) FROM q), (SELECT max(idx) FROM q))),
  t AS (SELECT s.idx, coalesce(q.S, 0) AS S FROM spine s LEFT JOIN q ON q.idx = s.idx),
  w AS (SELECT idx, S, lag(S) OVER (ORDER BY idx) AS prev, first_value(S) OVER (ORDER BY idx) AS first FROM t)
SELECT (idx // 4)::INTEGER AS year, (idx % 4 + 1)::INTEGER AS quarter, S::DECIMAL(20,2) AS sales,
       {_r2('(S - prev) * 100', 'prev')} AS growth_pct, {_r2('S', 'first')} AS multiple_of_first
FROM w ORDER BY year, quarter
"""

EXECUTIVE_SUMMARY_SQL = STAR_SQL + f"""
, o AS (SELECT sum(sales) AS S, sum(profit) AS P FROM star),
  c AS (SELECT category, sum(profit) AS P, sum(sales) AS S FROM star GROUP BY category
        HAVING sum(sales) IS NOT NULL AND sum(sales) <> 0 AND sum(profit) IS NOT NULL),
  best AS (SELECT category FROM c ORDER BY P / S DESC, category LIMIT 1),
  worst AS (SELECT category FROM c ORDER BY P / S ASC, category LIMIT 1),
  q AS (SELECT year, quarter, sum(sales) AS S FROM star GROUP BY year, quarter),
  peak AS (SELECT 'Q' || quarter || ' ' || year AS label FROM q WHERE S IS NOT NULL
           ORDER BY S DESC, year * 10 + quarter LIMIT 1),
  y AS (SELECT year, sum(sales) AS S FROM star GROUP BY year),
  g AS (SELECT c.year, (c.S - p.S) / p.S AS gr FROM y c JOIN y p ON p.year = c.year - 1
        WHERE p.S <> 0 AND c.S IS NOT NULL),
  fastest AS (SELECT year FROM g ORDER BY gr DESC, year LIMIT 1),
  reg AS (SELECT region FROM (SELECT region, sum(sales) AS S FROM star GROUP BY region)
          WHERE S IS NOT NULL ORDER BY S DESC, region LIMIT 1),
  seg AS (SELECT segment FROM (SELECT segment, sum(sales) AS S FROM star GROUP BY segment)
          WHERE S IS NOT NULL ORDER BY S DESC, segment LIMIT 1)
SELECT o.S::DECIMAL(20,2) AS total_revenue, {_r2('o.P * 100', 'o.S')} AS margin_pct,
       (SELECT category FROM best) AS best_margin_category,
       (SELECT category FROM worst) AS worst_margin_category,
       (SELECT label FROM peak) AS peak_quarter,
       (SELECT year FROM fastest)::INTEGER AS fastest_growth_year,
       (SELECT region FROM reg) AS top_region,
       (SELECT segment FROM seg) AS top_segment
FROM o
"""

REGION_MARGIN_DRIVERS_SQL = STAR_SQL + f"""
SELECT region, S::DECIMAL(20,2) AS total_sales, {_r2('P * 100', 'S')} AS profit_margin_pct,
       {exact_ratio_sql('D * 100', 'N', 2, 4)}::DECIMAL(12,2) AS discount_rate_pct,
       {_r2('ND * 100', 'N')} AS discounted_line_pct, {_r2('SH * 100', 'S')} AS shipping_cost_pct,
       N::BIGINT AS transactions
FROM (SELECT region, sum(sales) AS S, sum(profit) AS P, sum(discount) AS D, sum(shipping_cost) AS SH,
             count(*) FILTER (WHERE discount > 0) AS ND, count(*) AS N FROM star GROUP BY region)
ORDER BY profit_margin_pct ASC NULLS LAST, region
"""

MONTH_OF_YEAR_PROFILE_SQL = STAR_SQL + f"""
, m AS (SELECT month_num, month_name, sum(S) AS S, count(*) AS Y
        FROM (SELECT year, month_num, month_name, sum(sales) AS S FROM star GROUP BY 1, 2, 3)
        GROUP BY month_num, month_name)
SELECT month_num, month_name, Y::BIGINT AS years, S::DECIMAL(20,2) AS total_sales,
       {exact_ratio_sql('S', 'Y', 2)}::DECIMAL(20,2) AS mean_sales,
       {_r2('S * 100', 'T')} AS pct_of_total
FROM m, (SELECT sum(S) AS T FROM m)
ORDER BY month_num
"""
