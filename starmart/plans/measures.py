"""Measure jobs: per-category measures, rankings and monthly time intelligence.

Per-category measures evaluate the registry of ``functions.measures`` over
the star grouped by product category. Rankings rank every product or
customer name by total sales, names without sales included with total 0.
Time measures compare months of the calendar (2011-01 to 2014-12) by
shifting dates, and accumulate year-to-date sales.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, functions as F

from starmart.functions.measures import (
    ALL_SALES,
    PERFORMANCE_ATTRIBUTE,
    SCORECARD,
    apply_measures,
    needs_customers,
)
from starmart.functions.numeric import cents, exact_ratio, resum, rounded
from starmart.functions.parsing import month_label
from starmart.operators.matching import join_same
from starmart.operators.periods import compare_months, growth_pct, month_spine, year_to_date
from starmart.operators.ranking import dense_rank_desc, running_total
from starmart.plans.star import STAR_SQL, Star, exact_ratio_sql, totals
from starmart.sources.tables import materialize


def evaluate(
    star: Star, names: list[str], by: list[str], where: dict[str, Column] | None = None
) -> DataFrame:
    """The measures ``names`` over the facts grouped by ``by``, under the filters ``where``.

    ``where`` maps attributes (as in ``star.totals``) to predicates.
    """
    where = dict(where or {})
    base = totals(star, by, customers=needs_customers(names), where=where)
    if "sales_performance" in names:
        # Remove only the category filter and grouping; everything else stays.
        others = [c for c in by if c != PERFORMANCE_ATTRIBUTE]
        kept = {k: v for k, v in where.items() if k != PERFORMANCE_ATTRIBUTE}
        all_sales = totals(star, others, where=kept).select(*others, F.col("S").alias(ALL_SALES))
        base = join_same(base, all_sales, others, "left")
    return apply_measures(base, names, by)


def category_measure(star: Star, name: str) -> DataFrame:
    """One measure per product category."""
    return evaluate(star, [name], ["category"]).orderBy("category")


def category_scorecard(star: Star) -> DataFrame:
    """All fourteen category measures from one aggregation."""
    return evaluate(star, SCORECARD, ["category"]).orderBy("category")


def _sales_by_name(star: Star, names: DataFrame, attr: str, where: dict[str, Column]) -> DataFrame:
    # Sales per name under the other filters: one aggregate of the facts.
    named = totals(star, [attr], where=where).select(F.col(attr).alias("_name"), F.col("S").alias("_s"))
    # A NULL name is a name too: match it null-safely.
    joined = names.join(named, names[attr].eqNullSafe(named["_name"]), "left")
    return joined.select(attr, F.coalesce(F.col("_s"), F.lit(0)).cast("decimal(20,2)").alias("_total"))


def _rank(star: Star, names: DataFrame, attr: str, rank: str, where: dict[str, Column] | None) -> DataFrame:
    """Dense rank of every name by sales; the filter on the name itself applies after ranking."""
    where = dict(where or {})
    own = where.pop(attr, None)
    t = _sales_by_name(star, names, attr, where)
    ranked = dense_rank_desc(t, "_total", rank).select(
        attr, rounded(F.col("_total"), 2, 20).alias("total_sales"), rank
    )
    return (ranked.where(own) if own is not None else ranked).orderBy(rank, attr)


def product_rank(star: Star, where: dict[str, Column] | None = None) -> DataFrame:
    """Every product name (names without sales rank with total 0) by sales."""
    names = star.products.select("product_name").distinct()
    return _rank(star, names, "product_name", "product_rank", where)


def customer_rank(star: Star, where: dict[str, Column] | None = None) -> DataFrame:
    """Every customer name (names without sales rank with total 0) by sales."""
    names = star.customer_rows.select("customer_name").distinct()
    return _rank(star, names, "customer_name", "customer_rank", where)


# Calendar grains: months per period and how a period start is labelled.
GRAINS = {
    "month": (1, lambda d: F.date_format(d, "yyyy-MM")),
    "quarter": (3, lambda d: F.concat(F.year(d).cast("string"), F.lit("-Q"), F.quarter(d).cast("string"))),
    "year": (12, lambda d: F.year(d).cast("string")),
}


def time_intelligence(
    star: Star, grain: str = "month", by: Sequence[str] = (), where: dict[str, Column] | None = None, date: str = "order_date"
) -> DataFrame:
    """Per ``by`` group and calendar period: sales, previous-year sales, YoY and previous-period growth, YTD sales.

    Periods are every month, quarter or year of the calendar, with or
    without facts. ``by`` names attributes such as category or region; a
    group appears if it has facts at all, and NULL is a group. ``where`` maps
    attributes to predicates (as in ``star.totals``). ``date`` is the date
    that counts, ``order_date`` or ``ship_date``. Monthly totals are
    computed once from the facts; periods roll them up, so comparisons shift
    dates, never rows.
    """
    months, label = GRAINS[grain]
    if date != "order_date":
        star = replace(star, facts=star.facts.withColumn("order_date", F.col(date)))
    monthly = totals(star, [*by, "month_start"], where=where).select(*by, "month_start", "S", "N")
    start = F.trunc("month_start", grain)
    periods = monthly.groupBy(*by, start.alias("month_start")).agg(resum("S").alias("S"), F.sum("N").alias("N"))
    groups = periods.select(*by).distinct() if by else star.facts.sparkSession.range(1)
    spine = month_spine(groups, *star.calendar).select(*by, start.alias("month_start")).distinct()
    t = join_same(spine, periods, [*by, "month_start"], "left")
    t = compare_months(t, periods, 12, "py", by)
    t = compare_months(t, periods, months, "pp", by)
    has = F.coalesce(F.col("N"), F.lit(0)) > 0
    return t.select(
        *by,
        label(F.col("month_start")).alias("period"),
        rounded(F.when(has, F.col("S")), 2, 20).alias("sales"),
        rounded(F.when(F.col("py_N") > 0, F.col("py_S")), 2, 20).alias("previous_year_sales"),
        rounded(growth_pct("S", "N", "py_S", "py_N"), 2).alias("yoy_growth_pct"),
        rounded(growth_pct("S", "N", "pp_S", "pp_N"), 2).alias("pop_growth_pct"),
        rounded(year_to_date("S", by), 2, 20).alias("ytd_sales"),
        "month_start",
    ).orderBy(*by, "month_start").drop("month_start")


def monthly_time_intelligence(
    star: Star, by: Sequence[str] = (), where: dict[str, Column] | None = None
) -> DataFrame:
    """Per ``by`` group and calendar month: sales, previous-year sales, YoY and MoM growth, YTD sales."""
    return time_intelligence(star, "month", by, where).select(
        *by, F.col("period").alias("month"), "sales", "previous_year_sales", "yoy_growth_pct",
        F.col("pop_growth_pct").alias("mom_growth_pct"), "ytd_sales",
    )


def category_monthly_growth(star: Star) -> DataFrame:
    """The monthly time measures within each product category."""
    return monthly_time_intelligence(star, ["category"])


def category_vs_average(star: Star, within: str = "region", item: str = "category") -> DataFrame:
    """Mark, in each ``within`` group, the ``item`` groups that sell more than the mean one.

    The mean counts each item group with facts once, missing sales as 0.
    """
    sold = totals(star, [within, item]).select(within, item, F.coalesce("S", F.lit(0)).cast("decimal(20,2)").alias("_s"))
    group = sold.groupBy(within).agg(resum("_s").alias("_all"), F.count("*").alias("_n"))
    return join_same(sold, group, [within]).select(
        within, item, F.col("_s").alias("total_sales"),
        rounded(F.try_divide("_all", "_n"), 2, 20).alias("average_sales"),
        # Multiplied instead of divided, so the comparison is exact.
        F.when(F.col("_s") * F.col("_n") > F.col("_all"), "Above Average").otherwise("Below Average").alias("sales_performance"),
    ).orderBy(within, item)


def _ranked_within(
    star: Star, members: DataFrame, name: str, within: str, rank: str, where: dict[str, Column] | None = None
) -> DataFrame:
    """``within``, ``name``, total_sales and the dense ``rank`` of every ``name`` of ``members`` sold in a ``within`` group."""
    sold = totals(star, [within, name], where=where).select(
        within, name, F.coalesce("S", F.lit(0)).cast("decimal(20,2)").alias("total_sales"), F.lit(True).alias("_sold")
    )
    # All names without sales in a group share one rank, so one row stands for them.
    n_names = members.select(name).distinct().count()
    unsold = sold.groupBy(within).agg(F.count("*").alias("_n")).where(F.col("_n") < n_names).select(
        within, F.lit(None).cast("string").alias(name), F.lit(0).cast("decimal(20,2)").alias("total_sales"), F.lit(False).alias("_sold")
    )
    return dense_rank_desc(sold.unionByName(unsold), "total_sales", rank, [within]).where("_sold").drop("_sold")


def customer_concentration(star: Star, within: str = "region", where: dict[str, Column] | None = None) -> DataFrame:
    """Every customer name that bought in a ``within`` group: its rank by sales there and overall, and the share held down to that rank.

    ``within`` names any attribute, ``where`` filters the facts as in
    ``star.totals``. Customers of the same name count as one; equal totals
    share rank and share.
    """
    rank = f"{within}_rank"
    ranked = materialize(_ranked_within(star, star.customer_rows, "customer_name", within, rank, where), "customer-ranks")
    levels = ranked.groupBy(within, rank).agg(resum("total_sales").alias("_s"))
    down_to = running_total(levels, "_s", [rank], "_down_to", [within]).drop("_s")
    group = ranked.groupBy(within).agg(resum("total_sales").alias("_all"))
    company = customer_rank(star, where).select("customer_name", F.col("customer_rank").alias("company_rank"))
    shares = join_same(join_same(ranked, down_to, [within, rank]), group, [within])
    return join_same(shares, company, ["customer_name"]).select(
        within, "customer_name", "total_sales", rank, "company_rank",
        exact_ratio(cents(F.col("_down_to")) * 100, cents(F.col("_all")), 2).alias("cumulative_pct"),
    ).orderBy(within, rank, "customer_name")


def regional_product_ranks(star: Star, within: str = "region") -> DataFrame:
    """Every product name sold in a ``within`` group, with its dense rank by sales there and in the whole company.

    Names not sold in a group count as total 0 in its ranking, but give no row.
    """
    ranked = _ranked_within(star, star.products, "product_name", within, "region_rank")
    company = product_rank(star).select("product_name", F.col("product_rank").alias("company_rank"))
    return join_same(ranked, company, ["product_name"]).select(
        within, "product_name", "total_sales", "region_rank", "company_rank"
    ).orderBy(within, "region_rank", "product_name")


def quarterly_time_intelligence(star: Star) -> DataFrame:
    """Per calendar quarter ('yyyy-Qn'): sales, previous-year sales, YoY and QoQ growth, YTD sales."""
    return time_intelligence(star, "quarter").select(
        F.col("period").alias("quarter"), "sales", "previous_year_sales", "yoy_growth_pct",
        F.col("pop_growth_pct").alias("qoq_growth_pct"), "ytd_sales",
    )


def yearly_time_intelligence(star: Star) -> DataFrame:
    """Per calendar year: sales, previous-year sales and YoY growth."""
    return time_intelligence(star, "year").select(
        F.col("period").alias("year"), "sales", "previous_year_sales", "yoy_growth_pct",
    )


def time_measure(star: Star, name: str) -> DataFrame:
    """One monthly time measure per calendar month."""
    return monthly_time_intelligence(star).select("month", name)


# Reference SQL (DuckDB dialect) for the measure jobs, over ``star.STAR_SQL``.


def _div0(num: str, den: str, scale: int = 2) -> str:
    return f"(CASE WHEN ({den}) IS NULL OR ({den}) = 0 THEN 0 ELSE {exact_ratio_sql(num, den, 2, scale)} END)"


def _at_least(pct: int) -> str:
    # Unrounded div0(P, S) * 100 >= pct, compared exactly.
    return f"((S > 0 AND P * 100 >= {pct} * S) OR (S < 0 AND P * 100 <= {pct} * S) OR ((S = 0 OR S IS NULL) AND 0 >= {pct}))"


_CATEGORY_BASE = (
    "SELECT category, count(*) AS N, sum(sales) AS S, sum(profit) AS P, sum(quantity) AS Q, "
    "sum(shipping_cost) AS SH, sum(discount) AS D, count(DISTINCT customer_id) AS C "
    "FROM star GROUP BY category"
)

CATEGORY_MEASURE_SQL = {
    "total_sales": "S::DECIMAL(20,2)",
    "total_profit": "P::DECIMAL(20,2)",
    "profit_margin_pct": f"{_div0('P * 100', 'S')}::DECIMAL(12,2)",
    "total_transactions": "N::BIGINT",
    "avg_transaction": f"{_div0('S', 'N')}::DECIMAL(12,2)",
    "total_quantity": f"{exact_ratio_sql('Q', '1', 2, 4)}::DECIMAL(20,2)",
    "customer_count": "C::BIGINT",
    "sales_per_customer": f"{_div0('S', 'C')}::DECIMAL(12,2)",
    "avg_profit_per_transaction": f"{_div0('P', 'N')}::DECIMAL(12,2)",
    "discount_rate_pct": f"{_div0('D * 100', 'N', 4)}::DECIMAL(12,2)",
    "total_shipping_cost": "SH::DECIMAL(20,2)",
    "shipping_cost_pct": f"{_div0('SH * 100', 'S')}::DECIMAL(12,2)",
    "margin_band": f"CASE WHEN {_at_least(15)} THEN 'High' WHEN {_at_least(10)} THEN 'Medium' ELSE 'Low' END",
    "sales_performance": (
        "CASE WHEN coalesce(S, 0) > sum(coalesce(S, 0)) OVER () THEN 'Above Average' "
        "ELSE 'Below Average' END"
    ),
}


def category_measure_sql(name: str) -> str:
    """Reference SQL of one per-category measure."""
    return STAR_SQL + f"SELECT category, {CATEGORY_MEASURE_SQL[name]} AS {name} FROM ({_CATEGORY_BASE}) ORDER BY category\n"


CATEGORY_SCORECARD_SQL = STAR_SQL + (
    "SELECT category, "
    + ", ".join(f"{CATEGORY_MEASURE_SQL[n]} AS {n}" for n in SCORECARD)
    + f" FROM ({_CATEGORY_BASE}) ORDER BY category\n"
)


def _rank_sql(name: str, key: str, dim: str, rank: str) -> str:
    return STAR_SQL + f"""
, names AS (SELECT DISTINCT {name} FROM {dim}),
  per_name AS (SELECT d.{name}, sum(f.sales) AS s FROM facts f JOIN {dim} d ON f.{key} = d.{key} GROUP BY d.{name}),
  t AS (SELECT n.{name}, coalesce(p.s, 0) AS total FROM names n LEFT JOIN per_name p
        ON n.{name} IS NOT DISTINCT FROM p.{name})
SELECT {name}, total::DECIMAL(20,2) AS total_sales,
       (dense_rank() OVER (ORDER BY total DESC))::INTEGER AS {rank}
FROM t ORDER BY {rank}, {name}
"""


PRODUCT_RANK_SQL = _rank_sql("product_name", "product_id", "prod", "product_rank")
CUSTOMER_RANK_SQL = _rank_sql("customer_name", "customer_id", "cust", "customer_rank").replace(
    "names AS (SELECT DISTINCT customer_name FROM cust)",
    "names AS (SELECT DISTINCT customer_name FROM order_extract WHERE customer_id IS NOT NULL)",
)


def _growth_sql(s: str, n: str, ps: str, pn: str) -> str:
    now = f"(CASE WHEN coalesce({n}, 0) > 0 THEN {s} ELSE 0 END)"
    return (
        f"(CASE WHEN coalesce({n}, 0) = 0 AND coalesce({pn}, 0) = 0 THEN NULL "
        f"WHEN coalesce({pn}, 0) = 0 OR {ps} IS NULL OR {ps} = 0 THEN 0 "
        f"ELSE {exact_ratio_sql(f'({now} - {ps}) * 100', ps, 2)} END)::DECIMAL(12,2)"
    )


def _time_sql(grain: str, label: str, step: int, columns: str) -> str:
    return STAR_SQL + f"""
, spine AS (SELECT (generate_series)::DATE AS m
            FROM generate_series(DATE '2011-01-01', DATE '2014-12-01', INTERVAL {step} MONTH)),
  periods AS (SELECT date_trunc('{grain}', order_date)::DATE AS m, sum(sales) AS S, count(*) AS N
              FROM star GROUP BY 1),
  t AS (
    SELECT s.m, cur.S, cur.N, py.S AS py_S, py.N AS py_N, pp.S AS pp_S, pp.N AS pp_N
    FROM spine s
    LEFT JOIN periods cur ON cur.m = s.m
    LEFT JOIN periods py ON py.m = (s.m - INTERVAL 12 MONTH)::DATE
    LEFT JOIN periods pp ON pp.m = (s.m - INTERVAL {step} MONTH)::DATE
  ),
  r AS (
    SELECT m, {label} AS period,
           (CASE WHEN coalesce(N, 0) > 0 THEN S END)::DECIMAL(20,2) AS sales,
           (CASE WHEN py_N > 0 THEN py_S END)::DECIMAL(20,2) AS previous_year_sales,
           {_growth_sql('S', 'N', 'py_S', 'py_N')} AS yoy_growth_pct,
           {_growth_sql('S', 'N', 'pp_S', 'pp_N')} AS pop_growth_pct,
           (sum(S) OVER (PARTITION BY year(m) ORDER BY m
                         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))::DECIMAL(20,2) AS ytd_sales
    FROM t
  )
SELECT {columns} FROM r ORDER BY m
"""


MONTHLY_TIME_INTELLIGENCE_SQL = _time_sql(
    "month", "strftime(m, '%Y-%m')", 1,
    "period AS month, sales, previous_year_sales, yoy_growth_pct, pop_growth_pct AS mom_growth_pct, ytd_sales",
)
QUARTERLY_TIME_INTELLIGENCE_SQL = _time_sql(
    "quarter", "year(m) || '-Q' || quarter(m)", 3,
    "period AS quarter, sales, previous_year_sales, yoy_growth_pct, pop_growth_pct AS qoq_growth_pct, ytd_sales",
)
YEARLY_TIME_INTELLIGENCE_SQL = _time_sql(
    "year", "year(m)::VARCHAR", 12, "period AS year, sales, previous_year_sales, yoy_growth_pct",
)


CATEGORY_MONTHLY_GROWTH_SQL = STAR_SQL + f"""
, periods AS (SELECT category, date_trunc('month', order_date)::DATE AS m, sum(sales) AS S, count(*) AS N
              FROM star GROUP BY ALL),
  spine AS (SELECT category, (generate_series)::DATE AS m FROM (SELECT DISTINCT category FROM periods),
            generate_series(DATE '2011-01-01', DATE '2014-12-01', INTERVAL 1 MONTH)),
  t AS (
    SELECT s.category, s.m, cur.S, cur.N, py.S AS py_S, py.N AS py_N, pp.S AS pp_S, pp.N AS pp_N
    FROM spine s
    LEFT JOIN periods cur ON cur.category IS NOT DISTINCT FROM s.category AND cur.m = s.m
    LEFT JOIN periods py ON py.category IS NOT DISTINCT FROM s.category AND py.m = (s.m - INTERVAL 12 MONTH)::DATE
    LEFT JOIN periods pp ON pp.category IS NOT DISTINCT FROM s.category AND pp.m = (s.m - INTERVAL 1 MONTH)::DATE
  )
SELECT category, strftime(m, '%Y-%m') AS month, S::DECIMAL(20,2) AS sales, py_S::DECIMAL(20,2) AS previous_year_sales,
       {_growth_sql('S', 'N', 'py_S', 'py_N')} AS yoy_growth_pct, {_growth_sql('S', 'N', 'pp_S', 'pp_N')} AS mom_growth_pct,
       (sum(S) OVER (PARTITION BY category, year(m) ORDER BY m))::DECIMAL(20,2) AS ytd_sales
FROM t
"""

CATEGORY_VS_AVERAGE_SQL = STAR_SQL + f"""
, sold AS (SELECT region, category, coalesce(sum(sales), 0) AS s FROM star GROUP BY ALL),
  t AS (SELECT *, sum(s) OVER (PARTITION BY region) AS a, count(*) OVER (PARTITION BY region) AS n FROM sold)
SELECT region, category, s::DECIMAL(20,2) AS total_sales, ({exact_ratio_sql('a', 'n', 2)})::DECIMAL(20,2) AS average_sales,
       CASE WHEN s * n > a THEN 'Above Average' ELSE 'Below Average' END AS sales_performance
FROM t
"""

REGIONAL_PRODUCT_RANKS_SQL = STAR_SQL + """
, names AS (SELECT DISTINCT product_name FROM prod),
  places AS (SELECT DISTINCT region FROM star),
  sold AS (SELECT region, product_name, coalesce(sum(sales), 0) AS s FROM star GROUP BY ALL),
  every AS (SELECT p.region, n.product_name, coalesce(s.s, 0) AS s, s.s IS NOT NULL AS has_facts
            FROM places p CROSS JOIN names n LEFT JOIN sold s
              ON s.region IS NOT DISTINCT FROM p.region AND s.product_name IS NOT DISTINCT FROM n.product_name),
  here AS (SELECT *, dense_rank() OVER (PARTITION BY region ORDER BY s DESC) AS r FROM every),
  company AS (SELECT product_name, dense_rank() OVER (ORDER BY sum(s) DESC) AS r FROM every GROUP BY product_name)
SELECT h.region, h.product_name, h.s::DECIMAL(20,2) AS total_sales, h.r::INTEGER AS region_rank, c.r::INTEGER AS company_rank
FROM here h JOIN company c ON h.product_name IS NOT DISTINCT FROM c.product_name WHERE h.has_facts
"""


CUSTOMER_CONCENTRATION_SQL = STAR_SQL + f"""
, names AS (SELECT DISTINCT customer_name FROM order_extract WHERE customer_id IS NOT NULL),
  sold AS (SELECT region, customer_name, coalesce(sum(sales), 0) AS s FROM star GROUP BY ALL),
  every AS (SELECT p.region, n.customer_name, coalesce(s.s, 0) AS s, s.s IS NOT NULL AS has_facts
            FROM (SELECT DISTINCT region FROM star) p CROSS JOIN names n LEFT JOIN sold s
              ON s.region IS NOT DISTINCT FROM p.region AND s.customer_name IS NOT DISTINCT FROM n.customer_name),
  here AS (SELECT *, dense_rank() OVER (PARTITION BY region ORDER BY s DESC) AS r, sum(s) OVER (PARTITION BY region ORDER BY s DESC) AS down,
                  sum(s) OVER (PARTITION BY region) AS total FROM every),
  company AS (SELECT customer_name, dense_rank() OVER (ORDER BY sum(s) DESC) AS r FROM every GROUP BY customer_name)
SELECT h.region, h.customer_name, h.s::DECIMAL(20,2) AS total_sales, h.r::INTEGER AS region_rank, c.r::INTEGER AS company_rank,
       ({exact_ratio_sql('h.down * 100', 'h.total', 2)})::DECIMAL(12,2) AS cumulative_pct
FROM here h JOIN company c ON h.customer_name IS NOT DISTINCT FROM c.customer_name WHERE h.has_facts
"""


def time_measure_sql(name: str) -> str:
    """Reference SQL of one monthly time measure."""
    return f"SELECT month, {name} FROM ({MONTHLY_TIME_INTELLIGENCE_SQL}) ORDER BY month"


def approx_monthly_customer_count(star: Star, relative_error: float = 0.01) -> DataFrame:
    """Per order month: exact fact lines and an estimate of distinct customers.

    The estimate is HyperLogLog++ (``approx_count_distinct``), whose sketches
    merge map-side, so the shuffle carries one small sketch per month per
    task instead of every customer id. Customer ids map 1:1 to customer
    keys, so counting ids counts keys.
    """
    return (
        star.facts.groupBy(month_label(F.col("order_date")).alias("month"))
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.approx_count_distinct(star.customer_column, relative_error).cast("double").alias("customers_approx"),
        )
        .orderBy("month")
    )
