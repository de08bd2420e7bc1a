"""What sells, with what, at which discount and when, and the totals that dashboards read."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, Window, functions as F

from starmart.functions.numeric import cents, div0, exact_ratio, resum, rounded
from starmart.operators.matching import join_same
from starmart.operators.stacking import stacked
from starmart.plans.facts import KEYED_SQL, KeyedStar
from starmart.plans.load import CALENDAR_END, CALENDAR_START
from starmart.plans.star import STAR_SQL, Star, exact_ratio_sql, totals, with_attributes
from starmart.sources.tables import materialize


def discount_margin_profile(star: Star) -> DataFrame:
    """Sales, profit, losses and share of its product group's sales for every discount given in the group."""
    group = ["category", "sub_category"]
    sold = with_attributes(star, star.facts, group).groupBy(*group, "discount").agg(
        F.count("*").alias("lines"), F.count_if(F.col("profit") < 0).alias("loss_lines"),
        F.sum("sales").alias("S"), F.sum("profit").alias("P"),
    )
    # One row per discount, which has four decimal places, so groups are small here.
    sold = sold.withColumn("_group", F.sum("S").over(Window.partitionBy(*group)).cast("decimal(20,2)"))
    return sold.select(
        *group, "discount", "lines", "loss_lines",
        rounded(F.col("S"), 2, 20).alias("total_sales"), rounded(F.col("P"), 2, 20).alias("total_profit"),
        rounded(div0(F.col("P") * 100, F.col("S")), 2).alias("profit_margin_pct"),
        rounded(div0(F.col("S") * 100, F.col("_group")), 2).alias("pct_of_group_sales"),
    ).orderBy(*group, "discount")


def product_affinity(star: Star) -> DataFrame:
    """Pairs of products that share an order, with confidence both ways and lift."""
    product = star.facts if "product_id" in star.facts.columns else star.facts.join(star.products, star.keys["product"])
    baskets = materialize(product.where("order_id is not null").select("order_id", "product_id").distinct(), "baskets")
    n = baskets.agg(F.count_distinct("order_id")).first()[0]
    orders = baskets.groupBy("product_id").agg(F.count("*").alias("n"))
    together = (
        baskets.withColumnRenamed("product_id", "product_a")
        .join(baskets.withColumnRenamed("product_id", "product_b"), "order_id").where("product_a < product_b")
        .groupBy("product_a", "product_b").agg(F.count("*").alias("orders_together"))
    )
    for side in "ab":
        together = together.join(orders.select(F.col("product_id").alias(f"product_{side}"), F.col("n").alias(f"orders_{side}")), f"product_{side}")
    both, a, b = F.col("orders_together"), F.col("orders_a"), F.col("orders_b")
    return together.select(
        "product_a", "product_b", "orders_together", "orders_a", "orders_b",
        (both / a).alias("confidence_a_b"), (both / b).alias("confidence_b_a"),
        (both.cast("double") * F.lit(n) / (a.cast("double") * b)).alias("lift"),
    )


def suspicious_sales(keyed: KeyedStar, factor: int = 3) -> DataFrame:
    """Facts whose unit price before discount lies further than ``factor`` interquartile ranges outside the product's quartiles.

    Facts without a price (no sales, no positive quantity, or given away) are
    left out. Quartiles are exact: facts are first counted per product and
    price, so repeats of a price cost nothing.
    """
    left = F.lit(1) - F.coalesce("discount", F.lit(0))
    # Cents over quantity and remaining share, each as a whole number of its last place.
    price = exact_ratio(cents(F.col("sales")) * 10 ** 6, (F.col("quantity") * left * 10 ** 8).cast("decimal(38,0)"), 4, 24)
    priced = keyed.facts.where(F.col("sales").isNotNull() & (F.col("quantity") > 0) & (left > 0)).select(
        "sales_key", "order_id", "product_id", "sales", price.alias("unit_price")
    )
    product = Window.partitionBy("product_id")
    counted = priced.groupBy("product_id", "unit_price").agg(F.count("*").alias("n")).withColumns({
        "_up_to": F.sum("n").over(product.orderBy("unit_price")), "_all": F.sum("n").over(product),
    })
    quartiles = counted.groupBy("product_id").agg(*[
        F.min(F.when(F.col("_up_to") * 4 >= F.col("_all") * k, F.col("unit_price"))).alias(f"_q{k}") for k in (1, 3)
    ])
    spread = (F.col("_q3") - F.col("_q1")) * factor
    limits = quartiles.select("product_id", *[
        v.cast("decimal(24,4)").alias(c) for c, v in (("lower_limit", F.col("_q1") - spread), ("upper_limit", F.col("_q3") + spread))
    ])
    return priced.join(limits, "product_id").where("unit_price < lower_limit or unit_price > upper_limit").select(
        "sales_key", "order_id", "product_id", "sales", "unit_price", "lower_limit", "upper_limit"
    ).orderBy("sales_key")


def growth_drivers(star: Star) -> DataFrame:
    """What each category's change in yearly sales comes from; the five effects add up to it.

    Of products sold in both years, ``price_effect`` is what changed prices
    brought at this year's units, ``volume_effect`` what selling more or fewer
    units brought at last year's mix, and ``mix_effect`` what moved to dearer
    or cheaper products. Products sold in one of the years only count whole.
    """
    product = star.keys["product"]
    yearly = star.facts.groupBy(*product, F.year("order_date").alias("year")).agg(F.sum("sales").alias("s"), F.sum("quantity").alias("u"))
    # Each year's totals serve as this year's once, and as the year before for the next.
    s, u = F.col("s"), F.col("u")
    no_sales, no_units = F.lit(None).cast("decimal(20,2)"), F.lit(None).cast("decimal(28,4)")
    sides = yearly.select(*product, stacked(
        {"year": F.col("year"), "s1": s, "u1": u, "s0": no_sales, "u0": no_units},
        {"year": F.col("year") + 1, "s1": no_sales, "u1": no_units, "s0": s, "u0": u},
    )).where(F.col("year").between(star.calendar[0].year + 1, star.calendar[1].year))
    both = sides.groupBy(*product, "year").agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("s1", "u1", "s0", "u0")])
    s0, s1, u0, u1 = (F.col(c).cast("double") for c in ("s0", "s1", "u0", "u1"))
    compared, new = (F.col("u0") > 0) & (F.col("u1") > 0), F.col("u0") <= 0

    def total(value, where):
        return F.coalesce(F.sum(F.when(where, value)), F.lit(0.0))

    sums = both.join(star.products.select(*product, "category"), product).groupBy("category", "year").agg(
        (F.sum("s1") - F.sum("s0")).cast("decimal(20,2)").alias("sales_change"), total(s1, compared).alias("S1"), total(s0, compared).alias("S0_"),
        total(u0, compared).alias("U0_"), total(u1, compared).alias("U1_"), total(s0 * u1 / F.nullif(u0, F.lit(0.0)), compared).alias("same_price"),
        total(s1 - s0, new).alias("new"), total(s1 - s0, ~new & ~compared).alias("ended"),
    )
    grown = F.coalesce(F.try_divide(F.col("S0_") * F.col("U1_"), F.col("U0_")), F.lit(0.0))
    return sums.select("category", "year", "sales_change", *[F.round(v, 6).alias(c) for c, v in (
        ("price_effect", F.col("S1") - F.col("same_price")), ("volume_effect", grown - F.col("S0_")), ("mix_effect", F.col("same_price") - grown),
        ("new_products", F.col("new")), ("ended_products", F.col("ended")),
    )]).orderBy("category", "year")


def seasonal_demand_forecast(star: Star) -> DataFrame:
    """Next year's monthly units per product group: a linear trend plus a level for each calendar month.

    Every month has one value in each year, missing ones 0. The least-squares
    fit then has a closed form: a month's forecast is its mean over the years,
    moved on by the trend, which is the slope of the units over the years
    within the calendar months. Two sums per group and month give both.
    """
    group = ["category", "sub_category"]
    first, years = CALENDAR_START.year, CALENDAR_END.year - CALENDAR_START.year + 1
    units = totals(star, [*group, "year", "month_num"]).select(*group, "year", "month_num", F.coalesce("Q", F.lit(0)).alias("_q"))
    # Twice the distance from the middle year, a whole number.
    away = 2 * (F.col("year") - first) - (years - 1)
    monthly = units.groupBy(*group, "month_num").agg(
        F.sum("_q").alias("_sum"), F.sum(F.col("_q") * away).alias("_slope"),
        F.sum(F.when(F.col("year") == CALENDAR_END.year, F.col("_q"))).alias("_last"),
    )
    groups = monthly.groupBy(*group).agg(F.sum("_slope").alias("_slope"))
    months = groups.withColumn("month_num", F.explode(F.sequence(F.lit(1), F.lit(12))))
    moved = join_same(months, monthly.drop("_slope"), [*group, "month_num"], "left")
    spread = sum((2 * y - (years - 1)) ** 2 for y in range(years))
    # The next year lies (years + 1) half-steps from the middle one.
    value = F.coalesce("_sum", F.lit(0)).cast("double") / years + F.col("_slope").cast("double") * (years + 1) / (12 * spread)
    return moved.select(
        *group, F.format_string("%d-%02d", F.lit(CALENDAR_END.year + 1), "month_num").alias("month"),
        F.greatest(F.round(value, 6), F.lit(0.0)).alias("forecast_units"),
        F.coalesce("_last", F.lit(0)).cast("decimal(28,4)").alias("last_year_units"),
    ).orderBy(*group, "month")


def dashboard_cube(star: Star) -> DataFrame:
    """Totals for every combination of year, region, category and segment, and all their subtotals.

    ``level`` names the attributes a row is broken down by. Facts are first
    summed per customer. The sums add up over the few groups of attributes;
    customers do not, so each one's groups are brought together and counted
    once at every level, without a table of all customers at all levels.
    """
    by = ["year", "region", "category", "segment"]
    customer = star.customer_column
    grain = materialize(with_attributes(star, star.facts, by).groupBy(*by, customer).agg(
        F.count("*").alias("N"), F.sum("sales").alias("S"), F.sum("profit").alias("P"), F.sum("quantity").alias("Q")
    ), "customer-groups")
    sums = grain.groupBy(*by).agg(F.sum("N").alias("N"), resum("S").alias("S"), resum("P").alias("P"), F.sum("Q").alias("Q")).cube(*by).agg(
        F.concat_ws(",", *[F.when(F.grouping(c) == 0, c) for c in by]).alias("level"),
        F.sum("N").alias("transactions"), resum("S").alias("S"), resum("P").alias("P"), F.sum("Q").cast("decimal(28,4)").alias("units_sold"),
    )

    def at(level: tuple[str, ...]) -> Column:
        """The customer's groups at ``level``, each once."""
        return F.array_distinct(F.transform("groups", lambda g: F.struct(
            F.lit(",".join(level)).alias("level"), *[F.when(F.lit(c in level), g[c]).alias(c) for c in by]
        )))

    seen = [at(level) for size in range(len(by) + 1) for level in combinations(by, size)]
    customers = grain.groupBy(customer).agg(F.collect_list(F.struct(*by)).alias("groups")).select(
        F.inline(F.flatten(F.array(*seen)))
    ).groupBy("level", *by).agg(F.count("*").alias("customers"))
    same = [F.col(f"s.{c}").eqNullSafe(F.col(f"c.{c}")) for c in ["level", *by]]
    cube = sums.alias("s").join(customers.alias("c"), same).select("s.*", "c.customers")
    return cube.select(
        "level", *by, "transactions", "customers", F.col("S").alias("total_sales"), F.col("P").alias("total_profit"),
        "units_sold", rounded(div0(F.col("P") * 100, F.col("S")), 2).alias("profit_margin_pct"),
    )


# Reference SQL (DuckDB dialect), over ``star.STAR_SQL``.


def _or_zero(num: str, den: str) -> str:
    return f"(CASE WHEN {den} IS NULL OR {den} = 0 THEN 0 ELSE {exact_ratio_sql(f'{num} * 100', den, 2)} END)::DECIMAL(12,2)"


DISCOUNT_MARGIN_PROFILE_SQL = STAR_SQL + f"""
, t AS (SELECT category, sub_category, discount, count(*) AS n, count(*) FILTER (WHERE profit < 0) AS loss,
               sum(sales) AS s, sum(profit) AS p FROM star GROUP BY ALL),
  g AS (SELECT *, sum(s) OVER (PARTITION BY category, sub_category) AS a FROM t)
SELECT category, sub_category, discount, n::BIGINT AS lines, loss::BIGINT AS loss_lines, s::DECIMAL(20,2) AS total_sales,
       p::DECIMAL(20,2) AS total_profit, {_or_zero('p', 's')} AS profit_margin_pct, {_or_zero('s', 'a')} AS pct_of_group_sales
FROM g
"""

PRODUCT_AFFINITY_SQL = STAR_SQL + """
, b AS (SELECT DISTINCT order_id, product_id FROM star WHERE order_id IS NOT NULL),
  o AS (SELECT product_id, count(*) AS n FROM b GROUP BY product_id),
  p AS (SELECT x.product_id AS product_a, y.product_id AS product_b, count(*) AS n
        FROM b x JOIN b y ON x.order_id = y.order_id AND x.product_id < y.product_id GROUP BY ALL)
SELECT product_a, product_b, p.n AS orders_together, a.n AS orders_a, b2.n AS orders_b, p.n / a.n AS confidence_a_b,
       p.n / b2.n AS confidence_b_a, p.n * (SELECT count(DISTINCT order_id) FROM b)::DOUBLE / (a.n * b2.n) AS lift
FROM p JOIN o a ON a.product_id = product_a JOIN o b2 ON b2.product_id = product_b
"""

DASHBOARD_CUBE_SQL = STAR_SQL + f"""
, t AS (SELECT year, region, category, segment,
               concat_ws(',', CASE WHEN grouping(year) = 0 THEN 'year' END, CASE WHEN grouping(region) = 0 THEN 'region' END,
                         CASE WHEN grouping(category) = 0 THEN 'category' END, CASE WHEN grouping(segment) = 0 THEN 'segment' END) AS level,
               count(*) AS n, count(DISTINCT customer_id) AS c, sum(sales) AS s, sum(profit) AS p, sum(quantity) AS q
        FROM star GROUP BY CUBE (year, region, category, segment))
SELECT level, year, region, category, segment, n AS transactions, c AS customers, s::DECIMAL(20,2) AS total_sales,
       p::DECIMAL(20,2) AS total_profit, q::DECIMAL(28,4) AS units_sold, {_or_zero('p', 's')} AS profit_margin_pct
FROM t
"""

SUSPICIOUS_SALES_SQL = KEYED_SQL + f"""
, priced AS (
  SELECT sales_key, order_id, product_id, sales,
         ({exact_ratio_sql('sales * 10000', '(quantity * 10000)::HUGEINT * ((1 - coalesce(discount, 0)) * 10000)::HUGEINT / 10000', 4, 4)})::DECIMAL(24,4) AS unit_price
  FROM fact_sales WHERE sales IS NOT NULL AND quantity > 0 AND coalesce(discount, 0) < 1
),
q AS (SELECT product_id, quantile_disc(unit_price, 0.25) AS q1, quantile_disc(unit_price, 0.75) AS q3 FROM priced GROUP BY product_id)
SELECT sales_key, order_id, p.product_id, sales, unit_price, (q1 - 3 * (q3 - q1))::DECIMAL(24,4) AS lower_limit, (q3 + 3 * (q3 - q1))::DECIMAL(24,4) AS upper_limit
FROM priced p JOIN q ON p.product_id = q.product_id WHERE unit_price < q1 - 3 * (q3 - q1) OR unit_price > q3 + 3 * (q3 - q1)
"""

GROWTH_DRIVERS_SQL = STAR_SQL + """
, yearly AS (SELECT category, product_id, year, coalesce(sum(sales), 0)::DOUBLE AS s, coalesce(sum(quantity), 0)::DOUBLE AS u FROM star GROUP BY ALL),
pairs AS (
  SELECT category, product_id, y AS year, sum(s) FILTER (WHERE year = y) AS s1, sum(u) FILTER (WHERE year = y) AS u1,
         sum(s) FILTER (WHERE year = y - 1) AS s0, sum(u) FILTER (WHERE year = y - 1) AS u0
  FROM yearly, (VALUES (2012), (2013), (2014)) t(y) WHERE year IN (y, y - 1) GROUP BY ALL
),
p AS (SELECT category, year, coalesce(s1, 0) AS s1, coalesce(s0, 0) AS s0, coalesce(u1, 0) AS u1, coalesce(u0, 0) AS u0 FROM pairs),
k AS (SELECT *, u0 > 0 AND u1 > 0 AS c FROM p),
t AS (
  SELECT category, year, sum(s1 - s0) AS d, sum(s1) FILTER (WHERE c) AS s1, sum(s0) FILTER (WHERE c) AS s0,
         sum(s0) FILTER (WHERE c) * sum(u1) FILTER (WHERE c) / sum(u0) FILTER (WHERE c) AS g, sum(s0 * u1 / u0) FILTER (WHERE c) AS same,
         sum(s1 - s0) FILTER (WHERE u0 <= 0) AS new, sum(s1 - s0) FILTER (WHERE NOT c AND u0 > 0) AS ended
  FROM k GROUP BY ALL
)
SELECT category, year::INTEGER AS year, round(d, 2)::DECIMAL(20,2) AS sales_change, round(coalesce(s1 - same, 0), 6) AS price_effect,
       round(coalesce(g - s0, 0), 6) AS volume_effect, round(coalesce(same - g, 0), 6) AS mix_effect,
       round(coalesce(new, 0), 6) AS new_products, round(coalesce(ended, 0), 6) AS ended_products
FROM t
"""
