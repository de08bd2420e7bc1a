"""How customers behave: whether they stay, how valuable they are, how their data changed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from starmart.functions.numeric import percent, resum, rounded
from starmart.operators.keys import assign_keys
from starmart.operators.matching import join_same
from starmart.operators.ranking import count_lower
from starmart.plans.load import CALENDAR_END
from starmart.plans.star import STAR_SQL, Star, exact_ratio_sql
from starmart.sources import feed
from starmart.sources.tables import materialize


def customer_retention(star: Star) -> DataFrame:
    """Per segment and quarter of first purchase: how many customers still buy 0, 1, ... quarters later.

    Every quarter up to the end of the calendar has a row, also when nobody bought.
    """
    customer = star.customer_column
    number = F.year("order_date") * 4 + F.quarter("order_date") - 1
    active = star.facts.groupBy(customer, number.alias("_q")).agg(F.sum("sales").alias("_s"))
    # One row per customer and quarter of the calendar, so the window is small for any customer.
    active = active.withColumn("_first", F.min("_q").over(Window.partitionBy(customer)))
    bought = (
        active.join(star.customers.select(customer, "segment"), customer)
        .groupBy("segment", "_first", (F.col("_q") - F.col("_first")).alias("quarters_since"))
        .agg(F.count("*").alias("active_customers"), F.coalesce(F.sum("_s"), F.lit(0)).cast("decimal(20,2)").alias("sales"))
    )
    bought = materialize(bought, "retention")
    last = CALENDAR_END.year * 4 + (CALENDAR_END.month - 1) // 3
    cohorts = bought.where("quarters_since = 0").select(
        "segment", "_first", F.col("active_customers").alias("customers"),
        F.explode(F.sequence(F.lit(0), F.lit(last) - F.col("_first"))).alias("quarters_since"),
    )
    present = F.coalesce("active_customers", F.lit(0)).cast("long")
    return join_same(cohorts, bought, ["segment", "_first", "quarters_since"], "left").select(
        "segment",
        F.concat(F.floor(F.col("_first") / 4).cast("string"), F.lit("-Q"), (F.col("_first") % 4 + 1).cast("string")).alias("cohort"),
        F.col("quarters_since").cast("int").alias("quarters_since"),
        "customers",
        present.alias("active_customers"),
        rounded(percent(present.cast("decimal(18,0)"), F.col("customers").cast("decimal(18,0)")), 2).alias("retention_pct"),
        F.coalesce("sales", F.lit(0)).cast("decimal(20,2)").alias("sales"),
    ).orderBy("segment", "cohort", "quarters_since")


def customer_rfm_scores(star: Star) -> DataFrame:
    """Rate every customer from 1 to 5 by last purchase, number of orders and sales; equal values get equal scores."""
    customer = star.customer_column
    # Orders are counted by an aggregate per order first, which also splits up very large customers.
    per_order = star.facts.groupBy(customer, "order_id").agg(F.max("order_date").alias("_last"), F.sum("sales").alias("_s"))
    scored = materialize(per_order.groupBy(customer).agg(
        F.max("_last").alias("last_order_date"), F.count("order_id").alias("orders"),
        F.coalesce(resum("_s"), F.lit(0)).cast("decimal(20,2)").alias("total_sales"),
    ), "customer-values")
    n = scored.count()
    columns = {"recency_score": "last_order_date", "frequency_score": "orders", "monetary_score": "total_sales"}
    for score, value in columns.items():
        scored = count_lower(scored, value, score)
    if customer != "customer_id":
        scored = scored.join(star.customers.select(customer, "customer_id"), customer)
    return scored.select(
        "customer_id", "last_order_date", "orders", "total_sales",
        *[F.expr(f"cast(5 * {score} div {max(n, 1)} + 1 as int)").alias(score) for score in columns],
    ).orderBy("customer_id")


def customer_history(master: DataFrame, lines: DataFrame) -> DataFrame:
    """Every version of each customer's name and segment, with the time it was valid.

    A version starts wherever name or segment differ from the customer's
    observation just before, so a return to earlier values is a new one.
    Observations are the rows of ``master`` and the readable lines of the
    delivery feed ``lines``. They are compared with their neighbours by
    position in one distributed order, so a customer seen on very many lines
    needs no task of its own.
    """
    values = ["customer_id", "customer_name", "segment"]
    arrived = lines.select("line_id", F.col("received_at").alias("at"))
    fed = feed.staging_rows(feed.parse_lines(lines)).where("customer_id is not null").join(arrived, "line_id")
    seen = master.select(*values, F.col("load_date").alias("at"), F.lit(0).alias("source"), F.col("customer_key").alias("id")).unionByName(
        fed.select(*values, "at", F.lit(1).alias("source"), F.col("line_id").alias("id"))
    )
    numbered = assign_keys(seen, ["customer_id", "at", "source", "id"], "n")
    before = numbered.select((F.col("n") + 1).alias("n"), F.struct(*values).alias("before"))
    # Structs are compared with their missing values, which equal each other.
    changed = numbered.join(before, "n", "left").where(~F.struct(*values).eqNullSafe(F.col("before")))
    versions = assign_keys(changed.select(*values, "at", "n"), ["n"], "v")
    first = versions.groupBy("customer_id").agg(F.min("v").alias("first"))
    after = versions.select((F.col("v") - 1).alias("v"), F.col("customer_id").alias("next_id"), F.col("at").alias("next_at"))
    follows = F.coalesce(F.col("next_id") == F.col("customer_id"), F.lit(False))
    return versions.join(first, "customer_id").join(after, "v", "left").select(
        "customer_id", (F.col("v") - F.col("first") + 1).cast("int").alias("version"), "customer_name", "segment",
        F.col("at").alias("valid_from"), F.when(follows, F.col("next_at")).alias("valid_to"), (~follows).alias("is_current"),
    )


# Reference SQL (DuckDB dialect).

CUSTOMER_RETENTION_SQL = STAR_SQL + f"""
, active AS (SELECT customer_id, any_value(segment) AS segment, year * 4 + quarter - 1 AS q, sum(sales) AS s
             FROM star GROUP BY customer_id, year * 4 + quarter - 1),
  tagged AS (SELECT *, min(q) OVER (PARTITION BY customer_id) AS f FROM active),
  cohorts AS (SELECT segment, f, count(DISTINCT customer_id) AS n FROM tagged GROUP BY ALL),
  spine AS (SELECT segment, f, n, unnest(range(0, 2014 * 4 + 3 - f + 1)) AS k FROM cohorts),
  t AS (SELECT c.segment, c.f, c.k, c.n, count(t.customer_id) AS a, coalesce(sum(t.s), 0) AS s
        FROM spine c LEFT JOIN tagged t ON t.segment IS NOT DISTINCT FROM c.segment AND t.f = c.f AND t.q - t.f = c.k
        GROUP BY ALL)
SELECT segment, (f // 4) || '-Q' || (f % 4 + 1) AS cohort, k::INTEGER AS quarters_since, n::BIGINT AS customers,
       a::BIGINT AS active_customers, ({exact_ratio_sql('a * 100', 'n', 2)})::DECIMAL(12,2) AS retention_pct,
       s::DECIMAL(20,2) AS sales
FROM t
"""

CUSTOMER_RFM_SCORES_SQL = STAR_SQL + """
, t AS (SELECT customer_id, max(order_date) AS last_order_date, count(DISTINCT order_id) AS orders,
               coalesce(sum(sales), 0)::DECIMAL(20,2) AS total_sales FROM star GROUP BY customer_id)
SELECT *, (1 + 5 * (rank() OVER (ORDER BY last_order_date) - 1) // count(*) OVER ())::INTEGER AS recency_score,
       (1 + 5 * (rank() OVER (ORDER BY orders) - 1) // count(*) OVER ())::INTEGER AS frequency_score,
       (1 + 5 * (rank() OVER (ORDER BY total_sales) - 1) // count(*) OVER ())::INTEGER AS monetary_score
FROM t
"""

CUSTOMER_HISTORY_SQL = feed.PARSED_LINES_SQL + f"""
, seen AS (
  SELECT customer_id, customer_name, segment, load_date AS t, 0 AS source, customer_key AS id FROM customer_master
  UNION ALL
  SELECT {feed.field_sql('customer_id')}, {feed.field_sql('customer_name')}, {feed.field_sql('segment')}, l.received_at, 1, r.line_id
  FROM r JOIN extract_lines l ON l.line_id = r.line_id WHERE reason IS NULL AND {feed.field_sql('customer_id')} IS NOT NULL
),
o AS (SELECT *, row_number() OVER w AS n, lag(customer_name) OVER w AS pn, lag(segment) OVER w AS ps
      FROM seen WINDOW w AS (PARTITION BY customer_id ORDER BY t, source, id)),
v AS (SELECT * FROM o WHERE n = 1 OR customer_name IS DISTINCT FROM pn OR segment IS DISTINCT FROM ps)
SELECT customer_id, (row_number() OVER w)::INTEGER AS version, customer_name, segment, t AS valid_from,
       lead(t) OVER w AS valid_to, lead(n) OVER w IS NULL AS is_current
FROM v WINDOW w AS (PARTITION BY customer_id ORDER BY n)
"""
