"""Customers over time: the segment they had when ordering, and how many bought in any period."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from starmart.functions.numeric import resum
from starmart.functions.parsing import month_label
from starmart.operators.asof import as_of_join
from starmart.operators.periods import month_spine
from starmart.operators.stacking import stacked
from starmart.plans.customer_insights import CUSTOMER_HISTORY_SQL
from starmart.plans.star import STAR_SQL, Star
from starmart.sources.store import TableStore

# 2^16 registers estimate a number of customers to 0.4% (one standard error); a month's sketch takes at most 64 KB.
SKETCH_BITS = 16


def segment_sales_at_order_time(star: Star, history: DataFrame) -> DataFrame:
    """Yearly sales by the segment that customers had when ordering, beside sales by their current one.

    ``history`` has the versions of ``customer_insights.customer_history``. An
    order from before a customer's first version counts with that one; a
    customer without any has the segment of the dimension.
    """
    # One row per customer and day on both sides, so even the largest account meets few versions.
    daily = star.facts.join(star.customers, star.keys["customer"]).groupBy("customer_id", "order_date", F.col("segment").alias("own")).agg(
        F.count("*").alias("n"), F.coalesce(F.sum("sales"), F.lit(0)).alias("s")
    )
    version = F.struct("version", "segment")
    by_day = history.groupBy("customer_id", F.to_date("valid_from").alias("since")).agg(F.max(version).alias("then"))
    ends = history.groupBy("customer_id").agg(F.min(version).alias("first"), F.max(version).alias("last"))
    found = as_of_join(daily, by_day, ["customer_id"], "order_date", "since", "then").join(ends, "customer_id", "left")
    known, year = F.col("last").isNotNull(), F.year("order_date").alias("year")
    then = F.when(known, F.coalesce("then", "first")["segment"]).otherwise(F.col("own"))
    now = F.when(known, F.col("last.segment")).otherwise(F.col("own"))
    # Every row counts under its segment then, and again with its sales only under its segment now.
    zero = F.lit(0).cast("decimal(20,2)")
    both = found.select(year, "customer_id", stacked(
        {"segment": then, "n": F.col("n"), "s": F.col("s"), "current": zero},
        {"segment": now, "n": F.lit(0).cast("long"), "s": zero, "current": F.col("s")},
    ))
    each = both.groupBy("year", "segment", "customer_id").agg(F.sum("n").alias("n"), resum("s").alias("s"), resum("current").alias("current"))
    return each.groupBy("year", "segment").agg(
        F.sum("n").alias("transactions"), F.count_if(F.col("n") > 0).alias("customers"), resum("s").alias("total_sales"),
        resum("current").alias("sales_by_current_segment"),
    ).orderBy("year", "segment")


def add_customer_sketches(store: TableStore, facts: DataFrame, customer: str = "customer_id") -> None:
    """Store the number of ``facts`` per order month and a sketch of their customers, beside what is stored already.

    Pass new facts only, also late ones of an earlier month: sketches of the
    same month are merged when they are read.
    """
    monthly = facts.groupBy(F.trunc("order_date", "month").alias("month_start")).agg(
        F.count("*").alias("lines"), F.hll_sketch_agg(customer, SKETCH_BITS).alias("customers")
    )
    store.write(store.new_run(), {"customer_sketches": monthly}, append=True)


def period_customer_counts(store: TableStore, calendar: tuple) -> DataFrame:
    """For every period of months of ``calendar``: the exact number of facts and an estimate of the different customers in them.

    Answered from the stored sketches alone. Periods of the same first month
    grow month by month, so each adds one sketch to the one before.
    """
    stored = store.read("customer_sketches").groupBy("month_start").agg(F.sum("lines").alias("lines"), F.hll_union_agg("customers").alias("customers"))
    months = month_spine(store.spark.range(1), *calendar).select("month_start").join(stored, "month_start", "left")
    first = months.select(F.col("month_start").alias("first"))
    # One row per period of the calendar.
    periods = first.join(F.broadcast(months), F.col("first") <= F.col("month_start"))
    grown = Window.partitionBy("first").orderBy("month_start").rowsBetween(Window.unboundedPreceding, 0)
    counted = periods.select(
        month_label(F.col("first")).alias("first_month"), month_label(F.col("month_start")).alias("last_month"),
        F.coalesce(F.sum("lines").over(grown), F.lit(0)).alias("lines"), F.hll_union_agg("customers").over(grown).alias("customers"),
    )
    estimate = F.when(F.col("lines") > 0, F.hll_sketch_estimate("customers").cast("double")).otherwise(0.0)
    return counted.select("first_month", "last_month", "lines", estimate.alias("customers_approx")).orderBy("first_month", "last_month")


SEGMENT_SALES_SQL = STAR_SQL + f""", history AS ({CUSTOMER_HISTORY_SQL}),
tagged AS (
  SELECT f.year, f.customer_id, coalesce(f.sales, 0) AS s, h.k IS NOT NULL AS known, f.segment AS own,
         (SELECT arg_max(struct_pack(x := v.segment), v.version) FROM history v WHERE v.customer_id = f.customer_id AND v.valid_from::DATE <= f.order_date) AS at_order,
         h.first_one, h.last_one
  FROM star f LEFT JOIN (
    SELECT customer_id AS k, arg_min(struct_pack(x := segment), version) AS first_one, arg_max(struct_pack(x := segment), version) AS last_one
    FROM history GROUP BY customer_id) h ON h.k = f.customer_id
),
both_ways AS (
  SELECT year, customer_id, s, CASE WHEN known THEN coalesce(at_order, first_one).x ELSE own END AS a, CASE WHEN known THEN last_one.x ELSE own END AS b FROM tagged
)
SELECT year, segment, sum(n)::BIGINT AS transactions, count(DISTINCT customer_id) AS customers, sum(s)::DECIMAL(20,2) AS total_sales,
       sum(c)::DECIMAL(20,2) AS sales_by_current_segment
FROM (SELECT year, a AS segment, 1 AS n, customer_id, s, 0 AS c FROM both_ways UNION ALL SELECT year, b, 0, NULL, 0, s FROM both_ways)
GROUP BY year, segment
"""
