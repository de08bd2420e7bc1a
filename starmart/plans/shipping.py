"""How long orders take to ship, and revenue by the month of shipment."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window, functions as F

from starmart.functions.numeric import exact_ratio, resum
from starmart.functions.parsing import month_label
from starmart.operators.periods import month_spine
from starmart.operators.stacking import stacked
from starmart.plans.measures import MONTHLY_TIME_INTELLIGENCE_SQL, time_intelligence
from starmart.plans.star import STAR_SQL, Star, exact_ratio_sql, with_attributes

MONDAY = dt.date(1970, 1, 5)
# Calendar that also holds the shipments of the last orders.
SHIPPING_END = dt.date(2015, 12, 31)


def working_day_number(day: Column) -> Column:
    """Mondays to Fridays up to and including ``day``, counted from a fixed Monday.

    The difference of two days' numbers is the number of working days after
    the first, up to the second, so no calendar has to be joined.
    """
    days = F.datediff(day, F.lit(MONDAY))
    return F.floor(days / 7) * 5 + F.least(F.pmod(days, F.lit(7)) + 1, F.lit(5))


def shipping_working_days(star: Star, by: str = "region") -> DataFrame:
    """Per ``by`` group: shipments, and the mean, median, 95th percentile and highest number of working days from order to shipment.

    Facts shipped before they were ordered are counted apart. Percentiles are
    exact: facts are first counted per number of days, of which there are few.
    """
    days = (working_day_number(F.col("ship_date")) - working_day_number(F.col("order_date"))).cast("int")
    early = F.col("ship_date") < F.col("order_date")
    counted = with_attributes(star, star.facts, [by]).groupBy(by, F.when(~early, days).alias("days")).agg(F.count("*").alias("n"))
    shipped = F.when(F.col("days").isNotNull(), F.col("n"))
    group = Window.partitionBy(by)
    ranked = counted.withColumns({
        "_up_to": F.sum(shipped).over(group.orderBy(F.col("days").asc_nulls_first())), "_all": F.sum(shipped).over(group),
    })

    def percentile(share: int) -> Column:
        return F.min(F.when(F.col("_up_to") * 100 >= F.col("_all") * share, F.col("days")))

    return ranked.groupBy(by).agg(
        F.coalesce(F.sum(shipped), F.lit(0)).alias("shipments"),
        F.coalesce(F.sum(F.when(F.col("days").isNull(), F.col("n"))), F.lit(0)).alias("shipped_before_order"),
        exact_ratio(F.sum(F.col("days") * shipped), F.sum(shipped), 2).alias("avg_working_days"),
        percentile(50).alias("median_working_days"), percentile(95).alias("p95_working_days"), F.max("days").alias("slowest_working_days"),
    ).orderBy(by)


def monthly_shipped_sales(star: Star) -> DataFrame:
    """The monthly time measures by month of shipment, and the sales ordered but not yet shipped at each month's end."""
    shipped = time_intelligence(star, "month", date="ship_date").select(
        F.col("period").alias("month"), F.col("sales").alias("shipped_sales"), "previous_year_sales", "yoy_growth_pct",
        F.col("pop_growth_pct").alias("mom_growth_pct"), "ytd_sales",
    )
    # An order is open from its own month until the one before its shipment: it enters once and leaves once.
    ordered, left = F.trunc("order_date", "month"), F.trunc("ship_date", "month")
    moved = star.facts.where(ordered < left).groupBy(ordered.alias("ordered"), left.alias("shipped")).agg(F.sum("sales").alias("s"))
    changes = moved.select(stacked(
        {"month_start": F.col("ordered"), "change": F.col("s")}, {"month_start": F.col("shipped"), "change": -F.col("s")}
    )).groupBy("month_start").agg(resum("change").alias("change"))
    months = month_spine(star.facts.sparkSession.range(1), *star.calendar).join(changes, "month_start", "left")
    # One row per month of the calendar.
    so_far = F.sum("change").over(Window.orderBy("month_start"))
    still_open = months.select(month_label(F.col("month_start")).alias("month"), F.coalesce(so_far, F.lit(0)).cast("decimal(20,2)").alias("open_sales"))
    return shipped.join(still_open, "month").orderBy("month")


SHIPPING_WORKING_DAYS_SQL = STAR_SQL + f"""
, t AS (SELECT region, ship_date < order_date AS early,
               (SELECT count(*) FROM generate_series(order_date + 1, ship_date::TIMESTAMP, INTERVAL 1 DAY) g(d) WHERE isodow(d) < 6) AS days
        FROM star)
SELECT region, count(*) FILTER (WHERE NOT early) AS shipments, count(*) FILTER (WHERE early) AS shipped_before_order,
       ({exact_ratio_sql('sum(days) FILTER (WHERE NOT early)', 'count(*) FILTER (WHERE NOT early)', 2)})::DECIMAL(12,2) AS avg_working_days,
       (quantile_disc(days, 0.5) FILTER (WHERE NOT early))::INTEGER AS median_working_days,
       (quantile_disc(days, 0.95) FILTER (WHERE NOT early))::INTEGER AS p95_working_days,
       (max(days) FILTER (WHERE NOT early))::INTEGER AS slowest_working_days
FROM t GROUP BY region
"""

# The monthly measures with shipments in the place of orders, over the longer calendar.
MONTHLY_SHIPPED_SALES_SQL = f"""
WITH measures AS ({MONTHLY_TIME_INTELLIGENCE_SQL.replace("date_trunc('month', order_date)", "date_trunc('month', ship_date)").replace("2014-12", "2015-12")}),
loaded AS ({STAR_SQL.replace("2014-12", "2015-12")} SELECT order_date, ship_date, sales FROM star)
SELECT month, sales AS shipped_sales, previous_year_sales, yoy_growth_pct, mom_growth_pct, ytd_sales,
       (SELECT coalesce(sum(l.sales), 0) FROM loaded l
        WHERE strftime(l.order_date, '%Y-%m') <= month AND strftime(l.ship_date, '%Y-%m') > month)::DECIMAL(20,2) AS open_sales
FROM measures
"""
