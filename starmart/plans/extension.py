"""Extending the calendar of a published warehouse, with the order lines that its old end kept out."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, functions as F

from starmart.functions.parsing import date_key
from starmart.operators.keys import assign_keys
from starmart.plans.dimensions import dim_time
from starmart.plans.facts import FACT_COLUMNS, FACT_ORDER, build_keyed, with_keys
from starmart.plans.load import CALENDAR_END, CALENDAR_START, classify, loaded_facts
from starmart.plans.star import CLASSIFIED_SQL, build_star
from starmart.sources.store import TableStore

NEW_END = dt.date(2015, 12, 31)


def load_warehouse(extract: DataFrame, store: TableStore, start: dt.date = CALENDAR_START, end: dt.date = CALENDAR_END) -> None:
    """Publish the star of ``extract`` with a calendar from ``start`` to ``end``."""
    keyed, run = build_keyed(build_star(extract, start, end)), store.new_run()
    store.write(run, {
        "dim_customer": keyed.dim_customer, "dim_product": keyed.dim_product, "dim_location": keyed.dim_location,
        "dim_time": dim_time(extract.sparkSession, start, end), "fact_sales": keyed.fact_sales(),
    })


def extend_calendar(extract: DataFrame, store: TableStore, end: dt.date) -> int:
    """Add the days up to ``end`` to the published calendar, and the facts of ``extract`` that now load; return the number of days.

    Earlier facts keep their keys. Days and facts are published together, so
    a run that stops half way is repeated whole, and one that finds the days
    already there adds nothing.
    """
    spark = extract.sparkSession
    first, last = store.read("dim_time").agg(F.min("full_date"), F.max("full_date")).first()
    if last >= end:
        return 0
    late = (F.col("order_day") > last) | (F.col("ship_day") > last)
    new = with_keys(
        loaded_facts(classify(extract, first, end).where(late)),
        store.read("dim_customer"), store.read("dim_product"), store.read("dim_location"),
    )
    top = store.read("fact_sales").agg(F.max("sales_key")).first()[0] or 0
    store.write(store.new_run(), {
        "dim_time": dim_time(spark, last + dt.timedelta(days=1), end),
        "fact_sales": assign_keys(new, FACT_ORDER, "sales_key", offset=top).select(*FACT_COLUMNS),
    }, append=True)
    return (end - last).days


def sales_added_after(store: TableStore, old_end: dt.date) -> DataFrame:
    """Per order date with facts that a calendar ending at ``old_end`` would not hold: their number and sales, and the day's sales."""
    limit = old_end.year * 10000 + old_end.month * 100 + old_end.day
    added = F.greatest("order_date_key", "ship_date_key") > limit
    days = store.read("dim_time").select("full_date", date_key(F.col("full_date")).alias("order_date_key"))
    return store.read("fact_sales").groupBy("order_date_key").agg(
        F.count_if(added).alias("facts_added"), F.sum(F.when(added, F.col("sales"))).alias("sales_added"), F.sum("sales").alias("day_sales"),
    ).where("facts_added > 0").join(days, "order_date_key").select(
        F.col("full_date").alias("order_date"), "facts_added", "sales_added", "day_sales"
    ).orderBy("order_date")


CALENDAR_EXTENSION_SQL = "WITH " + CLASSIFIED_SQL.strip().replace("2014-12-31", "2015-12-31") + """
SELECT od AS order_date, count(*) FILTER (WHERE greatest(od, sd) > DATE '2014-12-31') AS facts_added,
       (sum(v_sales) FILTER (WHERE greatest(od, sd) > DATE '2014-12-31'))::DECIMAL(20,2) AS sales_added,
       sum(v_sales)::DECIMAL(20,2) AS day_sales
FROM classified WHERE outcome = 'loaded' GROUP BY od HAVING facts_added > 0
"""
