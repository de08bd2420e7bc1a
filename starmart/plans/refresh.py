"""Full warehouse refresh: rebuild the star from the extract and publish it.

Steps:

1. classify every extract row once, store the rows by outcome and build the
   dimensions and the keyed fact from them;
2. write dim_customer, dim_product, dim_location, fact_sales and the
   quarantine table (rows whose dates or numbers do not convert, with the
   reason) into this run's own folders, stamping every row with one
   load_date for the run; keep the calendar, building it once if missing
   or declared empty;
3. validate the written tables: no customer id with two (name, segment)
   variants, unique surrogate and natural keys, required columns filled,
   every fact key resolvable;
4. publish all tables in one manifest entry.

Any failure raises before step 4, so readers keep the previous tables.
The result is the number of extract rows per load outcome.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import StructType

from starmart.plans import dimensions as dims
from starmart.plans.facts import KeyedStar, build_keyed, fact_quarantine
from starmart.plans.load import outcome_counts
from starmart.plans.quality import check_foreign_keys
from starmart.plans.star import CLASSIFIED_SQL, Star, build_star
from starmart.schemas import (
    DIM_CUSTOMER_SCHEMA,
    DIM_LOCATION_SCHEMA,
    DIM_PRODUCT_SCHEMA,
    DIM_TIME_SCHEMA,
    FACT_SALES_SCHEMA,
    LOAD_DATE,
)
from starmart.sources.store import TableStore


# The published star: every table ends with the run's load_date.
STAR_SCHEMAS = {
    name: StructType([*schema.fields, LOAD_DATE])
    for name, schema in [
        ("dim_customer", DIM_CUSTOMER_SCHEMA),
        ("dim_product", DIM_PRODUCT_SCHEMA),
        ("dim_location", DIM_LOCATION_SCHEMA),
        ("dim_time", DIM_TIME_SCHEMA),
        ("fact_sales", FACT_SALES_SCHEMA),
    ]
}


def create_warehouse(store: TableStore) -> None:
    """Declare the empty star (four dimensions and the fact) in ``store``."""
    store.create(STAR_SCHEMAS)


def reset_warehouse(store: TableStore) -> None:
    """Unpublish the fact, then the dimensions; staging and files stay."""
    store.drop(["fact_sales"])
    store.drop(["dim_customer", "dim_product", "dim_location", "dim_time", "fact_quarantine"])


class RefreshFailed(RuntimeError):
    """The new star failed validation; nothing was published."""


def _duplicates(df: DataFrame, keys: list[str]) -> int:
    return df.groupBy(*keys).count().where(F.col("count") > 1).limit(1).count()


def _nulls(df: DataFrame, cols: list[str]) -> int:
    cond = F.lit(False)
    for c in cols:
        cond = cond | F.col(c).isNull()
    return df.agg(F.count_if(cond)).first()[0]


def validate(keyed: KeyedStar, calendar: DataFrame) -> list[str]:
    """Problems that forbid publishing ``keyed``; empty when it may be published."""
    problems = []
    if _duplicates(keyed.dim_customer, ["customer_id"]):
        problems.append("a customer_id has more than one (customer_name, segment)")
    for name, df, keys in [
        ("dim_customer", keyed.dim_customer, ["customer_key"]),
        ("dim_product", keyed.dim_product, ["product_key"]),
        ("dim_product", keyed.dim_product, ["product_id"]),
        ("dim_location", keyed.dim_location, ["location_key"]),
        ("dim_location", keyed.dim_location, ["city", "state", "country"]),
        ("fact_sales", keyed.facts, ["sales_key"]),
    ]:
        if _duplicates(df, keys):
            problems.append(f"{name}: {', '.join(keys)} not unique")
    for name, df, cols in [
        ("dim_customer", keyed.dim_customer, ["customer_key", "customer_id"]),
        ("dim_product", keyed.dim_product, ["product_key", "product_id"]),
        ("dim_location", keyed.dim_location, ["location_key"]),
        ("fact_sales", keyed.facts, ["sales_key", "customer_key", "product_key", "location_key",
                                     "order_date_key", "ship_date_key"]),
    ]:
        if _nulls(df, cols):
            problems.append(f"{name}: required column missing")
    orphans = check_foreign_keys(keyed, calendar).where(F.col("orphans") > 0)
    for r in orphans.collect():  # at most five rows
        problems.append(f"fact_sales: {r['orphans']} rows with unresolved {r['constraint']}")
    return problems


def refresh_warehouse(
    extract: DataFrame,
    store: TableStore,
    load_date: dt.datetime | None = None,
    star: Star | None = None,
    keyed: KeyedStar | None = None,
) -> DataFrame:
    """Rebuild and publish the star from ``extract``; return row counts per outcome.

    ``star`` and ``keyed`` may pass a star already built from this extract
    in the session, so the build is not repeated.
    """
    spark = extract.sparkSession
    stamp = F.lit(load_date or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)).cast("timestamp")
    run = store.new_run()
    star = star or build_star(extract, all_rows=True)
    keyed = keyed or build_keyed(star)
    current = store.current()
    calendar = store.read("dim_time") if "dim_time" in current else None
    tables: dict[str, str] = {}
    if calendar is None or calendar.limit(1).count() == 0:
        path = store.run_path(run, "dim_time")
        dims.dim_time(spark).withColumn("load_date", stamp).write.parquet(path)
        tables["dim_time"] = path
        calendar = spark.read.parquet(path)
    outputs = {
        "dim_customer": keyed.dim_customer,
        "dim_product": keyed.dim_product,
        "dim_location": keyed.dim_location,
        "fact_sales": keyed.fact_sales(),
        "fact_quarantine": fact_quarantine(star),
    }
    for name, df in outputs.items():
        path = store.run_path(run, name)
        df.withColumn("load_date", stamp).write.parquet(path)
        tables[name] = path
    # What was written is what is checked; until it is published, nobody reads it.
    dim_customer, dim_product, dim_location, written = (
        spark.read.parquet(tables[name]) for name in ("dim_customer", "dim_product", "dim_location", "fact_sales")
    )
    problems = validate(KeyedStar(dim_customer, dim_product, dim_location, written), calendar)
    if problems:
        raise RefreshFailed("; ".join(problems))
    store.publish(run, tables)
    return outcome_counts(star.outcomes())


# Reference SQL (DuckDB dialect): the load outcome of every extract row.
WAREHOUSE_REFRESH_SQL = "WITH " + CLASSIFIED_SQL.strip() + """,
names AS (SELECT * FROM (VALUES ('missing_required', 0), ('quarantined', 1), ('outside_calendar', 2),
                                ('no_location', 3), ('loaded', 4)) v(outcome, ord))
SELECT n.outcome, count(c.outcome)::BIGINT AS row_count
FROM names n LEFT JOIN classified c ON c.outcome = n.outcome
GROUP BY n.outcome, n.ord ORDER BY n.ord
"""

LOAD_OUTCOMES_BY_FILE_SQL = "WITH " + CLASSIFIED_SQL.strip() + """
SELECT extract_file, count(*)::BIGINT AS rows_read,
       count(*) FILTER (WHERE outcome = 'missing_required')::BIGINT AS missing_required,
       count(*) FILTER (WHERE outcome = 'quarantined')::BIGINT AS quarantined,
       count(*) FILTER (WHERE outcome = 'outside_calendar')::BIGINT AS outside_calendar,
       count(*) FILTER (WHERE outcome = 'no_location')::BIGINT AS no_location,
       count(*) FILTER (WHERE outcome = 'loaded')::BIGINT AS loaded
FROM classified GROUP BY extract_file ORDER BY extract_file
"""
