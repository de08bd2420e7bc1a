"""The sales fact with surrogate keys, and the views built on it.

Each loaded extract line becomes one fact (repeated lines stay repeated).
Natural keys are replaced by the dimensions' surrogate keys through joins
that Spark plans by the dimensions' bytes, dates become yyyyMMdd keys, and
``sales_key`` numbers the facts 1..n by order_id and then every other stored
column, ascending with NULLs last. Rows tied on all of them are identical,
so the numbering is repeatable.
"""

from __future__ import annotations

import threading
from dataclasses import dataclass

from pyspark.sql import DataFrame, functions as F

from starmart.functions.parsing import date_key
from starmart.operators.best_row import best_row
from starmart.operators.keys import assign_keys
from starmart.plans import dimensions as dims
from starmart.plans.star import CLASSIFIED_SQL, STAR_SQL, Star
from starmart.schemas import STAGING_COLUMNS

FACT_ORDER = [
    "order_id", "customer_key", "product_key", "location_key", "order_date_key", "ship_date_key",
    "sales", "quantity", "discount", "profit", "shipping_cost",
]

FACT_COLUMNS = [
    "sales_key", "customer_key", "product_key", "location_key", "order_date_key", "ship_date_key",
    "sales", "quantity", "discount", "profit", "shipping_cost", "order_id",
]


@dataclass
class KeyedStar:
    """Keyed dimensions and the numbered fact (with its natural ids kept)."""

    dim_customer: DataFrame
    dim_product: DataFrame
    dim_location: DataFrame
    facts: DataFrame  # FACT_COLUMNS plus customer_id, product_id, order_date

    def fact_sales(self) -> DataFrame:
        return self.facts.select(*FACT_COLUMNS)


def keyed_dimensions(star: Star) -> tuple[DataFrame, DataFrame, DataFrame]:
    """dim_customer, dim_product, dim_location with surrogate keys."""
    customers = assign_keys(
        star.customer_rows, ["customer_id", "customer_name", "segment"], "customer_key"
    ).select("customer_key", "customer_id", "customer_name", "segment")
    products = assign_keys(star.products, ["product_id"], "product_key").select(
        "product_key", "product_id", "product_name", "category", "sub_category"
    )
    locations = assign_keys(star.locations, ["city", "state", "country"], "location_key").select(
        "location_key", "city", "state", "country", "region", "market"
    )
    return customers, products, locations


def with_keys(facts: DataFrame, customers: DataFrame, products: DataFrame, locations: DataFrame) -> DataFrame:
    """Loaded rows with the surrogate keys of their dimensions and dates."""
    # One key per customer id: the first variant (the only one when ids are unique).
    f = facts.join(best_row(customers, ["customer_id"], ["customer_key"]), ["customer_id"])
    f = f.join(products.select("product_id", "product_key"), ["product_id"])
    f = f.join(locations.select("city", "state", "country", "location_key"), ["city", "state", "country"])
    return f.withColumns({
        "order_date_key": date_key(F.col("order_date")),
        "ship_date_key": date_key(F.col("ship_date")),
    })


def build_keyed(star: Star) -> KeyedStar:
    """Keyed dimensions and the numbered fact of ``star``."""
    customers, products, locations = keyed_dimensions(star)
    f = with_keys(star.facts, customers, products, locations)
    numbered = assign_keys(f, FACT_ORDER, "sales_key")
    return KeyedStar(
        dim_customer=customers,
        dim_product=products,
        dim_location=locations,
        facts=numbered.select(*FACT_COLUMNS, "customer_id", "product_id", "city", "order_date"),
    )


_LOCK = threading.Lock()


def keyed_for(star: Star) -> KeyedStar:
    """The keyed star of ``star``, built once and kept with it."""
    with _LOCK:
        if star.keyed is None:
            star.keyed = build_keyed(star)
        return star.keyed


def quarantine_rows(classified: DataFrame) -> DataFrame:
    """Classified rows set aside because a date or number does not convert, with the reason."""
    return classified.where(F.col("outcome") == "quarantined").select(*STAGING_COLUMNS, "extract_file", "reason")


def fact_quarantine(star: Star) -> DataFrame:
    """Extract rows set aside because a date or number does not convert."""
    return quarantine_rows(star.rejected)


def preview(df: DataFrame, order: list[str], n: int) -> DataFrame:
    """The first ``n`` rows of any table in ``order`` (ascending, NULLs last).

    ``orderBy`` next to ``limit`` plans a per-task top-n and a merge, never
    a sort of the whole table.
    """
    return df.orderBy(*[F.col(c).asc_nulls_last() for c in order]).limit(n)


def table_preview(keyed: KeyedStar, n: int = 5) -> DataFrame:
    """The ``n`` facts with the smallest sales_key."""
    return preview(keyed.fact_sales(), ["sales_key"], n)


def sales_detail(keyed: KeyedStar, n: int = 10) -> DataFrame:
    """The first ``n`` facts joined back to customer, product, location and date."""
    first = keyed.facts.orderBy("sales_key").limit(n)
    return (
        first.join(keyed.dim_customer.select("customer_key", "customer_name"), "customer_key")
        .join(keyed.dim_product.select("product_key", "product_name"), "product_key")
        .join(keyed.dim_location.select("location_key", F.col("city").alias("_city")), "location_key")
        .select(
            "sales_key", "customer_name", "product_name", F.col("_city").alias("city"),
            "order_date", "sales", "profit",
        )
        .orderBy("sales_key")
    )


def zero_value_sales(keyed: KeyedStar) -> DataFrame:
    """Facts with sales exactly zero, which the analysis flags as suspect."""
    return (
        keyed.facts.where(F.col("sales") == 0)
        .select("sales_key", "order_id", "customer_id", "product_id", "order_date", "sales", "profit")
        .orderBy("sales_key")
    )


def dimension_row_counts(star: Star) -> DataFrame:
    """Rows of each dimension, labelled in upper case."""
    spark = star.facts.sparkSession
    calendar = dims.dim_time(spark)
    parts = [
        ("DIM_CUSTOMER", star.customer_rows),
        ("DIM_PRODUCT", star.products),
        ("DIM_LOCATION", star.locations),
        ("DIM_TIME", calendar),
    ]
    out = None
    for name, df in parts:
        row = df.agg(F.count(F.lit(1)).cast("long").alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count"
        )
        out = row if out is None else out.unionByName(row)
    return out


def fact_row_count(star: Star) -> DataFrame:
    """Rows of the sales fact."""
    return star.facts.agg(F.count(F.lit(1)).cast("long").alias("row_count")).select(
        F.lit("FACT_SALES").alias("table_name"), "row_count"
    )


# Reference SQL (DuckDB dialect) for the keyed star, over ``star.STAR_SQL``.

KEYED_SQL = STAR_SQL + """
, dim_customer AS (
  SELECT row_number() OVER (ORDER BY customer_id, customer_name NULLS LAST, segment NULLS LAST)::BIGINT
           AS customer_key, customer_id, customer_name, segment
  FROM (SELECT DISTINCT customer_id, customer_name, segment FROM order_extract WHERE customer_id IS NOT NULL)
),
dim_product AS (
  SELECT row_number() OVER (ORDER BY product_id)::BIGINT AS product_key, product_id, product_name,
         category, sub_category FROM prod
),
dim_location AS (
  SELECT row_number() OVER (ORDER BY city, state NULLS LAST, country NULLS LAST)::BIGINT AS location_key,
         city, state, country, region, market FROM loc
),
keyed AS (
  SELECT ck.customer_key, p.product_key, l.location_key,
         strftime(f.order_date, '%Y%m%d')::INTEGER AS order_date_key,
         strftime(f.ship_date, '%Y%m%d')::INTEGER AS ship_date_key,
         f.sales, f.quantity, f.discount, f.profit, f.shipping_cost, f.order_id,
         f.customer_id, f.product_id, f.city, f.order_date
  FROM facts f
  JOIN (SELECT customer_id, min(customer_key) AS customer_key FROM dim_customer GROUP BY customer_id) ck
    ON f.customer_id = ck.customer_id
  JOIN dim_product p ON f.product_id = p.product_id
  JOIN dim_location l ON f.city = l.city AND f.state = l.state AND f.country = l.country
),
fact_sales AS (
  SELECT row_number() OVER (ORDER BY order_id NULLS LAST, customer_key, product_key, location_key,
                                     order_date_key, ship_date_key, sales NULLS LAST, quantity NULLS LAST,
                                     discount NULLS LAST, profit NULLS LAST, shipping_cost NULLS LAST)::BIGINT
           AS sales_key, *
  FROM keyed
)
"""

_FACT_COLUMNS_SQL = ", ".join(FACT_COLUMNS)

DIM_CUSTOMER_SQL = KEYED_SQL + "SELECT * FROM dim_customer ORDER BY customer_key"
DIM_PRODUCT_SQL = KEYED_SQL + "SELECT * FROM dim_product ORDER BY product_key"
DIM_LOCATION_SQL = KEYED_SQL + "SELECT * FROM dim_location ORDER BY location_key"
FACT_SALES_SQL = KEYED_SQL + f"SELECT {_FACT_COLUMNS_SQL} FROM fact_sales ORDER BY sales_key"
TABLE_PREVIEW_SQL = KEYED_SQL + f"SELECT {_FACT_COLUMNS_SQL} FROM fact_sales ORDER BY sales_key LIMIT 5"
SALES_DETAIL_SQL = KEYED_SQL + """
SELECT f.sales_key, c.customer_name, p.product_name, l.city, f.order_date, f.sales, f.profit
FROM (SELECT * FROM fact_sales ORDER BY sales_key LIMIT 10) f
JOIN dim_customer c ON c.customer_key = f.customer_key
JOIN dim_product p ON p.product_key = f.product_key
JOIN dim_location l ON l.location_key = f.location_key
ORDER BY f.sales_key
"""
ZERO_VALUE_SALES_SQL = KEYED_SQL + """
SELECT sales_key, order_id, customer_id, product_id, order_date, sales, profit
FROM fact_sales WHERE sales = 0 ORDER BY sales_key
"""
FACT_ROW_COUNT_SQL = STAR_SQL + "SELECT 'FACT_SALES' AS table_name, count(*)::BIGINT AS row_count FROM facts"
DIMENSION_ROW_COUNTS_SQL = STAR_SQL + """
SELECT 'DIM_CUSTOMER' AS table_name, (SELECT count(*) FROM (SELECT DISTINCT customer_id, customer_name, segment
       FROM order_extract WHERE customer_id IS NOT NULL))::BIGINT AS row_count
UNION ALL SELECT 'DIM_PRODUCT', (SELECT count(*) FROM prod)::BIGINT
UNION ALL SELECT 'DIM_LOCATION', (SELECT count(*) FROM loc)::BIGINT
UNION ALL SELECT 'DIM_TIME', (DATE '2014-12-31' - DATE '2011-01-01' + 1)::BIGINT
"""
FACT_QUARANTINE_SQL = "WITH " + CLASSIFIED_SQL.strip() + f"""
SELECT {", ".join(STAGING_COLUMNS)}, extract_file,
       CASE WHEN od IS NULL OR sd IS NULL THEN 'bad_date' ELSE 'bad_number' END AS reason
FROM classified WHERE outcome = 'quarantined'
"""
