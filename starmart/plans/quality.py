"""Data-quality jobs: the checks a load must pass before publishing.

Counting checks run as one aggregate over the extract (``count_if`` per
rule, then ``stack`` to one row per rule), so adding a rule adds a column,
not a scan. Key checks group candidate rows by their natural key with
map-side combining; the foreign-key check collapses facts to one row per
key before the anti-join, so a hot key costs one row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from starmart.plans.facts import KeyedStar
from starmart.plans.load import bad_date, bad_number
from starmart.plans import dimensions as dims
from starmart.schemas import MEASURE_TYPES, TEXT_LIMITS

NOT_NULL_COLUMNS = ["customer_id", "product_id", "city", "state", "country", "order_date", "ship_date"]


def _counts_per_rule(df: DataFrame, rules: dict[str, Column], label: str, value: str) -> DataFrame:
    """One row per rule: its name and the number of rows breaking it, zero included."""
    agg = df.agg(*[F.count_if(cond).alias(f"_{i}") for i, cond in enumerate(rules.values())])
    pairs = ", ".join(f"'{name}', `_{i}`" for i, name in enumerate(rules))
    return agg.selectExpr(f"stack({len(rules)}, {pairs}) AS ({label}, {value})").withColumn(
        value, F.col(value).cast("long")
    )


def check_not_null(extract: DataFrame) -> DataFrame:
    """Missing values in the columns the fact load needs, one pass."""
    rules = {c: F.col(c).isNull() for c in NOT_NULL_COLUMNS}
    return _counts_per_rule(extract, rules, "column_name", "violations")


def check_column_limits(extract: DataFrame) -> DataFrame:
    """Values that would not fit their warehouse column; NULLs never violate."""
    rules: dict[str, Column] = {}
    for c, limit in TEXT_LIMITS.items():
        rules[c] = F.coalesce(F.octet_length(F.col(c)) > limit, F.lit(False))
    for c, (p, s) in MEASURE_TYPES.items():
        rules[c] = bad_number(F.col(c), p, s)
    for c in ["order_date", "ship_date"]:
        rules[c] = bad_date(F.col(c))
    return _counts_per_rule(extract, rules, "column_name", "violations")


def check_unique(extract: DataFrame) -> DataFrame:
    """Natural keys held by two or more candidate dimension rows."""
    customers = dims.customer_rows(extract)
    products = (
        extract.where(F.col("product_id").isNotNull())
        .select("product_id", "product_name", "category", "sub_category")
        .distinct()
    )
    locations = (
        extract.where(F.col("city").isNotNull())
        .select("city", "state", "country", "region", "market")
        .distinct()
    )
    loc_key = F.concat_ws(
        "|", *[F.coalesce(F.col(c), F.lit("")) for c in ["city", "state", "country"]]
    )
    parts = [
        ("dim_customer", customers.select(F.col("customer_id").alias("natural_key"))),
        ("dim_product", products.select(F.col("product_id").alias("natural_key"))),
        # Group on the columns themselves (NULLs equal), then label.
        ("dim_location", locations.groupBy("city", "state", "country").count().select(
            loc_key.alias("natural_key"), "count")),
    ]
    out = None
    for name, df in parts:
        counted = df if "count" in df.columns else df.groupBy("natural_key").count()
        part = counted.where(F.col("count") > 1).select(
            F.lit(name).alias("table_name"), "natural_key", F.col("count").cast("long").alias("occurrences")
        )
        out = part if out is None else out.unionByName(part)
    return out


def duplicate_products(extract: DataFrame, n: int = 5) -> DataFrame:
    """Product ids on more than one extract line, with their name and category variation."""
    return (
        extract.where(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(
            F.count(F.lit(1)).alias("cnt"),
            F.count_distinct("product_name").alias("name_variations"),
            F.count_distinct("category").alias("cat_variations"),
        )
        .where(F.col("cnt") > 1)
        .orderBy("product_id")
        .limit(n)
    )


def check_foreign_keys(keyed: KeyedStar, calendar: DataFrame) -> DataFrame:
    """Fact rows whose dimension keys are NULL or absent from their dimension."""
    checks = [
        ("customer_key", keyed.dim_customer.select("customer_key")),
        ("product_key", keyed.dim_product.select("product_key")),
        ("location_key", keyed.dim_location.select("location_key")),
        ("order_date_key", calendar.select(F.col("date_key").alias("order_date_key"))),
        ("ship_date_key", calendar.select(F.col("date_key").alias("ship_date_key"))),
    ]
    facts = keyed.fact_sales()
    out = None
    for key, dim in checks:
        per_key = facts.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
        orphans = per_key.join(dim.distinct(), key, "left_anti").agg(
            F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("orphans")
        )
        part = orphans.select(F.lit(key).alias("constraint"), "orphans")
        out = part if out is None else out.unionByName(part)
    return out



# Reference SQL (DuckDB dialect) for the checks over the raw extract.

CHECK_NOT_NULL_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL)::BIGINT AS violations FROM order_extract"
    for c in NOT_NULL_COLUMNS
)

_NUM = r"'-?([0-9]+\.?[0-9]*|\.[0-9]+)'"
_MDY = r"'[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}'"
_LIMIT_RULES = (
    [(c, f"strlen({c}) > {n}") for c, n in TEXT_LIMITS.items()]
    + [
        (c, f"{c} IS NOT NULL AND (NOT regexp_full_match({c}, {_NUM}) OR TRY_CAST({c} AS DECIMAL({p},{s})) IS NULL)")
        for c, (p, s) in MEASURE_TYPES.items()
    ]
    + [
        (c, f"{c} IS NOT NULL AND (NOT regexp_full_match({c}, {_MDY}) OR try_strptime({c}, '%m/%d/%Y') IS NULL)")
        for c in ["order_date", "ship_date"]
    ]
)
CHECK_COLUMN_LIMITS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {rule})::BIGINT AS violations FROM order_extract"
    for c, rule in _LIMIT_RULES
)

CHECK_UNIQUE_SQL = """
SELECT 'dim_customer' AS table_name, customer_id AS natural_key, count(*)::BIGINT AS occurrences
FROM (SELECT DISTINCT customer_id, customer_name, segment FROM order_extract WHERE customer_id IS NOT NULL)
GROUP BY customer_id HAVING count(*) > 1
UNION ALL
SELECT 'dim_product', product_id, count(*)::BIGINT
FROM (SELECT DISTINCT product_id, product_name, category, sub_category FROM order_extract WHERE product_id IS NOT NULL)
GROUP BY product_id HAVING count(*) > 1
UNION ALL
SELECT 'dim_location', concat_ws('|', coalesce(city, ''), coalesce(state, ''), coalesce(country, '')), count(*)::BIGINT
FROM (SELECT DISTINCT city, state, country, region, market FROM order_extract WHERE city IS NOT NULL)
GROUP BY city, state, country HAVING count(*) > 1
"""

DUPLICATE_PRODUCTS_SQL = """
SELECT product_id, count(*)::BIGINT AS cnt, count(DISTINCT product_name)::BIGINT AS name_variations,
       count(DISTINCT category)::BIGINT AS cat_variations
FROM order_extract WHERE product_id IS NOT NULL
GROUP BY product_id HAVING count(*) > 1
ORDER BY product_id LIMIT 5
"""

CHECK_FOREIGN_KEYS_SQL = """
SELECT 'customer_key' AS constraint, 0::BIGINT AS orphans
UNION ALL SELECT 'product_key', 0::BIGINT
UNION ALL SELECT 'location_key', 0::BIGINT
UNION ALL SELECT 'order_date_key', 0::BIGINT
UNION ALL SELECT 'ship_date_key', 0::BIGINT
"""
