"""The materialized star that every report and measure reads.

``build_star`` classifies the extract once, builds the entity dimensions
from all of its rows, and keeps the loaded facts with their natural keys,
typed measures and order and ship dates. All are written once as Parquet to
the shared folder, so reports scan only the columns they need instead of
re-parsing text, the way a warehouse serves queries from its stored tables.

Reports ask ``totals`` for additive base aggregates grouped by dimension
attributes or order-date periods. Joining by natural key is equivalent to
joining by surrogate key (each key maps 1:1 to its natural key), so reports
need no surrogate numbering. Calendar attributes are pure functions of the
order date, so the calendar join is folded into date expressions.

Plan shape: facts join the needed dimensions and flow into a map-side
combined aggregate. Spark picks each join by the dimension's bytes: small ones
are broadcast, for others it splits the partitions of hot keys at run time.
"""

from __future__ import annotations

import datetime as dt
import threading
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from starmart.functions.parsing import month_label
from starmart.plans import dimensions as dims
from starmart.plans.load import CALENDAR_END, CALENDAR_START, classify, loaded_facts
from starmart.schemas import STAGING_COLUMNS
from starmart.session import full_path
from starmart.sources.extract import read_table, table_state
from starmart.sources.tables import materialize

# Columns each dimension contributes, and the natural key it joins on.
DIMENSION_ATTRIBUTES = {
    "product": (["product_id"], ["product_name", "category", "sub_category"]),
    "customer": (["customer_id"], ["customer_name", "segment"]),
    "location": (["city", "state", "country"], ["region", "market"]),
}

# Order-date attributes, computed from the date instead of joining the calendar.
DATE_ATTRIBUTES = {
    "year": lambda d: F.year(d),
    "quarter": lambda d: F.quarter(d),
    "month_num": lambda d: F.month(d),
    "month": lambda d: month_label(d),
    "month_start": lambda d: F.trunc(d, "month"),
    "month_name": lambda d: F.date_format(d, "MMMM"),
    "order_date": lambda d: d,
}

# Additive base aggregates, and how partial values combine.
BASE_AGGREGATES = {
    "S": (lambda: F.sum("sales"), F.sum),
    "P": (lambda: F.sum("profit"), F.sum),
    "Q": (lambda: F.sum("quantity"), F.sum),
    "SH": (lambda: F.sum("shipping_cost"), F.sum),
    "D": (lambda: F.sum("discount"), F.sum),
    "N": (lambda: F.count(F.lit(1)), F.sum),
    "NS": (lambda: F.count("sales"), F.sum),
    "NP": (lambda: F.count("profit"), F.sum),
    "MIN_SALE": (lambda: F.min("sales"), F.min),
    "MAX_SALE": (lambda: F.max("sales"), F.max),
    "ND": (lambda: F.count_if(F.col("discount") > 0), F.sum),
}

# Types of the rolled-up aggregates (sums widen by 10 digits, as Spark's sum does).
BASE_TYPES = {
    "S": "decimal(20,2)", "P": "decimal(20,2)", "Q": "decimal(28,4)", "SH": "decimal(20,2)",
    "D": "decimal(15,4)", "N": "bigint", "NS": "bigint", "NP": "bigint",
    "MIN_SALE": "decimal(10,2)", "MAX_SALE": "decimal(10,2)", "ND": "bigint",
}


@dataclass
class Star:
    """Loaded facts and entity dimensions, materialized."""

    classified: DataFrame | None  # every extract row with typed fields and outcome (lazy)
    facts: DataFrame  # loaded facts with dimension keys, measures, order and ship dates
    customers: DataFrame  # one row per customer key
    products: DataFrame  # one row per product key
    locations: DataFrame  # one row per location key
    customer_rows: DataFrame  # every distinct customer variant
    # Columns facts and each dimension join on; natural keys unless the star is keyed.
    keys: dict[str, list[str]] | None = None
    # The fact column identifying a customer, for distinct counts.
    customer_column: str = "customer_id"
    # First and last day of the calendar, which reports per period cover in full.
    calendar: tuple[dt.date, dt.date] = (CALENDAR_START, CALENDAR_END)
    stored: bool = False  # whether ``classified`` is a stored table

    def __post_init__(self) -> None:
        self.keyed = None  # the star with surrogate keys, once it has been built
        self._rejected: DataFrame | None = None
        self._rejected_lock = threading.Lock()
        if self.keys is None:
            self.keys = {name: natural for name, (natural, _) in DIMENSION_ATTRIBUTES.items()}

    @property
    def rejected(self) -> DataFrame:
        """Extract rows that did not load: staging text, extract_file, outcome, reason.

        Written once, on first use, so report-only work never pays for it
        and every outcome report after the first reads the stored rows.
        """
        if self.classified is None:
            raise ValueError("this star was not built from an extract")
        with self._rejected_lock:
            if self._rejected is None:
                rows = self.classified.where(F.col("outcome") != "loaded").select(*STAGING_COLUMNS, "extract_file", "outcome", "reason")
                self._rejected = rows if self.stored else materialize(rows, "rejected")
            return self._rejected

    def outcomes(self) -> DataFrame:
        """extract_file and outcome of every extract row."""
        loaded = self.facts.select("extract_file", F.lit("loaded").alias("outcome"))
        return loaded.unionByName(self.rejected.select("extract_file", "outcome"))

    def dimension(self, name: str) -> DataFrame:
        return {"product": self.products, "customer": self.customers, "location": self.locations}[name]


def build_star(
    extract: DataFrame, start: dt.date = CALENDAR_START, end: dt.date = CALENDAR_END, all_rows: bool = False
) -> Star:
    """Classify ``extract`` by the calendar bounds and materialize its loaded facts and its dimensions.

    The rows that did not load are stored later, on first use (see
    ``Star.rejected``). Work that needs them anyway passes ``all_rows``: every
    row is then parsed once and stored by outcome, and the rest reads from there.
    """
    classified = classify(extract, start, end)
    if all_rows:
        extract = classified = materialize(classified, "classified", partition_by="outcome")
    facts = loaded_facts(classified, keep=["extract_file"])
    if not all_rows:
        facts = materialize(facts, "facts")
    customer_rows = materialize(dims.customer_rows(extract), "customer_rows")
    return Star(
        classified=classified,
        facts=facts,
        customers=materialize(dims.customer_lookup(customer_rows), "customers"),
        products=materialize(dims.product_rows(extract), "products"),
        locations=materialize(dims.location_rows(extract), "locations"),
        customer_rows=customer_rows,
        calendar=(start, end),
        stored=all_rows,
    )


_STARS: dict[tuple, tuple[tuple, Star]] = {}
_LOCK = threading.Lock()


def star_for(spark: SparkSession, data_dir: str) -> Star:
    """The star of ``order_extract`` in ``data_dir``, built once per session and state of the table's files."""
    key = (spark.sparkContext.applicationId, full_path(data_dir))
    state = table_state(spark, data_dir, "order_extract")
    with _LOCK:
        if key not in _STARS or _STARS[key][0] != state:
            _STARS[key] = state, build_star(read_table(spark, data_dir, "order_extract"))
        return _STARS[key][1]


def star_from_store(store) -> Star:
    """The star as published by a refresh, joined on surrogate keys.

    Reports then read the stored Parquet tables instead of the extract, and
    their joins and shuffles carry 8-byte integer keys instead of text.
    Order and ship dates come back from the yyyyMMdd keys arithmetically.
    """
    def day(key: str) -> Column:
        k = F.col(key)
        return F.make_date((k / 10000).cast("int"), (k / 100 % 100).cast("int"), (k % 100).cast("int"))

    customers = store.read("dim_customer").drop("load_date")
    return Star(
        classified=None,
        facts=store.read("fact_sales").drop("load_date").withColumns(
            {"order_date": day("order_date_key"), "ship_date": day("ship_date_key")}
        ),
        customers=customers,
        products=store.read("dim_product").drop("load_date"),
        locations=store.read("dim_location").drop("load_date"),
        customer_rows=customers,
        keys={"product": ["product_key"], "customer": ["customer_key"], "location": ["location_key"]},
        customer_column="customer_key",
        calendar=tuple(store.read("dim_time").agg(F.min("full_date"), F.max("full_date")).first()),
    )


def _needed_dimensions(by: list[str]) -> list[str]:
    need = []
    for name, (_, attrs) in DIMENSION_ATTRIBUTES.items():
        if any(c in attrs for c in by):
            need.append(name)
    return need


def _date_columns(by: list[str]) -> dict[str, Column]:
    return {c: DATE_ATTRIBUTES[c](F.col("order_date")) for c in by if c in DATE_ATTRIBUTES}


def with_attributes(star: Star, facts: DataFrame, by: list[str]) -> DataFrame:
    """``facts`` with the dimension and date attributes named in ``by``."""
    out = facts
    for name in _needed_dimensions(by):
        keys, attrs = star.keys[name], DIMENSION_ATTRIBUTES[name][1]
        wanted = [c for c in attrs if c in by]
        out = out.join(star.dimension(name).select(*keys, *wanted), keys)
    dates = _date_columns(by)
    return out.withColumns(dates) if dates else out


def totals(
    star: Star,
    by: list[str],
    customers: bool = False,
    where: dict[str, Column] | None = None,
) -> DataFrame:
    """Base aggregates of the facts grouped by ``by``, under the filters ``where``.

    ``by`` may name dimension attributes and order-date attributes (see
    ``DIMENSION_ATTRIBUTES`` and ``DATE_ATTRIBUTES``). ``where`` maps such
    attributes to predicates over them; facts failing any are left out. The
    result has the ``by`` columns and S, P, Q, SH, D (sums of sales, profit,
    quantity, shipping cost, discount), N (rows), NS and NP (non-NULL sales
    and profit), MIN_SALE, MAX_SALE, and with ``customers`` also C, the
    number of distinct customer ids.
    """
    by = list(by)
    where = dict(where or {})
    attrs = list(dict.fromkeys([*by, *where]))
    extra = [star.customer_column] if customers else []
    grain = with_attributes(star, star.facts, attrs)
    for cond in where.values():
        grain = grain.where(cond)
    part = grain.groupBy(*by, *extra).agg(*[f().alias(k) for k, (f, _) in BASE_AGGREGATES.items()])
    rolled = [g(k).cast(BASE_TYPES[k]).alias(k) for k, (_, g) in BASE_AGGREGATES.items()]
    if customers:
        rolled.append(F.count(star.customer_column).alias("C"))
        return part.groupBy(*by).agg(*rolled)
    return part.select(*by, *[F.col(k).cast(BASE_TYPES[k]).alias(k) for k in BASE_AGGREGATES])


# Reference SQL (DuckDB dialect) for the loaded facts joined to their
# dimensions, the common prefix of every report's reference query. It states
# the load rules plainly; tests compare the Spark jobs against it.
def exact_ratio_sql(num: str, den: str, places: int, scale: int = 2) -> str:
    """SQL for num / den rounded half away from zero, exactly, in integer arithmetic.

    Both operands have at most ``scale`` decimal places, so both scale by
    10^scale to whole numbers with the same quotient. NULL on a zero or NULL
    divisor.
    """
    n = f"(({num}) * {10 ** scale})::HUGEINT"
    d = f"(({den}) * {10 ** scale})::HUGEINT"
    q = f"sign({n}) * sign({d}) * ((2 * abs({n}) * {10 ** places} + abs({d})) // (2 * abs({d})))"
    return f"(CASE WHEN {d} = 0 THEN NULL ELSE ({q})::DECIMAL(38,0) / {10 ** places} END)"


_NUM = r"'-?([0-9]+\.?[0-9]*|\.[0-9]+)'"
_MDY = r"'[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}'"


def _num_sql(c: str, p: int, s: int) -> str:
    return f"CASE WHEN regexp_full_match({c}, {_NUM}) THEN TRY_CAST({c} AS DECIMAL({p},{s})) END AS v_{c}"


def _date_sql(c: str, alias: str) -> str:
    return f"CASE WHEN regexp_full_match({c}, {_MDY}) THEN try_strptime({c}, '%m/%d/%Y')::DATE END AS {alias}"


CLASSIFIED_SQL = f"""
typed AS (
  SELECT *,
    {_date_sql('order_date', 'od')},
    {_date_sql('ship_date', 'sd')},
    {_num_sql('sales', 10, 2)},
    {_num_sql('profit', 10, 2)},
    {_num_sql('shipping_cost', 10, 2)},
    {_num_sql('quantity', 18, 4)},
    {_num_sql('discount', 5, 4)}
  FROM order_extract
),
classified AS (
  SELECT *,
    CASE
      WHEN customer_id IS NULL OR product_id IS NULL OR city IS NULL
           OR order_date IS NULL OR ship_date IS NULL THEN 'missing_required'
      WHEN od IS NULL OR sd IS NULL
           OR (sales IS NOT NULL AND v_sales IS NULL) OR (profit IS NOT NULL AND v_profit IS NULL)
           OR (shipping_cost IS NOT NULL AND v_shipping_cost IS NULL)
           OR (quantity IS NOT NULL AND v_quantity IS NULL)
           OR (discount IS NOT NULL AND v_discount IS NULL) THEN 'quarantined'
      WHEN od < DATE '2011-01-01' OR od > DATE '2014-12-31'
           OR sd < DATE '2011-01-01' OR sd > DATE '2014-12-31' THEN 'outside_calendar'
      WHEN state IS NULL OR country IS NULL THEN 'no_location'
      ELSE 'loaded'
    END AS outcome
  FROM typed
)"""

STAR_SQL = f"""WITH {CLASSIFIED_SQL.strip()},
facts AS (
  SELECT customer_id, product_id, city, state, country, order_id,
         od AS order_date, sd AS ship_date, v_sales AS sales, v_quantity AS quantity,
         v_discount AS discount, v_profit AS profit, v_shipping_cost AS shipping_cost
  FROM classified WHERE outcome = 'loaded'
),
cust AS (
  SELECT customer_id, customer_name, segment FROM (
    SELECT customer_id, customer_name, segment,
           row_number() OVER (PARTITION BY customer_id
                              ORDER BY customer_name ASC NULLS LAST, segment ASC NULLS LAST) AS rn
    FROM (SELECT DISTINCT customer_id, customer_name, segment FROM order_extract
          WHERE customer_id IS NOT NULL)
  ) WHERE rn = 1
),
prod AS (
  SELECT product_id, product_name, category, sub_category FROM (
    SELECT product_id, product_name, category, sub_category,
           row_number() OVER (PARTITION BY product_id
                              ORDER BY product_name ASC NULLS LAST, category ASC NULLS LAST,
                                       sub_category ASC NULLS LAST) AS rn
    FROM order_extract WHERE product_id IS NOT NULL
  ) WHERE rn = 1
),
loc AS (
  SELECT city, state, country, region, market FROM (
    SELECT city, state, country, region, market,
           row_number() OVER (PARTITION BY city, state, country
                              ORDER BY region ASC NULLS LAST, market ASC NULLS LAST) AS rn
    FROM order_extract WHERE city IS NOT NULL
  ) WHERE rn = 1
),
star AS (
  SELECT f.*, p.product_name, p.category, p.sub_category, c.customer_name, c.segment,
         l.region, l.market,
         year(f.order_date)::INTEGER AS year, quarter(f.order_date)::INTEGER AS quarter,
         month(f.order_date)::INTEGER AS month_num, strftime(f.order_date, '%Y-%m') AS month,
         strftime(f.order_date, '%B') AS month_name
  FROM facts f
  JOIN prod p ON f.product_id = p.product_id
  JOIN cust c ON f.customer_id = c.customer_id
  JOIN loc l ON f.city = l.city AND f.state = l.state AND f.country = l.country
)
"""
