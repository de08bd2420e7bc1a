"""Load the extract one file at a time, resumable after a stop.

Files are applied in order of extracted_at, then file name. For each file:
its rows are classified as in the full refresh; the entity dimensions take
the file's ids (new ids get keys above the current largest, attributes of
known ids are recomputed by the dimension rules over every row seen so
far); its loaded rows are appended as facts and its unconvertible rows to
the quarantine; last, a ledger entry records the file. The ledger entry is
the commit point: a restart skips recorded files and redoes an unrecorded
one from scratch, overwriting whatever part of it was written, so each file
is applied wholly or not at all. Readers take facts only from recorded
files and dimensions from the recorded step.

Dimension state after step k lives in ``dims/step=k``. Every dimension
rule is a lowest-row pick (for customers, the first variant of an id), so
merging the previous state with new rows gives the rule's result over all
rows seen so far, in one map-side-combined aggregate. Several files can be
applied in one Spark pass: new ids are numbered by the first file that
brings them, then by natural key, exactly as one-at-a-time application
would number them, and the group's ledger entries are written together.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.utils import AnalysisException

from starmart.operators.keys import assign_keys
from starmart.functions.parsing import date_key
from starmart.plans.facts import quarantine_rows
from starmart.plans.load import classify, loaded_facts
from starmart.plans.star import CLASSIFIED_SQL, STAR_SQL, Star, exact_ratio_sql, with_attributes
from starmart.functions.numeric import percent, rounded
from starmart.schemas import STAGING_COLUMNS
from starmart.sources import feed
from starmart.sources.tables import literal_rows, materialize

LEDGER_SCHEMA = (
    "extract_file string, extracted_at timestamp_ntz, rows_read bigint, facts_added bigint, step int, "
    "max_customer_key bigint, max_product_key bigint, max_location_key bigint"
)

# Dimension name: (natural key, attributes in rule order, surrogate key).
DIMENSIONS = {
    "customer": (["customer_id"], ["customer_name", "segment"], "customer_key"),
    "product": (["product_id"], ["product_name", "category", "sub_category"], "product_key"),
    "location": (["city", "state", "country"], ["region", "market"], "location_key"),
}


def member_columns(name: str) -> list[Column]:
    """A customer, product or location row as ``dimension``, ``id`` and ``attributes``, which sort missing ones last."""
    keys, attributes, _ = DIMENSIONS[name]
    return [
        F.lit(name).alias("dimension"), F.array(*keys).alias("id"),
        F.array(*[F.struct(F.col(a).isNull().alias("missing"), F.col(a).alias("value")) for a in attributes]).alias("attributes"),
    ]


def member_variants(rows: DataFrame, first: str) -> DataFrame:
    """Each customer, product and location in ``rows`` once per set of attributes, with the lowest ``first`` among its rows.

    An id repeats the same attributes on most of its rows; they are dropped
    here by hash, so that picking the lowest sorts few.
    """
    found = [
        rows.where(F.col(keys[0]).isNotNull()).groupBy(*keys, *attributes).agg(F.min(first).alias(first)).select(*member_columns(name), first)
        for name, (keys, attributes, _) in DIMENSIONS.items()
    ]
    return reduce(DataFrame.unionByName, found)


class IncrementalLoad:
    def __init__(self, spark: SparkSession, target: str) -> None:
        self.spark = spark
        self.target = target.rstrip("/")

    def ledger(self) -> DataFrame:
        try:
            return self.spark.read.schema(LEDGER_SCHEMA).json(f"{self.target}/_ledger")
        except AnalysisException as e:
            if e.getCondition() != "PATH_NOT_FOUND":
                raise
            return literal_rows(self.spark, [], LEDGER_SCHEMA)

    def _dimension(self, name: str, step: int) -> DataFrame | None:
        if step == 0:
            return None
        return self.spark.read.parquet(f"{self.target}/dims/step={step}/{name}")

    def dimension(self, name: str) -> DataFrame | None:
        """A dimension as of the last recorded file."""
        last = self.ledger().agg(F.max("step")).first()[0] or 0
        return self._dimension(name, last)

    def facts(self) -> DataFrame:
        """Facts of recorded files only."""
        files = self.ledger().select("extract_file")
        return self.spark.read.parquet(f"{self.target}/facts").join(F.broadcast(files), "extract_file", "left_semi")

    def star(self) -> Star:
        """The loaded tables in the form that every report and measure reads."""
        return Star(
            classified=None, facts=self.facts(), customers=self.dimension("customer"), products=self.dimension("product"),
            locations=self.dimension("location"), customer_rows=self.dimension("customer"),
        )

    def _merge(self, step: int, rows: DataFrame, tops: dict[str, int]) -> tuple[dict[str, DataFrame], dict[str, int]]:
        """The dimensions and their largest keys after adding ``rows`` (tagged with ``_rank``, their file's order)."""
        pool = member_variants(rows, "_rank").withColumn("key", F.lit(None).cast("long"))
        if step:
            for name, (_, _, key) in DIMENSIONS.items():
                known = self._dimension(name, step)
                pool = pool.unionByName(known.select(*member_columns(name), F.lit(-1).alias("_rank"), F.col(key).alias("key")))
        # Lowest attributes per id, the key it already has and the first file that
        # brought it, in one aggregate over all dimensions; stored while new ids are numbered.
        merged = materialize(pool.groupBy("dimension", "id").agg(
            F.min("attributes").alias("attributes"), F.max("key").alias("key"), F.min("_rank").alias("_rank")
        ), "merged")
        new = merged.where("key is null")
        found = {r["dimension"]: r["n"] for r in new.groupBy("dimension").agg(F.count("*").alias("n")).collect()}
        # New ids are numbered file by file, each file's ids in natural-key order, dimension after dimension.
        natural = [F.get("id", F.lit(n)).asc_nulls_last() for n in range(max(len(keys) for keys, _, _ in DIMENSIONS.values()))]
        numbered, before, base = assign_keys(new.drop("key"), [F.col("dimension").asc(), F.col("_rank").asc(), *natural], "n"), 0, F.lit(None)
        for name in sorted(DIMENSIONS):
            base = F.when(F.col("dimension") == name, tops[name] - before).otherwise(base)
            before += found.get(name, 0)
        every = merged.where("key is not null").unionByName(numbered.withColumn("key", F.col("n") + base).drop("n"))
        stored = {}
        for name, (keys, attributes, key) in DIMENSIONS.items():
            path = f"{self.target}/dims/step={step + 1}/{name}"
            every.where(F.col("dimension") == name).select(
                *[F.col("id")[n].alias(c) for n, c in enumerate(keys)],
                *[F.col("attributes")[n]["value"].alias(c) for n, c in enumerate(attributes)], F.col("key").alias(key),
            ).write.mode("overwrite").parquet(path)
            stored[name] = self.spark.read.parquet(path)
        return stored, {name: tops[name] + found.get(name, 0) for name in DIMENSIONS}

    def apply_files(self, files: list[str], rows: DataFrame, step: int, tops: dict[str, int]) -> dict:
        """Apply ``files`` (in order) whose extract rows are ``rows``; nothing is recorded yet."""
        rank = F.array_position(F.array(*[F.lit(f) for f in files]), F.col("extract_file"))
        classified = materialize(classify(rows).withColumn("_rank", rank), "classified")
        merged, new_tops = self._merge(step, classified, tops)
        f = loaded_facts(classified, keep=["extract_file"])
        for name, (natural, _, key) in DIMENSIONS.items():
            f = f.join(merged[name].select(*natural, key), natural)
        f = f.withColumns({
            "order_date_key": date_key(F.col("order_date")),
            "ship_date_key": date_key(F.col("ship_date")),
        })
        # Replace only these files' partitions; recorded files stay untouched.
        f.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
            "extract_file"
        ).parquet(f"{self.target}/facts")
        quarantine_rows(classified).write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        ).partitionBy("extract_file").parquet(f"{self.target}/quarantine")
        counts = {
            r["extract_file"]: (r["read"], r["added"])
            for r in classified.groupBy("extract_file")
            .agg(F.count(F.lit(1)).alias("read"), F.count_if(F.col("outcome") == "loaded").alias("added"))
            .collect()  # one row per file of this step
        }
        return {"counts": counts, "tops": new_tops}

    def run(self, extract: DataFrame, files_per_step: int = 1, max_files: int | None = None) -> DataFrame:
        """Apply every unrecorded file in order and return the ledger.

        ``files_per_step`` files are applied per Spark pass and recorded
        together; the result equals applying them one at a time. At most
        ``max_files`` files are applied (all when None).
        """
        files = (
            extract.groupBy("extract_file").agg(F.max("extracted_at").alias("extracted_at"))
            .orderBy("extracted_at", "extract_file")
        )
        ledger = self.ledger()
        done = {r["extract_file"] for r in ledger.select("extract_file").collect()}
        last = ledger.orderBy(F.col("step").desc()).limit(1).collect()
        step = last[0]["step"] if last else 0
        tops = {
            "customer": last[0]["max_customer_key"] if last else 0,
            "product": last[0]["max_product_key"] if last else 0,
            "location": last[0]["max_location_key"] if last else 0,
        }
        # The file list is one row per delivered extract file.
        pending = [(r["extract_file"], r["extracted_at"]) for r in files.collect() if r["extract_file"] not in done]
        if max_files is not None:
            pending = pending[:max_files]
        for i in range(0, len(pending), files_per_step):
            group = pending[i : i + files_per_step]
            names = [g[0] for g in group]
            rows = extract.where(F.col("extract_file").isin(names))
            result = self.apply_files(names, rows, step, tops)
            step += 1
            tops = result["tops"]
            entries = self.spark.createDataFrame(
                [(name, at, *result["counts"].get(name, (0, 0)), step,
                  tops["customer"], tops["product"], tops["location"]) for name, at in group],
                LEDGER_SCHEMA,
            )
            # The commit point of the whole group.
            entries.coalesce(1).write.mode("append").json(f"{self.target}/_ledger")
        return self.ledger().select("extract_file", "extracted_at", "rows_read", "facts_added").orderBy(
            "extracted_at", "extract_file"
        )


FEED = "feed_received_"


def feed_deliveries(lines: DataFrame) -> DataFrame:
    """The readable lines of the daily feeds as extract rows, one delivery per month in which they arrived.

    Lines of a feed file may arrive long after its first ones, so files are
    never complete; what arrived in a past month is. A month counts as loaded
    once it is recorded: pass lines of months that are over.
    """
    staged = feed.staging_rows(feed.parse_lines(lines, [F.col("received_at").alias("extracted_at")]), ["extracted_at"])
    month = F.concat(F.lit(FEED), F.date_format("extracted_at", "yyyy-MM"))
    return staged.select(*STAGING_COLUMNS, month.alias("extract_file"), "extracted_at")


def append_feed(load: IncrementalLoad, extract: DataFrame, lines: DataFrame) -> Star:
    """Load ``extract``, then append the feed ``lines``; what is recorded as loaded is skipped. Returns the whole star."""
    every = 10_000  # deliveries in one pass
    load.run(extract, files_per_step=every)
    # Parsed once, for the list of deliveries and for their rows.
    load.run(materialize(feed_deliveries(lines), "feed-deliveries"), files_per_step=every)
    return load.star()


def sales_by_source(star: Star) -> DataFrame:
    """Per category: facts from the extract and from the feed, and sales, profit and margin over both."""
    fed = F.col("extract_file").startswith(FEED)
    return with_attributes(star, star.facts, ["category"]).groupBy("category").agg(
        F.count_if(~fed).alias("extract_facts"), F.count_if(fed).alias("feed_facts"), F.sum("sales").alias("total_sales"),
        F.sum("profit").alias("total_profit"), rounded(percent(F.sum("profit"), F.sum("sales")), 2).alias("profit_margin_pct"),
    ).orderBy("category")


# Reference SQL: one load of both sources together.
_FED = ", ".join(f"{feed.field_sql(c)} AS {c}" for c in STAGING_COLUMNS)
FEED_APPEND_SQL = feed.PARSED_LINES_SQL + f""", given AS (
  SELECT {", ".join(STAGING_COLUMNS)}, false AS fed FROM order_extract UNION ALL SELECT {_FED}, true FROM r WHERE reason IS NULL
), """ + STAR_SQL.strip().removeprefix("WITH ").replace("order_extract", "given").replace("AS order_date, sd", "AS order_date, fed, sd") + f"""
SELECT category, count(*) FILTER (WHERE NOT fed) AS extract_facts, count(*) FILTER (WHERE fed) AS feed_facts,
       sum(sales)::DECIMAL(20,2) AS total_sales, sum(profit)::DECIMAL(20,2) AS total_profit,
       ({exact_ratio_sql('sum(profit) * 100', 'sum(sales)', 2)})::DECIMAL(12,2) AS profit_margin_pct
FROM star GROUP BY category
"""

# Reference SQL (DuckDB dialect): what each extract file contributes.
INCREMENTAL_EXTRACT_LOAD_SQL = "WITH " + CLASSIFIED_SQL.strip() + """
SELECT extract_file, max(extracted_at) AS extracted_at, count(*)::BIGINT AS rows_read,
       count(*) FILTER (WHERE outcome = 'loaded')::BIGINT AS facts_added
FROM classified GROUP BY extract_file ORDER BY 2, 1
"""
