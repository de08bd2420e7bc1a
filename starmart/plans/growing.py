"""A warehouse that grows with every delivery and loads each delivered line once.

Facts are only ever appended and keep their ``sales_key``; they are stored by
order month, so a report over a range of months reads no others. Members of the
customer, product and location dimensions are stored as a base and changes: a
load writes only members that are new or whose attributes change, readers take
the latest state of each, and now and then the changes are merged into a new
base. Feed lines are recorded by id, so lines may arrive late, in parts or
again. One manifest entry publishes all that a load writes; a load that stops
half way leaves nothing behind and is simply repeated.

The load rules are those of ``plans.load``. Attributes follow the dimension
rules over all rows seen so far: the lowest attributes of an id win, whichever
order the rows came in.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, functions as F

from starmart.functions.parsing import date_key, month_label
from starmart.operators.keys import assign_keys
from starmart.plans.dimensions import dim_time
from starmart.plans.facts import FACT_COLUMNS, FACT_ORDER, KeyedStar, quarantine_rows
from starmart.plans.incremental import DIMENSIONS, member_variants
from starmart.plans.load import CALENDAR_END, CALENDAR_START, classify, loaded_facts
from starmart.plans.star import CLASSIFIED_SQL, Star
from starmart.schemas import FACT_SALES_SCHEMA, STAGING_COLUMNS
from starmart.sources import feed
from starmart.sources.store import TableStore
from starmart.sources.tables import literal_rows, materialize

# Folders of member changes after which they are merged.
CHANGES = 8
FACT_SCHEMA = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in FACT_SALES_SCHEMA) + ", extract_file string, run string, order_month int"
LINE_SCHEMA = "line_id bigint, extract_file string, received_month string, loaded boolean"
LOADS = "run string, load bigint, sales bigint, customer bigint, product bigint, location bigint"


def _members_seen(rows: DataFrame) -> DataFrame:
    """Each customer, product and location in ``rows`` once: ``dimension``, ``id``, its lowest ``attributes`` and its first ``turn``."""
    return member_variants(rows, "turn").groupBy("dimension", "id").agg(F.min("attributes").alias("attributes"), F.min("turn").alias("turn"))


class GrowingWarehouse:
    def __init__(self, store: TableStore, start: dt.date = CALENDAR_START, end: dt.date = CALENDAR_END) -> None:
        self.store, self.spark = store, store.spark
        self.start, self.end = start, end

    def _members(self, only: DataFrame | None = None) -> DataFrame | None:
        """The latest state of all members, or of those whose ``dimension`` and ``id`` are in ``only``."""
        stored = self.store.read("members")
        if stored is None:
            return None
        if only is not None:
            stored = stored.join(only.select("dimension", "id"), ["dimension", "id"], "left_semi")
        latest = stored.groupBy("dimension", "id").agg(F.max(F.struct("load", "key", "attributes")).alias("m"))
        return latest.select("dimension", "id", "m.key", "m.attributes")

    def dimension(self, name: str) -> DataFrame:
        """A dimension's members with surrogate key, natural key and attributes."""
        keys, attributes, key = DIMENSIONS[name]
        return self._members().where(F.col("dimension") == name).select(
            F.col("key").alias(key), *[F.col("id")[n].alias(c) for n, c in enumerate(keys)],
            *[F.col("attributes")[n]["value"].alias(c) for n, c in enumerate(attributes)],
        )

    def facts(self, first_month: dt.date | None = None, last_month: dt.date | None = None) -> DataFrame:
        """The stored facts, of all order months or of those from ``first_month`` through ``last_month``."""
        # One folder per write, of which only published ones count.
        runs = [r.run for r in self.store.read("loads").select("run").distinct().collect()]
        stored = self.spark.read.schema(FACT_SCHEMA).parquet(f"{self.store.root}/facts").where(F.col("run").isin(runs)).drop("run")
        for month, test in ((first_month, Column.__ge__), (last_month, Column.__le__)):
            if month is not None:
                stored = stored.where(test(F.col("order_month"), F.lit(month.year * 100 + month.month)))
        return stored

    def lines(self) -> DataFrame:
        """Every feed line taken in: its id, file, the month it arrived in, and whether it became a fact."""
        parts = self.store.parts("lines")
        return self.spark.read.schema(LINE_SCHEMA).parquet(*parts) if parts else literal_rows(self.spark, [], LINE_SCHEMA)

    def star(self, first_month: dt.date | None = None, last_month: dt.date | None = None) -> Star:
        """The warehouse in the form that reports and measures read, limited to order months if any are given."""
        days = self.store.read("dim_time")
        dated = self.facts(first_month, last_month)
        for kind in ("order", "ship"):
            dated = dated.join(days.select(F.col("date_key").alias(f"{kind}_date_key"), F.col("full_date").alias(f"{kind}_date")), f"{kind}_date_key")
        customers = self.dimension("customer")
        return Star(
            classified=None, facts=dated, customers=customers, products=self.dimension("product"), locations=self.dimension("location"),
            customer_rows=customers, keys={name: [key] for name, (_, _, key) in DIMENSIONS.items()}, customer_column="customer_key",
            calendar=tuple(days.agg(F.min("full_date"), F.max("full_date")).first()),
        )

    def keyed(self) -> KeyedStar:
        """The warehouse in the form that views of single facts read."""
        star = self.star()
        facts = star.facts.join(star.customers.select("customer_key", "customer_id"), "customer_key").join(
            star.products.select("product_key", "product_id"), "product_key"
        ).join(star.locations.select("location_key", "city"), "location_key")
        return KeyedStar(star.customers, star.products, star.locations, facts)

    def append_extract(self, extract: DataFrame) -> int:
        """Load the extract files that are not in the warehouse yet; return the number of facts added."""
        stored = self.store.read("extract_files")
        if stored is not None:
            extract = extract.join(stored, "extract_file", "left_anti")
        return self._append(extract.select(*STAGING_COLUMNS, "extract_file", F.lit(0).alias("turn")), lambda rows: {
            "extract_files": rows.select("extract_file").distinct()
        })

    def append_lines(self, lines: DataFrame, turn: Column | None = None) -> int:
        """Load the readable feed ``lines`` that are not in the warehouse yet; return the number of facts added.

        Lines of each value of the whole number ``turn`` are a load of their
        own. All are written together and get the keys that they would get
        one load after another, lowest ``turn`` first.
        """
        taken = [month_label(F.col("received_at")).alias("received_month"), (F.lit(0) if turn is None else turn).cast("int").alias("turn")]
        rows = feed.staging_rows(feed.parse_lines(lines, taken), ["received_month", "turn"]).join(self.lines(), "line_id", "left_anti")
        return self._append(rows.select(*STAGING_COLUMNS, "line_id", "received_month", "turn", F.col("file_name").alias("extract_file")), lambda rows: {
            "lines": rows.select("line_id", "extract_file", "received_month", (F.col("outcome") == "loaded").alias("loaded"))
        })

    def _append(self, rows: DataFrame, records) -> int:
        classified = materialize(classify(rows, self.start, self.end), "delivery")
        # One row per load.
        turns = classified.groupBy("turn").agg(F.count_if(F.col("outcome") == "loaded").alias("added")).orderBy("turn").collect()
        added = sum(t["added"] for t in turns)
        loads = self.store.read("loads")
        if not turns and loads is not None:
            return 0
        last = (loads.orderBy(F.desc("load")).first() if loads is not None else None) or dict.fromkeys(["load", "sales", *DIMENSIONS], 0)

        # Each member in the delivery once, with its key if it has one.
        seen = _members_seen(classified)
        known = self._members(only=seen)
        if known is None:
            seen = seen.select("*", F.lit(None).cast("long").alias("key"), F.lit(True).alias("changed"))
        else:
            seen = seen.join(known.withColumnRenamed("attributes", "stored"), ["dimension", "id"], "left").select(
                "dimension", "id", "attributes", "turn", "key", F.coalesce(F.col("attributes") < F.col("stored"), F.lit(True)).alias("changed")
            )
        seen = materialize(seen, "members")
        # At most one row per load and dimension.
        found = {(r["turn"], r["dimension"]): r["n"] for r in seen.where("key is null").groupBy("turn", "dimension").agg(F.count("*").alias("n")).collect()}
        # All new members are numbered at once, dimension after dimension; each then counts on from its highest key.
        numbered, before, base = assign_keys(seen.where("key is null").drop("key"), ["dimension", "turn", "id"], "n"), 0, F.lit(None)
        for name in sorted(DIMENSIONS):
            base = F.when(F.col("dimension") == name, last[name] - before).otherwise(base)
            before += sum(n for (_, dimension), n in found.items() if dimension == name)
        new = numbered.withColumn("key", F.col("n") + base).drop("n")
        members = materialize(seen.where("key is not null").unionByName(new), "keyed-members")

        facts = loaded_facts(classified, keep=["extract_file", "turn"])
        for name, (keys, _, key) in DIMENSIONS.items():
            own = members.where(F.col("dimension") == name)
            facts = facts.join(own.select(*[F.col("id")[n].alias(c) for n, c in enumerate(keys)], F.col("key").alias(key)), keys)
        facts = facts.withColumns({f"{kind}_date_key": date_key(F.col(f"{kind}_date")) for kind in ("order", "ship")})
        facts = assign_keys(facts, ["turn", *FACT_ORDER], "sales_key", offset=last["sales"]).select(
            *FACT_COLUMNS, "extract_file", F.floor(F.col("order_date_key") / 100).cast("int").alias("order_month")
        )
        run = self.store.new_run()
        # Few large files per month; a month with very many facts is split.
        facts.hint("rebalance", "order_month").write.partitionBy("order_month").parquet(f"{self.store.root}/facts/run={run}")
        done = []
        for turn, more in turns or [(0, 0)]:
            last = {"run": run, "load": last["load"] + 1, "sales": last["sales"] + more} | {d: last[d] + found.get((turn, d), 0) for d in DIMENSIONS}
            done.append(last)
        tables = {
            "members": members.where("changed").select(F.lit(last["load"]).cast("long").alias("load"), "dimension", "id", "key", "attributes"),
            "fact_quarantine": quarantine_rows(classified), "loads": literal_rows(self.spark, done, LOADS),
        } | records(classified)
        if loads is None:
            tables["dim_time"] = dim_time(self.spark, self.start, self.end)
        self.store.write(run, tables, append=True)
        if len(self.store.parts("members")) > CHANGES:
            self._merge_changes(last["load"])
        return added

    def _merge_changes(self, load: int) -> None:
        """Replace the members' base and changes by a new base."""
        latest = self._members().select(F.lit(load).cast("long").alias("load"), "dimension", "id", "key", "attributes")
        self.store.write(self.store.new_run(), {"members": latest})


def append_by_month(warehouse: GrowingWarehouse, lines: DataFrame) -> None:
    """Append feed ``lines`` in one load per month in which they arrived, oldest first."""
    received = F.col("received_at")
    warehouse.append_lines(lines.where(received.isNotNull()), turn=F.year(received) * 100 + F.month(received))


def late_lines(warehouse: GrowingWarehouse) -> DataFrame:
    """Per month of arrival: feed rows read, facts added, and those of a file that had begun to arrive in an earlier month."""
    lines = warehouse.lines()
    begun = lines.groupBy("extract_file").agg(F.min("received_month").alias("begun"))
    return lines.join(begun, "extract_file").groupBy("received_month").agg(
        F.count("*").alias("rows_read"), F.count_if("loaded").alias("facts_added"),
        F.count_if(F.col("loaded") & (F.col("received_month") > F.col("begun"))).alias("late_facts"),
    ).orderBy("received_month")


_FED = ", ".join(f"{feed.field_sql(c)} AS {c}" for c in STAGING_COLUMNS)
LATE_LINES_SQL = feed.PARSED_LINES_SQL + f""", given AS (
  SELECT {_FED}, r.file_name, strftime(l.received_at, '%Y-%m') AS received_month
  FROM r JOIN extract_lines l ON l.line_id = r.line_id WHERE reason IS NULL
), """ + CLASSIFIED_SQL.strip().replace("order_extract", "given") + """,
t AS (SELECT *, min(received_month) OVER (PARTITION BY file_name) AS begun FROM classified)
SELECT received_month, count(*) AS rows_read, count(*) FILTER (WHERE outcome = 'loaded') AS facts_added,
       count(*) FILTER (WHERE outcome = 'loaded' AND received_month > begun) AS late_facts
FROM t GROUP BY received_month
"""
