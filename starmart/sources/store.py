"""A folder of versioned Parquet tables with an append-only manifest.

Each run writes its tables into a folder of its own and becomes current
only when it appends its manifest entry, after its tables are complete and
validated. Readers follow the newest manifest entry, so a run that fails
half way changes nothing readers see, and the previous tables stay current.
The manifest is itself a small Spark-written JSON dataset (one entry per
table per run), so the store works on any file system Spark can write.
Dropping a table publishes an empty entry for it; no file is deleted.
Appending to a table publishes an entry that lists its earlier folders and the
new one, so stored rows are never rewritten.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import StructType
from pyspark.sql.utils import AnalysisException

from starmart.session import run_id
from starmart.sources.tables import literal_rows


ENTRY = "run string, table string, path string, number long"
_AND = "\n"  # between the folders of a table


class TableStore:
    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root.rstrip("/")

    @property
    def manifest_path(self) -> str:
        return f"{self.root}/_manifest"

    def new_run(self) -> str:
        return run_id()

    def run_path(self, run: str, table: str) -> str:
        return f"{self.root}/runs/{run}/{table}"

    def _entries(self) -> DataFrame:
        try:
            return self.spark.read.schema(ENTRY).json(self.manifest_path)
        except AnalysisException as e:
            if e.getCondition() != "PATH_NOT_FOUND":
                raise
            return literal_rows(self.spark, [], ENTRY)

    def _published(self) -> int:
        return self._entries().agg(F.max("number")).first()[0] or 0

    def current(self) -> dict[str, str]:
        """Table name to folder (or folders, one per line), for each table's newest published version."""
        latest = self._entries().groupBy("table").agg(F.max(F.struct("number", "run", "path")).alias("v"))
        # One row per table name: a handful of rows. An empty path marks a dropped table.
        return {r["table"]: r["v"]["path"] for r in latest.collect() if r["v"]["path"]}

    def read(self, table: str) -> DataFrame | None:
        paths = self.current().get(table)
        return self.spark.read.parquet(*paths.split(_AND)) if paths else None

    def parts(self, table: str) -> list[str]:
        """The folders that hold the rows of ``table``, oldest first."""
        return list(filter(None, self.current().get(table, "").split(_AND)))

    def write(self, run: str, tables: dict[str, DataFrame], append: bool = False) -> None:
        """Write ``tables`` and publish them together, in place of their current rows or after them."""
        paths, current = {}, self.current() if append else {}
        for name, rows in tables.items():
            path = self.run_path(run, name)
            rows.write.parquet(path)
            paths[name] = _AND.join(filter(None, [current.get(name), path]))
        self.publish(run, paths)

    def create(self, schemas: dict[str, StructType]) -> None:
        """Declare empty tables with the given schemas and publish them together."""
        run = self.new_run()
        tables = {}
        for name, schema in schemas.items():
            path = self.run_path(run, name)
            self.spark.createDataFrame([], schema).write.parquet(path)
            tables[name] = path
        self.publish(run, tables)

    def drop(self, names: list[str]) -> None:
        """Stop publishing ``names``; readers no longer see them. Files are kept."""
        self.publish(self.new_run(), {n: "" for n in names})

    def publish(self, run: str, tables: dict[str, str]) -> None:
        """Make ``tables`` (name to folder) current, in one manifest write."""
        # Numbered by publication: a run may start earlier and publish later than another.
        number = self._published() + 1
        rows = [{"run": run, "table": name, "path": path, "number": number} for name, path in sorted(tables.items())]
        literal_rows(self.spark, rows, ENTRY).write.mode("append").json(self.manifest_path)
