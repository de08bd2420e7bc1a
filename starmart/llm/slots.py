"""Sharding through fixed virtual slots.

Every record hashes into one of ``SLOTS`` virtual slots, and a small table says
which shard holds each slot. Records never move on their own: rebalancing edits
the table, moving as few slots as it takes to even out the shards' bytes. The
table is kept in numbered versions, so a reader can ask where a record was at
any time. Only per-slot totals are ever brought together (``SLOTS`` rows,
whatever the number of records).
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

SLOTS = 4096


def slot_of(*keys: Column | str) -> Column:
    """The virtual slot of a record. Null keys hash like any value."""
    return F.pmod(F.xxhash64(*keys), F.lit(SLOTS)).cast("int")


def even_map(spark: SparkSession, shards: int) -> DataFrame:
    """The first slot map: equal ranges of slots per shard, before any sizes are known."""
    return spark.range(SLOTS).select(
        F.col("id").cast("int").alias("slot"), F.floor(F.col("id") * shards / SLOTS).cast("int").alias("shard")
    )


def rebalance(slot_map: DataFrame, slot_bytes: DataFrame, shards: int) -> DataFrame:
    """``slot_map`` (slot, shard) edited so that the shards hold nearly equal bytes.

    ``slot_bytes`` (slot, bytes) gives the slots' present sizes; slots missing
    from it are empty. A shard keeps its largest slots up to an equal share of
    all bytes. What exceeds the share, and the slots of shards that no longer
    exist, goes largest first to the shard with the fewest bytes at that point.
    Ties go to the lower slot and shard.
    """
    sized = slot_map.join(slot_bytes, "slot", "left").select(
        "slot", "shard", F.coalesce("bytes", F.lit(0)).cast("long").alias("bytes")
    )
    filled = Window.partitionBy("shard").orderBy(F.desc("bytes"), "slot").rowsBetween(Window.unboundedPreceding, 0)
    share = sized.agg((F.sum("bytes") / shards).alias("share"))
    placed = sized.crossJoin(F.broadcast(share)).withColumn(
        "stays", (F.col("shard") < shards) & ((F.col("bytes") == 0) | (F.sum("bytes").over(filled) <= F.col("share")))
    )
    # One row: the slots that stay give the loads that the moving slots are dealt onto.
    state = placed.agg(
        F.sort_array(F.collect_list(F.when(~F.col("stays"), F.struct((-F.col("bytes")).alias("less"), "slot")))).alias("moving"),
        F.array(*[
            F.coalesce(F.sum(F.when(F.col("stays") & (F.col("shard") == s), F.col("bytes"))), F.lit(0)).cast("long")
            for s in range(shards)
        ]).alias("loads"),
    )
    moved = state.select(F.explode(F.expr("""
        aggregate(
          moving,
          named_struct('loads', loads, 'placed', cast(array() as array<struct<slot: int, shard: int>>)),
          (s, x) -> named_struct(
            'loads', transform(s.loads, (l, i) -> if(i + 1 = array_position(s.loads, array_min(s.loads)), l - x.less, l)),
            'placed', concat(s.placed, array(named_struct(
              'slot', x.slot, 'shard', cast(array_position(s.loads, array_min(s.loads)) - 1 as int))))),
          s -> s.placed)
    """)).alias("p")).select("p.slot", "p.shard")
    return placed.where("stays").select("slot", "shard").unionByName(moved)


def load_map(spark: SparkSession, folder: str, version: int | None = None) -> tuple[int, DataFrame] | None:
    """A stored slot map and its version (the newest unless one is named); None if there is none."""
    try:
        stored = spark.read.parquet(folder)
    except AnalysisException as e:
        if e.getCondition() == "PATH_NOT_FOUND":
            return None
        raise
    version = stored.agg(F.max("version")).first()[0] if version is None else version
    return int(version), stored.where(F.col("version") == version).select("slot", "shard")


def save_map(slot_map: DataFrame, folder: str) -> tuple[int, DataFrame]:
    """Store ``slot_map`` as the next version; earlier versions stay readable."""
    spark = slot_map.sparkSession
    last = load_map(spark, folder)
    version = last[0] + 1 if last else 1
    slot_map.coalesce(1).write.parquet(f"{folder}/version={version}")
    return load_map(spark, folder, version)


def place(records: DataFrame, slot_map: DataFrame, order: list[str], slot: str = "slot") -> DataFrame:
    """``records`` with the ``shard`` of their slot and their gapless ``position`` in it, from 0.

    Rows are numbered by slot, then by ``order``; equal rows are numbered in
    any order. Numbering works slot by slot, so no task sees a whole shard.
    """
    kept = [c for c in records.columns if c not in ("shard", "position")]
    slot_map = slot_map.select(F.col("slot").alias("_slot"), F.col("shard").alias("_shard"))
    before = Window.partitionBy("_shard").orderBy("_slot").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        records.groupBy(F.col(slot).alias("_slot")).agg(F.count("*").alias("_rows"))
        .join(slot_map, "_slot")
        .select("_slot", "_shard", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start"))
    )
    inside = F.row_number().over(Window.partitionBy(slot).orderBy(*order)) - 1
    return (
        records.select(*kept, inside.alias("_inside"))
        .join(F.broadcast(starts), F.col(slot) == F.col("_slot"))  # SLOTS rows at most
        .select(*kept, F.col("_shard").alias("shard"), (F.col("_start") + F.col("_inside")).alias("position"))
    )
