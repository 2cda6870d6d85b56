"""Shards of near-equal size through a fixed set of virtual slots.

Each record's key hashes to one of a few thousand slots. Bytes are summed per
slot, and a small versioned table maps slots to shards. Rebalancing edits that
table: records never hash anew, and only the slots that it moves change place.
Every version of the map is stored, and the next run starts from the newest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyflow.llm.rows import pack_row, unpacked

SLOTS = 4096


def slot_of(key: str | Column, slots: int = SLOTS) -> Column:
    """The virtual slot of a record; depends on its key alone."""
    return F.pmod(F.xxhash64(key), F.lit(slots)).cast("int")


def slot_sizes(records: DataFrame, slots: int = SLOTS) -> DataFrame:
    """Bytes and rows per virtual slot of ``records(key, size)``; empty slots included."""
    used = records.groupBy(slot_of("key", slots).alias("virtual_slot")).agg(
        F.sum("size").alias("bytes"), F.count("*").alias("rows"))
    every = records.sparkSession.range(slots).select(F.col("id").cast("int").alias("virtual_slot"))
    return every.join(used, "virtual_slot", "left").fillna(0, ["bytes", "rows"])


def edit_slot_map(sizes: DataFrame, shards: int, previous: DataFrame | None = None) -> DataFrame:
    """The next version of the slot map: (version, virtual_slot, shard).

    Slots stay where ``previous`` has them as long as their shard holds no more
    than an equal share of the bytes. The others, largest first, each go to the
    shard with the fewest bytes. Without a previous map all slots are placed so.
    The table has one row a slot, so its single task is of fixed size.
    """
    if shards < 1:
        raise ValueError("shards must be at least 1")
    if previous is None:
        placed = sizes.withColumns({"version": F.lit(0), "shard": F.lit(None).cast("int")})
    else:
        placed = sizes.join(previous, "virtual_slot", "left")
    filled = F.sum("bytes").over(Window.partitionBy("shard").orderBy(F.xxhash64("virtual_slot"), "virtual_slot"))
    placed = placed.withColumn("_filled", filled)
    packed = placed.agg(
        F.coalesce(F.max("version"), F.lit(0)).alias("version"), F.sum("bytes").alias("total"),
        F.sort_array(F.collect_list(F.struct("bytes", "virtual_slot", "shard", "_filled")), asc=False).alias("slots"))
    stays = lambda s: F.coalesce((s["shard"] < shards) & (s["_filled"] * shards <= F.col("total")), F.lit(False))
    add = lambda loads, shard, size: F.transform(loads, lambda load, i: F.when(i == shard, load + size).otherwise(load))
    no_load = F.array_repeat(F.lit(0).cast("long"), shards)
    packed = packed.withColumn("kept", F.filter("slots", stays)).withColumn("moved", F.filter("slots", lambda s: ~stays(s)))
    packed = packed.withColumn("loads", F.aggregate("kept", no_load, lambda loads, s: add(loads, s["shard"], s["bytes"])))

    def place(state: Column, slot: Column) -> Column:
        shard = (F.array_position(state["loads"], F.array_min(state["loads"])) - 1).cast("int")
        return F.struct(add(state["loads"], shard, slot["bytes"]).alias("loads"),
                        F.concat(state["shards"], F.array(shard)).alias("shards"))

    start = F.struct(F.col("loads"), F.array().cast("array<int>").alias("shards"))
    chosen = F.aggregate("moved", start, place, lambda state: state["shards"])
    pair = lambda slot, shard: F.struct(slot["virtual_slot"].alias("virtual_slot"), shard.cast("int").alias("shard"))
    entries = F.concat(F.transform("kept", lambda s: pair(s, s["shard"])), F.zip_with("moved", chosen, pair))
    return packed.select((F.col("version") + 1).alias("version"), F.inline(entries))


def stored_slot_map(spark: SparkSession, folder: str) -> DataFrame | None:
    """The newest version of the slot map in ``folder``, or None if there is none yet."""
    written = spark._jvm.org.apache.hadoop.fs.Path(f"{folder}/v*/_SUCCESS")
    found = written.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(written)
    versions = [int(status.getPath().getParent().getName()[1:]) for status in found or []]
    return spark.read.parquet(f"{folder}/v{max(versions)}") if versions else None


def rebalance(sizes: DataFrame, shards: int, folder: str) -> DataFrame:
    """Edit the newest slot map in ``folder`` for today's ``sizes``, store it as the next version and return it.

    Earlier versions stay, so that records can still be found where they were.
    A second run that would store the same version fails. So does one after a run
    that was cut short while storing, until that version's folder is removed.
    """
    spark = sizes.sparkSession
    newest = stored_slot_map(spark, folder)
    version = 1 + (newest.first()["version"] if newest else 0)
    edit_slot_map(sizes, shards, newest).write.parquet(f"{folder}/v{version}")
    return spark.read.parquet(f"{folder}/v{version}")


def assign_shards(records: DataFrame, slot_map: DataFrame, sizes: DataFrame, slots: int = SLOTS) -> DataFrame:
    """Each record with its ``virtual_slot``, its ``shard`` and its ``place`` there, gapless from 0.

    ``records`` needs a unique ``key``; its other columns are kept, but for
    those that have these three names. Rows are numbered within their virtual
    slot and moved on by the slots before it, so a shard is never sorted whole.
    """
    before = Window.partitionBy("shard").orderBy("virtual_slot").rowsBetween(Window.unboundedPreceding, -1)
    starts = (slot_map.join(sizes, "virtual_slot")
              .select("virtual_slot", "shard", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("before")))
    packed = pack_row(records, F.col("key").alias("key"), slot_of("key", slots).alias("virtual_slot"))
    inner = F.row_number().over(Window.partitionBy("virtual_slot").orderBy("key")) - 1
    return (packed.withColumn("inner", inner).join(starts, "virtual_slot")
            .select(*unpacked(records, "virtual_slot", "shard", "place"), "virtual_slot", "shard",
                    (F.col("before") + F.col("inner")).alias("place")))
