"""Give items slots so that no two items in conflict share one."""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyflow.session import run_dir

#: Items placed at a time; Spark's driver holds the conflicts among so many.
BLOCK_ITEMS = 1000


def assign_slots(conflicts: DataFrame, block_items: int = BLOCK_ITEMS) -> DataFrame:
    """(item, slot) for every item of ``conflicts(item, other)``, which lists each conflict both ways.

    Items with the most conflicts go first, and each takes the first slot, from 1,
    that none of its conflicts has. So an item conflicts with one in every
    slot before its own. Items are placed in blocks: Spark finds which slots the
    conflicts placed earlier have taken, and only the conflicts within a block
    are looked at one by one.
    """
    spark, folder = conflicts.sparkSession, run_dir(conflicts.sparkSession, "slots")
    kind = conflicts.schema["item"].dataType.simpleString()
    schema = f"item {kind}, slot int"
    spark.createDataFrame([], schema).write.parquet(folder)
    weights = conflicts.groupBy("item").agg(F.count("*").alias("n"))
    waiting = weights
    while block := waiting.orderBy(F.desc("n"), "item").limit(block_items).collect():
        last = block[-1]
        waiting = weights.where((F.col("n") < last["n"]) | ((F.col("n") == last["n"]) & (F.col("item") > F.lit(last["item"]))))
        items = spark.createDataFrame([(row["item"],) for row in block], f"item {kind}")
        near = conflicts.join(F.broadcast(items), "item")
        placed = spark.read.schema(schema).parquet(folder).withColumnRenamed("item", "other")
        taken = defaultdict(set, {row["item"]: set(row["slots"]) for row in near.join(placed, "other").groupBy("item")
                                  .agg(F.collect_set("slot").alias("slots")).collect()})
        others = defaultdict(list)
        for row in near.join(F.broadcast(items.withColumnRenamed("item", "other")), "other").select("item", "other").collect():
            others[row["item"]].append(row["other"])
        slots = {}
        for item, _ in block:
            used = taken[item] | {slots[other] for other in others[item] if other in slots}
            slots[item] = next(slot for slot in range(1, len(used) + 2) if slot not in used)
        spark.createDataFrame(list(slots.items()), schema).coalesce(1).write.mode("append").parquet(folder)
    return spark.read.schema(schema).parquet(folder)
