"""Pairs of items that share a group, such as apps on one device or courses of one student."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Items of one group that are paired in one task at most; larger groups are split.
BLOCK_ITEMS = 1000


def pairs_within(members: DataFrame, group: str, item: str, block_items: int = BLOCK_ITEMS) -> DataFrame:
    """(first, second) for every two items of a group, once per group, the smaller item first.

    ``members`` holds each item of a group once; nulls are in no pair. The items
    of a large group are dealt into blocks, and every two blocks meet in a task of
    their own, so a group with very many items is spread over the cluster.
    """
    members = members.select(group, item).dropna()
    large = members.groupBy(group).agg(F.count("*").alias("_n")).where(F.col("_n") > block_items)
    blocks = F.coalesce(F.ceil(F.col("_n") / block_items), F.lit(1)).cast("int")
    dealt = (members.join(large, group, "left").select(group, item, blocks.alias("_blocks"))
             .withColumn("_block", F.pmod(F.xxhash64(item), "_blocks").cast("int"))
             .withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1))))
    side = lambda name: dealt.select(group, F.least("_block", "_other").alias("_low"), F.greatest("_block", "_other").alias("_high"),
                                     F.col(item).alias(name), F.col("_block").alias(f"_{name}"))
    once = (F.col("first") < F.col("second")) & ((F.col("_low") == F.col("_high")) | (F.col("_first") != F.col("_second")))
    return side("first").join(side("second"), [group, "_low", "_high"]).where(once).select("first", "second")
