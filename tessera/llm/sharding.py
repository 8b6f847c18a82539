"""Dealing documents out to shards of equal weight by vector bin packing.

Documents with equal texts form a group that stays together where it can. Each group has a size in
three dimensions: bytes, tokens and rows. Groups are placed from the largest down, each into the
shard whose free capacity has the highest dot product with the group's sizes.

What is placed one by one is bounded, however many documents there are: a group that fills a
notable part of a shard is placed by itself, and at most PARTS times as many of these as shards
can exist; all other groups are pooled by hash into POOLS items. The largest groups are measured in
parts. Only where no shard has room for all of a group are its parts placed one by one.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F

from tessera.session import ensure_checkpoint_dir
from tessera.sources.tables import read_table

SHARDS = 24
ROW_BYTES = 8
POOLS = 1 << 14
#: A group over 1/PARTS of a shard is placed alone; one over 1/WHOLE is measured in parts of 1/CUT of a shard.
PARTS, WHOLE, CUT = 256, 4, 64
#: Weights of bytes, tokens and rows when a group is placed: the balance of bytes comes first.
WEIGHTS = np.array([1.0, 0.05, 0.05])


def pack(sizes: np.ndarray, groups: np.ndarray, shards: int) -> np.ndarray:
    """The shard of each item; `sizes` has one row per item and one column per dimension.

    Items of one group share a shard if any has room for the bytes of them all.
    """
    total = np.maximum(sizes.sum(axis=0), 1)
    sizes = sizes * shards / total
    free = np.ones((shards, sizes.shape[1]))
    placed = np.zeros(len(sizes), np.int64)
    _, of, counts = np.unique(groups, return_inverse=True, return_counts=True)
    members = np.split(np.argsort(of, kind="stable"), np.cumsum(counts)[:-1])
    for number in np.argsort(-np.bincount(of, sizes[:, 0]), kind="stable"):
        items = members[number]
        whole = sizes[items].sum(axis=0)
        room = free[:, 0] >= whole[0]
        if len(items) == 1 or room.any():
            fit = room if room.any() else np.ones(shards, bool)
            placed[items] = at = int(np.argmax(np.where(fit, free @ (whole * WEIGHTS), -np.inf)))
            free[at] -= whole
            continue
        for item in items[np.argsort(-sizes[items, 0], kind="stable")]:
            placed[item] = at = int(np.argmax(free @ (sizes[item] * WEIGHTS)))
            free[at] -= sizes[item]
    return placed


def shard_documents(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Per document doc_id, size, text_crc32, shard and slot, its place in the shard, from 0.

    size: UTF-8 bytes of the text plus ROW_BYTES; a null text has none and counts as empty.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    text = F.coalesce("text", F.lit(""))
    tokens = F.length(text) - F.length(F.replace(text, F.lit(" "))) + 1
    rows = docs.select(
        "doc_id", (F.octet_length(text) + ROW_BYTES).cast("long").alias("size"), tokens.cast("long").alias("tokens"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64(text).alias("same")).checkpoint()
    capacity = (rows.agg(F.sum("size")).first()[0] or 0) / shards
    large = rows.groupBy("same").agg(F.sum("size").alias("whole")).where(F.col("whole") > capacity / PARTS)
    part = F.pmod(F.xxhash64("doc_id"), F.ceil(F.col("whole") * CUT / F.lit(max(capacity, 1))))
    item = F.when(F.col("whole") > capacity / WHOLE, F.struct("same", part.alias("part"))).when(
        F.col("whole").isNotNull(), F.struct("same", F.lit(0).cast("long").alias("part"))).otherwise(
        F.struct(F.pmod("same", F.lit(POOLS)).alias("same"), F.lit(-1).cast("long").alias("part")))
    rows = rows.join(F.broadcast(large), "same", "left").withColumn("item", item)
    items = rows.groupBy("item").agg(F.sum("size"), F.sum("tokens"), F.count("*")).orderBy("item").collect()
    sizes = np.array([r[1:] for r in items], float).reshape(-1, 3)
    groups = np.array([f"{r['item']['same']} {min(r['item']['part'], 0)}" for r in items], str)
    placed, filled, plan = pack(sizes, groups, shards) if items else np.zeros(0, np.int64), [0] * shards, []
    for row, shard in zip(items, placed.tolist()):
        plan.append((row["item"], shard, filled[shard]))
        filled[shard] += row[3]
    plan = spark.createDataFrame(plan, "item struct<same:long,part:long>, shard int, first long")
    order = Window.partitionBy("item").orderBy("doc_id", "text_crc32", "size")
    return rows.withColumn("nth", F.row_number().over(order)).join(F.broadcast(plan), "item").select(
        "doc_id", "size", "text_crc32", "shard", (F.col("first") + F.col("nth") - 1).alias("slot"))


def balance_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in shards of nearly equal bytes."""
    return shard_documents(read_table(spark, folder, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
