"""Hard negatives for contrastive training, found by pruning with single coordinates.

Rows are kept in buckets of similar length, each with its directions' coordinates as sorted lists. A
score that an anchor asks for bounds the angle to it, and the angle bounds every coordinate: only
rows whose values lie within the feasible ranges of the anchor's largest coordinates are verified.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.columns import stored
from tessera.llm.vectors import BLOCK, LOWEST, PAGE, Best, highest, matrix, products, runs, visits, whole_vectors
from tessera.sources.tables import read_table

SCALE, ANCHORS_EVERY, POSITIVES, NEGATIVES = 256, 100, 5, 10
#: A negative's score lies between these percentages of the positive's.
LOW_PERCENT, HIGH_PERCENT = 30, 90
FOCUS = 4
#: Buckets per doubling of length, and the bucket of vectors of length 0.
STEPS, ZERO = 4, -1
HIGHEST = np.iinfo(np.int64).max
BUCKET_FIELDS = ("page long, cell int, shortest double, longest double, ids binary, labels binary, vectors binary, "
                 "lists binary")
ASK_FIELDS = ("block long, cells array<struct<cell:int, rank:double>>, anchors binary, positives binary, "
              "own_labels binary, queries binary, least binary, most binary")


def _lengths(vectors: np.ndarray) -> np.ndarray:
    return np.sqrt((vectors.astype(float) ** 2).sum(axis=1))


def _directions(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(_lengths(vectors), 1)[:, None]


def _build_buckets(rows: DataFrame, width: int) -> DataFrame:
    """Pages of rows of similar length; `lists` holds for each coordinate the rows by rising value."""
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x.cast("double") * x.cast("double")))
    cell = F.when(F.col("length") > 0, F.floor(F.log2("length") * STEPS)).otherwise(ZERO).cast("int")

    def pack(batches):
        for part in runs(batches, PAGE, "cell"):
            vectors, ids = matrix(part.column("vector"), width), np.asarray(part.column("vec_id"))
            lengths, lists = _lengths(vectors), np.argsort(_directions(vectors), axis=0, kind="stable").T
            yield pa.RecordBatch.from_arrays([pa.array([x]) for x in (
                int(ids[0]), int(part.column("cell")[0].as_py()), float(lengths.min()), float(lengths.max()),
                ids.tobytes(), np.asarray(part.column("label")).tobytes(), vectors.tobytes(),
                np.ascontiguousarray(lists, np.uint16).tobytes())], names=[x.split()[0] for x in BUCKET_FIELDS.split(", ")])

    order = ["cell", "length", "vec_id"]
    sorted_ = rows.withColumn("length", length).withColumn("cell", cell).repartitionByRange(*order)
    return stored(sorted_.sortWithinPartitions(*order).select("vec_id", "label", "vector", "cell").mapInArrow(
        _typed(pack, BUCKET_FIELDS), BUCKET_FIELDS))


def _typed(run, fields: str):
    """`run` with the types that Spark expects of its batches."""
    kinds = {"long": pa.int64(), "int": pa.int32(), "double": pa.float64(), "binary": pa.binary()}
    schema = pa.schema([(name, kinds[kind]) for name, kind in (x.split() for x in fields.split(", "))])
    return lambda batches: (x.cast(schema) for x in run(batches))


def _blocks(asks: DataFrame, width: int, cells: list[int]) -> DataFrame:
    """Rows of anchor, positive, label, vector, least and most as blocks, longest buckets first.

    Buckets whose length cannot give the least score are left out.
    """
    def pack(batches):
        for part in runs(batches, BLOCK):
            queries, least = matrix(part.column("vector"), width), np.asarray(part.column("least"))
            needed = (least / np.maximum(_lengths(queries), 1e-9)).min() * (1 - 1e-9)
            open_ = [{"cell": c, "rank": float(-c)} for c in cells
                     if needed <= 0 or c != ZERO and 2 ** ((c + 1) / STEPS) >= needed]
            column = lambda name: np.asarray(part.column(name)).tobytes()
            yield pa.RecordBatch.from_pylist([{
                "block": part.column("block")[0].as_py(), "cells": open_, "anchors": column("anchor"),
                "positives": column("positive"), "own_labels": column("label"), "queries": queries.tobytes(),
                "least": least.tobytes(), "most": column("most")}], pa.schema([
                    ("block", pa.int64()), ("cells", pa.list_(pa.struct([("cell", pa.int32()), ("rank", pa.float64())]))),
                    *((x, pa.binary()) for x in ("anchors", "positives", "own_labels", "queries", "least", "most"))]))

    numbered = asks.withColumn("block", F.monotonically_increasing_id())
    return stored(numbered.mapInArrow(pack, ASK_FIELDS))


def feasible(queries: np.ndarray, least: np.ndarray, directions: np.ndarray, lists: np.ndarray,
             shortest: float, longest: float) -> np.ndarray:
    """Which rows of a bucket can give each query its least score, by the query's FOCUS largest coordinates.

    A row within the angle b of a query that is itself at the angle a from an axis has a coordinate
    between cos(a + b) and cos(a - b) on that axis.
    """
    lengths = np.maximum(_lengths(queries), 1e-9)
    cosine = least / (lengths * np.where(least > 0, longest, max(shortest, 1e-9)))
    angle = np.arccos(np.clip(cosine - 1e-9, -1, 1))
    found = np.broadcast_to((cosine <= 1 + 1e-9)[:, None], (len(queries), len(directions))).copy()
    unit = _directions(queries)
    focus = np.argsort(-np.abs(unit), axis=1, kind="stable")[:, :FOCUS]
    for axis in np.unique(focus):
        asking = np.flatnonzero((focus == axis).any(axis=1) & (angle < np.pi))
        own = np.arccos(np.clip(unit[asking, axis], -1, 1))
        low = np.cos(np.minimum(own + angle[asking], np.pi)) - 1e-6
        high = np.cos(np.maximum(own - angle[asking], 0)) + 1e-6
        values = directions[lists[axis], axis]
        first, last = np.searchsorted(values, low), np.searchsorted(values, high, side="right")
        place = np.empty(len(values), np.int64)
        place[lists[axis]] = np.arange(len(values))
        narrow = np.flatnonzero(last - first < len(values))
        found[asking[narrow]] &= (place >= first[narrow, None]) & (place < last[narrow, None])
    return found


def _verify(k: int, same_label: bool):
    """Go through the buckets of each block, the longest first, keeping the best rows of each query."""
    def result(asked, best):
        return pa.RecordBatch.from_arrays(
            [pa.array(x) for x in (asked["anchors"][best.query], asked["positives"][best.query], best.id, best.score)],
            names=["anchor_id", "positive_id", "vec_id", "score"])

    def run(batches):
        now = best = asked = None
        for row in (row for batch in batches for row in batch.to_pylist()):
            if now != (row["block"], row["share"]):
                if best:
                    yield result(asked, best)
                now = row["block"], row["share"]
                asked = {x: np.frombuffer(row[x], np.int64) for x in (
                    "anchors", "positives", "own_labels", "queries", "least", "most")}
                queries, best = asked["queries"].reshape(len(asked["anchors"]), -1), Best(asked["least"], k)
            ids, labels = np.frombuffer(row["ids"], np.int64), np.frombuffer(row["labels"], np.int64)
            vectors = np.frombuffer(row["vectors"], np.int64).reshape(len(ids), -1)
            lists = np.frombuffer(row["lists"], np.uint16).reshape(-1, len(ids))
            open_ = feasible(queries, best.least, _directions(vectors), lists, row["shortest"], row["longest"])
            open_ &= (asked["own_labels"][:, None] == labels) == same_label
            open_ &= asked["anchors"][:, None] != ids
            left, some = np.flatnonzero(open_.any(axis=1)), np.flatnonzero(open_.any(axis=0))
            if len(left):
                scores = products(queries[left], vectors[some])
                best.offer(left, scores, ids[some], open_[np.ix_(left, some)] & (scores >= asked["least"][left, None])
                           & (scores <= asked["most"][left, None]))
        if best:
            yield result(asked, best)

    return run


def mine_negatives(rows: DataFrame, anchors, scale: int = SCALE) -> DataFrame:
    """Per anchor and positive the NEGATIVES highest-scoring rows of other labels within the score window.

    `rows` has vec_id, embedding and label; `anchors` tells which rows are anchors. An anchor's positives
    are the POSITIVES other rows of its label with the highest scores. Scores are inner products of the
    components times `scale`, rounded down; ties go to the smaller vec_id. Rows without vec_id, label or
    a vector of finite components take no part; shorter vectors count as if they ended in zeros; of rows
    that share a vec_id one counts. A positive with a negative score has no window and gives no rows.
    """
    whole = stored(whole_vectors(rows.where("label is not null").withColumn("label", F.col("label").cast("long")),
                                 scale, "label"))
    width = max(whole.agg(F.max(F.size("vector"))).first()[0] or 0, 1)
    buckets = _build_buckets(whole, width)
    cells = [r[0] for r in buckets.select("cell").distinct().collect()]
    fields = "anchor_id long, positive_id long, vec_id long, score long"
    own = whole.where(anchors).withColumnRenamed("vec_id", "anchor")
    asks = own.select("anchor", F.lit(-1).cast("long").alias("positive"), "label", "vector",
                      F.lit(LOWEST).alias("least"), F.lit(HIGHEST).alias("most"))
    found = visits(_blocks(asks, width, cells), buckets).mapInArrow(_verify(POSITIVES, True), fields)
    positives = stored(highest(found, POSITIVES, "anchor_id").where("score >= 0").select(
        F.col("anchor_id").alias("anchor"), F.col("vec_id").alias("positive"), F.col("score").alias("positive_score")))
    score = F.col("positive_score").cast("decimal(20,0)")
    least = F.ceil(score * F.lit(LOW_PERCENT) / 100).cast("long")
    most = F.floor(score * F.lit(HIGH_PERCENT) / 100).cast("long")
    asks = own.join(positives, "anchor").select(
        "anchor", "positive", "label", "vector", least.alias("least"), most.alias("most"))
    found = visits(_blocks(asks, width, cells), buckets).mapInArrow(_verify(NEGATIVES, False), fields)
    return highest(found, NEGATIVES, "anchor_id", "positive_id").join(
        positives.toDF("anchor_id", "positive_id", "positive_score"), ["anchor_id", "positive_id"]).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"))


def mine_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Hard negatives for every hundredth embedding; every seventh row's label is moved on by one."""
    rows = read_table(spark, folder, "embeddings")
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return mine_negatives(rows.withColumn("label", label), F.col("vec_id") % ANCHORS_EVERY == 0)
