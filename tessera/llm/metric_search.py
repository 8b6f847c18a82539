"""Exact search for the highest inner products with an M-tree, best nodes first.

One more coordinate brings all rows to the same length, so that the highest product becomes the
smallest distance and the triangle inequality holds. The tree has two levels below its root: nodes
around routing vectors, and in them pages around one of their rows. Pages and rows keep their
distance from what is above them, and nodes and pages the radius that covers their rows. A query
starts at the page that holds it; the scores found there rule out nodes. In the others it goes on
from the nearest, and stored distances tell which pages and rows need no computing.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.columns import stored
from tessera.llm.vectors import BLOCK, LOWEST, PAGE, Best, highest, matrix, products, runs, visits, whole_vectors
from tessera.sources.tables import read_table

SCALE, FOUND, ASKS_EVERY = 1024, 10, 100
#: Routing vectors of the upper level, at most; below that, one for so many pages.
NODES, PAGES_PER_NODE = 1024, 8
PAGE_FIELDS = ("page long, cell int, up double, radius double, center binary, ids binary, vectors binary, "
               "away binary, asks binary")


class Space:
    """Distances between vectors that are given one more coordinate, to the length `top`."""

    def __init__(self, width: int, top: float):
        self.width, self.top = width, top

    def lift(self, vectors: np.ndarray) -> np.ndarray:
        vectors = vectors.astype(float)
        rest = np.sqrt(np.maximum(self.top**2 - (vectors**2).sum(axis=1), 0))
        return np.column_stack([vectors, rest])

    def query(self, vectors: np.ndarray) -> np.ndarray:
        return np.column_stack([vectors.astype(float), np.zeros(len(vectors))])

    def distances(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        squares = (a**2).sum(axis=1)[:, None] + (b**2).sum(axis=1) - 2 * (a @ b.T)
        return np.sqrt(np.maximum(squares, 0))

    def reach(self, queries: np.ndarray, least: np.ndarray) -> np.ndarray:
        """How far from each query a row can lie whose product is `least`; rounding is allowed for."""
        lengths = (queries**2).sum(axis=1)
        reach = np.sqrt(np.maximum(lengths + self.top**2 - 2 * least.astype(float), 0))
        return np.where(least <= LOWEST + 1, np.inf, reach + 1e-6 * (self.top + np.sqrt(lengths) + 1))


def _binary(values: np.ndarray) -> bytes:
    return np.ascontiguousarray(values).tobytes()


def _build_pages(rows: DataFrame, space: Space, routing: np.ndarray) -> DataFrame:
    """The leaves of the tree: each row goes to its nearest routing vector, and similar rows to one page."""
    def place(batches):
        for batch in batches:
            away = space.distances(space.lift(matrix(batch.column("vector"), space.width)), routing)
            order = np.argsort(away, axis=1, kind="stable")[:, :2]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(order[:, 0].astype(np.int32)), pa.array(order[:, -1].astype(np.int32)),
                 pa.array(away[np.arange(len(away)), order[:, 0]])], names=[*batch.schema.names, "cell", "second", "up"])

    def pack(batches):
        for part in runs(batches, PAGE, "cell"):
            vectors, ids = matrix(part.column("vector"), space.width), np.asarray(part.column("vec_id"))
            lifted = space.lift(vectors)
            center = lifted[space.distances(lifted, lifted.mean(axis=0, keepdims=True)).argmin()][None]
            away, cell = space.distances(lifted, center)[:, 0], part.column("cell")[0].as_py()
            yield pa.RecordBatch.from_pylist([{
                "page": int(ids[0]), "cell": cell, "up": float(space.distances(center, routing[[cell]])[0, 0]),
                "radius": float(away.max()), "center": _binary(center), "ids": _binary(ids), "vectors": _binary(vectors),
                "away": _binary(away), "asks": _binary(np.asarray(part.column("asks").cast(pa.int8())))}],
                pa.schema([("page", pa.int64()), ("cell", pa.int32()), ("up", pa.float64()), ("radius", pa.float64()),
                           *((x, pa.binary()) for x in ("center", "ids", "vectors", "away", "asks"))]))

    placed = rows.mapInArrow(place, "vec_id long, vector array<long>, asks boolean, cell int, second int, up double")
    order = ["cell", "second", "up", "vec_id"]
    return stored(placed.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(pack, PAGE_FIELDS))


def _begin(pages: DataFrame, space: Space, routing: np.ndarray, radii: np.ndarray, k: int) -> DataFrame:
    """Blocks of queries with the least score that can still count, and the nodes that may reach it."""
    def block(parts):
        ids, vectors, least = (np.concatenate(x) for x in zip(*parts))
        for at in range(0, len(ids), BLOCK):
            some = slice(at, at + BLOCK)
            queries = space.query(vectors[some])
            nearest = space.distances(queries, routing) - radii
            open_ = np.flatnonzero((nearest <= space.reach(queries, least[some])[:, None]).any(axis=0))
            cells = [{"cell": int(c), "rank": float(nearest[:, c].min())} for c in open_]
            yield pa.RecordBatch.from_pylist([{
                "block": int(ids[at]), "cells": cells, "query_ids": _binary(ids[some]),
                "queries": _binary(vectors[some]), "least": _binary(least[some])}], pa.schema([
                    ("block", pa.int64()), ("cells", pa.list_(pa.struct([("cell", pa.int32()), ("rank", pa.float64())]))),
                    ("query_ids", pa.binary()), ("queries", pa.binary()), ("least", pa.binary())]))

    def run(batches):
        waiting, n = [], 0
        for batch in batches:
            for row in batch.to_pylist():
                ids = np.frombuffer(row["ids"], np.int64)
                vectors = np.frombuffer(row["vectors"], np.int64).reshape(len(ids), -1)
                asks = np.flatnonzero(np.frombuffer(row["asks"], np.int8))
                if not len(asks):
                    continue
                best = Best(np.full(len(asks), LOWEST), k)
                best.offer(np.arange(len(asks)), products(vectors[asks], vectors), ids, ids[asks][:, None] != ids)
                waiting.append((ids[asks], vectors[asks], best.least))
                n += len(asks)
                if n >= BLOCK:
                    yield from block(waiting)
                    waiting, n = [], 0
        if waiting:
            yield from block(waiting)

    return stored(pages.select("ids", "vectors", "asks").mapInArrow(
        run, "block long, cells array<struct<cell:int, rank:double>>, query_ids binary, queries binary, least binary"))


def _search(space: Space, routing: np.ndarray, k: int):
    """Go through the pages of each block, nearest nodes first, keeping the best rows of each query."""
    def result(ids, best):
        return pa.RecordBatch.from_arrays([pa.array(ids[best.query]), pa.array(best.id), pa.array(best.score)],
                                          names=["query_id", "vec_id", "score"])

    def run(batches):
        now = best = asked = None
        for row in (row for batch in batches for row in batch.to_pylist()):
            if now != (row["block"], row["share"]):
                if best:
                    yield result(asked, best)
                now, asked = (row["block"], row["share"]), np.frombuffer(row["query_ids"], np.int64)
                vectors = np.frombuffer(row["queries"], np.int64).reshape(len(asked), -1)
                queries = space.query(vectors)
                to_nodes, best = space.distances(queries, routing), Best(np.frombuffer(row["least"], np.int64), k)
            reach = space.reach(queries, best.least)
            left = np.flatnonzero(np.abs(to_nodes[:, row["cell"]] - row["up"]) - row["radius"] <= reach)
            to_center = space.distances(queries[left], np.frombuffer(row["center"]).reshape(1, -1))[:, 0]
            near = to_center - row["radius"] <= reach[left]
            left, to_center = left[near], to_center[near]
            ids, away = np.frombuffer(row["ids"], np.int64), np.frombuffer(row["away"])
            open_ = np.abs(to_center[:, None] - away) <= reach[left][:, None]
            some = np.flatnonzero(open_.any(axis=0))
            if len(some):
                rows = np.frombuffer(row["vectors"], np.int64).reshape(len(ids), -1)[some]
                best.offer(left, products(vectors[left], rows), ids[some],
                           open_[:, some] & (asked[left][:, None] != ids[some]))
        if best:
            yield result(asked, best)

    return run


def search_products(rows: DataFrame, asks: Column, k: int = FOUND, scale: int = SCALE) -> DataFrame:
    """Per query query_id, rank, vec_id and score of the `k` other rows with the highest inner product.

    `rows` has vec_id and embedding, whose components are multiplied by `scale` and rounded down;
    `asks` tells which rows are queries. Ties go to the smaller vec_id. Rows without vec_id and vectors
    that are null or hold null or non-finite components take no part; shorter vectors count as if they
    ended in zeros; of rows that share a vec_id one counts. A query without other rows has no result.
    """
    whole = stored(whole_vectors(rows, scale).withColumn("asks", F.coalesce(asks, F.lit(False))))
    length = F.aggregate("vector", F.lit(0.0), lambda s, x: s + x.cast("double") * x.cast("double"))
    n, width, top = whole.agg(F.count("*"), F.max(F.size("vector")), F.sqrt(F.max(length))).first()
    space = Space(max(width or 0, 1), top or 0.0)
    sample = whole.orderBy(F.xxhash64("vec_id")).limit(min(NODES, n // (PAGE * PAGES_PER_NODE) + 1)).select("vector")
    routing = np.unique(space.lift(matrix(sample.toArrow().column(0).combine_chunks(), space.width)), axis=0)
    pages = _build_pages(whole, space, routing)
    radii = np.zeros(len(routing))
    for cell, radius in pages.groupBy("cell").agg(F.max(F.col("up") + F.col("radius"))).collect():
        radii[cell] = radius
    blocks = _begin(pages, space, routing, radii, k)
    found = visits(blocks, pages.drop("asks")).mapInArrow(
        _search(space, routing, k), "query_id long, vec_id long, score long")
    return highest(found, k, "query_id").select("query_id", "rank", "vec_id", "score")


def search_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The ten rows most alike to every hundredth embedding."""
    return search_products(read_table(spark, folder, "embeddings"), F.col("vec_id") % ASKS_EVERY == 0)
