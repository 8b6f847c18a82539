"""Exact search among whole-number vectors: packed pages of rows, blocks of queries, running bests.

A page holds up to PAGE rows and a block up to BLOCK queries, each as one row with its values as
binary columns, so that a block meets a page in one matrix product. `visits` brings every block
together with the pages that it still needs, most promising first.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PAGE, BLOCK = 1024, 512
LOWEST = np.iinfo(np.int64).min
#: Sums of products below this are exact in 64-bit floats.
EXACT = 2.0**53


def whole_vectors(rows: DataFrame, scale: int, *others: str) -> DataFrame:
    """vec_id, `others` and vector: each component of `embedding` times `scale`, rounded down.

    Rows without vec_id and those whose vector is null or holds a null or non-finite component are
    left out. Of rows that share a vec_id the smallest counts.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    vector = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale)).alias("vector")
    kept = rows.where(F.col("vec_id").isNotNull() & finite).select("vec_id", F.struct(*others, vector).alias("row"))
    return kept.groupBy("vec_id").agg(F.min("row").alias("row")).select("vec_id", "row.*")


def matrix(column: pa.Array, width: int) -> np.ndarray:
    """The vectors of a column as lines of equal width; shorter ones end in zeros."""
    sizes = np.asarray(column.value_lengths().fill_null(0))
    found = np.zeros((len(column), width), np.int64)
    found[np.arange(width) < sizes[:, None]] = np.asarray(column.flatten())
    return found


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """All inner products of the lines of `a` and `b`, exact; those beyond 64 bits are clipped."""
    if not a.size or not b.size:
        return np.zeros((len(a), len(b)), np.int64)
    left, right = a.astype(float), b.astype(float)
    if np.linalg.norm(left, axis=1).max() * np.linalg.norm(right, axis=1).max() < EXACT:
        return (left @ right.T).astype(np.int64)
    return np.clip(a.astype(object) @ b.astype(object).T, LOWEST + 1, np.iinfo(np.int64).max).astype(np.int64)


def runs(batches: Iterator[pa.RecordBatch], size: int, by: str | None = None) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of at most `size` rows, each with one value of the column `by`."""
    for batch in batches:
        ends = [batch.num_rows]
        if by:
            values = np.asarray(batch.column(by))
            ends = [*(np.flatnonzero(values[1:] != values[:-1]) + 1).tolist(), *ends]
        begin = 0
        for end in ends:
            for at in range(begin, end, size):
                yield batch.slice(at, min(size, end - at))
            begin = end


class Best:
    """The `k` highest scores of each query so far; of equal ones those with smaller ids."""

    def __init__(self, least: np.ndarray, k: int):
        self.k, self.least = k, least.copy()
        self.query, self.score, self.id = (np.zeros(0, np.int64) for _ in range(3))

    def offer(self, queries: np.ndarray, scores: np.ndarray, ids: np.ndarray, allowed: np.ndarray) -> None:
        """Take in the scores of `queries`, one line each, with the rows `ids`, where `allowed`."""
        scores = np.where(allowed, scores, LOWEST)
        least = self.least[queries]
        if len(ids) > self.k:
            least = np.maximum(least, np.partition(scores, len(ids) - self.k, axis=1)[:, len(ids) - self.k])
        line, at = np.nonzero((scores >= least[:, None]) & allowed)
        query = np.concatenate([self.query, queries[line]])
        score, found = np.concatenate([self.score, scores[line, at]]), np.concatenate([self.id, ids[at]])
        order = np.lexsort((found, -score, query))
        query = query[order]
        place = np.arange(len(query)) - np.searchsorted(query, query)
        kept = order[place < self.k]
        last = order[place == self.k - 1]
        self.query, self.score, self.id = query[place < self.k], score[kept], found[kept]
        self.least[query[place == self.k - 1]] = score[last]


def visits(blocks: DataFrame, pages: DataFrame) -> DataFrame:
    """Each block with each page of the cells that it asks for, the most promising cells first.

    `blocks` has block and cells, an array of (cell, rank), `pages` has page and cell; other columns
    of both come along. The pages of a block are dealt to several tasks, by the square root of
    their number: each finds its own best rows, which leaves few to merge.
    """
    shares = int(np.ceil(np.sqrt(max(1, pages.count()))))
    pairs = blocks.select("block", F.explode("cells").alias("c")).select("block", "c.*").join(
        pages.select("page", "cell"), "cell").withColumn("share", F.pmod(F.xxhash64("page"), F.lit(shares)))
    dealt = blocks.drop("cells").withColumn("share", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shares - 1).cast("long"))))
    return (pairs.drop("cell").join(pages, "page").join(dealt, ["block", "share"])
            .sortWithinPartitions("block", "share", "rank", "page"))


def highest(found: DataFrame, k: int, *keys: str) -> DataFrame:
    """The `k` rows with the highest score for each value of `keys`, with their rank from 1."""
    order = Window.partitionBy(*keys).orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
