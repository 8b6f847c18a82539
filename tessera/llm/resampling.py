"""Drawing documents that resemble a target collection, by importance weights of hashed n-grams.

Every run of one or two words falls into one of BUCKETS by its CRC. A bucket's gain tells how much
more common it is in the target than in the documents; the mean gain of a document's runs is its
weight. Gumbel noise, fixed by doc_id, is added to the weights, so that the highest sums are a
sample without replacement in which documents like the target are likelier.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.columns import append, stored
from tessera.llm.decontaminate import WORD_BYTES
from tessera.llm.textarrays import LOWER, flat, prefix_hashes, span_hashes, words
from tessera.sources.tables import read_table

BUCKETS = 10_000
#: Stands in a document's bucket list where its last word has no successor.
NONE = BUCKETS
LEAST_WORDS, DRAWN_PERCENT, SEED = 20, 25, 7
#: Runs of more bytes are rare and get their CRC one at a time.
WIDEST = 96
SPACE = 32


def _crc_table() -> np.ndarray:
    values = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        values = np.where(values & 1, values >> 1 ^ np.uint32(0xEDB88320), values >> 1)
    return values


CRC_TABLE = _crc_table()


def crc32_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The CRC-32 of each span of `data`.

    Spans of equal length form a matrix with one byte position per line, and all their checksums
    advance by one position at a time.
    """
    found = np.zeros(len(starts), np.uint32)
    lengths = ends - starts
    order = np.argsort(lengths, kind="stable")
    widths, first = np.unique(lengths[order], return_index=True)
    for width, rows in zip(widths.tolist(), np.split(order, first[1:])):
        if width > WIDEST:
            found[rows] = [zlib.crc32(data[a : a + width].tobytes()) for a in starts[rows].tolist()]
            continue
        matrix = data[np.arange(width)[:, None] + starts[rows]]
        sums = np.full(len(rows), 0xFFFFFFFF, np.uint32)
        for line in matrix:
            sums = CRC_TABLE[(sums ^ line) & 0xFF] ^ sums >> np.uint32(8)
        found[rows] = ~sums
    return found


def _spaced(column: pa.Array) -> tuple[np.ndarray, ...]:
    """The words of all texts with one space after each, and the start, end and text of each word."""
    data, offsets = flat(column)
    data = LOWER[data]
    starts, ends, owners = words(data, offsets, WORD_BYTES)
    places = np.cumsum(np.concatenate([[0], ends - starts + 1]))
    steps = np.ones(places[-1], np.int64)
    steps[:1] = starts[:1]
    steps[places[1:-1]] = starts[1:] - ends[:-1]
    at = np.cumsum(steps)
    after = places[1:] - 1
    at[after] = 0
    line = data[at] if len(data) else np.zeros(0, np.uint8)
    line[after] = SPACE
    return line, places[:-1], after, owners


def _bucket_lists(part: pa.RecordBatch) -> list:
    line, starts, ends, owners = _spaced(part.column("text"))
    follows = np.flatnonzero(owners[1:] == owners[:-1])
    begins, stops = np.concatenate([starts, starts[follows]]), np.concatenate([ends, ends[follows + 1]])
    _, first, which = np.unique(span_hashes(prefix_hashes(line), begins, stops), return_index=True, return_inverse=True)
    buckets = (crc32_spans(line, begins[first], stops[first]) % BUCKETS).astype(np.uint16)[which]
    lists = np.full((len(starts), 2), NONE, np.uint16)
    lists[:, 0] = buckets[: len(starts)]
    lists[follows, 1] = buckets[len(starts) :]
    counts = np.bincount(owners, minlength=part.num_rows)
    places = np.concatenate([[0], np.cumsum(counts)]) * lists.itemsize * 2
    column = pa.Array.from_buffers(pa.large_binary(), part.num_rows,
                                   [None, pa.py_buffer(places.astype(np.int64)), pa.py_buffer(lists)])
    return [pa.array(counts), column.cast(pa.binary())]


def hash_features(docs: DataFrame) -> DataFrame:
    """`docs` with n_words, and as `buckets` two 16-bit numbers for each word instead of the text.

    They are the buckets of the word and of the word with its successor; the last one has none.
    """
    return append(docs, "n_words long, buckets binary", _bucket_lists).drop("text")


def bucket_counts(features: DataFrame) -> np.ndarray:
    """How many runs of all texts fall into each bucket."""
    def count(batches):
        total = np.zeros(BUCKETS + 1, np.int64)
        for batch in batches:
            total += np.bincount(flat(batch.column(0))[0].view(np.uint16), minlength=BUCKETS + 1)
        used = np.flatnonzero(total[:BUCKETS])
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["bucket", "n"])

    found = features.select("buckets").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(
        F.sum("n").alias("n")).toArrow()
    counts = np.zeros(BUCKETS, np.int64)
    counts[np.asarray(found.column("bucket"))] = np.asarray(found.column("n"))
    return counts


def bucket_gains(counts: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times the logarithm of how much likelier each bucket is in the target, floored."""
    s, t = counts.astype(float), target.astype(float)
    ratio = (t + 1) * (s.sum() + BUCKETS) / ((s + 1) * (t.sum() + BUCKETS))
    return np.floor(1000 * np.log(ratio)).astype(np.int64)


def weigh(features: DataFrame, gains: np.ndarray) -> DataFrame:
    """`features` with n_features and weight, the floored mean gain of a text's runs, instead of buckets."""
    known = np.concatenate([gains, [0]])

    def compute(part: pa.RecordBatch) -> list:
        data, offsets = flat(part.column("buckets"))
        sums = np.concatenate([[0], np.cumsum(known[data.view(np.uint16)])])[offsets // 2]
        n = np.maximum(offsets[1:] // 2 - offsets[:-1] // 2 - 1, 0)
        return [n, (sums[1:] - sums[:-1]) // np.maximum(n, 1)]

    return append(features, "n_features long, weight long", compute, text="buckets").drop("buckets")


def draw(weighed: DataFrame, percent: int = DRAWN_PERCENT, seed: int = SEED) -> DataFrame:
    """`weighed` with score and rank; rank is null for documents that aren't drawn.

    Of the documents with LEAST_WORDS words the given percentage with the highest scores is drawn,
    ties going to the smaller doc_id. Scores are whole numbers within a range that the logarithms
    bound, so their counts fit on one machine, and only rows of one score have to be put in order.
    """
    key = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    drawn = F.conv(F.substring(F.sha2(key.cast("binary"), 256), 1, 8), 16, 10).cast("double")
    noise = F.floor(-1000 * F.log(-F.log((drawn + 0.5) / 4294967296.0)))
    rows = weighed.withColumn("score", (F.col("weight") + noise).cast("long")).withColumn(
        "fit", F.col("n_words") >= LEAST_WORDS)
    counts = rows.where("fit").groupBy("score").count().toArrow().sort_by([("score", "descending")])
    n = np.asarray(counts.column("count"), np.int64)
    quota = int(n.sum()) * percent // 100
    before = np.cumsum(n) - n
    above = rows.sparkSession.createDataFrame(
        list(zip(counts.column("score").to_pylist(), before.tolist()))[: int((before < quota).sum())],
        "score long, before long")
    chosen = F.broadcast(above.withColumn("fit", F.lit(True)))
    order = Window.partitionBy("score", "fit").orderBy(F.col("doc_id").asc_nulls_last(), "n_features")
    rank = F.col("before") + F.row_number().over(order)
    return rows.join(chosen, ["score", "fit"], "left").withColumn(
        "rank", F.when(rank <= quota, rank).cast("long")).drop("fit", "before")


def resample(docs: DataFrame, target: DataFrame, percent: int = DRAWN_PERCENT, seed: int = SEED) -> DataFrame:
    """Per document doc_id, n_words, n_features, weight, score and rank among those drawn.

    `docs` has doc_id and text, `target` has text; other columns are ignored. A null text has no
    words, weight 0 and is never drawn. Rows that repeat a doc_id are documents of their own, and an
    empty target only lowers the gain of common buckets.
    """
    features = stored(hash_features(docs.select("doc_id", "text")))
    gains = bucket_gains(bucket_counts(features), bucket_counts(hash_features(target.select("text"))))
    return draw(stored(weigh(features, gains)), percent, seed)


def resample_documents(spark: SparkSession, folder: str) -> DataFrame:
    """A quarter of the documents, drawn to resemble the benchmark texts."""
    return resample(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")).select(
        "doc_id", "n_features", "weight", "score", "rank")
