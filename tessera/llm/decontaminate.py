"""Finding passages of benchmark items in documents by winnowing.

Every window of consecutive words is stood for by the smallest hash among its shorter word runs.
Equal windows have equal fingerprints, so a document and an item that share a window always share
a fingerprint, and comparing these finds every shared passage. Where fingerprints agree the words
themselves are compared, and hits next to each other grow together.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.columns import append
from tessera.llm.textarrays import LOWER, flat, prefix_hashes, run_hashes, slices, span_hashes, words
from tessera.session import ensure_checkpoint_dir
from tessera.sources.tables import read_table

WINDOW, RUN = 10, 5
#: Words are made of digits, letters and all characters beyond ASCII.
WORD_BYTES = np.isin(np.arange(256), [*range(48, 58), *range(97, 123), *range(128, 256)])
#: Bits of the filter that keeps document windows without a counterpart out of the join.
FILTER_BITS = 1 << 24
WINDOWS = "array<struct<at:int, length:int, words:string>>"


class Windows:
    """The word windows of a run of texts, with a fingerprint for each."""

    def __init__(self, column: pa.Array):
        data, offsets = flat(column)
        self.data = LOWER[data]
        self.starts, self.ends, self.owners = words(self.data, offsets, WORD_BYTES)
        self.hashes = span_hashes(prefix_hashes(self.data), self.starts, self.ends)
        self.counts = np.bincount(self.owners, minlength=len(column))
        self.first = np.concatenate([[0], np.cumsum(self.counts)])

    def of(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """First word and fingerprint of every window of `length` words."""
        n, run = len(self.hashes), min(length, RUN)
        if n < length:
            return np.zeros(0, np.int64), np.zeros(0, np.uint64)
        values, at = run_hashes(self.hashes, self.owners, run)
        runs = np.zeros(n, np.uint64)
        runs[at] = values
        least = np.minimum.reduce([runs[k : n - length + 1 + k] for k in range(length - run + 1)])
        begin = np.flatnonzero(self.owners[length - 1 :] == self.owners[: n - length + 1])
        return begin, least[begin]

    def text(self, begin: int, length: int) -> str:
        spans = zip(self.starts[begin : begin + length].tolist(), self.ends[begin : begin + length].tolist())
        return b" ".join([self.data[a:b].tobytes() for a, b in spans]).decode(errors="replace")


def _bit(fingerprints: np.ndarray) -> np.ndarray:
    return (fingerprints % np.uint64(FILTER_BITS)).astype(np.int64)


def _item_windows(batches):
    for part in slices(batches):
        found = Windows(part.column("text"))
        rows = []
        for i, n in enumerate(found.counts.tolist()):
            length = min(n, WINDOW)
            rows += [(i, length, b) for b in range(int(found.first[i]), int(found.first[i]) + n - length + 1) if n]
        prints = {length: dict(zip(*(x.tolist() for x in found.of(length)))) for length in {r[1] for r in rows}}
        yield pa.RecordBatch.from_arrays([
            part.column("item_id").take(pa.array([r[0] for r in rows], pa.int64())),
            pa.array([r[1] for r in rows], pa.int32()), pa.array([found.text(b, n) for _, n, b in rows], pa.string()),
            pa.array(_bit(np.array([prints[n][b] for _, n, b in rows], np.uint64)))],
            names=["item_id", "length", "words", "bit"])


def find_leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Per document doc_id, n_words, hits and items.

    `docs` has doc_id and text, `items` item_id and text. A window is WINDOW consecutive words of an
    item; an item with fewer words, but not none, is one window. hits: place and length, in words,
    of every occurrence of a window in the document, in order; items: the sorted ids, as strings,
    of the items that these belong to. A null text has no words; items without an id are left out.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    windows = (items.where("item_id is not null").select(F.col("item_id").cast("string"), "text")
               .mapInArrow(_item_windows, "item_id string, length int, words string, bit long").checkpoint())
    cells = windows.groupBy((F.col("bit") / 64).cast("int").alias("cell")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(bit % 64 AS int))")).alias("mask")).toArrow()
    filled = np.zeros(FILTER_BITS // 64, np.int64)
    filled[np.asarray(cells.column("cell"))] = np.asarray(cells.column("mask"))
    lengths = sorted(r[0] for r in windows.select("length").distinct().collect())

    def candidates(part: pa.RecordBatch) -> list:
        found = Windows(part.column("text"))
        lists: list[list] = [[] for _ in range(part.num_rows)]
        for length in lengths:
            begin, prints = found.of(length)
            at = _bit(prints)
            for b in begin[filled[at >> 6] >> (at & 63) & 1 == 1].tolist():
                i = int(found.owners[b])
                lists[i].append({"at": b - int(found.first[i]), "length": length, "words": found.text(b, length)})
        kind = pa.list_(pa.struct([("at", pa.int32()), ("length", pa.int32()), ("words", pa.string())]))
        return [pa.array(found.counts), pa.array(lists, kind)]

    rows = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("row"))
    rows = append(rows, f"n_words long, windows {WINDOWS}", candidates).drop("text").checkpoint()
    known = windows.groupBy("words").agg(F.array_sort(F.collect_set("item_id")).alias("ids"))
    hits = (rows.select("row", F.explode("windows").alias("w")).select("row", "w.*").join(known, "words")
            .groupBy("row").agg(F.array_sort(F.collect_set(F.struct("at", "length"))).alias("hits"),
                                F.array_sort(F.array_distinct(F.flatten(F.collect_set("ids")))).alias("items")))
    return rows.select("doc_id", "n_words", "row").join(hits, "row", "left").select(
        "doc_id", "n_words", F.coalesce("hits", F.array()).alias("hits"), F.coalesce("items", F.array()).alias("items"))


def hit_words(hits: Column) -> Column:
    """Number of words in any of the hits, which are in order and may overlap."""
    start = F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).alias("end"))
    return F.aggregate(hits, start, lambda s, h: F.struct(
        (s["n"] + F.greatest(F.lit(0), h["at"] + h["length"] - F.greatest(s["end"], h["at"]))).alias("n"),
        F.greatest(s["end"], h["at"] + h["length"]).alias("end")), lambda s: s["n"])


def check_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents hold passages of which benchmark items."""
    found = find_leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return found.withColumn("n_hit", hit_words(F.col("hits"))).select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"))
