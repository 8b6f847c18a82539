"""Document fingerprints from Lempel-Ziv phrases.

A compressor cuts a text into phrases, each one a known phrase and one more byte. Texts that would
compress well together have many phrases in common, so the overlap of their phrase sets measures
likeness without comparing the texts. A fingerprint keeps the smallest hash in each of BINS equal
parts of the hash range, from which that overlap can be estimated.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.textarrays import mix, prefix_hashes, span_hashes
from tessera.session import ensure_checkpoint_dir
from tessera.sources.tables import read_table

BINS = 128
EMPTY = 0xFFFF


class Phrases:
    """The phrases of a text as it is read from left to right, one piece after another."""

    def __init__(self):
        self.table: dict[int, int] = {}
        self.node, self.read, self.ends = 0, 0, []

    def copy(self) -> Phrases:
        other = Phrases()
        other.table, other.ends, other.node, other.read = self.table.copy(), self.ends.copy(), self.node, self.read
        return other

    def add(self, data: bytes) -> Phrases:
        table, node, ends = self.table, self.node, self.ends
        get = table.get
        for at, byte in enumerate(data, self.read + 1):
            key = node << 8 | byte
            node = get(key, 0)
            if not node:
                table[key] = len(table) + 1
                ends.append(at)
        self.node, self.read = node, self.read + len(data)
        return self


def fingerprint(data: bytes, phrases: Phrases) -> np.ndarray:
    """Per bin the smallest hash of a phrase, shortened to 16 bits; EMPTY where none falls."""
    out = np.full(BINS, EMPTY, np.uint16)
    if not phrases.ends:
        return out
    ends = np.array(phrases.ends)
    starts = np.concatenate([[0], ends[:-1]])
    hashes = np.sort(span_hashes(prefix_hashes(np.frombuffer(data, np.uint8)), starts, ends))
    bins, first = np.unique(hashes >> np.uint64(64 - BINS.bit_length() + 1), return_index=True)
    out[bins.astype(np.int64)] = mix(hashes[first]) % np.uint64(EMPTY)
    return out


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Estimated overlap of two phrase sets, from 0 to 1; that of two empty texts is 1."""
    used = (a != EMPTY) | (b != EMPTY)
    return float((a[used] == b[used]).mean()) if used.any() else 1.0


def _compare(batches, names):
    """Fingerprint texts that arrive in order, each with the one that follows it.

    A row marked `follows` is the first of the next range; nothing more is read after it.
    """
    last = None
    rows: list[tuple] = []

    def pair(one, two):
        (doc_id, text, data, cut, at_cut, own), (_, after, _, _, _, other) = one, two
        k = len(text) // 3
        tail = after[:k]
        edited = data[:cut] + tail.encode()
        changed = fingerprint(edited, at_cut.add(tail.encode()))
        rows.append((doc_id, len(text), hashlib.sha256(edited).hexdigest(), own.tobytes().hex(),
                     changed.tobytes().hex(), likeness(own, changed), likeness(own, other)))

    for batch in batches:
        for doc_id, text, follows in zip(*(batch.column(x).to_pylist() for x in ("doc_id", "text", "follows"))):
            text = text or ""
            data = text.encode()
            cut = len(text[: len(text) - len(text) // 3].encode())
            phrases = Phrases().add(data[:cut])
            at_cut = phrases.copy()
            here = doc_id, text, data, cut, at_cut, fingerprint(data, phrases.add(data[cut:]))
            if last:
                pair(last, here)
            last = None if follows else here
            if follows:
                break
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*rows)], names=names)
            rows.clear()


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Fingerprints of all texts, of edited versions of them, and how alike these and neighbours are.

    Documents stand in descending order of doc_id, and the first follows the last. The edited text
    has its last third replaced by the beginning of the next document. Columns: doc_id, n_chars,
    edited_sha256, fingerprint, edited_fingerprint, near_edited and near_next. Null texts count as
    empty; rows of equal doc_id are ordered by text, and those without one come last.

    Texts are shuffled once, into ranges of ids; each range also gets the first text of the next.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    place = F.coalesce(F.col("doc_id").cast("double"), F.lit(-1e300))
    ids = docs.select("doc_id", place.alias("place"))
    cuts = sorted(set(ids.approxQuantile("place", [k / parts for k in range(1, parts)], 0.1 / parts)))
    splits = [-float("inf"), *(cuts or [0.0]), float("inf")]
    ranged = Bucketizer(splits=splits, inputCol="place", outputCol="range").transform
    heads = ranged(ids).groupBy("range").agg(F.max("place").alias("place")).orderBy(F.desc("range")).collect()
    firsts = spark.createDataFrame(
        [(heads[(k + 1) % len(heads)]["place"], int(x["range"])) for k, x in enumerate(heads)],
        "place double, range int")
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), place.alias("place"))
    follows = rows.join(F.broadcast(firsts), "place").select("doc_id", "text", "range", F.lit(True).alias("follows"))
    rows = ranged(rows).select("doc_id", "text", F.col("range").cast("int"), F.lit(False).alias("follows"))
    schema = ("doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
              "near_edited double, near_next double")
    names = [x.split()[0] for x in schema.split(", ")]
    ordered = rows.union(follows).repartitionById(len(splits) - 1, F.col("range")).sortWithinPartitions(
        "follows", F.desc_nulls_last("doc_id"), "text")
    return ordered.mapInArrow(lambda batches: _compare(batches, names), schema)


def fingerprint_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document and of its edited version."""
    return fingerprint_documents(read_table(spark, folder, "documents"))
