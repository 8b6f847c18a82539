"""Language identification with bit-sliced Bloom filters of character n-grams.

One table of bit masks holds a Bloom filter for every language: bit i of an entry belongs to
language i. Looking an n-gram up in all filters at once takes as many reads as there are hash
functions, and the masks that come back, joined by AND, name every language that uses the n-gram.
A text gets the language with the most n-grams, after the lookups that a filter of that fullness
answers by mistake are taken off.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.columns import append, held_out
from tessera.llm.textarrays import LOWER, flat, mix, slices
from tessera.sources.tables import read_table

UNDETERMINED = "und"
#: Texts of each language that the filters are learned from, on average over possible samples.
SAMPLE_TEXTS = 4000
#: A language uses an n-gram if at least this share of its own n-grams are it, and this part of
#: the share it has in the language that uses it most.
LEAST_SHARE, LEAST_PART = 3e-6, 0.2
SLOTS, HASHES, LANES = 1 << 20, 2, 63
#: ASCII characters other than letters count as spaces.
FOLD = np.where((np.arange(256) < 128) & ~((LOWER > 96) & (LOWER < 123)), 32, LOWER).astype(np.uint8)


@dataclass
class LanguageFilters:
    """languages: names by bit; masks: a row of SLOTS bit masks for every LANES languages."""

    languages: list[str]
    masks: np.ndarray


def ngrams(part: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Every four bytes in a row within one text, as one number, and the number of their text."""
    data, offsets = flat(part.column("text"))
    if len(data) < 4:
        return np.zeros(0, np.uint32), np.zeros(0, np.int64)
    data = FOLD[data].astype(np.uint32)
    grams = data[:-3] << 24 | data[1:-2] << 16 | data[2:-1] << 8 | data[3:]
    owners = np.repeat(np.arange(part.num_rows), np.diff(offsets))
    whole = (owners[:-3] == owners[3:]) & (grams != 0x20202020)
    return grams[whole], owners[:-3][whole]


def slots(grams: np.ndarray) -> list[np.ndarray]:
    """Places of the n-grams in the table, one array for each hash function."""
    values = mix(grams.astype(np.uint64) + np.uint64(1))
    return [(values >> np.uint64(20 * k) & np.uint64(SLOTS - 1)).astype(np.int64) for k in range(HASHES)]


def _count(batches):
    for part in slices(batches):
        grams, owners = ngrams(part)
        tongues = part.column("lang").dictionary_encode()
        names, of = tongues.dictionary, np.asarray(tongues.indices)
        keys, n = np.unique(of[owners].astype(np.uint64) << np.uint64(32) | grams, return_counts=True)
        yield pa.RecordBatch.from_arrays(
            [names.take(pa.array((keys >> np.uint64(32)).astype(np.int64))),
             pa.array((keys & np.uint64(0xFFFFFFFF)).astype(np.int64)), pa.array(n)], names=["lang", "gram", "n"])


def learn_languages(docs: DataFrame, sample: int = SAMPLE_TEXTS) -> LanguageFilters:
    """Learn the filters from columns doc_id, text and lang.

    Rows without a text or language are left out. Of a language with more than `sample` rows,
    those with the lowest hashed ids are taken, about `sample` of them. What reaches the driver is
    the finished table, whose size is fixed.
    """
    known = docs.where("lang is not null and text is not null")
    sizes = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}
    names = sorted(sizes)
    masks = np.zeros((max(1, -(-len(names) // LANES)), SLOTS), np.int64)
    if not names:
        return LanguageFilters(names, masks)
    spark = docs.sparkSession
    about = F.broadcast(spark.createDataFrame(
        [(x, i // LANES, 1 << i % LANES, min(1.0, sample / sizes[x])) for i, x in enumerate(names)],
        "lang string, plane int, bit long, part double"))
    drawn = (F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < F.col("part") * (1 << 20))
    counts = (known.select("doc_id", "lang", "text").join(about, "lang").where(drawn).select("lang", "text")
              .mapInArrow(_count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n")))
    counts = counts.checkpoint()
    totals = F.broadcast(counts.groupBy("lang").agg(F.sum("n").alias("total")))
    shares = counts.join(totals, "lang").select("lang", "gram", (F.col("n") / F.col("total")).alias("share"))
    top = shares.groupBy("gram").agg(F.max("share").alias("top"))
    used = (shares.join(top, "gram").where(F.col("share") >= F.greatest(F.lit(LEAST_SHARE), F.col("top") * LEAST_PART))
            .join(about, "lang").groupBy("gram", "plane").agg(F.bit_or("bit").alias("mask")).toArrow())
    grams, planes, bits = (np.asarray(used.column(x)) for x in ("gram", "plane", "mask"))
    for at in slots(grams):
        np.bitwise_or.at(masks, (planes, at), bits)
    return LanguageFilters(names, masks)


def has_letters(text: str = "text") -> Column:
    """Whether a text has a letter of any script; null texts have none."""
    return F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False))


def identify_languages(docs: DataFrame, filters: LanguageFilters) -> DataFrame:
    """`docs` with lang_pred, the language of the whole text, and score, from 0 to 1.

    The score is the share of the winner among the n-grams that any language uses. A text that is
    null or has no letter is `und` with score 0, and so is every text if no language was learned.
    One with letters but no known n-gram gets the first language and score 0, and so do ties.
    """
    languages, masks = filters.languages, filters.masks
    if not languages:
        return docs.withColumns({"lang_pred": F.lit(UNDETERMINED), "score": F.lit(0.0)})
    lanes = [(i // LANES, np.int64(1 << i % LANES)) for i in range(len(languages))]
    wrong = [float(np.mean(masks[p] & bit != 0)) ** HASHES for p, bit in lanes]

    def predict(part: pa.RecordBatch) -> list:
        grams, owners = ngrams(part)
        at = slots(grams)
        found = np.bitwise_and.reduce([masks[:, x] for x in at])
        total = np.bincount(owners, minlength=part.num_rows)
        hits = np.empty((len(languages), part.num_rows))
        for k, (plane, bit) in enumerate(lanes):
            n = np.bincount(owners[found[plane] & bit != 0], minlength=part.num_rows)
            hits[k] = np.maximum(0, (n - total * wrong[k]) / max(1 - wrong[k], 1e-9))
        best = hits.argmax(axis=0)
        score = hits.max(axis=0) / np.maximum(hits.sum(axis=0), 1e-9)
        return [pa.array([languages[k] for k in best], pa.string()), score]

    letters = has_letters()
    return append(docs, "lang_pred string, score double", predict).withColumns({
        "lang_pred": F.when(letters, F.col("lang_pred")).otherwise(UNDETERMINED),
        "score": F.when(letters, F.col("score")).otherwise(0.0)})


def predict_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from four fifths of the labelled ones."""
    docs = read_table(spark, folder, "documents")
    filters = learn_languages(docs.where(~held_out()))
    return identify_languages(docs.select("doc_id", held_out().alias("held_out"), "text"), filters).select(
        "doc_id", "held_out", "lang_pred", "score")
