"""A training corpus from raw documents: one language each, no copies, no benchmark leaks, tokens.

Every stage works on all that the one before it kept, written as Parquet to the shared checkpoint
folder, so that a lost executor costs part of one stage at most.
"""

from __future__ import annotations

import functools
import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.columns import small_batches, stored
from tessera.llm.decontaminate import find_leaks
from tessera.llm.language import UNDETERMINED, has_letters, identify_languages, learn_languages
from tessera.llm.ngram_join import group_near_copies
from tessera.llm.sentencepiece_codec import MODEL, encode_texts
from tessera.llm.suffix_dedup import remove_repeats
from tessera.sources.tables import read_table


#: Columns of documents that stages may read or change.
KNOWN = ("doc_id", "text", "lang", "source", "n_chars")


def own_names(stage: Callable) -> Callable:
    """A stage that leaves all further columns as they are, whatever names it gives to its own."""
    @functools.wraps(stage)
    def run_stage(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
        names = {name: f"further_{i}" for i, name in enumerate(docs.columns) if name not in KNOWN}
        done = stage(spark, docs.withColumnsRenamed(names), folder)
        return done.withColumnsRenamed({new: old for old, new in names.items()})

    return run_stage


@own_names
def keep_identified(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose language can be told; those without a letter go.

    Where no document has a language to learn from, all others stay.
    """
    filters = learn_languages(docs)
    if not filters.languages:
        return docs.where(has_letters())
    found = identify_languages(docs, filters)
    return found.where(F.col("lang_pred") != UNDETERMINED).select(docs.columns)


def unrepeated(docs: DataFrame) -> DataFrame:
    """One row of those that are alike in doc_id and text, with or without doc_id.

    Only rows whose hash occurs again are compared, so that the other texts need not be shuffled.
    """
    marked = docs.withColumn("mark", F.xxhash64("doc_id", "text"))
    again = stored(marked.groupBy("mark").count().where("count > 1").select("mark"))
    return marked.join(again, "mark", "left_anti").union(
        marked.join(again, "mark", "left_semi").dropDuplicates(["doc_id", "text"])).select(docs.columns)


@own_names
def keep_one_copy(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of each group of near-copies the document with the smallest doc_id, and of equal rows one."""
    groups = group_near_copies(docs)
    others = groups.where("doc_id <> component_id").select("doc_id")
    return unrepeated(docs).join(others, "doc_id", "left_anti").select(docs.columns)


@own_names
def cut_repeats(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents without the passages that stand in earlier ones.

    Characters stay whole; n_chars follows the text, and documents of which nothing is left go.
    """
    left = remove_repeats(docs, whole_characters=True)
    text = F.when(F.size("spans") == 0, F.col("text")).otherwise(F.decode("kept", "UTF-8"))
    left = left.withColumn("text", text).where("size(spans) = 0 or text <> ''")
    if "n_chars" in docs.columns:
        left = left.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return left.select(docs.columns)


@own_names
def drop_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without a passage of a benchmark item."""
    leaks = find_leaks(docs, read_table(spark, folder, "benchmark"))
    return docs.join(leaks.where("size(hits) > 0").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Each document's token ids, and the text that they give back."""
    coded = encode_texts(docs, os.path.join(os.environ["TOKENIZER_DIR"], MODEL))
    return coded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), "ids", "decoded")


STAGES = [
    ("language identification", keep_identified),
    ("n-gram Jaccard join", keep_one_copy),
    ("suffix-array de-duplication", cut_repeats),
    ("benchmark decontamination", drop_leaks),
    ("SentencePiece encoding and decoding", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = read_table(spark, folder, "documents")
    with small_batches(spark):
        for _, stage in STAGES:
            docs = stored(stage(spark, docs, folder))
    return docs
