"""Documents as JSON lines, and bulk-load files for a search index.

Every run writes to a folder of its own, so a reader never sees the files of two runs together.
What a search index holds is remembered from run to run, so that each load replaces the one before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.sinks.states import current_paths, publish

ENTRIES = "index_entries"


def write_documents(documents: DataFrame, folder: str) -> DataFrame:
    """Write (node_id, document) as JSON lines, the document as a nested object, and read them back.

    Nulls, numbers and text stay as they are in the document.
    """
    # Line breaks within a JSON text can only stand between its values.
    document = F.regexp_replace("document", r"[\r\n]+", " ")
    key = F.to_json(F.struct("node_id"))
    line = F.concat(F.regexp_replace(key, r"\}$", ""), F.lit(',"document":'), document, F.lit("}"))
    documents.select(line.alias("value")).write.mode("errorifexists").option("compression", "gzip").text(folder)
    return documents.sparkSession.read.schema("node_id string, document string").json(folder)


def write_maps(documents: DataFrame, folder: str) -> DataFrame:
    """Write flat documents as JSON lines with nulls kept, and read them back."""
    documents.write.mode("errorifexists").option("ignoreNullFields", "false").json(folder)
    return documents.sparkSession.read.schema(documents.schema).json(folder)


def write_search_index(documents: DataFrame, root_key: str, folder: str, index: str) -> DataFrame:
    """Load the documents into a search index and return each entry's id and source.

    The documents are written as JSON lines to ``folder`` and read back; an entry's source is the object
    under their root key.  ``index`` is the folder of states (see :mod:`tessera.sinks.states`) that
    remembers what the index holds, with a hash for each entry.  The bulk-load files in ``folder`` have
    only what differs from that: an action line and a source line for every new or changed entry, and
    a delete line for every one that is gone.  After loading them the index has exactly these entries.
    """
    write_documents(documents, f"{folder}/documents")
    spark = documents.sparkSession
    written = spark.read.schema(f"node_id string, document struct<{root_key}: string>").json(f"{folder}/documents")
    entries = written.select("node_id", F.col("document")[root_key].alias("source")).withColumn(
        "hash", F.sha2(F.col("source").cast("binary"), 256))
    held = current_paths(spark, index).get(ENTRIES)
    before = (spark.read.parquet(*held) if held else entries.limit(0)).select("node_id", F.col("hash").alias("old_hash"))
    changed = entries.join(before, "node_id", "full").where(~F.col("hash").eqNullSafe(F.col("old_hash")))
    key = F.struct(F.col("node_id").alias("_id"))
    action = F.when(F.col("hash").isNull(), F.to_json(F.struct(key.alias("delete")))).otherwise(
        F.concat(F.to_json(F.struct(key.alias("index"))), F.lit("\n"), "source"))
    changed.select(action.alias("value")).write.mode("errorifexists").text(f"{folder}/bulk")
    return publish(spark, index, {ENTRIES: entries}).table(ENTRIES).drop("hash")
