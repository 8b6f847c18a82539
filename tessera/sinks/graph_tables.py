"""Writing the stored graph as one typed table per label plus the edge table.

The node table is read once and written once, partitioned by label, into a
staging folder of this run.  Each label's typed table then reads only its own
staging partition, so the cost is two passes over the nodes however many
labels the dictionary has (a per-label filter over the raw table would scan it
once per label).  Partitioning by ``project_id`` needs no shuffle: every task
writes its own files per project, so a project holding a third of the graph
spreads over all tasks.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import catalog
from tessera.session import ensure_checkpoint_dir

OUTPUT_CONF = "tessera.output.dir"
EDGES = "edges"
# Caps each written file; a hot project becomes many files, never one huge one.
MAX_RECORDS_PER_FILE = 5_000_000


def output_folder(spark: SparkSession, kind: str = "graph-tables") -> str:
    """A new folder for this run's output under the configured output root.

    The root is ``tessera.output.dir`` when set, else the session's reliable
    checkpoint folder (a shared folder on a cluster).
    """
    return f"{output_root(spark)}/{kind}-{uuid.uuid4().hex}"


def output_root(spark: SparkSession) -> str:
    return (spark.conf.get(OUTPUT_CONF, None) or ensure_checkpoint_dir(spark)).rstrip("/")


def _remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder this module created in the same run."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(p, True)


def write_graph_tables(spark: SparkSession, nodes: DataFrame, edges: DataFrame, dictionary: DataFrame,
                       folder: str) -> DataFrame:
    """Write ``<folder>/<label>`` (partitioned by project_id) and ``<folder>/edges``.

    Returns one row per written label and project with the number of rows
    written, plus one ``edges`` row; the counts are read back from the written
    tables.
    """
    staging = f"{folder}/_staging"
    (nodes.write.mode("errorifexists").option("maxRecordsPerFile", MAX_RECORDS_PER_FILE)
     .partitionBy("label").parquet(staging))
    written = spark.read.schema(nodes.schema).parquet(staging)
    # Label names come from the small partition listing of the staging folder.
    labels = sorted(r["label"] for r in written.select("label").distinct().collect())
    counts = []
    for label in labels:
        typed = catalog.read_label_table(written, dictionary, label)
        target = f"{folder}/{label}"
        (typed.write.mode("errorifexists").option("maxRecordsPerFile", MAX_RECORDS_PER_FILE)
         .partitionBy("project_id").parquet(target))
        counts.append(spark.read.schema(typed.schema).parquet(target).groupBy("project_id").count()
                      .select(F.lit(label).alias("label"), "project_id", F.col("count").alias("node_count")))
    edges.write.mode("errorifexists").option("maxRecordsPerFile", MAX_RECORDS_PER_FILE).parquet(f"{folder}/{EDGES}")
    counts.append(spark.read.parquet(f"{folder}/{EDGES}").groupBy().count().select(
        F.lit(EDGES).alias("label"), F.lit(None).cast("string").alias("project_id"),
        F.col("count").alias("node_count")))
    # Partition values are read back with the written schema, so a project id
    # that looks like a number stays a string.
    result = counts[0]
    for c in counts[1:]:
        result = result.unionByName(c)
    # The count frames read only the final tables, so the staging copy can go.
    _remove_own_folder(spark, staging)
    return result


WRITE_GRAPH_TABLES_SQL = """
SELECT label, project_id, count(*) AS node_count FROM graph_nodes GROUP BY label, project_id
UNION ALL
SELECT 'edges' AS label, CAST(NULL AS VARCHAR) AS project_id, count(*) AS node_count FROM graph_edges
"""
