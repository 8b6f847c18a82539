"""Versions of stored entities with their times of validity, and the graph as it was at any time."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions import jsonv
from tessera.operators.merge import ENTITY_KEY, change_snapshots, seq

FIXED = ["project_id", "label", "submitter_id"]


def entity_history(targets: DataFrame, nodes: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Every version of every entity, each valid from valid_from until just before valid_to.

    A stored entity's first version is as stored and begins when it was created; each entity of
    ``targets`` (see :func:`tessera.operators.merge.match_updates`) adds the next one.  A version that
    arrives with an earlier time than the one before it begins when that one does, so time never runs
    back.  Only the entities that have changed are put in order.
    """
    snapshots = change_snapshots(targets, nodes, dictionary).drop("submitter", "received_ts")
    sid = jsonv.as_string(F.col("fields")["submitter_id"]).alias("submitter_id")
    changes = snapshots.join(targets.select(*ENTITY_KEY, "target_id", "project_id", "label", sid, "received_ts"), ENTITY_KEY)
    changes = changes.select(F.col("target_id").alias("node_id"), seq().alias("_seq"), *FIXED,
                             F.col("new_props").alias("props"), F.col("received_ts").alias("_from"))
    stored = nodes.select("node_id", F.lit(None).cast(changes.schema["_seq"].dataType).alias("_seq"), *FIXED, "props",
                          F.col("created_datetime").alias("_from"))
    touched = changes.select("node_id").distinct()
    order = Window.partitionBy("node_id").orderBy(F.col("_seq").asc_nulls_first())
    first = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    versions = stored.join(touched, "node_id", "left_semi").unionByName(changes).select(
        "node_id", (F.row_number().over(order) - 1).alias("version"),
        *[F.first(c).over(first).alias(c) for c in FIXED], "props", F.max("_from").over(first).alias("valid_from"))
    versions = versions.withColumn("valid_to", F.lead("valid_from").over(Window.partitionBy("node_id").orderBy("version")))
    return versions.unionByName(stored.join(touched, "node_id", "left_anti").select(
        "node_id", F.lit(0).alias("version"), *FIXED, "props", F.col("_from").alias("valid_from"),
        F.lit(None).cast("timestamp").alias("valid_to")))


def as_of(history: DataFrame, time: dt.datetime) -> DataFrame:
    """The entities as they were at a time: at most one version of each."""
    at = F.lit(time)
    return history.filter((F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at)))
