"""The batch log: outcome dashboards, restart recovery and dry-run resolution."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def utc_month(ts) -> F.Column:
    """First day of the UTC month of a timestamp, independent of the session zone."""
    day = F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int")
    return F.trunc(F.date_from_unix_date(day), "month")


BATCH_OUTCOME_COUNTS_SQL = """
SELECT project_id,
       CAST(date_trunc('month', timezone('UTC', created_ts)) AS DATE) AS month,
       count(*) AS batches,
       count(*) FILTER (WHERE state = 'SUCCEEDED') AS succeeded,
       count(*) FILTER (WHERE state = 'FAILED') AS failed,
       count(*) FILTER (WHERE state = 'ERRORED') AS errored,
       count(*) FILTER (WHERE state = 'PENDING') AS pending,
       count(*) FILTER (WHERE is_dry_run) AS dry_runs,
       count(*) FILTER (WHERE is_dry_run AND state = 'SUCCEEDED' AND closed IS NOT TRUE
                        AND committed_by IS NULL) AS open_dry_runs
FROM batch_log GROUP BY ALL
"""


def batch_outcome_counts(batch_log: DataFrame) -> DataFrame:
    """Outcome counts per project and UTC month of the batch log."""
    st = F.col("state")
    return (batch_log.groupBy("project_id", utc_month(F.col("created_ts")).alias("month"))
            .agg(F.count(F.lit(1)).alias("batches"),
                 F.count_if(st == "SUCCEEDED").alias("succeeded"),
                 F.count_if(st == "FAILED").alias("failed"),
                 F.count_if(st == "ERRORED").alias("errored"),
                 F.count_if(st == "PENDING").alias("pending"),
                 F.count_if(F.col("is_dry_run")).alias("dry_runs"),
                 F.count_if(F.col("is_dry_run") & (st == "SUCCEEDED")
                            & ~F.coalesce(F.col("closed"), F.lit(False))
                            & F.col("committed_by").isNull()).alias("open_dry_runs")))


PENDING_BATCHES_SQL = """
WITH d AS (SELECT DISTINCT * FROM submitted_docs),
b AS (
  SELECT batch_id, min(project_id) AS project_id, bool_or(is_dry_run) AS is_dry_run,
         count(DISTINCT doc_name) AS doc_count, min(received_ts) AS first_received
  FROM d GROUP BY batch_id
)
SELECT b.batch_id, b.project_id, b.is_dry_run,
       CASE WHEN l.batch_id IS NULL THEN 'unlogged' ELSE 'pending' END AS reason,
       b.doc_count, b.first_received
FROM b LEFT JOIN batch_log l ON l.batch_id = b.batch_id
WHERE l.batch_id IS NULL OR l.state = 'PENDING'
"""


def pending_batches(submitted_docs: DataFrame, batch_log: DataFrame) -> DataFrame:
    """Submitted batches with no final outcome: never logged, or logged PENDING."""
    b = (submitted_docs.groupBy("batch_id")
         .agg(F.min("project_id").alias("project_id"),
              F.bool_or("is_dry_run").alias("is_dry_run"),
              F.count_distinct("doc_name").alias("doc_count"),
              F.min("received_ts").alias("first_received")))
    log = batch_log.select("batch_id", F.col("state").alias("_state"))
    return (b.join(log, "batch_id", "left")
            .filter(F.col("_state").isNull() | (F.col("_state") == "PENDING"))
            .select("batch_id", "project_id", "is_dry_run",
                    F.when(F.col("_state").isNull(), "unlogged").otherwise("pending").alias("reason"),
                    "doc_count", "first_received"))


def resolve_dry_runs(requests: DataFrame, batch_log: DataFrame) -> DataFrame:
    """Decide commit and close requests for dry-run batches.

    A dry run can be committed or closed once.  Each request sees the outcomes
    of earlier ones (ts order, ties by request_id), so for every target batch
    the earliest request that is valid against the logged state wins and every
    other request on that batch is refused.  That is a windowed minimum per
    target, with no sequential replay.
    """
    reqs = (requests.filter(F.col("action").isin("commit_dry_run", "close_dry_run"))
            .select("request_id", "ts", "action", "project_id",
                    F.try_variant_get(F.col("body_v"), "$.batch_id", "bigint").alias("batch_id")))
    log = batch_log.select("batch_id", F.col("project_id").alias("log_project"), "is_dry_run",
                           "state", "closed", "committed_by")
    j = reqs.join(log, "batch_id", "left")
    open_run = F.col("is_dry_run").eqNullSafe(True) & ~F.coalesce(F.col("closed"), F.lit(False)) \
        & F.col("committed_by").isNull()
    valid = F.when(F.col("action") == "commit_dry_run",
                   open_run & (F.col("state") == "SUCCEEDED") & (F.col("log_project") == F.col("project_id"))) \
        .otherwise(open_run)
    valid = F.coalesce(valid, F.lit(False))
    w = Window.partitionBy("batch_id")
    first_valid = F.min(F.when(valid, F.struct("ts", "request_id"))).over(w)
    won = valid & (F.struct("ts", "request_id") == first_valid)
    return j.select("request_id", "batch_id",
                    F.when(won & (F.col("action") == "commit_dry_run"), "commit")
                    .when(won, "close").otherwise("refused").alias("outcome"))
