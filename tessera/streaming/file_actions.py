"""Continuous upload-state maintenance from a stream of completed storage actions.

Retried deliveries are removed by Spark's streaming de-duplication on
``action_id``; its state lives in the query checkpoint, so a restart never
counts a retry twice.  Each micro-batch appends its new actions to an action
log and recomputes the state of every file it touched from that file's whole
history, ordered by ts then action_id; a late action therefore lands where
its timestamp puts it.  Every micro-batch writes into folders named by its
batch id with overwrite, so a retried micro-batch replaces its own output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.utils import AnalysisException

from tessera.operators.files import initial_file_states, replay_actions

ACTION_SCHEMA = T.StructType([
    T.StructField("action_id", T.LongType()),
    T.StructField("did", T.StringType()),
    T.StructField("action", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("user_name", T.StringType()),
    T.StructField("ts", T.TimestampType()),
])


def _read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def start_file_action_stream(spark: SparkSession, source_dir: str, out_dir: str, checkpoint_dir: str,
                             nodes: DataFrame, file_index: DataFrame, dictionary: DataFrame,
                             max_files_per_trigger: int | None = None,
                             available_now: bool = True) -> StreamingQuery:
    """Start the stream over Parquet action files landing in ``source_dir``.

    Results go to ``out_dir/actions`` (the de-duplicated action log) and
    ``out_dir/states`` (per micro-batch, the recomputed state of touched files).
    """
    reader = spark.readStream.schema(ACTION_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    actions = reader.parquet(source_dir).dropDuplicates(["action_id"])

    def process(batch: DataFrame, batch_id: int) -> None:
        new = batch.select("did", "ts", "action_id", "action", "url")
        new.write.mode("overwrite").parquet(f"{out_dir}/actions/batch_id={batch_id}")
        log = spark.read.parquet(f"{out_dir}/actions").drop("batch_id")
        touched = spark.read.parquet(f"{out_dir}/actions/batch_id={batch_id}").select("did").distinct()
        history = log.join(touched, "did", "left_semi").dropDuplicates(["action_id"])
        states = replay_actions(history, initial_file_states(nodes, file_index, touched, dictionary))
        states.write.mode("overwrite").parquet(f"{out_dir}/states/batch_id={batch_id}")

    writer = actions.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_file_states(spark: SparkSession, out_dir: str) -> DataFrame:
    """Current state of every file: its row from the latest micro-batch that touched it."""
    states = _read_or_none(spark, f"{out_dir}/states")
    if states is None:
        return spark.createDataFrame([], "did string, file_state string, urls array<string>, rejected bigint")
    latest = states.groupBy("did").agg(F.max_by(F.struct("file_state", "urls", "rejected"), "batch_id").alias("s"))
    return latest.select("did", F.col("s.file_state").alias("file_state"), F.col("s.urls").alias("urls"),
                         F.col("s.rejected").alias("rejected"))
