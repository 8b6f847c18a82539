"""Adding computed columns to a table inside Spark tasks, one run of texts at a time."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.llm.textarrays import slices
from tessera.session import ensure_checkpoint_dir

HELD_OUT_PARTS = 5


def append(table: DataFrame, fields: str, compute: Callable[[pa.RecordBatch], list],
           text: str = "text") -> DataFrame:
    """`table` with the columns that `compute` makes from each run of its rows.

    `fields` is a DDL list of the new columns. A column that has one of their names is replaced.
    """
    new = T._parse_datatype_string(fields)
    kept = [x for x in table.schema.fields if x.name not in new.names]
    schema = T.StructType(kept + new.fields)

    def run(batches):
        for part in slices(batches, text):
            made = [x if isinstance(x, pa.Array) else pa.array(x) for x in compute(part)]
            yield pa.RecordBatch.from_arrays([*part.columns, *made], names=schema.names)

    return table.select(*(F.col(f"`{x.name}`") for x in kept)).mapInArrow(run, schema)


def held_out(doc_id: str = "doc_id"):
    """Whether a row is kept back from learning: one in five, by the checksum of its id."""
    digits = F.coalesce(F.col(doc_id).cast("string"), F.lit(""))
    return F.crc32(digits.cast("binary")) % HELD_OUT_PARTS == 0


def stored(table: DataFrame) -> DataFrame:
    """`table` written as Parquet to the shared checkpoint folder and read back.

    Cuts the lineage as a checkpoint does, and takes less space.
    """
    path = f"{ensure_checkpoint_dir(table.sparkSession)}/table-{uuid.uuid4().hex}"
    table.write.parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)


@contextmanager
def small_batches(spark: SparkSession, rows: int = 1000) -> Iterator[None]:
    """Within this block Python workers get at most `rows` rows at a time, which bounds their memory.

    It holds for what runs within the block, not for plans that it only prepares.
    """
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, str(min(rows, int(before)) if int(before) > 0 else rows))
    try:
        yield
    finally:
        spark.conf.set(name, before)
