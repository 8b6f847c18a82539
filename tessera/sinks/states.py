"""States of the store: whole new tables, made current by one small pointer that is written last.

A change never touches the files of the tables it starts from.  It writes its tables to a folder of their
own and then adds one pointer row, which names the files of every table of the new state.  Spark moves
that one-row file into place when it is complete, so a reader finds the old state or the new one, also
after a crash in between.  One writer at a time may publish to a folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from tessera.functions.joins import KEY_ROW_LIMIT, bounded_broadcast
from tessera.sources.tables import Store

POINTERS = "current"
POINTER_SCHEMA = "number long, paths map<string, array<string>>"


def _newest(spark: SparkSession, folder: str):
    try:
        pointers = spark.read.schema(POINTER_SCHEMA).json(f"{folder}/{POINTERS}")
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return None
        raise
    return pointers.orderBy(F.desc("number")).first()


def current_paths(spark: SparkSession, folder: str) -> dict[str, list[str]]:
    """The files of every table of the current state; none before the first one is published."""
    newest = _newest(spark, folder)
    return dict(newest.paths) if newest else {}


def current_store(spark: SparkSession, root: str, folder: str) -> Store:
    """The tables of the current state, and those of ``root`` that no state has replaced."""
    return Store(spark, root, current_paths(spark, folder))


def publish(spark: SparkSession, folder: str, tables: dict[str, DataFrame] | None = None,
            rows: dict[str, DataFrame] | None = None) -> Store:
    """Write a new state and make it current: ``tables`` replace those of the same names, ``rows`` are
    appended to theirs, and all others stay as they are.  Returns the tables written or appended to."""
    newest = _newest(spark, folder)
    number, paths = (newest.number + 1, dict(newest.paths)) if newest else (0, {})
    run, written = f"{folder}/state-{uuid.uuid4().hex}", set()
    for given, kept in ((tables or {}, False), (rows or {}, True)):
        for name, table in given.items():
            path = f"{run}/{name}.parquet"
            table.write.mode("errorifexists").parquet(path)
            paths[name] = [*(paths.get(name, []) if kept else []), path]
            written.add(name)
    pointer = spark.createDataFrame([(number, paths)], POINTER_SCHEMA).coalesce(1)
    pointer.write.mode("append").json(f"{folder}/{POINTERS}")
    return Store(spark, run, {name: paths[name] for name in written})


def overlay(table: DataFrame, changed: DataFrame, *key: str) -> DataFrame:
    """``table`` with the rows of ``changed`` in place of those with the same key, and the new ones added.

    The keys are broadcast unless there are too many, so that the table itself is not shuffled.  ``changed``
    is read several times and should be stored.
    """
    keys = bounded_broadcast(changed.select(*key).distinct(), KEY_ROW_LIMIT, changed)
    return table.join(keys, list(key), "left_anti").select(table.columns).unionByName(
        changed.select(table.columns))
