"""Single rules of validation, XML reading, merges and project transitions on hand-built rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tessera.operators import delimited, validation


def test_datetimes_need_a_real_day_and_time(spark):
    texts = {"2024-02-29T23:59:59Z": True, "2024-01-01 00:00+05:30": True, "2024-13-01T00:00:00": False,
             "2023-02-29T00:00:00": False, "2024-01-01T99:00:00": False, "2024-01-01": False}
    rows = spark.createDataFrame([(t,) for t in texts], "t STRING")
    assert {r.t: r.ok for r in rows.select("t", validation.is_datetime(F.col("t")).alias("ok")).collect()} == texts


def test_only_link_headers_lose_their_number(spark):
    dictionary = spark.createDataFrame(
        [("sample", "biospecimen", "property", "volume"), ("sample", "biospecimen", "link", "cases")],
        "label STRING, category STRING, kind STRING, name STRING")
    keys = {"cases#1.submitter_id": "x", "volume": "1", "volume#2": "2"}
    rows = spark.createDataFrame([(1, "d", 0, "sample", False, keys)],
                                 "batch_id BIGINT, doc_name STRING, row_no INT, label STRING, dropped BOOLEAN, fields MAP<STRING, STRING>")
    assert [r.name for r in delimited.check_unknown_keys_delimited(rows, dictionary).collect()] == ["volume#2"]
