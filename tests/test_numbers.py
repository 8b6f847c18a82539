"""Long, large and overflowing numbers, impossible dates, and long cells."""

from pyspark.sql import functions as F

from tessera.functions.numbers import calendar_days, integer_json, number_json, truncated_json
from tessera.sources import documents
from tests.conftest import make_docs


def test_numbers_keep_their_digits(spark):
    cases = {"12345678901234567890": "12345678901234567890", "4.0": "4", "1.5": "1.5", "1e3": "1000", "1e999": None,
             "-007": "-7", "9" * 45: "9" * 45, "x": None}
    rows = spark.createDataFrame([(x,) for x in cases], "t string").select("t", number_json(F.col("t")).alias("n"))
    assert {r.t: r.n for r in rows.collect()} == cases
    row = spark.createDataFrame([("+" + "8" * 50,)], "t string").select(integer_json(F.col("t")).alias("n")).first()
    assert row.n == "8" * 50


def test_whole_parts_keep_their_digits(spark):
    cases = {"9007199254740993": "9007199254740993", "4.9": "4", "-4.9": "-4", "+7": "7", ".5": "0", "1e3": "1000", "x": None}
    rows = spark.createDataFrame([(x,) for x in cases], "t string").select("t", truncated_json(F.col("t")).alias("n"))
    assert {r.t: r.n for r in rows.collect()} == cases


def test_parts_that_are_too_long_form_no_date(spark):
    rows = spark.createDataFrame([("1970", "1", "2"), ("2020", "123", "1"), ("2021", "2", "30")], "y string, m string, d string")
    days = [r.n for r in rows.select(calendar_days(F.col("y"), F.col("m"), F.col("d")).alias("n")).collect()]
    assert days == [1, None, None]


def test_long_cells_are_read_whole(spark):
    docs = make_docs(spark, [(1, "a.tsv", "tsv", "type\tnote\ncase\t" + "x" * 200_000)])
    assert len(documents.parse_delimited_documents(docs).first().cells["note"]) == 200_000
