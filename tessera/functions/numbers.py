"""Numbers and dates written as text, turned into JSON numbers and days without losing digits."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NUMBER_TEXT = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"


def integer_json(text: Column) -> Column:
    """JSON form of a signed run of digits of any length; null for other text."""
    digits = F.regexp_replace(text, r"^\+?(-?)0*(\d+)$", "$1$2")
    return F.when(text.rlike(r"^[+-]?\d+$"), F.when(digits == "-0", "0").otherwise(digits))


def truncated_json(text: Column) -> Column:
    """JSON form of the whole part of a decimal number, with all its digits; null for other text."""
    whole = integer_json(F.regexp_extract(text, r"^([+-]?\d+)(\.\d*)?$", 1))
    return F.coalesce(whole, F.when(text.rlike(NUMBER_TEXT), text.try_cast("double").try_cast("bigint").cast("string")))


def number_json(text: Column) -> Column:
    """JSON form of a decimal number: whole ones as integers; null for overflow and other text."""
    value = text.try_cast("double")
    whole = F.when(value == F.floor(value), text.try_cast("decimal(38,0)").cast("string"))
    finite = F.when(F.abs(value) < float("inf"), F.coalesce(whole, value.cast("string")))
    return F.coalesce(integer_json(F.regexp_replace(text, r"^([+-]?\d+)\.0*$", "$1")), finite)


def calendar_days(year: Column, month: Column, day: Column) -> Column:
    """Days since 1970 of a date given in digits; null if a part is too long or there is no such day."""
    fits = year.rlike(r"^\d{1,4}$") & month.rlike(r"^\d{1,2}$") & day.rlike(r"^\d{1,2}$")
    text = F.concat_ws("-", F.lpad(year, 4, "0"), F.lpad(month, 2, "0"), F.lpad(day, 2, "0"))
    return F.when(fits, F.unix_date(F.try_to_date(text, "yyyy-MM-dd")))
