"""JSON helpers over Spark's VARIANT type.

Submitted entities are parsed once into VARIANT values.  A VARIANT keeps a JSON
null apart from an absent key and remembers each value's JSON type, which the
validators need ("1900" is a string, 1900 an integer).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Appended after a document inside a wrapping array; the parser only accepts the
# wrapper when the document is exactly one JSON value followed by white space.
END_MARK = "\\u0001end-of-document"


def parse_single_json(text: Column) -> Column:
    """Parse text that must hold exactly one JSON value; NULL otherwise.

    NULL covers malformed JSON, a byte-order mark, trailing text and a key
    repeated within any object at any depth.
    """
    wrapped = F.try_parse_json(F.concat(F.lit("["), text, F.lit(f',"{END_MARK}"]')))
    arr = F.try_variant_get(wrapped, "$", "array<variant>")
    return F.when(
        (F.size(arr) == 2)
        & (F.try_variant_get(F.element_at(arr, 2), "$", "string") == F.lit("\u0001end-of-document")),
        F.element_at(arr, 1),
    )


def json_kind(v: Column) -> Column:
    """JSON type of a VARIANT: null, string, integer, number, boolean, array, object.

    Integral decimals (``3`` or ``2.0``) are integers; other numerics are numbers.
    SQL NULL (an absent key) gives NULL.
    """
    s = F.schema_of_variant(v)
    return (
        F.when(v.isNull(), F.lit(None))
        .when(s == "VOID", "null")
        .when(s == "STRING", "string")
        .when(s == "BOOLEAN", "boolean")
        .when(s.isin("BIGINT", "INT", "SMALLINT", "TINYINT"), "integer")
        .when(s.rlike(r"^DECIMAL\(\d+,0\)$"), "integer")
        .when(s.startswith("DECIMAL") | s.isin("DOUBLE", "FLOAT"), "number")
        .when(s.startswith("ARRAY"), "array")
        .when(s.startswith("OBJECT"), "object")
        .otherwise("other")
    )


def as_string(v: Column) -> Column:
    """The value when it is a JSON string, else NULL."""
    return F.when(F.schema_of_variant(v) == "STRING", F.try_variant_get(v, "$", "string"))


def as_object_map(v: Column) -> Column:
    """A JSON object as MAP<STRING, VARIANT> (NULL for any other JSON type)."""
    return F.when(F.schema_of_variant(v).startswith("OBJECT"),
                  F.try_variant_get(v, "$", "map<string,variant>"))


def as_array(v: Column) -> Column:
    """A JSON array as ARRAY<VARIANT> (NULL for any other JSON type)."""
    return F.when(F.schema_of_variant(v).startswith("ARRAY"),
                  F.try_variant_get(v, "$", "array<variant>"))


def strip_key_markers(m: Column) -> Column:
    """Rename keys written with leading ``*`` to the bare key.

    When both spellings occur, the one with fewer markers wins, so an explicit
    bare key is never overridden.
    """
    entries = F.transform(
        F.map_entries(m),
        lambda e: F.struct(
            F.regexp_replace(e["key"], r"^\*+", "").alias("key"),
            F.length(e["key"]).alias("raw_len"),
            e["value"].alias("value"),
        ),
    )
    ordered = F.array_sort(entries, lambda a, b: F.when(a["key"] < b["key"], -1)
                           .when(a["key"] > b["key"], 1)
                           .when(a["raw_len"] < b["raw_len"], -1)
                           .when(a["raw_len"] > b["raw_len"], 1).otherwise(0))
    kept = F.filter(ordered, lambda e, i: F.when(i == 0, F.lit(True))
                    .otherwise(e["key"] != F.element_at(ordered, i)["key"]))
    stripped = F.map_from_entries(F.transform(kept, lambda e: F.struct(e["key"], e["value"])))
    return F.when(F.exists(F.map_keys(m), lambda k: k.startswith("*")), stripped).otherwise(m)


def json_text(v: Column) -> Column:
    """Serialize a VARIANT back to compact JSON text."""
    return F.to_json(v)


def props_value(props_json: Column, key: str) -> Column:
    """Value of one key of a stored ``props`` JSON object as VARIANT (NULL if absent)."""
    return F.try_variant_get(F.try_parse_json(props_json), f"$['{key}']", "variant")
