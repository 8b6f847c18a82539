"""Cleaning and typing of parsed TSV/CSV rows.

Rows keep their cells in a MAP, so a cell missing from a short row stays
absent while an empty or ``null`` cell becomes an explicit NULL.  Every step is
a projection over that map; labels and properties come from broadcast
dictionary views.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions import dictionary as dd
from tessera.functions.numbers import NUMBER_TEXT, integer_json, number_json, truncated_json
from tessera.functions.joins import bounded_broadcast

WHITESPACE = " \t\r\n"
ROW_KEY = ["batch_id", "doc_name", "row_no"]
INTEGER_TEXT = r"^[+-]?\d+$"
TRUE_WORDS = ("true", "t", "yes", "y")


def _trim(c: F.Column) -> F.Column:
    return F.trim(c, F.lit(WHITESPACE))


def normalize_rows(rows: DataFrame) -> DataFrame:
    """Strip key markers, trim keys and values, turn empty or ``null`` cells into NULL.

    When two keys normalize to the same name the later header column wins.
    """
    entries = F.transform(F.map_entries("cells"), lambda e: F.struct(
        F.regexp_replace(_trim(e["key"]), r"^\*+", "").alias("key"),
        F.when((_trim(e["value"]) == "") | (_trim(e["value"]) == "null"), F.lit(None).cast("string"))
        .otherwise(_trim(e["value"])).alias("value")))
    last_wins = F.filter(entries, lambda e, i: ~F.exists(
        F.slice(entries, i + 2, F.greatest(F.size(entries) - i - 1, F.lit(0))),
        lambda x: x["key"] == e["key"]))
    return rows.withColumn("fields", F.map_from_entries(last_wins))


def route_by_type(rows: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Assign each cleaned row its label; blank, unknown or header-repeat types are dropped."""
    labels = dd.labels(dictionary).select(F.col("label").alias("_type"), "category")
    j = rows.withColumn("_type", F.col("fields")["type"]).join(labels, "_type", "left")
    known = F.col("category").isNotNull()
    return (j.withColumn("label", F.when(known, F.col("_type")))
            .withColumn("is_file", F.when(known, F.col("category") == "data_file"))
            .withColumn("dropped", ~known)
            .drop("_type", "category"))


def _json_string(c: F.Column) -> F.Column:
    return F.to_json(F.array(c)).substr(F.lit(2), F.length(F.to_json(F.array(c))) - 2)


def property_cells(routed: DataFrame, dictionary: DataFrame, arrays: bool) -> DataFrame:
    """(row key, label, name, text, data_type, item_type) for property cells of kept rows."""
    props = dd.properties(dictionary).filter(
        (F.col("data_type") == "array") if arrays else (F.col("data_type") != "array")) \
        .select("label", "name", "data_type", "item_type")
    cells = (routed.filter(~F.col("dropped"))
             .select(*ROW_KEY, "doc_format", "label", F.explode("fields").alias("name", "text"))
             .filter(F.col("text").isNotNull() & (F.col("name") != "type")))
    return cells.join(props, ["label", "name"])


def coerce_columns(routed: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Lenient typing of scalar property cells; a value that fails keeps its text."""
    c = property_cells(routed, dictionary, arrays=False)
    t, dt = F.col("text"), F.col("data_type")
    is_bool = F.lower(t).isin("true", "false")
    is_int = t.rlike(INTEGER_TEXT)
    is_num = t.rlike(NUMBER_TEXT) & number_json(t).isNotNull()
    value = (F.when((dt == "boolean") & is_bool, F.lower(t))
             .when((dt == "integer") & is_int, integer_json(t))
             .when((dt == "number") & is_num, number_json(t))
             .otherwise(_json_string(t)))
    ok = ~(((dt == "boolean") & ~is_bool) | ((dt == "integer") & ~is_int) | ((dt == "number") & ~is_num))
    return c.select(*ROW_KEY, "name", value.alias("value"), ok.alias("ok"))


def split_array_cells(routed: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Array property cells as lists of the item type, split on commas and trimmed."""
    c = property_cells(routed, dictionary, arrays=True)
    items = F.transform(F.split(F.col("text"), ",", -1), lambda x: _trim(x))
    it = F.col("item_type")

    def render(x):
        d = x.try_cast("double")
        return (F.when(it == "integer", truncated_json(x))
                .when(it == "number", F.when(x.rlike(NUMBER_TEXT) & (F.abs(d) < float("inf")), d.cast("string")))
                .when(it == "boolean", F.when(F.lower(x).isin(*TRUE_WORDS), "true").otherwise("false"))
                .otherwise(_json_string(x)))

    rendered = F.transform(items, render)
    ok = F.forall(rendered, lambda x: x.isNotNull())
    return c.select(*ROW_KEY, "name", F.when(ok, rendered).alias("items"), ok.alias("ok"))


def unpivot_links(routed: DataFrame) -> DataFrame:
    """Link columns (``link.prop``) as one reference per distinct linked value.

    TSV cells split on ``,`` and CSV cells on ``#``; pieces are trimmed and
    empty pieces or the token ``null`` dropped; a ``#digits`` suffix on the
    link name is removed.  An empty link or property name gives one row with
    a NULL value and ``error`` true.
    """
    cells = (routed.filter(~F.col("dropped"))
             .select(*ROW_KEY, "doc_format", "label", F.explode("fields").alias("header", "text"))
             .filter(F.col("header").contains(".")))
    link = F.regexp_replace(F.substring_index("header", ".", 1), r"#\d+$", "")
    prop = F.expr("substring(header, instr(header, '.') + 1)")
    parts = F.when(F.lower("doc_format") == "csv", F.split("text", "#", -1)).otherwise(F.split("text", ",", -1))
    refs = cells.select(*ROW_KEY, "label", link.alias("link_name"), prop.alias("prop"), "text",
                        parts.alias("_parts"), ((link == "") | (prop == "")).alias("error"))
    good = (refs.filter(~F.col("error") & F.col("text").isNotNull())
            .select(*ROW_KEY, "label", "link_name", "prop", F.explode("_parts").alias("value"), "error")
            .withColumn("value", _trim(F.col("value")))
            .filter((F.col("value") != "") & (F.col("value") != "null")))
    errors = refs.filter(F.col("error")).select(
        *ROW_KEY, "label", "link_name", "prop", F.lit(None).cast("string").alias("value"), "error")
    return good.unionByName(errors).distinct()


def unknown_keys_delimited(routed: DataFrame, dictionary: DataFrame) -> DataFrame:
    """(row key, label, name) for delimited keys that are neither a property nor
    a link of the row's label; link headers count by their link name."""
    known = dd.labels(dictionary).select("label")
    allowed = (dd.clean(dictionary).filter(F.col("kind").isin("property", "link")).select("label", "name")
               .unionByName(known.select("label", F.explode(F.array(*[F.lit(k) for k in dd.SPECIAL_KEYS])).alias("name"))))
    keys = (routed.filter(~F.col("dropped"))
            .select(*ROW_KEY, "label", F.explode(F.map_keys("fields")).alias("key"))
            .select(*ROW_KEY, "label", F.when(F.col("key").contains("."), F.regexp_replace(
                F.substring_index("key", ".", 1), r"#\d+$", "")).otherwise(F.col("key")).alias("name")))
    return keys.join(bounded_broadcast(allowed, source=dictionary), ["label", "name"], "left_anti")


def check_unknown_keys_delimited(routed: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Delimited keys that are neither a property nor a link of the row's label."""
    return (unknown_keys_delimited(routed, dictionary)
            .select(*ROW_KEY, F.lit("delimited").alias("source"), "name",
                    F.lit("INVALID_PROPERTY").alias("error_type")).distinct())


# ------------------------------------------------------------ staged entities

def _cell_json(text: F.Column, types: F.Column) -> F.Column:
    """JSON text of one property cell, typed leniently by ``types`` (data_type,
    item_type); a value that fails its type, or a key the dictionary does not
    know, stays a JSON string so validation reports it.  NULL cells are JSON null."""
    t, dt, it = text, types["data_type"], types["item_type"]
    scalar = (F.when((dt == "boolean") & F.lower(t).isin("true", "false"), F.lower(t))
              .when((dt == "integer") & t.rlike(INTEGER_TEXT), integer_json(t))
              .when((dt == "number") & t.rlike(NUMBER_TEXT) & number_json(t).isNotNull(), number_json(t)))

    def item(x):
        d = x.try_cast("double")
        return (F.when(it == "integer", truncated_json(x))
                .when(it == "number", F.when(x.rlike(NUMBER_TEXT) & (F.abs(d) < float("inf")), d.cast("string")))
                .when(it == "boolean", F.when(F.lower(x).isin(*TRUE_WORDS), "true").otherwise("false"))
                .otherwise(_json_string(x)))

    items = F.transform(F.transform(F.split(t, ",", -1), lambda x: _trim(x)), item)
    array = F.when(F.forall(items, lambda x: x.isNotNull()),
                   F.concat(F.lit("["), F.array_join(items, ","), F.lit("]")))
    return (F.when(t.isNull(), F.lit("null"))
            .when(dt == "array", F.coalesce(array, _json_string(t)))
            .otherwise(F.coalesce(scalar, _json_string(t))))


def _link_slot(key: F.Column) -> F.Column:
    return F.substring_index(key, ".", 1)


def _link_name(slot: F.Column) -> F.Column:
    return F.regexp_replace(slot, r"#\d+$", "")


def delimited_entities(routed: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Kept delimited rows in the staged-entity shape of JSON documents.

    ``fields`` becomes MAP<STRING, VARIANT>: property cells typed leniently
    (explicit NULL cells are JSON null, absent cells stay absent) and each link
    an array of reference objects.  The columns of one link slot (``link.prop``
    or ``link#n.prop``) are split on ``,`` (TSV) or ``#`` (CSV) and zipped by
    position into objects; slots of the same link are concatenated.  The
    per-label type map is one broadcast row per label, so the conversion is a
    per-row projection with no shuffle.
    """
    types = bounded_broadcast(
        dd.clean(dictionary).filter(F.col("kind") == "property").groupBy("label")
        .agg(F.map_from_entries(F.collect_list(F.struct(
            "name", F.struct("data_type", F.col("item_type").cast("string").alias("item_type"))))).alias("_types")),
        source=dictionary)
    rows = routed.filter(~F.col("dropped")).join(types, "label", "left")
    entries = F.map_entries("fields")
    linked = F.filter(entries, lambda e: e["key"].contains("."))
    slots = F.array_distinct(F.transform(linked, lambda e: _link_slot(e["key"])))
    links = F.array_distinct(F.transform(slots, _link_name))
    sep = F.when(F.lower("doc_format") == "csv", F.lit("#")).otherwise(F.lit(","))

    def objects_of(slot):
        cols = F.filter(linked, lambda e: (_link_slot(e["key"]) == slot) & e["value"].isNotNull())
        vals = F.transform(cols, lambda c: F.struct(
            F.substring(c["key"], F.length(slot) + 2, F.length(c["key"])).alias("p"),
            F.filter(F.transform(F.split(c["value"], sep, -1), lambda x: _trim(x)), lambda x: x != "").alias("vs")))
        n = F.coalesce(F.array_max(F.transform(vals, lambda v: F.size(v["vs"]))), F.lit(0))
        positions = F.when(n > 0, F.sequence(F.lit(1), n)).otherwise(F.array().cast("array<int>"))
        return F.transform(positions, lambda i: F.map_from_entries(F.filter(
            F.transform(vals, lambda v: F.struct(v["p"].alias("key"), F.element_at(v["vs"], i).alias("value"))),
            lambda x: x["value"].isNotNull())))

    link_json = F.transform(links, lambda name: F.struct(
        name.alias("key"),
        F.to_json(F.flatten(F.transform(F.filter(slots, lambda s: _link_name(s) == name), objects_of)))
        .alias("json")))
    plain = F.filter(entries, lambda e: ~e["key"].contains(".") & ~F.array_contains(links, e["key"]))
    prop_json = F.transform(plain, lambda e: F.struct(
        e["key"].alias("key"),
        F.when(F.col("_types").isNull() | F.element_at(F.col("_types"), e["key"]).isNull(),
               F.when(e["value"].isNull(), F.lit("null")).otherwise(_json_string(e["value"])))
        .otherwise(_cell_json(e["value"], F.element_at(F.col("_types"), e["key"]))).alias("json")))
    fields = F.map_from_entries(F.transform(F.concat(prop_json, link_json), lambda e: F.struct(
        e["key"].alias("key"), F.parse_json(e["json"]).alias("value"))))
    return rows.select(
        "batch_id", "doc_name", "doc_format", "project_id", "role", "is_dry_run", "submitter", "received_ts",
        "row_no", F.lit(None).cast("variant").alias("entity_v"), F.lit(True).alias("is_object"),
        fields.alias("fields"), F.lit(None).cast("string").alias("error"), "label")
