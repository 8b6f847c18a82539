"""Exports of stored entities: JSON records, re-submittable TSV/CSV rows, fetch by id,
and subgraph exports of admin requests.

Parents are aggregated per (child, link) before anything joins back to the
child, so an entity with many parents never multiplies rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions import dictionary as dd
from tessera.functions import jsonv
from tessera.functions.joins import bounded_broadcast

NEVER_EXPORTED = ("urls",)


def parent_keys(nodes: DataFrame, projects: DataFrame, programs: DataFrame) -> DataFrame:
    """(dst_id, dst_sid): the key a parent is exported with (projects by code, programs by name)."""
    return (nodes.select(F.col("node_id").alias("dst_id"), F.col("submitter_id").alias("dst_sid"))
            .unionByName(projects.select(F.col("node_id").alias("dst_id"), F.col("code").alias("dst_sid")))
            .unionByName(programs.select(F.col("node_id").alias("dst_id"), F.col("name").alias("dst_sid"))))


def parents_by_link(children: DataFrame, edges: DataFrame, nodes: DataFrame, projects: DataFrame,
                    programs: DataFrame) -> DataFrame:
    """(node_id, link_name, parents ARRAY<STRUCT<id, submitter_id>>) sorted by id, existing parents only."""
    e = (edges.select(F.col("src_id").alias("node_id"), "link_name", "dst_id").dropDuplicates()
         .join(children.select("node_id"), "node_id", "left_semi")
         .join(parent_keys(nodes, projects, programs), "dst_id"))
    return e.groupBy("node_id", "link_name").agg(
        F.array_sort(F.collect_list(F.struct(F.col("dst_id").alias("id"), F.col("dst_sid").alias("submitter_id"))))
        .alias("parents"))


def system_names(dictionary: DataFrame) -> DataFrame:
    """(label, system ARRAY<STRING>) of each label's system property names."""
    return bounded_broadcast(dd.properties(dictionary).filter(F.col("system"))
                             .groupBy("label").agg(F.collect_set("name").alias("system")))


def _strip_braces(obj: F.Column) -> F.Column:
    """Inside of a JSON object text: the members without the enclosing braces."""
    return F.regexp_replace(F.regexp_replace(obj, r"^\{", ""), r"\}$", "")


def _json_key(name: F.Column) -> F.Column:
    """A string as a quoted, escaped JSON key."""
    arr = F.to_json(F.array(name))
    return arr.substr(F.lit(2), F.length(arr) - 2)


def json_records(children: DataFrame, nodes: DataFrame, edges: DataFrame, dictionary: DataFrame,
                 projects: DataFrame, programs: DataFrame) -> DataFrame:
    """(node_id, label, record): each entity as one JSON object with nulls dropped.

    type, id, project_id, submitter_id, every non-null non-system property with
    its JSON value, and one array of {id, submitter_id} per link with parents.
    """
    links = (parents_by_link(children, edges, nodes, projects, programs)
             .groupBy("node_id").agg(F.concat_ws(",", F.collect_list(
                 F.concat(_json_key(F.col("link_name")), F.lit(":"), F.to_json("parents")))).alias("_links")))
    c = children.join(system_names(dictionary), "label", "left").join(links, "node_id", "left")
    fixed = ("type", "id", "project_id", "submitter_id")
    pm = F.try_variant_get(F.try_parse_json("props"), "$", "map<string,variant>")
    sys_names = F.coalesce(F.col("system"), F.array().cast("array<string>"))
    kept = F.map_filter(pm, lambda k, v: ~F.is_variant_null(v) & ~F.array_contains(sys_names, k)
                        & ~k.isin(*fixed))
    head = F.to_json(F.struct(F.col("label").alias("type"), F.col("node_id").alias("id"),
                              "project_id", "submitter_id"))
    props_txt = _strip_braces(F.to_json(kept))
    parts = F.array_compact(F.array(
        _strip_braces(head),
        F.when(F.size(kept) > 0, props_txt),
        F.when(F.col("_links").isNotNull() & (F.col("_links") != ""), F.col("_links"))))
    return c.select("node_id", "label", F.concat(F.lit("{"), F.array_join(parts, ","), F.lit("}")).alias("record"))


def export_json(nodes: DataFrame, edges: DataFrame, dictionary: DataFrame, projects: DataFrame,
                programs: DataFrame, label: str, project_id: str) -> DataFrame:
    """All entities of one label in a project as JSON records."""
    children = nodes.filter((F.col("label") == label) & (F.col("project_id") == project_id))
    recs = json_records(children, nodes, edges, dictionary, projects, programs)
    return recs.select(F.col("node_id").alias("id"), "record")


def cell_text(v: F.Column, raw_scalar: F.Column) -> F.Column:
    """Render one JSON value as a delimited cell.

    Null or absent: empty; booleans True/False; numbers as written; arrays
    joined with commas (booleans inside as True/False).
    """
    kind = jsonv.json_kind(v)

    def scalar(x):
        k = jsonv.json_kind(x)
        return (F.when(k == "string", jsonv.as_string(x))
                .when(k == "boolean", F.when(F.try_variant_get(x, "$", "boolean"), "True").otherwise("False"))
                .when(k == "null", F.lit(""))
                .otherwise(F.to_json(x)))

    return (F.when(v.isNull() | (kind == "null"), F.lit(""))
            .when(kind == "string", jsonv.as_string(v))
            .when(kind == "boolean", F.when(F.try_variant_get(v, "$", "boolean"), "True").otherwise("False"))
            .when(kind.isin("integer", "number"), raw_scalar)
            .when(kind == "array", F.array_join(F.transform(jsonv.as_array(v), scalar), ","))
            .otherwise(F.to_json(v)))


def number_as_written(props: F.Column, name: F.Column) -> F.Column:
    """The digits of a numeric property as they stand in the JSON text, such as 1.50."""
    before = F.concat(F.lit('(?<!\\\\)"\\Q'), name, F.lit('\\E"\\s*:\\s*(-?[0-9][0-9.eE+-]*)'))
    return F.call_function("regexp_extract", props, before, F.lit(1))


def delimited_columns(dictionary: DataFrame) -> DataFrame:
    """(label, names, links): the properties of each label that are exported, required ones first, and its links."""
    rows = dd.clean(dictionary).groupBy("label").agg(
        F.array_sort(F.collect_list(F.when(
            (F.col("kind") == "property") & ~F.col("system") & ~F.col("name").isin("type", "submitter_id", *NEVER_EXPORTED),
            F.struct((~F.col("required")).alias("optional"), "name")))).alias("p"),
        F.array_sort(F.collect_list(F.when(F.col("kind") == "link", F.col("name")))).alias("links"))
    return bounded_broadcast(rows.select("label", F.col("p.name").alias("names"), "links"), source=dictionary)


def delimited_cells(children: DataFrame, nodes: DataFrame, edges: DataFrame, dictionary: DataFrame,
                    projects: DataFrame, programs: DataFrame) -> DataFrame:
    """(node_id, header, cells): each entity as text cells that can be submitted again.

    Columns: type, id, project_id, submitter_id, properties, then ``<link>.id`` and
    ``<link>.submitter_id``; several parents are joined with commas.
    """
    parents = parents_by_link(children, edges, nodes, projects, programs).groupBy("node_id").agg(
        F.map_from_entries(F.collect_list(F.struct("link_name", "parents"))).alias("_parents"))
    j = children.join(delimited_columns(dictionary), "label").join(parents, "node_id", "left")
    j = j.withColumn("_values", F.try_variant_get(F.try_parse_json("props"), "$", "map<string,variant>"))
    keys = F.coalesce("_parents", F.create_map().cast("map<string,array<struct<id:string,submitter_id:string>>>"))
    text = F.transform("names", lambda n: cell_text(F.col("_values")[n], number_as_written(F.col("props"), n)))
    links = F.flatten(F.transform("links", lambda k: F.array(*[
        F.coalesce(F.array_join(F.try_element_at(keys, k)[part], ","), F.lit("")) for part in ("id", "submitter_id")])))
    heads = F.flatten(F.transform("links", lambda k: F.array(F.concat(k, F.lit(".id")), F.concat(k, F.lit(".submitter_id")))))
    own = ["type", "id", "project_id", "submitter_id"]
    return j.select("node_id", F.concat(F.array(*map(F.lit, own)), "names", heads).alias("header"),
                    F.concat(F.array("label", "node_id", "project_id", "submitter_id"), text, links).alias("cells"))


def export_delimited(nodes: DataFrame, edges: DataFrame, dictionary: DataFrame, projects: DataFrame,
                     programs: DataFrame, label: str, project_id: str) -> DataFrame:
    """(node_id, header, cells) of all entities of one label in a project (see :func:`delimited_cells`).

    Unknown and internal labels are refused.
    """
    known = dd.labels(dictionary).filter((F.col("label") == label) & (F.col("category") != "internal"))
    if known.isEmpty():
        raise ValueError(f"label {label!r} cannot be exported")
    children = nodes.filter((F.col("label") == label) & (F.col("project_id") == project_id))
    return delimited_cells(children, nodes, edges, dictionary, projects, programs)


def get_entities(requests: DataFrame, nodes: DataFrame, edges: DataFrame, projects: DataFrame,
                 programs: DataFrame) -> DataFrame:
    """Entities named by export requests, with program, project code, props and parent keys."""
    from tessera.operators.requests import request_ids, resolve_request_ids

    r = (resolve_request_ids(request_ids(requests, ("export",)), nodes, ("props",)).filter("exists")
         .select("request_id", "node_id", "label", "project_id", "props"))
    prj = bounded_broadcast(projects.select("project_id", "program", F.col("code").alias("project")))
    children = r.select("node_id").distinct()
    links = (parents_by_link(children, edges, nodes, projects, programs)
             .groupBy("node_id").agg(F.map_from_entries(F.collect_list(
                 F.struct("link_name", F.to_json("parents")))).alias("_m")))
    links_txt = F.coalesce(F.concat(F.lit("{"), F.array_join(F.transform(
        F.map_entries(F.col("_m")),
        lambda e: F.concat(_json_key(e["key"]), F.lit(":"), e["value"])), ","), F.lit("}")), F.lit("{}"))
    return (r.join(prj, "project_id", "left").join(links, "node_id", "left")
            .select("request_id", "node_id", "label", "program", "project", "props", links_txt.alias("links")))


def export_subgraph(requests: DataFrame, nodes: DataFrame, edges: DataFrame, dictionary: DataFrame,
                    projects: DataFrame, programs: DataFrame, descendant_rows: DataFrame) -> DataFrame:
    """Entities of each export request (with descendants when asked) rendered as JSON records."""
    from tessera.operators.requests import request_ids, resolve_request_ids

    exports = requests.filter(F.col("action") == "export")
    wc = F.coalesce(F.try_variant_get(F.col("body_v"), "$.with_children", "boolean"), F.lit(False))
    fmt = F.coalesce(F.lower(F.try_variant_get(F.col("body_v"), "$.format", "string")), F.lit("tsv"))
    category = F.try_variant_get(F.col("body_v"), "$.category", "string")
    opts = exports.select("request_id", wc.alias("_wc"), fmt.alias("format"), category.alias("_cat"))
    named = resolve_request_ids(request_ids(exports, ("export",)), nodes).filter("exists") \
        .select("request_id", "node_id", "label")
    ok = named.select("request_id").distinct()
    lab_cat = dd.labels(dictionary).select("label", F.col("category").alias("_label_cat"))
    plain = (named.join(opts, "request_id").filter(~F.col("_wc")).join(lab_cat, "label", "left")
             .filter(F.col("_cat").isNull() | (F.col("_label_cat") == F.col("_cat")))
             .select("request_id", "node_id", "label"))
    deep = descendant_rows.select("request_id", "node_id", "label")
    chosen = plain.unionByName(deep).join(ok, "request_id", "left_semi").distinct()
    targets = chosen.select("node_id").distinct().join(nodes, "node_id")
    recs = json_records(targets, nodes, edges, dictionary, projects, programs).select("node_id", "record")
    return (chosen.join(opts.select("request_id", "format"), "request_id").join(recs, "node_id")
            .select("request_id", "node_id", "label", "format", "record"))
