"""Search documents built from the table graph.

The table graph (``table_catalog`` + ``table_links``) says which tables nest
under which.  The plan: enumerate simple paths from a start table to an end
table, keep the tables on them (dropping those whose own direct link to the end
is optional), then, for every row of the end table, gather its ancestors of the
kept labels from the entity graph and nest them into one JSON document.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions import jsonv
from tessera.operators.graph import ancestors, parent_edges
from tessera.session import cut_lineage

MAX_PATH_EDGES = 20
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx"


def _table_id(catalog: DataFrame, name: str) -> int:
    rows = catalog.filter(F.col("name") == name).select("id").collect()
    if not rows:
        raise ValueError(f"table {name!r} is not in the catalog")
    return rows[0]["id"]


def find_paths(catalog: DataFrame, links: DataFrame, start: str, end: str,
               max_edges: int = MAX_PATH_EDGES) -> DataFrame:
    """Every simple directed path (array of table ids) from ``start`` to ``end``.

    Paths grow one edge per round by an equi-join on their last table; only
    tables that can still reach the end are entered, and a path never revisits a
    table, so cycles end.  A path longer than ``max_edges`` raises.
    """
    spark = catalog.sparkSession
    s_id, e_id = _table_id(catalog, start), _table_id(catalog, end)
    # Every round is materialized, so each emptiness check reads one small
    # stored frame instead of recomputing all earlier rounds.
    edges = cut_lineage(links.select(F.col("prev_node").alias("last"), F.col("next_node").alias("nxt"))
                        .distinct())
    # Tables that reach the end (reverse reachability), so dead branches are never extended.
    reach = spark.createDataFrame([(e_id,)], "node int")
    frontier = reach
    while True:
        step = cut_lineage(frontier.join(edges, F.col("node") == F.col("nxt")).select(F.col("last").alias("node"))
                           .distinct().join(reach, "node", "left_anti"))
        if step.isEmpty():
            break
        reach = cut_lineage(reach.unionByName(step))
        frontier = step
    useful = cut_lineage(edges.join(reach.withColumnRenamed("node", "nxt"), "nxt", "left_semi"))
    paths = spark.createDataFrame([([s_id], s_id)], "path array<int>, last int")
    done = None
    n_edges = 0
    while True:
        n_edges += 1
        grown = cut_lineage(paths.join(useful, "last")
                            .filter(~F.array_contains("path", F.col("nxt")))
                            .select(F.concat("path", F.array("nxt")).alias("path"), F.col("nxt").alias("last")))
        if grown.isEmpty():
            break
        finished = grown.filter(F.col("last") == e_id).select("path")
        if n_edges > max_edges and not finished.isEmpty():
            raise RuntimeError(f"a path from {start} to {end} is longer than {max_edges} edges")
        done = finished if done is None else cut_lineage(done.unionByName(finished))
        paths = grown.filter(F.col("last") != e_id)
    if done is None:
        return spark.createDataFrame([], "path array<int>")
    return done.distinct()


def document_tables(catalog: DataFrame, links: DataFrame, start: str, end: str,
                    max_edges: int = MAX_PATH_EDGES) -> DataFrame:
    """Tables on any start -> end path, and whether an optional direct link to the end prunes them."""
    e_id = _table_id(catalog, end)
    paths = find_paths(catalog, links, start, end, max_edges)
    on_path = paths.select(F.explode("path").alias("id")).distinct()
    optional = (links.filter((F.col("next_node") == e_id) & (F.col("relationship") == "optional"))
                .select(F.col("prev_node").alias("id")).distinct().withColumn("_opt", F.lit(True)))
    return (on_path.join(catalog.select("id", "name"), "id").join(optional, "id", "left")
            .select("id", F.regexp_replace("name", "^node_", "").alias("name"),
                    (F.coalesce("_opt", F.lit(False)) & (F.col("id") != e_id)).alias("pruned")))


def kept_tables(catalog: DataFrame, links: DataFrame, start: str, end: str) -> list[tuple[int, str]]:
    """(table id, label) of the tables nested into documents, read on the driver (config-sized)."""
    e_id = _table_id(catalog, end)
    rows = (document_tables(catalog, links, start, end)
            .filter(~F.col("pruned") & (F.col("id") != e_id)).orderBy("id").collect())
    return [(r["id"], r["name"]) for r in rows]


def _ts(col: str) -> F.Column:
    return F.date_format(F.col(col), TIMESTAMP_FORMAT)


def _merge_objects(cols_json: F.Column, props_json: F.Column) -> F.Column:
    """Concatenate two JSON object texts into one object (props keys spread in)."""
    p = F.trim(props_json)
    inner = F.expr("substring(trim(props), 2, length(trim(props)) - 2)")
    return F.when(p.isNull() | (p == "{}") | (F.trim(inner) == ""), cols_json).otherwise(
        F.concat(F.expr("substring(_cols, 1, length(_cols) - 1)"), F.lit(","), inner, F.lit("}")))


def entity_objects(nodes: DataFrame, projects: DataFrame, programs: DataFrame) -> DataFrame:
    """(node_id, label, sort_key, obj): each graph object as JSON with nulls kept.

    Entities: every column but node_id with their props spread in.
    Projects and programs: every column but node_id, sorted by code and name.
    """
    opts = {"ignoreNullFields": "false"}
    ent = nodes.select(
        "node_id", "label", F.col("submitter_id").alias("sort_key"), "props",
        F.to_json(F.struct("label", "project_id", "submitter_id", "state", "file_state", "to_delete",
                           _ts("created_datetime").alias("created_datetime"),
                           _ts("updated_datetime").alias("updated_datetime")), opts).alias("_cols"))
    ent = ent.select("node_id", "label", "sort_key", _merge_objects(F.col("_cols"), F.col("props")).alias("obj"))
    prj = projects.select("node_id", F.lit("project").alias("label"), F.col("code").alias("sort_key"),
                          F.to_json(F.struct(*[c for c in projects.columns if c != "node_id"]), opts).alias("obj"))
    prg = programs.select("node_id", F.lit("program").alias("label"), F.col("name").alias("sort_key"),
                          F.to_json(F.struct(*[c for c in programs.columns if c != "node_id"]), opts).alias("obj"))
    return ent.unionByName(prj).unionByName(prg)


def _end_rows_and_ancestors(nodes, edges, projects, programs, end_label, labels):
    ends = nodes.filter((F.col("label") == end_label) & ~F.coalesce(F.col("to_delete"), F.lit(False))) \
        .select("node_id")
    step = parent_edges(edges, nodes, projects, programs)
    anc = ancestors(ends, step)
    objs = entity_objects(nodes, projects, programs).filter(F.col("label").isin(*labels))
    # Dealt by document here, so that the objects travel once for all groupings that follow.
    return ends, anc.join(objs, "node_id").select("seed_id", "label", "sort_key", "obj").repartition("seed_id")


def build_search_documents(catalog: DataFrame, links: DataFrame, nodes: DataFrame, edges: DataFrame,
                           projects: DataFrame, programs: DataFrame, start: str, end: str) -> DataFrame:
    """One nested JSON document per end-table entity along the start -> end paths."""
    kept = kept_tables(catalog, links, start, end)
    end_label = end.removeprefix("node_")
    labels = [name for _, name in kept]
    ends, anc = _end_rows_and_ancestors(nodes, edges, projects, programs, end_label, labels)
    grouped = (anc.groupBy("seed_id", "label")
               .agg(F.array_sort(F.collect_set(F.struct("sort_key", "obj"))).alias("_objs")))
    rendered = grouped.select(
        "seed_id", "label",
        F.when(F.size("_objs") == 1, F.element_at("_objs", 1)["obj"])
        .otherwise(F.concat(F.lit("["), F.array_join(F.transform("_objs", lambda o: o["obj"]), ","),
                            F.lit("]"))).alias("val"))
    per_seed = rendered.groupBy("seed_id").agg(F.map_from_entries(F.collect_list(F.struct("label", "val"))).alias("m"))
    body = F.concat_ws(",", *[F.concat(F.lit(f'"{lab}":'), F.coalesce(F.col("m")[lab], F.lit("null")))
                              for lab in labels])
    doc = F.concat(F.lit('{"' + end_label + '":{'), body, F.lit("}}"))
    return (ends.join(per_seed.withColumnRenamed("seed_id", "node_id"), "node_id", "left")
            .select("node_id", doc.alias("document")))


def flatten_search_documents(catalog: DataFrame, links: DataFrame, nodes: DataFrame, edges: DataFrame,
                             projects: DataFrame, programs: DataFrame, start: str, end: str) -> DataFrame:
    """Each document's ancestor properties as one string map.

    Per label the ancestor with the smallest sort key is used; a name shared by
    several tables takes the value of the table with the largest catalog id.
    """
    kept = kept_tables(catalog, links, start, end)
    end_label = end.removeprefix("node_")
    labels = [name for _, name in kept]
    table_of = F.create_map(*[x for tid, name in kept for x in (F.lit(name), F.lit(tid))])
    ends, anc = _end_rows_and_ancestors(nodes, edges, projects, programs, end_label, labels)
    first = (anc.groupBy("seed_id", "label").agg(F.min(F.struct("sort_key", "obj")).alias("_o"))
             .select("seed_id", F.element_at(table_of, F.col("label")).alias("tid"),
                     F.try_variant_get(F.try_parse_json(F.col("_o.obj")), "$", "map<string,variant>").alias("m"),
                     F.from_json("_o.obj", "map<string,string>").alias("texts")))
    kv = first.select("seed_id", "tid", "texts", F.explode("m").alias("name", "v"))
    text = F.when(F.is_variant_null("v"), F.lit(None).cast("string")) \
        .when(jsonv.json_kind(F.col("v")) == "string", jsonv.as_string(F.col("v"))) \
        .when(jsonv.json_kind(F.col("v")).isin("integer", "number"), F.element_at("texts", F.col("name"))) \
        .otherwise(F.to_json("v"))
    # Only the text itself is sorted and grouped, not the map that it was taken from.
    best = (kv.select("seed_id", "name", "tid", text.alias("text"))
            .groupBy("seed_id", "name").agg(F.max_by("text", "tid").alias("value")))
    per_seed = best.groupBy("seed_id").agg(F.map_from_entries(F.collect_list(F.struct("name", "value"))).alias("fields"))
    empty = F.create_map().cast("map<string,string>")
    return (ends.join(per_seed.withColumnRenamed("seed_id", "node_id"), "node_id", "left")
            .select("node_id", F.coalesce("fields", empty).alias("fields")))
