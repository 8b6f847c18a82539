"""Reads of the stored graph: counts, typed label tables, filters, link lists."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions import dictionary as dd
from tessera.functions import jsonv
from tessera.functions.joins import bounded_broadcast


def known_ids(nodes: DataFrame, projects: DataFrame, programs: DataFrame) -> DataFrame:
    """Every id a link may point at: entities, projects and programs."""
    return (nodes.select("node_id")
            .unionByName(projects.select("node_id"))
            .unionByName(programs.select("node_id")))


def existing_edges(edges: DataFrame, nodes: DataFrame, projects: DataFrame | None = None,
                   programs: DataFrame | None = None) -> DataFrame:
    """Distinct (src_id, link_name, dst_id, src_label, dst_label) whose parent exists.

    Parents are graph nodes, plus projects and programs when given.  Repeated
    edge rows collapse.
    """
    e = edges.select("src_id", "link_name", "dst_id", "src_label", "dst_label") \
        .dropDuplicates(["src_id", "link_name", "dst_id"])
    parents = nodes.select(F.col("node_id").alias("dst_id"))
    if projects is not None:
        small = projects.select(F.col("node_id").alias("dst_id"))
        if programs is not None:
            small = small.unionByName(programs.select(F.col("node_id").alias("dst_id")))
        parents = parents.unionByName(small)
    return e.join(parents, "dst_id", "left_semi")


PROJECT_ENTITY_COUNTS_SQL = """
SELECT n.project_id, p.program, n.label, n.state,
       count(*) AS node_count,
       count(*) FILTER (WHERE n.to_delete) AS marked
FROM graph_nodes n LEFT JOIN projects p ON p.project_id = n.project_id
GROUP BY n.project_id, p.program, n.label, n.state
"""


def project_entity_counts(nodes: DataFrame, projects: DataFrame) -> DataFrame:
    """Entity counts per project, label and state (null state is its own group)."""
    counts = (nodes.groupBy("project_id", "label", "state")
              .agg(F.count(F.lit(1)).alias("node_count"),
                   F.count_if(F.col("to_delete") == F.lit(True)).alias("marked")))
    prj = bounded_broadcast(projects.select("project_id", "program").dropDuplicates(["project_id"]))
    return (counts.join(prj, "project_id", "left")
            .select("project_id", "program", "label", "state", "node_count", "marked"))


def filter_nodes(nodes: DataFrame, project_id: str | None, label: str | None,
                 props: dict | None = None) -> DataFrame:
    """Entities matching a project, a label and property equalities, combined with AND.

    Property equality compares the JSON value exactly: ``False`` matches the
    JSON boolean only, never the string ``"false"``, a null or an absent key.
    """
    out = nodes
    if project_id is not None:
        out = out.filter(F.col("project_id") == project_id)
    if label is not None:
        out = out.filter(F.col("label") == label)
    if props:
        parsed = F.try_parse_json(F.col("props"))
        for key, value in props.items():
            got = F.try_variant_get(parsed, f"$['{key}']", "variant")
            kind = jsonv.json_kind(got)
            if isinstance(value, bool):
                cond = (kind == "boolean") & (F.try_variant_get(got, "$", "boolean") == F.lit(value))
            elif isinstance(value, int):
                cond = (kind == "integer") & (F.try_variant_get(got, "$", "bigint") == F.lit(value))
            elif isinstance(value, float):
                cond = kind.isin("integer", "number") & (F.try_variant_get(got, "$", "double") == F.lit(value))
            elif value is None:
                cond = kind == "null"
            else:
                cond = (kind == "string") & (F.try_variant_get(got, "$", "string") == F.lit(str(value)))
            out = out.filter(F.coalesce(cond, F.lit(False)))
    return out.select("node_id", "submitter_id")


_TYPED = {
    "string": ("string", ("string",)),
    "enum": ("string", ("string",)),
    "date-time": ("string", ("string",)),
    "integer": ("bigint", ("integer",)),
    "number": ("double", ("integer", "number")),
    "boolean": ("boolean", ("boolean",)),
}


def typed_property(props_variant, name: str, data_type: str, item_type: str | None = None):
    """One property read from a parsed props object, typed by the dictionary.

    A value of another JSON type, a JSON null or an absent key gives NULL.
    Arrays become ARRAY of the item type when every item has that type.
    """
    v = F.try_variant_get(props_variant, f"$['{name}']", "variant")
    kind = jsonv.json_kind(v)
    if data_type == "array":
        spark_item, kinds = _TYPED.get(item_type or "string", ("string", ("string",)))
        items = jsonv.as_array(v)
        ok = F.forall(items, lambda x: jsonv.json_kind(x).isin(*kinds))
        return F.when(ok, F.transform(items, lambda x: F.try_variant_get(x, "$", spark_item)))
    spark_type, kinds = _TYPED.get(data_type, ("string", ("string",)))
    return F.when(kind.isin(*kinds), F.try_variant_get(v, "$", spark_type))


def read_label_table(nodes: DataFrame, dictionary: DataFrame, label: str) -> DataFrame:
    """Stored entities of one label as a typed table, one column per non-system property."""
    props = [p for p in dd.label_properties(dictionary, label)
             if not p["system"] and p["name"] not in ("type", "submitter_id")]
    parsed = F.try_parse_json(F.col("props"))
    cols = [typed_property(parsed, p["name"], p["data_type"], p["item_type"]).alias(p["name"])
            for p in props]
    return (nodes.filter(F.col("label") == label)
            .select("node_id", "project_id", "submitter_id", "state", "created_datetime", *cols))


DANGLING_EDGES_SQL = """
WITH known AS (
  SELECT node_id FROM graph_nodes UNION SELECT node_id FROM projects UNION SELECT node_id FROM programs
), e AS (SELECT DISTINCT src_id, dst_id, link_name FROM graph_edges)
SELECT e.src_id, e.dst_id, e.link_name,
       CASE WHEN s.node_id IS NULL AND d.node_id IS NULL THEN 'both'
            WHEN s.node_id IS NULL THEN 'src' ELSE 'dst' END AS missing
FROM e LEFT JOIN known s ON s.node_id = e.src_id LEFT JOIN known d ON d.node_id = e.dst_id
WHERE s.node_id IS NULL OR d.node_id IS NULL
"""


def dangling_edges(edges: DataFrame, nodes: DataFrame, projects: DataFrame,
                   programs: DataFrame) -> DataFrame:
    """Stored links whose child or parent no longer exists."""
    small = bounded_broadcast(projects.select("node_id").unionByName(programs.select("node_id")))
    node_ids = nodes.select("node_id")
    e = edges.select("src_id", "dst_id", "link_name").dropDuplicates()

    def flag(df: DataFrame, col: str, name: str) -> DataFrame:
        in_nodes = node_ids.withColumnRenamed("node_id", col).withColumn(f"_{name}_n", F.lit(True))
        in_small = small.withColumnRenamed("node_id", col).withColumn(f"_{name}_s", F.lit(True))
        return (df.join(in_nodes, col, "left").join(in_small, col, "left")
                .withColumn(f"{name}_known", F.coalesce(f"_{name}_n", f"_{name}_s", F.lit(False)))
                .drop(f"_{name}_n", f"_{name}_s"))

    flagged = flag(flag(e, "src_id", "src"), "dst_id", "dst")
    return (flagged.filter(~F.col("src_known") | ~F.col("dst_known"))
            .select("src_id", "dst_id", "link_name",
                    F.when(~F.col("src_known") & ~F.col("dst_known"), "both")
                    .when(~F.col("src_known"), "src").otherwise("dst").alias("missing")))


PROJECTS_OF_PROGRAM_SQL = """
SELECT DISTINCT g.name AS program, p.project_id
FROM graph_edges e JOIN projects p ON p.node_id = e.src_id JOIN programs g ON g.node_id = e.dst_id
WHERE e.link_name = 'programs'
"""


def projects_of_program(programs: DataFrame, projects: DataFrame, edges: DataFrame) -> DataFrame:
    """Projects linked to each program through the graph."""
    prj = bounded_broadcast(projects.select(F.col("node_id").alias("src_id"), "project_id"))
    prg = bounded_broadcast(programs.select(F.col("node_id").alias("dst_id"), F.col("name").alias("program")))
    return (edges.filter(F.col("link_name") == "programs").select("src_id", "dst_id")
            .join(prj, "src_id").join(prg, "dst_id")
            .select("program", "project_id").distinct())


COLLECT_LINKS_SQL = """
WITH e AS (
  SELECT DISTINCT e.src_id, e.dst_id, p.submitter_id
  FROM graph_edges e JOIN graph_nodes p ON p.node_id = e.dst_id
  WHERE e.link_name = 'read_groups'
), agg AS (
  SELECT src_id, list(dst_id ORDER BY dst_id) AS ids, list(submitter_id ORDER BY dst_id) AS sids
  FROM e GROUP BY src_id
)
SELECT n.node_id, n.project_id, n.submitter_id,
       coalesce(agg.ids, []) AS read_group_ids, coalesce(agg.sids, []) AS read_group_submitter_ids
FROM graph_nodes n LEFT JOIN agg ON agg.src_id = n.node_id
WHERE n.label = 'sequencing_file'
"""


def collect_links(nodes: DataFrame, edges: DataFrame, label: str, link_name: str) -> DataFrame:
    """Every entity of a label once, with the ids and submitter ids of its parents via one link.

    Parents are aggregated per child before joining back (no fan-out), the two
    arrays are aligned by sorting (id, submitter_id) structs by id.
    """
    prefix = link_name[:-1] if link_name.endswith("s") else link_name
    children = nodes.filter(F.col("label") == label).select("node_id", "project_id", "submitter_id")
    parents = nodes.select(F.col("node_id").alias("dst_id"), F.col("submitter_id").alias("dst_sid"))
    e = (edges.filter(F.col("link_name") == link_name)
         .select(F.col("src_id").alias("node_id"), "dst_id").dropDuplicates()
         .join(children.select("node_id"), "node_id", "left_semi")
         .join(parents, "dst_id"))
    agg = e.groupBy("node_id").agg(F.sort_array(F.collect_list(F.struct("dst_id", "dst_sid"))).alias("p"))
    return (children.join(agg, "node_id", "left")
            .select("node_id", "project_id", "submitter_id",
                    F.coalesce(F.col("p.dst_id"), F.array().cast("array<string>")).alias(f"{prefix}_ids"),
                    F.coalesce(F.col("p.dst_sid"), F.array().cast("array<string>")).alias(f"{prefix}_submitter_ids")))
