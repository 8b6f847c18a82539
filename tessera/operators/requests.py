"""Admin requests: parsing, id checks, deletes, soft deletes, containers, lifecycle."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions import dictionary as dd
from tessera.functions import ids as idf
from tessera.functions import jsonv
from tessera.functions.joins import bounded_broadcast

# Project state each action requires.
REQUIRED_STATE = {
    "create": "open", "update": "open", "delete_entities": "open", "clear_fields": "open",
    "mark_deleted": "open", "unmark_deleted": "open", "review": "open",
    "open": "review", "submit": "review",
}
ID_ACTIONS = ("delete_entities", "clear_fields", "mark_deleted", "unmark_deleted", "export")


def parse_requests(admin_requests: DataFrame) -> DataFrame:
    """Admin requests with the project id and the JSON body parsed once."""
    return admin_requests.select(
        "request_id", "ts", "action", "program", "project", "user_name", "body",
        F.concat("program", F.lit("-"), "project").alias("project_id"),
        F.try_parse_json("body").alias("body_v"))


def body_string(col: str) -> F.Column:
    return jsonv.as_string(F.try_variant_get(F.col("body_v"), f"$['{col}']", "variant"))


def request_ids(requests: DataFrame, actions) -> DataFrame:
    """(request_id, node_id) for every distinct id a request names."""
    ids = F.try_variant_get(F.col("body_v"), "$.ids", "array<variant>")
    return (requests.filter(F.col("action").isin(*actions))
            .select("request_id", "action", "project_id", F.explode(ids).alias("_id"))
            .select("request_id", "action", "project_id", jsonv.as_string(F.col("_id")).alias("node_id"))
            .filter(F.col("node_id").isNotNull())
            .dropDuplicates(["request_id", "node_id"]))


def resolve_request_ids(req_ids: DataFrame, nodes: DataFrame, cols=()) -> DataFrame:
    """Mark each named id as existing when it is a node of the request's project."""
    n = nodes.select(F.col("node_id"), F.col("project_id").alias("_np"), "label", *cols)
    return (req_ids.join(n, "node_id", "left")
            .withColumn("exists", F.coalesce(F.col("_np") == F.col("project_id"), F.lit(False)))
            .drop("_np"))


MISSING_IDS_SQL = """
WITH r AS (
  SELECT request_id, program || '-' || project AS project_id, body FROM admin_requests
  WHERE action IN ('delete_entities','clear_fields','mark_deleted','unmark_deleted','export')
), i AS (
  SELECT DISTINCT request_id, project_id, unnest(CAST(json_extract(body, '$.ids') AS VARCHAR[])) AS node_id FROM r
  WHERE json_type(json_extract(body, '$.ids')) = 'ARRAY'
), f AS (
  SELECT i.*, n.node_id IS NOT NULL AS found FROM i
  LEFT JOIN graph_nodes n ON n.node_id = i.node_id AND n.project_id = i.project_id
)
SELECT request_id, node_id, NOT bool_or(found) OVER (PARTITION BY request_id) AS all_missing
FROM f QUALIFY NOT found
"""


def missing_ids(requests: DataFrame, nodes: DataFrame) -> DataFrame:
    """Ids named by delete, mark, clear or export requests that are not in the request's project."""
    r = resolve_request_ids(request_ids(requests, ID_ACTIONS), nodes)
    any_found = r.groupBy("request_id").agg(F.bool_or("exists").alias("_any"))
    return (r.filter(~F.col("exists")).join(any_found, "request_id")
            .select("request_id", "node_id", (~F.col("_any")).alias("all_missing")))


def deletable_violations(resolved: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Existing named ids whose state forbids deletion (needs state, file_state columns)."""
    defaults = (dd.properties(dictionary).filter(F.col("name") == "file_state")
                .select("label", F.col("default_value").alias("_fs_default")))
    j = resolved.filter(F.col("exists")).join(defaults, "label", "left")
    bad = (~F.coalesce(F.col("state") == "validated", F.lit(False))) | (
        F.col("file_state").isNotNull()
        & ~F.coalesce(F.col("file_state") == F.col("_fs_default"), F.lit(False)))
    return j.filter(bad).select("request_id", "node_id", F.lit("INVALID_PERMISSIONS").alias("error_type"))


DELETE_ACTIONS = ("delete_entities", "mark_deleted", "unmark_deleted")

CHECK_DELETABLE_SQL = """
WITH r AS (
  SELECT request_id, program || '-' || project AS project_id, body FROM admin_requests
  WHERE action IN ('delete_entities','mark_deleted','unmark_deleted')
), i AS (
  SELECT DISTINCT request_id, project_id, unnest(CAST(json_extract(body, '$.ids') AS VARCHAR[])) AS node_id FROM r
  WHERE json_type(json_extract(body, '$.ids')) = 'ARRAY'
), d AS (
  SELECT DISTINCT label, default_value FROM dictionary WHERE kind = 'property' AND name = 'file_state'
)
SELECT i.request_id, i.node_id, 'INVALID_PERMISSIONS' AS error_type
FROM i JOIN graph_nodes n ON n.node_id = i.node_id AND n.project_id = i.project_id
LEFT JOIN d ON d.label = n.label
WHERE n.state IS DISTINCT FROM 'validated'
   OR (n.file_state IS NOT NULL AND n.file_state IS DISTINCT FROM d.default_value)
"""


def check_deletable(requests: DataFrame, nodes: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Named entities of delete and mark requests whose state forbids deletion."""
    r = resolve_request_ids(request_ids(requests, DELETE_ACTIONS), nodes, ("state", "file_state"))
    return deletable_violations(r, dictionary)


CHECK_PROJECT_STATE_SQL = """
WITH b AS (
  SELECT batch_id AS id, min(project_id) AS project_id, min(role) AS action FROM submitted_docs GROUP BY batch_id
), r AS (
  SELECT request_id AS id, program || '-' || project AS project_id, action FROM admin_requests
  WHERE action IN ('delete_entities','clear_fields','mark_deleted','unmark_deleted','review','open','submit')
), u AS (
  SELECT 'batch' AS source, * FROM b UNION ALL SELECT 'request' AS source, * FROM r
), need AS (
  SELECT *, CASE WHEN action IN ('open','submit') THEN 'review' ELSE 'open' END AS required FROM u
)
SELECT need.source, need.id, need.project_id,
       CASE WHEN p.project_id IS NULL THEN 'missing_project' ELSE 'wrong_state' END AS reason
FROM need LEFT JOIN projects p ON p.project_id = need.project_id
WHERE p.project_id IS NULL OR p.state IS DISTINCT FROM need.required
"""


def check_project_state(submitted_docs: DataFrame, requests: DataFrame,
                        projects: DataFrame) -> DataFrame:
    """Batches and admin requests aimed at a missing project or one in the wrong state."""
    batches = (submitted_docs.groupBy("batch_id")
               .agg(F.min("project_id").alias("project_id"), F.min("role").alias("action"))
               .select(F.lit("batch").alias("source"), F.col("batch_id").alias("id"),
                       "project_id", "action"))
    acts = [a for a in REQUIRED_STATE if a not in ("create", "update")]
    reqs = (requests.filter(F.col("action").isin(*acts))
            .select(F.lit("request").alias("source"), F.col("request_id").alias("id"),
                    "project_id", "action"))
    required = F.create_map(*[x for k, v in REQUIRED_STATE.items() for x in (F.lit(k), F.lit(v))])
    u = batches.unionByName(reqs).withColumn("_required", F.element_at(required, F.col("action")))
    prj = bounded_broadcast(projects.select("project_id", F.col("state").alias("_state"),
                                            F.lit(True).alias("_known")))
    j = u.join(prj, "project_id", "left")
    return (j.filter(F.col("_known").isNull() | ~F.col("_state").eqNullSafe(F.col("_required")))
            .select("source", "id", "project_id",
                    F.when(F.col("_known").isNull(), "missing_project")
                    .otherwise("wrong_state").alias("reason")))


def request_outcomes(requests: DataFrame, actions, nodes: DataFrame, dictionary: DataFrame):
    """Named ids resolved against the store plus per-request failure flags.

    Returns (resolved ids, per-request frame with has_missing, has_bad_state, n_ids).
    """
    reqs = requests.filter(F.col("action").isin(*actions)).select("request_id", "action", "project_id")
    resolved = resolve_request_ids(request_ids(requests, actions), nodes, ("state", "file_state", "props"))
    bad = deletable_violations(resolved, dictionary).select("request_id").distinct() \
        .withColumn("has_bad_state", F.lit(True))
    per = (resolved.groupBy("request_id")
           .agg(F.bool_or(~F.col("exists")).alias("has_missing"),
                F.count_if(F.col("exists")).alias("n_ids")))
    per = (reqs.join(per, "request_id", "left").join(bad, "request_id", "left")
           .select("request_id", "action", "project_id",
                   F.coalesce("has_missing", F.lit(False)).alias("has_missing"),
                   F.coalesce("has_bad_state", F.lit(False)).alias("has_bad_state"),
                   F.coalesce("n_ids", F.lit(0)).alias("n_ids")))
    return resolved, per


MARK_DELETED_SQL = """
WITH r AS (
  SELECT request_id, action, program || '-' || project AS project_id, body FROM admin_requests
  WHERE action IN ('mark_deleted','unmark_deleted')
), i AS (
  SELECT DISTINCT request_id, action, project_id, unnest(CAST(json_extract(body, '$.ids') AS VARCHAR[])) AS node_id FROM r
  WHERE json_type(json_extract(body, '$.ids')) = 'ARRAY'
), d AS (
  SELECT DISTINCT label, default_value FROM dictionary WHERE kind = 'property' AND name = 'file_state'
), f AS (
  SELECT i.*, n.node_id IS NOT NULL AS found,
         n.node_id IS NOT NULL AND (n.state IS DISTINCT FROM 'validated'
           OR (n.file_state IS NOT NULL AND n.file_state IS DISTINCT FROM d.default_value)) AS bad
  FROM i LEFT JOIN graph_nodes n ON n.node_id = i.node_id AND n.project_id = i.project_id
  LEFT JOIN d ON d.label = n.label
)
SELECT request_id, node_id, action = 'mark_deleted' AS to_delete FROM f
QUALIFY bool_and(found) OVER (PARTITION BY request_id) AND NOT bool_or(bad) OVER (PARTITION BY request_id)
"""


def mark_deleted(requests: DataFrame, nodes: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Soft-delete requests, all-or-nothing: the to-delete flag of each named entity."""
    resolved, per = request_outcomes(requests, ("mark_deleted", "unmark_deleted"), nodes, dictionary)
    ok = per.filter(~F.col("has_missing") & ~F.col("has_bad_state")).select("request_id")
    return (resolved.join(ok, "request_id", "left_semi")
            .select("request_id", "node_id", (F.col("action") == "mark_deleted").alias("to_delete")))


def apply_marks(nodes: DataFrame, marks: DataFrame) -> DataFrame:
    """New node table with the flags of successful mark requests applied (latest request wins)."""
    w = Window.partitionBy("node_id").orderBy(F.col("request_id").desc())
    last = (marks.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1")
            .select("node_id", F.col("to_delete").alias("_flag")))
    return (nodes.join(last, "node_id", "left")
            .withColumn("to_delete", F.coalesce(F.col("_flag"), F.col("to_delete"))).drop("_flag"))


DELETE_EMPTY_CONTAINERS_SQL = """
WITH r AS (SELECT request_id, action, program, project FROM admin_requests
           WHERE action IN ('delete_program','delete_project')),
t AS (
  SELECT r.request_id, coalesce(g.node_id, p.node_id) AS target_id
  FROM r LEFT JOIN programs g ON r.action = 'delete_program' AND g.name = r.program
  LEFT JOIN projects p ON r.action = 'delete_project' AND p.program = r.program AND p.code = r.project
)
SELECT request_id, target_id,
       target_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM graph_edges e WHERE e.dst_id = t.target_id) AS success
FROM t
"""


def delete_empty_containers(requests: DataFrame, programs: DataFrame, projects: DataFrame,
                            edges: DataFrame) -> DataFrame:
    """Program and project deletions that succeed only when nothing links to the container."""
    r = requests.filter(F.col("action").isin("delete_program", "delete_project"))
    prg = bounded_broadcast(programs.select(F.col("name").alias("program"), F.col("node_id").alias("_g")))
    prj = bounded_broadcast(projects.select("program", F.col("code").alias("project"),
                                            F.col("node_id").alias("_p")))
    t = (r.join(prg, "program", "left").join(prj, ["program", "project"], "left")
         .select("request_id", F.when(F.col("action") == "delete_program", F.col("_g"))
                 .otherwise(F.col("_p")).alias("target_id")))
    # Only edges pointing at a container matter; that set is bounded by the number of containers.
    targets = t.select(F.col("target_id").alias("dst_id")).filter(F.col("dst_id").isNotNull()).distinct()
    linked = edges.select("dst_id").join(bounded_broadcast(targets), "dst_id", "left_semi") \
        .distinct().withColumn("_linked", F.lit(True))
    return (t.join(linked.withColumnRenamed("dst_id", "target_id"), "target_id", "left")
            .select("request_id", "target_id",
                    (F.col("target_id").isNotNull() & F.col("_linked").isNull()).alias("success")))




def assign_container_ids(requests: DataFrame) -> DataFrame:
    """Deterministic version-5 ids of programs and projects named in creation requests."""
    r = requests.filter(F.col("action").isin("create_program", "create_project"))
    name = F.when(F.col("action") == "create_program", body_string("name")).otherwise(body_string("code"))
    kind = F.when(F.col("action") == "create_program", "program").otherwise("project")
    r = r.select("request_id", kind.alias("kind"), name.alias("name")).filter(F.col("name").isNotNull())
    return r.select("request_id", "kind", "name",
                    F.when(F.col("kind") == "program", idf.uuid5(idf.PROGRAM_NAMESPACE, F.col("name")))
                    .otherwise(idf.uuid5(idf.PROJECT_NAMESPACE, F.col("name"))).alias("node_id"))


BUILD_MANIFEST_SQL = """
WITH r AS (
  SELECT request_id, program || '-' || project AS project_id, body FROM admin_requests WHERE action = 'export'
), i AS (
  SELECT DISTINCT request_id, project_id, unnest(CAST(json_extract(body, '$.ids') AS VARCHAR[])) AS node_id FROM r
  WHERE json_type(json_extract(body, '$.ids')) = 'ARRAY'
), c AS (SELECT DISTINCT label, category FROM dictionary),
f AS (
  SELECT i.request_id, n.node_id AS id, n.label AS type, n.project_id, n.props, c.category
  FROM i JOIN graph_nodes n ON n.node_id = i.node_id AND n.project_id = i.project_id
  LEFT JOIN c ON c.label = n.label
)
SELECT request_id, id, type, project_id,
       json_extract_string(props, '$.file_name') AS file_name,
       json_extract_string(props, '$.file_name') AS local_file_path,
       CAST(json_extract(props, '$.file_size') AS BIGINT) AS file_size,
       json_extract_string(props, '$.md5sum') AS md5sum
FROM f QUALIFY bool_and(category IS NOT DISTINCT FROM 'data_file') OVER (PARTITION BY request_id)
"""


def build_manifest(requests: DataFrame, nodes: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Download manifests of export requests; a request naming any non-file entity fails whole."""
    resolved = resolve_request_ids(request_ids(requests, ("export",)), nodes, ("props",)) \
        .filter(F.col("exists"))
    cats = dd.labels(dictionary)
    j = resolved.join(cats, "label", "left")
    bad = j.groupBy("request_id").agg(
        F.bool_and(F.coalesce(F.col("category") == "data_file", F.lit(False))).alias("_ok"))
    parsed = F.try_parse_json(F.col("props"))
    fname = jsonv.as_string(F.try_variant_get(parsed, "$.file_name", "variant"))
    return (j.join(bad.filter("_ok"), "request_id", "left_semi")
            .select("request_id", F.col("node_id").alias("id"), F.col("label").alias("type"),
                    "project_id", fname.alias("file_name"), fname.alias("local_file_path"),
                    F.try_variant_get(parsed, "$.file_size", "bigint").alias("file_size"),
                    jsonv.as_string(F.try_variant_get(parsed, "$.md5sum", "variant")).alias("md5sum")))


def delete_entities(requests: DataFrame, nodes: DataFrame, dictionary: DataFrame,
                    projects: DataFrame, dependents: DataFrame) -> DataFrame:
    """All-or-nothing delete requests: success and number of removed entities.

    A request succeeds when its project is open, it names at least one id, no
    id is missing, none is in a state that forbids deletion, and no other
    entity would lose a required parent.  Nothing cascades.
    """
    resolved, per = request_outcomes(requests, ("delete_entities",), nodes, dictionary)
    open_prj = bounded_broadcast(projects.filter(F.col("state") == "open")
                                 .select("project_id", F.lit(True).alias("_open")))
    has_dep = dependents.select("request_id").distinct().withColumn("_dep", F.lit(True))
    j = per.join(open_prj, "project_id", "left").join(has_dep, "request_id", "left")
    ok = (F.coalesce("_open", F.lit(False)) & (F.col("n_ids") > 0) & ~F.col("has_missing")
          & ~F.col("has_bad_state") & F.col("_dep").isNull())
    return j.select("request_id", ok.alias("success"),
                    F.when(ok, F.col("n_ids")).otherwise(F.lit(0)).cast("int").alias("deleted"))


def remove_deleted(nodes: DataFrame, edges: DataFrame, deleted_ids: DataFrame):
    """New node and edge tables without the deleted entities and every edge at either end."""
    gone = deleted_ids.select("node_id").distinct()
    new_nodes = nodes.join(gone, "node_id", "left_anti")
    new_edges = (edges.join(gone.withColumnRenamed("node_id", "src_id"), "src_id", "left_anti")
                 .join(gone.withColumnRenamed("node_id", "dst_id"), "dst_id", "left_anti"))
    return new_nodes, new_edges
