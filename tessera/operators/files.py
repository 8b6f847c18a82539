"""File catalog: index audits, duplicate content and storage-action replay."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions import dictionary as dd
from tessera.functions import jsonv
from tessera.functions.ids import is_uuid
from tessera.functions.joins import matching_rows
from tessera.session import cut_lineage

MD5_PATTERN = "^[0-9a-f]{32}$"

DUPLICATE_FILE_CONTENT_SQL = """
SELECT lower(md5) AS md5, size, list(did ORDER BY did) AS dids, count(*) AS record_count, min(did) AS keep_did
FROM file_index WHERE md5 IS NOT NULL AND size IS NOT NULL
GROUP BY lower(md5), size HAVING count(*) >= 2
"""


def duplicate_file_content(file_index: DataFrame) -> DataFrame:
    """Index records sharing checksum and size: the same content under several ids.

    The count and minimum are computed with partial aggregation; the id list
    itself is the report, so it is collected per content group.
    """
    f = file_index.filter(F.col("md5").isNotNull() & F.col("size").isNotNull())
    g = (f.groupBy(F.lower("md5").alias("md5"), "size")
         .agg(F.count(F.lit(1)).alias("record_count"), F.min("did").alias("keep_did"),
              F.sort_array(F.collect_list("did")).alias("dids")))
    return g.filter(F.col("record_count") >= 2).select("md5", "size", "dids", "record_count", "keep_did")


CHECK_MANIFEST_SQL = """
WITH m AS (
  SELECT did AS id, split_part(alias, '/', 1) AS project_id, file_name, NULL AS local_file_path,
         size AS file_size, md5 AS md5sum, alias
  FROM file_index
), r AS (
  SELECT id, 'missing_id' AS rule FROM m WHERE id IS NULL
  UNION ALL SELECT id, 'missing_project' FROM m WHERE alias IS NULL
  UNION ALL SELECT id, 'missing_name' FROM m WHERE file_name IS NULL AND local_file_path IS NULL
  UNION ALL SELECT id, 'bad_id' FROM m WHERE NOT regexp_full_match(id, '[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}')
  UNION ALL SELECT id, 'bad_md5' FROM m WHERE md5sum IS NOT NULL AND NOT regexp_full_match(md5sum, '[0-9a-f]{32}')
)
SELECT DISTINCT * FROM r
"""


def manifest_from_index(file_index: DataFrame) -> DataFrame:
    """Stand-in upload manifest built from the file index."""
    return file_index.select(
        F.col("did").alias("id"),
        F.when(F.col("alias").isNotNull(), F.substring_index("alias", "/", 1)).alias("project_id"),
        "file_name", F.lit(None).cast("string").alias("local_file_path"),
        F.col("size").cast("string").alias("file_size"), F.col("md5").alias("md5sum"))


def check_manifest(manifest: DataFrame) -> DataFrame:
    """Manifest entries breaking a rule: required fields, id format, checksum format, size type."""
    rules = [
        ("missing_id", F.col("id").isNull()),
        ("missing_project", F.col("project_id").isNull()),
        ("missing_name", F.col("file_name").isNull() & F.col("local_file_path").isNull()),
        ("bad_id", F.col("id").isNotNull() & ~is_uuid(F.col("id"))),
        ("bad_md5", F.col("md5sum").isNotNull() & ~F.col("md5sum").rlike(MD5_PATTERN)),
        ("bad_size", F.col("file_size").isNotNull() & ~F.col("file_size").rlike(r"^[+-]?\d+$")),
    ]
    failed = F.array_compact(F.array(*[F.when(c, F.lit(name)) for name, c in rules]))
    return manifest.select("id", F.explode(failed).alias("rule")).distinct()


def file_nodes(nodes: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Stored data-file entities with the index id they should have.

    did is props.object_id for labels that have that property (NULL when not
    stored), else the node id.
    """
    labels = dd.labels(dictionary).filter(F.col("category") == "data_file").select("label")
    has_obj = (dd.properties(dictionary).filter(F.col("name") == "object_id")
               .select("label", F.lit(True).alias("_has_obj")))
    n = nodes.join(labels, "label", "left_semi").join(has_obj, "label", "left")
    obj = jsonv.as_string(jsonv.props_value(F.col("props"), "object_id"))
    return n.withColumn("_has_obj", F.coalesce("_has_obj", F.lit(False))) \
        .withColumn("did", F.when(F.col("_has_obj"), obj).otherwise(F.col("node_id")))


RECONCILE_STORED_FILES_SQL = """
WITH f AS (SELECT DISTINCT label FROM dictionary WHERE category = 'data_file'),
o AS (SELECT DISTINCT label FROM dictionary WHERE kind = 'property' AND name = 'object_id'),
n AS (
  SELECT g.node_id, g.props, o.label IS NOT NULL AS has_obj,
         CASE WHEN o.label IS NOT NULL THEN json_extract_string(g.props, '$.object_id') ELSE g.node_id END AS did
  FROM graph_nodes g JOIN f ON f.label = g.label LEFT JOIN o ON o.label = g.label
)
SELECT n.node_id, n.did,
  CASE WHEN n.did IS NULL THEN 'no_id'
       WHEN i.did IS NULL THEN 'missing'
       WHEN (i.md5 IS DISTINCT FROM json_extract_string(n.props, '$.md5sum') OR i.md5 IS NULL OR json_extract_string(n.props, '$.md5sum') IS NULL)
        AND (i.size IS DISTINCT FROM TRY_CAST(json_extract(n.props, '$.file_size') AS BIGINT) OR i.size IS NULL OR json_extract(n.props, '$.file_size') IS NULL) THEN 'both'
       WHEN i.md5 IS DISTINCT FROM json_extract_string(n.props, '$.md5sum') OR i.md5 IS NULL OR json_extract_string(n.props, '$.md5sum') IS NULL THEN 'md5_mismatch'
       WHEN i.size IS DISTINCT FROM TRY_CAST(json_extract(n.props, '$.file_size') AS BIGINT) OR i.size IS NULL OR json_extract(n.props, '$.file_size') IS NULL THEN 'size_mismatch'
       ELSE 'ok' END AS status
FROM n LEFT JOIN file_index i ON i.did = n.did
"""


def reconcile_stored_files(nodes: DataFrame, file_index: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Audit stored data-file entities against the index: missing records and disagreements."""
    n = file_nodes(nodes, dictionary)
    parsed = F.try_parse_json(F.col("props"))
    n = n.select("node_id", "did",
                 jsonv.as_string(F.try_variant_get(parsed, "$.md5sum", "variant")).alias("_md5"),
                 F.try_variant_get(parsed, "$.file_size", "bigint").alias("_size"))
    idx = file_index.select("did", F.col("md5").alias("_imd5"), F.col("size").alias("_isize"),
                            F.lit(True).alias("_found"))
    j = n.join(idx, "did", "left")
    md5_bad = ~F.coalesce(F.col("_md5") == F.col("_imd5"), F.lit(False))
    size_bad = ~F.coalesce(F.col("_size") == F.col("_isize"), F.lit(False))
    status = (F.when(F.col("did").isNull(), "no_id")
              .when(F.col("_found").isNull(), "missing")
              .when(md5_bad & size_bad, "both")
              .when(md5_bad, "md5_mismatch")
              .when(size_bad, "size_mismatch").otherwise("ok"))
    return j.select("node_id", "did", status.alias("status"))


# ------------------------------------------------------ submitted file entities

def file_entities(entities: DataFrame, dictionary: DataFrame) -> DataFrame:
    """JSON entities whose label is a data file, with the file fields read once."""
    from tessera.sources.documents import field_string

    labels = dd.labels(dictionary).filter(F.col("category") == "data_file").select("label")
    has_obj = (dd.properties(dictionary).filter(F.col("name") == "object_id")
               .select("label", F.lit(True).alias("has_object_id")))
    f = F.col("fields")
    return (entities.filter(F.col("error").isNull()).join(labels, "label", "left_semi")
            .join(has_obj, "label", "left")
            .withColumn("has_object_id", F.coalesce("has_object_id", F.lit(False)))
            .withColumn("object_id", field_string("object_id"))
            .withColumn("entity_id", field_string("id"))
            .withColumn("md5sum", field_string("md5sum"))
            .withColumn("file_size", F.when(jsonv.json_kind(f["file_size"]) == "integer",
                                            F.try_variant_get(f["file_size"], "$", "bigint")))
            .withColumn("urls_text", field_string("urls")))


def match_files(file_ents: DataFrame, lookups: DataFrame, file_index: DataFrame) -> DataFrame:
    """Index matches of each file entity by id and by checksum and size.

    The hash side is pre-aggregated to the smallest did per (md5, size), per md5
    and per size, so each probe is a join on a unique key however many records
    share a checksum.
    """
    key = ["batch_id", "doc_name", "row_no"]
    e = file_ents.join(lookups.select(*key, F.col("node_id").alias("_match")), key, "left")
    probe = F.when(F.col("has_object_id"), F.col("object_id")).otherwise(
        F.coalesce(F.col("entity_id"), F.col("_match")))
    e = e.withColumn("_probe", probe)
    dids = file_index.select(F.col("did").alias("_probe"), F.col("did").alias("id_did"))
    e = e.join(dids, "_probe", "left")
    idx = file_index.filter(F.col("md5").isNotNull() | F.col("size").isNotNull())
    both = idx.groupBy(F.col("md5").alias("md5sum"), F.col("size").alias("file_size")) \
        .agg(F.min("did").alias("_h_both"))
    by_md5 = idx.groupBy(F.col("md5").alias("md5sum")).agg(F.min("did").alias("_h_md5"))
    by_size = idx.groupBy(F.col("size").alias("file_size")).agg(F.min("did").alias("_h_size"))
    e = (e.join(both, ["md5sum", "file_size"], "left").join(by_md5, "md5sum", "left")
         .join(by_size, "file_size", "left"))
    hash_did = (F.when(F.col("md5sum").isNotNull() & F.col("file_size").isNotNull(), F.col("_h_both"))
                .when(F.col("md5sum").isNotNull(), F.col("_h_md5"))
                .when(F.col("file_size").isNotNull(), F.col("_h_size")))
    return e.withColumn("hash_did", hash_did).withColumn(
        "exists", F.col("id_did").isNotNull() | F.col("hash_did").isNotNull())


def related_records(file_ents: DataFrame, nodes: DataFrame, ids: DataFrame, file_index: DataFrame) -> DataFrame:
    """The index records that file entities can match, register, claim or update.

    These have one of the given node ``ids``, an object id of the entities or of their stored ``nodes``, or
    a checksum (without one, a size) of the entities.
    """
    object_id = jsonv.as_string(jsonv.props_value(F.col("props"), "object_id"))
    md5s = file_ents.select(F.col("md5sum").alias("md5")).dropna().distinct()
    sizes = file_ents.filter(F.col("md5sum").isNull()).select(F.col("file_size").alias("size")).dropna().distinct()
    dids = (ids.select(F.col("node_id").alias("did")).union(file_ents.select("object_id")).union(nodes.select(object_id))
            .union(matching_rows(file_index, cut_lineage(md5s)).select("did"))
            .union(matching_rows(file_index, cut_lineage(sizes)).select("did")))
    return matching_rows(file_index, cut_lineage(dids.dropna().distinct()))


def check_file_checksums(matches: DataFrame, file_index: DataFrame) -> DataFrame:
    """On create, a given object id must name an index record whose checksum and size match."""
    m = matches.filter((F.col("role") == "create") & F.col("has_object_id") & F.col("object_id").isNotNull()
                       & F.col("exists"))
    idx = file_index.select(F.col("did").alias("object_id"), F.col("md5").alias("_md5"),
                            F.col("size").alias("_size"), F.lit(True).alias("_found"))
    j = m.join(idx, "object_id", "left")
    bad = (F.col("_found").isNull() | F.col("_md5").isNull() | F.col("_size").isNull()
           | ~F.col("_md5").eqNullSafe(F.col("md5sum")) | ~F.col("_size").eqNullSafe(F.col("file_size")))
    return j.filter(bad).select("batch_id", "doc_name", "row_no", F.lit("INVALID_VALUE").alias("error_type"))


def project_access(projects: DataFrame, programs: DataFrame) -> DataFrame:
    """(project_id, acl, authz) an index record of each project gets."""
    from tessera.functions.joins import bounded_broadcast

    prg = programs.select(F.col("name").alias("program"), F.col("dbgap_accession_number").alias("_prg_acc"))
    p = projects.join(prg, "program", "left")
    acl = F.when(F.col("availability_type") == "Open", F.array(F.lit("*"))).otherwise(
        F.array_compact(F.array(F.col("dbgap_accession_number"), F.col("_prg_acc"))))
    authz = F.array(F.concat(F.lit("/programs/"), F.col("program"), F.lit("/projects/"), F.col("code")))
    return bounded_broadcast(p.select("project_id", acl.alias("acl"), authz.alias("authz")))


def register_files(matches: DataFrame, checksum_errors: DataFrame, projects: DataFrame,
                   programs: DataFrame) -> DataFrame:
    """New index records for unknown files of accepted, non-dry-run create batches."""
    key = ["batch_id", "doc_name", "row_no"]
    m = (matches.filter((F.col("role") == "create") & ~F.col("is_dry_run") & ~F.col("exists"))
         .join(checksum_errors.select(*key), key, "left_anti"))
    urls = F.when(F.col("urls_text").isNotNull(),
                  F.filter(F.transform(F.split("urls_text", ","), lambda u: F.trim(u)), lambda u: u != "")) \
        .otherwise(F.array().cast("array<string>"))
    sid = F.coalesce(jsonv.as_string(F.col("fields")["submitter_id"]), F.lit(None).cast("string"))
    return (m.join(project_access(projects, programs), "project_id", "left")
            .select(*key, F.coalesce("object_id", "entity_id").alias("did"),
                    F.col("md5sum").alias("md5"), F.col("file_size").alias("size"),
                    F.concat(F.col("project_id"), F.lit("/"), sid).alias("alias"),
                    "acl", "authz", urls.alias("urls")))


def claim_uploads(matches: DataFrame, file_index: DataFrame, projects: DataFrame,
                  programs: DataFrame) -> DataFrame:
    """Grant project access to index records uploaded before registration, checking the uploader."""
    key = ["batch_id", "doc_name", "row_no"]
    m = matches.filter(~F.col("is_dry_run") & F.col("exists")) \
        .withColumn("did", F.coalesce("id_did", "hash_did"))
    idx = file_index.select("did", F.col("acl").alias("_acl"), F.col("authz").alias("_authz"), "uploader")
    j = m.join(idx, "did").filter((F.size("_acl") == 0) & (F.size("_authz") == 0))
    j = j.join(project_access(projects, programs), "project_id", "left")
    unclaimed = F.col("uploader").isNull()
    mine = F.col("uploader") == F.col("submitter")
    return j.select(
        *key, "did",
        F.when(unclaimed, F.col("_acl")).when(mine, F.col("acl")).alias("acl"),
        F.when(unclaimed | mine, F.col("authz")).alias("authz"),
        F.when(unclaimed | mine, F.lit(None).cast("string")).otherwise(F.col("uploader")).alias("uploader"),
        F.when(~unclaimed & ~mine, F.lit("INVALID_PERMISSIONS")).alias("error_type"))


UPDATABLE_FILE_STATES = ("registered", "uploading", "uploaded", "validating")


def stored_records(matches: DataFrame, nodes: DataFrame) -> DataFrame:
    """`matches` with record_id and stored_state of the one stored node that each entity matches.

    A node's index record has the node's object_id where its label has that property, else the
    node's own id. Both columns are null for entities without exactly one stored match.
    """
    stored = nodes.select(F.col("node_id").alias("_match"), F.col("file_state").alias("stored_state"),
                          jsonv.as_string(jsonv.props_value(F.col("props"), "object_id")).alias("_object_id"))
    return matches.join(stored, "_match", "left").withColumn(
        "record_id", F.when(F.col("has_object_id"), F.col("_object_id")).otherwise(F.col("_match")))


def update_file_records(matches: DataFrame, nodes: DataFrame, file_index: DataFrame) -> DataFrame:
    """Update batches replace an index record's url list while the file is still updatable.

    The record is that of the stored node, whatever object id the entity gives.
    """
    m = matches.filter((F.col("role") == "update") & ~F.col("is_dry_run") & F.col("_match").isNotNull()
                       & (F.trim("urls_text") != ""))
    j = stored_records(m, nodes).join(file_index.select(F.col("did").alias("record_id")), "record_id")
    ok = F.col("stored_state").isNull() | F.col("stored_state").isin(*UPDATABLE_FILE_STATES)
    urls = F.filter(F.transform(F.split("urls_text", ","), lambda u: F.trim(u)), lambda u: u != "")
    return j.select("batch_id", "doc_name", "row_no", F.col("record_id").alias("did"), F.when(ok, urls).alias("urls"),
                    F.when(~ok, F.lit("INVALID_PERMISSIONS")).alias("error_type"))


def merge_records(file_index: DataFrame, registered: DataFrame | None = None, claimed: DataFrame | None = None,
                  updated: DataFrame | None = None) -> DataFrame:
    """Whole index rows of all records that submissions register, claim or give new urls.

    Takes the rows of :func:`register_files`, :func:`claim_uploads` and :func:`update_file_records`; those
    with an error change nothing.  Where several change a record, each column has its latest value in
    batch, document and row order, which is one aggregation per record.
    """
    columns = ["md5", "size", "alias", "acl", "authz", "urls"]
    changes = None
    for rows in (registered, claimed, updated):
        if rows is not None:
            if "error_type" in rows.columns:
                rows = rows.filter(F.col("error_type").isNull())
            types = {f.name: f.dataType for f in file_index.schema.fields}
            rows = rows.filter(F.col("did").isNotNull()).select(
                "did", F.struct("batch_id", "doc_name", "row_no").alias("_seq"), F.lit(rows is not updated).alias("_owned"),
                *[(F.col(c) if c in rows.columns else F.lit(None)).cast(types[c]).alias(c) for c in columns])
            changes = rows if changes is None else changes.unionByName(rows)
    latest = changes.groupBy("did").agg(
        F.bool_or("_owned").alias("_owned"),
        *[F.max_by(c, F.when(F.col(c).isNotNull(), F.col("_seq"))).alias(f"_{c}") for c in columns])
    merged = latest.join(file_index, "did", "left")
    value = {c: F.coalesce(f"_{c}", c) for c in columns}
    value["urls"] = F.coalesce(value["urls"], F.array().cast("array<string>"))
    value["uploader"] = F.when(~F.col("_owned"), F.col("uploader"))
    value["updated_ts"] = F.current_timestamp()
    return merged.select([value.get(c, F.col(c)).alias(c) for c in file_index.columns])


# ------------------------------------------------------------ storage actions

ACTION_NEEDS = {
    "upload": ("registered", "uploading", "error"),
    "initiate_multipart": ("registered", "uploading", "error"),
    "upload_part": ("uploading",),
    "list_parts": ("uploading",),
    "complete_multipart": ("uploading",),
    "abort_multipart": ("uploading",),
}
ACTION_RESULT = {
    "initiate_multipart": "uploading", "upload": "uploaded", "complete_multipart": "uploaded",
    "reassign": "uploaded", "abort_multipart": "registered", "delete": "registered",
}


def initial_file_states(nodes: DataFrame, file_index: DataFrame, dids: DataFrame,
                        dictionary: DataFrame) -> DataFrame:
    """(did, state0, urls0): starting state and url list of each did with actions."""
    obj = jsonv.as_string(jsonv.props_value(F.col("props"), "object_id"))
    labels = dd.labels(dictionary).filter(F.col("category") == "data_file").select("label")
    files = nodes.join(labels, "label", "left_semi")
    by_node = files.select(F.col("node_id").alias("did"), "file_state")
    by_obj = files.select(obj.alias("did"), "file_state").filter(F.col("did").isNotNull())
    st = (by_node.unionByName(by_obj).join(dids, "did", "left_semi")
          .groupBy("did").agg(F.min(F.coalesce("file_state", F.lit("registered"))).alias("_s")))
    urls = file_index.select("did", F.col("urls").alias("urls0"))
    return (dids.join(st, "did", "left").join(urls, "did", "left")
            .select("did", F.coalesce("_s", F.lit("registered")).alias("state0"), "urls0"))


def replay_actions(actions: DataFrame, starts: DataFrame) -> DataFrame:
    """Fold each did's actions (ts, then action_id order) through the upload state machine."""
    per = (actions.groupBy("did")
           .agg(F.array_sort(F.collect_list(F.struct("ts", "action_id", "action", "url"))).alias("_acts")))
    j = per.join(starts, "did")
    needs = F.create_map(*[x for k, v in ACTION_NEEDS.items() for x in (F.lit(k), F.array(*[F.lit(s) for s in v]))])
    result = F.create_map(*[x for k, v in ACTION_RESULT.items() for x in (F.lit(k), F.lit(v))])
    init = F.struct(F.col("state0").alias("state"), F.col("urls0").alias("urls"),
                    F.lit(0).cast("bigint").alias("rejected"))

    def step(acc, a):
        need = F.element_at(needs, a["action"])
        allowed = need.isNull() | F.array_contains(need, acc["state"])
        new_state = F.coalesce(F.element_at(result, a["action"]), acc["state"])
        new_urls = (F.when(a["action"].isin("upload", "complete_multipart", "reassign"), F.array(a["url"]))
                    .when(a["action"] == "delete", F.array().cast("array<string>"))
                    .otherwise(acc["urls"]))
        return F.when(allowed, F.struct(new_state.alias("state"), new_urls.alias("urls"),
                                        acc["rejected"].alias("rejected"))) \
            .otherwise(F.struct(acc["state"].alias("state"), acc["urls"].alias("urls"),
                                (acc["rejected"] + 1).alias("rejected")))

    final = F.aggregate("_acts", init, step)
    return j.select("did", final["state"].alias("file_state"), final["urls"].alias("urls"),
                    final["rejected"].alias("rejected"))


def apply_file_actions(file_actions: DataFrame, nodes: DataFrame, file_index: DataFrame,
                       dictionary: DataFrame) -> DataFrame:
    """Final upload state, urls and rejected-action count of every did with actions.

    Retried deliveries (same action_id) count once.
    """
    acts = file_actions.dropDuplicates(["action_id"]).select("did", "ts", "action_id", "action", "url")
    dids = acts.select("did").distinct()
    return replay_actions(acts, initial_file_states(nodes, file_index, dids, dictionary))


def reconcile_file_ids(matches: DataFrame, ids: DataFrame, nodes: DataFrame, file_index: DataFrame) -> DataFrame:
    """The index id each submitted file entity ends up with, and id conflicts.

    An update keeps the record of the stored node. Otherwise a supplied id is used as given: the
    object id, or the entity's own id where its label has no object id. Without one, a record with the
    same checksum and size is reused, else a new record takes the entity's stable id. ``source``
    says which it was.

    Conflicts are an update whose object id is not the stored one, and an id without an index
    record although a record with the same checksum and size has another id.
    """
    key = ["batch_id", "doc_name", "row_no"]
    m = stored_records(matches, nodes).join(ids.select(*key, F.col("node_id").alias("_new_id")), key, "left")
    given = F.when(F.col("has_object_id"), F.col("object_id")).otherwise(F.col("entity_id"))
    record = F.when(F.col("role") == "update", F.col("record_id"))
    source = (F.when(record.isNotNull(), "stored_id")
              .when(given.isNotNull(), F.when(F.col("has_object_id"), "object_id").otherwise("entity_id"))
              .when(F.col("hash_did").isNotNull(), "checksum").otherwise("new"))
    m = m.select("*", F.coalesce(record, given, "hash_did", "_new_id").alias("did"), source.alias("source"))
    m = m.join(file_index.select("did", F.lit(True).alias("_indexed")), "did", "left")
    conflict = (F.when((F.col("source") == "stored_id") & F.col("has_object_id") & (F.col("object_id") != F.col("did")),
                       "object id differs from the stored id")
                .when(F.col("_indexed").isNull() & (F.col("hash_did") != F.col("did")),
                      "checksum and size match another record"))
    return m.select(*key, "role", "label", "did", "source", conflict.alias("conflict"))
