"""Validation of submitted entities against the dictionary and the stored graph.

All checks take the staged entity frame of :func:`tessera.sources.documents.json_entities`
and return error rows; none of them walks entities one by one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions import dictionary as dd
from tessera.functions import ids as idf
from tessera.functions import jsonv
from tessera.functions.joins import bounded_broadcast, matching_rows
from tessera.session import cut_lineage
from tessera.sources.documents import field_string

ENTITY_KEY = ["batch_id", "doc_name", "row_no"]
CONTAINER_LABELS = ("program", "project")
DATETIME_PATTERN = (r"^\d{4}-\d{2}-\d{2}[T ]([01]\d|2[0-3]):[0-5]\d(:([0-5]\d|60)(\.\d+)?)?"
                    r"(Z|[+-]([01]\d|2[0-3]):?[0-5]\d)?$")


def is_datetime(text: F.Column) -> F.Column:
    """Whether text is an ISO 8601 date and time whose day exists."""
    return text.rlike(DATETIME_PATTERN) & text.substr(1, 10).try_cast("date").isNotNull()


def entity_rows(entities: DataFrame) -> DataFrame:
    """Entities only (rejected documents removed)."""
    return entities.filter(F.col("error").isNull())


def with_probe(entities: DataFrame) -> DataFrame:
    """Add the identity probe: id, submitter_id and lower-cased key, unless the entities have it already."""
    if "probe_key" in entities.columns:
        return entity_rows(entities)
    return (entity_rows(entities)
            .withColumn("probe_id", field_string("id"))
            .withColumn("probe_sid", field_string("submitter_id"))
            .withColumn("probe_key", F.lower(F.col("probe_sid"))))


# ------------------------------------------------------------------ identity

def has_value(v: F.Column) -> F.Column:
    """The key is present with a non-null JSON value."""
    return v.isNotNull() & ~F.coalesce(F.is_variant_null(v), F.lit(False))


def check_identity(entities: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Entities whose identity fields are unusable.

    INVALID_VALUE: not a JSON object, or a non-UUID id on create.
    INVALID_TYPE: type missing, not a string, not a label, or a container type.
    MISSING_PROPERTY: neither id nor submitter_id has a value.
    """
    e = entity_rows(entities)
    known = dd.labels(dictionary).select(F.col("label").alias("_known"))
    e = e.join(known, e["label"] == known["_known"], "left")
    f = F.col("fields")
    id_text = jsonv.as_string(f["id"])
    bad_id = (F.col("role") == "create") & has_value(f["id"]) & \
        ~F.coalesce(idf.is_uuid(id_text), F.lit(False))
    bad_type = (F.col("label").isNull() | F.col("_known").isNull()
                | F.col("label").isin(*CONTAINER_LABELS))
    missing = ~has_value(f["id"]) & ~has_value(f["submitter_id"])
    errs = F.when(~F.col("is_object"), F.array(F.lit("INVALID_VALUE"))).otherwise(
        F.array_compact(F.array(
            F.when(bad_id, F.lit("INVALID_VALUE")),
            F.when(bad_type, F.lit("INVALID_TYPE")),
            F.when(missing, F.lit("MISSING_PROPERTY")))))
    return e.select(*ENTITY_KEY, F.explode(errs).alias("error_type")).distinct()


# ---------------------------------------------------------------- properties

def check_properties(entities: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Every property value breaking the dictionary, one row per entity and property.

    wrong_type (INVALID_VALUE), bad_enum and bad_format (ERROR),
    missing_required on create (MISSING_PROPERTY), null_required.  Keys are
    exploded once and joined to the broadcast property list of their label.
    """
    e = entity_rows(entities).filter(F.col("label").isNotNull() & F.col("is_object"))
    props = dd.properties(dictionary)
    present = (e.select(*ENTITY_KEY, "label", "role", F.explode("fields").alias("name", "v"))
               .join(props, ["label", "name"]))
    kind = jsonv.json_kind(F.col("v"))
    dt = F.col("data_type")
    item_kinds = F.when(F.col("item_type") == "number", F.array(F.lit("integer"), F.lit("number"))) \
        .when(F.col("item_type").isin("integer", "boolean"), F.array(F.col("item_type"))) \
        .otherwise(F.array(F.lit("string")))
    items = jsonv.as_array(F.col("v"))
    type_ok = (F.when(dt.isin("string", "enum", "date-time"), kind == "string")
               .when(dt == "integer", kind == "integer")
               .when(dt == "number", kind.isin("integer", "number"))
               .when(dt == "boolean", kind == "boolean")
               .when(dt == "array", (kind == "array") & F.forall(
                   items, lambda x: F.array_contains(item_kinds, jsonv.json_kind(x))))
               .otherwise(F.lit(True)))
    text = jsonv.as_string(F.col("v"))
    rule = (F.when(kind == "null", F.when(F.col("required"), F.lit("null_required")))
            .when(~type_ok, F.lit("wrong_type"))
            .when((dt == "enum") & F.col("enum_values").isNotNull()
                  & ~F.array_contains(F.col("enum_values"), text), F.lit("bad_enum"))
            .when((dt == "date-time") & ~is_datetime(text), F.lit("bad_format")))
    found = present.select(*ENTITY_KEY, "name", rule.alias("rule")).filter(F.col("rule").isNotNull())
    # Required non-system properties absent on create.
    required = props.filter(F.col("required") & ~F.col("system")).select("label", "name")
    creates = e.filter(F.col("role") == "create").select(*ENTITY_KEY, "label", "fields")
    absent = (creates.join(required, "label")
              .filter(~F.map_contains_key(F.col("fields"), F.col("name")))
              .select(*ENTITY_KEY, "name", F.lit("missing_required").alias("rule")))
    out = found.unionByName(absent)
    etype = (F.when(F.col("rule") == "wrong_type", "INVALID_VALUE")
             .when(F.col("rule").isin("bad_enum", "bad_format"), "ERROR")
             .when(F.col("rule") == "missing_required", "MISSING_PROPERTY")
             .otherwise("MISSING_PROPERTY"))
    return out.select(*ENTITY_KEY, "name", "rule", etype.alias("error_type"))


def unknown_keys_json(entities: DataFrame, dictionary: DataFrame) -> DataFrame:
    """(entity key, label, name) for keys of JSON entities that are neither a
    property nor a link of their known label."""
    e = entity_rows(entities).filter(F.col("label").isNotNull() & F.col("is_object"))
    known = dd.labels(dictionary).select("label")
    allowed = (dd.clean(dictionary).filter(F.col("kind").isin("property", "link"))
               .select("label", "name").unionByName(
                   known.select("label", F.explode(F.array(*[F.lit(k) for k in dd.SPECIAL_KEYS])).alias("name"))))
    keys = (e.join(known, "label", "left_semi")
            .select(*ENTITY_KEY, "label", F.explode(F.map_keys("fields")).alias("name")))
    return keys.join(bounded_broadcast(allowed, source=dictionary), ["label", "name"], "left_anti")


def check_unknown_keys_json(entities: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Keys of JSON entities that are neither a property nor a link of their label."""
    return (unknown_keys_json(entities, dictionary)
            .select(*ENTITY_KEY, F.lit("json").alias("source"), "name",
                    F.lit("INVALID_PROPERTY").alias("error_type")).distinct())


# Smallest similarity score (0-100) for which a name is suggested.
SUGGESTION_MIN_SCORE = 70.0


def suggest_names(unknown: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Closest valid name for each distinct unknown (label, name).

    Candidates are the property and link names of the label.  The score is
    ``100 * (1 - d / L)`` with ``d`` the Levenshtein distance and ``L`` the
    longer length; the best candidate (ties to the smallest name) is
    suggested when its score is above 70.  Each label's candidate list is one
    broadcast array, so scoring is a per-row projection with no pair explode.
    """
    cands = (dd.clean(dictionary).filter(F.col("kind").isin("property", "link"))
             .groupBy("label").agg(F.array_sort(F.collect_set("name")).alias("_cands")))
    pairs = unknown.select("label", "name").distinct().join(bounded_broadcast(cands), "label", "left")
    scored = F.transform(F.coalesce(F.col("_cands"), F.array().cast("array<string>")), lambda c: F.struct(
        (F.lit(100.0) * (F.lit(1.0) - F.levenshtein(F.col("name"), c)
                         / F.greatest(F.length(F.col("name")), F.length(c)))).alias("score"),
        c.alias("name")))
    best = F.array_min(F.transform(scored, lambda x: F.struct((-x["score"]).alias("neg"), x["name"].alias("name"))))
    score = -best["neg"]
    return pairs.select("label", "name",
                        F.when(score > SUGGESTION_MIN_SCORE, best["name"]).alias("suggestion"),
                        F.round(score, 2).alias("score"))


# ---------------------------------------------------------------- duplicates

def check_batch_duplicates(entities: DataFrame) -> DataFrame:
    """NOT_UNIQUE entities: repeats of a key inside one document, and keys or ids
    shared by different documents of one batch.

    First occurrences and document counts come from partial aggregations, so
    a key repeated millions of times is combined map-side before any shuffle.
    """
    e = with_probe(entities).filter(F.col("label").isNotNull())
    keyed = e.filter(F.col("probe_sid").isNotNull()).select(*ENTITY_KEY, "label", "probe_sid")
    first = keyed.groupBy("batch_id", "doc_name", "label", "probe_sid").agg(F.min("row_no").alias("_first"))
    in_doc = (keyed.join(first, ["batch_id", "doc_name", "label", "probe_sid"])
              .filter(F.col("row_no") > F.col("_first"))
              .select(*ENTITY_KEY, F.lit("document").alias("scope")))
    spread = (keyed.groupBy("batch_id", "label", "probe_sid")
              .agg(F.count_distinct("doc_name").alias("_docs")).filter("_docs > 1"))
    in_batch = (keyed.join(spread, ["batch_id", "label", "probe_sid"], "left_semi")
                .select(*ENTITY_KEY, F.lit("batch").alias("scope")))
    with_id = entity_rows(entities).select(*ENTITY_KEY, field_string("id").alias("_id")) \
        .filter(F.col("_id").isNotNull())
    id_spread = (with_id.groupBy("batch_id", "_id").agg(F.count_distinct("doc_name").alias("_docs"))
                 .filter("_docs > 1"))
    by_id = (with_id.join(id_spread, ["batch_id", "_id"], "left_semi")
             .select(*ENTITY_KEY, F.lit("batch").alias("scope")))
    return (in_doc.unionByName(in_batch).unionByName(by_id).distinct()
            .withColumn("error_type", F.lit("NOT_UNIQUE")))


# ------------------------------------------------------------------ lookups

def node_keys(nodes: DataFrame) -> DataFrame:
    """Stored nodes keyed for lookups: node_id and (project_id, label, lower submitter_id)."""
    return nodes.select("node_id", F.col("project_id").alias("n_project"), F.col("label").alias("n_label"),
                        F.lower("submitter_id").alias("n_key"))


def lookup_nodes(entities: DataFrame, nodes: DataFrame) -> DataFrame:
    """Stored matches of each entity by id, by secondary key, or by both.

    One equi-join per probe shape (never an OR join): id probes join on
    node_id and then check the key when one is also given; key-only probes join
    on (project_id, label, lower(submitter_id)).
    """
    e = with_probe(entities)
    has_key = F.col("label").isNotNull() & F.col("probe_sid").isNotNull()
    nk = node_keys(nodes)
    by_id = (e.filter(F.col("probe_id").isNotNull())
             .join(nk, F.col("probe_id") == F.col("node_id"), "left")
             .withColumn("_hit", F.col("node_id").isNotNull() & (~has_key | (
                 (F.col("n_project") == F.col("project_id")) & (F.col("n_label") == F.col("label"))
                 & (F.col("n_key") == F.col("probe_key"))))))
    by_key = (e.filter(F.col("probe_id").isNull() & has_key)
              .join(nk, (F.col("n_project") == F.col("project_id")) & (F.col("n_label") == F.col("label"))
                    & (F.col("n_key") == F.col("probe_key")), "left")
              .withColumn("_hit", F.col("node_id").isNotNull()))
    neither = (e.filter(F.col("probe_id").isNull() & ~has_key)
               .withColumn("node_id", F.lit(None).cast("string")).withColumn("_hit", F.lit(False)))
    cols = [*ENTITY_KEY, "node_id", "_hit"]
    u = by_id.select(*cols).unionByName(by_key.select(*cols)).unionByName(neither.select(*cols))
    return (u.groupBy(*ENTITY_KEY)
            .agg(F.count_if("_hit").cast("int").alias("match_count"),
                 F.max(F.when(F.col("_hit"), F.col("node_id"))).alias("_one"))
            .select(*ENTITY_KEY, "match_count",
                    F.when(F.col("match_count") == 1, F.col("_one")).alias("node_id")))


def named_nodes(entities: DataFrame, nodes: DataFrame) -> DataFrame:
    """The stored nodes, in the columns given, that entities can match: those with the id or the key of one."""
    e = with_probe(entities)
    keys = cut_lineage(e.select(F.col("project_id").alias("n_project"), F.col("label").alias("n_label"),
                                F.col("probe_key").alias("n_key")).dropna().distinct())
    ids = e.select(F.col("probe_id").alias("node_id")).dropna().union(
        matching_rows(node_keys(nodes), keys).select("node_id"))
    return cut_lineage(matching_rows(nodes, cut_lineage(ids.distinct())))


def check_unique_keys(entities: DataFrame, nodes: DataFrame) -> DataFrame:
    """Create-batch entities colliding with a stored node on id or on (project, label, key)."""
    e = with_probe(entities).filter((F.col("role") == "create") & F.col("label").isNotNull())
    nk = node_keys(nodes)
    by_id = e.join(nk, F.col("probe_id") == F.col("node_id")).select(*ENTITY_KEY, "node_id")
    by_key = (e.filter(F.col("probe_key").isNotNull())
              .join(nk, (F.col("n_project") == F.col("project_id")) & (F.col("n_label") == F.col("label"))
                    & (F.col("n_key") == F.col("probe_key")))
              .select(*ENTITY_KEY, "node_id"))
    return by_id.unionByName(by_key).distinct().withColumn("error_type", F.lit("NOT_UNIQUE"))


def assign_entity_ids(entities: DataFrame, nodes: DataFrame) -> DataFrame:
    """Stable ids for entities with a string type and submitter_id.

    A supplied id is kept; else the single stored match's id; else a version-5
    UUID of (project_id, label, lower submitter_id), so retried tasks and
    differently cased keys agree.
    """
    e = with_probe(entities).filter(F.col("label").isNotNull() & F.col("probe_sid").isNotNull())
    matches = lookup_nodes(entities, nodes).select(*ENTITY_KEY, F.col("node_id").alias("_match"))
    name = F.to_json(F.array(F.col("project_id"), F.col("label"), F.col("probe_key")))
    return (e.join(matches, ENTITY_KEY, "left")
            .select(*ENTITY_KEY, F.coalesce(F.col("probe_id"), F.col("_match"),
                                            idf.uuid5(idf.ENTITY_NAMESPACE, name)).alias("node_id")))


def own_ids(entities: DataFrame) -> DataFrame:
    """Ids, as node_id, that the entities give or would be given as new nodes."""
    name = F.to_json(F.array(F.col("project_id"), F.col("label"), F.col("probe_key")))
    return with_probe(entities).select(
        F.explode(F.array("probe_id", idf.uuid5(idf.ENTITY_NAMESPACE, name))).alias("node_id")).dropna()


def related_ids(entities: DataFrame, nodes: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Distinct node_id of every node that the entities can match, collide with, create or link to.

    These are the ids that entities and their references name or would be given, and the stored nodes
    with one of their keys.  Validating and committing the entities reads no other node.
    """
    e = with_probe(entities)
    refs = link_references(entities, dictionary, containers=True)
    named = own_ids(e).union(refs.select("ref_id").dropna())
    keys = e.select(F.col("project_id").alias("n_project"), F.col("label").alias("n_label"), F.col("probe_key").alias("n_key"))
    keys = keys.union(refs.select("ref_project", "target_label", F.lower("ref_sid"))).dropna().distinct()
    keyed = matching_rows(node_keys(nodes), cut_lineage(keys)).select("node_id")
    return named.union(keyed).distinct()


# -------------------------------------------------------------------- links

def link_references(entities: DataFrame, dictionary: DataFrame, containers: bool = False) -> DataFrame:
    """One row per (entity, link, distinct reference object) with the parsed probe.

    An object is a reference when it has an id or a submitter_id; with ``containers`` also when it
    has the ``code`` of a project.
    """
    e = entity_rows(entities).filter(F.col("label").isNotNull() & F.col("is_object"))
    lk = dd.links(dictionary).select("label", F.col("name").alias("link_name"), "target_label")
    vals = (e.select(*ENTITY_KEY, "label", "project_id", F.explode("fields").alias("link_name", "v"))
            .join(lk, ["label", "link_name"]))
    objs = F.when(F.schema_of_variant("v").startswith("OBJECT"), F.array(F.col("v"))) \
        .otherwise(jsonv.as_array(F.col("v")))
    refs = vals.select(*ENTITY_KEY, "label", "project_id", "link_name", "target_label",
                       F.explode(objs).alias("r"))
    rm = jsonv.as_object_map(F.col("r"))
    refs = refs.filter(rm.isNotNull()).select(
        *ENTITY_KEY, "project_id", "link_name", "target_label",
        F.to_json("r").alias("ref"),
        jsonv.as_string(rm["id"]).alias("ref_id"),
        jsonv.as_string(F.coalesce(rm["submitter_id"], rm["code"]) if containers else rm["submitter_id"])
        .alias("ref_sid"),
        F.coalesce(jsonv.as_string(rm["project_id"]), F.col("project_id")).alias("ref_project"))
    return (refs.filter(F.col("ref_id").isNotNull() | F.col("ref_sid").isNotNull())
            .dropDuplicates([*ENTITY_KEY, "link_name", "ref"]))


def link_candidates(nodes: DataFrame, projects: DataFrame) -> DataFrame:
    """Stored parents a reference may resolve to: entities and projects (keyed by code)."""
    return node_keys(nodes).unionByName(projects.select(
        "node_id", F.col("project_id").alias("n_project"), F.lit("project").alias("n_label"),
        F.lower("code").alias("n_key")))


def resolve_links(entities: DataFrame, nodes: DataFrame, dictionary: DataFrame,
                  projects: DataFrame | None = None) -> DataFrame:
    """Resolve parent references to stored or same-batch entities, and to ``projects`` where given.

    Exactly one candidate gives dst_id; none or several give INVALID_LINK.
    Same-batch candidates carry the ids of :func:`assign_entity_ids`.
    """
    refs = cut_lineage(link_references(entities, dictionary, containers=projects is not None))  # five joins read them
    stored = node_keys(nodes) if projects is None else link_candidates(nodes, projects)
    batch_ids = assign_entity_ids(entities, nodes)
    batch = (with_probe(entities).join(batch_ids, ENTITY_KEY)
             .select(F.col("batch_id").alias("c_batch"), "node_id", F.col("project_id").alias("n_project"),
                     F.col("label").alias("n_label"), F.col("probe_key").alias("n_key")).distinct())
    r = refs.withColumn("ref_key", F.lower("ref_sid"))
    key_match = ((F.col("n_project") == F.col("ref_project")) & (F.col("n_label") == F.col("target_label"))
                 & (F.col("n_key") == F.col("ref_key")))
    id_ok = F.col("ref_id").isNull() | (F.col("node_id") == F.col("ref_id"))
    key_ok = F.col("ref_sid").isNull() | key_match

    def match(cands: DataFrame, same_batch: bool) -> DataFrame:
        extra = (F.col("c_batch") == F.col("batch_id")) if same_batch else F.lit(True)
        with_id = (r.filter(F.col("ref_id").isNotNull())
                   .join(cands, (F.col("node_id") == F.col("ref_id")) & extra)
                   .filter(key_ok & (F.col("n_label") == F.col("target_label"))))
        key_only = (r.filter(F.col("ref_id").isNull())
                    .join(cands, key_match & extra).filter(id_ok))
        return with_id.select(*ENTITY_KEY, "link_name", "ref", "node_id").unionByName(
            key_only.select(*ENTITY_KEY, "link_name", "ref", "node_id"))

    hits = match(stored, False).unionByName(match(batch, True)).distinct()
    counted = hits.groupBy(*ENTITY_KEY, "link_name", "ref").agg(
        F.count(F.lit(1)).alias("_n"), F.max("node_id").alias("_one"))
    out = r.select(*ENTITY_KEY, "link_name", "ref").join(counted, [*ENTITY_KEY, "link_name", "ref"], "left")
    one = F.coalesce(F.col("_n"), F.lit(0)) == 1
    return out.select(*ENTITY_KEY, "link_name", "ref",
                      F.when(one, F.col("_one")).alias("dst_id"),
                      F.when(~one, F.lit("INVALID_LINK")).alias("error"))


def check_link_scope(resolved: DataFrame, entities: DataFrame, nodes: DataFrame,
                     projects: DataFrame) -> DataFrame:
    """Resolved references that leave the submitting project."""
    docs = entity_rows(entities).select(*ENTITY_KEY, F.col("project_id").alias("doc_project"))
    r = resolved.filter(F.col("dst_id").isNotNull()).join(docs, ENTITY_KEY)
    prj = bounded_broadcast(projects.select(F.col("node_id").alias("dst_id"),
                                            F.col("project_id").alias("_prj_of_project")), source=projects)
    n = nodes.select(F.col("node_id").alias("dst_id"), F.col("project_id").alias("_prj_of_node"))
    j = r.join(prj, "dst_id", "left").join(n, "dst_id", "left")
    etype = (F.when(F.col("_prj_of_project").isNotNull()
                    & (F.col("_prj_of_project") != F.col("doc_project")), "INVALID_PERMISSIONS")
             .when(F.col("_prj_of_node").isNotNull()
                   & (F.col("_prj_of_node") != F.col("doc_project")), "INVALID_LINK"))
    return (j.select(*ENTITY_KEY, "link_name", "dst_id", etype.alias("error_type"))
            .filter(F.col("error_type").isNotNull()).distinct())


# ---------------------------------------------------------------- allow-list

def check_allowlist(entities: DataFrame, nodes: DataFrame, registry: DataFrame,
                    label: str = "case") -> DataFrame:
    """NOT_FOUND for new entities of ``label`` absent from a subject registry.

    An entity is new when no stored entity matches it.  The registry holds
    (project_id, submitter_id) of allowed subjects and is compared
    case-insensitively on the key.  It can be as large as the graph, so the
    comparison is an anti-join left to the planner rather than a broadcast.
    """
    e = with_probe(entities).filter((F.col("label") == label) & F.col("probe_key").isNotNull())
    fresh = (e.join(lookup_nodes(entities, nodes).filter(F.col("match_count") == 0).select(*ENTITY_KEY),
                    ENTITY_KEY, "left_semi"))
    allowed = registry.select("project_id", F.lower("submitter_id").alias("probe_key")).distinct()
    return (fresh.join(allowed, ["project_id", "probe_key"], "left_anti")
            .select(*ENTITY_KEY, "project_id", F.col("probe_sid").alias("submitter_id"),
                    F.lit("NOT_FOUND").alias("error_type")))
