"""Merging accepted submissions into the stored graph.

Sequential semantics ("in batch, document and row order") are computed in
closed form: each entity carries a sequence key (batch_id, doc_name, row_no),
and the outcome of a chain of patches is the last write per (node, key), found
with aggregations and ordered windows instead of a replay loop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions import dictionary as dd
from tessera.functions import ids as idf
from tessera.functions import jsonv
from tessera.functions.joins import bounded_broadcast
from tessera.operators.validation import ENTITY_KEY, check_unique_keys, with_probe


def seq() -> F.Column:
    """Sequence key of an entity: batch, then document, then row."""
    return F.struct("batch_id", "doc_name", "row_no")


def insert_entities(entities: DataFrame, nodes: DataFrame) -> DataFrame:
    """Stored rows plus the entities of create batches that may be inserted.

    An entity is inserted when no stored node collides with it, no entity of a
    lower batch has its key, and it is the first of its key in its batch.
    """
    e = (with_probe(entities)
         .filter((F.col("role") == "create") & ~F.col("is_dry_run") & F.col("label").isNotNull()
                 & F.col("probe_sid").isNotNull()))
    key = ["project_id", "label", "probe_key"]
    first = e.groupBy(*key).agg(F.min(seq()).alias("_first"))
    collide = check_unique_keys(entities, nodes).select(*ENTITY_KEY).distinct()
    winners = (e.join(first, key).filter(seq() == F.col("_first"))
               .join(collide, ENTITY_KEY, "left_anti"))
    stored = nodes.select("project_id", "label", "submitter_id", F.lit("stored").alias("source"),
                          F.lit(None).cast("bigint").alias("batch_id"))
    inserted = winners.select("project_id", "label", F.col("probe_sid").alias("submitter_id"),
                              F.lit("inserted").alias("source"), "batch_id")
    return stored.unionByName(inserted)


def refused_inserts(entities: DataFrame, nodes: DataFrame) -> DataFrame:
    """NOT_UNIQUE errors for create-batch entities that :func:`insert_entities` refuses."""
    e = (with_probe(entities)
         .filter((F.col("role") == "create") & ~F.col("is_dry_run") & F.col("label").isNotNull()
                 & F.col("probe_sid").isNotNull()))
    key = ["project_id", "label", "probe_key"]
    first = e.groupBy(*key).agg(F.min(seq()).alias("_first"))
    collide = check_unique_keys(entities, nodes).select(*ENTITY_KEY).distinct().withColumn("_c", F.lit(True))
    j = e.join(first, key).join(collide, ENTITY_KEY, "left")
    return (j.filter((seq() != F.col("_first")) | F.col("_c").isNotNull())
            .select(*ENTITY_KEY, F.lit("NOT_UNIQUE").alias("error_type")))


SKIPPED_SYSTEM = ("id", "created_datetime", "updated_datetime")


def apply_system_properties(entities: DataFrame, lookups: DataFrame, nodes: DataFrame,
                            dictionary: DataFrame) -> DataFrame:
    """Resolve each entity's system properties against the stored node and the dictionary.

    project_id is always the document's.  A null stored value takes the
    default; a stored value is kept, and a different supplied value is a
    warning when a default exists and INVALID_PERMISSIONS when not.
    """
    sysprops = (dd.properties(dictionary).filter(F.col("system") & ~F.col("name").isin(*SKIPPED_SYSTEM))
                .select("label", "name", "default_value"))
    e = (entities.filter(F.col("error").isNull() & F.col("label").isNotNull())
         .join(lookups.select(*ENTITY_KEY, F.col("node_id").alias("_match")), ENTITY_KEY, "left"))
    stored = nodes.select(F.col("node_id").alias("_match"), F.col("project_id").alias("_s_project_id"),
                          F.col("state").alias("_s_state"), F.col("file_state").alias("_s_file_state"))
    j = e.join(stored, "_match", "left").join(sysprops, "label")
    stored_val = (F.when(F.col("name") == "state", F.col("_s_state"))
                  .when(F.col("name") == "file_state", F.col("_s_file_state"))
                  .when(F.col("name") == "project_id", F.col("_s_project_id")))
    supplied_v = F.col("fields")[F.col("name")]
    supplied = F.when(jsonv.json_kind(supplied_v) == "string", jsonv.as_string(supplied_v)) \
        .when(supplied_v.isNotNull() & ~F.is_variant_null(supplied_v), F.to_json(supplied_v))
    is_project = F.col("name") == "project_id"
    value = (F.when(is_project, F.col("project_id"))
             .when(stored_val.isNull(), F.col("default_value")).otherwise(stored_val))
    changed = stored_val.isNotNull() & supplied.isNotNull() & (supplied != stored_val)
    outcome = F.when(~is_project & changed,
                     F.when(F.col("default_value").isNotNull(), F.lit("warning"))
                     .otherwise(F.lit("INVALID_PERMISSIONS")))
    return j.select(*ENTITY_KEY, "name", value.alias("value"), outcome.alias("outcome"))


def stored_props() -> F.Column:
    """A stored row's properties as MAP<STRING, VARIANT>."""
    return F.try_variant_get(F.try_parse_json("props"), "$", "map<string,variant>")


def merge_links(entities: DataFrame, lookups: DataFrame, resolved: DataFrame, edges: DataFrame,
                dictionary: DataFrame) -> DataFrame:
    """Final links of the nodes that update batches touch (see :func:`final_links`)."""
    matched = lookups.filter(F.col("match_count") == 1).select(*ENTITY_KEY, F.col("node_id").alias("target_id"))
    targets = (entities.filter(F.col("error").isNull() & (F.col("role") == "update") & ~F.col("is_dry_run"))
               .join(matched, ENTITY_KEY))
    return final_links(targets, resolved, edges, dictionary).select("src_id", "link_name", "dst_id")


def final_links(targets: DataFrame, resolved: DataFrame, edges: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Edge rows of every target node after its entities' links are merged.

    Links accumulate; an explicit JSON null removes every link of that name given so far.  Stored edges
    survive unless their name is cleared, and added parents when they come after the last clear.
    """
    lk = dd.links(dictionary).select("label", F.col("name").alias("link_name"), "target_label")
    values = (targets.select("target_id", "label", seq().alias("_seq"), F.explode("fields").alias("link_name", "v"))
              .join(lk, ["label", "link_name"]))
    clears = (values.filter(F.is_variant_null("v")).groupBy(F.col("target_id").alias("src_id"), "link_name")
              .agg(F.max("_seq").alias("_last_clear")))
    sources = targets.select(*ENTITY_KEY, F.col("target_id").alias("src_id"), F.col("label").alias("src_label"),
                             "received_ts")
    adds = (resolved.filter(F.col("dst_id").isNotNull()).join(sources, ENTITY_KEY)
            .join(lk.withColumnRenamed("label", "src_label"), ["src_label", "link_name"])
            .join(clears, ["src_id", "link_name"], "left")
            .filter(F.col("_last_clear").isNull() | (seq() > F.col("_last_clear"))))
    stored = (edges.join(targets.select(F.col("target_id").alias("src_id")).distinct(), "src_id", "left_semi")
              .join(clears, ["src_id", "link_name"], "left_anti"))
    columns = ["src_id", "dst_id", "link_name", "src_label", "dst_label", "created_datetime"]
    stored = stored.select([F.col(c) if c in edges.columns else F.lit(None).alias(c) for c in columns])
    new = adds.select("src_id", "dst_id", "link_name", "src_label", F.col("target_label").alias("dst_label"),
                      F.col("received_ts").alias("created_datetime"))
    return (stored.unionByName(new).groupBy("src_id", "link_name", "dst_id")
            .agg(F.min_by(F.struct("src_label", "dst_label", "created_datetime"),
                          F.coalesce("created_datetime", F.lit(0).cast("timestamp"))).alias("_e"))
            .select("src_id", "dst_id", "link_name", "_e.*"))


# ------------------------------------------------------------------- upserts

def match_updates(entities: DataFrame, nodes: DataFrame) -> DataFrame:
    """The node that each entity of an update batch patches or creates, or why it is refused.

    Adds target_id, is_new and error_type.  An entity belongs to the stored node with its key (project,
    label, submitter_id in any case).  It is refused as NOT_UNIQUE when several nodes have the key, when
    its id is not that node's, or when a node of another label or key has its id, and as
    INVALID_PERMISSIONS when that node is in another project.  Without any stored match, the first entity
    with a key creates the node, under its own id if it gives one; later ones patch it or, with another
    id, are refused.
    """
    e = entities.filter((F.col("role") == "update") & ~F.col("is_dry_run"))
    found = stored_matches(e, nodes)
    creators = _creators(found.filter(F.col("error_type").isNull() & F.col("_match").isNull()))
    found = found.join(creators, ["project_id", "label", "probe_key"], "left")
    new = F.col("_match").isNull()
    taken = new & (F.col("_created").isNull() | (F.col("probe_id") != F.col("_created")) | (seq() < F.col("_first")))
    error = F.coalesce("error_type", F.when(taken, "NOT_UNIQUE"))
    targets = found.select(*ENTITY_KEY, F.when(error.isNull(), F.coalesce("_match", "_created")).alias("target_id"),
                           (error.isNull() & new & (seq() == F.col("_first"))).alias("is_new"), error.alias("error_type"))
    return e.join(targets, ENTITY_KEY)


def stored_matches(entities: DataFrame, nodes: DataFrame) -> DataFrame:
    """Per entity with a type and submitter_id the stored node with its key, and whether the two conflict."""
    keys = (with_probe(entities).filter(F.col("label").isNotNull() & F.col("is_object") & F.col("probe_sid").isNotNull())
            .select(*ENTITY_KEY, "project_id", "label", "probe_key", "probe_id"))
    by_key = (keys.join(nodes.select("project_id", "label", F.lower("submitter_id").alias("probe_key"), "node_id"),
                        ["project_id", "label", "probe_key"])
              .groupBy(*ENTITY_KEY).agg(F.count("node_id").alias("_n"), F.max("node_id").alias("_match")))
    owner = nodes.select(F.col("node_id").alias("probe_id"), F.struct(
        F.col("project_id").alias("project"), "label", F.lower("submitter_id").alias("key")).alias("_owner"))
    name = F.to_json(F.array("project_id", "label", "probe_key"))
    error = (F.when((F.col("_n") > 1) | (F.col("_owner.label") != F.col("label")), "NOT_UNIQUE")
             .when(F.col("_owner.project") != F.col("project_id"), "INVALID_PERMISSIONS")
             .when((F.col("_owner.key") != F.col("probe_key")) | (F.col("probe_id") != F.col("_match")), "NOT_UNIQUE"))
    return keys.join(by_key, ENTITY_KEY, "left").join(owner, "probe_id", "left").select(
        *keys.columns, "_match", F.coalesce("probe_id", idf.uuid5(idf.ENTITY_NAMESPACE, name)).alias("_claim"),
        error.alias("error_type"))


def _creators(fresh: DataFrame) -> DataFrame:
    """Per key of entities without a stored match, the id of the node created for it and who creates it.

    The first entity with a key creates its node, unless an earlier node of another key has its id.
    That refusal may let the next entity with the key create it, so claims are settled in order: each
    pass refuses those against a claim that no later refusal can change.  Nearly always there are none.
    """
    key = ["project_id", "label", "probe_key"]
    fresh = fresh.select(*key, "_claim", seq().alias("_seq"))
    while True:
        first = fresh.groupBy(*key).agg(F.min("_seq").alias("_first"), F.min_by("_claim", "_seq").alias("_created"))
        owners = first.groupBy("_created").agg(F.min("_first").alias("_owner"), F.count("*").alias("_n")).filter("_n > 1")
        clashes = first.join(owners, "_created").filter(F.col("_first") > F.col("_owner"))
        earliest = clashes.select(F.min("_first").alias("at")).first()["at"]
        if earliest is None:
            return first
        settled = F.struct(F.lit(earliest.batch_id).alias("batch_id"), F.lit(earliest.doc_name).alias("doc_name"),
                           F.lit(earliest.row_no).alias("row_no"))
        lost = clashes.filter(F.col("_owner") < settled).select(*key, F.col("_first").alias("_seq"))
        fresh = fresh.join(lost, [*key, "_seq"], "left_anti").checkpoint()


def property_patches(targets: DataFrame, dictionary: DataFrame) -> DataFrame:
    """(target_id, seq, name, v) for every non-system property key an entity writes."""
    props = (dd.properties(dictionary).filter(~F.col("system") & ~F.col("name").isin("type", "submitter_id", "urls"))
             .select("label", "name"))
    return (targets.select("target_id", "label", seq().alias("seq"), F.explode("fields").alias("name", "v"))
            .join(bounded_broadcast(props, source=dictionary), ["label", "name"]).select("target_id", "seq", "name", "v"))


def change_snapshots(targets: DataFrame, nodes: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Properties of each patched or created node just before and just after each entity.

    For every entity and every key its node has (stored or written), the value
    after the entity is the last write at or before it, else the stored value:
    a running ``last`` over an ordered window per (node, key).  A written null removes
    the key; a stored null stays until it is written.
    """
    patches = property_patches(targets, dictionary)
    steps = targets.select("target_id", seq().alias("seq"), *ENTITY_KEY, "submitter", "received_ts")
    stored = nodes.join(targets.select(F.col("target_id").alias("node_id")).distinct(), "node_id", "left_semi") \
        .select(F.col("node_id").alias("target_id"), stored_props().alias("_m"))
    stored_kv = stored.select("target_id", F.explode("_m").alias("name", "sv"))
    keys = patches.select("target_id", "name").unionByName(stored_kv.select("target_id", "name")).distinct()
    grid = (steps.select("target_id", "seq").join(keys, "target_id")
            .join(patches, ["target_id", "seq", "name"], "left")
            .join(stored_kv, ["target_id", "name"], "left"))
    w = Window.partitionBy("target_id", "name").orderBy("seq").rowsBetween(Window.unboundedPreceding, 0)
    written = F.last(F.when(F.col("v").isNotNull(), F.struct(F.col("v").alias("v"))), ignorenulls=True).over(w)
    value = F.when(F.col("_w").isNull(), F.col("sv")).when(~F.is_variant_null("_w.v"), F.col("_w.v"))
    after = (grid.withColumn("_w", written).select("target_id", "seq", "name", value.alias("val"))
             .filter(F.col("val").isNotNull()).groupBy("target_id", "seq")
             .agg(F.map_from_entries(F.collect_list(F.struct("name", "val"))).alias("_after")))
    has_stored = stored.select("target_id", F.to_json("_m").alias("_stored_json"))
    snap = steps.join(after, ["target_id", "seq"], "left").join(has_stored, "target_id", "left")
    order = Window.partitionBy("target_id").orderBy("seq")
    new_props = F.coalesce(F.to_json("_after"), F.lit("{}"))
    prev = F.lag(new_props).over(order)
    first = F.row_number().over(order) == 1
    action = F.when(first & F.col("_stored_json").isNull(), "create").otherwise("update")
    old_props = F.when(first, F.col("_stored_json")).otherwise(prev)
    return snap.select(*ENTITY_KEY, action.alias("action"), old_props.alias("old_props"),
                       new_props.alias("new_props"), "submitter", "received_ts")


def patched_nodes(targets: DataFrame, nodes: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Whole node rows after every entity of ``targets``: absent keys keep, null clears, a value replaces.

    The last write of each key is one aggregation per node and key, so a node that many entities patch
    is combined before any shuffle.  A null state becomes validated; new files take the dictionary's
    first file state.
    """
    patches = property_patches(targets, dictionary)
    last = patches.groupBy("target_id", "name").agg(F.max_by(F.struct("v"), "seq").alias("w"))
    written = last.groupBy("target_id").agg(
        F.map_from_entries(F.collect_list(F.struct("name", F.col("w.v").alias("v")))).alias("_written"))
    first = targets.groupBy("target_id").agg(
        F.min_by(F.struct("label", "project_id", jsonv.as_string(F.col("fields")["submitter_id"]).alias("submitter_id")),
                 seq()).alias("_e"),
        F.min("received_ts").alias("_from"), F.max("received_ts").alias("_to"))
    stored = nodes.withColumns({"target_id": F.col("node_id"), "_stored": stored_props()}).drop("node_id", "props")
    starts = bounded_broadcast(dd.properties(dictionary).filter(F.col("name") == "file_state")
                               .select(F.col("label").alias("_label"), F.col("default_value").alias("_file_state")),
                               source=dictionary)
    j = first.join(written, "target_id", "left").join(stored, "target_id", "left").join(
        starts, F.col("_e.label") == F.col("_label"), "left")
    nothing = F.create_map().cast("map<string,variant>")
    new, patch = F.col("label").isNull(), F.coalesce("_written", nothing)
    kept = F.map_filter(F.coalesce("_stored", nothing), lambda k, v: ~F.map_contains_key(patch, k))
    values = {"node_id": F.col("target_id"), "state": F.coalesce("state", F.lit("validated")),
              "props": F.to_json(F.map_concat(kept, F.map_filter(patch, lambda k, v: ~F.is_variant_null(v)))),
              "created_datetime": F.when(new, F.col("_from")), "updated_datetime": F.col("_to"),
              "file_state": F.when(new, F.col("_file_state"))}
    values |= {name: F.col(f"_e.{name}") for name in ("label", "project_id", "submitter_id")}
    keep = ("label", "project_id", "submitter_id", "created_datetime", "file_state")
    return j.select([(F.coalesce(F.col(c), values[c]) if c in keep else values.get(c, F.col(c))).alias(c)
                     for c in nodes.columns])
