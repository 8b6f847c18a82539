"""Requests and submissions that change the store: each writes the whole new tables and reports its outcome.

Every function takes the store and a folder of states (see :mod:`tessera.sinks.states`), publishes the
tables that it changes there, together with what it refused, and returns one row per outcome.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions import jsonv
from tessera.functions.joins import matching_rows
from tessera.operators import batches, files, graph, history, lifecycle, merge, requests, validation
from tessera.operators.merge import ENTITY_KEY
from tessera.plans import commits
from tessera.session import ensure_checkpoint_dir
from tessera.sinks.states import overlay, publish
from tessera.sources.tables import Store

VERSIONS = "node_versions"
HISTORY = "entity_history"
REFUSED = "refused"


def _requests(store: Store) -> DataFrame:
    return requests.parse_requests(store.admin_requests)


def _kept(table: DataFrame) -> DataFrame:
    """`table` computed once, for the several tables that a change writes from it."""
    ensure_checkpoint_dir(table.sparkSession)
    return table.checkpoint()


# -------------------------------------------------------------- submissions

def commit_batches(store: Store, folder: str, submitted_docs: DataFrame) -> commits.Run:
    """Run batches in order and publish the graph, index and log that result, with all snapshots."""
    run = commits.run_batches(store, submitted_docs)
    log = overlay(store.batch_log, _kept(commits.log_rows(run, submitted_docs)), "batch_id")
    publish(store.spark, folder, *commits.new_state(store, run, log))
    return run


def run_pending(store: Store, folder: str) -> tuple[DataFrame, commits.Run]:
    """Run every batch that has no final outcome yet; those that have one are left alone.

    A stopped run has published nothing, so its batches are still pending and simply run again.
    """
    pending = _kept(batches.pending_batches(store.submitted_docs, store.batch_log))
    return pending, commit_batches(store, folder, store.submitted_docs.join(pending, "batch_id", "left_semi"))


def replay_dry_runs(store: Store, folder: str) -> DataFrame:
    """Commit and close dry runs as requested: committed ones run again, now for good, on the current graph.

    The saved documents of a committed dry run form a new batch, numbered after all known ones in the
    order of the requests.  Its outcome is a new row of the log, and the dry run's row names it; it may
    fail where the graph has changed since.
    """
    decided = _kept(batches.resolve_dry_runs(_requests(store), store.batch_log))
    known = store.batch_log.select("batch_id").union(store.submitted_docs.select("batch_id"))
    last = known.agg(F.max("batch_id")).first()[0] or 0
    won = decided.filter(F.col("outcome") == "commit").join(store.admin_requests.select("request_id", "ts"), "request_id")
    # One task numbers the committed dry runs, of which it reads nothing but their ids and times.
    numbered = _kept(won.select("batch_id", (last + F.row_number().over(Window.orderBy("ts", "request_id"))).alias("new_id")))
    docs = store.submitted_docs.join(numbered, "batch_id").withColumns(
        {"batch_id": F.col("new_id"), "is_dry_run": F.lit(False)}).drop("new_id")
    run = commits.run_batches(store, docs)
    log = store.batch_log.join(numbered, "batch_id", "left").join(
        decided.filter(F.col("outcome") == "close").select("batch_id", F.lit(True).alias("_closed")), "batch_id", "left")
    log = log.withColumns({"committed_by": F.coalesce("committed_by", "new_id"),
                           "closed": F.coalesce("_closed", "closed")}).select(store.batch_log.columns)
    publish(store.spark, folder, *commits.new_state(store, run, log.unionByName(commits.log_rows(run, docs))))
    return decided


def insert_entities(store: Store, folder: str, entities: DataFrame) -> DataFrame:
    """Entities of create batches become nodes; those that exist already are refused."""
    entities = _kept(entities)
    refused = _kept(merge.refused_inserts(entities, store.graph_nodes))
    ids = validation.assign_entity_ids(entities, store.graph_nodes).withColumnRenamed("node_id", "target_id")
    new = (entities.filter((F.col("role") == "create") & ~F.col("is_dry_run") & F.col("error").isNull())
           .join(ids, ENTITY_KEY).join(refused, ENTITY_KEY, "left_anti"))
    rows = merge.patched_nodes(new, store.graph_nodes, store.dictionary)
    publish(store.spark, folder, {"graph_nodes": overlay(store.graph_nodes, _kept(rows), "node_id"), REFUSED: refused})
    return merge.insert_entities(entities, store.graph_nodes)


def upsert_entities(store: Store, folder: str, entities: DataFrame) -> DataFrame:
    """Entities of update batches patch their nodes or create them; snapshots of all changes are appended."""
    matched = _kept(merge.match_updates(entities, store.graph_nodes))
    targets = matched.filter(F.col("target_id").isNotNull())
    rows = _kept(merge.patched_nodes(targets, store.graph_nodes, store.dictionary))
    refused = matched.filter(F.col("error_type").isNotNull()).select(*ENTITY_KEY, "error_type")
    publish(store.spark, folder, {"graph_nodes": overlay(store.graph_nodes, rows, "node_id"), REFUSED: refused})
    created = matched.filter("is_new").select(F.col("target_id").alias("node_id"), F.lit("create").alias("action"))
    return rows.join(created, "node_id", "left").select(
        "project_id", "label", "submitter_id", "props", "state", F.coalesce("action", F.lit("update")).alias("action"))


def record_changes(store: Store, folder: str, entities: DataFrame) -> DataFrame:
    """Properties before and after each entity of the update batches, appended to the table of changes."""
    targets = _kept(merge.match_updates(entities, store.graph_nodes).filter(F.col("target_id").isNotNull()))
    snapshots = merge.change_snapshots(targets, store.graph_nodes, store.dictionary)
    ids = targets.select(*ENTITY_KEY, F.col("target_id").alias("node_id"))
    return publish(store.spark, folder, rows={commits.SNAPSHOTS: snapshots.join(ids, ENTITY_KEY)}).table(
        commits.SNAPSHOTS).drop("node_id")


def entity_history(store: Store, folder: str, entities: DataFrame) -> DataFrame:
    """All versions of all entities under the update batches, written as the table of their history."""
    targets = _kept(merge.match_updates(entities, store.graph_nodes).filter(F.col("target_id").isNotNull()))
    found = history.entity_history(targets, store.graph_nodes, store.dictionary)
    return publish(store.spark, folder, {HISTORY: found}).table(HISTORY)


def merge_links(store: Store, folder: str, entities: DataFrame) -> DataFrame:
    """The links of update batches join the stored ones; explicit nulls remove them."""
    entities = _kept(entities)
    lookups = validation.lookup_nodes(entities, store.graph_nodes).filter("match_count = 1")
    targets = _kept(entities.filter((F.col("role") == "update") & ~F.col("is_dry_run") & F.col("error").isNull())
                    .join(lookups.select(*ENTITY_KEY, F.col("node_id").alias("target_id")), ENTITY_KEY))
    resolved = validation.resolve_links(entities, store.graph_nodes, store.dictionary)
    final = _kept(merge.final_links(targets, resolved, store.graph_edges, store.dictionary))
    touched = targets.select(F.col("target_id").alias("src_id")).distinct()
    edges = store.graph_edges.join(touched, "src_id", "left_anti").select(store.graph_edges.columns)
    publish(store.spark, folder, {"graph_edges": edges.unionByName(final)})
    return final.select("src_id", "link_name", "dst_id")


# -------------------------------------------------------------------- nodes

def delete_entities(store: Store, folder: str) -> DataFrame:
    """Delete requests: nodes and all their edges go, with a snapshot of each, or the request is refused."""
    asked = _kept(_requests(store))
    dependents = _kept(graph.deletion_dependents(asked, store.graph_nodes, store.graph_edges, store.dictionary,
                                                 store.projects, store.programs))
    done = _kept(requests.delete_entities(asked, store.graph_nodes, store.dictionary, store.projects, dependents))
    named = requests.resolve_request_ids(requests.request_ids(asked, ("delete_entities",)), store.graph_nodes)
    gone = _kept(named.join(done.filter("success"), "request_id", "left_semi").select("request_id", "node_id"))
    nodes, edges = requests.remove_deleted(store.graph_nodes, store.graph_edges, gone)
    by = asked.select("request_id", F.col("user_name").alias("submitter"), F.col("ts").alias("received_ts"))
    snapshots = store.graph_nodes.join(gone.join(by, "request_id"), "node_id").select(
        F.lit(None).cast("bigint").alias("batch_id"), F.lit(None).cast("string").alias("doc_name"),
        F.lit(None).cast("int").alias("row_no"), "node_id", F.lit("delete").alias("action"),
        F.to_json(F.struct(*store.graph_nodes.columns)).alias("old_props"), F.lit(None).cast("string").alias("new_props"),
        "submitter", "received_ts")
    deletes = asked.filter(F.col("action") == "delete_entities").select("request_id")
    refused = (requests.missing_ids(asked, store.graph_nodes).select("request_id", "node_id", F.lit("NOT_FOUND").alias("error_type"))
               .unionByName(requests.check_deletable(asked, store.graph_nodes, store.dictionary))
               .unionByName(dependents.select("request_id", F.col("dependent_id").alias("node_id"), F.lit("HAS_DEPENDENTS").alias("error_type"))))
    publish(store.spark, folder, {"graph_nodes": nodes, "graph_edges": edges,
                                  REFUSED: refused.join(deletes, "request_id", "left_semi")},
            {commits.SNAPSHOTS: snapshots})
    return done


def clear_fields(store: Store, folder: str) -> DataFrame:
    """Clear-fields requests: the named properties become null; the cause of each failure is kept."""
    asked = _kept(_requests(store))
    cleared = _kept(lifecycle.clear_fields(asked, store.graph_nodes, store.dictionary))
    # Several requests may clear fields of one node: it loses all that any of them names.
    nulls = F.map_filter(merge.stored_props(), lambda k, v: F.is_variant_null(v))
    names = (cleared.select("node_id", F.explode(F.map_keys(nulls)).alias("name")).groupBy("node_id")
             .agg(F.collect_set("name").alias("_names")))
    kept = F.map_filter(merge.stored_props(), lambda k, v: ~F.array_contains("_names", k))
    empty = F.map_from_entries(F.transform("_names", lambda n: F.struct(n, F.parse_json(F.lit("null")))))
    changed = store.graph_nodes.join(names, "node_id").withColumn("props", F.to_json(F.map_concat(kept, empty)))
    publish(store.spark, folder, {"graph_nodes": overlay(store.graph_nodes, _kept(changed), "node_id"),
                                  REFUSED: lifecycle.refused_clears(asked, store.graph_nodes, store.dictionary)})
    return cleared


def mark_deleted(store: Store, folder: str) -> DataFrame:
    marks = _kept(requests.mark_deleted(_requests(store), store.graph_nodes, store.dictionary))
    publish(store.spark, folder, {"graph_nodes": requests.apply_marks(store.graph_nodes, marks)})
    return marks


# --------------------------------------------------------- projects, programs

def submit_projects(store: Store, folder: str) -> tuple[DataFrame, DataFrame]:
    """Submit requests: returns the submitted nodes and the version copy of each.

    Nodes and projects take their new states, and the copies are appended to the table of versions.
    """
    asked = _requests(store)
    changed = _kept(lifecycle.submit_entities(asked, store.projects, store.graph_nodes, store.dictionary))
    versions = _kept(lifecycle.version_nodes(changed, store.graph_nodes, asked))
    rows = store.graph_nodes.drop("state", "file_state").join(changed.drop("project_id"), "node_id")
    publish(store.spark, folder, {"graph_nodes": overlay(store.graph_nodes, _kept(rows), "node_id"),
                                  "projects": lifecycle.submitted_projects(store.projects, changed)}, {VERSIONS: versions})
    return changed, versions


def transition_projects(store: Store, folder: str) -> DataFrame:
    """Review, open and release requests: each project takes the state after its last request."""
    asked = _requests(store)
    done = _kept(lifecycle.transition_projects(asked, store.projects))
    last = (done.filter("success").join(asked.select("request_id", "project_id", "ts"), "request_id").groupBy("project_id")
            .agg(F.max_by(F.struct("state", "released"), F.struct("ts", "request_id")).alias("_new")))
    projects = store.projects.join(last, "project_id", "left").withColumns(
        {c: F.when(F.col("_new").isNotNull(), F.col(f"_new.{c}")).otherwise(F.col(c)) for c in ("state", "released")})
    publish(store.spark, folder, {"projects": projects.select(store.projects.columns)})
    return done


def upsert_programs(store: Store, folder: str) -> DataFrame:
    asked = _requests(store)
    return publish(store.spark, folder, {"programs": lifecycle.upsert_programs(asked, store.programs),
                                         REFUSED: lifecycle.refused_program_requests(asked)}).programs


def upsert_projects(store: Store, folder: str) -> DataFrame:
    asked = _requests(store)
    merged = _kept(lifecycle.upsert_projects(asked, store.projects, store.programs))
    flags = store.projects.select("node_id", "releasable", "released", "availability_type", F.lit(True).alias("_old"))
    whole = merged.join(flags, "node_id", "left").withColumns(
        {c: F.when(F.col("_old").isNull(), False).otherwise(F.col(c)) for c in ("releasable", "released")})
    publish(store.spark, folder, {"projects": whole.select(store.projects.columns),
                                  REFUSED: lifecycle.refused_project_requests(asked, store.projects, store.programs)})
    return merged


def delete_empty_containers(store: Store, folder: str) -> DataFrame:
    done = _kept(requests.delete_empty_containers(_requests(store), store.programs, store.projects, store.graph_edges))
    gone = done.filter("success").select(F.col("target_id").alias("node_id"))
    publish(store.spark, folder, {name: store.table(name).join(gone, "node_id", "left_anti").select(store.table(name).columns)
                                  for name in ("programs", "projects")})
    return done


# -------------------------------------------------------------------- files

def change_records(store: Store, folder: str, registered: DataFrame | None = None, claimed: DataFrame | None = None,
                   updated: DataFrame | None = None) -> DataFrame:
    """Publish the file index with new, claimed or updated records, and what was refused."""
    rows = _kept(next(x for x in (registered, claimed, updated) if x is not None))
    changes = {name: rows for name, x in (("registered", registered), ("claimed", claimed), ("updated", updated))
               if x is not None}
    old = matching_rows(store.file_index, rows.select("did").dropna().distinct())
    index = overlay(store.file_index, _kept(files.merge_records(old, **changes)), "did")
    refused = {REFUSED: rows.filter(F.col("error_type").isNotNull())} if "error_type" in rows.columns else {}
    publish(store.spark, folder, {"file_index": index} | refused)
    return rows


def apply_file_actions(store: Store, folder: str) -> DataFrame:
    """Storage actions: nodes take the final state of their file, index records its urls."""
    final = _kept(files.apply_file_actions(store.file_actions, store.graph_nodes, store.file_index, store.dictionary))
    state = lambda key, name: final.select(F.col("did").alias(key), F.col("file_state").alias(name))
    object_id = jsonv.as_string(jsonv.props_value(F.col("props"), "object_id"))
    nodes = (store.graph_nodes.withColumn("_object", object_id).join(state("_object", "_by_object"), "_object", "left")
             .join(state("node_id", "_by_id"), "node_id", "left")
             .withColumn("file_state", F.coalesce("_by_object", "_by_id", "file_state")))
    urls = final.select("did", F.col("urls").alias("_urls"))
    index = store.file_index.join(urls, "did", "left").withColumn("urls", F.coalesce("_urls", "urls"))
    publish(store.spark, folder, {"graph_nodes": nodes.select(store.graph_nodes.columns),
                                  "file_index": index.select(store.file_index.columns), "file_states": final})
    return final
