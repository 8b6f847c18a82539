"""Committing submission batches to the stored graph, in effect one after another.

A batch sees everything that earlier batches of the same run have committed: its entities may link to
theirs, patch them, or collide with them.  Batches that share no key cannot influence each other, so a run
goes in waves.  Each wave takes every batch that no earlier waiting batch shares a key with, validates
them all against the graph as it then is, and commits those without errors.  The number of waves is the
length of the longest chain of dependent batches, not their number.

What a run has changed is kept as small tables beside the stored ones, which are merged only once, when
the new state is written.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions import jsonv
from tessera.functions.joins import KEY_ROW_LIMIT, bounded_broadcast, matching_rows, stored_dimension
from tessera.operators import files, merge, validation
from tessera.operators.merge import ENTITY_KEY
from tessera.plans import submissions
from tessera.session import ensure_checkpoint_dir
from tessera.sinks.states import overlay
from tessera.sources.tables import Store

SNAPSHOTS = "node_changes"


@dataclass
class Run:
    """What a run of batches did: outcomes per batch, and the rows that changed in each table.

    ``nodes`` and ``records`` are whole rows; ``edges`` are all edges of the changed nodes; ``snapshots``
    has each changed entity's properties before and after.
    """

    summary: DataFrame | None = None
    nodes: DataFrame | None = None
    edges: DataFrame | None = None
    records: DataFrame | None = None
    snapshots: DataFrame | None = None

    def add(self, **tables: DataFrame) -> None:
        """Take in a wave's rows; a row that an earlier wave has written is replaced."""
        keys = {"nodes": ("node_id",), "records": ("did",)}
        for name, new in tables.items():
            old = getattr(self, name)
            if old is not None and name == "edges":
                touched = tables["nodes"].select(F.col("node_id").alias("src_id"))
                new = old.join(touched, "src_id", "left_anti").unionByName(new)
            elif old is not None:
                new = overlay(old, new.checkpoint(), *keys[name]) if name in keys else old.unionByName(new)
            setattr(self, name, new.checkpoint())


def graph_with(store: Store, run: Run) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The store's nodes, edges and file index with the changes of a run."""
    if run.nodes is None:
        return store.graph_nodes, store.graph_edges, store.file_index
    changed = bounded_broadcast(run.nodes.select(F.col("node_id").alias("src_id")), KEY_ROW_LIMIT)
    edges = store.graph_edges.join(changed, "src_id", "left_anti").select(store.graph_edges.columns)
    return (overlay(store.graph_nodes, run.nodes, "node_id"), edges.unionByName(run.edges.select(edges.columns)),
            overlay(store.file_index, run.records, "did"))


def batch_keys(entities: DataFrame, nodes: DataFrame, dictionary: DataFrame, projects: DataFrame) -> DataFrame:
    """(batch_id, key, writes) for every id and submitter key that a batch's entities have or link to.

    A stored node is known by its id as well as by its key, and a file also by its checksum, so two batches
    that can influence each other always share a key.  Dry runs only read.
    """
    def key(kind: str, *parts) -> F.Column:
        return F.to_json(F.array(F.lit(kind), *parts))

    writes = (~F.col("is_dry_run")).alias("writes")
    e = validation.with_probe(entities)
    matched = validation.lookup_nodes(entities, nodes).select(*ENTITY_KEY, F.col("node_id").alias("_match"))
    own = e.join(matched, ENTITY_KEY, "left").select("batch_id", writes, F.explode(F.array_compact(F.array(
        F.when(F.col("probe_id").isNotNull(), key("id", F.col("probe_id"))),
        F.when(F.col("_match").isNotNull(), key("id", F.col("_match"))),
        F.when(F.col("label").isNotNull() & F.col("probe_key").isNotNull(),
               key("key", F.col("project_id"), F.col("label"), F.col("probe_key"))),
        F.when(jsonv.as_string(F.col("fields")["md5sum"]).isNotNull(),
               key("md5", jsonv.as_string(F.col("fields")["md5sum"])))))).alias("key"))
    refs = validation.link_references(entities, dictionary, containers=True)
    parents = refs.select("batch_id", F.lit(False).alias("writes"), F.explode(F.array_compact(F.array(
        F.when(F.col("ref_id").isNotNull(), key("id", F.col("ref_id"))),
        F.when(F.col("ref_sid").isNotNull(), key("key", F.col("ref_project"), F.col("target_label"),
                                                 F.lower("ref_sid")))))).alias("key"))
    return own.unionByName(parents).groupBy("batch_id", "key").agg(F.bool_or("writes").alias("writes"))


def next_wave(waiting: DataFrame, keys: DataFrame) -> DataFrame:
    """The waiting batches that no earlier waiting one can influence, nor they it.

    Two batches depend on each other when they share a key that either writes.  The first waiting batch
    is always among the result.
    """
    open_ = keys.join(waiting, "batch_id", "left_semi")
    first = open_.groupBy("key").agg(F.min("batch_id").alias("_first"),
                                     F.min(F.when(F.col("writes"), F.col("batch_id"))).alias("_writer"))
    blocked = open_.join(first, "key").filter((F.col("_writer") < F.col("batch_id"))
                                              | (F.col("writes") & (F.col("_first") < F.col("batch_id"))))
    return waiting.join(blocked.select("batch_id").distinct(), "batch_id", "left_anti")


def _applied(entities: DataFrame, nodes: DataFrame) -> DataFrame:
    """Entities of accepted batches with the node that each creates or patches."""
    ids = validation.assign_entity_ids(entities, nodes).select(*ENTITY_KEY, F.col("node_id").alias("target_id"))
    created = entities.filter(F.col("role") == "create").join(ids, ENTITY_KEY)
    updated = merge.match_updates(entities, nodes).filter(F.col("target_id").isNotNull())
    return created.unionByName(updated.select(created.columns))


def _snapshots(applied: DataFrame, before: DataFrame, after: DataFrame) -> DataFrame:
    """Properties before and after; a batch that commits has at most one entity for each node."""
    old = before.select(F.col("node_id").alias("target_id"), F.col("props").alias("old_props"))
    new = after.select(F.col("node_id").alias("target_id"), F.col("props").alias("new_props"))
    return applied.select(*ENTITY_KEY, "target_id", "submitter", "received_ts").join(new, "target_id").join(
        old, "target_id", "left").select(
        *ENTITY_KEY, F.col("target_id").alias("node_id"),
        F.when(F.col("old_props").isNull(), "create").otherwise("update").alias("action"), "old_props", "new_props",
        "submitter", "received_ts")


def run_batches(store: Store, submitted_docs: DataFrame) -> Run:
    """Validate all batches of ``submitted_docs`` in order and commit those without errors.

    Returns their outcomes and the changed rows; nothing is written to the store.
    """
    ensure_checkpoint_dir(store.spark)
    store = store.with_tables(**{name: stored_dimension(store.table(name))
                                 for name in ("dictionary", "projects", "programs", "xml_mapping")})
    submitted_docs = submitted_docs.checkpoint()
    docs = submissions.submission_documents(submitted_docs).checkpoint()
    entities = submissions.staged_entities(docs, store.dictionary, store.xml_mapping)
    ids, nodes, index = submissions.related_tables(entities, store.graph_nodes, store.dictionary, store.file_index)
    edges = matching_rows(store.graph_edges, ids.withColumnRenamed("node_id", "src_id"))
    store = store.with_tables(graph_nodes=nodes, file_index=index,
                              graph_edges=edges.checkpoint())
    keys = batch_keys(entities, store.graph_nodes, store.dictionary, store.projects).checkpoint()
    waiting, run = submitted_docs.select("batch_id").distinct().checkpoint(), Run()
    while run.summary is None or not waiting.isEmpty():
        wave = next_wave(waiting, keys).checkpoint()
        _run_wave(store, run, *(x.join(F.broadcast(wave), "batch_id", "left_semi").checkpoint()
                                for x in (submitted_docs, docs, entities)))
        waiting = waiting.join(wave, "batch_id", "left_anti").checkpoint()
    return run


def _run_wave(store: Store, run: Run, submitted: DataFrame, docs: DataFrame, entities: DataFrame) -> None:
    nodes, edges, index = graph_with(store, run)
    if run.summary is not None:
        # Later waves are small: their joins read what they can touch, not the rows of the whole run.
        ids, nodes, index = submissions.related_tables(entities, nodes, store.dictionary, index)
        edges = matching_rows(edges, ids.withColumnRenamed("node_id", "src_id")).checkpoint()
    findings = submissions.entity_findings(entities, nodes, store.dictionary, store.projects, index)
    report = submissions.entity_report(entities, findings, nodes)
    errors = submissions.batch_errors(submitted, docs, entities, store.projects)
    summary = submissions.batch_summary(submitted, report, errors).checkpoint()
    accepted = entities.join(submissions.accepted_batches(summary), "batch_id", "left_semi").checkpoint()
    applied = _applied(accepted, nodes).checkpoint()
    changed = merge.patched_nodes(applied, nodes, store.dictionary).checkpoint()
    resolved = validation.resolve_links(accepted, nodes, store.dictionary, store.projects)
    run.add(summary=summary, snapshots=_snapshots(applied, nodes, changed), nodes=changed,
            edges=merge.final_links(applied, resolved, edges, store.dictionary),
            records=_changed_records(store, accepted, applied, nodes, index))


def _changed_records(store: Store, accepted: DataFrame, applied: DataFrame, nodes: DataFrame,
                     index: DataFrame) -> DataFrame:
    """Index records that the files of accepted batches register, claim or give new urls."""
    matches = files.match_files(files.file_entities(accepted, store.dictionary),
                                validation.lookup_nodes(accepted, nodes), index).checkpoint()
    ids = applied.select(*ENTITY_KEY, "target_id")
    new = files.register_files(matches, files.check_file_checksums(matches, index), store.projects, store.programs)
    new = new.join(ids, ENTITY_KEY, "left").withColumn("did", F.coalesce("did", "target_id"))
    return files.merge_records(index, new, files.claim_uploads(matches, index, store.projects, store.programs),
                               files.update_file_records(matches, nodes, index))


def log_rows(run: Run, submitted_docs: DataFrame) -> DataFrame:
    """Batch-log rows of a run: SUCCEEDED for batches without errors, dry runs included, else FAILED."""
    sent = submitted_docs.groupBy("batch_id").agg(F.max("received_ts").alias("created_ts"),
                                                  F.min("submitter").alias("submitter"))
    return run.summary.join(sent, "batch_id").select(
        "batch_id", "project_id", "role", "is_dry_run",
        F.when(F.col("success"), "SUCCEEDED").otherwise("FAILED").alias("state"), F.lit(False).alias("closed"),
        F.lit(None).cast("bigint").alias("committed_by"), "submitter", "created_ts")


def new_state(store: Store, run: Run, log: DataFrame) -> tuple[dict[str, DataFrame], dict[str, DataFrame]]:
    """Tables of the state after a run, to replace and to append to (see :mod:`tessera.sinks.states`)."""
    nodes, edges, index = graph_with(store, run)
    return ({"graph_nodes": nodes, "graph_edges": edges, "file_index": index, "batch_log": log},
            {SNAPSHOTS: run.snapshots})
