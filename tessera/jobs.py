"""Named jobs over a store folder.

Each function takes a SparkSession and the folder holding the store's Parquet
tables, and returns the job's result as a lazy DataFrame.  Parameters that the
operators accept (labels, projects, start and end tables) are fixed here to the
values the dashboards and exports use; call the operators directly for others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import (batches, catalog, delimited, export, files, graph, lifecycle, merge, requests,
                               validation)
from tessera.plans import cases, changes, search_documents, submissions
from tessera.session import cut_lineage, ensure_checkpoint_dir
from tessera.sinks import exports, graph_tables, search_index
from tessera.sources import documents, inference, mapped_xml, xml
from tessera.sources.tables import Store

HOT_PROJECT = "KESTREL-LUNG"


def _state(spark: SparkSession, root: str, kind: str) -> tuple[Store, str]:
    """The store and a new folder for the state that a job makes of it."""
    ensure_checkpoint_dir(spark)
    return Store(spark, root), graph_tables.output_folder(spark, kind)


def project_entity_counts(spark: SparkSession, root: str) -> DataFrame:
    s = Store(spark, root)
    return catalog.project_entity_counts(s.graph_nodes, s.projects)


def filter_nodes(spark: SparkSession, root: str) -> DataFrame:
    s = Store(spark, root)
    return catalog.filter_nodes(s.graph_nodes, HOT_PROJECT, "sample",
                                {"sample_type": "Primary Tumor", "is_ffpe": False})


def read_label_table(spark: SparkSession, root: str) -> DataFrame:
    s = Store(spark, root)
    return catalog.read_label_table(s.graph_nodes, s.dictionary, "sample")


def dangling_edges(spark: SparkSession, root: str) -> DataFrame:
    s = Store(spark, root)
    return catalog.dangling_edges(s.graph_edges, s.graph_nodes, s.projects, s.programs)


def projects_of_program(spark: SparkSession, root: str) -> DataFrame:
    s = Store(spark, root)
    return catalog.projects_of_program(s.programs, s.projects, s.graph_edges)


def collect_links(spark: SparkSession, root: str) -> DataFrame:
    s = Store(spark, root)
    return catalog.collect_links(s.graph_nodes, s.graph_edges, "sequencing_file", "read_groups")


def batch_outcome_counts(spark: SparkSession, root: str) -> DataFrame:
    return batches.batch_outcome_counts(Store(spark, root).batch_log)


def pending_batches(spark: SparkSession, root: str) -> DataFrame:
    """Batches without a final outcome, as they were before they are run again here."""
    return changes.run_pending(*_state(spark, root, "pending"))[0]


def resolve_dry_runs(spark: SparkSession, root: str) -> DataFrame:
    return changes.replay_dry_runs(*_state(spark, root, "dry-runs"))


def duplicate_file_content(spark: SparkSession, root: str) -> DataFrame:
    return files.duplicate_file_content(Store(spark, root).file_index)


def check_manifest(spark: SparkSession, root: str) -> DataFrame:
    return files.check_manifest(files.manifest_from_index(Store(spark, root).file_index))


def reconcile_stored_files(spark: SparkSession, root: str) -> DataFrame:
    s = Store(spark, root)
    return files.reconcile_stored_files(s.graph_nodes, s.file_index, s.dictionary)


def missing_ids(spark: SparkSession, root: str) -> DataFrame:
    s = Store(spark, root)
    return requests.missing_ids(requests.parse_requests(s.admin_requests), s.graph_nodes)


def check_deletable(spark: SparkSession, root: str) -> DataFrame:
    s = Store(spark, root)
    return requests.check_deletable(requests.parse_requests(s.admin_requests), s.graph_nodes, s.dictionary)


def check_project_state(spark: SparkSession, root: str) -> DataFrame:
    s = Store(spark, root)
    return requests.check_project_state(s.submitted_docs, requests.parse_requests(s.admin_requests),
                                        s.projects)


def mark_deleted(spark: SparkSession, root: str) -> DataFrame:
    return changes.mark_deleted(*_state(spark, root, "marks"))


def delete_empty_containers(spark: SparkSession, root: str) -> DataFrame:
    return changes.delete_empty_containers(*_state(spark, root, "containers"))


def assign_container_ids(spark: SparkSession, root: str) -> DataFrame:
    return requests.assign_container_ids(requests.parse_requests(Store(spark, root).admin_requests))


def build_manifest(spark: SparkSession, root: str) -> DataFrame:
    s = Store(spark, root)
    return requests.build_manifest(requests.parse_requests(s.admin_requests), s.graph_nodes, s.dictionary)


# ------------------------------------------------------------- submissions

def _json_entities(s: Store) -> DataFrame:
    return documents.json_entities(documents.documents_of_format(s.submitted_docs, "json"))


def _staged_json(s: Store) -> DataFrame:
    """JSON entities parsed once and stored with their identity, for jobs that read them several times."""
    return cut_lineage(validation.with_probe(_json_entities(s)).drop("entity_v"))


def _json_identities(s: Store) -> DataFrame:
    """Only what identifies the JSON entities and their stored nodes, without their other fields."""
    return cut_lineage(validation.with_probe(_json_entities(s)).drop("entity_v", "fields"))


def parse_json_documents(spark: SparkSession, root: str) -> DataFrame:
    return documents.parse_json_documents(_json_entities(Store(spark, root)))


def infer_json_tables(spark: SparkSession, root: str) -> DataFrame:
    """Fields and types of the submitted entities of each type, also written as one typed table per type."""
    folder = graph_tables.output_folder(spark, "json-tables")
    entities = _json_entities(Store(spark, root)).select(*inference.ENTITY, "label", "entity_v").checkpoint()
    fields = inference.infer_fields(entities).checkpoint()
    by_label: dict[str, list] = {}
    for row in fields.collect():  # a few rows for each type
        by_label.setdefault(row.label, []).append(row)
    for n, (label, rows) in enumerate(sorted(by_label.items())):
        # Types are free text here, so folders are numbered and the rows name their type.
        inference.typed_table(entities, rows, label).write.mode("errorifexists").parquet(f"{folder}/table-{n}")
    return fields


def check_identity(spark: SparkSession, root: str) -> DataFrame:
    s = Store(spark, root)
    return validation.check_identity(_json_entities(s), s.dictionary)


def check_properties(spark: SparkSession, root: str) -> DataFrame:
    s = Store(spark, root)
    return validation.check_properties(_json_entities(s), s.dictionary)


def check_batch_duplicates(spark: SparkSession, root: str) -> DataFrame:
    return validation.check_batch_duplicates(_staged_json(Store(spark, root)))


def lookup_nodes(spark: SparkSession, root: str) -> DataFrame:
    s = Store(spark, root)
    return validation.lookup_nodes(_json_identities(s), s.graph_nodes)


def check_unique_keys(spark: SparkSession, root: str) -> DataFrame:
    s = Store(spark, root)
    return validation.check_unique_keys(_json_identities(s), s.graph_nodes)


def assign_entity_ids(spark: SparkSession, root: str) -> DataFrame:
    s = Store(spark, root)
    return validation.assign_entity_ids(_json_identities(s), s.graph_nodes)


def resolve_links(spark: SparkSession, root: str) -> DataFrame:
    s = Store(spark, root)
    return validation.resolve_links(_staged_json(s), s.graph_nodes, s.dictionary)


def check_link_scope(spark: SparkSession, root: str) -> DataFrame:
    s = Store(spark, root)
    ents = _staged_json(s)
    resolved = validation.resolve_links(ents, s.graph_nodes, s.dictionary)
    return validation.check_link_scope(resolved, ents, s.graph_nodes, s.projects)


# ------------------------------------------------------------------ graph

SEARCH_START, SEARCH_END = "node_program", "node_sequencing_file"


def file_ancestor_facets(spark: SparkSession, root: str) -> DataFrame:
    s = Store(spark, root)
    return graph.file_ancestor_facets(s.graph_nodes, s.graph_edges)


def approx_case_counts(spark: SparkSession, root: str) -> DataFrame:
    s = Store(spark, root)
    return graph.approx_case_counts(s.graph_nodes, s.graph_edges)


def check_link_rules(spark: SparkSession, root: str) -> DataFrame:
    s = Store(spark, root)
    return graph.check_link_rules(s.graph_nodes, s.graph_edges, s.dictionary, s.projects, s.programs)


def descendants(spark: SparkSession, root: str) -> DataFrame:
    s = Store(spark, root)
    return graph.descendants(requests.parse_requests(s.admin_requests), s.graph_nodes, s.graph_edges,
                             s.dictionary)


def deletion_dependents(spark: SparkSession, root: str) -> DataFrame:
    s = Store(spark, root)
    return graph.deletion_dependents(requests.parse_requests(s.admin_requests), s.graph_nodes,
                                     s.graph_edges, s.dictionary, s.projects, s.programs)


def delete_entities(spark: SparkSession, root: str) -> DataFrame:
    return changes.delete_entities(*_state(spark, root, "deletes"))


def find_table_paths(spark: SparkSession, root: str) -> DataFrame:
    s = Store(spark, root)
    return search_documents.find_paths(s.table_catalog, s.table_links, SEARCH_START, SEARCH_END)


def document_tables(spark: SparkSession, root: str) -> DataFrame:
    s = Store(spark, root)
    return search_documents.document_tables(s.table_catalog, s.table_links, SEARCH_START, SEARCH_END)


def _search_documents(s: Store, build) -> DataFrame:
    return build(s.table_catalog, s.table_links, s.graph_nodes, s.graph_edges, s.projects, s.programs,
                 SEARCH_START, SEARCH_END)


def build_search_documents(spark: SparkSession, root: str) -> DataFrame:
    """Nested documents of all sequencing files, written as JSON lines."""
    found = _search_documents(Store(spark, root), search_documents.build_search_documents)
    return search_index.write_documents(found, graph_tables.output_folder(spark, "search-documents"))


def flatten_search_documents(spark: SparkSession, root: str) -> DataFrame:
    """Flat documents of all sequencing files, written as JSON lines."""
    found = _search_documents(Store(spark, root), search_documents.flatten_search_documents)
    return search_index.write_maps(found, graph_tables.output_folder(spark, "flat-documents"))


def write_search_index(spark: SparkSession, root: str) -> DataFrame:
    """Bulk-load files that bring the search index to exactly the current search documents."""
    found = _search_documents(Store(spark, root), search_documents.build_search_documents)
    return search_index.write_search_index(found, SEARCH_END.removeprefix("node_"),
                                           graph_tables.output_folder(spark, "search-index-load"),
                                           f"{graph_tables.output_root(spark)}/search-index")


def build_case_documents(spark: SparkSession, root: str) -> DataFrame:
    """Nested documents of all cases, written as JSON lines."""
    s = Store(spark, root)
    return search_index.write_documents(cases.build_case_documents(s.graph_nodes, s.graph_edges, s.dictionary),
                                        graph_tables.output_folder(spark, "case-documents"))


def case_table(spark: SparkSession, root: str) -> DataFrame:
    s = Store(spark, root)
    return cases.case_table(s.graph_nodes, s.graph_edges, s.dictionary)


# ---------------------------------------------------------------- exports

EXPORT_LABEL = "sample"


def export_json(spark: SparkSession, root: str) -> DataFrame:
    """JSON records of one type and project, also written as one record per line."""
    s = Store(spark, root)
    found = export.export_json(s.graph_nodes, s.graph_edges, s.dictionary, s.projects, s.programs,
                               EXPORT_LABEL, HOT_PROJECT)
    folder = graph_tables.output_folder(spark, "export-json")
    found.select("record").write.mode("errorifexists").text(folder)
    return spark.read.text(folder).select(F.get_json_object("value", "$.id").alias("id"), F.col("value").alias("record"))


def export_delimited(spark: SparkSession, root: str) -> DataFrame:
    """Text cells of one type and project, also written as one TSV file that can be submitted again."""
    s = Store(spark, root)
    ensure_checkpoint_dir(spark)
    found = export.export_delimited(s.graph_nodes, s.graph_edges, s.dictionary, s.projects, s.programs,
                                    EXPORT_LABEL, HOT_PROJECT).checkpoint()
    rows = found.select("*", F.lit(HOT_PROJECT).alias("request_id"), F.lit(EXPORT_LABEL).alias("label"),
                        F.lit("tsv").alias("format"))
    exports.write_files(exports.delimited_files(rows), graph_tables.output_folder(spark, "export-tsv"))
    columns = export.delimited_columns(s.dictionary).filter(F.col("label") == EXPORT_LABEL).first()
    links = [f"{link}_{part}" for link in columns.links for part in ("id", "submitter_id")]
    names = ["type", "id", "project_id", "submitter_id", *columns.names, *links]
    return found.select([F.col("cells")[i].alias(name) for i, name in enumerate(names)])


def get_entities(spark: SparkSession, root: str) -> DataFrame:
    s = Store(spark, root)
    return export.get_entities(requests.parse_requests(s.admin_requests), s.graph_nodes, s.graph_edges,
                               s.projects, s.programs)


def export_subgraph(spark: SparkSession, root: str) -> DataFrame:
    """Entities of each export request, also written as its files: one per type, or one JSON list."""
    s = Store(spark, root)
    reqs = requests.parse_requests(s.admin_requests)
    deep = graph.descendants(reqs, s.graph_nodes, s.graph_edges, s.dictionary)
    found = export.export_subgraph(reqs, s.graph_nodes, s.graph_edges, s.dictionary, s.projects, s.programs,
                                   deep).checkpoint()
    folder = graph_tables.output_folder(spark, "export-files")
    tables = found.filter(F.col("format").isin("tsv", "csv"))
    children = s.graph_nodes.join(tables.select("node_id").distinct(), "node_id")
    cells = export.delimited_cells(children, s.graph_nodes, s.graph_edges, s.dictionary, s.projects, s.programs)
    lines = exports.delimited_files(tables.join(cells, "node_id")).unionByName(
        exports.json_lists(found.filter(F.col("format") == "json")))
    exports.write_files(lines, folder)
    return found


# --------------------------------------------------------------- delimited

def _delimited_rows(s: Store) -> DataFrame:
    return documents.parse_delimited_documents(documents.documents_of_format(s.submitted_docs, "tsv", "csv"))


def _routed(s: Store) -> DataFrame:
    return delimited.route_by_type(delimited.normalize_rows(_delimited_rows(s)), s.dictionary)


def parse_delimited_documents(spark: SparkSession, root: str) -> DataFrame:
    return _delimited_rows(Store(spark, root)).select("batch_id", "doc_name", "row_no", "cells")


def normalize_delimited_rows(spark: SparkSession, root: str) -> DataFrame:
    return delimited.normalize_rows(_delimited_rows(Store(spark, root))).select(
        "batch_id", "doc_name", "row_no", "fields")


def route_by_type(spark: SparkSession, root: str) -> DataFrame:
    return _routed(Store(spark, root)).select("batch_id", "doc_name", "row_no", "label", "is_file", "dropped")


def coerce_columns(spark: SparkSession, root: str) -> DataFrame:
    s = Store(spark, root)
    return delimited.coerce_columns(_routed(s), s.dictionary)


def split_array_cells(spark: SparkSession, root: str) -> DataFrame:
    s = Store(spark, root)
    return delimited.split_array_cells(_routed(s), s.dictionary)


def unpivot_links(spark: SparkSession, root: str) -> DataFrame:
    return delimited.unpivot_links(_routed(Store(spark, root))).drop("label")


def check_unknown_keys(spark: SparkSession, root: str) -> DataFrame:
    s = Store(spark, root)
    return validation.check_unknown_keys_json(_json_entities(s), s.dictionary).unionByName(
        delimited.check_unknown_keys_delimited(_routed(s), s.dictionary))


# ------------------------------------------------------------------ files

def _staged_files(s: Store) -> DataFrame:
    """The data files among the JSON entities, stored with their file fields; the file jobs need no others."""
    return cut_lineage(validation.with_probe(files.file_entities(_json_entities(s).drop("entity_v"), s.dictionary)))


def _submitted_files(s: Store) -> tuple[DataFrame, DataFrame, Store]:
    """The submitted data files, their index matches, and the store with only the nodes and records they can touch."""
    found = _staged_files(s)
    nodes = validation.named_nodes(found, s.graph_nodes)
    ids = validation.own_ids(found).union(nodes.select("node_id"))
    near = s.with_tables(graph_nodes=nodes, file_index=cut_lineage(files.related_records(found, nodes, ids, s.file_index)))
    return found, files.match_files(found, validation.lookup_nodes(found, nodes), near.file_index), near


def match_files(spark: SparkSession, root: str) -> DataFrame:
    _, matches, _ = _submitted_files(Store(spark, root))
    return matches.select("batch_id", "doc_name", "row_no", "id_did", "hash_did", "exists")


def reconcile_file_ids(spark: SparkSession, root: str) -> DataFrame:
    found, matches, near = _submitted_files(Store(spark, root))
    ids = validation.assign_entity_ids(found, near.graph_nodes)
    return files.reconcile_file_ids(matches, ids, near.graph_nodes, near.file_index)


def check_file_checksums(spark: SparkSession, root: str) -> DataFrame:
    _, matches, near = _submitted_files(Store(spark, root))
    return files.check_file_checksums(matches, near.file_index)


def register_files(spark: SparkSession, root: str) -> DataFrame:
    store, folder = _state(spark, root, "file-index")
    found, matches, near = _submitted_files(store)
    new = files.register_files(matches, files.check_file_checksums(matches, near.file_index), store.projects, store.programs)
    key = ["batch_id", "doc_name", "row_no"]
    new = new.join(validation.assign_entity_ids(found, near.graph_nodes), key, "left")
    new = new.withColumn("did", F.coalesce("did", "node_id")).drop("node_id")
    return changes.change_records(store, folder, registered=new).drop("did")


def claim_uploads(spark: SparkSession, root: str) -> DataFrame:
    store, folder = _state(spark, root, "file-index")
    _, matches, near = _submitted_files(store)
    claims = files.claim_uploads(matches, near.file_index, store.projects, store.programs)
    return changes.change_records(store, folder, claimed=claims)


def update_file_records(spark: SparkSession, root: str) -> DataFrame:
    store, folder = _state(spark, root, "file-index")
    _, matches, near = _submitted_files(store)
    updates = files.update_file_records(matches, near.graph_nodes, near.file_index)
    return changes.change_records(store, folder, updated=updates)


def apply_file_actions(spark: SparkSession, root: str) -> DataFrame:
    return changes.apply_file_actions(*_state(spark, root, "file-actions"))


# -------------------------------------------------------------- lifecycle

def clear_fields(spark: SparkSession, root: str) -> DataFrame:
    return changes.clear_fields(*_state(spark, root, "clears"))


def submit_entities(spark: SparkSession, root: str) -> DataFrame:
    return changes.submit_projects(*_state(spark, root, "submissions"))[0]


def submission_summary(spark: SparkSession, root: str) -> DataFrame:
    s = Store(spark, root)
    changed = lifecycle.submit_entities(requests.parse_requests(s.admin_requests), s.projects,
                                        s.graph_nodes, s.dictionary)
    return lifecycle.submission_summary(changed, s.graph_nodes, s.dictionary)


def version_nodes(spark: SparkSession, root: str) -> DataFrame:
    return changes.submit_projects(*_state(spark, root, "submissions"))[1]


def transition_projects(spark: SparkSession, root: str) -> DataFrame:
    return changes.transition_projects(*_state(spark, root, "projects"))


def upsert_programs(spark: SparkSession, root: str) -> DataFrame:
    return changes.upsert_programs(*_state(spark, root, "programs"))


def upsert_projects(spark: SparkSession, root: str) -> DataFrame:
    return changes.upsert_projects(*_state(spark, root, "projects"))


# ----------------------------------------------------------------- merges

def insert_entities(spark: SparkSession, root: str) -> DataFrame:
    store, folder = _state(spark, root, "insert-entities")
    return changes.insert_entities(store, folder, _json_entities(store))


def apply_system_properties(spark: SparkSession, root: str) -> DataFrame:
    s = Store(spark, root)
    ents = _staged_json(s)
    return merge.apply_system_properties(ents, validation.lookup_nodes(ents, s.graph_nodes), s.graph_nodes,
                                         s.dictionary)


def merge_links(spark: SparkSession, root: str) -> DataFrame:
    store, folder = _state(spark, root, "merge-links")
    return changes.merge_links(store, folder, _json_entities(store))


def change_snapshots(spark: SparkSession, root: str) -> DataFrame:
    store, folder = _state(spark, root, "snapshots")
    return changes.record_changes(store, folder, _json_entities(store))


def entity_history(spark: SparkSession, root: str) -> DataFrame:
    store, folder = _state(spark, root, "history")
    return changes.entity_history(store, folder, _json_entities(store))


def upsert_entities(spark: SparkSession, root: str) -> DataFrame:
    store, folder = _state(spark, root, "upsert-entities")
    return changes.upsert_entities(store, folder, _json_entities(store))


# -------------------------------------------------------------------- xml

def cast_xml_fields(spark: SparkSession, root: str) -> DataFrame:
    s = Store(spark, root)
    return xml.cast_xml_fields(documents.documents_of_format(s.submitted_docs, "xml"))


def assemble_xml_dates(spark: SparkSession, root: str) -> DataFrame:
    s = Store(spark, root)
    return xml.assemble_xml_dates(documents.documents_of_format(s.submitted_docs, "xml"))


# ------------------------------------------------------------------- bulk

def _bulk_envelopes(s: Store) -> DataFrame:
    return documents.bulk_envelopes(documents.documents_of_format(s.submitted_docs, "bulk"))


def unpack_bulk_documents(spark: SparkSession, root: str) -> DataFrame:
    return documents.unpack_bulk_documents(_bulk_envelopes(Store(spark, root)))


def suggest_names(spark: SparkSession, root: str) -> DataFrame:
    s = Store(spark, root)
    unknown = validation.unknown_keys_json(_json_entities(s), s.dictionary).unionByName(
        delimited.unknown_keys_delimited(_routed(s), s.dictionary))
    return validation.suggest_names(unknown, s.dictionary)


def write_graph_tables(spark: SparkSession, root: str) -> DataFrame:
    s = Store(spark, root)
    return graph_tables.write_graph_tables(spark, s.graph_nodes, s.graph_edges, s.dictionary,
                                           graph_tables.output_folder(spark))


# ------------------------------------------------------------- submissions

class _Submission:
    """The shared stages of one submission run over a store folder."""

    def __init__(self, spark: SparkSession, root: str):
        s = self.store = Store(spark, root)
        self.docs = submissions.submission_documents(s.submitted_docs)
        self.entities = submissions.staged_entities(self.docs, s.dictionary, s.xml_mapping)
        _, nodes, index = submissions.related_tables(self.entities, s.graph_nodes, s.dictionary, s.file_index)
        self.findings = submissions.entity_findings(self.entities, nodes, s.dictionary, s.projects, index)
        self.report = submissions.entity_report(self.entities, self.findings, nodes)
        self.errors = submissions.batch_errors(s.submitted_docs, self.docs, self.entities, s.projects)


def entity_report(spark: SparkSession, root: str) -> DataFrame:
    return _Submission(spark, root).report


def batch_summary(spark: SparkSession, root: str) -> DataFrame:
    return _summary(_Submission(spark, root))


def bulk_summary(spark: SparkSession, root: str) -> DataFrame:
    run = _Submission(spark, root)
    return submissions.bulk_summary(run.store.submitted_docs, run.docs, run.entities, run.report)


def _summary(run: _Submission) -> DataFrame:
    return submissions.batch_summary(run.store.submitted_docs, run.report, run.errors)


def apply_batches(spark: SparkSession, root: str) -> DataFrame:
    """Commit all pending batches and return the node rows that they wrote."""
    return changes.run_pending(*_state(spark, root, "batches"))[1].nodes


def ingest_submissions(spark: SparkSession, root: str) -> DataFrame:
    """Run all pending batches, from their documents to a new state of the graph, and return their outcomes."""
    return changes.run_pending(*_state(spark, root, "ingest"))[1].summary


def _submitted_xml(s: Store) -> DataFrame:
    """XML documents of submissions, under the names that the mapping table uses."""
    docs = documents.documents_of_format(s.submitted_docs, "xml")
    return docs.select(F.concat_ws("/", "batch_id", "doc_name").alias("doc_id"), "project_id",
                       F.lit("submission").alias("doc_kind"), "body")


def _xml_records(s: Store, kind: str) -> DataFrame:
    docs = s.xml_docs.where(F.col("doc_kind") == kind)
    return docs.select(F.col("doc_id").cast("string").alias("doc_id"), "project_id", "doc_kind", "body")


def shred_biospecimen_xml(spark: SparkSession, root: str) -> DataFrame:
    """Entities of all biospecimen documents, those within submissions included."""
    s = Store(spark, root)
    return mapped_xml.read_entities(_xml_records(s, "biospecimen").unionByName(_submitted_xml(s)), s.xml_mapping)


def extract_clinical_xml(spark: SparkSession, root: str) -> DataFrame:
    s = Store(spark, root)
    return mapped_xml.read_records(_xml_records(s, "clinical"), s.xml_mapping)


def xml_link_attributes(spark: SparkSession, root: str) -> DataFrame:
    s = Store(spark, root)
    return mapped_xml.read_link_attributes(_submitted_xml(s), s.xml_mapping)


def check_allowlist(spark: SparkSession, root: str) -> DataFrame:
    """New cases of submissions that the subject registry does not list."""
    s = Store(spark, root)
    entities = submissions.staged_entities(submissions.submission_documents(s.submitted_docs), s.dictionary,
                                           s.xml_mapping)
    return validation.check_allowlist(entities, s.graph_nodes, s.subject_registry)
