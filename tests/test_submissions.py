"""Whole submission batches built by hand over the small store's dictionary and graph."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from conftest import DOC_SCHEMA
from tessera.operators import delimited
from tessera.plans import submissions
from tessera.sources import documents
from tessera.sources.tables import Store

LUNG = "KESTREL-LUNG"


def _docs(spark, rows):
    ts = dt.datetime(2024, 1, 1)
    return spark.createDataFrame(
        [(b, name, fmt, project, "create", False, "tester", ts, body) for b, name, fmt, project, body in rows],
        DOC_SCHEMA)


@pytest.fixture(scope="module")
def run(spark, small_root):
    s = Store(spark, small_root)
    tumor = [r for r in s.dictionary.filter("label = 'sample' and name = 'sample_type'").collect()][0]
    sample_type = tumor.enum_values[0]
    experiment = s.graph_nodes.filter(f"label = 'experiment' and project_id = '{LUNG}'").first().submitter_id
    # Made-up submissions: ids and keys below exist only in this test.
    good = json.dumps([
        {"type": "case", "submitter_id": "t-case-1", "experiments": {"submitter_id": experiment}},
        {"type": "sample", "submitter_id": "t-sample-1", "sample_type": sample_type,
         "cases": [{"submitter_id": "t-case-1"}]},
    ])
    tsv = (f"type\tsubmitter_id\tsample_type\tsample_volume\tsmaple_type\tcases.submitter_id\n"
           f"sample\tt-sample-2\t{sample_type}\tabc\tx\tt-case-1")
    tsv_ok = (f"type\tsubmitter_id\tsample_type\tsample_volume\tis_ffpe\tcases.submitter_id\n"
              f"sample\tt-sample-3\t{sample_type}\t1.5\tFALSE\tt-case-9,t-case-8")
    bulk = json.dumps([{"name": "a.json", "doc_format": "json", "doc": good},
                       {"name": "b.yaml", "doc_format": "yaml", "doc": "x: 1"}])
    docs = _docs(spark, [
        (1, "good.json", "json", LUNG, good),
        (2, "bad.tsv", "tsv", LUNG, tsv),
        (3, "ok.tsv", "TSV", LUNG, tsv_ok),
        (4, "good.json", "json", "KESTREL-CRC01", good),
        (5, "bulk.json", "bulk", LUNG, bulk),
    ])
    staged = submissions.submission_documents(docs)
    ents = submissions.staged_entities(staged, s.dictionary)
    findings = submissions.entity_findings(ents, s.graph_nodes, s.dictionary, s.projects, s.file_index)
    report = submissions.entity_report(ents, findings, s.graph_nodes)
    errors = submissions.batch_errors(docs, staged, ents, s.projects)
    summary = submissions.batch_summary(docs, report, errors)
    return {"store": s, "docs": docs, "staged": staged, "entities": ents, "report": report,
            "summary": summary}


def test_delimited_rows_are_typed_like_json(run):
    e = run["entities"].filter("batch_id = 3").select(F.to_json("fields").alias("j")).first()
    fields = json.loads(e.j)
    assert fields["sample_volume"] == 1.5
    assert fields["is_ffpe"] is False
    assert fields["cases"] == [{"submitter_id": "t-case-9"}, {"submitter_id": "t-case-8"}]


def test_entity_report_flags_each_problem(run):
    rows = {(r.batch_id, r.row_no): r for r in run["report"].collect()}
    assert rows[(1, 0)].valid and rows[(1, 1)].valid
    assert rows[(1, 0)].action == "create" and rows[(1, 1)].type == "sample"
    bad = rows[(2, 1)]
    kinds = {(x.error_type, x.name) for x in bad.errors}
    assert ("INVALID_VALUE", "sample_volume") in kinds
    assert ("INVALID_PROPERTY", "smaple_type") in kinds
    # Parents t-case-9 and t-case-8 exist nowhere.
    assert ("INVALID_LINK", "cases") in {(x.error_type, x.name) for x in rows[(3, 1)].errors}


def test_batch_summary(run):
    got = {r.batch_id: r for r in run["summary"].collect()}
    assert got[1].success and got[1].created_count == 2 and got[1].invalid_entity_count == 0
    assert not got[2].success and got[2].invalid_entity_count == 1 and got[2].created_count == 0
    assert not got[4].success and got[4].batch_error_count >= 1
    assert not got[5].success and got[5].batch_error_count == 1 and got[5].entity_count == 2


def test_bulk_summary_counts_failed_documents(run):
    out = submissions.bulk_summary(run["docs"], run["staged"], run["entities"], run["report"]).collect()
    assert len(out) == 1
    row = out[0]
    assert row.document_count == 2 and row.failed_documents == 1 and row.entity_count == 2
    assert [d.success for d in row.documents] == [True, False]


def test_unknown_row_types_are_dropped(spark, small_root):
    s = Store(spark, small_root)
    docs = _docs(spark, [(9, "x.csv", "csv", LUNG, "type,submitter_id\nnot_a_type,a\n,b")])
    rows = documents.parse_delimited_documents(docs)
    routed = delimited.route_by_type(delimited.normalize_rows(rows), s.dictionary)
    assert delimited.delimited_entities(routed, s.dictionary).count() == 0


def test_allowlist_refuses_unregistered_new_cases(spark, run):
    s = run["store"]
    from tessera.operators import validation
    registry = spark.createDataFrame([(LUNG, "T-CASE-1")], "project_id STRING, submitter_id STRING")
    # The registry is per project: batch 4 submits the same case to another project.
    assert [r.batch_id for r in validation.check_allowlist(run["entities"], s.graph_nodes, registry).collect()] == [4]
    empty = spark.createDataFrame([], "project_id STRING, submitter_id STRING")
    refused = validation.check_allowlist(run["entities"], s.graph_nodes, empty).collect()
    # t-case-1 is submitted in batches 1, 4 and inside the bulk document of batch 5.
    assert {r.submitter_id for r in refused} == {"t-case-1"}
    assert {r.batch_id for r in refused} == {1, 4, 5}
    assert {r.error_type for r in refused} == {"NOT_FOUND"}


def test_only_nodes_that_the_entities_touch_are_read(spark, small_root):
    s = Store(spark, small_root)
    cases = s.graph_nodes.filter(f"label = 'case' and project_id = '{LUNG}'").orderBy("node_id").take(2)
    # Made up: a new sample that names its case by key, and an update of another case by id.
    body = json.dumps([{"type": "sample", "submitter_id": "t-related", "cases": {"submitter_id": cases[0].submitter_id.upper()}},
                       {"type": "case", "id": cases[1].node_id}])
    entities = submissions.staged_entities(_docs(spark, [(1, "d", "json", LUNG, body)]), s.dictionary)
    _, nodes, records = submissions.related_tables(entities, s.graph_nodes, s.dictionary, s.file_index)
    assert {r.node_id for r in nodes.collect()} == {c.node_id for c in cases}
    assert records.isEmpty()
