"""Runs of dependent batches against the same batches in separate runs, and what a crash leaves behind."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from conftest import DOC_SCHEMA
from pyspark.sql import functions as F

from tessera.plans import changes, commits
from tessera.sinks.states import current_store, overlay, publish
from tessera.sources.tables import Store

LUNG = "KESTREL-LUNG"


def submissions(spark, store):
    """Made-up batches that build on each other; keys starting with t- exist only here."""
    experiment = store.graph_nodes.filter(f"label = 'experiment' and project_id = '{LUNG}'").first().submitter_id
    kind = store.dictionary.filter("label = 'sample' and name = 'sample_type'").first().enum_values[0]
    case = lambda key, **more: {"type": "case", "submitter_id": key, "experiments": {"submitter_id": experiment}} | more
    sample = lambda key, parent: {"type": "sample", "submitter_id": key, "sample_type": kind,
                                  "cases": {"submitter_id": parent}}
    xml = ('<r><patient><bcr_patient_barcode>t-x</bcr_patient_barcode><sample><bcr_sample_barcode>t-y</bcr_sample_barcode>'
           "</sample></patient></r>")
    rows = [
        (1, "create", False, "json", [sample("t-0", "t-none")]),  # its case does not exist: fails
        (2, "create", False, "json", [case("t-1", disease_type="a"), case("t-2")]),
        (3, "create", True, "json", [case("t-3")]),  # a dry run
        (4, "create", False, "json", []),  # nothing to submit: fails
        (5, "update", False, "xml", xml),
        (6, "create", False, "json", [case("T-1"), case("t-6")]),  # one of two exists by now: fails whole
        (7, "update", False, "json", [{"type": "case", "submitter_id": "t-1", "disease_type": None}, sample("t-7", "t-2")]),
        (8, "create", True, "json", [sample("t-8", "t-1")]),
    ]
    at = dt.datetime(2024, 1, 1)
    return spark.createDataFrame([(b, "d", form, LUNG, role, dry, "tester", at, body if form == "xml" else json.dumps(body))
                                  for b, role, dry, form, body in rows], DOC_SCHEMA)


def graph(store):
    """Nodes and links by key, apart from times."""
    nodes = {r.node_id: r for r in store.graph_nodes.collect()}
    own = {i: (r.label, r.submitter_id, r.state, r.props and json.dumps(json.loads(r.props), sort_keys=True))
           for i, r in nodes.items()}
    links = sorted((r.src_id, r.link_name, r.dst_id, r.src_label, r.dst_label) for r in store.graph_edges.collect())
    return own, links


@pytest.fixture(scope="module")
def store(spark, small_root):
    store = Store(spark, small_root)
    projects = store.projects.withColumn("state", F.when(F.col("project_id") == LUNG, "open").otherwise(F.col("state")))
    store._cache["projects"] = projects
    return store


def test_a_run_equals_its_batches_in_order(spark, store, small_root, tmp_path):
    docs = submissions(spark, store).cache()
    run = changes.commit_batches(store, f"{tmp_path}/once", docs)
    outcome = {r.batch_id: (r.success, r.created_count, r.updated_count) for r in run.summary.collect()}
    assert outcome == {1: (False, 0, 0), 2: (True, 2, 0), 3: (True, 1, 0), 4: (False, 0, 0), 5: (True, 2, 0),
                       6: (False, 0, 0), 7: (True, 1, 1), 8: (True, 1, 0)}
    for batches in ([1, 2, 3, 4, 5], [6], [7]):
        before = current_store(spark, small_root, f"{tmp_path}/each")
        before._cache["projects"] = store.projects
        changes.commit_batches(before, f"{tmp_path}/each", docs.filter(F.col("batch_id").isin(batches)))
    once, each = (current_store(spark, small_root, f"{tmp_path}/{x}") for x in ("once", "each"))
    assert graph(once) == graph(each)
    log = {r.batch_id: r.state for r in once.batch_log.filter("batch_id < 10").collect()}
    assert log == {b: "SUCCEEDED" if ok else "FAILED" for b, (ok, _, _) in outcome.items()}
    nodes = {r.submitter_id: r for r in once.graph_nodes.filter("submitter_id like 't-%'").collect()}
    assert sorted(nodes) == ["t-1", "t-2", "t-7", "t-x", "t-y"]
    history = [(r.batch_id, json.loads(r.new_props)) for r in once.table(commits.SNAPSHOTS).collect()
               if r.node_id == nodes["t-1"].node_id]
    assert sorted(history, key=str) == [(2, {"disease_type": "a"}), (7, {})]


def test_a_later_wave_reads_only_the_nodes_that_it_can_touch(spark, store, monkeypatch):
    class SecondWave(Exception):
        pass

    seen, findings = [], commits.submissions.entity_findings

    def spy(entities, nodes, *tables):
        seen.append({r.submitter_id for r in nodes.collect()})
        if len(seen) == 2:
            raise SecondWave
        return findings(entities, nodes, *tables)

    monkeypatch.setattr(commits.submissions, "entity_findings", spy)
    with pytest.raises(SecondWave):  # batch 7 patches a case of batch 2 and links to the other; batch 5 is unrelated
        commits.run_batches(store, submissions(spark, store).filter("batch_id in (2, 5, 7)"))
    assert seen[1] == {"t-1", "t-2"}


def test_committed_dry_runs_run_again(spark, store, small_root, tmp_path):
    at = dt.datetime(2024, 1, 2)
    docs = submissions(spark, store).filter("batch_id in (2, 8)").withColumn("is_dry_run", F.lit(True))
    given = Store(spark, small_root)
    given._cache |= {"projects": store.projects, "submitted_docs": docs, "batch_log": spark.createDataFrame(
        [(b, LUNG, "create", True, "SUCCEEDED", False, None, "tester", at) for b in (2, 8, 9)], given.batch_log.schema)}
    # Batch 8 links to a case of batch 2, so it can only pass after that one.
    asked = [(1, at, "commit_dry_run", 8), (2, at.replace(day=1), "commit_dry_run", 2), (3, at, "close_dry_run", 9)]
    program, project = LUNG.split("-")
    given._cache["admin_requests"] = spark.createDataFrame(
        [(i, ts, action, program, project, "tester", json.dumps({"batch_id": b})) for i, ts, action, b in asked],
        given.admin_requests.schema)
    decided = changes.replay_dry_runs(given, str(tmp_path))
    assert {r.request_id: r.outcome for r in decided.collect()} == {1: "commit", 2: "commit", 3: "close"}
    after = current_store(spark, small_root, str(tmp_path))
    log = {r.batch_id: (r.is_dry_run, r.state, r.closed, r.committed_by) for r in after.batch_log.collect()}
    assert log == {2: (True, "SUCCEEDED", False, 10), 8: (True, "SUCCEEDED", False, 11), 9: (True, "SUCCEEDED", True, None),
                   10: (False, "SUCCEEDED", False, None), 11: (False, "SUCCEEDED", False, None)}
    assert after.graph_nodes.filter("submitter_id in ('t-1', 't-2', 't-8')").count() == 3


def test_a_crash_leaves_the_old_state(spark, tmp_path):
    folder, table = str(tmp_path), spark.range(3).toDF("node_id")
    publish(spark, folder, {"graph_nodes": table}, {"log": table})
    broken = spark.range(5).select(F.raise_error(F.lit("made to fail")).cast("long").alias("node_id"))
    with pytest.raises(Exception, match="made to fail"):
        publish(spark, folder, {"graph_nodes": spark.range(9).toDF("node_id"), "graph_edges": broken})
    assert current_store(spark, folder, folder).graph_nodes.count() == 3
    publish(spark, folder, {"graph_nodes": overlay(table, spark.range(2, 5).toDF("node_id"), "node_id")}, {"log": table})
    now = current_store(spark, folder, folder)
    assert now.graph_nodes.count() == 5 and now.table("log").count() == 6
