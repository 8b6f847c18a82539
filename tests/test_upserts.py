"""Update batches against a one-by-one replay, and the rules for keys, ids and projects."""

from __future__ import annotations

import json
import random

from conftest import make_docs
from pyspark.sql import functions as F

from tessera.operators import merge
from tessera.sources import documents

NODES = "node_id string, label string, project_id string, submitter_id string, state string, props string"


def updates(spark, batches):
    """Made-up update batches: one JSON document for each list of entities."""
    docs = make_docs(spark, [(i, "a.json", "json", json.dumps(x)) for i, x in enumerate(batches)])
    return documents.json_entities(docs.withColumn("role", F.lit("update")))


def applied(spark, entities, nodes, dictionary):
    targets = merge.match_updates(entities, nodes).checkpoint()
    good = targets.filter("target_id is not null")
    return targets, merge.patched_nodes(good, nodes, dictionary), merge.change_snapshots(good, nodes, dictionary)


def test_updates_leave_other_projects_alone_and_clear_keys(spark, dictionary):
    nodes = spark.createDataFrame([("n1", "case", "P-ONE", "c1", None, '{"a": 1}'), ("n2", "case", "P-TWO", "c2", None, "{}")],
                                  NODES)
    entities = updates(spark, [[{"type": "case", "submitter_id": "c1", "disease_type": None},
                                {"type": "case", "id": "n2", "submitter_id": "c9", "disease_type": "x"}]])
    targets, rows, _ = applied(spark, entities, nodes, dictionary)
    assert {r.row_no: r.error_type for r in targets.collect()} == {0: None, 1: "INVALID_PERMISSIONS"}
    rows = rows.collect()
    assert [(r.node_id, r.project_id, r.state, r.props) for r in rows] == [("n1", "P-ONE", "validated", '{"a":1}')]


def replay(stored, batches):
    """The plain loop: one entity after another on dictionaries of nodes by id."""
    nodes = {i: [label, project, sid, json.loads(props)] for i, label, project, sid, _, props in stored}
    refused, steps = {}, {}
    for b, batch in enumerate(batches):
        for row, e in enumerate(batch):
            key = ("P-ONE", e["type"], e["submitter_id"].lower())
            owner = next((i for i, (label, project, sid, _) in nodes.items() if (project, label, sid.lower()) == key), None)
            given = e.get("id")
            if given in nodes and nodes[given][0] != e["type"]:
                refused[b, row] = "NOT_UNIQUE"
            elif given in nodes and nodes[given][1] != "P-ONE":
                refused[b, row] = "INVALID_PERMISSIONS"
            elif given and (owner and given != owner or not owner and given in nodes):
                refused[b, row] = "NOT_UNIQUE"
            else:
                owner = owner or given or "new " + "/".join(key)
                node = nodes.setdefault(owner, [e["type"], "P-ONE", e["submitter_id"], {}])
                before = dict(node[3])
                node[3] |= {k: v for k, v in e.items() if k not in ("type", "id", "submitter_id")}
                written = [k for k in e if node[3].get(k, 0) is None]
                node[3] = {k: v for k, v in node[3].items() if k not in written}
                steps[b, row] = before, dict(node[3])
    return {(x[0], x[1], x[2].lower()): x[3] for x in nodes.values()}, refused, steps


def test_updates_equal_a_replay(spark, dictionary):
    rng = random.Random(4)
    stored = [("n1", "case", "P-ONE", "K1", None, '{"disease_type": null, "primary_site": "x"}'),
              ("n2", "case", "P-TWO", "k2", None, "{}"), ("n3", "sample", "P-ONE", "k3", "submitted", '{"sample_type": "y"}')]
    for _ in range(3):
        batches = [[{"type": "case", "submitter_id": rng.choice(["k1", "k2", "K2", "k4", "k5", "k6"])}
                    | ({"id": rng.choice(["n1", "n2", "n3", "i4", "i5", "i6"])} if rng.random() < 0.5 else {})
                    | {k: rng.choice([None, "a", "b"]) for k in ("disease_type", "primary_site") if rng.random() < 0.6}
                    for _ in range(6)] for _ in range(4)]
        nodes, refused, steps = replay(stored, batches)
        targets, rows, changes = applied(spark, updates(spark, batches), spark.createDataFrame(stored, NODES), dictionary)
        assert {(r.batch_id, r.row_no): r.error_type for r in targets.collect() if r.error_type} == refused
        found = {(r.label, r.project_id, r.submitter_id.lower()): json.loads(r.props) for r in rows.collect()}
        assert all(found[k] == nodes[k] for k in found)
        assert {k for k in nodes if k not in found} <= {("case", "P-TWO", "k2"), ("sample", "P-ONE", "k3"), ("case", "P-ONE", "k1")}
        seen = {(r.batch_id, r.row_no): (json.loads(r.old_props or "{}"), json.loads(r.new_props)) for r in changes.collect()}
        assert seen == steps
