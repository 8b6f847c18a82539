"""Versions of entities and past states read back from them."""

from __future__ import annotations

import datetime as dt
import json

from conftest import DOC_SCHEMA

from tessera.operators import history, merge
from tessera.sources import documents


def test_past_states_are_read_back(spark, dictionary):
    day = lambda n: dt.datetime(2024, 1, n)
    nodes = spark.createDataFrame([("n1", "case", "P", "k1", None, '{"primary_site":"x"}', day(1)),
                                   ("n2", "case", "P", "k2", None, "{}", day(2))],
                                  "node_id string, label string, project_id string, submitter_id string, state string, "
                                  "props string, created_datetime timestamp")
    # Made-up updates; the second of k1 arrives with an earlier time than the first.
    sent = [(1, day(5), "k1", {"disease_type": "a"}), (2, day(4), "K1", {"disease_type": None, "primary_site": "y"}),
            (3, day(7), "k3", {"disease_type": "c"}), (4, day(8), "k3", {"disease_type": "d"})]
    docs = spark.createDataFrame([(b, "d", "json", "P", "update", False, "tester", at,
                                   json.dumps({"type": "case", "submitter_id": key} | props))
                                  for b, at, key, props in sent], DOC_SCHEMA)
    targets = merge.match_updates(documents.json_entities(docs), nodes)
    found = history.entity_history(targets, nodes, dictionary).cache()
    rows = {(r.submitter_id, r.version): (json.loads(r.props), r.valid_from, r.valid_to) for r in found.collect()}
    assert rows == {
        ("k1", 0): ({"primary_site": "x"}, day(1), day(5)),
        ("k1", 1): ({"primary_site": "x", "disease_type": "a"}, day(5), day(5)),
        ("k1", 2): ({"primary_site": "y"}, day(5), None),
        ("k2", 0): ({}, day(2), None),
        ("k3", 0): ({"disease_type": "c"}, day(7), day(8)),
        ("k3", 1): ({"disease_type": "d"}, day(8), None)}
    state = lambda n: {r.submitter_id: json.loads(r.props) for r in history.as_of(found, day(n)).collect()}
    assert state(1) == {"k1": {"primary_site": "x"}}
    assert state(5) == {"k1": {"primary_site": "y"}, "k2": {}}
    assert state(7)["k3"] == {"disease_type": "c"} and state(9)["k3"] == {"disease_type": "d"}
