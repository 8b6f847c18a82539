"""Loads of a search index that each replace the one before."""

from __future__ import annotations

import json
from pathlib import Path

from tessera.sinks.search_index import write_search_index


def test_each_load_replaces_the_last(spark, tmp_path):
    def load(run, entries):
        rows = [(i, json.dumps({"file": source})) for i, source in entries.items()]
        documents = spark.createDataFrame(rows, "node_id string, document string")
        held = write_search_index(documents, "file", f"{tmp_path}/{run}", f"{tmp_path}/index")
        assert {r.node_id: json.loads(r.source) for r in held.collect()} == entries
        return [json.loads(x) for part in Path(f"{tmp_path}/{run}/bulk").glob("part-*") for x in part.read_text().splitlines()]

    assert len(load("one", {"a": {"n": 1.5, "t": "é\nx"}, "b": {"n": None}, "c": {}})) == 6
    changes = load("two", {"a": {"n": 1.5, "t": "é\nx"}, "b": {"n": 2}, "d": {"m": [1]}})
    assert {"delete": {"_id": "c"}} in changes and {"index": {"_id": "a"}} not in changes
    assert [x for x in changes if "n" in x or "m" in x] in ([{"n": 2}, {"m": [1]}], [{"m": [1]}, {"n": 2}])
    assert load("three", {}) and not load("four", {})
