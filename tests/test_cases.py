"""Case documents, the case table and search index files on a small made-up graph."""

from __future__ import annotations

import json

import pytest

from tessera.plans import cases
from tessera.sinks import search_index

# (id, label, project, marked for deletion, properties); made up for the test.
NODES = [
    ("c1", "case", "P", None, {"disease_type": "Glioma", "primary_site": None}),
    ("c2", "case", "P", None, {}), ("c3", "case", "P", True, {}),
    ("d1", "diagnosis", "P", None, {"age_at_diagnosis": None, "vital_status": "Dead"}),
    ("d2", "diagnosis", "P", None, {"age_at_diagnosis": 9, "vital_status": "Alive", "tumor_stage": 3}),
    ("s1", "sample", "P", None, {"note": "é\n\"x\"", "volume": 1.50}), ("s2", "sample", "P", True, {}),
    ("s3", "sample", "OTHER", None, {}),
    ("f1", "file", "P", None, {"file_size": 5, "experimental_strategy": "WGS"}),
    ("f2", "file", "P", None, {"file_size": "7"}), ("q1", "flag", "P", None, {}),
]
EDGES = [("d1", "c1", "cases"), ("d2", "c1", "cases"), ("s1", "c1", "cases"), ("s2", "c1", "cases"),
         ("s3", "c1", "cases"), ("f1", "s1", "samples"), ("f1", "s1", "samples"), ("f2", "s2", "samples"),
         ("q1", "s1", "samples"), ("f9", "s1", "samples")]
LINKS = [("diagnosis", "clinical", "cases", "case"), ("sample", "biospecimen", "cases", "case"),
         ("file", "data_file", "samples", "sample"), ("flag", "internal", "samples", "sample")]


@pytest.fixture(scope="module")
def graph(spark):
    nodes = spark.createDataFrame([(i, label, p, f"key-{i}", gone, json.dumps(props)) for i, label, p, gone, props
                                   in NODES], "node_id string, label string, project_id string, submitter_id string, "
                                  "to_delete boolean, props string")
    edges = spark.createDataFrame(EDGES, "src_id string, dst_id string, link_name string")
    dictionary = spark.createDataFrame([(*row[:2], "link", *row[2:]) for row in LINKS] * 2,
                                       "label string, category string, kind string, name string, target_label string")
    return nodes, edges, dictionary


def expected(node_id, **children):
    label, props = next((x[1], x[4]) for x in NODES if x[0] == node_id)
    return {"type": label, "id": node_id, "submitter_id": f"key-{node_id}", "props": props, **children}


def test_case_documents_hold_everything_below(spark, graph, tmp_path):
    written = search_index.write_documents(cases.build_case_documents(*graph), str(tmp_path / "cases"))
    found = {r.node_id: json.loads(r.document) for r in written.collect()}
    assert found == {"c1": expected("c1", diagnosis=[expected("d1"), expected("d2")],
                                    sample=[expected("s1", file=[expected("f1")])]), "c2": expected("c2")}


def test_case_table_counts_live_nodes_of_the_project(graph):
    first, second = cases.case_table(*graph).orderBy("node_id").collect()
    assert (first.disease_type, first.vital_status, first.tumor_stage, first.age_at_diagnosis) == ("Glioma", "Alive", None, 9)
    assert (first.sample_count, first.file_count, first.file_bytes, first.strategies) == (1, 1, 5, ["WGS"])
    assert (second.sample_count, second.file_count, second.file_bytes, second.strategies) == (0, 0, 0, [])


def test_search_index_files_have_an_action_and_a_source_per_entry(spark, tmp_path):
    source = {"case": None, "sample": [{"n": 1.5, "t": "é\n"}]}
    docs = spark.createDataFrame([("a", json.dumps({"file": source}, indent=1))], "node_id string, document string")
    entries = search_index.write_search_index(docs, "file", str(tmp_path / "index"), str(tmp_path / "held")).collect()
    assert [(r.node_id, json.loads(r.source)) for r in entries] == [("a", source)]
    lines = [r.value for r in spark.read.text(str(tmp_path / "index" / "bulk")).collect()]
    assert [json.loads(x) for x in lines] == [{"index": {"_id": "a"}}, source]
