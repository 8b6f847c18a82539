"""Exported files: one per request and type, readable as submissions that change nothing."""

from __future__ import annotations

import json
from pathlib import Path

from conftest import DOC_SCHEMA
from pyspark.sql import functions as F

from tessera.operators import delimited, export, merge
from tessera.sinks import exports
from tessera.sources import documents
from tessera.sources.tables import Store

# Made-up entities, with all that needs quoting in their texts.
PROPS = {"s1": '{"sample_volume": 1.50, "is_ffpe": true, "oct_embedded": "a\\tb \\"c\\", d"}',
         "s2": '{"sample_volume": null, "oct_embedded": "two\\nlines, \\u00e9"}', "s3": "{}"}


def written(spark, small_root, tmp_path, form):
    nodes = spark.createDataFrame(
        [(i, "sample", "P-ONE", i.upper(), None, p) for i, p in PROPS.items()]
        + [(i, "case", "P-ONE", i.upper(), None, '{"consent_codes": ["x", "y"]}') for i in ("c1", "c2")],
        "node_id string, label string, project_id string, submitter_id string, state string, props string")
    edges = spark.createDataFrame([("s1", "c1", "cases"), ("s1", "c2", "cases"), ("s2", "c1", "cases"), ("s2", "gone", "cases")],
                                  "src_id string, dst_id string, link_name string")
    s = Store(spark, small_root)
    cells = export.delimited_cells(nodes, nodes, edges, s.dictionary, s.projects, s.programs)
    rows = nodes.select("node_id", "label", F.lit(7).alias("request_id"), F.lit(form).alias("format")).join(cells, "node_id")
    exports.write_files(exports.delimited_files(rows), f"{tmp_path}/{form}")
    return s, nodes, {x.name: list(x.glob("part-*")) for x in Path(f"{tmp_path}/{form}/request_id=7").iterdir()}


def test_exported_files_can_be_submitted_again(spark, small_root, tmp_path):
    for form in ("tsv", "csv"):
        s, nodes, files = written(spark, small_root, tmp_path, form)
        assert {name: len(parts) for name, parts in files.items()} == {"label=sample": 1, "label=case": 1}
        texts = {name: parts[0].read_text() for name, parts in files.items()}
        assert "1.50" in texts["label=sample"] and "cases.submitter_id" in texts["label=sample"].split("\n")[0]
        docs = spark.createDataFrame([(1, name, form, "P-ONE", "update", False, "tester", None, text)
                                      for name, text in texts.items()], DOC_SCHEMA)
        routed = delimited.route_by_type(delimited.normalize_rows(documents.parse_delimited_documents(docs)), s.dictionary)
        entities = delimited.delimited_entities(routed, s.dictionary).checkpoint()
        links = {r.id: json.loads(r.cases or "[]") for r in entities.filter("label = 'sample'").select(
            documents.field_string("id").alias("id"), F.to_json(F.col("fields")["cases"]).alias("cases")).collect()}
        assert {i: [x["id"] for x in parents] for i, parents in links.items()} == {"s1": ["c1", "c2"], "s2": ["c1"], "s3": []}
        again = merge.patched_nodes(merge.match_updates(entities, nodes), nodes, s.dictionary).collect()
        filled = lambda props: {k: v for k, v in json.loads(props).items() if v is not None}
        assert {r.node_id: filled(r.props) for r in again} == {r.node_id: filled(r.props) for r in nodes.collect()}


def test_json_lists_are_valid(spark, tmp_path):
    rows = spark.createDataFrame([(1, "b", '{"x": 2}'), (1, "a", '{"x": 1}'), (2, "c", "{}")],
                                 "request_id int, node_id string, record string")
    exports.write_files(exports.json_lists(rows), f"{tmp_path}/lists")
    read = lambda i: json.loads(next(Path(f"{tmp_path}/lists/request_id={i}/label=list").glob("part-*")).read_text())
    assert read(1) == [{"x": 1}, {"x": 2}] and read(2) == [{}]
