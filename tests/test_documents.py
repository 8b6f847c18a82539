"""Document parsing on small hand-built documents, including malformed ones."""

from __future__ import annotations

import json

from conftest import make_docs
from tessera.operators import delimited
from tessera.sources import documents


def test_bulk_envelopes_report_each_bad_part(spark):
    good = json.dumps([
        {"name": "a.json", "doc_format": "JSON", "doc": '{"type": "case"}'},
        {"name": "b.tsv", "doc_format": "tsv", "doc": "type\tsubmitter_id\ncase\tc1"},
        {"name": "c.yaml", "doc_format": "yaml", "doc": "x: 1"},
        {"name": "d.json", "doc": "{}"},
        {"name": 5, "doc_format": "csv", "doc": "type"},
        "not an object",
    ])
    docs = make_docs(spark, [(1, "bulk-1", "bulk", good), (1, "bulk-2", "BULK", '{"not": "an array"}'),
                             (2, "bulk-3", "bulk", "[]"), (2, "bulk-4", "bulk", "[{")])
    envs = documents.bulk_envelopes(documents.documents_of_format(docs, "bulk"))
    rows = {(r.doc_name, r.part_no): r for r in documents.unpack_bulk_documents(envs).collect()}
    assert set(rows) == {("bulk-1", i) for i in range(6)} | {("bulk-2", None), ("bulk-4", None)}
    assert rows[("bulk-1", 0)].doc_format == "json" and rows[("bulk-1", 0)].error is None
    assert rows[("bulk-1", 1)].error is None and rows[("bulk-1", 1)].doc.startswith("type\t")
    assert rows[("bulk-1", 2)].doc_format == "yaml" and rows[("bulk-1", 2)].error is not None
    assert rows[("bulk-1", 3)].error is not None and rows[("bulk-1", 3)].doc_format is None
    assert rows[("bulk-1", 4)].error is not None
    assert rows[("bulk-1", 5)].error is not None and rows[("bulk-1", 5)].name is None
    assert rows[("bulk-2", None)].error is not None
    embedded = documents.embedded_documents(envs).collect()
    assert sorted(r.doc_name for r in embedded) == ["bulk-1/0:a.json", "bulk-1/1:b.tsv"]
    assert {r.bulk_name for r in embedded} == {"bulk-1"}


def test_repeated_bulk_documents_count_once(spark):
    body = json.dumps([{"name": "a.json", "doc_format": "json", "doc": "[]"}])
    docs = make_docs(spark, [(1, "bulk-1", "bulk", body), (1, "bulk-1", "bulk", body)])
    envs = documents.bulk_envelopes(documents.documents_of_format(docs, "bulk"))
    assert documents.unpack_bulk_documents(envs).count() == 1


def test_json_documents_split_and_reject(spark):
    docs = make_docs(spark, [
        (1, "obj.json", "json", '{"type": "case", "*submitter_id": "c1"}'),
        (1, "arr.json", "JSON", '[{"type": "case", "submitter_id": "c2"}, 7]'),
        (1, "bad.json", "json", '{"type": '),
        (1, "dup.json", "json", '{"type": "case", "type": "sample"}'),
        (1, "scalar.json", "json", '"case"'),
        (1, "empty.json", "json", "[]"),
    ])
    ents = documents.json_entities(documents.documents_of_format(docs, "json"))
    rows = documents.parse_json_documents(ents).collect()
    by_doc = {}
    for r in rows:
        by_doc.setdefault(r.doc_name, []).append(r)
    assert [r.label for r in by_doc["obj.json"]] == ["case"]
    assert sorted((r.row_no, r.label) for r in by_doc["arr.json"]) == [(0, "case"), (1, None)]
    for name in ("bad.json", "dup.json", "scalar.json"):
        assert len(by_doc[name]) == 1 and by_doc[name][0].error is not None and by_doc[name][0].row_no is None
    assert "empty.json" not in by_doc
    fields = {r.doc_name: r.fields for r in ents.filter("doc_name = 'obj.json'").collect()}
    assert "submitter_id" in fields["obj.json"]


def test_delimited_rows_keep_short_rows_absent(spark):
    # Trailing white space of the whole body is ignored, so the empty cells of
    # row 4 are kept only because row 5 follows.
    tsv = 'type\t*submitter_id\tnotes\tcases.submitter_id\ncase\t c1 \t"a\ttab"\tx\ncase\tc2\n\ncase\tnull\t\t\ncase\tc5'
    csv_text = 'type,submitter_id,notes\r\nsample,"s,1","say ""hi"""\r\n'
    docs = make_docs(spark, [(1, "d.tsv", "TSV", tsv), (1, "d.csv", "csv", csv_text)])
    rows = documents.parse_delimited_documents(documents.documents_of_format(docs, "tsv", "csv"))
    got = {(r.doc_name, r.row_no): r.cells for r in rows.collect()}
    assert got[("d.tsv", 1)]["notes"] == "a\ttab"
    assert set(got[("d.tsv", 2)]) == {"type", "*submitter_id"}
    assert ("d.tsv", 3) not in got and ("d.tsv", 4) in got
    assert got[("d.csv", 1)] == {"type": "sample", "submitter_id": "s,1", "notes": 'say "hi"'}
    norm = {(r.doc_name, r.row_no): r.fields for r in delimited.normalize_rows(rows).collect()}
    assert norm[("d.tsv", 1)]["submitter_id"] == "c1"
    assert norm[("d.tsv", 4)]["submitter_id"] is None and norm[("d.tsv", 4)]["notes"] is None
    assert "notes" not in norm[("d.tsv", 2)]


def test_filters_on_entities_do_not_repeat_the_parse(spark):
    docs = make_docs(spark, [(1, "a", "json", '[{"*type": "case", "submitter_id": "c1"}, 5]'), (1, "b", "json", "[{"),
                             (1, "c", "json", "[]"), (1, "d", "json", "7")])
    found = documents.json_entities(docs)
    assert {(r.doc_name, r.row_no, r.label, r.is_object, r.error) for r in found.collect()} == {
        ("a", 0, "case", True, None), ("a", 1, None, False, None), ("b", None, None, None, "document is not valid JSON"),
        ("d", None, None, None, "document root is neither an object nor an array")}
    parses = lambda df: df._jdf.queryExecution().optimizedPlan().toString().count("end-of-document")
    assert parses(found.filter("error IS NULL AND label IS NOT NULL AND is_object")) == parses(found)
