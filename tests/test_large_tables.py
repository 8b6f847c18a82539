"""Small sets of keys leave the large tables that they are compared with in place."""

from __future__ import annotations

import pytest
from conftest import make_docs

from tessera import jobs
from tessera.functions import dictionary as dd
from tessera.functions import joins
from tessera.operators import files, validation
from tessera.plans import changes
from tessera.sinks.states import current_store, overlay
from tessera.sources.tables import Store


@pytest.fixture
def no_small_tables(spark):
    """Spark takes every table for a large one that is not marked for broadcast."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_changed_rows_replace_stored_ones_without_a_sort_of_the_table(spark, no_small_tables):
    table = spark.createDataFrame([("a", 1), ("b", 2), (None, 3)], "id string, n int")
    merged = overlay(table, spark.createDataFrame([("b", 5), ("c", 6)], "id string, n int"), "id")
    assert {tuple(r) for r in merged.collect()} == {("a", 1), (None, 3), ("b", 5), ("c", 6)}
    assert "SortMergeJoin" not in merged._jdf.queryExecution().toString()


@pytest.mark.parametrize("limit", [0, 100])
def test_matching_rows_with_few_and_with_many_keys(spark, monkeypatch, no_small_tables, limit):
    monkeypatch.setattr(joins, "HASH_ROW_LIMIT", limit)
    table = spark.createDataFrame([("a", 1), ("a", 1), ("b", 2), (None, 3)], "id string, n int")
    found = joins.matching_rows(table, spark.createDataFrame([("a",), (None,), ("x",)], "id string"))
    assert [tuple(r) for r in found.collect()] == [("a", 1), ("a", 1)]
    assert ("BroadcastHashJoin" in found._jdf.queryExecution().toString()) == (limit > 0)


def test_views_of_a_stored_dimension_need_no_shuffle(spark, dictionary):
    stored = joins.stored_dimension(dictionary)
    found = dd.labels(stored)
    assert {tuple(r) for r in found.collect()} == {tuple(r) for r in dd.labels(dictionary).collect()}
    assert "Exchange hashpartitioning" not in found._jdf.queryExecution().toString()


def test_named_nodes_are_those_with_an_id_or_key_of_an_entity(spark):
    nodes = spark.createDataFrame([(i, "P", "case", i.upper()) for i in "abcd"],
                                  "node_id string, project_id string, label string, submitter_id string")
    entities = spark.createDataFrame([("a", None, None), (None, "P", "b"), (None, "Q", "c")],
                                     "probe_id string, project_id string, probe_key string").selectExpr(
        "*", "'case' AS label", "CAST(NULL AS string) AS error")
    assert {r.node_id for r in validation.named_nodes(entities, nodes).collect()} == {"a", "b"}


def index_of(store, *records):
    """A file index of made-up records (did, md5, size) without access lists."""
    rows = [(did, md5, size, [], [], []) for did, md5, size in records]
    given = store.spark.createDataFrame(rows, "did string, md5 string, size long, urls array<string>, acl array<string>, authz array<string>")
    missing = [f for f in store.file_index.schema.fields if f.name not in given.columns]
    return given.selectExpr("*", *(f"CAST(NULL AS {f.dataType.simpleString()}) AS {f.name}" for f in missing)).select(
        store.file_index.columns)


def test_submitted_files_are_matched_with_the_records_they_can_touch(spark, small_root):
    store = Store(spark, small_root)
    index = index_of(store, ("r1", "0a", 5), ("r0", "0a", 6), ("r2", "0b", 7), ("r3", "0c", 8))
    docs = make_docs(spark, [(1, "a.json", "json", """[
        {"type": "sequencing_file", "submitter_id": "f1", "md5sum": "0a", "file_size": 5},
        {"type": "sequencing_file", "submitter_id": "f2", "file_size": 7},
        {"type": "sequencing_file", "submitter_id": "f3", "md5sum": "0d", "file_size": 8}]""")])
    _, matches, near = jobs._submitted_files(store.with_tables(submitted_docs=docs, file_index=index))
    assert {r.row_no: r.hash_did for r in matches.collect()} == {0: "r1", 1: "r2", 2: None}
    assert {r.did for r in near.file_index.collect()} == {"r0", "r1", "r2"}


def test_only_changed_records_are_merged_and_all_are_published(spark, small_root, tmp_path, monkeypatch):
    store = Store(spark, small_root)
    store = store.with_tables(file_index=index_of(store, ("r1", "0a", 5), ("r2", "0b", 7)))
    merged, merge_records = [], files.merge_records
    monkeypatch.setattr(files, "merge_records", lambda index, **rows: merged.extend(
        r.did for r in index.collect()) or merge_records(index, **rows))
    rows = spark.createDataFrame([(1, "a.json", 0, "r1", ["u"], None)],
                                 "batch_id long, doc_name string, row_no int, did string, urls array<string>, error_type string")
    changes.change_records(store, str(tmp_path), updated=rows)
    assert merged == ["r1"]
    found = current_store(spark, small_root, str(tmp_path)).file_index
    assert {r.did: (r.md5, r.urls) for r in found.collect()} == {"r1": ("0a", ["u"]), "r2": ("0b", [])}
