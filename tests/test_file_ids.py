"""Index ids and url updates of submitted files, on hand-built index matches."""

from __future__ import annotations

import pytest

from tessera.operators import files

MATCH_SCHEMA = ("batch_id BIGINT, doc_name STRING, row_no INT, role STRING, is_dry_run BOOLEAN, label STRING, "
                "has_object_id BOOLEAN, object_id STRING, entity_id STRING, _match STRING, hash_did STRING, urls_text STRING")


@pytest.fixture(scope="module")
def nodes(spark):
    # Made-up nodes: the first has an object id of its own, the second is known by its node id.
    return spark.createDataFrame([("node-1", "uploaded", '{"object_id": "obj-1"}'), ("node-2", "live", "{}")],
                                 "node_id STRING, file_state STRING, props STRING")


@pytest.fixture(scope="module")
def index(spark):
    return spark.createDataFrame([("obj-1",), ("node-2",), ("hash-1",)], "did STRING")


def matched(spark, rows):
    """Matches from (role, has_object_id, object_id, entity_id, match, hash_did, urls), numbered in order."""
    return spark.createDataFrame([(1, "d", i, r[0], False, "file", *r[1:]) for i, r in enumerate(rows)], MATCH_SCHEMA)


def test_ids_and_conflicts(spark, nodes, index):
    other_id, other_record = "object id differs from the stored id", "checksum and size match another record"
    cases = [
        (("create", True, "obj-1", None, None, "hash-1", None), ("obj-1", "object_id", None)),
        (("create", True, "obj-2", None, None, "hash-1", None), ("obj-2", "object_id", other_record)),
        (("create", True, None, "own-1", None, "hash-1", None), ("hash-1", "checksum", None)),
        (("create", False, None, None, None, None, None), ("new-3", "new", None)),
        (("create", False, None, "own-2", None, "hash-1", None), ("own-2", "entity_id", other_record)),
        (("update", True, None, "node-1", "node-1", "hash-1", None), ("obj-1", "stored_id", None)),
        (("update", True, "obj-1", None, "node-1", None, None), ("obj-1", "stored_id", None)),
        (("update", True, "obj-2", None, "node-1", None, None), ("obj-1", "stored_id", other_id)),
        (("update", False, None, "node-2", "node-2", None, None), ("node-2", "stored_id", None)),
    ]
    ids = spark.createDataFrame([(1, "d", i, f"new-{i}") for i in range(len(cases))],
                                "batch_id BIGINT, doc_name STRING, row_no INT, node_id STRING")
    found = files.reconcile_file_ids(matched(spark, [x for x, _ in cases]), ids, nodes, index).collect()
    assert {r.row_no: (r.did, r.source, r.conflict) for r in found} == {i: y for i, (_, y) in enumerate(cases)}


def test_url_updates_go_to_the_record_of_the_stored_node(spark, nodes, index):
    rows = [
        ("update", True, None, None, "node-1", None, "s3://a/x, ,s3://b/y"),
        ("update", False, None, None, "node-2", None, "s3://a/x"),
        ("update", True, "obj-1", None, None, None, "s3://a/x"),
        ("update", True, None, None, "node-1", None, ""),
        ("create", True, "obj-1", None, "node-1", None, "s3://a/x"),
    ]
    found = files.update_file_records(matched(spark, rows), nodes, index).collect()
    assert {r.row_no: (r.did, r.urls, r.error_type) for r in found} == {
        0: ("obj-1", ["s3://a/x", "s3://b/y"], None), 1: ("node-2", None, "INVALID_PERMISSIONS")}
