"""Per-label tables written by the graph table writer."""

from __future__ import annotations

from tessera.operators import catalog
from tessera.sinks import graph_tables
from tessera.sources.tables import Store


def test_label_tables_have_the_label_table_columns(spark, small_root, tmp_path):
    s = Store(spark, small_root)
    folder = str(tmp_path / "out")
    counts = {(r.label, r.project_id): r.node_count for r in
              graph_tables.write_graph_tables(spark, s.graph_nodes, s.graph_edges, s.dictionary, folder).collect()}
    assert counts[("edges", None)] == s.graph_edges.count()
    assert sum(v for (label, _), v in counts.items() if label != "edges") == s.graph_nodes.count()
    expected = catalog.read_label_table(s.graph_nodes, s.dictionary, "sample")
    written = spark.read.parquet(f"{folder}/sample")
    assert sorted(written.columns) == sorted(expected.columns)
    assert dict(written.dtypes)["is_ffpe"] == "boolean" and dict(written.dtypes)["sample_volume"] == "double"
    a = sorted(map(tuple, written.select(*expected.columns).collect()), key=repr)
    b = sorted(map(tuple, expected.collect()), key=repr)
    assert a == b
    assert not (tmp_path / "out" / "_staging").exists()
