"""Vector searches against plain loops over all pairs of small made-up rows."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.llm import hard_negatives, metric_search, vectors

SCHEMA = "vec_id long, embedding array<float>, label int, score string, rank int"


def made_up_rows(n=600, width=6):
    """Clustered vectors with copies, zeros, ragged and unusable ones among them."""
    rng = random.Random(11)
    middles = [[rng.gauss(0, 1) for _ in range(width)] for _ in range(8)]
    vector = lambda: [x + rng.gauss(0, 0.2) for x in rng.choice(middles)]
    hot, rows = vector(), []
    for i in range(n):
        rows.append((i, hot if i % 3 == 0 else vector(), rng.randrange(4), "x", 0))
    odd = [None, [], [0.0] * width, [1.0], [None] + [1.0] * (width - 1), [float("nan")] * width, [float("inf")] * width]
    rows += [(n + 50 * i, x, i % 4, "x", 0) for i, x in enumerate(odd)]
    return [*rows, (None, hot, 1, "x", 0), (n + 1, vector(), None, "x", 0)]


def usable(rows, scale):
    out = {}
    for i, x, label, *_ in rows:
        if i is not None and x is not None and all(c is not None and math.isfinite(c) for c in x):
            out[i] = [math.floor(float(np.float32(c)) * scale) for c in x], label
    return out


def dot(a, b):
    return sum(x * y for x, y in zip(a, b))


@pytest.fixture(params=[(1024, 512), (16, 4)])
def page_sizes(request, monkeypatch):
    for module in (vectors, metric_search):
        for name, size in zip(("PAGE", "BLOCK"), request.param):
            monkeypatch.setattr(module, name, size)


def test_search_equals_all_pairs(spark, page_sizes):
    rows = made_up_rows()
    known = usable(rows, 1024)
    expected = []
    for q in (i for i in known if i % 50 == 0):
        best = sorted((-dot(known[q][0], x), i) for i, (x, _) in known.items() if i != q)[:10]
        expected += [(q, rank, i, -s) for rank, (s, i) in enumerate(best, 1)]
    table = spark.createDataFrame(rows, SCHEMA).repartition(3)
    found = metric_search.search_products(table, F.col("vec_id") % 50 == 0)
    assert sorted(map(tuple, found.collect())) == sorted(expected)


def test_search_in_tiny_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert metric_search.search_products(none, F.lit(True)).count() == 0
    one = spark.createDataFrame([(0, [1.0], 0, "", 0), (0, [1.0], 0, "", 0)], SCHEMA)
    assert metric_search.search_products(one, F.lit(True)).count() == 0
    huge = spark.createDataFrame([(0, [1e30], 0, "", 0), (1, [-1e30], 0, "", 0), (2, [1e30], 0, "", 0)], SCHEMA)
    assert [r.vec_id for r in metric_search.search_products(huge, F.col("vec_id") == 0).orderBy("rank").collect()] == [2, 1]


def test_negatives_equal_all_pairs(spark, page_sizes, monkeypatch):
    for name, size in (("PAGE", vectors.PAGE), ("BLOCK", vectors.BLOCK)):
        monkeypatch.setattr(hard_negatives, name, size)
    rows = made_up_rows()
    known = {i: x for i, x in usable(rows, 256).items() if x[1] is not None}
    expected = []
    for a in (i for i in known if i % 50 == 0):
        scored = sorted((-dot(known[a][0], x), i, label) for i, (x, label) in known.items() if i != a)
        for p, positive, _ in [x for x in scored if x[2] == known[a][1]][:5]:
            hard = [(i, -s) for s, i, label in scored if label != known[a][1] and 30 * -p <= 100 * -s <= 90 * -p]
            expected += [(a, positive, rank, i, -p, s) for rank, (i, s) in enumerate(hard[:10], 1)]
    found = hard_negatives.mine_negatives(spark.createDataFrame(rows, SCHEMA).repartition(3), F.col("vec_id") % 50 == 0)
    assert len(expected) > 100 and sorted(map(tuple, found.collect())) == sorted(expected)


def test_feasible_ranges_prune_but_lose_no_row():
    rng = np.random.default_rng(2)
    rows, queries = rng.integers(-300, 300, (500, 5)), rng.integers(-300, 300, (40, 5))
    scores = queries @ rows.T
    least = np.partition(scores, -5, axis=1)[:, -5]
    directions, lengths = hard_negatives._directions(rows), hard_negatives._lengths(rows)
    found = hard_negatives.feasible(queries, least, directions, np.argsort(directions, axis=0).T, lengths.min(), lengths.max())
    assert found[scores >= least[:, None]].all() and found.mean() < 0.6


def test_negatives_in_tiny_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert hard_negatives.mine_negatives(none, F.lit(True)).count() == 0
    rows = spark.createDataFrame([(0, [1.0], 0, "", 0), (1, [1.0], 0, "", 0), (2, [0.5], 1, "", 0), (2, [0.5], 1, "", 0)], SCHEMA)
    found = hard_negatives.mine_negatives(rows, F.col("vec_id") == 0).collect()
    assert list(map(tuple, found)) == [(0, 1, 1, 2, 65536, 32768)]
