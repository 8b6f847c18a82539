"""Name suggestions against a plain dynamic-programming edit distance."""

from __future__ import annotations

from tessera.operators import validation
from tessera.sources.tables import Store


def _edit_distance(a: str, b: str) -> int:
    prev = list(range(len(b) + 1))
    for i, ca in enumerate(a, 1):
        cur = [i]
        for j, cb in enumerate(b, 1):
            cur.append(min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (ca != cb)))
        prev = cur
    return prev[-1]


def test_suggestions_match_brute_force(spark, small_root):
    dictionary = Store(spark, small_root).dictionary
    unknown = spark.createDataFrame(
        [("case", "disease_typ"), ("case", "Disease_Type"), ("case", "zzzz"), ("case", "disease_typ"),
         ("sample", "smaple_type"), ("sample", "sample_typé"), ("aliquot", "submiter_id"), ("nolabel", "x")],
        "label STRING, name STRING")
    got = {(r.label, r.name): (r.suggestion, r.score)
           for r in validation.suggest_names(unknown, dictionary).collect()}
    cands = {}
    for r in dictionary.filter("kind in ('property', 'link')").select("label", "name").distinct().collect():
        cands.setdefault(r.label, set()).add(r.name)
    assert len(got) == 7
    for (label, name), (suggestion, score) in got.items():
        if label not in cands:
            assert suggestion is None and score is None
            continue
        scored = sorted(((-100.0 * (1 - _edit_distance(name, c) / max(len(name), len(c))), c)
                         for c in cands[label]))
        best, best_name = -scored[0][0], scored[0][1]
        assert abs(score - round(best, 2)) < 1e-9
        assert suggestion == (best_name if best > 70 else None)
    assert got[("aliquot", "submiter_id")][0] == "submitter_id"
