"""Importance resampling against a plain loop over the same made-up texts."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np

from tessera.llm import resampling

ODD = ["", None, " ", "one", "ONE two", "é" * 130, "x\x00y-Z9", "a" * 700, "漢字 " * 60, "word " * 25, "ends here"]


def made_up_texts():
    rng = random.Random(5)
    words = ["".join(rng.choice("abcdEFé9") for _ in range(rng.randrange(1, 9))) for _ in range(200)]
    return [*ODD, *(" ,".join(rng.choices(words, k=rng.randrange(1, 60))) for _ in range(150))]


def runs(text):
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)
    return len(words), [zlib.crc32(x.encode()) % 10_000 for x in [*words, *map(" ".join, zip(words, words[1:]))]]


def plain_resample(rows, target):
    found = {i: runs(text) for i, text in rows}
    s, t = (Counter(x for _, list_ in texts for x in list_) for texts in (found.values(), map(runs, target)))
    S, T, out = s.total(), t.total(), {}
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * (S + 10_000) / ((s[b] + 1) * (T + 10_000))))
    for i, (n, list_) in found.items():
        weight = sum(map(gain, list_)) // len(list_) if list_ else 0
        h = int(hashlib.sha256(f"7:{i}".encode()).hexdigest()[:8], 16)
        out[i] = [n, len(list_), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None]
    fit = sorted((i for i in out if out[i][0] >= 20), key=lambda i: (-out[i][3], i))
    for rank, i in enumerate(fit[: 25 * len(fit) // 100], 1):
        out[i][4] = rank
    return out


def test_resampling_equals_a_plain_loop(spark):
    texts = made_up_texts()
    rows = spark.createDataFrame([(i, x, i, "extra", 0) for i, x in enumerate(texts)],
                                 "doc_id long, text string, score long, rank string, n_words int").repartition(5)
    target = spark.createDataFrame([(x,) for x in texts[60:90]], "text string")
    found = resampling.resample(rows, target)
    assert set(found.columns) == {
        "doc_id", "n_words", "n_features", "weight", "score", "rank"}
    names = ["n_words", "n_features", "weight", "score", "rank"]
    assert {r.doc_id: [r[x] for x in names] for r in found.collect()} == plain_resample(enumerate(texts), texts[60:90])


def test_resampling_of_empty_tables_and_repeated_ids(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert resampling.resample(none, none).count() == 0
    rows = spark.createDataFrame([(1, "a b " * 20), (1, "a b " * 20), (None, "c " * 30), (None, None)], none.schema)
    ranks = [r["rank"] for r in resampling.resample(rows, none, percent=100).collect()]
    assert sorted(x for x in ranks if x) == [1, 2, 3]


def test_checksums_of_spans():
    data = np.frombuffer(random.Random(1).randbytes(4000), np.uint8)
    starts = np.array([0, 5, 5, 17, 90, 1000])
    ends = starts + [0, 1, 1, 30, 96, 3000]
    expected = [zlib.crc32(data[a:b].tobytes()) for a, b in zip(starts, ends)]
    assert resampling.crc32_spans(data, starts, ends).tolist() == expected
