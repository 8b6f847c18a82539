"""The corpus pipeline as a whole, on small made-up tables with odd columns and rows."""

import os
import random

import pytest

import corpus_pipeline

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, score string, mark int, at int, sum int, crc int"


def texts():
    rng = random.Random(8)
    words = ["".join(rng.choices("abcdefgh", k=rng.randrange(2, 9))) for _ in range(400)]
    prose = lambda n: " ".join(rng.choices(words, k=n))
    leak, copied, passage = prose(12), prose(80), prose(40)
    return leak, [copied, copied + " end", prose(50) + " " + passage, prose(50) + " " + passage, prose(20) + " " + leak,
                  prose(60), "", None, "?!", "one"]


def folder_of(spark, path, rows, items):
    spark.createDataFrame(rows, COLUMNS).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return str(path)


@pytest.mark.parametrize("labelled", [True, False])
def test_stages_keep_clean_documents_and_further_columns(spark, tmp_path, labelled):
    leak, made = texts()
    rows = [(i, x, "en" if labelled else None, "s", len(x or ""), f"s{i}", i, i + 1, i + 2, i + 3) for i, x in enumerate(made)]
    folder = folder_of(spark, tmp_path, rows, [(1, leak)])
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.stored(stage(spark, docs, folder))
        assert sorted(docs.columns) == sorted(x.split()[0] for x in COLUMNS.split(", ")), name
    left = {r.doc_id: r for r in docs.collect()}
    assert sorted(left) == [0, 2, 3, 5, 9]
    assert all((r.score, r.mark, r.at, r["sum"], r.crc) == rows[i][5:] for i, r in left.items())
    assert left[5].text == made[5] and len(left[3].text) < len(made[3]) and left[3].n_chars == len(left[3].text)


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs the vocabulary files")
def test_run_codes_what_is_left(spark, tmp_path):
    leak, made = texts()
    rows = [(i, x, "en", "s", 0, "", 0, 0, 0, 0) for i, x in enumerate(made)]
    coded = corpus_pipeline.run(spark, folder_of(spark, tmp_path / "some", rows, [(1, leak)])).collect()
    assert sorted(r.doc_id for r in coded) == [0, 2, 3, 5, 9] and {r.doc_id: r.decoded for r in coded}[5] == made[5]
    assert corpus_pipeline.run(spark, folder_of(spark, tmp_path / "none", [], [])).count() == 0
