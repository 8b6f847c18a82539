"""Corpus operators against brute force, on small made-up texts with odd rows among them."""

import hashlib
import os
import random
import re
from array import array

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F

import corpus_pipeline
from tessera.llm import decontaminate, fingerprints, language, licenses, ngram_join, quality, sentencepiece_codec
from tessera.llm import sharding, suffix_dedup, url_filter

ODD = ["", None, " ", "é" * 130, "a" * 700, "…", "x\x00y", "one two", "ONE TWO", "漢字 " * 60]


@pytest.fixture(scope="module")
def texts():
    """Random prose with copies, near-copies and shared passages."""
    rng = random.Random(3)
    words = ["".join(rng.choice("abcdeé") for _ in range(rng.randrange(1, 8))) for _ in range(300)]
    prose = lambda n: " ".join(rng.choice(words) for _ in range(n))
    base, passage = prose(120), prose(40)
    out = [*ODD, base, base]
    for _ in range(25):
        changed = base.split()
        for _ in range(rng.randrange(1, 9)):
            changed[rng.randrange(len(changed))] = rng.choice(words)
        out += [" ".join(changed), f"{prose(30)}. {passage} {prose(20)}", prose(50)]
    return out


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, x, "extra") for i, x in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, score string").repartition(3)


def test_repeats_are_those_of_a_plain_scan(docs, texts):
    for together in (suffix_dedup.TOGETHER, 1):
        kept = {r.doc_id: bytes(r.kept) for r in suffix_dedup.remove_repeats(docs, together=together).collect()}
        seen = set()
        for i, text in enumerate(texts):
            data = (text or "").encode()
            gone = bytearray(len(data))
            for p in range(len(data) - 99):
                if data[p : p + 100] in seen:
                    gone[p : p + 100] = b"\1" * 100
                seen.add(data[p : p + 100])
            assert kept[i] == bytes(c for c, g in zip(data, gone) if not g)
    whole = suffix_dedup.remove_repeats(docs, whole_characters=True).collect()
    assert all(bytes(r.kept).decode() is not None for r in whole)


def test_suffixes_are_sorted_by_their_bytes():
    rng = random.Random(5)
    passage = bytes(rng.choices(range(256), k=160))
    pieces = [b"ab" * 90, passage, b"x" * 130, passage[:140] + b"?" * 9, b"ab" * 70 + b"c", passage[20:], b"\0" * 101]
    data = np.frombuffer(b"".join(pieces), np.uint8)
    ranks, reach = suffix_dedup.cover_ranks(data), suffix_dedup.RANKED
    sample = [i for i in range(len(data) - reach + 1) if i % 7 in (1, 2, 4)]
    parts = {i: data[i : i + reach].tobytes() for i in sample}
    places = {x: i for i, x in enumerate(sorted(set(parts.values())))}
    assert [ranks[i] for i in sample] == [places[parts[i]] for i in sample]
    table = np.array([(i, 0, 0, len(x)) for i, x in enumerate(pieces)], suffix_dedup.PIECE)
    seen, gone = set(), set()
    for i, piece in enumerate(pieces):
        for p in range(len(piece) - 99):
            if piece[p : p + 100] in seen:
                gone |= {(i, x) for x in range(p, p + 100)}
            seen.add(piece[p : p + 100])
    for size in (1, 50, suffix_dedup.BLOCK):
        spans = suffix_dedup.repeats(table, data, size)
        assert {(x["doc"], i) for x in spans for i in range(x["start"], x["end"])} == gone


def test_rows_alike_in_id_and_text_count_as_one(spark, texts):
    own, shared, loose = ("".join(random.Random(i).choices("abcdefgh ", k=400)) for i in range(3))
    rows = [(1, own), (1, own), (2, own[:150] + shared + shared), (2, own[:150] + shared + shared),
            (None, loose), (None, loose), (None, loose[:200] + shared[:200]), (None, loose[:200] + shared[:200])]
    rows = spark.createDataFrame(rows, "doc_id long, text string")
    for parts in (1, 8):
        for together in (suffix_dedup.TOGETHER, 1):
            left = suffix_dedup.remove_repeats(rows.repartition(parts), together=together).collect()
            kept = sorted((r.doc_id or 9, bytes(r.kept).decode()) for r in left)
            assert kept[:4] == [(1, own)] * 2 + [(2, shared)] * 2
            assert kept[4::2] == kept[5::2] and sum(len(x) for _, x in kept[4::2]) == 400
    once = corpus_pipeline.cut_repeats(spark, corpus_pipeline.keep_one_copy(spark, rows, ""), "").collect()
    assert sorted((r.doc_id or 9, r.text) for r in once) == sorted({(a, b) for a, b in kept if b})


def test_near_copies_are_those_of_all_pairs(docs, texts):
    sets = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets.append({tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set())
    group = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if sets[i] and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j]):
                a, b = sorted((group[i], group[j]))
                group = [a if g == b else g for g in group]
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_join.group_near_copies(docs).collect()}
    assert found == {i: (len(s), g) for i, (s, g) in enumerate(zip(sets, group))}


def test_near_copies_meet_where_frequent_shingles_are_dealt_to_several_tasks(spark, monkeypatch):
    common = "these ten words stand at the top of every text"
    texts = [f"{common} {' '.join(f'w{i // 3}x{k}' for k in range(20))} end{i}" for i in range(60)]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(2)
    for together in (1, 7, 60):
        monkeypatch.setattr(ngram_join, "TOGETHER", together)
        found = ngram_join.group_near_copies(rows).collect()
        assert {r.doc_id: r.component_id for r in found} == {i: i - i % 3 for i in range(60)}


def test_texts_without_id_link_near_copies(spark):
    one = [f"word{i}" for i in range(100)]
    changed = lambda *at: " ".join("other" + x if i in at else x for i, x in enumerate(one))
    rows = [(1, changed()), (None, changed(20, 40)), (None, changed(20, 40)), (2, changed(20, 40, 60, 80))]
    found = ngram_join.group_near_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert [r.component_id for r in found] == [1] * 4


def test_leaks_are_the_windows_of_the_items(spark, docs, texts):
    items = [("a", texts[13][20:300]), ("b", "one TWO"), ("c", None), ("d", "..."), ("e", texts[14])]
    found = decontaminate.find_leaks(docs, spark.createDataFrame(items, "item_id string, text string")).collect()
    rule = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
    for row in found:
        words, hit, names = re.findall(rule, (texts[row.doc_id] or "").lower()), set(), set()
        for name, text in items:
            item = re.findall(rule, (text or "").lower())
            n = min(10, len(item))
            windows = {tuple(item[k : k + n]) for k in range(len(item) - n + 1)} if n else set()
            for k in range(len(words) - n + 1):
                if tuple(words[k : k + n]) in windows:
                    hit |= set(range(k, k + n))
                    names.add(name)
        assert (row.n_words, row["items"]) == (len(words), sorted(names))
        assert {p for h in row.hits for p in range(h.at, h.at + h.length)} == hit


def test_ids_and_texts_are_those_of_the_library(docs, texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], sentencepiece_codec.MODEL)
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    for row in sentencepiece_codec.encode_texts(docs, path).collect():
        ids = model.encode(texts[row.doc_id] or "", add_bos=True, add_eos=True)
        assert list(array("I", bytes(row.ids))) == ids and row.decoded == model.decode(ids)


def test_fingerprints_follow_the_order_of_ids(docs, texts):
    rows = {r.doc_id: r for r in fingerprints.fingerprint_documents(docs).collect()}
    for i, text in enumerate(texts):
        text, after = text or "", texts[i - 1] or ""
        k = len(text) // 3
        assert rows[i].edited_sha256 == hashlib.sha256((text[: len(text) - k] + after[:k]).encode()).hexdigest()
    assert rows[10].fingerprint == rows[11].fingerprint and rows[11].near_next == 1


def test_shards_are_gapless_and_even(spark, docs):
    rows = sharding.shard_documents(docs, 4).toPandas()
    sizes = rows.groupby("shard")["size"].sum()
    assert len(rows) == docs.count() and sizes.max() < 1.05 * sizes.min()
    assert all(sorted(x) == list(range(len(x))) for _, x in rows.groupby("shard")["slot"])


def test_languages_and_texts_without_letters(spark):
    made = [(i, x, tongue) for i, (x, tongue) in enumerate(
        [("the cat and the dog were here with them", "en"), ("der Hund und die Katze waren nicht hier", "de")] * 9)]
    filters = language.learn_languages(spark.createDataFrame(made, "doc_id long, text string, lang string"))
    rows = spark.createDataFrame([(1, "the dog and them"), (2, "und die Katze"), (3, "12!"), (4, None)],
                                 "doc_id long, text string")
    found = {r.doc_id: r.lang_pred for r in language.identify_languages(rows, filters).collect()}
    assert found == {1: "en", 2: "de", 3: "und", 4: "und"}


def test_texts_stay_where_no_language_is_known(spark):
    rows = [(1, "the dog and them", None), (2, "12!", None), (3, None, None), (4, "漢字", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert {r.doc_id for r in corpus_pipeline.keep_identified(spark, docs, "").collect()} == {1, 4}


def test_quality_of_texts_that_were_not_learned(spark):
    rng = random.Random(1)
    make = lambda good: " ".join(rng.choice(["red", "blue", "green"]) + ("" if good else "$$$") for _ in range(30))
    rows = [(i, make(i % 3 > 0), int(i % 3 > 0)) for i in range(600)]
    table = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    model = quality.learn_quality(table.where("doc_id < 400"), table.where("doc_id < 400"))
    scored = quality.score_quality(table.where("doc_id >= 400"), model).collect()
    assert sum((r.score >= quality.THRESHOLD) == bool(r.quality) for r in scored) > 0.97 * len(scored)


def test_licences_by_rule_order(spark):
    rows = [(1, "Some text.\nReleased under the MIT License."), (2, None), (3, "No licence here."),
            (4, "Licensed under the Apache License, Version 2.0. Released under the MIT License.")]
    found = licenses.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.licenses for r in found} == {1: ["MIT"], 2: [], 3: [], 4: ["Apache-2.0", "MIT"]}


def test_licence_tags_and_titles(spark):
    cases = [("# SPDX-License-Identifier: Apache-2.0\nimport os", "Apache-2.0"),
             ("// SPDX-License-Identifier: GPL-2.0-only", "GPL-2.0"),
             ("/* SPDX-License-Identifier: GPL-3.0-or-later */", "GPL-3.0-or-later"),
             ("This work is licensed under a Creative Commons Attribution 4.0 International License.", "CC-BY-4.0"),
             ("Licensed under the Creative Commons Attribution-ShareAlike 4.0 International License.", "CC-BY-SA-4.0"),
             (BSD, "BSD-3-Clause")]
    rows = spark.createDataFrame([(i, text) for i, (text, _) in enumerate(cases)], "doc_id long, text string")
    assert {r.doc_id: r.licenses for r in licenses.scan_licenses(rows).collect()} == {
        i: [name] for i, (_, name) in enumerate(cases)}


def test_groups_are_cut_only_where_no_shard_has_room(spark):
    texts = ["half" * 200] * 60 + ["most" * 200] * 500 + [f"{i} single text" * 40 for i in range(800)]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = sharding.shard_documents(rows, 4).toPandas()
    found["text"] = [texts[i] for i in found.doc_id]
    spread = found.groupby("text")["shard"].nunique()
    assert spread["most" * 200] > 1 and spread.drop("most" * 200).max() == 1
    sizes = found.groupby("shard")["size"].sum()
    assert sizes.max() - sizes.min() < 0.02 * sizes.mean()


MIT = """MIT License

Copyright (c) 2020 Some Holder

Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT."""
BSD = """Copyright 2020 Some Holder

Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following
   disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
   disclaimer in the documentation and/or other materials provided with the distribution.
3. Neither the name of Holder Inc. nor the names of its contributors may be used to endorse or promote products derived
   from this software without specific prior written permission."""
APACHE = """Copyright 2020 Some Holder

Licensed under the Apache License, Version 2.0 (the "License");
you may not use this file except in compliance with the License."""
GPL = """Tool is free software: you can redistribute it and/or modify it under the terms of the GNU %sGeneral Public
License as published by the Free Software Foundation, either version %s of the License, or (at your option) any later
version."""
ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted, provided that the above copyright notice and this permission notice appear in all copies."""
MPL = """This Source Code Form is subject to the terms of the Mozilla Public
License, v. 2.0."""


def test_full_licences_wrapped_and_on_one_line(spark):
    cases = [(MIT, "MIT"), (BSD, "BSD-3-Clause"), (APACHE, "Apache-2.0"), (ISC, "ISC"), (MPL, "MPL-2.0"),
             (GPL % ("", "3"), "GPL-3.0-or-later"), (GPL % ("", "2"), "GPL-2.0-or-later"),
             (GPL % ("Lesser ", "2.1"), "LGPL-2.1-or-later"), (GPL % ("Affero ", "3"), "AGPL-3.0-or-later"),
             ("Licensed under the GNU General Public License, version 2 or any later version.", "GPL-2.0-or-later")]
    forms = [lambda x: x, lambda x: " ".join(x.split()), lambda x: " * " + x.replace("\n", "\n * ")]
    rows = [(10 * i + k, form(text)) for i, (text, _) in enumerate(cases) for k, form in enumerate(forms)]
    rows.append((999, GPL % ("", "3") + "\n\nPart\nReleased under the MIT License\n\nData\nLicensed under CC BY 4.0"))
    found = {r.doc_id: r for r in licenses.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert {i: r.license for i, r in found.items() if i < 999} == {i: cases[i // 10][1] for i, _ in rows[:-1]}
    assert found[999].sentence_ids == ["gpl-3-later", "mit-notice", "cc-by-4-notice"]
    assert found[0].sentence_ids == found[1].sentence_ids == ["mit-grant", "keep-notice", "no-warranty"]


def test_aliases_take_over_decisions_and_allowing_comes_first(spark):
    link = '<link rel="canonical" href="%s">'
    pages = spark.createDataFrame([
        (1, "http://a.org/x", link % "http://b.example.com/en/1"), (2, "http://c.org/y", link % "http://a.org/x"),
        (3, None, None), (4, "http://d.org/", link % "http://www.example.com/en/2"),
        (5, "http://d.org/", link % "http://b.net/es/")], "page_id long, url string, html string")
    found = url_filter.judge_urls(pages, url_filter.page_links(pages)).collect()
    assert {r.page_id: r.verdict for r in found} == {1: "block", 2: "block", 3: "allow", 4: "allow", 5: "allow"}


def test_aliases_are_whole_addresses(spark):
    link = '<link rel="canonical" href="%s">'
    refresh = '<meta http-equiv="refresh" content="0; url=%s">'
    pages = spark.createDataFrame([
        (1, "http://a.org/index.php?id=1#top", link % "http://b.net/es/1"), (2, "http://a.org/index.php?id=2", None),
        (3, "http://c.org/d/e/old.html", refresh % "next.html"), (4, "http://c.org/d/e/next.html", link % "../up?x=1"),
        (5, "http://c.org/d/up?x=1", link % "//b.net/fr/"), (6, "http://c.org/d/up", link % "mailto:someone"),
        (7, "http://c.org", link % "?x=2"), (8, "http://c.org/?x=2", link % "http://b.net/es/2"),
        (9, "http://e.org/?a=1&b=2", link % "http://b.net/es/3"), (10, "http://e.org/", link % "/?a=1&amp;b=2"),
    ], "page_id long, url string, html string")
    found = url_filter.judge_urls(pages, url_filter.page_links(pages)).collect()
    assert {r.page_id for r in found if r.verdict == "block"} == {1, 3, 4, 5, 7, 8, 9, 10}


def test_empty_tables_give_empty_results(docs):
    none = docs.where(F.lit(False))
    for work in (suffix_dedup.remove_repeats, ngram_join.group_near_copies, fingerprints.fingerprint_documents,
                 sharding.shard_documents, licenses.scan_licenses):
        assert work(none).count() == 0


def test_parity_sketches_differ_in_no_more_than_the_sets():
    rng = np.random.default_rng(5)
    for n in (0, 3, 200, 5000):
        shared, own = rng.integers(0, 2**63, n).astype(np.uint64), rng.integers(0, 2**63, n // 5 + 1).astype(np.uint64)
        grams, owners = np.concatenate([shared, shared, own]), np.repeat([0, 1], [n, n + len(own)])
        data, places = ngram_join.parity_sketches(grams, owners, np.array([512, 2048]))
        one, other = (data[a:b].view(np.uint64) for a, b in zip(places, places[1:]))
        assert np.bitwise_count(one ^ np.bitwise_xor.reduce(other.reshape(-1, 8))).sum() <= len(own)
