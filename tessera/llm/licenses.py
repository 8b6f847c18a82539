"""Finding licence notices by their sentences.

Every sentence of a text is normalised and looked up among the known licence sentences. What is
left of the text is a short sequence of sentence identifiers, in which the rules are looked for in
their order: the first rule that fits names the licence. Each sentence counts for one licence only.
All of it is column expressions.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.sources.tables import read_table

#: Identifiers of known licence sentences: words in lower case, single spaces, no punctuation.
SENTENCES = {
    "permission is hereby granted free of charge to any person obtaining a copy of this software and associated"
    " documentation files the software to deal in the software without restriction": "mit-grant",
    "permission is hereby granted free of charge to any person obtaining a copy of this software and associated"
    " documentation files the software to deal in the software without restriction including without limitation the"
    " rights to use copy modify merge publish distribute sublicense and or sell copies of the software and to permit"
    " persons to whom the software is furnished to do so subject to the following conditions": "mit-grant",
    "the above copyright notice and this permission notice shall be included in all copies or substantial portions"
    " of the software": "keep-notice",
    "the above copyright notice and this permission notice including the next paragraph shall be included in all"
    " copies or substantial portions of the software": "keep-notice",
    "the software is provided as is without warranty of any kind express or implied": "no-warranty",
    "the software is provided as is without warranty of any kind express or implied including but not limited to the"
    " warranties of merchantability fitness for a particular purpose and noninfringement": "no-warranty",
    "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby"
    " granted provided that the above copyright notice and this permission notice appear in all copies": "isc-grant",
    "permission to use copy modify and distribute this software for any purpose with or without fee is hereby"
    " granted provided that the above copyright notice and this permission notice appear in all copies": "isc-grant",
    "licensed under the apache license version 2 0 the license": "apache-2-notice",
    "you may not use this file except in compliance with the license": "apache-terms",
    "license shall mean the terms and conditions for use reproduction and distribution as defined by sections 1"
    " through 9 of this document": "apache-2-text",
    "licensed under cc by 4 0": "cc-by-4-notice",
    "licensed under cc by sa 4 0": "cc-by-sa-4-notice",
    "licensed under cc by nc 4 0": "cc-by-nc-4-notice",
    "redistribution and use in source and binary forms with or without modification are permitted provided that the"
    " following conditions are met": "bsd-grant",
    "redistributions of source code must retain the above copyright notice this list of conditions and the following"
    " disclaimer": "bsd-keep-source",
    "redistributions in binary form must reproduce the above copyright notice this list of conditions and the"
    " following disclaimer in the documentation and or other materials provided with the distribution":
        "bsd-keep-binary",
    "nor the names of its contributors may be used to endorse or promote products derived from this software without"
    " specific prior written permission": "bsd-no-endorsement",
    "this source code form is subject to the terms of the mozilla public license v": "mpl-2-terms",
    "this source code form is subject to the terms of the mozilla public license version 2 0": "mpl-2-terms",
    "this general public license applies to most of the free software foundation s software and to any other program"
    " whose authors commit to using it": "gpl-2-text",
    "the gnu general public license is a free copyleft license for software and other kinds of works": "gpl-3-text",
    "the gnu affero general public license is a free copyleft license for software and other kinds of works"
    " specifically designed to ensure cooperation with the community in the case of network server software":
        "agpl-3-text",
    "this license the lesser general public license applies to some specially designated software packages typically"
    " libraries of the free software foundation and other authors who decide to use it": "lgpl-2.1-text",
    "this version of the gnu lesser general public license incorporates the terms and conditions of version 3 of the"
    " gnu general public license supplemented by the additional permissions listed below": "lgpl-3-text",
}
#: The GNU licences: identifier, name and version.
GNU = [("agpl-3", "affero general", "3"), ("gpl-3", "general", "3"), ("gpl-2", "general", "2"),
       ("lgpl-3", "lesser general", "3"), ("lgpl-2.1", "lesser general", "2 1")]
#: Names by which one-line notices call a licence.
NAMES = {"mit license": "mit-notice", "isc license": "isc-notice", "apache license version 2 0": "apache-2-notice",
         "apache license 2 0": "apache-2-notice", "mozilla public license version 2 0": "mpl-2-notice",
         "mozilla public license 2 0": "mpl-2-notice"}
for _id, _terms in (("by", ""), ("by-sa", "sharealike "), ("by-nc", "noncommercial ")):
    for _port in ("international license", "international", "license"):
        NAMES[f"creative commons attribution {_terms}4 0 {_port}"] = f"cc-{_id}-4-notice"
for _id, _name, _version in GNU:
    _terms = f"is free software you can redistribute it and or modify it under the terms of the gnu {_name} public license"
    _by = "as published by the free software foundation"
    SENTENCES[f"{_terms} {_by} either version {_version} of the license or at your option any later version"] = f"{_id}-later"
    SENTENCES[f"{_terms} {_by} version {_version} of the license"] = f"{_id}-notice"
    SENTENCES[f"{_terms} version {_version} {_by}"] = f"{_id}-notice"
    for _v in (f"version {_version}", f"v{_version}"):
        NAMES[f"gnu {_name} public license {_v}"] = f"{_id}-notice"
        for _later in ("or later", "or any later version", "or at your option any later version"):
            NAMES[f"gnu {_name} public license {_v} {_later}"] = f"{_id}-later"
#: How long known sentences start: these words are also found behind a heading or a copyright line.
STARTS = sorted({" ".join(x.split()[:9]) for x in SENTENCES if len(x.split()) > 9})
SENTENCES |= {f"{start} under the {name}": what for name, what in NAMES.items()
              for start in ("licensed", "released", "distributed", "this work is licensed")}
SENTENCES |= {f"this work is licensed under a {name}": what for name, what in NAMES.items() if "commons" in name}
#: Licences in order of precedence, each with the sentences that must follow one another. The GNU
#: texts end with a sample notice for later versions, so they come before the notices.
RULES = [
    *((f"{x.upper()}.0".replace("2.1.0", "2.1"), [f"{x}-text"]) for x, _, _ in GNU),
    *((f"{x.upper()}.0{end}".replace("2.1.0", "2.1"), [f"{x}-{what}"])
      for x, _, _ in GNU for what, end in (("later", "-or-later"), ("notice", ""))),
    ("MPL-2.0", ["mpl-2-terms"]),
    ("MPL-2.0", ["mpl-2-notice"]),
    ("CC-BY-NC-4.0", ["cc-by-nc-4-notice"]),
    ("CC-BY-SA-4.0", ["cc-by-sa-4-notice"]),
    ("CC-BY-4.0", ["cc-by-4-notice"]),
    ("Apache-2.0", ["apache-2-text"]),
    ("Apache-2.0", ["apache-2-notice"]),
    ("BSD-3-Clause", ["bsd-grant", "bsd-keep-source", "bsd-keep-binary", "bsd-no-endorsement"]),
    ("BSD-3-Clause", ["bsd-grant", "bsd-no-endorsement"]),
    ("BSD-2-Clause", ["bsd-grant"]),
    ("ISC", ["isc-grant"]),
    ("ISC", ["isc-notice"]),
    ("MIT", ["mit-grant"]),
    ("MIT", ["mit-notice"]),
]
#: One-line licence tags name the licence itself; GNU tags without "or later" may end in "only".
for _license in dict.fromkeys(name for name, _ in RULES):
    _tag = f"spdx license identifier {_license.lower().replace('-', ' ').replace('.', ' ')}"
    SENTENCES |= {_tag: f"{_license}-tag", f"{_tag} only": f"{_license}-tag"}
    RULES.append((_license, [f"{_license}-tag"]))


def known_sentences(text: Column, sentences: dict[str, str] = SENTENCES) -> Column:
    """Identifiers of the known sentences of a text, in the order in which they stand there.

    A sentence ends at a line break pair, or at a full stop, question or exclamation mark before
    white space or the end; other line breaks only separate words. It also ends where one of STARTS
    follows, as in licences that were put on one line. As notices may
    stand on lines of their own, the lines of a sentence that is not known are looked up as well.
    """
    table = F.create_map(*(F.lit(x) for pair in sentences.items() for x in pair))
    words = F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}\n.?!]+|[.?!]+(?=[^\s.?!])", " "))
    words = F.regexp_replace(words, r" *\n *", "\n")
    starts = "|".join(STARTS).replace(" ", r"\s+")
    words = F.regexp_replace(words, rf"(?:\b\d\.?\s+)?\b(?=(?:{starts})\b)", "\n\n")
    known = lambda x: table[F.trim(F.regexp_replace(x, r"\s+", " "))]
    parts = F.filter(F.split(words, r"\n{2,}|[.?!]+\s*"), lambda x: F.length(x) > 12)
    found = F.transform(parts, lambda x: F.coalesce(
        F.when(known(x).isNotNull(), F.array(known(x))), F.transform(F.split(x, r"\n"), known)))
    return F.filter(F.flatten(found), lambda x: x.isNotNull())


def telling_words(sentences: dict[str, str]) -> list[str]:
    """A few words of which every known sentence has one: texts without any need no closer look."""
    chosen: list[str] = []
    for sentence in sorted(sentences, key=len):
        if not set(chosen) & set(sentence.split()):
            chosen.append(max(sentence.split(), key=len))
    return chosen


def scan_licenses(docs: DataFrame, sentences: dict[str, str] = SENTENCES,
                  rules: list[tuple[str, list[str]]] = RULES) -> DataFrame:
    """Per document doc_id, license, licenses and sentence_ids.

    license: that of the first rule that fits; null if none does, and for null texts.
    licenses: all that fit, in the order of the rules, where sentences that a rule has used are left out
    for those after it. sentence_ids: the known sentences found.
    """
    small = F.lower("text")
    worth = reduce(or_, (F.contains(small, F.lit(x)) for x in telling_words(sentences)))
    found = docs.select("doc_id", F.when(worth, known_sentences(F.col("text"), sentences)).otherwise(
        F.array().cast("array<string>")).alias("sentence_ids"))
    # every identifier stands between two blanks of its own, so that neighbours can be used up apart
    run = F.concat(F.lit(" "), F.array_join("sentence_ids", "  "), F.lit(" "))
    table = F.array(*(F.struct(F.lit(name).alias("name"), F.lit(f" {'  '.join(ids)} ").alias("ids")) for name, ids in rules))
    start = F.struct(run.alias("left"), F.array().cast("array<string>").alias("names"))
    fold = F.aggregate(table, start, lambda state, rule: F.when(
        F.contains(state["left"], rule["ids"]),
        F.struct(F.replace(state["left"], rule["ids"], F.lit(" | ")).alias("left"),
                 F.array_append(state["names"], rule["name"]).alias("names"))).otherwise(state),
        lambda state: F.array_distinct(state["names"]))
    fits = F.when(F.size("sentence_ids") > 0, fold).otherwise(F.array().cast("array<string>"))
    return found.withColumn("licenses", fits).select(
        "doc_id", F.get("licenses", F.lit(0)).alias("license"), "licenses", "sentence_ids")


def find_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """The licence notices of every document."""
    return scan_licenses(read_table(spark, folder, "documents"))
