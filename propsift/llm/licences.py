"""Find licence statements by the Dice coefficient over word bigrams.

Templates are the statements, notices and titles by which texts carry a licence.
They are compared with every line and paragraph of a text, and with windows of
the template's length inside it.  Normalisation keeps lower-case ASCII letters and
digits and single blanks.  A passage matches a template when 2 * shared / (own +
template's) distinct bigrams reaches the threshold, which bounds the passage's
size: other templates are never compared.  It also means that a match shares most
of the template's bigrams, so texts without any of a few telling words are passed
over.  A window is laid where a text has the template's rarest word.  Of windows that
overlap, the one that shares most bigrams counts.

Everything is a column expression, so a scan is one narrow stage.  Defined
results for odd rows: null and empty texts match nothing, nor do passages of one
word; of equal scores the licence first in alphabetical order wins; repeated
rows are scanned alike; other columns do not matter.
"""

from __future__ import annotations

import json
from collections import Counter
from functools import reduce
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from propsift.llm.tables import read_table

GNU_NOTICE = (
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {} as published by "
    "the Free Software Foundation, either version {} of the License, or (at your option) any later version."
)
BSD_CONDITIONS = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following "
    "conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of conditions and the "
    "following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and "
    "the following disclaimer in the documentation and/or other materials provided with the distribution."
)

#: Public statements, notices and titles by which texts carry their licence, by SPDX id.
TEMPLATES = {
    "AGPL-3.0": [
        "This work is licensed under the GNU Affero General Public License, version 3.",
        "GNU Affero General Public License Version 3, 19 November 2007",
        GNU_NOTICE.format("Affero General Public License", 3),
    ],
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0.", "Apache License Version 2.0, January 2004"],
    "BSD-2-Clause": ["Released under the BSD 2-Clause License.", BSD_CONDITIONS],
    "BSD-3-Clause": [
        "Released under the BSD 3-Clause License.",
        BSD_CONDITIONS + " 3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or "
        "promote products derived from this software without specific prior written permission.",
    ],
    "CC-BY-4.0": ["Licensed under CC BY 4.0."],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0."],
    "CC-BY-SA-4.0": ["Licensed under CC BY-SA 4.0."],
    "CC0-1.0": ["To the extent possible under law, the author has waived all copyright and related rights to this work."],
    "GPL-2.0": [
        "This work is licensed under the GNU General Public License, version 2.",
        "GNU General Public License Version 2, June 1991",
        GNU_NOTICE.format("General Public License", 2),
    ],
    "GPL-3.0": [
        "This work is licensed under the GNU General Public License, version 3.",
        "GNU General Public License Version 3, 29 June 2007",
        GNU_NOTICE.format("General Public License", 3),
    ],
    "ISC": [
        "Released under the ISC License.",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
        "provided that the above copyright notice and this permission notice appear in all copies.",
    ],
    "LGPL-3.0": [
        "This work is licensed under the GNU Lesser General Public License, version 3.",
        "GNU Lesser General Public License Version 3, 29 June 2007",
        GNU_NOTICE.format("Lesser General Public License", 3),
    ],
    "MIT": [
        "Released under the MIT License.",
        "MIT License",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation "
        "files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, "
        "modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the "
        "Software is furnished to do so, subject to the following conditions:",
    ],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.", "Mozilla Public License Version 2.0"],
    "proprietary": ["All rights reserved."],
}
#: Shorter templates only match whole lines and paragraphs.
LEAST_WINDOW = 3


class Template(NamedTuple):
    licence: str
    words: list[str]
    bigrams: list[str]
    rarest: str  #: the word that windows are laid by


def bigrams(words: Column) -> Column:
    """Distinct pairs of neighbouring words, as strings."""
    return F.array_distinct(
        F.zip_with(F.slice(words, 1, F.size(words) - 1), F.slice(words, 2, F.size(words) - 1), lambda a, b: F.concat_ws(" ", a, b))
    )


def prepared(templates: dict[str, list[str]]) -> list[Template]:
    """Templates of two words or more, with their distinct bigrams."""
    texts = [(k, "".join(c if c.isascii() and c.isalnum() else " " for c in t.lower()).split()) for k, v in sorted(templates.items()) for t in v]
    known = Counter(w for _, words in texts for w in set(words))
    return [
        Template(k, words, sorted({f"{a} {b}" for a, b in pairwise(words)}), min(words, key=lambda w: (len(w) < 3, known[w], -len(w), w)))
        for k, words in texts
        if len(words) > 1
    ]


def telling_words(known: list[Template], threshold: float) -> list[str]:
    """Words of which every passage that matches a template has at least one.

    A match shares at least threshold / (2 - threshold) of the template's bigrams,
    so it is enough that fewer bigrams than that have none of the words.
    """
    common = Counter(w for t in known for w in set(t.words))
    told = {t.rarest for t in known}
    for t in known:
        for word in sorted(set(t.words), key=lambda w: (-len(w), common[w], w)):
            if sum(told.isdisjoint(b.split()) for b in t.bigrams) < len(t.bigrams) * threshold / (2 - threshold):
                break
            told.add(word)
    return sorted(told)


def listed(known: list[Template]) -> Column:
    """The templates as one constant array of structs."""
    rows = [
        {"licence": t.licence, "rarest": t.rarest, "at": t.words.index(t.rarest), "length": len(t.words), "bigrams": t.bigrams} for t in known
    ]
    kind = "array<struct<licence:string,rarest:string,at:int,length:int,bigrams:array<string>>>"
    return F.from_json(F.lit(json.dumps(rows)), kind)


def matches(passages: Column, threshold: float) -> Column:
    """Those of ``passages`` (first, end, pairs, template) that reach the threshold, with what they share."""
    compared = F.transform(passages, lambda p: F.struct(
        p["first"].alias("first"), p["end"].alias("end"), F.size(F.array_intersect(p["pairs"], p["template"]["bigrams"])).alias("shared"),
        (F.size(p["pairs"]) + F.size(p["template"]["bigrams"])).alias("sizes"), p["template"]["licence"].alias("licence"),
    ))
    return F.transform(
        F.filter(compared, lambda c: 2 * c["shared"] / c["sizes"] >= threshold),
        lambda c: F.struct(
            c["first"].alias("first"), c["end"].alias("end"), c["shared"].alias("shared"),
            F.struct((-2 * c["shared"] / c["sizes"]).alias("score"), c["licence"].alias("licence")).alias("match"),
        ),
    )


def in_lines(passages: Column, known: list[Template], threshold: float) -> Column:
    """The best match of each passage that has one, as (minus score, licence)."""
    least = min((len(t.bigrams) for t in known), default=1) * threshold / (2 - threshold)
    most = max((len(t.bigrams) for t in known), default=0) * (2 - threshold) / threshold
    # A text of b distinct bigrams can repeat them, so only too short passages go by words alone.
    worded = F.filter(F.transform(passages, lambda p: F.split(F.trim(p), " +")), lambda w: F.size(w) > least)
    sized = F.filter(F.transform(worded, bigrams), lambda b: F.size(b).between(least, most))

    def best(pairs: Column) -> Column:
        size = F.size(pairs)
        fits = F.filter(listed(known), lambda t: size.between(
            F.size(t["bigrams"]) * (threshold / (2 - threshold)), F.size(t["bigrams"]) * ((2 - threshold) / threshold)
        ))
        compared = F.transform(fits, lambda t: F.struct(F.lit(0).alias("first"), F.lit(0).alias("end"), pairs.alias("pairs"), t.alias("template")))
        return F.array_min(F.transform(matches(compared, threshold), lambda m: m["match"]))

    return F.filter(F.transform(sized, best), lambda s: s.isNotNull())


def in_windows(words: Column, known: list[Template], threshold: float) -> Column:
    """The best match of each place inside a text, as (minus score, licence)."""
    anchors = sorted({t.rarest for t in known})
    places = F.filter(F.transform(words, lambda w, i: F.struct(w.alias("word"), i.alias("at"))), lambda p: p["word"].isin(anchors))
    laid = F.flatten(F.transform(places, lambda p: F.transform(
        F.filter(listed(known), lambda t: (t["rarest"] == p["word"]) & (t["at"] <= p["at"])),
        lambda t: F.struct((p["at"] - t["at"]).alias("first"), F.slice(words, p["at"] - t["at"] + 1, t["length"]).alias("words"), t.alias("template")),
    )))
    windows = F.transform(laid, lambda p: F.struct(
        p["first"].alias("first"), (p["first"] + p["template"]["length"]).alias("end"), bigrams(p["words"]).alias("pairs"),
        p["template"].alias("template"),
    ))
    match = "struct<score:double,licence:string>"
    start = F.struct(
        F.lit(0).alias("end"), F.lit(0).alias("shared"), F.lit(None).cast(match).alias("match"), F.array().cast(f"array<{match}>").alias("done")
    )

    def merge(so_far: Column, m: Column) -> Column:
        apart = m["first"] >= so_far["end"]
        taken = apart | (m["shared"] > so_far["shared"])
        finished = F.filter(F.array(so_far["match"]), lambda s: s.isNotNull() & apart)
        return F.struct(
            F.greatest(so_far["end"], m["end"]).alias("end"), F.when(taken, m["shared"]).otherwise(so_far["shared"]).alias("shared"),
            F.when(taken, m["match"]).otherwise(so_far["match"]).alias("match"), F.array_union(so_far["done"], finished).alias("done"),
        )

    ordered = F.array_sort(matches(windows, threshold))
    return F.aggregate(ordered, start, merge, lambda s: F.array_union(s["done"], F.filter(F.array(s["match"]), lambda m: m.isNotNull())))


def find_licences(docs: DataFrame, templates: dict[str, list[str]] | None = None, threshold: float = 0.8) -> DataFrame:
    """Licences that each row of ``docs`` (doc_id, text) carries.

    Returns doc_id and ``found``, an array of (licence, score) without repeats,
    best first: the best licence of each line, paragraph and place that has one.
    """
    known = prepared(templates or TEMPLATES)
    telling = telling_words(known, threshold)

    def tells(text: Column) -> Column:
        return reduce(Column.__or__, [text.contains(w) for w in telling], F.lit(False))

    clean = F.regexp_replace(F.lower(F.coalesce("text", F.lit(""))), r"[^a-z0-9\n]+", " ")
    cleaned = docs.select("doc_id", clean.alias("clean"))
    # Texts without a telling word go on as null and are neither split nor compared.
    telling_texts = cleaned.select("doc_id", F.when(tells(F.col("clean")), F.col("clean")).alias("clean"))
    text = F.col("clean")
    paragraphs = F.transform(F.split(text, r"\n ?\n"), lambda p: F.translate(p, "\n", " "))
    split = telling_texts.select(
        "doc_id", F.filter(F.array_distinct(F.concat(F.split(text, "\n"), paragraphs)), tells).alias("passages"),
        F.split(F.trim(F.translate(text, "\n", " ")), " +").alias("words"),
    )
    long_enough = [t for t in known if len(t.words) >= LEAST_WINDOW]
    found = F.concat(in_lines(F.col("passages"), known, threshold), in_windows(F.col("words"), long_enough, threshold))
    ranked = F.transform(F.array_sort(F.array_distinct(found)), lambda s: F.struct(s["licence"].alias("licence"), (-s["score"]).alias("score")))
    nothing = F.array().cast("array<struct<licence:string,score:double>>")
    return split.select("doc_id", F.coalesce(ranked, nothing).alias("found"))


def licence_scan_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licences that each document of the corpus states, null where none."""
    found = find_licences(read_table(spark, tables_dir, "documents", "doc_id", "text"))
    return found.select(
        "doc_id",
        F.get("found", F.lit(0))["licence"].alias("licence"),
        F.get("found", F.lit(0))["score"].alias("score"),
        F.array_distinct(F.transform("found", lambda s: s["licence"])).alias("licences"),
    )
