"""Find licence notices in documents with DataFrame operations only.

Every line is a paragraph, together with the lines after it that a notice runs on to:
lines are joined where the words around the break follow each other in a known notice.
Its features are the word pairs it has, the marks for its
start and end included, as far as a known notice has them too. A multinomial logistic
regression, fitted on notices of each licence family and on text that is none, gives
each paragraph's family or `none`. A prediction counts only above a probability that is
calibrated on examples held back, and if the paragraph holds at least 80% of the word
pairs of a known notice of that family. A paragraph that is no ordinary text but passes
neither test is reported as `unknown`.

The fitted weights are a constant of the query, so documents are read once and nothing
is shuffled.
"""

from __future__ import annotations

import json
import random
import re
from collections import defaultdict
from functools import cache

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from brewscope.llm.tables import read_documents

# Usual notices of each licence family.
NOTICES = [
    ("apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("apache-2.0", "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"),
    ("apache-2.0", "Released under the Apache 2.0 license"),
    ("mit", "Released under the MIT License"),
    ("mit", "Licensed under the MIT license"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted"),
    ("bsd", "Licensed under the BSD license"),
    ("bsd", "Use of this source code is governed by a BSD-style license"),
    ("gpl", "This work is licensed under the GNU General Public License, version 3"),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License"),
    ("gpl", "Released under the GNU GPL version 2 or later"),
    ("lgpl", "Licensed under the GNU Lesser General Public License"),
    ("agpl", "Licensed under the GNU Affero General Public License, version 3"),
    ("mpl-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("mpl-2.0", "Licensed under the Mozilla Public License 2.0"),
    ("cc-by", "Licensed under CC BY 4.0"),
    ("cc-by", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    ("cc-by-sa", "Licensed under CC BY-SA 4.0"),
    ("cc-by-sa", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0"),
    ("cc-by-nc", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"),
    ("public-domain", "This work is dedicated to the public domain"),
    ("public-domain", "Released into the public domain under CC0 1.0"),
    ("all-rights-reserved", "All rights reserved"),
]
# Titles and short marks, which stand on one line, and notices of further families.
MARKS = [
    ("apache-2.0", "Apache License Version 2.0"),
    ("apache-2.0", "SPDX-License-Identifier: Apache-2.0"),
    ("mit", "MIT License"),
    ("mit", "SPDX-License-Identifier: MIT"),
    ("bsd", "SPDX-License-Identifier: BSD-3-Clause"),
    ("bsd", "SPDX-License-Identifier: BSD-2-Clause"),
    ("gpl", "GNU General Public License"),
    ("gpl", "SPDX-License-Identifier: GPL-3.0"),
    ("gpl", "SPDX-License-Identifier: GPL-2.0"),
    ("mpl-2.0", "SPDX-License-Identifier: MPL-2.0"),
    ("isc", "ISC License"),
    ("isc", "SPDX-License-Identifier: ISC"),
    ("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"),
    ("boost", "Boost Software License"),
    ("boost", "SPDX-License-Identifier: BSL-1.0"),
    ("eclipse", "Eclipse Public License"),
    ("eclipse", "SPDX-License-Identifier: EPL-2.0"),
]
NONE, UNKNOWN = "none", "unknown"
MIN_SHARE = 0.8
MIN_PRECISION = 0.99
# Stands for a line break within a notice; no character has this code.
_JOINED = "\ufdd0"
# Harmless sentences that use the words of notices.
_PROSE = [
    "the driver lost his license under the bridge", "a new version of the work is in the library", "all of the people have rights",
    "this is free of charge for any person in the city", "the general public may use the source of the river", "copy of the form is at the office",
    "the terms of the sale are subject to change", "released in the spring under the name", "with or without sugar", "the source and the use of this water",
    "you can modify it and send it later", "the public library is in the domain of the king",
]


def word_pairs(text: Column) -> Column:
    """Hashes of the distinct word pairs of a text, with marks for its start and end."""
    words = F.split(F.concat(F.lit("^ "), F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " ")), F.lit(" $")), " ")
    # Each word is paired with the one before it.
    return F.array_distinct(
        F.zip_with(F.slice(words, F.lit(2), F.size(words) - 1), F.slice(words, F.lit(1), F.size(words) - 1), lambda b, a: F.xxhash64(a, b))
    )


@cache
def _wrapped() -> str:
    """A pattern for the line breaks within known notices, the words before them as group 1.

    Three words in a row have to be those of a notice, two of them on one side of the break.
    """
    word, gap = r"[\p{L}\p{N}]", r"[^\p{L}\p{N}\n]"
    after = defaultdict(set)
    for _, notice in NOTICES:
        words = re.findall(r"[a-z0-9]+", notice.lower())
        for a, b, c in zip(words, words[1:], words[2:]):
            after[f"{a}{gap}++{b}"].add(c)
            after[a].add(rf"{b}{gap}*+\n?{gap}*+(?<!{word}){c}")
    ways = "|".join(rf"{a}(?={gap}*+\n{gap}*+(?:{'|'.join(sorted(b))})(?!{word}))" for a, b in sorted(after.items()))
    # Only the last two words of a line are compared.
    return rf"(?i)(?<!{word})(?={word}++{gap}*+(?:{word}++{gap}*+)?\n)((?:{ways}){gap}*+)\n"


def _lines(text: Column) -> Column:
    """The lines of a text. A notice that runs over several is in the first of them, and
    null stands for the others."""
    lines = F.split(F.regexp_replace(text, _wrapped(), f"$1{_JOINED}"), "\n")
    others = lambda line: F.array_repeat(F.lit(None).cast("string"), F.regexp_count(line, F.lit(_JOINED)))
    return F.flatten(F.transform(lines, lambda line: F.concat(F.array(F.translate(line, _JOINED, "\n")), others(line))))


def made_up_paragraphs(seed: int = 3, copies: int = 40) -> list[tuple[str, str]]:
    """(family, paragraph) for the fit: notices in varied surroundings, and text that is none."""
    rng = random.Random(seed)
    filler = "lorem ipsum dolor sit amet note file project 2019 2024 see text page".split()
    some = lambda n: [rng.choice(filler) for _ in range(rng.randint(0, n))]
    out = []
    for family, notice in NOTICES + MARKS:
        words = notice.split()
        for _ in range(copies):
            kept = [w for w in words if len(words) < 8 or rng.random() > 0.05]
            out.append((family, " ".join(some(4) + kept + some(6))))
            part = rng.randint(1, max(1, len(words) // 3))
            at = rng.randrange(len(words) - part + 1)
            out.append((NONE, " ".join(some(8) + words[at : at + part] + some(8) + rng.choice(_PROSE).split())))
        shuffled = words[:]
        rng.shuffle(shuffled)
        out.append((NONE, " ".join(shuffled)))
    out += [(NONE, p) for p in _PROSE] + [(NONE, " ".join(some(12))) for _ in range(copies)]
    rng.shuffle(out)
    return out


def fit(x: np.ndarray, y: np.ndarray, classes: int, steps: int = 400, rate: float = 1.0, decay: float = 1e-4) -> np.ndarray:
    """Weights (features + 1 x classes) of a multinomial logistic regression; the last row is the bias."""
    x = np.hstack([x, np.ones((len(x), 1))])
    w, speed, truth = np.zeros((x.shape[1], classes)), 0.0, np.eye(classes)[y]
    for _ in range(steps):
        speed = 0.9 * speed + x.T @ (truth - _softmax(x @ w)) / len(x) - decay * w
        w += rate * speed
    return w


def _softmax(z: np.ndarray) -> np.ndarray:
    e = np.exp(z - z.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


@cache
def _model(spark: SparkSession) -> tuple[list[int], list[str], np.ndarray, float, list[list[int]]]:
    """Known word pairs, classes, weights, least probability, and the pairs of each notice."""
    pairs = lambda rows: [r["pairs"] for r in spark.createDataFrame(rows, "family string, text string").coalesce(1).select(word_pairs(F.col("text")).alias("pairs")).collect()]
    # Where a notice starts and ends in its paragraph says nothing about it.
    marks = {h for p in pairs([("", w) for _, n in NOTICES + MARKS for w in (n.split()[0], n.split()[-1])]) for h in p}
    notices = [[h for h in p if h not in marks] for p in pairs(NOTICES + MARKS)]
    known = sorted({h for p in notices for h in p})
    place = {h: i for i, h in enumerate(known)}
    classes = [NONE, *sorted({f for f, _ in NOTICES + MARKS})]
    examples = made_up_paragraphs()
    x = np.zeros((len(examples), len(known)))
    for row, p in enumerate(pairs(examples)):
        x[row, [place[h] for h in p if h in place]] = 1
    y = np.array([classes.index(f) for f, _ in examples])
    held = np.arange(len(y)) % 4 == 0
    w = fit(x[~held], y[~held], len(classes))
    chance = _softmax(np.hstack([x[held], np.ones((held.sum(), 1))]) @ w)
    best, top = chance.argmax(axis=1), chance.max(axis=1)
    named = best > 0
    order = np.argsort(-top[named], kind="stable")
    good = np.cumsum((best == y[held])[named][order]) / np.arange(1, named.sum() + 1)
    ok = np.flatnonzero(good >= MIN_PRECISION)
    least = max(0.5, float(top[named][order][ok[-1]])) if len(ok) else 1.0
    return known, classes, w, least, notices


def _constant(value: object, kind: str) -> Column:
    """A nested constant; the optimizer evaluates it once."""
    return F.from_json(F.lit(json.dumps(value)), kind)


def find_notices(docs: DataFrame) -> DataFrame:
    """(doc_id, line_no, license, probability, notice) for every licence notice.

    line_no counts the lines of a text from 1; a notice over several lines has the number
    of the first. Texts that are null or have no notice
    give no row; repeated rows give repeated results.
    """
    known, classes, weights, least, notices = _model(docs.sparkSession)
    lines = docs.select("doc_id", F.posexplode(_lines(F.col("text"))).alias("line", "notice")).where("notice is not null")
    seen = lines.withColumn("pairs", F.array_intersect(_constant(known, "array<bigint>"), word_pairs(F.col("notice"))))
    seen = seen.where(F.size("pairs") > 0)
    table = F.map_from_arrays(_constant(known, "array<bigint>"), _constant(weights[:-1].round(6).tolist(), "array<array<double>>"))
    logits = F.aggregate(
        "pairs", _constant(weights[-1].round(6).tolist(), "array<double>"), lambda a, h: F.zip_with(a, F.element_at(table, h), lambda u, v: u + v)
    )
    scored = seen.withColumn("logits", logits).withColumn("top", F.array_max("logits"))
    scored = scored.withColumn("class_no", F.array_position("logits", F.col("top")).cast("int")).where(F.col("class_no") > 1)
    chance = 1 / F.aggregate("logits", F.lit(0.0), lambda a, z: a + F.exp(z - F.col("top")))
    named = F.element_at(_constant(classes, "array<string>"), F.col("class_no"))
    templates = _constant([{"family": f, "pairs": p} for (f, _), p in zip(NOTICES + MARKS, notices)], "array<struct<family:string,pairs:array<bigint>>>")
    confirmed = F.exists(
        templates,
        lambda t: (t["family"] == F.col("named")) & (F.size(F.array_intersect(t["pairs"], F.col("pairs"))) >= MIN_SHARE * F.size(t["pairs"])),
    )
    return scored.withColumns({"probability": chance, "named": named}).select(
        "doc_id",
        (F.col("line") + 1).cast("long").alias("line_no"),
        F.when((F.col("probability") >= least) & confirmed, F.col("named")).otherwise(UNKNOWN).alias("license"),
        "probability",
        "notice",
    )


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Every licence notice in the documents."""
    return find_notices(read_documents(spark, folder))
