"""Groups by shingle similarity against a plain version that compares all pairs."""

import os
import random

import numpy as np
import pytest

from brewscope.llm import jaccard_groups
from brewscope.llm.jaccard_groups import Similarity


def _shingles(text, n):
    words = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = [w for w in words.translate({c: " " for c in range(9, 14)}).split(" ") if w]
    return {tuple(words[i : i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()


def _plain(rows, words=4, percent=85):
    sets = [_shingles(t, words) for _, t in rows]
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j in range(i):
            b = sets[j]
            if group[i] != group[j] and a and 100 * len(a & b) >= percent * len(a | b):
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    first = {}
    for (doc_id, _), g in zip(rows, group):
        first[g] = min((d for d in (doc_id, first.get(g)) if d is not None), default=None)
    return sorted(((d, len(s), first[g]) for (d, _), s, g in zip(rows, sets, group)), key=str)


def _run(spark, rows, kind=Similarity()):
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], "doc_id long, text string, digest string, node int")
    return sorted((tuple(r) for r in jaccard_groups.similar_groups(docs, kind).collect()), key=str)


def _edited(rng, words, edits):
    words = list(words)
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"new{rng.random()}"
    return " ".join(words)


@pytest.mark.parametrize("kind", [Similarity(), Similarity(max_common=100, held=2, read=5), Similarity(words=2, min_percent=60, held=3)])
def test_groups_match_plain_version(spark, kind):
    rng = random.Random(kind.held)
    texts = [None, "", " \n", "one", "ONE", "two words", "É é", "a b c d", "a b c d e", "a " * 3000]
    line = " ".join(f"shared{i}" for i in range(20))
    for _ in range(6):
        words = [f"w{rng.randrange(4000)}" for _ in range(rng.choice([12, 60, 150]))]
        texts += [_edited(rng, words, rng.randrange(len(words) // 12)) for _ in range(12)]
        texts += [f"{line} {_edited(rng, words, 9)}", " ".join(words).upper()]
    # Each text differs a little from the last one, so only links in a row join the ends.
    chain = [f"c{i}" for i in range(80)]
    texts += [" ".join([*chain[i:], *(f"d{j}" for j in range(i))]) for i in range(0, 40, 3)]
    rows = [(2**60 + i * 7 % 1009, t) for i, t in enumerate(texts)]
    rows += [rows[12], (None, texts[12]), (None, "nothing like it here at all"), (rows[3][0], texts[40])]
    assert _run(spark, rows, kind) == _plain(rows, kind.words, kind.min_percent)


def test_sample_documents(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    rows = [(r.doc_id, r.text) for r in spark.read.parquet(f"{folder}/documents.parquet").collect()]
    assert sorted((tuple(r) for r in jaccard_groups.shingle_groups(spark, folder).collect()), key=str) == _plain(rows)


def test_no_documents(spark):
    assert _run(spark, []) == []


def test_similar_sets_share_a_key():
    rng = np.random.default_rng(4)
    marks = rng.random(1 << 10) < 0.3
    for _ in range(300):
        n = int(rng.integers(1, 80))
        a = np.unique(rng.integers(0, 1 << 62, n).astype(np.uint64))
        b = np.union1d(a[rng.random(len(a)) < 0.95], rng.integers(0, 1 << 62, n // 15).astype(np.uint64))
        if 100 * len(np.intersect1d(a, b)) >= 85 * len(np.union1d(a, b)):
            keys = [set(jaccard_groups.key_shingles(s, marks, 85).tolist()) for s in (a, b)]
            assert keys[0] & keys[1]
