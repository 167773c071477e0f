"""The filter audit against a plain version that applies the filters one after another."""

import os
import re
from itertools import permutations

import numpy as np

from brewscope.llm import filter_audit


def _plain(docs, labels):
    rows = []
    for i, text, source in docs:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = {
            "A": len(words) < 50,
            "B": 100 * len(set(words)) < 65 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
            "D": bool(re.search(r"[#$%&*|]", text)),
            "E": any((t or "") == text and j is not None and (i is None or j < i) for j, t, _ in docs),
        }
        known = [(q, t) for j, q, t in labels if j is not None and j == i]
        rows.append((source or "", fails, any(q == 1 for q, _ in known), any(t == 1 for _, t in known)))
    out = {}
    for part in {r[0] for r in rows}:
        mine = [r for r in rows if r[0] == part]
        total = dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = mine
            for step, f in enumerate(order, 1):
                gone = [r for r in left if r[1][f]]
                left = [r for r in left if not r[1][f]]
                total[f] += len(gone)
                failing = [r for r in mine if r[1][f]]
                out[part, "".join(order), step] = [
                    len(left),
                    len(gone),
                    len(failing) - len(gone),
                    sum(sum(r[1].values()) == 1 for r in failing),
                    sum(r[2] for r in gone),
                    sum(r[3] for r in gone),
                ]
        for (p, order, step), values in out.items():
            if p == part:
                values.append(total[order[step - 1]])
    return out


def _audit(spark, docs, labels):
    found = filter_audit.audit_filters(
        spark.createDataFrame([(*d, "x", 1) for d in docs], "doc_id long, text string, source string, digest string, n int"),
        spark.createDataFrame(labels, "doc_id long, quality int, toxic int"),
    ).collect()
    got = {tuple(r[:3]): list(r[3:]) for r in found}
    assert len(got) == len(found)
    return got


def test_audit_matches_plain_version(spark):
    many = " ".join(f"w{i}" for i in range(60))
    texts = [None, "", "few words", many, many + " #", many.upper(), "same word " * 40, many, many + "\n|", "É" * 30, many, None]
    big = 2**60
    docs = [(big + i, t, ["a", "b", None, ""][i % 4]) for i, t in enumerate(texts)]
    docs += [(None, many, "a"), (None, None, "c"), docs[3], (big + 50, many + " clean", "d"), (big + 4, "other text", "a")]
    labels = [(big + i, i % 2, i % 3 == 0) for i in range(9)] + [(big + 1, 0, 1), (None, 1, 1), (big + 2, None, None)]
    labels = [(i, q, None if t is None else int(t)) for i, q, t in labels]
    assert _audit(spark, docs, labels) == _plain(docs, labels)


def test_sample_documents(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = [(r.doc_id, r.text, r.source) for r in spark.read.parquet(f"{folder}/documents.parquet").collect()]
    labels = [(r.doc_id, r.quality, r.toxic) for r in spark.read.parquet(f"{folder}/labels.parquet").collect()]
    got = {tuple(r[:3]): list(r[3:]) for r in filter_audit.filter_interactions(spark, folder).collect()}
    assert got == _plain(docs, labels)


def test_no_documents(spark):
    assert _audit(spark, [], []) == {}


def test_merged_lists():
    rng = np.random.default_rng(1)
    for _ in range(50):
        a, b = (np.unique(rng.integers(0, 60, rng.integers(0, 40))) for _ in range(2))
        assert filter_audit.merge_lists(a, b).tolist() == sorted({*a.tolist(), *b.tolist()})
