"""Text statistics against plain counting, and learned rules on held-out rows."""

import random
import re

from brewscope.llm import quality_rules


def _plain(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    covered = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall(r"[#*$%&|<>]", text)),
        sum(x in lines[:i] for i, x in enumerate(lines)),
        len(covered),
    )


def test_statistics_match_plain_counting():
    texts = [
        None, "", " \n ", "a a a a", "a a a", "x y z\nx y z\n \nx y z", "é ü # | <b>", "a b c d a b c",
        "one\x0btwo\x0cthree\rfour", "line \nline\nline ", "w " * 300,
    ]
    for text in texts:
        assert quality_rules.text_statistics(text)[:5] == _plain(text), text


def _made_up(rng, poor):
    words = ["".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 9))) for _ in range(rng.randint(60, 200))]
    if poor == 1:
        words = [w + "%%%" for w in words]
    if poor == 2:
        words = [w.upper() for w in words]
    return " ".join(words)


def test_rules_hold_on_unseen_documents(spark):
    rng = random.Random(5)
    kind = [rng.choice([0, 0, 0, 1, 2]) for _ in range(900)]
    rows = [(i, _made_up(rng, k), None) for i, k in enumerate(kind)] + [(5000, None, "x"), (5001, "too short", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, kept string")
    labels = spark.createDataFrame(
        [(i, int(k == 0)) for i, k in enumerate(kind) if i < 600] + [(None, 0), (3, None), (77777, 0)],
        "doc_id long, quality int",
    )
    out = {r.doc_id: r for r in quality_rules.judge_documents(docs, labels).collect()}
    assert len(out) == len(rows)
    assert not out[5000].kept and not out[5001].kept and out[5000].base_failed
    unseen = range(600, 900)
    assert sum(out[i].kept == (kind[i] == 0) for i in unseen) >= 0.97 * len(unseen)
    kept = quality_rules.keep_good(docs, labels)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {i for i, r in out.items() if r.kept}


def test_without_labels_the_base_rule_decides(spark):
    docs = spark.createDataFrame([(1, " ".join(f"w{i}" for i in range(60))), (2, "x " * 60)], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert {r.doc_id: r.kept for r in quality_rules.judge_documents(docs, labels).collect()} == {1: True, 2: False}
    assert quality_rules.judge_documents(docs.limit(0), labels).count() == 0


def test_verdicts_belong_to_rows(spark):
    good, poor = " ".join(f"w{i}" for i in range(60)), "x " * 60
    big = 2**60
    rows = [(big + 1, good, "a"), (None, good, "b"), (big + 1, poor, "c"), (None, poor, "d"), (big + 3, good, "e"), (big + 3, good, "e")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, doc string")
    labels = spark.createDataFrame([(big + 1, 1)], "doc_id long, quality int")
    kept = quality_rules.keep_good(docs, labels)
    assert sorted(map(tuple, kept.collect()), key=str) == sorted((r for r in rows if r[1] == good), key=str)
    assert [r.doc_id for r in quality_rules.judge_documents(docs, labels).collect()] == [r[0] for r in rows]
