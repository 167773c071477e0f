"""Leaks against a brute-force scan over every window, word by word."""

import random
import re
from collections import Counter

from brewscope.llm import decontamination as d


def _words(text):
    return re.sub(r"[^a-z0-9\x80-\U0010ffff]", " ", (text or "").lower()).split()


def _shingles(words, size):
    return [tuple(words[i : i + size]) for i in range(len(words) - size + 1)]


def _brute(text, item):
    text, item = _words(text), _words(item)
    if len(item) < 5:
        return float(bool(item) and tuple(item) in _shingles(text, len(item)))
    a, b = _shingles(text, 5), Counter(_shingles(item, 5))
    size = min(len(a), b.total())
    scores = []
    for start in range(len(a) - size + 1 if size else 0):
        window = Counter(a[start : start + size])
        scores.append((window & b).total() / (window | b).total())
    return max(scores, default=0)


def test_every_similar_window_is_found(spark):
    rng = random.Random(2)
    vocabulary = [f"w{i}" for i in range(50)]
    words = lambda n: [rng.choice(vocabulary) for _ in range(n)]
    items = [(i, " ".join(words(rng.randint(15, 60)))) for i in range(25)] + [(90, "three short words"), (91, None), (92, ""), (93, "again " * 12), (None, "What is two plus?"), (94, " ".join(words(30))), (95, "É")]
    items.append(items[0])
    docs = [(1, None), (2, ""), (3, "Three, short words!"), (4, "again " * 400), (5, items[3][1]), (2**60 + 1, "please tell me what is two plus two now"), (None, items[4][1]), (6, "é"), (7, "only four words here")]
    for i in range(60):
        leak = items[rng.randrange(25)][1].split()
        for _ in range(rng.choice([0, 0, 1, 2])):
            leak[rng.choice([0, 1, -1, -2, len(leak) // 2])] = "changed"
        docs.append((100 + i, " ".join(words(40)) + "\n" + ", ".join(leak).upper() + ". " + " ".join(words(rng.randint(0, 40)))))
    rows = d.find_leaks(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"), chars_per_pass=2000).collect()
    expected = {(i, k) for i, text in docs for k, item in items if _brute(text, item) >= d.MIN_SIMILARITY}
    assert {(r.doc_id, r.item_id) for r in rows} == expected
    assert len(rows) == len(expected) > 30


def test_clean_documents_stay(spark):
    leak, clean = "a b c d e f g h i j", "nothing of the kind here"
    rows = [(1, leak, 5), (2, clean, 6), (None, leak, 6), (None, clean, 6), (1, clean, 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, item_id int")
    items = spark.createDataFrame([(7, "b c d e f g h i")], "item_id long, text string")
    kept = d.drop_leaking(docs, items)
    assert kept.columns == docs.columns and [tuple(r) for r in kept.collect()] == [r for r in rows if r[1] == clean]
    assert d.find_leaks(docs, items.limit(0)).count() == d.find_leaks(docs.limit(0), items).count() == 0
