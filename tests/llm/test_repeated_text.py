import random

import pytest

from brewscope.llm import passages
from brewscope.llm.repeated_bytes import maximal_repeats, remove_repeats
from brewscope.llm.repeated_words import SuffixAutomaton, remove_shared_passages


def texts_with_repeats(seed: int, unit: str, length: int) -> list[tuple[int | None, str | None]]:
    """Made-up documents that share passages around `length` units, some edited."""
    rng = random.Random(seed)
    letters = [unit.format(c) for c in "abcdefgh"]
    fresh = lambda n: [rng.choice(letters) for _ in range(n)]
    shared = [fresh(length + rng.randint(-2, 2 * length)) for _ in range(4)]
    rows: list[tuple[int | None, str | None]] = []
    for doc_id in rng.sample(range(1000), 60):
        text: list[str] = []
        for _ in range(rng.randint(0, 4)):
            part = list(rng.choice(shared)) if rng.random() < 0.7 else fresh(rng.randint(1, 3 * length))
            if part and rng.random() < 0.3:
                part[rng.randrange(len(part))] = "x"
            text += part[rng.randint(0, 3) :] + fresh(rng.randint(0, 3))
        rows.append((doc_id, "".join(text)))
    period = "".join(letters[:3])
    rows += [(2000, period * length), (2001, period * length), (2002, None), (2003, ""), (2004, "é" * length)]
    # Numbers of this size are exact as integers only.
    rows = [(2**60 + i, text) for i, text in rows]
    return rows + [rows[0], (None, rows[1][1]), (None, None)]


def removed_bytes(rows: list[tuple[int | None, str | None]], size: int) -> list[tuple]:
    first: dict[bytes, tuple[int, int]] = {}
    coded = [(i, (t or "").encode()) for i, t in rows]
    for doc_id, data in coded:
        for at in range(len(data) - size + 1 if doc_id is not None else 0):
            key = data[at : at + size]
            first[key] = min(first.get(key, (doc_id, at)), (doc_id, at))
    out = []
    for doc_id, data in coded:
        gone = bytearray(len(data))
        for at in range(len(data) - size + 1 if doc_id is not None else 0):
            if first[data[at : at + size]] < (doc_id, at):
                gone[at : at + size] = b"\1" * size
        kept = bytes(b for b, g in zip(data, gone) if not g)
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        out.append((doc_id, len(data), sum(gone), spans, kept))
    return sorted(out, key=repr)


def removed_words(rows: list[tuple[int | None, str | None]], size: int) -> list[tuple]:
    first: dict[tuple, int] = {}
    split = [(i, (t or "").split()) for i, t in rows]
    for doc_id, words in split:
        for at in range(len(words) - size + 1 if doc_id is not None else 0):
            key = tuple(words[at : at + size])
            first[key] = min(first.get(key, doc_id), doc_id)
    out = []
    for doc_id, words in split:
        gone = [False] * len(words)
        for at in range(len(words) - size + 1 if doc_id is not None else 0):
            if first[tuple(words[at : at + size])] < doc_id:
                gone[at : at + size] = [True] * size
        out.append((doc_id, len(words), sum(gone), " ".join(w for w, g in zip(words, gone) if not g)))
    return sorted(out, key=repr)


def documents(spark, rows, parts=5):
    made = spark.createDataFrame([(*r, "extra") for r in rows], "doc_id long, text string, tag string")
    return made.repartition(parts)


@pytest.mark.parametrize("max_shared", [1000, 2])
@pytest.mark.parametrize("piece", [1 << 18, 64])
def test_bytes_equal_brute_force(spark, monkeypatch, max_shared, piece):
    monkeypatch.setattr(passages, "_PIECE", piece)
    rows = texts_with_repeats(max_shared + piece, "{}", 40)
    found = remove_repeats(documents(spark, rows), 40, max_shared).collect()
    assert sorted(((*r[:4], bytes(r[4])) for r in found), key=repr) == removed_bytes(rows, 40)


@pytest.mark.parametrize("max_shared", [1000, 2])
@pytest.mark.parametrize("piece", [1 << 18, 64])
def test_words_equal_brute_force(spark, monkeypatch, max_shared, piece):
    monkeypatch.setattr(passages, "_PIECE", piece)
    rows = texts_with_repeats(max_shared + piece, "{} ", 20)
    found = remove_shared_passages(documents(spark, rows), 20, max_shared).collect()
    assert sorted((tuple(r) for r in found), key=repr) == removed_words(rows, 20)


def test_no_documents(spark):
    none = documents(spark, [(1, "a")]).where("doc_id > 1")
    assert remove_repeats(none).count() == 0
    assert remove_shared_passages(none).count() == 0


def test_maximal_repeats_have_all_occurrences():
    rng = random.Random(5)
    texts = [bytes(rng.choice(b"ab") for _ in range(rng.randint(0, 30))) for _ in range(6)] + [b"\0\0\0\0", b"ab\0\0\0"]
    places: dict[bytes, set[int]] = {}
    begin = 0
    left: dict[bytes, set] = {}
    right: dict[bytes, set] = {}
    for number, text in enumerate(texts):
        for i in range(len(text)):
            for j in range(i + 3, len(text) + 1):
                places.setdefault(text[i:j], set()).add(begin + i)
                left.setdefault(text[i:j], set()).add(text[i - 1] if i else ("start", number))
                right.setdefault(text[i:j], set()).add(text[j] if j < len(text) else ("end", number))
        begin += len(text) + 1
    expected = {(len(s), frozenset(p)) for s, p in places.items() if len(p) > 1 and len(left[s]) > 1 and len(right[s]) > 1}
    assert {(n, frozenset(at.tolist())) for n, at in maximal_repeats(texts, 3)} == expected


def test_automaton_gives_matching_statistics():
    rng = random.Random(6)
    some = lambda: [rng.randrange(3) for _ in range(rng.randint(0, 25))]
    known, automaton = [some() for _ in range(5)], SuffixAutomaton()
    for text in known:
        automaton.add(text)
    runs = {tuple(t[i:j]) for t in known for i in range(len(t)) for j in range(i, len(t) + 1)} | {()}
    for text in (some() for _ in range(10)):
        longest = [max(n for n in range(i + 1) if tuple(text[i - n : i]) in runs) for i in range(1, len(text) + 1)]
        assert automaton.matching(text).tolist() == longest
