"""SimHash groups against a brute-force version on rows built here."""

import random

import numpy as np
import xxhash

from brewscope.llm import simhash_dedup


def _brute(text, n=3):
    words = [w for w in "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "").replace("\t", " ").replace("\n", " ").split(" ") if w]
    if not words:
        return 0
    shingles = [" ".join(words[i : i + n]) for i in range(max(1, len(words) - n + 1))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_groups_match_brute_force(spark):
    rng = random.Random(3)
    words = [f"w{i}" for i in range(300)]
    base = [[rng.choice(words) for _ in range(150)] for _ in range(12)]
    texts = [None, "", " \n\t", "one", "One", "two Words", "É x É", "a " * 5000]
    for b in base:
        texts.append(" ".join(b))
        texts.append("\n".join(b).upper())
        for _ in range(6):
            c = list(b)
            c[rng.randrange(150)] = "changed"
            texts.append(" ".join(c))
    rows = [(i * 7 % 1009, t, "extra") for i, t in enumerate(texts)]
    rows.append(rows[10])
    got = simhash_dedup.simhash_groups(spark.createDataFrame(rows, "doc_id long, text string, node string")).collect()
    prints = {i: _brute(t) for i, t, _ in rows}
    assert len(got) == len(rows)
    assert {r.doc_id: r.fingerprint % 2**64 for r in got} == prints
    group = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 2 and group[b] < group[a]:
                    group[a], changed = group[b], True
    assert {r.doc_id: r.component_id for r in got} == group
    assert len(set(group.values())) < len(texts) - 20


def test_anchors_meet_for_every_small_difference():
    rng = np.random.default_rng(1)
    a = rng.integers(-(2**63), 2**63 - 1, 400, dtype=np.int64)
    for bits in (1, 2, 3):
        b = a.copy()
        for i in range(len(b)):
            for p in rng.choice(64, bits, replace=False):
                b[i] ^= np.uint64(1 << int(p)).view(np.int64)
        home = simhash_dedup.anchor_rows(a).query("home")
        met = home.merge(simhash_dedup.anchor_rows(b), on="anchor")
        assert set(zip(a, b)) <= set(zip(met["fingerprint_x"], met["fingerprint_y"]))


def test_empty_table(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert simhash_dedup.simhash_groups(empty).count() == 0


def test_one_document_of_each_group_stays(spark):
    big = 2**60
    rows = [(big + 5, "a b c d", "x"), (big + 2, "A b  c d", "y"), (big + 9, "something else here now", None), (None, "a B c d", "x")]
    rows += [(None, "no other text is like this one", "x"), rows[2], (big + 2, "the same id with its own text", "z")]
    kept = simhash_dedup.keep_one_per_group(spark.createDataFrame(rows, "doc_id long, text string, row string"))
    assert kept.columns == ["doc_id", "text", "row"]
    assert sorted(map(tuple, kept.collect()), key=str) == sorted((rows[i] for i in (1, 2, 4, 6)), key=str)


def test_large_ids_beside_a_missing_one(spark):
    rows = [(2**60 + 1, "a b c d"), (None, "a b c d"), (2**60 + 3, "other words than these"), (None, "alone with no id")]
    got = simhash_dedup.simhash_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    pairs = {(r.doc_id, r.component_id) for r in got}
    assert len(got) == 4
    assert pairs == {(2**60 + 1, 2**60 + 1), (None, 2**60 + 1), (2**60 + 3, 2**60 + 3), (None, None)}
