"""Mixing: targets, permutations, and the words taken against the blocks written."""

from collections import Counter

import numpy as np
import pytest

from brewscope.llm import source_mix


def test_targets_stop_at_three_times_the_size():
    t = source_mix.source_targets(np.array([10, 1000, 1000, 0]), np.array([5.0, 2, 1, 5]))
    assert t.tolist() == pytest.approx([30, 1980 * 2 / 3, 1980 / 3, 0])
    assert source_mix.source_targets(np.array([0, 0]), np.array([5.0, 2])).tolist() == [0, 0]


@pytest.mark.parametrize("size", [1, 2, 3, 16, 17, 1000])
def test_permutation_takes_every_index_once(size):
    n = np.full(size, size)
    out = source_mix.permuted(np.arange(size), n, np.full(size, 12))
    assert sorted(out.tolist()) == list(range(size))


def _docs(spark):
    rows = [(i, " ".join(f"d{i}w{k}" for k in range(i * 37 % 90)), f"s{i % 4}" if i % 4 else None, 1) for i in range(400)]
    rows += [(9000, None, "s1", 1), (9001, "  \n", "lonely", 1), (9002, "x " * 3000, "s2", 1), rows[5], rows[5]]
    return rows, spark.createDataFrame(rows, "doc_id long, text string, source string, size int")


def test_words_taken_are_near_targets_and_match_the_blocks(spark):
    rows, docs = _docs(spark)
    mix = source_mix.Mix(docs, block_words=16, shard_slots=100)
    out = mix.documents().collect()
    assert Counter(r.doc_id for r in out) == Counter(r[0] for r in rows)
    assert all(r["size"] == len((t or "").split()) for r in out for i, t, *_ in rows if i == r.doc_id)
    assert all(0 <= r.taken <= 3 * r["size"] for r in out)
    assert sum({r.source: r.target for r in out}.values()) == pytest.approx(sum(r["size"] for r in out))
    taken = Counter()
    for r in out:
        taken[r.source] += r.taken
    for r in out:
        assert abs(taken[r.source] - r.target) <= 0.05 * r.target + 16
    assert sorted(map(tuple, out), key=str) == sorted(map(tuple, source_mix.Mix(docs, block_words=16, shard_slots=100).documents().collect()), key=str)
    written = Counter()
    for b in mix.blocks().collect():
        words = b.text.split()
        assert 0 < len(words) <= 16
        written[b.source] += len(words)
    assert written == +taken


def test_pieces_rebuild_the_document(spark):
    text = "  Title\n\n- one\n- two\n\n    if x:\n\treturn  y\n" * 9 + "end"
    mix = source_mix.Mix(spark.createDataFrame([(1, text, "s")], "doc_id long, text string, source string"), block_words=7, shard_slots=100)
    pieces = {b.text for b in mix.blocks().collect()}
    rest = text
    while rest:
        piece = next(p for p in sorted(pieces, key=len, reverse=True) if rest.startswith(p))
        rest = rest[len(piece) :]


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    assert source_mix.Mix(docs).documents().count() == 0
    assert source_mix.Mix(docs).blocks().count() == 0
