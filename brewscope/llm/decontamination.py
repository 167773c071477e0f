"""Find benchmark items that leaked into documents.

Texts are compared as lower-case words without ASCII punctuation, in shingles of five
words. A leak is a window of a document, as long as the item, whose weighted shingle
similarity with it (the summed smaller counts over the summed larger ones) is at least
0.8. Such a window shares a shingle with the item, so only windows over a shared
shingle are looked at. Each gets a 64-bit SimHash fingerprint, and an index over blocks
of the items' fingerprints returns every item within `RADIUS` bits: with seven blocks
and at most 20 differing bits, one block differs in at most two, and the index lists
each block value under all values that close. The exact similarity then decides.

An item of fewer than five words is a single shingle of its own length, and leaks where
a document has these words in a row.

Documents are read once and never shuffled; the index of the items is broadcast, in
slices of bounded size.
"""

from __future__ import annotations

import sys
from collections import Counter
from functools import reduce
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from brewscope.llm.tables import read_benchmark, read_documents

cloudpickle.register_pickle_by_value(sys.modules[__name__])

SHINGLE_WORDS = 5
MIN_SIMILARITY = 0.8
# Fingerprints of texts at the similarity limit differ in about 10 of 64 bits, with a
# spread of 3, so a radius of 20 loses none in practice.
RADIUS = 20
_BLOCKS = 7
_NEAR = RADIUS // _BLOCKS
# Characters of items that one pass over the documents compares; more take more passes.
CHARS_PER_PASS = 1 << 22
_PLAIN = bytes(
    ord(" ") if c < 128 and not chr(c).isalnum() else c for c in range(256)
)
_EDGES = [round(64 * b / _BLOCKS) for b in range(_BLOCKS + 1)]


def word_hashes(text: str | None) -> np.ndarray:
    words = (text or "").lower().encode("utf-8", "surrogatepass").translate(_PLAIN).split()
    return np.fromiter(map(xxhash.xxh64_intdigest, words), dtype=np.uint64, count=len(words))


def shingle_hashes(words: np.ndarray, size: int = SHINGLE_WORDS) -> np.ndarray:
    """One 64-bit hash for every `size` words in a row; fewer words are one shingle."""
    size = min(size, len(words))
    out = np.full(len(words) - size + 1 if size else 0, size if size < SHINGLE_WORDS else 0, dtype=np.uint64)
    for k in range(size):
        out = (out ^ words[k : k + len(out)]) * np.uint64(0x9E3779B97F4A7C15)
        out ^= out >> np.uint64(32)
    return out


def window_fingerprints(hashes: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """SimHash of the windows of `length` shingles at `starts`."""
    low, high = int(starts.min()), int(starts.max()) + length
    bits = np.unpackbits(hashes[low:high].astype("<u8").view(np.uint8), bitorder="little").reshape(-1, 64)
    sums = np.zeros((len(bits) + 1, 64), dtype=np.int32)
    np.cumsum(bits, axis=0, out=sums[1:])
    ones = sums[starts - low + length] - sums[starts - low]
    return np.packbits(2 * ones > length, axis=1, bitorder="little").view("<u8")[:, 0]


def similarity(a: Counter, b: Counter) -> float:
    both = sum((a & b).values())
    return both / (sum(a.values()) + sum(b.values()) - both)


def _ranges(first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """All places from each `first` up to before its `last`."""
    n = last - first
    return np.arange(n.sum()) + np.repeat(first - np.cumsum(n) + n, n)


class ItemIndex:
    """Benchmark items by their shingles and by the blocks of their fingerprints, as flat arrays."""

    def __init__(self, items: list[tuple[int | None, str]]) -> None:
        listed = [(i, h) for i, h in ((i, word_hashes(text)) for i, text in items) if len(h)]
        self.ids = [i for i, _ in listed]
        self.shingles = [shingle_hashes(h) for _, h in listed]
        short = [(len(h), int(s[0]), n) for n, ((_, h), s) in enumerate(zip(listed, self.shingles)) if len(h) < SHINGLE_WORDS]
        self.short = {
            size: (np.array([v for k, v, _ in short if k == size], dtype=np.uint64), np.array([n for k, _, n in short if k == size]))
            for size in {size for size, _, _ in short}
        }
        long = [n for n, (_, h) in enumerate(listed) if len(h) >= SHINGLE_WORDS]
        pairs = {(h, len(self.shingles[n])) for n in long for h in self.shingles[n].tolist()}
        table = np.array(sorted(pairs), dtype=np.uint64).reshape(-1, 2)
        self.known, self.lengths = table[:, 0].copy(), table[:, 1].astype(np.int64)
        self.marks = np.zeros(1 << 20, dtype=bool)
        self.marks[(self.known & np.uint64(0xFFFFF)).astype(np.int64)] = True
        self.prints = np.zeros(len(listed), dtype=np.uint64)
        for n in long:
            self.prints[n] = window_fingerprints(self.shingles[n], np.zeros(1, dtype=np.int64), len(self.shingles[n]))[0]
        numbers, keys = np.array(long, dtype=np.int32), []
        sizes = np.array([len(self.shingles[n]) for n in long], dtype=np.uint64)
        for b, (low, high) in enumerate(zip(_EDGES, _EDGES[1:])):
            flips = [sum(1 << x for x in bits) for k in range(_NEAR + 1) for bits in combinations(range(high - low), k)]
            own = self._keys(self.prints[numbers], sizes, b)
            keys += [own ^ np.uint64(f) for f in flips]
        every = np.concatenate(keys)
        order = np.argsort(every, kind="stable")
        self.blocks, self.numbers = every[order], np.tile(numbers, len(keys))[order]

    @staticmethod
    def _keys(prints: np.ndarray, lengths: np.ndarray, block: int) -> np.ndarray:
        """Length, number and value of one block of each fingerprint."""
        low, high = _EDGES[block], _EDGES[block + 1]
        value = prints >> np.uint64(low) & np.uint64((1 << high - low) - 1)
        return lengths << np.uint64(16) | np.uint64(block << 12) | value

    def near(self, prints: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Every window and item of `length` shingles that are within the radius of each other."""
        windows, items = [], []
        size = np.full(len(prints), length, dtype=np.uint64)
        for b in range(_BLOCKS):
            keys = self._keys(prints, size, b)
            first, last = np.searchsorted(self.blocks, keys, "left"), np.searchsorted(self.blocks, keys, "right")
            windows.append(np.repeat(np.arange(len(prints)), last - first))
            items.append(self.numbers[_ranges(first, last)])
        window, item = np.unique(np.stack([np.concatenate(windows), np.concatenate(items)]), axis=1)
        close = np.bitwise_count(prints[window] ^ self.prints[item]) <= RADIUS
        return window[close], item[close]

    def _starts(self, hashes: np.ndarray) -> dict[int, np.ndarray]:
        """For each length of items, where windows over a shared shingle start."""
        at = np.flatnonzero(self.marks[(hashes & np.uint64(0xFFFFF)).astype(np.int64)])
        first, last = np.searchsorted(self.known, hashes[at], "left"), np.searchsorted(self.known, hashes[at], "right")
        at, length = np.repeat(at, last - first), self.lengths[_ranges(first, last)]
        starts = {}
        for n in np.unique(length).tolist():
            # A text shorter than the item is compared whole.
            end = max(0, len(hashes) - n)
            p = at[length == n]
            starts[n] = np.unique(_ranges(np.clip(p - n + 1, 0, end), np.minimum(p, end) + 1))
        return starts

    def leaks(self, text: str | None) -> list[tuple[int | None, int, float]]:
        """(item_id, start word, similarity) of the best window for each leaked item."""
        words = word_hashes(text)
        best: dict[int, tuple[float, int]] = {}
        for size, (values, numbers) in self.short.items():
            if len(words) >= size:
                found, first = np.unique(shingle_hashes(words, size), return_index=True)
                place = np.minimum(np.searchsorted(found, values), len(found) - 1)
                held = found[place] == values
                best |= {n: (1.0, -at) for n, at in zip(numbers[held].tolist(), first[place[held]].tolist())}
        if len(words) >= SHINGLE_WORDS:
            hashes = shingle_hashes(words)
            for length, starts in self._starts(hashes).items():
                size = min(length, len(hashes))
                windows, items = self.near(window_fingerprints(hashes, starts, size), length)
                for start, n in zip(starts[windows].tolist(), items.tolist()):
                    score = similarity(Counter(hashes[start : start + size].tolist()), Counter(self.shingles[n].tolist()))
                    if score >= MIN_SIMILARITY and (score, -start) > best.get(n, (0.0, 0)):
                        best[n] = (score, -start)
        return [(self.ids[n], -start, score) for n, (score, start) in sorted(best.items())]


def _leaks(text: Column, index: Broadcast) -> Column:
    names = ("item_id", "start_word", "similarity")

    @F.pandas_udf("array<struct<item_id:long,start_word:long,similarity:double>>")
    def find(texts: pd.Series) -> pd.Series:
        return pd.Series([[dict(zip(names, leak)) for leak in index.value.leaks(t)] for t in texts], dtype=object)

    return find(text)


def _leak_columns(docs: DataFrame, benchmark: DataFrame, chars_per_pass: int) -> list[Column]:
    """For each slice of the items, a column with the list of a text's leaks."""
    items = benchmark.where("text is not null").select("item_id", "text").distinct()
    passes = max(1, -(-(items.agg(F.sum(F.length("text"))).first()[0] or 0) // chars_per_pass))
    share = docs.sparkSession.sparkContext.broadcast
    columns = []
    for k in range(passes):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == k)
        rows = [tuple(r) for r in part.orderBy("item_id", "text").collect()]
        columns.append(_leaks(F.col("text"), share(ItemIndex(rows))))
    return columns


def find_leaks(docs: DataFrame, benchmark: DataFrame, chars_per_pass: int = CHARS_PER_PASS) -> DataFrame:
    """(doc_id, item_id, start_word, similarity): the best window of every document and
    item that match.

    Null and empty texts match nothing; repeated rows of `docs` give repeated results,
    repeated items one. Ids may be null.
    """
    found = [docs.select("doc_id", F.explode(c).alias("leak")) for c in _leak_columns(docs, benchmark, chars_per_pass)]
    return reduce(DataFrame.unionByName, found).select("doc_id", "leak.*")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every document and benchmark item that match."""
    return find_leaks(read_documents(spark, folder), read_benchmark(spark, folder))


def drop_leaking(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of `docs` that hold no benchmark item, all columns unchanged.

    The text of the row itself decides: ids may be null or repeated.
    """
    for column in _leak_columns(docs, benchmark, CHARS_PER_PASS):
        docs = docs.where(F.size(column) == 0)
    return docs
