"""Remove passages that documents with smaller ids have too, found by suffix automata.

A suffix automaton accepts every run of words of the texts that were added to it. Read
against it, a new text gives its matching statistics: after each word, how many of the
latest words are known as a run. Where that reaches `MIN_WORDS`, the words are removed.

The text to compare with grows with the corpus, so it is neither broadcast nor indexed
whole. It is sharded by the anchors of its passages: each shard gets the passages that
can match in it, in order of their documents, and its automaton holds what it has read
so far.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pandas as pd
import xxhash
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brewscope.llm.passages import MAX_SHARED, Windows, covered, earlier_windows, gram_hashes, with_identity, with_spans
from brewscope.llm.tables import read_documents

cloudpickle.register_pickle_by_value(sys.modules[__name__])

MIN_WORDS = 50
_ANCHOR_WORDS = 12


def word_codes(data: bytes) -> np.ndarray:
    """A hash of each word; words are split at ASCII white space."""
    words = data.split()
    return np.fromiter(map(xxhash.xxh64_intdigest, words), dtype=np.uint64, count=len(words))


class SuffixAutomaton:
    """Accepts every run of words of the texts added to it."""

    def __init__(self) -> None:
        self.follow: list[dict[int, int]] = [{}]
        self.link, self.size = [-1], [0]

    def _state(self, size: int, follow: dict[int, int], link: int) -> int:
        self.follow.append(follow)
        self.size.append(size)
        self.link.append(link)
        return len(self.size) - 1

    def _split(self, state: int, word: int, to: int) -> int:
        """The state after `word` for runs no longer than those of `state`."""
        if self.size[to] == self.size[state] + 1:
            return to
        short = self._state(self.size[state] + 1, dict(self.follow[to]), self.link[to])
        self.link[to] = short
        while state >= 0 and self.follow[state].get(word) == to:
            self.follow[state][word] = short
            state = self.link[state]
        return short

    def add(self, words: list[int]) -> None:
        last = 0
        for word in words:
            if word in self.follow[last]:
                last = self._split(last, word, self.follow[last][word])
                continue
            new, state = self._state(self.size[last] + 1, {}, 0), last
            while state >= 0 and word not in self.follow[state]:
                self.follow[state][word] = new
                state = self.link[state]
            if state >= 0:
                self.link[new] = self._split(state, word, self.follow[state][word])
            last = new

    def matching(self, words: list[int]) -> np.ndarray:
        """For each word, the length of the longest accepted run that ends with it."""
        out, state, length = np.zeros(len(words), dtype=np.int64), 0, 0
        for i, word in enumerate(words):
            while state and word not in self.follow[state]:
                state = self.link[state]
                length = self.size[state]
            if word in self.follow[state]:
                state = self.follow[state][word]
                length += 1
            out[i] = length
        return out


def _compare(batches: Iterator[pd.DataFrame], min_words: int) -> Iterator[pd.DataFrame]:
    """The windows of passages that passages of smaller documents in their shard have."""
    shard, anchor, doc = SuffixAutomaton(), None, None
    waiting: list[list[int]] = []
    for pdf in batches:
        found = []
        for a, doc_id, tag, start, passage in pdf.itertuples(index=False, name=None):
            if a != anchor:
                shard, anchor, doc, waiting = SuffixAutomaton(), a, doc_id, []
            elif doc_id != doc:
                for words in waiting:
                    shard.add(words)
                doc, waiting = doc_id, []
            words = np.frombuffer(passage, dtype=np.uint64).tolist()
            waiting.append(words)
            if len(shard.size) > 1:
                known = np.flatnonzero(shard.matching(words) >= min_words) - (min_words - 1)
                for _, run in groupby(enumerate(known.tolist()), lambda x: x[1] - x[0]):
                    run = [at for _, at in run]
                    found.append((doc_id, tag, start + run[0], len(run)))
        yield pd.DataFrame(found, columns=["doc_id", "tag", "start", "n"])


def remove_shared_passages(docs: DataFrame, min_words: int = MIN_WORDS, max_shared: int = MAX_SHARED) -> DataFrame:
    """(doc_id, n_words, n_removed, kept) for every row of `docs` (doc_id, text).

    A word is removed if it lies in `min_words` consecutive words that a document with a
    smaller doc_id has as well, judged on the input. Words are separated by ASCII white
    space and compared as they are; kept is what stays, joined by blanks. A null text has
    no words. Rows that share a doc_id are not compared with each other, and rows without
    one are kept whole.
    """
    kind = Windows(word_codes, min_words, min(_ANCHOR_WORDS, min_words), inside=False)
    texts = with_identity(docs)
    spans = earlier_windows(texts, kind, lambda b: _compare(b, min_words), max_shared)

    @F.pandas_udf("n_words long, n_removed long, kept string")
    def finish(texts: pd.Series, starts: pd.Series, ns: pd.Series) -> pd.DataFrame:
        rows = []
        for data, first, n in zip(texts, starts, ns):
            words = data.split()
            gone = np.zeros(len(words), dtype=bool)
            if first is not None:
                # A window may come again in its document and is listed once.
                windows = gram_hashes(word_codes(data), min_words)
                listed = covered(len(windows), first, n, 1)
                again = np.flatnonzero(np.isin(windows, windows[listed]))
                gone = covered(len(words), again, np.ones_like(again), min_words)
            kept = b" ".join(w for w, g in zip(words, gone.tolist()) if not g)
            rows.append((len(words), int(gone.sum()), kept.decode("utf-8")))
        return pd.DataFrame(rows, columns=["n_words", "n_removed", "kept"])

    return with_spans(texts, spans).select("doc_id", finish("data", "starts", "ns").alias("found")).select("doc_id", "found.*")


def documents_without_shared_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What stays of every document, as counts and a digest."""
    return remove_shared_passages(read_documents(spark, folder)).select(
        "doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256")
    )
