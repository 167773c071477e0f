"""Remove text that repeats earlier text, found as maximal repeats in suffix arrays.

A maximal repeat is a string that occurs several times and that no occurrence-keeping
extension makes longer. In a suffix array with the common prefix lengths of neighbours,
every interval of suffixes that share a prefix is a node of a tree. A stack-scan visits
the nodes, and those whose occurrences have different characters before them are the
maximal repeats, with all of their occurrences. Of each repeat, every occurrence but
the earliest goes. A byte is removed exactly if a string of `MIN_BYTES` bytes covers it
that also starts earlier.

No suffix array of a whole corpus is built. Passages that can share a long string meet
by their anchors, and each task indexes the passages that it got, shard by shard.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brewscope.llm.passages import MAX_SHARED, Windows, covered, earlier_windows, gram_hashes, with_identity, with_spans
from brewscope.llm.tables import read_documents

cloudpickle.register_pickle_by_value(sys.modules[__name__])

MIN_BYTES = 100
_ANCHOR_BYTES = 32
# Bytes of passages that one suffix array holds, about.
_SHARD_BYTES = 1 << 20


def byte_codes(data: bytes) -> np.ndarray:
    return np.frombuffer(data, dtype=np.uint8)


def suffix_array(texts: list[bytes], depth: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The joined codes, their suffixes in order, and the common prefix of each with the
    one before it. Texts end in marks that equal nothing. Suffixes are told apart by
    their first `depth` codes at least."""
    sizes = np.array([len(t) + 1 for t in texts])
    ends = np.cumsum(sizes)
    codes = np.frombuffer(b"\0".join(texts) + b"\0", dtype=np.uint8).astype(np.int64)
    codes[ends - 1] = 256 + np.arange(len(texts))
    rank, span = codes, 1
    ranks = [(1, rank)]
    while True:
        beyond = np.full(len(codes), -1, dtype=np.int64)
        beyond[:-span] = rank[span:]
        key = (rank << 32) | (beyond + 1)
        order = np.argsort(key, kind="stable")
        ordered = key[order]
        rank = np.empty(len(codes), dtype=np.int64)
        rank[order] = np.append(0, np.cumsum(ordered[1:] != ordered[:-1]))
        span *= 2
        if span >= depth or span >= len(codes):
            break
        ranks.append((span, rank))
    a, b = order[:-1].copy(), order[1:].copy()
    shared = np.zeros(len(a), dtype=np.int64)
    for span, rank in [(span, rank), *reversed(ranks)]:
        inside = (a < len(codes)) & (b < len(codes))
        same = np.zeros(len(a), dtype=bool)
        same[inside] = rank[a[inside]] == rank[b[inside]]
        shared[same] += span
        a[same] += span
        b[same] += span
    return codes, order, np.append(0, shared)


def maximal_repeats(texts: list[bytes], min_bytes: int) -> Iterator[tuple[int, np.ndarray]]:
    """(length, places) of every maximal repeat of at least `min_bytes` bytes; places
    count through the texts joined with one byte after each."""
    if not texts:
        return
    codes, order, shared = suffix_array(texts, max(map(len, texts)))
    before = np.where(order > 0, codes[order - 1], -1)
    various = -2
    # Starts of texts equal nothing, like the marks before them.
    before = np.where((before < 0) | (before > 255), various, before).tolist()
    long = shared >= min_bytes
    # Suffixes that share enough with a neighbour; the rest closes all intervals.
    at = np.flatnonzero(long | np.append(long[1:], False))
    lengths = np.where(long[at], shared[at], 0).tolist()
    stack: list[list[int]] = []  # [common length, first suffix, character before or `various`]
    previous = -1
    for i, length in zip(at.tolist(), lengths):
        left, seen = i - 1, None
        while stack and stack[-1][0] > length:
            size, left, seen = stack.pop()
            if seen == various:
                yield size, order[left : previous + 1]
            if stack and stack[-1][0] >= length and stack[-1][2] != seen:
                stack[-1][2] = various
        if length and (not stack or stack[-1][0] < length):
            stack.append([length, left, before[i - 1] if seen is None else seen])
        if stack and stack[-1][2] != before[i]:
            stack[-1][2] = various
        previous = i
    while stack:
        size, left, seen = stack.pop()
        if seen == various:
            yield size, order[left : previous + 1]
        if stack and stack[-1][2] != seen:
            stack[-1][2] = various


def _repeated_parts(texts: list[bytes], min_bytes: int) -> tuple[list[bytes], np.ndarray, np.ndarray]:
    """Each text from its first to its last window that comes again anywhere, with the
    number of the text and where the part begins in it. Texts without any are left out."""
    sizes = np.array([len(t) for t in texts])
    begins, windows = np.cumsum(sizes) - sizes, sizes - min_bytes + 1
    text = np.repeat(np.arange(len(texts)), windows)
    inside = np.arange(len(text)) - np.repeat(np.cumsum(windows) - windows, windows)
    hashes = gram_hashes(byte_codes(b"".join(texts)), min_bytes)[begins[text] + inside]
    order = np.argsort(hashes)
    same = np.flatnonzero(hashes[order[1:]] == hashes[order[:-1]])
    again = np.zeros(len(text), dtype=bool)
    again[order[same]] = again[order[same + 1]] = True
    text, inside = text[again], inside[again]
    first = np.flatnonzero(np.diff(text, prepend=-1))
    last = np.append(first[1:], len(text))[: len(first)] - 1
    parts = [texts[t][a : b + min_bytes] for t, a, b in zip(text[first].tolist(), inside[first].tolist(), inside[last].tolist())]
    return parts, text[first], inside[first]


def _later_occurrences(shard: pd.DataFrame, min_bytes: int) -> pd.DataFrame:
    """The windows of a shard's passages that occur earlier in it."""
    parts, row, cut = _repeated_parts(shard["passage"].tolist(), min_bytes)
    doc, tag, start = (shard[c].to_numpy()[row] for c in ("doc_id", "tag", "start"))
    sizes = np.array([len(p) + 1 for p in parts], dtype=np.int64)
    part = np.repeat(np.arange(len(parts)), sizes)
    at = np.arange(len(part)) - (np.cumsum(sizes) - sizes - start - cut)[part]
    when = (np.unique(doc, return_inverse=True)[1][part] << 40) | at
    steps = np.zeros(len(part) + 1, dtype=np.int64)
    for length, places in maximal_repeats(parts, min_bytes):
        later = places[when[places] > when[places].min()]
        steps[later] += 1
        steps[later + (length - min_bytes + 1)] -= 1
    edges = np.flatnonzero(np.diff(np.cumsum(steps) > 0, prepend=False))
    first, end = edges[::2], edges[1::2]
    return pd.DataFrame({"doc_id": doc[part[first]], "tag": tag[part[first]], "start": at[first], "n": end - first})


def _compare(batches: Iterator[pd.DataFrame], min_bytes: int) -> Iterator[pd.DataFrame]:
    held = None
    for pdf in batches:
        held = pdf if held is None else pd.concat([held, pdf], ignore_index=True)
        size = held["passage"].str.len().cumsum().to_numpy()
        anchor = held["anchor"].to_numpy()
        # Shards end between two anchors; the last anchor may go on in the next batch.
        ends = np.flatnonzero(anchor[1:] != anchor[:-1]) + 1
        begin = 0
        while len(ends):
            base = size[begin - 1] if begin else 0
            end = int(ends[min(np.searchsorted(size[ends - 1], base + _SHARD_BYTES), len(ends) - 1)])
            yield _later_occurrences(held[begin:end], min_bytes)
            begin, ends = end, ends[ends > end]
        held = held[begin:]
    if held is not None and len(held):
        yield _later_occurrences(held, min_bytes)


def remove_repeats(docs: DataFrame, min_bytes: int = MIN_BYTES, max_shared: int = MAX_SHARED) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept) for every row of `docs` (doc_id, text).

    A byte of the UTF-8 text is removed if a string of `min_bytes` bytes covers it that
    also starts earlier: in a document with a smaller doc_id, or earlier in the same one.
    Matches never cross documents and are judged on the input. n_spans counts the removed
    runs of bytes, and kept is what stays, which may end within a character. A null text
    counts as empty. Repeated rows are one document and give repeated results; texts that
    share a doc_id are compared by their places; rows without a doc_id are kept whole.
    """
    kind = Windows(byte_codes, min_bytes, min(_ANCHOR_BYTES, min_bytes), inside=True)
    texts = with_identity(docs)
    spans = earlier_windows(texts, kind, lambda b: _compare(b, min_bytes), max_shared)

    @F.pandas_udf("n_bytes long, n_removed long, n_spans long, kept binary")
    def finish(texts: pd.Series, starts: pd.Series, ns: pd.Series) -> pd.DataFrame:
        rows = []
        for data, first, n in zip(texts, starts, ns):
            if first is None:
                rows.append((len(data), 0, 0, data))
                continue
            gone = covered(len(data), first, n, min_bytes)
            edges = np.count_nonzero(gone[1:] & ~gone[:-1]) + int(gone[0])
            rows.append((len(data), int(gone.sum()), edges, byte_codes(data)[~gone].tobytes()))
        return pd.DataFrame(rows, columns=["n_bytes", "n_removed", "n_spans", "kept"])

    return with_spans(texts, spans).select("doc_id", finish("data", "starts", "ns").alias("found")).select("doc_id", "found.*")


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What stays of every document, as counts and a digest."""
    return remove_repeats(read_documents(spark, folder)).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")
    )
