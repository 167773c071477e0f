"""Find windows of documents that also occur in earlier text, whatever the corpus size.

A text is a row of codes, such as its bytes or one number per word, and a window is a
fixed number of consecutive codes. Every window is anchored at the short gram inside it
that has the smallest hash, so equal windows have equal anchors at equal places.
Neighbouring windows mostly share their anchor and form a run; only runs are shuffled,
about one for every 40 codes, and never single windows.

- A run whose whole stretch of text occurs earlier repeats it as it stands. Runs that
  meet in one task are settled there, so copies cost at most one row per task.
- A run whose anchor occurs nowhere else is new.
- What is left are stretches that share an anchor and differ around it: the edges of
  repeated passages. Their text is fetched, grouped by anchor and compared in full by a
  function that the caller gives.

Stretches around an anchor with very many different surroundings are not gathered. They
go through the same steps once more with anchors nearly as long as a window, which few
of them share, and at last with whole windows as anchors, which leave nothing open.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import reduce

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brewscope.session import materialise

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Different surroundings of one anchor that are compared in one task, at most.
MAX_SHARED = 1_000
# Codes that are hashed at once; longer texts are cut into overlapping pieces.
_PIECE = 1 << 18
_PLACE = (1 << 24) - 1
_RUN = "anchor long, context long, doc_id long, tag int, part long, start long, n int"
_BY_PLACE = ["anchor", "context", "doc_id", "start", "tag"]


@dataclass(frozen=True)
class Windows:
    """Windows of `length` codes with anchors of `anchor` codes. `inside` tells whether
    an earlier place in the same document counts, or only documents with smaller ids."""

    codes: Callable[[bytes], np.ndarray]
    length: int
    anchor: int
    inside: bool


def gram_hashes(h: np.ndarray, size: int, have: int = 1) -> np.ndarray:
    """A 64-bit hash of every `size` consecutive codes, from hashes of `have` codes."""
    h = h.astype(np.uint64, copy=False)
    while have < size:
        step = min(have, size - have)
        mixed = h >> np.uint64(29)
        mixed ^= h
        mixed *= np.uint64(0x9E3779B97F4A7C15)
        h = mixed[:-step] + h[step:]
        h ^= h >> np.uint64(32)
        h *= np.uint64(0xBF58476D1CE4E5B9)
        have += step
    return h


def _pieces(texts: pd.Series, kind: Windows) -> Iterator[list[tuple[int, int, np.ndarray]]]:
    """Lists of (row, first code, codes); every window lies in exactly one piece."""
    held, size = [], 0
    for row, data in enumerate(texts):
        codes = kind.codes(data)
        for at in range(0, len(codes) - kind.length + 1, _PIECE):
            held.append((row, at, codes[at : at + _PIECE + kind.length - 1]))
            size += len(held[-1][2])
            if size >= _PIECE:
                yield held
                held, size = [], 0
    if held:
        yield held


def _runs(pieces: list[tuple[int, int, np.ndarray]], kind: Windows) -> dict[str, np.ndarray]:
    """The runs of windows with one anchor."""
    sizes = np.array([len(p[2]) for p in pieces])
    ends = np.cumsum(sizes)
    grams = gram_hashes(np.concatenate([p[2] for p in pieces]), kind.anchor)
    windows = gram_hashes(grams, kind.length, kind.anchor)
    least = (grams & np.uint64(~_PLACE & 0xFFFFFFFFFFFFFFFF)) | np.arange(len(grams), dtype=np.uint64)
    have, want = 1, kind.length - kind.anchor + 1
    while have < want:
        step = min(have, want - have)
        least = np.minimum(least[:-step], least[step:])
        have += step
    at = (least & np.uint64(_PLACE)).astype(np.int64)
    new = np.ones(len(at) + 1, dtype=bool)
    new[1:-1] = at[1:] != at[:-1]
    # A run also ends with its text; windows across two texts are dropped.
    new[ends[:-1]] = True
    new[ends - kind.length + 1] = True
    first = np.flatnonzero(new)
    first, last = first[:-1], first[1:] - 1
    piece = np.searchsorted(ends, first, side="right")
    whole = first + kind.length <= ends[piece]
    first, last, piece = first[whole], last[whole], piece[whole]
    n = last - first + 1
    # The first and the last window overlap and so give the whole stretch.
    context = gram_hashes(np.stack([windows[first], windows[last] + n.astype(np.uint64)], axis=1).ravel(), 2)[::2]
    return {
        "anchor": grams[at[first]].view(np.int64),
        "context": context.copy().view(np.int64),
        "row": np.array([p[0] for p in pieces])[piece],
        "start": first - (ends - sizes)[piece] + np.array([p[1] for p in pieces])[piece],
        "n": n.astype(np.int32),
    }


def _compare_places(runs: pd.DataFrame, inside: bool) -> tuple[np.ndarray, np.ndarray, int]:
    """For runs in order of context and place: which repeat an earlier one, which are
    the same place once more, and where the last context begins."""
    context, doc, start, tag = (runs[c].to_numpy() for c in ("context", "doc_id", "start", "tag"))
    new = np.ones(len(runs), dtype=bool)
    new[1:] = context[1:] != context[:-1]
    first = np.maximum.accumulate(np.where(new, np.arange(len(runs)), 0))
    earlier = doc != doc[first]
    if inside:
        earlier |= start != start[first]
    again = ~new & ~earlier
    again[1:] &= tag[1:] == tag[:-1]
    return earlier, again, int(first[-1])


def _list_runs(batches: Iterator[pd.DataFrame], kind: Windows) -> Iterator[pd.DataFrame]:
    """Runs to compare with other tasks' runs. Those that repeat a run of the same batch
    are settled: they are joined to longer ones and have the context 0."""
    for pdf in batches:
        found = [_runs(p, kind) for p in _pieces(pdf["data"], kind)]
        if not found:
            continue
        runs = pd.DataFrame({c: np.concatenate([f[c] for f in found]) for c in found[0]})
        row = runs.pop("row").to_numpy()
        for c in ("doc_id", "tag", "part"):
            runs[c] = pdf[c].to_numpy()[row]
        runs["start"] += runs["part"]
        runs = runs.iloc[np.lexsort([runs[c] for c in ("tag", "start", "doc_id", "context")])]
        earlier, again, _ = _compare_places(runs, kind.inside)
        columns = [c.split()[0] for c in _RUN.split(", ")]
        yield runs.loc[~earlier & ~again, columns]
        known = runs[earlier].sort_values(["doc_id", "tag", "start"])
        if len(known):
            doc, tag, start = (known[c].to_numpy() for c in ("doc_id", "tag", "start"))
            end = start + known["n"].to_numpy()
            gap = np.ones(len(known), dtype=bool)
            gap[1:] = (doc[1:] != doc[:-1]) | (tag[1:] != tag[:-1]) | (start[1:] != end[:-1])
            at = np.flatnonzero(gap)
            last = np.append(at[1:], len(known)) - 1
            spread = gram_hashes(np.stack([doc[at], start[at]]).astype(np.uint64).T.ravel(), 2)[::2]
            yield pd.DataFrame(
                {"anchor": spread.copy().view(np.int64), "context": 0, "doc_id": doc[at], "tag": tag[at], "part": 0, "start": start[at], "n": end[last] - start[at]}
            )


def _judge(batches: Iterator[pd.DataFrame], inside: bool) -> Iterator[pd.DataFrame]:
    """Read runs in order of anchor, context and place. Give those that repeat an earlier
    one as known, and the first of each context if another context shares its anchor."""
    lead = held = None
    paired = False
    for pdf in batches:
        if not len(pdf):
            continue
        fresh = np.ones(len(pdf) + (lead is not None), dtype=bool)
        if lead is not None:
            pdf = pd.concat([lead, pdf], ignore_index=True)
            fresh[0] = False
        earlier, again, last = _compare_places(pdf, inside)
        settled = (pdf["context"] == 0).to_numpy()
        yield pdf[(earlier | settled) & fresh].assign(known=True)
        rest = pdf[~earlier & ~settled & ~again & fresh]
        lead = pdf.iloc[last : last + 1]
        if held is not None:
            rest = pd.concat([held, rest], ignore_index=True)
        if len(rest):
            anchor = rest["anchor"].to_numpy()
            same = anchor[1:] == anchor[:-1]
            shared = np.append(same, False) | np.append(paired, same)
            yield rest[:-1][shared[:-1]].assign(known=False)
            held, paired = rest[-1:], bool(shared[-1])
    if paired:
        yield held.assign(known=False)


def _cut(batches: Iterator[pd.DataFrame], kind: Windows) -> Iterator[pd.DataFrame]:
    """The codes of every wanted run."""
    for pdf in batches:
        found = []
        for data, part, starts, ns in zip(pdf["data"], pdf["part"], pdf["start"], pdf["n"]):
            codes = kind.codes(data)
            found += [codes[s : s + n + kind.length - 1].tobytes() for s, n in zip((starts - part).tolist(), ns.tolist())]
        if found:
            each = pdf["start"].map(len).to_numpy()
            listed = {c: np.concatenate(pdf[c].to_list()) for c in ("anchor", "start", "crowded")}
            yield pd.DataFrame({"passage": found, **listed, **{c: np.repeat(pdf[c].to_numpy(), each) for c in ("doc_id", "tag")}})


def with_identity(docs: DataFrame) -> DataFrame:
    """(doc_id, tag, data): the text as bytes, and a tag that tells texts of one id apart."""
    return docs.select("doc_id", F.hash("text").alias("tag"), F.coalesce("text", F.lit("")).cast("binary").alias("data"))


def _open_passages(judged: DataFrame, texts: DataFrame, kind: Windows, max_shared: int) -> DataFrame:
    """The codes of all runs that are not known, `crowded` where more than `max_shared`
    of them have the same anchor."""
    rest, key = judged.where("not known"), ["doc_id", "tag", "part"]
    many = rest.groupBy("anchor").count().where(F.col("count") > max_shared)
    wanted = (
        rest.join(many, "anchor", "left")
        .groupBy(*key)
        .agg(F.collect_list(F.struct("anchor", "start", "n", F.col("count").isNotNull().alias("crowded"))).alias("w"))
        .select(*key, "w.anchor", "w.start", "w.n", "w.crowded")
    )
    return texts.join(wanted, key).mapInPandas(
        lambda b: _cut(b, kind), "anchor long, doc_id long, tag int, start long, passage binary, crowded boolean"
    )


def earlier_windows(
    texts: DataFrame,
    kind: Windows,
    compare: Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]],
    max_shared: int = MAX_SHARED,
) -> DataFrame:
    """(doc_id, tag, start, n): the n windows from code `start` on also occur earlier.

    `texts` comes from with_identity(). `compare` gets passages (anchor, doc_id, tag,
    start, passage) in order of their anchor, and returns what of them occurs earlier in
    another passage with that anchor, in the form of the result. Documents without an id
    are compared with nothing. If only other documents count, a window that a document
    has more than once may be listed at its first place alone.
    """
    texts = texts.where("doc_id is not null").withColumn("part", F.lit(0).cast("long"))
    stored = kind.codes(b"").dtype
    found = []
    for anchor in (kind.anchor, kind.length - kind.length // 10, kind.length):
        level = replace(kind, anchor=anchor)
        if found:
            level = replace(level, codes=lambda data: np.frombuffer(data, dtype=stored))
        judged = materialise(
            texts.mapInPandas(lambda b, level=level: _list_runs(b, level), _RUN)
            .repartition("anchor")
            .sortWithinPartitions(*_BY_PLACE)
            .mapInPandas(lambda b: _judge(b, kind.inside), f"{_RUN}, known boolean")
            .drop("context")
        )
        found.append(judged.where("known").select("doc_id", "tag", "start", "n"))
        if anchor == kind.length:
            break
        passages = materialise(_open_passages(judged, texts, level, max_shared))
        found.append(
            passages.where("not crowded")
            .drop("crowded")
            .repartition("anchor")
            .sortWithinPartitions("anchor", "doc_id", "start")
            .mapInPandas(compare, "doc_id long, tag int, start long, n int")
        )
        texts = passages.where("crowded").select("doc_id", "tag", F.col("start").alias("part"), F.col("passage").alias("data"))
        if texts.isEmpty():
            break
    return reduce(DataFrame.unionByName, found)


def with_spans(texts: DataFrame, spans: DataFrame) -> DataFrame:
    """`texts` with the arrays `starts` and `ns` of each text's spans, null if it has none."""
    listed = spans.groupBy("doc_id", "tag").agg(F.collect_list(F.struct("start", "n")).alias("s"))
    return texts.join(listed.select("doc_id", "tag", F.col("s.start").alias("starts"), F.col("s.n").alias("ns")), ["doc_id", "tag"], "left")


def covered(size: int, starts: np.ndarray, ns: np.ndarray, length: int) -> np.ndarray:
    """Which of `size` codes lie in one of the windows."""
    steps = np.zeros(size + 1, dtype=np.int64)
    np.add.at(steps, starts, 1)
    np.add.at(steps, starts + ns + (length - 1), -1)
    return np.cumsum(steps[:-1]) > 0
