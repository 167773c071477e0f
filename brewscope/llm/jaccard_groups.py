"""Group documents whose sets of word shingles are similar, by pivots in Jaccard distance.

Jaccard distance (1 - intersection / union) is a metric, so a pivot whose distances are
known rules out pairs: two documents within `reach` of each other differ by at most
`reach` in their distance to any pivot.

Nearly all pairs of documents share nothing and are 1 apart, where pivots tell nothing.
A pivot's region therefore holds the documents that share one of their key shingles with
it. Key shingles are those that come first in a fixed order, with common ones last; as
many are taken as it needs for any two similar documents to have one in common. Of the
documents of about one size that have a key shingle, the first is the pivot, so similar
documents always meet in the region of some pivot. A document is copied to every region
that it can have a partner in.

1. Each region compares its documents with its pivot. Those in reach are linked to it,
   which joins a crowd of near copies without comparing them pair by pair.
2. Documents that are still apart from their pivot's group are compared with the rest of
   the region, where the distances to the pivot allow a link.

Copies of one set are a single document here. Large regions are dealt to many tasks,
and no task holds more than a bounded number of sets.
"""

from __future__ import annotations

import hashlib
import math
import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brewscope.llm.passages import gram_hashes
from brewscope.llm.repeated_words import word_codes
from brewscope.llm.tables import read_documents
from brewscope.operators.components import connected_components
from brewscope.session import materialise

cloudpickle.register_pickle_by_value(sys.modules[__name__])

SHINGLE_WORDS = 4
MIN_PERCENT = 85
# Shingles that come last in the order, at most: the most frequent of those in over two documents.
MAX_COMMON = 1 << 21
# Documents of a region that one task holds, and that it compares with them.
HELD = 200
READ = 500
# Shingles are counted if their hash is in the lowest fifth; keys seldom reach further.
_COUNTED = np.uint64((1 << 64) // 5)
_MARKS = 24
_PIECE = 1 << 22


def shingle_set(text: str | None, words: int) -> np.ndarray:
    """Ascending hashes of the distinct shingles; a text of fewer words is one shingle."""
    codes = word_codes((text or "").encode("utf-8", "surrogatepass").lower())
    return np.unique(gram_hashes(codes, min(words, len(codes)))) if len(codes) else codes


def _marks_of_common(docs: DataFrame, words: int, max_common: int) -> np.ndarray:
    """One mark for each value of a shingle's last bits, set if a common shingle has it.

    The table has a fixed size. A rare shingle may share the mark of a common one: the
    order stays the same for all documents, which is all that correctness needs.
    """

    def low(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            held, size = [], 0
            for text in pdf["text"]:
                found = shingle_set(text, words)
                held.append(found[: np.searchsorted(found, _COUNTED)])
                size += len(held[-1])
                if size >= _PIECE:
                    yield pd.DataFrame({"shingle": np.concatenate(held).view(np.int64)})
                    held, size = [], 0
            if held:
                yield pd.DataFrame({"shingle": np.concatenate(held).view(np.int64)})

    counts = materialise(
        docs.select("text")
        .mapInPandas(low, "shingle long")
        .groupBy("shingle")
        .agg(F.count(F.lit(1)).alias("n"))
        .where("n > 2")
        .select("shingle", F.floor(F.log2("n")).alias("doublings"))
    )
    least, room = 64, max_common
    for row in counts.groupBy("doublings").count().orderBy(F.desc("doublings")).collect():
        room -= row["count"]
        if room < 0:
            break
        least = row["doublings"]
    place = F.col("shingle").bitwiseAND(F.lit((1 << _MARKS) - 1))
    rows = (
        counts.where(F.col("doublings") >= least)
        .select(F.shiftright(place, 3).alias("byte"), F.expr("shiftleft(1, cast(shingle & 7 as int))").alias("bit"))
        .groupBy("byte")
        .agg(F.bit_or("bit").alias("bits"))
        .toPandas()
    )
    marks = np.zeros(1 << _MARKS - 3, dtype=np.uint8)
    marks[rows["byte"].to_numpy(np.int64)] = rows["bits"].to_numpy(np.uint8)
    return np.unpackbits(marks, bitorder="little").astype(bool)


def key_shingles(found: np.ndarray, marks: np.ndarray, min_percent: int) -> np.ndarray:
    """The first shingles in order, so many that any similar set has one of them among its own first."""
    count = len(found) - -(-min_percent * len(found) // 100) + 1
    common = marks[(found & np.uint64(len(marks) - 1)).astype(np.int64)]
    return np.concatenate([found[~common][:count], found[common][:count]])[:count]


class HeldSets:
    """Some sets, indexed to intersect another set with all of them at once."""

    def __init__(self, sets: list[np.ndarray]):
        self.sizes = np.array([len(s) for s in sets])
        every, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), self.sizes)
        order = np.argsort(every, kind="stable")
        self.shingles, self.owner = every[order], owner[order]

    def shared(self, other: np.ndarray) -> np.ndarray:
        first = np.searchsorted(self.shingles, other, side="left")
        n = np.searchsorted(self.shingles, other, side="right") - first
        first, n = first[n > 0], n[n > 0]
        at = np.arange(n.sum()) + np.repeat(first - np.cumsum(n) + n, n)
        return np.bincount(self.owner[at], minlength=len(self.sizes))


@dataclass(frozen=True)
class Similarity:
    """Sets of shingles of `words` words are linked from `min_percent` of their union."""

    words: int = SHINGLE_WORDS
    min_percent: int = MIN_PERCENT
    max_common: int = MAX_COMMON
    held: int = HELD
    read: int = READ


def _regions(facts: DataFrame, sets: DataFrame, kind: Similarity) -> DataFrame:
    """(region, node): the pivots, by number, of each of `sets` that has one; `facts` has
    the keys and the number of shingles of every row."""
    several = facts.select(F.explode("keys").alias("key")).groupBy("key").agg(F.count(F.lit(1)).alias("rows")).where("rows > 1")
    # Similar sets have sizes of the same class or of neighbouring ones.
    size = F.floor(F.log("n") / -math.log(kind.min_percent / 100 - 0.001)).cast("int")
    shared = (
        facts.select("node", size.alias("size"), "keys")
        .join(sets.select("node"), "node", "left_semi")
        .select("node", "size", F.explode("keys").alias("key"))
        .join(several, "key")
        .select("key", "node", F.explode(F.array("size", F.col("size") + 1)).alias("size"))
    )
    pivots = shared.groupBy("key", "size").agg(F.min("node").alias("region"), F.count(F.lit(1)).alias("nodes"))
    return (
        shared.join(pivots.where("nodes > 1"), ["key", "size"]).where("node != region").select("region", "node").distinct()
    )


_CELL = ["region", "held_part", "read_part"]


def _cells(df: DataFrame) -> DataFrame:
    """One cell after the other, the sets that it holds before those that it reads."""
    return df.repartition(*_CELL).sortWithinPartitions(*_CELL, F.desc("hold"))


def _parts(of: str, size: int):
    """How many parts of about `size` rows hold `of` rows."""
    return F.ceil(F.col(of) / size).cast("int")


def _part_of(column: str, parts: str):
    return F.pmod(F.xxhash64(column), F.col(parts)).cast("int")


def _pivot_distances(members: DataFrame, texts: DataFrame, kind: Similarity) -> DataFrame:
    """`members` (region, node) with the shingles `shared` with the pivot and the size of the `whole` union."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pivot = None
        for pdf in batches:
            rows = []
            for region, node, hold, text in zip(pdf["region"], pdf["node"], pdf["hold"], pdf["text"]):
                found = shingle_set(text, kind.words)
                if hold:
                    pivot = HeldSets([found])
                else:
                    shared = int(pivot.shared(found)[0])
                    rows.append((region, node, shared, len(found) + int(pivot.sizes[0]) - shared))
            yield pd.DataFrame(rows, columns=["region", "node", "shared", "whole"])

    sizes = members.groupBy("region").agg(F.count(F.lit(1)).alias("n")).withColumn("parts", _parts("n", kind.read))
    read = members.join(sizes, "region").select(
        "region", "node", F.lit(0).alias("held_part"), _part_of("node", "parts").alias("read_part"), F.lit(False).alias("hold")
    )
    pivots = sizes.select(
        "region",
        F.col("region").alias("node"),
        F.lit(0).alias("held_part"),
        F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("read_part"),
        F.lit(True).alias("hold"),
    )
    return _cells(read.unionByName(pivots).join(texts, "node")).select("region", "node", "hold", "text").mapInPandas(
        run, "region long, node long, shared long, whole long"
    )


def _links_apart_from_pivots(members: DataFrame, texts: DataFrame, kind: Similarity) -> DataFrame:
    """(a, b): groups that a link between two documents of a region joins.

    `members` (region, node, far, grp, home) has each document's distance to its pivot,
    its group and the pivot's group. Documents with grp = home need no comparison with
    each other.
    """
    reach = 1 - kind.min_percent / 100 + 1e-9

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        cell, held, sets = None, [], None
        for pdf in batches:
            rows = set()
            for *now, hold, far, group, text in pdf.itertuples(index=False, name=None):
                if now != cell:
                    cell, held, sets = now, [], None
                if hold:
                    held.append((far, group, shingle_set(text, kind.words)))
                    continue
                # Hashing may leave a part of a region without sets to hold.
                if not held:
                    continue
                if sets is None:
                    fars, groups = np.array([h[0] for h in held]), np.array([h[1] for h in held])
                    sets = HeldSets([h[2] for h in held])
                near = (np.abs(fars - far) <= reach) & (groups != group)
                if near.any():
                    found = shingle_set(text, kind.words)
                    shared = sets.shared(found)
                    linked = near & (100 * shared >= kind.min_percent * (len(found) + sets.sizes - shared))
                    rows.update((group, other) for other in np.unique(groups[linked]).tolist())
            yield pd.DataFrame(list(rows), columns=["a", "b"])

    apart = F.col("grp") != F.col("home")
    sizes = (
        members.groupBy("region")
        .agg(F.count(F.lit(1)).alias("n"), F.count_if(apart).alias("n_apart"))
        .where("n > 1 and n_apart > 0")
        .select("region", _parts("n", kind.read).alias("read_parts"), _parts("n_apart", kind.held).alias("held_parts"))
    )
    open_regions = members.join(sizes, "region")
    every = lambda parts: F.explode(F.sequence(F.lit(0), F.col(parts) - 1))
    read = open_regions.select(
        "*", every("held_parts").alias("held_part"), _part_of("node", "read_parts").alias("read_part"), F.lit(False).alias("hold")
    )
    held = open_regions.where(apart).select(
        "*", _part_of("node", "held_parts").alias("held_part"), every("read_parts").alias("read_part"), F.lit(True).alias("hold")
    )
    rows = read.unionByName(held).select(*_CELL, "hold", "node", "far", "grp")
    return (
        _cells(rows.join(texts, "node"))
        .select(*_CELL, "hold", "far", "grp", "text")
        .mapInPandas(run, "a long, b long")
        .distinct()
    )


def similar_groups(docs: DataFrame, kind: Similarity = Similarity()) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every row of `docs` (doc_id, text).

    Two documents are linked if their sets of shingles share at least `min_percent` of
    their union; component_id is the smallest doc_id that links reach, the document's
    own included. Words are separated by ASCII white space, with A-Z in lower case. A
    null text or one without words has no shingles and no links. Repeated rows come back
    repeated. A row without doc_id is linked like others but names no group; a group of
    such rows has a null component_id. Other columns are ignored.
    """
    marks = _marks_of_common(docs, kind.words, kind.max_common)

    @F.pandas_udf("n long, digest binary, keys array<long>")
    def describe(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            found = shingle_set(text, kind.words)
            digest = hashlib.blake2b(found.tobytes(), digest_size=16).digest() if len(found) else None
            rows.append((len(found), digest, key_shingles(found, marks, kind.min_percent).view(np.int64) if len(found) else []))
        return pd.DataFrame(rows, columns=["n", "digest", "keys"])

    identified = docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    facts = materialise(
        identified.select(
            "doc_id", "text_hash", F.monotonically_increasing_id().alias("node"), describe("text").alias("set")
        ).select("doc_id", "text_hash", "node", "set.*")
    )
    # Each different set is one node, named by one of its rows.
    sets = materialise(
        facts.where("n > 0").groupBy("digest").agg(F.min("node").alias("node"), F.min("doc_id").alias("first_id"))
    )
    members = materialise(_regions(facts, sets, kind))
    # Documents are read again, as only some of them are in a region.
    wanted = facts.join(
        members.select("node").union(members.select("region")).distinct(), "node", "left_semi"
    ).select(F.col("doc_id").alias("wanted_id"), F.col("text_hash").alias("wanted_hash"), "node")
    texts = materialise(
        identified.join(
            wanted, F.col("doc_id").eqNullSafe(F.col("wanted_id")) & (F.col("text_hash") == F.col("wanted_hash"))
        ).select("node", "text")
    )
    measured = materialise(_pivot_distances(members, texts, kind))
    linked = F.col("shared") * 100 >= F.col("whole") * kind.min_percent
    stars = materialise(
        connected_components(measured.where(linked).select(F.col("region").alias("a"), F.col("node").alias("b")))
    )
    group_of = lambda node, name: stars.select(F.col("id").alias(node), F.col("component").alias(name))
    apart = (
        measured.select("region", "node", (1 - F.col("shared") / F.col("whole")).alias("far"))
        .join(group_of("node", "grp"), "node", "left")
        .join(group_of("region", "home"), "region", "left")
        .withColumns({"grp": F.coalesce("grp", "node"), "home": F.coalesce("home", "region")})
    )
    joined = connected_components(materialise(_links_apart_from_pivots(materialise(apart), texts, kind)))
    named = (
        sets.join(group_of("node", "grp"), "node", "left")
        .withColumn("grp", F.coalesce("grp", "node"))
        .join(joined.withColumnRenamed("id", "grp"), "grp", "left")
        .select("digest", "first_id", F.coalesce("component", "grp").alias("grp"))
    )
    first = named.groupBy("grp").agg(F.min("first_id").alias("component_id"))
    return facts.join(named.join(first, "grp").select("digest", "component_id"), "digest", "left").select(
        "doc_id",
        F.col("n").alias("n_shingles"),
        F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"),
    )


def shingle_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group of every document by four-word shingles and a similarity of 85%."""
    return similar_groups(read_documents(spark, folder))
