"""Near-duplicate documents by SimHash fingerprints, compared around anchor points.

A document's 64-bit fingerprint has a bit set when over half of its shingle hashes have
it set, so similar documents differ in few bits. Two documents are linked when their
fingerprints differ in at most `max_bits` bits, and a group is everything that links
reach.

Finding the links: the anchors are the code words of a covering code. The Hamming code
of 31 bits leaves no 31-bit word more than one bit away from a code word; with one
free bit beside it, it covers 32 bits with radius 1. One such code covers each half of
the fingerprint. Of two fingerprints that differ in at most three bits, one half
differs in at most one, so both lie within radius + 1 = 2 bits of the first one's
nearest anchor there. Every distinct fingerprint is copied to all anchors within that
distance (16 or 17 for a half, whatever the data) and compared only with those whose
nearest anchor it is. Exact copies share one fingerprint and are reduced to one row
before that.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pandas as pd
import xxhash
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from brewscope.llm.tables import read_documents
from brewscope.operators.components import connected_components
from brewscope.session import materialise

cloudpickle.register_pickle_by_value(sys.modules[__name__])

HASH_SEED = 42
# Hash values whose bits are counted at once; bounds memory on very long texts.
_BLOCK = 1 << 16
_WORD_BITS = 31


def text_fingerprint(text: str | None, shingle_words: int) -> int:
    """The SimHash of one text as a signed 64-bit number; 0 for a text without words."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = list(accumulate((len(w) + 1 for w in words)))
    starts = [0, *ends[:-1]]
    last = max(1, len(words) - shingle_words + 1)
    ends = ends[min(shingle_words, len(words)) - 1 :]
    digest = xxhash.xxh64_intdigest
    ones = np.zeros(64, dtype=np.int64)
    for at in range(0, last, _BLOCK):
        hashes = np.array(
            [digest(joined[s : e - 1], HASH_SEED) for s, e in zip(starts[at : min(at + _BLOCK, last)], ends[at:])],
            dtype="<u8",
        )
        bits = np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, 64)
        ones += bits.sum(axis=0, dtype=np.int64)
    set_bits = np.packbits(2 * ones > last, bitorder="little")
    return int(set_bits.view("<i8")[0])


def fingerprint_column(text: Column, shingle_words: int = 3) -> Column:
    """The fingerprint of each text as a long."""

    @F.pandas_udf("long")
    def compute(texts: pd.Series) -> pd.Series:
        return pd.Series([text_fingerprint(t, shingle_words) for t in texts], dtype="int64")

    return compute(text)


def anchor_rows(prints: np.ndarray) -> pd.DataFrame:
    """A row for each anchor within two bits of each half of each fingerprint; `home`
    marks the half's nearest anchor."""
    flip = np.array([0, *(1 << p for p in range(_WORD_BITS))], dtype=np.int64)
    parts = []

    def add(anchor: np.ndarray, rows: np.ndarray | slice, home: bool) -> None:
        parts.append(
            pd.DataFrame({"anchor": anchor[rows], "fingerprint": prints[rows], "home": home})
        )

    everything = slice(None)
    for half in (0, 1):
        value = (prints >> (32 * half)) & 0xFFFFFFFF
        word, free = value & 0x7FFFFFFF, value & 0x80000000
        # Positions of set bits combine to the position of the bit that is off, or 0.
        off = np.zeros(len(prints), dtype=np.int64)
        for p in range(1, _WORD_BITS + 1):
            off ^= np.where(word & flip[p], p, 0)
        nearest = word ^ flip[off]
        key = np.int64(half << 32)
        add(nearest | free | key, everything, True)
        add(nearest | (free ^ 0x80000000) | key, everything, False)
        for p in range(1, _WORD_BITS + 1):
            q = off ^ p
            rows = (off > 0) & (q > p)
            add((word ^ flip[p] ^ flip[q]) | free | key, rows, False)
    return pd.concat(parts, ignore_index=True)


def _copy_to_anchors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        yield anchor_rows(pdf["fingerprint"].to_numpy(np.int64))


def fingerprint_groups(prints: DataFrame, max_bits: int = 2) -> DataFrame:
    """(fingerprint, grp) for every distinct fingerprint; equal grp means that links reach."""
    if not 0 <= max_bits <= 3:
        raise ValueError("the anchors find fingerprints that differ in at most 3 bits")
    distinct = materialise(prints.select("fingerprint").distinct())
    copies = distinct.mapInPandas(_copy_to_anchors, "anchor long, fingerprint long, home boolean")
    home = copies.where("home").select("anchor", F.col("fingerprint").alias("a"))
    links = (
        copies.select("anchor", F.col("fingerprint").alias("b"))
        .join(home, "anchor")
        .where(F.col("a") != F.col("b"))
        .where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits)
        .select("a", "b")
    )
    groups = connected_components(materialise(links)).withColumnRenamed("id", "fingerprint")
    return distinct.join(groups, "fingerprint", "left").select(
        "fingerprint", F.coalesce("component", "fingerprint").alias("grp")
    )


def simhash_groups(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every row of `docs` (doc_id, text).

    component_id is the smallest doc_id that links reach, the document's own included;
    it is null if no document of the group has an id. A null text counts as empty; texts
    without words have fingerprint 0 and are linked like any other. Repeated rows come
    back repeated; other columns are ignored.
    """
    prints = materialise(docs.select("doc_id", fingerprint_column(F.col("text"), shingle_words).alias("fingerprint")))
    first = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    groups = materialise(fingerprint_groups(prints, max_bits).join(first, "fingerprint"))
    named = groups.join(groups.groupBy("grp").agg(F.min("first_id").alias("component_id")), "grp")
    return prints.join(named.select("fingerprint", "component_id"), "fingerprint").select(
        "doc_id", "fingerprint", "component_id"
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint (16 hexadecimal digits) and group of every document."""
    groups = simhash_groups(read_documents(spark, folder))
    return groups.select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def keep_one_per_group(docs: DataFrame) -> DataFrame:
    """The rows of `docs` without near-duplicates: exactly one row of each group stays, all
    of its columns unchanged.

    It is the one with the smallest doc_id; rows without an id come last, and of rows with
    one id any may stay.
    """
    rows = materialise(
        docs.select(
            F.struct("*").alias("doc"),
            F.monotonically_increasing_id().alias("row"),
            fingerprint_column(F.col("text")).alias("fingerprint"),
        )
    )
    order = F.struct(F.col("doc.doc_id").isNull(), "doc.doc_id", "row")
    first = rows.groupBy("fingerprint").agg(F.min(order).alias("first"))
    kept = (
        fingerprint_groups(rows).join(first, "fingerprint").groupBy("grp").agg(F.min("first")["row"].alias("row")).select("row")
    )
    return rows.join(kept, "row", "left_semi").select("doc.*")
