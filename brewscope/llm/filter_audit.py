"""What each quality filter removes, alone and after others, in every order.

Each document fails some of the filters. For every part of the corpus and every range
of document ids, a filter has a posting list: the documents it fails, in id order.
Merging the lists of a set of filters gives what the set removes together. Such sets
are sizes that add up over ranges, so no list ever leaves its task, and 32 sizes per
part answer every question about order: what a filter removes after others is the size
with it less the size without it.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from brewscope.llm.tables import read_documents, read_labels
from brewscope.session import materialise

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A: few words, B: few distinct words, C: many capitals, D: odd symbols, E: copy of an
# earlier document.
FILTERS = "ABCDE"
MIN_WORDS = 50
MIN_DISTINCT_PERCENT = 65
MAX_CAPITAL_PERCENT = 5
_CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
_SYMBOLS = b"#$%&*|"
# Documents whose posting lists are merged at once.
_RANGE_ROWS = 1 << 20


def text_failures(text: str) -> int:
    """The filters A to D that a text fails, one bit each."""
    data = text.encode("utf-8", "surrogatepass")
    words = data.split()
    return (
        (len(words) < MIN_WORDS)
        | (100 * len(set(words)) < MIN_DISTINCT_PERCENT * len(words)) << 1
        | (100 * (len(data) - len(data.translate(None, _CAPITALS))) > MAX_CAPITAL_PERCENT * len(text)) << 2
        | (len(data.translate(None, _SYMBOLS)) < len(data)) << 3
    )


@F.pandas_udf(IntegerType())
def _text_failures(texts: pd.Series) -> pd.Series:
    return texts.map(text_failures).astype("int32")


def document_failures(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(doc_id, digest, part, fails, good, toxic) for every row of `docs` (doc_id, text, source).

    `fails` has one bit for each of the filters; `part` is the source, empty for null. A
    null text counts as empty. A copy fails E if another row with a smaller doc_id has its
    text; null ids come after all others. Of several labels of one document any counts.
    """
    text = F.coalesce("text", F.lit(""))
    facts = materialise(
        docs.select(
            "doc_id",
            F.coalesce("source", F.lit("")).alias("part"),
            F.unhex(F.sha2(text, 256)).alias("digest"),
            _text_failures(text).alias("fails"),
        )
    )
    # Only texts that occur twice are joined back; their table has one row per text.
    first = (
        facts.groupBy("digest")
        .agg(F.min("doc_id").alias("first_id"), F.count(F.lit(1)).alias("n"))
        .where("n > 1")
        .select("digest", "first_id")
    )
    known = (
        labels.where("doc_id is not null")
        .groupBy("doc_id")
        .agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    )
    copy = F.col("first_id").isNotNull() & (F.col("doc_id").isNull() | (F.col("first_id") < F.col("doc_id")))
    return (
        facts.join(first, "digest", "left")
        .join(known, "doc_id", "left")
        .select(
            "doc_id",
            "digest",
            "part",
            F.col("fails").bitwiseOR(F.when(copy, 16).otherwise(0)).alias("fails"),
            F.coalesce("good", F.lit(False)).alias("good"),
            F.coalesce("toxic", F.lit(False)).alias("toxic"),
        )
    )


def merge_lists(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The ids in either of two ascending lists, once each. Numpy's stable sort finds the
    two ascending runs and merges them, galloping over stretches that only one has."""
    both = np.sort(np.concatenate([a, b]), kind="stable")
    return both[np.append(True, both[1:] != both[:-1])] if len(both) else both


def _range_sizes(rows: pd.DataFrame, filters: int) -> pd.DataFrame:
    """For every part in `rows` and set of filters, how many documents the set removes.
    The empty set's row holds the number of all documents instead."""
    part, names = pd.factorize(rows["part"])
    order = np.argsort(part, kind="stable")
    part, fails = part[order], rows["fails"].to_numpy()[order]
    marks = [rows[c].to_numpy(dtype=bool)[order] for c in ("good", "toxic")]
    # An id is a document's place by part and doc_id, so one list serves all parts.
    lists = {0: np.arange(0)}
    found = []
    for chosen in range(1 << filters):
        if chosen:
            last = chosen.bit_length() - 1
            only = np.flatnonzero(fails >> last & 1) if chosen == 1 << last else lists[1 << last]
            lists[chosen] = merge_lists(lists[chosen ^ 1 << last], only)
        ids = lists[chosen] if chosen else np.arange(len(part))
        count = lambda of: np.bincount(part[of], minlength=len(names))
        found.append(
            pd.DataFrame({"part": names, "filters": chosen, "n": count(ids), "good": count(ids[marks[0][ids]]), "toxic": count(ids[marks[1][ids]])})
        )
    return pd.concat(found, ignore_index=True)


def removed_by_sets(failures: DataFrame, filters: int) -> DataFrame:
    """(part, filters, n, good, toxic): documents that each set of filters removes."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, size = [], 0
        for pdf in batches:
            held.append(pdf)
            size += len(pdf)
            if size >= _RANGE_ROWS:
                yield _range_sizes(pd.concat(held), filters)
                held, size = [], 0
        if size:
            yield _range_sizes(pd.concat(held), filters)

    # The digest spreads rows that have no id or share one.
    return (
        failures.repartitionByRange("doc_id", "digest")
        .sortWithinPartitions("doc_id")
        .select("part", "fails", "good", "toxic")
        .mapInPandas(run, "part string, filters int, n long, good long, toxic long")
        .groupBy("part", "filters")
        .agg(*(F.sum(c).alias(c) for c in ("n", "good", "toxic")))
    )


def filter_orders(spark: SparkSession, filters: str) -> DataFrame:
    """Every step of every order of `filters`, with the set of filters applied after it."""
    rows = []
    for order in permutations(range(len(filters))):
        name, applied = "".join(filters[f] for f in order), 0
        for step, f in enumerate(order, 1):
            applied |= 1 << f
            rows.append((name, step, 1 << f, applied))
    return spark.createDataFrame(rows, "filter_order string, step int, filter int, applied int")


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One row for each part, order of the filters and step.

    kept: documents left after the step; removed: those the step takes; redundant: those
    it would take had no earlier step done so; unique_fails: those that fail only its
    filter; good_lost, toxic_lost: labelled ones among removed; shapley: what its filter
    removes, summed over all orders. Parts that lose nothing have zeros. No documents
    give no rows. `docs` and `labels` are read as in document_failures.
    """
    sets = materialise(removed_by_sets(document_failures(docs, labels), len(FILTERS)))
    sizes = sets.groupBy("part").agg(F.map_from_entries(F.collect_list(F.struct("filters", "n"))).alias("sizes"))
    steps = filter_orders(docs.sparkSession, FILTERS)
    in_order = Window.partitionBy("part", "filter_order").orderBy("step")
    gain = lambda c: F.col(c) - F.lag(c, 1, 0).over(in_order)
    size = lambda filters: F.col("sizes")[filters]
    every = F.lit((1 << len(FILTERS)) - 1)
    return (
        sets.join(F.broadcast(steps), F.col("filters") == F.col("applied"))
        .withColumns({"removed": gain("n"), "good_lost": gain("good"), "toxic_lost": gain("toxic")})
        .withColumn("shapley", F.sum("removed").over(Window.partitionBy("part", "filter")))
        .join(sizes, "part")
        .select(
            "part",
            "filter_order",
            "step",
            (size(F.lit(0)) - F.col("n")).alias("kept"),
            "removed",
            (size(F.col("filter")) - F.col("removed")).alias("redundant"),
            (size(every) - size(every.bitwiseXOR(F.col("filter")))).alias("unique_fails"),
            "good_lost",
            "toxic_lost",
            "shapley",
        )
    )


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """The audit of all documents, by source."""
    return audit_filters(read_documents(spark, folder), read_labels(spark, folder))
