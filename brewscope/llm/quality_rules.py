"""Quality rules learned from labelled documents as an ordered decision list.

Text statistics are computed for every document. A bounded sample of labelled
documents then teaches a short list of rules, each a conjunction of thresholds such as
`symbol_share >= 0.13 and upper_share < 0.4`, that pick out poor documents: a rule
grows one threshold at a time on part of the sample, is pruned on the rest, and the
documents it covers are set aside before the next rule is learned. The list becomes
one conditional Spark expression, so judging documents needs no model at run time.
"""

from __future__ import annotations

import sys
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from brewscope.llm.tables import read_documents, read_labels

cloudpickle.register_pickle_by_value(sys.modules[__name__])

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
# Labelled documents that the rules are learned from, at most (in expectation).
MAX_TRAINING_ROWS = 20_000
SHARES = ["symbol_share", "upper_share", "repeat_share", "dup_line_share", "word_length"]
_COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_upper", "n_lower"]
_WHITE = b" \t\n\x0b\x0c\r"
_UPPER = bytes(range(ord("A"), ord("Z") + 1))


def repeated_words(words: list[bytes]) -> int:
    """How many words lie in a window of three words that occurs twice or more."""
    if len(words) < 4:
        return 0
    h = np.fromiter(map(hash, words), dtype=np.int64, count=len(words)).view(np.uint64)
    windows = (h[:-2] * np.uint64(0x9E3779B97F4A7C15) + h[1:-1]) * np.uint64(0xC2B2AE3D27D4EB4F) + h[2:]
    order = np.argsort(windows, kind="stable")
    same = windows[order[1:]] == windows[order[:-1]]
    if not same.any():
        return 0
    at = np.concatenate([order[1:][same], order[:-1][same]])
    covered = np.zeros(len(words), dtype=bool)
    for shift in range(3):
        covered[at + shift] = True
    return int(covered.sum())


def text_statistics(text: str | None) -> tuple[int, ...]:
    """The values of one text in the order of the count columns."""
    text = text or ""
    data = text.encode("utf-8", "surrogatepass")
    words = data.split()
    lines = [line for line in data.split(b"\n") if line.strip()]
    without = lambda drop: len(data) - len(data.translate(None, drop))
    return (
        len(words),
        len(text) - without(_WHITE),
        without(b"#*$%&|<>"),
        len(lines) - len(set(lines)),
        repeated_words(words),
        len(lines),
        without(_UPPER),
        without(_UPPER.lower()),
    )


def with_statistics(docs: DataFrame) -> DataFrame:
    """Every row of `docs` as the struct `doc`, with the counts and shares of its text and `base_failed`."""

    @F.pandas_udf(", ".join(f"{c} long" for c in _COUNTS))
    def count(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([text_statistics(t) for t in texts], columns=_COUNTS, dtype="int64")

    share = lambda part, whole: F.when(whole > 0, part / whole).otherwise(0.0)
    return docs.select(F.struct("*").alias("doc"), count("text").alias("counts")).select("doc", "counts.*").select(
        "*",
        share(F.col("n_symbols"), F.col("word_chars")).alias("symbol_share"),
        share(F.col("n_upper"), F.col("n_upper") + F.col("n_lower")).alias("upper_share"),
        share(F.col("n_repeat_words"), F.col("n_words")).alias("repeat_share"),
        share(F.col("n_dup_lines"), F.col("n_lines")).alias("dup_line_share"),
        share(F.col("word_chars"), F.col("n_words")).alias("word_length"),
        (
            (F.col("n_words") < MIN_WORDS)
            | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
        ).alias("base_failed"),
    )


@dataclass(frozen=True)
class Threshold:
    """`feature >= value` if `at_least`, else `feature < value`."""

    feature: str
    at_least: bool
    value: float

    def holds(self, rows: pd.DataFrame) -> np.ndarray:
        x = rows[self.feature].to_numpy()
        return x >= self.value if self.at_least else x < self.value

    def column(self) -> Column:
        c = F.col(self.feature)
        return c >= self.value if self.at_least else c < self.value


def _covered(rule: list[Threshold], rows: pd.DataFrame) -> np.ndarray:
    out = np.ones(len(rows), dtype=bool)
    for t in rule:
        out &= t.holds(rows)
    return out


def _grow(rows: pd.DataFrame, poor: np.ndarray, features: list[str]) -> list[Threshold]:
    """Add the threshold of the greatest information gain until only poor rows are covered."""
    rule: list[Threshold] = []
    inside = np.ones(len(rows), dtype=bool)
    while (inside & ~poor).any():
        p, n = (inside & poor).sum(), (inside & ~poor).sum()
        best, best_gain = None, 1e-9
        for feature in features:
            x = rows[feature].to_numpy()
            cuts = np.unique(np.quantile(x[inside], np.linspace(0, 1, 65)))
            for value in (cuts[1:] + cuts[:-1]) / 2:
                for at_least in (True, False):
                    now = inside & (x >= value if at_least else x < value)
                    p1, n1 = (now & poor).sum(), (now & ~poor).sum()
                    if p1:
                        gain = p1 * (np.log2(p1 / (p1 + n1)) - np.log2(p / (p + n)))
                        if gain > best_gain:
                            best, best_gain = Threshold(feature, at_least, float(value)), gain
        if best is None:
            break
        rule.append(best)
        inside &= best.holds(rows)
    return rule


def learn_rules(
    rows: pd.DataFrame, poor: np.ndarray, features: list[str] = SHARES, min_precision: float = 0.95, max_rules: int = 20
) -> list[list[Threshold]]:
    """An ordered list of rules that cover poor rows; empty if no rule is precise enough."""
    rules: list[list[Threshold]] = []
    third = np.arange(len(rows)) % 3 == 2
    while len(rules) < max_rules and (poor & ~third).any():
        rule = _grow(rows[~third], poor[~third], features)
        # Prune: keep the opening thresholds that do best on the rows held back.
        worth = []
        for k in range(1, len(rule) + 1):
            hit = _covered(rule[:k], rows) & third
            p, n = (hit & poor).sum(), (hit & ~poor).sum()
            worth.append(((p - n) / (p + n + 1), k))
        if not worth:
            break
        rule = rule[: max(worth, key=lambda w: (w[0], -w[1]))[1]]
        hit = _covered(rule, rows)
        if (hit & poor).sum() < max(3, min_precision * hit.sum()):
            break
        rules.append(rule)
        rows, poor, third = rows[~hit], poor[~hit], third[~hit]
    return rules


def rules_column(rules: list[list[Threshold]]) -> Column:
    """The number of the first rule that holds, from 1; null if none does."""
    out = F.lit(None).cast("int")
    for number, rule in reversed(list(enumerate(rules, 1))):
        test = rule[0].column()
        for t in rule[1:]:
            test = test & t.column()
        out = F.when(test, number).otherwise(out)
    return out


def training_rows(docs: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS) -> pd.DataFrame:
    """Shares and quality of labelled documents, `max_rows` in expectation.

    They are chosen by a hash of their id before any text is read, so no more than those
    reach the driver. Of rows with one doc_id one counts.
    """
    known = labels.where("doc_id is not null and quality is not null").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    scale = 1 << 30
    cut = min(scale, scale * max_rows // max(1, known.count()))
    chosen = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(scale)) < cut)
    return (
        with_statistics(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"))
        .where(~F.col("base_failed"))
        .groupBy(F.col("doc.doc_id").alias("doc_id"))
        .agg(F.min(F.struct(*SHARES, "doc.quality")).alias("r"))
        .orderBy(F.xxhash64("doc_id"))
        .select("r.*")
        .toPandas()
    )


def judged(docs: DataFrame, labels: DataFrame, max_training_rows: int = MAX_TRAINING_ROWS) -> DataFrame:
    """Every row of `docs` as the struct `doc`, with statistics and verdict.

    `labels` (doc_id, quality) marks known documents: 0 poor, else good; rows with a
    null are ignored, and a document labelled twice counts as poor if any label says so.
    `kept` is false where `base_failed`, or where a rule covers the document; `rule` is
    that rule's number. A null text counts as empty and fails the base rule. Without
    labels of both kinds there are no rules, and the base rule decides alone. The verdict
    belongs to the row: ids may be null or repeated.
    """
    sample = training_rows(docs, labels, max_training_rows)
    rules = learn_rules(sample, (sample["quality"] == 0).to_numpy())
    return with_statistics(docs).withColumn("rule", rules_column(rules)).withColumn(
        "kept", ~F.col("base_failed") & F.col("rule").isNull()
    )


def judge_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """doc_id, statistics and verdict of every row of `docs` (doc_id, text), as in judged()."""
    return judged(docs, labels).select("doc.doc_id", *_COUNTS, *SHARES, "base_failed", "kept", "rule")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, base verdict and final verdict of every document."""
    return judge_documents(read_documents(spark, folder), read_labels(spark, folder)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "rule"
    )


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of `docs` that the rules keep, all columns unchanged."""
    return judged(docs, labels).where("kept").select("doc.*")
