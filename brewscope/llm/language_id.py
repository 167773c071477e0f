"""Identify the language of texts by naive Bayes over hashed character n-grams.

Texts are reduced to lower-case letters and single blanks; every run of one to three
characters falls into one of `BUCKETS` hash buckets. Training counts buckets per
language on a bounded sample of labelled documents. The matrix of log-probabilities,
buckets by languages, then goes to every task, which scores a text by the rows of the
buckets that it has.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from brewscope.llm.tables import read_documents

cloudpickle.register_pickle_by_value(sys.modules[__name__])

BUCKETS = 1 << 15
UNKNOWN = "und"
# Documents that each language is learned from, at most (in expectation).
DOCS_PER_LANGUAGE = 5_000
# The matrix has a column per language and is held by every task.
MAX_LANGUAGES = 500
_NOT_LETTERS = re.compile(r"[\W\d_]+")
# N-grams that are hashed at once; bounds memory on very long texts.
_BLOCK = 1 << 20


def bucket_counts(text: str | None) -> np.ndarray | None:
    """How often each bucket occurs; None for a text without letters."""
    text = text or ""
    if not any(map(str.isalpha, text)):
        return None
    letters = f" {_NOT_LETTERS.sub(' ', text.lower()).strip()} "
    codes = np.frombuffer(letters.encode("utf-32-le", "surrogatepass"), dtype="<u4").astype(np.uint64)
    counts = np.zeros(BUCKETS, dtype=np.int64)
    for start in range(0, len(codes), _BLOCK):
        part = codes[start : start + _BLOCK + 2]
        gram = np.zeros(len(part), dtype=np.uint64)
        for n in range(1, 4):
            new = min(_BLOCK, len(part) - n + 1)
            if new <= 0:
                break
            gram = (gram[:new] + part[n - 1 : n - 1 + new] + np.uint64(n)) * np.uint64(0x9E3779B97F4A7C15)
            gram ^= gram >> np.uint64(29)
            counts += np.bincount((gram >> np.uint64(20)).astype(np.int64) & (BUCKETS - 1), minlength=BUCKETS)
    return counts


def _train(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    sums: dict[str, np.ndarray] = {}
    for pdf in batches:
        for lang, text in zip(pdf["lang"], pdf["text"]):
            counts = bucket_counts(text)
            if counts is not None:
                sums[lang] = sums.get(lang, 0) + counts
    for lang, counts in sums.items():
        some = np.flatnonzero(counts)
        yield pd.DataFrame({"lang": lang, "bucket": some, "n": counts[some]})


def learn(labelled: DataFrame, docs_per_language: int = DOCS_PER_LANGUAGE) -> tuple[list[str], np.ndarray]:
    """Languages in order and their log-probabilities, from rows (doc_id, text, lang)."""
    rows = labelled.select("doc_id", "text", "lang").where("lang is not null and text is not null")
    known = rows.groupBy("lang").count().limit(MAX_LANGUAGES + 1).collect()
    if len(known) > MAX_LANGUAGES:
        raise ValueError(f"the model takes at most {MAX_LANGUAGES} languages")
    if not known:
        return [], np.zeros((BUCKETS, 0))
    scale = 1 << 30
    cut = F.create_map(*(F.lit(x) for r in known for x in (r["lang"], min(scale, scale * docs_per_language // r["count"]))))
    sample = rows.where(F.pmod(F.xxhash64("doc_id", "text"), F.lit(scale)) < F.element_at(cut, F.col("lang")))
    counts = sample.mapInPandas(_train, "lang string, bucket int, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(set(counts["lang"]))
    table = np.full((BUCKETS, len(languages)), 0.5)
    np.add.at(table, (counts["bucket"].to_numpy(), counts["lang"].map(languages.index).to_numpy(dtype=np.int64)), counts["n"].to_numpy())
    return languages, np.log(table / table.sum(axis=0)).astype(np.float32)


def predict(docs: DataFrame, languages: list[str], table: np.ndarray) -> DataFrame:
    """(doc_id, lang_pred, score) for every row of `docs` (doc_id, text).

    score is the language's share of the posterior probability, all languages being
    equally likely beforehand. A text that is null or has no letter gets `und` and 0,
    and so does every text if no language was learned.
    """
    shared = docs.sparkSession.sparkContext.broadcast(table)

    @F.pandas_udf("lang_pred string, score double")
    def score(texts: pd.Series) -> pd.DataFrame:
        found = []
        for text in texts:
            counts = bucket_counts(text) if languages else None
            if counts is None:
                found.append((UNKNOWN, 0.0))
                continue
            some = np.flatnonzero(counts)
            total = counts[some] @ shared.value[some].astype(np.float64)
            best = int(total.argmax())
            found.append((languages[best], float(1 / np.exp(total - total[best]).sum())))
        return pd.DataFrame(found, columns=["lang_pred", "score"])

    return docs.select("doc_id", score("text").alias("found")).select("doc_id", "found.*")


def held_out() -> Column:
    """Whether a document is kept from training: a quarter of all, by its id."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every document, learned from those not held out."""
    docs = read_documents(spark, folder)
    found = predict(docs, *learn(docs.where(~held_out())))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
