"""Prepare a corpus of documents for training a language model.

STAGES lists the steps in order. Each takes (spark, docs, folder) and returns what it
keeps; all but the last keep the columns of `documents`. run() applies them one after
the other and writes each result as Parquet, so a lost executor costs at most one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from brewscope.llm import decontamination, personal_data, quality_rules, simhash_dedup, source_mix, tables
from brewscope.session import materialise


def quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the learned quality rules reject."""
    return quality_rules.keep_good(docs, tables.read_labels(spark, folder))


def near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return simhash_dedup.keep_one_per_group(docs)


def benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return decontamination.drop_leaking(docs, tables.read_benchmark(spark, folder))


def redaction(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data in the texts by marks."""
    return personal_data.redact(docs)


def mixing(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Mix the sources to their weights: one row for each block of the training set."""
    return source_mix.Mix(docs).blocks()


STAGES = [
    ("quality rules", quality),
    ("near-duplicates", near_duplicates),
    ("benchmark leaks", benchmark_leaks),
    ("personal data", redaction),
    ("source mix", mixing),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in `folder`."""
    docs = tables.read_documents(spark, folder)
    for _, stage in STAGES[:-1]:
        docs = materialise(stage(spark, docs, folder))
    return STAGES[-1][1](spark, docs, folder)
