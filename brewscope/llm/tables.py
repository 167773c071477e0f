"""Readers of the text tables in a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """doc_id, text, lang, source, n_chars."""
    return spark.read.parquet(f"{folder}/documents.parquet")


def read_pages(spark: SparkSession, folder: str) -> DataFrame:
    """page_id, url, html."""
    return spark.read.parquet(f"{folder}/pages.parquet")


def read_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """item_id, text."""
    return spark.read.parquet(f"{folder}/benchmark.parquet")


def read_labels(spark: SparkSession, folder: str) -> DataFrame:
    """doc_id, quality, toxic."""
    return spark.read.parquet(f"{folder}/labels.parquet")


def read_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """vec_id, embedding, label."""
    return spark.read.parquet(f"{folder}/embeddings.parquet")
