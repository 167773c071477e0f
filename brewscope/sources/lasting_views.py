"""Catalog tables and views that every session can query by name.

The tables are ordinary Spark tables, and a view is SQL over them, so it follows when their
rows are replaced. Measures that take whole jobs to compute are tables as well, named
`<view>_rows`, and are replaced together with the tables that they come from.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from brewscope.sources.store import by_month

_PARTITIONS = {"purchases": ["purchase_month"]}


def _laid_out(frames: dict[str, DataFrame]) -> dict[str, DataFrame]:
    return {name: by_month(df) if name == "purchases" else df for name, df in frames.items()}


def create_tables(frames: dict[str, DataFrame], location: str, database: str) -> None:
    """Store each frame as the table `<database>.<name>` in `location`, in place of an earlier one."""
    for name, df in _laid_out(frames).items():
        df.sparkSession.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
        writer = df.write.mode("overwrite").option("path", f"{location.rstrip('/')}/{name}")
        writer.partitionBy(*_PARTITIONS.get(name, [])).saveAsTable(f"{database}.{name}")


def replace_rows(frames: dict[str, DataFrame], database: str) -> None:
    """Replace all rows of existing tables; views over them stay as they are."""
    for name, df in _laid_out(frames).items():
        df.write.insertInto(f"{database}.{name}", overwrite=True)


def create_views(spark: SparkSession, queries: dict[str, str], database: str) -> None:
    for name, query in queries.items():
        spark.sql(f"CREATE OR REPLACE VIEW {database}.{name} AS {query}")
