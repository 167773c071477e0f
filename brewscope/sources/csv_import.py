"""Import the headed CSV files of the retail tables into typed tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, NumericType, StringType, StructField, TimestampType

from brewscope.sources.store import VersionedRoot
from brewscope.sources.tables import SCHEMAS, load_csv

IMPORTED = ["markets", "shoppers", "product_catalog", "purchases"]


def _totals(field: StructField) -> Column:
    """The control totals of one column, as a struct of aggregates."""
    c, kind = F.col(field.name), field.dataType
    # The sum of a few large 64-bit keys does not fit 64 bits.
    addend = c.cast("decimal(19,0)") if isinstance(kind, LongType) else c
    number = F.coalesce(F.sum(addend), F.lit(0)) if isinstance(kind, NumericType) else F.lit(None)
    letters = F.coalesce(F.sum(F.length(c)), F.lit(0)) if isinstance(kind, StringType) else F.lit(None)
    latest = F.max(c) if isinstance(kind, (DateType, TimestampType)) else F.lit(None)
    return F.struct(
        F.lit(field.name).alias("column_name"),
        F.count(F.lit(1)).alias("row_count"),
        F.count_if(c.isNull()).alias("null_rows"),
        number.cast("decimal(38,2)").alias("numeric_sum"),
        letters.cast("long").alias("text_characters"),
        latest.cast("timestamp").alias("latest"),
    )


def control_totals(table: DataFrame, name: str) -> DataFrame:
    """One row per column of `table`: rows, nulls, and the sum of numbers, the characters
    of text or the latest date, whichever the column has. The table is read once."""
    row = table.agg(F.array(*map(_totals, table.schema.fields)).alias("columns"))
    return row.select(F.lit(name).alias("table_name"), F.inline("columns"))


def import_csv_tables(spark: SparkSession, csv_folder: str, out: str) -> DataFrame:
    """Load `<csv_folder>/<table>.csv`, a file or a folder of files, for all four tables
    into typed tables under `out` and return their control totals.

    A field that does not fit its column's type fails the import, and the tables of an
    earlier import stay current; otherwise all four are replaced at once.
    """
    root = VersionedRoot(spark, out)
    root.write({name: load_csv(spark, f"{csv_folder.rstrip('/')}/{name}.csv", name) for name in IMPORTED})
    return reduce(DataFrame.unionByName, (control_totals(root.read(name), name) for name in IMPORTED))


def _totals_sql(table: str, field: StructField) -> str:
    name, kind = field.name, field.dataType
    number = f"coalesce(sum({name}), 0)" if isinstance(kind, NumericType) else "NULL"
    letters = f"coalesce(sum(length({name})), 0)" if isinstance(kind, StringType) else "NULL"
    latest = f"max({name})" if isinstance(kind, (DateType, TimestampType)) else "NULL"
    return (
        f"SELECT '{table}' AS table_name, '{name}' AS column_name, count(*) AS row_count, "
        f"count(*) - count({name}) AS null_rows, CAST({number} AS DECIMAL(38,2)) AS numeric_sum, "
        f"CAST({letters} AS BIGINT) AS text_characters, CAST({latest} AS TIMESTAMP) AS latest FROM {table}"
    )


# Reference SQL (DuckDB): the same totals over the tables that the files were written from.
IMPORT_CSV_TABLES_SQL = "\nUNION ALL\n".join(_totals_sql(t, f) for t in IMPORTED for f in SCHEMAS[t].fields)
