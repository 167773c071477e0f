"""Typed table definitions and readers.

Each table has one fixed schema; files are read with that schema, never inferred, and
columns are selected by name so that a reordered file still lines up.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from brewscope.sources.csv_records import csv_records

_TYPES: dict[str, DataType] = {
    "long": LongType(),
    "int": IntegerType(),
    "string": StringType(),
    "date": DateType(),
    "timestamp": TimestampType(),
}


def _schema(ddl: str) -> StructType:
    """A StructType from "name type, ..." text, without needing a running session."""
    fields = []
    for part in re.split(r",\s*(?![^()]*\))", ddl):
        name, typ = part.strip().split(" ", 1)
        m = re.fullmatch(r"decimal\((\d+),(\d+)\)", typ)
        dtype = DecimalType(int(m.group(1)), int(m.group(2))) if m else _TYPES[typ]
        fields.append(StructField(name, dtype, True))
    return StructType(fields)


SCHEMAS: dict[str, StructType] = {
    "markets": _schema(
        "market_id long, market_name string, population long, "
        "estimated_rent decimal(12,2), market_rank int"
    ),
    "product_catalog": _schema(
        "product_id long, product_name string, price decimal(10,2)"
    ),
    "weight_sets": _schema(
        "weight_set_id long, label string, w_revenue decimal(5,4), "
        "w_rent_ratio decimal(5,4), w_retention decimal(5,4), w_champion decimal(5,4), "
        "w_momentum decimal(5,4), w_concentration decimal(5,4)"
    ),
    "shoppers": _schema("shopper_id long, shopper_name string, market_id long"),
    "purchases": _schema(
        "purchase_id long, purchase_date date, product_id long, shopper_id long, "
        "total decimal(10,2), rating decimal(3,2), loaded_at timestamp"
    ),
    "purchase_feed": _schema(
        "feed_file string, line_no long, ingested_at timestamp, purchase_id string, "
        "purchase_date string, product_id string, shopper_id string, total string, "
        "rating string"
    ),
    "shopper_rekeys": _schema(
        "old_shopper_id long, new_shopper_id long, changed_at timestamp"
    ),
    "shopper_market_history": _schema(
        "shopper_id long, market_id long, valid_from date, recorded_at timestamp"
    ),
    "store_locations": _schema(
        "store_id long, market_id long, opened_on date, closed_on date"
    ),
    "deletion_requests": _schema(
        "request_id long, shopper_id long, requested_at timestamp"
    ),
}


def conform(df: DataFrame, table: str) -> DataFrame:
    """Select and cast the columns of `table` in schema order."""
    schema = SCHEMAS[table]
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read `<folder>/<table>.parquet` with the table's fixed schema."""
    path = f"{folder.rstrip('/')}/{table}.parquet"
    return conform(spark.read.schema(SCHEMAS[table]).parquet(path), table)


def read_tables(spark: SparkSession, folder: str, *tables: str) -> dict[str, DataFrame]:
    return {t: read_table(spark, folder, t) for t in tables}


def load_csv(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read headed CSV files into the table's fixed schema, a large file in many tasks.

    Any field may be quoted, with quotes inside doubled, and quoted text may hold line
    breaks. An empty field is null and a quoted empty one is empty text. A header that does
    not name the table's columns, or a value that does not fit the declared type, fails
    the read.
    """
    schema = SCHEMAS[table]

    def check_header(header: str) -> None:
        columns = re.sub('["\ufeff]', "", header).lower()
        if [c.strip() for c in columns.split(",")] != schema.names:
            raise ValueError(f"{path} has the columns {columns}, not those of {table}")

    records = csv_records(spark, path, check_header)
    # Any text that no field has as nullValue: the default would turn quoted empty text into null.
    options = {"mode": "FAILFAST", "quote": '"', "escape": '"', "multiLine": "true", "nullValue": "\u0000"}
    return records.where("not header").select(F.from_csv("record", schema.toDDL(), options).alias("r")).select("r.*")
