"""Upserts into the current purchase table.

Every candidate row carries a version key. Stored purchases rank by (loaded_at,
total, rating, product_id, shopper_id, purchase_date); an accepted feed line outranks
any stored row and feed lines rank by (ingested_at, feed_file, line_no). The table
keeps each row's key, so merging is a grouped max of one struct: it is associative,
commutative and idempotent, and the result is the same for any batching, order, or
repeated delivery of the inputs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brewscope.operators.curate import PURCHASE_COLUMNS

STORED, FEED = 0, 1
# Version key columns kept beside the purchase columns in the current table.
KEY_COLUMNS = ["_source", "_source_file", "_source_line"]
_VALUE_ORDER = ["total", "rating", "product_id", "shopper_id", "purchase_date"]


def keyed_from_purchases(purchases: DataFrame) -> DataFrame:
    return purchases.select(
        *PURCHASE_COLUMNS,
        F.lit(STORED).alias("_source"),
        F.lit(None).cast("string").alias("_source_file"),
        F.lit(None).cast("long").alias("_source_line"),
    )


def keyed_from_feed(accepted: DataFrame) -> DataFrame:
    """Accepted feed lines as keyed purchase rows; loaded_at is the ingest time."""
    return accepted.select(
        "purchase_id",
        "purchase_date",
        "product_id",
        "shopper_id",
        "total",
        "rating",
        F.col("ingested_at").alias("loaded_at"),
        F.lit(FEED).alias("_source"),
        F.col("feed_file").alias("_source_file"),
        F.col("line_no").alias("_source_line"),
    )


def merge_keyed(*frames: DataFrame) -> DataFrame:
    """One row per purchase_id: the greatest by version key, key columns kept.

    Rows are partitioned by id first: few ids repeat, so a partial maximum before the
    shuffle would only add a sort.
    """
    rows = frames[0]
    for f in frames[1:]:
        rows = rows.unionByName(f)
    key = F.struct(
        "_source", "loaded_at", "_source_file", "_source_line", *_VALUE_ORDER
    )
    best = rows.repartition("purchase_id").groupBy("purchase_id").agg(F.max(key).alias("_v"))
    return best.select(
        "purchase_id",
        *[F.col(f"_v.{c}").alias(c) for c in ["purchase_date", "product_id", "shopper_id", "total", "rating", "loaded_at"]],
        *[F.col(f"_v.{c}").alias(c) for c in KEY_COLUMNS],
    )


def public_rows(keyed: DataFrame) -> DataFrame:
    return keyed.select(*PURCHASE_COLUMNS)


def merge_purchase_feed(purchases: DataFrame, accepted: DataFrame) -> DataFrame:
    """Current purchases with each id replaced or added by its latest accepted line.

    `purchases` may hold several versions of an id; the merge picks the current one.
    """
    return public_rows(merge_keyed(keyed_from_purchases(purchases), keyed_from_feed(accepted)))


# Reference SQL (DuckDB): the merged table, from the current purchases and the accepted
# feed lines.
def _merge_sql() -> str:
    from brewscope.operators.curate import CURATE_PURCHASES_SQL
    from brewscope.sources.feed import LOAD_PURCHASE_DROPS_SQL

    return f"""
WITH cur AS ({CURATE_PURCHASES_SQL}),
feed AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY purchase_id
                                     ORDER BY ingested_at DESC, feed_file DESC, line_no DESC) AS rn
        FROM ({LOAD_PURCHASE_DROPS_SQL}) WHERE parse_ok)
    WHERE rn = 1
)
SELECT purchase_id, purchase_date, product_id, shopper_id, total, rating, ingested_at AS loaded_at FROM feed
UNION ALL
SELECT * FROM cur WHERE purchase_id NOT IN (SELECT purchase_id FROM feed)
"""


MERGE_PURCHASE_FEED_SQL = _merge_sql()
