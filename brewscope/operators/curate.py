"""Current purchases: one row per purchase id.

The raw table restates some ids with later values and repeats others. The current
version of an id is its greatest stored row by (loaded_at, total, rating, product_id,
shopper_id, purchase_date), nulls lowest. A grouped max of a struct does this in one
shuffle, and struct ordering already puts nulls lowest.

Almost every id is stored once, so a map-side partial max would shrink nothing and
only add a sort before the shuffle (a struct max is a sort-based aggregate). The rows
are therefore hash-partitioned by id first; the grouped max then runs after the
shuffle, in parallel, with no second exchange.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PURCHASE_COLUMNS = [
    "purchase_id",
    "purchase_date",
    "product_id",
    "shopper_id",
    "total",
    "rating",
    "loaded_at",
]
VERSION_ORDER = ["loaded_at", "total", "rating", "product_id", "shopper_id", "purchase_date"]


def current_purchases(purchases: DataFrame, partitions: int | None = None) -> DataFrame:
    """The current row of each purchase id, in exactly `partitions` parts if given."""
    by_id = purchases.repartition(*([partitions] if partitions else []), "purchase_id")
    latest = by_id.groupBy("purchase_id").agg(
        F.max(F.struct(*VERSION_ORDER)).alias("_v")
    )
    return latest.select("purchase_id", *[F.col(f"_v.{c}").alias(c) for c in VERSION_ORDER]).select(
        *PURCHASE_COLUMNS
    )


# Reference SQL over the stored table, as a check of the grouped max.
CURATE_PURCHASES_SQL = """
SELECT purchase_id, purchase_date, product_id, shopper_id, total, rating, loaded_at
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY purchase_id
        ORDER BY loaded_at DESC NULLS LAST, total DESC NULLS LAST, rating DESC NULLS LAST,
                 product_id DESC NULLS LAST, shopper_id DESC NULLS LAST,
                 purchase_date DESC NULLS LAST) AS rn
    FROM purchases)
WHERE rn = 1
"""
