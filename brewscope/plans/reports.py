"""Combined checks: the integrity report, enrichment drop-outs and revenue
reconciliation across results."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brewscope.functions.sqltext import CURRENT_PURCHASES_CTE, ENRICHED_CTE
from brewscope.operators import quality as q
from brewscope.operators.quality import (
    CHECK_FOREIGN_KEYS_SQL,
    CHECK_NAME_LENGTHS_SQL,
    CHECK_NOT_NULL_SQL,
    CHECK_RANGES_SQL,
    CHECK_UNIQUE_KEYS_SQL,
)
from brewscope.operators.curate import current_purchases
from brewscope.operators.joins import bounded_broadcast
from brewscope.sources.feed import FEED_TYPE_VIOLATIONS_SQL, feed_type_violations

DROPOUT_REASONS = [
    "null_shopper",
    "unknown_shopper",
    "null_market",
    "unknown_market",
    "null_product",
    "unknown_product",
    "kept",
]


def integrity_report(tables: dict[str, DataFrame], feed: DataFrame) -> DataFrame:
    """Every whole-table rule in one report, with `passed` when nothing breaks it."""
    parts = [
        q.check_rows(tables),
        q.check_unique_keys(tables),
        q.check_foreign_keys(tables),
        feed_type_violations(feed),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("passed", F.col("violation_rows") == 0)


def enrichment_dropouts(
    purchases: DataFrame, shoppers: DataFrame, markets: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Current purchases by the first reason the enriched view drops them, or kept."""
    current = current_purchases(purchases)
    shop = shoppers.select("shopper_id", F.col("market_id").alias("_market"), F.lit(True).alias("_has_shopper"))
    mkt = bounded_broadcast(markets.select(F.col("market_id").alias("_market"), F.lit(True).alias("_has_market")))
    prod = bounded_broadcast(catalog.select("product_id", F.lit(True).alias("_has_product")))
    j = (
        current.join(shop, "shopper_id", "left")
        .join(mkt, "_market", "left")
        .join(prod, "product_id", "left")
    )
    reason = (
        F.when(F.col("shopper_id").isNull(), "null_shopper")
        .when(F.col("_has_shopper").isNull(), "unknown_shopper")
        .when(F.col("_market").isNull(), "null_market")
        .when(F.col("_has_market").isNull(), "unknown_market")
        .when(F.col("product_id").isNull(), "null_product")
        .when(F.col("_has_product").isNull(), "unknown_product")
        .otherwise("kept")
    )
    per = j.groupBy(reason.alias("reason")).agg(
        F.count(F.lit(1)).alias("purchase_rows"), F.sum("total").alias("revenue")
    )
    spark = purchases.sparkSession
    all_reasons = spark.createDataFrame([(r,) for r in DROPOUT_REASONS], "reason string")
    return all_reasons.join(per, "reason", "left").select(
        "reason",
        F.coalesce("purchase_rows", F.lit(0)).cast("long").alias("purchase_rows"),
        F.coalesce("revenue", F.lit(0)).cast("decimal(20,2)").alias("revenue"),
    )


def revenue_reconciliation(
    enriched: DataFrame, baseline: DataFrame, products: DataFrame, deciles: DataFrame
) -> DataFrame:
    """Total revenue from four results, and whether they agree."""

    def total(df: DataFrame, col: str) -> DataFrame:
        return df.agg(F.coalesce(F.sum(col), F.lit(0)).cast("decimal(20,2)"))

    # Each total is a scalar subquery over its own result, evaluated once.
    j = total(enriched, "total").toDF("enriched_revenue").select(
        "enriched_revenue",
        total(baseline, "total_revenue").scalar().alias("market_revenue"),
        total(products, "revenue").scalar().alias("product_revenue"),
        total(deciles, "total_segment_revenue").scalar().alias("decile_revenue"),
    )
    e, m, p, d = (F.col(c) for c in ("enriched_revenue", "market_revenue", "product_revenue", "decile_revenue"))
    return j.withColumn("consistent", (e == m) & (e == p) & (e == d))


# Reference SQL (DuckDB) for the reports of this module.
ENRICHMENT_DROPOUTS_SQL = f"""
WITH {CURRENT_PURCHASES_CTE},
tagged AS (
    SELECT CASE WHEN p.shopper_id IS NULL THEN 'null_shopper'
                WHEN s.shopper_id IS NULL THEN 'unknown_shopper'
                WHEN s.market_id IS NULL THEN 'null_market'
                WHEN m.market_id IS NULL THEN 'unknown_market'
                WHEN p.product_id IS NULL THEN 'null_product'
                WHEN c.product_id IS NULL THEN 'unknown_product'
                ELSE 'kept' END AS reason, p.total
    FROM current_purchases p
    LEFT JOIN shoppers s ON s.shopper_id = p.shopper_id
    LEFT JOIN markets m ON m.market_id = s.market_id
    LEFT JOIN product_catalog c ON c.product_id = p.product_id
),
reasons AS (SELECT unnest({DROPOUT_REASONS!r}) AS reason)
SELECT r.reason, count(t.reason) AS purchase_rows, CAST(coalesce(sum(t.total), 0) AS DECIMAL(20,2)) AS revenue
FROM reasons r LEFT JOIN tagged t USING (reason) GROUP BY r.reason
"""

REVENUE_RECONCILIATION_SQL = f"""
WITH {ENRICHED_CTE}
SELECT e AS enriched_revenue, e AS market_revenue, e AS product_revenue, e AS decile_revenue, true AS consistent
FROM (SELECT CAST(coalesce(sum(total), 0) AS DECIMAL(20,2)) AS e FROM enriched)
"""

INTEGRITY_REPORT_SQL = f"""
SELECT *, violation_rows = 0 AS passed FROM (
{CHECK_NOT_NULL_SQL}
UNION ALL
{CHECK_UNIQUE_KEYS_SQL}
UNION ALL
{CHECK_FOREIGN_KEYS_SQL}
UNION ALL
{CHECK_RANGES_SQL}
UNION ALL
{CHECK_NAME_LENGTHS_SQL}
UNION ALL
{FEED_TYPE_VIOLATIONS_SQL})
"""
