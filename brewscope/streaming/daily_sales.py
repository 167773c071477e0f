"""Daily sales per market and product that follow the purchase drops."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brewscope.operators.merge import MERGE_PURCHASE_FEED_SQL
from brewscope.plans.model import dealt_by, known_shoppers
from brewscope.streaming.day_tables import DayTable

SALES = "sales"


def daily_sales(purchases: DataFrame, shoppers: DataFrame, markets: DataFrame, catalog: DataFrame) -> DataFrame:
    """Purchases, buyers and revenue per day, market and product, from current purchases."""
    buyers = known_shoppers(shoppers, markets).select("shopper_id", "market_id")
    keys = ["purchase_date", "product_id", "shopper_id"]
    per_buyer = dealt_by(purchases.select(*keys, "total"), *keys).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("purchase_rows"), F.sum("total").alias("revenue")
    )
    return (
        per_buyer.join(catalog.select("product_id"), "product_id", "left_semi")
        .join(buyers, "shopper_id")
        .groupBy("purchase_date", "market_id", "product_id")
        .agg(
            F.sum("purchase_rows").alias("purchase_rows"),
            F.count(F.lit(1)).alias("shoppers"),
            F.coalesce(F.sum("revenue"), F.lit(0)).cast("decimal(20,2)").alias("revenue"),
        )
    )


class DailySales(DayTable):
    """The purchases and daily sales under `root`."""

    def __init__(self, spark: SparkSession, root: str, shoppers: DataFrame, markets: DataFrame, catalog: DataFrame):
        super().__init__(spark, root, SALES, lambda purchases: daily_sales(purchases, shoppers, markets, catalog))

    def table(self) -> DataFrame:
        return super().table().select("purchase_date", "market_id", "product_id", "purchase_rows", "shoppers", "revenue")


# Reference SQL (DuckDB): the sales of the merged purchases.
DAILY_SALES_SQL = f"""
SELECT p.purchase_date, m.market_id, c.product_id, count(*) AS purchase_rows,
       count(DISTINCT p.shopper_id) AS shoppers, CAST(coalesce(sum(p.total), 0) AS DECIMAL(20,2)) AS revenue
FROM ({MERGE_PURCHASE_FEED_SQL}) p
JOIN shoppers s USING (shopper_id) JOIN markets m USING (market_id) JOIN product_catalog c USING (product_id)
GROUP BY ALL
"""
