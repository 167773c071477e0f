"""What each shopper bought per day, kept current while purchase drops arrive.

The market measures are computed from these sums. After a drop, the purchases of the days
that it changes are summed again, and those of all other days are left alone. Shoppers and
markets are looked up on reading, so a shopper who moves takes all their days along.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from brewscope.operators.merge import MERGE_PURCHASE_FEED_SQL
from brewscope.plans import model
from brewscope.plans.scorecard import REFRESH_MARKET_METRICS_SQL
from brewscope.streaming.day_tables import DayTable

SUMS = "shopper_days"


class ShopperDays(DayTable):
    """The purchases and the sums per shopper and day under `root`.

    The sums tell premium products by their names in `catalog`; after a change of names,
    fill() a new root.
    """

    def __init__(self, spark: SparkSession, root: str, catalog: DataFrame):
        super().__init__(spark, root, SUMS, lambda purchases: model.sold_days(model.current_items(purchases, catalog)))

    def of_buyers(self, shoppers: DataFrame, markets: DataFrame) -> DataFrame:
        """The days of known shoppers with their market, as model.shopper_days() gives them."""
        return model.days_of_buyers(self.table(), model.known_shoppers(shoppers, markets))


# Reference SQL (DuckDB): the market measures of the merged purchases.
MERGED_MARKET_METRICS_SQL = f"""
WITH merged AS ({MERGE_PURCHASE_FEED_SQL})
SELECT * FROM (WITH purchases AS (SELECT * FROM merged) SELECT * FROM ({REFRESH_MARKET_METRICS_SQL}))
"""
