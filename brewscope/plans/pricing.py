"""Price realisation: what each market actually pays for each product against list price.

Weak revenue in a market can come from few sales or from deep discounting. For each
(market, product) this gives the revenue taken, the list-price revenue of the same
priced rows, the realisation percentage (100 x revenue / list revenue) and how many
rows were refunds (total below 0), sold below list or sold above list by more than the
tolerance. Rows with a missing total are counted but carry no revenue.

One grouped aggregate over the enriched purchases, partial on the map side; the output
is bounded by markets x products.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brewscope.functions.numeric import pct_of_money
from brewscope.functions.sqltext import ENRICHED_CTE, cents, round_ratio
from brewscope.operators.quality import PRICE_TOLERANCE


def price_realisation(enriched: DataFrame, tolerance: Decimal = PRICE_TOLERANCE) -> DataFrame:
    """Per (market, product): rows, priced rows, revenue, list revenue, realisation
    percentage, refund, below-list and above-list rows."""
    tol = F.lit(tolerance).cast("decimal(10,4)")
    total, price = F.col("total"), F.col("price")
    priced = total.isNotNull()
    sums = enriched.groupBy("market_id", "market_name", "product_id", "product_name").agg(
        F.count(F.lit(1)).alias("purchase_rows"),
        F.count("total").alias("priced_rows"),
        F.sum("total").cast("decimal(20,2)").alias("revenue"),
        F.coalesce(F.sum(F.when(priced, price)), F.lit(0)).cast("decimal(20,2)").alias("list_revenue"),
        F.count_if(total < 0).alias("refund_rows"),
        F.count_if((total >= 0) & (total < price - tol)).alias("below_list_rows"),
        F.count_if(total > price + tol).alias("above_list_rows"),
    )
    return sums.select(
        "market_id",
        "market_name",
        "product_id",
        "product_name",
        F.col("purchase_rows").cast("long"),
        F.col("priced_rows").cast("long"),
        "revenue",
        "list_revenue",
        pct_of_money("revenue", "list_revenue").alias("realisation_pct"),
        F.col("refund_rows").cast("long"),
        F.col("below_list_rows").cast("long"),
        F.col("above_list_rows").cast("long"),
    )


# Reference SQL (DuckDB) over the stored tables.
PRICE_REALISATION_SQL = f"""
WITH {ENRICHED_CTE},
sums AS (
    SELECT market_id, market_name, product_id, product_name,
           count(*) AS purchase_rows, count(total) AS priced_rows,
           CAST(sum(total) AS DECIMAL(20,2)) AS revenue,
           CAST(coalesce(sum(CASE WHEN total IS NOT NULL THEN price END), 0) AS DECIMAL(20,2)) AS list_revenue,
           count(*) FILTER (WHERE total < 0) AS refund_rows,
           count(*) FILTER (WHERE total >= 0 AND total < price - 0.01) AS below_list_rows,
           count(*) FILTER (WHERE total > price + 0.01) AS above_list_rows
    FROM enriched GROUP BY market_id, market_name, product_id, product_name
)
SELECT market_id, market_name, product_id, product_name, purchase_rows, priced_rows,
       revenue, list_revenue,
       {round_ratio(cents('revenue') + ' * 100', cents('list_revenue'), 2)} AS realisation_pct,
       refund_rows, below_list_rows, above_list_rows
FROM sums
"""
