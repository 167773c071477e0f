"""Seasonality of each market's revenue by calendar month.

For a market and a calendar month (1-12), the average monthly revenue is the market's
revenue in that calendar month divided by how many months of the data fall in it
(months with any enriched purchase). The seasonality index compares it with the
market's mean monthly revenue over all months of the data:

    index = 100 x (revenue in month c / months in c) / (market revenue / months)

so 100 is an average month, and a month in which the market sold nothing while others
did counts as zero in the mean. Calendar months in which a market sold nothing have no
row (their index is 0). The index is NULL when the market's total revenue is 0.

The per-(shopper, day) table is rolled up once to (market, month), at most markets x
months rows; everything after that works on this small table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brewscope.functions.numeric import exact_ratio, money_per_count
from brewscope.functions.sqltext import ENRICHED_CTE, cents, round_ratio
from brewscope.operators.joins import bounded_broadcast


def market_seasonality(days: DataFrame, markets: DataFrame) -> DataFrame:
    """Per (market, calendar month): months observed, average monthly revenue and the
    seasonality index."""
    by_month = days.groupBy("market_id", F.trunc("purchase_date", "month").alias("month")).agg(
        F.sum("spend").alias("revenue")
    )
    months = by_month.select("month").distinct()
    n_months = months.agg(F.count(F.lit(1))).scalar()
    per_calendar = months.groupBy(F.month("month").alias("calendar_month")).agg(
        F.count(F.lit(1)).alias("months_observed")
    )
    cells = (
        by_month.where(F.col("revenue").isNotNull())
        .groupBy("market_id", F.month("month").alias("calendar_month"))
        .agg(F.sum("revenue").alias("revenue"))
    )
    totals = by_month.groupBy("market_id").agg(F.sum("revenue").alias("market_revenue"))
    names = bounded_broadcast(markets.select("market_id", "market_name"))
    j = cells.join(per_calendar, "calendar_month").join(totals, "market_id").join(names, "market_id")
    # Whole cents on both sides keep the quotient's scale well above the 2 places
    # it is rounded to.
    whole = "decimal(24,0)"
    index = exact_ratio(
        F.col("revenue") * 100 * n_months * 100,
        F.col("market_revenue") * 100 * F.col("months_observed"),
        2,
        whole,
        whole,
    )
    return j.select(
        "market_id",
        "market_name",
        F.col("calendar_month").cast("int"),
        F.col("months_observed").cast("long"),
        money_per_count("revenue", "months_observed", 2).alias("avg_monthly_revenue"),
        index.alias("seasonality_index"),
    )


# Reference SQL (DuckDB) over the stored tables.
MARKET_SEASONALITY_SQL = f"""
WITH {ENRICHED_CTE},
by_month AS (
    SELECT market_id, date_trunc('month', purchase_date) AS month, sum(total) AS revenue
    FROM enriched GROUP BY market_id, date_trunc('month', purchase_date)
),
months AS (SELECT DISTINCT month FROM by_month),
per_calendar AS (SELECT month(month) AS calendar_month, count(*) AS months_observed FROM months GROUP BY 1),
cells AS (
    SELECT market_id, month(month) AS calendar_month, sum(revenue) AS revenue
    FROM by_month WHERE revenue IS NOT NULL GROUP BY 1, 2
),
totals AS (SELECT market_id, sum(revenue) AS market_revenue FROM by_month GROUP BY 1)
SELECT c.market_id, m.market_name, CAST(c.calendar_month AS INTEGER) AS calendar_month,
       p.months_observed,
       {round_ratio(cents('c.revenue'), 'p.months_observed * 100', 2)} AS avg_monthly_revenue,
       {round_ratio(cents('c.revenue') + ' * (SELECT count(*) FROM months) * 100', cents('t.market_revenue') + ' * p.months_observed', 2)}
           AS seasonality_index
FROM cells c
JOIN per_calendar p USING (calendar_month)
JOIN totals t USING (market_id)
JOIN markets m USING (market_id)
"""
