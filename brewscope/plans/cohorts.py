"""Revenue retention by acquisition cohort.

Shoppers are grouped by the calendar month of their first purchase. For each cohort
and each month since that first month, the table gives how many of the cohort's
buyers bought again and what they spent, so newer cohorts and markets can be compared
with older ones on how well they keep their shoppers.

The input is the per-(shopper, day) table, already one row per shopper and day. It is
hash-partitioned by shopper once; the per-(shopper, month) sums and the shopper's first
month (a window over at most one row per calendar month) then need no further shuffle.
The final grouping per (cohort, month offset) is partial on the map side and its output
is bounded by the calendar.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from brewscope.functions.numeric import pct_of_counts
from brewscope.functions.sqltext import ENRICHED_CTE, round_ratio


def cohort_revenue_retention(days: DataFrame) -> DataFrame:
    """Per (cohort_month, months_since_first): cohort size, active buyers, their
    percentage of the cohort and their revenue."""
    month = F.trunc("purchase_date", "month")
    per_month = (
        days.repartition("shopper_id")
        .groupBy("shopper_id", month.alias("month"))
        .agg(F.sum("spend").alias("revenue"))
    )
    first = F.min("month").over(Window.partitionBy("shopper_id"))
    offset = (F.year("month") - F.year("cohort_month")) * 12 + F.month("month") - F.month("cohort_month")
    cells = (
        per_month.withColumn("cohort_month", first)
        .withColumn("months_since_first", offset.cast("int"))
        .groupBy("cohort_month", "months_since_first")
        .agg(
            F.count(F.lit(1)).alias("active_buyers"),
            F.sum("revenue").cast("decimal(20,2)").alias("revenue"),
        )
    )
    # Every buyer is active in the month of their first purchase. The calendar bounds the
    # cells, so a window finds the sizes without a second pass over the days.
    buyers = F.max(F.when(F.col("months_since_first") == 0, F.col("active_buyers")))
    sized = cells.withColumn("cohort_buyers", buyers.over(Window.partitionBy("cohort_month")))
    return sized.where("cohort_buyers is not null").select(
        "cohort_month",
        "months_since_first",
        F.col("cohort_buyers").cast("long"),
        F.col("active_buyers").cast("long"),
        pct_of_counts("active_buyers", "cohort_buyers").alias("active_pct"),
        "revenue",
    )


# Reference SQL (DuckDB) over the stored tables.
COHORT_REVENUE_RETENTION_SQL = f"""
WITH {ENRICHED_CTE},
per_month AS (
    SELECT shopper_id, date_trunc('month', purchase_date) AS month, sum(total) AS revenue
    FROM enriched GROUP BY shopper_id, date_trunc('month', purchase_date)
),
firsts AS (SELECT shopper_id, min(month) AS cohort_month FROM per_month GROUP BY shopper_id),
cells AS (
    SELECT CAST(f.cohort_month AS DATE) AS cohort_month,
           CAST(date_diff('month', f.cohort_month, m.month) AS INTEGER) AS months_since_first,
           count(*) AS active_buyers,
           CAST(sum(m.revenue) AS DECIMAL(20,2)) AS revenue
    FROM per_month m JOIN firsts f USING (shopper_id)
    GROUP BY 1, 2
),
sizes AS (SELECT cohort_month, active_buyers AS cohort_buyers FROM cells WHERE months_since_first = 0)
SELECT c.cohort_month, c.months_since_first, s.cohort_buyers, c.active_buyers,
       {round_ratio('100 * c.active_buyers', 's.cohort_buyers', 2)} AS active_pct, c.revenue
FROM cells c JOIN sizes s USING (cohort_month)
"""
