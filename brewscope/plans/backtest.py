"""The expansion scorecard as it stood at past month ends, beside the revenue that followed.

All month ends are scored in one pass: the shopper profile gets one row per month end
and buyer, from running totals, and every measure treats each month end apart. Apart from
those profiles, everything here has at most one row per market and day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from brewscope.functions.numeric import pct_of_money
from brewscope.plans.scorecard import scorecard_position

# Months of revenue compared before and after a month end.
MONTHS = 3


def month_ends(days: DataFrame, months: int = MONTHS) -> DataFrame:
    """(month_end, anchor_date): every month's last day that has `months` full months of
    purchases after it, and the latest purchase date up to it."""
    per_month = days.groupBy(F.last_day("purchase_date").alias("month_end")).agg(
        F.max("purchase_date").alias("latest")
    )
    span = days.agg(F.min("purchase_date").alias("first"), F.max("purchase_date").alias("last"))
    calendar = span.where("first is not null").select(
        "last", F.explode(F.expr("sequence(trunc(first, 'month'), last, interval 1 month)")).alias("month")
    )
    so_far = Window.orderBy("month_end").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        calendar.where(F.last_day(F.add_months("month", months)) <= F.col("last"))
        .select(F.last_day("month").alias("month_end"))
        .join(per_month, "month_end", "left")
        .select("month_end", F.max("latest").over(so_far).alias("anchor_date"))
    )


def revenue_around(days: DataFrame, months: int = MONTHS) -> DataFrame:
    """Each market's revenue in the `months` calendar months up to and after a month end."""
    per_month = days.groupBy("market_id", F.trunc("purchase_date", "month").alias("month")).agg(
        F.sum("spend").alias("revenue")
    )
    # A month is among the last ones of its own month end and of those soon after it,
    # and among the next ones of those before it.
    shifted = per_month.withColumn("shift", F.explode(F.sequence(F.lit(-months), F.lit(months - 1))))
    amount = lambda when: F.coalesce(F.sum(F.when(when, F.col("revenue"))), F.lit(0)).cast("decimal(20,2)")
    return shifted.groupBy("market_id", F.last_day(F.add_months("month", F.col("shift"))).alias("month_end")).agg(
        amount(F.col("shift") >= 0).alias("last_3m_revenue"), amount(F.col("shift") < 0).alias("next_3m_revenue")
    )


def scorecard_backtest(scorecards: DataFrame, revenue: DataFrame) -> DataFrame:
    """Score, position and action of each market at each month end, with the change of
    revenue that followed; null where there was none before."""
    none = F.lit(0).cast("decimal(20,2)")
    last, following = F.coalesce("last_3m_revenue", none), F.coalesce("next_3m_revenue", none)
    return scorecards.withColumn("position", scorecard_position(["month_end"]).cast("int")).join(
        revenue, ["month_end", "market_id"], "left"
    ).select(
        "month_end",
        "market_id",
        "weighted_expansion_score",
        "position",
        "expansion_decision",
        last.alias("last_3m_revenue"),
        following.alias("next_3m_revenue"),
        pct_of_money(following - last, last).alias("next_vs_last_3m_pct"),
    )
