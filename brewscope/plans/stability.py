"""How firmly markets hold their place in the expansion scorecard.

Shoppers are dealt into equal parts by their id. The scorecard is computed once over all
of them and once without each part, all in one pass: the days are summed to profiles
once, and only the profiles, one row per buyer, are repeated for the runs that hold them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brewscope.plans.scorecard import scorecard_position

PARTS = 20
# In the day table a shopper's part; in a run the part it leaves out, PARTS for none.
LEFT_OUT = "left_out"


def with_part(days: DataFrame, parts: int = PARTS) -> DataFrame:
    """The day table with the part of each shopper."""
    return days.withColumn(LEFT_OUT, F.pmod("shopper_id", F.lit(parts)).cast("int"))


def runs(days: DataFrame, parts: int = PARTS) -> DataFrame:
    """(left_out, anchor_date): one row for each run that has purchases, with its latest
    purchase date."""
    latest = days.groupBy(LEFT_OUT).agg(F.max("purchase_date").alias("latest"))
    kept = latest.select(
        F.explode(F.array_remove(F.sequence(F.lit(0), F.lit(parts)), F.col(LEFT_OUT))).alias(LEFT_OUT), "latest"
    )
    return kept.groupBy(LEFT_OUT).agg(F.max("latest").alias("anchor_date"))


def profile_of_runs(profile: DataFrame, runs: DataFrame, parts: int = PARTS) -> DataFrame:
    """The shopper profile for every run that the shopper is part of, without the spend
    around the analysis date."""
    own = F.pmod("shopper_id", F.lit(parts)).cast("int")
    copies = profile.drop("recent_spend", "prior_spend").withColumn(
        LEFT_OUT, F.explode(F.array_remove(F.sequence(F.lit(0), F.lit(parts)), own))
    )
    recency = F.datediff("anchor_date", "last_purchase_date").cast("int")
    return copies.join(F.broadcast(runs), LEFT_OUT).withColumn("recency_days", recency)


def stability(scorecards: DataFrame, parts: int = PARTS) -> DataFrame:
    """Each market of the full run with the spread of its position, score and action over
    the reduced runs; zeros and nulls if none of them contains it."""
    placed = scorecards.withColumn("position", scorecard_position([LEFT_OUT]).cast("int"))
    everyone = F.col(LEFT_OUT) == parts
    of_full = lambda c: F.max(F.when(everyone, F.col(c)))
    of_reduced = lambda f, c: f(F.when(~everyone, F.col(c)))
    decisions = F.collect_list(F.when(~everyone, F.col("expansion_decision")))
    per_market = placed.groupBy("market_id", "market_name").agg(
        of_full("position").alias("position"),
        of_full("expansion_decision").alias("expansion_decision"),
        of_reduced(F.count, "position").cast("int").alias("runs"),
        of_reduced(F.min, "position").alias("best_position"),
        of_reduced(F.max, "position").alias("worst_position"),
        of_reduced(F.min, "weighted_expansion_score").alias("min_weighted_score"),
        of_reduced(F.max, "weighted_expansion_score").alias("max_weighted_score"),
        decisions.alias("_decisions"),
    )
    same = F.size(F.filter("_decisions", lambda d: d == F.col("expansion_decision")))
    return per_market.withColumn("same_decision_runs", same).drop("_decisions")
