"""Each buyer's chance of coming back within three months.

Buyers are grouped by how many days of the past year they bought on and how long ago the
last one was. A year is looked back on from every date, so that groups of different dates
mean the same however long the history is.
A group's chance is the share of such buyers, counted three months before the forecast
date, who came back by that date. So a forecast rests only on purchases up to its date, and
what is learned is a table of counts whose size doesn't depend on the number of buyers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MONTHS = 3
LOOK_BACK_MONTHS = 12
# Buyers with more purchase days, or away for more weeks, are treated as having these.
MOST_DAYS = 49
MOST_WEEKS = 49
# A group's share counts as much as that of its wider group once it has this many buyers.
PRIOR_BUYERS = 20


def return_forecast(days: DataFrame, months: int = MONTHS) -> DataFrame:
    """Forecasts for the latest purchase date and, as a test, for `months` before it.

    One row per date and shopper who had bought by then. `returned` says whether the
    shopper did buy after the test date; it is null for the latest date. Without earlier
    purchases to learn from, every chance is one half.
    """
    seen = _behaviour(days, months)
    known = seen.where("returned is not null")
    # What happened up to a date teaches the forecast made on that date.
    lessons = known.select(F.col("until").alias("as_of"), "often", "away", F.col("returned").cast("long").alias("back"))
    groups = lessons.groupBy("as_of", "often", "away").agg(F.count("back").alias("n"), F.sum("back").alias("back"))
    forecasts = seen.where("is_forecast")
    overall = _shares(groups, ["as_of"], "all")
    by_often = _shares(groups, ["as_of", "often"], "often")
    by_both = _shares(groups, ["as_of", "often", "away"], "both")
    chance = F.lit(0.5)
    for level in ("all", "often", "both"):
        n, back = (F.coalesce(F.col(f"{c}_{level}"), F.lit(0)) for c in ("n", "back"))
        chance = (back + PRIOR_BUYERS * chance) / (n + PRIOR_BUYERS)
    return (
        forecasts.join(F.broadcast(overall), ["as_of"], "left")
        .join(F.broadcast(by_often), ["as_of", "often"], "left")
        .join(F.broadcast(by_both), ["as_of", "often", "away"], "left")
        .select("as_of", "shopper_id", chance.alias("return_probability"), "returned")
    )


def _shares(groups: DataFrame, keys: list[str], level: str) -> DataFrame:
    return groups.groupBy(*keys).agg(F.sum("n").alias(f"n_{level}"), F.sum("back").alias(f"back_{level}"))


def _behaviour(days: DataFrame, months: int) -> DataFrame:
    """Each shopper as seen on the latest purchase date, `months` before it and `months`
    before that, with whether they came back by the next of these dates."""
    latest = days.agg(F.max("purchase_date").alias("latest")).scalar()
    test = F.add_months(latest, -months)
    dates = [(latest, F.lit(None).cast("date")), (test, latest), (F.add_months(test, -months), test)]
    day = F.col("purchase_date")
    per_shopper = days.groupBy("shopper_id").agg(
        *(
            F.count_if((day > F.add_months(date, -LOOK_BACK_MONTHS)) & (day <= date)).alias(f"days_{i}")
            for i, (date, _) in enumerate(dates)
        ),
        *(F.max(F.when(day <= date, day)).alias(f"last_{i}") for i, (date, _) in enumerate(dates)),
    )
    views = [
        F.struct(
            date.alias("as_of"),
            until.alias("until"),
            F.lit(i < 2).alias("is_forecast"),
            _level(F.col(f"days_{i}"), MOST_DAYS, 3).alias("often"),
            _level(F.floor(F.datediff(date, F.col(f"last_{i}")) / 7), MOST_WEEKS, 1).alias("away"),
            F.col(f"last_{i}").isNotNull().alias("bought"),
            (F.col(f"last_{i - 1}") > date if i else F.lit(None).cast("boolean")).alias("returned"),
        )
        for i, (date, until) in enumerate(dates)
    ]
    return per_shopper.select("shopper_id", F.inline(F.array(*views))).where("bought").drop("bought")


def _level(count: Column, most: int, fineness: int) -> Column:
    """Steps that widen as the count grows."""
    return F.floor(F.sqrt(F.least(count, F.lit(most))) * fineness).cast("int")
