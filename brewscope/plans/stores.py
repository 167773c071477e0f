"""What the retailer's own stores say about expansion: where it isn't yet, and whether
stores have paid. All tables here have at most a row per market and day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from brewscope.functions.numeric import pct_of_money
from brewscope.functions.sqltext import ENRICHED_CTE, cents
from brewscope.functions.sqltext import round_ratio as round_sql
from brewscope.plans.scorecard import EXPANSION_SCORECARD_SQL, scorecard_position

# Months compared before and after an opening.
MONTHS = 3


def unserved_markets(scorecard: DataFrame, stores: DataFrame, today: Column) -> DataFrame:
    """The markets of `scorecard` without a store that is open on `today`, placed anew, with
    the next planned opening. Scores still compare all markets."""
    opened, closed = F.col("opened_on"), F.col("closed_on")
    is_open = F.coalesce((opened <= today) & (closed.isNull() | (closed > today)), F.lit(False))
    known = stores.groupBy("market_id").agg(
        F.max(is_open).alias("served"), F.min(F.when(opened > today, opened)).alias("next_opening_on")
    )
    return (
        scorecard.join(known, "market_id", "left")
        .where(~F.coalesce("served", F.lit(False)))
        .withColumn("position", scorecard_position())
        .select("market_id", "market_name", "position", "weighted_expansion_score", "expansion_decision", "next_opening_on")
    )


def _points_apart(change: Column, base: Column, other_change: Column, other_base: Column) -> Column:
    """change / base less other_change / other_base in percentage points, rounded once."""
    a, b, c, d = ((x * 100).cast("decimal(18,0)") for x in (change, base, other_change, other_base))
    part, whole = a * d - c * b, b * d
    size = F.abs(part).cast("decimal(38,0)") * F.lit(20_000).cast("decimal(5,0)") + F.abs(whole)
    rounded = F.try_divide(size - size % (F.abs(whole) * 2), F.abs(whole) * 2).cast("long")
    return F.when(whole != 0, F.signum(part.cast("double")) * F.signum(whole.cast("double")) * rounded / 100 + 0.0)


def opening_effect(days: DataFrame, stores: DataFrame, months: int = MONTHS) -> DataFrame:
    """Revenue in the `months` before and after each market's first opening, and its growth
    against that of the markets that had no store until the end of that time.

    `days` has the spend per shopper, market and purchase_date. Openings too close to the
    first or last purchase to have both windows are left out.
    """
    daily = days.groupBy("market_id", "purchase_date").agg(F.sum("spend").alias("revenue")).checkpoint()
    first = stores.groupBy("market_id").agg(F.min("opened_on").alias("first_opened_on"))
    span = daily.agg(F.min("purchase_date").alias("low"), F.max("purchase_date").alias("high"))
    begin, end = F.add_months("first_opened_on", -months), F.add_months("first_opened_on", months)
    openings = (
        daily.select("market_id").distinct().join(first, "market_id")
        .where((begin >= span.select("low").scalar()) & (end <= span.select("high").scalar()))
        .select(F.col("market_id").alias("opened_in"), F.col("first_opened_on").alias("opened"), end.alias("end"),
                F.explode(F.sequence(begin, F.date_sub(end, 1))).alias("purchase_date"))
    )
    own = F.col("market_id") == F.col("opened_in")
    control = F.col("first_opened_on").isNull() | (F.col("first_opened_on") >= F.col("end"))
    before = F.col("purchase_date") < F.col("opened")
    total = lambda rows: F.coalesce(F.sum(F.when(rows, F.col("revenue"))), F.lit(0)).cast("decimal(20,2)")
    sums = (
        openings.join(daily, "purchase_date", "left")
        .join(first, "market_id", "left")
        .groupBy("opened_in", "opened")
        .agg(total(own & before).alias("b"), total(own & ~before).alias("a"), total(control & before).alias("cb"), total(control & ~before).alias("ca"))
    )
    a, b, ca, cb = map(F.col, ("a", "b", "ca", "cb"))
    return sums.select(
        F.col("opened_in").alias("market_id"),
        F.col("opened").alias("first_opened_on"),
        b.alias("revenue_before"),
        a.alias("revenue_after"),
        pct_of_money(a - b, b).alias("growth_pct"),
        pct_of_money(ca - cb, cb).alias("control_growth_pct"),
        _points_apart(a - b, b, ca - cb, cb).alias("effect_points"),
    )


# Reference SQL (DuckDB) for the queries of this module.
UNSERVED_EXPANSION_RANKING_SQL = f"""WITH {ENRICHED_CTE}, card AS ({EXPANSION_SCORECARD_SQL})
SELECT market_id, market_name,
       CAST(row_number() OVER (ORDER BY weighted_expansion_score DESC, unweighted_baseline_score DESC, market_name, market_id)
            AS INTEGER) AS position,
       weighted_expansion_score, expansion_decision,
       (SELECT min(opened_on) FROM store_locations s WHERE s.market_id = card.market_id AND opened_on > (SELECT d FROM anchor))
           AS next_opening_on
FROM card
WHERE market_id NOT IN (
    SELECT market_id FROM store_locations, anchor
    WHERE market_id IS NOT NULL AND opened_on <= d AND (closed_on IS NULL OR closed_on > d))
"""

_REVENUE = """coalesce(sum(e.total) FILTER ({}), 0)"""
STORE_OPENING_EFFECT_SQL = f"""WITH {ENRICHED_CTE},
first AS (SELECT market_id, min(opened_on) AS o FROM store_locations GROUP BY market_id),
span AS (SELECT min(purchase_date) AS low, max(purchase_date) AS high FROM enriched),
openings AS (
    SELECT market_id, o, CAST(o - INTERVAL {MONTHS} MONTH AS DATE) AS low, CAST(o + INTERVAL {MONTHS} MONTH AS DATE) AS high
    FROM first WHERE market_id IN (SELECT market_id FROM enriched)
        AND o - INTERVAL {MONTHS} MONTH >= (SELECT low FROM span) AND o + INTERVAL {MONTHS} MONTH <= (SELECT high FROM span)
),
sums AS (
    SELECT w.market_id, w.o,
           {_REVENUE.format("e.market_id = w.market_id AND e.purchase_date < w.o")} AS b,
           {_REVENUE.format("e.market_id = w.market_id AND e.purchase_date >= w.o")} AS a,
           {_REVENUE.format("(f.o IS NULL OR f.o >= w.high) AND e.purchase_date < w.o")} AS cb,
           {_REVENUE.format("(f.o IS NULL OR f.o >= w.high) AND e.purchase_date >= w.o")} AS ca
    FROM openings w LEFT JOIN enriched e ON e.purchase_date >= w.low AND e.purchase_date < w.high
    LEFT JOIN first f ON f.market_id = e.market_id
    GROUP BY w.market_id, w.o
)
SELECT market_id, o AS first_opened_on, CAST(b AS DECIMAL(20,2)) AS revenue_before, CAST(a AS DECIMAL(20,2)) AS revenue_after,
       {round_sql(f"(100 * {cents('a - b')})", cents("b"), 2)} AS growth_pct,
       {round_sql(f"(100 * {cents('ca - cb')})", cents("cb"), 2)} AS control_growth_pct,
       {round_sql(f"(100 * ({cents('a - b')} * {cents('cb')} - {cents('ca - cb')} * {cents('b')}))", f"({cents('b')} * {cents('cb')})", 2)}
           AS effect_points
FROM sums
"""
