"""Percentile scores, the weighted expansion scorecard and weight scenarios.

Inputs here are one row per market, a fixed small table, so the percent-rank windows
run over all markets at once. Scores are decimals rounded to 2 places, and the
weighted sums are taken from the rounded scores, as published.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from brewscope.functions.numeric import percentile_score
from brewscope.functions.sqltext import CURRENT_PURCHASES_CTE
from brewscope.functions.sqltext import round_ratio as round_sql
from brewscope.operators.joins import bounded_broadcast
from brewscope.operators.merge import MERGE_PURCHASE_FEED_SQL
from brewscope.plans.markets import (
    MARKET_BASELINE_SQL,
    MARKET_CONCENTRATION_SQL,
    MARKET_MOMENTUM_SQL,
    MARKET_PORTFOLIO_SQL,
    MARKET_RETENTION_SQL,
    MARKET_RFM_MIX_SQL,
)

# Default weights of the six scored measures.
DEFAULT_WEIGHTS = {
    "w_revenue": Decimal("0.25"),
    "w_rent_ratio": Decimal("0.20"),
    "w_retention": Decimal("0.20"),
    "w_champion": Decimal("0.15"),
    "w_momentum": Decimal("0.10"),
    "w_concentration": Decimal("0.10"),
}
# Weight column and the score it multiplies, in published order.
WEIGHTED_SCORES = (
    ("w_revenue", "total_revenue_score"),
    ("w_rent_ratio", "revenue_to_rent_score"),
    ("w_retention", "retention_score"),
    ("w_champion", "champion_score"),
    ("w_momentum", "momentum_score"),
    ("w_concentration", "concentration_score"),
)

SCALE_NOW = "Scale Now"
DEFEND = "Defend & Deepen"
DIGITAL_FIRST = "Digital-First Build"
FIX_FIRST = "Fix Before Investing"

PERCENTILE_COLUMNS = [
    "market_id",
    "market_name",
    "population",
    "total_revenue",
    "revenue_to_rent_ratio",
    "shoppers_per_100k_residents",
    "avg_rating",
    "m1_retention_pct",
    "champion_pct",
    "at_risk_pct",
    "top_10pct_shopper_revenue_share",
    "recent_vs_prior_3m_revenue_pct",
    "premium_mix_pct",
    "total_revenue_score",
    "revenue_to_rent_score",
    "retention_score",
    "champion_score",
    "momentum_score",
    "concentration_score",
    "risk_score",
    "population_score",
    "rating_score",
    "premium_score",
]


def _score(metric: Column, period: Sequence[str], inverted: bool = False) -> Column:
    # RANK() with nulls first is 1 + the number of markets with a smaller value.
    w = Window.partitionBy(*period).orderBy(metric.asc_nulls_first())
    n = F.count(F.lit(1)).over(Window.partitionBy(*period))
    return percentile_score(F.rank().over(w), n, inverted).cast("double")


def market_percentiles(metrics: DataFrame, period: Sequence[str] = ()) -> DataFrame:
    """Each market's measures as 0-100 percentile scores across markets.

    Missing measures are substituted (retention, champion and at-risk 0, top share
    100, growth -100, premium 0) and shown substituted; the at-risk share ranks as
    100 when missing. Measures of several `period`s are scored apart.
    """
    filled = metrics.select(
        *period,
        "market_id",
        "market_name",
        "population",
        "total_revenue",
        "revenue_to_rent_ratio",
        "shoppers_per_100k_residents",
        "avg_rating",
        F.coalesce("m1_retention_pct", F.lit(0.0)).alias("m1_retention_pct"),
        F.coalesce("champion_pct", F.lit(0.0)).alias("champion_pct"),
        F.coalesce("at_risk_pct", F.lit(0.0)).alias("at_risk_pct"),
        F.col("at_risk_pct").alias("_risk_raw"),
        F.coalesce("top_10pct_shopper_revenue_share", F.lit(100.0)).alias(
            "top_10pct_shopper_revenue_share"
        ),
        F.coalesce("recent_vs_prior_3m_revenue_pct", F.lit(-100.0)).alias(
            "recent_vs_prior_3m_revenue_pct"
        ),
        F.coalesce("premium_mix_pct", F.lit(0.0)).alias("premium_mix_pct"),
    )
    scored = filled.withColumns(
        {
            "total_revenue_score": _score(F.col("total_revenue"), period),
            "revenue_to_rent_score": _score(F.col("revenue_to_rent_ratio"), period),
            "retention_score": _score(F.col("m1_retention_pct"), period),
            "champion_score": _score(F.col("champion_pct"), period),
            "momentum_score": _score(F.col("recent_vs_prior_3m_revenue_pct"), period),
            "concentration_score": _score(F.col("top_10pct_shopper_revenue_share"), period, True),
            "risk_score": _score(F.coalesce(F.col("_risk_raw"), F.lit(100.0)), period, True),
            "population_score": _score(F.col("population"), period),
            "rating_score": _score(F.col("avg_rating"), period),
            "premium_score": _score(F.col("premium_mix_pct"), period),
        }
    )
    return scored.select(*period, *PERCENTILE_COLUMNS)


def _dec(c: str) -> Column:
    return F.col(c).cast("decimal(10,2)")


def _decision(weighted: Column) -> Column:
    retention = F.col("m1_retention_pct").cast("decimal(10,2)")
    growth = F.col("recent_vs_prior_3m_revenue_pct").cast("decimal(10,2)")
    density_low = F.col("shoppers_per_100k_residents") < F.lit(0.5)
    return (
        F.when((weighted >= 75) & (retention >= 50) & (growth >= 0), SCALE_NOW)
        .when((weighted >= 65) & (retention >= 45), DEFEND)
        .when((_dec("population_score") >= 70) & density_low, DIGITAL_FIRST)
        .otherwise(FIX_FIRST)
    )


def _weighted(weights: dict[str, Column]) -> tuple[Column, Column]:
    terms = [weights[w] * _dec(s) for w, s in WEIGHTED_SCORES]
    total = terms[0]
    for t in terms[1:]:
        total = total + t
    weighted = F.round(total, 2).cast("decimal(12,2)")
    plain = _dec(WEIGHTED_SCORES[0][1])
    for _, s in WEIGHTED_SCORES[1:]:
        plain = plain + _dec(s)
    unweighted = F.round(F.try_divide(plain.cast("decimal(22,2)"), F.lit(6).cast("decimal(20,0)")), 2)
    return weighted, unweighted.cast("decimal(12,2)")


SCORECARD_COLUMNS = [
    "market_id",
    "market_name",
    "total_revenue",
    "revenue_to_rent_ratio",
    "m1_retention_pct",
    "recent_vs_prior_3m_revenue_pct",
    "total_revenue_score",
    "revenue_to_rent_score",
    "retention_score",
    "champion_score",
    "momentum_score",
    "concentration_score",
    "risk_score",
    "unweighted_baseline_score",
    "weighted_expansion_score",
    "expansion_decision",
]


def scorecard_position(period: Sequence[str] = ()) -> Column:
    """A market's place in its scorecard, from 1."""
    order = Window.partitionBy(*period).orderBy(
        F.col("weighted_expansion_score").desc(), F.col("unweighted_baseline_score").desc(), "market_name", "market_id"
    )
    return F.row_number().over(order)


def scorecard_change(
    before: DataFrame, after: DataFrame, names: tuple[str, str] = ("before", "after")
) -> DataFrame:
    """Two scorecards side by side, their columns ending in `names`: one row for each market in either, with nulls where it
    is missing. Markets are few, so positions come from one small window."""

    def side(card: DataFrame, when: str) -> DataFrame:
        return card.select(
            "market_id",
            F.col("market_name").alias(f"name_{when}"),
            F.col("total_revenue").alias(f"revenue_{when}"),
            F.col("weighted_expansion_score").alias(f"weighted_score_{when}"),
            scorecard_position().alias(f"position_{when}"),
            F.col("expansion_decision").alias(f"decision_{when}"),
        )

    first, second = names
    values = [f"{c}_{when}" for c in ("revenue", "weighted_score", "position", "decision") for when in names]
    return side(before, first).join(side(after, second), "market_id", "full").select(
        "market_id",
        F.coalesce(f"name_{first}", f"name_{second}").alias("market_name"),
        *values,
        (~F.col(f"decision_{first}").eqNullSafe(F.col(f"decision_{second}"))).alias("decision_changed"),
    )


def expansion_scorecard(
    percentiles: DataFrame, weights: dict[str, Decimal] | None = None, period: Sequence[str] = ()
) -> DataFrame:
    """Weighted expansion score, unweighted mean and an action per market."""
    w = {k: F.lit(v).cast("decimal(5,4)") for k, v in (weights or DEFAULT_WEIGHTS).items()}
    weighted, unweighted = _weighted(w)
    out = percentiles.withColumns(
        {"_weighted": weighted, "_unweighted": unweighted}
    ).withColumn("expansion_decision", _decision(F.col("_weighted")))
    return (
        out.withColumns(
            {
                "weighted_expansion_score": F.col("_weighted").cast("double"),
                "unweighted_baseline_score": F.col("_unweighted").cast("double"),
            }
        )
        .select(*period, *SCORECARD_COLUMNS)
        .orderBy(
            *period,
            F.col("weighted_expansion_score").desc(),
            F.col("unweighted_baseline_score").desc(),
            F.col("market_name"),
            F.col("market_id"),
        )
    )


def rescore(percentiles: DataFrame, weight_sets: DataFrame) -> DataFrame:
    """The scorecard under every stored weight set, with each market's position.

    Every market is scored under every weight set, so the output is markets times
    weight sets by definition. Weight sets are a small configuration table; they are
    broadcast after a size check, else the product is planned by shuffle.
    """
    w = {k: F.col(k).cast("decimal(5,4)") for k, _ in WEIGHTED_SCORES}
    weighted, unweighted = _weighted(w)
    combos = percentiles.crossJoin(bounded_broadcast(weight_sets.select("weight_set_id", *w)))
    out = combos.withColumns({"_weighted": weighted, "_unweighted": unweighted})
    order = Window.partitionBy("weight_set_id").orderBy(
        F.col("_weighted").desc(), F.col("_unweighted").desc(), "market_name", "market_id"
    )
    return out.select(
        "weight_set_id",
        "market_id",
        "market_name",
        F.col("_weighted").cast("double").alias("weighted_expansion_score"),
        F.col("_unweighted").cast("double").alias("unweighted_baseline_score"),
        _decision(F.col("_weighted")).alias("expansion_decision"),
        F.row_number().over(order).cast("int").alias("position"),
    )


def weight_sensitivity(rescored: DataFrame) -> DataFrame:
    """Spread of each market's score, position and action over all weight sets."""
    d = F.col("expansion_decision")
    return rescored.groupBy("market_id", "market_name").agg(
        F.min("weighted_expansion_score").alias("min_weighted_score"),
        F.max("weighted_expansion_score").alias("max_weighted_score"),
        F.min("position").cast("int").alias("best_position"),
        F.max("position").cast("int").alias("worst_position"),
        F.count_if(d == SCALE_NOW).alias("scale_now_sets"),
        F.count_if(d == DEFEND).alias("defend_deepen_sets"),
        F.count_if(d == DIGITAL_FIRST).alias("digital_first_sets"),
        F.count_if(d == FIX_FIRST).alias("fix_first_sets"),
    )


# Reference SQL (DuckDB) for the queries of this module.
def _score_sql(metric: str, inverted: bool = False) -> str:
    r = f"rank() OVER (ORDER BY {metric} ASC NULLS FIRST)"
    n = "count(*) OVER ()"
    num = f"100 * ({n} - {r})" if inverted else f"100 * ({r} - 1)"
    lone = "100.0" if inverted else "0.0"
    return f"(CASE WHEN {n} = 1 THEN {lone} ELSE {round_sql(num, f'({n} - 1)', 2)} END)"


MARKET_METRICS_CTE = f"""
baseline AS ({MARKET_BASELINE_SQL}),
momentum AS ({MARKET_MOMENTUM_SQL}),
retention AS ({MARKET_RETENTION_SQL}),
rfm_mix AS ({MARKET_RFM_MIX_SQL}),
concentration AS ({MARKET_CONCENTRATION_SQL}),
portfolio AS ({MARKET_PORTFOLIO_SQL}),
metrics AS (
    SELECT * FROM baseline
    LEFT JOIN momentum USING (market_id) LEFT JOIN retention USING (market_id)
    LEFT JOIN rfm_mix USING (market_id) LEFT JOIN concentration USING (market_id)
    LEFT JOIN portfolio USING (market_id)
)"""

REFRESH_MARKET_METRICS_SQL = f"WITH {MARKET_METRICS_CTE} SELECT * FROM metrics"

PERCENTILES_CTE = f"""{MARKET_METRICS_CTE},
filled AS (
    SELECT market_id, market_name, population, total_revenue, revenue_to_rent_ratio,
           shoppers_per_100k_residents, avg_rating,
           coalesce(m1_retention_pct, 0.0) AS m1_retention_pct,
           coalesce(champion_pct, 0.0) AS champion_pct,
           coalesce(at_risk_pct, 0.0) AS at_risk_pct,
           at_risk_pct AS risk_raw,
           coalesce(top_10pct_shopper_revenue_share, 100.0) AS top_10pct_shopper_revenue_share,
           coalesce(recent_vs_prior_3m_revenue_pct, -100.0) AS recent_vs_prior_3m_revenue_pct,
           coalesce(premium_mix_pct, 0.0) AS premium_mix_pct
    FROM metrics
),
percentiles AS (
    SELECT * EXCLUDE (risk_raw),
           {_score_sql("total_revenue")} AS total_revenue_score,
           {_score_sql("revenue_to_rent_ratio")} AS revenue_to_rent_score,
           {_score_sql("m1_retention_pct")} AS retention_score,
           {_score_sql("champion_pct")} AS champion_score,
           {_score_sql("recent_vs_prior_3m_revenue_pct")} AS momentum_score,
           {_score_sql("top_10pct_shopper_revenue_share", True)} AS concentration_score,
           {_score_sql("coalesce(risk_raw, 100.0)", True)} AS risk_score,
           {_score_sql("population")} AS population_score,
           {_score_sql("avg_rating")} AS rating_score,
           {_score_sql("premium_mix_pct")} AS premium_score
    FROM filled
)"""

MARKET_PERCENTILES_SQL = f"WITH {PERCENTILES_CTE} SELECT * FROM percentiles"


def _sum_cents() -> str:
    return " + ".join(f"CAST(round({s} * 100) AS BIGINT)" for _, s in WEIGHTED_SCORES)


def _weighted_sql(weight_of) -> str:
    # Weights in units of 1/10000 times scores in cents: the sum is in 1/1000000.
    terms = " + ".join(
        f"CAST(round({weight_of(w)} * 10000) AS HUGEINT) * CAST(round({s} * 100) AS HUGEINT)"
        for w, s in WEIGHTED_SCORES
    )
    return round_sql(f"({terms})", "1000000", 2)


_DECISION_SQL = """CASE
    WHEN w >= 75 AND m1_retention_pct >= 50 AND recent_vs_prior_3m_revenue_pct >= 0 THEN 'Scale Now'
    WHEN w >= 65 AND m1_retention_pct >= 45 THEN 'Defend & Deepen'
    WHEN population_score >= 70 AND shoppers_per_100k_residents < 0.5 THEN 'Digital-First Build'
    ELSE 'Fix Before Investing' END"""

_DEFAULT_WEIGHT_SQL = {k: str(v) for k, v in DEFAULT_WEIGHTS.items()}

EXPANSION_SCORECARD_SQL = f"""WITH {PERCENTILES_CTE},
scored AS (
    SELECT *, {_weighted_sql(lambda w: _DEFAULT_WEIGHT_SQL[w])} AS w,
           {round_sql("(" + _sum_cents() + ")", "600", 2)} AS u
    FROM percentiles
)
SELECT market_id, market_name, total_revenue, revenue_to_rent_ratio, m1_retention_pct,
       recent_vs_prior_3m_revenue_pct, total_revenue_score, revenue_to_rent_score, retention_score,
       champion_score, momentum_score, concentration_score, risk_score,
       u AS unweighted_baseline_score, w AS weighted_expansion_score,
       {_DECISION_SQL} AS expansion_decision
FROM scored
ORDER BY w DESC, u DESC, market_name, market_id
"""

_RESCORED_CTE = f"""{PERCENTILES_CTE},
scored AS (
    SELECT ws.weight_set_id, p.*, {_weighted_sql(lambda w: "ws." + w)} AS w,
           {round_sql("(" + _sum_cents() + ")", "600", 2)} AS u
    FROM percentiles p CROSS JOIN weight_sets ws
),
rescored AS (
    SELECT weight_set_id, market_id, market_name, w AS weighted_expansion_score,
           u AS unweighted_baseline_score, {_DECISION_SQL} AS expansion_decision,
           CAST(row_number() OVER (PARTITION BY weight_set_id
                                   ORDER BY w DESC, u DESC, market_name, market_id) AS INTEGER) AS position
    FROM scored
)"""

RESCORE_SQL = f"WITH {_RESCORED_CTE} SELECT * FROM rescored"

WEIGHT_SENSITIVITY_SQL = f"""WITH {_RESCORED_CTE}
SELECT market_id, market_name,
       min(weighted_expansion_score) AS min_weighted_score,
       max(weighted_expansion_score) AS max_weighted_score,
       CAST(min(position) AS INTEGER) AS best_position, CAST(max(position) AS INTEGER) AS worst_position,
       count_if(expansion_decision = 'Scale Now') AS scale_now_sets,
       count_if(expansion_decision = 'Defend & Deepen') AS defend_deepen_sets,
       count_if(expansion_decision = 'Digital-First Build') AS digital_first_sets,
       count_if(expansion_decision = 'Fix Before Investing') AS fix_first_sets
FROM rescored GROUP BY market_id, market_name
"""

# The scorecard over the stored purchases, and over those merged with the feed.
_PLACED = """SELECT *, CAST(row_number() OVER (ORDER BY weighted_expansion_score DESC, unweighted_baseline_score DESC,
                                       market_name, market_id) AS INTEGER) AS position"""
SCORECARD_FEED_IMPACT_SQL = f"""WITH merged AS MATERIALIZED ({MERGE_PURCHASE_FEED_SQL}),
b AS ({_PLACED} FROM ({EXPANSION_SCORECARD_SQL})),
a AS ({_PLACED} FROM (WITH purchases AS (SELECT * FROM merged) SELECT * FROM ({EXPANSION_SCORECARD_SQL})))
SELECT market_id, coalesce(b.market_name, a.market_name) AS market_name,
       b.total_revenue AS revenue_before, a.total_revenue AS revenue_after,
       b.weighted_expansion_score AS weighted_score_before, a.weighted_expansion_score AS weighted_score_after,
       b.position AS position_before, a.position AS position_after,
       b.expansion_decision AS decision_before, a.expansion_decision AS decision_after,
       b.expansion_decision IS DISTINCT FROM a.expansion_decision AS decision_changed
FROM b FULL JOIN a USING (market_id)
"""

# The scorecard with each purchase in its shopper's market at the time. A shopper gets a
# number of its own in each market, in the order of both ids.
DATED_MARKET_SCORECARD_SQL = f"""WITH {CURRENT_PURCHASES_CTE},
placed AS MATERIALIZED (
    SELECT p.*, CASE WHEN h.known THEN h.market_id ELSE s.market_id END AS lived_in, s.shopper_name
    FROM current_purchases p JOIN shoppers s USING (shopper_id)
    LEFT JOIN LATERAL (
        SELECT true AS known, r.market_id FROM shopper_market_history r
        WHERE r.shopper_id = p.shopper_id AND r.valid_from <= p.purchase_date
        ORDER BY r.valid_from DESC, r.recorded_at DESC NULLS LAST, r.market_id DESC NULLS LAST LIMIT 1) h ON true
),
numbered AS MATERIALIZED (
    SELECT *, dense_rank() OVER (ORDER BY shopper_id, lived_in) AS buyer FROM placed WHERE lived_in IS NOT NULL
),
b AS ({_PLACED} FROM ({EXPANSION_SCORECARD_SQL})),
a AS ({_PLACED} FROM (
    WITH purchases AS (SELECT * REPLACE (buyer AS shopper_id) FROM numbered),
         shoppers AS (SELECT DISTINCT buyer AS shopper_id, shopper_name, lived_in AS market_id FROM numbered)
    SELECT * FROM ({EXPANSION_SCORECARD_SQL})))
SELECT market_id, coalesce(b.market_name, a.market_name) AS market_name,
       b.total_revenue AS revenue_current, a.total_revenue AS revenue_dated,
       b.weighted_expansion_score AS weighted_score_current, a.weighted_expansion_score AS weighted_score_dated,
       b.position AS position_current, a.position AS position_dated,
       b.expansion_decision AS decision_current, a.expansion_decision AS decision_dated
FROM b FULL JOIN a USING (market_id)
"""
