"""Market measures, each rolled up from the per-shopper profile.

A shopper has exactly one market, so summing shoppers per market counts distinct
buyers without a distinct aggregate. Every result has one row per market that has
enriched purchases, which is a fixed small table; windows over it are cheap. Measures of
profiles taken at several dates name the columns that tell those apart as `period`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from brewscope.functions.sqltext import ENRICHED_CTE, PROFILE_CTE, cents
from brewscope.plans.shoppers import CONCENTRATION_CTE, RFM_CTE
from brewscope.functions.sqltext import exact_quotient as exact_sql
from brewscope.functions.sqltext import round_ratio as round_sql
from brewscope.functions.numeric import (
    COUNT_TYPE,
    exact_ratio,
    money_per_count,
    money_ratio,
    pct_of_counts,
    pct_of_money,
)

MIN_POPULATION = 10_000_000
MAX_DENSITY = 0.50


def market_baseline(profile: DataFrame, markets: DataFrame, period: Sequence[str] = ()) -> DataFrame:
    """Buyers, revenue, order value, rent ratio, rating and buyer density per market.

    Doubles are the exact quotients, unrounded.
    """
    per = profile.groupBy(*period, "market_id").agg(
        F.count(F.lit(1)).alias("total_shoppers"),
        F.sum("spend").alias("total_revenue"),
        F.sum("n_total").alias("_n_total"),
        F.sum("rating_sum").alias("_rating_sum"),
        F.sum("n_rating").alias("_n_rating"),
    )
    m = markets.select("market_id", "market_name", "population", "estimated_rent")
    j = per.join(m, "market_id")
    return j.select(
        *period,
        "market_id",
        "market_name",
        "population",
        "estimated_rent",
        F.col("total_shoppers").cast("long"),
        F.col("total_revenue").cast("decimal(20,2)"),
        money_per_count("total_revenue", "_n_total", None).alias("avg_order_value"),
        money_per_count("total_revenue", "total_shoppers", None).alias("revenue_per_shopper"),
        money_ratio("total_revenue", "estimated_rent", None).alias("revenue_to_rent_ratio"),
        money_per_count("_rating_sum", "_n_rating", None).alias("avg_rating"),
        exact_ratio(
            F.col("total_shoppers") * F.lit(100000), "population", None, COUNT_TYPE, COUNT_TYPE
        ).alias("shoppers_per_100k_residents"),
    )


def market_momentum(profile: DataFrame, period: Sequence[str] = ()) -> DataFrame:
    """Revenue of the latest three months against the three before, per market."""
    per = profile.groupBy(*period, "market_id").agg(
        F.coalesce(F.sum("recent_spend"), F.lit(0)).cast("decimal(20,2)").alias("recent_3m_revenue"),
        F.coalesce(F.sum("prior_spend"), F.lit(0)).cast("decimal(20,2)").alias("prior_3m_revenue"),
    )
    growth = pct_of_money(F.col("recent_3m_revenue") - F.col("prior_3m_revenue"), "prior_3m_revenue")
    return per.select(
        *period,
        "market_id",
        "recent_3m_revenue",
        "prior_3m_revenue",
        growth.alias("recent_vs_prior_3m_revenue_pct"),
    )


def market_retention(profile: DataFrame, period: Sequence[str] = ()) -> DataFrame:
    """Share of a market's buyers who buy again 1-30 days after their first day."""
    per = profile.groupBy(*period, "market_id").agg(
        F.count(F.lit(1)).alias("_buyers"),
        F.count_if(F.col("retained_30d")).alias("_retained"),
    )
    return per.select(*period, "market_id", pct_of_counts("_retained", "_buyers").alias("m1_retention_pct"))


def market_rfm_mix(rfm: DataFrame, period: Sequence[str] = ()) -> DataFrame:
    """Share of champion and at-risk buyers per market, from the global RFM scores."""
    per = rfm.groupBy(*period, "market_id").agg(
        F.count(F.lit(1)).alias("_buyers"),
        F.count_if(F.col("rfm_segment") == "Champion").alias("_champions"),
        F.count_if(F.col("rfm_segment") == "At Risk").alias("_at_risk"),
    )
    return per.select(
        *period,
        "market_id",
        pct_of_counts("_champions", "_buyers").alias("champion_pct"),
        pct_of_counts("_at_risk", "_buyers").alias("at_risk_pct"),
    )


def market_concentration(ranks: DataFrame, period: Sequence[str] = ()) -> DataFrame:
    """Revenue share of each market's top spenders by percent rank."""
    per = ranks.groupBy(*period, "market_id").agg(
        F.sum(F.when(F.col("is_top"), F.col("spend"))).alias("_top"),
        F.sum("spend").alias("_all"),
    )
    top = F.coalesce(F.col("_top"), F.lit(0))
    return per.select(
        *period,
        "market_id", pct_of_money(top, "_all").alias("top_10pct_shopper_revenue_share")
    )


def market_portfolio(profile: DataFrame, period: Sequence[str] = ()) -> DataFrame:
    """Share of a market's revenue from products whose name marks them premium."""
    per = profile.groupBy(*period, "market_id").agg(
        F.sum("premium_spend").alias("_premium"), F.sum("spend").alias("_all")
    )
    premium = F.coalesce(F.col("_premium"), F.lit(0))
    return per.select(*period, "market_id", pct_of_money(premium, "_all").alias("premium_mix_pct"))


def hero_product_ranking(enriched: DataFrame) -> DataFrame:
    """Products ranked by revenue within each market; ties share a rank with gaps.

    (market, product) pairs are bounded by the two fixed dimension tables, so the
    per-market window is small.
    """
    per = enriched.groupBy("market_id", "market_name", "product_id", "product_name").agg(
        F.sum("total").cast("decimal(20,2)").alias("revenue")
    )
    w = Window.partitionBy("market_id").orderBy(F.col("revenue").desc_nulls_last())
    return per.select(
        "market_id",
        "market_name",
        "product_id",
        "product_name",
        "revenue",
        F.rank().over(w).cast("int").alias("sku_rank"),
    )


def whitespace_scan(
    baseline: DataFrame,
    min_population: int = MIN_POPULATION,
    max_density: float = MAX_DENSITY,
) -> DataFrame:
    """Large markets with few buyers per resident; both bounds strict."""
    density_limit = F.lit(str(max_density)).cast("decimal(20,10)")
    # Compare shoppers x 100000 / population < limit without rounding the quotient.
    under = (F.col("total_shoppers") * F.lit(100000)).cast("decimal(30,0)") < (
        density_limit * F.col("population").cast("decimal(20,0)")
    )
    return (
        baseline.where((F.col("population") > min_population) & under)
        .select(
            "market_id",
            "market_name",
            "population",
            "total_shoppers",
            "shoppers_per_100k_residents",
        )
        .orderBy(F.col("population").desc(), F.col("market_id"))
    )


def approx_market_buyers(enriched: DataFrame, rsd: float = 0.004) -> DataFrame:
    """Distinct buyers per market from a HyperLogLog++ sketch.

    At a relative standard deviation of 0.4% an estimate is within 2% of the exact
    count with probability far above 99.99%; the sketch aggregates partially on the
    map side, so no per-shopper shuffle happens.
    """
    return enriched.groupBy("market_id").agg(
        F.approx_count_distinct("shopper_id", rsd).cast("double").alias("approx_shoppers")
    )


def market_metrics(
    market_baseline: DataFrame,
    market_momentum: DataFrame,
    market_retention: DataFrame,
    market_rfm_mix: DataFrame,
    market_concentration: DataFrame,
    market_portfolio: DataFrame,
    period: Sequence[str] = (),
) -> DataFrame:
    """All market measures side by side, missing values left NULL."""
    keys = [*period, "market_id"]
    return (
        market_baseline.join(market_momentum, keys, "left")
        .join(market_retention, keys, "left")
        .join(market_rfm_mix, keys, "left")
        .join(market_concentration, keys, "left")
        .join(market_portfolio, keys, "left")
    )



# Reference SQL (DuckDB) for the queries of this module.
_MARKET_SUMS = f"""
WITH {PROFILE_CTE},
per_market AS (
    SELECT e.market_id, count(DISTINCT e.shopper_id) AS total_shoppers,
           sum(e.total) AS total_revenue, count(e.total) AS n_total,
           sum(e.rating) AS rating_sum, count(e.rating) AS n_rating,
           sum(CASE WHEN e.purchase_date BETWEEN (SELECT d FROM anchor) - INTERVAL 3 MONTH
                    AND (SELECT d FROM anchor) THEN e.total END) AS recent,
           sum(CASE WHEN e.purchase_date >= (SELECT d FROM anchor) - INTERVAL 6 MONTH
                     AND e.purchase_date < (SELECT d FROM anchor) - INTERVAL 3 MONTH
                    THEN e.total END) AS prior,
           sum(CASE WHEN contains(lower(e.product_name), 'premium')
                      OR contains(lower(e.product_name), 'beans') THEN e.total END) AS premium
    FROM enriched e GROUP BY e.market_id
)"""

MARKET_BASELINE_SQL = f"""{_MARKET_SUMS}
SELECT p.market_id, m.market_name, m.population, m.estimated_rent,
       p.total_shoppers, CAST(p.total_revenue AS DECIMAL(20,2)) AS total_revenue,
       {exact_sql(cents("p.total_revenue"), "p.n_total * 100")} AS avg_order_value,
       {exact_sql(cents("p.total_revenue"), "p.total_shoppers * 100")} AS revenue_per_shopper,
       {exact_sql(cents("p.total_revenue"), cents("m.estimated_rent"))} AS revenue_to_rent_ratio,
       {exact_sql(cents("p.rating_sum"), "p.n_rating * 100")} AS avg_rating,
       {exact_sql("p.total_shoppers * 100000", "m.population")} AS shoppers_per_100k_residents
FROM per_market p JOIN markets m USING (market_id)
"""

MARKET_MOMENTUM_SQL = f"""{_MARKET_SUMS}
SELECT market_id,
       CAST(coalesce(recent, 0) AS DECIMAL(20,2)) AS recent_3m_revenue,
       CAST(coalesce(prior, 0) AS DECIMAL(20,2)) AS prior_3m_revenue,
       {round_sql("100 * (" + cents("coalesce(recent, 0)") + " - " + cents("coalesce(prior, 0)") + ")",
                  cents("coalesce(prior, 0)"), 2)} AS recent_vs_prior_3m_revenue_pct
FROM per_market
"""

MARKET_RETENTION_SQL = f"""WITH {PROFILE_CTE}
SELECT market_id, {round_sql("100 * count_if(retained_30d)", "count(*)", 2)} AS m1_retention_pct
FROM profile GROUP BY market_id
"""

MARKET_PORTFOLIO_SQL = f"""{_MARKET_SUMS}
SELECT market_id,
       {round_sql("100 * " + cents("coalesce(premium, 0)"), cents("total_revenue"), 2)} AS premium_mix_pct
FROM per_market
"""

HERO_PRODUCT_RANKING_SQL = f"""WITH {ENRICHED_CTE},
per AS (
    SELECT market_id, market_name, product_id, product_name,
           CAST(sum(total) AS DECIMAL(20,2)) AS revenue
    FROM enriched GROUP BY market_id, market_name, product_id, product_name
)
SELECT *, CAST(rank() OVER (PARTITION BY market_id ORDER BY revenue DESC NULLS LAST) AS INTEGER) AS sku_rank
FROM per
"""

WHITESPACE_SCAN_SQL = f"""WITH base AS ({MARKET_BASELINE_SQL})
SELECT market_id, market_name, population, total_shoppers, shoppers_per_100k_residents
FROM base
WHERE population > 10000000 AND total_shoppers * 100000 * 2 < population
ORDER BY population DESC, market_id
"""

APPROX_MARKET_BUYERS_EXACT_SQL = f"""WITH {ENRICHED_CTE}
SELECT market_id, CAST(count(DISTINCT shopper_id) AS DOUBLE) AS exact_shoppers
FROM enriched GROUP BY market_id
"""

MARKET_RFM_MIX_SQL = f"""WITH {RFM_CTE}
SELECT market_id,
       {round_sql("100 * count_if(rfm_segment = 'Champion')", "count(*)", 2)} AS champion_pct,
       {round_sql("100 * count_if(rfm_segment = 'At Risk')", "count(*)", 2)} AS at_risk_pct
FROM segments GROUP BY market_id
"""

MARKET_CONCENTRATION_SQL = f"""WITH {CONCENTRATION_CTE}
SELECT market_id,
       {round_sql("100 * " + cents("coalesce(sum(CASE WHEN is_top THEN spend END), 0)"), cents("sum(spend)"), 2)}
           AS top_10pct_shopper_revenue_share
FROM ranks GROUP BY market_id
"""
