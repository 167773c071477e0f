"""Per-shopper scoring: RFM quintiles, spend rank within the market, lifetime-value
deciles and the time from first to second purchase.

Global quintiles and deciles use the distributed ordering of
`brewscope.operators.ranking`, never a window without a partition key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from brewscope.functions.numeric import money_per_count, pct_of_counts, pct_of_money
from brewscope.functions.sqltext import CURRENT_PURCHASES_CTE, PROFILE_CTE, cents
from brewscope.functions.sqltext import round_ratio as round_sql
from brewscope.operators.curate import current_purchases
from brewscope.operators.ranking import global_tiles, global_tiles_many, rank_within_groups
from brewscope.plans.model import dealt_by

RFM_TILES = 5
CLTV_TILES = 10
TOP_SHARE_CUTOFF = 0.90


def shopper_rfm(profile: DataFrame, period: Sequence[str] = ()) -> DataFrame:
    """Recency, frequency and monetary quintiles over all buyers, and a segment.

    Each measure sorts ascending, nulls first, ties by shopper_id. r_score is 6 minus
    the recency tile, so a recent buyer scores high. Profiles of several `period`s are
    scored apart.
    """
    base = profile.select(
        *period,
        "shopper_id",
        "market_id",
        F.col("recency_days").cast("int").alias("recency_days"),
        F.col("purchase_rows").cast("long").alias("frequency"),
        F.col("spend").cast("decimal(20,2)").alias("monetary"),
    )
    tiles = global_tiles_many(
        base,
        "shopper_id",
        {
            "_r": ("recency_days", True, True),
            "_f": ("frequency", True, True),
            "_m": ("monetary", True, True),
        },
        RFM_TILES,
        period,
    )
    scored = base.join(tiles, [*period, "shopper_id"])
    r = (F.lit(6) - F.col("_r")).cast("int")
    f = F.col("_f").cast("int")
    m = F.col("_m").cast("int")
    segment = (
        F.when((r >= 4) & (f >= 4) & (m >= 4), "Champion")
        .when((r <= 2) & (m >= 4), "At Risk")
        .otherwise("Other")
    )
    return scored.select(
        *period,
        "shopper_id",
        "market_id",
        "recency_days",
        "frequency",
        "monetary",
        r.alias("r_score"),
        f.alias("f_score"),
        m.alias("m_score"),
        segment.alias("rfm_segment"),
    )


def shopper_concentration_ranks(
    profile: DataFrame, cutoff: float = TOP_SHARE_CUTOFF, period: Sequence[str] = ()
) -> DataFrame:
    """Percent rank of each buyer's spend within the market; top buyers flagged."""
    base = profile.select(*period, "market_id", "shopper_id", F.col("spend").cast("decimal(20,2)").alias("spend"))
    ranked = rank_within_groups(base, [*period, "market_id"], "spend", "shopper_id", "_rank", "_group_n")
    # (r-1)/(n-1) is compared exactly: (r-1) >= cutoff (n-1) in decimals.
    pr = F.when(
        F.col("_group_n") == 1, F.lit(0.0)
    ).otherwise(
        F.try_divide((F.col("_rank") - 1).cast("double"), (F.col("_group_n") - 1).cast("double"))
    )
    is_top = F.when(F.col("_group_n") == 1, F.lit(0) >= F.lit(cutoff)).otherwise(
        (F.col("_rank") - 1).cast("decimal(20,0)")
        >= F.lit(str(cutoff)).cast("decimal(10,4)") * (F.col("_group_n") - 1).cast("decimal(20,0)")
    )
    return ranked.select(
        *period,
        "market_id",
        "shopper_id",
        "spend",
        pr.alias("spend_percent_rank"),
        is_top.alias("is_top"),
    )


def _decile_members(profile: DataFrame, tiles: int) -> DataFrame:
    value = F.col("spend").cast("decimal(20,2)")
    base = profile.select("shopper_id", value.alias("value"))
    order = [F.col("value").desc_nulls_last(), F.col("shopper_id").asc()]
    return global_tiles(base, order, tiles, "cltv_decile")


def cltv_deciles(profile: DataFrame, tiles: int = CLTV_TILES) -> DataFrame:
    """Lifetime-value deciles over all buyers, decile 1 the highest."""
    members = _decile_members(profile, tiles)
    per = members.groupBy("cltv_decile").agg(
        F.count(F.lit(1)).alias("customers_in_decile"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        F.sum("value").alias("total_segment_revenue"),
        F.count("value").alias("_n_values"),
    )
    # At most `tiles` rows: the share of the total is a window over a bounded table.
    whole = F.sum("total_segment_revenue").over(Window.partitionBy())
    return per.select(
        F.col("cltv_decile").cast("int"),
        F.col("customers_in_decile").cast("long"),
        F.col("min_value").cast("decimal(20,2)"),
        F.col("max_value").cast("decimal(20,2)"),
        money_per_count("total_segment_revenue", "_n_values", 2).alias("avg_cltv"),
        F.col("total_segment_revenue").cast("decimal(20,2)"),
        pct_of_money("total_segment_revenue", whole).alias("revenue_share_pct"),
    )


def top_decile_vs_bottom_half(deciles: DataFrame) -> DataFrame:
    """Revenue of decile 1 against deciles 6-10, always one row."""
    tot = F.col("total_segment_revenue")
    agg = deciles.agg(
        F.sum(F.when(F.col("cltv_decile") == 1, tot)).alias("top"),
        F.coalesce(F.sum(F.when(F.col("cltv_decile") >= 6, tot)), F.lit(0)).alias("bottom"),
        F.sum(tot).alias("all"),
    )
    return agg.select(
        F.col("top").cast("decimal(20,2)").alias("top_decile_revenue"),
        F.col("bottom").cast("decimal(20,2)").alias("bottom_half_revenue"),
        F.when(F.col("bottom") == 0, F.lit(None))
        .otherwise(F.round(F.try_divide(F.col("top").cast("decimal(22,2)"), F.col("bottom").cast("decimal(22,2)")), 2))
        .cast("double")
        .alias("top_to_bottom_ratio"),
        pct_of_money("top", "all").alias("top_decile_share_pct"),
        pct_of_money("bottom", "all").alias("bottom_half_share_pct"),
    )


T2SP_LABELS = (
    (7, "1. Within 1 Week"),
    (14, "2. 1-2 Weeks"),
    (30, "3. 2-4 Weeks"),
)
T2SP_LAST = "4. 30+ Days"


def second_purchase_gaps(purchases: DataFrame, distinct_days: bool = False, current: bool = False) -> DataFrame:
    """Per repeat shopper, days from the first to the second purchase.

    Reads current purchases directly, not the enriched view, so unknown shoppers and
    -1 count. By rows, two rows on the first day give a gap of 0; by distinct days the
    second day is the next day with any purchase. Pre-aggregating to one row per
    (shopper, day) keeps the per-shopper window as small as the calendar. `current`
    purchases hold each id once.
    """
    keys = ["shopper_id", "purchase_date"]
    rows = dealt_by(purchases.select(*keys), *keys) if current else current_purchases(purchases)
    days = rows.where(F.col("shopper_id").isNotNull()).groupBy("shopper_id", "purchase_date").agg(F.count(F.lit(1)).alias("rows"))
    seq = Window.partitionBy("shopper_id").orderBy("purchase_date")
    firsts = days.withColumn("_day_no", F.row_number().over(seq)).where(F.col("_day_no") <= 2)
    per = firsts.groupBy("shopper_id").agg(
        F.max(F.when(F.col("_day_no") == 1, F.col("purchase_date"))).alias("d1"),
        F.max(F.when(F.col("_day_no") == 1, F.col("rows"))).alias("rows1"),
        F.max(F.when(F.col("_day_no") == 2, F.col("purchase_date"))).alias("d2"),
    )
    gap_days = F.datediff("d2", "d1")
    if distinct_days:
        gap = gap_days
    else:
        gap = F.when(F.col("rows1") >= 2, F.lit(0)).otherwise(gap_days)
    return per.select("shopper_id", gap.alias("gap")).where(F.col("gap").isNotNull())


def time_to_second_purchase(purchases: DataFrame, distinct_days: bool = False, current: bool = False) -> DataFrame:
    gaps = second_purchase_gaps(purchases, distinct_days, current)
    bucket = F.lit(T2SP_LAST)
    for limit, label in reversed(T2SP_LABELS):
        bucket = F.when(F.col("gap") <= limit, label).otherwise(bucket)
    per = gaps.groupBy(bucket.alias("t2sp_bucket")).agg(F.count(F.lit(1)).alias("shopper_count"))
    whole = F.sum("shopper_count").over(Window.partitionBy())
    return per.select(
        "t2sp_bucket",
        F.col("shopper_count").cast("long"),
        pct_of_counts("shopper_count", whole).alias("pct_of_repeat_shoppers"),
    ).orderBy("t2sp_bucket")


def median_time_to_second_purchase(purchases: DataFrame) -> DataFrame:
    """Exact median gap by rows, from a histogram of gaps (bounded by the calendar)."""
    gaps = second_purchase_gaps(purchases, distinct_days=False)
    hist = gaps.groupBy("gap").agg(F.count(F.lit(1)).alias("c"))
    upto = Window.orderBy("gap").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cum = hist.select(
        "gap",
        (F.sum("c").over(upto) - F.col("c")).alias("before"),
        F.sum("c").over(upto).alias("through"),
        F.sum("c").over(Window.partitionBy()).alias("n"),
    )
    # Middle positions (1-based): floor((n+1)/2) and floor(n/2)+1.
    lo = F.floor((F.col("n") + 1) / 2)
    hi = F.floor(F.col("n") / 2) + 1
    hits = cum.select(
        "n",
        F.when((F.col("before") < lo) & (lo <= F.col("through")), F.col("gap")).alias("g_lo"),
        F.when((F.col("before") < hi) & (hi <= F.col("through")), F.col("gap")).alias("g_hi"),
    )
    agg = hits.agg(F.max("n").alias("n"), F.max("g_lo").alias("g_lo"), F.max("g_hi").alias("g_hi"))
    return agg.select(
        F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("repeat_shoppers"),
        ((F.col("g_lo") + F.col("g_hi")) / 2).cast("double").alias("median_days"),
    )


def approx_cltv_decile_bounds(profile: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Values at the nine boundaries between lifetime-value deciles, from a mergeable
    quantile sketch.

    Bound k sits at descending position k n / 10, the ascending quantile 1 - k/10; the
    sketch's rank error is at most n / accuracy (n / 10000), far inside 0.01 n.
    Shoppers with no valued purchase are left out.
    """
    values = profile.where(F.col("spend").isNotNull()).select(F.col("spend").cast("decimal(20,2)").alias("v"))
    qs = [round(1 - k / 10, 1) for k in range(1, 10)]
    agg = values.agg(F.percentile_approx("v", qs, accuracy).alias("b"))
    return agg.select(F.posexplode("b").alias("i", "approx_value")).select(
        (F.col("i") + 1).cast("int").alias("decile_bound"),
        F.col("approx_value").cast("decimal(20,2)"),
    )


def purchase_summary(purchases: DataFrame, shoppers: DataFrame) -> DataFrame:
    """Number, first and last date and total of the purchases of every shopper, also of
    those without any. Over the table stored by shopper it doesn't shuffle purchases."""
    bought = purchases.groupBy("shopper_id").agg(
        F.count(F.lit(1)).alias("purchase_rows"),
        F.min("purchase_date").alias("first_purchase_date"),
        F.max("purchase_date").alias("last_purchase_date"),
        F.sum("total").cast("decimal(20,2)").alias("spend"),
    )
    return shoppers.join(bought, "shopper_id", "left").select(
        "shopper_id",
        "shopper_name",
        F.coalesce("purchase_rows", F.lit(0)).cast("long").alias("purchase_rows"),
        "first_purchase_date",
        "last_purchase_date",
        "spend",
    )


# Reference SQL (DuckDB) for the queries of this module, with plain global windows.
RFM_CTE = f"""{PROFILE_CTE},
rfm AS (
    SELECT shopper_id, market_id, recency_days, purchase_rows AS frequency, spend AS monetary,
           CAST(6 - ntile(5) OVER (ORDER BY recency_days ASC NULLS FIRST, shopper_id) AS INTEGER) AS r_score,
           CAST(ntile(5) OVER (ORDER BY purchase_rows ASC NULLS FIRST, shopper_id) AS INTEGER) AS f_score,
           CAST(ntile(5) OVER (ORDER BY spend ASC NULLS FIRST, shopper_id) AS INTEGER) AS m_score
    FROM profile
),
segments AS (
    SELECT *, CASE WHEN r_score >= 4 AND f_score >= 4 AND m_score >= 4 THEN 'Champion'
                   WHEN r_score <= 2 AND m_score >= 4 THEN 'At Risk'
                   ELSE 'Other' END AS rfm_segment
    FROM rfm
)"""

SHOPPER_RFM_SQL = f"WITH {RFM_CTE} SELECT * FROM segments"

CONCENTRATION_CTE = f"""{PROFILE_CTE},
ranked AS (
    SELECT market_id, shopper_id, spend,
           rank() OVER (PARTITION BY market_id ORDER BY spend ASC NULLS FIRST) AS r,
           count(*) OVER (PARTITION BY market_id) AS n
    FROM profile
),
ranks AS (
    SELECT market_id, shopper_id, spend,
           CASE WHEN n = 1 THEN 0.0 ELSE CAST(r - 1 AS DOUBLE) / CAST(n - 1 AS DOUBLE) END
               AS spend_percent_rank,
           CASE WHEN n = 1 THEN false ELSE (r - 1) * 10 >= 9 * (n - 1) END AS is_top
    FROM ranked
)"""

SHOPPER_CONCENTRATION_RANKS_SQL = f"WITH {CONCENTRATION_CTE} SELECT * FROM ranks"

_DECILE_CTE = f"""{PROFILE_CTE},
members AS (
    SELECT shopper_id, spend AS v,
           CAST(ntile(10) OVER (ORDER BY spend DESC NULLS LAST, shopper_id) AS INTEGER) AS cltv_decile
    FROM profile
),
deciles AS (
    SELECT cltv_decile, count(*) AS customers_in_decile,
           CAST(min(v) AS DECIMAL(20,2)) AS min_value, CAST(max(v) AS DECIMAL(20,2)) AS max_value,
           {round_sql(cents("sum(v)"), "count(v) * 100", 2)} AS avg_cltv,
           CAST(sum(v) AS DECIMAL(20,2)) AS total_segment_revenue
    FROM members GROUP BY cltv_decile
)"""

CLTV_DECILES_SQL = f"""WITH {_DECILE_CTE}
SELECT *, {round_sql("100 * " + cents("total_segment_revenue"), cents("sum(total_segment_revenue) OVER ()"), 2)}
          AS revenue_share_pct
FROM deciles
"""

TOP_DECILE_VS_BOTTOM_HALF_SQL = f"""WITH {_DECILE_CTE},
parts AS (
    SELECT sum(CASE WHEN cltv_decile = 1 THEN total_segment_revenue END) AS top,
           coalesce(sum(CASE WHEN cltv_decile >= 6 THEN total_segment_revenue END), 0) AS bottom,
           sum(total_segment_revenue) AS whole
    FROM deciles
)
SELECT CAST(top AS DECIMAL(20,2)) AS top_decile_revenue,
       CAST(bottom AS DECIMAL(20,2)) AS bottom_half_revenue,
       {round_sql(cents("top"), cents("bottom"), 2)} AS top_to_bottom_ratio,
       {round_sql("100 * " + cents("top"), cents("whole"), 2)} AS top_decile_share_pct,
       {round_sql("100 * " + cents("bottom"), cents("whole"), 2)} AS bottom_half_share_pct
FROM parts
"""

_GAPS_CTE = f"""{CURRENT_PURCHASES_CTE},
sequenced AS (
    SELECT shopper_id, purchase_date,
           row_number() OVER (PARTITION BY shopper_id ORDER BY purchase_date) AS rn
    FROM current_purchases WHERE shopper_id IS NOT NULL
),
row_gaps AS (
    SELECT shopper_id,
           max(CASE WHEN rn = 2 THEN purchase_date END) - max(CASE WHEN rn = 1 THEN purchase_date END) AS gap
    FROM sequenced GROUP BY shopper_id HAVING count(*) >= 2
),
day_seq AS (
    SELECT shopper_id, purchase_date,
           dense_rank() OVER (PARTITION BY shopper_id ORDER BY purchase_date) AS dn
    FROM current_purchases WHERE shopper_id IS NOT NULL
),
day_gaps AS (
    SELECT shopper_id,
           max(CASE WHEN dn = 2 THEN purchase_date END) - max(CASE WHEN dn = 1 THEN purchase_date END) AS gap
    FROM day_seq GROUP BY shopper_id HAVING max(dn) >= 2
)"""


def _t2sp_sql(gaps: str) -> str:
    return f"""WITH {_GAPS_CTE},
buckets AS (
    SELECT CASE WHEN gap <= 7 THEN '1. Within 1 Week' WHEN gap <= 14 THEN '2. 1-2 Weeks'
                WHEN gap <= 30 THEN '3. 2-4 Weeks' ELSE '4. 30+ Days' END AS t2sp_bucket,
           count(*) AS shopper_count
    FROM {gaps} GROUP BY 1
)
SELECT t2sp_bucket, shopper_count,
       {round_sql("100 * shopper_count", "sum(shopper_count) OVER ()", 2)} AS pct_of_repeat_shoppers
FROM buckets ORDER BY t2sp_bucket
"""


TIME_TO_SECOND_PURCHASE_SQL = _t2sp_sql("row_gaps")
TIME_TO_SECOND_PURCHASE_DAYS_SQL = _t2sp_sql("day_gaps")
MEDIAN_TIME_TO_SECOND_PURCHASE_SQL = f"""WITH {_GAPS_CTE}
SELECT count(*) AS repeat_shoppers, CAST(quantile_cont(gap, 0.5) AS DOUBLE) AS median_days FROM row_gaps
"""

PURCHASE_SUMMARY_SQL = f"""WITH {CURRENT_PURCHASES_CTE}
SELECT s.shopper_id, s.shopper_name, count(p.purchase_id) AS purchase_rows,
       min(p.purchase_date) AS first_purchase_date, max(p.purchase_date) AS last_purchase_date,
       CAST(sum(p.total) AS DECIMAL(20,2)) AS spend
FROM shoppers s LEFT JOIN current_purchases p USING (shopper_id)
GROUP BY s.shopper_id, s.shopper_name
"""
