"""Whether buyers come back: intervals between purchase days, the buyers behind a
market's change in revenue, and what to offer those who bought once.

All three start from the per-(shopper, day) table; markets, products and days are few,
so everything after the first aggregation is small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from brewscope.functions.numeric import COUNT_TYPE, pct_of_counts, pct_of_money
from brewscope.functions.sqltext import ENRICHED_CTE, cents, round_ratio
from brewscope.operators.cooccurrence import basket_counts
from brewscope.operators.joins import bounded_broadcast
from brewscope.plans.baskets import PAIRS_CTE

DRIVERS = ["new", "returned", "kept", "lost"]
OFFER_DAYS = (8, 14)


def repeat_interval_by_market(days: DataFrame) -> DataFrame:
    """Per market, the number and the exact median of the days between consecutive
    purchase days of its shoppers; a market without intervals has 0 and null."""
    before = F.lag("purchase_date").over(Window.partitionBy("shopper_id").orderBy("purchase_date"))
    gaps = days.select("market_id", F.datediff("purchase_date", before).alias("gap"))
    # At most one row per market and gap, so the median reads a small histogram.
    counted = gaps.groupBy("market_id", "gap").agg(F.count(F.lit(1)).alias("n"))
    return counted.groupBy("market_id").agg(
        F.coalesce(F.sum(F.when(F.col("gap").isNotNull(), F.col("n"))), F.lit(0)).cast("long").alias("repeat_intervals"),
        F.percentile("gap", F.lit(0.5), F.col("n")).alias("median_days"),
    )


def momentum_drivers(days: DataFrame, months: int = 3) -> DataFrame:
    """Each market's revenue of the latest `months` and of those before, by what its
    buyers did: `kept` bought in both, `lost` in the earlier only, `returned` came back
    after a longer break, and `new` had never bought. Every market has all four rows.

    growth_points is the part of the market's growth in percent that a row explains.
    """
    anchor = days.agg(F.max("purchase_date").alias("anchor_date")).scalar()
    day, start, middle = F.col("purchase_date"), F.add_months(anchor, -2 * months), F.add_months(anchor, -months)
    recent, prior = day >= middle, (day >= start) & (day < middle)
    per = days.groupBy("shopper_id", "market_id").agg(
        F.max(recent).alias("now"),
        F.max(prior).alias("then"),
        F.min("purchase_date").alias("first"),
        F.sum(F.when(recent, F.col("spend"))).alias("recent"),
        F.sum(F.when(prior, F.col("spend"))).alias("prior"),
    )
    driver = (
        F.when(F.col("now") & F.col("then"), "kept")
        .when(F.col("then"), "lost")
        .when(F.col("now") & (F.col("first") < middle), "returned")
        .when(F.col("now"), "new")
    )
    sums = per.groupBy("market_id", driver.alias("driver")).agg(
        F.count(F.lit(1)).alias("shoppers"), F.sum("prior").alias("prior"), F.sum("recent").alias("recent")
    )
    # One row per market and driver, also where no shopper has it.
    every = sums.select("market_id").distinct().withColumn("driver", F.explode(F.array(*map(F.lit, DRIVERS))))
    money = lambda c: F.coalesce(F.col(c), F.lit(0)).cast("decimal(20,2)")
    change = (money("recent") - money("prior")).cast("decimal(20,2)")
    whole = F.sum(money("prior")).over(Window.partitionBy("market_id"))
    return every.join(sums, ["market_id", "driver"], "left").select(
        "market_id",
        "driver",
        F.coalesce("shoppers", F.lit(0)).cast("long").alias("shoppers"),
        money("prior").alias("prior_revenue"),
        money("recent").alias("recent_revenue"),
        change.alias("revenue_change"),
        pct_of_money(change, whole).alias("growth_points"),
    )


def second_purchase_offers(
    days: DataFrame, basket_rows: DataFrame, catalog: DataFrame, offer_days: tuple[int, int] = OFFER_DAYS
) -> DataFrame:
    """For each buyer with a single purchase day, the product that is most often bought
    together with one from their basket, and whether it is time to offer it.

    The offer depends only on the set of products bought, so it is looked up once for
    each distinct set.
    """
    anchor = days.agg(F.max("purchase_date").alias("anchor_date")).scalar()
    pairs, singles, _ = basket_counts(basket_rows)
    one, two = F.col("product_1_id"), F.col("product_2_id")
    directed = pairs.select(one.alias("p"), two.alias("s"), "together").unionByName(
        pairs.select(two.alias("p"), one.alias("s"), "together")
    )
    rate = F.col("together").cast(COUNT_TYPE) / F.col("product_baskets").cast(COUNT_TYPE)
    # Product pairs are few, so one ordering of them all is a small window.
    best_first = Window.orderBy(rate.desc(), F.col("together").desc(), "p", "s")
    offers = directed.join(singles.withColumnRenamed("product_id", "p"), "p").withColumn("place", F.row_number().over(best_first))
    once = (
        days.groupBy("shopper_id", "market_id")
        .agg(F.count(F.lit(1)).alias("n"), F.min("purchase_date").alias("purchase_date"))
        .where("n = 1")
        .join(basket_rows, ["shopper_id", "purchase_date"])
    )
    chosen = (
        once.select("items")
        .distinct()
        .select("items", F.explode("items").alias("p"))
        .join(bounded_broadcast(offers), "p")
        .where(~F.array_contains("items", F.col("s")))
        .groupBy("items")
        .agg(F.min(F.struct("place", "p", "s", "together", "product_baskets")).alias("o"))
        .select("items", "o.*")
    )
    names = bounded_broadcast(catalog.select(F.col("product_id").alias("s"), F.col("product_name").alias("offer_product")))
    since = F.datediff(anchor, "purchase_date")
    return once.join(chosen, "items", "left").join(names, "s", "left").select(
        "shopper_id",
        "market_id",
        F.col("purchase_date").alias("first_purchase_date"),
        since.alias("days_since_first"),
        since.between(*offer_days).alias("in_window"),
        F.col("p").alias("bought_product_id"),
        F.col("s").alias("offer_product_id"),
        "offer_product",
        pct_of_counts("together", "product_baskets").alias("attachment_rate_pct"),
    )


# Reference SQL (DuckDB) over the enriched rows.
REPEAT_INTERVAL_BY_MARKET_SQL = f"""WITH {ENRICHED_CTE},
days AS (SELECT DISTINCT market_id, shopper_id, purchase_date FROM enriched),
gaps AS (
    SELECT market_id, purchase_date - lag(purchase_date) OVER (PARTITION BY shopper_id ORDER BY purchase_date) AS gap
    FROM days)
SELECT market_id, count(gap) AS repeat_intervals, CAST(median(gap) AS DOUBLE) AS median_days
FROM gaps GROUP BY market_id
"""

MOMENTUM_DRIVERS_SQL = f"""WITH {ENRICHED_CTE},
bounds AS (SELECT d - INTERVAL 3 MONTH AS middle, d - INTERVAL 6 MONTH AS start FROM anchor),
per AS (
    SELECT shopper_id, market_id, bool_or(purchase_date >= middle) AS now,
           bool_or(purchase_date >= start AND purchase_date < middle) AS before,
           bool_or(purchase_date < start) AS long_ago,
           coalesce(sum(total) FILTER (purchase_date >= middle), 0) AS recent,
           coalesce(sum(total) FILTER (purchase_date >= start AND purchase_date < middle), 0) AS prior
    FROM enriched, bounds GROUP BY shopper_id, market_id),
named AS (
    SELECT *, CASE WHEN now AND before THEN 'kept' WHEN before THEN 'lost'
                   WHEN now AND long_ago THEN 'returned' WHEN now THEN 'new' END AS driver
    FROM per),
cells AS (
    SELECT m.market_id, d.driver, count(n.shopper_id) AS shoppers,
           CAST(coalesce(sum(n.prior), 0) AS DECIMAL(20,2)) AS prior_revenue,
           CAST(coalesce(sum(n.recent), 0) AS DECIMAL(20,2)) AS recent_revenue
    FROM (SELECT DISTINCT market_id FROM enriched) m
    CROSS JOIN (VALUES ('new'), ('returned'), ('kept'), ('lost')) d(driver)
    LEFT JOIN named n ON n.market_id = m.market_id AND n.driver = d.driver
    GROUP BY m.market_id, d.driver),
whole AS (SELECT market_id, sum(prior_revenue) AS prior FROM cells GROUP BY market_id)
SELECT market_id, driver, shoppers, prior_revenue, recent_revenue,
       CAST(recent_revenue - prior_revenue AS DECIMAL(20,2)) AS revenue_change,
       {round_ratio("100 * " + cents("recent_revenue - prior_revenue"), cents("prior"), 2)} AS growth_points
FROM cells JOIN whole USING (market_id)
"""

SECOND_PURCHASE_OFFERS_SQL = f"""WITH {PAIRS_CTE},
once AS (
    SELECT shopper_id, any_value(market_id) AS market_id, min(purchase_date) AS first_date
    FROM enriched GROUP BY shopper_id HAVING count(DISTINCT purchase_date) = 1),
offers AS (
    SELECT o.shopper_id, d.h AS p, d.s, d.t, n.np,
           row_number() OVER (PARTITION BY o.shopper_id
                              ORDER BY CAST(d.t AS DOUBLE) / n.np DESC, d.t DESC, d.h, d.s) AS place
    FROM once o JOIN items i ON i.shopper_id = o.shopper_id
    JOIN directed d ON d.h = i.product_id JOIN singles n ON n.product_id = d.h
    WHERE NOT EXISTS (SELECT 1 FROM items x WHERE x.shopper_id = o.shopper_id AND x.product_id = d.s))
SELECT o.shopper_id, o.market_id, o.first_date AS first_purchase_date,
       CAST((SELECT d FROM anchor) - o.first_date AS INTEGER) AS days_since_first,
       (SELECT d FROM anchor) - o.first_date BETWEEN 8 AND 14 AS in_window,
       f.p AS bought_product_id, f.s AS offer_product_id, c.product_name AS offer_product,
       {round_ratio("100 * f.t", "f.np", 2)} AS attachment_rate_pct
FROM once o LEFT JOIN offers f ON f.shopper_id = o.shopper_id AND f.place = 1
LEFT JOIN product_catalog c ON c.product_id = f.s
"""
