"""Basket affinity, product basket ranks and attachment rates.

All pair statistics come from the co-occurrence counts of
`brewscope.operators.cooccurrence`, over the baskets that it packs; the results are bounded by the square of the
catalogue, so their windows and top-k cuts run on small tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from brewscope.functions.numeric import pct_of_counts, ratio_of_products
from brewscope.functions.sqltext import ENRICHED_CTE
from brewscope.functions.sqltext import round_ratio as round_sql
from brewscope.operators.cooccurrence import basket_counts, basket_sets, cooccurrence_cells
from brewscope.operators.joins import bounded_broadcast

AFFINITY_LIMIT = 20
HERO_RANKS = 5
ATTACHMENT_LIMIT = 30

AFFINITY_COLUMNS = [
    "product_1_id",
    "product_1",
    "product_2_id",
    "product_2",
    "baskets_bought_together",
    "support_pct",
    "confidence_p1_to_p2_pct",
    "lift",
]


def _affinity_from_counts(
    pairs: DataFrame, singles: DataFrame, total: DataFrame, catalog: DataFrame
) -> DataFrame:
    names = bounded_broadcast(catalog.select("product_id", "product_name"))
    s1 = singles.select(F.col("product_id").alias("product_1_id"), F.col("product_baskets").alias("n1"))
    s2 = singles.select(F.col("product_id").alias("product_2_id"), F.col("product_baskets").alias("n2"))
    n1 = names.select(F.col("product_id").alias("product_1_id"), F.col("product_name").alias("product_1"))
    n2 = names.select(F.col("product_id").alias("product_2_id"), F.col("product_name").alias("product_2"))
    j = (
        pairs.join(s1, "product_1_id")
        .join(s2, "product_2_id")
        .withColumn("all_baskets", total.select("all_baskets").scalar())
        .join(n1, "product_1_id")
        .join(n2, "product_2_id")
    )
    t, n = F.col("together"), F.col("all_baskets")
    lift = ratio_of_products((t, n), ("n1", "n2"), 4)
    return j.select(
        "product_1_id",
        "product_1",
        "product_2_id",
        "product_2",
        t.cast("long").alias("baskets_bought_together"),
        pct_of_counts(t, n, 4).alias("support_pct"),
        pct_of_counts(t, "n1", 2).alias("confidence_p1_to_p2_pct"),
        lift.alias("lift"),
    )


def basket_affinity_all(basket_rows: DataFrame, catalog: DataFrame) -> DataFrame:
    """Support, confidence and lift of every pair bought together at least once."""
    pairs, singles, total = basket_counts(basket_rows)
    return _affinity_from_counts(pairs, singles, total, catalog)


def top_affinity(all_pairs: DataFrame, limit: int | None = AFFINITY_LIMIT) -> DataFrame:
    ordered = all_pairs.orderBy(
        F.col("lift").desc(),
        F.col("baskets_bought_together").desc(),
        "product_1",
        "product_2",
        "product_1_id",
        "product_2_id",
    )
    return ordered if limit is None else ordered.limit(limit)


def basket_affinity(basket_rows: DataFrame, catalog: DataFrame, limit: int | None = AFFINITY_LIMIT) -> DataFrame:
    """The `limit` pairs with the highest rounded lift, then most shared baskets."""
    return top_affinity(basket_affinity_all(basket_rows, catalog), limit)


def _hero_ranks(singles: DataFrame, catalog: DataFrame) -> DataFrame:
    names = bounded_broadcast(catalog.select("product_id", "product_name"))
    w = Window.orderBy(F.col("product_baskets").desc())
    return singles.join(names, "product_id").select(
        "product_id",
        "product_name",
        F.col("product_baskets").cast("long"),
        F.dense_rank().over(w).cast("int").alias("hero_rank"),
    )


def hero_basket_ranks(basket_rows: DataFrame, catalog: DataFrame) -> DataFrame:
    """Products ranked densely by the number of baskets holding them."""
    _, singles, _ = basket_counts(basket_rows)
    return _hero_ranks(singles, catalog)


def attachment_rate_all(basket_rows: DataFrame, catalog: DataFrame, hero_ranks: int = HERO_RANKS) -> DataFrame:
    """For each top product, the share of its baskets that also hold each other product."""
    pairs, singles, _ = basket_counts(basket_rows)
    heroes = _hero_ranks(singles, catalog).where(F.col("hero_rank") <= hero_ranks)
    directed = pairs.select(
        F.col("product_1_id").alias("primary_product_id"),
        F.col("product_2_id").alias("secondary_product_id"),
        "together",
    ).unionByName(
        pairs.select(
            F.col("product_2_id").alias("primary_product_id"),
            F.col("product_1_id").alias("secondary_product_id"),
            "together",
        )
    )
    names = bounded_broadcast(catalog.select("product_id", "product_name"))
    h = heroes.select(
        "hero_rank",
        F.col("product_id").alias("primary_product_id"),
        F.col("product_name").alias("primary_product"),
        F.col("product_baskets").alias("primary_product_total_baskets"),
    )
    sec = names.select(
        F.col("product_id").alias("secondary_product_id"),
        F.col("product_name").alias("secondary_product"),
    )
    j = directed.join(h, "primary_product_id").join(sec, "secondary_product_id")
    return j.select(
        "hero_rank",
        "primary_product_id",
        "primary_product",
        "secondary_product_id",
        "secondary_product",
        F.col("together").cast("long").alias("baskets_bought_together"),
        "primary_product_total_baskets",
        pct_of_counts("together", "primary_product_total_baskets").alias("attachment_rate_pct"),
    )


def attachment_rate(
    basket_rows: DataFrame,
    catalog: DataFrame,
    hero_ranks: int = HERO_RANKS,
    limit: int | None = ATTACHMENT_LIMIT,
) -> DataFrame:
    """The first `limit` rows overall by hero rank, rate and shared baskets."""
    ordered = attachment_rate_all(basket_rows, catalog, hero_ranks).orderBy(
        "hero_rank",
        F.col("attachment_rate_pct").desc(),
        F.col("baskets_bought_together").desc(),
        "primary_product",
        "secondary_product",
        "primary_product_id",
        "secondary_product_id",
    )
    return ordered if limit is None else ordered.limit(limit)


SAMPLE_FRACTION = 0.2
SAMPLE_SEED = 17


def sampled_basket_affinity(
    basket_rows: DataFrame,
    catalog: DataFrame,
    fraction: float = SAMPLE_FRACTION,
    seed: int = SAMPLE_SEED,
) -> DataFrame:
    """Pair statistics estimated from a hash sample of whole baskets.

    A basket is kept when the hash of (shopper, day, seed) falls below `fraction`, so
    the same baskets are chosen on every run and every basket is kept or dropped
    whole. Support, confidence and lift are ratios, so they are estimated directly
    from the sample; baskets_bought_together is scaled back up by 1 / fraction and
    sampled_baskets_bought_together keeps the raw sample count.
    """
    bucket = F.pmod(F.xxhash64("shopper_id", "purchase_date", F.lit(seed)), F.lit(1_000_000))
    sampled = basket_rows.where(bucket < F.lit(int(round(fraction * 1_000_000))))
    sets = basket_sets(sampled)
    cells = cooccurrence_cells(sets)
    pairs = cells.where(F.col("product_1_id") < F.col("product_2_id")).select(
        "product_1_id", "product_2_id", F.col("baskets").alias("together")
    )
    singles = cells.where(F.col("product_1_id") == F.col("product_2_id")).select(
        F.col("product_1_id").alias("product_id"), F.col("baskets").alias("product_baskets")
    )
    total = sets.agg(F.coalesce(F.sum("weight"), F.lit(0)).cast("long").alias("all_baskets"))
    est = _affinity_from_counts(pairs, singles, total, catalog)
    return est.select(
        "product_1_id",
        "product_1",
        "product_2_id",
        "product_2",
        F.round(F.col("baskets_bought_together") / F.lit(fraction)).cast("long").alias(
            "baskets_bought_together"
        ),
        F.col("baskets_bought_together").alias("sampled_baskets_bought_together"),
        "support_pct",
        "confidence_p1_to_p2_pct",
        "lift",
    )


# Reference SQL (DuckDB): pairs by self-join of basket items, an independent check of
# the matrix counts.
PAIRS_CTE = f"""{ENRICHED_CTE},
items AS (SELECT DISTINCT shopper_id, purchase_date, product_id FROM enriched),
n_all AS (SELECT count(*) AS n FROM (SELECT DISTINCT shopper_id, purchase_date FROM items)),
singles AS (SELECT product_id, count(*) AS np FROM items GROUP BY product_id),
pairs AS (
    SELECT a.product_id AS p1, b.product_id AS p2, count(*) AS t
    FROM items a JOIN items b
      ON a.shopper_id = b.shopper_id AND a.purchase_date = b.purchase_date
     AND a.product_id < b.product_id
    GROUP BY 1, 2
),
affinity AS (
    SELECT p.p1 AS product_1_id, c1.product_name AS product_1, p.p2 AS product_2_id,
           c2.product_name AS product_2, p.t AS baskets_bought_together,
           {round_sql("100 * p.t", "(SELECT n FROM n_all)", 4)} AS support_pct,
           {round_sql("100 * p.t", "s1.np", 2)} AS confidence_p1_to_p2_pct,
           {round_sql("p.t * (SELECT n FROM n_all)", "s1.np * s2.np", 4)} AS lift
    FROM pairs p
    JOIN singles s1 ON s1.product_id = p.p1 JOIN singles s2 ON s2.product_id = p.p2
    JOIN product_catalog c1 ON c1.product_id = p.p1 JOIN product_catalog c2 ON c2.product_id = p.p2
),
heroes AS (
    SELECT s.product_id, c.product_name, s.np AS product_baskets,
           CAST(dense_rank() OVER (ORDER BY s.np DESC) AS INTEGER) AS hero_rank
    FROM singles s JOIN product_catalog c USING (product_id)
),
directed AS (
    SELECT p1 AS h, p2 AS s, t FROM pairs UNION ALL SELECT p2 AS h, p1 AS s, t FROM pairs
),
attachment AS (
    SELECT h.hero_rank, d.h AS primary_product_id, h.product_name AS primary_product,
           d.s AS secondary_product_id, c.product_name AS secondary_product,
           d.t AS baskets_bought_together, h.product_baskets AS primary_product_total_baskets,
           {round_sql("100 * d.t", "h.product_baskets", 2)} AS attachment_rate_pct
    FROM directed d JOIN heroes h ON h.product_id = d.h JOIN product_catalog c ON c.product_id = d.s
    WHERE h.hero_rank <= 5
)"""

BASKET_AFFINITY_ALL_SQL = f"WITH {PAIRS_CTE} SELECT * FROM affinity"
BASKET_AFFINITY_SQL = f"""WITH {PAIRS_CTE} SELECT * FROM affinity
ORDER BY lift DESC, baskets_bought_together DESC, product_1, product_2, product_1_id, product_2_id
LIMIT 20"""
HERO_BASKET_RANKS_SQL = f"WITH {PAIRS_CTE} SELECT * FROM heroes"
ATTACHMENT_RATE_ALL_SQL = f"WITH {PAIRS_CTE} SELECT * FROM attachment"
ATTACHMENT_RATE_SQL = f"""WITH {PAIRS_CTE} SELECT * FROM attachment
ORDER BY hero_rank, attachment_rate_pct DESC, baskets_bought_together DESC, primary_product,
         secondary_product, primary_product_id, secondary_product_id
LIMIT 30"""
