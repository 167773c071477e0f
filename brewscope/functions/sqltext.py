"""Pieces of reference SQL (DuckDB dialect) shared by the queries' own checks.

Ratios are computed on exact integers (cents or counts) and rounded half away from
zero with integer arithmetic, so no binary rounding enters a published value.
"""

from __future__ import annotations


def cents(x: str) -> str:
    """An amount with 2 decimals as an exact integer number of cents."""
    return f"CAST(({x}) * 100 AS HUGEINT)"


def round_ratio(n: str, d: str, places: int) -> str:
    """n / d rounded half away from zero to `places`, as DOUBLE; NULL when d is 0."""
    scale = 10**places
    return (
        f"(CASE WHEN ({d}) IS NULL OR ({d}) = 0 OR ({n}) IS NULL THEN NULL ELSE "
        f"CAST(sign({n}) * sign({d}) * ((2 * abs(CAST({n} AS HUGEINT)) * {scale} + abs(CAST({d} AS HUGEINT)))"
        f" // (2 * abs(CAST({d} AS HUGEINT)))) AS DOUBLE) / {scale} END)"
    )


def exact_quotient(n: str, d: str) -> str:
    """n / d as the nearest DOUBLE, for exact integers n and d; NULL when d is 0."""
    return f"(CASE WHEN ({d}) = 0 THEN NULL ELSE CAST({n} AS DOUBLE) / CAST({d} AS DOUBLE) END)"


CURRENT_PURCHASES_CTE = """
current_purchases AS (
    SELECT purchase_id, purchase_date, product_id, shopper_id, total, rating, loaded_at
    FROM (
        SELECT *, row_number() OVER (
            PARTITION BY purchase_id
            ORDER BY loaded_at DESC NULLS LAST, total DESC NULLS LAST, rating DESC NULLS LAST,
                     product_id DESC NULLS LAST, shopper_id DESC NULLS LAST,
                     purchase_date DESC NULLS LAST) AS rn
        FROM purchases)
    WHERE rn = 1
)"""

ENRICHED_CTE = (
    CURRENT_PURCHASES_CTE
    + """,
enriched AS (
    SELECT p.purchase_id, p.purchase_date, p.shopper_id, s.shopper_name, s.market_id,
           m.market_name, m.population, m.estimated_rent, p.product_id, c.product_name,
           c.price, p.total, p.rating
    FROM current_purchases p
    JOIN shoppers s ON p.shopper_id = s.shopper_id
    JOIN markets m ON s.market_id = m.market_id
    JOIN product_catalog c ON p.product_id = c.product_id
),
anchor AS (SELECT max(purchase_date) AS d FROM enriched)"""
)

# One row per buyer: market, dates, counts, spend and the 30-day return flag.
PROFILE_CTE = (
    ENRICHED_CTE
    + """,
firsts AS (SELECT shopper_id, min(purchase_date) AS first_date FROM enriched GROUP BY shopper_id),
profile AS (
    SELECT e.shopper_id, any_value(e.market_id) AS market_id,
           min(e.purchase_date) AS first_purchase_date,
           max(e.purchase_date) AS last_purchase_date,
           count(*) AS purchase_rows,
           count(DISTINCT e.purchase_date) AS purchase_days,
           CAST(sum(e.total) AS DECIMAL(20,2)) AS spend,
           coalesce(bool_or(e.purchase_date BETWEEN f.first_date + 1 AND f.first_date + 30), false)
               AS retained_30d,
           CAST((SELECT d FROM anchor) - max(e.purchase_date) AS INTEGER) AS recency_days
    FROM enriched e JOIN firsts f USING (shopper_id)
    GROUP BY e.shopper_id
)"""
)
