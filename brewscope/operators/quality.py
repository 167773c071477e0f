"""Whole-table validation rules.

Plain files carry no constraints, so each declared constraint becomes a job that
counts the rows breaking it. Reports have one row per rule, zeros included:
table_name, rule_name, violation_rows. Rules on one table are computed in one
aggregate pass over it.
"""

from __future__ import annotations

from collections.abc import Callable
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from brewscope.operators.joins import bounded_broadcast

REPORT_SCHEMA = "table_name string, rule_name string, violation_rows long"

# Required columns per table, in declared order.
NOT_NULL_COLUMNS = {
    "markets": ["market_id", "market_name", "population", "estimated_rent", "market_rank"],
    "shoppers": ["shopper_id", "shopper_name", "market_id"],
    "product_catalog": ["product_id", "product_name", "price"],
    "purchases": ["purchase_id", "purchase_date", "product_id", "shopper_id", "total", "rating"],
}
# (table, rule, key column, compare ignoring letter case)
UNIQUE_RULES = [
    ("markets", "pk_markets", "market_id", False),
    ("markets", "uq_market_name", "market_name", True),
    ("markets", "uq_market_rank", "market_rank", False),
    ("shoppers", "pk_shoppers", "shopper_id", False),
    ("product_catalog", "pk_product_catalog", "product_id", False),
    ("product_catalog", "uq_product_name", "product_name", True),
    ("purchases", "pk_purchases", "purchase_id", False),
]
# (child table, rule, child column, parent table, parent column)
FOREIGN_KEY_RULES = [
    ("shoppers", "fk_shoppers_market", "market_id", "markets", "market_id"),
    ("purchases", "fk_purchases_product", "product_id", "product_catalog", "product_id"),
    ("purchases", "fk_purchases_shopper", "shopper_id", "shoppers", "shopper_id"),
]
# (table, rule, predicate a valid non-null value satisfies)
RANGE_RULES = [
    ("markets", "chk_market_population", lambda: F.col("population") > 0),
    ("markets", "chk_market_rent", lambda: F.col("estimated_rent") >= 0),
    ("product_catalog", "chk_products_price", lambda: F.col("price") > 0),
    ("purchases", "chk_purchases_total", lambda: F.col("total") > 0),
    ("purchases", "chk_purchases_rating", lambda: F.col("rating").between(1, 5)),
]
# (table, rule, column, widest allowed length in characters)
NAME_LENGTH_RULES = [
    ("markets", "market_name_length", "market_name", 100),
    ("shoppers", "shopper_name_length", "shopper_name", 150),
    ("product_catalog", "product_name_length", "product_name", 150),
]


def _report(table: str, counts: DataFrame, rules: list[str]) -> DataFrame:
    """Turn a one-row frame with a column per rule into report rows."""
    stack = ", ".join(f"'{r}', `{r}`" for r in rules)
    return counts.selectExpr(
        f"'{table}' AS table_name", f"stack({len(rules)}, {stack}) AS (rule_name, violation_rows)"
    ).select("table_name", "rule_name", F.col("violation_rows").cast("long"))


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _not_null_rules(table: str) -> dict[str, Column]:
    return {f"{c}_not_null": F.col(c).isNull() for c in NOT_NULL_COLUMNS.get(table, [])}


def _range_rules(table: str) -> dict[str, Column]:
    # A null value makes the predicate null, which count_if does not count.
    return {rule: ~valid() for t, rule, valid in RANGE_RULES if t == table}


def _name_length_rules(table: str) -> dict[str, Column]:
    return {rule: F.char_length(F.col(c)) > width for t, rule, c, width in NAME_LENGTH_RULES if t == table}


def row_rules(table: str) -> dict[str, Column]:
    """Every rule that a single row can break, and the condition that it then meets."""
    return _not_null_rules(table) | _range_rules(table) | _name_length_rules(table)


def _count_broken(tables: dict[str, DataFrame], rules: Callable[[str], dict[str, Column]]) -> DataFrame:
    """One pass over each table counts the rows that break its rules."""
    parts = []
    for table in NOT_NULL_COLUMNS:
        if found := rules(table):
            counts = tables[table].agg(*(F.count_if(broken).alias(rule) for rule, broken in found.items()))
            parts.append(_report(table, counts, list(found)))
    return _union(parts)


def check_rows(tables: dict[str, DataFrame]) -> DataFrame:
    """The reports of check_not_null, check_ranges and check_name_lengths, from one pass."""
    return _count_broken(tables, row_rules)


def check_not_null(tables: dict[str, DataFrame]) -> DataFrame:
    return _count_broken(tables, _not_null_rules)


def watched(df: DataFrame, table: str) -> tuple[DataFrame, Observation]:
    """`df`, and counts that are known as soon as it has been written: `row_count`, and the
    rows that break each of the table's row_rules. They cost no other pass over the rows."""
    seen = Observation()
    counts = [F.count_if(broken).alias(rule) for rule, broken in row_rules(table).items()]
    return df.observe(seen, F.count(F.lit(1)).alias("row_count"), *counts), seen


def repeated_rows(df: DataFrame, key: Column) -> DataFrame:
    """Rows whose non-null key is shared with another row (all copies counted)."""
    per = df.where(key.isNotNull()).groupBy(key.alias("_k")).agg(F.count(F.lit(1)).alias("_c"))
    return per.where(F.col("_c") > 1).agg(F.coalesce(F.sum("_c"), F.lit(0)).alias("v"))


def check_unique_keys(tables: dict[str, DataFrame]) -> DataFrame:
    parts = []
    for table, rule, col, fold_case in UNIQUE_RULES:
        key = F.lower(F.col(col)) if fold_case else F.col(col)
        counts = repeated_rows(tables[table], key).select(F.col("v").alias(rule))
        parts.append(_report(table, counts, [rule]))
    return _union(parts)


def check_foreign_keys(tables: dict[str, DataFrame]) -> DataFrame:
    parts = []
    for child, rule, col, parent, pcol in FOREIGN_KEY_RULES:
        keys = tables[parent].select(F.col(pcol).alias(col)).distinct()
        if parent in ("markets", "product_catalog"):
            keys = bounded_broadcast(keys)
        orphans = tables[child].select(col).where(F.col(col).isNotNull()).join(keys, col, "left_anti")
        parts.append(_report(child, orphans.agg(F.count(F.lit(1)).alias(rule)), [rule]))
    return _union(parts)


def check_ranges(tables: dict[str, DataFrame]) -> DataFrame:
    return _count_broken(tables, _range_rules)


def check_name_lengths(tables: dict[str, DataFrame]) -> DataFrame:
    return _count_broken(tables, _name_length_rules)


def duplicate_purchases(purchases: DataFrame) -> DataFrame:
    """Purchase ids stored in two or more rows, with their row count."""
    per = purchases.groupBy("purchase_id").agg(F.count(F.lit(1)).alias("duplicate_count"))
    return per.where(F.col("duplicate_count") > 1)


def null_revenue(purchases: DataFrame) -> DataFrame:
    return purchases.agg(F.count_if(F.col("total").isNull()).cast("long").alias("null_revenue_rows"))


def null_ratings(purchases: DataFrame) -> DataFrame:
    return purchases.agg(F.count_if(F.col("rating").isNull()).cast("long").alias("null_rating_rows"))


PRICE_TOLERANCE = Decimal("0.01")


def price_mismatch_flag(tolerance: Decimal) -> Column:
    tol = F.lit(tolerance).cast("decimal(10,4)")
    return F.abs(F.col("total") - F.col("price")) > tol


def price_mismatch(purchases: DataFrame, catalog: DataFrame, tolerance: Decimal = PRICE_TOLERANCE) -> DataFrame:
    """Rows of a catalogued product whose total is more than `tolerance` from the price."""
    prices = bounded_broadcast(catalog.select("product_id", "price"))
    j = purchases.select("product_id", "total").join(prices, "product_id")
    return j.agg(F.count_if(price_mismatch_flag(tolerance)).cast("long").alias("price_mismatch_rows"))


def purchase_audit(purchases: DataFrame, catalog: DataFrame, tolerance: Decimal = PRICE_TOLERANCE) -> DataFrame:
    """The four purchase checks in one row."""
    dup = duplicate_purchases(purchases).agg(
        F.count(F.lit(1)).alias("duplicate_ids"),
        F.coalesce(F.sum("duplicate_count"), F.lit(0)).alias("duplicate_rows"),
    )
    prices = bounded_broadcast(catalog.select("product_id", "price"))
    rows = purchases.select("product_id", "total", "rating").join(prices, "product_id", "left").agg(
        F.count_if(F.col("total").isNull()).alias("null_revenue_rows"),
        F.count_if(F.col("price").isNotNull() & price_mismatch_flag(tolerance)).alias(
            "price_mismatch_rows"
        ),
        F.count_if(F.col("rating").isNull()).alias("null_rating_rows"),
    )
    # The row counts are one aggregate row, attached as scalar subqueries.
    counted = dup.select(
        "duplicate_ids",
        "duplicate_rows",
        *[rows.select(c).scalar().alias(c) for c in ("null_revenue_rows", "price_mismatch_rows", "null_rating_rows")],
    )
    return counted.select(
        *[
            F.col(c).cast("long").alias(c)
            for c in (
                "duplicate_ids",
                "duplicate_rows",
                "null_revenue_rows",
                "price_mismatch_rows",
                "null_rating_rows",
            )
        ]
    )


# Reference SQL (DuckDB) for the checks of this module.
def _report_sql(table: str, rules: list[tuple[str, str]]) -> str:
    """One SELECT per rule: (rule name, SQL counting its violations)."""
    return "\nUNION ALL\n".join(
        f"SELECT '{table}' AS table_name, '{rule}' AS rule_name, CAST(({expr}) AS BIGINT) AS violation_rows"
        for rule, expr in rules
    )


def _not_null_sql() -> str:
    parts = []
    for table, cols in NOT_NULL_COLUMNS.items():
        parts.append(
            _report_sql(table, [(f"{c}_not_null", f"SELECT count(*) FROM {table} WHERE {c} IS NULL") for c in cols])
        )
    return "\nUNION ALL\n".join(parts)


def _unique_sql() -> str:
    parts = []
    for table, rule, col, fold in UNIQUE_RULES:
        key = f"lower({col})" if fold else col
        expr = (
            f"SELECT coalesce(sum(c), 0) FROM (SELECT count(*) AS c FROM {table} "
            f"WHERE {col} IS NOT NULL GROUP BY {key} HAVING count(*) > 1)"
        )
        parts.append(_report_sql(table, [(rule, expr)]))
    return "\nUNION ALL\n".join(parts)


def _foreign_sql() -> str:
    parts = []
    for child, rule, col, parent, pcol in FOREIGN_KEY_RULES:
        expr = (
            f"SELECT count(*) FROM {child} c WHERE c.{col} IS NOT NULL "
            f"AND NOT EXISTS (SELECT 1 FROM {parent} p WHERE p.{pcol} = c.{col})"
        )
        parts.append(_report_sql(child, [(rule, expr)]))
    return "\nUNION ALL\n".join(parts)


_RANGE_SQL_RULES = [
    ("markets", "chk_market_population", "population > 0"),
    ("markets", "chk_market_rent", "estimated_rent >= 0"),
    ("product_catalog", "chk_products_price", "price > 0"),
    ("purchases", "chk_purchases_total", "total > 0"),
    ("purchases", "chk_purchases_rating", "rating BETWEEN 1 AND 5"),
]


def _range_sql() -> str:
    return "\nUNION ALL\n".join(
        _report_sql(t, [(r, f"SELECT count(*) FROM {t} WHERE NOT ({cond})")]) for t, r, cond in _RANGE_SQL_RULES
    )


def _length_sql() -> str:
    return "\nUNION ALL\n".join(
        _report_sql(t, [(r, f"SELECT count(*) FROM {t} WHERE length({c}) > {w}")])
        for t, r, c, w in NAME_LENGTH_RULES
    )


CHECK_NOT_NULL_SQL = _not_null_sql()
CHECK_UNIQUE_KEYS_SQL = _unique_sql()
CHECK_FOREIGN_KEYS_SQL = _foreign_sql()
CHECK_RANGES_SQL = _range_sql()
CHECK_NAME_LENGTHS_SQL = _length_sql()

DUPLICATE_PURCHASES_SQL = """
SELECT purchase_id, count(*) AS duplicate_count FROM purchases GROUP BY purchase_id HAVING count(*) > 1
"""
NULL_REVENUE_SQL = "SELECT count(*) AS null_revenue_rows FROM purchases WHERE total IS NULL"
NULL_RATINGS_SQL = "SELECT count(*) AS null_rating_rows FROM purchases WHERE rating IS NULL"
PRICE_MISMATCH_SQL = """
SELECT count(*) AS price_mismatch_rows
FROM purchases p JOIN product_catalog c ON p.product_id = c.product_id
WHERE abs(p.total - c.price) > 0.01
"""
PURCHASE_AUDIT_SQL = f"""
SELECT (SELECT count(*) FROM ({DUPLICATE_PURCHASES_SQL})) AS duplicate_ids,
       (SELECT coalesce(sum(duplicate_count), 0) FROM ({DUPLICATE_PURCHASES_SQL}))::BIGINT AS duplicate_rows,
       ({NULL_REVENUE_SQL}) AS null_revenue_rows,
       ({PRICE_MISMATCH_SQL}) AS price_mismatch_rows,
       ({NULL_RATINGS_SQL}) AS null_rating_rows
"""
