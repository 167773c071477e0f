"""Exact ratios and percentile scores.

Ratios are computed in decimal arithmetic, rounded half away from zero, and only then
turned into doubles, so a published value never depends on binary rounding.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Decimal widths for ratio operands. They keep at least 8 fraction digits in the
# quotient (Spark trims the scale when precision would pass 38), which is more than
# the 4 places any published ratio uses.
COUNT_TYPE = "decimal(20,0)"
MONEY_TYPE = "decimal(22,2)"
SCALED_MONEY_TYPE = "decimal(24,2)"
# Factors of products whose ratio is rounded in whole numbers.
FACTOR_TYPE = "decimal(15,0)"


def _as_col(x) -> Column:
    return x if isinstance(x, Column) else F.col(x)


def exact_ratio(num, den, places: int | None, num_type: str, den_type: str) -> Column:
    """num / den as a double, rounded to `places` (None keeps the exact quotient).

    Division by zero or NULL gives NULL.
    """
    q = F.try_divide(_as_col(num).cast(num_type), _as_col(den).cast(den_type))
    if places is not None:
        q = F.round(q, places)
    return q.cast("double")


def pct_of_counts(part, whole, places: int = 2) -> Column:
    """100 x part / whole for integer counts."""
    return exact_ratio(_as_col(part) * F.lit(100), whole, places, COUNT_TYPE, COUNT_TYPE)


def pct_of_money(part, whole, places: int = 2) -> Column:
    """100 x part / whole for decimal(.,2) amounts."""
    num = _as_col(part).cast(MONEY_TYPE) * F.lit(100)
    return exact_ratio(num, whole, places, SCALED_MONEY_TYPE, MONEY_TYPE)


def money_ratio(num, den, places: int | None) -> Column:
    return exact_ratio(num, den, places, MONEY_TYPE, MONEY_TYPE)


def money_per_count(num, den, places: int | None) -> Column:
    return exact_ratio(num, den, places, MONEY_TYPE, COUNT_TYPE)


def ratio_of_products(num: tuple, den: tuple, places: int) -> Column:
    """(a x b) / (c x d) of counts below 10^15, rounded half away from zero.

    A quotient of such products may need more digits than a decimal keeps, and rounding
    it twice can be wrong, so it is rounded once, by whole-number division.
    """
    a, b, c, d = (_as_col(x).cast(FACTOR_TYPE) for x in (*num, *den))
    part, whole = a * b * F.lit(2 * 10**places) + c * d, c * d * F.lit(2)
    return ((part - part % whole) / whole).cast("long") / F.lit(float(10**places))


def percentile_score(rank, n, inverted: bool = False) -> Column:
    """100 (r-1)/(n-1), or 100 (1 - (r-1)/(n-1)) when inverted, as decimal(.,2).

    A lone row scores 0, or 100 inverted.
    """
    r, n = _as_col(rank), _as_col(n)
    num = (n - r) if inverted else (r - F.lit(1))
    q = F.try_divide((num * F.lit(100)).cast(COUNT_TYPE), (n - F.lit(1)).cast(COUNT_TYPE))
    lone = F.lit(100 if inverted else 0).cast("decimal(10,2)")
    return F.when(n == 1, lone).otherwise(F.round(q, 2)).cast("decimal(10,2)")


def tile_of_position(pos, n, k: int) -> Column:
    """NTILE(k) of 1-based position `pos` among `n` ordered rows.

    With q = n div k and r = n mod k the first r tiles hold q+1 rows.
    """
    i, n = _as_col(pos), _as_col(n)
    q = F.floor(n / F.lit(k)).cast("long")
    r = (n % F.lit(k)).cast("long")
    big = F.floor(F.try_divide(i - 1, q + 1)) + 1
    small = F.floor(F.try_divide(i - 1 - r, q)) + 1
    return F.when(i <= r * (q + 1), big).otherwise(small).cast("int")
