"""The enriched purchase view, the analysis date and the shopper profile.

Every market measure rolls up from one per-shopper profile, so the fact table is
scanned for the analysis date and for the profile and nothing else. The profile is
built in two aggregation steps: first per (shopper, day), before the purchases meet the
shoppers. The map-side partial aggregate shrinks them before any shuffle by shopper, so
one who buys thousands of lines a day still sends one row per day and task. Then the
days are summed per shopper. A shopper's day rows are
bounded by the calendar, so the small window that finds the first two purchase days
never holds more than the number of distinct days.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from brewscope.functions.sqltext import ENRICHED_CTE, PROFILE_CTE
from brewscope.operators.curate import current_purchases
from brewscope.operators.joins import bounded_broadcast

ENRICHED_COLUMNS = [
    "purchase_id",
    "purchase_date",
    "shopper_id",
    "shopper_name",
    "market_id",
    "market_name",
    "population",
    "estimated_rent",
    "product_id",
    "product_name",
    "price",
    "total",
    "rating",
]

DEFAULT_PREMIUM_PATTERNS = ("Premium", "Beans")
RETENTION_DAYS = 30


def sold_items(purchases: DataFrame, product_catalog: DataFrame) -> DataFrame:
    """Current purchases of known products, with the product's name and list price.

    These rows are summed or joined next, in the tasks that sort them by id. Adaptive
    execution would join small partitions until one task holds several hundred MB of sorted
    rows and sums, so the number of partitions is fixed.
    """
    partitions = int(purchases.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return with_products(current_purchases(purchases, partitions), product_catalog)


def current_items(current: DataFrame, product_catalog: DataFrame) -> DataFrame:
    """sold_items() of purchases that hold each id once, such as stored current ones."""
    return with_products(dealt_by(current, "shopper_id", "purchase_date"), product_catalog)


def dealt_by(rows: DataFrame, *keys: str) -> DataFrame:
    """`rows` in many partitions by the `keys` that they are summed by next.

    Summed where they are read, rows that hardly share their keys would fill the memory of a
    task with sums of a whole file, and would then move all the same.
    """
    return rows.repartition(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)


def with_products(current: DataFrame, product_catalog: DataFrame) -> DataFrame:
    """`current` purchases of known products, with the product's name and list price."""
    products = bounded_broadcast(product_catalog.select("product_id", "product_name", "price"))
    return current.join(products, "product_id")


def known_shoppers(shoppers: DataFrame, markets: DataFrame) -> DataFrame:
    """Shoppers whose home market is known, with that market's columns."""
    return shoppers.select("shopper_id", "shopper_name", "market_id").join(
        bounded_broadcast(markets.select("market_id", "market_name", "population", "estimated_rent")), "market_id"
    )


def sales_enriched(
    purchases: DataFrame,
    shoppers: DataFrame,
    markets: DataFrame,
    product_catalog: DataFrame,
) -> DataFrame:
    """Current purchases inner-joined to their shopper, market and product.

    Rows whose shopper, market or product is missing or unknown drop out. Markets and
    products are small fixed tables and are broadcast after a size check; shoppers
    grow with the data and join by shuffle (adaptive execution splits the partition
    of a very active shopper).
    """
    sold = sold_items(purchases, product_catalog)
    return sold.join(known_shoppers(shoppers, markets), "shopper_id").select(*ENRICHED_COLUMNS)


def sales_enriched_view(database: str) -> str:
    """The text of sales_enriched() as a view over the current purchases and the dimension
    tables that `database` holds."""
    return f"""SELECT {", ".join(ENRICHED_COLUMNS)}
    FROM {database}.purchases JOIN {database}.shoppers USING (shopper_id)
    JOIN {database}.markets USING (market_id) JOIN {database}.product_catalog USING (product_id)"""


def anchor_date(enriched: DataFrame) -> DataFrame:
    """One row: the latest purchase date of the enriched rows (NULL when empty)."""
    return enriched.agg(F.max("purchase_date").alias("anchor_date"))


def is_premium(name: Column, patterns: Sequence[str]) -> Column:
    """True when `name` contains any pattern, ignoring letter case only."""
    cond = F.lit(False)
    for p in patterns:
        cond = cond | F.lower(name).contains(p.lower())
    return cond


def shopper_days(
    sold: DataFrame, buyers: DataFrame, patterns: Sequence[str] = DEFAULT_PREMIUM_PATTERNS
) -> DataFrame:
    """One row per (shopper, purchase day) with the day's sums and counts, from
    sold_items() and known_shoppers()."""
    return days_of_buyers(sold_days(sold, patterns), buyers)


def days_of_buyers(per_day: DataFrame, buyers: DataFrame) -> DataFrame:
    """shopper_days() from the sums of sold_days().

    A shopper stored twice counts twice, as in the enriched view. Shoppers are counted, so
    that the many days, which are summed already, need not be grouped again.
    """
    homes = buyers.groupBy("shopper_id", "market_id").agg(F.count(F.lit(1)).alias("_copies"))
    times = lambda f: F.when(F.col("_copies") == 1, F.col(f.name)).otherwise(
        (F.col(f.name) * F.col("_copies")).cast(f.dataType)
    )
    return per_day.join(homes, "shopper_id").select(
        "shopper_id", "market_id", "purchase_date", *(times(f).alias(f.name) for f in per_day.schema.fields[2:])
    )


def sold_days(sold: DataFrame, patterns: Sequence[str] = DEFAULT_PREMIUM_PATTERNS) -> DataFrame:
    """The sums and counts of shopper_days() before the shoppers are looked up."""
    premium = is_premium(F.col("product_name"), patterns)
    return sold.groupBy("shopper_id", "purchase_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("total").alias("spend"),
        F.count("total").alias("n_total"),
        F.sum("rating").alias("rating_sum"),
        F.count("rating").alias("n_rating"),
        F.sum(F.when(premium, F.col("total"))).alias("premium_spend"),
    )


def _sum_days(joined: DataFrame, per_day: DataFrame) -> DataFrame:
    # A shopper stored twice counts twice, as in the enriched view.
    sums = {f.name: f.dataType for f in per_day.schema.fields[2:]}
    return joined.groupBy("shopper_id", "market_id", "purchase_date").agg(
        *(F.sum(c).cast(kind).alias(c) for c, kind in sums.items())
    )


def dated_shopper_days(sold: DataFrame, shoppers: DataFrame, markets: DataFrame, history: DataFrame) -> DataFrame:
    """shopper_days() with each day in the market where the shopper lived then.

    `history` (shopper_id, market_id, valid_from, recorded_at) dates the moves; of records
    for one day the latest counts. Days before a shopper's first record are in today's
    market. A shopper is another buyer in each market, so shopper_id holds both ids.
    """
    homes = history.groupBy("shopper_id", F.col("valid_from").alias("since")).agg(
        F.max(F.struct("recorded_at", "market_id"))["market_id"].alias("lived_in")
    )
    moves = Window.partitionBy("shopper_id").orderBy("since")
    homes = homes.withColumn("until", F.lead("since").over(moves))
    per_day = sold_days(sold)
    known = per_day.join(shoppers.select("shopper_id", F.col("market_id").alias("lives_in")), "shopper_id").alias("d")
    then = (
        (F.col("d.shopper_id") == F.col("h.shopper_id"))
        & (F.col("purchase_date") >= F.col("since"))
        & (F.col("until").isNull() | (F.col("purchase_date") < F.col("until")))
    )
    placed = known.join(homes.alias("h"), then, "left").select(
        F.when(F.col("since").isNull(), F.col("lives_in")).otherwise(F.col("lived_in")).alias("market_id"), "d.*"
    )
    there = placed.join(bounded_broadcast(markets.select("market_id")), "market_id", "left_semi")
    return _sum_days(there.withColumn("shopper_id", F.struct("shopper_id", "market_id")), per_day)


def shopper_profile_full(
    sold: DataFrame,
    buyers: DataFrame,
    patterns: Sequence[str] = DEFAULT_PREMIUM_PATTERNS,
    months: int = 3,
    retention_days: int = RETENTION_DAYS,
) -> DataFrame:
    """Everything the market measures need, one row per buying shopper."""
    return profile_from_days(shopper_days(sold, buyers, patterns), months, retention_days)


def profile_from_days(
    days: DataFrame, months: int = 3, retention_days: int = RETENTION_DAYS
) -> DataFrame:
    """The shopper profile from the per-(shopper, day) table.

    The analysis date is a scalar subquery over the same day table, so a result that
    does not use it (buyers and revenue, say) does not compute it at all. Days that
    number_days() numbered before a checkpoint are summed where they lie, and only the sums
    move.
    """
    anchor = days.agg(F.max("purchase_date").alias("anchor_date")).scalar()
    sums = {**_profile_sums(), **_spend_around(anchor, months)}
    numbered = days if "_day_no" in days.columns else number_days(days)
    profile = numbered.groupBy("shopper_id", "market_id").agg(*(c.alias(n) for n, c in sums.items()))
    return _finished_profile(profile, anchor, retention_days)


def number_days(days: DataFrame) -> DataFrame:
    """The day table with `_day_no`, each shopper's purchase days counted from 1."""
    seq = Window.partitionBy("shopper_id").orderBy("purchase_date")
    return days.withColumn("_day_no", F.row_number().over(seq))


def profile_at(days: DataFrame, dates: DataFrame, retention_days: int = RETENTION_DAYS) -> DataFrame:
    """The shopper profile as it stood at several month ends, without the spend around the
    analysis date: one row per month end and shopper who had bought by then.

    `dates` has (month_end, anchor_date), one row per month without gaps. Days are summed
    per shopper and month, then added up over the months; a month's totals hold until the
    shopper's next month with purchases. A shopper's days already lie together, so all of
    this happens in place, and the rows grow with the months, not with their square.
    """
    last, sums = dates.agg(F.max("month_end").alias("month_end")).scalar(), _profile_sums()
    bought = number_days(days).where(F.col("purchase_date") <= last)
    monthly = bought.groupBy("shopper_id", "market_id", F.trunc("purchase_date", "month").alias("_month")).agg(
        *(c.alias(n) for n, c in sums.items())
    )
    months = Window.partitionBy("shopper_id", "market_id").orderBy("_month")
    so_far = months.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    merge = {"first_purchase_date": F.min, "last_purchase_date": F.max, "second_day": F.max}
    until = F.coalesce(F.add_months(F.lead("_month").over(months), -1), F.trunc(last, "month"))
    totals = monthly.select(
        "shopper_id",
        "market_id",
        "_month",
        until.alias("_until"),
        *(merge.get(n, F.sum)(n).over(so_far).cast(monthly.schema[n].dataType).alias(n) for n in sums),
    )
    held = totals.withColumn("_month", F.explode(F.sequence("_month", "_until", F.expr("interval 1 month"))))
    dated = held.withColumn("month_end", F.last_day("_month")).join(F.broadcast(dates), "month_end")
    return _finished_profile(dated.drop("_month", "_until"), F.col("anchor_date"), retention_days)


def market_spend_at(days: DataFrame, dates: DataFrame, left_out: str | None = None, months: int = 3) -> DataFrame:
    """Each market's spend in the `months` up to each `anchor_date` and in those before.

    `dates` is a small table of anchor dates, told apart by its other columns. If
    `left_out` names a column of both, days with the value of a date's row don't count
    for it. Spend is summed per market and day first, which the calendar bounds.
    """
    apart = [left_out] if left_out else []
    daily = days.groupBy(*apart, "market_id", "purchase_date").agg(F.sum("spend").alias("spend")).alias("d")
    counts = F.col("purchase_date").between(F.add_months("anchor_date", -2 * months), F.col("anchor_date"))
    for c in apart:
        counts = counts & (F.col(f"d.{c}") != F.col(f"a.{c}"))
    return (
        daily.join(F.broadcast(dates.alias("a")), counts)
        .groupBy(*(F.col(f"a.{c}") for c in dates.columns), "market_id")
        .agg(*(c.alias(n) for n, c in _spend_around(F.col("anchor_date"), months).items()))
    )


def _spend_around(anchor: Column, months: int) -> dict[str, Column]:
    d = F.col("purchase_date")
    recent = d.between(F.add_months(anchor, -months), anchor)
    prior = (d >= F.add_months(anchor, -2 * months)) & (d < F.add_months(anchor, -months))
    return {
        "recent_spend": F.sum(F.when(recent, F.col("spend"))),
        "prior_spend": F.sum(F.when(prior, F.col("spend"))),
    }


def _profile_sums() -> dict[str, Column]:
    """What the profile adds up over a shopper's numbered days."""
    return {
        "first_purchase_date": F.min("purchase_date"),
        "last_purchase_date": F.max("purchase_date"),
        "purchase_rows": F.sum("rows"),
        "purchase_days": F.count(F.lit(1)),
        "spend": F.sum("spend"),
        "n_total": F.sum("n_total"),
        "rating_sum": F.sum("rating_sum"),
        "n_rating": F.sum("n_rating"),
        "premium_spend": F.sum("premium_spend"),
        "second_day": F.max(F.when(F.col("_day_no") == 2, F.col("purchase_date"))),
    }


def _finished_profile(sums: DataFrame, anchor: Column, retention_days: int) -> DataFrame:
    return sums.withColumns(
        {
            "retained_30d": F.coalesce(
                F.datediff("second_day", "first_purchase_date") <= retention_days, F.lit(False)
            ),
            "recency_days": F.datediff(anchor, F.col("last_purchase_date")).cast("int"),
            "spend": F.col("spend").cast("decimal(20,2)"),
        }
    )


PROFILE_COLUMNS = [
    "shopper_id",
    "market_id",
    "first_purchase_date",
    "last_purchase_date",
    "purchase_rows",
    "purchase_days",
    "spend",
    "retained_30d",
    "recency_days",
]


# Reference SQL (DuckDB) for the queries of this module.
SALES_ENRICHED_SQL = f"WITH {ENRICHED_CTE} SELECT * FROM enriched"
ANCHOR_DATE_SQL = f"WITH {ENRICHED_CTE} SELECT max(purchase_date) AS anchor_date FROM enriched"
SHOPPER_PROFILE_SQL = f"WITH {PROFILE_CTE} SELECT * FROM profile"
