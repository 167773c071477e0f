"""Which products a new store should carry first."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brewscope.functions.numeric import pct_of_counts
from brewscope.session import materialise


def launch_assortment(sold: DataFrame, buyers: DataFrame, catalog: DataFrame) -> DataFrame:
    """For each market, products in the order that reaches the most further buyers each time.

    A product reaches the buyers who have bought it at least once. Buyers with the same
    set of products are counted together first. Each round then picks the next product of
    every market at once, ties by the lower product_id, until all buyers are reached; it
    returns one row per market, and there are at most as many rounds as products.
    """
    bought = sold.groupBy("shopper_id").agg(F.array_sort(F.collect_set("product_id")).alias("items"))
    sets = materialise(
        bought.join(buyers.select("shopper_id", "market_id").distinct(), "shopper_id")
        .groupBy("market_id", "items")
        .agg(F.count(F.lit(1)).alias("buyers"))
    )
    spark, steps, carried = sets.sparkSession, [], {}
    while True:
        chosen = spark.createDataFrame(list(carried.items()), "market_id long, carried array<long>")
        left = sets.join(F.broadcast(chosen), "market_id", "left").where(
            F.col("carried").isNull() | ~F.arrays_overlap("items", "carried")
        )
        reach = left.select("market_id", "buyers", F.explode("items").alias("product_id")).groupBy(
            "market_id", "product_id"
        ).agg(F.sum("buyers").alias("added"))
        best = reach.groupBy("market_id").agg(F.max(F.struct("added", -F.col("product_id"))).alias("b")).collect()
        if not best:
            break
        for market, (added, negative) in best:
            carried.setdefault(market, []).append(-negative)
            steps.append((market, len(carried[market]), -negative, added))
    total = sets.groupBy("market_id").agg(F.sum("buyers").alias("all_buyers"))
    found = spark.createDataFrame(steps, "market_id long, step int, product_id long, buyers_added long")
    # One row per market and product: the running sum is over a small table.
    so_far = F.expr("sum(buyers_added) OVER (PARTITION BY market_id ORDER BY step)")
    return (
        found.withColumn("reached", so_far)
        .join(total, "market_id")
        .join(catalog.select("product_id", "product_name"), "product_id")
        .select(
            "market_id", "step", "product_id", "product_name", "buyers_added", pct_of_counts("reached", "all_buyers").alias("reached_pct")
        )
    )
