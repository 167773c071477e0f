"""Distributed tiles and ranks equal the single-window built-ins, under any partitioning."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from brewscope.operators.ranking import global_tiles, rank_within_groups


def _data(spark, n, distinct, seed, parts):
    rnd = random.Random(seed)
    # Heavy ties and nulls; one value covers about a third of the rows.
    rows = [(i, None if rnd.random() < 0.05 else (7 if rnd.random() < 0.33 else rnd.randrange(distinct)), rnd.randrange(3))
            for i in range(n)]
    return spark.createDataFrame(rows, "id long, v long, g long").repartition(parts)


@pytest.mark.parametrize("n,k,parts", [(1, 5, 1), (7, 5, 3), (103, 10, 4), (1000, 5, 7), (999, 10, 2)])
def test_tiles_equal_ntile(spark, n, k, parts):
    df = _data(spark, n, 20, n, parts)
    order = [F.col("v").asc_nulls_first(), F.col("id").asc()]
    got = {r["id"]: r["t"] for r in global_tiles(df, order, k, "t").collect()}
    want = {r["id"]: r["t"] for r in df.select("id", F.ntile(k).over(Window.orderBy(*order)).alias("t")).collect()}
    assert got == want


@pytest.mark.parametrize("n,parts", [(1, 1), (50, 3), (800, 6)])
def test_rank_within_groups_equals_rank(spark, n, parts):
    df = _data(spark, n, 10, n + 1, parts)
    got = {r["id"]: (r["_rank"], r["_group_n"]) for r in rank_within_groups(df, ["g"], "v", "id").collect()}
    w = Window.partitionBy("g").orderBy(F.col("v").asc_nulls_first())
    want = {
        r["id"]: (r["r"], r["n"])
        for r in df.select("id", F.rank().over(w).alias("r"), F.count("*").over(Window.partitionBy("g")).alias("n")).collect()
    }
    assert got == want


def test_stacked_tiles_equal_ntile(spark):
    from brewscope.operators.ranking import global_tiles_many

    df = _data(spark, 777, 15, 5, 4).withColumn("w", F.col("v") * 3 - F.col("g"))
    got = {
        r["id"]: (r["a"], r["b"])
        for r in global_tiles_many(df, "id", {"a": ("v", True, True), "b": ("w", False, False)}, 5).collect()
    }
    wa = Window.orderBy(F.col("v").asc_nulls_first(), "id")
    wb = Window.orderBy(F.col("w").desc_nulls_last(), "id")
    want = {r["id"]: (r["a"], r["b"]) for r in df.select("id", F.ntile(5).over(wa).alias("a"), F.ntile(5).over(wb).alias("b")).collect()}
    assert got == want
