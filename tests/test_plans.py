"""Plans and roundings that the row-by-row comparisons do not show."""

import csv
import datetime as dt
import os
from decimal import Decimal

from pyspark.sql import functions as F

import compare
from brewscope import jobs
from brewscope.functions.numeric import ratio_of_products
from brewscope.operators.curate import current_purchases
from brewscope.plans import model, shoppers


def test_days_are_summed_before_shoppers_are_joined(spark):
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        for job in (jobs.market_baseline, jobs.hero_basket_ranks):
            plan = job(spark, compare.data_dir("sf0.001"))._jdf.queryExecution().optimizedPlan().toString().splitlines()
            depth = lambda line: len(line) - len(line.lstrip(" :+-"))
            joins = [i for i, line in enumerate(plan) if "Join" in line and "shopper_id" in line]
            assert joins
            for i in joins:
                below = [line for line in plan[i + 1 :] if depth(line) > depth(plan[i])]
                assert any("Aggregate [shopper_id" in line and "purchase_date" in line for line in below)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)


def _plan(df):
    return df._jdf.queryExecution().optimizedPlan().toString().splitlines()


def test_days_are_not_summed_again_after_the_join(spark):
    tables = jobs._tables(spark, compare.data_dir("sf0.001"))
    sold = model.sold_items(tables["purchases"], tables["product_catalog"])
    plan = _plan(model.shopper_days(sold, model.known_shoppers(tables["shoppers"], tables["markets"])))
    assert sum("Aggregate" in line and "purchase_date" in line.split("]")[0] for line in plan) == 1


def test_sold_items_stay_in_many_partitions(spark):
    tables = jobs._tables(spark, compare.data_dir("sf0.001"))
    sold = model.sold_items(tables["purchases"], tables["product_catalog"])
    assert sold.rdd.getNumPartitions() == int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_shoppers_stored_twice_count_twice(spark):
    day, money = dt.date(2024, 5, 6), Decimal("7.25")
    schema = "shopper_id long, purchase_date date, rows long, spend decimal(20,2), n_total long"
    days = spark.createDataFrame([(1, day, 2, money, 1), (2, day, 1, None, 0), (3, day, 1, money, 1)], schema)
    buyers = spark.createDataFrame([(1, 5), (1, 5), (1, 6), (2, 5), (2, 5)], "shopper_id long, market_id long")
    found = model.days_of_buyers(days, buyers)
    assert found.schema["spend"].dataType == days.schema["spend"].dataType
    assert sorted(map(tuple, found.collect())) == [
        (1, 5, day, 4, 2 * money, 2),
        (1, 6, day, 2, money, 1),
        (2, 5, day, 2, None, 0),
    ]


def test_cohorts_read_the_purchases_once(spark):
    plan = _plan(jobs.cohort_revenue_retention(spark, compare.data_dir("sf0.001")))
    assert sum("Relation" in line and "loaded_at" in line for line in plan) == 1


def test_ratio_is_rounded_once(spark):
    row = spark.range(1).select(
        ratio_of_products((F.lit(5787), F.lit(3605431)), (F.lit(643866), F.lit(617831)), 4).alias("below"),
        ratio_of_products((F.lit(1), F.lit(1)), (F.lit(4), F.lit(5000)), 4).alias("half"),
    ).first()
    assert tuple(row) == (0.0524, 0.0001)


def test_export_is_one_headed_file(spark, scratch):
    for _ in range(2):
        expected = jobs.scorecard_export(spark, compare.data_dir("sf0.001"), scratch)
    assert [f for f in os.listdir(scratch) if not f.startswith(".")] == ["expansion_scorecard.csv"]
    with open(os.path.join(scratch, "expansion_scorecard.csv"), newline="", encoding="utf-8") as file:
        rows = list(csv.DictReader(file))
    assert list(rows[0]) == expected.columns
    assert [int(r["market_id"]) for r in rows] == [r["market_id"] for r in expected.collect()]


def test_stored_current_purchases_are_not_picked_again(spark):
    tables = jobs._tables(spark, compare.data_dir("sf0.001"))
    purchases, catalog = tables["purchases"], tables["product_catalog"]
    current = current_purchases(purchases).checkpoint()
    days = [model.sold_days(items(p, catalog)) for items, p in ((model.sold_items, purchases), (model.current_items, current))]
    gaps = [shoppers.time_to_second_purchase(purchases), shoppers.time_to_second_purchase(current, current=True)]
    picks = lambda df: any("max(struct" in line for line in _plan(df))
    for picked, stored in (days, gaps):
        assert picks(picked) and not picks(stored)
        assert sorted(map(repr, picked.collect())) == sorted(map(repr, stored.collect()))


def test_numbered_days_are_summed_before_they_move(spark):
    day, rows = dt.date(2024, 1, 30), []
    for shopper in (1, 2, None, -3):
        rows += [(shopper, 1, day + dt.timedelta(n), 1, spend, 1, None, 0, None) for n, spend in ((40, None), (0, Decimal(5)), (9, Decimal(7)))]
    schema = (
        "shopper_id long, market_id long, purchase_date date, rows long, spend decimal(20,2), n_total long, "
        "rating_sum decimal(13,2), n_rating long, premium_spend decimal(20,2)"
    )
    for some in (rows, rows[:0]):
        days = spark.createDataFrame(some, schema)
        numbered = model.profile_from_days(model.number_days(days).checkpoint())
        assert not any("Window" in line for line in _plan(numbered))
        assert sorted(map(repr, numbered.collect())) == sorted(map(repr, model.profile_from_days(days).collect()))
