"""Sums per shopper and day follow drops and shoppers' moves."""

import datetime as dt
import os
from decimal import Decimal

from brewscope.plans import model
from brewscope.sources.tables import SCHEMAS
from brewscope.streaming.day_tables import DAYS
from brewscope.streaming.shopper_days import SUMS, ShopperDays

LOADED = dt.datetime(2024, 5, 9)


def test_only_changed_days_are_summed_again(spark, scratch):
    frame = lambda rows, name: spark.createDataFrame(rows, SCHEMAS[name])
    day = [dt.date(2024, 5, d) for d in range(1, 8)]
    catalog = frame([(1, "beans", Decimal(5)), (2, "mug", Decimal(9))], "product_catalog")
    markets = frame([(10, "x", 1, Decimal(1), 1), (20, "y", 1, Decimal(1), 2)], "markets")
    shoppers = frame([(1, "a", 10), (2, "b", 20)], "shoppers")
    rows = [(i, day[i % 4], 1 + i % 2, 1 + i % 3 % 2, Decimal(i), Decimal("4.00"), LOADED) for i in range(8)]
    # A later version of purchase 7, a product that nobody knows, and an amount missing.
    rows += [(7, day[3], 1, 2, Decimal(50), None, LOADED + dt.timedelta(1)), (8, day[0], 999, 1, Decimal(1), None, LOADED)]
    rows += [(9, day[2], 1, 1, None, None, LOADED)]
    drops = os.path.join(scratch, "drops")
    # Purchase 5 moves from the second day to the sixth.
    feed = [("drop-1", 2, dt.datetime(2024, 6, 1), "5", str(day[5]), "1", "1", "3.00", "2.0")]
    frame(feed, "purchase_feed").coalesce(1).write.parquet(drops)
    kept = ShopperDays(spark, os.path.join(scratch, "kept"), catalog)
    kept.start(frame(rows, "purchases"), drops).awaitTermination()

    moved = (5, day[5], 1, 1, Decimal(3), Decimal("2.00"), dt.datetime(2024, 6, 1))
    merged = frame([r for r in rows if r[0] != 5] + [moved], "purchases")
    as_rows = lambda days: sorted(tuple(r) for r in days.collect())
    for people in (shoppers, frame([(1, "a", 20), (2, "b", None)], "shoppers")):
        anew = model.shopper_days(model.sold_items(merged, catalog), model.known_shoppers(people, markets))
        assert as_rows(kept.of_buyers(people, markets)) == as_rows(anew)
    written = lambda name: {r.purchase_date for r in spark.read.parquet(kept.root.path(kept.root.current(), name)).collect()}
    assert written(DAYS) == {day[1], day[5]} and written(SUMS) == {day[1], day[5]}


def test_purchases_are_dealt_by_day_before_they_are_summed(spark, scratch):
    """A task that reads a large file must not hold the sums of all its shoppers and days."""
    catalog = spark.createDataFrame([(1, "beans", Decimal(5))], SCHEMAS["product_catalog"])
    purchases = spark.createDataFrame([(1, LOADED.date(), 1, 1, Decimal(5), None, LOADED)], SCHEMAS["purchases"])
    plan = ShopperDays(spark, scratch, catalog).derive(purchases)._jdf.queryExecution().executedPlan().toString()
    moves = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    assert len(moves) == 1 and "REPARTITION_BY_NUM" in moves[0]
