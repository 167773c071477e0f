"""Daily sales follow drops: only changed days are written, and stops change nothing."""

import datetime as dt
import os
from decimal import Decimal

from brewscope.sources.tables import SCHEMAS
from brewscope.streaming.day_tables import DAYS, PURCHASES
from brewscope.streaming.daily_sales import SALES, DailySales

DAY = [dt.date(2024, 5, d) for d in range(1, 8)]
LOADED = dt.datetime(2024, 5, 9)


def line(number, purchase, day, shopper, total, file="drop-1"):
    return (file, number, dt.datetime(2024, 6, 1), str(purchase), str(day), "1", str(shopper), total, "4.0")


def sales(table):
    return {tuple(r)[:3]: tuple(r)[3:] for r in table.collect()}


def test_only_changed_days_are_written(spark, scratch):
    frame = lambda rows, name: spark.createDataFrame(rows, SCHEMAS[name])
    price = Decimal("5.00")
    purchases = frame([(i, DAY[i], 1, 1 + i % 2, price, None, LOADED) for i in range(4)], "purchases")
    dimensions = (
        frame([(1, "a", 10), (2, "b", 20)], "shoppers"),
        frame([(10, "x", 1, price, 1), (20, "y", 1, price, 2)], "markets"),
        frame([(1, "beans", price)], "product_catalog"),
    )
    drops = os.path.join(scratch, "drops")
    # Purchase 0 moves to another day and leaves its own without any; 9 is new.
    lines = [line(2, 0, DAY[1], 2, "7.00"), line(3, 9, DAY[5], 1, ""), line(3, 9, DAY[5], 1, ""), line(4, "abc", DAY[6], 1, "1")]
    frame(lines, "purchase_feed").coalesce(1).write.parquet(drops)
    kept = DailySales(spark, os.path.join(scratch, "sales"), *dimensions)
    kept.start(purchases, drops).awaitTermination()
    expected = {
        (DAY[1], 20, 1): (2, 1, Decimal("12.00")),
        (DAY[2], 10, 1): (1, 1, price),
        (DAY[3], 20, 1): (1, 1, price),
        (DAY[5], 10, 1): (1, 1, Decimal("0.00")),
    }
    assert sales(kept.table()) == expected
    written = lambda name: {r.purchase_date for r in spark.read.parquet(kept.root.path(kept.root.current(), name)).collect()}
    assert written(DAYS) == {DAY[0], DAY[1], DAY[5]} and written(SALES) == {DAY[1], DAY[5]}
    # Of the purchases only the drop's own lines are added; others of these days stay where they are.
    assert sorted(r.purchase_id for r in spark.read.parquet(kept.root.path(kept.root.current(), PURCHASES)).collect()) == [0, 9]

    # A batch that comes again after a stop is skipped; a new start takes new drops only.
    versions = kept.root.committed()
    kept.process_batch(frame(lines, "purchase_feed"), 0)
    again = DailySales(spark, os.path.join(scratch, "sales"), *dimensions)
    again.start(purchases, drops).awaitTermination()
    assert again.root.committed() == versions and sales(again.table()) == expected
    frame([line(2, 3, DAY[3], 2, "1.00", "drop-2")], "purchase_feed").coalesce(1).write.mode("append").parquet(drops)
    again.start(purchases, drops).awaitTermination()
    assert sales(again.table()) == {**expected, (DAY[3], 20, 1): (1, 1, Decimal("1.00"))}
