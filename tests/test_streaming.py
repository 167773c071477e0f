"""Continuous ingestion and batch refresh survive stops and restarts and end equal to
the one-shot results."""

import datetime as dt
import os

import pyarrow.parquet as pq
from pyspark.sql import functions as F

import compare
from brewscope import jobs
from brewscope.operators.curate import current_purchases
from brewscope.operators.merge import merge_purchase_feed
from brewscope.sources import feed as fd
from brewscope.sources.tables import read_table
from brewscope.streaming.feed_stream import IncrementalPurchaseRefresh, PurchaseFeedStream


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_stream_restart_and_redelivery(spark, scratch):
    folder = compare.data_dir("sf0.001")
    feed = pq.read_table(os.path.join(folder, "purchase_feed.parquet")).to_pandas()
    drops = sorted(feed["feed_file"].unique())
    source = os.path.join(scratch, "drops")
    os.makedirs(source)

    def deliver(names, suffix=""):
        for i, name in enumerate(names):
            part = feed[feed["feed_file"] == name]
            part.to_parquet(os.path.join(source, f"{name.replace('/', '_')}{suffix}.parquet"), index=False)

    purchases = read_table(spark, folder, "purchases")
    root = os.path.join(scratch, "table")
    half = len(drops) // 2
    deliver(drops[:half])
    PurchaseFeedStream(spark, root, purchases).start(source, files_per_batch=3).awaitTermination()
    # A restart with new files, and one earlier file delivered again under a new name.
    deliver(drops[half:])
    deliver(drops[:1], suffix="-again")
    stream = PurchaseFeedStream(spark, root, purchases)
    stream.start(source, files_per_batch=3).awaitTermination()

    feed_df = read_table(spark, folder, "purchase_feed")
    expected = merge_purchase_feed(current_purchases(purchases), fd.accepted_purchases(feed_df))
    assert _rows(stream.table()) == _rows(expected)
    stream.compact()
    assert _rows(stream.table()) == _rows(expected)
    assert _rows(stream.quarantine().select(*fd.LINE_KEY)) == _rows(fd.feed_quarantine(feed_df).select(*fd.LINE_KEY))


def test_incremental_refresh_resumes(spark, scratch):
    purchases = read_table(spark, compare.data_dir("sf0.001"), "purchases")
    root = os.path.join(scratch, "current")
    first = IncrementalPurchaseRefresh(spark, root)
    assert first.run(purchases, dt.timedelta(days=60), max_batches=3) == 3
    mark = first.progress()
    # A new process picks up where the last committed batch stopped.
    second = IncrementalPurchaseRefresh(spark, root)
    assert second.progress() == mark
    second.run(purchases, dt.timedelta(days=60))
    assert _rows(second.table()) == _rows(current_purchases(purchases))
    assert second.run(purchases, dt.timedelta(days=60)) == 0
    # Rows that arrive later with the latest loaded_at are picked up once.
    last = purchases.agg(F.max("loaded_at")).first()[0]
    late = purchases.limit(3).withColumns({"purchase_id": F.col("purchase_id") + 10**12, "loaded_at": F.lit(last)})
    grown = purchases.unionByName(late)
    assert second.run(grown, dt.timedelta(days=60)) == 1
    assert _rows(second.table()) == _rows(current_purchases(grown))
    assert second.run(grown, dt.timedelta(days=60)) == 0


def test_feed_may_be_a_file_or_a_folder(spark, scratch):
    folder = compare.data_dir("sf0.001")
    for name in os.listdir(folder):
        if name != "purchase_feed.parquet":
            os.symlink(os.path.join(folder, name), os.path.join(scratch, name))
    read_table(spark, folder, "purchase_feed").repartition(5).write.parquet(os.path.join(scratch, "purchase_feed.parquet"))
    expected = _rows(jobs.merge_purchase_feed(spark, folder))
    assert _rows(jobs.stream_purchase_feed(spark, folder)) == expected
    assert _rows(jobs.stream_purchase_feed(spark, scratch)) == expected


def test_a_batch_writes_only_its_own_rows(spark, scratch):
    folder = compare.data_dir("sf0.001")
    feed = read_table(spark, folder, "purchase_feed")
    purchases = read_table(spark, folder, "purchases")
    stream = PurchaseFeedStream(spark, os.path.join(scratch, "table"), purchases)
    feed.limit(5).write.parquet(os.path.join(scratch, "drops"))
    stream.start(os.path.join(scratch, "drops")).awaitTermination()
    newest = spark.read.parquet(stream.root.path(stream.root.current(), "purchases"))
    assert newest.count() <= 5 < stream.table().count()


def test_incremental_refresh_when_clocks_are_set_back(spark, scratch):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        # The hour from 05:00 to 06:00 UTC has the same clock times as the one after it.
        times = ["05:30", "05:50", "06:10", "06:40", "07:10"]
        rows = ", ".join(f"({i}L, timestamp'2024-11-03T{t}:00Z')" for i, t in enumerate(times))
        stored = spark.sql(
            "SELECT id AS purchase_id, date'2024-11-03' AS purchase_date, 1L AS product_id, 1L AS shopper_id, "
            f"1.00BD AS total, 5.00BD AS rating, at AS loaded_at FROM VALUES {rows} AS t(id, at)"
        )
        refresh = IncrementalPurchaseRefresh(spark, scratch)
        for seen in range(1, len(times) + 1):
            refresh.run(stored.where(F.col("purchase_id") < seen), dt.timedelta(minutes=15))
            assert refresh.table().count() == seen
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
