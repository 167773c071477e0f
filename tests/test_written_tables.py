"""What jobs write beside their result can be read back and agrees with it."""

from collections import Counter

import compare
from brewscope import jobs
from brewscope.operators import quality
from brewscope.sources.store import VersionedRoot, read_stored
from brewscope.sources.tables import read_table


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_id_changes_reach_shoppers_and_purchases(spark, scratch):
    folder = compare.data_dir("sf0.001")
    report = jobs.cascade_shopper_rekeys(spark, folder, scratch).collect()
    written = VersionedRoot(spark, scratch)
    assert any(r["changed"] for r in report)
    assert sorted(r["shopper_id"] for r in written.read("shoppers").collect()) == sorted(r["new_shopper_id"] for r in report)
    per_shopper = Counter(r["shopper_id"] for r in written.read("purchases").select("shopper_id").collect())
    assert all(per_shopper[r["new_shopper_id"]] >= r["purchase_rows"] for r in report)
    assert sum(per_shopper.values()) == read_table(spark, folder, "purchases").count()
    assert rows(written.read("rekey_outcomes")) == rows(jobs.rekey_outcomes(spark, folder))


def test_every_deletion_request_has_an_outcome(spark, scratch):
    folder = compare.data_dir("sf0.001")
    left = {r["shopper_id"] for r in jobs.apply_shopper_deletions(spark, folder, scratch).collect()}
    before = {r["shopper_id"] for r in read_table(spark, folder, "shoppers").collect()}
    outcomes = VersionedRoot(spark, scratch).read("deletion_outcomes").collect()
    assert len(outcomes) == read_table(spark, folder, "deletion_requests").count()
    assert {r["shopper_id"] for r in outcomes if r["outcome"] == "deleted"} == before - left
    assert {r["shopper_id"] for r in outcomes if r["outcome"] == "refused"} <= left


def test_feed_lines_are_accepted_or_set_aside(spark, scratch):
    folder = compare.data_dir("sf0.001")
    jobs.feed_quarantine(spark, folder, scratch)
    written = VersionedRoot(spark, scratch)
    lines = read_table(spark, folder, "purchase_feed").select("feed_file", "line_no").distinct()
    split = written.read("accepted").select("feed_file", "line_no").unionByName(written.read("quarantine").select("feed_file", "line_no"))
    assert rows(split) == rows(lines)


def test_stored_tables_are_readable_by_name_in_few_files(spark, scratch):
    folder = compare.data_dir("sf0.001")
    jobs.store_tables(spark, folder, scratch, database="stored_test")
    purchases = read_stored(spark, "stored_test", "purchases")
    assert rows(purchases) == rows(jobs.curate_purchases(spark, folder))
    months = purchases.selectExpr("date_format(purchase_date, 'yyyy-MM')").distinct().count()
    assert len(purchases.inputFiles()) <= 2 * months
    stored = {name: read_stored(spark, "stored_test", name) for name in ("markets", "shoppers", "product_catalog", "purchases")}
    assert rows(spark.table("stored_test.write_checks")) == rows(quality.check_rows(stored))
    assert rows(read_stored(spark, "stored_test", "markets")) == rows(read_table(spark, folder, "markets"))


def test_purchases_by_shopper_are_not_shuffled(spark, scratch):
    folder = compare.data_dir("sf0.001")
    for _ in range(2):
        jobs.store_purchases_by_shopper(spark, folder, scratch, "by_shopper_test").collect()
    stored = spark.table("by_shopper_test.purchases_by_shopper")
    assert rows(stored) == rows(jobs.curate_purchases(spark, folder))
    plan = lambda df: df._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan(stored.groupBy("shopper_id").count())
    shoppers = read_table(spark, folder, "shoppers")
    joined = plan(stored.hint("merge").join(shoppers, "shopper_id"))
    assert joined.count("Exchange hashpartitioning") == 1
    assert "shopper_name" in joined[joined.index("Exchange hashpartitioning") :]
    one = stored.where("shopper_id = 1")
    assert "SelectedBucketsCount: 1 out of 64" in plan(one.groupBy("shopper_id").count())
    assert one.count() == stored.where("shopper_id + 0 = 1").count() > 0
