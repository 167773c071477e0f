"""Views are read by name in other sessions and return the rows of their analysis."""

import compare
from brewscope import jobs
from brewscope.operators.merge import MERGE_PURCHASE_FEED_SQL
from brewscope.plans.markets import MARKET_BASELINE_SQL
from brewscope.plans.model import SALES_ENRICHED_SQL


def test_another_session_reads_the_rows_after_the_merge(spark, scratch):
    path = compare.data_dir("sf0.001")
    jobs.lasting_views(spark, path, scratch, "lasting_test")
    reader, duck = spark.newSession(), compare.duck(path)
    duck.execute(f"CREATE TEMP TABLE merged AS {MERGE_PURCHASE_FEED_SQL}")
    for name, sql in (("sales_enriched", SALES_ENRICHED_SQL), ("market_baseline", MARKET_BASELINE_SQL)):
        seen = reader.sql(f"SELECT * FROM lasting_test.{name}")
        compare.assert_same(seen, duck, f"WITH purchases AS (SELECT * FROM merged) SELECT * FROM ({sql})", rel=1e-9)
