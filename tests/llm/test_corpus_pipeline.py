"""The stages together, on the smallest sample tables."""

import os

import corpus_pipeline


def test_each_stage_takes_what_the_last_one_kept(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, before = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder).checkpoint()
        assert docs.columns == columns, name
        assert 0 < docs.count() <= before, name
        before = docs.count()
    blocks = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    ids = {r.doc_id for r in docs.collect()}
    rows = blocks.collect()
    assert rows and all(set(r.doc_ids) <= ids for r in rows)
    assert sorted(map(tuple, rows), key=str) == sorted(map(tuple, corpus_pipeline.run(spark, folder).collect()), key=str)
