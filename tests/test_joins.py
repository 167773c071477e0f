"""Only tables of a bounded size are marked for broadcast."""

from brewscope.operators.joins import bounded_broadcast


def test_rows_and_bytes_bound_a_broadcast(spark):
    marked = lambda df: "ResolvedHint (strategy=broadcast)" in df._jdf.queryExecution().analyzed().toString()
    names = spark.createDataFrame([(1, "é" * 500), (2, None), (3, "")], "id long, name string")
    assert marked(bounded_broadcast(names))
    assert not marked(bounded_broadcast(names, max_rows=2))
    # 1000 bytes of text and 16 for each of the six values.
    assert marked(bounded_broadcast(names, max_bytes=1096))
    assert not marked(bounded_broadcast(names, max_bytes=1095))
    assert marked(bounded_broadcast(names.limit(0), max_bytes=0))
