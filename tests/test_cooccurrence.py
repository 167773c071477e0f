"""Pair counts from the basket matrix equal a brute-force count (made-up baskets)."""

import itertools
import random
from collections import Counter

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from brewscope.operators import cooccurrence
from brewscope.operators.cooccurrence import basket_counts
from brewscope.operators.cooccurrence import baskets as packed_baskets


def test_counts_equal_brute_force(spark):
    rnd = random.Random(3)
    rows = []
    for shopper in range(60):
        for day in range(rnd.randrange(1, 6)):
            # One heavy basket with every product and repeated lines.
            size = 40 if shopper == 0 else rnd.randrange(1, 6)
            for _ in range(size):
                rows.append((shopper, day, rnd.randrange(1, 12)))
    df = spark.createDataFrame(rows, "shopper_id long, d int, product_id long").withColumn(
        "purchase_date", F.date_add(F.lit("2024-01-01").cast("date"), F.col("d"))
    )
    pairs, singles, total = basket_counts(packed_baskets(df.repartition(5), df))
    baskets = {}
    for s, d, p in rows:
        baskets.setdefault((s, d), set()).add(p)
    want_pairs = Counter(pair for items in baskets.values() for pair in itertools.combinations(sorted(items), 2))
    want_singles = Counter(p for items in baskets.values() for p in items)
    assert {(r[0], r[1]): r[2] for r in pairs.collect()} == dict(want_pairs)
    assert {r[0]: r[1] for r in singles.collect()} == dict(want_singles)
    assert total.first()[0] == len(baskets)


def test_pairs_of_a_large_catalogue_in_bounded_parts(monkeypatch):
    rng = np.random.default_rng(3)
    sets = [np.unique(rng.integers(0, 100_000, n)) for n in [3] * 3000 + [900, 1, 0]]
    frame = pd.DataFrame({"items": sets, "weight": rng.integers(1, 9, len(sets))})
    expected = Counter()
    for items, weight in zip(sets, frame["weight"].tolist()):
        for pair in itertools.combinations_with_replacement(items.tolist(), 2):
            expected[pair] += weight
    monkeypatch.setattr(cooccurrence, "_PAIRS", 10_000)
    got, parts = Counter(), 0
    for part in cooccurrence._count_pairs(iter([frame])):
        parts += 1
        assert len(part) <= 10_000
        for a, b, n in part.itertuples(index=False):
            got[a, b] += n
    assert got == expected and parts > 30
