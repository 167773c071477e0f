"""The order of products against a plain greedy choice over the enriched purchases."""

import pytest

import compare
from brewscope import jobs


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_order_matches_plain_choice(spark, folder):
    path = compare.data_dir(folder)
    buyers, names = {}, {}
    for r in jobs.sales_enriched(spark, path).select("market_id", "product_id", "product_name", "shopper_id").distinct().collect():
        buyers.setdefault(r.market_id, {}).setdefault(r.product_id, set()).add(r.shopper_id)
        names[r.product_id] = r.product_name
    expected = {}
    for market, reach in buyers.items():
        everyone = set().union(*reach.values())
        left, step = set(everyone), 0
        while left:
            product = min(reach, key=lambda p: (-len(reach[p] & left), p))
            added = len(reach[product] & left)
            left -= reach[product]
            step += 1
            pct = (2 * 10_000 * (len(everyone) - len(left)) + len(everyone)) // (2 * len(everyone)) / 100
            expected[market, step] = (product, names[product], added, pct)
    got = {tuple(r)[:2]: tuple(r)[2:] for r in jobs.launch_assortment(spark, path).collect()}
    assert got == expected and len(got) > 40
