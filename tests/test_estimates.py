"""Estimates stay within their stated error of the exact results."""

from bisect import bisect_left, bisect_right
from math import sqrt

import pytest

import compare
from brewscope import jobs
from brewscope.plans.baskets import SAMPLE_FRACTION


@pytest.fixture(scope="module")
def folder():
    return compare.data_dir("sf0.01")


def test_buyers_within_two_percent(spark, folder):
    exact = {r["market_id"]: r["total_shoppers"] for r in jobs.market_baseline(spark, folder).collect()}
    found = {r["market_id"]: r["approx_shoppers"] for r in jobs.approx_market_buyers(spark, folder).collect()}
    assert found.keys() == exact.keys()
    assert all(abs(found[m] - n) <= 0.02 * n for m, n in exact.items())


def test_decile_bounds_within_one_percent_of_their_rank(spark, folder):
    profile = jobs.shopper_profile(spark, folder).where("spend is not null")
    values = sorted(-r["spend"] for r in profile.select("spend").collect())
    bounds = jobs.approx_cltv_decile_bounds(spark, folder).collect()
    assert [r["decile_bound"] for r in bounds] == list(range(1, 10))
    for r in bounds:
        first, last = bisect_left(values, -r["approx_value"]) + 1, bisect_right(values, -r["approx_value"])
        wanted, slack = r["decile_bound"] * len(values) / 10, 0.01 * len(values)
        assert first <= last and first - slack <= wanted <= last + slack


def test_sampled_support_within_five_standard_errors(spark, folder):
    pair = lambda r: (r["product_1_id"], r["product_2_id"])
    exact = {pair(r): r for r in jobs.basket_affinity_all(spark, folder).collect()}
    sampled = {pair(r): r for r in jobs.sampled_basket_affinity(spark, folder).collect()}
    assert sampled.keys() <= exact.keys()
    common = [(k, r) for k, r in exact.items() if r["baskets_bought_together"] >= 100]
    assert common
    for key, r in common:
        share = r["support_pct"] / 100
        baskets = SAMPLE_FRACTION * r["baskets_bought_together"] / share
        assert abs(sampled[key]["support_pct"] / 100 - share) <= 5 * sqrt(share * (1 - share) / baskets)
