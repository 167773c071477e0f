"""Hand-worked values on a tiny market: boundary dates, ties, zero rent, a market of
exactly ten million residents and a market without sales."""

from decimal import Decimal as D

import pytest

import golden
from brewscope.operators import quality as q
from brewscope.operators.cooccurrence import baskets
from brewscope.plans import baskets as bk
from brewscope.plans import markets as mk
from brewscope.plans import model
from brewscope.plans import repeat_buyers as rb
from brewscope.plans import scorecard as sc
from brewscope.plans import shoppers as sh


@pytest.fixture(scope="module")
def t(spark):
    tables = golden.frames(spark)
    enriched = model.sales_enriched(tables["purchases"], tables["shoppers"], tables["markets"], tables["product_catalog"])
    sold = model.sold_items(tables["purchases"], tables["product_catalog"])
    buyers = model.known_shoppers(tables["shoppers"], tables["markets"])
    profile = model.shopper_profile_full(sold, buyers)
    days = model.shopper_days(sold, buyers)
    return {**tables, "days": days, "enriched": enriched, "baskets": baskets(sold, buyers), "profile": profile}


def by_market(df, *cols):
    return {r["market_id"]: tuple(r[c] for c in cols) for r in df.collect()}


def test_baseline(t):
    got = by_market(
        mk.market_baseline(t["profile"], t["markets"]),
        "total_shoppers", "total_revenue", "avg_order_value", "revenue_per_shopper",
        "revenue_to_rent_ratio", "avg_rating", "shoppers_per_100k_residents",
    )
    assert got[1] == (3, D("360.03"), 45.00375, 120.01, 0.36003, 3.375, 0.025)
    assert got[2] == (2, D("270.00"), 54.0, 135.0, None, 3.8, 0.02)
    assert got[3] == (1, D("120.00"), 60.0, 120.0, 0.24, 4.5, 0.005)
    assert 4 not in got


def test_momentum_retention_mix(t):
    p = t["profile"]
    assert by_market(mk.market_momentum(p), "recent_3m_revenue", "prior_3m_revenue", "recent_vs_prior_3m_revenue_pct") == {
        1: (D("170.00"), D("90.03"), 88.83),
        2: (D("20.00"), D("250.00"), -92.0),
        3: (D("120.00"), D("0.00"), None),
    }
    assert by_market(mk.market_retention(p), "m1_retention_pct") == {1: (66.67,), 2: (50.0,), 3: (0.0,)}
    rfm = sh.shopper_rfm(p)
    scores = {r["shopper_id"]: (r["r_score"], r["f_score"], r["m_score"]) for r in rfm.collect()}
    assert scores == {1: (5, 5, 5), 2: (2, 1, 1), 3: (3, 1, 2), 4: (1, 4, 4), 5: (4, 2, 1), 6: (5, 3, 3)}
    assert by_market(mk.market_rfm_mix(rfm), "champion_pct", "at_risk_pct") == {
        1: (33.33, 0.0), 2: (0.0, 50.0), 3: (0.0, 0.0)
    }
    conc = mk.market_concentration(sh.shopper_concentration_ranks(p))
    assert by_market(conc, "top_10pct_shopper_revenue_share") == {1: (83.33,), 2: (92.59,), 3: (0.0,)}
    assert by_market(mk.market_portfolio(p), "premium_mix_pct") == {1: (83.33,), 2: (92.59,), 3: (83.33,)}


def test_hero_products_and_whitespace(t):
    ranks = mk.hero_product_ranking(t["enriched"]).orderBy("market_id", "sku_rank", "product_id").collect()
    order = {}
    for r in ranks:
        order.setdefault(r["market_id"], []).append(r["product_id"])
    assert order == {1: [1, 2, 3, 4], 2: [1, 2, 4], 3: [1, 3]}
    ws = mk.whitespace_scan(mk.market_baseline(t["profile"], t["markets"])).collect()
    assert [r["market_id"] for r in ws] == [3, 1]


def test_scorecard(t):
    p = t["profile"]
    metrics = mk.market_metrics(
        mk.market_baseline(p, t["markets"]),
        mk.market_momentum(p),
        mk.market_retention(p),
        mk.market_rfm_mix(sh.shopper_rfm(p)),
        mk.market_concentration(sh.shopper_concentration_ranks(p)),
        mk.market_portfolio(p),
    )
    card = sc.expansion_scorecard(sc.market_percentiles(metrics)).collect()
    assert [r["market_id"] for r in card] == [1, 2, 3]
    row = {r["market_id"]: r for r in card}
    cols = ["total_revenue_score", "revenue_to_rent_score", "retention_score", "champion_score",
            "momentum_score", "concentration_score", "risk_score"]
    assert [row[1][c] for c in cols] == [100.0, 100.0, 100.0, 100.0, 100.0, 50.0, 100.0]
    assert [row[2][c] for c in cols] == [50.0, 0.0, 50.0, 0.0, 50.0, 0.0, 0.0]
    assert [row[3][c] for c in cols] == [0.0, 50.0, 0.0, 0.0, 0.0, 100.0, 100.0]
    assert [(row[m]["unweighted_baseline_score"], row[m]["weighted_expansion_score"]) for m in (1, 2, 3)] == [
        (91.67, 95.0), (25.0, 27.5), (25.0, 20.0)
    ]
    assert [row[m]["expansion_decision"] for m in (1, 2, 3)] == [
        "Scale Now", "Fix Before Investing", "Digital-First Build"
    ]
    assert row[3]["recent_vs_prior_3m_revenue_pct"] == -100.0


def test_baskets(t):
    top = bk.basket_affinity(t["baskets"], t["product_catalog"]).collect()
    assert [tuple(r)[1:] for r in top[:2]] == [
        ("Premium Roast", 2, "house beans", 2, 18.1818, 50.0, 1.8333),
        ("Premium Roast", 3, "Bean Jar", 1, 9.0909, 25.0, 0.9167),
    ]
    att = bk.attachment_rate(t["baskets"], t["product_catalog"], limit=None).collect()
    got = [(r["hero_rank"], r["primary_product"], r["secondary_product"], r["attachment_rate_pct"]) for r in att]
    assert got[:2] == [(1, "Premium Roast", "house beans", 50.0), (1, "Premium Roast", "Bean Jar", 25.0)]
    assert (2, "house beans", "Premium Roast", 66.67) in got and (2, "Bean Jar", "Premium Roast", 33.33) in got
    heroes = {r["product_name"]: r["hero_rank"] for r in bk.hero_basket_ranks(t["baskets"], t["product_catalog"]).collect()}
    assert heroes["Mug"] == 1 and all(r[1] != "Mug" for r in got)


def test_repeat_purchase_and_deciles(t):
    hist = {r["t2sp_bucket"]: (r["shopper_count"], r["pct_of_repeat_shoppers"])
            for r in sh.time_to_second_purchase(t["purchases"]).collect()}
    assert hist == {
        "1. Within 1 Week": (3, 50.0), "2. 1-2 Weeks": (1, 16.67),
        "3. 2-4 Weeks": (1, 16.67), "4. 30+ Days": (1, 16.67),
    }
    dec = sh.cltv_deciles(t["profile"]).orderBy("cltv_decile").collect()
    assert [r["revenue_share_pct"] for r in dec] == [40.0, 33.33, 16.0, 4.0, 4.0, 2.67]
    assert [r["customers_in_decile"] for r in dec] == [1] * 6


def test_purchase_checks(t):
    p = t["purchases"]
    assert q.duplicate_purchases(p).count() == 0
    assert q.null_revenue(p).first()[0] == 0 and q.null_ratings(p).first()[0] == 0
    assert q.price_mismatch(p, t["product_catalog"]).first()[0] == 1


def test_repeat_intervals(t):
    # Market 1 has intervals of 1, 30, 31 and 183 days.
    assert by_market(rb.repeat_interval_by_market(t["days"]), "repeat_intervals", "median_days") == {
        1: (4, 30.5), 2: (1, 14.0), 3: (0, None),
    }


def test_momentum_drivers(t):
    columns = ("shoppers", "prior_revenue", "recent_revenue", "revenue_change", "growth_points")
    got = {(r["market_id"], r["driver"]): tuple(r[c] for c in columns) for r in rb.momentum_drivers(t["days"]).collect()}
    none = (0, D(0), D(0), D(0))
    # One purchase of shopper 1 is a day too early for the prior window.
    assert got == {
        (1, "kept"): (2, D("60.02"), D("170.00"), D("109.98"), 122.16),
        (1, "lost"): (1, D("30.01"), D(0), D("-30.01"), -33.33),
        (1, "new"): (*none, 0.0),
        (1, "returned"): (*none, 0.0),
        (2, "lost"): (1, D("250.00"), D(0), D("-250.00"), -100.0),
        (2, "new"): (1, D(0), D("20.00"), D("20.00"), 8.0),
        (2, "kept"): (*none, 0.0),
        (2, "returned"): (*none, 0.0),
        (3, "new"): (1, D(0), D("120.00"), D("120.00"), None),
        (3, "kept"): (*none, None),
        (3, "lost"): (*none, None),
        (3, "returned"): (*none, None),
    }


def test_second_purchase_offers(t):
    got = rb.second_purchase_offers(t["days"], t["baskets"], t["product_catalog"]).drop("first_purchase_date").collect()
    # Product 1 is in 4 baskets, twice with product 2 and once with product 3.
    assert sorted(map(tuple, got)) == [
        (4, 2, 182, False, 1, 3, "Bean Jar", 25.0),
        (6, 3, 51, False, 1, 2, "house beans", 50.0),
    ]


def test_scorecard_change(spark):
    schema = (
        "market_id long, market_name string, total_revenue decimal(20,2), weighted_expansion_score double, "
        "unweighted_baseline_score double, expansion_decision string"
    )
    before = [(1, "Alpha", D(10), 80.0, 70.0, "Scale Now"), (2, "Beta", D(9), 60.0, 50.0, "Fix Before Investing")]
    after = [(1, "Alpha", D(11), 60.0, 40.0, "Fix Before Investing"), (2, "Beta", D(9), 60.0, 50.0, "Fix Before Investing"), (3, "Gamma", D(1), 5.0, 5.0, "Fix Before Investing")]
    change = sc.scorecard_change(spark.createDataFrame(before, schema), spark.createDataFrame(after, schema))
    columns = ("market_name", "revenue_before", "revenue_after", "position_before", "position_after", "decision_changed")
    # Markets 1 and 2 end with equal weighted scores, so the unweighted ones place them.
    assert by_market(change, *columns) == {
        1: ("Alpha", D(10), D(11), 1, 2, True), 2: ("Beta", D(9), D(9), 2, 1, False), 3: ("Gamma", None, D(1), None, 3, True),
    }
