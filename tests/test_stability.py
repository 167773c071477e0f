"""The spread of positions against one reference scorecard for each set of buyers."""

import pytest

import compare
from brewscope import jobs
from brewscope.functions.sqltext import CURRENT_PURCHASES_CTE
from brewscope.plans.scorecard import EXPANSION_SCORECARD_SQL


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_reduced_runs_match_separate_scorecards(spark, folder):
    path = compare.data_dir(folder)
    found = {r.market_id: r for r in jobs.scorecard_stability(spark, path).collect()}
    duck = compare.duck(path)
    duck.execute(f"CREATE TEMP TABLE current AS WITH {CURRENT_PURCHASES_CTE} SELECT * FROM current_purchases")

    def card(where):
        rows = duck.execute(
            f"WITH kept AS (SELECT * FROM current WHERE {where}) "
            f"SELECT * FROM (WITH purchases AS (SELECT * FROM kept) SELECT * FROM ({EXPANSION_SCORECARD_SQL}))"
        ).fetchdf()
        values = zip(rows.market_id, rows.weighted_expansion_score, rows.expansion_decision)
        return {m: (i, score, decision) for i, (m, score, decision) in enumerate(values, 1)}

    full = card("true")
    reduced = [card(f"((shopper_id % 20) + 20) % 20 <> {g}") for g in range(20)]
    assert set(found) == set(full)
    for market, (position, _, decision) in full.items():
        r, others = found[market], [c[market] for c in reduced if market in c]
        assert (r.position, r.expansion_decision, r.runs) == (position, decision, len(others))
        assert r.same_decision_runs == sum(d == decision for _, _, d in others)
        spread = [f(o[i] for o in others) if others else None for i in (0, 1) for f in (min, max)]
        assert [r.best_position, r.worst_position, r.min_weighted_score, r.max_weighted_score] == spread


def test_market_of_one_buyer_is_missing_without_them(spark, scratch):
    import datetime as dt
    from decimal import Decimal

    from brewscope.plans import model, stability

    day = dt.date(2024, 5, 1)
    days = stability.with_part(
        spark.createDataFrame(
            [(1, 1, day, Decimal(5)), (21, 1, day, Decimal(5)), (-1, 2, day + dt.timedelta(3), Decimal(7))],
            "shopper_id long, market_id long, purchase_date date, spend decimal(20,2)",
        )
    )
    assert {r.left_out for r in days.collect()} == {1, 19}
    anchors = {r.left_out: r.anchor_date for r in stability.runs(days).collect()}
    assert len(anchors) == 21 and anchors[19] == day and anchors[20] == anchors[1] == day + dt.timedelta(3)
    spend = model.market_spend_at(days, stability.runs(days), left_out="left_out").collect()
    assert {r.market_id for r in spend if r.left_out == 1} == {2}
    assert {(r.market_id, r.recent_spend) for r in spend if r.left_out == 20} == {(1, 10), (2, 7)}


def test_days_do_not_move_again_for_the_profile(spark, monkeypatch):
    from brewscope.plans import model

    profiles, profile_from_days = [], model.profile_from_days
    monkeypatch.setattr(model, "profile_from_days", lambda days: profiles.append(profile_from_days(days)) or profiles[-1])
    jobs.scorecard_stability(spark, compare.data_dir("sf0.001"))
    assert ["Window" in p._jdf.queryExecution().optimizedPlan().toString() for p in profiles] == [False]
