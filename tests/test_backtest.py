"""Past scorecards against the reference scorecard over only the rows of that time."""

import datetime as dt

import pytest

import compare
from brewscope import jobs
from brewscope.functions.sqltext import ENRICHED_CTE
from brewscope.plans.scorecard import EXPANSION_SCORECARD_SQL


def _month(day, shift):
    at = day.year * 12 + day.month - 1 + shift
    return dt.date(at // 12, at % 12 + 1, 1)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_each_month_end_uses_only_earlier_rows(spark, folder):
    path = compare.data_dir(folder)
    found = {}
    for r in jobs.scorecard_backtest(spark, path).collect():
        found.setdefault(r.month_end, []).append(r)
    duck = compare.duck(path)
    duck.execute(f"CREATE TEMP TABLE sold AS WITH {ENRICHED_CTE} SELECT * FROM enriched")
    first, last = duck.execute("SELECT min(purchase_date), max(purchase_date) FROM sold").fetchone()
    ends, shift = [], 0
    while _month(first, shift + 4) - dt.timedelta(1) <= last:
        ends.append(_month(first, shift + 1) - dt.timedelta(1))
        shift += 1
    assert sorted(found) == ends and len(ends) > 12
    for end in ends[:: 3]:
        card = duck.execute(
            f"""WITH current_rows AS (SELECT * FROM purchases WHERE purchase_id IN (SELECT purchase_id FROM sold WHERE purchase_date <= '{end}'))
            SELECT * FROM (WITH purchases AS (SELECT * FROM current_rows) SELECT * FROM ({EXPANSION_SCORECARD_SQL}))"""
        ).fetchdf()
        rows = sorted(found[end], key=lambda r: r.position)
        assert [r.market_id for r in rows] == card.market_id.tolist()
        assert [r.weighted_expansion_score for r in rows] == card.weighted_expansion_score.tolist()
        assert [r.expansion_decision for r in rows] == card.expansion_decision.tolist()
        revenue = "coalesce(sum(total) FILTER (purchase_date >= '{}' AND purchase_date < '{}'), 0)"
        around = duck.execute(
            f"SELECT market_id, {revenue.format(_month(end, -2), _month(end, 1))}, {revenue.format(_month(end, 1), _month(end, 4))} FROM sold GROUP BY 1"
        ).fetchall()
        around = {m: (before, after) for m, before, after in around}
        for r in rows:
            assert (r.last_3m_revenue, r.next_3m_revenue) == around[r.market_id]
            if r.last_3m_revenue:
                change = 100 * (r.next_3m_revenue - r.last_3m_revenue) / r.last_3m_revenue
                assert abs(r.next_vs_last_3m_pct - float(change)) <= 0.00501
            else:
                assert r.next_vs_last_3m_pct is None
