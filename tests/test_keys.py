"""Id changes and deletions against a plain one-at-a-time replay (made-up rows)."""

import datetime as dt
import random

from brewscope.operators import keys
from brewscope.sources.tables import SCHEMAS


def replay(changes, live_ids):
    """Reference: apply distinct changes in (changed_at, old, new) order."""
    live = {i: i for i in live_ids}
    out = {}
    for old, new, at in sorted(set(changes), key=lambda c: (c[2], c[0], c[1])):
        if old not in live:
            out[(old, new, at)] = ("no_such_id", None)
        elif new != old and new in live:
            out[(old, new, at)] = ("collision", None)
        else:
            owner = live.pop(old)
            live[new] = owner
            out[(old, new, at)] = ("applied", owner)
    final = {owner: i for i, owner in live.items()}
    return {k: (o, None if w is None else final[w]) for k, (o, w) in out.items()}, final


def t(h):
    return dt.datetime(2024, 1, 1) + dt.timedelta(hours=h)


# Chains, a collision with a live shopper, an unknown id, an exact repeat, a swap back
# to a freed id, a self change and a second component.
CHANGES = [
    (1, 100, t(1)), (100, 101, t(2)), (101, 102, t(3)),
    (2, 3, t(1)),
    (9, 200, t(1)),
    (4, 300, t(5)), (4, 300, t(5)),
    (300, 4, t(6)),
    (5, 5, t(2)),
    (6, 400, t(1)), (7, 6, t(2)),
]
SHOPPERS = [(i, f"shopper {i}", 1) for i in range(1, 8)]


def test_rekey_outcomes_match_replay(spark):
    rekeys = spark.createDataFrame(CHANGES, SCHEMAS["shopper_rekeys"])
    shoppers = spark.createDataFrame(SHOPPERS, SCHEMAS["shoppers"])
    expected, final = replay(CHANGES, [s[0] for s in SHOPPERS])
    got = {
        (r["old_shopper_id"], r["new_shopper_id"], r["changed_at"]): (r["outcome"], r["final_shopper_id"])
        for r in keys.rekey_outcomes(rekeys, shoppers).collect()
    }
    assert got == expected
    mapping = keys.shopper_id_map(keys.replay_rekeys(rekeys, shoppers))
    cascade = {r["shopper_id"]: (r["new_shopper_id"], r["changed"]) for r in
               keys.cascade_shopper_rekeys(mapping, shoppers, spark.createDataFrame([], SCHEMAS["purchases"])).collect()}
    assert cascade == {s: (final.get(s, s), final.get(s, s) != s) for s, _, _ in SHOPPERS}


def test_long_chain_and_clock_change(spark):
    chain = [(i, i + 1, t(i)) for i in range(10, 270)]
    rekeys = spark.createDataFrame(chain, SCHEMAS["shopper_rekeys"])
    shoppers = spark.createDataFrame([(10, "a", 1)], SCHEMAS["shoppers"])
    got = keys.rekey_outcomes(rekeys, shoppers).select("outcome", "final_shopper_id").distinct().collect()
    assert [tuple(r) for r in got] == [("applied", 270)]

    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        # The clocks go back at 06:00 UTC: 01:45 comes before 01:15.
        rekeys = spark.sql(
            "SELECT old AS old_shopper_id, new AS new_shopper_id, timestamp(at) AS changed_at FROM VALUES "
            "(10L, 11L, '2024-11-03T05:45:00Z'), (11L, 12L, '2024-11-03T06:15:00Z') AS c(old, new, at)"
        )
        got = keys.rekey_outcomes(rekeys, shoppers).selectExpr("old_shopper_id", "outcome", "unix_seconds(changed_at) AS at")
        assert sorted(map(tuple, got.collect())) == [(10, "applied", 1730612700), (11, "applied", 1730614500)]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_random_changes_match_replay(spark):
    rng = random.Random(8)
    changes = [(rng.randint(1, 40), rng.randint(1, 60), t(rng.randint(0, 300))) for _ in range(600)]
    rekeys = spark.createDataFrame(changes, SCHEMAS["shopper_rekeys"])
    shoppers = spark.createDataFrame([(i, None, 1) for i in range(1, 25)], SCHEMAS["shoppers"])
    expected, _ = replay(changes, range(1, 25))
    got = {tuple(r)[:3]: tuple(r)[3:] for r in keys.rekey_outcomes(rekeys, shoppers).collect()}
    assert got == expected


def test_only_ids_with_changes_to_come_are_remembered():
    # One shopper whose id changes a hundred thousand times, as one component.
    component = keys._Component()
    for i in range(100_000):
        assert component.apply(i, i + 1, (i == 0, False), (True, i == 99_999)) == ("applied", 0)
        assert len(component.owner) <= 1


def test_rekeyed_purchases_follow_their_shopper(spark):
    rekeys = spark.createDataFrame(CHANGES, SCHEMAS["shopper_rekeys"])
    shoppers = spark.createDataFrame(SHOPPERS, SCHEMAS["shoppers"])
    rows = [(10 + i, dt.date(2024, 1, 1), 1, s, None, None, t(0)) for i, s in enumerate([1, 1, 2, 6, 7, 99])]
    purchases = spark.createDataFrame(rows, SCHEMAS["purchases"])
    mapping = keys.shopper_id_map(keys.replay_rekeys(rekeys, shoppers))
    got = sorted(r["shopper_id"] for r in keys.rekeyed_purchases(purchases, mapping).collect())
    assert got == sorted([102, 102, 2, 400, 6, 99])


def test_deletions(spark):
    shoppers = spark.createDataFrame(SHOPPERS, SCHEMAS["shoppers"])
    purchases = spark.createDataFrame(
        [(1, dt.date(2024, 1, 1), 1, 2, None, None, t(0)), (1, dt.date(2024, 1, 1), 1, 2, None, None, t(0))],
        SCHEMAS["purchases"],
    )
    requests = spark.createDataFrame(
        [(1, 1, t(1)), (2, 1, t(2)), (3, 2, t(3)), (4, 77, t(4))], SCHEMAS["deletion_requests"]
    )
    verdict = {r["shopper_id"]: (r["child_rows"], r["deletable"]) for r in
               keys.restrict_delete(requests, shoppers, purchases).collect()}
    assert verdict == {1: (0, True), 2: (2, False)}
    left = sorted(r["shopper_id"] for r in keys.apply_shopper_deletions(requests, shoppers, purchases).collect())
    assert left == [2, 3, 4, 5, 6, 7]
    outcomes = {r["request_id"]: r["outcome"] for r in keys.deletion_outcomes(requests, shoppers, purchases).collect()}
    assert outcomes == {1: "deleted", 2: "deleted", 3: "refused", 4: "unknown"}
