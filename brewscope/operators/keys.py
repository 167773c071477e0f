"""Key maintenance: shopper id changes that cascade, and deletions that are refused
while purchases still reference the shopper.

Id changes are applied one at a time in order of (changed_at, old, new), and each
one's outcome depends on which ids are live at that moment. Only changes that share
an id can affect each other, so the changes are split into the connected components
of the graph whose edges join old and new ids, and each component is read in order by one
task. That task remembers an id only from its first to its last change, so a component
may be larger than memory. Instants are compared as such, not as local clock times, which repeat
when clocks are set back.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brewscope.operators.components import connected_components
from brewscope.operators.joins import bounded_broadcast
from brewscope.session import materialise

# The per-task functions of this module run in Python workers. Shipping them by value
# lets executors run them without this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

APPLIED = "applied"
COLLISION = "collision"
NO_SUCH_ID = "no_such_id"

OUTCOME_COLUMNS = ["old_shopper_id", "new_shopper_id", "changed_at", "outcome", "final_shopper_id"]
_REPLAY_SCHEMA = "old_shopper_id long, new_shopper_id long, changed_at long, outcome string, owner long"
_ORDER = ["changed_at", "old_shopper_id", "new_shopper_id"]


class _Component:
    """Which ids are live in one component, for as long as changes still name them."""

    def __init__(self) -> None:
        self.owner: dict[int, int | None] = {}  # the stored shopper that has the id, if any

    def apply(self, old: int, new: int, live: tuple[bool, bool], last: tuple[bool, bool]) -> tuple[str, int | None]:
        """One change: `live` tells whether its ids are stored, `last` whether no later change names them."""
        for i, stored in ((old, live[0]), (new, live[1])):
            self.owner.setdefault(i, i if stored else None)
        owner = self.owner[old]
        if owner is None:
            outcome = NO_SUCH_ID
        elif new != old and self.owner[new] is not None:
            outcome, owner = COLLISION, None
        else:
            outcome = APPLIED
            self.owner[old] = None
            self.owner[new] = owner
        for i, done in ((old, last[0]), (new, last[1])):
            if done:
                self.owner.pop(i, None)
        return outcome, owner


def _replay(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Apply changes that come ordered by component and then as they are applied."""
    name, component = None, _Component()
    for pdf in batches:
        found = []
        columns = ("component", "old_shopper_id", "new_shopper_id", "old_live", "new_live", "old_last", "new_last")
        for c, old, new, old_live, new_live, old_last, new_last in zip(*(pdf[x].tolist() for x in columns)):
            if c != name:
                name, component = c, _Component()
            found.append(component.apply(old, new, (old_live, new_live), (old_last, new_last)))
        out = pdf[["old_shopper_id", "new_shopper_id", "changed_at"]].copy()
        out["outcome"] = [outcome for outcome, _ in found]
        out["owner"] = pd.array([owner for _, owner in found], dtype="Int64")
        yield out


def replay_rekeys(rekeys: DataFrame, shoppers: DataFrame) -> DataFrame:
    """Every distinct id change with its outcome, final id and the stored shopper id
    (`owner`) it moved."""
    changes = rekeys.select("old_shopper_id", "new_shopper_id", F.unix_micros("changed_at").alias("changed_at")).distinct()
    comps = connected_components(
        changes.select(F.col("old_shopper_id").alias("a"), F.col("new_shopper_id").alias("b"))
    )
    order = F.struct(*_ORDER)
    named = lambda c: changes.select(F.col(c).alias("id"), order.alias("at"))
    ids = named("old_shopper_id").unionByName(named("new_shopper_id")).groupBy("id").agg(F.max("at").alias("last"))
    stored = shoppers.select(F.col("shopper_id").alias("id"), F.lit(True).alias("live")).distinct()
    ids = ids.join(stored, "id", "left").select("id", "last", F.coalesce("live", F.lit(False)).alias("live"))
    about = lambda which: ids.select(
        F.col("id").alias(f"{which}_shopper_id"), F.col("live").alias(f"{which}_live"), F.col("last").alias(f"{which}_at")
    )
    staged = (
        changes.join(comps.withColumnRenamed("id", "old_shopper_id"), "old_shopper_id")
        .join(about("old"), "old_shopper_id")
        .join(about("new"), "new_shopper_id")
        .withColumns({"old_last": F.col("old_at") == order, "new_last": F.col("new_at") == order})
        .drop("old_at", "new_at")
    )
    replayed = materialise(
        staged.repartition("component").sortWithinPartitions("component", *_ORDER).mapInPandas(_replay, _REPLAY_SCHEMA)
    )
    final = replayed.where("owner is not null").groupBy("owner").agg(F.max_by("new_shopper_id", order).alias("final_shopper_id"))
    return replayed.join(final, "owner", "left").withColumn("changed_at", F.timestamp_micros("changed_at"))


def rekey_outcomes(rekeys: DataFrame, shoppers: DataFrame) -> DataFrame:
    """What each distinct id change did: applied, collision or no_such_id, and for
    applied changes the id the shopper holds after all changes."""
    return replay_rekeys(rekeys, shoppers).select(*OUTCOME_COLUMNS)


def shopper_id_map(replayed: DataFrame) -> DataFrame:
    """(shopper_id, new_shopper_id) for every stored shopper whose id changed."""
    applied = replayed.where(F.col("outcome") == APPLIED)
    return (
        applied.select(F.col("owner").alias("shopper_id"), F.col("final_shopper_id").alias("new_shopper_id"))
        .distinct()
        .where(F.col("shopper_id") != F.col("new_shopper_id"))
    )


def cascade_shopper_rekeys(mapping: DataFrame, shoppers: DataFrame, purchases: DataFrame) -> DataFrame:
    """One row per stored shopper: its id after all applied changes, from
    shopper_id_map(), and the number of purchase rows that reference it."""
    refs = purchases.groupBy("shopper_id").agg(F.count(F.lit(1)).alias("purchase_rows"))
    return (
        shoppers.select("shopper_id")
        .join(mapping, "shopper_id", "left")
        .join(refs, "shopper_id", "left")
        .select(
            "shopper_id",
            F.coalesce("new_shopper_id", "shopper_id").alias("new_shopper_id"),
            (F.col("new_shopper_id").isNotNull() & (F.col("new_shopper_id") != F.col("shopper_id"))).alias(
                "changed"
            ),
            F.coalesce("purchase_rows", F.lit(0)).cast("long").alias("purchase_rows"),
        )
    )


def rekeyed_shoppers(shoppers: DataFrame, mapping: DataFrame) -> DataFrame:
    """The shopper table under the new ids."""
    return shoppers.join(mapping, "shopper_id", "left").select(
        F.coalesce("new_shopper_id", "shopper_id").alias("shopper_id"), "shopper_name", "market_id"
    )


def rekeyed_purchases(purchases: DataFrame, mapping: DataFrame) -> DataFrame:
    """Purchases with shopper_id rewritten for changed shoppers; others unchanged."""
    m = bounded_broadcast(mapping)
    cols = purchases.columns
    return purchases.join(m, "shopper_id", "left").select(
        *[
            F.coalesce("new_shopper_id", "shopper_id").alias("shopper_id") if c == "shopper_id" else F.col(c)
            for c in cols
        ]
    )


def restrict_delete(requests: DataFrame, shoppers: DataFrame, purchases: DataFrame) -> DataFrame:
    """For each requested, existing shopper: purchase rows referencing it and whether
    it may be deleted (only when there are none)."""
    asked = requests.select("shopper_id").distinct().join(
        shoppers.select("shopper_id"), "shopper_id", "left_semi"
    )
    refs = (
        purchases.select("shopper_id")
        .join(asked, "shopper_id", "left_semi")
        .groupBy("shopper_id")
        .agg(F.count(F.lit(1)).alias("child_rows"))
    )
    return asked.join(refs, "shopper_id", "left").select(
        "shopper_id",
        F.coalesce("child_rows", F.lit(0)).cast("long").alias("child_rows"),
        (F.coalesce("child_rows", F.lit(0)) == 0).alias("deletable"),
    )


def deletion_outcomes(requests: DataFrame, shoppers: DataFrame, purchases: DataFrame) -> DataFrame:
    """Each request as deleted, refused (has purchases) or unknown."""
    verdict = restrict_delete(requests, shoppers, purchases)
    return requests.join(verdict, "shopper_id", "left").select(
        "request_id",
        "shopper_id",
        "requested_at",
        F.when(F.col("deletable").isNull(), "unknown")
        .when(F.col("deletable"), "deleted")
        .otherwise("refused")
        .alias("outcome"),
    )


def apply_shopper_deletions(requests: DataFrame, shoppers: DataFrame, purchases: DataFrame) -> DataFrame:
    """The shopper table without requested shoppers that have no purchases."""
    gone = restrict_delete(requests, shoppers, purchases).where("deletable").select("shopper_id")
    return shoppers.join(gone, "shopper_id", "left_anti").select("shopper_id", "shopper_name", "market_id")


# Reference SQL (DuckDB) for the deletion checks.
RESTRICT_DELETE_SQL = """
SELECT r.shopper_id, count(p.shopper_id) AS child_rows, count(p.shopper_id) = 0 AS deletable
FROM (SELECT DISTINCT shopper_id FROM deletion_requests
      WHERE shopper_id IN (SELECT shopper_id FROM shoppers)) r
LEFT JOIN purchases p ON p.shopper_id = r.shopper_id
GROUP BY r.shopper_id
"""

APPLY_SHOPPER_DELETIONS_SQL = """
SELECT shopper_id, shopper_name, market_id FROM shoppers s
WHERE NOT (shopper_id IN (SELECT shopper_id FROM deletion_requests)
           AND NOT EXISTS (SELECT 1 FROM purchases p WHERE p.shopper_id = s.shopper_id))
"""
