"""Distributed global ordering: positions, tiles and ranks with ties.

A window with no partition key moves every row into one task. Instead rows are range
partitioned on the full sort key (the id breaks ties, so a value shared by a third of
all rows still spreads over many partitions), sorted within each partition and
checkpointed, which fixes the partition bounds. The position of a row is then the
number of rows in earlier partitions plus its index in its own partition; the
per-partition counts are one small aggregate.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from brewscope.functions.numeric import tile_of_position
from brewscope.operators.joins import bounded_broadcast
from brewscope.session import checkpoint_dir

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def global_positions(
    df: DataFrame,
    order: list[Column],
    pos_col: str = "_pos",
    n_col: str = "_n",
    partitions: int | None = None,
) -> DataFrame:
    """Add the 1-based position of each row in `order` and the total row count.

    `order` must be a total order (end it with a unique key) for positions to be
    deterministic.
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    if partitions is None:
        partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    fixed = df.repartitionByRange(partitions, *order).sortWithinPartitions(*order).checkpoint()
    numbered = fixed.withColumn("_mid", F.monotonically_increasing_id()).withColumns(
        {
            "_part": F.shiftright(F.col("_mid"), _LOCAL_BITS),
            "_local": F.col("_mid").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1)),
        }
    )
    # One row per partition: a bounded table, safe to broadcast.
    counts = numbered.groupBy("_part").agg(F.count(F.lit(1)).alias("_cnt"))
    running = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    offsets = counts.select(
        "_part",
        (F.sum("_cnt").over(running) - F.col("_cnt")).alias("_offset"),
        F.sum("_cnt").over(Window.partitionBy()).alias(n_col),
    )
    return (
        numbered.join(F.broadcast(offsets), "_part")
        .withColumn(pos_col, F.col("_offset") + F.col("_local") + 1)
        .drop("_mid", "_part", "_local", "_offset")
    )


def global_tiles(df: DataFrame, order: list[Column], k: int, tile_col: str) -> DataFrame:
    """NTILE(k) over the whole of `df` in `order`, without a single-partition window."""
    pos = global_positions(df, order)
    return pos.withColumn(tile_col, tile_of_position("_pos", "_n", k)).drop("_pos", "_n")


def rank_within_groups(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    id_col: str,
    rank_col: str = "_rank",
    size_col: str = "_group_n",
) -> DataFrame:
    """RANK() of `value_col` ascending (nulls lowest) within each group, ties sharing
    the lowest rank, plus the group size.

    A group may hold any share of the rows: positions come from the global order and
    the rank of a tie is the first position of its tie group, found by aggregation.
    """
    order = [
        *(F.col(c).asc_nulls_first() for c in group_cols),
        F.col(value_col).asc_nulls_first(),
        F.col(id_col).asc(),
    ]
    pos = global_positions(df, order)
    groups = pos.groupBy(*group_cols).agg(
        F.min("_pos").alias("_group_start"), F.count(F.lit(1)).alias(size_col)
    )
    ties = pos.groupBy(*group_cols, value_col).agg(F.min("_pos").alias("_tie_start"))
    ranked = (
        pos.alias("p")
        .join(
            ties.alias("t"),
            [F.col(f"p.{c}").eqNullSafe(F.col(f"t.{c}")) for c in (*group_cols, value_col)],
        )
        .select("p.*", "t._tie_start")
        .join(bounded_broadcast(groups), list(group_cols))
    )
    return ranked.withColumn(
        rank_col, (F.col("_tie_start") - F.col("_group_start") + 1).cast("int")
    ).drop("_pos", "_n", "_tie_start", "_group_start")


def global_tiles_many(
    df: DataFrame,
    id_col: str,
    measures: dict[str, tuple[str, bool, bool]],
    k: int,
    period: Sequence[str] = (),
) -> DataFrame:
    """NTILE(k) of several measures at once: `measures` maps an output column to
    (value column, ascending, nulls first). Ties break by `id_col` ascending. Rows that
    differ in the `period` columns are tiled apart.

    The measures are stacked into one frame keyed by measure, so a single global
    ordering serves all of them; each measure's positions start after the rows of
    the measures before it.
    """
    parts = []
    for i, (out, (col, ascending, nulls_first)) in enumerate(measures.items()):
        v = F.col(col).cast("decimal(38,2)")
        parts.append(
            df.select(
                F.lit(i).alias("_m"),
                *period,
                F.col(id_col),
                F.when(v.isNull(), F.lit(0 if nulls_first else 2)).otherwise(F.lit(1)).alias("_null"),
                (v if ascending else -v).alias("_v"),
            )
        )
    stacked = parts[0]
    for p in parts[1:]:
        stacked = stacked.unionByName(p)
    order = [F.col("_m"), *map(F.col, period), F.col("_null"), F.col("_v"), F.col(id_col)]
    pos = global_positions(stacked, order)
    # One row per measure and period: where its positions start and how many rows it has.
    starts = pos.groupBy("_m", *period).agg(F.min("_pos").alias("_start"), F.count(F.lit(1)).alias("_cnt"))
    tiled = pos.join(F.broadcast(starts), ["_m", *period]).withColumn(
        "_tile", tile_of_position(F.col("_pos") - F.col("_start") + 1, F.col("_cnt"), k)
    )
    names = list(measures)
    return tiled.groupBy(*period, id_col).agg(
        *[F.max(F.when(F.col("_m") == i, F.col("_tile"))).alias(name) for i, name in enumerate(names)]
    )
