"""Mix document sources to target weights in fixed-length blocks.

The documents of a source are laid end to end in a shuffled order and cut into blocks
of equally many words. The mix consists of output shards with a fixed number of slots.
Each shard deals its slots to the sources: the whole part of every source's expected
count, and a multinomial draw over the fractions for the slots left, which keeps small
mixes near their targets too. A source's slots, numbered through all shards, run
through a pseudorandom permutation of its blocks, once per pass, so every block is used
before any is used again. Slots and blocks then meet in a join on source and block.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from brewscope.llm.tables import read_documents
from brewscope.session import materialise

cloudpickle.register_pickle_by_value(sys.modules[__name__])

WORD = r"[^\x20\x09-\x0D]+"
# A word with the white space after it; the first one has that before it as well.
SPACED_WORD = r"(?:\A[\x20\x09-\x0D]++)?[^\x20\x09-\x0D]++[\x20\x09-\x0D]*+"
# Weights of the sources in code point order, repeated as often as needed.
WEIGHTS = (5, 2, 1)
MAX_PASSES = 3
BLOCK_WORDS = 128
SHARD_SLOTS = 4096
# The plan has one row per source and is held by every task, so their number is checked.
MAX_SOURCES = 100_000
# Slots that one task numbers, at most.
_TASK_SLOTS = 1 << 20
# Documents per strip of a source; strips are laid out side by side in parallel.
_STRIP_DOCS = 2_000


def source_targets(sizes: np.ndarray, weights: np.ndarray, max_passes: int = MAX_PASSES) -> np.ndarray:
    """Share the sum of `sizes` by weight, none above `max_passes` times its size."""
    cap = max_passes * sizes.astype(float)
    full = sizes == 0
    level = 0.0
    while not full.all():
        level = (sizes.sum() - cap[full].sum()) / weights[~full].sum()
        over = ~full & (weights * level > cap)
        if not over.any():
            break
        full |= over
    return np.where(full, cap, weights * level)


def permuted(index: np.ndarray, size: np.ndarray, key: np.ndarray) -> np.ndarray:
    """Where a pseudorandom permutation of range(size), chosen by key, takes each index.

    Four Feistel rounds permute the next power of four; indexes that land outside the
    range are permuted again until they are inside.
    """
    half = np.maximum(1, (np.ceil(np.log2(np.maximum(size, 2))).astype(np.uint64) + 1) // 2).astype(np.uint64)
    mask = (np.uint64(1) << half) - np.uint64(1)
    out, key = index.astype(np.uint64), key.astype(np.uint64)
    todo = np.ones(len(out), dtype=bool)
    while todo.any():
        left, right = out[todo] >> half[todo], out[todo] & mask[todo]
        for turn in range(1, 5):
            mixed = (right + key[todo] * np.uint64(0x9E3779B97F4A7C15) + np.uint64(turn)) * np.uint64(0xBF58476D1CE4E5B9)
            mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
            left, right = right, left ^ ((mixed >> np.uint64(32)) & mask[todo])
        out[todo] = (left << half[todo]) | right
        todo = out >= size.astype(np.uint64)
    return out.astype(np.int64)


def shard_counts(shard: int, slots: int, share: np.ndarray, seed: int) -> np.ndarray:
    """How many of a shard's slots each source gets."""
    expected = slots * share
    whole = np.floor(expected + 1e-9)
    left = int(slots - whole.sum())
    rest = np.clip(expected - whole, 0, None)
    if left > 0 and rest.sum() > 0:
        whole += np.random.default_rng([seed, shard]).multinomial(left, rest / rest.sum())
    return whole.astype(np.int64)


class Mix:
    """A mix of `docs` (doc_id, text, source): its layout, its plan and its draws.

    Null is a source of its own and comes last; a null text has no words. Every row
    counts, repeated ones too. The same rows and seed give the same mix.
    """

    def __init__(
        self,
        docs: DataFrame,
        weights: tuple[float, ...] = WEIGHTS,
        block_words: int = BLOCK_WORDS,
        shard_slots: int = SHARD_SLOTS,
        seed: int = 7,
    ) -> None:
        self.spark, self.block_words, self.shard_slots, self.seed = docs.sparkSession, block_words, shard_slots, seed
        self.docs = docs.select("doc_id", "text", "source")
        self.sizes = materialise(
            docs.select(
                "doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size")
            )
        )
        rows = (
            self.sizes.groupBy("source")
            .agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("docs"))
            .limit(MAX_SOURCES + 1)
            .toPandas()
        )
        if len(rows) > MAX_SOURCES:
            raise ValueError(f"a mix takes at most {MAX_SOURCES} sources; group them first")
        rows = rows.sort_values("source", key=lambda s: s.map(lambda x: (x is None, x or "")), ignore_index=True)
        size = rows["source_size"].to_numpy(np.int64)
        weight = np.resize(np.array(weights, dtype=float), len(rows))
        rows["target"] = source_targets(size, weight)
        rows["source_no"] = np.arange(len(rows))
        rows["blocks"] = -(-size // block_words)
        # A source's last block may be short, so its draws are counted in mean blocks.
        draws = rows["target"].to_numpy() * rows["blocks"].to_numpy() / np.maximum(size, 1)
        self.slots = int(round(draws.sum()))
        self.share = draws / max(draws.sum(), 1e-9)
        self.strips = int(rows["docs"].sum() // _STRIP_DOCS + 1)
        self.plan = self.spark.createDataFrame(
            list(rows[["source", "source_no", "source_size", "target", "blocks"]].itertuples(index=False, name=None)),
            "source string, source_no long, source_size long, target double, blocks long",
        )

    def _placed(self, docs: DataFrame) -> DataFrame:
        """Rows with `source_no` and `start`, the place of their first word in their source."""
        plan = F.broadcast(self.plan.withColumnRenamed("source", "plan_source"))
        strip = F.pmod(F.xxhash64("doc_id", F.lit(self.seed)), F.lit(self.strips))
        found = docs.join(plan, F.col("source").eqNullSafe(F.col("plan_source"))).drop("plan_source").withColumn("strip", strip)
        strips = (
            self.sizes.join(plan, F.col("source").eqNullSafe(F.col("plan_source")))
            .groupBy("source_no", strip.alias("strip"))
            .agg(F.sum("size").alias("words"))
        )
        before = Window.partitionBy("source_no").orderBy("strip").rowsBetween(Window.unboundedPreceding, -1)
        strips = strips.select("source_no", "strip", F.coalesce(F.sum("words").over(before), F.lit(0)).alias("strip_start"))
        inside = Window.partitionBy("source_no", "strip").orderBy("doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
        return (
            found.withColumn("start", F.coalesce(F.sum("size").over(inside), F.lit(0)))
            .join(strips, ["source_no", "strip"])
            .withColumn("start", F.col("start") + F.col("strip_start"))
            .drop("strip", "strip_start")
        )

    def draws(self) -> DataFrame:
        """(shard, slot, source_no, pass, block) for every slot of the mix."""
        slots, total, share, seed = self.shard_slots, self.slots, self.share, self.seed

        def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for pdf in batches:
                for shard in pdf["id"].tolist():
                    counts = shard_counts(shard, min(slots, total - shard * slots), share, seed)
                    some = np.flatnonzero(counts)
                    before = np.cumsum(counts) - counts
                    yield pd.DataFrame(
                        {"shard": shard, "source_no": some, "taken": counts[some], "slot_start": before[some]}
                    )

        def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for pdf in batches:
                index, blocks = pdf["draw"].to_numpy(np.int64), pdf["blocks"].to_numpy(np.int64)
                turn = index // blocks
                key = (pdf["source_no"].to_numpy(np.int64) * MAX_PASSES + turn) * 1_000_003 + seed
                yield pd.DataFrame(
                    {
                        "shard": pdf["shard"],
                        "slot": pdf["slot"],
                        "source_no": pdf["source_no"],
                        "pass": turn,
                        "block": permuted(index % blocks, blocks, key),
                    }
                )

        shards = self.spark.range(-(-total // slots))
        dealt = shards.mapInPandas(deal, "shard long, source_no long, taken long, slot_start long")
        before = Window.partitionBy("source_no").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
        tasks = max(self.spark.sparkContext.defaultParallelism, -(-total // _TASK_SLOTS))
        return (
            dealt.withColumn("first_draw", F.coalesce(F.sum("taken").over(before), F.lit(0)))
            # The window brought each source's shards together; spread them before they
            # become single slots, of which one source may hold a third.
            .repartition(tasks, "shard", "source_no")
            .join(F.broadcast(self.plan.select("source_no", "blocks")), "source_no")
            .select("shard", "source_no", "blocks", "first_draw", "slot_start", F.explode(F.sequence(F.lit(0).cast("long"), F.col("taken") - 1)).alias("n"))
            .select("shard", "source_no", "blocks", (F.col("first_draw") + F.col("n")).alias("draw"), (F.col("slot_start") + F.col("n")).alias("slot"))
            # Chance may give a source at its limit a few slots more than it has blocks for.
            .where(F.col("draw") < MAX_PASSES * F.col("blocks"))
            .mapInPandas(place, "shard long, slot long, source_no long, pass long, block long")
        )

    def _pieces(self, placed: DataFrame) -> DataFrame:
        """One row for each document and block it reaches into, with the words it has there."""
        length = self.block_words
        end = F.col("start") + F.col("size")
        begin = F.greatest(F.col("start"), F.col("block") * length)
        return (
            placed.where("size > 0")
            .withColumn("block", F.explode(F.sequence(F.expr(f"start div {length}"), F.expr(f"(start + size - 1) div {length}"))))
            .withColumn("offset", begin - F.col("start"))
            .withColumn("words", F.least(end, (F.col("block") + 1) * length) - begin)
        )

    def documents(self) -> DataFrame:
        """doc_id, size, source_size, target and taken (words used, repeats counted) per row."""
        used = self.draws().groupBy("source_no", "block").agg(F.count(F.lit(1)).alias("uses"))
        placed = materialise(self._placed(self.sizes))
        taken = (
            self._pieces(placed)
            .join(used, ["source_no", "block"])
            .groupBy("source_no", "start")
            .agg(F.sum(F.col("words") * F.col("uses")).alias("taken"))
        )
        # Only rows with words have a start of their own; rows without take nothing.
        some = placed.where("size > 0").join(taken, ["source_no", "start"], "left")
        none = placed.where("size = 0").withColumn("taken", F.lit(0).cast("long"))
        return some.unionByName(none).select(
            "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"), "source"
        )

    def blocks(self) -> DataFrame:
        """The mix itself: shard, slot, source, doc_ids and text of every slot.

        Texts keep their white space, so a document's pieces put together are the document.
        A blank parts two documents if there is no white space between them.
        """
        sized = self.docs.withColumn("size", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long"))
        length = self.block_words
        words = F.regexp_extract_all("text", F.lit(SPACED_WORD), F.lit(0))
        first, last = F.expr(f"start div {length}"), F.expr(f"(start + size - 1) div {length}")

        def piece(block):
            begin = F.greatest(F.col("start"), block * length) - F.col("start")
            end = F.least(F.col("size"), (block + 1) * length - F.col("start"))
            part = F.slice("words", (begin + 1).cast("int"), (end - begin).cast("int"))
            return F.struct(block.alias("block"), F.array_join(part, "").alias("part"))

        pieces = (
            self._placed(sized)
            .where("size > 0")
            .withColumn("words", words)
            .select("source_no", "source", "doc_id", "start", F.explode(F.transform(F.sequence(first, last), piece)).alias("p"))
            .select("source_no", "source", "doc_id", "start", "p.*")
        )
        packed = pieces.groupBy("source_no", "block").agg(
            F.first("source").alias("source"), F.sort_array(F.collect_list(F.struct("start", "doc_id", "part"))).alias("parts")
        )
        parted = lambda part, i: F.when((i < F.size("parts") - 1) & ~part.rlike(r"[\x20\x09-\x0D]\z"), F.concat(part, F.lit(" "))).otherwise(part)
        packed = packed.select(
            "source_no", "block", "source", F.col("parts.doc_id").alias("doc_ids"), F.array_join(F.transform("parts.part", parted), "").alias("text")
        )
        return self.draws().join(packed, ["source_no", "block"]).select("shard", "slot", "source", "doc_ids", "text")


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """What the production mix takes of every document."""
    return Mix(read_documents(spark, folder)).documents()
