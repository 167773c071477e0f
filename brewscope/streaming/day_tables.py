"""Tables with rows per purchase date that follow the purchase drops.

The first purchases and what is derived from them are stored sorted by purchase date. A drop
adds its own lines to the purchases, and changes the dates of these lines and those that the
purchases which it restates had before. The purchases of these days are merged and the derived
rows written again, as a new version; of all other first purchases, no more than ids and dates
are looked through. A day is read from the latest version that has it.

A version becomes visible as a whole and is tagged with its batch, so a batch that was cut
off is redone, and one that comes again after a stop is skipped.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from brewscope.operators.merge import keyed_from_feed, keyed_from_purchases, merge_keyed
from brewscope.session import materialise
from brewscope.sources import feed as fd
from brewscope.sources.store import VersionedRoot, new_version
from brewscope.streaming.feed_stream import stream_drops

PURCHASES, DAYS = "purchases", "days"
_DAY = "purchase_date"
_VALUES = [f"{f}__value" for f in fd.FIELDS]


class DayTable:
    """The purchases under `root` and the table `name`, which `derive` makes of the current
    purchases of any set of days; it must keep purchase_date."""

    def __init__(self, spark: SparkSession, root: str, name: str, derive: Callable[[DataFrame], DataFrame]):
        self.spark, self.root = spark, VersionedRoot(spark, root)
        self.checkpoint = f"{root.rstrip('/')}/_stream"
        self.name, self.derive = name, derive

    def _save(self, version: str, name: str, rows: DataFrame) -> DataFrame:
        """Write a table of a version that is not committed yet; returns the stored rows."""
        rows.write.parquet(self.root.path(version, name))
        return self.spark.read.parquet(self.root.path(version, name))

    def _finish(self, version: str, purchases: DataFrame, days: DataFrame) -> None:
        """Write all rows of `days`, whose current purchases are given, and commit the version."""
        # Sorted files let a later read skip the row groups of other days.
        self._save(version, self.name, self.derive(purchases).hint("rebalance", _DAY).sortWithinPartitions(_DAY))
        self._save(version, DAYS, days.select(_DAY, F.lit(int(self.root.tag_of(version))).cast("long").alias("batch")))
        self.root.commit(version)

    def fill(self, purchases: DataFrame) -> None:
        """Start from the current rows of `purchases`."""
        version = new_version("-1")
        current = merge_keyed(keyed_from_purchases(purchases)).sortWithinPartitions(_DAY)
        stored = self._save(version, PURCHASES, current)
        self._finish(version, stored, stored.select(_DAY).distinct())

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Add the accepted lines and write the days that change."""
        if batch_id <= int(self.root.tag_of(self.root.current())):
            return  # committed before a restart; the source replays it once
        version, (first, *drops) = new_version(str(batch_id)), self.root.committed()
        # Parsed once and stored: a filter on lines that are not would parse them again.
        lines = materialise(fd.parse_lines(batch).select("feed_file", "line_no", "ingested_at", *_VALUES, "parse_ok"))
        added = self._save(version, PURCHASES, keyed_from_feed(fd.accepted_from_lines(lines)))
        stored = lambda *versions: self.spark.read.parquet(*(self.root.path(v, PURCHASES) for v in versions))
        known = stored(first).select("purchase_id", _DAY)
        if drops:
            restated = merge_keyed(stored(*drops)).select("purchase_id", _DAY)
            known = known.join(restated, "purchase_id", "left_anti").unionByName(restated)
        before = known.join(added.select("purchase_id").distinct(), "purchase_id", "left_semi").select(_DAY)
        changed = [r[_DAY] for r in before.unionByName(added.select(_DAY)).distinct().collect()]
        # Any line outranks the first purchases, so those of other days are not needed.
        in_changed = F.col(_DAY).isin(changed)
        current = merge_keyed(stored(first).where(in_changed), stored(*drops, version)).where(in_changed)
        self._finish(version, current, self.spark.createDataFrame([(d,) for d in sorted(changed)], f"{_DAY} date"))

    def start(self, purchases: DataFrame, source_dir: str, **options) -> StreamingQuery:
        """Stream the drop files in `source_dir`, beginning with `purchases`; the options are
        those of stream_drops()."""
        if self.root.current() is None:
            self.fill(purchases)
        return stream_drops(self.spark, source_dir, self.process_batch, self.checkpoint, **options)

    def table(self) -> DataFrame:
        """The rows of all days; the list of days is bounded by the calendar."""
        versions = {int(self.root.tag_of(v)): v for v in self.root.committed()}
        written = self.spark.read.parquet(*(self.root.path(v, DAYS) for v in versions.values()))
        latest = written.groupBy(_DAY).agg(F.max("batch").alias("batch"))
        days = {r.batch: r.days for r in latest.groupBy("batch").agg(F.collect_list(_DAY).alias("days")).collect()}
        rows = lambda batch: self.spark.read.parquet(self.root.path(versions[batch], self.name))
        parts = [rows(batch).where(F.col(_DAY).isin(found)) for batch, found in sorted(days.items())]
        return reduce(DataFrame.unionByName, parts) if parts else rows(min(versions))
