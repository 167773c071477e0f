"""Continuous ingestion of purchase drops, and batch-wise refresh of the current
purchase table.

Both add the keyed rows of each batch to a log under a `VersionedRoot`, from which the
idempotent merge of `brewscope.operators.merge` reads the current table. A version is
tagged with its progress (the stream's batch id, or the latest loaded_at consumed). A
restart reads the tag of the newest committed version and carries on from there: a batch
whose version was committed is skipped, one that was cut off is redone, and a redone or
repeated line changes nothing.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from brewscope.operators.merge import (
    keyed_from_feed,
    keyed_from_purchases,
    merge_keyed,
    public_rows,
)
from brewscope.session import checkpoint_dir
from brewscope.sources import feed as fd
from brewscope.sources.store import VersionedRoot
from brewscope.sources.tables import SCHEMAS

TABLE = "purchases"
QUARANTINE = "quarantine"
WHOLE = "whole"


class PurchaseLog:
    """The current purchase table under `root`, kept as the keyed rows of each batch.

    A batch adds only its own rows, so its cost does not depend on the table's size. Reading
    picks each purchase's latest row from the last whole version on; compact() writes such
    a version. A version's tag records the progress that it brings, such as a batch number.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = VersionedRoot(spark, root)

    def progress(self) -> str:
        """What the latest version recorded; empty before the first one."""
        return self.root.tag_of(self.root.current()).removesuffix(f",{WHOLE}")

    def add(self, keyed: DataFrame, progress: str, **beside: DataFrame) -> None:
        self.root.write({TABLE: keyed, **beside}, tag=progress)

    def add_whole(self, keyed: DataFrame, progress: str) -> None:
        self.root.write({TABLE: keyed}, tag=f"{progress},{WHOLE}")

    def compact(self) -> None:
        """Write the current rows as one version, which later reads start from."""
        self.add_whole(self.keyed(), self.progress())

    def keyed(self) -> DataFrame:
        versions = self.root.committed()
        whole = [i for i, v in enumerate(versions) if self.root.tag_of(v).endswith(WHOLE)]
        live = versions[whole[-1] if whole else 0 :]
        return merge_keyed(self.spark.read.parquet(*(self.root.path(v, TABLE) for v in live)))

    def table(self) -> DataFrame:
        return public_rows(self.keyed())


def stream_drops(
    spark: SparkSession,
    source_dir: str,
    process: Callable[[DataFrame, int], None],
    checkpoint: str,
    file_glob: str = "*.parquet",
    files_per_batch: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Give `process` the lines of new drop files in `source_dir`, batch by batch.

    Only files whose names match `file_glob` are read, at most `files_per_batch` at once.
    Progress is kept under `checkpoint`; after a stop the last batch may come again.
    """
    reader = spark.readStream.schema(SCHEMAS["purchase_feed"]).option("pathGlobFilter", file_glob)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    writer = reader.parquet(source_dir).writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


class PurchaseFeedStream(PurchaseLog):
    """Structured Streaming ingestion of purchase drop files into `root`.

    `purchases` is the starting table, stored before the first batch. Each micro-batch
    parses its lines, writes the accepted ones and the quarantine as one version, and
    commits it. Progress of the file source is checkpointed under `root/_stream`.
    """

    def __init__(self, spark: SparkSession, root: str, purchases: DataFrame):
        super().__init__(spark, root)
        self.checkpoint = f"{root.rstrip('/')}/_stream"
        self.purchases = purchases

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        if batch_id <= int(self.progress()):
            return  # committed before a restart; the source replays it once
        # Parsed once and stored: the accepted and the rejected lines both read it.
        checkpoint_dir(self.spark)
        parsed = fd.parse_lines(batch).checkpoint()
        accepted = keyed_from_feed(fd.accepted_from_lines(parsed))
        self.add(accepted, str(batch_id), **{QUARANTINE: fd.quarantine_from_lines(parsed)})

    def start(self, source_dir: str, **options) -> StreamingQuery:
        """Stream the drop files in `source_dir`; the options are those of stream_drops()."""
        if self.root.current() is None:
            self.add_whole(keyed_from_purchases(self.purchases), "-1")
        return stream_drops(self.spark, source_dir, self.process_batch, self.checkpoint, **options)

    def quarantine(self) -> DataFrame:
        """Rejected lines of every committed batch, one row per distinct line."""
        batches = [v for v in self.root.committed() if not self.root.tag_of(v).endswith(WHOLE)]
        if not batches:
            schema = "feed_file string, line_no long, ingested_at timestamp, reason string, raw_line string"
            return self.spark.createDataFrame([], schema)
        return self.spark.read.parquet(*(self.root.path(v, QUARANTINE) for v in batches)).dropDuplicates(fd.LINE_KEY)


class IncrementalPurchaseRefresh(PurchaseLog):
    """Keeps the current purchase table under `root` up to date from stored rows,
    consumed in windows of loaded_at.

    A version records the latest loaded_at that it merged, in microseconds of UTC so that
    clocks may be set back, and how many rows had it. A rerun takes the rows loaded from
    that moment on; those of the moment itself are read again if their number has changed,
    which the merge allows. Rows dated long before they were loaded are merged like any
    other, since only loaded_at decides the batch.
    """

    def run(self, purchases: DataFrame, window: dt.timedelta, max_batches: int | None = None) -> int:
        """Merge pending rows in loaded_at windows of `window`; returns batches run."""
        loaded = F.unix_micros("loaded_at")
        at = lambda micros: F.timestamp_micros(F.lit(micros))
        # One row of bounds; the loop below runs once per window, not per row.
        low, high = purchases.agg(F.min(loaded), F.max(loaded)).first()
        done = 0
        while high is not None and (max_batches is None or done < max_batches):
            mark, rows = (int(x) for x in (self.progress() or f"{low}_-1").split("_"))
            if mark >= high and purchases.where(F.col("loaded_at") == at(mark)).count() == rows:
                break
            upper = min(mark + window // dt.timedelta(microseconds=1), high)
            batch = purchases.where(F.col("loaded_at").between(at(mark), at(upper)))
            at_mark = purchases.where(F.col("loaded_at") == at(upper)).count()
            self.add(keyed_from_purchases(batch), f"{upper}_{at_mark}")
            done += 1
        return done
