"""Read large CSV files in many tasks although quoted text may hold line breaks.

Spark splits a file at line breaks, and a line alone doesn't tell whether it starts within
quotes. A first pass finds for every block of a file how it ends if it starts outside
and if it starts inside quotes; chained from the start of the file, that tells how each
block starts. The second pass then joins lines to records. What a block has of a record
that goes on in another one is put together at the end; that is at most two pieces a block.
The first pass also tells the headers, and whether there are such pieces at all: if there
are none, the files are not read again for them.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Within quotes a doubled quote is text; a quote opens a field only at its start.
_CLOSE = re.compile(r'(?:[^"]++|"")*+"')
_OPEN = re.compile(r',"')


def ends_inside(line: str, inside: bool) -> bool:
    """Whether a line ends within quotes if it starts `inside` them or at the start of a record."""
    if '"' not in line:
        return inside
    at = 0
    if not inside:
        if line[0] != '"':
            opened = _OPEN.search(line)
            if not opened:
                return False
            at = opened.end()
        else:
            at = 1
    while True:
        closed = _CLOSE.match(line, at)
        if not closed:
            return True
        opened = _OPEN.search(line, closed.end())
        if not opened:
            return False
        at = opened.end()


@dataclass(frozen=True)
class _Start:
    """How a block of a file starts, the block where the record that it starts in began, and
    whether its last record goes on after it."""

    inside: bool
    origin: int
    goes_on: bool


_BLOCK_COLUMNS = ["file", "start", "outside", "inside", "closes", "header"]


def _scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """For each block: how it ends by how it starts, whether a record ends in it that began
    before, and the header if the block starts with one that fits in a line."""
    block, state = None, []
    for pdf in batches:
        for file, start, line in pdf.itertuples(index=False, name=None):
            if (file, start) != block:
                if block:
                    yield pd.DataFrame([(*block, *state)], columns=_BLOCK_COLUMNS)
                header = line.removesuffix("\r") if start == 0 and not ends_inside(line, False) else None
                block, state = (file, start), [False, True, False, header]
            if '"' in line:
                state[0], state[1] = (ends_inside(line, s) for s in state[:2])
            state[2] = state[2] or not state[1]
    if block:
        yield pd.DataFrame([(*block, *state)], columns=_BLOCK_COLUMNS)


def _chain(blocks: list) -> dict[tuple[str, int], _Start]:
    found, file, inside, origin = {}, None, False, 0
    for b in blocks:
        if b["file"] != file:
            file, inside, origin = b["file"], False, b["start"]
        if not inside:
            origin = b["start"]
        ends = b["inside"] if inside else b["outside"]
        found[b["file"], b["start"]] = _Start(inside, origin, ends)
        if b["closes"]:
            origin = b["start"]
        inside = ends
    return found


def _join(batches: Iterator[pd.DataFrame], starts: dict[tuple[str, int], _Start]) -> Iterator[pd.DataFrame]:
    """Records, and pieces of those that lie in several blocks. `place` orders the pieces
    of a record; it is null for a whole one."""
    columns = ["file", "origin", "place", "header", "text"]
    block, held, inside, origin, pieces, header = None, [], False, 0, False, False

    def rest() -> list[tuple]:
        return [(block[0], origin, block[1], header, "\n".join(held))] if held else []

    for pdf in batches:
        out = []
        for file, start, line in pdf.itertuples(index=False, name=None):
            if (file, start) != block:
                out += rest()
                block, held = (file, start), []
                if block not in starts:
                    raise RuntimeError(f"{file} changed while it was read; read it again")
                inside, origin = starts[block].inside, starts[block].origin
                pieces, header = inside, start == 0
            held.append(line)
            inside = ends_inside(line, inside)
            if not inside:
                out.append((file, origin, start if pieces else None, header, "\n".join(held)))
                held, origin, pieces, header = [], start, False, False
        yield pd.DataFrame(out, columns=columns).astype({"place": "Int64"})
    yield pd.DataFrame(rest(), columns=columns).astype({"place": "Int64"})


def _even_blocks(spark: SparkSession) -> SparkSession:
    """A session with the settings of `spark` that splits files alike in every pass. By
    default the size of a block follows the number of cores, which changes when executors
    join or are lost."""
    session = spark.newSession()
    for name, value in spark.conf.getAll.items():
        if spark.conf.isModifiable(name):
            session.conf.set(name, value)
    if not session.conf.get("spark.sql.files.minPartitionNum", None):
        session.conf.set("spark.sql.files.minPartitionNum", spark.sparkContext.defaultParallelism)
    return session


def csv_records(spark: SparkSession, path: str, check_header: Callable[[str], None] | None = None) -> DataFrame:
    """(file, header, record): every record of the CSV files at `path` as text; `header`
    marks the first one of each file. Empty lines between records are left out.
    `check_header` is called with every different header."""
    lines = _even_blocks(spark).read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start"), "value"
    )
    # One row for each block of a file, as many as the tasks that read them.
    scanned = lines.mapInPandas(
        _scan, "file string, start long, outside boolean, inside boolean, closes boolean, header string"
    )
    # Sorted here, as Spark would read the files twice to sort them.
    blocks = sorted(scanned.collect(), key=lambda b: (b["file"], b["start"]))
    starts = _chain(blocks)
    found = lines.mapInPandas(
        lambda b: _join(b, starts), "file string, origin long, place long, header boolean, text string"
    )
    texts = found.where("place is null").select("file", "header", "text")
    if any(s.goes_on for s in starts.values()):
        joined = (
            found.where("place is not null")
            .groupBy("file", "origin")
            .agg(F.max("header").alias("header"), F.sort_array(F.collect_list(F.struct("place", "text"))).alias("pieces"))
            .select("file", "header", F.array_join("pieces.text", "\n").alias("text"))
        )
        texts = texts.unionByName(joined)
    record = F.regexp_replace("text", "\r$", "")
    records = texts.select("file", "header", record.alias("record")).where("record != ''")
    if check_header:
        headers = {b["header"] for b in blocks if b["start"] == 0}
        if None in headers:  # One has line breaks.
            headers = {r["record"] for r in records.where("header").select("record").distinct().collect()}
        for header in sorted(headers - {""}):
            check_header(header)
    return records
