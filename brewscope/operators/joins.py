"""Joins to dimension tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Largest dimension that is broadcast to every task, in rows and in bytes of its values.
BROADCAST_MAX_ROWS = 1_000_000
BROADCAST_MAX_BYTES = 256 * 1024 * 1024
_FIXED_WIDTH = 16  # of any number, date or flag


def bounded_broadcast(
    dim: DataFrame, max_rows: int = BROADCAST_MAX_ROWS, max_bytes: int = BROADCAST_MAX_BYTES
) -> DataFrame:
    """Mark `dim`, a table of plain values, for broadcast only after checking that it has
    at most `max_rows` rows and `max_bytes` bytes.

    A larger table is returned as it is and joins by shuffle, where adaptive execution
    may still broadcast it if its run-time size turns out small.
    """
    width = F.lit(_FIXED_WIDTH * len(dim.columns)).cast("long")
    for field in dim.schema:
        if isinstance(field.dataType, (T.StringType, T.BinaryType)):
            width = width + F.coalesce(F.octet_length(F.col(f"`{field.name}`")), F.lit(0))
    size = dim.limit(max_rows + 1).agg(F.count(F.lit(1)).alias("rows"), F.sum(width).alias("bytes")).first()
    return F.broadcast(dim) if size.rows <= max_rows and (size.bytes or 0) <= max_bytes else dim
