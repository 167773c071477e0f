"""Compare a Spark result with reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = [
    "markets",
    "product_catalog",
    "weight_sets",
    "shoppers",
    "purchases",
    "purchase_feed",
    "shopper_rekeys",
    "deletion_requests",
    "shopper_market_history",
    "store_locations",
]


def data_dir(sf: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET enable_progress_bar = false")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, str(type(x)) if x is not None else "", x if x is not None else 0) for x in row)


def rows_of_spark(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(_norm(v) for v in r) for r in df.collect()]


def rows_of_sql(con, sql: str) -> tuple[list[str], list[tuple]]:
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(_norm(v) for v in r) for r in cur.fetchall()]


def _same(a, b, rel: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if isinstance(a, bool) or isinstance(b, bool):
            return a == b
        fa, fb = float(a), float(b)
        if math.isnan(fa) or math.isnan(fb):
            return math.isnan(fa) and math.isnan(fb)
        return math.isclose(fa, fb, rel_tol=rel, abs_tol=1e-12)
    return a == b


def assert_same(spark_df, con, sql: str, ordered: bool = False, rel: float = 1e-12) -> int:
    """Assert equal columns and rows (as multisets unless `ordered`); returns row count."""
    scols, srows = rows_of_spark(spark_df)
    qcols, qrows = rows_of_sql(con, sql)
    assert scols == qcols, f"columns differ:\n spark {scols}\n sql   {qcols}"
    assert len(srows) == len(qrows), f"row counts differ: spark {len(srows)} sql {len(qrows)}"
    if not ordered:
        srows, qrows = sorted(srows, key=_key), sorted(qrows, key=_key)
    for i, (a, b) in enumerate(zip(srows, qrows)):
        for c, x, y in zip(scols, a, b):
            assert _same(x, y, rel), f"row {i} column {c}: spark {x!r} sql {y!r}\n spark {a}\n sql   {b}"
    return len(srows)
