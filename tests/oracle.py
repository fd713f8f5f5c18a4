"""Compare a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os

import duckdb
from pyspark.sql import DataFrame, Row


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with one view per Parquet table of the folder."""
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in sorted(glob.glob(os.path.join(tables_dir, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _plain(v):
    if isinstance(v, Row):
        return tuple(_plain(x) for x in v)
    if isinstance(v, dict):
        return tuple(_plain(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_plain(x) for x in v)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return v.item()
    return v


def _sort_key(row):
    def k(v):
        if v is None:
            return (0, "")
        if isinstance(v, float):
            return (1, "nan") if math.isnan(v) else (1, f"{v:.12e}")
        if isinstance(v, tuple):
            return (2, tuple(k(x) for x in v))
        return (1, str(v))
    return tuple(k(v) for v in row)


def _close(a, b, rel: float) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        a, b = float(a), float(b)
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=rel, abs_tol=1e-12)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    return a == b


def assert_same_rows(df: DataFrame, con: duckdb.DuckDBPyConnection, sql: str, *,
                     ordered_by: int | None = None, rel: float = 1e-9) -> int:
    """Assert the multiset of ``df``'s rows equals the statement's rows.

    With ``ordered_by`` the Spark rows must also be sorted by that column.
    Returns the row count.
    """
    got = [_plain(r) for r in df.collect()]
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    want = [_plain(r) for r in cur.fetchall()]
    assert [c.lower() for c in df.columns] == [n.lower() for n in names], (df.columns, names)
    if ordered_by is not None:
        keys = [r[ordered_by] for r in got]
        assert keys == sorted(keys), "rows are not in order"
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    got_s, want_s = sorted(got, key=_sort_key), sorted(want, key=_sort_key)
    for g, w in zip(got_s, want_s):
        assert _close(g, w, rel), f"row {g} differs from expected {w}"
    return len(got)
