"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os
from collections import Counter

import duckdb


def duckdb_rows(sql: str, folder: str):
    con = duckdb.connect()
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if v == 0:
            return 0.0
        return float(f"{v:.{digits}g}")
    if isinstance(v, decimal.Decimal):
        return v.normalize()
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    return v


def normalized(rows, digits: int = 10) -> Counter:
    return Counter(tuple(_norm(v, digits) for v in row) for row in rows)


def _sort_key(row):
    return tuple((0, "") if v is None else (1, str(_norm(v, 6))) for v in row)


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-7) or (math.isnan(a) and math.isnan(b))
    return _norm(a, 12) == _norm(b, 12)


def assert_matches_sql(df, sql: str, folder: str, digits: int = 10) -> None:
    """Same columns, and the same rows as a multiset (floats compared with a tolerance)."""
    cols, expected = duckdb_rows(sql, folder)
    assert list(df.columns) == cols, f"columns differ: {df.columns} vs {cols}"
    got_rows = [tuple(r) for r in df.collect()]
    got = normalized(got_rows, digits)
    want = normalized(expected, digits)
    if got == want:
        return
    assert len(got_rows) == len(expected), f"row counts differ: {len(got_rows)} vs {len(expected)}"
    for g, w in zip(sorted(got_rows, key=_sort_key), sorted(expected, key=_sort_key)):
        if not all(_close(a, b) for a, b in zip(g, w)):
            extra = list((got - want).items())[:5]
            missing = list((want - got).items())[:5]
            raise AssertionError(f"rows differ: unexpected {extra}; missing {missing}")
