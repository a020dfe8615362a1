"""Compare a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os

import duckdb


def duck(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(root, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return v.item()
    return v


def _key(row):
    return tuple((x is None, repr(x) if isinstance(x, float) else str(x)) for x in row)


def _close(a, b, tol):
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        return abs(float(a) - float(b)) <= tol * max(1.0, abs(float(a)), abs(float(b)))
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
    return a == b


def assert_same(spark_df, root: str, sql: str, tol: float = 1e-6, round_floats: int | None = 9):
    cols, expected = duck(root, sql)
    got_rows = [tuple(_norm(x) for x in r) for r in spark_df.collect()]
    exp_rows = [tuple(_norm(x) for x in r) for r in expected]
    assert spark_df.columns == cols, (spark_df.columns, cols)
    assert len(got_rows) == len(exp_rows), (len(got_rows), len(exp_rows))

    def k(r):
        return _key(tuple(round(x, round_floats) if isinstance(x, float) and round_floats else x for x in r))

    got_rows.sort(key=k)
    exp_rows.sort(key=k)
    bad = [(g, e) for g, e in zip(got_rows, exp_rows) if not _close(g, e, tol)]
    assert not bad, f"{len(bad)} rows differ, first: {bad[:3]}"
