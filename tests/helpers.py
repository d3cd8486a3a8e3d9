"""Comparison helpers: Spark results against DuckDB reference SQL or
brute-force expectations, ignoring row order."""

from __future__ import annotations

import datetime as dt
import math
from pathlib import Path

import duckdb

TABLES = [
    "readings", "water_lines", "reading_lines", "record_lines", "code_lines",
    "order_snapshot", "order_changes", "change_json",
]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = Path(folder) / f"{t}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def duck_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    cur = duck(folder).execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else v
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def _sort_key(row):
    return tuple((x is None, str(type(x)), str(x)) for x in row)


def _close(a, b, rel=1e-9):
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    if isinstance(a, float) or isinstance(b, float):
        if isinstance(a, (int, float)) and isinstance(b, (int, float)):
            if math.isinf(a) or math.isinf(b):
                return a == b
            return math.isclose(a, b, rel_tol=rel, abs_tol=1e-9)
    return a == b


def spark_rows(df, columns: list[str]) -> list[tuple]:
    return [tuple(_norm(r[c]) for c in columns) for r in df.select(*columns).collect()]


def assert_rows_equal(got: list[tuple], exp: list[tuple], columns: list[str], key: list[str] | None = None):
    assert len(got) == len(exp), f"row counts differ: got {len(got)}, expected {len(exp)}"
    if key:
        idx = [columns.index(k) for k in key]
        gk = {tuple(r[i] for i in idx): r for r in got}
        ek = {tuple(r[i] for i in idx): r for r in exp}
        assert len(gk) == len(got), "duplicate keys in result"
        missing = set(ek) - set(gk)
        assert not missing, f"missing keys, e.g. {sorted(missing, key=_sort_key)[:3]}"
        bad = [(gk[k], ek[k]) for k in ek if not _close(gk[k], ek[k])]
        assert not bad, f"{len(bad)} rows differ, e.g. {bad[:3]}"
        return
    gs = sorted(got, key=_sort_key)
    es = sorted(exp, key=_sort_key)
    bad = [(a, b) for a, b in zip(gs, es) if not _close(a, b)]
    assert not bad, f"{len(bad)} rows differ, e.g. {bad[:3]}"


def assert_matches_sql(df, folder: str, sql: str, key: list[str] | None = None, columns: list[str] | None = None):
    """A Spark result equals the rows of reference SQL run in DuckDB over the
    same tables, compared as multisets (or by key when given)."""
    columns = columns or list(df.columns)
    names, exp_rows = duck_rows(folder, sql)
    pos = [names.index(c) for c in columns]
    exp = [tuple(_norm(r[i]) for i in pos) for r in exp_rows]
    assert_rows_equal(spark_rows(df, columns), exp, columns, key)


def duck_frame(folder: str, sql: str):
    return duck(folder).execute(sql).df()
