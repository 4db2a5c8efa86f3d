"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os

import duckdb


def data_dir(name: str) -> str:
    """A folder of test tables under TEST_DATA_DIR (sf0.001, sf0.01, sf0.1, odd)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(root, "*.parquet"))):
        name = os.path.basename(path).removesuffix(".parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}")
    if isinstance(v, decimal.Decimal):
        return float(f"{float(v):.9g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    return v


def _coarse(x):
    if isinstance(x, float):
        return f"{x:.5g}"
    if isinstance(x, tuple):
        return tuple(_coarse(v) for v in x)
    return str(x)


def normalize(rows) -> list[tuple]:
    out = [tuple(_norm(x) for x in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, _coarse(x)) for x in r))


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-8, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def _rows_close(got, want) -> bool:
    return len(got) == len(want) and all(_close(g, w) for g, w in zip(got, want))


def spark_rows(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def sql_rows(root: str, sql: str) -> list[tuple]:
    return duck(root).execute(sql).fetchall()


def assert_same(df, root: str, sql: str, ordered: bool = False) -> None:
    got = spark_rows(df)
    want = sql_rows(root, sql)
    if ordered:
        g = [tuple(_norm(x) for x in r) for r in got]
        w = [tuple(_norm(x) for x in r) for r in want]
        assert _rows_close(g, w), f"ordered rows differ\nspark={g[:10]}\nsql={w[:10]}"
        return
    g, w = normalize(got), normalize(want)
    if not _rows_close(g, w):
        gs, ws = set(g), set(w)
        raise AssertionError(
            f"rows differ: spark {len(g)} rows, sql {len(w)} rows\n"
            f"only spark: {sorted(gs - ws, key=str)[:8]}\nonly sql: {sorted(ws - gs, key=str)[:8]}")
