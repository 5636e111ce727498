"""Row-set comparison of a Spark result with the rows of a DuckDB query."""

from __future__ import annotations

import datetime as dt
import math
import os
from pathlib import Path

import duckdb
import pytest

INPUT_TABLES = (
    "observations",
    "series_catalog",
    "entities",
    "sheet_cells",
    "annual_responses",
    "zone_members",
    "checkpoints",
)


def data_root() -> Path:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise pytest.UsageError("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1")
    return Path(root)


def duck_connection(folder: Path) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in INPUT_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _close(a, b, rel: float, abs_: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if isinstance(a, str) or isinstance(b, str):
            return a == b
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return a == b


def _sort_key(row):
    return tuple((x is None, str(type(x)), x if not isinstance(x, float) else round(x, 6)) for x in row)


def assert_same_rows(df, con, sql: str, rel: float = 1e-9, abs_: float = 1e-9, max_report: int = 10) -> int:
    """Compare column names and rows (as multisets, floats within tolerance)."""
    rel_ = con.sql(sql)
    want_cols = rel_.columns
    got_cols = df.columns
    assert sorted(got_cols) == sorted(want_cols), f"columns differ: {got_cols} vs {want_cols}"
    want = sorted((tuple(_norm(v) for v in r) for r in rel_.fetchall()), key=_sort_key)
    got = sorted(
        (tuple(_norm(r[c]) for c in want_cols) for r in df.select(*want_cols).collect()), key=_sort_key
    )
    assert len(got) == len(want), f"row counts differ: spark {len(got)} vs sql {len(want)}"
    bad = []
    for g, w in zip(got, want):
        if not all(_close(a, b, rel, abs_) for a, b in zip(g, w)):
            bad.append((g, w))
    detail = "\n".join(f"spark {g}\nsql   {w}" for g, w in bad[:max_report])
    assert not bad, f"{len(bad)} of {len(got)} rows differ:\n{detail}"
    return len(got)
