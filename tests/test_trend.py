"""Trend filter against a dense least-squares solve, plus its laws."""

from __future__ import annotations

import numpy as np
import pytest

from macropanel.operators.diagnostics import hp_filter, hp_trend_values


def dense_trend(y: np.ndarray, lamb: float) -> np.ndarray:
    n = len(y)
    d = np.zeros((n - 2, n))
    for i in range(n - 2):
        d[i, i : i + 3] = [1.0, -2.0, 1.0]
    return np.linalg.solve(np.eye(n) + lamb * d.T @ d, y)


@pytest.mark.parametrize("n", [3, 4, 7, 40, 68])
def test_banded_solve_matches_dense(n):
    rng = np.random.default_rng(n)
    y = np.cumsum(rng.normal(size=n)) + 100
    assert np.allclose(hp_trend_values(y, 1600.0), dense_trend(y, 1600.0), rtol=1e-9, atol=1e-7)


def test_panel_laws_and_isolation(spark):
    rng = np.random.default_rng(7)
    rows = []
    for p in range(30):
        rows.append((1, p, 2.0 * p + 5.0))  # straight line: zero cycle
        rows.append((2, p, float(100 + rng.normal())))
        rows.append((3, p, None if p == 10 else float(p * p)))  # one gap: nulls for entity 3 only
    rows += [(4, 0, 3.0), (4, 1, 8.0)]  # under three points: trend is the input
    df = spark.createDataFrame(rows, "entity_id long, period int, value double")
    out = {(r.entity_id, r.period): r for r in hp_filter(df, ["entity_id"]).collect()}
    assert all(abs(out[(1, p)].cycle) < 1e-6 for p in range(30))
    assert abs(sum(out[(2, p)].cycle for p in range(30))) < 1e-6
    want = dense_trend(np.array([r[2] for r in rows if r[0] == 2]), 1600.0)
    assert np.allclose([out[(2, p)].trend for p in range(30)], want, rtol=1e-9)
    assert all(out[(3, p)].trend is None and out[(3, p)].cycle is None for p in range(30))
    assert out[(4, 0)].trend == 3.0 and out[(4, 1)].cycle == 0.0
