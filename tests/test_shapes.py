"""Gap estimates, breaks and outliers against direct solutions on series made up for the tests."""

from __future__ import annotations

from datetime import date, timedelta
from itertools import combinations
from statistics import median

import numpy as np
import pytest

from macropanel.plans import shapes as S

QUARTERLY = "entity_id long, series_code string, period int, value double, n_obs int"


def test_trend_equals_its_definition():
    """The minimum solves (W + lambda D'D) trend = W y; an unknown quarter's variance is that of the Gaussian it describes."""
    rng = np.random.default_rng(1)
    for _ in range(20):
        period = 8000 + np.sort(rng.choice(30, rng.integers(3, 20), replace=False))
        y = rng.normal(50, 5, len(period))
        n = period[-1] - period[0] + 1
        w, full = np.zeros(n), np.zeros(n)
        w[period - period[0]], full[period - period[0]] = 1, y
        d = np.array([[1 if j in (i, i + 2) else -2 if j == i + 1 else 0 for j in range(n)] for i in range(n - 2)])
        system = np.diag(w) + 1600 * d.T @ d
        trend = np.linalg.solve(system, w * full)
        loss = np.sum(w * (full - trend) ** 2) + 1600 * np.sum((d @ trend) ** 2)
        got = S.smooth_trend(period, y, 1600.0)
        assert got[0] == pytest.approx(trend, rel=1e-6)
        assert got[1] == pytest.approx(np.diag(np.linalg.inv(system)), rel=1e-6)
        assert got[2] == pytest.approx(loss / (len(y) - 2), rel=1e-6)


def test_gaps_on_a_line_lie_on_it(spark):
    rows = [(1, "L", p, 3.0 * p - 7, 1) for p in range(8040, 8080) if p % 5 and p % 7] + [(1, "FULL", p, 1.0, 1) for p in range(8040, 8050)] + [(1, "TWO", p, 1.0, 1) for p in (8040, 8050)]
    got = S.smoothed_gaps(spark.createDataFrame(rows, QUARTERLY).repartition(3)).collect()
    want = {f"{p // 4}-Q{p % 4 + 1}": 3.0 * p - 7 for p in range(8041, 8080) if not (p % 5 and p % 7)}
    assert {r.date for r in got} == set(want) and {r.series_code for r in got} == {"L"}
    assert all(r.estimate == pytest.approx(want[r.date], rel=1e-10) and r.sd < 1e-6 for r in got)


def residuals(x, y) -> float:
    return float(np.sum((y - np.polyval(np.polyfit(x - x.mean(), y, 1), x - x.mean())) ** 2))


def test_cuts_equal_trying_all():
    rng = np.random.default_rng(2)
    for trial in range(60):
        n, least = int(rng.integers(3, 17)), 3
        x = np.sort(rng.choice(40, n, replace=False)).astype(float)
        y = rng.normal(size=n) + 6 * (np.arange(n) >= n // 2) * (trial % 2) + 0.5 * x * (trial % 3 == 0)
        penalty = 3 * np.log(n)
        best = None
        for k in range(n // least):
            for cuts in combinations(range(1, n), k):
                bounds = [0, *cuts, n]
                if min(np.diff(bounds)) >= least:
                    total = sum(residuals(x[a:b], y[a:b]) for a, b in zip(bounds, bounds[1:])) + penalty * residuals(x, y) / n * k
                    if best is None or total < best[0] - 1e-9:
                        best = (total, list(cuts))
        assert S.best_cuts(x, y, least, penalty) == best[1]
        assert S.best_cuts(x, -1e6 * y, least, penalty) == best[1]


def test_segments(spark):
    rng = np.random.default_rng(3)
    step = [(1, "STEP", 8000 + i, float(10 * (i >= 20) + 0.1 * rng.normal()), 1) for i in range(40)]
    rows = step + [(1, "LINE", 8000 + i, 2.0 * i, 1) for i in range(40)] + [(1, "SAME", 8000 + i, 4.0, 1) for i in range(40)] + [(1, "ONE", 8000, 5.0, 1)]
    got = {(r.series_code, r.segment): r for r in S.structural_breaks(spark.createDataFrame(rows, QUARTERLY).repartition(3)).collect()}
    assert set(got) == {("STEP", 1), ("STEP", 2), ("LINE", 1), ("SAME", 1), ("ONE", 1)}
    assert (got["STEP", 1].last_date, got["STEP", 2].first_date, got["STEP", 2].n_obs) == ("2004-Q4", "2005-Q1", 20)
    assert got["STEP", 2].mean == pytest.approx(np.mean([r[3] for r in step[20:]]))
    assert got["LINE", 1].slope == pytest.approx(2.0) and got["ONE", 1].slope is None


def test_outliers_equal_direct_search(spark):
    rng = np.random.default_rng(4)
    series = {"A": rng.normal(size=200).tolist(), "B": [1.0] * 30 + [2.0] + [1.0] * 5, "C": [3.0], "D": [1.0, 9.0], "E": np.round(rng.normal(size=90), 1).tolist()}
    series["A"][50] *= 100
    rows = [(1, c, date(2020, 1, 1) + timedelta(3 * i), v, i) for c, values in series.items() for i, v in enumerate(values)]
    want = {}
    for c, values in series.items():
        for i, v in enumerate(values):
            near = values[max(0, i - 10):i + 11]
            m = median(near)
            spread = median(abs(x - m) for x in near)
            if abs(v - m) > 3 * 1.4826 * spread:
                want[c, i] = (v, m, spread)
    got = S.outlier_screen(spark.createDataFrame(rows, "entity_id long, series_code string, obs_date date, value double, obs_id long").repartition(4)).collect()
    assert {(r.series_code, r.obs_id): (r.value, r.median, r.spread) for r in got} == want and len(got) == len(want)
    assert all(r.obs_date == date(2020, 1, 1) + timedelta(3 * r.obs_id) for r in got)
