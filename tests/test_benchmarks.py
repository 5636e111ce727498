"""Benchmarked quarters against a general constrained least-squares solution."""

from __future__ import annotations

import random

import numpy as np
import pytest

from macropanel.plans.benchmarks import benchmarked_quarters, smoothest_path

CATALOG = [("LEVEL", "A", "linear"), ("FLOW", "A", "uniform"), ("MONTHLY", "M", "mean"), ("ODD", "A", "median")]


def dense(known: np.ndarray, annual: np.ndarray) -> np.ndarray:
    """The conditions are met by one particular path plus any path from their null space; least squares picks from it."""
    n = 4 * len(known)
    means = np.repeat(np.eye(len(known)), 4, axis=1)[known] / 4
    particular = np.linalg.lstsq(means, annual[known], rcond=None)[0]
    free = np.linalg.svd(means)[2][known.sum():].T
    change = np.diff(np.eye(n), axis=0)
    return particular + free @ np.linalg.lstsq(change @ free, -change @ particular, rcond=None)[0]


def test_path_equals_dense_solution():
    rng = np.random.default_rng(1)
    for _ in range(40):
        known = rng.random(17) < rng.uniform(0.1, 1)
        known[rng.integers(17)] = True
        annual = rng.normal(100, 30, 17)
        got = smoothest_path(known) @ annual[known]
        assert got == pytest.approx(dense(known, annual), abs=1e-7)


def test_laws_hold_for_every_series(spark):
    rng = random.Random(2)
    annual = {(e, c): {y: rng.uniform(-1e12, 1e12) for y in range(2004, 2025) if rng.random() < 0.6} for e in range(60) for c in ("LEVEL", "FLOW", "MONTHLY", "ODD", "ABSENT")}
    annual[60, "LEVEL"], annual[61, "LEVEL"], annual[62, "FLOW"] = {2010: 5.0}, {2004: 1.0}, {2024: 8.0, 2012: None}
    rows = [(e, c, y, v, 0) for (e, c), years in annual.items() for y, v in years.items()]
    catalog = spark.createDataFrame(CATALOG, "series_code string, frequency string, method string")
    got: dict = {}
    for r in benchmarked_quarters(spark.createDataFrame(rows, "entity_id long, indicator_code string, year int, value double, response_id long"), catalog).collect():
        got.setdefault((r.entity_id, r.indicator_code), {})[r.date] = (r.value, r.annual_value)
    used = {k: {y: v for y, v in years.items() if y >= 2008 and v is not None} for k, years in annual.items() if k[1] in ("LEVEL", "FLOW")}
    assert set(got) == {k for k, years in used.items() if years}
    for key, series in got.items():
        years, largest = used[key], max(map(abs, used[key].values()))
        assert len(series) == 68
        for y in range(2008, 2025):
            quarters = [series[f"{y}-Q{q}"] for q in (1, 2, 3, 4)]
            assert {a for _, a in quarters} == {years.get(y)}
            if y in years:
                total = sum(v for v, _ in quarters) / (1 if key[1] == "FLOW" else 4)
                assert abs(total - years[y]) <= 1e-9 * largest
            if y < min(years):
                assert {v for v, _ in quarters} == {series[f"{min(years)}-Q1"][0]}
            if y > max(years):
                assert {v for v, _ in quarters} == {series[f"{max(years)}-Q4"][0]}
