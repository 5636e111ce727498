"""Regime probabilities against a sum over all state paths, and fits on series made up for the tests."""

from __future__ import annotations

from itertools import product

import numpy as np
import pytest

from macropanel.plans import regimes as R


def normal(x, mean, variance) -> float:
    return float(np.prod(np.exp(-(x - mean) ** 2 / (2 * variance)) / np.sqrt(2 * np.pi * variance)))


def test_probabilities_equal_sum_over_all_paths():
    rng = np.random.default_rng(1)
    for n in (1, 2, 6):
        x = rng.normal(size=(n, 4))
        model = R.Markov(rng.dirichlet(np.ones(3), 1), rng.dirichlet(np.ones(3), (1, 3)), rng.normal(size=(1, 3, 4)), rng.uniform(0.2, 2, (1, 3, 4)))
        total, each, moved = 0.0, np.zeros((n, 3)), np.zeros((3, 3))
        for path in product(range(3), repeat=n):
            p = model.first[0, path[0]]
            for a, b in zip(path, path[1:]):
                p *= model.moves[0, a, b]
            for t, s in enumerate(path):
                p *= normal(x[t], model.mean[0, s], model.variance[0, s])
            total += p
            for t, s in enumerate(path):
                each[t, s] += p
            for a, b in zip(path, path[1:]):
                moved[a, b] += p
        density, got, got_moved = R.smooth(x, model)
        assert density[0] == pytest.approx(np.log(total))
        assert got[0] == pytest.approx(each / total)
        assert got_moved[0] == pytest.approx(moved / total)


def test_each_round_fits_better():
    x = np.random.default_rng(2).normal(size=(40, 4))
    model, last = R.starting_points(x), -np.inf
    for _ in range(30):
        density, each, moved = R.smooth(x, model)
        assert np.all(density >= last - 1e-9)
        model, last = R.best_model(x, each, moved, model), density


def test_clear_regimes_are_found(spark):
    """Three stretches with their own levels; entity B has too few complete rows, C never changes."""
    rng = np.random.default_rng(3)
    level = np.repeat([[0.5, 1.0, 1.5, 1.0], [1.5, -1.0, -1.5, -1.0], [-0.5, 0.0, 0.2, 0.0]], 14, axis=0)
    x = level + 0.1 * rng.normal(size=level.shape)
    label = lambda i: f"{2010 + i // 4}-Q{i % 4 + 1}"
    rows = [("A", label(i), *map(float, v)) for i, v in enumerate(x)] + [("A", "2009-Q4", None, 1.0, 1.0, 1.0)]
    rows += [("B", label(i), *([0.1] * 4 if i < 19 else [None] * 4)) for i in range(30)]
    rows += [("C", label(i), *[0.0] * 4) for i in range(25)]
    hmm = spark.createDataFrame(rows, "entity_code string, date string, " + ", ".join(f"{c} double" for c in R.INPUTS)).repartition(5)
    got = R.regimes(hmm).orderBy("entity_code", "date").collect()
    assert got == R.regimes(hmm.repartition(3)).orderBy("entity_code", "date").collect()
    a = [r for r in got if r.entity_code == "A"]
    assert [r.regime for r in a] == ["expansion"] * 14 + ["crisis"] * 14 + ["adjustment"] * 14
    assert all(r.p_crisis + r.p_adjustment + r.p_expansion == pytest.approx(1, abs=1e-9) for r in got)
    one = sum(np.log(normal(v, x.mean(axis=0), x.var(axis=0))) for v in x)
    assert len({r.log_likelihood for r in a}) == 1 and a[0].log_likelihood > one
    assert len(got) == 42 + 25
    assert [tuple(r) for r in R.short_entities(hmm).collect()] == [("B", 19)]
