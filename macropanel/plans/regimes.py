"""Regimes of every entity: a three-state hidden Markov model of the standardized inputs.

An entity's quarters are few, so each fit is a small numpy computation and
Spark spreads the entities.  All starting points of a fit run side by side as
the first axis of the arrays.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from macropanel.operators.series import Arrays, map_series

INPUTS = ("inflation_std", "log_fx_reserves_std", "gdp_growth_std", "oil_revenue_share_std")
STATES = ("crisis", "adjustment", "expansion")  # in order of mean growth
LEAST_QUARTERS = 20
LEAST_VARIANCE = 1e-3
ROUNDS = 500


@dataclass
class Markov:
    """Models side by side: first-state and transition probabilities, and each state's means and variances."""

    first: np.ndarray  # (models, states)
    moves: np.ndarray  # (models, states, states)
    mean: np.ndarray  # (models, states, inputs)
    variance: np.ndarray

    def take(self, which: int) -> Markov:
        return Markov(*(a[which:which + 1] for a in (self.first, self.moves, self.mean, self.variance)))


def smooth(x: np.ndarray, model: Markov) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(log density of ``x``, probability of each state in each row given all rows, expected moves).

    The forward and backward passes are scaled row by row, so long series don't underflow.
    """
    off = x[None, :, None, :] - model.mean[:, None]
    log_density = -0.5 * np.sum(off**2 / model.variance[:, None] + np.log(2 * np.pi * model.variance[:, None]), axis=3)
    peak = log_density.max(axis=2, keepdims=True)
    density = np.maximum(np.exp(log_density - peak), 1e-300)
    n = len(x)
    forward, backward, scale = np.empty_like(density), np.ones_like(density), np.empty(density.shape[:2])
    state = model.first
    for t in range(n):
        forward[:, t] = state * density[:, t]
        scale[:, t] = forward[:, t].sum(axis=1)
        forward[:, t] /= scale[:, t, None]
        state = np.einsum("mi,mij->mj", forward[:, t], model.moves)
    for t in range(n - 2, -1, -1):
        backward[:, t] = np.einsum("mij,mj->mi", model.moves, density[:, t + 1] * backward[:, t + 1]) / scale[:, t + 1, None]
    each = forward * backward
    each /= each.sum(axis=2, keepdims=True)
    moved = model.moves * np.einsum("mti,mtj->mij", forward[:, :-1], density[:, 1:] * backward[:, 1:] / scale[:, 1:, None])
    return np.log(scale).sum(axis=1) + peak.sum(axis=(1, 2)), each, moved


def best_model(x: np.ndarray, each: np.ndarray, moved: np.ndarray, before: Markov | None = None) -> Markov:
    """The model that fits best when rows belong to states as ``each`` says; a state without rows keeps its figures."""
    weight = each.sum(axis=1)
    used = weight[..., None] > 1e-9
    share = each / np.maximum(weight, 1e-300)[:, None]
    mean = np.einsum("mts,td->msd", share, x)
    variance = np.einsum("mts,mtsd->msd", share, (x[None, :, None] - mean[:, None]) ** 2)
    left = moved.sum(axis=2, keepdims=True)
    moves = np.where(left > 1e-9, moved / np.maximum(left, 1e-300), np.full(moved.shape, 1 / moved.shape[2]) if before is None else before.moves)
    if before is not None:
        mean, variance = np.where(used, mean, before.mean), np.where(used, variance, before.variance)
    return Markov(each[:, 0], moves, mean, np.maximum(variance, LEAST_VARIANCE))


def starting_points(x: np.ndarray, states: int = len(STATES)) -> Markov:
    """One model per split of the rows into equal thirds, by each input and by time, and one whose states are all alike.

    The last one is as good as a single state, so the best fit never falls below that.
    """
    n = len(x)
    ranks = [np.argsort(np.argsort(x[:, i], kind="stable"), kind="stable") for i in range(x.shape[1])] + [np.arange(n)]
    each = np.stack([np.eye(states)[rank * states // n] for rank in ranks] + [np.full((n, states), 1 / states)])
    stay = np.full((states, states), 0.1) + np.eye(states) * (1 - 0.1 * states)
    start = best_model(x, each, np.repeat(stay[None], len(each), axis=0))
    return Markov(np.full_like(start.first, 1 / states), start.moves, start.mean, start.variance)


def fit(x: np.ndarray, rounds: int = ROUNDS, least_gain: float = 1e-9) -> Markov:
    """Expectation-maximisation from every starting point; the model with the greatest density."""
    model, last = starting_points(x), -np.inf
    for _ in range(rounds):
        density, each, moved = smooth(x, model)
        if np.all(density - last < least_gain * np.abs(density)):
            break
        model, last = best_model(x, each, moved, model), density
    return model.take(int(np.argmax(smooth(x, model)[0])))


def _usable(hmm: DataFrame) -> DataFrame:
    return hmm.dropna(subset=list(INPUTS))


def regimes(hmm: DataFrame, least_quarters: int = LEAST_QUARTERS) -> DataFrame:
    """Probability of crisis, adjustment and expansion for each entity and quarter.

    Quarters with a null input are left out, and those left count as
    consecutive.  Entities with fewer than ``least_quarters`` of them give no
    rows; ``short_entities`` lists them.
    """

    def solve(series: Arrays) -> Arrays | None:
        if len(series["date"]) < least_quarters:
            return None
        x = np.column_stack([series[c] for c in INPUTS])
        model = fit(x)
        density, each, _ = smooth(x, model)
        each = each[0][:, np.argsort(model.mean[0, :, INPUTS.index("gdp_growth_std")], kind="stable")]
        return {"date": series["date"], "regime": np.array(STATES, object)[each.argmax(axis=1)],
                **{f"p_{state}": each[:, i] for i, state in enumerate(STATES)}, "log_likelihood": np.repeat(density, len(x))}

    return map_series(_usable(hmm), ["entity_code"], "date", INPUTS, solve,
                      "date string, regime string, p_crisis double, p_adjustment double, p_expansion double, log_likelihood double")


def short_entities(hmm: DataFrame, least_quarters: int = LEAST_QUARTERS) -> DataFrame:
    """Entities without regimes, with the number of their complete quarters."""
    complete = F.count_if(~F.greatest(*[F.col(c).isNull() for c in INPUTS]))
    return hmm.groupBy("entity_code").agg(complete.cast("int").alias("n_complete")).filter(F.col("n_complete") < least_quarters)
