"""Models estimated per entity from the prepared quarterly inputs.

An entity has one row per quarter, a few dozen in all, so each fit is a small
numpy computation and Spark spreads the entities over the executors.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

#: Structural equations: dependent column and terms besides the constant.
#: ``lag`` is the dependent column one quarter earlier, ``real_rate`` the policy rate less inflation.
STRUCTURAL_EQUATIONS = {
    "is": ("gdp_gap_hp", ("lag", "real_rate", "fiscal_balance")),
    "phillips": ("delta_inflation", ("lag", "gdp_gap_hp", "zone_inflation")),
    "taylor": ("delta_policy_rate", ("inflation_gap", "gdp_gap_hp")),
}
ENDOGENOUS = ("delta_inflation", "gdp_growth", "m2_growth", "dlog_fx_reserves", "fiscal_balance")
DUMMIES = ("dummy_2016q4", "dummy_covid")
LOOSE = 100.0  # prior deviation of the constant and the dummies, in residual deviations


def by_quarter(rows: pd.DataFrame) -> pd.DataFrame:
    """Rows indexed by quarter number, so that the previous quarter is index - 1 even after a gap."""
    quarter = rows["date"].str[:4].astype(int) * 4 + rows["date"].str[-1].astype(int)
    return rows.set_index(quarter.to_numpy()).sort_index()


def previous(values: pd.DataFrame | pd.Series):
    lagged = values.reindex(values.index - 1)
    lagged.index = values.index
    return lagged


def least_squares(x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray] | None:
    """Coefficients and standard errors; None without spare rows or with dependent columns."""
    n, k = x.shape
    size = np.linalg.norm(x, axis=0)
    if n <= k or not size.all() or np.linalg.matrix_rank(x / size, tol=1e-9) < k:
        return None
    inverse = np.linalg.pinv(x / size) / size[:, None]
    coefficients = inverse @ y
    variance = np.sum((y - x @ coefficients) ** 2) / (n - k)
    return coefficients, np.sqrt(variance * np.sum(inverse**2, axis=1))


def structural_equations(nk: DataFrame) -> DataFrame:
    """Demand, price and policy-rate equations of every entity by ordinary least squares.

    Each equation uses the quarters in which its column and all its terms are
    known.  Where it can't be estimated its rows stay, without figures.
    """

    def fit(rows: pd.DataFrame) -> pd.DataFrame:
        data, out = by_quarter(rows), []
        data["real_rate"] = data["policy_rate"] - data["inflation"]
        for equation, (dependent, terms) in STRUCTURAL_EQUATIONS.items():
            used = data.assign(lag=previous(data[dependent]), constant=1.0)[[dependent, "constant", *terms]].astype(float).dropna()
            found = least_squares(used[["constant", *terms]].to_numpy(), used[dependent].to_numpy())
            for i, term in enumerate(("constant", *terms)):
                figures = (None, None) if found is None else (found[0][i], found[1][i])
                out.append((rows["entity_code"].iloc[0], equation, term, len(used), *figures))
        return pd.DataFrame(out, columns=["entity_code", "equation", "term", "n_obs", "coefficient", "std_error"])

    return nk.groupBy("entity_code").applyInPandas(
        fit, "entity_code string, equation string, term string, n_obs int, coefficient double, std_error double")


def residual_deviation(y: np.ndarray, lag: np.ndarray) -> float:
    """Deviation of ``y`` around its regression on a constant and its lag; exactly 0 for a perfect fit."""
    x = np.column_stack([np.ones(len(y)), lag - lag.mean()])
    left = y - x @ np.linalg.lstsq(x, y, rcond=1e-10)[0]
    s = float(np.sqrt(np.sum(left**2) / (len(y) - 2)))
    return s if s > 1e-10 * max(1.0, np.abs(y).max()) else 0.0


def vector_autoregression(bvar: DataFrame, tightness: float = 0.2) -> DataFrame:
    """One-lag Bayesian vector autoregression of every entity, with priors centred on zero.

    The prior of a lag is as tight as ``tightness`` says, in the ratio of the
    two variables' residual deviations.  With fewer than three usable quarters,
    or a variable that its own lag explains whole, rows stay without figures.
    """

    def fit(rows: pd.DataFrame) -> pd.DataFrame:
        data = by_quarter(rows)
        now, before = data[list(ENDOGENOUS)].astype(float), previous(data[list(ENDOGENOUS)].astype(float))
        used = (now.notna().all(axis=1) & before.notna().all(axis=1)).to_numpy()
        y, lags, n = now.to_numpy()[used], before.to_numpy()[used], int(used.sum())
        s = np.array([residual_deviation(y[:, i], lags[:, i]) for i in range(len(ENDOGENOUS))]) if n >= 3 else np.zeros(1)
        terms = ("constant", *ENDOGENOUS, *DUMMIES)
        mean = sd = np.full((len(terms), len(ENDOGENOUS)), np.nan)
        if s.all():
            x = np.column_stack([np.ones(n), lags, data[list(DUMMIES)].astype(float).to_numpy()[used]])
            # The residual variance cancels: prior precisions count in units of it.
            prior = np.concatenate([[LOOSE**-2], (s / tightness) ** 2, [LOOSE**-2] * len(DUMMIES)])
            spread = np.linalg.inv(x.T @ x + np.diag(prior))
            mean, sd = spread @ x.T @ y, np.sqrt(np.diag(spread))[:, None] * s
        out = pd.DataFrame([(rows["entity_code"].iloc[0], v, t, n, mean[j, i], sd[j, i])
                            for i, v in enumerate(ENDOGENOUS) for j, t in enumerate(terms)],
                           columns=["entity_code", "equation", "term", "n_obs", "mean", "sd"])
        return out.astype({"mean": object, "sd": object}).where(out.notna(), None)

    return bvar.groupBy("entity_code").applyInPandas(
        fit, "entity_code string, equation string, term string, n_obs int, mean double, sd double")
