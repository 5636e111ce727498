"""Gaps, breaks and outliers of whole series, each solved in one task by numpy."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from macropanel.functions.periods import period_label
from macropanel.operators.series import Arrays, map_series

SERIES = ("entity_id", "series_code")
NORMAL = 1.4826  # the standard deviation of normal values is this many times their median deviation


def smooth_trend(period: np.ndarray, value: np.ndarray, stiffness: float) -> tuple[np.ndarray, np.ndarray, float]:
    """Trend over all quarters from first to last, its unit variance there, and the variance of the values around it.

    The trend balances its squared distance from the known values against its
    squared second differences, so it runs on straight where values are missing.
    """
    at = period - period[0]
    n = at[-1] + 1
    known = np.bincount(at, minlength=n).astype(float)
    bend = np.diff(np.eye(n), n=2, axis=0)
    spread = np.linalg.inv(np.diag(known) + stiffness * bend.T @ bend)
    # A straight line costs nothing, so the values' own line is taken out first; what is left is small and well scaled.
    slope, level = np.polyfit(at - at.mean(), value, 1)
    line = level + slope * (np.arange(n) - at.mean())
    off = np.zeros(n)
    off[at] = value - line[at]
    bent = spread @ off
    loss = np.sum((off - bent)[at] ** 2) + stiffness * np.sum((bend @ bent) ** 2)
    return line + bent, np.diag(spread), float(loss / (len(value) - 2))


def smoothed_gaps(resampled: DataFrame, stiffness: float = 1600.0, least: int = 3) -> DataFrame:
    """Estimate and error band of every missing quarter inside a series with ``least`` values or more."""

    def solve(series: Arrays) -> Arrays | None:
        period = series["period"]
        missing = np.setdiff1d(np.arange(period[0], period[-1] + 1), period)
        if len(period) < least or not len(missing):
            return None
        trend, unit, variance = smooth_trend(period, series["value"], stiffness)
        at = missing - period[0]
        return {"period": missing, "estimate": trend[at], "sd": np.sqrt(variance * (1 + unit[at]))}

    known = resampled.filter("value is not null").select(*SERIES, "period", "value")
    found = map_series(known, SERIES, "period", ["value"], solve, "period int, estimate double, sd double")
    return found.select(*SERIES, period_label(F.col("period")).alias("date"), "estimate", "sd")


def segment_costs(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Squared residuals of the least-squares line through values i to j-1, for all i < j."""
    sums = [np.concatenate([[0.0], np.cumsum(v)]) for v in (np.ones_like(x), x, y, x * x, x * y, y * y)]
    n, sx, sy, sxx, sxy, syy = (s[None, :] - s[:, None] for s in sums)
    with np.errstate(divide="ignore", invalid="ignore"):
        vx, vxy, vy = sxx - sx * sx / n, sxy - sx * sy / n, syy - sy * sy / n
        return np.maximum(np.where(vx > 0, vy - vxy * vxy / vx, vy), 0.0)


def best_cuts(x: np.ndarray, y: np.ndarray, least: int, penalty: float) -> list[int]:
    """Where to cut so that squared residuals plus ``penalty`` mean residuals of one line per cut are smallest.

    Works backwards over all cuts.  Between equal minima fewer cuts win, then
    earlier ones.
    """
    n = len(x)
    if n < 2 * least:
        return []
    # No cut depends on the scale or on a line added to all values, so only what one line leaves is kept, at size one.
    x, y = x - x.mean(), y - y.mean()
    size, left = np.abs(y).max(), y - x * (np.sum(x * y) / np.sum(x * x))
    off = np.abs(left).max()
    if off <= 1e-12 * size:
        return []
    cost = segment_costs(x, left / off)
    one = cost[0, n]
    equal = 1e-9 * one
    # rest[k][i]: least cost of the values from i on in k + 1 segments; first[k][i]: where the first of them ends.
    rest, first = [np.where(n - np.arange(n + 1) >= least, cost[:, n], np.inf)], [np.full(n + 1, n)]
    for _ in range(n // least - 1):
        best, end = np.full(n + 1, np.inf), np.full(n + 1, n)
        for i in range(n - 2 * least + 1):
            total = cost[i, i + least:n + 1] + rest[-1][i + least:]
            if np.isfinite(total.min()):
                best[i], end[i] = total.min(), i + least + int(np.argmax(total <= total.min() + equal))
        rest.append(best)
        first.append(end)
    whole = np.array([r[0] for r in rest]) + penalty * one / n * np.arange(len(rest))
    cuts, at = [], 0
    for k in range(int(np.argmax(whole <= whole.min() + equal)), 0, -1):
        at = int(first[k][at])
        cuts.append(at)
    return cuts


def structural_breaks(resampled: DataFrame, least: int = 8) -> DataFrame:
    """Segments of every series between lasting shifts in level or trend, each with its mean and slope per quarter.

    A further cut must lower the squared residuals by 3 ln(n) times their mean around one line.
    """

    def solve(series: Arrays) -> Arrays:
        period, value = series["period"], series["value"]
        bounds = [0, *best_cuts(period.astype(float), value, least, 3 * np.log(len(value))), len(value)]
        parts = [(period[a:b], value[a:b]) for a, b in zip(bounds, bounds[1:])]
        line = lambda x, y: np.sum((x - x.mean()) * (y - y.mean())) / np.sum((x - x.mean()) ** 2) if len(x) > 1 else np.nan
        return {"segment": np.arange(1, len(parts) + 1), "first": np.array([x[0] for x, _ in parts]), "last": np.array([x[-1] for x, _ in parts]),
                "n_obs": np.array([len(x) for x, _ in parts]), "mean": np.array([y.mean() for _, y in parts]), "slope": np.array([line(*p) for p in parts])}

    known = resampled.filter("value is not null").select(*SERIES, "period", "value")
    found = map_series(known, SERIES, "period", ["value"], solve, "segment int, first int, last int, n_obs int, mean double, slope double")
    return found.select(*SERIES, "segment", period_label(F.col("first")).alias("first_date"), period_label(F.col("last")).alias("last_date"), "n_obs", "mean", "slope")


def middle(windows: np.ndarray) -> np.ndarray:
    """Median of every row without its NaNs; the mean of the middle two if their number is even."""
    ordered, n = np.sort(windows, axis=1), np.sum(~np.isnan(windows), axis=1)
    rows = np.arange(len(windows))
    low, high = ordered[rows, (n - 1) // 2], ordered[rows, n // 2]
    return np.where(low == high, low, (low + high) / 2)


def outlier_screen(current: DataFrame, reach: int = 10, limit: float = 3.0) -> DataFrame:
    """Current values far from the median of the ``reach`` values on either side.

    Far means more than ``limit`` times their median deviation, scaled to a
    standard deviation.  A series has one value per date at most, so even a
    daily one of decades is a short array.
    """

    def solve(series: Arrays) -> Arrays | None:
        value = series["value"]
        near = np.lib.stride_tricks.sliding_window_view(np.pad(value, reach, constant_values=np.nan), 2 * reach + 1)
        median = middle(near)
        spread = middle(np.abs(near - median[:, None]))
        out = np.abs(value - median) > limit * NORMAL * spread
        return {c: series[c][out] for c in ("obs_date", "obs_id", "value")} | {"median": median[out], "spread": spread[out]} if out.any() else None

    return map_series(current.select(*SERIES, "obs_date", "obs_id", "value"), SERIES, "obs_date", ["obs_id", "value"], solve,
                      "obs_date date, obs_id long, value double, median double, spread double")
