"""Series diagnostics: summary statistics, unit-root and persistence screens,
and the Hodrick-Prescott trend.

The unit-root statistic and the lag-one correlation need only centred sums of
consecutive pairs, which Spark's ``regr_*`` aggregates give in one partial
aggregation; no Python runs for them.  The trend filter couples every point of
a series, so it runs per series in ``applyInPandas`` with a banded solve that
is linear in the series length.
"""

from __future__ import annotations

import sys
from collections.abc import Sequence

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from macropanel.functions.numbers import finite

# Ship this module's functions to Python workers by value, so executors do not
# need the package on their path.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def previous_known(col: str, keys: Sequence[str], order: str = "period") -> Column:
    """The last non-null value strictly before this row (pairs may span gaps)."""
    w = Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    return F.last(F.col(col), ignorenulls=True).over(w)


def pair_aggregates(value: str = "value", prev: str = "__prev") -> list[Column]:
    """Aggregates over consecutive non-null pairs (``prev``, ``value``).

    Gives ``__n`` non-null values, ``__m`` pairs, ``__sxx`` = Σ(x - x̄)² of the
    lagged level, ``__sxy_d``/``__syy_d`` against the change ``d = y - x`` and
    ``__sxy``/``__syy`` against the level ``y``.
    """
    y, x = F.col(value), F.col(prev)
    d = y - x
    return [
        F.count(y).alias("__n"),
        F.regr_count(y, x).alias("__m"),
        F.regr_sxx(y, x).alias("__sxx"),
        F.regr_sxy(d, x).alias("__sxy_d"),
        F.regr_syy(d, x).alias("__syy_d"),
        F.regr_sxy(y, x).alias("__sxy"),
        F.regr_syy(y, x).alias("__syy"),
    ]


def dickey_fuller_stat() -> Column:
    """``(Sxy/Sxx) / sqrt((Syy - Sxy²/Sxx) / m / Sxx)`` with no augmentation lags.

    The residual variance is divided by m, the number of pairs.  Null when
    m < 3, Sxx = 0 or the root's argument is not positive.
    """
    sxx, sxy, syy, m = F.col("__sxx"), F.col("__sxy_d"), F.col("__syy_d"), F.col("__m")
    arg = (syy - sxy * sxy / sxx) / m / sxx
    ok = (m >= 3) & (sxx != 0) & (arg > 0)
    return finite(F.when(ok, (sxy / sxx) / F.sqrt(arg)))


def unit_root_verdict(stat: Column) -> Column:
    return (
        F.when(stat < -3.51, F.lit("I(0) ***"))
        .when(stat < -2.90, F.lit("I(0) **"))
        .when(stat.isNotNull(), F.lit("I(1)?"))
    )


def lag_one_correlation(min_obs: int) -> Column:
    """Pearson correlation of consecutive non-null values; null below ``min_obs``
    values or when either side has zero variance."""
    sxx, syy, sxy, n = F.col("__sxx"), F.col("__syy"), F.col("__sxy"), F.col("__n")
    ok = (n >= min_obs) & (sxx > 0) & (syy > 0)
    return finite(F.when(ok, sxy / F.sqrt(sxx * syy)))


def series_moments(value: str = "value") -> list[Column]:
    """Row and null counts, mean, sample deviation, minimum and maximum."""
    v = F.col(value)
    return [
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(v.isNull()).cast("bigint").alias("n_null"),
        F.avg(v).alias("mean"),
        F.when(F.count(v) >= 2, F.stddev_samp(v)).alias("sd"),
        F.min(v).alias("min"),
        F.max(v).alias("max"),
    ]


def hp_trend_values(y, lamb: float):
    """Trend of ``y`` minimising Σ(y - τ)² + λ·Σ(Δ²τ)².

    Solves ``(I + λ·DᵀD) τ = y`` by a banded Cholesky factorisation (five
    diagonals), O(n) time and memory.  Under three points the trend is ``y``.
    """
    import numpy as np

    y = np.asarray(y, dtype="float64")
    n = y.shape[0]
    if n < 3:
        return y.copy()
    # Bands of the symmetric matrix: main diagonal, first and second off-diagonals.
    a0 = np.ones(n)
    a0[: n - 2] += lamb
    a0[1 : n - 1] += 4.0 * lamb
    a0[2:] += lamb
    a1 = np.zeros(n - 1)
    a1[: n - 2] += -2.0 * lamb
    a1[1 : n - 1] += -2.0 * lamb
    a2 = np.full(n - 2, lamb)
    # Cholesky factor L with bands l0 (diagonal), l1, l2 below it.
    l0 = np.zeros(n)
    l1 = np.zeros(n - 1)
    l2 = np.zeros(n - 2)
    for i in range(n):
        s = a0[i]
        if i >= 1:
            s -= l1[i - 1] ** 2
        if i >= 2:
            s -= l2[i - 2] ** 2
        l0[i] = np.sqrt(s)
        if i + 1 < n:
            t = a1[i]
            if i >= 1:
                t -= l2[i - 1] * l1[i - 1]
            l1[i] = t / l0[i]
        if i + 2 < n:
            l2[i] = a2[i] / l0[i]
    z = np.zeros(n)
    for i in range(n):
        s = y[i]
        if i >= 1:
            s -= l1[i - 1] * z[i - 1]
        if i >= 2:
            s -= l2[i - 2] * z[i - 2]
        z[i] = s / l0[i]
    tau = np.zeros(n)
    for i in range(n - 1, -1, -1):
        s = z[i]
        if i + 1 < n:
            s -= l1[i] * tau[i + 1]
        if i + 2 < n:
            s -= l2[i] * tau[i + 2]
        tau[i] = s / l0[i]
    return tau


def hp_filter(df: DataFrame, keys: Sequence[str], value: str = "value", order: str = "period", lamb: float = 1600.0) -> DataFrame:
    """Per series: ``trend`` and ``cycle = value - trend``.

    One group per series, sorted inside the group; a null anywhere in a
    series gives null trend and cycle for that series only.  Select only the
    needed columns before calling: the grouped function is opaque to Catalyst.
    """
    keys = list(keys)
    schema = df.select(*keys, order, value).schema
    out_schema = schema.add("trend", "double").add("cycle", "double")

    def solve(pdf):
        import numpy as np

        pdf = pdf.sort_values(order).reset_index(drop=True)
        y = pdf[value].to_numpy(dtype="float64", na_value=np.nan)
        if np.isnan(y).any():
            pdf["trend"] = np.nan
            pdf["cycle"] = np.nan
        else:
            tau = hp_trend_values(y, lamb)
            pdf["trend"] = tau
            pdf["cycle"] = y - tau
        return pdf

    return df.select(*keys, order, value).groupBy(*keys).applyInPandas(solve, out_schema)
