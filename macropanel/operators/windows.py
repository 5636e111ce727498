"""Per-series window operators: growth, differences, logs, interpolation, z-scores.

All windows are partitioned by the series keys and ordered by the quarter key,
so a chain of these operators shares one exchange; they run after data has been
reduced to quarters, where a series holds at most a few hundred rows.  Lags
count rows, not quarters: align a sparse series to a spine first.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from macropanel.functions.numbers import finite, growth_percent, ln_positive, round_half_even


def ordered(keys: Sequence[str], order: str = "period") -> WindowSpec:
    return Window.partitionBy(*keys).orderBy(order)


def running(keys: Sequence[str], order: str = "period") -> WindowSpec:
    return ordered(keys, order).rowsBetween(Window.unboundedPreceding, Window.currentRow)


def whole(keys: Sequence[str]) -> WindowSpec:
    return Window.partitionBy(*keys)


def padded(col: str, keys: Sequence[str], order: str = "period") -> Column:
    """The value, or the last earlier non-null value when it is null."""
    return F.last(F.col(col), ignorenulls=True).over(running(keys, order))


def yoy_growth(
    col: str, keys: Sequence[str], lag: int = 4, pad: bool = True, order: str = "period"
) -> Column:
    """``(x / x[-lag] - 1) * 100`` by row position.

    With ``pad`` both operands are taken after carrying the last non-null value
    forward, like pandas' default ``pct_change``; without it a null on either
    side gives null.  A zero base gives null.
    """
    w = ordered(keys, order)
    x = padded(col, keys, order) if pad else F.col(col)
    base = F.lag(x, lag).over(w)
    return growth_percent(x, base)


def difference(col: str, keys: Sequence[str], lag: int = 1, order: str = "period") -> Column:
    """``x - x[-lag]``; null if either is null or there is no earlier row."""
    return finite(F.col(col) - F.lag(F.col(col), lag).over(ordered(keys, order)))


def log_level(col: str) -> Column:
    return ln_positive(F.col(col))


def log_difference(col: str, keys: Sequence[str], order: str = "period") -> Column:
    """``ln x - ln x[-1]``; null unless both are positive."""
    lx = ln_positive(F.col(col))
    return lx - F.lag(lx, 1).over(ordered(keys, order))


def interpolate_linear(df: DataFrame, col: str, out: str, keys: Sequence[str], order: str = "period") -> DataFrame:
    """Fill nulls linearly by row position; edges repeat the nearest value.

    The previous and next known points come from two running frames (one per
    direction), so the cost stays linear in the series length.
    """
    idx = "__i"
    w_fwd = running(keys, order)
    w_back = Window.partitionBy(*keys).orderBy(F.col(order).desc()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    point = F.when(F.col(col).isNotNull(), F.struct(F.col(idx).alias("i"), F.col(col).alias("v")))
    df = df.withColumn(idx, F.row_number().over(ordered(keys, order)))
    df = df.withColumn("__prev", F.last(point, ignorenulls=True).over(w_fwd))
    df = df.withColumn("__next", F.last(point, ignorenulls=True).over(w_back))
    p, n = F.col("__prev"), F.col("__next")
    between = p.v + (n.v - p.v) / (n.i - p.i) * (F.col(idx) - p.i)
    filled = (
        F.when(F.col(col).isNotNull(), F.col(col))
        .when(p.isNotNull() & n.isNotNull(), between)
        .when(p.isNotNull(), p.v)
        .when(n.isNotNull(), n.v)
    )
    return df.withColumn(out, filled).drop(idx, "__prev", "__next")


def zscore(col: str, keys: Sequence[str], digits: int = 6) -> Column:
    """``(x - mean) / sd`` over the whole series, sample deviation.

    Null when x is null, fewer than two values exist or the deviation is 0.
    """
    w = whole(keys)
    n = F.count(F.col(col)).over(w)
    mean = F.avg(F.col(col)).over(w)
    sd = F.stddev_samp(F.col(col)).over(w)
    z = F.when((n >= 2) & (sd != 0), (F.col(col) - mean) / sd)
    return round_half_even(z, digits)


def shock_flag(growth: Column, threshold: float) -> Column:
    """1.0 when ``|growth| > threshold``, else 0.0; a null growth gives 0.0."""
    return F.when(F.abs(growth) > F.lit(threshold), F.lit(1.0)).otherwise(F.lit(0.0))
