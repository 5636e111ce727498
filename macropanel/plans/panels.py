"""Derived quarterly panels over every feed series of every entity.

All start from the series panel: quarterly values on each series' own
first..last range (see ``observations.series_panel``).  The windows below are
partitioned by (entity, series) and share one exchange with the range fill.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from macropanel.functions.numbers import ln_positive, round_half_even
from macropanel.functions.periods import date_period, period_label
from macropanel.operators import diagnostics as diag
from macropanel.operators import windows as win
from macropanel.operators.align import latest_by
from macropanel.plans.observations import SERIES, feed_catalog
from macropanel.settings import RESAMPLE_METHODS

OUT_KEYS = ("entity_id", "series_code", "date")


def _out(df: DataFrame, *cols: str) -> DataFrame:
    return df.withColumn("date", period_label(F.col("period"))).select(*OUT_KEYS, *cols)


def yoy_growth_panel(panel: DataFrame) -> DataFrame:
    df = panel.withColumns(
        {
            "growth": win.yoy_growth("value", SERIES, pad=True),
            "growth_unpadded": win.yoy_growth("value", SERIES, pad=False),
        }
    )
    return _out(df, "value", "growth", "growth_unpadded")


def difference_panel(panel: DataFrame) -> DataFrame:
    df = panel.withColumns(
        {"diff_1": win.difference("value", SERIES, 1), "diff_4": win.difference("value", SERIES, 4)}
    )
    return _out(df, "value", "diff_1", "diff_4")


def log_difference_panel(panel: DataFrame) -> DataFrame:
    df = panel.withColumns(
        {"log_value": ln_positive(F.col("value")), "dlog": win.log_difference("value", SERIES)}
    )
    return _out(df, "value", "log_value", "dlog")


def interpolate_quarterly_gaps(panel: DataFrame) -> DataFrame:
    df = win.interpolate_linear(panel, "value", "filled", SERIES)
    df = df.withColumn("imputed", F.col("value").isNull() & F.col("filled").isNotNull())
    return _out(df, "value", "filled", "imputed")


def standardize_panel(panel: DataFrame) -> DataFrame:
    return _out(panel.withColumn("z", win.zscore("value", SERIES, 6)), "value", "z")


def shock_flags(panel: DataFrame, threshold: float = 30.0) -> DataFrame:
    g = yoy_growth_panel(panel)
    return g.select(*OUT_KEYS, "growth", win.shock_flag(F.col("growth"), threshold).alias("shock"))


def exceedance_share(panel: DataFrame, threshold: float = 0.0) -> DataFrame:
    g = yoy_growth_panel(panel)
    return g.groupBy(*SERIES).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("growth") > F.lit(threshold)).cast("bigint").alias("n_above"),
    ).withColumn("share_pct", F.col("n_above") / F.col("n_rows") * 100.0)


def missing_quarters(panel: DataFrame) -> DataFrame:
    return _out(panel.filter(~F.col("present")))


def series_summary(panel: DataFrame) -> DataFrame:
    return panel.groupBy(*SERIES).agg(*diag.series_moments("value"))


def _pair_statistics(panel: DataFrame) -> DataFrame:
    """One row per series with moments and consecutive-pair sums."""
    df = panel.withColumn("__prev", diag.previous_known("value", SERIES))
    return df.groupBy(*SERIES).agg(*diag.series_moments("value"), *diag.pair_aggregates("value", "__prev"))


def dickey_fuller_screen(panel: DataFrame) -> DataFrame:
    s = _pair_statistics(panel).withColumn("stat", diag.dickey_fuller_stat())
    return s.select(*SERIES, F.col("__n").cast("int").alias("n_obs"), "stat", diag.unit_root_verdict(F.col("stat")).alias("verdict"))


def autocorrelation_screen(panel: DataFrame, min_obs: int = 5, limit: float = 0.85) -> DataFrame:
    s = _pair_statistics(panel).withColumn("r", diag.lag_one_correlation(min_obs))
    flagged = F.when(F.col("r").isNotNull(), F.abs(F.col("r")) > F.lit(limit))
    return s.select(*SERIES, F.col("__n").cast("int").alias("n_obs"), "r", flagged.alias("flagged"))


def series_diagnostics_report(panel: DataFrame, min_obs: int = 5, limit: float = 0.85) -> DataFrame:
    """Summary, unit-root verdict and persistence flag from one aggregation."""
    s = _pair_statistics(panel).withColumns(
        {"stat": diag.dickey_fuller_stat(), "r": diag.lag_one_correlation(min_obs)}
    )
    return s.select(
        *SERIES, "n_rows", "n_null", "mean", "sd", "stat",
        diag.unit_root_verdict(F.col("stat")).alias("verdict"), "r",
        F.when(F.col("r").isNotNull(), F.abs(F.col("r")) > F.lit(limit)).alias("flagged"),
    )


def hp_trend(panel: DataFrame, series_code: str = "GDP_REAL", lamb: float = 1600.0) -> DataFrame:
    gdp = panel.filter(F.col("series_code") == series_code)
    out = diag.hp_filter(gdp.select("entity_id", "period", "value"), ["entity_id"], "value", "period", lamb)
    return out.withColumn("date", period_label(F.col("period"))).select("entity_id", "date", "value", "trend", "cycle", "period")


def output_gap(trend: DataFrame) -> DataFrame:
    gap = round_half_even(F.try_divide(F.col("cycle"), F.when(F.col("trend") != 0, F.col("trend"))) * 100.0, 4)
    phase = F.when(gap < 0, F.lit("recession")).when(gap >= 0, F.lit("expansion"))
    return trend.select("entity_id", "date", gap.alias("gap"), phase.alias("phase"))


def expansion_share(gaps: DataFrame) -> DataFrame:
    return gaps.groupBy("entity_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("gap") > 0).cast("bigint").alias("n_expansion"),
    ).withColumn("share_pct", F.col("n_expansion") / F.col("n_rows") * 100.0)


def inflation_gap_panel(panel: DataFrame, target: float = 3.0, series_code: str = "CPI_ALL") -> DataFrame:
    g = yoy_growth_panel(panel.filter(F.col("series_code") == series_code))
    infl = round_half_even(F.col("growth"), 4)
    gap = round_half_even(infl - F.lit(target), 4)
    return g.select("entity_id", "date", infl.alias("inflation"), gap.alias("inflation_gap"), (gap > 0).alias("above_target"))


def quarter_end_values(current: DataFrame, catalog: DataFrame) -> DataFrame:
    """Monthly series' value in the last month of each quarter; no fallback."""
    monthly = F.broadcast(catalog.filter(F.col("frequency") == "M").select("series_code"))
    q = current.join(monthly, "series_code").filter(F.month("obs_date").isin(3, 6, 9, 12))
    q = q.withColumn("period", date_period(F.col("obs_date")))
    last = latest_by(q, ["entity_id", "series_code", "period"], ["obs_date"], ["value", "obs_date"])
    return _out(last, "value", "obs_date")


def wide_columns(catalog_rows: list) -> list[tuple[str, str, float]]:
    """(series_code, column_name, divisor) of the pivoted feed series, catalog order."""
    return [
        (r["series_code"], r["column_name"], float(r["divisor"]))
        for r in catalog_rows
        if r["frequency"] in ("D", "M", "Q") and r["method"] in RESAMPLE_METHODS
    ]


def catalog_rows(catalog: DataFrame) -> list:
    """The catalog's rows on the driver: fixed-size metadata (tens of rows) that
    decides the pivot's output columns."""
    return feed_catalog(catalog).select("series_code", "frequency", "method", "column_name", "divisor").collect()


def wide_quarterly_panel(resampled: DataFrame, columns: list[tuple[str, str, float]]) -> DataFrame:
    """One row per entity and quarter, one column per series in target units."""
    aggs = [
        F.max(F.when(F.col("series_code") == code, F.col("value") / F.lit(div))).alias(name)
        for code, name, div in columns
    ]
    wide = resampled.groupBy("entity_id", "period").agg(*aggs)
    return wide.withColumn("date", period_label(F.col("period"))).select(
        "entity_id", "date", *[name for _, name, _ in columns], "period"
    )


def zone_composite_all_series(resampled: DataFrame, catalog: DataFrame, members: DataFrame) -> DataFrame:
    """Weighted zone aggregate of every series: Σ(w·x) / Σw over members with a value."""
    div = F.broadcast(feed_catalog(catalog).select("series_code", "divisor"))
    m = members.filter(F.col("weight").isNotNull()).dropDuplicates().select("zone_code", "entity_id", "weight")
    v = resampled.join(div, "series_code").select(
        "entity_id", "series_code", "period", (F.col("value") / F.col("divisor")).alias("x")
    )
    j = v.join(m, "entity_id")
    agg = j.groupBy("zone_code", "series_code", "period").agg(
        F.sum(F.col("weight") * F.col("x")).alias("__wx"),
        F.sum("weight").alias("__w"),
        F.count(F.lit(1)).cast("int").alias("members_used"),
    )
    return agg.select(
        "zone_code", "series_code", period_label(F.col("period")).alias("date"),
        F.try_divide(F.col("__wx"), F.col("__w")).alias("value"), "members_used",
    )
