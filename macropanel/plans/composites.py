"""Zone composites, market and trade datasets, and published-value checks.

Weights and memberships are joined like any table (adaptive execution
broadcasts them when small); zone aggregates are grouped sums that combine
partially, so a zone holding most entities is still reduced map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from macropanel.functions.numbers import growth_percent, ln_floored, ln_positive, round_half_even
from macropanel.functions.periods import date_period, label_to_period, period_label
from macropanel.operators import windows as win
from macropanel.operators.align import spine
from macropanel.settings import ANNUAL_INDICATORS, DEFAULT, EXTERNAL_SERIES, Settings


def weighted_members(members: DataFrame) -> DataFrame:
    """Zone memberships with a weight; repeated rows count once."""
    return members.filter(F.col("weight").isNotNull()).dropDuplicates().select("zone_code", "entity_id", "weight")


def zone_weight_audit(members: DataFrame) -> DataFrame:
    """Per zone: members, members without weight, weight sum, repeated rows,
    and whether the weights sum to one."""
    rows = members.groupBy("zone_code").agg(F.count(F.lit(1)).alias("__rows"))
    distinct = members.dropDuplicates()
    per_member = distinct.groupBy("zone_code", "member_id").agg(
        F.max("weight").alias("weight"), F.count(F.lit(1)).alias("__k")
    )
    by_zone = per_member.groupBy("zone_code").agg(
        F.count(F.lit(1)).alias("n_members"),
        F.count_if(F.col("weight").isNull()).cast("bigint").alias("n_null_weight"),
        F.sum("weight").alias("weight_sum"),
    )
    distinct_rows = distinct.groupBy("zone_code").agg(F.count(F.lit(1)).alias("__distinct"))
    j = by_zone.join(rows, "zone_code").join(distinct_rows, "zone_code")
    return j.select(
        "zone_code", "n_members", "n_null_weight", "weight_sum",
        (F.col("__rows") - F.col("__distinct")).alias("n_repeated_rows"),
        F.when(F.col("weight_sum").isNotNull(), F.abs(F.col("weight_sum") - 1.0) <= 0.001).alias("sums_to_one"),
    )


def member_inflation(current: DataFrame, series_code: str = "CPI_ALL") -> DataFrame:
    """Year-on-year change of each entity's price index at each quarter's last
    month: the value dated on the first of that month against the value twelve
    months earlier; no fallback to another month."""
    cpi = current.filter(F.col("series_code") == series_code).select("entity_id", "obs_date", "value")
    end = cpi.filter((F.dayofmonth("obs_date") == 1) & F.month("obs_date").isin(3, 6, 9, 12)).select(
        "entity_id", "obs_date", F.col("value").alias("v"), F.add_months("obs_date", -12).alias("__prior")
    )
    prior = cpi.select("entity_id", F.col("obs_date").alias("__prior"), F.col("value").alias("v12"))
    j = end.join(prior, ["entity_id", "__prior"])
    return j.select("entity_id", date_period(F.col("obs_date")).alias("period"), growth_percent(F.col("v"), F.col("v12")).alias("x"))


def zone_inflation_composite(current: DataFrame, members: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Weighted zone inflation per quarter over members with a value.

    Output: zone_code, date, zone_inflation (4 decimals), members_used,
    period; every quarter of the zone range appears for every zone with
    weighted members.
    """
    m = weighted_members(members)
    j = member_inflation(current).filter(F.col("x").isNotNull()).join(m, "entity_id")
    agg = j.groupBy("zone_code", "period").agg(
        F.sum(F.col("weight") * F.col("x")).alias("__wx"),
        F.sum("weight").alias("__w"),
        F.count(F.lit(1)).cast("int").alias("__used"),
    )
    grid = spine(m.select("zone_code"), settings.zone_start, settings.cut_end)
    out = grid.join(agg, ["zone_code", "period"], "left")
    return out.select(
        "zone_code", period_label(F.col("period")).alias("date"),
        round_half_even(F.try_divide(F.col("__wx"), F.col("__w")), 4).alias("zone_inflation"),
        F.coalesce(F.col("__used"), F.lit(0)).cast("int").alias("members_used"), "period",
    )


EXTERNAL_COLUMNS = [
    "fx_usd", "fx_eur", "oil_price", "volatility", "bond_yield", "cds_spread",
    "fx_eur_yoy", "oil_price_yoy", "delta_bond_yield", "delta_cds",
]


def external_series(resampled: DataFrame, entities: DataFrame, settings: Settings = DEFAULT, keep_period: bool = False) -> DataFrame:
    """Market indicators per entity on every quarter of the output range, with
    growth of the euro rate and oil and changes of yield and spread.

    The lags run on the cut spine, so the first rows have none.
    """
    codes = [c for c, _ in EXTERNAL_SERIES]
    levels = resampled.filter(F.col("series_code").isin(*codes)).groupBy("entity_id", "period").agg(
        *[
            round_half_even(F.max(F.when(F.col("series_code") == c, F.col("value"))), 4).alias(n)
            for c, n in EXTERNAL_SERIES
        ]
    )
    grid = spine(entities.select("entity_id"), settings.cut_start, settings.cut_end)
    df = grid.join(levels, ["entity_id", "period"], "left")
    k = ("entity_id",)
    df = df.withColumns(
        {
            "fx_eur_yoy": win.yoy_growth("fx_eur", k),
            "oil_price_yoy": win.yoy_growth("oil_price", k),
            "delta_bond_yield": win.difference("bond_yield", k),
            "delta_cds": win.difference("cds_spread", k),
        }
    )
    df = df.withColumns({c: round_half_even(F.col(c), 4) for c in EXTERNAL_COLUMNS})
    extra = ["period"] if keep_period else []
    return df.select("entity_id", period_label(F.col("period")).alias("date"), *EXTERNAL_COLUMNS, *extra)


TRADE_COLUMNS = [
    "current_account_pct_gdp", "delta_current_account", "trade_openness", "exports_usd", "imports_usd",
    "log_exports", "current_account_pct_gdp_annual", "trade_openness_annual",
]


def trade_indicators(annual: DataFrame, settings: Settings = DEFAULT, indicators=ANNUAL_INDICATORS, keep_period: bool = False) -> DataFrame:
    """Annual indicators spread over the quarters of the output range.

    Linear indicators sit on Q4 of their year and are interpolated by quarter
    count, with flat edges; years outside the range are ignored.  Uniform
    indicators give each quarter a fourth of the year (null when the year is
    missing).
    """
    lo, hi = label_to_period(settings.cut_start) // 4, label_to_period(settings.cut_end) // 4
    yearly = annual.groupBy("entity_id", "year").agg(
        *[F.max(F.when(F.col("indicator_code") == ind.code, F.col("value"))).alias(ind.name) for ind in indicators]
    )
    grid = spine(annual.select("entity_id"), settings.cut_start, settings.cut_end).withColumn(
        "year", F.floor(F.col("period") / 4).cast("int")
    )
    df = grid.join(yearly, ["entity_id", "year"], "left")
    k = ("entity_id",)
    q4 = (F.col("period") % 4 == 3) & F.col("year").between(lo, hi)
    for ind in indicators:
        annual_col = f"{ind.name}_annual"
        df = df.withColumnRenamed(ind.name, annual_col)
        if ind.method == "linear":
            df = df.withColumn("__anchor", F.when(q4, F.col(annual_col)))
            df = win.interpolate_linear(df, "__anchor", ind.name, k).drop("__anchor")
        elif ind.method == "uniform":
            df = df.withColumn(ind.name, F.col(annual_col) / 4.0)
        else:
            raise ValueError(f"unknown annual method {ind.method!r} for {ind.code}")
    df = df.withColumns(
        {
            "delta_current_account": win.difference("current_account_pct_gdp", k, 4),
            "log_exports": ln_floored(F.col("exports_usd"), settings.export_log_floor),
        }
    )
    df = df.withColumns({c: round_half_even(F.col(c), 4) for c in TRADE_COLUMNS})
    extra = ["period"] if keep_period else []
    return df.select("entity_id", period_label(F.col("period")).alias("date"), *TRADE_COLUMNS, *extra)


REGIONAL_COLUMNS = [
    "policy_rate", "delta_policy_rate", "zone_inflation", "reserves_scaled", "log_reserves_scaled", "dlog_reserves_scaled",
]


def regional_series(
    policy: DataFrame, reserves: DataFrame, zone_inflation: DataFrame, entities: DataFrame,
    settings: Settings = DEFAULT, keep_period: bool = False,
) -> DataFrame:
    """Policy-rate quarters with the entity's zone inflation and scaled reserves.

    ``policy`` and ``reserves`` are the policy-rate and reserves datasets with
    their quarter key; reserves are divided by ``settings.reserves_divisor``
    and rounded to one decimal before taking logs.
    """
    zones = entities.select("entity_code", "zone_code")
    df = (
        policy.select("entity_code", "period", "policy_rate", "delta_policy_rate")
        .join(zones, "entity_code", "left")
        .join(zone_inflation.select("zone_code", "period", "zone_inflation"), ["zone_code", "period"], "left")
        .join(reserves.select("entity_code", "period", "fx_reserves"), ["entity_code", "period"], "left")
    )
    k = ("entity_code",)
    df = df.withColumn(
        "reserves_scaled", round_half_even(F.col("fx_reserves") / F.lit(settings.reserves_divisor), 1)
    ).withColumns(
        {
            "log_reserves_scaled": ln_positive(F.col("reserves_scaled")),
            "dlog_reserves_scaled": win.log_difference("reserves_scaled", k),
        }
    )
    df = df.withColumns({c: round_half_even(F.col(c), 4) for c in REGIONAL_COLUMNS if c != "reserves_scaled"})
    extra = ["period"] if keep_period else []
    return df.select("entity_code", period_label(F.col("period")).alias("date"), *REGIONAL_COLUMNS, *extra)


def checkpoint_validation(checks: DataFrame, actuals: DataFrame) -> DataFrame:
    """Compare published values with computed ones.

    ``actuals`` is long: entity_id, column_name, period_label, actual.  A
    check without a source row is left out; a null actual gets ``NULL``.
    """
    j = checks.join(actuals, ["entity_id", "column_name", "period_label"])
    a, e, tol = F.col("actual"), F.col("expected"), F.col("tolerance")
    diff = (
        F.when(F.col("mode") == "abs", F.abs(a - e))
        .when((F.col("mode") == "rel") & (e != 0), F.abs(a - e) / F.abs(e) * 100.0)
    )
    status = (
        F.when(a.isNull(), F.lit("NULL"))
        .when(F.col("diff").isNotNull() & (F.col("diff") <= tol), F.lit("OK"))
        .otherwise(F.lit("KO"))
    )
    return j.withColumn("diff", diff).select("check_id", "actual", "diff", status.alias("status"))
