"""Model-ready panels: the global panel, model features and the model subsets,
plus the checks run on them.

The global panel is a chain of left joins on (entity, quarter), all keyed
alike, so each input is shuffled once.  Model features add interpolated
reserves, the trend-filter output gap and z-scores; the trend filter reads
only the real GDP column before its grouped function.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from macropanel.functions.numbers import round_half_even
from macropanel.functions.periods import label_period, label_to_period, period_label
from macropanel.operators import diagnostics as diag
from macropanel.operators import windows as win
from macropanel.operators.align import align_left, filter_periods, select_catalog
from macropanel.settings import DEFAULT, PERSISTENCE_TARGETS, Settings

E = ("entity_code",)
KEYS = ("entity_code", "entity_id")


#: Column order of the global panel; columns that aren't listed follow in their own order.
PANEL_COLUMNS = (
    "gdp_current", "gdp_real", "gdp_growth", "deflator_yoy",
    "ipc_index", "inflation", "delta_inflation", "zone_inflation",
    "m2", "m2_growth", "credit", "credit_growth", "credit_m2_ratio", "net_foreign_assets",
    "gov_revenue_hd", "gov_spending", "fiscal_balance", "oil_revenue", "oil_revenue_share",
    "fx_reserves", "fx_reserves_yoy", "fx_reserves_diff", "log_fx_reserves", "dlog_fx_reserves", "reserves_flag",
    "reserves_scaled", "log_reserves_scaled", "dlog_reserves_scaled",
    "policy_rate", "delta_policy_rate",
    "fx_usd", "fx_eur", "oil_price", "volatility", "bond_yield", "cds_spread", "fx_eur_yoy", "oil_price_yoy", "delta_bond_yield", "delta_cds",
    "dummy_2016q4", "dummy_covid",
    "current_account_pct_gdp", "delta_current_account", "trade_openness", "exports_usd", "imports_usd", "log_exports",
    "current_account_pct_gdp_annual", "trade_openness_annual",
)


def global_panel(
    domestic: DataFrame, entities: DataFrame, regional: DataFrame | None = None,
    external: DataFrame | None = None, trade: DataFrame | None = None,
    settings: Settings = DEFAULT, keep_period: bool = False,
) -> DataFrame:
    """The domestic panel enriched with the optional regional, external and
    trade datasets (all carrying ``period``).  On a name clash the earlier
    column wins whole; values are never coalesced.  Columns come in the order of
    ``PANEL_COLUMNS``."""
    ids = entities.select("entity_code", "entity_id")
    base = domestic.join(ids, "entity_code", "left")
    sources = []
    if regional is not None:
        sources.append((regional.drop("date"), ["entity_code", "period"]))
    if external is not None:
        sources.append((external.drop("date"), ["entity_id", "period"]))
    if trade is not None:
        sources.append((trade.drop("date"), ["entity_id", "period"]))
    out = base.drop("date")
    for src, keys in sources:
        out = align_left(out, [src], keys)
    out = filter_periods(out, label_to_period(settings.panel_start), label_to_period(settings.panel_end))
    measures = [c for c, t in out.dtypes if t == "double"]
    out = out.withColumns({c: round_half_even(F.col(c), 4) for c in measures})
    out = select_catalog(out.withColumn("date", period_label(F.col("period"))), PANEL_COLUMNS, missing="skip", extras=True, keys=(*KEYS, "date", "period"))
    return out.select(*[c for c in out.columns if c != "period"], "period") if keep_period else out.drop("period")


RESERVE_LEVELS = ("fx_reserves", "log_fx_reserves", "reserves_scaled", "log_reserves_scaled")
STANDARDIZED = ("inflation", "log_fx_reserves", "gdp_growth", "oil_revenue_share")


def model_features(panel: DataFrame, settings: Settings = DEFAULT, keep_period: bool = False) -> DataFrame:
    """Global panel (with ``period``) plus imputed reserves, output gap,
    inflation gap and z-scores; rounded to six decimals.

    Quarters whose reserves are imputed have ``reserves_flag`` 1."""
    df = panel
    if "reserves_flag" in df.columns and "fx_reserves" in df.columns:
        df = df.withColumn("reserves_flag", F.when(F.col("fx_reserves").isNull(), 1.0).otherwise(F.col("reserves_flag")))
    for c in RESERVE_LEVELS:
        if c in df.columns:
            df = win.interpolate_linear(df, c, c, E)
    derived = {}
    if "log_fx_reserves" in df.columns:
        derived["dlog_fx_reserves"] = round_half_even(
            F.col("log_fx_reserves") - F.lag("log_fx_reserves").over(win.ordered(E)), 4
        )
    if "log_reserves_scaled" in df.columns:
        derived["dlog_reserves_scaled"] = round_half_even(
            F.col("log_reserves_scaled") - F.lag("log_reserves_scaled").over(win.ordered(E)), 4
        )
    if "fx_reserves" in df.columns:
        derived["fx_reserves_diff"] = round_half_even(win.difference("fx_reserves", E), 2)
    derived["inflation_gap"] = round_half_even(F.col("inflation") - F.lit(settings.inflation_target), 4)
    df = df.withColumns(derived)
    df = df.withColumns({f"{c}_std": win.zscore(c, E, 6) for c in STANDARDIZED if c in df.columns})
    trend = diag.hp_filter(df.select("entity_code", "period", "gdp_real"), ["entity_code"], "gdp_real", "period", settings.hp_lambda)
    gap = round_half_even(F.try_divide(F.col("cycle"), F.when(F.col("trend") != 0, F.col("trend"))) * 100.0, 4)
    df = df.join(trend.select("entity_code", "period", gap.alias("gdp_gap_hp")), ["entity_code", "period"], "left")
    measures = [c for c, t in df.dtypes if t == "double"]
    df = df.withColumns({c: round_half_even(F.col(c), 6) for c in measures})
    rest = [c for c in df.columns if c not in ("entity_code", "entity_id", "period", "date")]
    extra = ["period"] if keep_period else []
    return df.select(*KEYS, period_label(F.col("period")).alias("date"), *rest, *extra)


MODEL_INPUTS = {
    "bvar": (
        "2010-Q1",
        [
            "delta_inflation", "gdp_growth", "m2_growth", "dlog_fx_reserves", "fiscal_balance", "dummy_2016q4",
            "dummy_covid", "oil_price_yoy", "fx_eur_yoy", "delta_bond_yield", "delta_cds", "reserves_flag",
        ],
    ),
    "hmm": (None, ["inflation_std", "log_fx_reserves_std", "gdp_growth_std", "oil_revenue_share_std"]),
    "nk": (
        "2009-Q2",
        [
            "gdp_gap_hp", "policy_rate", "inflation", "fiscal_balance", "delta_inflation", "zone_inflation",
            "inflation_gap", "delta_policy_rate", "gdp_growth", "m2_growth",
        ],
    ),
}


#: Columns without which a model has no use for a quarter.
KEY_INPUTS = {
    "bvar": ("delta_inflation", "gdp_growth", "m2_growth", "dlog_fx_reserves", "fiscal_balance", "dummy_2016q4", "dummy_covid"),
    "hmm": ("inflation_std", "log_fx_reserves_std", "gdp_growth_std", "oil_revenue_share_std"),
    "nk": ("delta_inflation", "gdp_growth", "policy_rate", "delta_policy_rate"),
}


def model_subset(features: DataFrame, model: str, settings: Settings = DEFAULT) -> DataFrame:
    """A model's input columns from its first quarter on; absent optional
    columns are skipped, null rows are kept."""
    start, cols = MODEL_INPUTS[model]
    df = features.withColumn("__p", label_period(F.col("date")))
    df = filter_periods(df, label_to_period(start or settings.panel_start), label_to_period(settings.panel_end), "__p")
    return df.select(*KEYS, "date", *[c for c in cols if c in features.columns])


def model_readiness(features: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Per model: rows in its range, null cells in its key columns, rows complete in them."""
    out = None
    for model, cols in KEY_INPUTS.items():
        sub = model_subset(features, model, settings)
        present = [c for c in cols if c in sub.columns]
        nulls = sum((F.col(c).isNull().cast("int") for c in present), F.lit(0))
        part = sub.agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.sum(nulls).cast("bigint").alias("n_null_cells"),
            F.count_if(nulls == 0).cast("bigint").alias("n_complete"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
        ).select(F.lit(model).alias("model"), F.lit(len(present)).alias("n_columns"), "*")
        out = part if out is None else out.unionByName(part)
    return out


#: Themes of the global panel in their fixed order, with the columns that count for each.
PANEL_THEMES = (
    ("activity", ("gdp_current", "gdp_real", "gdp_growth", "deflator_yoy")),
    ("prices", ("ipc_index", "inflation", "delta_inflation", "zone_inflation")),
    ("money", ("m2", "m2_growth", "credit", "credit_growth", "credit_m2_ratio", "net_foreign_assets")),
    ("public_finance", ("gov_revenue_hd", "gov_spending", "fiscal_balance", "oil_revenue", "oil_revenue_share")),
    ("reserves", ("fx_reserves", "dlog_fx_reserves", "reserves_scaled", "dlog_reserves_scaled")),
    ("policy_rate", ("policy_rate", "delta_policy_rate")),
    ("markets", ("fx_usd", "fx_eur", "oil_price", "volatility", "bond_yield", "cds_spread")),
    ("dummies", ("dummy_2016q4", "dummy_covid")),
    ("external_balance", ("current_account_pct_gdp", "delta_current_account", "trade_openness", "log_exports")),
)


def panel_theme_coverage(panel: DataFrame) -> DataFrame:
    """Per entity and theme: null cells, share of filled cells and a status.  A column that the panel lacks counts as null."""
    nulls = {
        theme: sum((F.count_if(F.col(c).isNull()) if c in panel.columns else F.count(F.lit(1)) for c in columns), F.lit(0))
        for theme, columns in PANEL_THEMES
    }
    counted = panel.groupBy("entity_code").agg(F.count(F.lit(1)).alias("n"), *[n.cast("bigint").alias(t) for t, n in nulls.items()])
    themes = F.array(*[
        F.struct(F.lit(i).alias("position"), F.lit(t).alias("theme"), F.col(t).alias("null_cells"), (F.col("n") * len(c)).alias("cells"))
        for i, (t, c) in enumerate(PANEL_THEMES, 1)
    ])
    share = (F.col("cells") - F.col("null_cells")) * 100.0 / F.col("cells")
    status = F.when(share == 0, "ABSENT").when(share >= 90, "OK").when(share >= 50, "PARTIEL").otherwise("INCOMPLET")
    return counted.select("entity_code", F.inline(themes)).select(
        "entity_code", "position", "theme", "null_cells", round_half_even(share, 1).alias("share"), status.alias("status")
    )


TURNING_POINTS = ("2016-Q4", "2020-Q2", "2022-Q4")


def output_gap_check(features: DataFrame) -> DataFrame:
    """Unit-root verdict of each entity's output gap, and the gap at known turning points."""
    gaps = features.select("entity_code", "period", "date", "gdp_gap_hp").withColumn("__prev", diag.previous_known("gdp_gap_hp", E))
    at = [F.max(F.when(F.col("date") == q, F.col("gdp_gap_hp"))).alias(f"gap_{q.replace('-', '').lower()}") for q in TURNING_POINTS]
    tested = gaps.groupBy(*E).agg(*diag.pair_aggregates("gdp_gap_hp", "__prev"), *at).withColumn("stat", diag.dickey_fuller_stat())
    return tested.select(
        "entity_code", F.col("__n").cast("int").alias("n_obs"), "stat", diag.unit_root_verdict(F.col("stat")).alias("verdict"),
        *[f"gap_{q.replace('-', '').lower()}" for q in TURNING_POINTS],
    )


def dataset_profile(datasets: Mapping[str, DataFrame]) -> DataFrame:
    """Per dataset: rows, columns, first and last quarter label, null cells in
    its double columns."""
    out = None
    for name, df in datasets.items():
        doubles = [c for c, t in df.dtypes if t == "double"]
        nulls = sum((F.col(c).isNull().cast("bigint") for c in doubles), F.lit(0).cast("bigint"))
        part = df.agg(
            F.count(F.lit(1)).alias("n_rows"), F.min("date").alias("first_date"), F.max("date").alias("last_date"),
            F.sum(nulls).alias("null_cells"),
        ).select(
            F.lit(name).alias("dataset"), "n_rows", F.lit(len(df.columns)).cast("int").alias("n_columns"),
            "first_date", "last_date", F.coalesce(F.col("null_cells"), F.lit(0)).cast("bigint").alias("null_cells"),
        )
        out = part if out is None else out.unionByName(part)
    return out


def _long(panel: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(entity_code, column_name, period, value) for the chosen columns."""
    cells = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value")) for c in columns])
    return panel.select("entity_code", "period", F.explode(cells).alias("__c")).select(
        "entity_code", "__c.column_name", "period", "__c.value"
    )


def _column_pairs(panel: DataFrame, columns: Sequence[str]) -> DataFrame:
    keys = ("entity_code", "column_name")
    long = _long(panel, columns).withColumn("__prev", diag.previous_known("value", keys))
    return long.groupBy(*keys).agg(*diag.pair_aggregates("value", "__prev"))


def domestic_persistence_check(domestic: DataFrame, targets=PERSISTENCE_TARGETS, margin: float = 0.2) -> DataFrame:
    """Lag-one autocorrelation of key columns against per-column targets."""
    target = F.create_map(*[x for c, t in targets for x in (F.lit(c), F.lit(float(t)))])
    s = _column_pairs(domestic, [c for c, _ in targets]).withColumn("r", diag.lag_one_correlation(3))
    s = s.withColumn("target", target[F.col("column_name")])
    return s.select(
        "entity_code", "column_name", F.col("__n").cast("int").alias("n_obs"), "r", "target",
        F.when(F.col("r").isNotNull(), F.abs(F.col("r")) <= F.col("target") + F.lit(margin)).alias("passes"),
    )


def domestic_stationarity(domestic: DataFrame) -> DataFrame:
    """Dickey-Fuller verdict for every measure of the domestic panel."""
    cols = [c for c, t in domestic.dtypes if t == "double" and c != "reserves_flag"]
    s = _column_pairs(domestic, cols).withColumn("stat", diag.dickey_fuller_stat())
    return s.select(
        "entity_code", "column_name", F.col("__n").cast("int").alias("n_obs"), "stat",
        diag.unit_root_verdict(F.col("stat")).alias("verdict"),
    )
