"""Entry points: one function per dataset or report, taking a session and the
folder of input tables, returning a lazy DataFrame.

``root`` holds one parquet dataset per table (``observations``,
``series_catalog``, ``entities``, ``sheet_cells``, ``annual_responses``,
``zone_members``, ``checkpoints``).  Nothing runs until the caller acts on
the result, except the few jobs whose contract is to fail on empty input.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import date
from functools import cached_property, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from macropanel.plans import benchmarks as BM
from macropanel.plans import chained as CH
from macropanel.plans import composites as C
from macropanel.plans import datasets as D
from macropanel.plans import estimates as ES
from macropanel.plans import feeds as FD
from macropanel.plans import model as M
from macropanel.plans import observations as O
from macropanel.plans import panels as P
from macropanel.plans import regimes as RG
from macropanel.plans import shapes as SH
from macropanel.plans import summaries as SM
from macropanel.plans import workbooks as WB
from macropanel.plans import merge as MG
from macropanel.session import scratch_folder, stage
from macropanel.streaming import current as ST
from macropanel.streaming import overdue as OV
from macropanel.settings import COLUMN_LAYOUTS, ROW_LAYOUTS
from macropanel.sources import annual as A
from macropanel.sources import tables as T
from macropanel.sources.legacy import decode_legacy, splice_legacy_reserves
from macropanel.sources.workbooks import decode_workbooks

log = logging.getLogger(__name__)

YEAR_ENDS = tuple(date(year, 12, 31) for year in range(2010, 2025))


# Shared inputs -----------------------------------------------------------------


def _obs_inputs(spark: SparkSession, root: str):
    return T.observations(spark, root), T.series_catalog(spark, root), T.entities(spark, root)


def _books(spark: SparkSession, root: str) -> WB.Workbooks:
    return WB.Workbooks(T.sheet_cells(spark, root))


def current(spark: SparkSession, root: str) -> DataFrame:
    return O.clean_current(*_obs_inputs(spark, root))


def resampled(spark: SparkSession, root: str) -> DataFrame:
    obs, cat, ent = _obs_inputs(spark, root)
    return O.resample_by_catalog(obs, cat, ent)


def series_panel(spark: SparkSession, root: str) -> DataFrame:
    return O.series_panel(resampled(spark, root))


def _require_any(df: DataFrame, predicate, message: str) -> DataFrame:
    """Fail the job when no row meets ``predicate`` (a small check action)."""
    if df.filter(predicate).isEmpty():
        raise RuntimeError(message)
    return df


class Workspace:
    """Staged intermediates shared by the datasets built in one call.

    Composite datasets (the global panel, model features, a full refresh)
    need the same workbook series, quarterly observations and source datasets
    several times; each is computed once and written, so every later step
    starts from stored quarters.  Raw cells and observations are never copied.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root
        self._staged: dict[str, DataFrame] = {}
        self.skipped: set[str] = set()  # optional sources left out of the panels

    def _get(self, key: str, build) -> DataFrame:
        if key not in self._staged:
            self._staged[key] = stage(build())
        return self._staged[key]

    @cached_property
    def books(self) -> WB.Workbooks:
        return WB.Workbooks(T.sheet_cells(self.spark, self.root), stage)

    def resampled(self) -> DataFrame:
        return self._get("resampled", lambda: resampled(self.spark, self.root))

    def dataset(self, name: str) -> DataFrame:
        """A workbook dataset with its quarter key."""
        build = {
            "consumer_prices": D.consumer_prices,
            "national_accounts": D.national_accounts,
            "monetary_survey": D.monetary_survey,
            "fx_reserves": D.fx_reserves,
            "fiscal_accounts": D.fiscal_accounts,
            "policy_rate_quarterly": D.policy_rate_quarterly,
        }[name]
        return self._get(name, lambda: build(self.books, keep_period=True))

    def domestic(self) -> DataFrame:
        names = ("consumer_prices", "national_accounts", "monetary_survey", "fx_reserves", "fiscal_accounts")
        return self._get(
            "domestic", lambda: D.combine_domestic([self.dataset(n) for n in names], keep_period=True)
        )

    def zone_inflation(self) -> DataFrame:
        return self._get(
            "zone_inflation",
            lambda: C.zone_inflation_composite(current(self.spark, self.root), T.zone_members(self.spark, self.root)),
        )

    def regional(self) -> DataFrame:
        return self._get(
            "regional",
            lambda: C.regional_series(
                self.dataset("policy_rate_quarterly"), self.dataset("fx_reserves"), self.zone_inflation(),
                T.entities(self.spark, self.root), keep_period=True,
            ),
        )

    def external(self) -> DataFrame:
        return self._get(
            "external", lambda: C.external_series(self.resampled(), T.entities(self.spark, self.root), keep_period=True)
        )

    def trade(self) -> DataFrame:
        return self._get(
            "trade",
            lambda: C.trade_indicators(
                A.flatten_annual_responses(T.annual_responses(self.spark, self.root)), keep_period=True
            ),
        )

    def global_panel(self) -> DataFrame:
        return self._get(
            "global",
            lambda: M.global_panel(
                self.domestic(), T.entities(self.spark, self.root), regional=self.regional(),
                external=None if "external_series" in self.skipped else self.external(),
                trade=None if "trade_indicators" in self.skipped else self.trade(),
                keep_period=True,
            ),
        )

    def features(self) -> DataFrame:
        return self._get("features", lambda: M.model_features(self.global_panel(), keep_period=True))


# Observations --------------------------------------------------------------------


def ingest_observations(spark: SparkSession, root: str) -> DataFrame:
    """Current value per entity, series and date, with its revision count."""
    obs, cat, ent = _obs_inputs(spark, root)
    return O.current_values(O.valid_observations(obs, cat, ent))


def quarantine_observations(spark: SparkSession, root: str) -> DataFrame:
    return O.quarantine(*_obs_inputs(spark, root))


def merge_observation_batches(
    spark: SparkSession, root: str, state_dir: str | None = None, months_per_commit: int = 12
) -> DataFrame:
    """Replay deliveries month by month (by ``loaded_at``) into a stored
    current table; the result equals the full rebuild of ``ingest_observations``.

    ``state_dir`` holds the table and the ledger of applied months; a rerun
    with the same folder skips what was applied.  By default a new folder
    under the session's checkpoint folder is used.
    """
    state = state_dir or scratch_folder(spark, "merge_observation_batches")
    valid = O.valid_observations(*_obs_inputs(spark, root))
    return MG.merge_batches(spark, valid, state, months_per_commit=months_per_commit)


def stream_observations(spark: SparkSession, root: str, state_dir: str | None = None) -> DataFrame:
    """Current values kept by a stream over the observation deliveries."""
    state = state_dir or scratch_folder(spark, "stream_observations")
    return ST.stream_current_values(
        spark, T.table_path(root, "observations"), T.series_catalog(spark, root), T.entities(spark, root), state
    )


def stream_quarterly_resample(spark: SparkSession, root: str, state_dir: str | None = None) -> DataFrame:
    """Quarterly values kept up to date by a stream; equals ``resample_by_catalog``."""
    state = state_dir or scratch_folder(spark, "stream_quarterly_resample")
    out = ST.stream_quarterly_values(
        spark, T.table_path(root, "observations"), T.series_catalog(spark, root), T.entities(spark, root), state
    )
    return O.labelled(out).select("entity_id", "series_code", "date", "value", "n_obs")


def overdue_series(spark: SparkSession, root: str, state_dir: str | None = None) -> DataFrame:
    """Series whose next new figure came late or not at all, from a stream over the deliveries."""
    state = state_dir or scratch_folder(spark, "overdue_series")
    return OV.watch_overdue_series(
        spark, T.table_path(root, "observations"), T.series_catalog(spark, root), T.entities(spark, root), state
    )


def chained_zone_prices(spark: SparkSession, root: str) -> DataFrame:
    """Monthly consumer price index of every zone, chained over changing members."""
    return CH.chained_zone_prices(current(spark, root), T.zone_members(spark, root))


def zone_price_breaks(spark: SparkSession, root: str) -> DataFrame:
    """Months in which a zone's price chain breaks and starts anew."""
    return CH.chain_breaks(chained_zone_prices(spark, root))


def resample_by_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Every feed series brought to quarters by its catalog rule."""
    cat = T.series_catalog(spark, root)
    for row in O.unknown_method_series(cat).collect():
        log.error("series %s has unknown quarterly method %r; left out", row["series_code"], row["method"])
    return O.labelled(resampled(spark, root)).select("entity_id", "series_code", "date", "value", "n_obs")


def vintage_panel(spark: SparkSession, root: str, vintages: Sequence[date] = YEAR_ENDS) -> DataFrame:
    """Every quarterly series as it was known at past dates, beside its value today."""
    obs, cat, ent = _obs_inputs(spark, root)
    return O.vintage_panel(O.valid_observations(obs, cat, ent), cat, vintages)


def quarter_end_values(spark: SparkSession, root: str) -> DataFrame:
    return P.quarter_end_values(current(spark, root), T.series_catalog(spark, root))


def wide_quarterly_panel(spark: SparkSession, root: str, keep_period: bool = False) -> DataFrame:
    cols = P.wide_columns(P.catalog_rows(T.series_catalog(spark, root)))
    wide = P.wide_quarterly_panel(resampled(spark, root), cols)
    return wide if keep_period else wide.drop("period")


def missing_quarters(spark: SparkSession, root: str) -> DataFrame:
    return P.missing_quarters(series_panel(spark, root))


def yoy_growth_panel(spark: SparkSession, root: str) -> DataFrame:
    return P.yoy_growth_panel(series_panel(spark, root))


def difference_panel(spark: SparkSession, root: str) -> DataFrame:
    return P.difference_panel(series_panel(spark, root))


def log_difference_panel(spark: SparkSession, root: str) -> DataFrame:
    return P.log_difference_panel(series_panel(spark, root))


def interpolate_quarterly_gaps(spark: SparkSession, root: str) -> DataFrame:
    return P.interpolate_quarterly_gaps(series_panel(spark, root))


def standardize_panel(spark: SparkSession, root: str) -> DataFrame:
    return P.standardize_panel(series_panel(spark, root))


def shock_flags(spark: SparkSession, root: str, threshold: float = 30.0) -> DataFrame:
    return P.shock_flags(series_panel(spark, root), threshold)


def series_summary(spark: SparkSession, root: str) -> DataFrame:
    return P.series_summary(series_panel(spark, root))


def exceedance_share(spark: SparkSession, root: str, threshold: float = 0.0) -> DataFrame:
    return P.exceedance_share(series_panel(spark, root), threshold)


def hp_trend(spark: SparkSession, root: str, lamb: float = 1600.0) -> DataFrame:
    return P.hp_trend(series_panel(spark, root), lamb=lamb).drop("period")


def output_gap(spark: SparkSession, root: str) -> DataFrame:
    return P.output_gap(P.hp_trend(series_panel(spark, root)))


def expansion_share(spark: SparkSession, root: str) -> DataFrame:
    return P.expansion_share(output_gap(spark, root))


def dickey_fuller_screen(spark: SparkSession, root: str) -> DataFrame:
    return P.dickey_fuller_screen(series_panel(spark, root))


def autocorrelation_screen(spark: SparkSession, root: str, min_obs: int = 5) -> DataFrame:
    return P.autocorrelation_screen(series_panel(spark, root), min_obs)


def series_diagnostics_report(spark: SparkSession, root: str) -> DataFrame:
    return P.series_diagnostics_report(series_panel(spark, root))


def inflation_gap_panel(spark: SparkSession, root: str, target: float = 3.0) -> DataFrame:
    return P.inflation_gap_panel(series_panel(spark, root), target)


def column_coverage(spark: SparkSession, root: str) -> DataFrame:
    from macropanel.operators.quality import column_coverage as coverage

    wide = wide_quarterly_panel(spark, root)
    return coverage(wide, [c for c in wide.columns if c not in ("entity_id", "date")])


def group_coverage(spark: SparkSession, root: str) -> DataFrame:
    from macropanel.operators.quality import group_coverage as coverage

    rows = T.series_catalog(spark, root).select("frequency", "column_name").collect()
    groups = [(f, [r["column_name"] for r in rows if r["frequency"] == f]) for f in ("D", "M", "Q", "A")]
    out = coverage(wide_quarterly_panel(spark, root), groups)
    return out.withColumnRenamed("group", "frequency")


def null_periods(spark: SparkSession, root: str) -> DataFrame:
    from macropanel.operators.quality import null_periods as nulls

    wide = wide_quarterly_panel(spark, root, keep_period=True)
    cols = [c for c in wide.columns if c not in ("entity_id", "date", "period")]
    return nulls(wide, ["entity_id"], cols)


def zone_composite_all_series(spark: SparkSession, root: str) -> DataFrame:
    return P.zone_composite_all_series(
        resampled(spark, root), T.series_catalog(spark, root), T.zone_members(spark, root)
    )


def feed_source_status(spark: SparkSession, root: str) -> DataFrame:
    out = FD.feed_source_status(*_obs_inputs(spark, root))
    return _require_any(out, F.col("status") == "OK", "no feed series arrived at all")


def revision_report(spark: SparkSession, root: str) -> DataFrame:
    return FD.revision_report(T.observations(spark, root))


def late_observations(spark: SparkSession, root: str, threshold_days: int = 90) -> DataFrame:
    return FD.late_observations(T.observations(spark, root), threshold_days)


def duplicate_deliveries(spark: SparkSession, root: str) -> DataFrame:
    return FD.duplicate_deliveries(T.observations(spark, root))


def smoothed_gaps(spark: SparkSession, root: str, stiffness: float = 1600.0) -> DataFrame:
    """Missing quarters of every series estimated from its smooth trend, with an error band."""
    return SH.smoothed_gaps(resampled(spark, root), stiffness)


def structural_breaks(spark: SparkSession, root: str, least: int = 8) -> DataFrame:
    """Lasting shifts in level or trend, which a unit-root screen mistakes for non-stationarity."""
    return SH.structural_breaks(resampled(spark, root), least)


def outlier_screen(spark: SparkSession, root: str, reach: int = 10, limit: float = 3.0) -> DataFrame:
    """Values far from their neighbours, such as wrong signs and misplaced decimal points."""
    return SH.outlier_screen(current(spark, root), reach, limit)


def value_sketches_by_month(spark: SparkSession, root: str, state_dir: str | None = None, months: int = 12) -> DataFrame:
    """How each series is distributed across entities, month by month, from stored summaries.

    ``state_dir`` keeps the summaries for the next run, which renews only the months that changed.
    """
    state = (state_dir or scratch_folder(spark, "value_sketches_by_month")).rstrip("/")
    return SM.rolling_quantiles(SM.update_summaries(spark, current(spark, root), f"{state}/summaries"), months)


def rates_as_of_day(spark: SparkSession, root: str) -> DataFrame:
    """The policy rate in force on the day beside every daily market observation."""
    return FD.rates_as_of_day(current(spark, root), T.series_catalog(spark, root))


def approx_value_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return FD.approx_value_quantiles(current(spark, root))


def approx_distinct_entities(spark: SparkSession, root: str) -> DataFrame:
    return FD.approx_distinct_entities(current(spark, root))


# Workbooks -----------------------------------------------------------------------


def normalize_period_labels(spark: SparkSession, root: str) -> DataFrame:
    return WB.normalize_period_labels(T.sheet_cells(spark, root))


def workbook_row_series(spark: SparkSession, root: str) -> DataFrame:
    out = WB.all_row_series(T.sheet_cells(spark, root), ROW_LAYOUTS)
    return out.select("file", "entity_code", "row", "date", "value", "status")


def workbook_column_series(spark: SparkSession, root: str) -> DataFrame:
    out = WB.all_column_series(T.sheet_cells(spark, root), COLUMN_LAYOUTS)
    return out.select("file", "entity_code", "row", "date", "value", "status")


def workbook_inventory(spark: SparkSession, root: str) -> DataFrame:
    return WB.workbook_inventory(T.sheet_cells(spark, root))


def workbook_release_revisions(spark: SparkSession, root: str) -> DataFrame:
    return WB.release_revisions(T.sheet_cells(spark, root), ROW_LAYOUTS)


def moved_workbook_rows(spark: SparkSession, root: str) -> DataFrame:
    """Row labels that moved, changed, came or went between each workbook's last two releases.

    The datasets read fixed row numbers, so a moved row would feed them wrong figures.
    """
    return WB.moved_rows(T.sheet_cells(spark, root), ROW_LAYOUTS)


def ingest_workbook_files(spark: SparkSession, root: str) -> DataFrame:
    """Cells of all delivered workbooks; an unreadable file gives a row with its error."""
    return decode_workbooks(T.source_files(spark, root, ".xlsx"))


def read_legacy_reserves(spark: SparkSession, root: str) -> DataFrame:
    """Quarterly reserves from the old monthly files, continued by the workbooks."""
    legacy = decode_legacy(T.source_files(spark, root, "reserves_monthly.csv"))
    return splice_legacy_reserves(legacy, D.fx_reserves(_books(spark, root), keep_period=True)).drop("period")


def consumer_prices(spark: SparkSession, root: str) -> DataFrame:
    """Spliced consumer price index; ``consumer_prices_missing_link`` lists the entities that it leaves out."""
    return D.consumer_prices(_books(spark, root))


def consumer_prices_missing_link(spark: SparkSession, root: str) -> DataFrame:
    """Entities with price data but no old and new index at the link quarter,
    so the consumer price dataset has no rows for them."""
    return D.consumer_prices_missing_link(_books(spark, root))


def monetary_rejected_cells(spark: SparkSession, root: str) -> DataFrame:
    """Non-numeric monetary survey cells; each rejects its entity whole."""
    return D.monetary_rejects(_books(spark, root))


def fiscal_rejected_cells(spark: SparkSession, root: str) -> DataFrame:
    """Non-numeric fiscal table cells; each rejects its entity whole."""
    return D.fiscal_rejects(_books(spark, root))


def national_accounts(spark: SparkSession, root: str) -> DataFrame:
    return D.national_accounts(_books(spark, root))


def monetary_survey(spark: SparkSession, root: str) -> DataFrame:
    return D.monetary_survey(_books(spark, root))


def credit_m2_violations(spark: SparkSession, root: str) -> DataFrame:
    return D.credit_m2_violations(_books(spark, root))


def fx_reserves(spark: SparkSession, root: str) -> DataFrame:
    return D.fx_reserves(_books(spark, root))


def reserve_shock_summary(spark: SparkSession, root: str) -> DataFrame:
    return D.reserve_shock_summary(D.fx_reserves(_books(spark, root), keep_period=True))


def fiscal_accounts(spark: SparkSession, root: str) -> DataFrame:
    return D.fiscal_accounts(_books(spark, root))


def policy_rate_quarterly(spark: SparkSession, root: str) -> DataFrame:
    return D.policy_rate_quarterly(_books(spark, root))


def domestic_panel(spark: SparkSession, root: str, keep_period: bool = False) -> DataFrame:
    out = Workspace(spark, root).domestic()
    return out if keep_period else out.drop("period")


def domestic_persistence_check(spark: SparkSession, root: str) -> DataFrame:
    return M.domestic_persistence_check(domestic_panel(spark, root, keep_period=True))


def domestic_stationarity(spark: SparkSession, root: str) -> DataFrame:
    return M.domestic_stationarity(domestic_panel(spark, root, keep_period=True))


# Annual indicators, zones and composites ----------------------------------------------


def flatten_annual_responses(spark: SparkSession, root: str) -> DataFrame:
    return A.flatten_annual_responses(T.annual_responses(spark, root))


def annual_source_status(spark: SparkSession, root: str) -> DataFrame:
    out = A.annual_source_status(
        T.annual_responses(spark, root), T.series_catalog(spark, root), T.entities(spark, root)
    )
    return _require_any(out, F.col("status") == "OK", "no annual indicator arrived at all")


def trade_indicators(spark: SparkSession, root: str, keep_period: bool = False) -> DataFrame:
    return C.trade_indicators(flatten_annual_responses(spark, root), keep_period=keep_period)


def benchmarked_quarters(spark: SparkSession, root: str) -> DataFrame:
    """Annual indicators as smooth quarters that agree with every published year."""
    return BM.benchmarked_quarters(flatten_annual_responses(spark, root), T.series_catalog(spark, root))


def zone_weight_audit(spark: SparkSession, root: str) -> DataFrame:
    return C.zone_weight_audit(T.zone_members(spark, root))


def zone_inflation_composite(spark: SparkSession, root: str, keep_period: bool = False) -> DataFrame:
    out = C.zone_inflation_composite(current(spark, root), T.zone_members(spark, root))
    return out if keep_period else out.drop("period")


def external_series(spark: SparkSession, root: str, keep_period: bool = False) -> DataFrame:
    return C.external_series(resampled(spark, root), T.entities(spark, root), keep_period=keep_period)


def regional_series(spark: SparkSession, root: str, keep_period: bool = False) -> DataFrame:
    out = Workspace(spark, root).regional()
    return out if keep_period else out.drop("period")


def checkpoint_validation(spark: SparkSession, root: str) -> DataFrame:
    """Published checkpoints against policy rate, inflation, GDP growth (matched
    by entity code) and exchange rate and oil price (by entity id)."""
    ws = Workspace(spark, root)
    ids = T.entities(spark, root).select("entity_code", "entity_id")

    def long(df: DataFrame, col: str, by_code: bool) -> DataFrame:
        if by_code:
            df = df.join(ids, "entity_code")
        return df.select(
            "entity_id", F.lit(col).alias("column_name"), F.col("date").alias("period_label"), F.col(col).alias("actual")
        )

    ext = ws.external()
    actuals = (
        long(ws.dataset("policy_rate_quarterly"), "policy_rate", True)
        .unionByName(long(ws.dataset("consumer_prices"), "inflation", True))
        .unionByName(long(ws.dataset("national_accounts"), "gdp_growth", True))
        .unionByName(long(ext, "fx_usd", False))
        .unionByName(long(ext, "oil_price", False))
    )
    return C.checkpoint_validation(T.checkpoints(spark, root), actuals)


# Model panels --------------------------------------------------------------------------


def global_panel(spark: SparkSession, root: str, keep_period: bool = False) -> DataFrame:
    out = Workspace(spark, root).global_panel()
    return out if keep_period else out.drop("period")


def model_features(spark: SparkSession, root: str) -> DataFrame:
    return Workspace(spark, root).features().drop("period")


def bvar_dataset(spark: SparkSession, root: str) -> DataFrame:
    return M.model_subset(Workspace(spark, root).features(), "bvar")


def hmm_dataset(spark: SparkSession, root: str) -> DataFrame:
    return M.model_subset(Workspace(spark, root).features(), "hmm")


def nk_dataset(spark: SparkSession, root: str) -> DataFrame:
    return M.model_subset(Workspace(spark, root).features(), "nk")


def model_readiness(spark: SparkSession, root: str) -> DataFrame:
    return M.model_readiness(Workspace(spark, root).features())


def global_panel_coverage(spark: SparkSession, root: str) -> DataFrame:
    """How complete each theme of the global panel is, per entity."""
    return M.panel_theme_coverage(Workspace(spark, root).global_panel())


def regime_detection(spark: SparkSession, root: str) -> DataFrame:
    """Crisis, adjustment and expansion regimes of every entity, with their probabilities."""
    return RG.regimes(hmm_dataset(spark, root))


def regime_short_entities(spark: SparkSession, root: str) -> DataFrame:
    """Entities with too few complete quarters for regimes, which ``regime_detection`` leaves out."""
    return RG.short_entities(hmm_dataset(spark, root))


def output_gap_check(spark: SparkSession, root: str) -> DataFrame:
    """Whether the output gap that the models read is stationary, per entity."""
    return M.output_gap_check(Workspace(spark, root).features())


def nk_equations(spark: SparkSession, root: str) -> DataFrame:
    """Demand, price and policy-rate equations estimated for every entity."""
    return ES.structural_equations(nk_dataset(spark, root))


def bvar_coefficients(spark: SparkSession, root: str, tightness: float = 0.2) -> DataFrame:
    """Bayesian vector autoregression estimated for every entity."""
    return ES.vector_autoregression(bvar_dataset(spark, root), tightness)


def export_model_inputs(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Write the model datasets as headed CSV, one folder each under ``out_dir``, and return every number the files hold."""
    out = (out_dir or scratch_folder(spark, "model_inputs")).rstrip("/")
    features = Workspace(spark, root).features()
    datasets = {"model_features": features.drop("period")} | {f"{m}_dataset": M.model_subset(features, m) for m in M.MODEL_INPUTS}
    held = []
    for name, df in datasets.items():
        df.write.mode("overwrite").option("header", True).csv(f"{out}/{name}")
        read = spark.read.schema(df.schema).option("header", True).option("enforceSchema", False).csv(f"{out}/{name}")
        numbers = [F.col(c).cast("double").alias(c) for c in df.columns if c not in ("entity_code", "date")]
        held.append(read.select(F.lit(name).alias("dataset"), "entity_code", "date", *numbers)
                    .unpivot(["dataset", "entity_code", "date"], None, "column_name", "value"))
    return reduce(DataFrame.unionByName, held)


def written_datasets(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The quarterly datasets the refresh writes, by name, each materialised."""
    ws = Workspace(spark, root)
    out = {
        name: ws.dataset(name).drop("period")
        for name in (
            "consumer_prices", "national_accounts", "monetary_survey", "fx_reserves", "fiscal_accounts",
            "policy_rate_quarterly",
        )
    }
    out["domestic_panel"] = ws.domestic().drop("period")
    out["regional_series"] = ws.regional().drop("period")
    out["external_series"] = ws.external().drop("period")
    out["trade_indicators"] = ws.trade().drop("period")
    return out


def dataset_profile(spark: SparkSession, root: str) -> DataFrame:
    return M.dataset_profile(written_datasets(spark, root))


# Whole refresh ---------------------------------------------------------------------


def write_dataset(df: DataFrame, path: str, partition_by: tuple[str, ...] = ()) -> None:
    """Overwrite the parquet dataset at ``path`` (a folder of part files)."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


REFRESH_STEPS = (
    # (dataset, required, partition columns), in dependency order.
    ("current_observations", True, ("series_code",)),
    ("quarantine_observations", True, ()),
    ("consumer_prices", True, ()),
    ("consumer_prices_missing_link", False, ()),
    ("national_accounts", True, ()),
    ("monetary_rejected_cells", False, ()),
    ("credit_m2_violations", False, ()),
    ("monetary_survey", True, ()),
    ("fx_reserves", True, ()),
    ("fiscal_rejected_cells", False, ()),
    ("fiscal_accounts", True, ()),
    ("policy_rate_quarterly", True, ()),
    ("domestic_panel", True, ()),
    ("regional_series", True, ()),
    ("external_series", False, ()),
    ("trade_indicators", False, ()),
    ("global_panel", True, ()),
    ("model_features", True, ()),
    ("bvar_dataset", True, ()),
    ("hmm_dataset", True, ()),
    ("nk_dataset", True, ()),
)


def refresh_all_datasets(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Rebuild and overwrite every dataset under ``out_dir``, in dependency order.

    One workspace serves every step, so shared inputs (latest cells,
    current observations, source datasets) are computed once.  Beside the
    datasets it writes the reports that explain missing rows: entities
    without a price link quarter, rejected non-numeric cells and quarters
    breaking the credit rule (whose entities the monetary dataset withholds).
    A failing required dataset stops the refresh
    (later ones are reported ``NOT_RUN``); a failing optional source is
    reported ``SKIPPED`` and the panels are built without it.  Returns one
    status row per dataset.
    """
    out = (out_dir or scratch_folder(spark, "datasets")).rstrip("/")
    ws = Workspace(spark, root)

    def keyed(frame):
        return lambda: frame().drop("period")

    builders = {
        "current_observations": lambda: ingest_observations(spark, root),
        "quarantine_observations": lambda: quarantine_observations(spark, root),
        **{
            name: keyed(lambda name=name: ws.dataset(name))
            for name in (
                "consumer_prices", "national_accounts", "monetary_survey", "fx_reserves", "fiscal_accounts",
                "policy_rate_quarterly",
            )
        },
        "consumer_prices_missing_link": lambda: D.consumer_prices_missing_link(ws.books),
        "monetary_rejected_cells": lambda: D.monetary_rejects(ws.books),
        "credit_m2_violations": lambda: D.credit_m2_violations(ws.books),
        "fiscal_rejected_cells": lambda: D.fiscal_rejects(ws.books),
        "domestic_panel": keyed(ws.domestic),
        "regional_series": keyed(ws.regional),
        "external_series": keyed(ws.external),
        "trade_indicators": keyed(ws.trade),
        "global_panel": keyed(ws.global_panel),
        "model_features": keyed(ws.features),
        "bvar_dataset": lambda: M.model_subset(ws.features(), "bvar"),
        "hmm_dataset": lambda: M.model_subset(ws.features(), "hmm"),
        "nk_dataset": lambda: M.model_subset(ws.features(), "nk"),
    }
    rows, stopped = [], False
    for name, required, parts in REFRESH_STEPS:
        path = f"{out}/{name}"
        if stopped:
            rows.append((name, required, "NOT_RUN", None, path, None))
            continue
        try:
            df = builders[name]()
            # A written result replaces yesterday's; a dataset that can't be computed leaves it.  The observations are too many to write twice.
            write_dataset(df if parts else stage(df), path, parts)
            n = spark.read.parquet(path).count()
            rows.append((name, required, "OK", n, path, None))
        except Exception as err:  # a failed dataset is reported, not hidden
            log.error("dataset %s failed: %s", name, err)
            rows.append((name, required, "FAILED" if required else "SKIPPED", None, path, str(err)))
            stopped = stopped or required
            ws.skipped.add(name)
    return spark.createDataFrame(
        rows, "dataset string, required boolean, status string, n_rows bigint, path string, error string"
    )
