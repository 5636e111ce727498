"""Quarterly datasets built from the workbooks, one row per entity and quarter.

Each job composes the cell extractors with native window expressions.  Step
order matters and is kept per job: some compute growth before cutting to the
output range (so the first kept year has growth), others cut first.  Windows
are partitioned by entity and run on quarterly rows only.

Every public job returns the dataset's columns; pass ``keep_period=True`` to
also keep the integer quarter key for further joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from macropanel.functions.numbers import ln_positive, percent_ratio, round_half_even
from macropanel.functions.periods import label_to_period, period_label
from macropanel.operators import windows as win
from macropanel.operators.align import filter_periods, latest_by, spine
from macropanel.operators.quality import violations
from macropanel.plans.workbooks import Workbooks
from macropanel.settings import (
    CPI_LONG,
    CPI_QUARTERLY,
    DEFAULT,
    FISCAL_TABLE,
    MONETARY_SURVEY,
    NATIONAL_ACCOUNTS,
    POLICY_RATE,
    RESERVES,
    Settings,
)

E = ("entity_code",)


def _cut(df: DataFrame, settings: Settings, start: str | None = None, end: str | None = None) -> DataFrame:
    return filter_periods(
        df, label_to_period(start or settings.cut_start), label_to_period(end or settings.cut_end)
    )


def _finish(df: DataFrame, columns: list[str], keys=E, keep_period: bool = False) -> DataFrame:
    df = df.withColumn("date", period_label(F.col("period")))
    extra = ["period"] if keep_period else []
    return df.select(*keys, "date", *columns, *extra)


def _rounded(columns: dict[str, int]) -> dict[str, Column]:
    return {c: round_half_even(F.col(c), d) for c, d in columns.items()}


def _rows_wide(series: DataFrame, names: dict[int, str], divisor: float = 1.0) -> DataFrame:
    """One row per entity and quarter with a column per layout row."""
    aggs = [
        F.max(F.when(F.col("row") == r, F.col("value") / F.lit(divisor))).alias(n) for r, n in names.items()
    ]
    return series.groupBy("entity_code", "period").agg(*aggs)


def rejected_entities(series: DataFrame) -> DataFrame:
    """Cells that are not numbers; an entity with any of them is rejected whole."""
    return series.filter(F.col("status") == "non_numeric").select("entity_code", "file", "row", "col", "date", "text", "status")


def _without(rows: DataFrame, bad: Column) -> DataFrame:
    """Rows of the entities that have no ``bad`` row; an entity's rows are its quarters, so its window is short."""
    return rows.withColumn("__bad", F.bool_or(bad).over(Window.partitionBy(*E))).filter("not __bad").drop("__bad")


def _accept(series: DataFrame) -> DataFrame:
    return _without(series, F.col("status") == "non_numeric")


# Consumer prices ----------------------------------------------------------


def _price_indices(books: Workbooks, settings: Settings) -> DataFrame:
    """Old and new index per entity and quarter, with ``coef``, their ratio at the link quarter."""
    old = books.column(CPI_LONG).filter(F.col("status") == "ok").groupBy("entity_code", "period").agg(F.avg("value").alias("old"))
    new = latest_by(books.rows(CPI_QUARTERLY).filter(F.col("value").isNotNull()), ["entity_code", "period"], ["row"], ["value"])
    at_link = F.when(F.col("period") == label_to_period(settings.link_quarter), F.try_divide("new", "old"))
    return old.join(new.withColumnRenamed("value", "new"), ["entity_code", "period"], "full").withColumn("coef", F.max(at_link).over(Window.partitionBy(*E)))


def consumer_prices_missing_link(books: Workbooks, settings: Settings = DEFAULT) -> DataFrame:
    """Entities lacking the old or the new index at the link quarter (no rows for them)."""
    return _price_indices(books, settings).filter("coef is null").select("entity_code").distinct().withColumn(
        "reason", F.lit(f"no old and new index at {settings.link_quarter}")
    )


def consumer_prices(books: Workbooks, settings: Settings = DEFAULT, keep_period: bool = False) -> DataFrame:
    """Old monthly index averaged to quarters and rebased onto the new index at
    the link quarter; new index afterwards; year-on-year inflation."""
    link, new_start = label_to_period(settings.link_quarter), label_to_period(settings.new_index_start)
    index = F.when(F.col("period") <= link, round_half_even(F.col("old") * F.col("coef"), 4)).when(F.col("period") >= new_start, F.col("new"))
    df = _cut(_price_indices(books, settings).filter("coef is not null"), settings).select("entity_code", "period", index.alias("ipc_index")).filter("ipc_index is not null")
    df = df.withColumn("inflation", win.yoy_growth("ipc_index", E)).withColumns(_rounded({"ipc_index": 4, "inflation": 4}))
    return _finish(df, ["ipc_index", "inflation"], keep_period=keep_period)


# National accounts -----------------------------------------------------------


def national_accounts(books: Workbooks, settings: Settings = DEFAULT, keep_period: bool = False) -> DataFrame:
    """Nominal and real GDP, real growth, deflator and its growth.

    Growth uses the rows before the cut, so the first kept year has growth.
    """
    levels = books.rows(NATIONAL_ACCOUNTS).filter(F.col("value") > 0)
    df = _rows_wide(levels, dict(NATIONAL_ACCOUNTS.rows)).withColumns(_rounded({"gdp_real": 4, "gdp_current": 4}))
    df = df.withColumns(
        {
            "gdp_growth": win.yoy_growth("gdp_real", E),
            "gdp_deflator": round_half_even(percent_ratio(F.col("gdp_current"), F.col("gdp_real")), 4),
        }
    ).withColumn("deflator_yoy", win.yoy_growth("gdp_deflator", E))
    df = _cut(df, settings).withColumns(
        _rounded({c: 4 for c in ("gdp_current", "gdp_real", "gdp_growth", "gdp_deflator", "deflator_yoy")})
    )
    return _finish(df, ["gdp_current", "gdp_real", "gdp_growth", "gdp_deflator", "deflator_yoy"], keep_period=keep_period)


# Monetary survey -------------------------------------------------------------

MONETARY_COLUMNS = ["m2", "m2_growth", "credit", "credit_growth", "net_foreign_assets", "credit_m2_ratio"]


def _monetary_rows(books: Workbooks, settings: Settings) -> DataFrame:
    rs = _accept(books.rows(MONETARY_SURVEY))
    df = _rows_wide(rs, dict(MONETARY_SURVEY.rows), divisor=1000.0)
    df = df.withColumns(
        {
            "m2_growth": win.yoy_growth("m2", E),
            "credit_growth": win.yoy_growth("credit", E),
            "credit_m2_ratio": round_half_even(percent_ratio(F.col("credit"), F.col("m2")), 2),
        }
    )
    df = _cut(df, settings)
    return df.withColumns(_rounded({c: 4 for c in ("m2", "m2_growth", "credit", "credit_growth", "net_foreign_assets")}))


def monetary_rejects(books: Workbooks) -> DataFrame:
    return rejected_entities(books.rows(MONETARY_SURVEY))


def credit_m2_violations(books: Workbooks, settings: Settings = DEFAULT) -> DataFrame:
    """Quarters breaking ``credit < m2``; a null on either side is a violation."""
    rows = violations(_monetary_rows(books, settings), F.col("credit") < F.col("m2"))
    reason = (
        F.when(F.col("credit").isNull(), F.lit("null_credit"))
        .when(F.col("m2").isNull(), F.lit("null_m2"))
        .otherwise(F.lit("credit_not_below_m2"))
    )
    return rows.select(
        "entity_code", period_label(F.col("period")).alias("date"), "credit", "m2", reason.alias("reason")
    )


def monetary_survey(books: Workbooks, settings: Settings = DEFAULT, keep_period: bool = False) -> DataFrame:
    """Money, credit and net foreign assets in billions with growth and the
    credit-to-money ratio; entities breaking the credit rule are withheld."""
    rows = _monetary_rows(books, settings)
    return _finish(_without(rows, ~F.coalesce(F.col("credit") < F.col("m2"), F.lit(False))), MONETARY_COLUMNS, keep_period=keep_period)


# Reserves and policy rate -------------------------------------------------------


def _by_quarter(series: DataFrame) -> DataFrame:
    """Column-layout series with a quarter; a repeated quarter keeps the row
    further down the sheet."""
    return latest_by(series.filter(F.col("period").isNotNull()), ["entity_code", "period"], ["row"], ["value"])


def fx_reserves(books: Workbooks, settings: Settings = DEFAULT, keep_period: bool = False) -> DataFrame:
    """Reserves with year-on-year growth, quarterly change and a shock flag."""
    df = _by_quarter(books.column(RESERVES).filter(F.col("obs_date").isNotNull())).withColumnRenamed("value", "fx_reserves")
    df = df.withColumns(
        {
            "fx_reserves_yoy": win.yoy_growth("fx_reserves", E),
            "fx_reserves_diff": win.difference("fx_reserves", E),
        }
    ).withColumn("reserves_flag", win.shock_flag(F.col("fx_reserves_yoy"), settings.shock_threshold))
    df = _cut(df, settings).withColumns(_rounded({"fx_reserves": 2, "fx_reserves_yoy": 2, "fx_reserves_diff": 2}))
    return _finish(df, ["fx_reserves", "fx_reserves_yoy", "fx_reserves_diff", "reserves_flag"], keep_period=keep_period)


def reserve_shock_summary(reserves: DataFrame) -> DataFrame:
    shock = F.col("reserves_flag") == 1.0
    return reserves.groupBy("entity_code").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(shock).cast("bigint").alias("n_shocks"),
        F.min(F.when(shock, F.col("period"))).alias("__first"),
    ).select(
        "entity_code", "n_rows", "n_shocks", (F.col("n_shocks") / F.col("n_rows") * 100.0).alias("share_pct"),
        F.when(F.col("__first").isNotNull(), period_label(F.col("__first"))).alias("first_shock"),
    )


def policy_rate_quarterly(books: Workbooks, settings: Settings = DEFAULT, keep_period: bool = False) -> DataFrame:
    """Policy rate per quarter and its change from the previous kept quarter."""
    df = _cut(_by_quarter(books.column(POLICY_RATE)).withColumnRenamed("value", "policy_rate"), settings)
    df = df.withColumn("delta_policy_rate", win.difference("policy_rate", E))
    df = df.withColumns(_rounded({"policy_rate": 4, "delta_policy_rate": 4}))
    return _finish(df, ["policy_rate", "delta_policy_rate"], keep_period=keep_period)


# Fiscal accounts -------------------------------------------------------------

FISCAL_COLUMNS = ["gov_revenue", "gov_revenue_hd", "gov_spending", "oil_revenue", "fiscal_balance", "oil_revenue_share"]


def fiscal_rejects(books: Workbooks) -> DataFrame:
    return rejected_entities(books.rows(FISCAL_TABLE))


def fiscal_accounts(books: Workbooks, settings: Settings = DEFAULT, keep_period: bool = False) -> DataFrame:
    """Revenue, spending, oil revenue; balance on revenue excluding grants and
    the oil share of that same revenue."""
    rs = _accept(books.rows(FISCAL_TABLE))
    df = _rows_wide(rs, dict(FISCAL_TABLE.rows)).withColumns(
        {
            "fiscal_balance": F.col("gov_revenue_hd") - F.col("gov_spending"),
            "oil_revenue_share": percent_ratio(F.col("oil_revenue"), F.col("gov_revenue_hd")),
        }
    )
    df = _cut(df, settings).withColumns(_rounded({c: 2 for c in FISCAL_COLUMNS}))
    return _finish(df, FISCAL_COLUMNS, keep_period=keep_period)


# Domestic panel --------------------------------------------------------------

DOMESTIC_COLUMNS = [
    "ipc_index", "inflation", "delta_inflation", "gdp_current", "gdp_real", "gdp_growth", "deflator_yoy",
    "m2", "credit", "net_foreign_assets", "m2_growth", "credit_growth", "credit_m2_ratio", "fx_reserves",
    "log_fx_reserves", "dlog_fx_reserves", "fx_reserves_yoy", "fx_reserves_diff", "reserves_flag",
    "gov_revenue_hd", "gov_spending", "fiscal_balance", "oil_revenue", "oil_revenue_share",
    "dummy_2016q4", "dummy_covid",
]


def _dummy(quarters: tuple[str, ...]) -> Column:
    return F.col("period").isin(*[label_to_period(q) for q in quarters]).cast("int")


def combine_domestic(sources: list[DataFrame], settings: Settings = DEFAULT, keep_period: bool = False) -> DataFrame:
    """Prices, national accounts, money, reserves and fiscal data (in that
    order, each with ``period``) on one spine: every entity of any source
    times the panel range, with derived logs, differences and event dummies."""
    cpi, na, ms, fx, fi = sources
    picked = [
        cpi.select("entity_code", "period", "ipc_index", "inflation"),
        na.select("entity_code", "period", "gdp_current", "gdp_real", "gdp_growth", "deflator_yoy"),
        ms.select(
            "entity_code", "period", "m2", "credit", "net_foreign_assets", "m2_growth", "credit_growth", "credit_m2_ratio"
        ),
        fx.select("entity_code", "period", "fx_reserves", "fx_reserves_yoy", "fx_reserves_diff", "reserves_flag"),
        fi.select(
            "entity_code", "period", "gov_revenue_hd", "gov_spending", "fiscal_balance", "oil_revenue", "oil_revenue_share"
        ),
    ]
    codes = None
    for s in picked:
        part = s.select("entity_code")
        codes = part if codes is None else codes.unionByName(part)
    df = spine(codes, settings.panel_start, settings.panel_end)
    for s in picked:
        df = df.join(s, ["entity_code", "period"], "left")
    df = df.withColumns(
        {
            "delta_inflation": win.difference("inflation", E),
            "log_fx_reserves": ln_positive(F.col("fx_reserves")),
            "dlog_fx_reserves": win.log_difference("fx_reserves", E),
            **{name: _dummy(qs) for name, qs in settings.dummy_quarters},
        }
    )
    doubles = [c for c in DOMESTIC_COLUMNS if not c.startswith("dummy_")]
    df = df.withColumns(_rounded({c: 4 for c in doubles}))
    return _finish(df, DOMESTIC_COLUMNS, keep_period=keep_period)
