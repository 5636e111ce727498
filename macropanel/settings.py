"""Defaults of the panel jobs: date ranges, workbook layouts and column lists.

Every job takes these as parameters; the values below describe the standard
inputs (statistical workbooks, feed observations and annual indicator replies).
"""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import date


@dataclass(frozen=True)
class RowLayout:
    """A sheet where time runs across: periods in a header row, series in rows."""

    file: str
    header_row: int
    first_col: int
    rows: tuple[tuple[int, str], ...]
    sheet: str | None = None

    @property
    def row_numbers(self) -> tuple[int, ...]:
        return tuple(r for r, _ in self.rows)


@dataclass(frozen=True)
class ColumnLayout:
    """A sheet where time runs down: a period column and a value column."""

    file: str
    first_row: int
    period_col: int
    value_col: int
    sheet: str | None = None
    calendar_dates: bool = False


# Workbook layouts (zero-based rows and columns).
NATIONAL_ACCOUNTS = RowLayout("national_accounts.xlsx", 9, 1, ((33, "gdp_real"), (82, "gdp_current")),
                             sheet="GDP quarterly (2016 base)")
MONETARY_SURVEY = RowLayout(
    "monetary_survey.xlsx", 4, 1, ((7, "net_foreign_assets"), (20, "credit"), (28, "m2")),
    sheet="Monetary survey (qtr avg)",
)
FISCAL_TABLE = RowLayout(
    "fiscal_table.xlsx",
    4,
    1,
    ((6, "gov_revenue"), (8, "gov_revenue_hd"), (10, "oil_revenue"), (33, "gov_spending")),
    sheet="Fiscal quarterly",
)
CPI_QUARTERLY = RowLayout("cpi_quarterly.xlsx", 3, 3, ((18, "cpi_new"),), sheet="CPI quarterly")
ROW_LAYOUTS = (NATIONAL_ACCOUNTS, MONETARY_SURVEY, FISCAL_TABLE, CPI_QUARTERLY)

RESERVES = ColumnLayout("reserves.xlsx", 1, 0, 1, sheet="Sheet1")
POLICY_RATE = ColumnLayout("policy_rate.xlsx", 1, 0, 1, sheet="POLICY_QTR")
CPI_LONG = ColumnLayout("cpi_long.xlsx", 5, 1, 2, sheet="CPI long series", calendar_dates=True)
COLUMN_LAYOUTS = (RESERVES, POLICY_RATE, CPI_LONG)

# Files every entity is expected to deliver in each release folder.
EXPECTED_WORKBOOKS = (
    "national_accounts.xlsx",
    "monetary_survey.xlsx",
    "fiscal_table.xlsx",
    "cpi_quarterly.xlsx",
    "cpi_long.xlsx",
    "reserves.xlsx",
    "policy_rate.xlsx",
)


@dataclass(frozen=True)
class AnnualIndicator:
    code: str
    name: str
    method: str  # "linear" or "uniform"


# Annual indicators and how each is spread over quarters.
ANNUAL_INDICATORS = (
    AnnualIndicator("CA_PCT_GDP", "current_account_pct_gdp", "linear"),
    AnnualIndicator("TRADE_OPENNESS", "trade_openness", "linear"),
    AnnualIndicator("EXPORTS_USD", "exports_usd", "uniform"),
    AnnualIndicator("IMPORTS_USD", "imports_usd", "uniform"),
)

# Feed series of the external dataset: (series code, output column).
EXTERNAL_SERIES = (
    ("FX_USD", "fx_usd"),
    ("FX_EUR", "fx_eur"),
    ("OIL_BENCH", "oil_price"),
    ("VOL_INDEX", "volatility"),
    ("YIELD_10Y", "bond_yield"),
    ("CDS_5Y", "cds_spread"),
)

# Lag-one autocorrelation targets of the domestic persistence check.
PERSISTENCE_TARGETS = (
    ("delta_inflation", 0.3),
    ("gdp_growth", 0.6),
    ("m2_growth", 0.85),
    ("dlog_fx_reserves", 0.5),
    ("fiscal_balance", 0.3),
)

RESAMPLE_METHODS = ("mean", "last", "natif")
FEED_FREQUENCIES = ("D", "M", "Q")


@dataclass(frozen=True)
class Settings:
    """Date windows and thresholds shared by the jobs."""

    obs_start: date = date(2005, 1, 1)
    obs_end: date = date(2024, 12, 31)
    cut_start: str = "2008-Q1"
    cut_end: str = "2024-Q4"
    panel_start: str = "2009-Q1"
    panel_end: str = "2024-Q4"
    link_quarter: str = "2019-Q4"
    new_index_start: str = "2020-Q1"
    zone_start: str = "2006-Q1"
    shock_threshold: float = 30.0
    inflation_target: float = 3.0
    hp_lambda: float = 1600.0
    reserves_divisor: float = 1000.0
    export_log_floor: float = 1e6
    dummy_quarters: tuple[tuple[str, tuple[str, ...]], ...] = field(
        default=(
            ("dummy_2016q4", ("2016-Q4",)),
            ("dummy_covid", ("2020-Q1", "2020-Q2", "2020-Q3")),
        )
    )


DEFAULT = Settings()
