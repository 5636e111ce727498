"""Reference SQL (DuckDB dialect) for the workbook datasets.

Each dataset is a CTE fragment (named after the dataset, with its integer
``period``) so that composite datasets reuse the same definitions.
"""

from __future__ import annotations

from macropanel.plans.composites_sql import EXTERNAL_CTE, ZONE_INFLATION_COMPOSITE_SQL
from macropanel.plans.observations_sql import CURRENT_CTE, RESAMPLED_CTE
from macropanel.plans.workbooks_sql import CPI_LONG, POLICY_RATE, RESERVES, ROW_SERIES_CTE, column_series_select

LABEL = "(CAST(period // 4 AS VARCHAR) || '-Q' || CAST(period % 4 + 1 AS VARCHAR))"
CUT = "period BETWEEN 2008 * 4 AND 2024 * 4 + 3"


def rnd(expr: str, digits: int) -> str:
    """Round half to even at ``digits`` decimals; -0.0 becomes 0.0."""
    scale = f"1e{digits}"
    return f"(round_even(({expr}) * {scale}, 0) / {scale} + 0.0)"


def yoy(col: str, part: str = "entity_code") -> str:
    """Year-on-year growth of a padded column ``p_<col>`` by row position."""
    lagged = f"lag(p_{col}, 4) OVER (PARTITION BY {part} ORDER BY period)"
    return f"(CASE WHEN {lagged} <> 0 THEN (p_{col} / {lagged} - 1) * 100 END)"


def pad(col: str, part: str = "entity_code") -> str:
    return (
        f"last_value({col} IGNORE NULLS) OVER (PARTITION BY {part} ORDER BY period "
        f"ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS p_{col}"
    )


def prev(col: str, part: str = "entity_code", n: int = 1) -> str:
    return f"lag({col}, {n}) OVER (PARTITION BY {part} ORDER BY period)"


NATIONAL_ACCOUNTS_CTE = f"""
na_levels AS (
  SELECT entity_code, period,
         {rnd("max(CASE WHEN \"row\" = 33 THEN value END)", 4)} AS gdp_real,
         {rnd("max(CASE WHEN \"row\" = 82 THEN value END)", 4)} AS gdp_current
  FROM row_series WHERE file = 'national_accounts.xlsx' AND value > 0 GROUP BY entity_code, period
),
na_defl AS (
  SELECT *, CASE WHEN gdp_real <> 0 THEN {rnd("gdp_current / gdp_real * 100", 4)} END AS gdp_deflator
  FROM na_levels
),
na_pad AS (SELECT *, {pad("gdp_real")}, {pad("gdp_deflator")} FROM na_defl),
national_accounts AS (
  SELECT * FROM (
    SELECT entity_code, period, gdp_current, gdp_real, {rnd(yoy("gdp_real"), 4)} AS gdp_growth,
           gdp_deflator, {rnd(yoy("gdp_deflator"), 4)} AS deflator_yoy
    FROM na_pad
  ) WHERE {CUT}
)
"""

MONETARY_CTE = f"""
ms_rows AS (SELECT * FROM row_series WHERE file = 'monetary_survey.xlsx'),
ms_bad AS (SELECT DISTINCT entity_code FROM ms_rows WHERE status = 'non_numeric'),
ms_wide AS (
  SELECT entity_code, period,
         max(CASE WHEN "row" = 7 THEN value / 1000.0 END) AS net_foreign_assets,
         max(CASE WHEN "row" = 20 THEN value / 1000.0 END) AS credit,
         max(CASE WHEN "row" = 28 THEN value / 1000.0 END) AS m2
  FROM ms_rows WHERE entity_code NOT IN (SELECT entity_code FROM ms_bad) GROUP BY entity_code, period
),
ms_pad AS (SELECT *, {pad("m2")}, {pad("credit")} FROM ms_wide),
ms_all AS (
  SELECT * FROM (
  SELECT entity_code, period, {rnd("m2", 4)} AS m2, {rnd(yoy("m2"), 4)} AS m2_growth,
         {rnd("credit", 4)} AS credit, {rnd(yoy("credit"), 4)} AS credit_growth,
         {rnd("net_foreign_assets", 4)} AS net_foreign_assets,
         CASE WHEN m2 <> 0 THEN {rnd("credit / m2 * 100", 2)} END AS credit_m2_ratio
  FROM ms_pad
  ) WHERE {CUT}
),
ms_violations AS (
  SELECT entity_code, period, credit, m2,
         CASE WHEN credit IS NULL THEN 'null_credit' WHEN m2 IS NULL THEN 'null_m2'
              ELSE 'credit_not_below_m2' END AS reason
  FROM ms_all WHERE credit IS NULL OR m2 IS NULL OR credit >= m2
),
monetary_survey AS (
  SELECT * FROM ms_all WHERE entity_code NOT IN (SELECT entity_code FROM ms_violations)
)
"""

FX_RESERVES_CTE = f"""
fx_cells AS ({column_series_select(RESERVES)}),
fx_one AS (
  SELECT entity_code, period, value AS fx_reserves FROM (
    SELECT *, row_number() OVER (PARTITION BY entity_code, period ORDER BY "row" DESC) AS rn
    FROM fx_cells WHERE obs_date IS NOT NULL
  ) WHERE rn = 1
),
fx_pad AS (SELECT *, {pad("fx_reserves")} FROM fx_one),
fx_derived AS (
  SELECT entity_code, period, fx_reserves, {yoy("fx_reserves")} AS yoy,
         fx_reserves - {prev("fx_reserves")} AS diff
  FROM fx_pad
),
fx_reserves AS (
  SELECT entity_code, period, {rnd("fx_reserves", 2)} AS fx_reserves, {rnd("yoy", 2)} AS fx_reserves_yoy,
         {rnd("diff", 2)} AS fx_reserves_diff, CASE WHEN abs(yoy) > 30 THEN 1.0 ELSE 0.0 END AS reserves_flag
  FROM fx_derived WHERE {CUT}
)
"""

POLICY_RATE_CTE = f"""
pr_cells AS ({column_series_select(POLICY_RATE)}),
pr_one AS (
  SELECT entity_code, period, value AS policy_rate FROM (
    SELECT *, row_number() OVER (PARTITION BY entity_code, period ORDER BY "row" DESC) AS rn
    FROM pr_cells WHERE period IS NOT NULL
  ) WHERE rn = 1 AND {CUT}
),
policy_rate_quarterly AS (
  SELECT entity_code, period, {rnd("policy_rate", 4)} AS policy_rate,
         {rnd("policy_rate - " + prev("policy_rate"), 4)} AS delta_policy_rate
  FROM pr_one
)
"""

FISCAL_CTE = f"""
fi_rows AS (SELECT * FROM row_series WHERE file = 'fiscal_table.xlsx'),
fi_wide AS (
  SELECT entity_code, period,
         max(CASE WHEN "row" = 6 THEN value END) AS gov_revenue,
         max(CASE WHEN "row" = 8 THEN value END) AS gov_revenue_hd,
         max(CASE WHEN "row" = 10 THEN value END) AS oil_revenue,
         max(CASE WHEN "row" = 33 THEN value END) AS gov_spending
  FROM fi_rows
  WHERE entity_code NOT IN (SELECT entity_code FROM fi_rows WHERE status = 'non_numeric')
  GROUP BY entity_code, period
),
fiscal_accounts AS (
  SELECT entity_code, period, {rnd("gov_revenue", 2)} AS gov_revenue, {rnd("gov_revenue_hd", 2)} AS gov_revenue_hd,
         {rnd("gov_spending", 2)} AS gov_spending, {rnd("oil_revenue", 2)} AS oil_revenue,
         {rnd("gov_revenue_hd - gov_spending", 2)} AS fiscal_balance,
         CASE WHEN gov_revenue_hd <> 0 THEN {rnd("oil_revenue / gov_revenue_hd * 100", 2)} END AS oil_revenue_share
  FROM fi_wide WHERE {CUT}
)
"""

CONSUMER_PRICES_CTE = f"""
cpi_old_cells AS ({column_series_select(CPI_LONG)}),
cpi_old AS (
  SELECT entity_code, period, avg(value) AS old FROM cpi_old_cells WHERE status = 'ok' GROUP BY ALL
),
cpi_new AS (
  SELECT entity_code, period, max(value) AS new FROM row_series
  WHERE file = 'cpi_quarterly.xlsx' AND value IS NOT NULL GROUP BY ALL
),
cpi_link AS (
  SELECT o.entity_code, n.new / o.old AS coef FROM cpi_old o JOIN cpi_new n USING (entity_code, period)
  WHERE period = 2019 * 4 + 3 AND o.old <> 0
),
cpi_joined AS (
  SELECT o.entity_code, o.period, {rnd("o.old * l.coef", 4)} AS ipc_index
  FROM cpi_old o JOIN cpi_link l USING (entity_code) WHERE o.period BETWEEN 2008 * 4 AND 2019 * 4 + 3
  UNION ALL
  SELECT n.entity_code, n.period, n.new AS ipc_index
  FROM cpi_new n JOIN cpi_link l USING (entity_code) WHERE n.period BETWEEN 2020 * 4 AND 2024 * 4 + 3
),
cpi_pad AS (SELECT *, {pad("ipc_index")} FROM cpi_joined),
consumer_prices AS (
  SELECT entity_code, period, {rnd("ipc_index", 4)} AS ipc_index, {rnd(yoy("ipc_index"), 4)} AS inflation
  FROM cpi_pad
)
"""

_DOMESTIC_DOUBLES = [
    "ipc_index", "inflation", "delta_inflation", "gdp_current", "gdp_real", "gdp_growth", "deflator_yoy",
    "m2", "credit", "net_foreign_assets", "m2_growth", "credit_growth", "credit_m2_ratio", "fx_reserves",
    "log_fx_reserves", "dlog_fx_reserves", "fx_reserves_yoy", "fx_reserves_diff", "reserves_flag",
    "gov_revenue_hd", "gov_spending", "fiscal_balance", "oil_revenue", "oil_revenue_share",
]

DOMESTIC_CTE = (
    NATIONAL_ACCOUNTS_CTE
    + ","
    + MONETARY_CTE
    + ","
    + FX_RESERVES_CTE
    + ","
    + FISCAL_CTE
    + ","
    + CONSUMER_PRICES_CTE
    + f""",
dp_codes AS (
  SELECT entity_code FROM consumer_prices UNION SELECT entity_code FROM national_accounts
  UNION SELECT entity_code FROM monetary_survey UNION SELECT entity_code FROM fx_reserves
  UNION SELECT entity_code FROM fiscal_accounts
),
dp_spine AS (SELECT entity_code, unnest(range(2009 * 4, 2024 * 4 + 4)) AS period FROM dp_codes),
dp_joined AS (
  SELECT s.entity_code, s.period, c.ipc_index, c.inflation,
         n.gdp_current, n.gdp_real, n.gdp_growth, n.deflator_yoy,
         m.m2, m.credit, m.net_foreign_assets, m.m2_growth, m.credit_growth, m.credit_m2_ratio,
         f.fx_reserves, f.fx_reserves_yoy, f.fx_reserves_diff, f.reserves_flag,
         t.gov_revenue_hd, t.gov_spending, t.fiscal_balance, t.oil_revenue, t.oil_revenue_share
  FROM dp_spine s
  LEFT JOIN consumer_prices c USING (entity_code, period)
  LEFT JOIN national_accounts n USING (entity_code, period)
  LEFT JOIN monetary_survey m USING (entity_code, period)
  LEFT JOIN fx_reserves f USING (entity_code, period)
  LEFT JOIN fiscal_accounts t USING (entity_code, period)
),
dp_logs AS (SELECT *, CASE WHEN fx_reserves > 0 THEN ln(fx_reserves) END AS log_fx_reserves FROM dp_joined),
dp_derived AS (
  SELECT *, inflation - {prev("inflation")} AS delta_inflation,
         log_fx_reserves - {prev("log_fx_reserves")} AS dlog_fx_reserves,
         CAST(period = 2016 * 4 + 3 AS INTEGER) AS dummy_2016q4,
         CAST(period BETWEEN 2020 * 4 AND 2020 * 4 + 2 AS INTEGER) AS dummy_covid
  FROM dp_logs
),
domestic_panel AS (
  SELECT entity_code, period, {", ".join(f"{rnd(c, 4)} AS {c}" for c in _DOMESTIC_DOUBLES)},
         dummy_2016q4, dummy_covid
  FROM dp_derived
)
"""
)


def _select(dataset: str, columns: str) -> str:
    return f"SELECT entity_code, {LABEL} AS date, {columns} FROM {dataset}"


NATIONAL_ACCOUNTS_SQL = (
    "WITH " + ROW_SERIES_CTE + "," + NATIONAL_ACCOUNTS_CTE
    + _select("national_accounts", "gdp_current, gdp_real, gdp_growth, gdp_deflator, deflator_yoy")
)

MONETARY_SURVEY_SQL = (
    "WITH " + ROW_SERIES_CTE + "," + MONETARY_CTE
    + _select("monetary_survey", "m2, m2_growth, credit, credit_growth, net_foreign_assets, credit_m2_ratio")
)

CREDIT_M2_VIOLATIONS_SQL = (
    "WITH " + ROW_SERIES_CTE + "," + MONETARY_CTE + _select("ms_violations", "credit, m2, reason")
)

FX_RESERVES_SQL = (
    "WITH " + ROW_SERIES_CTE + "," + FX_RESERVES_CTE
    + _select("fx_reserves", "fx_reserves, fx_reserves_yoy, fx_reserves_diff, reserves_flag")
)

RESERVE_SHOCK_SUMMARY_SQL = (
    "WITH "
    + ROW_SERIES_CTE
    + ","
    + FX_RESERVES_CTE
    + """,
shocks AS (
  SELECT entity_code, count(*) AS n_rows, count_if(reserves_flag = 1.0) AS n_shocks,
         min(CASE WHEN reserves_flag = 1.0 THEN period END) AS first_p
  FROM fx_reserves GROUP BY entity_code
)
SELECT entity_code, n_rows, n_shocks, n_shocks / n_rows * 100.0 AS share_pct,
       CASE WHEN first_p IS NOT NULL THEN CAST(first_p // 4 AS VARCHAR) || '-Q' || CAST(first_p % 4 + 1 AS VARCHAR) END
         AS first_shock
FROM shocks
"""
)

POLICY_RATE_QUARTERLY_SQL = (
    "WITH " + ROW_SERIES_CTE + "," + POLICY_RATE_CTE + _select("policy_rate_quarterly", "policy_rate, delta_policy_rate")
)

FISCAL_ACCOUNTS_SQL = (
    "WITH " + ROW_SERIES_CTE + "," + FISCAL_CTE
    + _select(
        "fiscal_accounts",
        "gov_revenue, gov_revenue_hd, gov_spending, oil_revenue, fiscal_balance, oil_revenue_share",
    )
)

CONSUMER_PRICES_SQL = (
    "WITH " + ROW_SERIES_CTE + "," + CONSUMER_PRICES_CTE + _select("consumer_prices", "ipc_index, inflation")
)

DOMESTIC_PANEL_SQL = (
    "WITH " + ROW_SERIES_CTE + "," + DOMESTIC_CTE
    + _select("domestic_panel", ", ".join(_DOMESTIC_DOUBLES) + ", dummy_2016q4, dummy_covid")
)

# Zone inflation per zone and quarter, as a CTE over the current observations.
_ZONE_INFLATION_BODY = ZONE_INFLATION_COMPOSITE_SQL.split("WITH ", 1)[1].split(CURRENT_CTE, 1)[1]

REGIONAL_SERIES_SQL = (
    "WITH "
    + ROW_SERIES_CTE
    + ","
    + FX_RESERVES_CTE
    + ","
    + POLICY_RATE_CTE
    + ","
    + CURRENT_CTE
    + _ZONE_INFLATION_BODY.rsplit("SELECT g.zone_code", 1)[0]
    + f""",
zone_infl AS (
  SELECT g.zone_code, g.period, round_even(a.zi * 1e4, 0) / 1e4 + 0.0 AS zone_inflation
  FROM grid g LEFT JOIN agg a USING (zone_code, period)
),
rg AS (
  SELECT p.entity_code, p.period, p.policy_rate, p.delta_policy_rate, z.zone_inflation,
         {rnd("f.fx_reserves / 1000.0", 1)} AS reserves_scaled
  FROM policy_rate_quarterly p
  LEFT JOIN entities e ON e.entity_code = p.entity_code
  LEFT JOIN zone_infl z ON z.zone_code = e.zone_code AND z.period = p.period
  LEFT JOIN fx_reserves f ON f.entity_code = p.entity_code AND f.period = p.period
),
rg_logs AS (SELECT *, CASE WHEN reserves_scaled > 0 THEN ln(reserves_scaled) END AS lr FROM rg)
SELECT entity_code, {LABEL} AS date, {rnd("policy_rate", 4)} AS policy_rate,
       {rnd("delta_policy_rate", 4)} AS delta_policy_rate, {rnd("zone_inflation", 4)} AS zone_inflation,
       reserves_scaled, {rnd("lr", 4)} AS log_reserves_scaled,
       {rnd("lr - " + prev("lr"), 4)} AS dlog_reserves_scaled
FROM rg_logs
"""
)


QUARTER_END_VALUES_SQL = (
    "WITH "
    + CURRENT_CTE
    + f""",
ends AS (
  SELECT c.entity_id, c.series_code, c.obs_date, c.value, year(c.obs_date) * 4 + quarter(c.obs_date) - 1 AS period
  FROM cur c JOIN series_catalog s USING (series_code)
  WHERE s.frequency = 'M' AND month(c.obs_date) IN (3, 6, 9, 12)
)
SELECT entity_id, series_code, {LABEL} AS date, arg_max(value, obs_date) AS value, max(obs_date) AS obs_date
FROM ends GROUP BY entity_id, series_code, period
"""
)

CHECKPOINT_VALIDATION_SQL = (
    "WITH "
    + ROW_SERIES_CTE
    + ","
    + NATIONAL_ACCOUNTS_CTE
    + ","
    + POLICY_RATE_CTE
    + ","
    + CONSUMER_PRICES_CTE
    + ","
    + RESAMPLED_CTE
    + ","
    + EXTERNAL_CTE
    + f""",
actuals AS (
  SELECT e.entity_id, 'policy_rate' AS column_name, {LABEL} AS period_label, policy_rate AS actual
  FROM policy_rate_quarterly JOIN entities e USING (entity_code)
  UNION ALL
  SELECT e.entity_id, 'inflation', {LABEL}, inflation FROM consumer_prices JOIN entities e USING (entity_code)
  UNION ALL
  SELECT e.entity_id, 'gdp_growth', {LABEL}, gdp_growth FROM national_accounts JOIN entities e USING (entity_code)
  UNION ALL
  SELECT entity_id, 'fx_usd', {LABEL}, fx_usd FROM external_series
  UNION ALL
  SELECT entity_id, 'oil_price', {LABEL}, oil_price FROM external_series
),
scored AS (
  SELECT c.check_id, a.actual, c.tolerance,
    CASE WHEN c.mode = 'abs' THEN abs(a.actual - c.expected)
         WHEN c.mode = 'rel' AND c.expected <> 0 THEN abs(a.actual - c.expected) / abs(c.expected) * 100 END AS diff
  FROM checkpoints c JOIN actuals a USING (entity_id, column_name, period_label)
)
SELECT check_id, actual, diff,
       CASE WHEN actual IS NULL THEN 'NULL' WHEN diff <= tolerance THEN 'OK' ELSE 'KO' END AS status
FROM scored
"""
)

_PERSISTENCE_TARGETS = (
    "('delta_inflation', 0.3), ('gdp_growth', 0.6), ('m2_growth', 0.85), ('dlog_fx_reserves', 0.5), "
    "('fiscal_balance', 0.3)"
)

# Domestic panel measures in long form, non-null values only, with the
# previous non-null value of the same column.
_DOMESTIC_LONG = f""",
dp_long AS (
  SELECT entity_code, period, column_name, v FROM (
    UNPIVOT domestic_panel ON {", ".join(c for c in _DOMESTIC_DOUBLES if c != "reserves_flag")}
    INTO NAME column_name VALUE v
  ) WHERE v IS NOT NULL
),
dp_pairs AS (
  SELECT *, lag(v) OVER (PARTITION BY entity_code, column_name ORDER BY period) AS vlag FROM dp_long
),
dp_sums AS (
  SELECT entity_code, column_name, CAST(count(*) AS INTEGER) AS n, regr_count(v - vlag, vlag) AS m,
         regr_sxx(v - vlag, vlag) AS sxx, regr_sxy(v - vlag, vlag) AS sxy, regr_syy(v - vlag, vlag) AS syy,
         regr_sxx(v, vlag) AS axx, regr_syy(v, vlag) AS ayy, regr_sxy(v, vlag) AS axy
  FROM dp_pairs GROUP BY entity_code, column_name
)
"""

DOMESTIC_STATIONARITY_SQL = (
    "WITH "
    + ROW_SERIES_CTE
    + ","
    + DOMESTIC_CTE
    + _DOMESTIC_LONG
    + f""",
codes AS (SELECT DISTINCT entity_code FROM domestic_panel),
measures AS (SELECT unnest([{", ".join(repr(c) for c in _DOMESTIC_DOUBLES if c != "reserves_flag")}]) AS column_name),
st AS (
  SELECT c.entity_code, m.column_name, coalesce(s.n, 0) AS n_obs,
    CASE WHEN s.m >= 3 AND s.sxx > 0 AND (s.syy - s.sxy * s.sxy / s.sxx) / s.m / s.sxx > 0
         THEN (s.sxy / s.sxx) / sqrt((s.syy - s.sxy * s.sxy / s.sxx) / s.m / s.sxx) END AS stat
  FROM codes c CROSS JOIN measures m
  LEFT JOIN dp_sums s ON s.entity_code = c.entity_code AND s.column_name = m.column_name
)
SELECT entity_code, column_name, n_obs, stat,
  CASE WHEN stat < -3.51 THEN 'I(0) ***' WHEN stat < -2.90 THEN 'I(0) **' WHEN stat IS NOT NULL THEN 'I(1)?' END
    AS verdict
FROM st
"""
)

DOMESTIC_PERSISTENCE_CHECK_SQL = (
    "WITH "
    + ROW_SERIES_CTE
    + ","
    + DOMESTIC_CTE
    + _DOMESTIC_LONG
    + f""",
targets AS (SELECT * FROM (VALUES {_PERSISTENCE_TARGETS}) t(column_name, target)),
codes AS (SELECT DISTINCT entity_code FROM domestic_panel),
ac AS (
  SELECT entity_code, column_name, n,
         CASE WHEN n >= 3 AND axx > 0 AND ayy > 0 THEN axy / sqrt(axx * ayy) END AS r
  FROM dp_sums
)
SELECT c.entity_code, t.column_name, coalesce(a.n, 0) AS n_obs, a.r, t.target,
       abs(a.r) <= t.target + 0.2 AS passes
FROM codes c CROSS JOIN targets t LEFT JOIN ac a ON a.entity_code = c.entity_code AND a.column_name = t.column_name
"""
)


def _rejected_cells(file: str) -> str:
    return (
        "WITH "
        + ROW_SERIES_CTE
        + f"""SELECT entity_code, file, "row", col, {LABEL} AS date, text, status FROM row_series
WHERE file = '{file}' AND status = 'non_numeric'"""
    )


MONETARY_REJECTED_CELLS_SQL = _rejected_cells("monetary_survey.xlsx")
FISCAL_REJECTED_CELLS_SQL = _rejected_cells("fiscal_table.xlsx")

CONSUMER_PRICES_MISSING_LINK_SQL = (
    "WITH "
    + ROW_SERIES_CTE
    + ","
    + CONSUMER_PRICES_CTE
    + """
SELECT entity_code, 'no old and new index at 2019-Q4' AS reason FROM (
  SELECT entity_code FROM cpi_old UNION SELECT entity_code FROM cpi_new
) WHERE entity_code NOT IN (SELECT entity_code FROM cpi_link)
"""
)
