"""Reference SQL (DuckDB dialect) for the annual indicator replies and the
trade dataset spread from them."""

from __future__ import annotations

LABEL = "(CAST(period // 4 AS VARCHAR) || '-Q' || CAST(period % 4 + 1 AS VARCHAR))"

# Entries of well-formed replies: [metadata, [entry, ...]].
ENTRIES_CTE = """
wellformed AS (
  SELECT response_id, entity_id, indicator_code, fetched_at, body FROM annual_responses
  WHERE json_valid(body) AND json_type(body) = 'ARRAY' AND json_array_length(body) >= 2
    AND json_type(body, '$[1]') = 'ARRAY'
),
entries AS (
  SELECT response_id, entity_id, indicator_code, fetched_at, e.pos, e.entry FROM wellformed,
  LATERAL (
    SELECT generate_subscripts(CAST(json_extract(body, '$[1]') AS JSON[]), 1) AS pos,
           unnest(CAST(json_extract(body, '$[1]') AS JSON[])) AS entry
  ) e
),
typed AS (
  SELECT response_id, entity_id, indicator_code, fetched_at, pos,
         CASE WHEN regexp_matches(trim(json_extract_string(entry, '$.date')), '^-?\\d{1,9}$')
              THEN CAST(trim(json_extract_string(entry, '$.date')) AS INTEGER) END AS year,
         CASE WHEN json_type(entry, '$.value') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
              THEN CAST(json_extract(entry, '$.value') AS DOUBLE) END AS value
  FROM entries
),
usable AS (SELECT * FROM typed WHERE value IS NOT NULL),
chosen AS (
  SELECT entity_id, indicator_code, arg_max(response_id, (fetched_at, response_id)) AS response_id
  FROM (SELECT DISTINCT response_id, entity_id, indicator_code, fetched_at FROM usable)
  GROUP BY entity_id, indicator_code
),
flat AS (
  SELECT entity_id, indicator_code, year, value, response_id FROM (
    SELECT u.*, row_number() OVER (PARTITION BY u.entity_id, u.indicator_code, u.year ORDER BY u.pos DESC) AS rn
    FROM usable u JOIN chosen c USING (entity_id, indicator_code, response_id)
    WHERE u.year IS NOT NULL
  ) WHERE rn = 1
)
"""

FLATTEN_ANNUAL_RESPONSES_SQL = "WITH " + ENTRIES_CTE + "SELECT * FROM flat"

ANNUAL_SOURCE_STATUS_SQL = (
    "WITH "
    + ENTRIES_CTE
    + """,
pairs AS (
  SELECT e.entity_id, c.series_code AS indicator_code FROM entities e
  CROSS JOIN series_catalog c WHERE c.frequency = 'A'
),
got AS (
  SELECT entity_id, indicator_code, CAST(count(*) AS INTEGER) AS n, min(year) AS lo, max(year) AS hi
  FROM flat GROUP BY ALL
),
arrived AS (SELECT DISTINCT entity_id, indicator_code FROM annual_responses)
SELECT p.entity_id, p.indicator_code, CASE WHEN g.n > 0 THEN 'OK' ELSE 'SKIP' END AS status,
       CASE WHEN g.n > 0 THEN NULL WHEN a.entity_id IS NULL THEN 'no_response' ELSE 'unusable' END AS reason,
       coalesce(g.n, 0) AS n_years, g.lo AS first_year, g.hi AS last_year
FROM pairs p
LEFT JOIN got g USING (entity_id, indicator_code)
LEFT JOIN arrived a USING (entity_id, indicator_code)
"""
)


def _r4(expr: str) -> str:
    return f"(round_even(({expr}) * 1e4, 0) / 1e4 + 0.0)"


def _linear(name: str) -> str:
    """Q4 anchors inside 2008..2024, interpolated by quarter, flat edges."""
    w = "PARTITION BY entity_id ORDER BY period"
    return f"""
{name}_known AS (
  SELECT entity_id, period,
    last_value(CASE WHEN a IS NOT NULL THEN period END IGNORE NULLS) OVER before AS i0,
    last_value(a IGNORE NULLS) OVER before AS v0,
    first_value(CASE WHEN a IS NOT NULL THEN period END IGNORE NULLS) OVER after AS i1,
    first_value(a IGNORE NULLS) OVER after AS v1, a
  FROM (SELECT entity_id, period, CASE WHEN period % 4 = 3 THEN {name}_annual END AS a FROM yearly_grid)
  WINDOW before AS ({w} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
         after AS ({w} ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
),
{name}_filled AS (
  SELECT entity_id, period, CASE
      WHEN a IS NOT NULL THEN a
      WHEN v0 IS NOT NULL AND v1 IS NOT NULL THEN v0 + (v1 - v0) / (i1 - i0) * (period - i0)
      ELSE coalesce(v0, v1) END AS {name}
  FROM {name}_known
)"""


TRADE_INDICATORS_SQL = (
    "WITH "
    + ENTRIES_CTE
    + f""",
yearly AS (
  SELECT entity_id, year,
    max(CASE WHEN indicator_code = 'CA_PCT_GDP' THEN value END) AS current_account_pct_gdp_annual,
    max(CASE WHEN indicator_code = 'TRADE_OPENNESS' THEN value END) AS trade_openness_annual,
    max(CASE WHEN indicator_code = 'EXPORTS_USD' THEN value END) AS exports_annual,
    max(CASE WHEN indicator_code = 'IMPORTS_USD' THEN value END) AS imports_annual
  FROM flat GROUP BY entity_id, year
),
grid AS (SELECT DISTINCT entity_id, unnest(range(2008 * 4, 2024 * 4 + 4)) AS period FROM flat),
yearly_grid AS (
  SELECT g.entity_id, g.period, y.* EXCLUDE (entity_id, year)
  FROM grid g LEFT JOIN yearly y ON y.entity_id = g.entity_id AND y.year = g.period // 4
),
{_linear("current_account_pct_gdp")},
{_linear("trade_openness")},
combined AS (
  SELECT y.entity_id, y.period, c.current_account_pct_gdp, t.trade_openness,
         y.exports_annual / 4.0 AS exports_usd, y.imports_annual / 4.0 AS imports_usd,
         y.current_account_pct_gdp_annual, y.trade_openness_annual
  FROM yearly_grid y
  JOIN current_account_pct_gdp_filled c USING (entity_id, period)
  JOIN trade_openness_filled t USING (entity_id, period)
)
SELECT entity_id, {LABEL} AS date, {_r4("current_account_pct_gdp")} AS current_account_pct_gdp,
  {_r4("current_account_pct_gdp - lag(current_account_pct_gdp, 4) OVER (PARTITION BY entity_id ORDER BY period)")}
    AS delta_current_account,
  {_r4("trade_openness")} AS trade_openness, {_r4("exports_usd")} AS exports_usd, {_r4("imports_usd")} AS imports_usd,
  {_r4("CASE WHEN exports_usd IS NOT NULL THEN ln(greatest(exports_usd, 1e6)) END")} AS log_exports,
  {_r4("current_account_pct_gdp_annual")} AS current_account_pct_gdp_annual,
  {_r4("trade_openness_annual")} AS trade_openness_annual
FROM combined
"""
)
