"""Reference SQL (DuckDB dialect) for the derived quarterly panels.

Built on the series panel of ``observations_sql.PANEL_CTE``: each series on
every quarter of its own first..last range.
"""

from __future__ import annotations

from macropanel.plans.observations_sql import LABEL, PANEL_CTE, RESAMPLED_CTE

SERIES_WINDOW = "PARTITION BY entity_id, series_code ORDER BY period"

# Padded and unpadded year-on-year growth per spine row.
GROWTH_CTE = (
    PANEL_CTE
    + f""",
padded AS (
  SELECT *, last_value(value IGNORE NULLS) OVER (
    {SERIES_WINDOW} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS px
  FROM panel
),
growth AS (
  SELECT entity_id, series_code, period, value,
    CASE WHEN lag(px, 4) OVER w = 0 THEN NULL ELSE (px / lag(px, 4) OVER w - 1) * 100 END AS growth,
    CASE WHEN lag(value, 4) OVER w = 0 THEN NULL ELSE (value / lag(value, 4) OVER w - 1) * 100 END
      AS growth_unpadded
  FROM padded WINDOW w AS ({SERIES_WINDOW})
)
"""
)

YOY_GROWTH_PANEL_SQL = (
    "WITH " + GROWTH_CTE + f"SELECT entity_id, series_code, {LABEL} AS date, value, growth, growth_unpadded FROM growth"
)

DIFFERENCE_PANEL_SQL = (
    "WITH "
    + PANEL_CTE
    + f"""
SELECT entity_id, series_code, {LABEL} AS date, value,
       value - lag(value, 1) OVER w AS diff_1, value - lag(value, 4) OVER w AS diff_4
FROM panel WINDOW w AS ({SERIES_WINDOW})
"""
)

LOG_DIFFERENCE_PANEL_SQL = (
    "WITH "
    + PANEL_CTE
    + f""",
logs AS (SELECT *, CASE WHEN value > 0 THEN ln(value) END AS log_value FROM panel)
SELECT entity_id, series_code, {LABEL} AS date, value, log_value,
       log_value - lag(log_value, 1) OVER ({SERIES_WINDOW}) AS dlog
FROM logs
"""
)

INTERPOLATE_QUARTERLY_GAPS_SQL = (
    "WITH "
    + PANEL_CTE
    + f""",
numbered AS (SELECT *, row_number() OVER ({SERIES_WINDOW}) AS i FROM panel),
known AS (
  SELECT *,
    last_value(CASE WHEN value IS NOT NULL THEN i END IGNORE NULLS) OVER before AS i0,
    last_value(value IGNORE NULLS) OVER before AS v0,
    first_value(CASE WHEN value IS NOT NULL THEN i END IGNORE NULLS) OVER after AS i1,
    first_value(value IGNORE NULLS) OVER after AS v1
  FROM numbered
  WINDOW before AS ({SERIES_WINDOW} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
         after AS ({SERIES_WINDOW} ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
),
filled AS (
  SELECT *, CASE
      WHEN value IS NOT NULL THEN value
      WHEN v0 IS NOT NULL AND v1 IS NOT NULL THEN v0 + (v1 - v0) / (i1 - i0) * (i - i0)
      ELSE coalesce(v0, v1) END AS filled
  FROM known
)
SELECT entity_id, series_code, {LABEL} AS date, value, filled,
       (value IS NULL AND filled IS NOT NULL) AS imputed
FROM filled
"""
)

STANDARDIZE_PANEL_SQL = (
    "WITH "
    + PANEL_CTE
    + f""",
moments AS (
  SELECT *, count(value) OVER s AS n, avg(value) OVER s AS m, stddev_samp(value) OVER s AS sd
  FROM panel WINDOW s AS (PARTITION BY entity_id, series_code)
)
SELECT entity_id, series_code, {LABEL} AS date, value,
       CASE WHEN n >= 2 AND sd <> 0 THEN round_even((value - m) / sd * 1e6, 0) / 1e6 + 0.0 END AS z
FROM moments
"""
)

SHOCK_FLAGS_SQL = (
    "WITH "
    + GROWTH_CTE
    + f"""
SELECT entity_id, series_code, {LABEL} AS date, growth,
       CASE WHEN abs(growth) > 30 THEN 1.0 ELSE 0.0 END AS shock
FROM growth
"""
)

EXCEEDANCE_SHARE_SQL = (
    "WITH "
    + GROWTH_CTE
    + """
SELECT entity_id, series_code, count(*) AS n_rows, count_if(growth > 0) AS n_above,
       count_if(growth > 0) / count(*) * 100.0 AS share_pct
FROM growth GROUP BY entity_id, series_code
"""
)

MISSING_QUARTERS_SQL = (
    "WITH " + PANEL_CTE + f"SELECT entity_id, series_code, {LABEL} AS date FROM panel WHERE n_obs IS NULL"
)

SUMMARY_CTE = """
summary AS (
  SELECT entity_id, series_code, count(*) AS n_rows, count(*) - count(value) AS n_null,
         avg(value) AS mean, CASE WHEN count(value) >= 2 THEN stddev_samp(value) END AS sd,
         min(value) AS min, max(value) AS max
  FROM panel GROUP BY entity_id, series_code
)
"""

# Dickey-Fuller statistic and lag-one autocorrelation over the non-null values.
SCREEN_CTE = f"""
nonnull AS (
  SELECT entity_id, series_code, period, value AS y,
         lag(value) OVER ({SERIES_WINDOW}) AS ylag
  FROM panel WHERE value IS NOT NULL
),
sums AS (
  SELECT entity_id, series_code, CAST(count(*) AS INTEGER) AS n,
         regr_count(y - ylag, ylag) AS m,
         regr_sxx(y - ylag, ylag) AS sxx, regr_sxy(y - ylag, ylag) AS sxy, regr_syy(y - ylag, ylag) AS syy,
         regr_sxx(y, ylag) AS axx, regr_syy(y, ylag) AS ayy, regr_sxy(y, ylag) AS axy
  FROM nonnull GROUP BY entity_id, series_code
),
df AS (
  SELECT entity_id, series_code, n AS n_obs,
    CASE WHEN m >= 3 AND sxx > 0 AND (syy - sxy * sxy / sxx) / m / sxx > 0
         THEN (sxy / sxx) / sqrt((syy - sxy * sxy / sxx) / m / sxx) END AS stat
  FROM sums
),
dfv AS (
  SELECT *, CASE WHEN stat < -3.51 THEN 'I(0) ***' WHEN stat < -2.90 THEN 'I(0) **'
                 WHEN stat IS NOT NULL THEN 'I(1)?' END AS verdict
  FROM df
),
ac AS (
  SELECT entity_id, series_code, n AS n_obs,
    CASE WHEN n >= 5 AND axx > 0 AND ayy > 0 THEN axy / sqrt(axx * ayy) END AS r
  FROM sums
),
acf AS (SELECT *, abs(r) > 0.85 AS flagged FROM ac)
"""

SERIES_SUMMARY_SQL = "WITH " + PANEL_CTE + "," + SUMMARY_CTE + "SELECT * FROM summary"

DICKEY_FULLER_SCREEN_SQL = (
    "WITH " + PANEL_CTE + "," + SCREEN_CTE + "SELECT entity_id, series_code, n_obs, stat, verdict FROM dfv"
)

AUTOCORRELATION_SCREEN_SQL = (
    "WITH " + PANEL_CTE + "," + SCREEN_CTE + "SELECT entity_id, series_code, n_obs, r, flagged FROM acf"
)

SERIES_DIAGNOSTICS_REPORT_SQL = (
    "WITH "
    + PANEL_CTE
    + ","
    + SUMMARY_CTE
    + ","
    + SCREEN_CTE
    + """
SELECT s.entity_id, s.series_code, s.n_rows, s.n_null, s.mean, s.sd, d.stat, d.verdict, a.r, a.flagged
FROM summary s
LEFT JOIN dfv d USING (entity_id, series_code)
LEFT JOIN acf a USING (entity_id, series_code)
"""
)

INFLATION_GAP_PANEL_SQL = (
    "WITH "
    + GROWTH_CTE
    + f""",
infl AS (
  SELECT entity_id, period, round_even(growth * 1e4, 0) / 1e4 + 0.0 AS inflation
  FROM growth WHERE series_code = 'CPI_ALL'
),
gap AS (SELECT *, round_even((inflation - 3.0) * 1e4, 0) / 1e4 + 0.0 AS inflation_gap FROM infl)
SELECT entity_id, {LABEL} AS date, inflation, inflation_gap, inflation_gap > 0 AS above_target FROM gap
"""
)

# Wide panel in long form: every (entity, quarter) row times every catalog column.
WIDE_LONG_CTE = (
    RESAMPLED_CTE
    + """,
columns_ AS (
  SELECT series_code, column_name, frequency, divisor FROM series_catalog
  WHERE frequency IN ('D', 'M', 'Q') AND method IN ('mean', 'last', 'natif')
),
rows_ AS (SELECT DISTINCT entity_id, period FROM res),
long AS (
  SELECT w.entity_id, w.period, c.column_name, c.frequency, r.value / c.divisor AS v
  FROM rows_ w CROSS JOIN columns_ c
  LEFT JOIN res r ON r.entity_id = w.entity_id AND r.period = w.period AND r.series_code = c.series_code
)
"""
)

WIDE_QUARTERLY_PANEL_SQL = (
    "WITH "
    + WIDE_LONG_CTE
    + f""",
labelled AS (SELECT entity_id, {LABEL} AS date, column_name, v FROM long)
PIVOT labelled ON column_name USING max(v) GROUP BY entity_id, date
"""
)

COLUMN_COVERAGE_SQL = (
    "WITH "
    + WIDE_LONG_CTE
    + """,
cov AS (SELECT column_name, count(*) AS n_rows, count(v) AS n_filled FROM long GROUP BY column_name),
pct AS (SELECT *, round_even(n_filled * 100.0 / n_rows * 10, 0) / 10 + 0.0 AS pct_filled FROM cov)
SELECT column_name, n_rows, n_filled, pct_filled, pct_filled < 90 AS low FROM pct
"""
)

GROUP_COVERAGE_SQL = (
    "WITH "
    + WIDE_LONG_CTE
    + """,
n_rows AS (SELECT count(*) AS n FROM rows_),
groups AS (SELECT * FROM (VALUES ('D'), ('M'), ('Q'), ('A')) t(frequency)),
per AS (
  SELECT g.frequency,
         CAST((SELECT count(*) FROM columns_ c WHERE c.frequency = g.frequency) AS INTEGER) AS n_columns,
         (SELECT count(v) FROM long l WHERE l.frequency = g.frequency) AS filled
  FROM groups g
),
shares AS (
  SELECT frequency, n_columns,
         CASE WHEN n_columns > 0
              THEN round_even(filled * 100.0 / ((SELECT n FROM n_rows) * n_columns) * 10, 0) / 10 + 0.0 END AS share
  FROM per
)
SELECT frequency, n_columns, share,
  CASE WHEN share IS NULL THEN 'ABSENT' WHEN share >= 90 THEN 'OK' WHEN share >= 50 THEN 'PARTIEL'
       ELSE 'INCOMPLET' END AS status
FROM shares
"""
)

NULL_PERIODS_SQL = (
    "WITH "
    + WIDE_LONG_CTE
    + f""",
nulls AS (
  SELECT entity_id, column_name, count(*) AS n_null,
         list({LABEL} ORDER BY period)[1:4] AS firsts
  FROM long WHERE v IS NULL GROUP BY entity_id, column_name
)
SELECT entity_id, column_name, n_null, array_to_string(firsts, ', ') AS first_nulls,
       n_null - len(firsts) AS more
FROM nulls
"""
)

ZONE_COMPOSITE_ALL_SERIES_SQL = (
    "WITH "
    + RESAMPLED_CTE
    + f""",
members AS (SELECT DISTINCT * FROM zone_members WHERE weight IS NOT NULL),
vals AS (
  SELECT m.zone_code, r.series_code, r.period, m.weight, r.value / c.divisor AS x
  FROM members m
  JOIN res r ON r.entity_id = m.entity_id
  JOIN series_catalog c ON c.series_code = r.series_code
)
SELECT zone_code, series_code, {LABEL} AS date, sum(weight * x) / sum(weight) AS value,
       CAST(count(*) AS INTEGER) AS members_used
FROM vals GROUP BY zone_code, series_code, period
"""
)
