"""Reference SQL (DuckDB dialect) for the feed delivery reports."""

from __future__ import annotations

from macropanel.plans.observations_sql import CURRENT_CTE

FEED_SOURCE_STATUS_SQL = """
WITH clean AS (
  SELECT *, row_number() OVER (
    PARTITION BY entity_id, series_code, obs_date ORDER BY loaded_at DESC, obs_id DESC) AS rn
  FROM observations WHERE value IS NOT NULL AND NOT isnan(value)
),
got AS (
  SELECT entity_id, series_code, count(*) AS n_obs, min(obs_date) AS first_date, max(obs_date) AS last_date
  FROM clean WHERE rn = 1 GROUP BY ALL
),
pairs AS (
  SELECT e.entity_id, c.series_code FROM entities e
  CROSS JOIN series_catalog c WHERE c.frequency IN ('D', 'M', 'Q')
)
SELECT p.entity_id, p.series_code, CASE WHEN g.n_obs IS NULL THEN 'SKIP' ELSE 'OK' END AS status,
       coalesce(g.n_obs, 0) AS n_obs, g.first_date, g.last_date
FROM pairs p LEFT JOIN got g USING (entity_id, series_code)
"""

REVISION_REPORT_SQL = """
WITH valid AS (SELECT DISTINCT * FROM observations WHERE value IS NOT NULL AND NOT isnan(value)),
keyed AS (
  SELECT entity_id, series_code, obs_date,
         arg_min(value, (loaded_at, obs_id)) AS first_v,
         arg_max(value, (loaded_at, obs_id)) AS final_v,
         count(DISTINCT obs_id) AS n_ids
  FROM valid GROUP BY entity_id, series_code, obs_date
)
SELECT entity_id, series_code, count(*) AS n_keys, count_if(n_ids >= 2) AS n_revised,
       avg(CASE WHEN n_ids >= 2 AND first_v <> 0 THEN abs(final_v - first_v) / abs(first_v) * 100 END)
         AS mean_abs_rev_pct
FROM keyed GROUP BY entity_id, series_code
"""

LATE_OBSERVATIONS_SQL = """
WITH rows_ AS (SELECT DISTINCT * FROM observations),
lags AS (SELECT provider, series_code, date_diff('day', obs_date, CAST(loaded_at AS DATE)) AS lag_days FROM rows_)
SELECT provider, series_code, count(*) AS n_rows, count_if(lag_days > 90) AS n_late,
       CAST(max(lag_days) AS INTEGER) AS max_lag_days
FROM lags GROUP BY provider, series_code
"""

DUPLICATE_DELIVERIES_SQL = """
WITH totals AS (SELECT provider, count(*) AS n_rows FROM observations GROUP BY provider),
distincts AS (SELECT provider, count(*) AS n_distinct FROM (SELECT DISTINCT * FROM observations) GROUP BY provider),
ids AS (
  SELECT provider, count(*) AS n_repeated_ids FROM (
    SELECT provider, obs_id FROM observations GROUP BY provider, obs_id HAVING count(*) > 1
  ) GROUP BY provider
)
SELECT t.provider, t.n_rows, d.n_distinct, t.n_rows - d.n_distinct AS n_repeats,
       coalesce(i.n_repeated_ids, 0) AS n_repeated_ids
FROM totals t JOIN distincts d USING (provider) LEFT JOIN ids i USING (provider)
"""

# Exact distinct counts; the job may approximate them within 5%.
DISTINCT_ENTITIES_SQL = (
    "WITH "
    + CURRENT_CTE
    + """
SELECT series_code, CAST(year(obs_date) AS INTEGER) AS year, count(DISTINCT entity_id) AS entities
FROM cur GROUP BY series_code, year(obs_date)
"""
)

# Exact counts and sorted values per series, for checking approximate quantiles.
SERIES_VALUE_LISTS_SQL = (
    "WITH " + CURRENT_CTE + "SELECT series_code, count(*) AS n, list(value ORDER BY value) AS vals FROM cur GROUP BY ALL"
)

OVERDUE_SERIES_SQL = (
    "WITH "
    + CURRENT_CTE
    + """,
loads AS (SELECT entity_id, series_code, loaded_at, max(obs_date) AS obs_date FROM valid GROUP BY ALL),
news AS (
  SELECT * FROM loads QUALIFY obs_date > coalesce(max(obs_date) OVER (
    PARTITION BY entity_id, series_code ORDER BY loaded_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), DATE '0001-01-01')
),
due AS (
  SELECT n.*, n.loaded_at + to_days(CASE c.frequency WHEN 'D' THEN 7 WHEN 'M' THEN 70 ELSE 160 END) AS due_at,
         lead(n.loaded_at) OVER (PARTITION BY entity_id, series_code ORDER BY n.loaded_at) AS next_at
  FROM news n JOIN series_catalog c USING (series_code)
)
SELECT entity_id, series_code, loaded_at AS last_loaded_at, obs_date AS last_obs_date, due_at
FROM due WHERE due_at < (SELECT max(loaded_at) FROM valid) AND (next_at IS NULL OR next_at > due_at)
"""
)
