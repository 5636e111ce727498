"""Reference SQL (DuckDB dialect) for the observation jobs.

Each constant states in plain SQL what one job returns, over views named after
the input tables.  The tests run them next to the Spark plans and compare the
rows.  Shared steps are written once as CTE fragments and spliced in.
"""

from __future__ import annotations

# Quarter label 'YYYY-Qn' of an integer period year*4 + quarter - 1.
LABEL = "(CAST(period // 4 AS VARCHAR) || '-Q' || CAST(period % 4 + 1 AS VARCHAR))"

# Valid rows (copies counted once) and the winning delivery per key.
CURRENT_CTE = """
raw AS (SELECT DISTINCT * FROM observations),
valid AS (
  SELECT * FROM raw
  WHERE value IS NOT NULL AND NOT isnan(value)
    AND series_code IN (SELECT series_code FROM series_catalog WHERE frequency IN ('D', 'M', 'Q'))
    AND entity_id IN (SELECT entity_id FROM entities)
    AND obs_date BETWEEN DATE '2005-01-01' AND DATE '2024-12-31'
),
ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY entity_id, series_code, obs_date ORDER BY loaded_at DESC, obs_id DESC) AS rn
  FROM valid
),
cur AS (SELECT entity_id, series_code, obs_date, value, loaded_at, obs_id FROM ranked WHERE rn = 1)
"""

# Mean of a quarter's values, added up in date order.
MEAN_BY_DATE = "sum(value ORDER BY obs_date) / count(value)"

# Quarterly value of each series by its catalog rule.
RESAMPLED_CTE = (
    CURRENT_CTE
    + f""",
rules AS (
  SELECT series_code, method FROM series_catalog
  WHERE frequency IN ('D', 'M', 'Q') AND method IN ('mean', 'last', 'natif')
),
qobs AS (
  SELECT c.entity_id, c.series_code, year(c.obs_date) * 4 + quarter(c.obs_date) - 1 AS period,
         c.obs_date, c.value, r.method
  FROM cur c JOIN rules r USING (series_code)
),
res AS (
  SELECT entity_id, series_code, period,
         CASE WHEN any_value(method) = 'mean' THEN {MEAN_BY_DATE} ELSE arg_max(value, obs_date) END AS value,
         CAST(count(*) AS INTEGER) AS n_obs
  FROM qobs GROUP BY entity_id, series_code, period
)
"""
)

# Each series on every quarter of its own first..last range.
PANEL_CTE = (
    RESAMPLED_CTE
    + """,
bounds AS (SELECT entity_id, series_code, min(period) AS lo, max(period) AS hi FROM res GROUP BY ALL),
spine AS (SELECT entity_id, series_code, unnest(range(lo, hi + 1)) AS period FROM bounds),
panel AS (
  SELECT s.entity_id, s.series_code, s.period, r.value, r.n_obs
  FROM spine s LEFT JOIN res r USING (entity_id, series_code, period)
)
"""
)

INGEST_OBSERVATIONS_SQL = (
    "WITH "
    + CURRENT_CTE
    + """,
ids AS (
  SELECT entity_id, series_code, obs_date, count(DISTINCT obs_id) AS n_ids FROM valid GROUP BY ALL
)
SELECT c.entity_id, c.series_code, c.obs_date, c.value, c.loaded_at, c.obs_id,
       CAST(i.n_ids - 1 AS INTEGER) AS revisions
FROM cur c JOIN ids i USING (entity_id, series_code, obs_date)
"""
)

CURRENT_OBSERVATIONS_SQL = (
    "WITH " + CURRENT_CTE + "SELECT entity_id, series_code, obs_date, value, loaded_at, obs_id FROM cur"
)

QUARANTINE_OBSERVATIONS_SQL = """
SELECT obs_id, entity_id, series_code, obs_date, reason FROM (
  SELECT o.*,
    CASE
      WHEN value IS NULL THEN 'null_value'
      WHEN isnan(value) THEN 'nan_value'
      WHEN series_code NOT IN (SELECT series_code FROM series_catalog WHERE frequency IN ('D', 'M', 'Q'))
        THEN 'unknown_series'
      WHEN entity_id NOT IN (SELECT entity_id FROM entities) THEN 'unknown_entity'
      WHEN obs_date NOT BETWEEN DATE '2005-01-01' AND DATE '2024-12-31' THEN 'out_of_span'
    END AS reason
  FROM observations o
) WHERE reason IS NOT NULL
"""

RESAMPLE_BY_CATALOG_SQL = (
    "WITH "
    + RESAMPLED_CTE
    + f"SELECT entity_id, series_code, {LABEL} AS date, value, n_obs FROM res"
)
