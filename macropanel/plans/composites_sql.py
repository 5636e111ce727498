"""Reference SQL (DuckDB dialect) for zone composites and the market dataset."""

from __future__ import annotations

from macropanel.plans.observations_sql import CURRENT_CTE, LABEL, RESAMPLED_CTE

ZONE_WEIGHT_AUDIT_SQL = """
WITH d AS (SELECT DISTINCT * FROM zone_members),
rows_ AS (SELECT zone_code, count(*) AS n FROM zone_members GROUP BY zone_code),
drows AS (SELECT zone_code, count(*) AS n FROM d GROUP BY zone_code),
per AS (
  SELECT zone_code, count(DISTINCT member_id) AS n_members,
         count(DISTINCT CASE WHEN weight IS NULL THEN member_id END) AS n_null_weight,
         sum(weight) AS weight_sum
  FROM d GROUP BY zone_code
)
SELECT p.zone_code, p.n_members, p.n_null_weight, p.weight_sum, r.n - x.n AS n_repeated_rows,
       abs(p.weight_sum - 1) <= 0.001 AS sums_to_one
FROM per p JOIN rows_ r USING (zone_code) JOIN drows x USING (zone_code)
"""

ZONE_INFLATION_COMPOSITE_SQL = (
    "WITH "
    + CURRENT_CTE
    + f""",
members AS (SELECT DISTINCT * FROM zone_members WHERE weight IS NOT NULL),
cpi AS (SELECT entity_id, obs_date, value FROM cur WHERE series_code = 'CPI_ALL'),
member_x AS (
  SELECT e.entity_id, year(e.obs_date) * 4 + quarter(e.obs_date) - 1 AS period,
         CASE WHEN p.value <> 0 THEN (e.value / p.value - 1) * 100 END AS x
  FROM cpi e JOIN cpi p ON p.entity_id = e.entity_id AND p.obs_date = e.obs_date - INTERVAL 12 MONTH
  WHERE day(e.obs_date) = 1 AND month(e.obs_date) IN (3, 6, 9, 12)
),
grid AS (
  SELECT z.zone_code, unnest(range(2006 * 4, 2024 * 4 + 4)) AS period
  FROM (SELECT DISTINCT zone_code FROM members) z
),
agg AS (
  SELECT m.zone_code, x.period, sum(m.weight * x.x) / sum(m.weight) AS zi, count(*) AS used
  FROM member_x x JOIN members m USING (entity_id) WHERE x.x IS NOT NULL GROUP BY ALL
)
SELECT g.zone_code, {LABEL} AS date, round_even(a.zi * 1e4, 0) / 1e4 + 0.0 AS zone_inflation,
       CAST(coalesce(a.used, 0) AS INTEGER) AS members_used
FROM grid g LEFT JOIN agg a USING (zone_code, period)
"""
)

CHAINED_ZONE_PRICES_SQL = (
    "WITH "
    + CURRENT_CTE
    + """,
price AS (
  SELECT entity_id, date_trunc('month', obs_date)::DATE AS month, max_by(value, obs_date) AS price
  FROM cur WHERE series_code = 'CPI_ALL' AND value > 0 GROUP BY ALL
),
member AS (
  SELECT p.entity_id, p.month, p.price, m.zone_code, m.weight
  FROM price p JOIN zone_members m ON m.entity_id = p.entity_id AND m.valid_from <= p.month AND m.weight > 0 AND NOT isnan(m.weight)
  QUALIFY row_number() OVER (PARTITION BY m.zone_code, p.entity_id, p.month ORDER BY m.valid_from DESC, m.member_id DESC) = 1
),
link AS (
  SELECT a.zone_code, a.month, sum(a.weight * a.price / b.price) / sum(CASE WHEN b.price IS NOT NULL THEN a.weight END) AS link,
         CAST(count(b.price) AS INTEGER) AS members_used
  FROM member a LEFT JOIN member b ON b.zone_code = a.zone_code AND b.entity_id = a.entity_id AND b.month = a.month - INTERVAL 1 MONTH
  GROUP BY ALL
),
chained AS (
  SELECT *, CAST(count(*) FILTER (link IS NULL) OVER (PARTITION BY zone_code ORDER BY month) AS INTEGER) AS chain FROM link
)
SELECT zone_code, strftime(month, '%Y-%m') AS month, link, members_used, chain,
       product(coalesce(link, 100)) OVER (PARTITION BY zone_code, chain ORDER BY month) AS price_index
FROM chained
"""
)

# Market levels and their changes per entity and quarter (over RESAMPLED_CTE).
EXTERNAL_CTE = (
    f"""
ext_grid AS (SELECT entity_id, unnest(range(2008 * 4, 2024 * 4 + 4)) AS period FROM entities),
ext_lv AS (
  SELECT g.entity_id, g.period,
    round_even(max(CASE WHEN r.series_code = 'FX_USD' THEN r.value END) * 1e4, 0) / 1e4 + 0.0 AS fx_usd,
    round_even(max(CASE WHEN r.series_code = 'FX_EUR' THEN r.value END) * 1e4, 0) / 1e4 + 0.0 AS fx_eur,
    round_even(max(CASE WHEN r.series_code = 'OIL_BENCH' THEN r.value END) * 1e4, 0) / 1e4 + 0.0 AS oil_price,
    round_even(max(CASE WHEN r.series_code = 'VOL_INDEX' THEN r.value END) * 1e4, 0) / 1e4 + 0.0 AS volatility,
    round_even(max(CASE WHEN r.series_code = 'YIELD_10Y' THEN r.value END) * 1e4, 0) / 1e4 + 0.0 AS bond_yield,
    round_even(max(CASE WHEN r.series_code = 'CDS_5Y' THEN r.value END) * 1e4, 0) / 1e4 + 0.0 AS cds_spread
  FROM ext_grid g LEFT JOIN res r USING (entity_id, period) GROUP BY g.entity_id, g.period
),
ext_padded AS (
  SELECT *, last_value(fx_eur IGNORE NULLS) OVER run AS p_eur, last_value(oil_price IGNORE NULLS) OVER run AS p_oil
  FROM ext_lv WINDOW run AS (PARTITION BY entity_id ORDER BY period ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
ext_derived AS (
  SELECT *,
    CASE WHEN lag(p_eur, 4) OVER w <> 0 THEN (p_eur / lag(p_eur, 4) OVER w - 1) * 100 END AS eur_g,
    CASE WHEN lag(p_oil, 4) OVER w <> 0 THEN (p_oil / lag(p_oil, 4) OVER w - 1) * 100 END AS oil_g,
    bond_yield - lag(bond_yield) OVER w AS d_bond,
    cds_spread - lag(cds_spread) OVER w AS d_cds
  FROM ext_padded WINDOW w AS (PARTITION BY entity_id ORDER BY period)
),
external_series AS (
SELECT entity_id, period, fx_usd, fx_eur, oil_price, volatility, bond_yield, cds_spread,
       round_even(eur_g * 1e4, 0) / 1e4 + 0.0 AS fx_eur_yoy,
       round_even(oil_g * 1e4, 0) / 1e4 + 0.0 AS oil_price_yoy,
       round_even(d_bond * 1e4, 0) / 1e4 + 0.0 AS delta_bond_yield,
       round_even(d_cds * 1e4, 0) / 1e4 + 0.0 AS delta_cds
FROM ext_derived
)
"""
)

EXTERNAL_SERIES_SQL = (
    "WITH "
    + RESAMPLED_CTE
    + ","
    + EXTERNAL_CTE
    + f"""SELECT entity_id, {LABEL} AS date, fx_usd, fx_eur, oil_price, volatility, bond_yield, cds_spread,
       fx_eur_yoy, oil_price_yoy, delta_bond_yield, delta_cds FROM external_series"""
)
