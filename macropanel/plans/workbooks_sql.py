"""Reference SQL (DuckDB dialect) for the workbook extractors.

Layouts come from ``settings`` so the SQL and the Spark plans read the same
rows and columns.
"""

from __future__ import annotations

from macropanel.settings import CPI_LONG, EXPECTED_WORKBOOKS, POLICY_RATE, RESERVES, ROW_LAYOUTS, ColumnLayout, RowLayout

# Cells with the entity, release folder and file name taken from the path.
CELLS_CTE = """
cells AS (
  SELECT path, sheet, "row", col, text,
         split_part(path, '/', -3) AS entity_code, split_part(path, '/', -2) AS release,
         split_part(path, '/', -1) AS file
  FROM sheet_cells
),
latest_release AS (SELECT entity_code, max(release) AS release FROM cells GROUP BY entity_code),
latest AS (SELECT c.* FROM cells c JOIN latest_release USING (entity_code, release))
"""


def period_of(text: str) -> str:
    """Quarter key named by a cell text (labels or dates), else NULL."""
    u = f"upper(regexp_replace({text}, '^\\s+|\\s+$', '', 'g'))"
    return f"""(CASE
  WHEN regexp_matches({u}, '^\\d{{4}}(T|_T|Q|-Q)[1-4]$')
    THEN CAST(left({u}, 4) AS INTEGER) * 4 + CAST(right({u}, 1) AS INTEGER) - 1
  WHEN regexp_matches({u}, '^T[1-4]_\\d{{4}}$')
    THEN CAST(right({u}, 4) AS INTEGER) * 4 + CAST(substr({u}, 2, 1) AS INTEGER) - 1
  ELSE year({date_of(text)}) * 4 + quarter({date_of(text)}) - 1 END)"""


def date_of(text: str) -> str:
    """Calendar date written YYYY-MM-DD or DD/MM/YYYY, else NULL."""
    u = f"regexp_replace({text}, '^\\s+|\\s+$', '', 'g')"
    return f"""(CASE
  WHEN regexp_matches({u}, '^\\d{{4}}-\\d{{2}}-\\d{{2}}$') THEN CAST(try_strptime({u}, '%Y-%m-%d') AS DATE)
  WHEN regexp_matches({u}, '^\\d{{2}}/\\d{{2}}/\\d{{4}}$') THEN CAST(try_strptime({u}, '%d/%m/%Y') AS DATE)
  END)"""


def _squeezed(text: str) -> str:
    s = f"regexp_replace({text}, '\\s', '', 'g')"
    lone = f"(length({s}) - length(replace({s}, ',', '')) = 1 AND NOT contains({s}, '.'))"
    return f"(CASE WHEN {lone} THEN replace({s}, ',', '.') ELSE {s} END)"


def number_of(text: str) -> str:
    """Workbook number: spaces removed, a lone comma read as the point."""
    s = _squeezed(text)
    return f"(CASE WHEN regexp_matches({s}, '^[+-]?(\\d+(\\.\\d*)?|\\.\\d+)([eE][+-]?\\d+)?$') THEN CAST({s} AS DOUBLE) END)"


def status_of(text: str) -> str:
    s = _squeezed(text)
    return f"(CASE WHEN {text} IS NULL OR {s} = '' THEN 'blank' WHEN {number_of(text)} IS NOT NULL THEN 'ok' ELSE 'non_numeric' END)"


LABEL = "(CAST(period // 4 AS VARCHAR) || '-Q' || CAST(period % 4 + 1 AS VARCHAR))"


def row_series_select(layout: RowLayout, source: str = "latest") -> str:
    """Long rows of one row layout: file, entity_code, release, row, period, value, status."""
    rows = ", ".join(str(r) for r in layout.row_numbers)
    return f"""
SELECT h.file, h.entity_code, h.release, CAST(r.rn AS INTEGER) AS "row", CAST(h.col AS INTEGER) AS col, h.period, v.text,
       {number_of('v.text')} AS value, {status_of('v.text')} AS status
FROM (
  SELECT path, file, entity_code, release, col, {period_of('text')} AS period FROM {source}
  WHERE file = '{layout.file}' AND "row" = {layout.header_row} AND col >= {layout.first_col}
) h
CROSS JOIN (SELECT unnest([{rows}]) AS rn) r
LEFT JOIN {source} v ON v.path = h.path AND v."row" = r.rn AND v.col = h.col
WHERE h.period IS NOT NULL
"""


def column_series_select(layout: ColumnLayout, source: str = "latest") -> str:
    """Rows of one column layout: file, entity_code, row, period, date, value, status."""
    sheet = f"AND sheet = '{layout.sheet}'" if layout.sheet else ""
    if layout.calendar_dates:
        date = f"strftime({date_of('ptext')}, '%Y-%m-%d')"
        period = f"CASE WHEN {date_of('ptext')} IS NOT NULL THEN {period_of('ptext')} END"
    else:
        period = period_of("ptext")
        date = f"CASE WHEN {period_of('ptext')} IS NOT NULL THEN (CAST(({period_of('ptext')}) // 4 AS VARCHAR) || '-Q' || CAST(({period_of('ptext')}) % 4 + 1 AS VARCHAR)) END"
    return f"""
SELECT file, entity_code, CAST("row" AS INTEGER) AS "row", {period} AS period, {date_of('ptext')} AS obs_date, {date} AS date,
       {number_of('vtext')} AS value,
       CASE WHEN ({date}) IS NULL THEN 'bad_period' ELSE {status_of('vtext')} END AS status
FROM (
  SELECT file, entity_code, "row",
         max(CASE WHEN col = {layout.period_col} THEN text END) AS ptext,
         count(CASE WHEN col = {layout.period_col} THEN 1 END) AS has_period,
         max(CASE WHEN col = {layout.value_col} THEN text END) AS vtext
  FROM {source}
  WHERE file = '{layout.file}' {sheet} AND "row" >= {layout.first_row}
    AND col IN ({layout.period_col}, {layout.value_col})
  GROUP BY file, entity_code, "row"
) WHERE has_period > 0
"""


NORMALIZE_PERIOD_LABELS_SQL = f"""
WITH p AS (SELECT path, sheet, "row", col, text, {period_of('text')} AS period FROM sheet_cells)
SELECT path, sheet, "row", col, text, CASE WHEN period IS NOT NULL THEN {LABEL} END AS date,
       CAST(period AS INTEGER) AS period
FROM p
"""

ROW_SERIES_CTE = (
    CELLS_CTE
    + ",\nrow_series AS ("
    + "\nUNION ALL\n".join(row_series_select(layout) for layout in ROW_LAYOUTS)
    + ")\n"
)

WORKBOOK_ROW_SERIES_SQL = (
    "WITH " + ROW_SERIES_CTE + f'SELECT file, entity_code, "row", {LABEL} AS date, value, status FROM row_series'
)

WORKBOOK_COLUMN_SERIES_SQL = (
    "WITH "
    + CELLS_CTE
    + 'SELECT file, entity_code, "row", date, value, status FROM ('
    + "\nUNION ALL\n".join(column_series_select(layout) for layout in (RESERVES, POLICY_RATE, CPI_LONG))
    + ")"
)

_EXPECTED = ", ".join(f"'{f}'" for f in EXPECTED_WORKBOOKS)

WORKBOOK_INVENTORY_SQL = (
    "WITH "
    + CELLS_CTE
    + f""",
files AS (SELECT entity_code, release, file, count(*) AS n_cells FROM cells GROUP BY ALL),
per_file AS (
  SELECT entity_code, file, CAST(count(DISTINCT release) AS INTEGER) AS n_releases,
         max(release) AS latest_release, arg_max(n_cells, release) AS n_cells
  FROM files GROUP BY entity_code, file
),
grid AS (SELECT DISTINCT entity_code, unnest([{_EXPECTED}]) AS file FROM cells)
SELECT g.entity_code, g.file, coalesce(p.n_releases, 0) AS n_releases, p.latest_release,
       coalesce(p.n_cells, 0) AS n_cells, CASE WHEN p.file IS NULL THEN 'MISSING' ELSE 'OK' END AS status
FROM grid g LEFT JOIN per_file p USING (entity_code, file)
"""
)

WORKBOOK_RELEASE_REVISIONS_SQL = (
    "WITH "
    + CELLS_CTE
    + ",\nall_series AS ("
    + "\nUNION ALL\n".join(row_series_select(layout, source="cells") for layout in ROW_LAYOUTS)
    + f"""),
releases AS (SELECT DISTINCT entity_code, release FROM cells),
pairs AS (
  SELECT entity_code, max(release) AS new_release,
         max(release) FILTER (WHERE release < (SELECT max(r2.release) FROM releases r2 WHERE r2.entity_code = releases.entity_code)) AS old_release
  FROM releases GROUP BY entity_code HAVING count(*) >= 2
),
ok AS (SELECT * FROM all_series WHERE status = 'ok')
SELECT p.entity_code, n.file, n."row", {LABEL.replace('period', 'n.period')} AS date, p.old_release, p.new_release,
       o.value AS old_value, n.value AS new_value, n.value - o.value AS revision
FROM pairs p
JOIN ok n ON n.entity_code = p.entity_code AND n.release = p.new_release
JOIN ok o ON o.entity_code = p.entity_code AND o.release = p.old_release
         AND o.file = n.file AND o."row" = n."row" AND o.period = n.period
"""
)
