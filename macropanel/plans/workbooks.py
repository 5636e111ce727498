"""Series extraction from the workbook cell table.

Cells are ``(path, sheet, row, col, text)`` with paths
``workbooks/<entity_code>/<release>/<file>``.  Layouts are data (see
``settings``), so one plan serves every entity and file at once: the header
and value cells of a column meet in one aggregate.
Release selection works on the distinct paths (one row per file), which are
small and are joined back as a semi-join that adaptive execution broadcasts
when their runtime size allows.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from macropanel.functions.numbers import with_number
from macropanel.functions.periods import period_label, trim_text, with_text_period
from macropanel.settings import COLUMN_LAYOUTS, EXPECTED_WORKBOOKS, ROW_LAYOUTS, ColumnLayout, RowLayout

_PATH = r"([^/]+)/([^/]+)/([^/]+)$"


def path_parts(df: DataFrame) -> DataFrame:
    """Adds entity_code, release and file taken from the path."""
    return df.withColumns(
        {
            "entity_code": F.regexp_extract("path", _PATH, 1),
            "release": F.regexp_extract("path", _PATH, 2),
            "file": F.regexp_extract("path", _PATH, 3),
        }
    )


def workbook_files(cells: DataFrame) -> DataFrame:
    """One row per workbook file: path, entity_code, release, file, n_cells."""
    return path_parts(cells.groupBy("path").agg(F.count(F.lit(1)).alias("n_cells")))


def latest_paths(cells: DataFrame) -> DataFrame:
    """Paths in each entity's greatest release folder."""
    files = workbook_files(cells)
    latest = files.groupBy("entity_code").agg(F.max("release").alias("release"))
    return files.join(latest, ["entity_code", "release"], "left_semi").select("path")


def latest_cells(cells: DataFrame) -> DataFrame:
    return cells.join(latest_paths(cells), "path", "left_semi")


def normalize_period_labels(cells: DataFrame) -> DataFrame:
    """Every cell with the quarter its text names, or null."""
    df = with_text_period(cells.select("path", "sheet", "row", "col", "text"), "text")
    return df.select(
        "path", "sheet", "row", "col", "text",
        F.when(F.col("period").isNotNull(), period_label(F.col("period"))).alias("date"), "period",
    )


def _layout_of(layouts: Sequence[RowLayout | ColumnLayout], *figures: str) -> Column:
    """The layout of a cell's file and sheet as a struct of ``figures``; null elsewhere."""
    def literal(value):
        return F.array(*[F.lit(v) for v in value]) if isinstance(value, tuple) else F.lit(value)

    return F.coalesce(*[
        F.when((F.col("file") == layout.file) & (F.lit(layout.sheet is None) | (F.col("sheet") == layout.sheet)), F.struct(*[literal(getattr(layout, f)).alias(f) for f in figures]))
        for layout in layouts
    ])


def all_row_series(cells: DataFrame, layouts: Sequence[RowLayout], latest_only: bool = True) -> DataFrame:
    """Series laid out across sheets: one row per entity, value row and labelled column.

    Header cells at or right of ``first_col`` that name a quarter give the
    columns; a blank or absent value cell gives a null value with status
    ``blank``.  The cells of a column meet in one aggregate, whatever the number
    of layouts.  Output: file, entity_code, release, row, col, period, date,
    text, value, status.
    """
    rows = sorted({r for layout in layouts for r in layout.row_numbers})
    layout = _layout_of(layouts, "header_row", "first_col", "row_numbers")
    in_header = (F.col("row") == F.col("layout.header_row")) & (F.col("col") >= F.col("layout.first_col"))
    src = (latest_cells(cells) if latest_only else cells).filter(F.col("row").isin(*rows, *[layout.header_row for layout in layouts]))
    used = path_parts(src).withColumn("layout", layout).filter("layout is not null")
    columns = used.groupBy("path", "sheet", "entity_code", "release", "file", "col").agg(
        F.max(F.when(in_header, F.col("text"))).alias("label"),
        F.create_map(*[x for r in rows for x in (F.lit(r), F.max(F.when(F.col("row") == r, F.col("text"))))]).alias("texts"))
    labelled = with_text_period(columns.filter("label is not null"), "label").filter("period is not null")
    long = labelled.select("*", F.explode(layout["row_numbers"]).alias("row")).select("*", F.try_element_at("texts", F.col("row")).alias("text"))
    return with_number(long, "text").select(
        "file", "entity_code", "release", "row", "col", "period", period_label(F.col("period")).alias("date"), "text", "value", "status"
    )


def row_series(cells: DataFrame, layout: RowLayout, latest_only: bool = True) -> DataFrame:
    return all_row_series(cells, (layout,), latest_only)


def all_column_series(cells: DataFrame, layouts: Sequence[ColumnLayout], latest_only: bool = True) -> DataFrame:
    """Series laid out down sheets: one row per entity and sheet row with a period cell.

    ``date`` is the quarter label (or, for calendar-date layouts, the cell's
    date as ``YYYY-MM-DD``); ``status`` is ``bad_period`` when the period
    cell names no quarter, else the value's ``ok``/``blank``/``non_numeric``.
    Output: file, entity_code, release, row, period, obs_date, date, value, status.
    """
    layout = _layout_of(layouts, "first_row", "period_col", "value_col", "calendar_dates")
    in_period, in_value = (F.col("col") == F.col(f"layout.{c}") for c in ("period_col", "value_col"))
    src = (latest_cells(cells) if latest_only else cells).filter(F.col("col").isin(*{c for x in layouts for c in (x.period_col, x.value_col)}))
    used = path_parts(src).withColumn("layout", layout).filter((F.col("row") >= F.col("layout.first_row")) & (in_period | in_value))
    rows = used.groupBy("file", "entity_code", "release", "row").agg(
        F.max(F.when(in_period, F.col("text"))).alias("__ptext"),
        F.count_if(in_period).alias("__has_period"),
        F.max(F.when(in_value, F.col("text"))).alias("__vtext"),
        F.bool_or("layout.calendar_dates").alias("__days"),
    ).filter("__has_period > 0")
    rows = with_text_period(rows, "__ptext", "__period", obs_date="obs_date")
    by_day = F.when(F.col("obs_date").isNotNull(), F.date_format("obs_date", "yyyy-MM-dd"))
    date = F.when(F.col("__days"), by_day).otherwise(F.when(F.col("__period").isNotNull(), period_label(F.col("__period"))))
    period = F.when(~F.col("__days") | F.col("obs_date").isNotNull(), F.col("__period"))
    rows = rows.select("file", "entity_code", "release", "row", period.alias("period"), "obs_date", date.alias("date"), "__vtext")
    out = with_number(rows, "__vtext", "value", "__vstatus")
    status = F.when(F.col("date").isNull(), F.lit("bad_period")).otherwise(F.col("__vstatus"))
    return out.withColumn("status", status).drop("__vstatus", "__vtext")


class Workbooks:
    """The series of each entity's latest workbooks, one layout at a time.

    With ``stage`` the series of all layouts are written once, for jobs that
    build several datasets from them.
    """

    def __init__(self, cells: DataFrame, stage: Callable[[DataFrame], DataFrame] | None = None):
        self.cells, self.rows_kept, self.columns_kept = cells, None, None
        if stage:
            self.rows_kept, self.columns_kept = stage(all_row_series(cells, ROW_LAYOUTS)), stage(all_column_series(cells, COLUMN_LAYOUTS))

    def rows(self, layout: RowLayout) -> DataFrame:
        return row_series(self.cells, layout) if self.rows_kept is None else self.rows_kept.filter(F.col("file") == layout.file)

    def column(self, layout: ColumnLayout) -> DataFrame:
        return all_column_series(self.cells, (layout,)) if self.columns_kept is None else self.columns_kept.filter(F.col("file") == layout.file)


def workbook_inventory(cells: DataFrame, expected=EXPECTED_WORKBOOKS) -> DataFrame:
    """Per entity and expected file: releases holding it, the latest, its cell count."""
    files = workbook_files(cells)
    per_file = files.groupBy("entity_code", "file").agg(
        F.count_distinct("release").cast("int").alias("n_releases"),
        F.max("release").alias("latest_release"),
        F.max_by("n_cells", "release").alias("n_cells"),
    )
    grid = files.select("entity_code").distinct().select(
        "entity_code", F.explode(F.array(*[F.lit(f) for f in expected])).alias("file")
    )
    j = grid.join(per_file, ["entity_code", "file"], "left")
    present = F.col("latest_release").isNotNull()
    return j.select(
        "entity_code", "file",
        F.coalesce(F.col("n_releases"), F.lit(0)).cast("int").alias("n_releases"),
        "latest_release",
        F.when(present, F.col("n_cells")).otherwise(F.lit(0)).cast("bigint").alias("n_cells"),
        F.when(present, F.lit("OK")).otherwise(F.lit("MISSING")).alias("status"),
    )


def last_two_releases(cells: DataFrame) -> DataFrame:
    """entity_code, old_release and new_release of the entities with two releases or more."""
    releases = workbook_files(cells).groupBy("entity_code").agg(F.sort_array(F.collect_set("release"), asc=False).alias("__r"))
    return releases.filter(F.size("__r") >= 2).select("entity_code", F.get("__r", F.lit(1)).alias("old_release"), F.get("__r", F.lit(0)).alias("new_release"))


def release_revisions(cells: DataFrame, layouts) -> DataFrame:
    """Latest release against the one before it, per entity, cell by cell.

    Only values numeric in both releases are compared; quarters in only one
    release are absent.
    """
    pairs = last_two_releases(cells)
    series = all_row_series(cells, layouts, latest_only=False).filter(F.col("status") == "ok")
    new = series.join(pairs, ["entity_code"]).filter(F.col("release") == F.col("new_release"))
    old = series.select(
        "entity_code", "file", "row", "period", F.col("release").alias("old_release"), F.col("value").alias("old_value")
    )
    j = new.join(old, ["entity_code", "file", "row", "period", "old_release"])
    return j.select(
        "entity_code", "file", "row", "date", "old_release", "new_release", "old_value",
        F.col("value").alias("new_value"), (F.col("value") - F.col("old_value")).alias("revision"),
    )


def moved_rows(cells: DataFrame, layouts) -> DataFrame:
    """Labelled rows of each sheet's last two releases, paired by label.

    A label that both releases hold equally often pairs its rows in order:
    ``same`` or ``moved``.  Unequal counts leave its rows ``doubtful``.  A label
    of one release only is ``dropped`` or ``added``, or ``renamed`` when the row
    number has one of each.  Every labelled row appears exactly once.
    """
    sheet = ["entity_code", "file", "sheet", "old_release", "new_release"]
    rows = (path_parts(cells).filter(F.col("file").isin(*[layout.file for layout in layouts])).join(last_two_releases(cells), "entity_code")
            .filter(F.col("release").isin(F.col("old_release"), F.col("new_release"))).withColumn("new", F.col("release") == F.col("new_release")))
    in_both = rows.groupBy(*sheet).agg(F.count_distinct("new").alias("n")).filter("n = 2").drop("n")
    label = F.lower(trim_text(F.regexp_replace("text", r"[\s\u00a0]+", " ")))
    labelled = rows.filter("col = 0").select(*sheet, "new", "row", "text", label.alias("label")).filter("label != ''").join(in_both, sheet, "left_semi")
    alike, n_old, n_new = Window.partitionBy(*sheet, "label"), F.count_if(~F.col("new")), F.count_if(F.col("new"))
    counted = labelled.select("*", n_old.over(alike).alias("n_old"), n_new.over(alike).alias("n_new"),
                              F.row_number().over(Window.partitionBy(*sheet, "label", "new").orderBy("row")).alias("k"))
    paired, alone = F.col("n_old") == F.col("n_new"), (F.col("n_old") == 0) | (F.col("n_new") == 0)
    # Rows that belong together share a slot: the label's k-th rows, or the row number that one label left and another took.
    slot = F.when(paired, F.struct("label", F.col("k").alias("at"), F.lit(False).alias("new"))).when(
        alone, F.struct(F.lit(None).cast("string").alias("label"), F.col("row").alias("at"), F.lit(False).alias("new"))).otherwise(
        F.struct("label", F.col("row").alias("at"), "new"))
    side = lambda column, new: F.max(F.when(F.col("new") == new, F.col(column)))
    pairs = counted.select("*", slot.alias("slot"), F.when(paired, "paired").when(alone, "alone").otherwise("doubtful").alias("kind")).groupBy(*sheet, "kind", "slot").agg(
        side("row", False).alias("old_row"), side("row", True).alias("new_row"), side("text", False).alias("old_label"), side("text", True).alias("new_label"))
    status = (F.when(F.col("kind") == "doubtful", "doubtful").when(F.col("old_row").isNull(), "added").when(F.col("new_row").isNull(), "dropped")
              .when(F.col("kind") == "alone", "renamed").when(F.col("old_row") == F.col("new_row"), "same").otherwise("moved"))
    return pairs.select(*sheet, "old_row", "new_row", "old_label", "new_label", status.alias("status"))
