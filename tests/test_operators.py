"""Generic operators on small made-up frames."""

from __future__ import annotations

from dataclasses import replace
from datetime import date

import pytest

from macropanel.plans.observations import resample_quarterly
from macropanel.plans.workbooks import Workbooks, row_series
from macropanel.settings import RowLayout
from macropanel.operators.align import align_left, outer_align, select_catalog, sort_periods
from macropanel.sources.csv_files import read_series_csv


def test_outer_align_keeps_every_key(spark):
    a = spark.createDataFrame([("X", 1, 1.0), ("X", 2, 2.0)], "e string, period int, a double")
    b = spark.createDataFrame([("X", 2, 5.0), ("Y", 3, 6.0)], "e string, period int, b double")
    got = sorted(tuple(r) for r in outer_align([a, b], ["e", "period"]).collect())
    assert got == [("X", 1, 1.0, None), ("X", 2, 2.0, 5.0), ("Y", 3, None, 6.0)]


def test_align_left_earlier_column_wins_whole(spark):
    base = spark.createDataFrame([("X", 1, None)], "e string, period int, v double")
    src = spark.createDataFrame([("X", 1, 9.0, 3.0)], "e string, period int, v double, w double")
    row = align_left(base, [src], ["e", "period"]).first()
    assert row["v"] is None and row["w"] == 3.0


def test_select_catalog_policies(spark):
    df = spark.createDataFrame([("X", 1.0, 2.0, "z")], "e string, a double, b double, note string")
    assert select_catalog(df, [("a", "alpha"), "b"], keys=["e"]).columns == ["e", "alpha", "b"]
    with pytest.raises(ValueError):
        select_catalog(df, ["a", "c"])
    assert select_catalog(df, ["a", "c"], missing="skip").columns == ["a"]
    nulls = select_catalog(df, ["a", "c"], missing="null", extras=True, keys=["e"])
    assert nulls.columns == ["e", "a", "c", "b", "note"] and nulls.first()["c"] is None


def test_sort_periods(spark):
    df = spark.createDataFrame([("Y", 2), ("X", 3), ("X", 1)], "e string, period int")
    assert [tuple(r) for r in sort_periods(df, ["e"]).collect()] == [("X", 1), ("X", 3), ("Y", 2)]


def test_read_series_csv(spark, scratch):
    path = scratch / "series.csv"
    path.write_bytes("\ufeffdate,value\r\n2009-Q1,1.5\r\n2009-Q2,\r\n".encode("utf-8"))
    df = read_series_csv(spark, str(path), "date string, value double")
    assert [tuple(r) for r in df.collect()] == [("2009-Q1", 1.5), ("2009-Q2", None)]
    assert read_series_csv(spark, str(scratch / "absent.csv"), "date string", required=False) is None
    with pytest.raises(Exception):
        read_series_csv(spark, str(scratch / "absent.csv"), "date string")


def test_non_numeric_cell_rejects_entity(spark):
    from macropanel.plans import datasets as D

    # Made-up monetary survey cells for two entities; entity B has one "n.d." cell.
    rows = []
    for ent in ("A", "B"):
        path = f"workbooks/{ent}/2024-01-01/monetary_survey.xlsx"
        for col, label in enumerate(["2008_T1", "2008_T2 ", "TOTAL"], start=1):
            rows.append((path, "Monetary survey (qtr avg)", 4, col, label))
            for r, base in ((7, 500.0), (20, 1000.0), (28, 3000.0)):
                text = "n.d." if (ent, r, col) == ("B", 20, 2) else f"{base + col:.1f}".replace(".", ",")
                rows.append((path, "Monetary survey (qtr avg)", r, col, text))
    cells = Workbooks(spark.createDataFrame(rows, "path string, sheet string, row int, col int, text string"))
    rejects = [tuple(r) for r in D.monetary_rejects(cells).collect()]
    assert rejects == [("B", "monetary_survey.xlsx", 20, 2, "2008-Q2", "n.d.", "non_numeric")]
    kept = D.monetary_survey(cells).collect()
    assert {r.entity_code for r in kept} == {"A"} and len(kept) == 2
    assert kept[0].m2 == 3.001 or kept[0].m2 == 3.002


def test_quarterly_means_keep_small_and_large_values(spark):
    rows = [("A", 2e-7), ("A", 4e-7), ("B", 2e18), ("B", 4e18), ("C", 1.23456789), ("C", 1.23456789)]
    days = [date(2020, 1, 1 + i) for i in range(len(rows))]
    current = spark.createDataFrame([(1, c, d, v) for (c, v), d in zip(rows, days)], "entity_id long, series_code string, obs_date date, value double")
    catalog = spark.createDataFrame([(c, "D", "mean", c, "x", 1.0) for c in "ABC"],
                                    "series_code string, frequency string, method string, column_name string, unit string, divisor double")
    got = {r.series_code: r.value for r in resample_quarterly(current.repartition(3), catalog).collect()}
    assert got == {"A": (2e-7 + 4e-7) / 2, "B": 3e18, "C": 1.23456789}


def test_row_series_keeps_sheets_apart(spark):
    layout = RowLayout("f.xlsx", 0, 1, ((1, "x"),))
    cells = [("workbooks/E1/2024-01-01/f.xlsx", s, r, 1, t) for s, v in (("one", "5"), ("two", "7")) for r, t in ((0, "2020T1"), (1, v))]
    df = spark.createDataFrame(cells, "path string, sheet string, row int, col int, text string")
    assert sorted(r.value for r in row_series(df, layout).collect()) == [5.0, 7.0]
    assert [r.value for r in row_series(df, replace(layout, sheet="two")).collect()] == [7.0]
