"""Queries without reference SQL, checked against brute-force versions."""

from __future__ import annotations

import math

import numpy as np

from compare import duck_connection
from macropanel import jobs
from macropanel.plans import panels_sql as PS
from test_trend import dense_trend


def test_trend_gap_and_share_brute_force(spark, tables):
    con = duck_connection(tables)
    panel = con.sql(
        "WITH " + PS.PANEL_CTE + " SELECT entity_id, period, value FROM panel WHERE series_code = 'GDP_REAL' ORDER BY 1, 2"
    ).fetchall()
    series: dict[int, list] = {}
    for e, p, v in panel:
        series.setdefault(e, []).append(v)
    trend = {(r.entity_id, r.date): r for r in jobs.hp_trend(spark, str(tables)).collect()}
    gaps = {(r.entity_id, r.date): r for r in jobs.output_gap(spark, str(tables)).collect()}
    share = {r.entity_id: r for r in jobs.expansion_share(spark, str(tables)).collect()}
    assert len(trend) == len(panel) == len(gaps)
    for e, ys in series.items():
        rows = sorted((k for k in trend if k[0] == e), key=lambda k: k[1])
        if any(v is None for v in ys):
            assert all(trend[k].trend is None for k in rows)
            continue
        want = dense_trend(np.array(ys), 1600.0) if len(ys) >= 3 else np.array(ys)
        got = np.array([trend[k].trend for k in rows])
        assert np.allclose(got, want, rtol=1e-8)
        above = 0
        for k, t, y in zip(rows, want, ys):
            g = gaps[k].gap
            expect = None if t == 0 else round((y - t) / t * 100, 4)
            assert g is not None and math.isclose(g, expect, abs_tol=1.5e-4)
            assert gaps[k].phase == ("recession" if g < 0 else "expansion")
            above += g > 0
        assert share[e].n_rows == len(ys) and share[e].n_expansion == above


def period_order(label: str) -> tuple[int, int]:
    return int(label[:4]), int(label[-1])


def test_dataset_profile_matches_datasets(spark, tables):
    datasets = jobs.written_datasets(spark, str(tables))
    profile = {r.dataset: r for r in jobs.dataset_profile(spark, str(tables)).collect()}
    assert set(profile) == set(datasets)
    for name, df in datasets.items():
        rows = df.collect()
        doubles = [c for c, t in df.dtypes if t == "double"]
        dates = sorted((r.date for r in rows), key=period_order)
        p = profile[name]
        assert (p.n_rows, p.n_columns) == (len(rows), len(df.columns))
        assert (p.first_date, p.last_date) == ((dates[0], dates[-1]) if dates else (None, None))
        assert p.null_cells == sum(r[c] is None for r in rows for c in doubles)


def test_model_subsets_ranges(spark, tables):
    for job, start in ((jobs.bvar_dataset, "2010-Q1"), (jobs.nk_dataset, "2009-Q2"), (jobs.hmm_dataset, "2009-Q1")):
        dates = {r.date for r in job(spark, str(tables)).select("date").collect()}
        assert dates and min(dates) == start and max(dates) == "2024-Q4"
