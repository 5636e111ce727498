"""Global panel, model features and model inputs against values computed by hand from small made-up datasets."""

from __future__ import annotations

import numpy as np
import pytest

from macropanel import jobs
from macropanel.functions.periods import label_to_period, period_to_label
from macropanel.plans import datasets as D
from macropanel.plans import model as M

START, END = label_to_period("2009-Q1"), label_to_period("2024-Q4")


@pytest.fixture(scope="module")
def panel(spark):
    """Two entities over the panel's quarters and one before; A lacks its first two reserves and one in between."""
    rng = np.random.default_rng(4)
    rows = []
    for code in ("A", "B"):
        for p in range(START - 1, END + 1):
            i = p - START
            gdp, reserves = 100 + i + float(rng.normal()), None if code == "A" and i in (-1, 0, 1, 7) else 50.0 + 2 * i
            rows.append((code, p, gdp, float(rng.normal()), reserves, None if reserves is None else float(np.log(reserves)), 0.0, 1.23456789, "x"))
    domestic = spark.createDataFrame(rows, "entity_code string, period int, gdp_real double, inflation double, fx_reserves double, log_fx_reserves double, "
                                           "reserves_flag double, own_column double, date string")
    entities = spark.createDataFrame([("A", 1), ("B", 2), ("C", 3)], "entity_code string, entity_id long")
    regional = spark.createDataFrame([("A", START, "x", 5.5, -1.0)], "entity_code string, period int, date string, policy_rate double, inflation double")
    trade = spark.createDataFrame([(2, START + 1, "x", 7.77777)], "entity_id long, period int, date string, trade_openness double")
    return rows, M.global_panel(domestic, entities, regional=regional, trade=trade, keep_period=True)


def test_global_panel(panel):
    rows, df = panel
    assert df.columns == ["entity_code", "entity_id", "date", "gdp_real", "inflation", "fx_reserves", "log_fx_reserves", "reserves_flag",
                          "policy_rate", "trade_openness", "own_column", "period"]
    got = {(r.entity_code, r.period): r for r in df.collect()}
    assert len(got) == 2 * (END - START + 1)  # the quarter before the panel is cut
    for code, p, gdp, inflation, *_ in rows:
        if p >= START:
            r = got[code, p]
            assert (r.entity_id, r.date, r.own_column) == ({"A": 1, "B": 2}[code], period_to_label(p), 1.2346)
            assert (r.gdp_real, r.inflation) == (pytest.approx(gdp, abs=5.1e-5), pytest.approx(inflation, abs=5.1e-5))  # the domestic inflation wins whole
            assert r.policy_rate == (5.5 if (code, p) == ("A", START) else None)
            assert r.trade_openness == (7.7778 if (code, p) == ("B", START + 1) else None)


def test_model_features(panel):
    rows, df = panel
    given = {(r.entity_code, r.period): r for r in df.collect()}
    got = {(r.entity_code, r.period): r for r in M.model_features(df, keep_period=True).collect()}
    n = END - START + 1
    bend = np.diff(np.eye(n), n=2, axis=0)
    for code in ("A", "B"):
        mine = [got[code, START + i] for i in range(n)]
        inflation, gdp = (np.array([given[code, START + i][c] for i in range(n)]) for c in ("inflation", "gdp_real"))
        trend = np.linalg.solve(np.eye(n) + 1600 * bend.T @ bend, gdp)
        assert [r.gdp_gap_hp for r in mine] == pytest.approx((gdp - trend) / trend * 100, abs=1e-4)
        assert [r.inflation_gap for r in mine] == pytest.approx(inflation - 3.0, abs=1e-4)
        score = (inflation - inflation.mean()) / inflation.std(ddof=1)
        assert [r.inflation_std for r in mine] == pytest.approx(score, abs=1e-5)
    a = [got["A", START + i] for i in range(n)]
    # Missing first quarters repeat the first known value; the one in between lies halfway.
    assert [a[i].fx_reserves for i in (0, 1, 2, 6, 7, 8)] == [54.0, 54.0, 54.0, 62.0, 64.0, 66.0]
    assert [a[i].reserves_flag for i in (0, 1, 2, 7, 8)] == [1.0, 1.0, 0.0, 1.0, 0.0]
    assert a[7].log_fx_reserves == pytest.approx((np.log(62) + np.log(66)) / 2, abs=1e-4)
    assert a[8].dlog_fx_reserves == pytest.approx(np.log(66) - (np.log(62) + np.log(66)) / 2, abs=2e-4)
    assert [a[i].fx_reserves_diff for i in (0, 1, 3)] == [None, 0.0, 2.0]


def test_model_inputs_and_readiness(panel):
    features = M.model_features(panel[1], keep_period=True)
    nk = M.model_subset(features, "nk")
    assert nk.columns == ["entity_code", "entity_id", "date", "gdp_gap_hp", "policy_rate", "inflation", "inflation_gap"]
    assert nk.agg({"date": "min"}).first()[0] == "2009-Q2" and nk.count() == 2 * 63
    assert M.model_subset(features, "bvar").agg({"date": "min"}).first()[0] == "2010-Q1"
    assert M.model_subset(features, "hmm").columns[3:] == ["inflation_std", "log_fx_reserves_std"]
    ready = {r.model: r for r in M.model_readiness(features).collect()}
    assert (ready["hmm"].n_rows, ready["hmm"].n_columns, ready["hmm"].n_complete) == (128, 2, 128)
    assert (ready["nk"].n_rows, ready["nk"].n_columns, ready["nk"].n_null_cells) == (126, 1, 126)  # the policy rate is known in 2009-Q1 alone


def test_failed_refresh_keeps_earlier_data(spark, small_tables, scratch, monkeypatch):
    out = str(scratch / "refreshed")
    first = {r.dataset: r for r in jobs.refresh_all_datasets(spark, str(small_tables), out).collect()}
    assert {r.status for r in first.values()} == {"OK"}
    earlier = spark.read.parquet(f"{out}/fiscal_accounts").count()

    def fail(*_, **__):
        raise ValueError("made up for the test")

    monkeypatch.setattr(D, "fiscal_rejects", fail)
    monkeypatch.setattr(D, "fiscal_accounts", fail)
    second = {r.dataset: r for r in jobs.refresh_all_datasets(spark, str(small_tables), out).collect()}
    assert (second["fiscal_rejected_cells"].status, second["fiscal_accounts"].status, second["domestic_panel"].status) == ("SKIPPED", "FAILED", "NOT_RUN")
    assert second["fx_reserves"].status == "OK" and "made up" in second["fiscal_accounts"].error
    assert spark.read.parquet(f"{out}/fiscal_accounts").count() == earlier == first["fiscal_accounts"].n_rows
