"""Past vintages, model estimates and exports against direct computations."""

from __future__ import annotations

from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from macropanel import jobs
from macropanel.plans import estimates as ES
from macropanel.plans import observations as O
from macropanel.sources import tables as T


def test_vintages_equal_resampling_past_deliveries(spark, small_tables):
    root = str(small_tables)
    obs, cat, ent = T.observations(spark, root), T.series_catalog(spark, root), T.entities(spark, root)
    days = [date(2012, 6, 30), date(2016, 12, 31), date(2030, 1, 1)]
    got = jobs.vintage_panel(spark, root, days).collect()
    final = {(r.entity_id, r.series_code, r.date): r.value for r in jobs.resample_by_catalog(spark, root).collect()}
    assert all(r.final_value == final[r.entity_id, r.series_code, r.date] for r in got)
    for day in days:
        then = O.labelled(O.resample_by_catalog(obs.filter(F.to_date("loaded_at") <= F.lit(day)), cat, ent)).collect()
        assert sorted((r.entity_id, r.series_code, r.date, r.value, r.n_obs) for r in then) == sorted(
            (r.entity_id, r.series_code, r.date, r.value, r.n_obs) for r in got if r.vintage == day)


@pytest.fixture(scope="module")
def quarters():
    """Made-up inputs: entity A is regular, with one quarter absent; B has too few rows."""
    rng = np.random.default_rng(5)
    names = ["gdp_gap_hp", "policy_rate", "inflation", "fiscal_balance", "delta_inflation", "zone_inflation", "inflation_gap",
             "delta_policy_rate", "gdp_growth", "m2_growth", "dlog_fx_reserves", "dummy_2016q4", "dummy_covid"]
    rows = [("A", f"{2010 + i // 4}-Q{i % 4 + 1}", *map(float, rng.normal(size=len(names)))) for i in range(40) if i != 17]
    return names, rows + [("B", "2010-Q1", *[None] * len(names)), ("B", "2010-Q2", *[1.0] * len(names))]


def test_equations(spark, quarters):
    names, rows = quarters
    df = spark.createDataFrame(rows, "entity_code string, date string, " + ", ".join(f"{n} double" for n in names))
    got = {(r.entity_code, r.equation, r.term): r for r in ES.structural_equations(df).collect()}
    a = {r[1]: dict(zip(names, r[2:])) for r in rows if r[0] == "A"}
    pairs = [(a[q], a[p]) for q in a for p in a if int(q[:4]) * 4 + int(q[-1]) == int(p[:4]) * 4 + int(p[-1]) + 1]
    x = np.array([[1, p["gdp_gap_hp"], q["policy_rate"] - q["inflation"], q["fiscal_balance"]] for q, p in pairs])
    y = np.array([q["gdp_gap_hp"] for q, _ in pairs])
    inverse = np.linalg.inv(x.T @ x)
    beta = inverse @ x.T @ y
    error = np.sqrt(np.diag(inverse) * np.sum((y - x @ beta) ** 2) / (len(y) - 4))
    for i, term in enumerate(("constant", "lag", "real_rate", "fiscal_balance")):
        r = got["A", "is", term]
        assert r.n_obs == len(pairs) == 37
        assert (r.coefficient, r.std_error) == pytest.approx((beta[i], error[i]))
    assert len(got) == 22 and got["B", "taylor", "constant"].coefficient is None and got["B", "taylor", "constant"].n_obs == 1


def test_vector_autoregression(spark, quarters):
    names, rows = quarters
    df = spark.createDataFrame(rows, "entity_code string, date string, " + ", ".join(f"{n} double" for n in names))
    tight = {(r.entity_code, r.equation, r.term): r for r in ES.vector_autoregression(df, 1e-6).collect()}
    loose = {(r.entity_code, r.equation, r.term): r for r in ES.vector_autoregression(df, 1e6).collect()}
    assert len(tight) == 80 and tight["B", "gdp_growth", "constant"].mean is None
    assert abs(tight["A", "gdp_growth", "m2_growth"].mean) < 1e-6
    a = {int(r[1][:4]) * 4 + int(r[1][-1]): dict(zip(names, r[2:])) for r in rows if r[0] == "A"}
    used = [q for q in a if q - 1 in a]
    x = np.array([[1, *[a[q - 1][v] for v in ES.ENDOGENOUS], *[a[q][d] for d in ES.DUMMIES]] for q in used])
    beta = np.linalg.lstsq(x, np.array([a[q]["gdp_growth"] for q in used]), rcond=None)[0]
    assert loose["A", "gdp_growth", "m2_growth"].mean == pytest.approx(beta[3], rel=1e-3, abs=1e-4)


def test_export_holds_the_datasets(spark, small_tables, scratch):
    out = scratch / "exported"
    held = {(r.dataset, r.entity_code, r.date, r.column_name): r.value for r in jobs.export_model_inputs(spark, str(small_tables), str(out)).collect()}
    nk = jobs.nk_dataset(spark, str(small_tables))
    for r in nk.collect():
        for c in nk.columns[3:]:
            assert held["nk_dataset", r.entity_code, r.date, c] == r[c]
    for part in (out / "nk_dataset").glob("part-*"):
        assert part.read_text().splitlines()[0] == ",".join(nk.columns)
