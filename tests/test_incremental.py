"""Batch upserts and streams give the full rebuild, whatever the batching."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from macropanel.plans import merge as MG
from macropanel.plans import observations as O
from macropanel.sources.tables import OBSERVATIONS_SCHEMA
from macropanel.streaming import current as ST

CATALOG = [("FX_USD", "D", "mean", "fx_usd", "u", 1.0), ("CPI_ALL", "M", "last", "cpi", "i", 1.0)]


def made_up_rows():
    """Invented deliveries with revisions, exact copies, NaN, nulls, unknown
    series and entities, and rows loaded years late."""
    rng = random.Random(3)
    rows, oid = [], 0
    for ent in (1, 2):
        for k in range(60):
            d = dt.date(2010, 1, 1) + dt.timedelta(days=7 * k)
            for code in ("FX_USD", "CPI_ALL"):
                for rev in range(rng.choice([1, 1, 2, 3])):
                    oid += 1
                    loaded = dt.datetime(2010, 1, 1) + dt.timedelta(days=7 * k + 40 * rev + rng.choice([0, 0, 700]))
                    rows.append((oid, ent, code, d, round(rng.uniform(1, 9), 4), loaded, "p1"))
    rows += [rows[5], rows[9], rows[9]]  # exact copies
    rows += [(90001, 1, "FX_USD", dt.date(2011, 1, 3), float("nan"), dt.datetime(2012, 1, 1), "p1")]
    rows += [(90002, 1, "FX_USD", dt.date(2011, 1, 3), None, dt.datetime(2013, 1, 1), "p1")]
    rows += [(90003, 9, "FX_USD", dt.date(2011, 1, 3), 4.0, dt.datetime(2013, 1, 1), "p1")]
    rows += [(90004, 1, "fx_usd", dt.date(2011, 1, 3), 4.0, dt.datetime(2013, 1, 1), "p1")]
    rows += [(90005, 2, "CPI_ALL", dt.date(2011, 1, 3), 7.0, dt.datetime(2011, 2, 1), "p1")]
    rows += [(90006, 2, "CPI_ALL", dt.date(2011, 1, 3), 6.0, dt.datetime(2011, 2, 1), "p1")]  # tie: larger id wins
    return rows


@pytest.fixture(scope="module")
def inputs(spark):
    obs = spark.createDataFrame(made_up_rows(), OBSERVATIONS_SCHEMA)
    cat = spark.createDataFrame(CATALOG, "series_code string, frequency string, method string, column_name string, unit string, divisor double")
    ent = spark.createDataFrame([(1, "A"), (2, "B")], "entity_id long, entity_code string")
    return obs, cat, ent


def rows_of(df, cols=MG.CURRENT_COLUMNS):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_batches_equal_rebuild_any_order_and_resume(spark, inputs, scratch):
    obs, cat, ent = inputs
    valid = O.valid_observations(obs, cat, ent)
    want = rows_of(O.current_values(valid))
    state = str(scratch / "merge_a")
    assert MG.merge_batches(spark, valid, state, months_per_commit=5, max_commits=2) is not None
    got = MG.merge_batches(spark, valid, state, months_per_commit=5)  # resumes after the stop
    assert rows_of(got) == want
    assert rows_of(MG.merge_batches(spark, valid, state, months_per_commit=5)) == want  # rerun skips all
    months = sorted(r[0] for r in MG.stage_deliveries(valid).select("load_month").distinct().collect())
    random.Random(1).shuffle(months)
    other = MG.merge_batches(spark, valid, str(scratch / "merge_b"), months_per_commit=7, order=months)
    assert rows_of(other) == want


def test_stopped_batch_loses_nothing_and_new_months_arrive(spark, inputs, scratch):
    obs, cat, ent = inputs
    valid = O.valid_observations(obs, cat, ent)
    early, state = valid.filter("loaded_at < '2011-01-01'"), scratch / "merge_c"
    want = rows_of(O.current_values(early))
    assert rows_of(MG.merge_batches(spark, early, str(state))) == want
    # A stop halfway leaves a version without its end mark; these rows are made up.
    current = str(state / "current")
    MG.write_version(early.select(*MG.CURRENT_COLUMNS).withColumns({"value": F.lit(-1.0), "obs_year": F.year("obs_date")}), current, MG.CURRENT_PARTITIONS)
    max(state.glob("current/version=*")).joinpath("_SUCCESS").unlink()
    assert rows_of(MG.read_current(spark, current)) == want
    assert rows_of(MG.merge_batches(spark, valid, str(state))) == rows_of(O.current_values(valid))


def test_month_that_goes_on_filling_is_completed(spark, inputs, scratch):
    obs, cat, ent = inputs
    valid, state = O.valid_observations(obs, cat, ent).filter("loaded_at < '2011-01-01'"), str(scratch / "merge_d")
    MG.merge_batches(spark, valid.filter("obs_id % 2 = 0"), state)
    assert rows_of(MG.merge_batches(spark, valid, state)) == rows_of(O.current_values(valid))


def test_streams_equal_batch_results(spark, inputs, scratch):
    obs, cat, ent = inputs
    landing = str(scratch / "landing")
    obs.repartitionByRange(6, "loaded_at", "obs_id").write.parquet(landing)
    valid = O.valid_observations(obs, cat, ent)
    current = ST.stream_current_values(spark, landing, cat, ent, str(scratch / "stream_a"), max_files_per_trigger=2)
    assert rows_of(current) == rows_of(O.current_values(valid))
    quarterly = ST.stream_quarterly_values(spark, landing, cat, ent, str(scratch / "stream_b"), max_files_per_trigger=1)
    want = O.resample_by_catalog(obs, cat, ent)
    cols = ("entity_id", "series_code", "period", "value", "n_obs")
    assert rows_of(quarterly, cols) == rows_of(want, cols)
    # A restarted stream with nothing new changes nothing.
    again = ST.stream_current_values(spark, landing, cat, ent, str(scratch / "stream_a"), max_files_per_trigger=2)
    assert rows_of(again) == rows_of(current)


def test_many_small_files_share_a_batch(spark, inputs, scratch):
    obs, cat, ent = inputs
    landing, state = str(scratch / "landing_small"), scratch / "stream_small"
    obs.repartition(12).write.parquet(landing)
    current = ST.stream_current_values(spark, landing, cat, ent, str(state))
    assert rows_of(current) == rows_of(O.current_values(O.valid_observations(obs, cat, ent)))
    assert len(list(state.glob("current/version=*"))) == 1


def test_merging_a_batch_writes_no_more_than_the_batch(spark, inputs, scratch):
    obs, cat, ent = inputs
    valid, path = O.valid_observations(obs, cat, ent), str(scratch / "merge_small")
    MG.upsert_current(spark, path, valid)
    one = valid.orderBy(F.desc("loaded_at"), F.desc("obs_id")).limit(1)
    assert rows_of(MG.upsert_current(spark, path, one)) == rows_of(one)
    assert spark.read.parquet(f"{path}/version=2").count() == 1
    assert rows_of(MG.read_current(spark, path)) == rows_of(O.current_values(valid))


def test_quarters_are_revised_once_for_many_small_files(spark, inputs, scratch):
    obs, cat, ent = inputs
    landing, state = str(scratch / "landing_quarters"), scratch / "stream_quarters"
    obs.repartition(5).write.parquet(landing)
    ST.stream_quarterly_values(spark, landing, cat, ent, str(state))
    assert len(list(state.glob("quarterly/version=*"))) == 1


def test_a_batch_is_resampled_once(spark, inputs, scratch, monkeypatch):
    obs, cat, ent = inputs
    valid, current, quarterly = O.valid_observations(obs, cat, ent), str(scratch / "once/current"), str(scratch / "once/quarterly")
    plans, write = [], MG.write_version

    def noted(df, path, *args, **kwargs):
        if path == quarterly:
            plans.append(df._jdf.queryExecution().optimizedPlan().toString())
        return write(df, path, *args, **kwargs)

    monkeypatch.setattr(MG, "write_version", noted)
    for batch in (valid.filter("obs_id % 3 > 0"), valid.filter("obs_id % 3 = 0"), valid.limit(0)):
        MG.upsert_quarters(spark, current, quarterly, MG.upsert_current(spark, current, batch), cat)
    cols = ("entity_id", "series_code", "period", "value", "n_obs")
    assert rows_of(MG.read_quarterly(spark, quarterly), cols) == rows_of(O.resample_by_catalog(obs, cat, ent), cols)
    assert plans[0].count("Relation [") - plans[0].count("LocalRelation [") == 1  # the first batch is all there is
    assert plans[1].count("AS n_obs") == 1
