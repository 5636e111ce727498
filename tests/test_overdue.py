"""Overdue series from a stream: any order, any batches, stops and replays.  All deliveries are made up."""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta

import pytest

from macropanel.sources.tables import OBSERVATIONS_SCHEMA
from macropanel.streaming.overdue import DUE_DAYS, OverdueWatch, watch_overdue_series

SERIES = {"FX_USD": "D", "CPI_ALL": "M"}


def deliveries():
    rng, rows = random.Random(5), []
    for entity in (1, 2, 3):
        for code in SERIES:
            day, loaded = date(2015, 1, 1), datetime(2015, 1, 2)
            for _ in range(60 if entity < 3 else 8):
                loaded += timedelta(days=rng.choice([1, 3, 7, 8, 30, 71]))
                day += timedelta(days=rng.choice([-20, 0, 1, 5, 30]))
                rows.append((len(rows), entity, code, day, 1.0, loaded, "p"))
                if rng.random() < 0.3:
                    rows.append((len(rows), entity, code, day + timedelta(days=1), 1.0, loaded, "p"))
    return rows


def expected(rows):
    out, clock = set(), max(r[5] for r in rows)
    for key in {(r[1], r[2]) for r in rows}:
        news, latest = [], date.min
        loads = sorted({r[5] for r in rows if (r[1], r[2]) == key})
        for at in loads:
            day = max(r[3] for r in rows if (r[1], r[2]) == key and r[5] == at)
            if day > latest:
                news.append((at, day))
                latest = day
        for i, (at, day) in enumerate(news):
            due = at + timedelta(days=DUE_DAYS[SERIES[key[1]]])
            if clock > due and not any(due >= later for later, _ in news[i + 1:]):
                out.add((*key, at, day, due))
    return out


@pytest.fixture(scope="module")
def catalog(spark):
    return spark.createDataFrame(list(SERIES.items()), "series_code string, frequency string")


def batches(spark, rows, n):
    size = -(-len(rows) // n)
    return [spark.createDataFrame(rows[i:i + size], OBSERVATIONS_SCHEMA) for i in range(0, len(rows), size)]


def test_each_silence_is_reported_once_as_it_falls_due(spark, catalog, scratch):
    rows = sorted(deliveries(), key=lambda r: r[5])
    state = str(scratch / "overdue-in-order")
    for number, batch in enumerate(batches(spark, rows, 5)):
        watch = OverdueWatch(catalog, state) if number in (0, 3) else watch  # a stop and a restart
        watch.add(batch, number)
        watch.add(batch, number)  # a replay after a stop between the two commits
        if number == 2:
            early = {tuple(r) for r in watch.reports(spark).collect()}
            assert early == expected(rows[:3 * -(-len(rows) // 5)])
    reports = [tuple(r) for r in watch.reports(spark).collect()]
    assert len(reports) == len(set(reports)) and set(reports) == expected(rows)
    assert {tuple(r) for r in watch.settled(spark).collect()} == expected(rows)


def test_settled_result_in_any_order(spark, catalog, scratch):
    rows = deliveries()
    random.Random(1).shuffle(rows)
    watch = OverdueWatch(catalog, str(scratch / "overdue-shuffled"))
    for number, batch in enumerate(batches(spark, rows, 4)):
        watch.add(batch, number)
    settled = [tuple(r) for r in watch.settled(spark).collect()]
    assert len(settled) == len(set(settled)) and set(settled) == expected(rows)


def test_stream_resumes_with_new_files(spark, catalog, scratch):
    rows = sorted(deliveries(), key=lambda r: r[5])
    source, state = str(scratch / "overdue-source"), str(scratch / "overdue-stream")
    entities = spark.createDataFrame([(1,), (2,), (3,)], "entity_id long")
    empty, *parts = [spark.createDataFrame([], OBSERVATIONS_SCHEMA), *batches(spark, rows, 2)]
    empty.coalesce(1).write.mode("append").parquet(source)
    assert watch_overdue_series(spark, source, catalog, entities, state).count() == 0
    for part in parts:
        part.coalesce(1).write.mode("append").parquet(source)
        found = watch_overdue_series(spark, source, catalog, entities, state)
    assert {tuple(r) for r in found.collect()} == expected(rows)


def test_many_small_files_share_a_batch(spark, catalog, scratch):
    rows, source, state = deliveries(), str(scratch / "overdue-small"), scratch / "overdue-small-state"
    entities = spark.createDataFrame([(1,), (2,), (3,)], "entity_id long")
    spark.createDataFrame(rows, OBSERVATIONS_SCHEMA).repartition(5).write.parquet(source)
    found = watch_overdue_series(spark, source, catalog, entities, str(state))
    assert {tuple(r) for r in found.collect()} == expected(rows)
    assert len(list(state.glob("commits/batch=*"))) == 1
