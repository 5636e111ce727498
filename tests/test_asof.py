"""As-of joins against a lookup of every row."""

from __future__ import annotations

import random
from datetime import date, timedelta

from pyspark.sql import functions as F

from macropanel import jobs
from macropanel.operators.asof import join_as_of


def test_equals_lookup_of_every_row(spark):
    """Keys with long gaps, early days, equal times on both sides, ties, repeated rows and nulls."""
    rng = random.Random(7)
    day = lambda: date(2015, 1, 1) + timedelta(rng.randrange(4000))
    right = [(rng.choice([1, 2, 3, None]), day(), rng.random(), "r") for _ in range(120)] + [(1, None, 0.5, "r"), (4, date(2016, 5, 5), 1.0, "r"), (4, date(2016, 5, 5), 2.0, "r")]
    left = [(rng.choice([1, 2, 3, 5, None]), day(), i) for i in range(500)] + [(1, None, 500), (4, date(2024, 1, 1), 501), (4, date(2016, 5, 5), 502), (4, date(2016, 5, 4), 503)]
    left += [(k, d, 504) for k, d, *_ in right[:40]] + left[:20]
    got = join_as_of(spark.createDataFrame(left, "k int, day date, n int").repartition(7), spark.createDataFrame(right, "k int, day date, rate double, note string"),
                     ["k"], "day", ["rate", "note"], F.year("day")).collect()

    def found(k, d):
        before = [(x, rate) for key, x, rate, _ in right if key is not None and key == k and x and d and x <= d]
        return (max(before)[1], "r") if before else (None, None)

    key = lambda r: tuple((x is None, x) if x is not None else (True, 0) for x in r)
    assert sorted(map(tuple, got), key=key) == sorted(((k, d, n, *found(k, d)) for k, d, n in left), key=key)


def test_rates_as_of_day(spark, small_tables):
    root = str(small_tables)
    current = jobs.current(spark, root).collect()
    daily = {r.series_code for r in spark.read.parquet(f"{root}/series_catalog.parquet").collect() if r.frequency == "D"} - {"RATE_POLICY_D"}
    rates = {e: sorted((r.obs_date, r.value) for r in current if r.entity_id == e and r.series_code == "RATE_POLICY_D") for e in {r.entity_id for r in current}}
    want = set()
    for r in current:
        if r.series_code in daily:
            before = [x for x in rates[r.entity_id] if x[0] <= r.obs_date][-1:] or [(None, None)]
            want.add((r.entity_id, r.series_code, r.obs_date, r.value, before[0][1], before[0][0]))
    got = jobs.rates_as_of_day(spark, root).collect()
    assert len(got) == len(want) and set(map(tuple, got)) == want
