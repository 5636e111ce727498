"""Stored monthly summaries against exact ranks, also after late and revised values."""

from __future__ import annotations

import math
import random
from bisect import bisect_left, bisect_right
from datetime import date, timedelta

from macropanel.plans import summaries as SM

SHAPE = "entity_id long, series_code string, obs_date date, value double"


def check(got, rows) -> None:
    months = {(c, d.year * 12 + d.month - 1) for _, c, d, _ in rows}
    assert len(got) == len(months)
    for r in got:
        month = int(r.month[:4]) * 12 + int(r.month[5:]) - 1
        assert (r.series_code, month) in months
        values = sorted(v for _, c, d, v in rows if c == r.series_code and month - 11 <= d.year * 12 + d.month - 1 <= month)
        assert r.n == len(values)
        for name, q in SM.QUANTILES:
            rank, low, high = math.ceil(q * r.n), bisect_left(values, r[name]) + 1, bisect_right(values, r[name])
            assert low <= high, "the quantile is one of the values"
            assert max(low - rank, rank - high) <= max(1, 0.01 * r.n)


def test_ranks_stay_in_bound_after_late_values(spark, scratch):
    rng = random.Random(5)
    days = [date(2020, 1, 1) + timedelta(i) for i in range(700)]
    rows = {(e, "DAILY", d): rng.gauss(0, 1) for e in range(30) for d in days}
    rows |= {(e, "RARE", d): float(rng.randrange(5)) for e in range(3) for d in days[::90]}
    path = str(scratch / "month-summaries")
    table = lambda: spark.createDataFrame([(e, c, d, v) for (e, c, d), v in rows.items()], SHAPE).repartition(6)
    flat = lambda: [(e, c, d, v) for (e, c, d), v in rows.items()]
    first = SM.update_summaries(spark, table(), path)
    check(SM.rolling_quantiles(first).collect(), flat())
    before = {(r.series_code, r.month): bytes(r.sketch) for r in first.collect()}

    rows[3, "DAILY", days[40]] = 99.0  # revised
    rows[77, "RARE", date(2019, 5, 5)] = 2.5  # late, in a month of its own
    second = SM.update_summaries(spark, table(), path)
    check(SM.rolling_quantiles(second).collect(), flat())
    after = {(r.series_code, r.month): bytes(r.sketch) for r in second.collect()}
    assert {k for k in after if after[k] != before.get(k)} == {("DAILY", 2020 * 12 + 1), ("RARE", 2019 * 12 + 4)}
    versions = len(list((scratch / "month-summaries").glob("version=*")))
    SM.update_summaries(spark, table(), path)
    assert len(list((scratch / "month-summaries").glob("version=*"))) == versions  # nothing new, nothing written
