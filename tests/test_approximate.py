"""Approximate aggregates stay within their stated error."""

from __future__ import annotations

import math

from compare import duck_connection
from macropanel import jobs
from macropanel.plans import feeds_sql as FS


def test_quantiles_within_one_percent_of_rank(spark, tables):
    exact = {r[0]: (r[1], r[2]) for r in duck_connection(tables).sql(FS.SERIES_VALUE_LISTS_SQL).fetchall()}
    got = jobs.approx_value_quantiles(spark, str(tables)).collect()
    assert {r.series_code for r in got} == set(exact)
    for r in got:
        n, vals = exact[r.series_code]
        assert r.n == n
        for q, v in ((0.5, r.p50), (0.9, r.p90)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks and min(abs(k - target) for k in ranks) <= max(1, 0.01 * n)


def test_distinct_entities_within_five_percent(spark, tables):
    exact = {(r[0], r[1]): r[2] for r in duck_connection(tables).sql(FS.DISTINCT_ENTITIES_SQL).fetchall()}
    got = {(r.series_code, r.year): r.entities for r in jobs.approx_distinct_entities(spark, str(tables)).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[k] - exact[k]) <= 0.05 * exact[k] for k in exact)
