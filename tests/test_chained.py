"""Zone price chains with made-up members and prices."""

from __future__ import annotations

from datetime import date

import pytest

from macropanel.plans.chained import chain_breaks, chained_zone_prices

PRICES = "entity_id long, series_code string, obs_date date, value double"
MEMBERS = "member_id long, zone_code string, entity_id long, weight double, valid_from date"


def index(spark, prices, members):
    current = spark.createDataFrame([(e, "CPI_ALL", date(2020, m, d), v) for e, m, d, v in prices], PRICES)
    return chained_zone_prices(current, spark.createDataFrame(members, MEMBERS))


def test_joining_leaving_and_missing_members_do_not_move_the_level(spark):
    """All prices rise by 1% a month; entity 2 joins in March at ten times the level and misses May; nothing is priced in July."""
    start = date(2019, 1, 1)
    members = [(1, "Z", 1, 0.7, start), (2, "Z", 2, 0.3, date(2020, 3, 1)), (2, "Z", 2, 0.3, date(2020, 3, 1)), (3, "Z", 3, None, start), (4, "Z", 1, 0.2, date(2020, 4, 2)), (5, "Z", 3, -1.0, start)]
    prices = [(1, m, 1, 50 * 1.01**m) for m in range(1, 10) if m != 7] + [(2, m, 1, 500 * 1.01**m) for m in range(1, 10) if m not in (5, 7)]
    prices += [(1, 2, 15, 50 * 1.01**2), (1, 2, 20, 0.0), (3, 2, 1, 9.0)]
    found = index(spark, prices, members)
    rows = {r.month: r for r in found.collect()}
    assert sorted(rows) == [f"2020-0{m}" for m in (1, 2, 3, 4, 5, 6, 8, 9)]
    for m in range(1, 7):
        assert rows[f"2020-0{m}"].price_index == pytest.approx(100 * 1.01 ** (m - 1), rel=1e-12)
    assert [rows[f"2020-0{m}"].members_used for m in (1, 2, 3, 4, 5, 6, 8, 9)] == [0, 1, 1, 2, 1, 1, 0, 2]
    assert (rows["2020-08"].price_index, rows["2020-08"].link, rows["2020-08"].chain) == (100.0, None, 2)
    (gap,) = chain_breaks(found).collect()
    assert (gap.zone_code, gap.month, gap.chain, gap.last_month) == ("Z", "2020-08", 2, "2020-06")


def test_this_months_weights_count(spark):
    members = [(1, "Z", 1, 1.0, date(2019, 1, 1)), (2, "Z", 2, 1.0, date(2019, 1, 1)), (3, "Z", 2, 3.0, date(2020, 2, 1)), (4, "Z", 2, 1.0, date(2020, 2, 1)), (9, "Y", 7, 1.0, date(2019, 1, 1))]
    rows = index(spark, [(1, 1, 1, 10.0), (2, 1, 1, 10.0), (1, 2, 1, 20.0), (2, 2, 1, 10.0), (2, 3, 1, 10.0)], members).orderBy("month").collect()
    assert [r.price_index for r in rows] == pytest.approx([100, 150, 150])


def test_empty_tables(spark):
    assert index(spark, [], []).count() == 0
