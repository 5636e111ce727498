"""Plan shape: no Cartesian products, no single-partition windows or sorts,
Python only where the grouped trend filter or the workbook decoder needs it,
and pruned, filtered scans of the observations."""

from __future__ import annotations

import contextlib
import io

import pytest

from macropanel import jobs

PLAIN = [
    "ingest_observations", "resample_by_catalog", "wide_quarterly_panel", "yoy_growth_panel",
    "interpolate_quarterly_gaps", "series_diagnostics_report", "zone_composite_all_series", "external_series",
    "workbook_row_series", "workbook_release_revisions", "revision_report", "null_periods",
]


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="simple")
    return out.getvalue()


@pytest.mark.parametrize("name", PLAIN)
def test_plan_shape(spark, small_tables, name):
    plan = plan_text(getattr(jobs, name)(spark, str(small_tables)))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "SinglePartition", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in plan, f"{name} plan holds {bad}"


def test_trend_filter_is_the_only_python(spark, small_tables):
    plan = plan_text(jobs.hp_trend(spark, str(small_tables)))
    assert "FlatMapGroupsInPandas" in plan and "BatchEvalPython" not in plan


def test_observation_scan_is_pruned_and_filtered(spark, small_tables):
    plan = plan_text(jobs.resample_by_catalog(spark, str(small_tables)))
    scan = next(line for line in plan.splitlines() if "FileScan parquet" in line and "observations" in line)
    assert "provider" not in scan.split("ReadSchema")[1]
    assert "GreaterThanOrEqual(obs_date" in scan and "IsNotNull(value)" in scan
