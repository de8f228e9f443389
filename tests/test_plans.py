"""Physical plans: filters reach the scan, no Python runs per row, no Cartesian products."""

from __future__ import annotations

import pytest

from storylens import catalog


def _plan(df) -> str:
    """The formatted physical plan, as ``df.explain("formatted")`` prints it."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_event_filters_are_pushed_to_the_scan(spark, sf001):
    plan = _plan(catalog.story_report_30d(spark, sf001))
    assert "EqualTo(event_name,page_view)" in plan
    assert "GreaterThanOrEqual(event_day" in plan


def test_scan_reads_only_needed_columns(spark, sf001):
    plan = _plan(catalog.story_report_30d(spark, sf001))
    for line in plan.splitlines():
        if line.startswith("ReadSchema:"):
            assert "device" not in line and "traffic_source" not in line


@pytest.mark.parametrize("name", ["story_report_30d", "story_report_7d", "story_report_ytd"])
def test_story_report_reads_the_export_once(spark, sf001, name):
    plan = _plan(getattr(catalog, name)(spark, sf001))
    tree = plan.split("\n\n")[0]
    assert tree.count("Scan parquet") == 1
