"""Plan shape: no Python evaluation, top-1 rankings limited before the shuffle, no cross
join except with one-row results, and projections pushed into the stored parse."""

import os

import pytest

from partnerlake import jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", [
    "stg_businesses", "dim_business_profile", "dim_contact", "metric_user_adoption", "kpi_scorecard",
    "daily_business_snapshot", "lead_lifecycle", "revenue_growth", "geographic_coverage",
])
def test_no_python_and_no_unbounded_cross_join(spark, data_dir, name):
    plan = _plan(getattr(jobs, name)(spark, os.path.join(data_dir, "sf0.001")))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "CartesianProduct" not in plan


def test_latest_state_is_limited_before_the_shuffle(spark, data_dir):
    plan = _plan(jobs.stg_businesses(spark, os.path.join(data_dir, "sf0.001")))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_scan_reads_only_needed_payload_fields(spark, data_dir):
    df = jobs.metric_funnel_daily(spark, os.path.join(data_dir, "sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "record_content" not in plan.split("ReadSchema")[-1]
