"""Physical plans of the feature jobs: JVM-only expressions, pruned scans, no single-task windows."""

from __future__ import annotations

import pytest

from churnlens import jobs

FEATURE_JOBS = ["delivery_features", "subscription_facts", "subscription_rollup", "complaint_features",
                "model_table", "churn_rate_by_region", "monthly_revenue", "cleaning_row_counts"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", FEATURE_JOBS)
def test_no_python_in_feature_plans(spark, sf_small, name):
    plan = _plan(getattr(jobs, name)(spark, sf_small))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "MapInPandas" not in plan and "PythonUDF" not in plan


def test_delivery_scan_reads_only_needed_columns(spark, sf_small):
    plan = _plan(jobs.delivery_features(spark, sf_small))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "recorded_at" not in scan and "delivery_id" not in scan


def test_base_table_has_no_unpartitioned_window(spark, sf_small):
    plan = _plan(jobs.build_base_table(spark, sf_small))
    assert "Window" not in plan
    assert "SinglePartition" not in plan
