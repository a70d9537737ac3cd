"""Coverage jobs agree with their reference SQL on the shared test tables."""

from __future__ import annotations

import pytest

from churnlens import jobs
from churnlens.plans import coverage_sql
from tests.compare import assert_same_rows
from tests.conftest import duck_views

CASES = {
    "monthly_active_subscribers": coverage_sql.MONTHLY_ACTIVE_SUBSCRIBERS_SQL,
    "cohort_retention_curve": coverage_sql.COHORT_RETENTION_CURVE_SQL,
    "subscription_spells": coverage_sql.SUBSCRIPTION_SPELLS_SQL,
    "coverage_gap_stats": coverage_sql.COVERAGE_GAP_STATS_SQL,
    "renewal_chains": coverage_sql.RENEWAL_CHAINS_SQL,
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_coverage_job_matches_reference_sql(spark, test_data_root, folder, name):
    data_dir = f"{test_data_root}/{folder}"
    actual = getattr(jobs, name)(spark, data_dir).toPandas()
    expected = duck_views(data_dir).sql(CASES[name]).df()
    assert list(actual.columns) == list(expected.columns)
    assert_same_rows(actual, expected)
