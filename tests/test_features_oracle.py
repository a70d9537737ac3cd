"""The feature jobs agree with their reference SQL on the shared test tables."""

from __future__ import annotations

import pytest

from churnlens import jobs
from churnlens.plans import features_sql
from tests.compare import assert_same_rows
from tests.conftest import duck_views

CASES = {
    "subscriber_features": features_sql.SUBSCRIBER_FEATURES_SQL,
    "delivery_features": features_sql.DELIVERY_FEATURES_SQL,
    "meal_plan_dimension": features_sql.MEAL_PLAN_DIMENSION_SQL,
    "subscription_facts": features_sql.SUBSCRIPTION_FACTS_SQL,
    "subscription_rollup": features_sql.SUBSCRIPTION_ROLLUP_SQL,
    "complaint_features": features_sql.COMPLAINT_FEATURES_SQL,
    "churn_base_table": features_sql.CHURN_BASE_TABLE_SQL,
    "model_table": features_sql.MODEL_TABLE_SQL,
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, test_data_root, folder, name):
    data_dir = f"{test_data_root}/{folder}"
    actual = getattr(jobs, name)(spark, data_dir).toPandas()
    expected = duck_views(data_dir).sql(CASES[name]).df()
    assert list(actual.columns) == list(expected.columns)
    assert_same_rows(actual, expected)
