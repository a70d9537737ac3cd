"""Reports agree with their reference SQL on the shared test tables."""

from __future__ import annotations

import pytest

from churnlens import jobs
from churnlens.plans import operations_sql, reports_sql
from tests.compare import assert_same_rows
from tests.conftest import duck_views

CASES = {
    "churn_rate_by_region": reports_sql.CHURN_RATE_BY_REGION_SQL,
    "churn_rate_by_plan_type": reports_sql.CHURN_RATE_BY_PLAN_TYPE_SQL,
    "churn_rate_by_start_cohort": reports_sql.CHURN_RATE_BY_START_COHORT_SQL,
    "churn_label_at_cutoffs": reports_sql.CHURN_LABEL_AT_CUTOFFS_SQL,
    "churn_rate_by_tenure_band": reports_sql.CHURN_RATE_BY_TENURE_BAND_SQL,
    "churn_rate_by_payment_band": reports_sql.CHURN_RATE_BY_PAYMENT_BAND_SQL,
    "complaint_recency_buckets": reports_sql.COMPLAINT_RECENCY_BUCKETS_SQL,
    "complaints_before_coverage_end": reports_sql.COMPLAINTS_BEFORE_COVERAGE_END_SQL,
    "top_spenders": reports_sql.TOP_SPENDERS_SQL,
    "base_table_preview": reports_sql.BASE_TABLE_PREVIEW_SQL,
    "top_complainers": reports_sql.TOP_COMPLAINERS_SQL,
    "heuristic_ranking_quality": reports_sql.HEURISTIC_RANKING_QUALITY_SQL,
    "feature_means_by_label": reports_sql.FEATURE_MEANS_BY_LABEL_SQL,
    "feature_vectors_long": reports_sql.FEATURE_VECTORS_LONG_SQL,
    "feature_label_correlation": reports_sql.FEATURE_LABEL_CORRELATION_SQL,
    "delivery_health_by_month": operations_sql.DELIVERY_HEALTH_BY_MONTH_SQL,
    "abnormal_delivery_leaders": operations_sql.ABNORMAL_DELIVERY_LEADERS_SQL,
    "fulfilment_ratio": operations_sql.FULFILMENT_RATIO_SQL,
    "delivery_count_distribution": operations_sql.DELIVERY_COUNT_DISTRIBUTION_SQL,
    "complaint_reason_by_product": operations_sql.COMPLAINT_REASON_BY_PRODUCT_SQL,
    "complaint_resolution_matrix": operations_sql.COMPLAINT_RESOLUTION_MATRIX_SQL,
    "region_plan_mix": operations_sql.REGION_PLAN_MIX_SQL,
    "monthly_revenue": operations_sql.MONTHLY_REVENUE_SQL,
    "revenue_by_plan": operations_sql.REVENUE_BY_PLAN_SQL,
    "renewal_rate_by_duration": operations_sql.RENEWAL_RATE_BY_DURATION_SQL,
    "discount_usage_by_region": operations_sql.DISCOUNT_USAGE_BY_REGION_SQL,
    "unpaid_exposure": operations_sql.UNPAID_EXPOSURE_SQL,
    "late_arrival_report": operations_sql.LATE_ARRIVAL_REPORT_SQL,
    "epoch_seconds_dates": operations_sql.EPOCH_SECONDS_DATES_SQL,
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_report_matches_reference_sql(spark, test_data_root, folder, name):
    data_dir = f"{test_data_root}/{folder}"
    actual = getattr(jobs, name)(spark, data_dir).toPandas()
    expected = duck_views(data_dir).sql(CASES[name]).df()
    assert list(actual.columns) == list(expected.columns)
    assert_same_rows(actual, expected)
