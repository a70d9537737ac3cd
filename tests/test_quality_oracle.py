"""Data-quality jobs agree with their reference SQL on the shared test tables."""

from __future__ import annotations

import pytest

from churnlens import jobs
from churnlens.plans import quality_sql
from tests.compare import assert_same_rows
from tests.conftest import duck_views

CASES = {
    "cleaning_row_counts": quality_sql.CLEANING_ROW_COUNTS_SQL,
    "null_counts": quality_sql.NULL_COUNTS_SQL,
    "column_describe": quality_sql.COLUMN_DESCRIBE_SQL,
    "column_quartiles": quality_sql.COLUMN_QUARTILES_SQL,
    "distinct_value_counts": quality_sql.DISTINCT_VALUE_COUNTS_SQL,
    "grain_check": quality_sql.GRAIN_CHECK_SQL,
    "duplicate_row_report": quality_sql.DUPLICATE_ROW_REPORT_SQL,
    "orphan_reference_report": quality_sql.ORPHAN_REFERENCE_REPORT_SQL,
    "raw_source_validation": quality_sql.RAW_SOURCE_VALIDATION_SQL,
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_quality_job_matches_reference_sql(spark, test_data_root, folder, name):
    data_dir = f"{test_data_root}/{folder}"
    actual = getattr(jobs, name)(spark, data_dir).toPandas()
    expected = duck_views(data_dir).sql(CASES[name]).df()
    assert list(actual.columns) == list(expected.columns)
    assert_same_rows(actual, expected, rel=1e-7)
