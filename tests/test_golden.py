"""A hand-worked base table: five customers whose every row is chosen to pin one rule."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from churnlens.config import ChurnParams
from churnlens.plans.features import churn_base_table
from churnlens.sources.raw import SCHEMAS

D = dt.date


def _frame(spark, table, rows):
    """Rows given as dicts; columns not named are NULL."""
    names = SCHEMAS[table].fieldNames()
    return spark.createDataFrame([tuple(r.get(c) for c in names) for r in rows], SCHEMAS[table])


@pytest.fixture(scope="module")
def golden(spark):
    subscribers = _frame(spark, "subscribers", [
        {"customer_id": 0, "region_code": 1}, {"customer_id": 1, "region_code": 3},
        {"customer_id": 2, "region_code": 5}, {"customer_id": 3, "region_code": 5},
        {"customer_id": 4, "region_code": 10},
    ])
    plans = _frame(spark, "meal_plans", [
        {"formula_id": 10, "formula_type": "REG", "duration_months": 1},
        {"formula_id": 11, "formula_type": "CAM", "duration_months": 12},
        {"formula_id": 12, "formula_type": "REG", "duration_months": 6},
    ])
    common = {"payment_type": "CARD", "meals_regular": 10, "product_name": "Chef Flex (excl. staff)"}
    subscriptions = _frame(spark, "subscriptions", [
        {**common, "subscription_id": 100, "customer_id": 0, "formula_id": 10, "start_date": D(2018, 12, 1),
         "end_date": D(2018, 12, 31), "renewal_date": "NA", "payment_status": "Paid", "total_discount": "0"},
        {**common, "subscription_id": 101, "customer_id": 0, "formula_id": 10, "start_date": D(2019, 1, 1),
         "end_date": D(2019, 1, 31), "renewal_date": "2019-01-31", "payment_status": "Not Paid",
         "total_discount": "0.50"},
        {**common, "subscription_id": 16777216, "customer_id": 1, "formula_id": 11, "start_date": D(2018, 1, 1),
         "end_date": D(2019, 1, 1), "renewal_date": "NA", "payment_status": "Paid", "total_discount": "NA"},
        {**common, "subscription_id": 16777217, "customer_id": 2, "formula_id": 11, "start_date": D(2017, 3, 1),
         "end_date": D(2018, 2, 28), "renewal_date": "2018-02-28", "payment_status": "Paid",
         "total_discount": "12.75"},
        {**common, "subscription_id": 104, "customer_id": 3, "formula_id": 99, "start_date": D(2018, 6, 1),
         "end_date": D(2019, 6, 1), "renewal_date": "2019-06-01", "payment_status": "Paid", "total_discount": "0"},
    ])
    ts = dt.datetime(2019, 3, 1, tzinfo=dt.timezone.utc)
    deliveries = _frame(spark, "deliveries", [
        {"delivery_id": 1, "subscription_id": 100, "delivery_class": "NOR", "delivery_type": "drop off",
         "delivery_date": D(2018, 12, 5), "recorded_at": ts},
        {"delivery_id": 2, "subscription_id": 101, "delivery_class": None, "delivery_type": "delivery w/ staff",
         "delivery_date": D(2019, 1, 5), "recorded_at": ts},
        {"delivery_id": 3, "subscription_id": 16777216, "delivery_class": "ABN",
         "delivery_type": "delivery w/o staff", "delivery_date": D(2018, 5, 5), "recorded_at": ts},
        {"delivery_id": 4, "subscription_id": 16777217, "delivery_class": "NOR", "delivery_type": "drop off",
         "delivery_date": D(2017, 5, 5), "recorded_at": ts},
        {"delivery_id": 5, "subscription_id": 555, "delivery_class": "NOR", "delivery_type": "drop off",
         "delivery_date": D(2018, 5, 5), "recorded_at": ts},
    ])
    base_complaint = {"product_id": "1", "product_name": "Chef Flex (excl. staff)", "complaint_type_id": "6",
                      "complaint_type_desc": "other", "feedback_type_id": "NA", "feedback_type_desc": "NA",
                      "recorded_at": ts}
    complaints = _frame(spark, "complaints", [
        {**base_complaint, "complaint_id": 1, "customer_id": 1, "complaint_date": D(2019, 1, 22),
         "solution_type_id": "NA", "solution_type_desc": "NA"},
        {**base_complaint, "complaint_id": 1, "customer_id": 1, "complaint_date": D(2019, 1, 22),
         "solution_type_id": "NA", "solution_type_desc": "NA"},
        {**base_complaint, "complaint_id": 2, "customer_id": 1, "complaint_date": D(2018, 6, 1),
         "solution_type_id": "4", "solution_type_desc": "other"},
        {**base_complaint, "complaint_id": 3, "customer_id": 4, "complaint_date": D(2019, 2, 1),
         "solution_type_id": "1", "solution_type_desc": "refund"},
    ])
    params = ChurnParams(cutoff=D(2019, 1, 1), as_of=D(2019, 2, 1))
    base = churn_base_table(subscribers, plans, subscriptions, deliveries, complaints, params)
    return {r["customer_id"]: r for r in base.collect()}


EXPECTED = {
    # customer: n_subscriptions, coverage_end, tenure_days, n_discounts, sum_total_discount,
    #           deliveries_normal, n_complaints, solution_na, complaint_recency_days, churn
    0: (2, D(2019, 2, 28), 61, 1, Decimal("0.50"), 1, 0, 0, 0, 0),
    1: (1, D(2019, 1, 1), 365, 0, Decimal("0.00"), 0, 2, 1, 10, 1),
    2: (1, D(2019, 2, 28), 364, 1, Decimal("12.75"), 1, 0, 0, 0, 0),
    3: (1, None, 365, 0, Decimal("0.00"), 0, 0, 0, 0, 1),
    4: (0, None, 0, 0, Decimal("0.00"), 0, 1, 0, 0, 1),
}
COLUMNS = ("n_subscriptions", "coverage_end", "tenure_days", "n_discounts", "sum_total_discount",
           "deliveries_normal", "n_complaints", "solution_na", "complaint_recency_days", "churn")


def test_exactly_the_five_customers(golden):
    assert sorted(golden) == [0, 1, 2, 3, 4]


@pytest.mark.parametrize("customer", sorted(EXPECTED))
def test_golden_row(golden, customer):
    got = tuple(golden[customer][c] for c in COLUMNS)
    assert got == EXPECTED[customer]


def test_region_flags_skip_reference_region(golden):
    assert all(golden[1][f"region_{r}"] == 0 for r in (1, 2, 4, 5, 6, 7, 8, 9, 10))
    assert golden[4]["region_10"] == 1 and golden[0]["region_1"] == 1
