"""Cases at the edge of precision: microseconds, large degrees of freedom, unknown payment status, long chains."""

from __future__ import annotations

import datetime as dt
import math

import pytest

from churnlens.plans.coverage import merge_chains_sharing_ids
from churnlens.plans.modeling import chi2_upper_tail
from churnlens.plans.reports import payment_band
from churnlens.streaming.feeds import row_hash


def test_rows_one_microsecond_apart_have_their_own_fingerprint(spark):
    at = dt.datetime(2019, 1, 1, 12, 0, 0, 1)
    rows = spark.createDataFrame([(1, at), (1, at + dt.timedelta(microseconds=1)), (1, at)], "id long, recorded_at timestamp")
    assert rows.select(row_hash(rows.columns)).distinct().count() == 2


@pytest.mark.parametrize("dof", [10_000, 200_000_000])
def test_chi_square_tail_at_the_median(dof):
    median = dof * (1 - 2 / (9 * dof)) ** 3
    assert chi2_upper_tail(median, dof) == pytest.approx(0.5, abs=1e-6)


def test_chi_square_tail_has_its_closed_forms():
    for x in (0.01, 1.0, 9.0, 60.0):
        assert chi2_upper_tail(x, 1) == pytest.approx(math.erfc(math.sqrt(x / 2)), rel=1e-9)
        assert chi2_upper_tail(x, 2) == pytest.approx(math.exp(-x / 2), rel=1e-9)


def test_unknown_payment_status_is_not_paid(spark):
    counts = [(0, 0, 0), (2, 0, 2), (1, 0, 2), (3, 1, 4), (0, 2, 2)]
    rows = spark.createDataFrame(counts, "n_paid int, n_not_paid int, n_subscriptions int")
    bands = [r[0] for r in rows.select(payment_band()).collect()]
    assert sorted(bands) == ["always paid", "mostly unpaid", "no subscription", "some unpaid", "status unknown"]


def test_long_rows_of_chains_merge(spark):
    links = [(i, i) for i in range(120)] + [(i, i + 1) for i in range(120)]
    rows = spark.createDataFrame(links, "subscription_id long, chain long")
    assert merge_chains_sharing_ids(rows).select("chain").distinct().collect() == [(0,)]
