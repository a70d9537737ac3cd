"""Forward-looking base table, typed dates, cohort values and risk-report comparisons."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from churnlens import jobs
from churnlens.operators.ordered import running_totals
from churnlens.operators.profiling import quartiles
from churnlens.plans import coverage, forecast, preparation, risk
from churnlens.sources.raw import read_tables


def test_later_rows_change_nothing_but_the_label(spark, sf_small):
    t = read_tables(spark, sf_small)
    day = F.lit(forecast.CUTOFF)
    later_text = F.coalesce(F.col("renewal_date").try_cast("date") >= day, F.lit(False))
    changed = {
        **t,
        "subscriptions": t["subscriptions"].where(F.col("start_date") < day)
        .withColumn("renewal_date", F.when(later_text, "2030-01-01").otherwise(F.col("renewal_date"))),
        "deliveries": t["deliveries"].where(F.unix_date(F.to_date("recorded_at")) < F.unix_date(day)),
        "complaints": t["complaints"].union(t["complaints"].withColumn("recorded_at", F.lit("2019-03-01").cast("timestamp"))),
    }

    def built(tables):
        return forecast.forward_churn_base_table(*[tables[n] for n in ("subscribers", "meal_plans", "subscriptions", "deliveries", "complaints")])

    whole, cut = built(t), built(changed)
    assert whole.drop("churn").exceptAll(cut.drop("churn")).count() == 0
    assert whole.count() == cut.count() and whole.where("covered_at_cutoff = 1").count() > 0
    assert {r["churn"] for r in whole.select("churn").distinct().collect()} == {0, 1}


def test_examples_are_labelled_by_the_later_table(spark):
    columns = "customer_id long, coverage_end date, covered_at_cutoff int"
    d = dt.date
    earlier = spark.createDataFrame([(1, d(2018, 3, 1), 1), (2, d(2018, 3, 1), 1), (3, d(2017, 3, 1), 0), (4, d(2018, 2, 1), 1)], columns)
    later = spark.createDataFrame([(1, d(2018, 7, 2), 1), (2, d(2018, 7, 1), 1), (3, d(2019, 1, 1), 1)], columns)
    got = forecast.forecast_examples(earlier, later).select("customer_id", "churn").collect()
    assert {tuple(r) for r in got} == {(1, 0), (2, 1), (4, 1)}


def test_forecast_report_ranks_covered_customers(spark, sf_small):
    report = jobs.churn_forecast_report(spark, sf_small)
    assert report.columns == ["customer_id", "churn_probability", "risk_rank", "in_top_5", "in_top_10", "in_top_15", "churn"]
    rows = sorted(report.collect(), key=lambda r: (-r["churn_probability"], r["customer_id"]))
    assert [r["risk_rank"] for r in rows] == list(range(1, len(rows) + 1))
    assert [sum(r[f"in_top_{p}"] for r in rows) for p in (5, 10, 15)] == [len(rows) * p // 100 for p in (5, 10, 15)]
    raw = read_tables(spark, sf_small)
    base = forecast.forward_churn_base_table(*[raw[n] for n in ("subscribers", "meal_plans", "subscriptions", "deliveries", "complaints")])
    expected = base.where("covered_at_cutoff = 1").select("customer_id", "churn").collect()
    assert {(r["customer_id"], r["churn"]) for r in rows} == {tuple(r) for r in expected}


def test_timestamps_keep_only_real_times_in_utc(spark):
    rows = [(" 2018-02-28 ",), ("2018-02-28 13:05:09",), ("2018-02-30",), ("2017-13-01",), ("31/12/2018",), ("NA",), ("",), (None,), ("2018-02-28\n",)]
    df = spark.createDataFrame(rows, "renewal_date string").withColumn("payment_date", F.lit("NA"))
    got = [r[0] for r in preparation.subscription_timestamps(df).select(F.unix_seconds("renewal_at")).collect()]
    midnight = int(dt.datetime(2018, 2, 28, tzinfo=dt.timezone.utc).timestamp())
    assert got == [midnight, midnight + 13 * 3600 + 5 * 60 + 9] + [None] * 7


def test_date_parts(spark):
    df = spark.createDataFrame([(dt.date(2019, 6, 30),), (dt.date(2020, 2, 29),), (None,)], "complaint_date date")
    got = preparation.complaint_date_parts(df).drop("complaint_date").collect()
    assert [tuple(r) for r in got] == [(2019, 6, 30, 1), (2020, 2, 29, -243), (None,) * 4]


def test_lifetime_value_counts_shared_days_once(spark):
    d = dt.date
    rows = [
        (1, 7, d(2018, 1, 1), d(2018, 1, 31), None, "10.50"), (2, 7, d(2018, 1, 15), d(2018, 2, 9), None, None),
        (3, 8, d(2018, 1, 5), d(2018, 1, 14), None, "4.50"), (4, 9, d(2018, 3, 1), d(2018, 3, 1), None, None),
        (5, 9, d(2018, 3, 5), d(2018, 3, 1), None, "99"), (6, None, d(2018, 3, 5), d(2018, 3, 9), None, "99"),
    ]
    facts = spark.createDataFrame(
        rows, "subscription_id long, customer_id long, start_date date, end_date date, coverage_end date, total_price string"
    ).withColumn("total_price", F.col("total_price").cast("decimal(18,2)"))
    got = {r["cohort_month"]: r for r in coverage.customer_lifetime_value(facts).collect()}
    january, march = got[d(2018, 1, 1)], got[d(2018, 3, 1)]
    assert (january["n_customers"], float(january["revenue"]), january["revenue_per_customer"]) == (2, 15.0, 7.5)
    assert january["covered_months"] == pytest.approx(50 / 30.4375)
    assert (march["n_customers"], march["revenue"], march["revenue_per_customer_month"]) == (1, None, None)


def test_drift_and_revenue_at_risk(spark):
    scores = "customer_id long, churn_probability double"
    before = spark.createDataFrame([(i, 1 - i / 100) for i in range(20)] + [(90, 7.0), (91, None), (92, float("nan"))], scores)
    now = spark.createDataFrame([(i, 0.5 if i == 5 else i / 100) for i in range(1, 20)], scores)
    got = {r["customer_id"]: tuple(r)[1:4] for r in risk.churn_model_drift(before, now).collect()}
    assert got == {0: ("left", 1, None), 1: ("left", 2, 19), 5: ("entered", 6, 1)}
    facts = spark.createDataFrame(
        [(5, dt.date(2018, 7, 1), 10), (5, dt.date(2019, 7, 1), 99), (6, dt.date(2019, 6, 30), 20)],
        "customer_id long, start_date date, total_price int",
    ).withColumn("total_price", F.col("total_price").cast("decimal(18,2)"))
    regions = spark.createDataFrame([(5, 1), (6, 1), (7, 2)], "customer_id long, region_code int")
    got = {r["region_code"]: r for r in risk.revenue_at_risk(now, regions, facts).collect()}
    assert got[1]["revenue_at_risk"] == pytest.approx(0.5 * 10 + 0.06 * 20) and got[1]["n_customers"] == 2
    assert got[2]["share_at_risk"] is None and got[None]["n_customers"] == 16


def test_running_totals_keep_large_ids_beside_nulls(spark):
    big = 2**60 + 1
    df = spark.createDataFrame([(1, big, 2), (2, None, None), (3, big + 2, 5)], "k int, id long, v long")
    got = running_totals(df, ["k"], ["v"]).orderBy("k").select("id", "cum_v").collect()
    assert [tuple(r) for r in got] == [(big, 2), (None, 2), (big + 2, 7)]


def test_exact_quartiles_match_percentile(spark):
    df = spark.createDataFrame([(x,) for x in [5, 1, 1, 1, 9, 2, None, 30]], "x int")
    rows = {r[0]: tuple(r)[1:] for r in quartiles(df, {"x": F.col("x"), "none": F.lit(None)}).collect()}
    assert rows == {"x": (7, *df.agg(F.percentile("x", [0.25, 0.5, 0.75])).first()[0]), "none": (0, None, None, None)}
