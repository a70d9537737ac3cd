"""Operators and column functions on small rows built by the tests."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from churnlens.functions import coverage_end, epoch_seconds, date_from_epoch_seconds, parse_iso_date, parse_money
from churnlens.functions import safe_column_names, snake_case
from churnlens.operators.cleaning import clean_rows, fill_zero
from churnlens.operators.ordered import global_rank, running_totals, top_n
from churnlens.plans.modeling import chi2_upper_tail, chi_square_statistics

CURVE_ROWS = [(0.9, 1), (0.8, 1), (0.8, 0), (0.6, 1), (0.4, 0), (0.3, 1), (0.2, 0), (0.1, 0)]


def test_running_totals_signed_values_across_partitions(spark):
    rows = [(i % 7, i, (i * 13) % 5 - 2) for i in range(400)]
    df = spark.createDataFrame(rows, "g int, k int, v int").repartition(6)
    out = running_totals(df, ["g", "k"], ["v"], num_partitions=5)
    w = Window.orderBy("g", "k").rowsBetween(Window.unboundedPreceding, 0)
    ref = df.withColumn("ref", F.sum("v").over(w))
    joined = out.join(ref, ["g", "k", "v"])
    assert joined.count() == 400
    assert joined.where(F.col("ref") != F.col("cum_v")).count() == 0
    assert joined.where(F.col("cum_v") - F.col("v") != F.col("prev_cum_v")).count() == 0


def test_running_totals_restart_per_segment(spark):
    rows = [(i % 3, i, 1) for i in range(90)]
    df = spark.createDataFrame(rows, "g int, k int, v int")
    out = running_totals(df, ["k"], ["v"], partition_by=["g"], num_partitions=4)
    maxima = {r["g"]: r["m"] for r in out.groupBy("g").agg(F.max("cum_v").alias("m")).collect()}
    assert maxima == {0: 30, 1: 30, 2: 30}
    assert out.where(F.col("cum_v") != F.col("_position")).count() == 0


def test_global_rank_with_hot_tied_value(spark):
    # A third of the rows share one score; the id breaks the tie.
    rows = [(i, 0.5 if i % 3 == 0 else (i % 97) / 97.0) for i in range(3000)]
    df = spark.createDataFrame(rows, "id long, score double")
    ranked = global_rank(df, [("score", "desc"), "id"], name="r")
    ref = df.withColumn("ref", F.row_number().over(Window.orderBy(F.desc("score"), "id")))
    joined = ranked.join(ref, "id")
    assert joined.where(F.col("r") != F.col("ref")).count() == 0
    assert sorted(r["r"] for r in ranked.select("r").collect()) == list(range(1, 3001))


def test_top_n_positions(spark):
    df = spark.createDataFrame([(i, i % 4) for i in range(10)], "id int, v int")
    rows = top_n(df, 3, [("v", "desc"), "id"]).orderBy("position").collect()
    assert [(r["position"], r["id"]) for r in rows] == [(1, 3), (2, 7), (3, 2)]


def test_parse_money_and_dates(spark):
    rows = [("12.25", "2019-01-31"), ("-4.50", "NA"), ("12,25", "31/12/2018"), ("NA", "2019-02-30"),
            (None, None), (" 7 ", "n/a"), ("0", "2018-12-01")]
    df = spark.createDataFrame(rows, "m string, d string")
    got = df.select(parse_money("m").alias("m"), parse_iso_date("d").alias("d")).collect()
    assert [None if r["m"] is None else float(r["m"]) for r in got] == [12.25, -4.5, None, None, None, 7.0, 0.0]
    assert [r["d"] for r in got] == [dt.date(2019, 1, 31), None, None, None, None, None, dt.date(2018, 12, 1)]


def test_coverage_end_clamps_and_keeps_unknown_duration(spark):
    rows = [(dt.date(2019, 1, 31), dt.date(2019, 1, 31), 1), (dt.date(2019, 3, 1), None, 3),
            (dt.date(2019, 3, 1), dt.date(2019, 2, 1), None)]
    df = spark.createDataFrame(rows, "end_date date, renewal date, months int")
    got = [r[0] for r in df.select(coverage_end("end_date", "renewal", "months")).collect()]
    assert got == [dt.date(2019, 2, 28), dt.date(2019, 3, 1), None]


def test_epoch_seconds_round_trip_beyond_2038(spark):
    rows = [(dt.date(1970, 1, 1),), (dt.date(2040, 6, 30),), (dt.date(1969, 12, 31),)]
    df = spark.createDataFrame(rows, "d date")
    out = df.select("d", epoch_seconds("d").alias("s")).select("d", "s", date_from_epoch_seconds("s").alias("back"))
    got = out.collect()
    assert [r["s"] for r in got] == [0, 2224627200, -86400]
    assert all(r["d"] == r["back"] for r in got)


def test_names_are_snake_case_and_unique():
    assert snake_case("Chef Max (incl. staff)") == "chef_max_incl_staff"
    assert safe_column_names(["A b", "a_b", "a-b", "c"]) == ["a_b", "a_b_2", "a_b_3", "c"]


def test_cleaning_and_zero_fill(spark):
    rows = [(1, "x", None), (1, "x", None), (None, None, None), (2, None, 3.5)]
    df = spark.createDataFrame(rows, "a int, b string, c double")
    cleaned = clean_rows(df)
    assert cleaned.count() == 2
    filled = fill_zero(cleaned, exclude=["a"]).orderBy("a").collect()
    assert [(r["a"], r["b"], r["c"]) for r in filled] == [(1, "x", 0.0), (2, None, 3.5)]


def test_chi_square_statistic_and_tail(spark):
    assert math.isclose(chi2_upper_tail(2.0, 1), 0.157299, rel_tol=1e-5)
    assert math.isclose(chi2_upper_tail(10.0, 4), 0.040428, rel_tol=1e-4)
    assert chi2_upper_tail(0.0, 0) == 1.0
    rows = [("f", float(s > 0.5), float(y)) for s, y in CURVE_ROWS] + [("one", 1.0, float(y)) for _, y in CURVE_ROWS]
    df = spark.createDataFrame(rows, "feature string, value double, label double")
    out = {r["feature"]: r for r in chi_square_statistics(df).collect()}
    assert math.isclose(out["f"]["statistic"], 2.0) and out["f"]["dof"] == 1
    assert math.isclose(out["f"]["p_value"], 0.1573, abs_tol=1e-4)
    assert out["one"]["statistic"] == 0.0 and out["one"]["dof"] == 0 and out["one"]["p_value"] == 1.0


@pytest.mark.parametrize("n", [1, 2])
def test_top_n_handles_small_inputs(spark, n):
    df = spark.createDataFrame([(i,) for i in range(n)], "id int")
    assert top_n(df, 5, ["id"]).count() == n
