"""Survival, calibration, margins and stored profiles against plain recomputation."""

from __future__ import annotations

import datetime as dt
import tempfile
from collections import defaultdict

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F
from churnlens.plans import calibration, modeling
from churnlens.plans.survival import churn_survival_curve
from tests.test_models import planted_model_table


def test_survival_with_customers_still_covered(spark):
    start, cutoff = dt.date(2018, 1, 1), dt.date(2019, 1, 1)
    times = [(1, 3, 1), (2, 5, 1), (3, 5, 0), (4, 8, 0), (5, 900, 0)]
    rows = [(i, start if i != 5 else cutoff - dt.timedelta(8), start + dt.timedelta(days), churn) for i, days, churn in times]
    rows += [(6, start, None, 1), (7, start, start - dt.timedelta(1), 1), (8, cutoff + dt.timedelta(1), cutoff + dt.timedelta(9), 0)]
    base = spark.createDataFrame(rows, "customer_id long, first_start date, coverage_end date, churn int")
    regions = spark.createDataFrame([(i, 2) for i in (1, 2, 3, 4, 6, 7, 8)] + [(5, None)], "customer_id long, region_code int")
    found = churn_survival_curve(base, regions).orderBy("days").collect()
    assert [tuple(r)[:4] for r in found] == [(2, 3, 4, 1), (2, 5, 3, 1)]
    assert [r.survival for r in found] == pytest.approx([0.75, 0.5])


def best_rising_steps(scores, labels):
    """Least-squares non-decreasing values for distinct scores, by merging neighbours out of order."""
    by_score = defaultdict(list)
    for score, label in zip(scores, labels):
        by_score[score].append(label)
    blocks = []
    for score in sorted(by_score):
        blocks.append([sum(by_score[score]), len(by_score[score]), 1])
        while len(blocks) > 1 and blocks[-2][0] / blocks[-2][1] >= blocks[-1][0] / blocks[-1][1]:
            last = blocks.pop()
            blocks[-1] = [a + b for a, b in zip(blocks[-1], last)]
    return sorted(by_score), [total / n for total, n, scores in blocks for _ in range(scores)]


def test_calibration_equals_best_rising_function(spark):
    draw = np.random.default_rng(3)
    scores = np.round(draw.random(900), 2)
    rows = [(i, "train" if i % 2 else "test", float(s), float(draw.random() < s**2)) for i, s in enumerate(scores)] + [(5000, "alone", 0.5, 1.0)]
    table = spark.createDataFrame(rows, "customer_id long, half string, churn_probability double, label double")
    found = calibration.calibrated_scores(table).toPandas()
    assert len(found) == len(rows) and found.loc[found["half"] == "alone", "calibrated_probability"].isna().all()
    for (half, fold), own in found[found["half"] != "alone"].groupby(["half", "fold"]):
        other = found[(found["half"] == half) & (found["fold"] != fold)]
        steps = best_rising_steps(other["churn_probability"], other["label"])
        assert own["calibrated_probability"].to_numpy() == pytest.approx(np.interp(own["churn_probability"], *steps))
    assert calibration.calibrated_scores(table.limit(0)).count() == 0


def _scores(spark, n=400):
    draw = np.random.default_rng(8)
    label = draw.random(n) < 0.3
    good = np.round(label + draw.normal(size=n), 1)
    rows = [(i, float(y), float(g), float(g), float(b)) for i, (y, g, b) in enumerate(zip(label, good, draw.normal(size=n)))]
    return spark.createDataFrame(rows, "customer_id long, label double, a double, b double, c double")


def test_model_on_selected_features_ignores_the_others(spark):
    table = modeling.materialize(planted_model_table(spark).withColumn("more", F.rand(1)))
    data = modeling.with_half(table)
    train, test = (data.where(F.col("half") == half).drop("half") for half in ("train", "test"))
    ranking, tuned = modeling.selected_feature_model(train, k=1)
    kept = ranking.first()["feature"]
    path = tempfile.mkdtemp(prefix="selection-test-") + "/model"
    tuned.model.save(path)
    loaded = PipelineModel.load(path)
    others = [c for c in ("signal", "noise", "more") if c != kept]
    before = modeling.positive_probability(tuned.model, test).select("customer_id", "churn_probability")
    after = modeling.positive_probability(loaded, test.withColumns({c: F.lit(9.0) for c in others})).select("customer_id", "churn_probability")
    assert before.exceptAll(after).count() == 0 and before.count() == test.count()
