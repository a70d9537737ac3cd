"""The nightly refresh publishes every step once and resumes from committed steps."""

from __future__ import annotations

import shutil
import tempfile

from pyspark.ml import PipelineModel

from churnlens import jobs
from churnlens.plans import modeling, refresh
from churnlens.sources.raw import TABLE_NAMES
from churnlens.sources.store import latest_version


def test_refresh_runs_then_resumes(spark, sf_small):
    root = tempfile.mkdtemp(prefix="refresh-test-")
    first = {r["output"]: r["n_rows"] for r in refresh.nightly_churn_refresh(spark, sf_small, root, "run1").collect()}
    assert set(first) == {"validate/counts", "base", "model/results", "scores", "report/table",
                          "report/top_5", "report/top_10", "report/top_15"}
    assert first["base"] == first["scores"] == first["report/table"]
    assert first["report/top_5"] == first["base"] * 5 // 100
    assert first["report/top_15"] == first["base"] * 15 // 100
    versions = {step: latest_version(spark, f"{root}/run1/{step}") for step in ("base", "scores", "report/table")}
    second = {r["output"]: r["n_rows"] for r in refresh.nightly_churn_refresh(spark, sf_small, root, "run1").collect()}
    assert second == first
    assert versions == {step: latest_version(spark, f"{root}/run1/{step}") for step in versions}
    # The saved model can be loaded again and scores every customer.
    path = spark.read.parquet(f"{root}/run1/model/results/v=*").first()["model_path"]
    scored = modeling.positive_probability(PipelineModel.load(path), jobs.build_model_table(spark, sf_small))
    assert scored.where("churn_probability between 0 and 1").count() == first["base"]


def test_fingerprint_follows_the_input_files(spark, sf_small):
    copy = tempfile.mkdtemp(prefix="fingerprint-test-")
    for name in TABLE_NAMES:
        shutil.copyfile(f"{sf_small}/{name}.parquet", f"{copy}/{name}.parquet")
    before = refresh.input_fingerprint(spark, copy)
    assert refresh.input_fingerprint(spark, copy) == before
    shutil.copyfile(f"{sf_small}/subscribers.parquet", f"{copy}/meal_plans.parquet")
    assert refresh.input_fingerprint(spark, copy) != before


def test_refresh_tunes_each_half_once(spark, sf_small, monkeypatch):
    tuned, tune = [], modeling.logistic_regression_cv
    monkeypatch.setattr(modeling, "logistic_regression_cv", lambda train: tuned.append(train.count()) or tune(train))
    root = tempfile.mkdtemp(prefix="refresh-test-")
    refresh.nightly_churn_refresh(spark, sf_small, root, "run1")
    stored = spark.read.parquet(f"{root}/run1/scores/v=*")
    assert len(tuned) == 2 and sum(tuned) == stored.count()
    again = modeling.cross_fit_scores(jobs.build_model_table(spark, sf_small))
    both = stored.join(again.withColumnRenamed("churn_probability", "again"), "customer_id")
    assert both.where("abs(churn_probability - again) < 1e-6").count() == stored.count()
