"""Models, scores and risk lists: invariants on built rows and on the shared tables."""

from __future__ import annotations

import math

import pandas as pd
import pytest
from pyspark.sql import functions as F

from churnlens import jobs
from churnlens.plans import modeling


def planted_model_table(spark, n: int = 1200, shuffled: bool = False):
    """Made-up customers: feature ``signal`` decides the label, ``noise`` does not."""
    ids = spark.range(n).withColumnRenamed("id", "customer_id")
    signal = (F.pmod(F.xxhash64("customer_id", F.lit("s")), F.lit(1000)) / 1000.0).alias("signal")
    noise = (F.pmod(F.xxhash64("customer_id", F.lit("n")), F.lit(1000)) / 1000.0).alias("noise")
    table = ids.select("customer_id", signal, noise)
    flip = F.pmod(F.xxhash64("customer_id", F.lit("f")), F.lit(10)) == 0
    label = F.when(F.col("signal") > 0.5, 1.0).otherwise(0.0)
    label = F.when(flip, 1.0 - label).otherwise(label)
    if shuffled:
        label = F.when(F.pmod(F.xxhash64("customer_id", F.lit("r")), F.lit(2)) == 0, 1.0).otherwise(0.0)
    return table.withColumn("label", label)


def test_risk_report_ranks_and_nested_lists(spark):
    # Made-up scores with ties, so the id tie-break matters.
    rows = [(i, (i * 37 % 50) / 50.0, 0.0) for i in range(1, 401)]
    scores = spark.createDataFrame(rows, "customer_id long, churn_probability double, prediction double")
    base = spark.createDataFrame([(i, i % 2) for i in range(1, 401)], "customer_id long, churn int")
    report = modeling.churn_risk_report(scores, base).toPandas()
    expected = pd.DataFrame(rows, columns=["customer_id", "p", "x"]).sort_values(
        ["p", "customer_id"], ascending=[False, True]
    )
    expected["rank"] = range(1, 401)
    merged = report.merge(expected, on="customer_id")
    assert (merged["risk_rank"] == merged["rank"]).all()
    for p in (5, 10, 15):
        assert report[f"in_top_{p}"].sum() == 400 * p // 100
    assert (report["in_top_5"] <= report["in_top_10"]).all() and (report["in_top_10"] <= report["in_top_15"]).all()
    lift = modeling.risk_lift_table(spark.createDataFrame(report)).orderBy("decile").toPandas()
    assert list(lift["decile"]) == list(range(1, 11)) and (lift["n_customers"] == 40).all()
    assert math.isclose(lift["cumulative_capture"].iloc[-1], 1.0)


@pytest.fixture(scope="module")
def medium_model_table(spark, sf_medium):
    return modeling.materialize(jobs.build_model_table(spark, sf_medium))


def test_tuning_results(spark, medium_model_table):
    train = modeling.with_half(medium_model_table).where(F.col("half") == "train").drop("half")
    lr = modeling.logistic_regression_cv(train).results.toPandas()
    assert list(lr["max_iter"]) == [5, 20] and lr["chosen"].sum() == 1
    assert lr["mean_roc_area"].between(0, 1).all()
    best = lr.loc[lr["mean_roc_area"].idxmax()]
    assert bool(best["chosen"])
    rf = modeling.random_forest_regressor_cv(train).results.toPandas()
    assert list(rf["feature_subset"]) == ["auto", "sqrt"] and rf["chosen"].sum() == 1
    assert rf["mean_rmse"].between(0, 1).all()
    assert bool(rf.loc[rf["mean_rmse"].idxmin(), "chosen"])


def test_model_comparison_rows(spark, medium_model_table):
    result, _ = modeling.model_comparison(medium_model_table)
    rows = result.toPandas().set_index("model")
    assert set(rows.index) == {"logistic_regression", "gradient_boosted_trees", "random_forest_regressor"}
    assert rows["n_test"].nunique() == 1
    assert rows["roc_area"].between(0, 1).all() and rows["pr_area"].between(0, 1).all()


def test_chi_square_ranking_keeps_fifteen(spark, sf_small):
    ranked = jobs.chi_square_feature_ranking(spark, sf_small).orderBy("selected_rank").toPandas()
    assert list(ranked["selected_rank"]) == list(range(1, 16))
    assert ranked["p_value"].is_monotonic_increasing
    assert ranked["p_value"].between(0, 1).all()


def test_feature_vectors_positions(spark, sf_small):
    long = jobs.feature_vectors_long(spark, sf_small)
    model = jobs.model_table(spark, sf_small)
    feats = [c for c in model.columns if c not in ("customer_id", "label")]
    assert long.count() == model.count() * len(feats)
    pos = {r["feature"]: r["position"] for r in long.select("feature", "position").distinct().collect()}
    assert pos == {f: i for i, f in enumerate(feats)}


def test_searches_share_vectors_assembled_once(spark, monkeypatch):
    searched = []

    class Recorded(modeling.CrossValidator):
        def fit(self, dataset, params=None):
            searched.append((set(dataset.columns), dataset.storageLevel.useMemory))
            return super().fit(dataset, params)

    monkeypatch.setattr(modeling, "CrossValidator", Recorded)
    table = modeling.materialize(planted_model_table(spark))
    tuned = modeling.logistic_regression_cv(table)
    assert searched == [({"fold", "label", "features"}, True)]
    # The model still starts from whole rows.
    assert modeling.positive_probability(tuned.model, table).where("churn_probability between 0 and 1").count() == 1200


def test_comparison_assembles_test_vectors_once(spark, capsys):
    scores, _ = modeling.comparison_scores(modeling.materialize(planted_model_table(spark)))
    capsys.readouterr()
    scores.explain()
    assert capsys.readouterr().out.count("UDF(struct(") == 1


def test_risk_report_writes_the_wide_rows_once(spark, sf_small, monkeypatch):
    written, checkpoint = [], jobs.reliable_checkpoint
    for place in (jobs, modeling):
        monkeypatch.setattr(place, "reliable_checkpoint", lambda df: written.append(len(df.columns)) or checkpoint(df))
    jobs.build_risk_report(spark, sf_small)
    assert len([n for n in written if n > 50]) == 1
