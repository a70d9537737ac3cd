"""Jobs without an exact answer, checked against brute force within their error bounds."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from churnlens import jobs
from churnlens.plans import modeling
from tests.conftest import duck_views
from tests.test_models import planted_model_table


def _rank_ok(values: np.ndarray, reported: float, q: float, tolerance: float) -> bool:
    """True when some position holding ``reported`` lies within tolerance*n of q*n."""
    n = len(values)
    positions = np.nonzero(np.isclose(np.sort(values), reported))[0]
    return len(positions) > 0 and np.min(np.abs(positions + 1 - q * n)) <= max(1.0, tolerance * n) + 1


def test_approx_distinct_complainers_within_five_percent(spark, sf_medium):
    approx = jobs.approx_distinct_complainers_by_month(spark, sf_medium).toPandas()
    exact = duck_views(sf_medium).sql(
        "SELECT CAST(date_trunc('month', complaint_date) AS DATE) AS month, count(DISTINCT customer_id) AS d, "
        "count(*) AS n FROM complaints WHERE customer_id IS NOT NULL AND complaint_date IS NOT NULL GROUP BY 1"
    ).df()
    approx["month"] = pd.to_datetime(approx["month"])
    exact["month"] = pd.to_datetime(exact["month"])
    merged = approx.merge(exact, on="month")
    assert len(merged) == len(exact) == len(approx)
    assert (merged["approx_customers"] - merged["d"]).abs().le(0.05 * merged["d"]).all()
    assert (merged["n_complaints"] == merged["n"]).all()


def test_approx_spend_quartiles_ranks(spark, sf_medium):
    approx = jobs.approx_spend_quartiles(spark, sf_medium).toPandas()
    base = jobs.build_base_table(spark, sf_medium).select("customer_id", "sum_total_price")
    regions = spark.read.parquet(f"{sf_medium}/subscribers.parquet").select("customer_id", "region_code")
    spend = base.join(regions, "customer_id", "left").toPandas()
    for _, row in approx.iterrows():
        group = spend[spend["region_code"].isna()] if pd.isna(row["region_code"]) else \
            spend[spend["region_code"] == row["region_code"]]
        values = group["sum_total_price"].astype(float).to_numpy()
        assert row["n_customers"] == len(values)
        for q, col in ((0.25, "q25"), (0.5, "q50"), (0.75, "q75")):
            assert _rank_ok(values, row[col], q, 0.01), (row["region_code"], col)


def test_approx_column_quartiles_ranks(spark, sf_small):
    approx = jobs.approx_column_quartiles(spark, sf_small).toPandas().set_index("feature")
    model = jobs.model_table(spark, sf_small).toPandas()
    for feature, row in approx.iterrows():
        values = model[feature].astype(float).to_numpy()
        assert row["n"] == len(values)
        assert math.isclose(row["min_value"], values.min()) and math.isclose(row["max_value"], values.max())
        for q, col in ((0.25, "q25"), (0.5, "q50"), (0.75, "q75")):
            assert _rank_ok(values, row[col], q, 0.01), (feature, col)


def test_train_test_split_covers_every_customer_once(spark, sf_medium):
    split = jobs.train_test_split(spark, sf_medium).toPandas()
    model = jobs.model_table(spark, sf_medium).select("customer_id").toPandas()
    assert split["customer_id"].is_unique
    assert set(split["customer_id"]) == set(model["customer_id"])
    n = len(split)
    share = (split["half"] == "train").mean()
    assert abs(share - 0.5) <= 3 / math.sqrt(4 * n)
    again = jobs.train_test_split(spark, sf_medium).toPandas()
    assert split.sort_values("customer_id").reset_index(drop=True).equals(
        again.sort_values("customer_id").reset_index(drop=True)
    )


def test_gbt_scores_signal_and_chance(spark):
    planted = modeling.materialize(planted_model_table(spark, n=800))
    shuffled = modeling.materialize(planted_model_table(spark, n=800, shuffled=True))
    good = modeling.gbt_classifier_cv(planted).results.first()
    chance = modeling.gbt_classifier_cv(shuffled).results.first()
    assert good["chosen"] and 0.8 < good["mean_roc_area"] <= 1.0
    assert abs(chance["mean_roc_area"] - 0.5) < 0.12


def test_risk_deciles_by_region_match_brute_force(spark):
    # Made-up report rows and regions.
    report = spark.createDataFrame(
        [(i, (i % 17) / 17.0, i % 10 < 2) for i in range(1, 301)],
        "customer_id long, churn_probability double, in_top_10 boolean",
    )
    subscribers = spark.createDataFrame([(i, i % 4 if i % 9 else None) for i in range(1, 281)],
                                        "customer_id long, region_code int")
    got = modeling.risk_deciles_by_region(report, subscribers).toPandas()
    rp = report.toPandas().merge(subscribers.toPandas(), on="customer_id", how="left")
    rp["region_code"] = rp["region_code"].astype("Int64")
    for _, row in got.iterrows():
        group = rp[rp["region_code"].isna()] if pd.isna(row["region_code"]) else \
            rp[rp["region_code"] == row["region_code"]]
        assert row["n_customers"] == len(group)
        assert row["n_top_10"] == int(group["in_top_10"].sum())
        assert math.isclose(row["mean_probability"], group["churn_probability"].mean())
        assert math.isclose(row["share_top_10"], group["in_top_10"].sum() / len(group))
    assert got["n_customers"].sum() == 300
    assert report.where(F.col("in_top_10")).count() == got["n_top_10"].sum()
