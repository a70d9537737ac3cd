"""Churn probabilities corrected to match true churn rates, so that they can be multiplied by money."""

from __future__ import annotations

from functools import reduce

from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.operators.split import hash_fold

FOLD_SEED = "calibration"


def calibrated_scores(scores: DataFrame) -> DataFrame:
    """Add ``fold`` and ``calibrated_probability`` to cross-fitted scores.

    Each half is divided into two folds by customer id. What happened to one fold
    corrects the other: the non-decreasing function of the score that fits its
    labels best, linear between neighbouring scores and constant outside them. A
    customer's own label never matters. Without customers in the other fold, the
    corrected probability is NULL.

    Spark fits the function on sorted partitions and joins their steps on the
    driver. Labels are 0 or 1, so the steps are distinct fractions of few
    customers each, and far fewer than the customers.
    """
    folded = scores.select("customer_id", "half", hash_fold("customer_id", FOLD_SEED, 2).alias("fold"), "churn_probability", "label")
    present = {(r.half, r.fold) for r in folded.select("half", "fold").distinct().collect()}
    parts = []
    for half, fold in sorted(present):
        own = folded.where((F.col("half") == half) & (F.col("fold") == fold))
        if (half, 1 - fold) in present:
            other = folded.where((F.col("half") == half) & (F.col("fold") == 1 - fold))
            # Equal scores share one value.
            rates = other.groupBy("churn_probability").agg(F.avg("label").alias("label"), F.count("*").cast("double").alias("weight"))
            model = IsotonicRegression(
                featuresCol="churn_probability", labelCol="label", weightCol="weight", predictionCol="calibrated_probability"
            ).fit(rates)
            parts.append(model.transform(own))
        else:
            parts.append(own.withColumn("calibrated_probability", F.lit(None).cast("double")))
    columns = ["customer_id", "half", "fold", "churn_probability", "calibrated_probability", "label"]
    if not parts:
        return folded.withColumn("calibrated_probability", F.lit(None).cast("double")).select(*columns)
    return reduce(DataFrame.union, [part.select(*columns) for part in parts])
