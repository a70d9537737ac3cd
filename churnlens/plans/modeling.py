"""Churn models: splits, feature vectors, tuned MLlib models, scores and risk lists.

The model table (one row per customer) is materialized once to the shared
folder and cached, then every fit reads that copy: tuning runs many fits, and
none of them recomputes the feature chain. Splits and folds hash the customer
id, so they are repeatable on any partitioning. Scores stay in DataFrames;
curve areas and risk ranks use the distributed ordered scans of
``churnlens.operators`` instead of collecting scores anywhere.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier, LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator, RegressionEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import RandomForestRegressor
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnlens.functions import safe_ratio
from churnlens.operators.metrics import curve_areas
from churnlens.operators.ordered import global_rank
from churnlens.operators.split import hash_fold, hash_half
from churnlens.plans.features import feature_columns
from churnlens.sources.store import reliable_checkpoint

SPLIT_SEED = 123
FOLD_SEED = "folds-123"
MODEL_SEED = 123
NUM_FOLDS = 2
RISK_PERCENTS = (5, 10, 15)


# --- splits and vectors -----------------------------------------------------------------


def train_test_split(model: DataFrame, seed: int = SPLIT_SEED, train_share: float = 0.5) -> DataFrame:
    """Each customer's half, 'train' or 'test', from a hash of seed and id."""
    return model.select("customer_id", hash_half("customer_id", seed, train_share).alias("half"))


def with_half(model: DataFrame, seed: int = SPLIT_SEED) -> DataFrame:
    return model.withColumn("half", hash_half("customer_id", seed))


def feature_vectors_long(model: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Every customer's feature vector as (customer_id, feature, position, value) rows.

    ``keep`` names further columns to repeat on each row, such as the label.
    """
    feats = feature_columns(model)
    rows = F.array(
        *[
            F.struct(
                F.lit(f).alias("feature"),
                F.lit(i).cast(T.IntegerType()).alias("position"),
                F.col(f).cast(T.DoubleType()).alias("value"),
            )
            for i, f in enumerate(feats)
        ]
    )
    return model.select("customer_id", *keep, F.inline(rows))


def materialize(model: DataFrame) -> DataFrame:
    """Write the model table once to the shared folder and cache that copy for fitting."""
    return reliable_checkpoint(model).cache()


def feature_stages(df: DataFrame) -> list:
    """Pipeline stages that turn the feature columns into one vector.

    Numeric columns go in as they are. A text column, should one appear, is
    indexed and one-hot encoded with categories learned from the rows the
    pipeline is fitted on; unseen values go to an extra slot.
    """
    feats = feature_columns(df)
    text = [f for f in feats if isinstance(df.schema[f].dataType, T.StringType)]
    stages = []
    inputs = [f for f in feats if f not in text]
    for c in text:
        stages.append(StringIndexer(inputCol=c, outputCol=f"{c}__index", handleInvalid="keep"))
        stages.append(OneHotEncoder(inputCol=f"{c}__index", outputCol=f"{c}__onehot", handleInvalid="keep"))
        inputs.append(f"{c}__onehot")
    stages.append(VectorAssembler(inputCols=inputs, outputCol="features", handleInvalid="keep"))
    return stages


def add_folds(df: DataFrame, num_folds: int = NUM_FOLDS, seed: str = FOLD_SEED) -> DataFrame:
    return df.withColumn("fold", hash_fold("customer_id", seed, num_folds))


def check_folds(df: DataFrame) -> None:
    """Fail clearly unless every fold holds both classes (a fold without one has no ROC area)."""
    per_fold = df.groupBy("fold").agg(
        F.count_if(F.col("label") == 1).alias("pos"), F.count_if(F.col("label") == 0).alias("neg")
    )
    bad = per_fold.where((F.col("pos") == 0) | (F.col("neg") == 0)).limit(1).collect()
    if bad:
        raise ValueError(f"fold {bad[0]['fold']} lacks a class; the data are too small to cross-validate")


# --- tuning -------------------------------------------------------------------------------


@dataclass
class TunedModel:
    """A cross-validated search: one result row per grid point and the refitted best model."""

    results: DataFrame
    model: PipelineModel


def _cross_validate(train: DataFrame, estimator, grid, evaluator, larger_is_better: bool):
    """Tune ``estimator`` on feature vectors that are assembled once and shared by all fits.

    The search copies its rows for every fold, so it gets the vectors instead of
    the many columns. The returned model starts from whole model-table rows.
    """
    data = add_folds(train)
    check_folds(data)
    preparation = Pipeline(stages=feature_stages(train)).fit(data)
    vectors = preparation.transform(data).select("fold", "label", "features").cache()
    cv = CrossValidator(
        estimator=estimator,
        estimatorParamMaps=grid,
        evaluator=evaluator,
        foldCol="fold",
        numFolds=NUM_FOLDS,
        seed=MODEL_SEED,
        parallelism=2,
    )
    fitted = cv.fit(vectors)
    vectors.unpersist()
    metrics = list(fitted.avgMetrics)
    best = max(metrics) if larger_is_better else min(metrics)
    chosen = metrics.index(best)  # first best in grid order: the tie-break
    return PipelineModel([*preparation.stages, fitted.bestModel]), metrics, chosen


def _roc_evaluator() -> BinaryClassificationEvaluator:
    return BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction",
                                         metricName="areaUnderROC", numBins=0)


def logistic_regression_cv(train: DataFrame, max_iters=(5, 20), reg_param: float = 0.1) -> TunedModel:
    """L2 logistic regression tuned over maxIter by 2-fold CV on ROC area."""
    lr = LogisticRegression(labelCol="label", featuresCol="features", regParam=reg_param,
                            elasticNetParam=0.0, fitIntercept=True, standardization=True, threshold=0.5)
    grid = ParamGridBuilder().addGrid(lr.regParam, [reg_param]).addGrid(lr.maxIter, list(max_iters)).build()
    model, metrics, chosen = _cross_validate(train, lr, grid, _roc_evaluator(), True)
    rows = [(float(reg_param), int(m), float(metrics[i]), i == chosen) for i, m in enumerate(max_iters)]
    results = train.sparkSession.createDataFrame(
        rows, "reg_param double, max_iter int, mean_roc_area double, chosen boolean"
    )
    return TunedModel(results, model)


def gbt_classifier_cv(train: DataFrame, max_iter: int = 5) -> TunedModel:
    """Gradient-boosted trees with a single grid point, validated by 2-fold CV on ROC area."""
    gbt = GBTClassifier(labelCol="label", featuresCol="features", maxIter=max_iter, maxDepth=5,
                        maxBins=32, stepSize=0.1, seed=MODEL_SEED)
    grid = ParamGridBuilder().addGrid(gbt.maxIter, [max_iter]).build()
    model, metrics, chosen = _cross_validate(train, gbt, grid, _roc_evaluator(), True)
    results = train.sparkSession.createDataFrame(
        [(int(max_iter), float(metrics[0]), True)], "max_iter int, mean_roc_area double, chosen boolean"
    )
    return TunedModel(results, model)


def random_forest_regressor_cv(train: DataFrame, strategies=("auto", "sqrt")) -> TunedModel:
    """A random forest regressor on the 0/1 label, feature-subset strategy chosen by RMSE."""
    rf = RandomForestRegressor(labelCol="label", featuresCol="features", numTrees=20, maxDepth=5,
                               maxBins=32, seed=MODEL_SEED)
    grid = ParamGridBuilder().addGrid(rf.featureSubsetStrategy, list(strategies)).build()
    evaluator = RegressionEvaluator(labelCol="label", predictionCol="prediction", metricName="rmse")
    model, metrics, chosen = _cross_validate(train, rf, grid, evaluator, False)
    rows = [(s, float(metrics[i]), i == chosen) for i, s in enumerate(strategies)]
    results = train.sparkSession.createDataFrame(rows, "feature_subset string, mean_rmse double, chosen boolean")
    return TunedModel(results, model)


# --- scoring ------------------------------------------------------------------------------


def positive_probability(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Score rows with a classifier: ``churn_probability`` is P(label = 1)."""
    scored = model.transform(df)
    return scored.withColumn("churn_probability", vector_to_array("probability")[1])


def cross_fit_scores(model_table: DataFrame, train_model: PipelineModel | None = None) -> DataFrame:
    """Every customer scored by a logistic regression tuned and fitted on the other half.

    ``train_model`` is the one of the training half, if it has been tuned already.
    """
    data = with_half(model_table)
    parts = []
    for own, other in (("train", "test"), ("test", "train")):
        model = train_model if other == "train" else None
        if model is None:
            model = logistic_regression_cv(data.where(F.col("half") == other).drop("half")).model
        score_rows = data.where(F.col("half") == own)
        scored = positive_probability(model, score_rows)
        parts.append(
            scored.select(
                "customer_id",
                "half",
                F.col("churn_probability").cast(T.DoubleType()).alias("churn_probability"),
                (F.col("churn_probability") > 0.5).cast(T.DoubleType()).alias("prediction"),
                "label",
            )
        )
    return parts[0].unionByName(parts[1])


def churn_risk_report(scores: DataFrame, base: DataFrame, percents=RISK_PERCENTS) -> DataFrame:
    """Rank scored customers by churn probability and mark the riskiest percentages.

    The rank is computed across the cluster (no single-task window); list
    sizes are ``floor(n * p / 100)`` of the scored population, so the lists are
    exactly that long and nested.
    """
    ranked = global_rank(
        scores.select("customer_id", "churn_probability", "prediction"),
        [("churn_probability", "desc"), "customer_id"],
        name="risk_rank",
    )
    n = ranked.count()
    flags = [(F.col("risk_rank") <= F.lit(n * p // 100)).alias(f"in_top_{p}") for p in percents]
    report = ranked.select("customer_id", "churn_probability", "prediction", "risk_rank", *flags)
    return report.join(base, "customer_id", "inner")


def risk_lift_table(report: DataFrame, deciles: int = 10) -> DataFrame:
    """Churners caught per risk decile, lift over the base rate and cumulative capture."""
    n = report.count()
    decile = F.ceil(F.col("risk_rank") * deciles / F.lit(n)).cast(T.IntegerType())
    per = report.groupBy(decile.alias("decile")).agg(
        F.count(F.lit(1)).alias("n_customers"), F.count_if(F.col("churn") == 1).alias("n_churned")
    )
    # At most ``deciles`` rows: windows over this table are bounded by construction.
    everything = Window.partitionBy()
    upto = Window.orderBy("decile").rowsBetween(Window.unboundedPreceding, 0)
    total_churned = F.sum("n_churned").over(everything)
    overall_rate = total_churned / F.sum("n_customers").over(everything)
    rate = safe_ratio("n_churned", "n_customers")
    return per.select(
        "decile",
        "n_customers",
        "n_churned",
        rate.alias("churn_rate"),
        F.when(overall_rate > 0, rate / overall_rate).alias("lift"),
        F.when(total_churned > 0, F.sum("n_churned").over(upto) / total_churned).alias("cumulative_capture"),
    )


def risk_deciles_by_region(report: DataFrame, subscribers: DataFrame) -> DataFrame:
    """How the riskiest customers spread across sales regions."""
    regions = subscribers.where(F.col("customer_id").isNotNull()).select("customer_id", "region_code")
    joined = report.select("customer_id", "in_top_10", "churn_probability").join(regions, "customer_id", "left")
    return joined.groupBy("region_code").agg(
        F.count(F.lit(1)).alias("n_customers"),
        F.count_if(F.col("in_top_10")).alias("n_top_10"),
        F.avg("churn_probability").alias("mean_probability"),
    ).select(
        "region_code", "n_customers", "n_top_10", safe_ratio("n_top_10", "n_customers").alias("share_top_10"),
        "mean_probability",
    )


COMPARED_MODELS = ("logistic_regression", "gradient_boosted_trees", "random_forest_regressor")


def comparison_scores(model_table: DataFrame) -> tuple[DataFrame, dict[str, PipelineModel]]:
    """The test half with a score column for each of the three tuned models, and the models."""
    data = with_half(model_table)
    train = data.where(F.col("half") == "train").drop("half")
    test = data.where(F.col("half") == "test").drop("half")
    tuned = (logistic_regression_cv, gbt_classifier_cv, random_forest_regressor_cv)
    models = {name: tune(train).model for name, tune in zip(COMPARED_MODELS, tuned)}
    # All three were fitted on the same rows, so they share the stages that assemble the vectors.
    preparation = PipelineModel(models[COMPARED_MODELS[0]].stages[:-1])
    scored = preparation.transform(test).select("customer_id", "label", "features")
    for name, model in models.items():
        regressor, fitted = name == "random_forest_regressor", PipelineModel(model.stages[-1:])
        own = fitted.transform(scored) if regressor else positive_probability(fitted, scored)
        score = F.col("prediction" if regressor else "churn_probability").alias(name)
        scored = own.select(*scored.columns, score)
    return scored.select("customer_id", "label", *COMPARED_MODELS), models


def model_comparison(model_table: DataFrame) -> tuple[DataFrame, dict[str, PipelineModel]]:
    """Held-out ROC and PR areas of the three tuned models on the test half."""
    scores, models = comparison_scores(model_table)
    scores = reliable_checkpoint(scores)
    by_model = F.array(*[F.struct(F.lit(m).alias("model"), F.col(m).alias("score")) for m in COMPARED_MODELS])
    areas = curve_areas(scores.select("label", F.inline(by_model)), "score", "label", curve="model")
    all_models = model_table.sparkSession.createDataFrame([(m,) for m in COMPARED_MODELS], "model string")
    n_test = F.lit(scores.count()).cast(T.LongType()).alias("n_test")
    return all_models.join(areas, "model", "left").select("model", n_test, "roc_area", "pr_area"), models


# --- chi-square feature ranking ---------------------------------------------------------------


_TAIL_NODES, _TAIL_WEIGHTS = np.polynomial.legendre.leggauss(200)


def chi2_upper_tail(x: float, dof: int) -> float:
    """P(X >= x) for a chi-square variable with ``dof`` degrees of freedom.

    The square root of half the variable has a bell-shaped density whose width
    is about one half for any ``dof``, so one fixed quadrature over a stretch of
    that scale covers everything from 1 to hundreds of millions.
    """
    if dof <= 0 or x <= 0:
        return 1.0
    a, start, centre = dof / 2.0, math.sqrt(x / 2.0), math.sqrt(dof / 2.0)
    low, high = max(start, centre - 8.0), max(start, centre) + 8.0
    u = low + (high - low) * (_TAIL_NODES + 1) / 2
    density = 2 * np.exp((2 * a - 1) * np.log(u) - u * u - math.lgamma(a))
    return float(min(1.0, (high - low) / 2 * (_TAIL_WEIGHTS @ density)))


@F.pandas_udf(T.DoubleType())
def _chi2_upper_tail_udf(stat: pd.Series, dof: pd.Series) -> pd.Series:
    return pd.Series([chi2_upper_tail(float(s), int(d)) for s, d in zip(stat, dof)], dtype="float64")


def chi_square_statistics(long_rows: DataFrame) -> DataFrame:
    """Pearson chi-square of each feature's distinct values against the 0/1 label.

    Rows are (feature, value, label). Counting is one grouping by (feature,
    value); the contingency table of a feature is never gathered in one place.
    """
    cells = reliable_checkpoint(
        long_rows.groupBy("feature", "value").agg(
            F.count_if(F.col("label") == 1).alias("o1"), F.count_if(F.col("label") != 1).alias("o0")
        )
    )
    # Class totals per feature: one row per feature, joined back by broadcast.
    totals = cells.groupBy("feature").agg(F.sum("o1").alias("_n1"), F.sum("o0").alias("_n0"))
    cells = cells.join(F.broadcast(totals), "feature")
    n1, n0 = F.col("_n1"), F.col("_n0")
    total = n1 + n0
    row_total = F.col("o1") + F.col("o0")
    e1 = row_total * n1 / total
    e0 = row_total * n0 / total
    contrib = F.when(e1 > 0, (F.col("o1") - e1) ** 2 / e1).otherwise(0.0) + F.when(
        e0 > 0, (F.col("o0") - e0) ** 2 / e0
    ).otherwise(0.0)
    stats = cells.select("feature", contrib.alias("_c")).groupBy("feature").agg(
        F.sum("_c").alias("statistic"), (F.count(F.lit(1)) - 1).cast(T.LongType()).alias("dof")
    )
    return stats.select(
        "feature",
        F.when(F.col("dof") > 0, F.col("statistic")).otherwise(F.lit(0.0)).alias("statistic"),
        "dof",
    ).withColumn("p_value", _chi2_upper_tail_udf("statistic", "dof"))


def chi_square_feature_ranking(long_rows: DataFrame, k: int = 15) -> DataFrame:
    """The ``k`` features most associated with the label, by p-value then statistic."""
    stats = chi_square_statistics(long_rows)
    # One row per feature: ranking this table in one task is bounded by the feature count.
    order = Window.orderBy(F.col("p_value").asc(), F.col("statistic").desc(), F.col("feature"))
    ranked = stats.withColumn("selected_rank", F.row_number().over(order).cast(T.IntegerType()))
    return ranked.where(F.col("selected_rank") <= k)


def selected_feature_model(train: DataFrame, k: int = 15) -> tuple[DataFrame, TunedModel]:
    """The ranking of the ``k`` features most tied to the label, and a model tuned on these alone.

    The model starts from whole model-table rows and picks its features itself,
    also after it is saved and loaded.
    """
    long = feature_vectors_long(train, keep=("label",)).select("feature", "value", "label")
    ranking = reliable_checkpoint(chi_square_feature_ranking(long, k))
    chosen = [r["feature"] for r in ranking.select("feature").collect()]
    return ranking, logistic_regression_cv(train.select("customer_id", *chosen, "label"))
