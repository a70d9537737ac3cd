"""The nightly churn refresh: validate, rebuild, retrain, rescore, publish.

One run is identified by a run id, by default the UTC date and a fingerprint
of the raw files: a rerun on the same day resumes the same run, unless a
corrected file has arrived. Every step publishes its outputs under
``<root>/<run id>/<step>`` as committed versions; a step whose outputs are
already committed is skipped on a rerun and its stored outputs are used
instead. A stop at any point therefore loses at most the step in progress,
and the rerun produces the same tables.

Steps:
    validate   quarantine bad raw rows, count rows per table and reason; the run
               stops if a source has no acceptable row at all
    base       the labelled churn base table
    model      the logistic regression tuned on the training half (saved)
    scores     cross-fitted churn probabilities of every customer; the saved model scores the other half
    report     the ranked risk report and the nested top 5/10/15 percent lists
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from functools import cache, reduce

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.config import DEFAULT_PARAMS, ChurnParams
from churnlens.plans import features, modeling, quality
from churnlens.sources.raw import TABLE_NAMES, read_tables, table_path
from churnlens.sources.store import (
    latest_version,
    publish_table,
    read_table_version,
    save_model,
)

STEPS = ("validate", "base", "model", "scores", "report")


def default_run_id() -> str:
    return dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%d")


def input_fingerprint(spark: SparkSession, data_dir: str) -> str:
    """Changes when a raw file is added, removed or rewritten; only names, times and sizes are read."""
    files = [spark.read.format("binaryFile").load(table_path(data_dir, name)) for name in TABLE_NAMES]
    listed = reduce(lambda a, b: a.union(b), [f.select("path", "modificationTime", "length") for f in files])
    n, digest = listed.agg(F.count("*"), F.bit_xor(F.xxhash64("path", "modificationTime", "length"))).first()
    return f"{n}-{(digest or 0) % 2**64:016x}"


def _step(spark: SparkSession, table_dir: str, build: Callable[[], DataFrame]) -> DataFrame:
    """Return the committed output of a step, building and publishing it first if needed."""
    version = latest_version(spark, table_dir)
    if version is None:
        version = publish_table(build(), table_dir)
    return read_table_version(spark, table_dir, version)


def nightly_churn_refresh(
    spark: SparkSession,
    data_dir: str,
    root: str,
    run_id: str | None = None,
    params: ChurnParams = DEFAULT_PARAMS,
) -> DataFrame:
    """Run (or resume) one nightly refresh; returns one row per published table."""
    run_root = f"{root}/{run_id or default_run_id() + '-' + input_fingerprint(spark, data_dir)}"
    raw = read_tables(spark, data_dir)

    def validation_counts() -> DataFrame:
        counts = [quality.publish_validation(name, raw, f"{run_root}/validate/{name}") for name in TABLE_NAMES]
        return reduce(lambda a, b: a.unionByName(b), counts)

    counts = _step(spark, f"{run_root}/validate/counts", validation_counts)
    empty = counts.where((F.col("reason") == "ok") & (F.col("n_rows") == 0)).select("table_name").collect()
    if empty:
        raise RuntimeError(f"no acceptable rows in {[r['table_name'] for r in empty]}; refresh stopped")

    base = _step(
        spark,
        f"{run_root}/base",
        lambda: features.churn_base_table(
            raw["subscribers"], raw["meal_plans"], raw["subscriptions"], raw["deliveries"], raw["complaints"], params
        ),
    )

    @cache
    def model_table() -> DataFrame:
        # The base table is stored already, so its rows need no second copy on disk.
        return features.model_table(base).cache()

    def tuned_model() -> DataFrame:
        train = modeling.with_half(model_table()).where(F.col("half") == "train").drop("half")
        tuned = modeling.logistic_regression_cv(train)
        path = save_model(tuned.model, f"{run_root}/model/saved")
        return tuned.results.withColumn("model_path", F.lit(path))

    results = _step(spark, f"{run_root}/model/results", tuned_model)

    def cross_fitted() -> DataFrame:
        return modeling.cross_fit_scores(model_table(), PipelineModel.load(results.first()["model_path"]))

    scores = _step(spark, f"{run_root}/scores", cross_fitted)
    if model_table.cache_info().currsize:
        model_table().unpersist()
    report = _step(spark, f"{run_root}/report/table", lambda: modeling.churn_risk_report(scores, base))
    tops = [
        _step(spark, f"{run_root}/report/top_{p}", lambda p=p: report.where(F.col(f"in_top_{p}")))
        for p in modeling.RISK_PERCENTS
    ]

    outputs = [("validate/counts", counts), ("base", base), ("model/results", results), ("scores", scores),
               ("report/table", report)] + [(f"report/top_{p}", t) for p, t in zip(modeling.RISK_PERCENTS, tops)]
    summary = [
        t.agg(F.count(F.lit(1)).alias("n_rows")).select(
            F.lit(run_root).alias("run"), F.lit(name).alias("output"), "n_rows"
        )
        for name, t in outputs
    ]
    return reduce(lambda a, b: a.unionByName(b), summary)
