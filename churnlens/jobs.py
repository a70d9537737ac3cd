"""Runnable jobs: one function per job, each taking ``(spark, data_dir)``.

``data_dir`` is the folder holding the five raw tables as Parquet
(``subscribers``, ``meal_plans``, ``subscriptions``, ``deliveries``,
``complaints``). Each function reads what it needs with declared schemas,
builds the job's plan and returns the result DataFrame. Jobs that publish a
table write it under the shared folder (``spark.checkpoint.dir``) as a new
committed version and return the stored rows.
"""

from __future__ import annotations

import hashlib
from functools import reduce

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.config import DEFAULT_PARAMS
from churnlens.plans import (
    calibration,
    coverage,
    features,
    forecast,
    margins,
    modeling,
    operations,
    preparation,
    profiles,
    quality,
    refresh,
    reports,
    risk,
    survival,
)
from churnlens.sources.raw import table_path
from churnlens.sources.store import new_version
from churnlens.functions import quarter_start
from churnlens.streaming import contracts
from churnlens.streaming.sink import ChangeLog
from churnlens.sources import (
    TABLE_NAMES,
    output_dir,
    publish_and_read,
    publish_table,
    read_table,
    read_tables,
    reliable_checkpoint,
    save_model,
)


def _raw(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return read_tables(spark, data_dir)


def build_base_table(spark: SparkSession, data_dir: str, params=DEFAULT_PARAMS) -> DataFrame:
    """The churn base table plan (not written)."""
    t = _raw(spark, data_dir)
    return features.churn_base_table(
        t["subscribers"], t["meal_plans"], t["subscriptions"], t["deliveries"], t["complaints"], params
    )


def build_model_table(spark: SparkSession, data_dir: str, params=DEFAULT_PARAMS) -> DataFrame:
    """The model table plan (not written)."""
    return features.model_table(build_base_table(spark, data_dir, params))


# --- feature blocks -------------------------------------------------------------------


def subscriber_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per subscriber with 0/1 flags for the listed regions."""
    return features.subscriber_features(read_table(spark, data_dir, "subscribers"))


def delivery_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Twelve delivery counts per subscription id of the delivery feed."""
    return features.delivery_features(read_table(spark, data_dir, "deliveries"))


def meal_plan_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean plan table, published as a new version of ``meal_plan_dimension``."""
    plans = features.meal_plan_dimension(read_table(spark, data_dir, "meal_plans"))
    return publish_and_read(plans, output_dir(spark, "tables", "meal_plan_dimension"))


def subscription_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean subscription rows with plan, payment flags, parsed money, coverage end and delivery counts."""
    t = _raw(spark, data_dir)
    return features.subscription_facts(t["subscriptions"], t["meal_plans"], t["deliveries"])


def subscription_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-customer subscription aggregates of the base table."""
    return features.subscription_rollup(subscription_facts(spark, data_dir))


def complaint_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-customer complaint total, recency and category counts."""
    return features.complaint_features(read_table(spark, data_dir, "complaints"))


def churn_base_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flagship job: build the labelled base table and publish it as a new version."""
    base = build_base_table(spark, data_dir)
    return publish_and_read(base, output_dir(spark, "tables", "churn_base_table"))


def model_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The base table prepared for modelling: double label, no dates, safe names."""
    return build_model_table(spark, data_dir)


def forward_churn_base_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The base table as known on a past date, labelled by what happened later; published as a new version."""
    t = _raw(spark, data_dir)
    base = forecast.forward_churn_base_table(
        t["subscribers"], t["meal_plans"], t["subscriptions"], t["deliveries"], t["complaints"]
    )
    return publish_and_read(base, output_dir(spark, "tables", "forward_churn_base_table"))


def subscription_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Renewal and payment dates of all subscription rows as timestamps."""
    return preparation.subscription_timestamps(read_table(spark, data_dir, "subscriptions"))


def complaint_date_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year, month, day and age in days of all complaint rows."""
    return preparation.complaint_date_parts(read_table(spark, data_dir, "complaints"))


def base_table_subscription_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers whose base-table row differs once the changed contracts are taken in.

    Stores the base table of the exports, brings it up to date from the change feed
    by recomputing only the customers concerned, and reports their differences.
    """
    root = output_dir(spark, "contract_changes", new_version())
    # Streams read a folder or a pattern, and the table may be a single file.
    changes = table_path(data_dir, "subscription_changes*")
    contracts.stream_contract_changes(spark, data_dir, changes, f"{root}/tables", f"{root}/checkpoint")
    return contracts.contract_change_report(spark, data_dir, f"{root}/tables")


# --- base-table reports ---------------------------------------------------------------


def _tables_and_base(spark: SparkSession, data_dir: str, params=DEFAULT_PARAMS):
    """The raw tables and the base table built from them (so reports reuse the same scans)."""
    t = _raw(spark, data_dir)
    base = features.churn_base_table(
        t["subscribers"], t["meal_plans"], t["subscriptions"], t["deliveries"], t["complaints"], params
    )
    return t, base


def churn_rate_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers, churners and churn rate per region code."""
    t, base = _tables_and_base(spark, data_dir)
    return reports.churn_rate_by_region(base, t["subscribers"])


def churn_rate_by_plan_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn rate by plan mix (campaign only, regular only, both, none)."""
    return reports.churn_rate_by_plan_type(build_base_table(spark, data_dir))


def churn_rate_by_start_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn rate and mean tenure by month of first start."""
    return reports.churn_rate_by_start_cohort(build_base_table(spark, data_dir))


def churn_rate_by_tenure_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn rate by length of the customer relationship."""
    return reports.churn_rate_by_tenure_band(build_base_table(spark, data_dir))


def churn_rate_by_payment_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn rate by payment reliability."""
    return reports.churn_rate_by_payment_band(build_base_table(spark, data_dir))


def churn_label_at_cutoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churned customers at several cutoff dates."""
    return reports.churn_label_at_cutoffs(build_base_table(spark, data_dir))


def complaint_recency_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complaining customers by days since their latest complaint, with churn rate."""
    t, base = _tables_and_base(spark, data_dir)
    return reports.complaint_recency_buckets(base, features.complaint_features(t["complaints"]))


def complaints_before_coverage_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complaints in the 90 days before coverage ended, churned versus retained."""
    t, base = _tables_and_base(spark, data_dir)
    return reports.complaints_before_coverage_end(base, t["complaints"])


def top_spenders(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 100 customers with the highest total spend."""
    return reports.top_spenders(build_base_table(spark, data_dir))


def base_table_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first 20 base-table rows by customer id."""
    return reports.base_table_preview(build_base_table(spark, data_dir))


def top_complainers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 100 customers with the most complaints."""
    return reports.top_complainers(features.complaint_features(read_table(spark, data_dir, "complaints")))


def heuristic_ranking_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact ROC and PR areas of single base-table columns as churn scores."""
    return reports.heuristic_ranking_quality(build_base_table(spark, data_dir))


def feature_means_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean of every model feature per label value."""
    return reports.feature_means_by_label(build_model_table(spark, data_dir))


def feature_label_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of every model feature with the label, ranked."""
    return reports.feature_label_correlation(build_model_table(spark, data_dir))


def approx_column_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quartiles with exact count, min and max of every model feature."""
    return reports.approx_column_quartiles(build_model_table(spark, data_dir))


def approx_spend_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quartiles of customer total spend per region."""
    t, base = _tables_and_base(spark, data_dir)
    return reports.approx_spend_quartiles(base, t["subscribers"])


# --- operational reports --------------------------------------------------------------


def delivery_health_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deliveries per month by class and type, with the abnormal rate."""
    return operations.delivery_health_by_month(read_table(spark, data_dir, "deliveries"))


def abnormal_delivery_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 subscriptions with the highest abnormal-delivery share (20+ deliveries)."""
    return operations.abnormal_delivery_leaders(delivery_features(spark, data_dir))


def fulfilment_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deliveries made against meals contracted, per subscription row."""
    return operations.fulfilment_ratio(read_table(spark, data_dir, "subscriptions"), delivery_features(spark, data_dir))


def delivery_count_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Histogram of deliveries per subscription."""
    return operations.delivery_count_distribution(read_table(spark, data_dir, "deliveries"))


def complaint_reason_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complaint and distinct-customer counts by product and reason."""
    return operations.complaint_reason_by_product(read_table(spark, data_dir, "complaints"))


def complaint_resolution_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complaints by offered solution and customer feedback, with shares."""
    return operations.complaint_resolution_matrix(read_table(spark, data_dir, "complaints"))


def region_plan_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subscriptions, customers and revenue per region and plan type."""
    return operations.region_plan_mix(subscription_facts(spark, data_dir), read_table(spark, data_dir, "subscribers"))


def monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue, discounts and credits by month of subscription start."""
    return operations.monthly_revenue(subscription_facts(spark, data_dir))


def revenue_by_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per plan id: sales, customers, revenue and renewal share."""
    plans = features.meal_plan_dimension(read_table(spark, data_dir, "meal_plans"))
    return operations.revenue_by_plan(plans, subscription_facts(spark, data_dir))


def renewal_rate_by_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of subscriptions renewed by contract length."""
    return operations.renewal_rate_by_duration(subscription_facts(spark, data_dir))


def discount_usage_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Discount and credit usage per region."""
    facts = subscription_facts(spark, data_dir)
    return operations.discount_usage_by_region(facts, read_table(spark, data_dir, "subscribers"))


def unpaid_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers with unpaid subscriptions and the amount outstanding."""
    return operations.unpaid_exposure(read_table(spark, data_dir, "subscriptions"))


def approx_distinct_complainers_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct complaining customers per month."""
    return operations.approx_distinct_complainers_by_month(read_table(spark, data_dir, "complaints"))


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How late deliveries and complaints reach the system."""
    return operations.late_arrival_report(
        read_table(spark, data_dir, "deliveries"), read_table(spark, data_dir, "complaints")
    )


def epoch_seconds_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subscription dates as 64-bit epoch seconds and back."""
    return operations.epoch_seconds_dates(read_table(spark, data_dir, "subscriptions"))


# --- data quality ---------------------------------------------------------------------


def cleaning_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts of each raw table before and after each cleaning step."""
    return quality.cleaning_row_counts(_raw(spark, data_dir))


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL values per column of every raw table."""
    return quality.null_counts(_raw(spark, data_dir))


def column_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, sample standard deviation, min and max of every integer column."""
    return quality.column_describe(_raw(spark, data_dir))


def column_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact quartiles of meal counts and parsed money of subscriptions."""
    return quality.column_quartiles(read_table(spark, data_dir, "subscriptions"))


def distinct_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct non-NULL values of each key column."""
    return quality.distinct_value_counts(_raw(spark, data_dir))


def grain_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct keys against rows after cleaning, per table."""
    return quality.grain_check(_raw(spark, data_dir))


def duplicate_row_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extra copies and keys on several distinct rows, per table."""
    return quality.duplicate_row_report(_raw(spark, data_dir))


def orphan_reference_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of broken links between the raw tables."""
    return quality.orphan_reference_report(_raw(spark, data_dir))


def raw_source_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the five sources, publishing quarantined and accepted rows; return counts.

    Each source is written once as a committed version with two folders,
    ``accepted=false`` (the quarantine, with reason and copy count) and
    ``accepted=true`` (the clean table).
    """
    tables = _raw(spark, data_dir)
    root = output_dir(spark, "validation")
    counts = [quality.publish_validation(name, tables, f"{root}/{name}") for name in TABLE_NAMES]
    return reduce(lambda a, b: a.unionByName(b), counts)


# --- models and risk lists ------------------------------------------------------------


def _fitting_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The model table written once to the shared folder and cached for repeated fits."""
    return modeling.materialize(build_model_table(spark, data_dir))


def _half(model: DataFrame, half: str) -> DataFrame:
    return modeling.with_half(model).where(F.col("half") == half).drop("half")


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each model-table customer's half, from a hash of seed and id."""
    return modeling.train_test_split(build_model_table(spark, data_dir))


def feature_vectors_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every customer's feature vector as (feature, position, value) rows."""
    return modeling.feature_vectors_long(build_model_table(spark, data_dir))


def _tune_and_save(spark: SparkSession, data_dir: str, tune, name: str) -> DataFrame:
    """Tune on the training half, save the refitted best model, release the cached table."""
    fitting = _fitting_table(spark, data_dir)
    tuned = tune(_half(fitting, "train"))
    save_model(tuned.model, output_dir(spark, "models", name))
    fitting.unpersist()
    return tuned.results


def logistic_regression_cv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune the logistic regression on the training half; save the refitted best model."""
    return _tune_and_save(spark, data_dir, modeling.logistic_regression_cv, "logistic_regression")


def gbt_classifier_cv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate gradient-boosted trees by 2-fold CV on the training half; save the refit."""
    return _tune_and_save(spark, data_dir, modeling.gbt_classifier_cv, "gradient_boosted_trees")


def random_forest_regressor_cv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune a random forest regressor by 2-fold CV on RMSE; save the refit."""
    return _tune_and_save(spark, data_dir, modeling.random_forest_regressor_cv, "random_forest_regressor")


def cross_fit_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every customer scored by a model tuned and fitted on the other half."""
    fitting = _fitting_table(spark, data_dir)
    scores = reliable_checkpoint(modeling.cross_fit_scores(fitting))
    fitting.unpersist()
    return scores


def build_risk_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-fitted scores ranked and joined to the base table (not written)."""
    base = reliable_checkpoint(build_base_table(spark, data_dir))
    # The base table is stored already, so its rows need no second copy on disk.
    fitting = features.model_table(base).cache()
    scores = reliable_checkpoint(modeling.cross_fit_scores(fitting))
    fitting.unpersist()
    return modeling.churn_risk_report(scores, base)


def churn_risk_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the scored report and the three nested top lists; return the stored report."""
    root = output_dir(spark, "risk")
    report = publish_and_read(build_risk_report(spark, data_dir), f"{root}/report")
    for p in modeling.RISK_PERCENTS:
        publish_table(report.where(F.col(f"in_top_{p}")), f"{root}/top_{p}")
    return report


def churn_forecast_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers covered on a past date, ranked by forecast churn, beside what then happened.

    The model is fitted on the half year before that date, saved, and loaded
    again for scoring, as a later run would do.
    """
    t = _raw(spark, data_dir)
    raw = [t[name] for name in ("subscribers", "meal_plans", "subscriptions", "deliveries", "complaints")]
    current = reliable_checkpoint(forecast.forward_churn_base_table(*raw))
    earlier = forecast.base_table_known_at(*raw, forecast.TRAINING_CUTOFF)
    examples = modeling.materialize(forecast.forecast_model_table(forecast.forecast_examples(earlier, current)))
    tuned = modeling.logistic_regression_cv(examples)
    path = save_model(tuned.model, output_dir(spark, "models", "churn_forecast"))
    examples.unpersist()

    covered = current.where("covered_at_cutoff = 1")
    scored = modeling.positive_probability(PipelineModel.load(path), forecast.forecast_model_table(covered))
    scores = reliable_checkpoint(scored.select("customer_id", "churn_probability", "prediction"))
    report = modeling.churn_risk_report(scores, covered.select("customer_id", "churn")).drop("prediction")
    return publish_and_read(report, output_dir(spark, "forecast", "report"))


def risk_lift_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churners caught per risk decile, lift and cumulative capture."""
    return modeling.risk_lift_table(reliable_checkpoint(build_risk_report(spark, data_dir)))


def risk_deciles_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the riskiest customers spread across regions."""
    report = reliable_checkpoint(build_risk_report(spark, data_dir))
    return modeling.risk_deciles_by_region(report, read_table(spark, data_dir, "subscribers"))


def model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out areas of the three tuned models; each refitted model is saved."""
    fitting = _fitting_table(spark, data_dir)
    result, models = modeling.model_comparison(fitting)
    for name, model in models.items():
        save_model(model, output_dir(spark, "models", "comparison", name))
    result = reliable_checkpoint(result)
    fitting.unpersist()
    return result


def chi_square_feature_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 15 features most associated with churn by chi-square, on the training half."""
    train = _half(build_model_table(spark, data_dir), "train")
    long = modeling.feature_vectors_long(train, keep=("label",))
    return modeling.chi_square_feature_ranking(long.select("feature", "value", "label"))


def selected_feature_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of the test half by a saved model that knows only the 15 features most tied to churn."""
    fitting = _fitting_table(spark, data_dir)
    ranking, tuned = modeling.selected_feature_model(_half(fitting, "train"))
    root = output_dir(spark, "models", "selected_features")
    publish_table(ranking, f"{root}/features")
    model = PipelineModel.load(save_model(tuned.model, f"{root}/model"))
    prediction = (F.col("churn_probability") > 0.5).cast("double").alias("prediction")
    scored = modeling.positive_probability(model, _half(fitting, "test")).select("customer_id", "churn_probability", prediction, "label")
    scored = reliable_checkpoint(scored)
    fitting.unpersist()
    return scored


def calibrated_churn_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-fitted churn probabilities corrected to match true churn rates."""
    return calibration.calibrated_scores(cross_fit_scores(spark, data_dir))


def model_comparison_margins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Differences between the three tuned models, each with the range that chance explains."""
    fitting = _fitting_table(spark, data_dir)
    scores = reliable_checkpoint(modeling.comparison_scores(fitting)[0])
    fitting.unpersist()
    return margins.model_margins(scores, modeling.COMPARED_MODELS)


def churn_survival_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of customers who stay longer than each number of days, per region."""
    t, base = _tables_and_base(spark, data_dir)
    return survival.churn_survival_curve(base, t["subscribers"])


def subscription_profile_by_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prices, discounts and meals per quarter, from stored monthly profiles."""
    store = ChangeLog(spark, output_dir(spark, "subscription_profiles", new_version()), profiles.PROFILE_KEYS)
    profiles.store_profiles(store, read_table(spark, data_dir, "subscriptions"))
    return profiles.period_profiles(store.current(), quarter_start("month"), "quarter")


# --- coverage over time ---------------------------------------------------------------


def monthly_active_subscribers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct covered customers and subscriptions per month, January 2014 to June 2019."""
    return coverage.monthly_active_subscribers(subscription_facts(spark, data_dir))


def cohort_retention_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each quarterly start cohort still covered k months later."""
    return coverage.cohort_retention_curve(subscription_facts(spark, data_dir))


def subscription_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Continuous coverage spells per customer."""
    return coverage.subscription_spells(subscription_facts(spark, data_dir))


def coverage_gap_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer: spells, breaks, longest break and covered days."""
    spells = reliable_checkpoint(coverage.subscription_spells(subscription_facts(spark, data_dir)))
    return coverage.coverage_gap_stats(spells)


def customer_lifetime_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per customer and per covered month, by start cohort."""
    return coverage.customer_lifetime_value(reliable_checkpoint(subscription_facts(spark, data_dir)))


# --- published risk reports -----------------------------------------------------------


def churn_model_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers who entered or left the riskiest tenth since the previous report."""
    previous, current = (spark.read.parquet(table_path(data_dir, f"{x}_risk_report")) for x in ("previous", "current"))
    return risk.churn_model_drift(previous, current)


def revenue_at_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly revenue and expected loss per region, from the current risk report."""
    report = spark.read.parquet(table_path(data_dir, "current_risk_report"))
    return risk.revenue_at_risk(report, read_table(spark, data_dir, "subscribers"), subscription_facts(spark, data_dir))


# --- nightly entry point --------------------------------------------------------------


def nightly_churn_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate, rebuild, retrain, rescore and publish; a rerun the same day resumes.

    Runs are kept apart per source folder, so two sources refreshed on one day
    never share outputs.
    """
    source = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:12]
    return refresh.nightly_churn_refresh(spark, data_dir, output_dir(spark, "nightly", source))


def renewal_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each subscription's renewal chain: id, length and start."""
    return coverage.renewal_chains(subscription_facts(spark, data_dir))
