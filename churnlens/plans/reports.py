"""Reports over the churn base table and the model table.

All of them start from one row per customer, so their work grows with the
customer count, not with the delivery feed. Groupings use partial aggregation;
fixed-size top lists keep only the top rows of each task; per-feature
statistics are one aggregation over all features at once, reshaped to long
rows afterwards (no per-feature job).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnlens.functions import month_start, safe_ratio
from churnlens.operators.metrics import curve_areas
from churnlens.operators.ordered import top_n
from churnlens.plans.features import clean_complaints, feature_columns

LABEL_CUTOFFS = (
    dt.date(2017, 1, 1),
    dt.date(2017, 7, 1),
    dt.date(2018, 1, 1),
    dt.date(2018, 7, 1),
    dt.date(2019, 1, 1),
)

HEURISTIC_SCORES = ("n_complaints", "n_not_paid", "deliveries_abnormal", "complaint_recency_days")


def _churn_counts(grouped) -> DataFrame:
    return grouped.agg(
        F.count(F.lit(1)).alias("n_customers"),
        F.count_if(F.col("churn") == 1).alias("n_churned"),
    ).withColumn("churn_rate", safe_ratio("n_churned", "n_customers"))


def with_region(base: DataFrame, subscribers: DataFrame) -> DataFrame:
    """Attach each customer's region code (NULL when NULL or unknown to subscribers)."""
    regions = subscribers.where(F.col("customer_id").isNotNull()).select("customer_id", "region_code")
    return base.join(regions, "customer_id", "left")


def churn_rate_by_region(base: DataFrame, subscribers: DataFrame) -> DataFrame:
    """Customers, churners and churn rate per region code; NULL is its own group."""
    return _churn_counts(with_region(base, subscribers).groupBy("region_code"))


def plan_mix(n_cam: str = "n_cam", n_reg: str = "n_reg") -> F.Column:
    cam, reg = F.col(n_cam) > 0, F.col(n_reg) > 0
    return (
        F.when(cam & ~reg, "cam_only")
        .when(reg & ~cam, "reg_only")
        .when(cam & reg, "both")
        .otherwise("none")
    )


def churn_rate_by_plan_type(base: DataFrame) -> DataFrame:
    """Churn rate by plan mix: campaign plans only, regular only, both or neither."""
    return _churn_counts(base.groupBy(plan_mix().alias("plan_mix")))


def churn_rate_by_start_cohort(base: DataFrame) -> DataFrame:
    """Churn rate and mean tenure by month of first subscription start."""
    return (
        base.groupBy(month_start("first_start").alias("cohort_month"))
        .agg(
            F.count(F.lit(1)).alias("n_customers"),
            F.count_if(F.col("churn") == 1).alias("n_churned"),
            F.avg("tenure_days").cast(T.DoubleType()).alias("avg_tenure_days"),
        )
        .select(
            "cohort_month",
            "n_customers",
            "n_churned",
            safe_ratio("n_churned", "n_customers").alias("churn_rate"),
            "avg_tenure_days",
        )
    )


def churn_label_at_cutoffs(base: DataFrame, cutoffs=LABEL_CUTOFFS) -> DataFrame:
    """Churned customers at several cutoffs, in one pass over the base table."""
    cutoffs = sorted(cutoffs)
    churned = [
        F.count_if(~(F.coalesce(F.col("coverage_end") > F.lit(c), F.lit(False)))).alias(f"c{i}")
        for i, c in enumerate(cutoffs)
    ]
    counts = base.agg(F.count(F.lit(1)).alias("n_customers"), *churned)
    rows = F.array(
        *[
            F.struct(F.lit(c).alias("cutoff"), F.col(f"c{i}").alias("n_churned"))
            for i, c in enumerate(cutoffs)
        ]
    )
    return counts.select("n_customers", F.inline(rows)).select(
        "cutoff",
        "n_customers",
        "n_churned",
        safe_ratio("n_churned", "n_customers").alias("churn_rate"),
    )


def recency_bucket(days: str = "complaint_recency_days") -> F.Column:
    d = F.col(days)
    return (
        F.when(d.isNull(), "unknown")
        .when(d <= 30, "0-30")
        .when(d <= 90, "31-90")
        .when(d <= 365, "91-365")
        .otherwise("366+")
    )


def complaint_recency_buckets(base: DataFrame, complaint_block: DataFrame) -> DataFrame:
    """Complaining customers by days since their latest complaint, with churn rate.

    The base table zero-fills recency, so the undated case is read from the
    complaint features, where it is still NULL.
    """
    recency = complaint_block.select("customer_id", F.col("complaint_recency_days").alias("_recency"))
    complaining = base.where(F.col("n_complaints") > 0).select("customer_id", "churn")
    joined = complaining.join(recency, "customer_id", "left")
    return _churn_counts(joined.groupBy(recency_bucket("_recency").alias("bucket")))


def complaints_before_coverage_end(base: DataFrame, complaints: DataFrame, days: int = 90) -> DataFrame:
    """Complaints in the ``days`` before coverage ended, for churned and retained customers."""
    covered = base.where(F.col("coverage_end").isNotNull()).select("customer_id", "coverage_end", "churn")
    # Complaints are first counted per customer and day, so a customer with
    # very many complaints brings at most one row per day into the join.
    per_day = (
        clean_complaints(complaints)
        .where(F.col("customer_id").isNotNull() & F.col("complaint_date").isNotNull())
        .groupBy("customer_id", "complaint_date")
        .agg(F.count(F.lit(1)).alias("_k"))
    )
    window_hits = (
        per_day.join(covered.select("customer_id", "coverage_end"), "customer_id")
        .where(
            (F.col("complaint_date") >= F.date_sub("coverage_end", days))
            & (F.col("complaint_date") <= F.col("coverage_end"))
        )
        .groupBy("customer_id")
        .agg(F.sum("_k").alias("_n"))
    )
    per_customer = covered.join(window_hits, "customer_id", "left").select(
        "churn", F.coalesce("_n", F.lit(0)).alias("_n")
    )
    return per_customer.groupBy("churn").agg(
        F.count(F.lit(1)).alias("n_customers"),
        F.count_if(F.col("_n") > 0).alias("n_with_complaint"),
        F.avg("_n").cast(T.DoubleType()).alias("avg_complaints"),
    )


def top_spenders(base: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` customers with the highest total spend, with their churn label."""
    head = top_n(base, n, [("sum_total_price", "desc"), "customer_id"])
    return head.select("position", "customer_id", "sum_total_price", "n_subscriptions", "churn")


def base_table_preview(base: DataFrame, n: int = 20) -> DataFrame:
    """The first ``n`` base-table rows by customer id, numbered from 1."""
    head = top_n(base, n, ["customer_id"])
    return head.select("position", *base.columns)


def top_complainers(complaint_block: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` customers with the most complaints, most first."""
    head = top_n(complaint_block, n, [("n_complaints", "desc"), "customer_id"])
    return head.select("position", "customer_id", "n_complaints", "complaint_recency_days")


def heuristic_ranking_quality(base: DataFrame, scores=HEURISTIC_SCORES) -> DataFrame:
    """Exact ROC and PR areas of single base-table columns as churn scores."""
    long = base.select(
        "churn",
        F.inline(
            F.array(
                *[F.struct(F.lit(s).alias("score_name"), F.col(s).cast(T.DoubleType()).alias("score")) for s in scores]
            )
        ),
    )
    return curve_areas(long, "score", "churn", curve="score_name")


def _long_features(stats: DataFrame, ids: list[str], features: list[str], stat_names: list[str]) -> DataFrame:
    """Reshape one-row-per-group statistics ``<stat>__<feature>`` into one row per feature."""
    rows = F.array(
        *[
            F.struct(F.lit(f).alias("feature"), *[F.col(f"{s}__{f}").alias(s) for s in stat_names])
            for f in features
        ]
    )
    return stats.select(*ids, F.inline(rows))


def feature_means_by_label(model: DataFrame) -> DataFrame:
    """Mean of every model feature for each label value."""
    feats = feature_columns(model)
    stats = model.groupBy("label").agg(
        F.count(F.lit(1)).alias("n"),
        *[F.avg(F.col(f).cast(T.DoubleType())).alias(f"mean__{f}") for f in feats],
    )
    return _long_features(stats, ["label", "n"], feats, ["mean"]).select("feature", "label", "n", "mean")


def feature_label_correlation(model: DataFrame) -> DataFrame:
    """Pearson correlation of every feature with the label, ranked by absolute value."""
    feats = feature_columns(model)
    stats = model.agg(
        *[F.corr(F.col(f).cast(T.DoubleType()), F.col("label")).alias(f"correlation__{f}") for f in feats]
    )
    long = _long_features(stats, [], feats, ["correlation"])
    long = long.withColumn(
        "correlation", F.when(~F.isnan("correlation"), F.col("correlation"))
    )
    # One row per feature: ranking this small table in one task is bounded by the feature count.
    order = Window.orderBy(F.abs("correlation").desc_nulls_last(), F.col("feature"))
    return long.withColumn("abs_rank", F.row_number().over(order).cast(T.IntegerType()))


def approx_column_quartiles(model: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles (rank error at most 1/accuracy of n) with exact n, min and max."""
    feats = feature_columns(model)
    aggs = []
    for f in feats:
        x = F.col(f).cast(T.DoubleType())
        q = F.percentile_approx(x, [0.25, 0.5, 0.75], accuracy)
        aggs += [
            F.count(x).alias(f"n__{f}"),
            F.min(x).alias(f"min_value__{f}"),
            q.alias(f"q__{f}"),
            F.max(x).alias(f"max_value__{f}"),
        ]
    stats = model.agg(*aggs)
    long = _long_features(stats, [], feats, ["n", "min_value", "q", "max_value"])
    return long.select(
        "feature",
        "n",
        "min_value",
        F.col("q")[0].alias("q25"),
        F.col("q")[1].alias("q50"),
        F.col("q")[2].alias("q75"),
        "max_value",
    )


def approx_spend_quartiles(base: DataFrame, subscribers: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles of customer total spend per region."""
    spend = F.col("sum_total_price").cast(T.DoubleType())
    q = F.percentile_approx(spend, [0.25, 0.5, 0.75], accuracy)
    stats = with_region(base, subscribers).groupBy("region_code").agg(
        F.count(F.lit(1)).alias("n_customers"), q.alias("_q")
    )
    return stats.select(
        "region_code",
        "n_customers",
        F.col("_q")[0].alias("q25"),
        F.col("_q")[1].alias("q50"),
        F.col("_q")[2].alias("q75"),
    )


TENURE_BANDS = ((0, 90, "0-90"), (91, 365, "91-365"), (366, 730, "366-730"))


def tenure_band(days: str = "tenure_days", subscriptions: str = "n_subscriptions") -> F.Column:
    d = F.col(days)
    band = F.lit("731+")
    for low, high, name in reversed(TENURE_BANDS):
        band = F.when((d >= low) & (d <= high), F.lit(name)).otherwise(band)
    return F.when(F.col(subscriptions) == 0, F.lit("no subscription")).otherwise(band)


def churn_rate_by_tenure_band(base: DataFrame) -> DataFrame:
    """Churn rate by length of the customer relationship (first start to last end)."""
    return _churn_counts(base.groupBy(tenure_band().alias("tenure_band")))


def payment_band(paid: str = "n_paid", unpaid: str = "n_not_paid", subscriptions: str = "n_subscriptions") -> F.Column:
    """A subscription may be neither paid nor unpaid: its status can be unknown."""
    share = safe_ratio(unpaid, subscriptions)
    return (
        F.when(F.col(subscriptions) == 0, "no subscription")
        .when(F.col(paid) == F.col(subscriptions), "always paid")
        .when(F.col(unpaid) == 0, "status unknown")
        .when(share < 0.5, "some unpaid")
        .otherwise("mostly unpaid")
    )


def churn_rate_by_payment_band(base: DataFrame) -> DataFrame:
    """Churn rate by how reliably customers paid their subscriptions."""
    return _churn_counts(base.groupBy(payment_band().alias("payment_band")))
