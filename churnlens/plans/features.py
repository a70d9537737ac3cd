"""Feature blocks and the labelled churn base table.

The chain, from raw exports to one row per customer:

    subscribers   -> subscriber_features   (region flags)
    deliveries    -> delivery_features     (12 counts per subscription)
    meal_plans    -> meal_plan_dimension   (clean plans, CAM/REG flags)
    subscriptions -> subscription_facts    (+ plan, payment flags, money, coverage, deliveries)
                  -> subscription_rollup   (per-customer aggregates)
    complaints    -> complaint_features    (per-customer counts and recency)
    all three per-customer blocks -> churn_base_table (zero-filled, labelled)
                  -> model_table           (label as double, no dates)

Shuffle plan: deliveries are aggregated per subscription with map-side
partial aggregation (the hot catering contract collapses inside each task);
repeated subscription rows are collapsed map-side too, before any shuffle, so
even a large group of copies never reaches one task whole. The plan table is
small by nature (it grows with the product range, not with the data) and is
broadcast by Spark's size check. Per-customer blocks are aggregated once each;
every category count is a conditional aggregate in the same pass instead of a
pivot, so there is no value-discovery job and no join per category family.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnlens import config
from churnlens.config import DEFAULT_PARAMS, ChurnParams
from churnlens.functions import (
    MONEY_TYPE,
    churn_label,
    coverage_end,
    days_between,
    equals_flag,
    parse_iso_date,
    parse_money,
    safe_column_names,
    snake_case,
)
from churnlens.operators.cleaning import clean_rows, drop_repeated_rows, fill_zero

DELIVERY_COUNT_COLUMNS_BASE = (
    "deliveries_normal",
    "deliveries_abnormal",
    "deliveries_no_info",
    "deliveries_with_staff",
    "deliveries_without_staff",
    "deliveries_drop_off",
)

DATE_COLUMNS = ("first_start", "last_end", "last_renewal", "coverage_end")


def delivery_count_columns(years=config.DEFAULT_YEARS) -> list[str]:
    return list(DELIVERY_COUNT_COLUMNS_BASE) + [f"deliveries_{y}" for y in years]


def subscriber_features(subscribers: DataFrame, regions=config.DEFAULT_REGIONS) -> DataFrame:
    """One row per subscriber: the id and a 0/1 flag per listed region.

    A NULL or unlisted region code (including the unflagged reference region)
    gives 0 in every flag.
    """
    return subscribers.select(
        "customer_id",
        *[equals_flag("region_code", r).alias(f"region_{r}") for r in regions],
    )


def delivery_count_aggregates(years=config.DEFAULT_YEARS, only: F.Column | None = None) -> list:
    """The twelve delivery counts as aggregate expressions.

    ``only`` restricts the counts to rows where it holds (for streams that mix
    deliveries with other rows). Class and type match exactly, so spelling
    variants count in no type column; other years count in no year column.
    """
    keep = F.lit(True) if only is None else only
    cls, typ = F.col("delivery_class"), F.col("delivery_type")
    year = F.year("delivery_date")
    return [
        F.count_if(keep & (cls == config.DELIVERY_NORMAL)).alias("deliveries_normal"),
        F.count_if(keep & (cls == config.DELIVERY_ABNORMAL)).alias("deliveries_abnormal"),
        F.count_if(keep & cls.isNull()).alias("deliveries_no_info"),
        F.count_if(keep & (typ == config.DELIVERY_WITH_STAFF)).alias("deliveries_with_staff"),
        F.count_if(keep & (typ == config.DELIVERY_WITHOUT_STAFF)).alias("deliveries_without_staff"),
        F.count_if(keep & (typ == config.DELIVERY_DROP_OFF)).alias("deliveries_drop_off"),
        *[F.count_if(keep & (year == y)).alias(f"deliveries_{y}") for y in years],
    ]


def delivery_features(deliveries: DataFrame, years=config.DEFAULT_YEARS) -> DataFrame:
    """Twelve delivery counts per subscription id of the delivery feed; every row counts."""
    return deliveries.groupBy("subscription_id").agg(*delivery_count_aggregates(years))


def meal_plan_dimension(meal_plans: DataFrame) -> DataFrame:
    """Clean plan table: repeated and all-NULL rows removed, plan type as CAM/REG flags."""
    plans = clean_rows(meal_plans)
    return plans.select(
        "formula_id",
        "duration_months",
        equals_flag("formula_type", "CAM").alias("cam"),
        equals_flag("formula_type", "REG").alias("reg"),
    )


def deduplicated_subscriptions(subscriptions: DataFrame) -> DataFrame:
    """Subscriptions without the volatile export columns, one row per set of equal rows.

    The three columns that differ between repeats of one contract are dropped
    first, so such repeats collapse too.
    """
    reduced = subscriptions.drop(*config.SUBSCRIPTION_VOLATILE_COLUMNS)
    return drop_repeated_rows(reduced)


def subscription_facts(
    subscriptions: DataFrame,
    meal_plans: DataFrame,
    deliveries: DataFrame,
    years=config.DEFAULT_YEARS,
) -> DataFrame:
    """Clean subscription rows with plan, payment flags, parsed money, coverage and deliveries.

    Deliveries are rolled up per subscription before the join so that money is
    never multiplied by delivery rows. Unknown or NULL plans give NULL duration
    and 0 flags; subscriptions without deliveries get 0 counts; customers unknown
    to the subscriber table stay.
    """
    return subscription_facts_from_counts(subscriptions, meal_plans, delivery_features(deliveries, years), years)


def subscription_facts_from_counts(
    subscriptions: DataFrame, meal_plans: DataFrame, counts: DataFrame, years=config.DEFAULT_YEARS
) -> DataFrame:
    """Subscription facts from delivery counts that are already kept per subscription."""
    subs = deduplicated_subscriptions(subscriptions)
    plans = meal_plan_dimension(meal_plans).where(F.col("formula_id").isNotNull())
    count_cols = delivery_count_columns(years)

    joined = subs.join(plans, "formula_id", "left").join(counts, "subscription_id", "left")
    renewal = parse_iso_date("renewal_date")
    return joined.select(
        "subscription_id",
        "customer_id",
        "formula_id",
        "start_date",
        "end_date",
        renewal.alias("renewal"),
        coverage_end("end_date", renewal, "duration_months").alias("coverage_end"),
        "duration_months",
        F.coalesce("cam", F.lit(0)).alias("cam"),
        F.coalesce("reg", F.lit(0)).alias("reg"),
        equals_flag("payment_status", "Paid").alias("paid"),
        equals_flag("payment_status", "Not Paid").alias("not_paid"),
        "meals_regular",
        "meals_exceptional",
        *[parse_money(c).alias(c) for c in config.FACT_MONEY_COLUMNS],
        *[F.coalesce(F.col(c), F.lit(0).cast(T.LongType())).alias(c) for c in count_cols],
    )


def _exact_sum(c: str) -> F.Column:
    return F.sum(c).cast(MONEY_TYPE)


def _exact_avg(c: str) -> F.Column:
    # Exact decimal sum divided by the count of present values; NULL when none.
    return F.try_divide(F.sum(c).cast(T.DoubleType()), F.count(c).cast(T.DoubleType()))


def _count_nonzero(c: str) -> F.Column:
    return F.count_if(F.col(c).isNotNull() & (F.col(c) != 0))


def subscription_rollup(facts: DataFrame, years=config.DEFAULT_YEARS) -> DataFrame:
    """Per customer, the subscription aggregates of the base table, in one pass."""
    money_cols = ("total_discount", "total_credit", "net_price", "total_price")
    money = []
    for c in money_cols:
        money += [_exact_sum(c).alias(f"sum_{c}"), _exact_avg(c).alias(f"avg_{c}")]
    sums = [
        F.sum("duration_months").cast(T.LongType()).alias("sum_duration_months"),
        F.sum("cam").cast(T.LongType()).alias("n_cam"),
        F.sum("reg").cast(T.LongType()).alias("n_reg"),
        _exact_sum("product_discount").alias("sum_product_discount"),
        _exact_sum("formula_discount").alias("sum_formula_discount"),
        F.sum("paid").cast(T.LongType()).alias("n_paid"),
        F.sum("not_paid").cast(T.LongType()).alias("n_not_paid"),
        *[F.sum(c).cast(T.LongType()).alias(c) for c in delivery_count_columns(years)],
    ]
    rolled = (
        facts.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.min("start_date").alias("first_start"),
            F.max("end_date").alias("last_end"),
            F.max("renewal").alias("last_renewal"),
            F.max("coverage_end").alias("coverage_end"),
            *money,
            F.min("meal_price").cast(MONEY_TYPE).alias("min_meal_price"),
            F.max("meal_price").cast(MONEY_TYPE).alias("max_meal_price"),
            _exact_avg("meal_price").alias("avg_meal_price"),
            F.count("meal_price").alias("n_priced_subscriptions"),
            _count_nonzero("total_discount").alias("n_discounts"),
            _count_nonzero("total_credit").alias("n_credits"),
            _count_nonzero("product_discount").alias("n_product_discounts"),
            _count_nonzero("formula_discount").alias("n_formula_discounts"),
            F.count(F.lit(1)).alias("n_subscriptions"),
            F.count("renewal").alias("n_renewals"),
            F.sum("meals_regular").cast(T.LongType()).alias("sum_meals_regular"),
            F.sum("meals_exceptional").cast(T.LongType()).alias("sum_meals_exceptional"),
            *sums,
        )
    )
    cols = rolled.columns
    cut = cols.index("sum_meals_exceptional") + 1
    tenure = days_between("last_end", "first_start").alias("tenure_days")
    return rolled.select(*cols[:cut], tenure, *cols[cut:])


def category_columns(prefix: str, values) -> list[tuple[str, str]]:
    """(value, column name) pairs of one category family: ``<prefix>_<snake value>``."""
    return [(v, f"{prefix}_{snake_case(v)}") for v in values]


def clean_complaints(complaints: DataFrame) -> DataFrame:
    """Complaints without repeated rows and all-NULL rows, for the feature jobs.

    The free-text comment (up to thousands of characters) takes part in the
    row comparison only through its SHA-256, so the deduplication shuffle
    moves 64 characters per row instead of the text; two different comments
    sharing a hash is not a practical concern. The returned ``comment`` column
    holds that hash: the feature jobs never read the text.
    """
    return clean_rows(complaints.withColumn("comment", F.sha2(F.col("comment"), 256)))


def complaint_feature_aggregates(as_of: dt.date = DEFAULT_PARAMS.as_of, params: ChurnParams = DEFAULT_PARAMS) -> list:
    """The per-customer complaint aggregates: total, recency and one count per category.

    Category counts compare the description text exactly; ``NA`` is a category.
    Each family counts its code column (non-NULL codes only), like a count
    pivot, but as conditional aggregates of one grouping, so the column set is
    fixed and no value-discovery job runs. Batch and streaming jobs share them.
    """
    families = [
        ("product", "product_name", "product_id", params.products),
        ("reason", "complaint_type_desc", "complaint_type_id", params.reasons),
        ("solution", "solution_type_desc", "solution_type_id", params.solutions),
        ("feedback", "feedback_type_desc", "feedback_type_id", params.feedbacks),
    ]
    counts = []
    for prefix, desc, code, values in families:
        for value, name in category_columns(prefix, values):
            counts.append(F.count(F.when(F.col(desc) == F.lit(value), F.col(code))).alias(name))
    return [
        F.count("complaint_id").alias("n_complaints"),
        F.min(days_between(F.lit(as_of), "complaint_date")).alias("complaint_recency_days"),
        *counts,
    ]


def complaint_features(
    complaints: DataFrame,
    as_of: dt.date = DEFAULT_PARAMS.as_of,
    params: ChurnParams = DEFAULT_PARAMS,
) -> DataFrame:
    """Per complaining customer: total, recency and counts per category, after cleaning."""
    return (
        clean_complaints(complaints)
        .where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(*complaint_feature_aggregates(as_of, params))
    )


def churn_base_table(
    subscribers: DataFrame,
    meal_plans: DataFrame,
    subscriptions: DataFrame,
    deliveries: DataFrame,
    complaints: DataFrame,
    params: ChurnParams = DEFAULT_PARAMS,
) -> DataFrame:
    """One labelled, zero-filled feature row per customer.

    Customers come from any of the three per-customer blocks (subscription
    rollup, complaint features, subscriber features); subscription customers
    unknown to the subscriber table stay. Numeric NULLs, including a missing
    block, become 0; the four date columns stay NULL. ``churn`` is 0 when the
    coverage runs strictly past the cutoff, else 1. Features span all history,
    so scores describe past churn rather than forecast it.
    """
    facts = subscription_facts(subscriptions, meal_plans, deliveries, params.years)
    return base_table_from_blocks(
        subscription_rollup(facts, params.years),
        complaint_features(complaints, params.as_of, params),
        subscriber_features(subscribers, params.regions),
        params,
    )


def base_table_from_blocks(
    rollup: DataFrame, complaint_block: DataFrame, region_block: DataFrame, params: ChurnParams = DEFAULT_PARAMS
) -> DataFrame:
    """Merge the three per-customer blocks, zero-fill numbers and add the label."""
    regions = region_block.where(F.col("customer_id").isNotNull())
    merged = rollup.join(complaint_block, "customer_id", "full").join(regions, "customer_id", "full")
    filled = fill_zero(merged, exclude=["customer_id"])
    return filled.withColumn("churn", churn_label("coverage_end", params.cutoff))


def model_table(base: DataFrame) -> DataFrame:
    """Base table prepared for modelling.

    ``label`` is ``churn`` as a double; ``churn`` and the four dates go; the
    other columns keep their values under lower snake-case names with clashes
    suffixed in column order. ``customer_id`` stays but is never a feature.
    """
    keep = [c for c in base.columns if c not in DATE_COLUMNS and c != "churn"]
    names = safe_column_names(keep)
    return base.select(
        *[F.col(c).alias(n) for c, n in zip(keep, names)],
        F.col("churn").cast(T.DoubleType()).alias("label"),
    )


def feature_columns(model: DataFrame) -> list[str]:
    """Model-table columns used as features: all but the id and the label."""
    return [c for c in model.columns if c not in ("customer_id", "label")]
