"""The base table as it could have been built on a past date, with what happened later as its label.

Features see only subscriptions started, deliveries and complaints recorded,
and renewals and payments made before the cutoff. A model fitted on them
forecasts churn; one fitted on the plain base table describes it.
"""

from __future__ import annotations

import datetime as dt
import re
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlens.config import DEFAULT_PARAMS, ChurnParams
from churnlens.functions import churn_label, parse_iso_date
from churnlens.plans.features import churn_base_table, model_table, subscription_facts

TRAINING_CUTOFF = dt.date(2018, 1, 1)
CUTOFF = dt.date(2018, 7, 1)
CHURN_DATE = dt.date(2019, 1, 1)


def _on_or_after(text: str, day: dt.date) -> Column:
    return F.coalesce(parse_iso_date(text) >= F.lit(day), F.lit(False))


def subscriptions_known_at(subscriptions: DataFrame, cutoff: dt.date) -> DataFrame:
    """Subscriptions started before the cutoff, with later renewals and payments undone."""
    paid_later = _on_or_after("payment_date", cutoff)
    return subscriptions.where(F.col("start_date") < F.lit(cutoff)).withColumns(
        {
            "renewal_date": F.when(_on_or_after("renewal_date", cutoff), "NA").otherwise(F.col("renewal_date")),
            "payment_status": F.when(paid_later, "Not Paid").otherwise(F.col("payment_status")),
            "payment_date": F.when(paid_later, "NA").otherwise(F.col("payment_date")),
        }
    )


def recorded_before(feed: DataFrame, cutoff: dt.date) -> DataFrame:
    """Feed rows recorded before midnight UTC of the cutoff, whatever the session's time zone."""
    midnight = dt.datetime(cutoff.year, cutoff.month, cutoff.day, tzinfo=dt.timezone.utc)
    return feed.where(F.unix_micros("recorded_at") < F.lit(int(midnight.timestamp()) * 1_000_000))


def base_table_known_at(
    subscribers: DataFrame,
    meal_plans: DataFrame,
    subscriptions: DataFrame,
    deliveries: DataFrame,
    complaints: DataFrame,
    cutoff: dt.date,
    params: ChurnParams = DEFAULT_PARAMS,
) -> DataFrame:
    """The base table without its label, from what was known before ``cutoff``.

    ``covered_at_cutoff`` marks the customers who could still leave. Complaint
    recency counts up to the cutoff.
    """
    known = churn_base_table(
        subscribers,
        meal_plans,
        subscriptions_known_at(subscriptions, cutoff),
        recorded_before(deliveries, cutoff),
        recorded_before(complaints, cutoff),
        replace(params, cutoff=cutoff, as_of=cutoff),
    )
    covered = F.coalesce(F.col("coverage_end") >= F.lit(cutoff), F.lit(False)).cast("int")
    return known.drop("churn").withColumn("covered_at_cutoff", covered)


def _labelled(known: DataFrame, ends: DataFrame, churn_date: dt.date) -> DataFrame:
    """Add ``churn``: 0 where the customer's row in ``ends`` has coverage strictly past the date, else 1."""
    ends = ends.select("customer_id", F.col("coverage_end").alias("_final_end"))
    joined = known.join(ends, "customer_id", "left")
    return joined.withColumn("churn", churn_label("_final_end", churn_date)).drop("_final_end")


def forward_churn_base_table(
    subscribers: DataFrame,
    meal_plans: DataFrame,
    subscriptions: DataFrame,
    deliveries: DataFrame,
    complaints: DataFrame,
    cutoff: dt.date = CUTOFF,
    churn_date: dt.date = CHURN_DATE,
    params: ChurnParams = DEFAULT_PARAMS,
) -> DataFrame:
    """One row per customer: features known before ``cutoff``, ``churn`` as it turned out by ``churn_date``."""
    known = base_table_known_at(subscribers, meal_plans, subscriptions, deliveries, complaints, cutoff, params)
    facts = subscription_facts(subscriptions, meal_plans, deliveries, params.years)
    return _labelled(known, facts.groupBy("customer_id").agg(F.max("coverage_end").alias("coverage_end")), churn_date)


def forecast_examples(earlier: DataFrame, later: DataFrame, later_cutoff: dt.date = CUTOFF) -> DataFrame:
    """Customers covered in the earlier table, labelled by the coverage that the later table knew of."""
    return _labelled(earlier.where("covered_at_cutoff = 1"), later, later_cutoff)


def forecast_model_table(base: DataFrame) -> DataFrame:
    """Model table for forecasts: without delivery counts by calendar year, whose meaning shifts with the cutoff."""
    by_year = [c for c in base.columns if re.fullmatch(r"deliveries_\d{4}", c)]
    return model_table(base.drop("covered_at_cutoff", *by_year))
