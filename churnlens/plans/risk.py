"""What published churn risk reports say together with earlier reports and revenue."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.functions import MONEY_TYPE
from churnlens.operators.ordered import global_rank

RISK_LIST_SHARE = 10  # one in so many customers is on the risk list
REVENUE_YEAR = (dt.date(2018, 7, 1), dt.date(2019, 6, 30))


def scored_rows(report: DataFrame) -> DataFrame:
    """The rows of a report whose churn probability is a number from 0 to 1."""
    return report.where(F.col("churn_probability").between(0, 1))


def _ranked(report: DataFrame, name: str) -> DataFrame:
    rows = scored_rows(report).select("customer_id", "churn_probability")
    ranked = global_rank(rows, [("churn_probability", "desc"), "customer_id"])
    n = ranked.count()
    return ranked.select(
        "customer_id",
        F.col("rank").alias(f"{name}_rank"),
        F.col("churn_probability").alias(f"{name}_probability"),
        (F.col("rank") <= n // RISK_LIST_SHARE).alias(f"{name}_listed"),
    )


def churn_model_drift(previous: DataFrame, current: DataFrame) -> DataFrame:
    """Customers on exactly one of two reports' risk lists, the riskiest tenth of each."""
    before, now = F.coalesce("previous_listed", F.lit(False)), F.coalesce("current_listed", F.lit(False))
    both = _ranked(previous, "previous").join(_ranked(current, "current"), "customer_id", "full")
    return both.where(before != now).select(
        "customer_id", F.when(now, "entered").otherwise("left").alias("change"),
        "previous_rank", "current_rank", "previous_probability", "current_probability",
    )


def revenue_at_risk(
    report: DataFrame, subscribers: DataFrame, facts: DataFrame, year: tuple[dt.date, dt.date] = REVENUE_YEAR
) -> DataFrame:
    """Yearly revenue per region and the part of it expected to be lost to churn."""
    revenue = (
        facts.where(F.col("start_date").between(*map(F.lit, year)))
        .groupBy("customer_id").agg(F.sum("total_price").alias("revenue"))
    )
    regions = subscribers.groupBy("customer_id").agg(F.max("region_code").alias("region_code"))
    customers = (
        scored_rows(report).select("customer_id", "churn_probability")
        .join(revenue, "customer_id", "left").join(regions, "customer_id", "left")
        .withColumn("revenue", F.coalesce("revenue", F.lit(0).cast(MONEY_TYPE)))
    )
    by_region = customers.groupBy("region_code").agg(
        F.count(F.lit(1)).alias("n_customers"),
        F.sum("revenue").cast(MONEY_TYPE).alias("yearly_revenue"),
        F.sum(F.col("churn_probability") * F.col("revenue").cast("double")).alias("revenue_at_risk"),
    )
    return by_region.withColumn("share_at_risk", F.try_divide("revenue_at_risk", F.col("yearly_revenue").cast("double")))
