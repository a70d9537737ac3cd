"""How long customers stay, with those still covered counted fairly."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnlens.config import DEFAULT_PARAMS
from churnlens.functions import days_between
from churnlens.plans.reports import with_region


def churn_survival_curve(base: DataFrame, subscribers: DataFrame, cutoff: dt.date = DEFAULT_PARAMS.cutoff) -> DataFrame:
    """Per region, the share of customers who stay longer than each number of days (Kaplan-Meier).

    A customer is watched from the first start to the end of coverage, or to the
    cutoff if that is earlier. Who is still covered then counts as staying for as
    long as watched, and takes no part after that. Customers without dates, with
    coverage that ends before it starts, or with a start after the cutoff are left out.
    """
    end = F.least("coverage_end", F.lit(cutoff))
    watched = with_region(base, subscribers).where(
        (F.col("coverage_end") >= F.col("first_start")) & (F.col("first_start") <= F.lit(cutoff))
    )
    per_day = watched.groupBy("region_code", days_between(end, "first_start").alias("days")).agg(
        F.count("*").alias("n_watched"), F.count_if(F.col("churn") == 1).alias("n_churned")
    )
    # One row per region and day: these windows grow with the length of history, not with customers.
    by_day = Window.partitionBy("region_code").orderBy("days")
    onward = by_day.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    at_risk = per_day.withColumn("n_at_risk", F.sum("n_watched").over(onward)).where("n_churned > 0")
    stay = F.product(1 - F.col("n_churned") / F.col("n_at_risk")).over(by_day.rowsBetween(Window.unboundedPreceding, 0))
    return at_risk.select("region_code", "days", "n_at_risk", "n_churned", stay.alias("survival"))
