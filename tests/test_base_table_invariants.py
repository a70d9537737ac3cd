"""Base-table totals agree with the cleaned inputs; ids are unique and present."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from churnlens import jobs
from churnlens.plans import features
from churnlens.sources import read_tables


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_totals_match_cleaned_inputs(spark, test_data_root, folder):
    data_dir = f"{test_data_root}/{folder}"
    base = jobs.build_base_table(spark, data_dir).cache()
    t = read_tables(spark, data_dir)
    assert base.where(F.col("customer_id").isNull()).count() == 0
    assert base.select("customer_id").distinct().count() == base.count()

    facts = features.subscription_facts(t["subscriptions"], t["meal_plans"], t["deliveries"])
    with_customer = facts.where(F.col("customer_id").isNotNull())
    totals = base.agg(
        F.sum("n_subscriptions").alias("subs"),
        F.sum("sum_total_price").alias("price"),
        F.sum("n_complaints").alias("complaints"),
        F.sum("deliveries_normal").alias("normal"),
    ).first()
    expected = with_customer.agg(
        F.count(F.lit(1)).alias("subs"), F.sum("total_price").alias("price"), F.sum("deliveries_normal").alias("normal")
    ).first()
    assert totals["subs"] == expected["subs"]
    assert totals["price"] == (expected["price"] or 0)
    assert totals["normal"] == expected["normal"]
    complaints = features.clean_complaints(t["complaints"]).where(
        F.col("customer_id").isNotNull() & F.col("complaint_id").isNotNull()
    ).count()
    assert totals["complaints"] == complaints
    subscribers = t["subscribers"].where(F.col("customer_id").isNotNull()).select("customer_id").distinct()
    assert subscribers.join(base, "customer_id", "left_anti").count() == 0
    base.unpersist()
