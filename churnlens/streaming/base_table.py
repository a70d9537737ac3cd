"""Incremental upkeep of the churn base table from the delivery and complaint feeds.

No step rescans the feeds consumed so far:

1. one streaming query keeps the delivery counts of every subscription id that
   the feed names, whether or not the subscription is known yet;
2. two others remove repeated complaints and keep each customer's complaint
   features;
3. the run then attaches these aggregates to the subscriptions, plans and
   subscribers as exported now, and commits only the customers whose rows differ
   from the stored table.

A delivery that arrives before its subscription therefore counts as soon as the
subscription does, and a changed renewal, plan or region reaches its customers
without any new feed row. The stored table equals a full rebuild, whatever the
batch boundaries. Feed positions and counts are in Spark's checkpoints and the
change log; a stopped run is finished by the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from churnlens.config import DEFAULT_PARAMS, ChurnParams
from churnlens.plans.features import (
    base_table_from_blocks,
    complaint_features,
    delivery_features,
    subscriber_features,
    subscription_facts_from_counts,
    subscription_rollup,
)
from churnlens.sources.raw import SCHEMAS, read_table
from churnlens.sources.store import new_version
from churnlens.streaming.feeds import stream_complaint_features, stream_delivery_counts
from churnlens.streaming.sink import ChangeLog


def stream_base_table_upsert(
    spark: SparkSession,
    data_dir: str,
    deliveries_source: str,
    complaints_source: str,
    work_dir: str,
    checkpoint_dir: str,
    params: ChurnParams = DEFAULT_PARAMS,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Merge newly recorded deliveries and complaints into the stored base table."""
    counts = stream_delivery_counts(
        spark, deliveries_source, f"{work_dir}/delivery_counts", f"{checkpoint_dir}/deliveries",
        params.years, max_files_per_trigger,
    )
    complaint_block = stream_complaint_features(
        spark, complaints_source, f"{work_dir}/complaints", f"{checkpoint_dir}/complaints",
        params.as_of, params, max_files_per_trigger,
    )
    if counts is None:
        counts = delivery_features(spark.createDataFrame([], SCHEMAS["deliveries"]), params.years)
    if complaint_block is None:
        complaint_block = complaint_features(spark.createDataFrame([], SCHEMAS["complaints"]), params.as_of, params)

    facts = subscription_facts_from_counts(
        read_table(spark, data_dir, "subscriptions"), read_table(spark, data_dir, "meal_plans"), counts, params.years
    )
    regions = subscriber_features(read_table(spark, data_dir, "subscribers"), params.regions)
    base = base_table_from_blocks(subscription_rollup(facts, params.years), complaint_block, regions, params)
    table = ChangeLog(spark, f"{work_dir}/base_table", ("customer_id",))
    table.merge(base, new_version())
    return table.current().select(*base.columns)
