"""Streaming jobs over the delivery, complaint and subscription feeds.

Every job reads a folder of Parquet files as a stream and runs with an
``availableNow`` trigger: it consumes what is there and stops, and the next run
resumes from the checkpoint. All files that wait form one micro-batch, unless
``max_files_per_trigger`` says otherwise: a batch touches most keys however few
files it holds, so many small batches would write the whole state and table
again for each. Progress is durable in two places that agree:
Spark's checkpoint (source offsets and operator state) and the change-log
commit markers of ``churnlens.streaming.sink``.

State stays bounded by the business keys: running counts per subscription,
per customer, per (customer, month) or per delivery day. Exact deduplication
of repeated rows across batches keeps one 256-bit hash per distinct row,
instead of the full row, in the state store.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnlens import config
from churnlens.config import DEFAULT_PARAMS, ChurnParams
from churnlens.functions import month_start
from churnlens.operators.cleaning import drop_empty_rows
from churnlens.plans.features import complaint_feature_aggregates, delivery_features
from churnlens.sources.raw import FEED_SCHEMAS, SCHEMAS
from churnlens.streaming.sink import ChangeLog, stream_labels

ON_TIME_DAYS = 4
ALERT_THRESHOLD = 3
MERGE_PARTS = 16


def read_feed(spark: SparkSession, source_dir: str, table: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A raw table's folder of Parquet files as a stream, with the table's declared schema."""
    reader = spark.readStream.schema(FEED_SCHEMAS[table])
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_dir)


def run_stream(stream: DataFrame, checkpoint_dir: str, mode: str, sink: Callable | None = None,
               path: str | None = None) -> None:
    """Consume what has arrived, then stop; the next run resumes from the checkpoint."""
    writer = stream.writeStream.outputMode(mode).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True)
    if sink is not None:
        query = writer.foreachBatch(sink).start()
    else:
        query = writer.format("parquet").option("path", path).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _keep_current(stream: DataFrame, table: ChangeLog, checkpoint_dir: str) -> DataFrame:
    """Commit the rows that each micro-batch changes; returns the current table."""
    label = stream_labels(table.spark, checkpoint_dir)
    run_stream(stream, checkpoint_dir, "update", sink=lambda batch, batch_id: table.commit(batch, label(batch_id)))
    current = table.current()
    return None if current is None else current.select(*stream.columns)


def row_hash(columns) -> F.Column:
    """A 256-bit fingerprint of a whole row; equal rows (NULLs included) share it.

    Timestamps count to the microsecond, which the default format would cut.
    """
    exact = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}
    return F.sha2(F.to_json(F.struct(*[F.col(c) for c in columns]), exact), 256)


def distinct_rows_stream(stream: DataFrame, horizon: str | None = None) -> DataFrame:
    """Drop rows equal to one seen before, in this or any earlier batch.

    Without ``horizon`` the fingerprints are kept for ever (exact across the
    whole feed). With a horizon such as ``"400 days"`` a fingerprint is kept
    only while its ``recorded_at`` lies within that delay of the newest
    ``recorded_at`` seen; copies share ``recorded_at``, so the result stays
    exact as long as replayed copies arrive within the horizon, and the state
    stops growing with the feed.
    """
    cols = stream.columns
    hashed = stream.withColumn("_row_hash", row_hash(cols))
    if horizon is None:
        return hashed.dropDuplicates(["_row_hash"]).drop("_row_hash")
    return (
        hashed.withWatermark("recorded_at", horizon)
        .dropDuplicatesWithinWatermark(["_row_hash"])
        .drop("_row_hash")
    )


def read_clean_feed(spark: SparkSession, clean_dir: str, table: str) -> DataFrame:
    """The deduplicated feed as a stream; each trigger takes every newly committed file.

    Aggregations downstream of deduplication do not depend on arrival order,
    so there is no reason to cut the clean feed into small batches.
    """
    return spark.readStream.schema(SCHEMAS[table]).parquet(clean_dir)


def dedupe_feed(spark: SparkSession, source_dir: str, table: str, out_dir: str, checkpoint_dir: str,
                max_files_per_trigger: int | None = None, horizon: str | None = None) -> None:
    """Write the feed without repeated rows to ``out_dir`` (an exactly-once file sink)."""
    stream = distinct_rows_stream(read_feed(spark, source_dir, table, max_files_per_trigger), horizon)
    run_stream(stream, checkpoint_dir, "append", path=out_dir)


# --- deliveries -------------------------------------------------------------------------


def stream_delivery_counts(spark: SparkSession, source_dir: str, table_dir: str, checkpoint_dir: str,
                           years=config.DEFAULT_YEARS, max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep the twelve delivery counts per subscription current as the feed streams in.

    The counts are a stateful streaming aggregation with no watermark, so a
    delivery recorded months late still counts in its own year; every batch
    commits the subscriptions whose counts changed. Returns the current table.
    """
    stream = read_feed(spark, source_dir, "deliveries", max_files_per_trigger)
    counts = delivery_features(stream, years)
    return _keep_current(counts, ChangeLog(spark, table_dir, ("subscription_id",)), f"{checkpoint_dir}/counts")


def delivery_timeliness(stream: DataFrame, on_time_days: int = ON_TIME_DAYS) -> DataFrame:
    """Mark each delivery on time when recorded before its day's start plus ``on_time_days`` (UTC)."""
    deadline = F.unix_date("delivery_date").cast(T.LongType()) * 86400 + on_time_days * 86400
    return stream.withColumn("on_time", F.unix_seconds("recorded_at") < deadline)


def stream_daily_delivery_health(spark: SparkSession, source_dir: str, table_dir: str, late_dir: str,
                                 checkpoint_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Daily on-time delivery counts by class, with late rows counted and written aside.

    A row's timeliness depends only on its own two times. The per-day state is
    one row per calendar day, so it stays tiny without a watermark; late rows
    still reach their day's ``n_late`` and the side table instead of being
    dropped. Returns the current daily table.
    """
    marked = delivery_timeliness(read_feed(spark, source_dir, "deliveries", max_files_per_trigger))
    on_time, cls = F.col("on_time"), F.col("delivery_class")
    daily = marked.groupBy("delivery_date").agg(
        F.count_if(on_time).alias("n_on_time"),
        F.count_if(on_time & (cls == config.DELIVERY_NORMAL)).alias("n_normal"),
        F.count_if(on_time & (cls == config.DELIVERY_ABNORMAL)).alias("n_abnormal"),
        F.count_if(on_time & cls.isNull()).alias("n_no_info"),
        F.count_if(~on_time).alias("n_late"),
    )
    current = _keep_current(daily, ChangeLog(spark, table_dir, ("delivery_date",)), f"{checkpoint_dir}/daily")
    late = read_feed(spark, source_dir, "deliveries", max_files_per_trigger)
    late = delivery_timeliness(late).where(~F.col("on_time")).drop("on_time")
    run_stream(late, f"{checkpoint_dir}/late", "append", path=late_dir)
    return current


# --- complaints -------------------------------------------------------------------------


def stream_complaint_features(spark: SparkSession, source_dir: str, work_dir: str, checkpoint_dir: str,
                              as_of: dt.date = DEFAULT_PARAMS.as_of, params: ChurnParams = DEFAULT_PARAMS,
                              max_files_per_trigger: int | None = None) -> DataFrame:
    """Maintain the per-customer complaint features from the complaint stream.

    Two chained queries, one stateful operator each: the first writes the
    feed without repeated rows (exactly-once file sink), the second aggregates
    that clean feed per customer and commits changed customers.
    """
    clean_dir = f"{work_dir}/distinct_complaints"
    dedupe_feed(spark, source_dir, "complaints", clean_dir, f"{checkpoint_dir}/distinct", max_files_per_trigger)
    clean = drop_empty_rows(read_clean_feed(spark, clean_dir, "complaints"))
    features = clean.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        *complaint_feature_aggregates(as_of, params)
    )
    table = ChangeLog(spark, f"{work_dir}/complaint_features", ("customer_id",))
    return _keep_current(features, table, f"{checkpoint_dir}/features")


def stream_complaint_alerts(spark: SparkSession, source_dir: str, work_dir: str, checkpoint_dir: str,
                            threshold: int = ALERT_THRESHOLD, max_files_per_trigger: int | None = None) -> DataFrame:
    """Alert on customers with ``threshold`` or more complaints in one calendar month.

    Complaints are counted per (customer, month of complaint date) after
    cross-batch deduplication, so a late complaint still counts in its own
    month. Each batch commits the changed counts, and an alert the first time
    a (customer, month) reaches the threshold; keys alerted in an earlier
    batch are never alerted again, also after a restart. Returns the current
    alerts with their latest counts.
    """
    clean_dir = f"{work_dir}/distinct_complaints"
    dedupe_feed(spark, source_dir, "complaints", clean_dir, f"{checkpoint_dir}/distinct", max_files_per_trigger)
    clean = read_clean_feed(spark, clean_dir, "complaints").where(
        F.col("customer_id").isNotNull() & F.col("complaint_date").isNotNull()
    )
    monthly = clean.groupBy("customer_id", month_start("complaint_date").alias("month")).agg(
        F.count("complaint_id").alias("n_complaints"),
        F.min("complaint_date").alias("first_complaint"),
        F.max("complaint_date").alias("last_complaint"),
    )
    counts = ChangeLog(spark, f"{work_dir}/monthly_counts", ("customer_id", "month"))
    alerts = ChangeLog(spark, f"{work_dir}/alerts", ("customer_id", "month"))
    label = stream_labels(spark, f"{checkpoint_dir}/monthly")

    def sink(batch: DataFrame, batch_id: int) -> None:
        over = batch.where(F.col("n_complaints") >= threshold)
        earlier = alerts.current()
        if earlier is not None:
            over = over.join(earlier.select("customer_id", "month"), ["customer_id", "month"], "left_anti")
        alerts.commit(over, label(batch_id))
        counts.commit(batch, label(batch_id))

    run_stream(monthly, f"{checkpoint_dir}/monthly", "update", sink=sink)
    return counts.current().where(F.col("n_complaints") >= threshold).select(*monthly.columns)


# --- subscriptions ----------------------------------------------------------------------


def stream_subscription_merge(spark: SparkSession, source_dir: str, table_dir: str, checkpoint_dir: str,
                              max_files_per_trigger: int | None = None) -> DataFrame:
    """Upsert the subscription export, read as a stream, into a table keyed by subscription.

    The newest file that names an id wins, in a batch as across batches, and
    within a file the greatest row, a deterministic choice. Repeats that differ
    only in volatile export columns therefore collapse to one row.
    """
    columns = [f.name for f in SCHEMAS["subscriptions"].fields]
    stream = read_feed(spark, source_dir, "subscriptions", max_files_per_trigger)
    stream = stream.select("*", F.col("_metadata.file_modification_time").alias("_written"))

    table = ChangeLog(spark, table_dir, ("subscription_id",))
    label = stream_labels(spark, checkpoint_dir)

    def sink(batch: DataFrame, batch_id: int) -> None:
        rest = [c for c in columns if c != "subscription_id"]
        # Rows are compared by sorting, so they are dealt into small parts first. The parts of an id
        # differ by where its rows were read: one with very many copies does not fill a single task.
        parts = batch.withColumn("_part", F.spark_partition_id() % MERGE_PARTS).repartition("subscription_id", "_part")
        one_per_id = parts.groupBy("subscription_id").agg(F.max(F.struct("_written", *rest)).alias("_row")).select(
            "subscription_id", *[f"_row.{c}" for c in rest]
        )
        table.commit(one_per_id, label(batch_id))

    run_stream(stream, checkpoint_dir, "append", sink=sink)
    return table.current().select(*columns)
