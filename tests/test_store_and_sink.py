"""Versioned tables and the streaming change log survive replays and half-done writes."""

from __future__ import annotations

import glob
import os
import tempfile

from pyspark.sql import functions as F

from churnlens.plans.features import delivery_features
from churnlens.sources.raw import read_table
from churnlens.sources.store import latest_version, publish_table, read_latest
from churnlens.streaming.feeds import stream_delivery_counts, stream_subscription_merge


def test_newest_committed_version_wins_and_uncommitted_is_ignored(spark):
    root = tempfile.mkdtemp(prefix="store-test-") + "/table"
    first = spark.createDataFrame([(1, "a")], "k long, v string")
    second = spark.createDataFrame([(1, "b"), (2, "c")], "k long, v string")
    publish_table(first, root)
    v2 = publish_table(second, root)
    # A version whose data was written but whose marker never was (a stopped job).
    second.write.parquet(f"{root}/v=99999999T999999999999Z-halfdone")
    assert latest_version(spark, root) == v2
    assert sorted(tuple(r) for r in read_latest(spark, root).collect()) == [(1, "b"), (2, "c")]


def _written_without_progress(checkpoint):
    """Forget that Spark finished the last batch, as after a stop right behind the sink's marker."""
    last = max(glob.glob(f"{checkpoint}/commits/[0-9]*"), key=lambda path: int(os.path.basename(path)))
    for path in (last, os.path.join(os.path.dirname(last), f".{os.path.basename(last)}.crc")):
        os.rename(path, f"{checkpoint}/{os.path.basename(path)}-stopped")
    # The stopped batch had not stored its state either.
    batch = int(os.path.basename(last))
    for path in glob.glob(f"{checkpoint}/state/*/*/{batch + 1}.*"):
        os.rename(path, f"{checkpoint}/{path.replace('/', '-')}")


def test_stream_stopped_behind_its_marker_goes_on(spark, odd_dir):
    root = tempfile.mkdtemp(prefix="stop-test-")
    deliveries = read_table(spark, odd_dir, "deliveries")
    deliveries.where("delivery_id % 2 = 0").write.parquet(f"{root}/feed")
    run = lambda: stream_delivery_counts(spark, f"{root}/feed", f"{root}/table", f"{root}/checkpoint")
    run()
    _written_without_progress(f"{root}/checkpoint/counts")
    deliveries.where("coalesce(delivery_id % 2, 1) != 0").write.mode("append").parquet(f"{root}/feed")
    counts, expected = run(), delivery_features(deliveries)
    assert counts.exceptAll(expected).count() == 0 and expected.exceptAll(counts).count() == 0


def test_waiting_files_make_one_batch_with_the_counts_of_many(spark, odd_dir):
    root = tempfile.mkdtemp(prefix="batches-test-")
    deliveries = read_table(spark, odd_dir, "deliveries")
    deliveries.repartition(5).write.parquet(f"{root}/feed")
    whole = stream_delivery_counts(spark, f"{root}/feed", f"{root}/table", f"{root}/checkpoint")
    small = stream_delivery_counts(spark, f"{root}/feed", f"{root}/table_2", f"{root}/checkpoint_2", max_files_per_trigger=2)
    batches = [len(glob.glob(f"{root}/{c}/counts/commits/[0-9]*")) for c in ("checkpoint", "checkpoint_2")]
    assert batches == [1, 3]
    assert whole.exceptAll(small).count() == 0 and small.exceptAll(whole).count() == 0


def test_newest_file_of_a_batch_wins(spark, odd_dir):
    root = tempfile.mkdtemp(prefix="newest-test-")
    one = read_table(spark, odd_dir, "subscriptions").where("subscription_id is not null").limit(1)
    for i, name in enumerate(("z", "a")):
        one.withColumn("product_name", F.lit(name)).coalesce(1).write.mode("append").parquet(f"{root}/feed")
        for path in set(glob.glob(f"{root}/feed/*.parquet")) if i == 0 else ():
            os.utime(path, (1_500_000_000, 1_500_000_000))
    merged = stream_subscription_merge(spark, f"{root}/feed", f"{root}/table", f"{root}/checkpoint")
    assert [row["product_name"] for row in merged.collect()] == ["a"]


def test_new_checkpoint_loses_no_rows(spark, odd_dir):
    root = tempfile.mkdtemp(prefix="reset-test-")
    subscriptions = read_table(spark, odd_dir, "subscriptions")
    ids = subscriptions.where("subscription_id is not null").select("subscription_id").distinct()
    merged = lambda checkpoint: stream_subscription_merge(spark, f"{root}/feed", f"{root}/table", f"{root}/{checkpoint}")
    subscriptions.where("subscription_id % 2 = 0").write.parquet(f"{root}/feed")
    merged("first")
    subscriptions.where("subscription_id % 2 != 0").write.mode("append").parquet(f"{root}/feed")
    assert merged("second").count() == ids.count()
