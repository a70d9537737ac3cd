"""Cross-batch deduplication of a feed, exact and with a bounded horizon."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from churnlens.sources.raw import SCHEMAS
from churnlens.streaming.feeds import dedupe_feed


@pytest.mark.parametrize("horizon", [None, "400 days"])
def test_copies_in_later_files_are_dropped(spark, odd_dir, horizon):
    root = tempfile.mkdtemp(prefix="dedup-test-")
    complaints = spark.read.schema(SCHEMAS["complaints"]).parquet(f"{odd_dir}/complaints.parquet")
    cut = complaints.agg(F.percentile_approx(F.unix_micros("recorded_at"), 0.5)).first()[0]
    early = complaints.where(F.unix_micros("recorded_at") <= cut)
    late = complaints.where(F.unix_micros("recorded_at") > cut)
    # The second file repeats every early row as well: copies arriving a batch later.
    early.coalesce(1).write.parquet(f"{root}/src")
    late.unionByName(early).coalesce(1).write.mode("append").parquet(f"{root}/src")
    dedupe_feed(spark, f"{root}/src", "complaints", f"{root}/out", f"{root}/checkpoint", 1, horizon)
    out = spark.read.schema(SCHEMAS["complaints"]).parquet(f"{root}/out")
    assert out.count() == complaints.distinct().count()
    assert out.exceptAll(complaints.distinct()).count() == 0
