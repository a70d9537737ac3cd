"""The incrementally kept base table equals a rebuild when the exports change between runs."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from churnlens import jobs
from churnlens.sources.raw import TABLE_NAMES, read_tables
from churnlens.streaming.base_table import stream_base_table_upsert


def test_changed_exports_reach_the_stored_table(spark, sf_small):
    root = tempfile.mkdtemp(prefix="upkeep-test-")
    tables = read_tables(spark, sf_small)
    unrenewed = F.when(F.col("subscription_id") % 2 == 0, F.lit("NA")).otherwise(F.col("renewal_date"))
    # The first export lacks subscriptions whose deliveries have come, some subscribers and some renewals,
    # and names a subscriber who is gone later.
    gone = spark.createDataFrame([(-5, 2)], tables["subscribers"].schema)
    earlier = {
        **tables,
        "subscribers": tables["subscribers"].where("customer_id % 5 != 0").union(gone),
        "subscriptions": tables["subscriptions"].where("subscription_id % 3 != 0").withColumn("renewal_date", unrenewed),
    }
    for name in TABLE_NAMES:
        earlier[name].write.parquet(f"{root}/earlier/{name}.parquet")
    for feed in ("deliveries", "complaints"):
        tables[feed].where(f"{feed[:-1] if feed == 'complaints' else 'delivery'}_id % 2 = 0").write.parquet(f"{root}/{feed}")

    def run(data_dir):
        return stream_base_table_upsert(
            spark, data_dir, f"{root}/deliveries", f"{root}/complaints", f"{root}/work", f"{root}/checkpoint"
        )

    assert run(f"{root}/earlier").where("customer_id = -5").count() == 1
    for feed in ("deliveries", "complaints"):
        tables[feed].where(
            f"coalesce({feed[:-1] if feed == 'complaints' else 'delivery'}_id % 2, 1) != 0"
        ).write.mode("append").parquet(f"{root}/{feed}")
    kept, rebuilt = run(sf_small), jobs.build_base_table(spark, sf_small)
    assert kept.columns == rebuilt.columns
    assert kept.exceptAll(rebuilt).count() == 0 and rebuilt.exceptAll(kept).count() == 0
