"""Reading corpus tables and keeping intermediate tables in the shared folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.sources import output_dir


_ARROW_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"
_MOST_ARROW_BYTES = 2_000_000


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One corpus table (``documents``, ``pages``, ``labels`` ...) of a data folder.

    Texts differ widely in length, so the session's Arrow batches are bounded by
    bytes from here on: a batch of thousands of long texts would not fit a worker.
    """
    spark.conf.set(_ARROW_BYTES, _MOST_ARROW_BYTES)
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet to the shared folder and return the stored rows.

    This cuts the lineage: work after it never repeats the plan before it, also
    when executors are lost, and later steps read only the columns they use.
    Every call writes a new folder.
    """
    spark = df.sparkSession
    path = output_dir(spark, "work", f"{name}-{uuid.uuid4().hex}")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def fixed_choice(df: DataFrame, most_rows: int, key: str, seed: int) -> DataFrame:
    """The ``most_rows`` rows whose hashed keys are lowest: the same rows in every run.

    The number of rows tells below which hash about twice as many lie. Only
    those are ordered, so tasks together hand over that many, however many there are.
    """
    place = F.xxhash64(key, F.lit(seed))
    share = min(1.0, (2 * most_rows + 100) / max(df.count(), 1))
    # Equal to all hashes where the share is 1.
    highest = min(int(share * 2**64) - 2**63, 2**63 - 1)
    return df.where(place <= F.lit(highest)).orderBy(place, key).limit(most_rows)


def broadcast_if_small(df: DataFrame, most_rows: int = 500_000) -> DataFrame:
    """Mark a table of a few numbers a row for a broadcast join, if its counted rows allow it.

    Larger tables are returned as they are and join through a shuffle.
    """
    return F.broadcast(df) if df.count() <= most_rows else df
