"""Durable outputs: the shared folder, versioned tables and saved models.

Jobs publish tables with a two-step commit so that a stop at any moment leaves
the previous table readable and a rerun yields the same table:

1. the rows are written to a fresh ``v=<version>`` folder under the table;
2. a one-line commit marker ``_commits/<version>`` is written after that.

Readers take the newest committed version. Nothing is ever deleted, so a
table path that came from a caller is never removed; pruning old versions is
left to the storage retention policy.

The shared folder is the cluster's ``spark.checkpoint.dir``. It is read from
the session; only when the session has none and Spark runs in local mode is a
private folder created (this is what tests do).
"""

from __future__ import annotations

import datetime as dt
import tempfile
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_CHECKPOINT_KEY = "spark.checkpoint.dir"


def _configured_checkpoint_dir(spark: SparkSession) -> str | None:
    value = spark.conf.get(_CHECKPOINT_KEY, None)
    if value:
        return value
    return spark.sparkContext.getCheckpointDir()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and job outputs.

    Uses ``spark.checkpoint.dir`` when the session names one. A local session
    without one gets a fresh private folder; a cluster session without one is
    an error, since a machine-local folder would not be visible to executors.
    """
    configured = _configured_checkpoint_dir(spark)
    if configured:
        return configured.rstrip("/")
    master = spark.conf.get("spark.master", "") or ""
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    folder = tempfile.mkdtemp(prefix="churnlens-")
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def output_dir(spark: SparkSession, *parts: str) -> str:
    """A path under the shared folder for one job's durable outputs."""
    return "/".join([shared_dir(spark), "churnlens", *parts])


def ensure_checkpointing(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` usable: the checkpoint folder must be set."""
    folder = shared_dir(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(folder)


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """Materialize ``df`` to the shared folder and cut its lineage.

    Used where a plan must not be recomputed (for example after numbering rows
    by physical position) and where a lost executor must not force a rerun of
    everything upstream.
    """
    ensure_checkpointing(df.sparkSession)
    return df.checkpoint(eager=True)


def is_missing_path(error: AnalysisException) -> bool:
    """Whether reading failed only because nothing has been written there yet."""
    return error.getCondition() == "PATH_NOT_FOUND"


def new_version() -> str:
    """A version label that sorts by creation time and never repeats."""
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%fZ")
    return f"{stamp}-{uuid.uuid4().hex[:8]}"


def publish_table(df: DataFrame, table_dir: str, version: str | None = None, partition_by=()) -> str:
    """Write ``df`` as a new committed version of the table at ``table_dir``.

    Returns the version label. Data is written before the commit marker, so a
    reader never sees a half-written version. ``partition_by`` lays the rows
    out in one folder per value, so readers of one value scan only its folder.
    """
    version = version or new_version()
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(f"{table_dir}/v={version}")
    marker = df.sparkSession.createDataFrame([(version,)], "version string").coalesce(1)
    marker.write.mode("errorifexists").text(f"{table_dir}/_commits/{version}")
    return version


def latest_version(spark: SparkSession, table_dir: str) -> str | None:
    """The newest committed version of a table, or None if it has none."""
    try:
        commits = spark.read.text(f"{table_dir}/_commits/*")
    except AnalysisException as error:
        if not is_missing_path(error):
            raise
        return None
    row = commits.agg(F.max("value").alias("v")).first()
    return None if row is None else row["v"]


def read_table_version(spark: SparkSession, table_dir: str, version: str) -> DataFrame:
    return spark.read.parquet(f"{table_dir}/v={version}")


def read_latest(spark: SparkSession, table_dir: str) -> DataFrame:
    """Read the newest committed version of a published table."""
    version = latest_version(spark, table_dir)
    if version is None:
        raise FileNotFoundError(f"no committed version under {table_dir}")
    return read_table_version(spark, table_dir, version)


def publish_and_read(df: DataFrame, table_dir: str) -> DataFrame:
    """Publish ``df`` and return the stored rows, so callers use what was written."""
    spark = df.sparkSession
    version = publish_table(df, table_dir)
    return read_table_version(spark, table_dir, version)


def save_model(model, model_root: str) -> str:
    """Save a fitted MLlib model into a fresh versioned folder; returns its path."""
    path = f"{model_root}/v={new_version()}"
    model.save(path)
    return path
