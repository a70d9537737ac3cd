"""Contracts that change after the export: base-table upkeep and contract history.

The feed brings a whole contract with every change: made, paid, renewed, moved to
another customer or withdrawn. Changes may come late, repeated and in any order;
what counts is when the source system made them (``changed_at``, then
``change_id``). Each micro-batch touches only the contracts that it names:

* ``stream_contract_changes`` recomputes the base-table rows of their customers,
  before and after the change, from stored delivery counts and the filtered exports;
* ``stream_subscription_history`` reorders the versions of these contracts.

Consumed files are recorded in Spark's checkpoint, and the changes that count in a
stored table. That table is written last, so a batch that stops halfway is done
again in full, with the same result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnlens.config import DEFAULT_PARAMS, ChurnParams
from churnlens.plans.features import (
    base_table_from_blocks,
    complaint_features,
    delivery_features,
    subscriber_features,
    subscription_facts_from_counts,
    subscription_rollup,
)
from churnlens.sources.raw import SUBSCRIPTIONS_SCHEMA, read_table
from churnlens.sources.store import latest_version, publish_table, read_latest, reliable_checkpoint
from churnlens.streaming.feeds import read_feed, run_stream
from churnlens.streaming.sink import ChangeLog, stream_labels

CONTRACT_COLUMNS = SUBSCRIPTIONS_SCHEMA.fieldNames()
WITHDRAWN = "delete"


def newest_changes(changes: DataFrame, keys: tuple[str, ...] = ("subscription_id",)) -> DataFrame:
    """Per key, the change with the latest ``changed_at``, and of equal ones the highest ``change_id``."""
    rest = [c for c in changes.columns if c not in keys]
    newest = F.max_by(F.struct(*rest), F.struct("changed_at", "change_id"))
    return changes.groupBy(*keys).agg(newest.alias("_row")).select(*keys, "_row.*").select(*changes.columns)


def changed_subscriptions(subscriptions: DataFrame, newest: DataFrame) -> DataFrame:
    """The subscription export with every changed contract replaced by its newest state, or removed."""
    unchanged = subscriptions.join(newest.select("subscription_id"), "subscription_id", "left_anti")
    standing = newest.where(F.col("operation") != WITHDRAWN)
    return unchanged.select(*CONTRACT_COLUMNS).union(standing.select(*CONTRACT_COLUMNS))


def concerned_customers(subscriptions: DataFrame, *changes: DataFrame) -> DataFrame:
    """Customers who hold or held the contracts of the first ``changes``, as any of the tables names them."""
    ids = changes[0].select("subscription_id")
    customers = [table.join(ids, "subscription_id", "left_semi").select("customer_id") for table in (subscriptions, *changes)]
    found = customers[0]
    for more in customers[1:]:
        found = found.union(more)
    return found.where("customer_id is not null").distinct()


def _with_stored(log: ChangeLog, batch: DataFrame) -> DataFrame:
    """The changes of a batch that count, beside those stored before."""
    stored = log.current()
    return batch if stored is None else newest_changes(stored.select(*batch.columns).union(batch), log.keys)


def _tables(spark: SparkSession, work_dir: str) -> tuple[str, ChangeLog, ChangeLog]:
    """The first base table's folder, the current one, and the newest change of each changed contract."""
    return (
        f"{work_dir}/first_base_table",
        ChangeLog(spark, f"{work_dir}/base_table", ("customer_id",)),
        ChangeLog(spark, f"{work_dir}/newest_changes", ("subscription_id",)),
    )


def stream_contract_changes(
    spark: SparkSession,
    data_dir: str,
    changes_source: str,
    work_dir: str,
    checkpoint_dir: str,
    params: ChurnParams = DEFAULT_PARAMS,
    max_files_per_trigger: int = 1000,
) -> DataFrame:
    """Keep a stored base table current as contracts change; returns the current table.

    The first run builds the table from the exports in ``data_dir`` and stores the
    delivery counts per subscription. From then on the deliveries are not read
    again, and customers without changed contracts are left as they are. The
    result equals a full rebuild.
    """
    raw = {name: read_table(spark, data_dir, name) for name in ("subscribers", "meal_plans", "subscriptions", "complaints")}
    first_dir, base, consumed = _tables(spark, work_dir)
    counts_dir = f"{work_dir}/delivery_counts"
    if latest_version(spark, counts_dir) is None:
        publish_table(delivery_features(read_table(spark, data_dir, "deliveries"), params.years), counts_dir)
    counts = read_latest(spark, counts_dir)

    def rows_of(customers: DataFrame | None, subscriptions: DataFrame) -> DataFrame:
        def only(table: DataFrame) -> DataFrame:
            return table if customers is None else table.join(customers, "customer_id", "left_semi")

        own = only(subscriptions)
        own_counts = counts if customers is None else counts.join(own.select("subscription_id"), "subscription_id", "left_semi")
        facts = subscription_facts_from_counts(own, raw["meal_plans"], own_counts, params.years)
        return base_table_from_blocks(
            subscription_rollup(facts, params.years),
            complaint_features(only(raw["complaints"]), params.as_of, params),
            subscriber_features(only(raw["subscribers"]), params.regions),
            params,
        )

    if latest_version(spark, first_dir) is None:
        publish_table(rows_of(None, raw["subscriptions"]), first_dir)
    if base.current() is None:
        base.commit(read_latest(spark, first_dir), "exports")
    label = stream_labels(spark, checkpoint_dir)

    def apply(batch: DataFrame, batch_id: int) -> None:
        news = reliable_checkpoint(newest_changes(batch))
        newest = reliable_checkpoint(_with_stored(consumed, news))
        before = consumed.current()
        held = [news] if before is None else [news, before]
        customers = reliable_checkpoint(concerned_customers(raw["subscriptions"], *held))
        rows = rows_of(customers, changed_subscriptions(raw["subscriptions"], newest))
        base.merge(rows, label(batch_id), within=lambda table: table.join(customers, "customer_id", "left_semi"))
        consumed.commit(newest.join(news, ["subscription_id", "change_id"], "left_semi"), label(batch_id))

    run_stream(read_feed(spark, changes_source, "subscription_changes", max_files_per_trigger), checkpoint_dir, "append", sink=apply)
    return base.current()


def base_table_differences(before: DataFrame, after: DataFrame) -> DataFrame:
    """Customers whose base-table rows differ: added, removed or changed, with old and new key figures."""
    rest = [c for c in before.columns if c != "customer_id"]
    old = before.select("customer_id", F.struct(*rest).alias("old"))
    new = after.select("customer_id", F.struct(*rest).alias("new"))
    differing = old.join(new, "customer_id", "full").where(~F.col("old").eqNullSafe(F.col("new")))
    return differing.select(
        "customer_id",
        F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").otherwise("changed").alias("change"),
        F.col("old.sum_total_price").alias("old_total_price"),
        F.col("old.churn").alias("old_churn"),
        F.col("new.n_subscriptions").alias("n_subscriptions"),
        F.col("new.coverage_end").alias("coverage_end"),
        F.col("new.sum_total_price").alias("total_price"),
        F.col("new.churn").alias("churn"),
    )


def contract_change_report(spark: SparkSession, data_dir: str, work_dir: str) -> DataFrame:
    """What all consumed contract changes did to the first base table; reads only the customers concerned."""
    first, base, consumed = _tables(spark, work_dir)
    before, newest = read_latest(spark, first), consumed.current()
    if newest is None:
        return base_table_differences(before.limit(0), base.current().limit(0))
    customers = reliable_checkpoint(concerned_customers(read_table(spark, data_dir, "subscriptions"), newest))

    def own(table: DataFrame) -> DataFrame:
        return table.join(customers, "customer_id", "left_semi")

    return base_table_differences(own(before), base.current(own))


# --- history ----------------------------------------------------------------------------


def contract_versions(changes: DataFrame) -> DataFrame:
    """Every version of each contract with the time it held, from one change per contract and moment.

    A version starts where a contract appears, returns after a withdrawal, or
    differs from the change before; it ends with the next version or withdrawal.
    """
    in_time = Window.partitionBy("subscription_id").orderBy("changed_at")
    withdrawn, contract = F.col("operation") == WITHDRAWN, F.struct(*CONTRACT_COLUMNS)
    same = F.lag(F.when(~withdrawn, contract)).over(in_time).eqNullSafe(contract)
    marks = changes.withColumn("_starts", ~withdrawn & ~same).where(F.col("_starts") | withdrawn)
    ended = marks.withColumn("valid_to", F.lead("changed_at").over(in_time)).where("_starts")
    return ended.select("subscription_id", F.col("changed_at").alias("valid_from"), "valid_to", *CONTRACT_COLUMNS[1:])


def stream_subscription_history(
    spark: SparkSession, changes_source: str, work_dir: str, checkpoint_dir: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Keep every version of each contract, with all its columns, as the change stream arrives.

    A late change takes its place in time and may split or end versions that are
    written already, so the result does not depend on the order of arrival.
    """
    moments = ChangeLog(spark, f"{work_dir}/changes", ("subscription_id", "changed_at"))
    history = ChangeLog(spark, f"{work_dir}/history", ("subscription_id", "valid_from"))
    label = stream_labels(spark, checkpoint_dir)

    def apply(batch: DataFrame, batch_id: int) -> None:
        news = reliable_checkpoint(newest_changes(batch, moments.keys))
        touched = news.select("subscription_id").distinct()

        def own(table: DataFrame) -> DataFrame:
            return table.join(touched, "subscription_id", "left_semi")

        known = reliable_checkpoint(own(_with_stored(moments, news)))
        history.merge(contract_versions(known), label(batch_id), within=own)
        moments.commit(known.join(news, ["subscription_id", "changed_at", "change_id"], "left_semi"), label(batch_id))

    run_stream(read_feed(spark, changes_source, "subscription_changes", max_files_per_trigger), checkpoint_dir, "append", sink=apply)
    return history.current()
