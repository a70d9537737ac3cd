"""Changed contracts reach the stored base table and the history, whatever their order of arrival."""

from __future__ import annotations

import tempfile

import pytest

from churnlens import jobs
from churnlens.plans import features, features_sql
from churnlens.sources.raw import read_table, read_tables
from churnlens.streaming import contracts
from tests.compare import assert_same_rows
from tests.conftest import duck_views


def test_report_matches_reference(spark, odd_dir):
    found = jobs.base_table_subscription_changes(spark, odd_dir).toPandas()
    expected = duck_views(odd_dir).sql(features_sql.BASE_TABLE_SUBSCRIPTION_CHANGES_SQL).df()
    assert list(found.columns) == list(expected.columns) and len(found)
    assert_same_rows(found, expected)


def test_batches_in_any_order_equal_a_rebuild(spark, sf_small):
    root = tempfile.mkdtemp(prefix="contracts-test-")
    changes = read_table(spark, sf_small, "subscription_changes")
    # The newer half comes first, then the older one together with copies of rows already seen.
    cut = changes.selectExpr("percentile_approx(unix_micros(changed_at), 0.5)").first()[0]

    def run():
        return contracts.stream_contract_changes(spark, sf_small, f"{root}/feed", f"{root}/tables", f"{root}/checkpoint")

    changes.where(f"unix_micros(changed_at) > {cut}").write.parquet(f"{root}/feed")
    run()
    changes.where(f"unix_micros(changed_at) <= {cut} or change_id % 3 = 0").write.mode("append").parquet(f"{root}/feed")
    kept = run()

    raw = read_tables(spark, sf_small)
    newest = contracts.newest_changes(changes)
    raw["subscriptions"] = contracts.changed_subscriptions(raw["subscriptions"], newest)
    rebuilt = features.churn_base_table(
        raw["subscribers"], raw["meal_plans"], raw["subscriptions"], raw["deliveries"], raw["complaints"]
    )
    assert kept.columns == rebuilt.columns
    assert kept.exceptAll(rebuilt).count() == 0 and rebuilt.exceptAll(kept).count() == 0


def test_customers_without_changed_contracts_stay_as_stored(spark, sf_small):
    root = tempfile.mkdtemp(prefix="contracts-test-")
    changes = read_table(spark, sf_small, "subscription_changes")
    changes.write.parquet(f"{root}/feed")
    contracts.stream_contract_changes(spark, sf_small, f"{root}/feed", f"{root}/tables", f"{root}/checkpoint")
    _, base, consumed = contracts._tables(spark, f"{root}/tables")
    customers = contracts.concerned_customers(read_table(spark, sf_small, "subscriptions"), consumed.current())
    update = spark.read.parquet(base.folders()[-1])
    assert len(base.folders()) == 2 and 0 < update.count() <= customers.count()
    assert update.join(customers, "customer_id", "left_anti").count() == 0


@pytest.mark.parametrize("arrival", [[0, 1, 2, 3, 4, 5, 6, 7], [7, 6, 5, 4, 3, 2, 1, 0], [3, 0, 3, 6, 1, 7, 2, 5, 4]])
def test_late_changes_split_and_end_versions(spark, arrival):
    """One made-up contract: made, confirmed, paid, corrected at the same moment, withdrawn, back again."""
    def change(number, day, operation, status):
        values = {"subscription_id": 5, "customer_id": 8, "payment_status": status}
        return (
            f"{number}L as change_id, timestamp'2019-07-{day:02}' as changed_at, timestamp'2019-08-01' as recorded_at, "
            f"'{operation}' as operation, "
            + ", ".join(f"cast({values[f.name]!r} as {f.dataType.simpleString()}) as {f.name}" if f.name in values
                        else f"cast(null as {f.dataType.simpleString()}) as {f.name}" for f in contracts.SUBSCRIPTIONS_SCHEMA)
        )

    made = [
        change(1, 1, "upsert", "Not Paid"), change(2, 2, "upsert", "Not Paid"), change(4, 3, "upsert", "Paid"),
        change(3, 3, "upsert", "NA"), change(5, 5, "delete", "Paid"), change(6, 6, "delete", "Paid"),
        change(7, 7, "upsert", "Paid"), change(8, 8, "upsert", "Not Paid"),
    ]
    root = tempfile.mkdtemp(prefix="history-test-")
    for k in range(0, len(arrival), 3):
        for i in arrival[k : k + 3]:
            spark.sql(f"select {made[i]}").coalesce(1).write.mode("append").parquet(f"{root}/feed")
        history = contracts.stream_subscription_history(spark, f"{root}/feed", f"{root}/tables", f"{root}/checkpoint", 2)
    found = [(r.valid_from.day, r.valid_to and r.valid_to.day, r.payment_status) for r in history.orderBy("valid_from").collect()]
    assert found == [(1, 3, "Not Paid"), (3, 5, "Paid"), (7, 8, "Paid"), (8, None, "Not Paid")]
    assert set(contracts.CONTRACT_COLUMNS) <= set(history.columns)
