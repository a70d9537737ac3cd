"""Declared schemas and readers of the five raw exports.

The jobs never infer types: each source is read with the schema below, so a
scan costs no extra inference pass and column pruning reaches the Parquet
reader. Money and free-form dates arrive as text, as a CSV export with inferred
types delivers them; they are parsed once, in ``churnlens.functions``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

SUBSCRIBERS_SCHEMA = T.StructType(
    [
        T.StructField("customer_id", T.LongType()),
        T.StructField("region_code", T.IntegerType()),
    ]
)

MEAL_PLANS_SCHEMA = T.StructType(
    [
        T.StructField("formula_id", T.LongType()),
        T.StructField("formula_type", T.StringType()),
        T.StructField("duration_months", T.IntegerType()),
    ]
)

SUBSCRIPTIONS_SCHEMA = T.StructType(
    [
        T.StructField("subscription_id", T.LongType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("formula_id", T.LongType()),
        T.StructField("start_date", T.DateType()),
        T.StructField("end_date", T.DateType()),
        T.StructField("renewal_date", T.StringType()),
        T.StructField("payment_status", T.StringType()),
        T.StructField("payment_date", T.StringType()),
        T.StructField("payment_type", T.StringType()),
        T.StructField("meals_regular", T.IntegerType()),
        T.StructField("meals_exceptional", T.IntegerType()),
        T.StructField("meal_price", T.StringType()),
        T.StructField("gross_price", T.StringType()),
        T.StructField("net_price", T.StringType()),
        T.StructField("total_price", T.StringType()),
        T.StructField("product_discount", T.StringType()),
        T.StructField("formula_discount", T.StringType()),
        T.StructField("total_discount", T.StringType()),
        T.StructField("total_credit", T.StringType()),
        T.StructField("product_name", T.StringType()),
    ]
)

DELIVERIES_SCHEMA = T.StructType(
    [
        T.StructField("delivery_id", T.LongType()),
        T.StructField("subscription_id", T.LongType()),
        T.StructField("delivery_class", T.StringType()),
        T.StructField("delivery_type", T.StringType()),
        T.StructField("delivery_date", T.DateType()),
        T.StructField("recorded_at", T.TimestampType()),
    ]
)

COMPLAINTS_SCHEMA = T.StructType(
    [
        T.StructField("complaint_id", T.LongType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("complaint_date", T.DateType()),
        T.StructField("product_id", T.StringType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("complaint_type_id", T.StringType()),
        T.StructField("complaint_type_desc", T.StringType()),
        T.StructField("solution_type_id", T.StringType()),
        T.StructField("solution_type_desc", T.StringType()),
        T.StructField("feedback_type_id", T.StringType()),
        T.StructField("feedback_type_desc", T.StringType()),
        T.StructField("comment", T.StringType()),
        T.StructField("recorded_at", T.TimestampType()),
    ]
)

SCHEMAS: dict[str, T.StructType] = {
    "subscribers": SUBSCRIBERS_SCHEMA,
    "meal_plans": MEAL_PLANS_SCHEMA,
    "subscriptions": SUBSCRIPTIONS_SCHEMA,
    "deliveries": DELIVERIES_SCHEMA,
    "complaints": COMPLAINTS_SCHEMA,
}

TABLE_NAMES: tuple[str, ...] = tuple(SCHEMAS)

# Contracts changed after the export: when, how, and the whole contract after the change.
SUBSCRIPTION_CHANGES_SCHEMA = T.StructType(
    [
        T.StructField("change_id", T.LongType()),
        T.StructField("changed_at", T.TimestampType()),
        T.StructField("recorded_at", T.TimestampType()),
        T.StructField("operation", T.StringType()),
        *SUBSCRIPTIONS_SCHEMA.fields,
    ]
)

FEED_SCHEMAS: dict[str, T.StructType] = SCHEMAS | {"subscription_changes": SUBSCRIPTION_CHANGES_SCHEMA}

# The key column of each table: the column whose values identify one row.
KEY_COLUMNS: dict[str, str] = {
    "subscribers": "customer_id",
    "meal_plans": "formula_id",
    "subscriptions": "subscription_id",
    "deliveries": "delivery_id",
    "complaints": "complaint_id",
}


def table_path(data_dir: str, name: str) -> str:
    """Location of one raw table under a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one raw table from Parquet with its declared schema."""
    return spark.read.schema(FEED_SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_tables(spark: SparkSession, data_dir: str, names=TABLE_NAMES) -> dict[str, DataFrame]:
    """Read several raw tables; plans are lazy, so unused tables cost nothing."""
    return {name: read_table(spark, data_dir, name) for name in names}
