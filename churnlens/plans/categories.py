"""Complaint counts for every category found in the data.

The base table counts a fixed list of categories. Here, new products, reasons,
solutions and feedback become features by themselves. A dictionary gives every
description that has ever been loaded a position and a column name, and neither
changes when later loads bring more. A model that was saved earlier therefore
still finds its columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.functions import snake_case
from churnlens.plans.features import clean_complaints
from churnlens.sources.store import latest_version, publish_and_read, read_latest

# Family name, code column and description column, in the order of their positions.
FAMILIES = (
    ("product", "product_id", "product_name"),
    ("reason", "complaint_type_id", "complaint_type_desc"),
    ("solution", "solution_type_id", "solution_type_desc"),
    ("feedback", "feedback_type_id", "feedback_type_desc"),
)

DICTIONARY_SCHEMA = "load string, position int, family string, description string, column_name string"


def category_rows(complaints: DataFrame) -> DataFrame:
    """``(load, customer_id, family, description, code)``: four rows per distinct complaint.

    ``complaints`` has a column ``load`` beside those of the export. Rows equal in
    all other columns count once, in their first load; empty rows never count.
    """
    columns = [c for c in complaints.columns if c != "load"]
    distinct = clean_complaints(complaints).groupBy(*columns).agg(F.min("load").alias("load")).na.drop("all", subset=columns)
    families = F.array(
        *[F.struct(F.lit(f).alias("family"), F.col(desc).alias("description"), F.col(code).alias("code")) for f, code, desc in FAMILIES]
    )
    return distinct.select("load", "customer_id", F.inline(families))


def extend_dictionary(known: list[tuple], found: list[tuple]) -> list[tuple]:
    """Number and name the ``(load, family, description)`` that ``known`` lacks.

    Order: first load, then family, then description by code point with NULL first.
    Entries are ``(load, position, family, description, column_name)``. A name
    that is taken gets the first free suffix of _2, _3 and so on.
    """
    order = [family for family, *_ in FAMILIES]
    entries, have, names = list(known), {e[2:4] for e in known}, {e[4] for e in known}
    for load, family, description in sorted(found, key=lambda r: (r[0], order.index(r[1]), r[2] is not None, r[2] or "")):
        if (family, description) in have:
            continue
        plain = name = snake_case(f"{family}_{'null' if description is None else description}")
        suffix = 1
        while name in names:
            suffix += 1
            name = f"{plain}_{suffix}"
        names.add(name)
        have.add((family, description))
        entries.append((load, len(entries) + 1, family, description, name))
    return entries


def update_dictionary(spark: SparkSession, rows: DataFrame, dictionary_dir: str, most_categories: int = 5000) -> DataFrame:
    """Add the categories of new loads to the stored dictionary; returns it as of the last load.

    The stored table holds the whole dictionary as it was after each load
    (``version``), so any earlier state can be read. Every category is a column
    of the feature table, which is why there can't be more than ``most_categories``.
    """
    known, versions = [], []
    if latest_version(spark, dictionary_dir) is not None:
        stored = read_latest(spark, dictionary_dir)
        versions = [r[0] for r in stored.select("version").distinct().collect()]
        known = [tuple(r) for r in stored.where(F.col("version") == max(versions)).drop("version").orderBy("position").collect()]
    first_seen = rows.groupBy("family", "description").agg(F.min("load").alias("load")).select("load", "family", "description")
    found = [tuple(r) for r in first_seen.limit(most_categories + 1).collect()]
    entries = extend_dictionary(known, found)
    if len(entries) > most_categories:
        raise ValueError(f"more than {most_categories} categories: a description column seems to hold free text")
    loads = spark.createDataFrame(entries, DICTIONARY_SCHEMA)
    every = rows.select(F.col("load").alias("version")).union(spark.createDataFrame([(v,) for v in versions], "version string"))
    stored = publish_and_read(every.distinct().join(loads, F.col("load") <= F.col("version")), dictionary_dir)
    last = stored.agg(F.max("version")).first()[0]
    return stored.where(F.col("version").eqNullSafe(last)).drop("version")


def category_counts(rows: DataFrame, dictionary: DataFrame) -> DataFrame:
    """``(customer_id, column_name, position, n_complaints)``, with 0 where only codes are missing."""
    counts = rows.where("customer_id is not null").groupBy("customer_id", "family", "description").agg(F.count("code").alias("n_complaints"))
    names = dictionary.select(F.col("family").alias("_family"), F.col("description").alias("_description"), "column_name", "position")
    same = (F.col("family") == F.col("_family")) & F.col("description").eqNullSafe(F.col("_description"))
    # The dictionary is bounded by the width of a table.
    return counts.join(F.broadcast(names), same).select("customer_id", "column_name", "position", "n_complaints")


def category_table(counts: DataFrame, dictionary: DataFrame) -> DataFrame:
    """One row per complaining customer with a column for every category, in order of position."""
    names = [r[0] for r in dictionary.orderBy("position").select("column_name").collect()]
    return counts.groupBy("customer_id").pivot("column_name", names).sum("n_complaints").na.fill(0)


def update_category_features(spark: SparkSession, complaints: DataFrame, work_dir: str) -> DataFrame:
    """Publish the dictionary and the feature table of all ``complaints``; returns the counts above 0.

    ``complaints`` are those of all loads, with the load's name in ``load``; loads
    are ordered by name. Categories of earlier runs keep their columns.
    """
    rows = category_rows(complaints)
    dictionary = update_dictionary(spark, rows, f"{work_dir}/dictionary")
    counts = publish_and_read(category_counts(rows, dictionary), f"{work_dir}/counts")
    publish_and_read(category_table(counts, dictionary), f"{work_dir}/features")
    return counts.where("n_complaints > 0")
