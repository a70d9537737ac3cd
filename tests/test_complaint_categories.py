"""Categories found in the data become columns that later loads never change."""

from __future__ import annotations

import tempfile
from collections import Counter

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import functions as F

from churnlens.plans import categories
from churnlens.sources import read_latest, read_table


def test_names_and_positions():
    found = [("b", "reason", "Late!"), ("", "reason", "late"), ("", "product", None), ("", "product", "null"), ("b", "product", "Éa")]
    entries = categories.extend_dictionary([], found)
    assert [e[1:] for e in entries] == [
        (1, "product", None, "product_null"), (2, "product", "null", "product_null_2"), (3, "reason", "late", "reason_late"),
        (4, "product", "Éa", "product_a"), (5, "reason", "Late!", "reason_late_2"),
    ]
    assert categories.extend_dictionary(entries, found + [("c", "reason", "LATE")])[5:] == [("c", 6, "reason", "LATE", "reason_late_3")]


def test_counts_and_saved_model_after_a_later_load(spark, odd_dir):
    root = tempfile.mkdtemp(prefix="categories-test-")
    exported = read_table(spark, odd_dir, "complaints")
    first = exported.withColumn("load", F.lit(""))
    categories.update_category_features(spark, first, root)
    before = read_latest(spark, f"{root}/features")
    inputs = [c for c in before.columns if c != "customer_id"]
    model = Pipeline(stages=[VectorAssembler(inputCols=inputs, outputCol="features"), KMeans(k=2, seed=1)]).fit(before)
    model.save(f"{root}/model")

    # A second load made up for the test: repeated rows, and a product and a reason not seen before.
    news = exported.limit(40).withColumns({"product_name": F.lit("A new dish"), "complaint_type_desc": F.lit("Too loud")})
    both = first.unionByName(news.union(exported.limit(9)).withColumn("load", F.lit("night 1")))
    found = categories.update_category_features(spark, both, root).collect()
    after = read_latest(spark, f"{root}/features")
    assert after.columns == [*before.columns, "product_a_new_dish", "reason_too_loud"]
    scored = PipelineModel.load(f"{root}/model").transform(after)
    assert scored.count() == after.count() and scored.where("prediction is null").count() == 0
    versions = read_latest(spark, f"{root}/dictionary").groupBy("version").count().collect()
    assert {r.version: r["count"] for r in versions} == {"": len(inputs), "night 1": len(inputs) + 2}

    expected = Counter()
    for row in {tuple(r) for r in both.drop("load").collect()}:
        row = dict(zip(exported.columns, row))
        for family, code, description in categories.FAMILIES:
            if row["customer_id"] is not None and row[code] is not None:
                expected[row["customer_id"], family, row[description]] += 1
    names = {r.column_name: (r.family, r.description) for r in read_latest(spark, f"{root}/dictionary").collect()}
    assert {(r.customer_id, *names[r.column_name]): r.n_complaints for r in found} == expected
