"""Turn raw documents into packed training sequences, stage by stage.

Every stage takes the documents its predecessor kept. Its result is written as
Parquet to the shared folder and read again, so a stopped run loses one stage
at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.llm import mixing, packing, secrets, similarity, toxicity
from churnlens.llm.storage import broadcast_if_small, read_corpus_table, stored


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity model does not reject."""
    params = toxicity.ToxicityParams()
    labelled = read_corpus_table(spark, sf_dir, "documents")
    model = toxicity.train_on_corpus(labelled, read_corpus_table(spark, sf_dir, "labels"), params)
    return toxicity.without_toxic(docs, model)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row of each group of near duplicates, one with the smallest id.

    Ids may repeat, so every row gets a key of its own. It is stored with the
    documents, as it could differ each time it is computed.
    """
    keyed = stored(docs.withColumn("row_key", F.monotonically_increasing_id()), "keyed-documents")
    groups = similarity.jaccard_groups(keyed, "row_key").where("doc_id != component_id")
    linked = stored(groups.select(F.col("doc_id").alias("row_key"), F.col("component_id").alias("group")), "linked-rows")
    members = linked.union(linked.select("group", "group").distinct()).join(keyed.select("row_key", "doc_id"), "row_key")
    smallest = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row_key"))
    kept = members.groupBy("group").agg(smallest.alias("first")).select("first.row_key")
    others = stored(members.select("row_key").join(kept, "row_key", "left_anti"), "near-copies")
    return keyed.join(broadcast_if_small(others), "row_key", "left_anti").select(*docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with the secrets in their texts masked."""
    return secrets.redact_secrets(docs).withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The mix of sources: each document as often as the mix takes it, or not at all."""
    return mixing.repeated_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of all documents with their places in training sequences."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], packing.RANK_FILE)
    return packing.pack_documents(docs, tokenizer, keep_ids=True)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("secrets", mask_secrets),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
