"""Mine hard negatives: rows of another label that score just below an anchor's positives.

An anchor's positives are its best-scoring rows of the same label. A positive
opens a window of scores somewhat below its own; the best rows of other labels in
that window are its hard negatives.

Anchors are scored against all rows in blocks. A block passes on only what can
still matter: its best positives, and then its best negatives in each window. These
pairs are sorted by (anchor, falling score, id) while they are shuffled, so one pass
over each partition opens windows and emits negatives as they come, and no
anchor's pairs are ever held together.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnlens.llm.storage import read_corpus_table, stored


@dataclass(frozen=True)
class MiningParams:
    """Window bounds are percentages of the positive's score; a task holds ``shard_rows`` and ``anchor_rows``."""

    positives: int = 5
    negatives: int = 3
    low: int = 50
    high: int = 95
    shard_rows: int = 10_000
    anchor_rows: int = 10_000


_PAIRS = "anchor_id long, vec_id long, score long"
_CHUNK_SCORES = 2_000_000


def _matrix(table: pa.Table) -> np.ndarray:
    vectors = table.column("vector").combine_chunks()
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def _exact_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Integer inner products; through doubles, which is far faster, where they are exact."""
    largest = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * a.shape[1]
    return (a.astype(float) @ b.T.astype(float)).astype(np.int64) if largest < 2**53 else a @ b.T


def best_columns(scores: np.ndarray, allowed: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """``(row, column)`` of the ``k`` highest allowed scores in each row; of equal ones, the first columns."""
    lowest = np.iinfo(np.int64).min
    values = np.where(allowed, scores, lowest)
    if values.shape[1] > k:
        least = np.partition(values, -k, axis=1)[:, -k]
        rows, columns = np.nonzero(allowed & (values >= least[:, None]))
    else:
        rows, columns = np.nonzero(allowed)
    order = np.lexsort((columns, -values[rows, columns], rows))
    rows, columns = rows[order], columns[order]
    first = np.searchsorted(rows, rows)
    keep = np.arange(len(rows)) - first < k
    return rows[keep], columns[keep]


def score_window(positive_score: int, params: MiningParams) -> tuple[int, int]:
    """The lowest and highest score of a hard negative for a positive's score."""
    return -(-params.low * positive_score // 100), params.high * positive_score // 100


def _block_pairs(anchors: pa.Table, rows: pa.Table, params: MiningParams) -> pa.Table:
    """The pairs of one block that can matter: positives, or negatives where the anchors know their positives."""
    found = [np.zeros((0, 3), np.int64)]
    if len(anchors) and len(rows):
        rows = rows.sort_by("vec_id")
        ids, labels, vectors = rows["vec_id"].to_numpy(), rows["label"].to_numpy(), _matrix(rows)
        own, own_labels, asking = anchors["vec_id"].to_numpy(), anchors["label"].to_numpy(), _matrix(anchors)
        known = anchors["positive_scores"].to_pylist() if "positive_scores" in anchors.column_names else None
        step = max(1, _CHUNK_SCORES // len(rows))
        for at in range(0, len(anchors), step):
            part = slice(at, at + step)
            scores = _exact_products(asking[part], vectors)
            same = own_labels[part, None] == labels
            if known is None:
                wanted = [(same & (own[part, None] != ids), params.positives)]
            else:
                most = max(map(len, known[part]), default=0)
                bounds = [[score_window(p, params) for p in own] + [(1, 0)] * (most - len(own)) for own in known[part]]
                low, high = np.moveaxis(np.array(bounds, np.int64).reshape(-1, most, 2), 2, 0)
                wanted = (
                    (~same & (scores >= low[:, k : k + 1]) & (scores <= high[:, k : k + 1]), params.negatives)
                    for k in range(most)
                )
            for allowed, k in wanted:
                r, c = best_columns(scores, allowed, k)
                found.append(np.column_stack([own[part][r], ids[c], scores[r, c]]))
    pairs = np.unique(np.concatenate(found), axis=0)
    return pa.table({name: pairs[:, i] for i, name in enumerate(["anchor_id", "vec_id", "score"])})


def _scored_blocks(anchors: DataFrame, rows: DataFrame, shards: int, blocks: int, params: MiningParams) -> DataFrame:
    """Pairs of every block of anchors with every shard of rows; both have bounded sizes."""
    shard, block = (F.pmod(F.xxhash64("vec_id", F.lit(n)), F.lit(count)).cast("int") for n, count in ((1, shards), (2, blocks)))
    every = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    held = rows.select("vec_id", "label", "vector", shard.alias("shard"), every(blocks).alias("block"))
    asked = anchors.select("*", every(shards).alias("shard")).withColumn("block", block)
    return asked.groupBy("shard", "block").cogroup(held.groupBy("shard", "block")).applyInArrow(
        lambda a, r: _block_pairs(a, r, params), _PAIRS
    )


def mined_negatives(pairs: Iterable[tuple], params: MiningParams) -> Iterator[tuple]:
    """``(anchor, positive, rank, negative, positive score, negative score)`` from pairs in sorted order.

    Pairs are ``(anchor, score, id, is_positive)`` by anchor, falling score and id.
    Only the open windows of the current anchor are held.
    """
    anchor = level = None
    windows, level_ids = [], []
    for at, score, vec_id, is_positive in pairs:
        if at != anchor:
            anchor, level, windows = at, None, []
        if score != level:
            level, level_ids = score, []
        if is_positive:
            windows.append([vec_id, score, 0])
            # At score 0 the window holds the positive's own score, of which smaller ids came before it.
            new, negatives = windows[-1:], level_ids
        else:
            if len(level_ids) < params.negatives:
                level_ids.append(vec_id)
            new, negatives = windows, [vec_id]
        for window in new:
            positive, top, given = window
            low, high = score_window(top, params)
            if low <= score <= high:
                for negative in negatives[: params.negatives - given]:
                    window[2] += 1
                    yield at, positive, window[2], negative, top, score
        windows = [w for w in windows if w[2] < params.negatives and score >= score_window(w[1], params)[0]]


def hard_negatives(
    vectors: DataFrame, is_anchor: Column, vec_id: str = "vec_id", vector: str = "vector", label: str = "label",
    params: MiningParams = MiningParams(),
) -> DataFrame:
    """``(anchor_id, positive_id, rank, negative_id, positive_score, negative_score)`` for every anchor.

    ``vector`` holds whole numbers, so scores are exact inner products. Rows with a
    NULL id, label, vector or component take no part, and shorter vectors count
    as filled up with zeros. Higher scores come first, ties by smaller id. Rows that
    share an anchor's id are never its positives.
    """
    columns = [F.col(vec_id).cast("long").alias("vec_id"), F.col(label).cast("long").alias("label")]
    rows = vectors.select(*columns, F.col(vector).alias("vector"), is_anchor.alias("asks"))
    rows = stored(rows.na.drop(subset=["vec_id", "label", "vector"]).where(F.forall("vector", lambda x: x.isNotNull())), "vectors")
    n, asking, length = rows.agg(F.count("*"), F.count_if("asks"), F.max(F.size("vector"))).first()
    filled = F.concat("vector", F.array_repeat(F.lit(0).cast("long"), F.lit(max(length or 0, 1)) - F.size("vector")))
    rows = rows.withColumn("vector", filled)
    anchors = stored(rows.where("asks").select("vec_id", "label", "vector"), "anchors")
    shards, blocks = max(1, -(-n // params.shard_rows)), max(1, -(-asking // params.anchor_rows))

    best = Window.partitionBy("anchor_id").orderBy(F.desc("score"), "vec_id")
    positives = _scored_blocks(anchors, rows, shards, blocks, params).withColumn("_rank", F.row_number().over(best))
    positives = stored(positives.where(F.col("_rank") <= params.positives).drop("_rank"), "positives")
    windows = positives.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_set("score").alias("positive_scores"))
    negatives = _scored_blocks(anchors.join(windows, "vec_id"), rows, shards, blocks, params)

    pairs = positives.withColumn("is_positive", F.lit(True)).union(negatives.withColumn("is_positive", F.lit(False)))
    in_order = pairs.repartition("anchor_id").sortWithinPartitions("anchor_id", F.desc("score"), "vec_id")

    def mine(batches):
        def stream():
            for batch in batches:
                yield from zip(*(batch.column(i).to_pylist() for i in range(4)))

        found, names = [], ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
        kinds = [pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
        pack = lambda: pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found), kinds)], names)
        for row in mined_negatives(stream(), params):
            found.append(row)
            if len(found) == 10_000:
                yield pack()
                found.clear()
        if found:
            yield pack()

    schema = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    return in_order.select("anchor_id", "score", "vec_id", "is_positive").mapInArrow(mine, schema)


def embedding_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hard negatives of every fiftieth embedding.

    Vectors are taken in steps of 1/256. Every seventh row stands for a mislabelled
    one and moves to the next of ten labels.
    """
    rows = read_corpus_table(spark, data_dir, "embeddings")
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    steps = F.when(finite, F.transform("embedding", lambda x: F.floor(x.cast("double") * 256)))
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    vectors = rows.select("vec_id", steps.alias("vector"), moved.alias("label"))
    return hard_negatives(vectors, F.col("vec_id") % 50 == 0)
