"""Approximate nearest neighbours by largest inner product, with vantage-point trees.

Vectors get one more component that makes all of them equally long. The inner
product with a query then falls as the Euclidean distance grows, so a metric
tree finds the largest products. The vectors are dealt into shards of bounded
size, and each shard has its own tree: a node deals its vectors to the nearest
of several vantage points and keeps how near and how far they lie from it. A
query skips a side if the triangle inequality says that it can't hold anything
nearer than what was found. The bound is multiplied by a factor: at 1 nothing is
missed, above it more is skipped. How much a factor misses depends on the
vectors, so by default each shard takes the largest one that finds a given share
of the neighbours of a few queries, which are compared with the whole shard.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnlens.llm.storage import read_corpus_table, stored


@dataclass(frozen=True)
class SearchParams:
    """``shard_rows`` and ``query_rows`` bound what one task holds.

    ``factor`` relaxes the pruning; 1 is exact. Without one, it is chosen for
    each shard so that ``recall`` of the nearest are found for ``probes`` queries.
    """

    neighbours: int = 20
    factor: float | None = None
    recall: float = 0.92
    probes: int = 64
    shard_rows: int = 30_000
    query_rows: int = 30_000
    leaf_rows: int = 64
    vantage_points: int = 32
    seed: int = 11


def _distances(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    squares = np.einsum("ij,ij->i", points, points)[:, None] + np.einsum("ij,ij->i", others, others)
    return np.sqrt(np.maximum(squares - 2 * points @ others.T, 0))


class VantagePointTree:
    """One shard's vectors, ordered so that every node is a slice of them."""

    def __init__(self, points: np.ndarray, leaf_rows: int, vantage_points: int, seed: int):
        self.order = np.arange(len(points))
        self._points = points
        self._rng = np.random.default_rng(seed)
        self._leaf_rows = leaf_rows
        self._most_sides = vantage_points
        # Distances are differences of rounded squares; this covers their error.
        self._slack = 1e-6 * np.sqrt(np.einsum("ij,ij->i", points, points).max(initial=0))
        self.root = self._build(0, len(points))

    def _build(self, a: int, b: int):
        """``(from, to)`` of a leaf, or the vantage points, the range of distances of each one's side, and the sides."""
        if b - a <= self._leaf_rows:
            return (a, b)
        points = self._points[self.order[a:b]]
        sides = min(self._most_sides, -(-2 * len(points) // self._leaf_rows))
        vantage = points[self._rng.choice(len(points), sides, replace=False)]
        # Vantage points in the middle of their sides keep the sides narrow.
        for _ in range(5):
            side = _distances(points, vantage).argmin(1)
            vantage = np.array([points[side == i].mean(0) if (side == i).any() else vantage[i] for i in range(sides)])
        distance = _distances(points, vantage)
        side = distance.argmin(1)
        if np.bincount(side).max() > 0.9 * len(points):
            # Copies of one vector can't be told apart, so they are cut into equal parts.
            side = np.arange(len(points)) * sides // len(points)
        self.order[a:b] = self.order[a:b][np.argsort(side, kind="stable")]
        used, counts = np.unique(side, return_counts=True)
        own = [distance[side == i, i] for i in used]
        ranges = np.array([(d.min() - self._slack, d.max() + self._slack) for d in own])
        ends = a + np.cumsum(counts)
        return vantage[used], ranges, [self._build(end - n, end) for end, n in zip(ends, counts)]

    def _gaps(self, node, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Least distances of a node's vectors from each query by the triangle inequality."""
        vantage, ranges, _ = node
        distance = _distances(queries, vantage)
        return distance, np.maximum(np.maximum(ranges[:, 0] - distance, distance - ranges[:, 1]), 0)

    def factor_for(self, queries: np.ndarray, neighbours: np.ndarray, nearest: np.ndarray, recall: float) -> float:
        """The largest factor that keeps ``recall`` of the known neighbours, given as places in the tree's order.

        ``nearest`` holds the distance of each query's last neighbour.
        """
        starts, gaps = [], []

        def go(node, gap):
            if len(node) == 2:
                starts.append(node[0])
                gaps.append(gap)
                return
            own = self._gaps(node, queries)[1]
            for i, side in enumerate(node[2]):
                go(side, np.maximum(gap, own[:, i]))

        go(self.root, np.zeros(len(queries)))
        leaf = np.searchsorted(starts, neighbours, side="right") - 1
        needed = np.take_along_axis(np.column_stack(gaps), leaf, 1) / np.maximum(nearest, self._slack)[:, None]
        return float(1 / np.clip(np.quantile(needed, recall, method="higher"), 1e-3, 1))

    def search(self, queries: np.ndarray, rows: np.ndarray, factor: float, visit) -> None:
        """For ``rows`` of the queries, call ``visit(query_rows, from, to)`` for the leaves that each query needs.

        ``visit`` returns the distance of each query's last wanted neighbour so far.
        """
        nearest = np.full(len(queries), np.inf)

        def go(node, rows):
            if len(node) == 2:
                nearest[rows] = visit(rows, *node)
                return
            sides = node[2]
            distance, gap = self._gaps(node, queries[rows])
            # Each query takes its nearest sides first, which tightens its bound for the others.
            fourth = min(3, len(sides) - 1)
            close = distance <= np.partition(distance, fourth, axis=1)[:, [fourth]]
            for turn in (close, ~close):
                for i, side in enumerate(sides):
                    chosen = rows[turn[:, i] & (factor * gap[:, i] <= nearest[rows])]
                    if len(chosen):
                        go(side, chosen)

        if len(rows):
            go(self.root, rows)


def _search_shard(queries: pd.DataFrame, rows: pd.DataFrame, longest: float, params: SearchParams) -> pd.DataFrame:
    """The nearest rows of one shard for a block of queries, with their exact products."""
    ids = rows["vec_id"].to_numpy()
    vectors = np.array(rows["vector"].tolist(), dtype=np.float64)
    asked, own = np.array(queries["vector"].tolist(), dtype=np.float64), queries["vec_id"].to_numpy()
    lengths = np.einsum("ij,ij->i", vectors, vectors)
    lifted = np.column_stack([vectors, np.sqrt(np.maximum(longest - lengths, 0))])
    # A query's own length doesn't change its order, so all are brought to one length.
    norms = np.linalg.norm(asked, axis=1, keepdims=True)
    at = np.column_stack([asked / norms * np.sqrt(longest), np.zeros(len(asked))])
    tree = VantagePointTree(lifted, params.leaf_rows, params.vantage_points, params.seed)
    vectors, ids = vectors[tree.order], ids[tree.order]
    k = params.neighbours
    scores, found = np.full((len(own), k), -np.inf), np.full((len(own), k), np.iinfo(np.int64).max)

    def visit(asking, a, b):
        for part in np.array_split(asking, len(asking) // 2048 + 1):
            product = asked[part] @ vectors[a:b].T
            product[own[part][:, None] == ids[None, a:b]] = -np.inf
            better = product.max(axis=1) >= scores[part, -1]
            part, product = part[better], product[better]
            both = np.column_stack([scores[part], product])
            names = np.column_stack([found[part], np.broadcast_to(ids[a:b], product.shape)])
            best = np.lexsort((names, -both), axis=1)[:, :k]
            scores[part] = np.take_along_axis(both, best, 1)
            found[part] = np.take_along_axis(names, best, 1)
        worst = scores[asking, -1] / norms[asking, 0] * np.sqrt(longest)
        return np.sqrt(np.maximum(2 * longest - 2 * worst, 0))

    factor, rest = params.factor, np.arange(len(own))
    if factor is None:
        # The probes' answers are exact, so the search leaves them out.
        probes, rest = np.split(np.argsort(own, kind="stable")[np.random.default_rng(params.seed).permutation(len(own))], [params.probes])
        for a in range(0, len(ids), 4096):
            last = visit(probes, a, min(a + 4096, len(ids)))
        full = np.isfinite(scores[probes, -1])
        by_id = np.argsort(ids, kind="stable")
        places = by_id[np.searchsorted(ids, found[probes[full]], sorter=by_id)]
        factor = tree.factor_for(at[probes[full]], places, last[full], params.recall) if len(rest) and full.any() else 1.0
    tree.search(at, rest, factor, visit)
    kept = np.isfinite(scores)
    return pd.DataFrame({"query_id": np.repeat(own, kept.sum(1)), "vec_id": found[kept], "score": scores[kept]})


def nearest_neighbours(
    vectors: DataFrame, is_query, vec_id: str = "vec_id", vector: str = "embedding", params: SearchParams = SearchParams()
) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the nearest rows of every row for which ``is_query`` holds.

    Candidates are all rows with another id than the query's. Ties go to the
    smaller id. Vectors that are NULL, all zero, or hold NULL or non-finite
    components take no part, and neither do rows without an id.
    """
    numbers = F.transform(F.col(vector), lambda x: x.cast("double"))
    usable = F.col("vec_id").isNotNull() & F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    square = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    rows = vectors.select(F.col(vec_id).cast("long").alias("vec_id"), numbers.alias("vector"), is_query.alias("asks"))
    rows = stored(rows.where(usable).withColumn("square", square).where("square > 0"), "vectors")
    n, asking, longest = rows.agg(F.count("*"), F.count_if("asks"), F.max("square")).first()
    shards, blocks = max(1, -(-n // params.shard_rows)), max(1, -(-asking // params.query_rows))

    def every(count):
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))

    # Every block of queries meets every shard; both have bounded sizes.
    shard, block = F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(shards)), F.pmod(F.xxhash64("vec_id", F.lit(2)), F.lit(blocks))
    held = rows.select("vec_id", "vector", shard.cast("int").alias("shard"), every(blocks).alias("block"))
    asked = rows.where("asks").select("vec_id", "vector", every(shards).alias("shard"), block.cast("int").alias("block"))
    found = asked.groupBy("shard", "block").cogroup(held.groupBy("shard", "block")).applyInPandas(
        lambda q, r: _search_shard(q, r, longest, params) if len(q) and len(r) else pd.DataFrame({"query_id": [], "vec_id": [], "score": []}),
        "query_id long, vec_id long, score double",
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= params.neighbours)
    return ranked.select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth embedding."""
    return nearest_neighbours(read_corpus_table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0)
