"""Exact Jaccard similarity join over word n-grams, and the document groups it forms.

Two documents link when the Jaccard similarity of their shingle sets reaches a
threshold. The join reports which documents are connected by links. It finds
every link between different sets without listing all pairs of a group, by
using how the sets relate to each other:

1. *One row per set.* Documents with equal shingle sets form one class.
2. *Index lists with positions.* All shingles have one global order, frequent
   ones last. Sets that reach the threshold must share a shingle within their
   first few, so only these are indexed, with set size and position.
3. *Answers from a similar set.* Every set is compared with one pivot, the set
   that leads most of its index lists. What most sets of such a family hold is
   its centre, and each set keeps only its difference to that: shingles removed
   and added. For two sets ``x, z`` of a family with centre ``c``,
   ``|x & z| = |c| - removed(x) - removed(z) + common differences``. Pairs that
   reach the threshold without common differences are connected through the set
   nearest to the centre and need no check of their own. All other links of the
   family are found through an index over the differences, which is short where
   the sets are alike. A large group of near copies thus costs its differences,
   not its pairs.
4. *Block skipping.* Sets of different families meet in the index lists. A
   list is grouped into one block per family with its range of sizes and
   lowest position; a pair of blocks that cannot reach the threshold is
   skipped whole, the rest is checked set by set on the full sets.

Shingles and sets are identified by 64-bit hashes.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.llm.components import connected_components
from churnlens.llm.storage import broadcast_if_small, read_corpus_table, stored
from churnlens.llm.words import shingle_sets


@dataclass(frozen=True)
class JaccardParams:
    """``width`` words a shingle; documents link at ``over / under`` or more.

    ``frequent`` bounds the list of shingles that are ordered last. It changes
    the work, never the result.
    """

    width: int = 5
    over: int = 4
    under: int = 5
    frequent: int = 50_000
    long_list: int = 32


_COUNT_EVERY = 2_000_000


def frequent_shingles(docs: DataFrame, text: str, params: JaccardParams) -> np.ndarray:
    """Sorted hashes of about the most frequent shingles, at most ``params.frequent`` of them.

    Each task counts its shingles in bounded portions and reports those that
    several documents of a portion share; the counts are then added up.
    """

    def count(batches):
        held, size = [], 0
        for batch in batches:
            for _, own in shingle_sets(batch.column(0), params.width):
                held.append(own)
                size += len(own)
                if size >= _COUNT_EVERY:
                    yield from portion(held)
                    held, size = [], 0
        if held:
            yield from portion(held)

    def portion(held):
        values = np.sort(np.concatenate(held))
        least = max(4, len(held) // 2000)
        firsts = np.flatnonzero(np.r_[True, values[1:] != values[:-1]]) if len(values) else np.zeros(0, int)
        counts = np.diff(np.r_[firsts, len(values)])
        often = counts >= least
        yield pa.RecordBatch.from_arrays(
            [pa.array(values[firsts[often]].view(np.int64)), pa.array(counts[often])], ["shingle", "n"]
        )

    top = (
        docs.select(text)
        .mapInArrow(count, "shingle long, n long")
        .groupBy("shingle")
        .agg(F.sum("n").alias("n"))
        .orderBy(F.desc("n"), "shingle")
        .limit(params.frequent)
        .select("shingle")
        .toPandas()["shingle"]
    )
    return top.to_numpy(dtype=np.int64).view(np.uint64)


class ShingleOrder:
    """The global order of shingles: by hash, then the frequent ones, rarest first."""

    _FREQUENT = 1 << 62

    def __init__(self, frequent: np.ndarray):
        """``frequent`` lists the frequent shingles, most frequent first."""
        self._by_place = frequent[::-1]
        self._places = np.argsort(self._by_place)
        self._hashes = self._by_place[self._places]

    def head(self, own: np.ndarray, length: int) -> tuple[np.ndarray, int]:
        """The first ``length`` shingles of a sorted set, and the place of the last of them."""
        part, often, places = own[:length], np.zeros(length, bool), self._places[:0]
        if len(self._hashes):
            part = own[: length + 64]
            while True:
                at = np.minimum(np.searchsorted(self._hashes, part), len(self._hashes) - 1)
                often = self._hashes[at] == part
                if len(part) - often.sum() >= length or len(part) == len(own):
                    break
                part = own[: 2 * len(part)]
            places = np.sort(self._places[at[often]])
        plain = part[~often][:length]
        if len(plain) == length:
            return plain, int(plain[-1] >> np.uint64(2))
        places = places[: length - len(plain)]
        return np.concatenate([plain, self._by_place[places]]), self._FREQUENT + int(places[-1])


def _set_hash(own: np.ndarray) -> int:
    return int.from_bytes(hashlib.blake2b(own.tobytes(), digest_size=8).digest(), "little", signed=True)


def set_signatures(docs: DataFrame, doc_id: str, text: str, frequent: np.ndarray, params: JaccardParams) -> DataFrame:
    """``(row, doc_id, n_shingles, set_hash, head, head_end)``: each document's set and the shingles to index it by.

    ``set_hash`` is NULL where there is nothing to link: no words, or no id.
    """
    over, under, width = params.over, params.under, params.width

    def run(batches):
        order = ShingleOrder(frequent)
        for batch in batches:
            sizes, hashes, heads, ends = [], [], [], []
            for _, own in shingle_sets(batch.column(1), width):
                n = len(own)
                head, end = order.head(own, n - -(-over * n // under) + 1) if n else (own, None)
                sizes.append(n)
                hashes.append(_set_hash(own) if n else None)
                heads.append(head.view(np.int64))
                ends.append(end)
            bounds = np.cumsum([0, *map(len, heads)], dtype=np.int32)
            values = np.concatenate(heads) if heads else np.zeros(0, np.int64)
            long = [pa.array(x, pa.int64()) for x in (sizes, hashes, ends)]
            head = pa.ListArray.from_arrays(pa.array(bounds), pa.array(values))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *long, head], ["doc_id", "n_shingles", "set_hash", "head_end", "head"]
            )

    rows = docs.select(F.col(doc_id).cast("long"), text)
    found = rows.mapInArrow(run, "doc_id long, n_shingles long, set_hash long, head_end long, head array<long>")
    set_hash = F.when(F.col("doc_id").isNotNull(), F.col("set_hash"))
    return found.withColumns({"row": F.monotonically_increasing_id(), "set_hash": set_hash})


def _full_sets(docs: DataFrame, doc_id: str, text: str, wanted: DataFrame, width: int) -> DataFrame:
    """``(set_id, shingles)`` of the wanted sets, read again from one document of each."""

    def run(batches):
        for batch in batches:
            ids, hashes = batch.column(0).to_pylist(), batch.column(1).to_pylist()
            kept, sets = [], []
            for i, own in shingle_sets(batch.column(2), width):
                if _set_hash(own) == hashes[i]:
                    kept.append(ids[i])
                    sets.append(own.view(np.int64))
            ends = np.cumsum([0, *map(len, sets)], dtype=np.int32)
            values = np.concatenate(sets) if sets else np.zeros(0, np.int64)
            yield pa.RecordBatch.from_arrays(
                [pa.array(kept, pa.int64()), pa.ListArray.from_arrays(pa.array(ends), pa.array(values))],
                ["set_id", "shingles"],
            )

    texts = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    found = texts.join(broadcast_if_small(wanted), "doc_id").select("set_id", "set_hash", "text")
    # Repeated rows of one document would give a set twice.
    return found.mapInArrow(run, "set_id long, shingles array<long>").dropDuplicates(["set_id"])


def _choose_pivots(postings: DataFrame, classes: DataFrame, params: JaccardParams) -> DataFrame:
    """``(set_id, pivot)`` for the sets of long index lists that have a similar leader.

    A list is led by its most central set, the one whose indexed shingles are
    shared most, so that the members of a group of near copies agree on one. A
    set takes the leader it shares most of its lists with, if those are at
    least a quarter of its indexed shingles. The choice affects the work, never
    the result.
    """
    long_lists = postings.where(F.col("n_sets") >= params.long_list)
    central = long_lists.groupBy("set_id").agg(F.sum("n_sets").alias("weight"))
    weighted = long_lists.select("shingle", "set_id").join(central, "set_id")
    leaders = weighted.groupBy("shingle").agg(F.max(F.struct("weight", "set_id")).alias("leader"))
    votes = (
        long_lists.select("shingle", "set_id").join(leaders, "shingle")
        .groupBy("set_id", "leader").agg(F.count("*").alias("votes"))
    )
    best = votes.groupBy("set_id").agg(F.max(F.struct("votes", "leader")).alias("best"))
    chosen = best.join(classes.select("set_id", F.size("head").alias("indexed")), "set_id")
    return chosen.where("4 * best.votes >= indexed").select("set_id", F.col("best.leader.set_id").alias("pivot"))


def _differences(pivots: DataFrame, sets: DataFrame, params: JaccardParams) -> DataFrame:
    """Each set's difference to the centre of its family, the shingles that most sets near its pivot hold.

    ``cost`` is the size of a difference in units in which two sets link for
    certain if their costs add up to ``room`` at most. ``anchor`` is the set
    nearest to the centre; ``apart`` marks the sets whose link to it is not certain.
    """
    over, under = params.over, params.under
    members = pivots.union(pivots.select("pivot", F.col("pivot").alias("family"))).distinct()
    own = sets.select("set_id", "shingles")
    other = sets.select(F.col("set_id").alias("pivot"), F.col("shingles").alias("pivot_shingles"))
    to_pivot = stored(
        members.join(own, "set_id").join(other, "pivot").select(
            "set_id", "pivot", F.size("pivot_shingles").alias("n_pivot"),
            F.array_except("pivot_shingles", "shingles").alias("removed"),
            F.array_except("shingles", "pivot_shingles").alias("added"),
        ),
        "pivot-differences",
    )

    cost = under * F.size("removed") + over * F.size("added")

    # What most sets near a pivot add to it or lack of it is the pivot's own
    # peculiarity. Sets far from it say little about that and much about themselves.
    near = to_pivot.where(cost <= 2 * (under - over) * F.col("n_pivot"))
    held = near.select("pivot", F.explode("added").alias("item"), F.lit(True).alias("more")).union(
        near.select("pivot", F.explode("removed"), F.lit(False))
    )
    most = held.groupBy("pivot", "item", "more").agg(F.count("*").alias("n")).join(
        near.groupBy("pivot").agg(F.count("*").alias("n_near")), "pivot"
    ).where("2 * n > n_near")
    centres = most.groupBy("pivot").agg(
        F.collect_list(F.when(F.col("more"), F.col("item"))).alias("more"),
        F.collect_list(F.when(~F.col("more"), F.col("item"))).alias("less"),
    )
    none = F.array().cast("array<long>")
    to_centre = to_pivot.join(centres, "pivot", "left").withColumns(
        {"more": F.coalesce("more", none), "less": F.coalesce("less", none)}
    ).select(
        "set_id", "pivot", (F.col("n_pivot") + F.size("more") - F.size("less")).alias("n_centre"),
        F.array_sort(F.concat(F.array_except("removed", "less"), F.array_except("more", "added"))).alias("removed"),
        F.array_sort(F.concat(F.array_except("added", "more"), F.array_except("less", "removed"))).alias("added"),
    )
    diffs = stored(to_centre.withColumns({"cost": cost, "room": (under - over) * F.col("n_centre")}), "differences")
    anchors = diffs.groupBy("pivot").agg(F.min(F.struct("cost", "set_id")).alias("anchor"))
    return diffs.join(anchors, "pivot").select(
        *diffs.columns, F.col("anchor.set_id").alias("anchor"), F.col("anchor.cost").alias("least"),
        (F.col("cost") + F.col("anchor.cost") > F.col("room")).alias("apart"),
    )


def _links_within_families(diffs: DataFrame, params: JaccardParams) -> DataFrame:
    """Links between sets of one family of which at least one is apart, from their differences alone."""
    over, under = params.over, params.under
    # Pairs without a set apart are connected by the anchor, so a family needs one of those.
    nearest = diffs.where("apart").groupBy("pivot").agg(F.min("cost").alias("nearest"))
    # All sets have their differences in one order, the added ones first, as few
    # sets share them. Removed ones must not meet added ones: their hashes are turned around.
    items = F.concat("added", F.transform("removed", lambda h: F.bitwise_not(h)))
    n = F.size("removed") + F.size("added")
    # Common differences needed with a partner that is apart, and with any
    # partner: that one holds them too, so it costs at least as much.
    with_apart = F.ceil((F.col("cost") + F.col("nearest") - F.col("room")) / (over + under))
    with_any = F.greatest(
        F.ceil((F.col("cost") - F.col("room")) / under),
        F.ceil((F.col("cost") + F.col("least") - F.col("room")) / (over + under)),
    )
    until = n - with_apart + 1
    length = F.greatest(F.when(F.col("apart"), n - with_any + 1).otherwise(until), F.lit(0)).cast("int")
    placed = diffs.join(nearest, "pivot").select(
        "pivot", "set_id", "apart", "cost", "room", n.alias("n"), F.size("added").alias("n_added"), until.alias("until"),
        F.posexplode(F.slice(items, 1, length)).alias("place", "item"),
    ).withColumn("indexed", F.col("place") < F.col("until"))
    x = placed.where("apart").select(
        "pivot", "item", "room", F.col("set_id").alias("x"), F.col("indexed").alias("x_indexed"),
        *[F.col(c).alias(f"{c}_x") for c in ("cost", "n", "n_added", "place")],
    )
    z = placed.where("indexed").select(
        "pivot", "item", F.col("set_id").alias("z"), F.col("apart").alias("z_apart"),
        *[F.col(c).alias(f"{c}_z") for c in ("cost", "n", "n_added", "place")],
    )
    # If this is the first difference that the two share, all others follow it in both, added with added.
    added = F.greatest(F.least(F.expr("n_added_x - place_x"), F.expr("n_added_z - place_z")), F.lit(0))
    removed = F.least(F.expr("n_x - greatest(place_x, n_added_x)"), F.expr("n_z - greatest(place_z, n_added_z)"))
    reachable = (over + under) * (added + removed) >= F.col("cost_x") + F.col("cost_z") - F.col("room")
    once = F.expr("x != z and (not z_apart or (x_indexed and x < z))")
    pairs = x.join(z, ["pivot", "item"]).where(once & reachable).select("pivot", "x", "z").distinct()
    left = diffs.select("pivot", F.col("set_id").alias("x"), F.col("removed").alias("rx"), F.col("added").alias("ax"), F.col("cost").alias("cx"), "room")
    right = diffs.select("pivot", F.col("set_id").alias("z"), F.col("removed").alias("rz"), F.col("added").alias("az"), F.col("cost").alias("cz"))
    common = F.size(F.array_intersect("rx", "rz")) + F.size(F.array_intersect("ax", "az"))
    enough = (over + under) * common >= F.col("cx") + F.col("cz") - F.col("room")
    return pairs.join(left, ["pivot", "x"]).join(right, ["pivot", "z"]).where(enough).select("x", "z")


def _candidates_across_families(postings: DataFrame, families: DataFrame, classes: DataFrame, params: JaccardParams) -> DataFrame:
    """Pairs ``(x, z)`` of different families that may link, from the index lists alone."""
    over, under = params.over, params.under

    def side(df, suffix, *shared):
        return df.select(*shared, *[F.col(c).alias(c + suffix) for c in df.columns if c not in shared])

    def reach(low1, high1, place1, low2, high2, place2):
        """Whether sizes fit and enough shingles follow the shared one in both sets."""
        left = F.least(F.col(high1) - F.col(place1), F.col(high2) - F.col(place2))
        return (
            (under * F.col(high1) >= over * F.col(low2))
            & (under * F.col(high2) >= over * F.col(low1))
            & ((over + under) * left >= over * (F.col(low1) + F.col(low2)))
        )

    sets_reach = reach("n_shingles1", "n_shingles1", "place1", "n_shingles2", "n_shingles2", "place2")
    entry = ["shingle", "set_id", "n_shingles", "place"]

    # Short lists: set by set.
    short = postings.where(F.col("n_sets") < params.long_list).select(*entry)
    pairs = side(short, "1", "shingle").join(side(short, "2", "shingle"), "shingle").where("set_id1 < set_id2")

    # Long lists: family by family, then set by set in the pairs of blocks that may hold a link.
    entries = stored(
        postings.where(F.col("n_sets") >= params.long_list)
        .join(families, "set_id", "left").select(*entry, F.coalesce("pivot", "set_id").alias("family")),
        "index",
    )
    blocks = entries.groupBy("shingle", "family").agg(
        F.min("n_shingles").alias("low"), F.max("n_shingles").alias("high"), F.min("place").alias("place")
    )
    met = (
        side(blocks, "1", "shingle").join(side(blocks, "2", "shingle"), "shingle")
        .where((F.col("family1") < F.col("family2")) & reach("low1", "high1", "place1", "low2", "high2", "place2"))
        .select("shingle", "family1", "family2")
    )
    across = met.join(side(entries, "1", "shingle"), ["shingle", "family1"]).join(
        side(entries, "2", "shingle"), ["shingle", "family2"]
    )
    ends = ["set_id1", "set_id2"]
    found = pairs.where(sets_reach).select(*ends).union(
        across.where(sets_reach).select(F.least(*ends).alias("set_id1"), F.greatest(*ends).alias("set_id2"))
    ).distinct()

    # Where a set's indexed shingles end first in the global order, all that it
    # shares with the other set is among them or in its own rest.
    found = stored(found, "met")
    met_sets = found.select(F.col("set_id1").alias("set_id")).union(found.select("set_id2")).distinct()
    heads = classes.select("set_id", "n_shingles", "head", "head_end").join(broadcast_if_small(met_sets), "set_id", "left_semi")
    both = found.join(side(heads, "1"), "set_id1").join(side(heads, "2"), "set_id2")
    rest = F.when(F.col("head_end1") < F.col("head_end2"), F.col("n_shingles1") - F.size("head1")).otherwise(
        F.col("n_shingles2") - F.size("head2")
    )
    most = F.size(F.array_intersect("head1", "head2")) + rest
    possible = (over + under) * most >= over * (F.col("n_shingles1") + F.col("n_shingles2"))
    return both.where(possible).select(F.col("set_id1").alias("x"), F.col("set_id2").alias("z"))


def _confirmed(pairs: DataFrame, sets: DataFrame, params: JaccardParams) -> DataFrame:
    """The pairs that reach the threshold on their full sets."""
    common = F.size(F.array_intersect("sx", "sz"))
    enough = (params.over + params.under) * common >= params.over * (F.size("sx") + F.size("sz"))
    return (
        pairs.join(sets.select(F.col("set_id").alias("x"), F.col("shingles").alias("sx")), "x")
        .join(sets.select(F.col("set_id").alias("z"), F.col("shingles").alias("sz")), "z")
        .where(enough)
        .select("x", "z")
    )


def jaccard_groups(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", params: JaccardParams = JaccardParams()
) -> DataFrame:
    """``(doc_id, n_shingles, component_id)``: one row per input row.

    ``component_id`` is the smallest id among the documents that can be reached
    by links, the document's own included. A document whose text is NULL or has
    no words has an empty set and links with nothing. Rows that repeat an id
    are separate documents with that id. A row without an id links with
    nothing and has no component.
    """
    frequent = frequent_shingles(docs, text, params)
    signatures = stored(set_signatures(docs, doc_id, text, frequent, params), "signatures")
    linkable = signatures.where("set_hash is not null")
    firsts = stored(
        linkable.groupBy("set_hash").agg(F.min(F.struct("doc_id", "row")).alias("first"))
        .select("set_hash", "first.doc_id", F.col("first.row").alias("set_id")),
        "classes",
    )
    classes = signatures.withColumnRenamed("row", "set_id").join(
        broadcast_if_small(firsts.select("set_id")), "set_id", "left_semi"
    )

    indexed = classes.select("set_id", F.col("n_shingles").cast("int"), F.posexplode("head").alias("place", "shingle"))
    shared = indexed.groupBy("shingle").agg(F.count("*").alias("n_sets")).where("n_sets > 1")
    postings = stored(indexed.join(shared, "shingle"), "postings")

    families = stored(_choose_pivots(postings, classes, params), "families")
    candidates = stored(_candidates_across_families(postings, families, classes, params), "candidates")
    compared = families.where("set_id != pivot")
    used = compared.select("set_id").union(compared.select("pivot")).union(candidates.select("x")).union(candidates.select("z"))
    sets = stored(_full_sets(docs, doc_id, text, firsts.join(used.distinct(), "set_id"), params.width), "sets")
    diffs = stored(_differences(compared, sets, params), "families-by-centre")

    links = (
        diffs.where("not apart").select(F.col("set_id").alias("x"), F.col("anchor").alias("z"))
        .union(_links_within_families(diffs, params))
        .union(_confirmed(candidates, sets, params))
    )
    roots = connected_components(links, "x", "z")

    named = firsts.join(roots, firsts.set_id == roots.node, "left").select(
        "set_hash", "doc_id", F.coalesce("root", "set_id").alias("root")
    )
    names = named.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    by_set = named.join(names, "root").select("set_hash", "component_id")
    return signatures.join(by_set, "set_hash", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least 80 % of their five-word shingles."""
    return jaccard_groups(read_corpus_table(spark, data_dir, "documents"))
