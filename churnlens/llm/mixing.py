"""Mix sources to target weights with Sainte-Lague apportionment of equal-sized token blocks.

Each source gets a target number of words: its weight's share of the mix, but
never more than a fixed number of passes over its documents; what is over goes
to the others by weight. A source at that limit gives exactly its whole passes.
The rest of the mix is counted in blocks of equal size. Blocks go to the other
sources by highest quotients ``target / (2 * blocks + 1)``, then in the
same way to the shards of each source, which gives every shard an integer
quota. Inside a shard the documents lie on one line of words, cut into blocks;
every block is taken as often as the quota allows evenly, and a seeded choice
of blocks once more.

Large sources have many shards, so no task ever holds more than a shard. All
steps are DataFrame operations.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnlens.llm.storage import broadcast_if_small, read_corpus_table, stored

WORD = r"[^\x20\x09-\x0D]+"


@dataclass(frozen=True)
class MixParams:
    """``weights`` repeat over the sources in order; the mix holds ``share`` of all words."""

    weights: tuple[int, ...] = (5, 2, 1)
    share: float = 1.5
    most_passes: int = 2
    block_words: int = 128
    shard_words: int = 4_000_000
    seed: int = 17


def source_targets(sizes: DataFrame, params: MixParams) -> DataFrame:
    """``(source, source_size, target)``: capped shares of the mix; one row per source.

    The windows here run over the sources, not over documents.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weights = F.array(*[F.lit(float(w)) for w in params.weights])
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size")).withColumn(
        "weight", F.element_at(weights, (F.row_number().over(by_name) - 1) % len(params.weights) + 1)
    )
    cap = params.most_passes * F.col("source_size")
    everything = Window.partitionBy()
    by_fill = Window.orderBy(cap / F.col("weight"), F.col("source").asc_nulls_last())
    before = by_fill.rowsBetween(Window.unboundedPreceding, -1)
    onward = by_fill.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    # Sources fill up in the order of cap / weight. The level is what a unit of
    # weight gets once all sources that fill up earlier hold their caps.
    level = (params.share * F.sum("source_size").over(everything) - F.coalesce(F.sum(cap).over(before), F.lit(0))) / F.sum(
        "weight"
    ).over(onward)
    levels = sources.withColumns({"cap": cap, "level": level, "fill": F.row_number().over(by_fill)})
    fits = F.col("level") * F.col("weight") <= F.col("cap")
    reached = F.min(F.when(fits, F.struct("fill", "level"))).over(everything)["level"]
    target = F.least(F.col("cap").cast("double"), F.coalesce(reached * F.col("weight"), F.col("cap").cast("double")))
    return levels.select("source", "source_size", target.alias("target"))


def apportion(parties: DataFrame, groups: Sequence[str], votes: str, seats: str, name: str) -> DataFrame:
    """Add ``name``: each party's seats of its group's ``seats``, by Sainte-Lague's highest quotients.

    Most seats are certain from the bounds of the final divisor; quotients are
    listed only for the rest, about two for each party.
    """
    group = Window.partitionBy(*groups)
    n, total = F.count("*").over(group), F.sum(votes).over(group)
    sure = F.floor(F.try_divide(F.col(votes) * (F.col(seats) - n / 2), total) + 0.5)
    most = F.floor(F.try_divide(F.col(votes) * (F.col(seats) + n / 2), total) + 0.5) + 1
    bounds = parties.withColumns(
        {"_sure": F.coalesce(F.greatest(sure, F.lit(0)), F.lit(0)).cast("long"), "_most": F.coalesce(most, F.lit(0)).cast("long")}
    ).withColumn("_left", F.col(seats) - F.sum("_sure").over(group))
    keys = [c for c in parties.columns if c not in (votes, seats)]
    offers = bounds.select(
        "*", F.explode(F.when(F.col("_most") >= F.col("_sure"), F.sequence("_sure", "_most")).otherwise(F.array("_sure"))).alias("_seat")
    ).withColumn("_quotient", F.col(votes) / (2 * F.col("_seat") + 1))
    order = Window.partitionBy(*groups).orderBy(F.desc("_quotient"), *[F.col(k).asc_nulls_last() for k in keys], "_seat")
    won = (F.row_number().over(order) <= F.col("_left")) & (F.col("_quotient") > 0)
    return (
        offers.withColumn("_won", won.cast("long"))
        .groupBy(*parties.columns)
        .agg((F.first("_sure") + F.sum("_won")).alias(name))
    )


def _taken_words(start: Column, size: Column, blocks: Column, quota: Column, params: MixParams) -> Column:
    """Words of the interval ``[start, start + size)`` that its shard's quota of blocks takes."""
    width = F.lit(params.block_words)
    every = F.floor(quota / blocks)
    extra = quota - every * blocks

    # Fixed steps around the ring of blocks spread the extra blocks over the
    # shard; a step that shares no factor with their number meets each one once.
    def chosen(block):
        return ((block * F.col("_step") + F.lit(params.seed)) % blocks) < extra

    def words(block):
        return F.least(start + size, (block + 1) * width) - F.greatest(start, block * width)

    touched = F.sequence(F.floor(start / width), F.floor((start + size - 1) / width))
    more = F.aggregate(touched, F.lit(0).cast("long"), lambda total, b: total + F.when(chosen(b), words(b)).otherwise(0).cast("long"))
    return F.when(size > 0, every * size + more).otherwise(0).cast("long")


def _coprime_step(blocks: Column, seed: int) -> Column:
    """The first of a few primes that does not divide ``blocks``, reduced to its range."""
    primes = [1_000_003, 998_244_353, 1_000_000_007, 1_000_000_009, 2_147_483_647]
    primes = primes[seed % len(primes):] + primes[: seed % len(primes)]
    return F.coalesce(*[F.when(blocks % p != 0, F.lit(p) % blocks) for p in primes], F.lit(1))


def mix_documents(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", source: str = "source", params: MixParams = MixParams()
) -> DataFrame:
    """``(doc_id, source, size, source_size, target, taken)``: one row per input row.

    ``taken`` is the number of a document's words in the mix, repeats counted;
    it never exceeds ``most_passes`` times its ``size``. A NULL or empty text
    has size 0 and is never taken; NULL is a source of its own, ordered last.
    The choice depends only on ids, sizes and the seed.
    """
    size = F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")
    sizes = stored(
        docs.select(F.col(doc_id).alias("doc_id"), F.col(source).alias("source"), size.alias("size")), "sizes"
    )
    targets = stored(source_targets(sizes, params), "targets")
    # Sources at their limit are taken whole; blocks, of which the last is shorter, would miss it.
    open_target = F.when(F.col("target") < params.most_passes * F.col("source_size"), F.col("target")).otherwise(0.0)
    seats = F.round(F.sum("share").over(Window.partitionBy()) / params.block_words).cast("long")
    quotas = apportion(targets.withColumn("share", open_target).withColumn("seats", seats), [], "share", "seats", "quota")

    same_source = F.col("source").eqNullSafe(F.col("of"))
    by_source = targets.join(quotas.select(F.col("source").alias("of"), "quota"), same_source).select(
        F.col("source").alias("of"), "source_size", "target", "quota", (open_target == 0).alias("whole")
    )
    # Sources are few and every document needs its own: sent to all tasks where small.
    known = sizes.join(by_source, same_source).drop("of")
    columns = ["doc_id", "source", "size", "source_size", "target"]
    settled = known.where("whole or size = 0").select(*columns, (params.most_passes * F.col("size")).alias("taken"))
    placed = known.where("not whole and size > 0").drop("whole")
    place = F.xxhash64("doc_id", F.lit(params.seed))
    shards = F.ceil(F.greatest(F.col("source_size"), F.lit(1)) / params.shard_words)
    placed = placed.withColumn("place", place).withColumn("shard", F.pmod("place", shards))
    in_shard = placed.groupBy("source", "shard").agg(
        F.sum("size").cast("double").alias("shard_size"), F.first("quota").alias("seats")
    )
    shard_quotas = apportion(in_shard, ["source"], "shard_size", "seats", "quota").select(
        F.col("source").alias("of"), F.col("shard").alias("of_shard"), "shard_size", "quota"
    )
    line = Window.partitionBy("source", "shard").orderBy("place", "doc_id", "size")
    start = F.coalesce(F.sum("size").over(line.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    joined = placed.drop("quota").withColumn("start", start).join(
        shard_quotas, F.col("source").eqNullSafe(F.col("of")) & (F.col("shard") == F.col("of_shard"))
    )
    blocks = F.greatest(F.ceil(F.col("shard_size") / params.block_words), F.lit(1))
    joined = joined.withColumn("blocks", blocks).withColumns(
        {"quota": F.least("quota", params.most_passes * F.col("blocks")), "_step": _coprime_step(F.col("blocks"), params.seed)}
    )
    taken = _taken_words(F.col("start"), F.col("size"), F.col("blocks"), F.col("quota"), params)
    return joined.select(*columns, taken.alias("taken")).union(settled)


def repeated_documents(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", source: str = "source", params: MixParams = MixParams()
) -> DataFrame:
    """The documents of the mix, each as many times as the words taken from it fill it, rounded.

    Rounding follows the id, so that over a source the words still come near
    its target. Documents of which nothing is taken are left out. Rows that share
    an id, or have none, are taken equally often.
    """
    mix = mix_documents(docs, doc_id, text, source, params)
    chance = F.pmod(F.xxhash64("doc_id", F.lit(params.seed + 1)), F.lit(1000)) / 1000
    times = mix.where("size > 0").groupBy(F.col("doc_id").alias("_of")).agg(
        F.floor(F.sum("taken") / F.sum("size") + F.first(chance)).cast("int").alias("_times")
    )
    times = stored(times.where("_times > 0"), "times")
    chosen = docs.join(broadcast_if_small(times), F.col(doc_id).eqNullSafe(F.col("_of")))
    copies = F.explode(F.sequence(F.lit(1), F.col("_times")))
    return chosen.select(*docs.columns, copies.alias("_copy")).drop("_copy")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that each document gives to a mix of 150 % of the corpus with weights 5, 2 and 1."""
    mix = mix_documents(read_corpus_table(spark, data_dir, "documents"))
    return mix.select("doc_id", "size", "source_size", "target", "taken", "source")
