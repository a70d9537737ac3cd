"""Coverage over time: active customers per month, cohort retention, spells and gaps.

A subscription row covers the days from its start to its coverage end (its end
date when the coverage end is unknown). Nothing here groups all subscriptions of a
customer into one task: customers owning a large share of the subscriptions
would make such a task unbounded. Instead:

* monthly activity keeps one bit per month for each customer and subscription,
  so a task holds one short row per id instead of one per id and month;
* retention joins each row to its customer's first start (a grouped
  aggregate) and folds per customer with partial aggregation;
* spells are a sweep over +1/-1 coverage events in one global order
  (customer, day), computed with ``running_totals``, whose range partitioning
  splits even one customer's events across many tasks. Because a customer's
  events sum to zero, the global running sum is that customer's coverage.
* gaps look from each spell to the customer's next; spells are apart by at least
  a day, so even a customer with very many subscriptions has few.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnlens.functions import MONEY_TYPE, quarter_start, safe_ratio
from churnlens.operators.ordered import running_totals
from churnlens.sources.store import reliable_checkpoint

ACTIVITY_FIRST_MONTH = dt.date(2014, 1, 1)
ACTIVITY_LAST_MONTH = dt.date(2019, 6, 1)
RETENTION_MONTHS = (0, 3, 6, 12, 24)
MONTHS_PER_WORD = 62


def coverage_interval(facts: DataFrame, *keep: str) -> DataFrame:
    """Rows with ``cover_from`` and ``cover_to`` (inclusive) and the columns to keep; empty intervals dropped."""
    to = F.coalesce("coverage_end", "end_date")
    return (
        facts.select("subscription_id", "customer_id", F.col("start_date").alias("cover_from"), to.alias("cover_to"), *keep)
        .where(F.col("cover_from").isNotNull() & F.col("cover_to").isNotNull())
        .where(F.col("cover_from") <= F.col("cover_to"))
    )


def month_calendar(spark, first: dt.date = ACTIVITY_FIRST_MONTH, last: dt.date = ACTIVITY_LAST_MONTH) -> DataFrame:
    n = (last.year - first.year) * 12 + last.month - first.month + 1
    return spark.range(n).select(F.add_months(F.lit(first), F.col("id").cast("int")).alias("month"))


def _month_bits(lo: F.Column, hi: F.Column, word: int) -> F.Column:
    """A 64-bit number with one bit set for each month from ``lo`` to ``hi`` that belongs to this word."""
    start = F.greatest(lo - word * MONTHS_PER_WORD, F.lit(0))
    end = F.least(hi - word * MONTHS_PER_WORD, F.lit(MONTHS_PER_WORD - 1)) + 1
    bits = F.call_function("shiftleft", F.lit(1).cast("long"), end) - F.call_function("shiftleft", F.lit(1).cast("long"), start)
    return F.when(start < end, bits).otherwise(F.lit(0).cast("long"))


def monthly_active_subscribers(
    facts: DataFrame, first: dt.date = ACTIVITY_FIRST_MONTH, last: dt.date = ACTIVITY_LAST_MONTH
) -> DataFrame:
    """Distinct customers and subscriptions with any covered day, per calendar month."""
    rows = coverage_interval(facts)
    month_no = lambda day: (F.year(day) - first.year) * 12 + F.month(day) - first.month
    n_months = (last.year - first.year) * 12 + last.month - first.month + 1
    words = [f"_months_{i}" for i in range(-(-n_months // MONTHS_PER_WORD))]
    ids = F.array(*[F.struct(F.lit(c).alias("kind"), F.col(c).alias("id")) for c in ("customer_id", "subscription_id")])
    touched = rows.select(
        F.inline(ids), *[_month_bits(month_no("cover_from"), month_no("cover_to"), i).alias(w) for i, w in enumerate(words)]
    )
    per_id = touched.where(F.col("id").isNotNull()).groupBy("kind", "id").agg(*[F.bit_or(w).alias(w) for w in words])
    is_active = [F.getbit(F.col(words[m // MONTHS_PER_WORD]), F.lit(m % MONTHS_PER_WORD)) == 1 for m in range(n_months)]
    # Two rows, one per kind of id, with a count for each month.
    per_kind = per_id.groupBy("kind").agg(*[F.count_if(on).alias(f"_{m}") for m, on in enumerate(is_active)])
    months = [F.struct(F.add_months(F.lit(first), m).alias("month"), F.col(f"_{m}").alias("n")) for m in range(n_months)]
    counts = per_kind.select("kind", F.inline(F.array(*months))).groupBy("month").agg(
        *[F.sum(F.when(F.col("kind") == f"{one}_id", F.col("n"))).alias(f"active_{one}s") for one in ("customer", "subscription")]
    )
    # The calendar has one row per reported month: a fixed, small table.
    calendar = month_calendar(facts.sparkSession, first, last)
    zero = F.lit(0).cast(T.LongType())
    return F.broadcast(calendar).join(counts, "month", "left").select(
        "month",
        F.coalesce("active_customers", zero).alias("active_customers"),
        F.coalesce("active_subscriptions", zero).alias("active_subscriptions"),
    )


def cohort_retention_curve(facts: DataFrame, months_after=RETENTION_MONTHS) -> DataFrame:
    """Share of each quarterly start cohort still covered k months after first start."""
    customers = facts.where(F.col("customer_id").isNotNull())
    first = customers.groupBy("customer_id").agg(F.min("start_date").alias("first_start"))
    rows = coverage_interval(customers).select("customer_id", "cover_from", "cover_to")
    covered = rows.join(first, "customer_id").select(
        "customer_id",
        *[
            (
                (F.col("cover_from") <= F.add_months("first_start", k))
                & (F.add_months("first_start", k) <= F.col("cover_to"))
            ).cast(T.IntegerType()).alias(f"k{k}")
            for k in months_after
        ],
    )
    retained = covered.groupBy("customer_id").agg(*[F.max(f"k{k}").alias(f"k{k}") for k in months_after])
    per_customer = first.join(retained, "customer_id", "left").select(
        quarter_start("first_start").alias("cohort_quarter"),
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(k).cast(T.IntegerType()).alias("months_after"),
                             F.coalesce(F.col(f"k{k}"), F.lit(0)).alias("retained"))
                    for k in months_after
                ]
            )
        ),
    )
    return (
        per_customer.where(F.col("cohort_quarter").isNotNull())
        .groupBy("cohort_quarter", "months_after")
        .agg(F.count(F.lit(1)).alias("n_cohort"), F.sum("retained").cast(T.LongType()).alias("n_retained"))
        .withColumn("retention", safe_ratio("n_retained", "n_cohort"))
    )


def subscription_spells(facts: DataFrame) -> DataFrame:
    """Continuous spells of coverage per customer, merging overlapping or touching rows.

    Each row becomes a +1 event on its first day and a -1 event on the day
    after its last; at one day the +1 events sort first, so a row starting the
    day after another ends continues the spell. A spell starts at a +1 event
    seen at coverage 0 and ends at a -1 event that brings coverage back to 0.
    """
    rows = coverage_interval(facts.where(F.col("customer_id").isNotNull()))
    # The whole event, so that both sweeps below take tied events in the same order.
    rows = rows.withColumn("event", F.struct("cover_from", "cover_to"))
    events = rows.select(
        "customer_id",
        "subscription_id",
        "event",
        F.inline(
            F.array(
                F.struct(F.col("cover_from").alias("day"), F.lit(0).alias("kind"), F.lit(1).alias("delta")),
                F.struct(F.date_add("cover_to", 1).alias("day"), F.lit(1).alias("kind"), F.lit(-1).alias("delta")),
            )
        ),
    )
    order = ["customer_id", "day", "kind", "subscription_id", "event"]
    swept = running_totals(events, order, ["delta"]).drop("_position")
    flagged = swept.withColumn(
        "is_start", ((F.col("kind") == 0) & (F.col("prev_cum_delta") == 0)).cast(T.LongType())
    ).withColumn("is_end", (F.col("kind") == 1) & (F.col("cum_delta") == 0))
    numbered = running_totals(flagged, order, ["is_start"]).withColumnRenamed("cum_is_start", "spell_no")
    spells = numbered.groupBy("spell_no").agg(
        F.min("customer_id").alias("customer_id"),
        F.min(F.when(F.col("kind") == 0, F.col("day"))).alias("spell_start"),
        F.max(F.when(F.col("is_end"), F.col("day"))).alias("_after_end"),
        F.countDistinct(F.when(F.col("kind") == 0, F.col("subscription_id"))).alias("n_subscriptions"),
    )
    spell_end = F.date_sub("_after_end", 1)
    return spells.select(
        "customer_id",
        "spell_start",
        spell_end.alias("spell_end"),
        "n_subscriptions",
        (F.datediff(spell_end, "spell_start") + 1).cast(T.IntegerType()).alias("spell_days"),
    )


def coverage_gap_stats(spells: DataFrame) -> DataFrame:
    """Per customer: spells, breaks between them, the longest break and the covered days.

    A customer's spells never touch, so the days of the calendar bound how many
    one window holds.
    """
    following = F.lead("spell_start").over(Window.partitionBy("customer_id").orderBy("spell_start"))
    paired = spells.withColumn("_next_start", following)
    gap = F.datediff("_next_start", "spell_end") - 1
    return paired.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("n_spells"),
        (F.count(F.lit(1)) - 1).alias("n_gaps"),
        F.max(gap).cast(T.IntegerType()).alias("longest_gap_days"),
        F.sum("spell_days").cast(T.LongType()).alias("covered_days"),
    )


DAYS_PER_MONTH = 30.4375


def customer_lifetime_value(facts: DataFrame) -> DataFrame:
    """Revenue per customer, and per customer and covered month, by month of first coverage.

    Days that several subscriptions cover count once.
    """
    known = facts.where(F.col("customer_id").isNotNull())
    revenue = coverage_interval(known, "total_price").groupBy("customer_id").agg(F.sum("total_price").alias("revenue"))
    covered = subscription_spells(known).groupBy("customer_id").agg(
        F.min("spell_start").alias("first_day"), F.sum("spell_days").alias("days")
    )
    cohorts = covered.join(revenue, "customer_id").groupBy(F.trunc("first_day", "month").alias("cohort_month")).agg(
        F.count(F.lit(1)).alias("n_customers"),
        F.sum("revenue").cast(MONEY_TYPE).alias("revenue"),
        (F.sum("days") / DAYS_PER_MONTH).alias("covered_months"),
    )
    amount = F.col("revenue").cast("double")
    return cohorts.withColumns(
        {
            "revenue_per_customer": amount / F.col("n_customers"),
            "revenue_per_customer_month": amount / F.col("covered_months"),
        }
    )


RENEWAL_GAP_DAYS = 31


def merge_chains_sharing_ids(labelled: DataFrame) -> DataFrame:
    """Give every row the smallest chain label reachable through shared subscription ids.

    Rows of one subscription id are one node, so chains sharing an id are one
    chain. Each round moves every chain to the smallest label among the chains
    its ids touch, and on to where that chain itself moves, until no row
    changes. That second step makes the rounds grow with the logarithm of the
    longest row of linked chains. Each round is checkpointed so the plan does
    not grow with the rounds. Most ids have one row, so this usually ends after
    the first round.
    """
    while True:
        per_id = labelled.groupBy("subscription_id").agg(F.min("chain").alias("_id_chain"))
        per_chain = labelled.join(per_id, "subscription_id").groupBy("chain").agg(
            F.min("_id_chain").alias("_merged")
        )
        onward = per_chain.select(F.col("chain").alias("_merged"), F.col("_merged").alias("_onward"))
        per_chain = per_chain.join(onward, "_merged").select("chain", F.col("_onward").alias("_merged"))
        moved = reliable_checkpoint(labelled.join(per_chain, "chain"))
        changed = moved.where(F.col("_merged") != F.col("chain")).limit(1).count()
        labelled = moved.drop("chain").withColumnRenamed("_merged", "chain")
        if changed == 0:
            return labelled


def renewal_chains(facts: DataFrame, gap_days: int = RENEWAL_GAP_DAYS) -> DataFrame:
    """Link each customer's subscriptions into renewal chains.

    B follows A when B starts after A starts and at most ``gap_days`` after A's
    end (coverage end, else end date); chains are the connected groups. In
    start order this has a simple shape, found with one sweep over start days:

    * a start day that no earlier subscription reaches opens a new run;
    * inside a run everything is one chain, except subscriptions on the run's
      first day that do not reach its second start day (subscriptions starting
      on the same day never follow each other), which stay alone.

    The sweep counts, per customer and day, how many earlier start days still
    reach it (+1 on a start day, -1 the day after its furthest reach; neither for
    a row that ends too long before it starts to reach any day), using the
    distributed running totals; a subscription id with several rows joins the
    chains of all its rows.
    """
    rows = facts.where(F.col("customer_id").isNotNull() & F.col("start_date").isNotNull()).select(
        "subscription_id",
        "customer_id",
        "start_date",
        F.date_add(F.coalesce("coverage_end", "end_date"), gap_days).alias("reach"),
    )
    days = rows.groupBy("customer_id", "start_date").agg(F.max("reach").alias("reach"))
    events = days.select(
        "customer_id",
        F.inline(
            F.array(
                F.struct(F.col("start_date").alias("day"), F.lit(1).alias("kind"), F.lit(0).alias("delta"),
                         F.col("start_date").alias("start_date")),
                F.struct(F.col("start_date").alias("day"), F.lit(2).alias("kind"), F.lit(1).alias("delta"),
                         F.col("start_date").alias("start_date")),
                F.struct(F.date_add("reach", 1).alias("day"), F.lit(0).alias("kind"), F.lit(-1).alias("delta"),
                         F.col("start_date").alias("start_date")),
            )
        ),
    ).where((F.col("kind") == 1) | (F.col("reach") >= F.col("start_date")))
    order = ["customer_id", "day", "kind", "start_date"]
    swept = running_totals(events, order, ["delta"]).drop("_position")
    starts = swept.withColumn(
        "opens_run", ((F.col("kind") == 1) & (F.col("prev_cum_delta") == 0)).cast(T.LongType())
    )
    numbered = running_totals(starts, order, ["opens_run"]).where(F.col("kind") == 1).select(
        "customer_id", "start_date", F.col("cum_opens_run").alias("run_no")
    )
    first_day = numbered.groupBy("run_no").agg(F.min("start_date").alias("run_first"))
    second_day = (
        numbered.join(first_day, "run_no")
        .groupBy("run_no", "run_first")
        .agg(F.min(F.when(F.col("start_date") > F.col("run_first"), F.col("start_date"))).alias("run_second"))
    )
    placed = rows.join(numbered, ["customer_id", "start_date"]).join(second_day, "run_no")
    alone = (F.col("start_date") == F.col("run_first")) & (
        F.col("run_second").isNull() | (F.col("reach") < F.col("run_second"))
    )
    labelled = placed.select(
        "subscription_id",
        "customer_id",
        "start_date",
        F.when(alone, F.concat(F.lit("s"), F.col("subscription_id").cast("string")))
        .otherwise(F.concat(F.lit("r"), F.col("run_no").cast("string")))
        .alias("chain"),
    )
    labelled = merge_chains_sharing_ids(labelled)
    chains = labelled.groupBy("chain").agg(
        F.min("subscription_id").alias("chain_id"),
        F.countDistinct("subscription_id").alias("chain_length"),
        F.min("start_date").alias("chain_start"),
    )
    return (
        labelled.groupBy("subscription_id")
        .agg(F.min("customer_id").alias("customer_id"), F.min("chain").alias("chain"))
        .join(chains, "chain")
        .select("subscription_id", "customer_id", "chain_id", "chain_length", "chain_start")
    )
