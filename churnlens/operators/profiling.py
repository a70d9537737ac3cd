"""Column profiling of any DataFrame, one aggregation pass per call.

Each profile computes every statistic of every column in a single ``agg``
(partial aggregation on the map side, one small shuffle) and then reshapes
the one-row result into one row per column with ``inline``, so the cost does
not grow with the number of columns profiled.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnlens.operators.ordered import running_totals

QUARTILES = (0.25, 0.5, 0.75)
INTEGRAL_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)


def integer_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, INTEGRAL_TYPES)]


def _per_column(stats: DataFrame, columns: Sequence[str], measures: Sequence[str], keep=()) -> DataFrame:
    """Reshape ``<measure>__<column>`` fields of a one-row frame into one row per column."""
    rows = F.array(
        *[
            F.struct(F.lit(c).alias("column_name"), *[F.col(f"{m}__{c}").alias(m) for m in measures])
            for c in columns
        ]
    )
    return stats.select(*keep, F.inline(rows))


def null_counts(df: DataFrame) -> DataFrame:
    """``column_name, n_null, n_rows`` for every column; empty or ``NA`` text is a value."""
    stats = df.agg(
        F.count(F.lit(1)).alias("n_rows"),
        *[F.count_if(F.col(c).isNull()).alias(f"n_null__{c}") for c in df.columns],
    )
    return _per_column(stats, df.columns, ["n_null"], keep=["n_rows"]).select("column_name", "n_null", "n_rows")


def describe_columns(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Count, mean, sample standard deviation, min and max per column, as doubles.

    The standard deviation is NULL below two values; all are NULL without values.
    """
    columns = list(columns if columns is not None else integer_columns(df))
    aggs = []
    for c in columns:
        x = F.col(c).cast(T.DoubleType())
        aggs += [
            F.count(x).alias(f"n__{c}"),
            F.avg(x).alias(f"mean__{c}"),
            F.stddev_samp(x).alias(f"stddev__{c}"),
            F.min(x).alias(f"min_value__{c}"),
            F.max(x).alias(f"max_value__{c}"),
        ]
    return _per_column(df.agg(*aggs), columns, ["n", "mean", "stddev", "min_value", "max_value"])


def _exact_quartiles(df: DataFrame, values: Mapping[str, Column]) -> DataFrame:
    """Quartiles from the running counts of distinct values, spread over all tasks.

    Rows are counted per column and value first; the order statistics are then
    found by their positions, so no task holds the values of a whole column.
    """
    pairs = F.array(
        *[F.struct(F.lit(name).alias("column_name"), x.cast(T.DoubleType()).alias("value")) for name, x in values.items()]
    )
    counts = (
        df.select(F.inline(pairs)).where(F.col("value").isNotNull())
        .groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("rows"))
    )
    placed = running_totals(counts, ["value"], ["rows"], partition_by=["column_name"], few_groups=True)
    position = F.col("q") * (F.col("n") - 1)
    wanted = (
        placed.groupBy("column_name").agg(F.sum("rows").alias("n"))
        .withColumn("q", F.explode(F.array(*map(F.lit, QUARTILES))))
        .withColumns({"low": F.floor(position), "high": F.ceil(position), "beyond": position - F.floor(position)})
    )

    def value_at(place: str) -> Column:
        return F.max(F.when((F.col("prev_cum_rows") <= F.col(place)) & (F.col(place) < F.col("cum_rows")), F.col("value")))

    # Three rows per profiled column.
    near = placed.join(F.broadcast(wanted), "column_name").where("prev_cum_rows <= high and low < cum_rows")
    found = near.groupBy("column_name", "n", "q", "beyond").agg(value_at("low").alias("at_low"), value_at("high").alias("at_high"))
    between = (1 - F.col("beyond")) * F.col("at_low") + F.col("beyond") * F.col("at_high")
    by_column = found.groupBy("column_name").agg(
        F.max("n").alias("n"), *[F.max(F.when(F.col("q") == q, between)).alias(f"p{100 * q:.0f}") for q in QUARTILES]
    )
    names = df.sparkSession.createDataFrame([(name,) for name in values], "column_name string")
    return names.join(by_column, "column_name", "left").withColumn("n", F.coalesce("n", F.lit(0).cast(T.LongType())))


def quartiles(df: DataFrame, values: Mapping[str, Column], exact: bool = True, accuracy: int = 10000) -> DataFrame:
    """``column_name, n, p25, p50, p75`` of named value expressions.

    Exact quartiles interpolate linearly between order statistics.
    ``exact=False`` uses ``percentile_approx`` (rank error at most 1/accuracy of n).
    """
    if exact:
        return _exact_quartiles(df, values)
    aggs = []
    for name, x in values.items():
        x = x.cast(T.DoubleType())
        q = F.percentile_approx(x, list(QUARTILES), accuracy)
        aggs += [F.count(x).alias(f"n__{name}"), q.alias(f"q__{name}")]
    long = _per_column(df.agg(*aggs), list(values), ["n", "q"])
    return long.select(
        "column_name", "n", F.col("q")[0].alias("p25"), F.col("q")[1].alias("p50"), F.col("q")[2].alias("p75")
    )


def distinct_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Exact distinct non-NULL values per column."""
    stats = df.agg(*[F.countDistinct(c).alias(f"n_distinct__{c}") for c in columns])
    return _per_column(stats, columns, ["n_distinct"])


def distinct_keys_with_null(key: str) -> Column:
    """Aggregate: distinct values of ``key`` with NULL counted as one value."""
    has_null = F.max(F.col(key).isNull().cast(T.IntegerType())).cast(T.LongType())
    return F.coalesce(F.countDistinct(key) + has_null, F.lit(0).cast(T.LongType()))
