"""Running totals in a global order, without funnelling rows into one task.

A window with an ORDER BY but no PARTITION BY puts every row in one task. The
operators here compute the same running totals across the whole cluster:

1. range-partition the rows on the full ordering (Spark samples the key
   distribution, so even a value shared by a third of the rows is spread over
   many tasks when the ordering ends in a unique tie-break);
2. sort inside each partition and take local running sums in one Arrow-batched
   pass per partition (``mapInArrow``);
3. checkpoint that result to the shared folder, which pins the partition
   numbers and cuts the lineage;
4. sum each partition (a table with one row per partition), turn those sums
   into offsets, and add each partition's offset back with a broadcast join.

``global_rank``, exact ROC and precision-recall areas, risk deciles and
coverage spells are all built on ``running_totals``.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnlens.sources.store import reliable_checkpoint

_PART = "_part"
_ROW = "_row_in_order"
_INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)


def _sort_column(spec) -> Column:
    if isinstance(spec, Column):
        return spec
    if isinstance(spec, tuple):
        name, direction = spec
        c = F.col(name)
        return c.desc_nulls_last() if direction == "desc" else c.asc_nulls_first()
    return F.col(spec).asc_nulls_first()


def _local_running_sums(values: Sequence[str], names: Sequence[str], integral: Sequence[bool]):
    """Per-partition running sums, carried across the Arrow batches of a partition.

    The rows' own columns pass through as they are, so 64-bit ids beside NULLs stay exact.
    """

    def run(batches):
        part = TaskContext.get().partitionId()
        kinds = [pa.int64() if whole else pa.float64() for whole in integral]
        carry = [pa.scalar(0, kind) for kind in kinds]
        for batch in batches:
            sums = []
            for i, (v, kind) in enumerate(zip(values, kinds)):
                own = pc.fill_null(batch.column(batch.schema.get_field_index(v)).cast(kind), pa.scalar(0, kind))
                sums.append(pc.cumulative_sum(own, start=carry[i]))
                if len(own):
                    carry[i] = sums[i][-1]
            place = pa.array(np.full(batch.num_rows, part, np.int32))
            yield pa.RecordBatch.from_arrays([*batch.columns, place, *sums], names)

    return run


def running_totals(
    df: DataFrame,
    order_by: Sequence,
    values: Sequence[str],
    partition_by: Sequence[str] = (),
    num_partitions: int | None = None,
    few_groups: bool = False,
) -> DataFrame:
    """Add ``cum_<v>`` (inclusive) and ``prev_cum_<v>`` (exclusive) running sums.

    ``order_by`` items are column names (ascending), ``(name, "desc")`` pairs or
    Columns. The ordering should be total (end in a unique key) when ties would
    change the result. With ``partition_by`` the sums restart for every value of
    those columns, which must not be NULL. ``few_groups`` says that they have
    few values by nature, such as names of models or columns; these are then
    broadcast, and no value gathers its rows in one task. NULL values count as 0.
    """
    values = list(values)
    order_cols = [F.col(c).asc_nulls_first() for c in partition_by] + [
        _sort_column(s) for s in order_by
    ]

    counted = df.withColumn(_ROW, F.lit(1).cast(T.LongType()))
    values_all = values + [_ROW]
    out_fields = list(counted.schema.fields) + [T.StructField(_PART, T.IntegerType(), False)]
    for v in values_all:
        dtype = counted.schema[v].dataType
        cum_type = T.LongType() if isinstance(dtype, _INTEGRAL) else T.DoubleType()
        out_fields.append(T.StructField(f"_lcum_{v}", cum_type))

    # Without an explicit count, adaptive execution merges neighbouring range
    # partitions of a small input (order is kept), so a few thousand rows do not
    # turn into thousands of near-empty tasks on a large cluster.
    ranged = (
        counted.repartitionByRange(num_partitions, *order_cols)
        if num_partitions
        else counted.repartitionByRange(*order_cols)
    )
    local = (
        ranged.sortWithinPartitions(*order_cols)
        .mapInArrow(
            _local_running_sums(
                values_all,
                [f.name for f in out_fields],
                [isinstance(counted.schema[v].dataType, _INTEGRAL) for v in values_all],
            ),
            T.StructType(out_fields),
        )
    )
    local = reliable_checkpoint(local)

    # One row per physical partition: its totals become the next partitions' offsets.
    totals = local.groupBy(_PART).agg(
        *[F.sum(F.coalesce(F.col(v), F.lit(0))).alias(f"_tot_{v}") for v in values_all]
    )
    before = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        _PART, *[F.coalesce(F.sum(f"_tot_{v}").over(before), F.lit(0)).alias(f"_off_{v}") for v in values_all]
    )
    out = local.join(F.broadcast(offsets), _PART, "left")
    for v in values_all:
        cum = (F.col(f"_off_{v}") + F.col(f"_lcum_{v}")).alias(f"cum_{v}")
        out = out.withColumn(f"cum_{v}", cum)
        out = out.withColumn(f"prev_cum_{v}", F.col(f"cum_{v}") - F.coalesce(F.col(v), F.lit(0)))

    if partition_by:
        # Restart at each segment: subtract the running sums before its first row.
        starts = out.groupBy(*partition_by).agg(
            *[F.min_by(f"prev_cum_{v}", f"cum_{_ROW}").alias(f"_seg_{v}") for v in values_all]
        )
        out = out.join(F.broadcast(starts) if few_groups else starts, list(partition_by), "left")
        for v in values_all:
            out = out.withColumn(f"cum_{v}", F.col(f"cum_{v}") - F.col(f"_seg_{v}"))
            out = out.withColumn(f"prev_cum_{v}", F.col(f"prev_cum_{v}") - F.col(f"_seg_{v}"))

    keep = [c for c in df.columns] + [f"cum_{v}" for v in values] + [f"prev_cum_{v}" for v in values]
    return out.select(*keep, F.col(f"cum_{_ROW}").alias("_position"))


def global_rank(
    df: DataFrame,
    order_by: Sequence,
    name: str = "rank",
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Number rows 1, 2, ... in the given (total) order, across the whole cluster."""
    ranked = running_totals(df, order_by, [], partition_by=partition_by)
    return ranked.withColumnRenamed("_position", name).withColumn(name, F.col(name).cast(T.LongType()))


def top_n(df: DataFrame, n: int, order_by: Sequence, position: str = "position") -> DataFrame:
    """The first ``n`` rows in a total order, numbered from 1.

    ``n`` is a fixed report size: Spark keeps the top ``n`` of each partition
    and merges only those, so at most ``n`` rows per task reach the final step.
    """
    order_cols = [_sort_column(s) for s in order_by]
    head = df.orderBy(*order_cols).limit(n)
    return head.withColumn(position, F.row_number().over(Window.orderBy(*order_cols)).cast(T.IntegerType()))
