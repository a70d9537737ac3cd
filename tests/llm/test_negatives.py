"""Hard negatives against a full sort of all pairs."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from churnlens.llm import negatives


def by_full_sort(rows, params):
    found = []
    usable = [(i, v, l) for i, v, l in rows if l is not None and v is not None and None not in v]
    for anchor, vector, label in usable:
        if anchor % 5:
            continue
        scored = sorted((-sum(a * b for a, b in zip(vector, v)), i, l) for i, v, l in usable)
        for top, positive, _ in [s for s in scored if s[2] == label and s[1] != anchor][: params.positives]:
            fitting = [s for s in scored if s[2] != label and params.low * -top <= 100 * -s[0] <= params.high * -top]
            found += [(anchor, positive, k + 1, i, -top, -s) for k, (s, i, _) in enumerate(fitting[: params.negatives])]
    return sorted(found)


@pytest.mark.parametrize("spread", [3, 40, 2**28])
def test_equals_full_sort(spark, spread):
    draw = np.random.default_rng(spread)
    rows = [(i, draw.integers(-spread, 2 * spread, 4).tolist(), int(draw.integers(3))) for i in range(160)]
    rows += [(160 + i, [spread, 0, 1, 0], i % 3) for i in range(40)]  # ties
    rows += [(300, None, 1), (305, [1, None, 2, 3], 1), (310, [1, 1, 1, 1], None), (315, [spread, 1], 2), (320, [0, 0, 0, 0], 0), (325, [1], 77)]
    table = spark.createDataFrame(rows, "vec_id long, vector array<long>, label int").selectExpr("*", "1 as score", "2 as shard")
    params = negatives.MiningParams(shard_rows=50, anchor_rows=15)
    found = negatives.hard_negatives(table, F.col("vec_id") % 5 == 0, params=params).collect()
    expected = by_full_sort(rows, params)
    assert expected and sorted(map(tuple, found)) == expected


def test_empty_table_and_no_anchor(spark):
    table = spark.createDataFrame([(1, [1, 2], 1), (2, [1, 2], 2)], "vec_id long, vector array<long>, label int")
    assert negatives.hard_negatives(table, F.col("vec_id") < 0).count() == 0
    assert negatives.hard_negatives(table.limit(0), F.lit(True)).count() == 0


def test_positive_with_score_zero_takes_smaller_ids_first():
    pairs = [(1, 0, 3, False), (1, 0, 5, True), (1, 0, 6, False), (1, 0, 7, False), (1, 0, 8, False), (2, 0, 9, True)]
    found = negatives.mined_negatives(pairs, negatives.MiningParams())
    assert [(r[1], r[2], r[3]) for r in found] == [(5, 1, 3), (5, 2, 6), (5, 3, 7)]
