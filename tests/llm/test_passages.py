"""Removal of repeated passages against a comparison of all windows."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from churnlens.llm import passages

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def by_brute_force(rows, window):
    owner = {}
    words = [WORD.findall(text or "") for _, text in rows]
    for (doc, _), own in zip(rows, words):
        for i in range(len(own) - window + 1 if doc is not None else 0):
            key = tuple(own[i : i + window])
            owner[key] = min(owner.get(key, doc), doc)
    found = []
    for (doc, _), own in zip(rows, words):
        gone = set()
        for i in range(len(own) - window + 1 if doc is not None else 0):
            if owner[tuple(own[i : i + window])] < doc:
                gone.update(range(i, i + window))
        found.append((doc, " ".join(w for i, w in enumerate(own) if i not in gone), len(own), len(gone)))
    return found


def texts(draw):
    """Texts made up for the test: shared passages around the window's length, periodic text, copies and odd rows."""
    shared = [[f"s{draw.randrange(40)}" for _ in range(n)] for n in (9, 10, 11, 19, 20, 45)] + [["la"] * 30, ["a", "b"] * 12]
    rows = []
    for i in range(60):
        words = []
        for _ in range(draw.randrange(6)):
            words += [f"w{draw.randrange(3000)}" for _ in range(draw.randrange(14))]
            words += draw.choice(shared)[draw.randrange(3) :]
        rows.append((draw.randrange(50), draw.choice([" ", "\n", " \t "]).join(words)))
    whole = " ".join(f"x{i}" for i in range(40))
    return rows + [(7, whole), (3, whole), (3, whole), (None, whole), (90, None), (91, ""), (92, " \r\n"), (93, "été " * 25), (4, "été " * 12)]


@pytest.mark.parametrize("params", [(10, 5), (10, 3), (10, 10), (7, 4), (1, 1)])
def test_equals_comparison_of_all_windows(spark, params):
    params = passages.PassageParams(*params)
    rows = texts(random.Random(params.window))
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 as run", "2 as first", "'x' as spans").repartition(5)
    found = passages.without_repeats(docs, params=params).collect()
    key = lambda row: tuple((v is None, v or 0) if not isinstance(v, str) else v for v in row)
    assert sorted(map(tuple, found), key=key) == sorted(by_brute_force(rows, params.window), key=key)


def test_nothing_repeated_and_empty_table(spark):
    docs = spark.createDataFrame([(1, "a b c"), (2, " ".join(map(str, range(80))))], "doc_id long, text string")
    assert {tuple(r)[2:] for r in passages.without_repeats(docs).collect()} == {(3, 0), (80, 0)}
    assert passages.without_repeats(docs.limit(0)).count() == 0


def test_levels_double_up_to_the_window():
    assert passages.PassageParams(50, 25).levels() == [25, 50] and passages.PassageParams(50, 7).levels() == [7, 14, 28, 50]


def test_smallest_value_of_each_stretch():
    values = np.array([5, 3, 3, 9, 1, 1, 7, 8, 8, 8], np.uint64)
    for width in range(1, 8):
        assert passages.smallest_in_windows(values, width).tolist() == [
            i + int(np.argmin(values[i : i + width])) for i in range(len(values) - width + 1)
        ]
