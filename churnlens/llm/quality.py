"""Quality rules on whole texts, with an isolation forest over the rule statistics.

Fixed rules reject very short and very repetitive texts. For the others an
isolation forest judges the statistics together: documents that random splits
separate after few steps are unlike the rest. The forest is fitted on a bounded
number of documents labelled good, so that frequent kinds of junk do not count
as usual, and its threshold keeps almost all of them.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnlens.llm.storage import fixed_choice, read_corpus_table, stored
from churnlens.llm.words import scan_words, window_hashes

SYMBOLS = b"#*$%&|<>"
# Repetition is left to the fixed rules: refrains are common in good texts.
FEATURES = ("word_length", "symbol_share", "mark_share")


@dataclass(frozen=True)
class QualityParams:
    """The forest has ``trees`` trees of ``tree_rows`` documents each.

    ``labelled`` bounds the labelled documents for the threshold, which rejects
    at most ``most_lost`` of the good ones.
    """

    least_words: int = 50
    most_repeated_percent: int = 50
    trees: int = 100
    tree_rows: int = 256
    labelled: int = 50_000
    most_lost: float = 0.001
    seed: int = 5


def text_statistics(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Word, symbol, line and repetition counts of every whole text; NULL counts as empty."""
    symbols, marks = np.zeros((2, 256), bool)
    symbols[list(SYMBOLS)] = True
    marks[[b for b in range(33, 127) if not chr(b).isalnum()]] = True
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_marks"]

    def repeats(hashes):
        if len(hashes) < 4:
            return 0
        windows = window_hashes(hashes, 3)
        order = np.sort(windows)
        twice = np.unique(order[1:][order[1:] == order[:-1]])
        if not len(twice):
            return 0
        at = np.minimum(np.searchsorted(twice, windows), len(twice) - 1)
        found = np.r_[twice[at] == windows, False, False]
        found[2:] |= found[:-2] | found[1:-1]
        found[1] |= found[0]
        return int(found.sum())

    def run(batches):
        for batch in batches:
            rows = []
            for part in scan_words(batch.column(1), lower=False):
                chars = np.r_[0, np.cumsum((part.data & 0xC0) != 0x80)]
                word_chars = np.r_[0, np.cumsum(chars[part.ends] - chars[part.starts])]
                totals = [np.r_[0, np.cumsum(kind[part.data])] for kind in (symbols, marks)]
                for i, (a, b) in enumerate(zip(part.bounds, part.bounds[1:])):
                    x, y = part.offsets[i], part.offsets[i + 1]
                    lines = [line for line in part.data[x:y].tobytes().split(b"\n") if line.strip(b" \t\n\v\f\r")]
                    own = part.hashes[a:b]
                    n_symbols, n_marks = (int(t[y] - t[x]) for t in totals)
                    rows.append((
                        int(b - a), int(word_chars[b] - word_chars[a]), n_symbols, len(lines) - len(set(lines)),
                        repeats(own), n_marks,
                    ))
            columns = [pa.array(c, pa.int64()) for c in zip(*rows)] if rows else [pa.array([], pa.int64())] * len(names)
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["doc_id", *names])

    return docs.select(F.col(doc_id).cast("long"), text).mapInArrow(run, ", ".join(f"{c} long" for c in ["doc_id", *names]))


def _features():
    def share(part, whole):
        return (F.col(part) / F.greatest(F.col(whole), F.lit(1))).cast("double")

    parts = [
        share("word_chars", "n_words"), share("n_symbols", "word_chars"), share("n_marks", "word_chars"),
    ]
    return [p.alias(name) for p, name in zip(parts, FEATURES)]


@dataclass
class IsolationForest:
    """Random split trees as arrays: child positions, split features and values, and path lengths."""

    feature: np.ndarray
    value: np.ndarray
    depth: np.ndarray
    levels: int
    usual: float

    @staticmethod
    def _expected(n: int) -> float:
        """Mean path length of an unsuccessful search among ``n`` rows."""
        return 0.0 if n < 2 else 1.0 if n == 2 else 2 * (np.log(n - 1) + 0.5772156649) - 2 * (n - 1) / n

    @classmethod
    def fit(cls, rows: np.ndarray, trees: int, tree_rows: int, seed: int) -> IsolationForest:
        rng = np.random.default_rng(seed)
        size = min(tree_rows, len(rows))
        levels = max(1, int(np.ceil(np.log2(max(2, size)))))
        shape = (trees, 2 ** (levels + 1) - 1)
        feature, value, depth = np.full(shape, -1), np.zeros(shape), np.zeros(shape)
        for t in range(trees):
            todo = [(0, 0, rows[rng.choice(len(rows), size, replace=False)])]
            while todo:
                node, level, own = todo.pop()
                low, high = (own.min(0), own.max(0)) if len(own) else (np.zeros(0), np.zeros(0))
                open_to = np.flatnonzero(high > low)
                if level == levels or len(own) < 2 or not len(open_to):
                    depth[t, node] = level + cls._expected(len(own))
                    continue
                k = rng.choice(open_to)
                cut = rng.uniform(low[k], high[k])
                feature[t, node], value[t, node] = k, cut
                below = own[:, k] < cut
                todo += [(2 * node + 1, level + 1, own[below]), (2 * node + 2, level + 1, own[~below])]
        return cls(feature, value, depth, levels, cls._expected(size) or 1.0)

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Anomaly of each row, 0 to 1: the shorter its paths, the higher."""
        total = np.zeros(len(rows))
        every = np.arange(len(rows))
        for feature, value, depth in zip(self.feature, self.value, self.depth):
            node = np.zeros(len(rows), int)
            for _ in range(self.levels):
                k = feature[node]
                step = 2 * node + 2 - (rows[every, k] < value[node])
                node = np.where(k >= 0, step, node)
            total += depth[node]
        return 2.0 ** (-total / len(self.feature) / self.usual)


def judge_quality(
    docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", params: QualityParams = QualityParams()
) -> DataFrame:
    """Statistics and verdict of every input row.

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad); other values are
    left out. Without labelled rows only the fixed rules reject.
    """
    failed = (F.col("n_words") < params.least_words) | (
        100 * F.col("n_repeat_words") > params.most_repeated_percent * F.col("n_words")
    )
    rows = text_statistics(docs, doc_id, text).select("*", failed.alias("base_failed"), *_features())
    rows = stored(rows, "text-statistics")
    passed = rows.where("not base_failed")
    known = passed.join(labels.where("quality in (0, 1)").select("doc_id", "quality"), "doc_id")
    known = fixed_choice(known, params.labelled, "doc_id", params.seed).select("quality", *FEATURES).toPandas().to_numpy()
    usual = known[known[:, 0] == 1, 1:]
    threshold, forest = 2.0, None
    if len(usual):
        forest = IsolationForest.fit(usual, params.trees, params.tree_rows, params.seed)
        threshold = calibrated_threshold(forest.score(usual), params.most_lost)

    def run(batches):
        for batch in batches:
            values = np.column_stack([batch.column(name).to_numpy() for name in FEATURES])
            anomaly = forest.score(values) if forest and len(values) else np.zeros(len(values))
            yield batch.append_column("anomaly", pa.array(anomaly, pa.float64()))

    judged = rows.mapInArrow(run, T.StructType([*rows.schema.fields, T.StructField("anomaly", T.DoubleType())]))
    return judged.withColumn("kept", ~F.col("base_failed") & (F.col("anomaly") < threshold))


def calibrated_threshold(scores: np.ndarray, most_lost: float) -> float:
    """The lowest threshold that rejects at most ``most_lost`` of rows with these scores.

    Scores at or above it are rejected.
    """
    return float(np.nextafter(np.sort(scores)[::-1][int(most_lost * len(scores))], np.inf))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule statistics and the quality verdict of every document."""
    verdicts = judge_quality(read_corpus_table(spark, data_dir, "documents"), read_corpus_table(spark, data_dir, "labels"))
    columns = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "anomaly"]
    return verdicts.select(*columns)
