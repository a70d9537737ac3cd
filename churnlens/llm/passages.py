"""Remove passages that repeat a document with a smaller id, by level-wise doubling.

A passage is a run of ``window`` words. Comparing all of them would shuffle the
whole corpus several times, so short runs are compared first: those that several
documents share are extended to twice their length and compared again, and so on
until the full window is reached or nothing is left.

At every level a window is represented by one run inside it. At the first level
that is the run with the smallest hash of all that the window holds. Neighbouring
windows mostly share theirs, and equal windows always have equal ones, so no
repeat is missed although only one run in a dozen is compared.

Before the full length, neighbouring windows with one run are compared as a whole:
where all their words stand in a document with a smaller id, all of them repeat.
Only the others, mostly at the edges of repeats, are compared one by one.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnlens.llm.storage import broadcast_if_small, read_corpus_table, stored
from churnlens.llm.words import WordSlice, mix, scan_words, stretch_hashes

_FACTOR = np.uint64(0x9FB21C651E98DF25)


@dataclass(frozen=True)
class PassageParams:
    """``window`` words make a passage; runs of ``first_words`` are compared first."""

    window: int = 50
    first_words: int = 25

    def levels(self) -> list[int]:
        lengths = [min(self.first_words, self.window)]
        while lengths[-1] < self.window:
            lengths.append(min(2 * lengths[-1], self.window))
        return lengths


def run_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """Hash of every run of ``length`` words, put together from runs of half that length."""
    if length == 1:
        return words
    half = length // 2
    parts = run_hashes(words, half)
    n = len(words) - length + 1
    whole = mix(parts[:n] * _FACTOR + parts[half : half + n])
    return mix(whole * _FACTOR + words[length - 1 :]) if length % 2 else whole


def smallest_in_windows(values: np.ndarray, width: int) -> np.ndarray:
    """Position of the first smallest value in each run of ``width`` values, by doubling."""
    found, smallest, covered = np.arange(len(values)), values, 1
    while covered < width:
        step = min(covered, width - covered)
        left, right = smallest[:-step], smallest[step:]
        later = right < left
        found, smallest = np.where(later, found[step:], found[:-step]), np.where(later, right, left)
        covered += step
    return found


def _window_runs(part: WordSlice, spans: list | None, length: int, params: PassageParams) -> Iterator[np.ndarray]:
    """``(text, first window, behind the last window, run, stretch)`` of the runs that stand for windows at one level.

    ``run`` is the hash of the run, ``stretch`` that of all words in its windows.

    ``spans`` holds, for each text, the stretches of windows that are still candidates.
    """
    words, window = part.hashes, params.window
    n = len(words) - window + 1
    if n <= 0:
        return
    text = np.repeat(np.arange(len(part.bounds) - 1), np.diff(part.bounds))
    wanted = text[:n] == text[window - 1 :]
    if spans is not None:
        edges = np.zeros(n + 1, np.int64)
        for i, own in enumerate(spans):
            for span in own:
                edges[part.bounds[i] + span["first"]] += 1
                edges[part.bounds[i] + span["behind"]] -= 1
        wanted &= np.cumsum(edges[:-1]) > 0
    windows = np.flatnonzero(wanted)
    if not len(windows):
        return
    first = params.levels()[0]
    anchors = smallest_in_windows(run_hashes(words, first), window - first + 1)
    # A longer run starts at the anchor, or earlier where the window ends too soon.
    begins = np.minimum(anchors[windows], windows + window - length)
    new = np.r_[True, (begins[1:] != begins[:-1]) | (windows[1:] != windows[:-1] + 1) | (text[windows[1:]] != text[windows[:-1]])]
    starts, ends = windows[new], np.r_[windows[np.flatnonzero(new)[1:] - 1], windows[-1]] + 1
    of = text[starts]
    runs, stretches = run_hashes(words, length)[begins[new]], stretch_hashes(words, starts, ends + window - 1)
    yield part.first + of, starts - part.bounds[of], ends - part.bounds[of], runs.view(np.int64), stretches.view(np.int64)


def _level_runs(docs: DataFrame, spans: DataFrame | None, length: int, params: PassageParams) -> DataFrame:
    """``(doc_id, text_key, first, behind, run, stretch)``: the runs of one length that stand for candidate windows."""
    narrowed, names = spans is not None, ["doc_id", "text_key", "first", "behind", "run", "stretch"]
    source = docs.join(broadcast_if_small(spans), ["doc_id", "text_key"]) if narrowed else docs

    def scan(batches):
        for batch in batches:
            held = batch.column(3).to_pylist() if narrowed else None
            for part in scan_words(batch.column(2), lower=False):
                own = None if held is None else held[part.first : part.first + len(part.bounds) - 1]
                for at, first, behind, *hashes in _window_runs(part, own, length, params):
                    columns = [batch.column(0).take(pa.array(at)), batch.column(1).take(pa.array(at))]
                    numbers = [pa.array(first, pa.int32()), pa.array(behind, pa.int32()), *map(pa.array, hashes)]
                    yield pa.RecordBatch.from_arrays(columns + numbers, names)

    columns = ["doc_id", "text_key", "text"] + ["spans"] * narrowed
    return source.select(*columns).mapInArrow(scan, "doc_id long, text_key long, first int, behind int, run long, stretch long")


def _joined_spans(runs: DataFrame) -> DataFrame:
    """``(doc_id, text_key, spans)``: windows of each text in as few stretches as possible."""
    in_text = Window.partitionBy("doc_id", "text_key").orderBy("first", "behind")
    apart = F.coalesce(F.col("first") > F.max("behind").over(in_text.rowsBetween(Window.unboundedPreceding, -1)), F.lit(True))
    stretches = runs.select("doc_id", "text_key", "first", "behind").withColumn("_apart", apart.cast("int"))
    numbered = stretches.withColumn("_stretch", F.sum("_apart").over(in_text.rowsBetween(Window.unboundedPreceding, 0)))
    merged = numbered.groupBy("doc_id", "text_key", "_stretch").agg(F.min("first").alias("first"), F.max("behind").alias("behind"))
    return merged.groupBy("doc_id", "text_key").agg(F.collect_list(F.struct("first", "behind")).alias("spans"))


def _smallest_ids(runs: DataFrame, key: str) -> DataFrame:
    """Runs or stretches that several documents share, with the smallest id; the others are left alone."""
    owners = runs.groupBy(key).agg(F.min("doc_id").alias("smallest"), F.max("doc_id").alias("largest"))
    # These grow with the corpus, so they are merged at every size instead of sent to all tasks while small.
    return stored(owners.where("smallest < largest").select(key, "smallest"), f"shared-{key}").hint("merge")


def repeated_windows(docs: DataFrame, params: PassageParams = PassageParams()) -> DataFrame:
    """``(doc_id, text_key, spans)``: windows whose words also stand in a document with a smaller id.

    ``docs`` has ``doc_id``, ``text`` and ``text_key``, a hash of the text that
    tells apart rows with one id.
    """
    spans, settled = None, None
    *shorter, _ = levels = params.levels()
    for length in shorter:
        runs = stored(_level_runs(docs, spans, length, params), "runs")
        runs = runs.join(_smallest_ids(runs, "run"), "run").drop("smallest")
        if length == levels[-2]:
            runs = stored(runs, "shared")
            judged = stored(runs.join(_smallest_ids(runs, "stretch"), "stretch", "left"), "judged")
            settled = judged.where("doc_id > smallest")
            # The smallest document of each stretch stands for all; one that is alone with its run is done.
            runs = judged.where("smallest is null or doc_id = smallest")
            runs = runs.join(_smallest_ids(runs, "run").drop("smallest"), "run")
        spans = stored(_joined_spans(runs), "spans")
    windows = stored(_level_runs(docs, spans, params.window, params), "windows")
    columns = ["doc_id", "text_key", "first", "behind"]
    repeated = windows.join(_smallest_ids(windows, "run"), "run").where("doc_id > smallest").select(*columns)
    return stored(_joined_spans(repeated.union(settled.select(*columns)) if settled is not None else repeated), "repeated")


def without_repeats(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", params: PassageParams = PassageParams()
) -> DataFrame:
    """``(doc_id, kept_text, n_words, n_removed)``: one row per input row, without repeated passages.

    A word goes if a window that covers it also starts in a document with a
    smaller id; windows are judged on the input, not on what is left. The words
    that stay are joined by one space. A NULL text counts as empty. Rows without
    an id lose nothing, and take nothing from others; neither do rows that share
    an id take from each other.
    """
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.coalesce(text, F.lit("")).alias("text"))
    rows = rows.withColumn("text_key", F.xxhash64("text"))
    spans = repeated_windows(rows.where("doc_id is not null"), params)
    judged = rows.join(broadcast_if_small(spans), ["doc_id", "text_key"], "left")

    def cut(batches):
        for batch in batches:
            texts, counts, removed = [], [], []
            for value, own in zip(batch.column(1), batch.column(2).to_pylist()):
                words = value.as_buffer().to_pybytes().split()
                kept, done = [], 0
                for first, behind in sorted((s["first"], s["behind"] + params.window - 1) for s in own or ()):
                    kept += words[done:first]
                    done = max(done, behind)
                kept += words[done:]
                texts.append(b" ".join(kept))
                counts.append(len(words))
                removed.append(len(words) - len(kept))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(texts, pa.binary()).cast(pa.string()), pa.array(counts, pa.int64()), pa.array(removed, pa.int64())],
                ["doc_id", "kept_text", "n_words", "n_removed"],
            )

    schema = "doc_id long, kept_text string, n_words long, n_removed long"
    return judged.select("doc_id", "text", "spans").mapInArrow(cut, schema)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that each document loses as repeated passages of 50 words, and a fingerprint of the rest."""
    kept = without_repeats(read_corpus_table(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
