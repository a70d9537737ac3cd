"""Pack tokenized documents into fixed-size training sequences with few gaps.

Best-fit decreasing is planned over a histogram: how many pieces have each
length. The plan says, for runs of pieces of one length, which sequences and
places they take, so its size depends on the sequence length and not on the
number of documents. Every piece then takes its planned slot by joining on its
rank among the pieces of its length.
"""

from __future__ import annotations

import os
import re
import zlib
from array import array
from bisect import bisect_left, insort
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnlens.llm.storage import broadcast_if_small, read_corpus_table, stored
from churnlens.llm.tokens import ByteTokenizer

END_OF_DOCUMENT = 0
RANK_FILE = "byte_bpe_50k.tiktoken"

_SPACE_RUN = re.compile(r"\s\s")
_MOST_WORDS_HELD = 100_000
_TOKENIZERS: dict[str, "WordCachingTokenizer"] = {}


class WordCachingTokenizer:
    """Token ids of whole texts, with each distinct word encoded once.

    Byte-level BPE never merges across the start of a word with its leading
    space, so the ids of a text are those of its words in a row. Texts in which
    white space meets white space are encoded whole. The ids equal those of the
    ``tokenizers`` library for the same vocabulary, the text end mark included.
    """

    def __init__(self, path: str):
        self._bpe = ByteTokenizer(path)
        self._words: dict[str, bytes] = {}

    def _encode(self, text: str) -> bytes:
        return array("I", self._bpe.encode_marked(text)).tobytes()

    def forget_words(self) -> None:
        self._words.clear()

    def encode(self, text: str) -> bytes:
        """The ids of a text as little-endian unsigned 32-bit integers."""
        if _SPACE_RUN.search(text):
            return self._encode(text)
        first, *rest = text.split(" ")
        words = self._words
        for word in {w for w in rest if w not in words}:
            words[word] = self._encode(f" {word}")
        ids = self._encode(first) + b"".join(map(words.__getitem__, rest))
        if len(words) > _MOST_WORDS_HELD:
            words.clear()
        return ids


def _tokenizer(path: str) -> WordCachingTokenizer:
    if path not in _TOKENIZERS:
        _TOKENIZERS[path] = WordCachingTokenizer(path)
    return _TOKENIZERS[path]


def token_pieces(docs: DataFrame, doc_id: str, text_column: str, tokenizer: str, capacity: int, keep_ids: bool = False) -> DataFrame:
    """``(doc_id, piece, start, length, ids_crc32, part, place[, ids])``: each document's tokens, cut where too long.

    A document is its token ids and the end mark 0. One longer than
    ``capacity`` is cut into pieces of that length, of which only the first may
    be shorter. A NULL text counts as empty and is one piece with the end mark.
    ``place`` numbers the pieces of one length within a task, and ``part`` is the task.
    """
    end = np.array([END_OF_DOCUMENT], dtype="<u4").tobytes()

    def run(batches):
        encoder = _tokenizer(tokenizer)
        part, seen = TaskContext.get().partitionId(), defaultdict(int)
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                some = batch.slice(at, 256)
                rows = []
                for doc, text in zip(some.column(0).to_pylist(), some.column(1).to_pylist()):
                    ids = encoder.encode(text or "") + end
                    n = len(ids) // 4
                    cuts = [0, *range(n % capacity or capacity, n + 1, capacity)]
                    for k, (a, b) in enumerate(zip(cuts, cuts[1:])):
                        own = ids[4 * a : 4 * b]
                        ids_kept = np.frombuffer(own, "<i4") if keep_ids else None
                        rows.append((doc, k, a, b - a, zlib.crc32(own), part, seen[b - a], ids_kept))
                        seen[b - a] += 1
                columns = list(zip(*rows))
                kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.list_(pa.int32())]
                names = ["doc_id", "piece", "start", "length", "ids_crc32", "part", "place", "ids"]
                keep = 8 if keep_ids else 7
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns[:keep], kinds)], names[:keep])
        # The worker may serve other tasks, which need its memory.
        encoder.forget_words()

    schema = "doc_id long, piece int, start long, length long, ids_crc32 long, part int, place long" + ", ids array<int>" * keep_ids
    return docs.select(F.col(doc_id).cast("long"), text_column).mapInArrow(run, schema)


def plan_slots(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Best-fit decreasing over a length histogram.

    Returns runs ``(length, first_rank, n, first_sequence, per_sequence,
    offset)``: the pieces of that length with ranks from ``first_rank`` fill
    consecutive sequences, ``per_sequence`` in each, from ``offset`` on.
    """
    slots = []
    room: list[int] = []  # the distinct remaining capacities, ascending
    groups: dict[int, list[tuple[int, int]]] = defaultdict(list)  # runs of sequences with that much room
    sequences = 0

    def put_back(left: int, first: int, n: int) -> None:
        if left and n:
            if not groups[left]:
                insort(room, left)
            groups[left].append((first, n))

    for length in sorted((k for k, n in counts.items() if n), reverse=True):
        rank, left_over = 0, counts[length]
        while left_over:
            at = bisect_left(room, length)
            if at < len(room):
                free = room[at]
                first, n = groups[free].pop()
                if not groups[free]:
                    del room[at]
            else:
                free, first = capacity, sequences
                n = -(-left_over // (capacity // length))
                sequences += n
            each = free // length
            full = min(n, left_over // each)
            if full:
                slots.append((length, rank, full * each, first, each, capacity - free))
                put_back(free - each * length, first, full)
                rank, left_over = rank + full * each, left_over - full * each
            if full < n and left_over and left_over < each:
                slots.append((length, rank, left_over, first + full, left_over, capacity - free))
                put_back(free - left_over * length, first + full, 1)
                rank, left_over, full = rank + left_over, 0, full + 1
            put_back(free, first + full, n - full)
    return slots


def pack_documents(
    docs: DataFrame,
    tokenizer: str,
    doc_id: str = "doc_id",
    text: str = "text",
    capacity: int = 2048,
    keep_ids: bool = False,
) -> DataFrame:
    """Pieces of all documents with ``sequence_id`` and ``offset``, the place in their sequence.

    Every input row is packed, repeated rows too. Places in a sequence have no
    gaps. ``keep_ids`` adds the token ids themselves.
    """
    spark = docs.sparkSession
    pieces = stored(token_pieces(docs, doc_id, text, tokenizer, capacity, keep_ids), "pieces")
    # At most one row for each length up to the capacity.
    counts = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}
    plan = spark.createDataFrame(
        plan_slots(counts, capacity), "length long, first long, n long, sequence long, each long, offset long"
    )

    # A piece's rank within its length: its number within its task, moved up by the
    # pieces of the tasks before. The token ids themselves are never shuffled.
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    moved = pieces.groupBy("length", "part").agg(F.count("*").alias("n")).select(
        "length", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("moved")
    )
    ranked = pieces.join(broadcast_if_small(moved), ["length", "part"]).withColumn("rank", F.col("moved") + F.col("place"))

    # The plan has a few rows for each length, whatever the number of documents.
    rank, slot = F.col("rank"), F.col("rank") - F.col("first")
    packed = ranked.join(F.broadcast(plan), "length").where((rank >= F.col("first")) & (slot < F.col("n")))
    return packed.select(
        "doc_id", "piece", "start", "length", "ids_crc32",
        (F.col("sequence") + F.floor(slot / F.col("each"))).alias("sequence_id"),
        (F.col("offset") + slot % F.col("each") * F.col("length")).alias("offset"),
        *(["ids"] if keep_ids else []),
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens; the tokenizer comes from ``TOKENIZER_DIR``."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)
    return pack_documents(read_corpus_table(spark, data_dir, "documents"), tokenizer)
