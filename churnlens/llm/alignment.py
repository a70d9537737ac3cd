"""Align the tokens of two tokenizers over the same texts, and tell which tokens stand for each other.

Both tokenizers cut a text into tokens. Where tokens of both end at the same byte,
the text can be cut for both at once. The cuts are found by divide and conquer: one
near the middle of a stretch splits it in two, and each half is treated alike;
stretches without a shared cut are the smallest groups of tokens that correspond.

Both vocabularies always end a token before a single space between words. The
parts between such spaces are therefore aligned once each, not once per text.
"""

from __future__ import annotations

import os
import re
from array import array
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.llm.storage import broadcast_if_small, read_corpus_table, stored
from churnlens.llm.tokens import ByteTokenizer, byte_ranks

BYTE_RANKS_FILE, PIECE_MODEL_FILE = "byte_bpe_50k.tiktoken", "piece_bpe_32k.model"

_WORD_GAP = re.compile(r"(?<=\S) (?=\S)")
_MOST_PARTS_HELD = 200_000
_ID_BITS = 32


def shared_cut(ends_a: list[int], ends_b: list[int], a: int, a_end: int, b: int, b_end: int) -> tuple[int, int] | None:
    """How many tokens of each side lie before a common end near the middle of a stretch, if it has one inside."""
    middle, last = (a + a_end - 1) // 2, a_end - 1
    for away in range(max(middle - a + 1, last - middle)):
        for i in (middle - away, middle + away):
            if a <= i < last:
                j = bisect_left(ends_b, ends_a[i], b, b_end - 1)
                if j < b_end - 1 and ends_b[j] == ends_a[i]:
                    return i + 1, j + 1
    return None


def token_groups(ends_a: list[int], ends_b: list[int]) -> Iterator[tuple[int, int, int, int]]:
    """``(from, to, from, to)`` in tokens of both sides, for every smallest group, in order.

    ``ends_a`` and ``ends_b`` are the tokens' end offsets; both cover the same bytes.
    """
    stretches = [(0, len(ends_a), 0, len(ends_b))] if ends_a else []
    while stretches:
        a, a_end, b, b_end = stretches.pop()
        single = a_end - a == 1 or b_end - b == 1
        cut = None if single else shared_cut(ends_a, ends_b, a, a_end, b, b_end)
        if cut:
            stretches += [(cut[0], a_end, cut[1], b_end), (a, cut[0], b, cut[1])]
        else:
            yield a, a_end, b, b_end


def token_links(ends_a: list[int], ends_b: list[int]) -> Iterator[tuple[int, int]]:
    """Every pair of tokens whose byte ranges overlap."""
    i = j = 0
    while i < len(ends_a):
        yield i, j
        end_a, end_b = ends_a[i], ends_b[j]
        i, j = i + (end_a <= end_b), j + (end_b <= end_a)


class TextAligner:
    """Groups and links of whole texts, with each distinct part between single spaces aligned once."""

    def __init__(self, byte_ranks_path: str, piece_model_path: str):
        import sentencepiece

        self._bytes = ByteTokenizer(byte_ranks_path)
        ranks = byte_ranks(byte_ranks_path)
        self._byte_lengths = [len(token) for token in sorted(ranks, key=ranks.get)]
        self._names = [str(i) for i in range(len(ranks))]
        self._pieces = sentencepiece.SentencePieceProcessor(model_file=piece_model_path)
        self._piece_bytes = [self._bytes_of_piece(i) for i in range(self._pieces.vocab_size())]
        self._names += map(str, range(len(self._names), len(self._piece_bytes)))
        self._parts: dict[str, tuple | None] = {}
        self._older_parts: dict[str, tuple | None] = {}

    def _bytes_of_piece(self, i: int) -> bytes:
        piece = self._pieces.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if self._pieces.is_byte(i) else piece.replace("▁", " ").encode()

    def _align(self, part: str, ids_b: list[int]) -> tuple | None:
        """Token counts, groups and links of a space and ``part``; None if the pieces do not give its bytes."""
        spaced = f" {part}"
        pieces = [self._piece_bytes[i] for i in ids_b]
        if b"".join(pieces) != spaced.encode():
            return None
        ids_a = self._bytes.encode(spaced)
        ends_a = list(accumulate([self._byte_lengths[i] for i in ids_a]))
        ends_b = list(accumulate(map(len, pieces)))
        names_a, names_b = [self._names[i] for i in ids_a], [self._names[i] for i in ids_b]
        groups = [
            f"{','.join(names_a[a:a_end])}|{','.join(names_b[b:b_end])}" for a, a_end, b, b_end in token_groups(ends_a, ends_b)
        ]
        links = array("q", [ids_a[i] << _ID_BITS | ids_b[j] for i, j in token_links(ends_a, ends_b)])
        return len(ids_a), len(ids_b), len(groups), ";".join(groups), links.tobytes()

    def _learn(self, parts: set[str]) -> None:
        """Align parts that are not known yet; those used least lately make room."""
        if len(self._parts) > _MOST_PARTS_HELD:
            self._parts, self._older_parts = {}, self._parts
        new = []
        for part in parts:
            if part in self._older_parts:
                self._parts[part] = self._older_parts[part]
            else:
                new.append(part)
        for part, ids_b in zip(new, self._pieces.encode(new, num_threads=1) if new else []):
            self._parts[part] = self._align(part, ids_b)

    def align(self, text: str) -> tuple[int, int, int, str, np.ndarray]:
        """``(tokens of A, tokens of B, groups, groups as text, links)``; nothing where a side changes the text."""
        parts = _WORD_GAP.split(text) if text else []
        distinct = set(parts)
        unknown = {part for part in distinct if part not in self._parts}
        if unknown:
            self._learn(distinct if len(self._parts) > _MOST_PARTS_HELD else unknown)
        found = [self._parts[part] for part in parts]
        if not found or None in found:
            return 0, 0, 0, "", np.zeros(0, np.int64)
        n_a, n_b, n_groups, groups, links = zip(*found)
        return sum(n_a), sum(n_b), sum(n_groups), ";".join(groups), np.frombuffer(b"".join(links), np.int64)


def align_documents(docs: DataFrame, byte_ranks_path: str, piece_model_path: str, doc_id: str = "doc_id", text: str = "text",
                    groups: bool = True) -> DataFrame:
    """``(row, doc_id, n_a, n_b, n_groups, n_links, groups, pairs, times)``: one row per input row.

    A is the byte-level vocabulary over a space and the text, B the piece model,
    which adds that space itself. ``groups`` lists the ids of corresponding tokens
    as ``a1,a2|b1;a3|b2,b3``, or is left out as NULL on request, when only
    ``groups_sha256`` is wanted. ``pairs`` are the distinct ids of overlapping
    tokens, A's above B's in one number, and ``times`` how often each occurs. Texts
    that are NULL or empty, or that a tokenizer changes, have no tokens.
    """
    names = ["row", "doc_id", "n_a", "n_b", "n_groups", "n_links", "groups", "groups_sha256", "pairs", "times"]
    kinds = [pa.int64()] * 6 + [pa.string(), pa.string(), pa.list_(pa.int64()), pa.list_(pa.int32())]

    def run(batches):
        from hashlib import sha256

        aligner = TextAligner(byte_ranks_path, piece_model_path)
        row = TaskContext.get().partitionId() << 40
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                some, rows = batch.slice(at, 256), []
                for doc, value in zip(some.column(0).to_pylist(), some.column(1).to_pylist()):
                    n_a, n_b, n_groups, listed, links = aligner.align(value or "")
                    pairs, times = np.unique(links, return_counts=True)
                    digest = sha256(listed.encode()).hexdigest() if listed else ""
                    rows.append((row, doc, n_a, n_b, n_groups, len(links), listed if groups else None, digest, pairs, times))
                    row += 1
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], names)

    schema = (
        "row long, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string, groups_sha256 string, "
        "pairs array<long>, times array<int>"
    )
    return docs.select(F.col(doc_id).cast("long"), text).mapInArrow(run, schema)


def pair_counts(links: DataFrame) -> DataFrame:
    """``(pair, pair_count, is_best)``: links of each pair of ids in all texts, and whether B's id has none with more."""
    b = F.col("pair").bitwiseAND((1 << _ID_BITS) - 1)
    counts = links.groupBy("pair").agg(F.sum("times").alias("pair_count")).withColumn("b", b)
    highest = counts.groupBy("b").agg(F.max("pair_count").alias("highest"))
    return counts.join(highest, "b").select("pair", "pair_count", (F.col("pair_count") == F.col("highest")).alias("is_best"))


def with_link_counts(aligned: DataFrame, most_broadcast: int = 2_000_000) -> DataFrame:
    """Add ``n_best`` and ``count_sum`` to stored rows of ``align_documents``.

    ``count_sum`` adds up, over a text's links, how often the corpus links the same
    two ids; ``n_best`` counts the links whose ids are the most frequent choice for B's id.
    """
    links = aligned.select("row", F.inline(F.arrays_zip("pairs", "times"))).withColumnRenamed("pairs", "pair")
    # Two numbers and a flag for each pair of ids that ever meet.
    counts = broadcast_if_small(stored(pair_counts(links), "pair-counts"), most_broadcast)
    sums = links.join(counts, "pair").groupBy("row").agg(
        F.sum(F.when(F.col("is_best"), F.col("times")).otherwise(0)).alias("n_best"),
        F.sum(F.col("times") * F.col("pair_count")).alias("count_sum"),
    )
    return aligned.drop("pairs", "times").join(sums, "row", "left").na.fill(0, ["n_best", "count_sum"])


def tokenizer_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the byte-level and the piece vocabulary correspond in every document; files come from ``TOKENIZER_DIR``."""
    folder = os.environ["TOKENIZER_DIR"]
    paths = os.path.join(folder, BYTE_RANKS_FILE), os.path.join(folder, PIECE_MODEL_FILE)
    aligned = stored(align_documents(read_corpus_table(spark, data_dir, "documents"), *paths, groups=False), "alignment")
    return with_link_counts(aligned).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"
    )
