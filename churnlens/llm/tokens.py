"""Byte-level BPE for whole texts of any length."""

from __future__ import annotations

import base64
import re
from functools import cache

# How byte-level BPE with these vocabularies splits a text before it merges bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
TEXT_END_MARK = "<|endoftext|>"

# White space as the split pattern means it. Its matcher runs out of stack on very long runs.
_LONG_SPACE = re.compile(r"[ \t-\r\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{10000,}")


@cache
def byte_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ids, from a rank file."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class ByteTokenizer:
    """Token ids by the ranks of a vocabulary; special strings in a text are ordinary text."""

    def __init__(self, path: str):
        import tiktoken

        ranks = byte_ranks(path)
        self.end_mark_id = len(ranks)
        self._bpe = tiktoken.Encoding("corpus", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})

    def encode(self, text: str) -> list[int]:
        if len(text) < 10000 or not _LONG_SPACE.search(text):
            return self._bpe.encode_ordinary(text)
        ids, done = [], 0
        for run in _LONG_SPACE.finditer(text):
            # All of a run but its last character is one part; that one goes with what follows.
            last = run.end() if run.end() == len(text) else run.end() - 1
            ids += self._bpe.encode_ordinary(text[done : run.start()])
            ids += self._bpe._encode_single_piece(text[run.start() : last].encode())
            done = last
        return ids + self._bpe.encode_ordinary(text[done:])

    def encode_marked(self, text: str) -> list[int]:
        """As ``encode``, but every text end mark has the id behind the vocabulary."""
        first, *rest = text.split(TEXT_END_MARK)
        ids = self.encode(first)
        for part in rest:
            ids.append(self.end_mark_id)
            ids += self.encode(part)
        return ids
