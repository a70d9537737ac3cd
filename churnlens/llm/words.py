"""Vectorized word scanning of whole Arrow text columns.

A word is a run of characters other than the space and U+0009 to U+000D. These
separators are single bytes in UTF-8, so words are found and hashed in the
column's bytes, without making a Python string for each.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# Bytes of words: all but the separators; and letters and digits alone, with all non-ASCII characters.
ANY_WORD = np.ones(256, bool)
ANY_WORD[[32, *range(9, 14)]] = False
LETTERS = np.zeros(256, bool)
LETTERS[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True

# Texts are scanned in slices of about this many bytes, which bounds memory.
SLICE_BYTES = 1_000_000

_BASE = 0x9E3779B97F4A7C15 | 1
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_VALUES = np.random.default_rng(20240501).integers(1, 2**63, 256, dtype=np.uint64)
_LOWER_VALUES = _BYTE_VALUES.copy()
_LOWER_VALUES[65:91] = _BYTE_VALUES[97:123]
_POWERS: dict[str, np.ndarray] = {}


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(29))) * np.uint64(0xA0761D6478BD642F)
    return values ^ (values >> np.uint64(32))


def _powers(base: int, name: str, n: int) -> np.ndarray:
    have = _POWERS.get(name)
    if have is None or len(have) < n:
        steps = np.full(max(n, 1 << 16), base, dtype=np.uint64)
        steps[0] = 1
        have = np.multiply.accumulate(steps)
        if n <= 2 * SLICE_BYTES:
            _POWERS[name] = have
    return have[:n]


@dataclass
class WordSlice:
    """Words of consecutive texts: word ``k`` of text ``i`` is ``hashes[bounds[i] + k]``."""

    first: int
    hashes: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    data: np.ndarray
    offsets: np.ndarray
    sums: np.ndarray

    def prefix_hashes(self, length: int) -> np.ndarray:
        """Hash of the first ``length`` bytes of every word, or of the whole word where it is shorter."""
        until = np.minimum(self.starts + length, self.ends)
        total = self.sums[until] - self.sums[self.starts]
        return mix(total * _powers(_BASE_INVERSE, "down", len(self.data))[self.starts])


def scan_words(texts: pa.Array, lower: bool = True, word_bytes: np.ndarray = ANY_WORD) -> Iterator[WordSlice]:
    """Hash every word of every text (NULL counts as empty), slice by slice.

    ``lower`` folds the letters A to Z to lower case before hashing;
    ``word_bytes`` tells which byte values make up words.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    n = len(texts)
    if not n:
        return
    _, offset_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offset_buffer, dtype=np.int64)[texts.offset : texts.offset + n + 1]
    data = np.frombuffer(data_buffer, dtype=np.uint8) if data_buffer is not None else np.zeros(0, np.uint8)
    i = 0
    while i < n:
        j = max(i + 1, int(np.searchsorted(offsets, offsets[i] + SLICE_BYTES, side="right")) - 1)
        yield _scan(i, data[offsets[i] : offsets[j]], offsets[i : j + 1] - offsets[i], lower, word_bytes)
        i = j


def _scan(first: int, data: np.ndarray, offsets: np.ndarray, lower: bool, word_bytes: np.ndarray) -> WordSlice:
    size = len(data)
    inside = word_bytes[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    closes = inside.copy()
    closes[:-1] &= ~inside[1:]
    edges = offsets[(offsets > 0) & (offsets < size)]
    begins[edges] = inside[edges]
    closes[edges - 1] = inside[edges - 1]
    starts = np.flatnonzero(begins)
    ends = np.flatnonzero(closes) + 1
    # A word's hash is a polynomial in its bytes, taken from running sums over the slice.
    sums = np.zeros(size + 1, np.uint64)
    np.cumsum((_LOWER_VALUES if lower else _BYTE_VALUES)[data] * _powers(_BASE, "up", size), out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * _powers(_BASE_INVERSE, "down", size)[starts])
    return WordSlice(first, hashes, np.searchsorted(starts, offsets), starts, ends, data, offsets, sums)


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash of each run of ``width`` words; windows may span texts, which callers cut by position."""
    n = len(hashes) - width + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total = np.full(n, width, dtype=np.uint64)
    for k in range(width):
        total = total * np.uint64(_BASE) + hashes[k : k + n]
    return mix(total)


def stretch_hashes(hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of each stretch of words ``[start, end)``, of any length, from running sums over all words."""
    sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * _powers(_BASE, "up", len(hashes)), out=sums[1:])
    total = (sums[ends] - sums[starts]) * _powers(_BASE_INVERSE, "down", len(hashes))[starts]
    return mix(total + (ends - starts).astype(np.uint64))


def shingle_sets(texts: pa.Array, width: int) -> Iterator[tuple[int, np.ndarray]]:
    """For each text its position and its sorted distinct shingle hashes.

    A text with fewer words than ``width`` has its whole word sequence as its
    one shingle; a text without words has none.
    """
    for part in scan_words(texts):
        windows = window_hashes(part.hashes, width)
        for i in range(len(part.offsets) - 1):
            a, b = part.bounds[i], part.bounds[i + 1]
            if b - a >= width:
                own = np.sort(windows[a : b - width + 1])
                yield part.first + i, own[np.r_[True, own[1:] != own[:-1]]]
            elif b > a:
                yield part.first + i, window_hashes(part.hashes[a:b], int(b - a))
            else:
                yield part.first + i, np.zeros(0, np.uint64)
