"""Hashes of word shingles for whole batches of texts, computed with array operations.

A word is a run of anything but ASCII white space; upper and lower case A to Z
count as the same.  A shingle is five words in a row; a text of one to four words
has one shingle, all its words; a text without words has none.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

WORDS = 5
#: Texts are hashed in pieces of about this many bytes, which bounds a task's memory to a few times its longest text.
PIECE = 1 << 20

_U = np.uint64
_BASE = _U(0x9E3779B97F4A7C15)
_BASE_INVERSE = _U(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def _byte_codes() -> np.ndarray:
    codes = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64)
    codes[65:91] = codes[97:123]
    return codes


_CODES = _byte_codes()
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit numbers over all bits."""
    x = x ^ (x >> _U(33))
    x = x * _U(0xFF51AFD7ED558CCD)
    x = x ^ (x >> _U(33))
    x = x * _U(0xC4CEB9FE1A85EC53)
    return x ^ (x >> _U(33))


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    if n:
        out[0] = 1
    return np.multiply.accumulate(out)


def _spans(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """One hash for each span of ``values``, the same wherever the span lies."""
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _powers(_BASE, len(values)), out=sums[1:])
    return (sums[ends] - sums[starts]) * _powers(_BASE_INVERSE, len(values) + 1)[starts]


def pieces(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, end row, bytes, offsets) of consecutive rows of about PIECE bytes in all."""
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    data = texts.buffers()[2] if len(texts) else None
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + PIECE, "right")) - 1)
        end = min(end, len(texts))
        yield row, end, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, and where each text's words begin in them (one more entry than texts)."""
    inside = ~_SPACE[data]
    before, after = np.zeros(len(data), bool), np.zeros(len(data), bool)
    before[1:], after[:-1] = inside[:-1], inside[1:]
    cuts = offsets[(offsets > 0) & (offsets < len(data))]
    before[cuts], after[cuts - 1] = False, False
    starts, ends = np.flatnonzero(inside & ~before), np.flatnonzero(inside & ~after) + 1
    return mixed(_spans(_CODES[data], starts, ends)), np.searchsorted(starts, offsets)


def shingle_hashes(words: np.ndarray, firsts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """32-bit hashes of all shingles (repeats included), and where each text's begin."""
    n = np.diff(firsts)
    counts = np.where(n >= WORDS, n - WORDS + 1, (n > 0).astype(n.dtype))
    begins = np.concatenate(([0], np.cumsum(counts)))
    total = int(begins[-1])
    at = np.arange(total) + np.repeat(firsts[:-1] - begins[:-1], counts)
    length = np.repeat(np.minimum(n, WORDS), counts)
    padded = np.concatenate((words, np.zeros(WORDS, np.uint64)))
    sums = np.zeros(total, np.uint64)
    for k in range(WORDS):
        sums = sums * _BASE + np.where(length > k, padded[at + k], _U(0))
    return (mixed(sums) >> _U(32)).astype(np.uint32), begins


def text_keys(words: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    """Two 64-bit hashes of each text's sequence of words."""
    one = mixed(_spans(words, firsts[:-1], firsts[1:]))
    two = mixed(_spans(mixed(words + _U(1)), firsts[:-1], firsts[1:]) + np.diff(firsts).astype(np.uint64))
    return np.stack([one, two], 1).view(np.int64)
