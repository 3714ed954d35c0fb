"""Vectorised hashes of the words and word windows of many texts at once (NumPy).

A word is a run of characters other than ASCII white space. Hashes are
polynomials modulo 2**64, so the hash of any window follows from running sums
and costs the same for every window length.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np

CHUNK_BYTES = 500_000  # of text hashed at once; each byte takes many in memory
WHITE_SPACE = np.isin(np.arange(256), [32, *range(9, 14)])
_BYTE_VALUES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 2**64))


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over their range (a bijection)."""
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return values ^ (values >> np.uint64(33))


@lru_cache(maxsize=2)
def _powers(length: int) -> tuple[np.ndarray, np.ndarray]:
    up, down = np.full(length, _BASE), np.full(length, _BASE_INVERSE)
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


def _span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of ``values[start:end]`` for every span, whatever its position."""
    size = 1 << max(10, int(len(values)).bit_length())
    up, down = _powers(size)
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(values * up[:len(values)])))
    return mix((sums[ends] - sums[starts]) * down[starts])


def chunks(sizes: Sequence[int], limit: int = CHUNK_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of consecutive texts of about ``limit`` bytes; a longer text stands alone."""
    start = total = 0
    for i, size in enumerate(sizes):
        if i > start and total + size > limit:
            yield start, i
            start, total = i, 0
        total += size
    if start < len(sizes):
        yield start, len(sizes)


def word_hashes(texts: Sequence[bytes], between: np.ndarray = WHITE_SPACE) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word of the texts, and the position of each text's first word (one more at the end).

    ``between`` says for each byte value whether it separates words.
    """
    data = np.frombuffer(b" " + b" ".join(texts) + b" ", np.uint8)
    space = between[data]
    change = np.flatnonzero(space[1:] != space[:-1]) + 1
    starts, ends = change[::2], change[1::2]
    offsets = np.cumsum([1, *(len(t) + 1 for t in texts)])
    return _span_hashes(_BYTE_VALUES[data], starts, ends), np.searchsorted(starts, offsets)


def window_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """Hash of the ``length`` words from each position; short by ``length - 1`` positions."""
    starts = np.arange(max(0, len(words) - length + 1))
    return _span_hashes(words, starts, starts + length)


def inside(bounds: np.ndarray, length: int, windows: int) -> np.ndarray:
    """Whether each window lies within one text."""
    mask = np.ones(windows, bool)
    for back in range(1, length):
        at = bounds[1:-1] - back
        mask[at[(at >= 0) & (at < windows)]] = False
    return mask


def shingles(words: np.ndarray, bounds: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash and text number of every window of ``length`` words; a shorter text is one shingle of all its words."""
    hashes = window_hashes(words, length)
    whole = np.flatnonzero(inside(bounds, length, len(hashes)))
    sizes = np.diff(bounds)
    short = np.flatnonzero((sizes > 0) & (sizes < length))
    return (np.concatenate((hashes[whole], _span_hashes(words, bounds[short], bounds[short + 1]))),
            np.concatenate((np.searchsorted(bounds, whole, "right") - 1, short)))
