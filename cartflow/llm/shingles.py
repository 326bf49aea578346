"""Word and shingle hashes of texts, computed on whole arrays of bytes."""

from __future__ import annotations

import numpy as np

_U = np.uint64
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers evenly (a one-to-one mapping)."""
    x = (x ^ x >> _U(30)) * _U(0xBF58476D1CE4E5B9)
    x = (x ^ x >> _U(27)) * _U(0x94D049BB133111EB)
    return x ^ x >> _U(31)


def factors(count: int, stream: int = 0) -> np.ndarray:
    """Fixed odd factors that look random."""
    return mixed(np.arange(1, count + 1, dtype=np.uint64) * _U(0x9E3779B97F4A7C15) + _U(stream)) | _U(1)


_BY_PLACE = factors(4096, 1)


def word_hashes(text: bytes) -> np.ndarray:
    """A hash of each word of a UTF-8 text, A-Z read as a-z, in order."""
    raw = np.frombuffer(text, dtype=np.uint8)
    space = np.concatenate(([True], _SPACE[raw], [True]))
    starts = np.flatnonzero(space[:-1] & ~space[1:])
    if not len(starts):
        return np.array([], dtype=np.uint64)
    ends = np.flatnonzero(~space[:-1] & space[1:])
    # Letters count from their word's start; what comes before the first word is space.
    lengths = np.diff(starts, append=len(raw))
    raw, space = raw[starts[0]:], space[starts[0] + 1:-1]
    place = np.arange(len(raw)) - np.repeat(starts - starts[0], lengths)
    value = (_LOWER[raw] + _U(1)) * _BY_PLACE[place & 4095] * ((place >> 12).astype(np.uint64) * _U(2) + _U(1))
    value[space] = 0
    return mixed(np.add.reduceat(value, starts - starts[0]) + (ends - starts).astype(np.uint64))


def windows(words: np.ndarray, length: int) -> np.ndarray:
    """A hash of each run of ``length`` words, in order; none if there are fewer."""
    count = len(words) - length + 1
    if count < 1:
        return np.array([], dtype=np.uint64)
    total = np.zeros(count, dtype=np.uint64)
    for i, factor in enumerate(factors(length, 2)):
        total += words[i:i + count] * factor
    return mixed(total)


def shingle_set(text: bytes, length: int) -> np.ndarray:
    """Sorted hashes of the different runs of ``length`` words.

    A shorter text is one run as a whole; a text without words has none.
    """
    words = word_hashes(text)
    return np.unique(windows(words, min(length, len(words)))) if len(words) else words
