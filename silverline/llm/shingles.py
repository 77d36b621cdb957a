"""64-bit hashes of the distinct word shingles of whole texts, computed on UTF-8 bytes with numpy."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from silverline.llm.common import text_slices

_BASE = np.uint64(0x9E3779B97F4A7C15)  # odd, so that it has an inverse modulo 2**64
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))

_BLANK = np.zeros(256, bool)
_BLANK[[32, 9, 10, 11, 12, 13]] = True
# Byte values as they are, and after lower-casing A-Z; blanks become 0 and so add nothing to a word's hash.
EXACT = np.where(_BLANK, 0, np.arange(1, 257)).astype(np.uint64)
_FOLDED = EXACT.copy()
_FOLDED[65:91] += np.uint64(32)

_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _powers_up_to(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers[0]) < n:
        size = max(n, 1 << 20)
        for slot, base in enumerate((_BASE, _INVERSE)):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[slot] = np.multiply.accumulate(steps)
    return _powers[0][:n], _powers[1][:n]


def mixed(h: np.ndarray, seed: int = 0) -> np.ndarray:
    """A bijective scrambling of 64-bit values (the finaliser of splitmix64)."""
    z = h + np.uint64((seed * 0xD1342543DE82EF95 + 0x9E3779B97F4A7C15) % (1 << 64))
    z = (z ^ (z >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    z = (z ^ (z >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return z ^ (z >> np.uint64(31))


def word_hashes(raw: np.ndarray, offsets: np.ndarray, values: np.ndarray = _FOLDED) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word of a run of texts, and each text's position in that list of words.

    ``values`` says what each byte counts: ``EXACT``, or the same for upper and lower case A-Z.
    """
    if len(raw) == 0:
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    blank = _BLANK[raw]
    starts_here = ~blank
    starts_here[1:] &= blank[:-1]
    firsts = offsets[:-1][offsets[:-1] < offsets[1:]]
    starts_here[firsts] = ~blank[firsts]  # a text's first character never continues the text before it
    starts = np.flatnonzero(starts_here)
    if len(starts) == 0:
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    power, inverse = _powers_up_to(len(raw))
    hashes = np.add.reduceat(values[raw] * power, starts) * inverse[starts]
    return mixed(hashes), np.searchsorted(starts, offsets)


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Per text, the sorted distinct hashes of its shingles of ``width`` words.

    A text with fewer words has one shingle, the whole sequence; a text without words, or a null, has none.
    """
    for _, _, raw, offsets in text_slices(texts):
        words, at = word_hashes(raw, offsets)
        rolled = np.zeros(max(len(words) - width + 1, 0), np.uint64)
        for i in range(width):
            rolled += mixed(words[i:i + len(rolled)], i + 1)
        rolled = mixed(rolled)
        for a, b in zip(at[:-1], at[1:]):
            if b - a >= width:
                yield np.unique(rolled[a:b - width + 1])
            elif b > a:
                parts = [mixed(words[a + i:a + i + 1], i + 1) for i in range(b - a)]
                yield mixed(np.sum(parts, axis=0, dtype=np.uint64), int(b - a))
            else:
                yield np.zeros(0, np.uint64)
