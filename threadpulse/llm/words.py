"""Words and word shingles of many texts at once, as 64-bit values.

A word is a maximal run of characters other than ASCII white space, with A-Z
lower-cased.  Its value is a polynomial over its UTF-8 bytes, taken for all
words of a batch from one running sum, so no Python object is made per word.
Equal words have equal values in every process and on every machine.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np

BASE = 0x9E3779B97F4A7C15
WINDOW = 1 << 18  # bytes summed at once; only a single longer word needs more
MASK = (1 << 64) - 1
# Odd multipliers that give each place of a shingle its own weight.
PLACE_WEIGHTS = (0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93, 0xFF51AFD7ED558CCD, 0xA0761D6478BD642F)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    values = values ^ (values >> np.uint64(30))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    values = values ^ (values >> np.uint64(27))
    values = values * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


@lru_cache(maxsize=4)
def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


def text_groups(texts: Sequence[str | None], size: int = 500_000) -> Iterator[Sequence[str | None]]:
    """Consecutive texts of up to ``size`` characters together, or one longer text, to bound what is held at once."""
    first, held = 0, 0
    for i, text in enumerate(texts):
        held += len(text or "")
        if held > size and i > first:
            yield texts[first:i]
            first, held = i, len(text or "")
    if first < len(texts):
        yield texts[first:]


def joined_bytes(texts: Sequence[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts, each followed by a line feed, and where each text begins."""
    parts = [(t or "").encode("utf-8", "replace") for t in texts]
    starts = np.zeros(len(parts) + 1, dtype=np.int64)
    np.cumsum([len(p) + 1 for p in parts], out=starts[1:])
    return np.frombuffer(b"\n".join(parts) + b"\n", dtype=np.uint8), starts


def word_bounds(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end offsets of the words in bytes that end with white space."""
    space = (data == 32) | ((data >= 9) & (data <= 13))
    edges = np.flatnonzero(space[1:] != space[:-1]) + 1
    if not space[0]:
        edges = np.concatenate([[0], edges])
    return edges[0::2], edges[1::2]


def word_values(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The 64-bit value of each word, A-Z counted as a-z."""
    out = np.empty(len(starts), dtype=np.uint64)
    size = 0
    i = 0
    while i < len(starts):
        first = starts[i]
        j = max(i + 1, int(np.searchsorted(ends, first + WINDOW, side="right")))
        chunk = data[first:ends[j - 1]].astype(np.uint64)
        chunk += np.uint64(32) * ((chunk >= 65) & (chunk <= 90)) + np.uint64(1)
        if len(chunk) + 1 > size:
            size = max(len(chunk), min(WINDOW, int(ends[-1] - starts[0]))) + 1
            powers, inverse = _powers(BASE, size), _powers(pow(BASE, -1, 1 << 64), size)
        sums = np.zeros(len(chunk) + 1, dtype=np.uint64)
        np.cumsum(chunk * powers[:len(chunk)], out=sums[1:])
        s, e = starts[i:j] - first, ends[i:j] - first
        out[i:j] = (sums[e] - sums[s]) * inverse[s]
        i = j
    return mix(out)


def words_of(texts: Sequence[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Word values of all texts in order; those of text i are ``values[at[i]:at[i + 1]]``."""
    data, begins = joined_bytes(texts)
    if not len(texts):
        return np.zeros(0, np.uint64), np.zeros(1, np.int64)
    starts, ends = word_bounds(data)
    return word_values(data, starts, ends), np.searchsorted(starts, begins)


def shingle_sets(texts: Sequence[str | None], k: int = 5) -> Iterator[np.ndarray]:
    """For each text the sorted distinct values of its k-word shingles.

    A text of fewer than k words has one shingle, its whole word sequence; a
    text without words (or null) has none.
    """
    for group in text_groups(texts):
        yield from _shingle_sets(group, k)


def _shingle_sets(texts: Sequence[str | None], k: int) -> Iterator[np.ndarray]:
    values, at = words_of(texts)
    if len(values) >= k:
        whole = np.zeros(len(values) - k + 1, dtype=np.uint64)
        for place in range(k):
            weight = PLACE_WEIGHTS[place % len(PLACE_WEIGHTS)] * (2 * (place // len(PLACE_WEIGHTS)) + 1) & MASK
            whole += values[place:len(whole) + place] * np.uint64(weight)
        whole = mix(whole)
    for i in range(len(texts)):
        lo, hi = at[i], at[i + 1]
        if hi - lo >= k:
            found = np.sort(whole[lo:hi - k + 1])
            yield found[np.concatenate([[True], found[1:] != found[:-1]])]
        elif hi > lo:
            short = sum(int(v) * PLACE_WEIGHTS[p % len(PLACE_WEIGHTS)] for p, v in enumerate(values[lo:hi])) + int(hi - lo)
            yield mix(np.array([short & MASK], dtype=np.uint64))
        else:
            yield np.zeros(0, dtype=np.uint64)
