"""Vectorised 64-bit hashes of the words of a text, over its UTF-8 bytes."""

from __future__ import annotations

import numpy as np

_rng = np.random.default_rng(20240229)
_BYTE = _rng.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BYTE[65:91] = _BYTE[97:123]  # A-Z count as a-z
_PLACE = _rng.integers(1, 2**63, 4096, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

#: Bytes that belong to words split at ASCII white space.
NOT_SPACE = np.ones(256, dtype=bool)
NOT_SPACE[[32, 9, 10, 11, 12, 13]] = False

#: Bytes that belong to words of ASCII letters, digits and all characters beyond ASCII.
LETTERS = np.zeros(256, dtype=bool)
LETTERS[48:58] = LETTERS[65:91] = LETTERS[97:123] = LETTERS[128:] = True


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over the whole value; one-to-one."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def distinct(values: np.ndarray) -> np.ndarray:
    """The sorted distinct values, like ``np.unique``, which takes several times as long for the hashes of a text."""
    values = np.sort(values, axis=None)
    first = np.ones(len(values), dtype=bool)
    first[1:] = values[1:] != values[:-1]
    return values[first]


def words(text: str | None, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, first byte and end byte of every word; ``inside`` tells which bytes belong to words.

    Words that differ only in the case of A-Z get one hash.
    """
    data = np.frombuffer((text or "").encode("utf-8", "replace"), dtype=np.uint8)
    edge = np.flatnonzero(np.diff(inside[data].astype(np.int8), prepend=0, append=0))
    start, end = edge[::2], edge[1::2]
    if not len(start):
        return np.zeros(0, dtype=np.uint64), start, end
    return spans(data, start, end), start, end


def spans(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """The hash of each stretch ``start..end`` of bytes; stretches are in order, apart and not empty."""
    length = end - start
    begin = np.cumsum(length) - length
    place = np.arange(length.sum()) - np.repeat(begin, length)
    weight = _PLACE[place & 4095]
    if length.max() > 4096:
        weight = weight * (2 * (place >> 12) + 1).astype(np.uint64)
    return mix(np.add.reduceat(_BYTE[data[place + np.repeat(start, length)]] * weight, begin))


def stems(text: str | None, start: np.ndarray, end: np.ndarray, size: int) -> np.ndarray:
    """Hashes of the first ``size`` bytes of the words that ``words`` found in ``text``."""
    data = np.frombuffer((text or "").encode("utf-8", "replace"), dtype=np.uint8)
    out = np.full(len(start), size, dtype=np.uint64)
    for k in range(size):
        at = np.minimum(start + k, end - 1)
        out += np.where(start + k < end, _BYTE[data[at]] * _PLACE[k], np.uint64(0))
    return mix(out)


def shingles(text: str | None, size: int) -> np.ndarray:
    """The sorted distinct hashes of all runs of ``size`` white-space separated words.

    A text of fewer words has one run, of all its words; one without words has none.
    """
    h = words(text, NOT_SPACE)[0]
    if not len(h):
        return h
    n = max(1, len(h) - size + 1)
    out = np.full(n, min(size, len(h)), dtype=np.uint64)
    for k in range(min(size, len(h))):
        out = mix(out * np.uint64(0x9E3779B97F4A7C15) + h[k : k + n])
    return np.unique(out)
