"""Vectorized word splitting and hashing over Arrow text columns.

A word is a run of bytes other than the six ASCII white-space characters
(space and 0x09 to 0x0D), so splitting never breaks a UTF-8 character. Texts
are worked through in slices of bounded size, each wholly in NumPy.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20

_RNG = np.random.default_rng(20240229)
# Random odd multipliers for a byte's value and its place in the word.
_BYTE = _RNG.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_PLACE = _RNG.integers(1, 2**63, 1 << 14, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_BYTE[_SPACE] = 0
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers (one-to-one)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All UTF-8 bytes of a text array, and where each text begins and ends in them."""
    texts = texts.cast(pa.large_string())
    if texts.null_count:
        texts = texts.fill_null("")
    _, offsets, data = texts.buffers()
    ends = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[ends[0]:ends[-1]], ends - ends[0]


def slices(column: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of rows that hold at most ``max_bytes`` of text together, or one row."""
    _, ends = text_bytes(column)
    start = 0
    while start < len(column):
        stop = int(np.searchsorted(ends, ends[start] + max_bytes, side="right")) - 1
        stop = min(max(stop, start + 1), len(column))
        yield start, stop
        start = stop


def word_spans(raw: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where words begin in ``raw``, and how many words precede each text."""
    inside = ~_SPACE[raw]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    first = ends[:-1][ends[:-1] < len(raw)]
    begins[first] = inside[first]
    starts = np.flatnonzero(begins)
    return starts, np.searchsorted(starts, ends)


def word_hashes(raw: np.ndarray, starts: np.ndarray, fold_case: bool = False) -> np.ndarray:
    """A 64-bit hash of each word; equal words have equal hashes.

    Every byte is multiplied by a random number that depends on its place in
    the word. ``fold_case`` reads A-Z as a-z.
    """
    if not len(starts):
        return np.zeros(0, np.uint64)
    raw = raw[starts[0]:]
    starts = starts - starts[0]
    place = np.arange(len(raw)) - np.repeat(starts, np.diff(np.append(starts, len(raw))))
    values = _BYTE[_LOWER[raw] if fold_case else raw]
    far = place >= len(_PLACE)
    weights = _PLACE[place % len(_PLACE)]
    if far.any():
        weights = np.where(far, mix(weights + place.astype(np.uint64)) | np.uint64(1), weights)
    return mix(np.add.reduceat(values * weights, starts))


def word_hashes_in_parts(raw: np.ndarray, starts: np.ndarray, fold_case: bool = False, part: int = 1 << 17) -> np.ndarray:
    """The same as ``word_hashes``, worked through a bounded number of words at a time."""
    stops = [*starts[part::part], len(raw)]
    return np.concatenate([np.zeros(0, np.uint64), *(word_hashes(raw[:stop], starts[i * part:(i + 1) * part], fold_case) for i, stop in enumerate(stops))])


def windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """A hash of each run of ``width`` consecutive values."""
    n = len(hashes) - width + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total = np.zeros(n, np.uint64)
    for i in range(width):
        total += hashes[i:i + n] * _PLACE[i]
    return mix(total)
