"""Words and word shingles of whole Arrow text columns, hashed with NumPy.

A word is a run of bytes other than space and the control characters 9 to 13; A-Z count as
a-z. All texts of a batch are hashed together over their UTF-8 buffer, so the cost per
document is small and no Python object is made per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WHITESPACE = b" \t\n\x0b\x0c\r"
SHINGLE_WORDS = 5
#: Text bytes hashed at a time; a longer text is hashed alone.
SLICE_BYTES = 2 << 20

_random = np.random.default_rng(20240229)
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[list(WHITESPACE)] = True
_BYTE_VALUE = _random.integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_BYTE_VALUE[ord("A") : ord("Z") + 1] = _BYTE_VALUE[ord("a") : ord("z") + 1]
_BYTE_VALUE[_IS_SPACE] = 0
_PLACE_VALUE = _random.integers(1, 2**63, 64, dtype=np.uint64) | np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_powers: tuple[np.ndarray, np.ndarray] = (np.ones(1, np.uint64), np.ones(1, np.uint64))


def mix64(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values; a bijection."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def _powers_to(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse, modulo 2**64."""
    global _powers
    if len(_powers[0]) < n:
        size = max(n, SLICE_BYTES + 1)
        made = []
        for base in (_BASE, pow(_BASE, -1, 2**64)):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            made.append(np.cumprod(steps, dtype=np.uint64))
        if size > 4 * SLICE_BYTES:  # a very long text: don't keep its tables
            return made[0], made[1]
        _powers = (made[0], made[1])
    return _powers


def slices(texts: pa.Array, most: int = SLICE_BYTES) -> Iterator[tuple[int, pa.Array]]:
    """Consecutive pieces of ``texts`` of about ``most`` bytes, each with the index of its first row."""
    sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    ends, start = np.cumsum(sizes), 0
    while start < len(texts):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + most, "right")))
        yield start, texts.slice(start, stop - start)
        start = stop


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts (null: empty), and the offsets at which each begins and the last ends."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    held = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return held[at[0] : at[-1]], at - at[0]


def word_spans(data: np.ndarray, at: np.ndarray, between: np.ndarray = _IS_SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word in ``data``, and the index of each text's first word (and the end).

    ``between`` says for each of the 256 byte values whether it separates words.
    """
    inside = np.zeros(len(data) + 1, bool)
    np.logical_not(between[data], out=inside[:-1])
    begins = inside[:-1].copy()
    begins[1:] &= ~inside[:-2] if len(data) > 1 else begins[1:]
    edges = at[(at > 0) & (at < len(data))]
    begins[edges] = inside[edges]
    ends = inside[:-1] & ~inside[1:]
    ends[edges - 1] = inside[edges - 1]
    starts = np.flatnonzero(begins)
    return starts, np.flatnonzero(ends) + 1, np.searchsorted(starts, at)


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every word, and the index of each text's first word (and the end)."""
    data, at = utf8(texts)
    starts, ends, first = word_spans(data, at)
    return hash_spans(data, starts, ends), first


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes of each span, with A-Z as a-z."""
    up, down = _powers_to(len(data) + 1)
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUE[data] * up[: len(data)], out=total[1:])
    return mix64((total[ends] - total[starts]) * down[starts])


def shingle_hashes(texts: pa.Array, width: int = SHINGLE_WORDS) -> Iterator[np.ndarray]:
    """For each text the sorted distinct hashes of its ``width``-word shingles.

    A text with fewer words has its whole word sequence as the only shingle; one without words
    (or null) has none.
    """
    words, first = word_hashes(texts)
    counts = np.diff(first)
    rolled = np.zeros(max(0, len(words) - width + 1), np.uint64)
    for k in range(width):
        rolled += words[k : k + len(rolled)] * _PLACE_VALUE[k]
    rolled = mix64(rolled)
    for start, count in zip(first[:-1].tolist(), counts.tolist()):
        if count >= width:
            got = np.sort(rolled[start : start + count - width + 1])
            yield got[np.concatenate(([True], got[1:] != got[:-1]))]
        elif count:
            short = (words[start : start + count] * _PLACE_VALUE[:count]).sum(dtype=np.uint64)
            yield mix64(np.array([short + np.uint64(count)], np.uint64))
        else:
            yield np.zeros(0, np.uint64)
