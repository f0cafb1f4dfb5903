"""Word and shingle hashes of many texts at once, in numpy over Arrow's text buffers."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 2**64)
_SPACE = np.zeros(256, bool)
_SPACE[[32, 9, 10, 11, 12, 13]] = True
SEGMENT = 1 << 20  # bytes hashed at a time


def _powers(base: int, count: int) -> np.ndarray:
    steps = np.full(count, base, np.uint64)
    steps[0] = 1
    return np.cumprod(steps)


_POWERS, _INVERSES = _powers(_BASE, SEGMENT), _powers(_INVERSE, SEGMENT)


def mixed(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """Each value scattered over 64 bits."""
    x = values + np.uint64((seed * _BASE + 0x632BE59BD9B4E019) % 2**64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts, and where each text starts; nulls are empty."""
    texts = texts.fill_null("").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and the number of the first word of each text."""
    inside = ~_SPACE[data]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    cuts = offsets[1:-1][(offsets[1:-1] > 0) & (offsets[1:-1] < len(data))]  # words don't run on into the next text
    first[cuts] = inside[cuts]
    last[cuts - 1] = inside[cuts - 1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes of each span; spans are in order and don't overlap."""
    out = np.empty(len(starts), np.uint64)
    k = 0
    while k < len(starts):
        stop = max(k + 1, int(np.searchsorted(ends, starts[k] + SEGMENT, "right")))
        low, high = int(starts[k]), int(ends[stop - 1])
        if high - low > SEGMENT:  # one word longer than a segment
            value = 0
            for at in range(low, high, SEGMENT):
                part = data[at : min(at + SEGMENT, high)].astype(np.uint64) + np.uint64(1)
                value = (value * 0xD6E8FEB86659FD93 + int((part * _POWERS[: len(part)]).sum(dtype=np.uint64))) % 2**64
            out[k] = value
        else:
            sums = np.zeros(high - low + 1, np.uint64)
            part = data[low:high].astype(np.uint64) + np.uint64(1)
            np.cumsum(part * _POWERS[: high - low], out=sums[1:])
            a, b = starts[k:stop] - low, ends[k:stop] - low
            out[k:stop] = (sums[b] - sums[a]) * _INVERSES[a]
        k = stop
    return mixed(out)


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word, and the number of the first word of each text (and the total)."""
    data, offsets = text_bytes(texts)
    starts, ends, first = word_spans(data, offsets)
    return hash_spans(data, starts, ends), first


def shingle_hashes(hashes: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every run of ``size`` words, and the number of each text's first one.

    A text of fewer words has one shingle, all its words; a text without words has none.
    """
    counts = np.diff(first)
    end = np.repeat(first[1:], counts)
    at = np.arange(len(hashes))
    total = np.zeros(len(hashes), np.uint64)
    for k in range(size):
        there = at + k < end
        total[there] += hashes[at[there] + k] * np.uint64(pow(_BASE, k + 1, 2**64))
    kept = (at + size <= end) | ((np.repeat(counts, counts) < size) & (at == np.repeat(first[:-1], counts)))
    runs = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    return mixed(total[kept], 1), np.concatenate([[0], np.cumsum(runs)])
