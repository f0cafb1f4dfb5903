"""Simple-8b: integers packed into 64-bit words, each word with as many equal-width fields as fit.

The top four bits of a word select its layout, the other 60 hold the fields, the
first one lowest. An integer that is too wide for any shared layout has a word to
itself, as an escape. Fields never run on from one block of ``BLOCK`` integers into
the next, so decoding can start at any block.
"""

from __future__ import annotations

import numpy as np

BLOCK = 256
# Fields in a word and bits in a field, by selector.
COUNTS = np.array([240, 120, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
BITS = np.array([0, 0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60])


def _selectors(values: np.ndarray, left: np.ndarray) -> np.ndarray:
    """The fullest layout that can start at each value; ``left`` values remain in its block."""
    width = np.searchsorted(np.uint64(1) << np.arange(60, dtype=np.uint64), values, "right").astype(np.uint8)
    widest, span = width, 1  # of the ``span`` values from each one on
    best = np.full(len(values), len(COUNTS) - 1, np.uint8)
    for selector in range(len(COUNTS) - 2, -1, -1):
        count = int(COUNTS[selector])
        if count > len(values):
            break
        while 2 * span <= count:
            widest, span = np.maximum(widest[:-span], widest[span:]), 2 * span
        reach = len(values) - count + 1
        most = np.maximum(widest[:reach], widest[count - span : count - span + reach])
        best[:reach][(most <= BITS[selector]) & (left[:reach] >= count)] = selector
    return best


def encode(values: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Packs consecutive lists of integers below 2**60.

    Returns the words, the number of words of each list, the word each block of a list starts at (counted within
    the list), and the number of blocks of each list.
    """
    values = values.astype(np.uint64)
    if len(values) and int(values.max()) >= 1 << 60:
        raise ValueError("integers of 60 bits at most can be packed")
    begin = np.cumsum(lengths) - lengths
    n_blocks = -(-lengths // BLOCK)
    inside = np.arange(n_blocks.sum()) - np.repeat(np.cumsum(n_blocks) - n_blocks, n_blocks)
    blocks = np.repeat(begin, n_blocks) + BLOCK * inside
    stops = np.minimum(blocks + BLOCK, np.repeat(begin + lengths, n_blocks))
    left = np.repeat(stops, stops - blocks) - np.arange(len(values))
    selectors = _selectors(values, left)

    starts_word = np.zeros(len(values), bool)
    at, until = blocks, stops
    while len(at):  # all blocks advance by a word at a time
        starts_word[at] = True
        at = at + COUNTS[selectors[at]]
        more = at < until
        at, until = at[more], until[more]
    first = np.flatnonzero(starts_word)
    chosen = selectors[first]
    words = chosen.astype(np.uint64) << np.uint64(60)
    for selector in np.unique(chosen):
        where = np.flatnonzero(chosen == selector)
        for k in range(COUNTS[selector] if BITS[selector] else 0):
            words[where] |= values[first[where] + k] << np.uint64(BITS[selector] * k)
    list_word = np.searchsorted(first, np.append(begin, len(values)))
    return words, np.diff(list_word), np.searchsorted(first, blocks) - np.repeat(list_word[:-1], n_blocks), n_blocks


def decode(words: np.ndarray) -> np.ndarray:
    """All integers of some words, in order."""
    selectors = (words >> np.uint64(60)).astype(np.int64)
    counts = COUNTS[selectors]
    begin = np.cumsum(counts) - counts
    out = np.zeros(int(counts.sum()), np.uint64)
    for selector in np.unique(selectors):
        where = np.flatnonzero(selectors == selector)
        mask = np.uint64((1 << int(BITS[selector])) - 1)
        for k in range(COUNTS[selector] if BITS[selector] else 0):
            out[begin[where] + k] = (words[where] >> np.uint64(BITS[selector] * k)) & mask
    return out
