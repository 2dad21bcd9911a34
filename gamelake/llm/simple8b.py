"""Simple-8b: varying counts of small integers packed into 64-bit words.

The top 4 bits of a word select how many integers it holds and so their
width. Words never span two blocks of BLOCK integers, and the place of each
block's first word is kept, so blocks can be decoded side by side or alone.
Integers of over 60 bits escape into a pair of words.
"""

from __future__ import annotations

import numpy as np

BLOCK = 128

#: Integers in a word by selector. Selectors 0 and 15 are the two words of an
#: escape: the low 60 bits of an integer, then its high 4 bits.
COUNTS = np.array([1, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1, 0])
WIDTHS = np.array([60, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60, 0])
#: Bits of the integers that most vocabularies stay within.
SHORT = np.array([i.bit_length() for i in range(1 << 16)], dtype=np.uint8)
LOW_60 = np.uint64((1 << 60) - 1)


def bit_lengths(values: np.ndarray) -> np.ndarray:
    """Bits that each unsigned integer needs; 0 for 0."""
    if values.max(initial=0) < len(SHORT):
        return SHORT[values]
    v = values.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        v |= v >> np.uint64(shift)
    return np.bitwise_count(v).astype(np.uint8)


def pack(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Words (uint64) and, for each block, the index of its first word."""
    values = np.ascontiguousarray(values, dtype=np.uint64)
    blocks = -(-len(values) // BLOCK)
    if not blocks:
        return np.zeros(0, np.uint64), np.zeros(0, np.uint32)
    grid = np.zeros((blocks, BLOCK + 60), dtype=np.uint64)  # zeros fill the last word of a block
    grid[:, :BLOCK].flat[: len(values)] = values
    sizes = np.full(blocks, BLOCK)
    sizes[-1] = len(values) - BLOCK * (blocks - 1)

    # The best selector at each place: the most integers that all fit.
    bits = np.zeros(grid.shape, dtype=np.uint8)
    bits[:, :BLOCK] = bit_lengths(grid[:, :BLOCK])
    widest = bits
    best = np.where(bits[:, :BLOCK] > 60, np.uint8(0), np.uint8(14))
    for count in range(2, 61):
        widest = np.maximum(widest[:, :-1], bits[:, count - 1 :])
        if count in COUNTS:
            selector = np.uint8(np.flatnonzero(COUNTS == count)[0])
            best[widest[:, :BLOCK] <= WIDTHS[selector]] = selector

    # From word to word, in all blocks at once.
    first = np.zeros((blocks, BLOCK), dtype=bool)
    row, at = np.arange(blocks), np.zeros(blocks, dtype=np.int64)
    while len(row):
        first[row, at] = True
        at = at + COUNTS[best[row, at]]
        more = at < sizes[row]
        row, at = row[more], at[more]

    row, at = np.nonzero(first)
    selectors = best[row, at]
    place = np.cumsum(1 + (selectors == 0)) - 1 - (selectors == 0)
    words = np.zeros(place[-1] + 1 + (selectors[-1] == 0), dtype=np.uint64)
    flat, start = grid.ravel(), row * (BLOCK + 60) + at
    for selector in np.unique(selectors):
        own = np.flatnonzero(selectors == selector)
        word = np.full(len(own), int(selector) << 60, dtype=np.uint64)
        for j in range(COUNTS[selector]):
            word |= (flat[start[own] + j] & LOW_60) << np.uint64(j * WIDTHS[selector])
        words[place[own]] = word
        if selector == 0:
            words[place[own] + 1] = np.uint64(15 << 60) | flat[start[own]] >> np.uint64(60)
    return words, place[np.flatnonzero(at == 0)].astype(np.uint32)


def unpack(words: np.ndarray, offsets: np.ndarray, n: int) -> np.ndarray:
    """The `n` integers (uint64) of whole blocks from their words."""
    out = np.zeros(len(offsets) * BLOCK + 60, dtype=np.uint64)
    if not len(words):
        return out[:n]
    selectors = (words >> np.uint64(60)).astype(np.int64)
    before = np.cumsum(COUNTS[selectors]) - COUNTS[selectors]
    sizes = np.diff(np.append(offsets, len(words)).astype(np.int64))
    base = np.arange(len(offsets)) * BLOCK
    start = before + np.repeat(base - before[offsets], sizes)
    stop = np.repeat(base + BLOCK, sizes)
    for selector in np.unique(selectors):
        own = np.flatnonzero(selectors == selector)
        if selector == 15:
            out[start[own] - 1] |= words[own] << np.uint64(60)
            continue
        mask = np.uint64((1 << int(WIDTHS[selector])) - 1)
        for j in range(COUNTS[selector]):
            inside = own[start[own] + j < stop[own]]
            out[start[inside] + j] = words[inside] >> np.uint64(j * WIDTHS[selector]) & mask
    return out[:n]
