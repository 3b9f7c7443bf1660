"""Sets of word shingles as sorted 64-bit hashes, computed on whole byte arrays."""

from __future__ import annotations

import numpy as np

from tidepool.llm.frames import row_blocks

BLOCK = 1 << 18
WHITE_SPACE = (0x20, *range(0x09, 0x0E))
_MULTIPLIER = 0x9E3779B97F4A7C15


def _powers(base: int, count: int) -> np.ndarray:
    """1, base, base squared and so on, modulo 2**64."""
    out, filled = np.ones(count, np.uint64), 1
    while filled < count:
        more = min(filled, count - filled)
        out[filled : filled + more] = out[:more] * np.uint64(pow(base, filled, 1 << 64))
        filled += more
    return out


class _Tables:
    """Weights of bytes (A-Z as a-z) and of positions."""

    def __init__(self):
        self.byte = np.random.default_rng(7).integers(1, 1 << 63, 256, np.uint64)
        self.byte[65:91] = self.byte[97:123]
        self.space = np.zeros(256, bool)
        self.space[list(WHITE_SPACE)] = True
        self.grow(2 * BLOCK)

    def grow(self, size: int) -> None:
        self.power = _powers(_MULTIPLIER, size)
        self.inverse = _powers(pow(_MULTIPLIER, -1, 1 << 64), size)


_tables = _Tables()


def mixed(x: np.ndarray) -> np.ndarray:
    """Each 64-bit value spread over all bits, one to one."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, runs of bytes between white space, and the offset of each row in them."""
    if len(data) > len(_tables.power):
        _tables.grow(2 * len(data))
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    word = ~_tables.space[data]
    starts, ends = word.copy(), word.copy()
    starts[1:] &= ~word[:-1] | edge[1:-1]
    ends[:-1] &= ~word[1:] | edge[1:-1]
    starts, ends = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_tables.byte[data] * _tables.power[: len(data)], out=sums[1:])
    hashes = mixed((sums[ends] - sums[starts]) * _tables.inverse[starts] + (ends - starts).astype(np.uint64))
    return hashes, np.searchsorted(starts, offsets)


def shingle_hashes(data: np.ndarray, offsets: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the shingles of ``width`` words of each row, in text order with repeats, and the offsets of the rows.

    A row with fewer words has one shingle of all its words, a row without words none.
    """
    words, ends = word_hashes(data, offsets)
    counts = np.diff(ends)
    if not len(words):
        return words, ends
    shingles, padded = np.zeros(len(words), np.uint64), np.concatenate((words, np.zeros(width, np.uint64)))
    for j in range(width):
        shingles = mixed(shingles * np.uint64(31) + padded[j : j + len(words)])
    short = np.flatnonzero((counts > 0) & (counts < width))
    for row in short:
        one = np.full(1, counts[row], np.uint64)
        for word in words[ends[row] : ends[row + 1]]:
            one = mixed(one * np.uint64(31) + word)
        shingles[ends[row]] = one[0]
    kept = np.maximum(counts - width + 1, counts > 0)
    place = np.arange(len(words)) - np.repeat(ends[:-1], counts)
    return shingles[place < np.repeat(kept, counts)], np.concatenate(([0], np.cumsum(kept)))


def shingle_sets(data: np.ndarray, offsets: np.ndarray, width: int) -> list[np.ndarray]:
    """The distinct shingle hashes of each row, sorted."""
    sets = []
    for first, last in row_blocks(offsets, BLOCK):
        hashes, ends = shingle_hashes(data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first], width)
        for start, end in zip(ends[:-1].tolist(), ends[1:].tolist()):
            own = np.sort(hashes[start:end])
            fresh = np.ones(len(own), bool)
            np.not_equal(own[1:], own[:-1], out=fresh[1:])
            sets.append(own[fresh])
    return sets
