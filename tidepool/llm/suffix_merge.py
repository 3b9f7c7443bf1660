"""Merge sorted runs of suffixes without comparing a known common prefix again.

A run is front-coded: each suffix is stored as the length it shares with the one before and the rest.  A loser tree holds,
for the next suffix of each run, how much of it equals the last suffix that went out.  Of two suffixes, the one that
shares more of it comes first; only if they share equally much are bytes compared, from there on.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

STEP = 16


def front_code(suffixes: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, bytes]:
    """Shared lengths and the rests end to end, of sorted suffixes given as rows of bytes padded with zeros."""
    shared = np.zeros(len(suffixes), np.int64)
    if len(suffixes) > 1:
        differ = suffixes[1:] != suffixes[:-1]
        shared[1:] = np.where(differ.any(axis=1), differ.argmax(axis=1), suffixes.shape[1])
        shared[1:] = np.minimum(shared[1:], np.minimum(lengths[1:], lengths[:-1]))
    column = np.arange(suffixes.shape[1])
    return shared, suffixes[(column >= shared[:, None]) & (column < lengths[:, None])].tobytes()


def decoded(shared: np.ndarray, lengths: np.ndarray, rests: bytes) -> Iterator[tuple[int, bytes]]:
    """(length shared with the suffix before, suffix) of a front-coded run."""
    suffix, at = b"", 0
    for same, length in zip(shared.tolist(), lengths.tolist()):
        end = at + length - same
        suffix, at = suffix[:same] + rests[at:end], end
        yield same, suffix


def common_length(a: bytes, b: bytes, known: int) -> int:
    """Length of the common prefix, of which ``known`` bytes are known."""
    end = min(len(a), len(b))
    while known < end and a[known : known + STEP] == b[known : known + STEP]:
        known += STEP
    while known < end and a[known] == b[known]:
        known += 1
    return min(known, end)


def merge(runs: list[Iterator[tuple[int, bytes]]]) -> tuple[np.ndarray, np.ndarray]:
    """The run that each suffix of the merged order comes from, and its length in common with the one before."""
    size = 1 << max(0, len(runs) - 1).bit_length()
    ended = (-1, b"")
    heads = [next(run, ended) for run in runs] + [ended] * (size - len(runs))
    shares, suffixes = [h[0] for h in heads], [h[1] for h in heads]
    losers = [0] * size

    def play(a: int, b: int) -> tuple[int, int]:
        """Winner and loser; the loser then knows what it shares with the winner."""
        if shares[a] != shares[b]:
            return (a, b) if shares[a] > shares[b] else (b, a)
        known = shares[a]
        if known < 0:
            return a, b
        x, y = suffixes[a], suffixes[b]
        same = common_length(x, y, known)
        if x[same : same + 1] <= y[same : same + 1]:
            shares[b] = same
            return a, b
        shares[a] = same
        return b, a

    winners = [0] * size + list(range(size))
    for i in range(size - 1, 0, -1):
        winners[i], losers[i] = play(winners[2 * i], winners[2 * i + 1])
    winner = winners[1] if size > 1 else 0
    order, common = [], []
    while shares[winner] >= 0:
        order.append(winner)
        common.append(shares[winner])
        shares[winner], suffixes[winner] = next(runs[winner], ended)
        i = (winner + size) >> 1
        while i:
            winner, losers[i] = play(winner, losers[i])
            i >>= 1
    return np.array(order, np.int64), np.array(common, np.int64)
