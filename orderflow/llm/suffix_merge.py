"""Repeated substrings of a set of strings, found by merging the Burrows-Wheeler transforms of shards of it.

Each shard's suffixes are sorted on their own. The merged order is then an interleaving of the shards' orders. It is refined
step by step: taking the transforms' symbols in the present order and sorting them, stably, puts suffixes that agreed in
their first k symbols in the order of their first k + 1. So no suffix is compared with one of another shard. Places where
neighbours part in a step have a common prefix of that many symbols; where none did, an interval of repeats remains.
"""

from __future__ import annotations

import numpy as np

SHARD_SYMBOLS = 1 << 14


class Shard:
    """The sorted suffixes of some strings: the place of each, and the symbol before it (0 at a string's start)."""

    def __init__(self, symbols: np.ndarray, ends: np.ndarray, longest: int):
        """`symbols` are bytes plus one; each string is followed by a 0, at `ends`."""
        ranks = symbols.astype(np.int64) + len(ends)
        ranks[ends] = np.arange(len(ends))
        known = 1
        while True:
            following = np.zeros(len(ranks), dtype=np.int64)
            following[: len(ranks) - known] = ranks[known:] + 1
            pairs = ranks * (int(ranks.max()) + 2 + len(ranks)) + following if known > 1 else ranks * (int(ranks.max()) + 2) + following
            order = np.argsort(pairs)
            new = np.concatenate([[0], np.cumsum(np.diff(pairs[order]) != 0)])
            ranks = np.empty(len(ranks), dtype=np.int64)
            ranks[order] = new
            known *= 2
            if known > longest or new[-1] == len(ranks) - 1:
                break
        self.order = order
        self.before = np.concatenate([[0], symbols[:-1]]).astype(np.uint16)[order]


def repeated_intervals(strings: list[bytes], size: int, shard_symbols: int = SHARD_SYMBOLS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where each substring of `size` bytes starts: string and offset, grouped, and where each group of equal ones begins."""
    lengths = np.array([len(x) for x in strings])
    ends = np.cumsum(lengths + 1) - 1
    symbols = np.zeros(int(ends[-1]) + 1, dtype=np.uint16)
    inside = np.ones(len(symbols), dtype=bool)
    inside[ends] = False
    symbols[inside] = np.frombuffer(b"".join(strings), dtype=np.uint8).astype(np.uint16) + 1

    cuts = [0, *np.flatnonzero(np.diff(ends // shard_symbols)) + 1, len(strings)]
    before, places, shard_of = [], [], []
    for number, (a, b) in enumerate(zip(cuts, cuts[1:])):
        low, high = int(ends[a - 1]) + 1 if a else 0, int(ends[b - 1]) + 1
        shard = Shard(symbols[low:high], ends[a:b] - low, int(lengths[a:b].max()) + 1)
        before.append(shard.before)
        places.append(shard.order + low)
        shard_of.append(np.full(high - low, number, dtype=np.uint16 if len(cuts) < 65_536 else np.int64))
    before, places, interleave = np.concatenate(before), np.concatenate(places), np.concatenate(shard_of)

    # The suffixes that are only a string's end come first, in the strings' order, and differ from each other.
    closing = np.concatenate([np.full(b - a, n, dtype=interleave.dtype) for n, (a, b) in enumerate(zip(cuts, cuts[1:]))])
    closed = len(strings)
    interval = np.zeros(len(symbols), dtype=np.int32)
    taken = np.empty_like(before)
    # In each step the symbols taken are the same ones, so those sorted part at the same places.
    symbol_ends = np.cumsum(np.bincount(before))[1:-1] - closed
    symbol_ends = symbol_ends[(symbol_ends > 0) & (symbol_ends < len(before) - closed)]
    for _ in range(size):
        taken[np.argsort(interleave, kind="stable")] = before
        moved = np.argsort(taken, kind="stable")[closed:]
        within = interval[moved]
        parted = np.ones(len(moved), dtype=bool)
        np.not_equal(within[1:], within[:-1], out=parted[1:])
        parted[symbol_ends] = True
        interleave = np.concatenate([closing, interleave[moved]])
        interval[:closed] = np.arange(closed)
        np.cumsum(parted, out=interval[closed:])
        interval[closed:] += closed - 1

    merged = np.empty_like(places)
    merged[np.argsort(interleave, kind="stable")] = places
    string = np.searchsorted(ends, merged)
    offset = merged - (ends[string] - lengths[string])
    full = offset + size <= lengths[string]
    first = np.flatnonzero(np.diff(interval[full], prepend=-1))
    return string[full], offset[full], first
