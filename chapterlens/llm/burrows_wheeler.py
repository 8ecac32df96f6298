"""Merging Burrows-Wheeler transforms to find repeated stretches.

Two shards of text are sorted apart.  Their merged order starts as one shard
after the other and is refined: the symbols before all suffixes, taken in the
present order and sorted stably, give the order by a prefix that is longer by
those symbols.  No suffix is compared or sorted again, only the record of which
shard comes next is moved.  Where the symbols or the borders of the turn before
differ, two neighbours have no longer prefix in common, so after enough turns the
borders enclose the suffixes that share a prefix of the length asked for.  For the
same reason a shard need not be sorted by more symbols than that.
"""

from __future__ import annotations

import numpy as np

#: Symbols handled in a turn; two bytes are the widest numbers that NumPy sorts by their digits.
STEP = 2


def join_texts(texts: list[bytes]) -> np.ndarray:
    """Texts one after the other, each followed by a zero; UTF-8 leaves the highest byte values free."""
    joined = np.frombuffer(b"\xff".join([*texts, b""]), np.uint8)
    return joined + np.uint8(1)


def suffix_order(symbols: np.ndarray, length: int) -> np.ndarray:
    """Starts of the rotations of a text, sorted by at least ``length`` symbols.

    The first eight symbols fit one number; from there the length compared doubles.
    """
    size, compared = len(symbols), 1
    keys = symbols.astype(np.uint64)
    while compared < 8:
        keys = keys << np.uint64(8 * compared) | np.roll(keys, -compared)
        compared *= 2
    while True:
        order = np.argsort(keys)
        ranks = np.zeros(size, np.int64)
        np.cumsum(np.diff(keys[order]) != 0, out=ranks[1:])
        if ranks[-1] == size - 1 or compared >= min(length, size):
            return order
        rank = np.empty(size, np.int64)
        rank[order] = ranks
        keys = rank * size + np.roll(rank, -compared)
        compared *= 2


def transform(symbols: np.ndarray, order: np.ndarray) -> np.ndarray:
    """The symbols before each rotation, two in one number."""
    return symbols[order - 2].astype(np.uint16) << np.uint16(8) | symbols[order - 1]


def merge(shards: list[np.ndarray], length: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts in the joined shards, in merged order, and the number of the group that shares ``length`` symbols."""
    orders = [suffix_order(shard, length) for shard in shards]
    transforms = [transform(shard, order) for shard, order in zip(shards, orders)]
    shard_of = np.repeat(np.arange(len(shards), dtype=np.uint8), [len(shard) for shard in shards])
    group = np.zeros(len(shard_of), np.int32)
    before = np.empty(len(shard_of), np.uint16)
    for _ in range(length // STEP):
        for i, symbols in enumerate(transforms):
            before[np.flatnonzero(shard_of == i)] = symbols
        moved = np.argsort(before, kind="stable")
        before, group, shard_of = before[moved], group[moved], shard_of[moved]
        border = (before[1:] != before[:-1]) | (group[1:] != group[:-1])
        group[0] = 0
        np.cumsum(border, out=group[1:])
    starts, offset = np.empty(len(shard_of), np.int64), 0
    for i, order in enumerate(orders):
        starts[shard_of == i] = order + offset
        offset += len(order)
    return starts, group
