"""Cutting texts where equal stretches are cut alike.

Every window of ``length`` bytes belongs to the first of the least hashed runs of
``RUN`` bytes in it, its anchor.  Neighbouring windows with the same anchor make a segment, so
two equal windows always lie at the same place of segments with equal anchors.
"""

from __future__ import annotations

import numpy as np

from chapterlens.llm.hashing import BASE, mix

RUN = 24


def run_hashes(raw: np.ndarray) -> np.ndarray:
    """A hash for each run of ``RUN`` bytes, by joining shorter runs."""
    by_length = {1: raw.astype(np.uint64) + np.uint64(1)}
    hashes, length = by_length[1], 1
    while length < RUN:
        step = min(length, RUN - length)
        added = by_length[step][length : len(raw) - step + 1]
        hashes = hashes[: len(added)] * np.uint64(pow(BASE, step, 1 << 64)) + added
        length += step
        by_length[length] = hashes
    return mix(hashes)


def least_in_windows(values: np.ndarray, width: int) -> np.ndarray:
    """The least value of each window of ``width`` values, by doubling the width."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = np.minimum(values[:-step], values[step:])
        done += step
    return values


def segments(raw: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Anchor hash, start and number of windows of each segment; none for a text shorter than ``length``."""
    if len(raw) < length:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    hashes = run_hashes(raw)
    least = least_in_windows(hashes, length - RUN + 1)
    left = hashes[: len(least) - 1] == least[:-1]  # the anchor was the first run of the window before
    starts = np.flatnonzero(np.concatenate([[True], (least[1:] != least[:-1]) | left]))
    return least[starts], starts, np.diff(np.append(starts, len(least)))
