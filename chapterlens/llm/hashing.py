"""Hashes of words and word shingles, a whole text at a time."""

from __future__ import annotations

import numpy as np

SPACE = np.zeros(256, bool)
SPACE[list(b" \t\n\x0b\x0c\r")] = True
BASE = 0x9E3779B97F4A7C15
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers evenly (the finalizer of SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers_to(size: int) -> list[np.ndarray]:
    """Powers of the base and of its inverse modulo 2^64."""
    if len(_powers[0]) < size:
        room = max(size, 2 * len(_powers[0]), 1 << 16)
        for i, base in enumerate((BASE, pow(BASE, -1, 1 << 64))):
            factors = np.full(room, base, np.uint64)
            factors[0] = 1
            _powers[i] = np.cumprod(factors)
    return _powers


def stretch_hashes(raw: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of each stretch of bytes, by prefix sums of a polynomial."""
    powers, inverse = _powers_to(len(raw) + 1)
    sums = np.zeros(len(raw) + 1, np.uint64)
    np.cumsum((raw + np.uint64(1)) * powers[: len(raw)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * inverse[starts])


def word_borders(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Where each word starts and ends."""
    letter = np.zeros(len(text) + 2, bool)
    np.logical_not(SPACE[np.frombuffer(text, np.uint8)], out=letter[1:-1])
    borders = np.flatnonzero(letter[1:] != letter[:-1])
    return borders[::2], borders[1::2]


def word_hashes(text: bytes) -> np.ndarray:
    """A hash of each word."""
    return stretch_hashes(np.frombuffer(text, np.uint8), *word_borders(text))


def shingle_hashes(text: bytes, size: int = 5) -> np.ndarray:
    """A hash for each run of ``size`` words, repeats included; a shorter text is one shingle."""
    words = word_hashes(text)
    size = min(size, len(words))
    if not size:
        return words
    count = len(words) - size + 1
    total = np.zeros(count, np.uint64)
    for i in range(size):
        total = (total + words[i : i + count]) * np.uint64(BASE)
    return mix(total)
