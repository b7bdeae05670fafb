"""A minimal perfect hash over 64-bit keys, in NumPy arrays.

n distinct keys map onto the slots 0 to n - 1 in about four bits a key.  Each
level is a row of bits; a key takes its bit when no other key of that level
wants it, and goes on to the next level otherwise.  A key's slot is the number
of bits set before its own.
"""

from __future__ import annotations

import numpy as np

BITS_PER_KEY = 2


def mix(keys: np.ndarray, seed: int) -> np.ndarray:
    """Scatter 64-bit keys; every seed is another one-to-one mapping."""
    with np.errstate(over="ignore"):
        mixed = keys.astype(np.uint64) + np.uint64((seed + 1) * 0x9E3779B97F4A7C15 % 2**64)
        mixed = (mixed ^ (mixed >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        mixed = (mixed ^ (mixed >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        return mixed ^ (mixed >> np.uint64(31))


def build(keys: np.ndarray) -> dict[str, np.ndarray]:
    """The arrays of the hash over distinct ``keys``: ``bits``, ``ranks`` and ``levels``."""
    left, rows, levels = keys.astype(np.uint64), [], [0]
    while len(left):
        size = -(-BITS_PER_KEY * len(left) // 64) * 64
        wanted = (mix(left, len(levels)) % np.uint64(size)).astype(np.int64)
        alone = np.bincount(wanted, minlength=size) == 1
        rows.append(np.packbits(alone, bitorder="little").view(np.uint64))
        levels.append(levels[-1] + size)
        left = left[~alone[wanted]]
    bits = np.concatenate(rows) if rows else np.zeros(0, np.uint64)
    set_before = np.cumsum(np.bitwise_count(bits), dtype=np.int64) - np.bitwise_count(bits)
    return {"bits": bits, "ranks": set_before, "levels": np.array(levels, np.int64)}


def slots(arrays: dict[str, np.ndarray], keys: np.ndarray) -> np.ndarray:
    """Slot of each key.  A key that was not built in gets any slot, or -1."""
    keys, found = keys.astype(np.uint64), np.full(len(keys), -1, np.int64)
    bits, ranks, levels = arrays["bits"], arrays["ranks"], arrays["levels"]
    for level in range(1, len(levels)):
        size = np.uint64(levels[level] - levels[level - 1])
        at = levels[level - 1] + (mix(keys, level) % size).astype(np.int64)
        word, bit = bits[at // 64], (at % 64).astype(np.uint64)
        taken = (found < 0) & ((word >> bit) & np.uint64(1) == 1)
        below = np.bitwise_count(word & ((np.uint64(1) << bit) - np.uint64(1)))
        found = np.where(taken, ranks[at // 64] + below, found)
    return found
