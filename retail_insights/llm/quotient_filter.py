"""Compact exact counters of whole-number keys.

Keys are first scrambled by an invertible permutation, so that they spread evenly whatever they mean.
The leading bits of a scrambled key are its quotient, the others its remainder. A filter keeps its keys
in order: one bit string tells how many keys each quotient has, and only the remainders and counts are
stored beside it. As remainders are kept in full, no two keys are ever confused.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np

FACTORS = (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9)  # any odd numbers do
MANY = 255  # counts from here on are stored in full


def scramble(keys: np.ndarray, bits: int) -> np.ndarray:
    """A permutation of the numbers below ``2**bits``."""
    mask, half = np.uint64((1 << bits) - 1), np.uint64((bits + 1) // 2)
    for factor in FACTORS:
        keys = keys * np.uint64(factor) & mask
        keys = keys ^ keys >> half
    return keys


def unscramble(keys: np.ndarray, bits: int) -> np.ndarray:
    """What ``scramble`` was given."""
    mask, half = np.uint64((1 << bits) - 1), np.uint64((bits + 1) // 2)
    for factor in reversed(FACTORS):
        keys = keys ^ keys >> half
        keys = keys * np.uint64(pow(factor, -1, 1 << 64)) & mask
    return keys


def pack_filter(keys: np.ndarray, counts: np.ndarray, bits: int) -> bytes:
    """A filter of sorted distinct keys below ``2**bits`` and their counts."""
    size = len(keys)
    quotient_bits = min(bits, max(size.bit_length() - 1, 0))
    rest = bits - quotient_bits
    # The one of the i-th key stands behind i other ones and a zero for each smaller quotient
    ones = np.zeros(size + (1 << quotient_bits), np.uint8)
    ones[(keys >> np.uint64(rest)).astype(np.int64) + np.arange(size)] = 1
    remainders = (keys & np.uint64((1 << rest) - 1)).astype("<u8").view(np.uint8).reshape(size, 8)[:, : -(-rest // 8)]
    parts = (
        np.array([size], "<u4"),
        np.packbits(ones),
        remainders,
        np.minimum(counts, MANY).astype(np.uint8),
        counts[counts >= MANY].astype("<u8"),
    )
    return b"".join(part.tobytes() for part in parts)


def unpack_filter(packed: bytes, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Keys in order and their counts."""
    size = int(np.frombuffer(packed, "<u4", 1)[0])
    quotient_bits = min(bits, max(size.bit_length() - 1, 0))
    rest = bits - quotient_bits
    width, at = -(-rest // 8), 4
    marks = -(-(size + (1 << quotient_bits)) // 8)
    ones = np.flatnonzero(np.unpackbits(np.frombuffer(packed, np.uint8, marks, at)))
    at += marks
    remainders = np.zeros((size, 8), np.uint8)
    remainders[:, :width] = np.frombuffer(packed, np.uint8, size * width, at).reshape(size, width)
    at += size * width
    counts = np.frombuffer(packed, np.uint8, size, at).astype(np.int64)
    counts[counts == MANY] = np.frombuffer(packed, "<u8", offset=at + size).astype(np.int64)
    quotients = (ones - np.arange(size)).astype(np.uint64)
    high = quotients << np.uint64(rest) if rest < 64 else np.zeros(size, np.uint64)
    return high | remainders.view("<u8").ravel(), counts


def merge_counts(parts: Iterable[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Sorted keys of all parts, each once, with their summed counts."""
    every = list(parts)
    if not every:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    keys, counts = (np.concatenate(column) for column in zip(*every))
    order = np.argsort(keys, kind="stable")  # runs that are sorted already are merged
    keys, counts = keys[order], counts[order]
    starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[: len(keys)])
    return keys[starts], np.add.reduceat(counts, starts) if len(keys) else counts
