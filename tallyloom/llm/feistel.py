"""A keyed permutation of an integer range without a lookup table, using a Feistel network with cycle-walking.

The network permutes the smallest domain with an even bit width that covers the range. Out-of-range outputs are
re-encrypted until they fall in range (Black and Rogaway, 2002), which takes fewer than four passes on average.
"""

import hashlib

import numpy as np

_ROUNDS = 8

# The shifts and multipliers of the SplitMix64 finaliser.
_MIXING_STEPS = ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB), (31, 1))


def permute(numbers: np.ndarray, size: int, key: str) -> np.ndarray:
    """Map ``numbers`` through the permutation of ``0, ..., size - 1`` determined by ``key``."""
    if len(numbers) and not 0 <= numbers.min() <= numbers.max() < size:
        raise ValueError(f"only numbers from 0 to {size - 1} can be permuted")
    round_keys = np.frombuffer(
        hashlib.shake_128(key.encode()).digest(8 * _ROUNDS), "<u8"
    )
    half_bits = ((size - 1).bit_length() + 1) // 2
    values = numbers.astype(np.uint64)
    pending = np.arange(len(numbers))
    while len(pending):
        values[pending] = _encrypt(values[pending], half_bits, round_keys)
        pending = pending[values[pending] >= size]
    return values.astype(np.int64)


def _encrypt(values: np.ndarray, half_bits: int, round_keys: np.ndarray) -> np.ndarray:
    mask = (1 << half_bits) - 1
    left, right = values >> half_bits, values & mask
    for round_key in round_keys:
        mixed = right + round_key
        for shift, multiplier in _MIXING_STEPS:
            mixed = (mixed ^ (mixed >> shift)) * multiplier
        left, right = right, left ^ (mixed & mask)
    return left << half_bits | right
