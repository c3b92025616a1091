"""A hierarchical index over one page of 64-bit fingerprints in Gray code order (based on Tang et al., EDBT 2015).

Adjacent fingerprints in Gray code order share many bits. Each node stores the bits common to its whole subtree as a
mask and a pattern. The Hamming distance between two nodes is a lower bound for their descendants, so a pair of
subtrees is pruned as soon as their patterns differ in too many bits.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

_FAN_OUT = 4

# A search holds at most this many node pairs, times the fan-out, per level.
_PAIR_BATCH_SIZE = 1 << 15


class Level(NamedTuple):
    mask: np.ndarray
    pattern: np.ndarray

    def parents(self) -> "Level":
        group_starts = np.arange(0, len(self.mask), _FAN_OUT)
        ones = np.bitwise_and.reduceat(self.pattern, group_starts)
        zeros = np.bitwise_and.reduceat(self.mask & ~self.pattern, group_starts)
        return Level(ones | zeros, ones)


def build_index(fingerprints: np.ndarray) -> list[Level]:
    """Build the index levels bottom-up, from the unsigned ``fingerprints`` at the leaves to the root."""
    levels = [Level(~np.zeros_like(fingerprints), fingerprints)]
    while len(levels[-1].mask) > 1:
        levels.append(levels[-1].parents())
    return levels


def find_hamming_pairs(
    left: list[Level], right: list[Level], max_distance: int, exact_mask: int = 0
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield index pairs of fingerprints within Hamming distance ``max_distance`` that agree on all ``exact_mask`` bits.

    Pairs are yielded in batches of bounded size. A self-join yields each pair once.
    """
    root = np.zeros(1, np.intp)
    stack = [(len(left) - 1, root, len(right) - 1, root)]
    while stack:
        left_height, left_idx, right_height, right_idx = stack.pop()
        left_level = left[left_height]
        right_level = right[right_height]
        diff_bits = (
            (left_level.pattern[left_idx] ^ right_level.pattern[right_idx])
            & left_level.mask[left_idx]
            & right_level.mask[right_idx]
        )
        is_candidate = (np.bitwise_count(diff_bits) <= max_distance) & (
            diff_bits & np.uint64(exact_mask) == 0
        )
        if left is right and left_height == right_height:
            is_candidate &= (
                left_idx <= right_idx if left_height else left_idx < right_idx
            )
        left_idx = left_idx[is_candidate]
        right_idx = right_idx[is_candidate]
        if left_height == right_height == 0:
            yield left_idx, right_idx
            continue
        if left_height >= right_height:
            left_height -= 1
            left_idx, right_idx = _expand_children(
                left_idx, right_idx, left[left_height]
            )
        else:
            right_height -= 1
            right_idx, left_idx = _expand_children(
                right_idx, left_idx, right[right_height]
            )
        for start in range(0, len(left_idx), _PAIR_BATCH_SIZE):
            batch = slice(start, start + _PAIR_BATCH_SIZE)
            stack.append((left_height, left_idx[batch], right_height, right_idx[batch]))


def _expand_children(
    nodes: np.ndarray, paired_nodes: np.ndarray, child_level: Level
) -> tuple[np.ndarray, np.ndarray]:
    children = (nodes[:, None] * _FAN_OUT + np.arange(_FAN_OUT)).ravel()
    in_bounds = children < len(child_level.mask)
    return children[in_bounds], np.repeat(paired_nodes, _FAN_OUT)[in_bounds]
