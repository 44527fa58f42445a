"""Tree index for Hamming distance search over fingerprints sorted in Gray code order.

Adjacent fingerprints in Gray order share most of their leading bits. Each node stores the bits
common to all its fingerprints as a mask and a pattern. If a bit is fixed in two nodes and differs
between them, it differs for every pair of their descendants. This lower bound on the distance
grows with depth, and a node pair is pruned once it exceeds the maximum (Tang et al., "Efficient
Processing of Hamming-Distance-Based Similarity-Search Queries over MapReduce", 2015).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

# Up to this node size, brute-force comparison is cheaper than descending further.
_LEAF_SIZE = 16
_PAIR_BATCH_SIZE = 2**12


class TreeLevel:
    """The nodes at one tree depth. Each covers the fingerprints from its start to the next's."""

    def __init__(self, fingerprints: np.ndarray, starts: np.ndarray):
        self.starts = starts
        self.sizes = np.diff(starts, append=len(fingerprints))
        self.pattern = np.bitwise_and.reduceat(fingerprints, starts)
        self.mask = ~(self.pattern ^ np.bitwise_or.reduceat(fingerprints, starts))
        self.children = np.minimum(self.sizes, 2)
        self.first_child = np.cumsum(self.children) - self.children

    def differences(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        shared_mask = self.mask[left] & self.mask[right]
        return np.bitwise_count(
            (self.pattern[left] ^ self.pattern[right]) & shared_mask
        )

    def is_settled(
        self, left: np.ndarray, right: np.ndarray, roots: np.ndarray
    ) -> np.ndarray:
        """Return whether all fingerprints under each node pair are already in one component."""
        low = np.minimum.reduceat(roots, self.starts)
        high = np.maximum.reduceat(roots, self.starts)
        return np.minimum(low[left], low[right]) == np.maximum(high[left], high[right])

    def pairs_below(self, left: np.ndarray, right: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the distinct child pairs of the given node pairs in batches."""
        offsets = np.array([[0, 0, 1, 1], [0, 1, 0, 1]])[:, None, :]
        parents = np.stack([left, right])[:, :, None]
        pairs = self.first_child[parents] + offsets
        pairs = pairs[
            :, (offsets < self.children[parents]).all(axis=0) & (pairs[0] <= pairs[1])
        ]
        for start in range(0, pairs.shape[1], _PAIR_BATCH_SIZE):
            yield pairs[:, start : start + _PAIR_BATCH_SIZE]


def find_component_roots(
    fingerprints: np.ndarray,
    starts: np.ndarray,
    max_distance: int,
    run_pairs: tuple[np.ndarray, np.ndarray] | None = None,
    roots: np.ndarray | None = None,
) -> np.ndarray:
    """Return the lowest index in each unsigned fingerprint's connected component.

    ``starts`` holds the offsets of runs sorted in Gray order. Fingerprints are compared within
    each run, or between the runs indexed by ``run_pairs`` if given. Links extend any existing
    ``roots`` and are merged incrementally, so a dense cluster's pairs are never all materialized.
    """
    levels = [TreeLevel(fingerprints, starts)]
    while (level := levels[-1]).sizes.max() > _LEAF_SIZE:
        splits = np.concatenate(
            [level.starts, (level.starts + level.sizes // 2)[level.sizes > 1]]
        )
        levels.append(TreeLevel(fingerprints, np.sort(splits)))
    # Fingerprint indices per leaf. Short leaves are padded by repeating their last index.
    leaves = level.starts[:, None] + np.minimum(
        np.arange(_LEAF_SIZE), level.sizes[:, None] - 1
    )

    roots = np.arange(len(fingerprints)) if roots is None else roots.copy()
    stack = [(0, *(run_pairs or [np.arange(len(starts))] * 2))]
    while stack:
        depth, left, right = stack.pop()
        level = levels[depth]
        is_candidate = level.differences(left, right) <= max_distance
        is_candidate &= ~level.is_settled(left, right, roots)
        left, right = left[is_candidate], right[is_candidate]
        if level is levels[-1]:
            links = _find_new_links(
                fingerprints, roots, leaves[left], leaves[right], max_distance
            )
            roots = _union_roots(roots, *links)
        else:
            stack += [(depth + 1, *pairs) for pairs in level.pairs_below(left, right)]
    return roots


def _find_new_links(
    fingerprints: np.ndarray,
    roots: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
    distance: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return index pairs from the paired leaves that are within ``distance`` but not connected."""
    diff_bits = fingerprints[left][:, :, None] ^ fingerprints[right][:, None, :]
    is_disconnected = roots[left][:, :, None] != roots[right][:, None, :]
    matches = np.flatnonzero(
        (np.bitwise_count(diff_bits) <= distance) & is_disconnected
    )
    pair, left_offset, right_offset = np.unravel_index(matches, is_disconnected.shape)
    return left[pair, left_offset], right[pair, right_offset]


def _union_roots(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    while (roots[left] != roots[right]).any():
        endpoint_roots = roots[left], roots[right]
        np.minimum.at(roots, np.maximum(*endpoint_roots), np.minimum(*endpoint_roots))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots
