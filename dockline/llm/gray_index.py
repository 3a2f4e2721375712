"""A hierarchical index for Hamming-distance search over fingerprints in Gray order (Tang et al., 2015).

Adjacent fingerprints in Gray order differ in few bits, so a contiguous range shares most of its high bits. Each node
covers one such range and stores only the shared bits not stored by an ancestor. A search accumulates the distance
as it descends and prunes a subtree as soon as the limit is exceeded; at a leaf, the total is the exact distance.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

FANOUT = 4
# Number of (fingerprint, node) pairs processed per batch.
SEARCH_WIDTH = 2**16


def gray_rank(fingerprints: np.ndarray) -> np.ndarray:
    """Return the position of each unsigned fingerprint in the binary reflected Gray code."""
    ranks = fingerprints.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        ranks ^= ranks >> np.uint64(shift)
    return ranks


@dataclass(frozen=True)
class _Level:
    """A tree level. Node ``i``'s leaf range ends before ``stops[i]``; its children are ``children[i]:children[i + 1]``."""

    masks: np.ndarray
    patterns: np.ndarray
    stops: np.ndarray
    children: np.ndarray


class GrayIndex:
    """An index over unsigned 64-bit fingerprints, with one tree per shard."""

    def __init__(self, fingerprints: np.ndarray, shards: np.ndarray) -> None:
        self._order = np.lexsort((gray_rank(fingerprints), shards))
        self._leaves, shards = fingerprints[self._order], shards[self._order]
        leaf_masks = ~np.zeros_like(self._leaves)
        self._levels = [
            _Level(
                leaf_masks,
                self._leaves,
                np.arange(len(shards)) + 1,
                np.empty(0, np.int64),
            )
        ]
        while (shards[1:] == shards[:-1]).any():
            index_in_shard = np.arange(len(shards)) - np.searchsorted(shards, shards)
            group_starts = np.flatnonzero(index_in_shard % FANOUT == 0)
            self._levels.append(_build_parent_level(self._levels[-1], group_starts))
            shards = shards[group_starts]

    def close_pairs(self, max_distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each same-shard fingerprint pair within ``max_distance`` once, as batches of input indices."""
        queries = np.arange(len(self._leaves))
        roots = np.searchsorted(self._levels[-1].stops, queries, side="right")
        stack = [
            (len(self._levels) - 1, queries, roots, np.zeros(len(queries), np.uint8))
        ]
        while stack:
            height, queries, nodes, distances = stack.pop()
            level = self._levels[height]
            differing_bits = (
                self._leaves[queries] ^ level.patterns[nodes]
            ) & level.masks[nodes]
            distances = distances + np.bitwise_count(differing_bits)
            # Compare each fingerprint only with later ones, so that each pair is emitted once.
            is_candidate = (distances <= max_distance) & (
                level.stops[nodes] > queries + 1
            )
            queries = queries[is_candidate]
            nodes = nodes[is_candidate]
            distances = distances[is_candidate]
            if height == 0:
                yield self._order[queries], self._order[nodes]
                continue
            child_slots = level.children[nodes, None] + np.arange(FANOUT)
            parents, branches = np.nonzero(
                child_slots < level.children[nodes + 1, None]
            )
            child_nodes = child_slots[parents, branches]
            for start in range(0, len(child_nodes), SEARCH_WIDTH):
                batch = slice(start, start + SEARCH_WIDTH)
                stack.append(
                    (
                        height - 1,
                        queries[parents[batch]],
                        child_nodes[batch],
                        distances[parents[batch]],
                    )
                )


def _build_parent_level(child_level: _Level, group_starts: np.ndarray) -> _Level:
    """Build a parent for each group of nodes, moving their shared bits out of the child masks (modified in place)."""
    child_offsets = np.append(group_starts, len(child_level.masks))
    varying_bits = np.bitwise_or.reduceat(
        child_level.patterns, group_starts
    ) ^ np.bitwise_and.reduceat(child_level.patterns, group_starts)
    shared_bits = (
        np.bitwise_and.reduceat(child_level.masks, group_starts) & ~varying_bits
    )
    child_level.masks[:] &= ~np.repeat(shared_bits, np.diff(child_offsets))
    return _Level(
        shared_bits,
        child_level.patterns[group_starts],
        child_level.stops[child_offsets[1:] - 1],
        child_offsets,
    )
