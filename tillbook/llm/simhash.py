"""64-bit SimHash fingerprints and an index for exact search within a Hamming radius."""

from itertools import combinations, pairwise

import numpy as np

from tillbook.llm.arrays import (
    distinct,
    join_sorted,
    build_hash_filter,
    might_contain,
    splitmix64,
)

_NUM_BLOCKS = 5


def fingerprints(
    hashes: np.ndarray, weights: np.ndarray, bounds: np.ndarray
) -> np.ndarray:
    """Compute the SimHash of each non-empty hash sequence by a weighted majority vote per bit."""
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1)
    votes = np.add.reduceat(
        bits * weights.astype(np.uint8)[:, None], bounds[:-1], dtype=np.int32
    )
    total_weights = np.add.reduceat(weights, bounds[:-1])
    return (
        np.packbits(2 * votes > total_weights[:, None], axis=1).view(np.uint64).ravel()
    )


class HammingIndex:
    """Multi-index hashing (Norouzi, Punjani and Fleet, 2012) within groups of fingerprints.

    Two fingerprints within the radius have at least one block that differs by at most
    ``radius // _NUM_BLOCKS`` bits. A search probes every such variant of every block, so there are
    no false negatives.
    """

    def __init__(self, simhashes: np.ndarray, groups: np.ndarray, radius: int):
        self._prints = simhashes
        self._groups = groups
        self._radius = radius
        self._blocks = []
        for low, high in pairwise(
            64 * block // _NUM_BLOCKS for block in range(_NUM_BLOCKS + 1)
        ):
            bits = [1 << bit for bit in range(low, high)]
            mask = np.uint64(sum(bits))
            flip_counts = range(radius // _NUM_BLOCKS + 1)
            flip_masks = np.uint64(
                [sum(subset) for n in flip_counts for subset in combinations(bits, n)]
            )
            keys = splitmix64(self._block_values(simhashes, groups, mask))
            order = np.argsort(keys)
            self._blocks.append(
                (mask, flip_masks, build_hash_filter(keys), keys[order], order)
            )

    def search(
        self, simhashes: np.ndarray, groups: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return all (query, entry) index pairs that are in the same group and within the radius."""
        candidates = []
        for mask, flip_masks, hash_filter, keys, order in self._blocks:
            probes = splitmix64(
                self._block_values(simhashes, groups, mask)[:, None] ^ flip_masks
            ).ravel()
            hits = np.flatnonzero(might_contain(hash_filter, probes))
            hit_indices, key_indices = join_sorted(probes[hits], keys)
            candidates.append(
                hits[hit_indices] // len(flip_masks) * len(self._prints)
                + order[key_indices]
            )
        query_indices, entry_indices = np.divmod(
            distinct(np.concatenate(candidates)), len(self._prints)
        )
        is_match = (
            np.bitwise_count(simhashes[query_indices] ^ self._prints[entry_indices])
            <= self._radius
        )
        is_match &= groups[query_indices] == self._groups[entry_indices]
        return query_indices[is_match], entry_indices[is_match]

    @staticmethod
    def _block_values(
        simhashes: np.ndarray, groups: np.ndarray, mask: np.uint64
    ) -> np.ndarray:
        return (simhashes & mask) ^ splitmix64(groups.view(np.uint64))
