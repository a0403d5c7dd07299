"""Isolation forest (Liu, Ting and Zhou, 2008): outliers take fewer random splits to isolate."""

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class IsolationForest:
    """A forest stored as (tree, node) arrays. The children of node i are 2i + 1 and 2i + 2.

    Trees are padded to full depth: below a leaf, every point goes left and keeps its path length.
    """

    features: np.ndarray
    splits: np.ndarray
    path_lengths: np.ndarray
    sample_size: int

    @classmethod
    def fit(
        cls,
        points: np.ndarray,
        n_trees: int,
        sample_size: int,
        margin: float,
        seed: int,
    ) -> "IsolationForest":
        """Fit each tree on its own random sample of ``points``, which should be inliers.

        A split may fall up to ``margin`` outside a node's value range. Otherwise a feature that is
        constant in the sample would never be split, and could not isolate outliers.
        """
        rng = np.random.default_rng(seed)
        sample_size = min(sample_size, len(points))
        max_depth = _max_tree_depth(sample_size)
        shape = (n_trees, 2 ** (max_depth + 1) - 1)
        forest = cls(
            np.zeros(shape, int), np.full(shape, np.inf), np.zeros(shape), sample_size
        )

        def build_subtree(tree: int, node: int, depth: int, sample: np.ndarray) -> None:
            if depth == max_depth or len(sample) <= 1:
                leftmost_leaf = ((node + 1) << (max_depth - depth)) - 1
                forest.path_lengths[tree, leftmost_leaf] = depth + _average_path_length(
                    len(sample)
                )
                return
            feature = forest.features[tree, node] = rng.integers(points.shape[1])
            values = sample[:, feature]
            split = rng.uniform(values.min() - margin, values.max() + margin)
            forest.splits[tree, node] = split
            build_subtree(tree, 2 * node + 1, depth + 1, sample[values <= split])
            build_subtree(tree, 2 * node + 2, depth + 1, sample[values > split])

        for tree in range(n_trees):
            build_subtree(
                tree, 0, 0, points[rng.permutation(len(points))[:sample_size]]
            )
        return forest

    def scores(self, points: np.ndarray) -> np.ndarray:
        """Return anomaly scores between 0 and 1. Inliers score about 0.5 or less."""
        row_idx = np.arange(len(points))
        total_length = np.zeros(len(points))
        for features, splits, path_lengths in zip(
            self.features, self.splits, self.path_lengths
        ):
            nodes = np.zeros(len(points), int)
            for _ in range(_max_tree_depth(self.sample_size)):
                nodes = (
                    2 * nodes + 1 + (points[row_idx, features[nodes]] > splits[nodes])
                )
            total_length += path_lengths[nodes]
        return 2 ** -(
            total_length
            / len(self.features)
            / max(_average_path_length(self.sample_size), 1)
        )


def _max_tree_depth(sample_size: int) -> int:
    return max(sample_size - 1, 0).bit_length()


def _average_path_length(n_points: int) -> float:
    """Return the expected number of additional splits needed to isolate one of ``n_points``."""
    return 2 * sum(1 / k for k in range(2, n_points + 1))
