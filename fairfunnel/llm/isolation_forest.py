"""Isolation forest (Liu, Ting and Zhou, 2008), which detects anomalies as points isolated by few random splits."""

import math
from dataclasses import dataclass

import numpy as np


def expected_depth(n_points: int) -> float:
    """Return the expected number of random splits needed to isolate one of ``n_points`` points."""
    return 2 * sum(1 / k for k in range(2, n_points + 1))


@dataclass(frozen=True)
class IsolationForest:
    """A forest of complete binary trees, one per array row, where node ``i`` has children ``2i`` and ``2i + 1``.

    Split thresholds below a leaf are infinite, so a point descends to the leaf's leftmost descendant on the
    last level. That node stores the leaf's path length, normalized by the expected path length.
    """

    features: np.ndarray
    cuts: np.ndarray
    path_lengths: np.ndarray

    @classmethod
    def fit(
        cls,
        points: np.ndarray,
        n_trees: int = 100,
        points_per_tree: int = 256,
        seed: int = 0,
    ) -> "IsolationForest":
        """Fit each tree on its own random sample, which must contain at least two points."""
        rng = np.random.default_rng(seed)
        n_points = min(points_per_tree, len(points))
        max_depth = math.ceil(math.log2(n_points))
        shape = (n_trees, 1 << max_depth)
        forest = cls(np.zeros(shape, np.int64), np.full(shape, np.inf), np.zeros(shape))

        def build_subtree(
            tree: int, node: int, depth: int, samples: np.ndarray
        ) -> None:
            splittable_features = (
                np.flatnonzero(np.ptp(samples, axis=0))
                if len(samples) > 1 and depth < max_depth
                else []
            )
            if not len(splittable_features):
                path_length = (depth + expected_depth(len(samples))) / expected_depth(
                    n_points
                )
                forest.path_lengths[tree, (node << max_depth - depth) - shape[1]] = (
                    path_length
                )
                return
            feature = forest.features[tree, node] = rng.choice(splittable_features)
            values = samples[:, feature]
            threshold = forest.cuts[tree, node] = rng.uniform(
                values.min(), values.max()
            )
            build_subtree(tree, 2 * node, depth + 1, samples[values <= threshold])
            build_subtree(tree, 2 * node + 1, depth + 1, samples[values > threshold])

        for tree in range(n_trees):
            build_subtree(tree, 1, 0, rng.choice(points, n_points, replace=False))
        return forest

    def anomaly_scores(self, points: np.ndarray) -> np.ndarray:
        """Return anomaly scores between 0 and 1. Inliers score about 0.5 or less."""
        n_trees, n_leaves = self.cuts.shape
        trees = np.arange(n_trees)
        nodes = np.ones((len(points), n_trees), np.int64)
        for _ in range(n_leaves.bit_length() - 1):
            nodes = 2 * nodes + (
                np.take_along_axis(points, self.features[trees, nodes], 1)
                > self.cuts[trees, nodes]
            )
        return 2 ** -self.path_lengths[trees, nodes - n_leaves].mean(axis=1)
