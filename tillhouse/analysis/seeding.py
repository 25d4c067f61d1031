"""Initialize k-means centroids so that fitting needs only one or two passes over the sales.

With random initialization, k-means scans all sales dozens of times, and the result depends on
their partitioning. Instead, a single scan aggregates them into a weighted grid of bounded size, on
which several initializations can be evaluated cheaply.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.model import FEATURES

# Most features are strongly correlated, so the norm nearly determines a sale's feature vector.
_SIGNED_NORM_SQL = (
    f"if(total < 0, -1, 1) * sqrt({' + '.join(f'pow({name}, 2)' for name in FEATURES)})"
)

# The grid's two axes and their bins per natural-log unit. The log scale gives outliers their own
# cells and bounds the grid at 11,100 x 39 cells for all storable values; typical data fills a few
# thousand.
_RESOLUTION = {_SIGNED_NORM_SQL: 256, "double(unit_price)": 1}
_RANDOM_STARTS = 4
_MAX_ITERATIONS = 300


class Grid:
    """The mean features (`points`) and the number of sales (`weights`) of each non-empty cell."""

    def __init__(self, sales: DataFrame):
        bin_cols = [
            F.expr(f"signum({axis}) * ceil(log1p(abs({axis})) * {resolution})")
            for axis, resolution in _RESOLUTION.items()
        ]
        means = (F.expr(f"avg(double({name}))") for name in FEATURES)
        cell_rows = sorted(sales.groupBy(*bin_cols).agg(F.count("*"), *means).collect())
        cell_stats = np.array(cell_rows, dtype=float).reshape(
            -1, len(bin_cols) + 1 + len(FEATURES)
        )
        self.weights = cell_stats[:, len(bin_cols)]
        self.points = cell_stats[:, len(bin_cols) + 1 :]

    def best_centres(self, k: int, seed: int) -> np.ndarray:
        """Run k-means on the grid and return the centroids with the lowest cost.

        Tries one initialization from equal-frequency bins and several from k-means++.
        """
        rng = np.random.default_rng(seed)
        kmeans_pp_inits = [self._spread_out(k, rng) for _ in range(_RANDOM_STARTS)]
        candidates = map(self._settle, [self._band_means(k), *kmeans_pp_inits])
        return min(candidates, key=lambda c: self.weights @ self._gaps(c).min(axis=0))

    def _band_means(self, k: int) -> np.ndarray:
        midpoints = np.cumsum(self.weights) - self.weights / 2
        bin_ids = (midpoints * k / self.weights.sum()).astype(int)
        return self._means(bin_ids, np.repeat(self.points[:1], k, axis=0))

    def _spread_out(self, k: int, rng: np.random.Generator) -> np.ndarray:
        centroids, sampling_weights = [], self.weights
        for _ in range(k):
            sampling_weights = (
                sampling_weights if sampling_weights.any() else self.weights
            )
            centroids.append(
                rng.choice(self.points, p=sampling_weights / sampling_weights.sum())
            )
            sampling_weights = self.weights * self._gaps(centroids).min(axis=0)
        return np.array(centroids)

    def _settle(self, centroids: np.ndarray) -> np.ndarray:
        for _ in range(_MAX_ITERATIONS):
            scores = self.points @ centroids.T - (centroids**2).sum(axis=1) / 2
            previous = centroids
            centroids = self._means(scores.argmax(axis=1), centroids)
            if np.array_equal(previous, centroids):
                break
        return centroids

    def _means(self, labels: np.ndarray, fallback: np.ndarray) -> np.ndarray:
        membership = (labels == np.arange(len(fallback))[:, None]) * self.weights
        sizes = membership.sum(axis=1, keepdims=True)
        return np.where(
            sizes > 0, membership @ self.points / np.maximum(sizes, 1), fallback
        )

    def _gaps(self, centroids) -> np.ndarray:
        return np.array(
            [((self.points - centroid) ** 2).sum(axis=1) for centroid in centroids]
        )
