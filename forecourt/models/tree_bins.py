"""Feature binning and histogram-based split finding for decision trees."""

from collections import defaultdict
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

# Histogram statistics: row count, total sample weight, and sums of targets and squared targets.
ROWS, WEIGHT, SUM, SQUARES = range(4)
_MIN_GAIN = 1e-15


class Split(NamedTuple):
    """Routes rows in a feature's ``left_bins`` to node ``child`` and the rest to ``child + 1``."""

    gain: float
    feature: int
    left_bins: list[int]
    child: int


class FeatureBins:
    """Bin layout for features with ``sizes`` bins each; the first ``numbers`` features are numeric.

    All bins are flattened into one array of histogram cells, followed by a sentinel cell. A row
    stores one cell index per numeric feature and categorical attribute, and ``columns`` maps each
    feature to the column it reads. An attribute's cell belongs to one of its bundles; in all its
    other bundles the row is implicitly in bin 0, which is never stored.
    """

    def __init__(self, sizes: Sequence[int], columns: Sequence[int], numbers: int):
        self.sizes = np.array(sizes)
        self.columns = np.array(columns)
        self.numbers = numbers
        self.starts = np.cumsum([0, *sizes])
        self.spare = sum(sizes)
        feature_groups = defaultdict(list)
        for feature, size in enumerate(sizes):
            if size > 1:
                feature_groups[feature < numbers, size].append(feature)
        self._alike = list(map(np.array, feature_groups.values()))

    def children(self, splits: dict[int, Split]) -> tuple[np.ndarray, np.ndarray]:
        """Return each node's split column and its child for each cell. Leaves map to themselves."""
        nodes = np.arange(2 * len(splits) + 1)
        columns = np.zeros_like(nodes)
        children = nodes[:, None].repeat(self.spare + 1, axis=1)
        for node, (_, feature, left_bins, left_child) in splits.items():
            columns[node], children[node] = self.columns[feature], left_child + (
                0 not in left_bins
            )
            child_by_bin = children[
                node, self.starts[feature] : self.starts[feature + 1]
            ]
            child_by_bin[:] = left_child + 1
            child_by_bin[left_bins] = left_child
        return columns, children

    def best_split(
        self, histogram: np.ndarray, min_leaf_rows: int
    ) -> tuple[list, tuple | None]:
        """Return a node's totals and best split: (gain, feature, left bins, left sums) or None.

        A bundle's bins are sorted by mean target before splitting. Ties go to the first split.
        """
        total = histogram[:, : self.sizes[0]].sum(axis=1)
        candidates = []
        for features in self._alike:
            bin_order = np.tile(np.arange(self.sizes[features[0]]), (len(features), 1))
            bin_sums = histogram[:, self.starts[features, None] + bin_order]
            if features[0] >= self.numbers:
                bin_sums[..., 0] = total[:, None] - bin_sums.sum(axis=2)
                bin_order = np.argsort(
                    np.where(bin_sums[ROWS], _weighted_mean(bin_sums), np.inf),
                    kind="stable",
                )
                bin_sums = np.take_along_axis(bin_sums, bin_order[None], axis=2)
            left = bin_sums[..., :-1].cumsum(axis=2)
            gains = _compute_split_gains(
                total, left, total[:, None, None] - left, min_leaf_rows
            )
            best_idx, split_idx = np.unravel_index(gains.argmax(), gains.shape)
            if (gain := gains[best_idx, split_idx].item()) >= _MIN_GAIN:
                left_bins = bin_order[best_idx, : split_idx + 1].tolist()
                left_sums = left[:, best_idx, split_idx].tolist()
                candidates.append(
                    (gain, features[best_idx].item(), left_bins, left_sums)
                )
        return total.tolist(), max(
            candidates, key=lambda split: (split[0], -split[1]), default=None
        )


def compute_bin_thresholds(
    values: np.ndarray, weights: np.ndarray, expected_weight: float, max_bins: int
) -> np.ndarray:
    """Return midpoints that split a numeric sample into bins of similar weight, as Spark ML does.

    Any shortfall between the sample's total weight and ``expected_weight`` is counted as zeros.
    """
    values, weights = values[values != 0], weights[values != 0]
    if (zero_weight := expected_weight - weights.sum()) > 100 * np.finfo(
        float
    ).eps * len(values):
        values = np.append(values, 0.0)
        weights = np.append(weights, zero_weight)
    distinct, inverse = np.unique(values, return_inverse=True)
    midpoints = (distinct[:-1] + distinct[1:]) / 2
    if len(midpoints) < max_bins:
        return midpoints
    cum_weights = np.bincount(inverse, weights).cumsum().tolist()
    target = expected_weight / max_bins
    thresholds = []
    for midpoint, current_weight, next_weight in zip(
        midpoints, cum_weights, cum_weights[1:]
    ):
        if abs(current_weight - target) < abs(next_weight - target):
            thresholds.append(midpoint)
            target += expected_weight / max_bins
    return np.array(thresholds)


def _weighted_mean(sums: np.ndarray) -> np.ndarray:
    return sums[SUM] / np.maximum(sums[WEIGHT], 1)


def _compute_split_gains(
    total: np.ndarray, left: np.ndarray, right: np.ndarray, min_leaf_rows: int
) -> np.ndarray:
    """Return the variance reduction of each split.

    The sums of squares cancel out, so the weights, which are exact, are used in their place.
    """

    def variance(sums: np.ndarray) -> np.ndarray:
        weight = np.maximum(sums[WEIGHT], 1)
        return (weight - sums[SUM] * sums[SUM] / weight) / weight

    left_impurity, right_impurity = (
        side[WEIGHT] / total[WEIGHT] * variance(side) for side in (left, right)
    )
    is_valid = (np.minimum(left[ROWS], right[ROWS]) >= min_leaf_rows) & (
        _weighted_mean(left) != _weighted_mean(right)
    )
    return np.where(is_valid, variance(total) - left_impurity - right_impurity, 0)
