"""Regression trees on binned features, grown level by level from histograms that Spark aggregates over all rows.

Rows are packed once, at one byte per value, and reused across trees. Spark ML's learner instead converts and caches
them for every tree, using several objects per row. As in Spark ML, bins are treated as categories: a split separates
the bins with a lower mean target from the rest.
"""

import sys
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_NUM_BINS = 256
_BLOCK_ROWS = 128
_HISTOGRAM_STATS = ("size", "total", "squares")

# Maps a matrix of shape (packed columns, rows) to the regression target for each row.
Target = Callable[[np.ndarray], np.ndarray]


class Tree(NamedTuple):
    """A regression tree rooted at node 1.

    A split is a (feature, bins) pair. At node n, rows in those bins go to child 2n and the rest to child 2n + 1.
    """

    splits: dict[int, tuple[int, list[int]]]
    sizes: np.ndarray
    means: np.ndarray
    gains: np.ndarray

    def leaves(self, columns: np.ndarray) -> np.ndarray:
        nodes = np.ones(columns.shape[1], np.min_scalar_type(len(self.sizes)))
        for node, (feature, bins) in self.splits.items():
            is_right_bin = np.bincount(bins, minlength=_NUM_BINS) == 0
            nodes += (nodes == node) * (nodes + is_right_bin.take(columns[feature]))
        return nodes.astype(np.intp)

    def explained(self) -> np.ndarray:
        """Return the prediction variance attributed to each feature in proportion to its gain."""
        leaves = [
            node for node in np.flatnonzero(self.sizes) if node not in self.splits
        ]
        variance = np.average(
            np.square(self.means[leaves] - self.means[1]), weights=self.sizes[leaves]
        )
        return variance * self.gains / (self.gains.sum() or 1)

    def as_sql(self, features: Sequence[str], node: int = 1) -> str:
        if node not in self.splits:
            return f"{float(self.means[node])!r}D"
        feature, bins = self.splits[node]
        left_sql, right_sql = (
            self.as_sql(features, 2 * node + side) for side in (0, 1)
        )
        bin_literals = ", ".join(f"{bin_id}D" for bin_id in bins)
        return f"IF({features[feature]} IN ({bin_literals}), {left_sql}, {right_sql})"


def pack_rows(df: DataFrame) -> DataFrame:
    """Pack rows of integers from 0 to 255 into binary blocks."""

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.column_stack(
                [column.to_numpy().astype(np.uint8) for column in batch.columns]
            )
            blocks = [
                values[start : start + _BLOCK_ROWS].tobytes()
                for start in range(0, len(values), _BLOCK_ROWS)
            ]
            yield pa.record_batch([pa.array(blocks, pa.binary())], names=["block"])

    return df.mapInArrow(pack_partition, "block binary")


def fit_tree(
    blocks: DataFrame,
    num_features: int,
    target_fn: Target,
    depth: int,
    min_leaf_rows: int,
) -> Tree:
    """Fit a tree to ``pack_rows`` output with ``num_features`` features and a label. Ties go to the first split."""
    tree = Tree(
        {},
        np.zeros(2 ** (depth + 1)),
        np.zeros(2 ** (depth + 1)),
        np.zeros(num_features),
    )
    for first_node in (2**level for level in range(depth)):
        histograms = _build_histograms(blocks, tree, target_fn, first_node)
        for node in range(first_node, 2 * first_node):
            hist = histograms[:, node - first_node]
            bin_order = np.where(
                hist[0] > 0, hist[1] / np.maximum(hist[0], 1), np.inf
            ).argsort(axis=1, kind="stable")
            left = np.take_along_axis(hist, bin_order[None], axis=2).cumsum(axis=2)
            parent = left[:, :1, -1:]
            right, (count, target_sum, _) = parent - left, parent.ravel()
            if not count:
                continue
            tree.sizes[node], tree.means[node] = count, target_sum / count
            gains = (
                _variance(parent)
                - left[0] / count * _variance(left)
                - right[0] / count * _variance(right)
            )
            gains[np.minimum(left[0], right[0]) < min_leaf_rows] = 0
            feature, split_index = divmod(int(gains.argmax()), _NUM_BINS)
            if gains[feature, split_index] > 0:
                tree.splits[node] = feature, sorted(
                    bin_order[feature, : split_index + 1].tolist()
                )
                tree.gains[feature] += count * gains[feature, split_index]
                for child, stats in enumerate(
                    (left[:, feature, split_index], right[:, feature, split_index]),
                    2 * node,
                ):
                    tree.sizes[child], tree.means[child] = stats[0], stats[1] / stats[0]
        if not tree.sizes[2 * first_node :].any():
            break
    return tree


def _build_histograms(
    blocks: DataFrame, tree: Tree, target_fn: Target, first_node: int
) -> np.ndarray:
    """Aggregate the target's ``_HISTOGRAM_STATS`` by node, feature and bin for the level starting at ``first_node``."""
    num_features = len(tree.gains)

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        stats = np.zeros(
            (len(_HISTOGRAM_STATS), 2 * first_node, num_features, _NUM_BINS)
        )
        for batch in batches:
            columns = (
                np.frombuffer(b"".join(batch["block"].to_pylist()), np.uint8)
                .reshape(-1, num_features + 1)
                .T.copy()
            )
            targets = target_fn(columns)
            offsets = tree.leaves(columns) * _NUM_BINS
            stat_weights = None, targets, np.square(targets)
            for feature in range(num_features):
                cells = offsets + columns[feature]
                for stat, weights in zip(stats, stat_weights, strict=True):
                    stat[:, feature] += np.bincount(
                        cells, weights, 2 * first_node * _NUM_BINS
                    ).reshape(-1, _NUM_BINS)
        stats = stats[:, first_node:].reshape(len(_HISTOGRAM_STATS), -1)
        nonempty_cells = np.flatnonzero(stats[0])
        yield pa.record_batch(
            [nonempty_cells, *(stat[nonempty_cells] for stat in stats)],
            names=["cell", *_HISTOGRAM_STATS],
        )

    partial_stats = blocks.mapInArrow(
        aggregate_partition,
        "cell long, " + ", ".join(f"{name} double" for name in _HISTOGRAM_STATS),
    )
    nonempty_cells, *totals = (
        column.to_numpy()
        for column in partial_stats.groupBy("cell")
        .sum(*_HISTOGRAM_STATS)
        .toArrow()
        .columns
    )
    histograms = np.zeros(
        (len(_HISTOGRAM_STATS), first_node * num_features * _NUM_BINS)
    )
    histograms[:, nonempty_cells] = totals
    return histograms.reshape(
        len(_HISTOGRAM_STATS), first_node, num_features, _NUM_BINS
    )


def _variance(stats: np.ndarray) -> np.ndarray:
    count = np.maximum(stats[0], 1)
    return (stats[2] - stats[1] * stats[1] / count) / count
