"""Cached blocks of binned training data and histogram aggregation for gradient boosting.

Each block holds three arrays: bin indices (one byte per feature and row), weights, and weighted
residuals. Rows stay on the executors. Only histograms are collected, and their size is
independent of the row count.
"""

import gc
import math
import sys
from collections.abc import Callable, Collection, Iterator, Mapping, Sequence
from functools import partial
from itertools import islice, pairwise
from operator import add
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel, cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.operators.running import with_preceding_sum
from shelfcast.sources.scratch import materialize, create_scratch_folder

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Internal node ID -> (feature, last bin routed left, left child ID). The right child is left + 1.
Splits = Mapping[int, tuple[int, int, int]]
# A tree's current splits and the nodes to compute histograms for.
Level = tuple[Splits, Sequence[int]]

_BATCHES_PER_BLOCK = 10
_BLOCKS_PER_GROUP = 4
_TREES_PER_CACHE_REWRITE = 10
_TREES_PER_LINEAGE = 50
_TASKS_PER_MERGE = 64
_LEAVES_PER_WORD = 64
_ROWS_PER_LOOKUP = 4096
_GC_FREEZE_THRESHOLD = 20_000


def compute_bin_edges(
    rows: DataFrame, n_features: int, n_bins: int, weight: int
) -> list[list[float]]:
    """Compute edges for up to `n_bins` quantile bins per feature, given the total `weight`."""
    values_df = rows.select(
        F.posexplode("features").alias("feature", "value"), "weight"
    )
    counts_df = materialize(
        values_df.groupBy("feature", "value").agg(F.sum("weight").alias("weight"))
    )
    cumulative_df = with_preceding_sum(
        counts_df, ["value"], F.col("weight"), "before", by=["feature"]
    )
    weight_per_bin = weight / n_bins
    # An edge falls on a quantile boundary, or is shifted past it by one value per earlier edge.
    bin_number = F.ceil((F.col("before") + F.col("weight") / 2) / weight_per_bin)
    bin_window = Window.partitionBy("feature", bin_number).orderBy("value")
    is_near_boundary = (F.row_number().over(bin_window) <= n_bins) | F.lead(
        "value", 2
    ).over(bin_window).isNull()
    candidates_df = cumulative_df.withColumn("is_near", is_near_boundary).filter(
        "is_near"
    )
    candidates = [[] for _ in range(n_features)]
    for feature, *entry in candidates_df.select(
        "feature", "value", "before", "weight"
    ).collect():
        if entry[0] is None or math.isnan(entry[0]):
            raise ValueError(f"feature {feature} has missing values")
        candidates[feature].append(entry)
    return [
        _compute_feature_edges(sorted(entries), n_bins, weight_per_bin)
        for entries in candidates
    ]


def _compute_feature_edges(
    entries: Sequence[Sequence[float]], n_bins: int, weight_per_bin: float
) -> list[float]:
    edges, target = [], weight_per_bin
    for (prev_value, _, _), (value, preceding_weight, weight) in pairwise(entries):
        if len(entries) <= n_bins or abs(preceding_weight - target) < abs(
            preceding_weight + weight - target
        ):
            edges.append((prev_value + value) / 2)
            target += weight_per_bin
    return edges


class Residuals:
    """Cached residuals of `label` under the current ensemble. Call `release` to unpersist them.

    Rewriting the cache costs more than aggregating a tree level, so updates are batched across
    trees. Between rewrites, pending trees are applied only to the rows being aggregated.
    """

    def __init__(self, rows: DataFrame, edges: Sequence[Sequence[float]]):
        self._spark = rows.sparkSession
        self._shape = (2, len(edges), max(map(len, edges)) + 1)
        self._cached: list[RDD] = []
        self._n_trees = 0
        self._pending: list[tuple] = []
        self._root: np.ndarray | None = None
        self._ahead: tuple[Level | None, np.ndarray | None] = None, None
        schema = "bins binary, weights binary, labels binary"
        blocks = rows.mapInArrow(
            partial(_bin_batches, edges), schema
        ).rdd.mapPartitions(_blocks)
        self._keep(self._stored(blocks) if blocks.getNumPartitions() > 1 else blocks)

    def run(self, func: Callable) -> Any:
        """Call `func` with the residuals.

        A single partition has no histograms to merge, so `func` runs inside its task to avoid a
        driver round trip per tree level.
        """
        blocks, shape = self._cached[-1], self._shape
        if blocks.getNumPartitions() > 1:
            return func(self)
        (result,) = blocks.mapPartitions(
            lambda partition: [func(_LocalResiduals(partition, shape))]
        ).collect()
        return result

    def histograms(self, splits: Splits, nodes: Sequence[int]) -> np.ndarray:
        """Return the sums of weights and weighted residuals by node, feature and bin."""
        prefetched_level, histograms = self._ahead
        if prefetched_level == (splits, nodes):
            return histograms
        if splits:
            return self._sum(self._summing(splits, nodes))
        if self._root is None:
            self._root = self._sum(self._summing(splits, nodes))
        return self._root.copy()

    def subtract(
        self,
        splits: Splits,
        corrections: Mapping[int, float],
        largest_leaf: int,
        prefetch_level: Level | None,
    ) -> None:
        """Subtract each leaf's correction from the residuals of its rows.

        The correction for `largest_leaf` is applied directly to the root histogram, so its rows
        aren't aggregated. The same pass speculatively computes histograms for `prefetch_level`,
        which are used only if it matches the next tree's first level.
        """
        tree = _encode_leaves(splits, corrections, self._shape)
        self._pending.append(tree)
        self._n_trees += 1
        self._ahead = None, None
        if (
            self._n_trees % _TREES_PER_CACHE_REWRITE == 0
            or self._n_trees % _TREES_PER_LINEAGE == 0
        ):
            self._rewrite()
            self._root = self._sum_with(prefetch_level, self._summing({}, [0]))
        elif self._root is not None:
            weights, residuals = self._root[0]
            base_correction = corrections[largest_leaf]
            residuals -= base_correction * weights
            if splits:
                bounds = _compute_node_bounds(splits, self._shape)[largest_leaf]
                residuals -= self._sum_with(
                    prefetch_level,
                    partial(
                        _sum_excess_corrections,
                        tree,
                        base_correction,
                        bounds,
                        self._shape,
                    ),
                )

    def release(self, keep: int = 0) -> None:
        """Unpersist all cached RDDs except the `keep` most recent."""
        while len(self._cached) > keep:
            self._cached.pop(0).unpersist()

    def _summing(self, splits: Splits, nodes: Sequence[int]) -> Callable:
        return partial(
            _compute_histograms, splits, nodes, self._shape, tuple(self._pending)
        )

    def _sum_with(self, prefetch_level: Level | None, summing: Callable) -> np.ndarray:
        if prefetch_level is None:
            return self._sum(summing)
        sums, prefetched_sums = self._sum(
            partial(_aggregate_single_pass, [summing, self._summing(*prefetch_level)])
        )
        self._ahead = prefetch_level, prefetched_sums
        return sums

    def _sum(self, summing: Callable) -> np.ndarray:
        partial_sums = self._cached[-1].mapPartitions(
            partial(_run_with_gc_freeze, summing)
        )
        use_tree_reduce = partial_sums.getNumPartitions() > _TASKS_PER_MERGE
        sums = (
            partial_sums.treeReduce(add)
            if use_tree_reduce
            else sum(partial_sums.collect())
        )
        self.release(keep=1)
        return sums

    def _rewrite(self) -> None:
        blocks = self._cached[-1].mapPartitions(
            partial(_update_partition_residuals, self._pending, self._shape)
        )
        self._pending, self._root = [], None
        self._keep(
            self._stored(blocks) if self._n_trees % _TREES_PER_LINEAGE == 0 else blocks
        )

    def _stored(self, blocks: RDD) -> RDD:
        """Checkpoint the blocks to truncate their lineage, which is serialized with every task."""
        checkpoint_path = (create_scratch_folder(self._spark) / "blocks").path
        blocks.saveAsPickleFile(checkpoint_path, batchSize=1)
        return blocks.context.pickleFile(checkpoint_path, 1).coalesce(
            blocks.getNumPartitions()
        )

    def _keep(self, blocks: RDD) -> None:
        self._cached.append(blocks.persist(StorageLevel.MEMORY_AND_DISK_DESER))


class _LocalResiduals:
    """In-memory counterpart of `Residuals` for use within a single task."""

    def __init__(self, blocks: Iterator, shape: tuple):
        self._blocks, self._shape = list(blocks), shape

    def histograms(self, splits: Mapping, nodes: Sequence) -> np.ndarray:
        return next(_compute_histograms(splits, nodes, self._shape, (), self._blocks))

    def subtract(self, splits: Mapping, corrections: Mapping, *_: Any) -> None:
        tree = _encode_leaves(splits, corrections, self._shape)
        self._blocks = list(
            _update_partition_residuals([tree], self._shape, self._blocks)
        )


def _run_with_gc_freeze(summing: Callable, blocks: Iterator) -> Iterator:
    """Call `summing` with the worker's imported modules excluded from garbage collection.

    Workers run GC after every task, and traversing the modules takes longer than aggregating a
    tree level.
    """
    if len(gc.get_objects()) > _GC_FREEZE_THRESHOLD:
        gc.collect()
        gc.freeze()
    return summing(blocks)


def _aggregate_single_pass(summings: Sequence[Callable], blocks: Iterator) -> Iterator:
    """Run every aggregation in `summings` in a single pass over the blocks."""
    sums = np.zeros(len(summings), object)
    while block_group := list(islice(blocks, _BLOCKS_PER_GROUP)):
        for i, agg_func in enumerate(summings):
            sums[i] += next(agg_func(block_group))
    yield sums


def _bin_batches(edges: Sequence, batches: Iterator) -> Iterator:
    for batch in batches:
        columns = batch["features"].flatten().to_numpy().reshape(-1, len(edges)).T
        bins = np.array(list(map(np.searchsorted, edges, columns)), np.uint8)
        arrays = bins.T, batch["weight"].to_numpy(), batch["label"].to_numpy()
        serialized = [[array.tobytes()] for array in arrays]
        yield pa.record_batch(serialized, ["bins", "weights", "labels"])


def _blocks(batches: Iterator) -> Iterator:
    while batch_group := list(islice(batches, _BATCHES_PER_BLOCK)):
        buffers = map(b"".join, zip(*batch_group, strict=True))
        bins, weights, labels = map(
            np.frombuffer, buffers, (np.uint8, np.int64, np.float64)
        )
        downcast_weights = weights.astype(np.min_scalar_type(weights.max()))
        yield bins.reshape(
            len(weights), -1
        ).T.copy(), downcast_weights, weights * labels


def _get_ancestor_splits(splits: Mapping, nodes: Collection) -> dict:
    """Return the splits on the paths from the root to `nodes`."""
    ancestor_splits = {}
    for node, (feature, last_bin, left) in sorted(splits.items(), reverse=True):
        if any(
            child in nodes or child in ancestor_splits for child in (left, left + 1)
        ):
            ancestor_splits[node] = feature, last_bin, left
    return ancestor_splits


def _iter_node_row_indices(
    bins: np.ndarray, splits: Mapping, nodes: Collection
) -> Iterator:
    """Yield (node, row indices) pairs for `nodes` within a block."""
    stack = [(0, np.ones(bins.shape[1], bool))]
    while stack:
        node, node_mask = stack.pop()
        if node in nodes:
            yield node, np.flatnonzero(node_mask)
        elif node in splits and node_mask.any():
            feature, last_bin, left = splits[node]
            left_mask = bins[feature] <= last_bin
            left_mask &= node_mask
            stack.append((left, left_mask))
            if left + 1 in nodes or left + 1 in splits:
                node_mask ^= left_mask
                stack.append((left + 1, node_mask))


def _compute_histograms(
    splits: Mapping, nodes: Sequence, shape: tuple, pending: Sequence, blocks: Iterator
) -> Iterator:
    _, n_features, n_bins = shape
    leaf_bitmasks = _build_leaf_bitmasks(pending, shape)
    ancestor_splits = _get_ancestor_splits(splits, nodes)
    node_offsets = {node: i * n_bins for i, node in enumerate(nodes)}
    # Pack each weight and residual into a complex number to accumulate both in one operation.
    sums = np.zeros((n_features, len(nodes) * n_bins), complex)
    for block in blocks:
        offsets = np.zeros(1, np.intp)
        if splits:
            if not (
                indices_by_node := dict(
                    _iter_node_row_indices(block[0], ancestor_splits, node_offsets)
                )
            ):
                continue
            offsets = np.repeat(
                [node_offsets[node] for node in indices_by_node],
                list(map(len, indices_by_node.values())),
            )
            row_indices = np.concatenate(list(indices_by_node.values()))
            block = [array.take(row_indices, axis=-1) for array in block]
        bins, weights, residuals = _update_block_residuals(leaf_bitmasks, block)
        packed_stats = weights + 1j * residuals
        for feature_sums, feature_bins in zip(sums, bins, strict=True):
            np.add.at(feature_sums, offsets + feature_bins, packed_stats)
    sums_by_node = sums.reshape(n_features, len(nodes), n_bins).swapaxes(0, 1)
    yield np.stack([sums_by_node.real, sums_by_node.imag], axis=1)


def _sum_excess_corrections(
    tree: tuple, usual: float, box: tuple, shape: tuple, blocks: Iterator
) -> Iterator:
    """Sum weighted corrections per feature and bin, relative to `usual`, the value within `box`."""
    sums = np.zeros(shape[1:])
    leaf_bitmasks = _build_leaf_bitmasks([tree], shape)
    lower, upper = np.array(box, np.uint8).T[..., None]
    for bins, weights, _ in blocks:
        row_indices = np.flatnonzero(((bins < lower) | (bins > upper)).any(axis=0))
        outside_bins = bins.take(row_indices, axis=1)
        weighted_deltas = weights[row_indices] * (
            _compute_corrections(leaf_bitmasks, outside_bins) - usual
        )
        for feature_sums, feature_bins in zip(sums, outside_bins, strict=True):
            feature_sums += np.bincount(feature_bins, weighted_deltas, shape[-1])
    yield sums


def _compute_node_bounds(splits: Mapping, shape: tuple) -> dict[int, tuple]:
    """Return each node's inclusive bin range for every feature."""
    node_bounds = {0: ((0, shape[2] - 1),) * shape[1]}
    for node, (feature, last_bin, left) in sorted(splits.items()):
        parent_bounds = node_bounds[node]
        lower, upper = parent_bounds[feature]
        for child, bin_range in enumerate(
            [(lower, last_bin), (last_bin + 1, upper)], start=left
        ):
            node_bounds[child] = (
                *parent_bounds[:feature],
                bin_range,
                *parent_bounds[feature + 1 :],
            )
    return node_bounds


def _encode_leaves(splits: Mapping, corrections: Mapping, shape: tuple) -> tuple:
    """Encode a tree as leaf bounds and corrections, compact enough to serialize with every task."""
    node_bounds = _compute_node_bounds(splits, shape)
    return np.array([node_bounds[leaf] for leaf in corrections], np.uint8), list(
        corrections.values()
    )


def _build_leaf_bitmasks(trees: Sequence, shape: tuple) -> list[tuple]:
    """Convert trees to (bitmask table, leaf values) pairs, one per 64-bit word of leaves.

    For each feature and bin, a bit is set for every leaf whose bounds include that bin. The
    bitwise AND of a row's masks identifies its leaf. The first value is 0, used if no bit is set.
    """
    feature_indices = np.arange(shape[1])[:, None]
    leaf_bitmasks = []
    for leaf_bounds, corrections in trees:
        for start in range(0, len(leaf_bounds), _LEAVES_PER_WORD):
            chunk_corrections = corrections[start : start + _LEAVES_PER_WORD]
            lower, upper = leaf_bounds[start : start + _LEAVES_PER_WORD].T.astype(
                np.intp
            )
            leaf_bits = np.uint64(1) << np.arange(
                len(chunk_corrections), dtype=np.uint64
            )
            bit_flips = np.zeros((shape[1], shape[2] + 1), np.uint64)
            for bound in lower, upper + 1:
                np.bitwise_xor.at(bit_flips, (feature_indices, bound), leaf_bits)
            leaf_values = np.zeros(_LEAVES_PER_WORD + 1)
            leaf_values[1 : len(chunk_corrections) + 1] = chunk_corrections
            leaf_bitmasks.append(
                (np.bitwise_xor.accumulate(bit_flips, axis=1), leaf_values)
            )
    return leaf_bitmasks


def _compute_corrections(words: Sequence, bins: np.ndarray) -> np.ndarray:
    """Return each row's total correction from the leaf bitmask tables in `words`."""
    bitmasks = np.stack([table for table, _ in words], axis=-1)
    leaf_values = np.concatenate([values for _, values in words])
    offsets = np.arange(len(words)) * (_LEAVES_PER_WORD + 1)
    corrections = np.empty(bins.shape[1])
    for start in range(0, len(corrections), _ROWS_PER_LOOKUP):
        row_slice = slice(start, start + _ROWS_PER_LOOKUP)
        leaf_mask = bitmasks[0].take(bins[0, row_slice], axis=0)
        for table, feature_bins in zip(bitmasks[1:], bins[1:, row_slice], strict=True):
            leaf_mask &= table.take(feature_bins, axis=0)
        _, leaf_indices = np.frexp(leaf_mask.astype(float))
        corrections[row_slice] = np.einsum(
            "ij->i", leaf_values.take(offsets + leaf_indices)
        )
    return corrections


def _update_partition_residuals(
    trees: Sequence, shape: tuple, blocks: Iterator
) -> Iterator:
    return map(
        partial(_update_block_residuals, _build_leaf_bitmasks(trees, shape)), blocks
    )


def _update_block_residuals(words: Sequence, block: Sequence) -> Sequence:
    if not words:
        return block
    bins, weights, residuals = block
    return bins, weights, residuals - weights * _compute_corrections(words, bins)
