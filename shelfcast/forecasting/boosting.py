"""Histogram-based training of MLlib gradient-boosted regression trees, aggregated per block."""

from __future__ import annotations

import json
import math
import sys
import time
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.forecasting.histograms import Level, Residuals, Splits, compute_bin_edges
from shelfcast.sources.scratch import create_scratch_folder, scratch_scope

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# The learning rate is the fraction of the residual that a tree corrects, but MLlib fits each
# tree after the first to twice the residual (the negative gradient of the squared error).
GRADIENT_PER_RESIDUAL = 2

# Relative tolerance for ties, so floating-point summation order never decides a split.
_ROUNDING_TOLERANCE = 1e-9

_INT = pa.int32()
_DOUBLE = pa.float64()
_DOUBLES = pa.list_(pa.float64())
_SPLIT_FIELDS = {
    "featureIndex": _INT,
    "leftCategoriesOrThreshold": _DOUBLES,
    "numCategories": _INT,
}
_NODE_FIELDS = {
    "id": _INT,
    "prediction": _DOUBLE,
    "impurity": _DOUBLE,
    "impurityStats": _DOUBLES,
    "rawCount": pa.int64(),
    "gain": _DOUBLE,
    "leftChild": _INT,
    "rightChild": _INT,
    "split": pa.struct(_SPLIT_FIELDS),
}
_TREE_METADATA_SCHEMA = pa.struct(
    {"treeID": _INT, "metadata": pa.string(), "weights": _DOUBLE}
)
_NODE_DATA_SCHEMA = pa.struct({"treeID": _INT, "nodeData": pa.struct(_NODE_FIELDS)})


@dataclass
class _Node:
    weight: float
    mean: float
    gain: float = -1.0
    split: tuple[int, int, int] | None = None


class HistogramRegressor(GBTRegressor):
    """`GBTRegressor` limited to squared error, integer weights and no row or feature subsampling.

    It follows MLlib's training rules and returns the same model type. MLlib traverses the tree for
    every row at every level, whereas this aggregates only the smaller child of each split and
    derives its sibling by histogram subtraction from the parent.
    """

    def _fit(self, dataset: DataFrame) -> GBTRegressionModel:
        rows = self._rows(dataset, vector_to_array(F.col(self.getFeaturesCol())))
        return self._fit_rows(rows, rows)

    def fit_columns(
        self, df: DataFrame, features: Sequence[str], n_partitions: int
    ) -> GBTRegressionModel:
        """Fit directly on the `features` columns, avoiding the cost of assembling a vector.

        Bin edges use the stored layout of `df`, before it is repartitioned into `n_partitions`.
        """
        feature_array = F.array(*(F.col(name).cast("double") for name in features))
        partitioned_df = df.repartition(n_partitions, *features).sortWithinPartitions(
            *features
        )
        return self._fit_rows(
            self._rows(df, feature_array), self._rows(partitioned_df, feature_array)
        )

    def _rows(self, df: DataFrame, features: Column) -> DataFrame:
        return df.select(
            features.alias("features"),
            F.col(self.getWeightCol()).cast("bigint").alias("weight"),
            F.col(self.getLabelCol()).cast("double").alias("label"),
        )

    def _fit_rows(
        self, rows: DataFrame, partitioned_df: DataFrame
    ) -> GBTRegressionModel:
        stats_df = rows.agg(F.count("*"), F.sum("weight"), F.max(F.size("features")))
        n_rows, total_weight, n_features = stats_df.first()
        min_leaf_weight = max(1, total_weight * self.getMinWeightFractionPerNode())
        tree_weights = [1.0] + [self.getStepSize()] * (self.getMaxIter() - 1)
        with scratch_scope() as scope:
            edges = compute_bin_edges(
                rows, n_features, min(self.getMaxBins(), n_rows), total_weight
            )
            residuals = Residuals(partitioned_df, edges)
            scope.callback(residuals.release)
            raw_trees = residuals.run(
                partial(_grow_trees, tree_weights, self.getMaxDepth(), min_leaf_weight)
            )
            trees = [[_Node(**fields) for fields in tree] for tree in raw_trees]
            return self._as_model(rows.sparkSession, trees, tree_weights, edges)

    def _as_model(
        self,
        spark: SparkSession,
        trees: list[list[_Node]],
        shares: list[float],
        edges: list,
    ) -> GBTRegressionModel:
        """Write the trees in MLlib's model format and load them, as MLlib accepts no other form."""

        def build_metadata(kind: str, params: dict, **extra_fields: int) -> str:
            header = {
                "class": f"org.apache.spark.ml.regression.{kind}",
                "uid": self.uid,
            }
            save_info = {
                "timestamp": int(time.time() * 1000),
                "sparkVersion": spark.version,
            }
            param_maps = {"paramMap": params, "defaultParamMap": {}}
            return json.dumps(header | save_info | param_maps | extra_fields)

        params = {param.name: value for param, value in self.extractParamMap().items()}
        model_metadata = build_metadata(
            "GBTRegressionModel", params, numFeatures=len(edges), numTrees=len(trees)
        )
        tree_metadata = build_metadata(
            "DecisionTreeRegressionModel", {"maxDepth": self.getMaxDepth()}
        )
        tree_rows = [
            (tree_id, tree_metadata, weight) for tree_id, weight in enumerate(shares)
        ]
        node_rows = [
            (tree_id, _serialize_node(node_id, node, edges))
            for tree_id, tree in enumerate(trees)
            for node_id, node in enumerate(tree)
        ]
        model_dir = create_scratch_folder(spark)
        spark.range(0, 1, 1, 1).select(F.lit(model_metadata)).write.text(
            (model_dir / "metadata").path
        )
        _create_arrow_dataframe(spark, tree_rows, _TREE_METADATA_SCHEMA).write.parquet(
            (model_dir / "treesMetadata").path
        )
        _create_arrow_dataframe(spark, node_rows, _NODE_DATA_SCHEMA).write.parquet(
            (model_dir / "data").path
        )
        return GBTRegressionModel.read().session(spark).load(model_dir.path)


def _grow_trees(
    shares: list[float], depth: int, least: float, residuals: Residuals
) -> list[list[dict]]:
    """Grow one tree per ensemble weight in `shares`, returning each as a list of node dicts."""
    tree, root_estimate = _grow_tree(residuals, 1, shares[0], depth, least)
    trees = [tree]
    for prev_weight, tree_weight in pairwise(shares):
        leaf_values = {
            node_id: prev_weight * node.mean
            for node_id, node in enumerate(tree)
            if not node.split
        }
        _, largest_leaf = max(
            (tree[node_id].weight, node_id) for node_id in leaf_values
        )
        residuals.subtract(
            _get_splits(tree),
            leaf_values,
            largest_leaf,
            _first_level(root_estimate, least),
        )
        tree, root_estimate = _grow_tree(
            residuals, GRADIENT_PER_RESIDUAL, tree_weight, depth, least
        )
        trees.append(tree)
    return [list(map(vars, nodes)) for nodes in trees]


def _grow_tree(
    residuals: Residuals, scale: int, tree_weight: float, depth: int, least: float
) -> tuple[list[_Node], np.ndarray]:
    """Fit a tree to `scale` times the residuals, with a minimum leaf weight of `least`.

    Also return the estimated root histogram after subtracting the tree scaled by `tree_weight`.
    """
    (root_hist,) = residuals.histograms({}, [0])
    tree, level, root_estimate = (
        [_make_leaf(root_hist[:, 0], scale)],
        {0: root_hist},
        root_hist.copy(),
    )
    for remaining_depth in reversed(range(depth)):
        children = []
        for node_id, hist in level.items():
            means = np.full(hist[0].shape, tree[node_id].mean)
            if best_split := _find_best_split(hist, least):
                gain, feature, last_bin = best_split
                left_id = len(tree)
                tree[node_id].gain, tree[node_id].split = gain * scale**2, (
                    feature,
                    last_bin,
                    left_id,
                )
                tree += [
                    _make_leaf(side, scale)
                    for side in np.hsplit(hist[:, feature], [last_bin + 1])
                ]
                children.append(
                    (
                        *sorted([left_id, left_id + 1], key=lambda i: tree[i].weight),
                        hist,
                    )
                )
                means[feature, : last_bin + 1] = tree[left_id].mean
                means[feature, last_bin + 1 :] = tree[left_id + 1].mean
            if not (best_split and remaining_depth):
                root_estimate[1] -= tree_weight * means * hist[0]
        if not (children and remaining_depth):
            break
        child_hists = residuals.histograms(
            _get_splits(tree), [smaller for smaller, _, _ in children]
        )
        level = {}
        for (smaller, larger, parent_hist), hist in zip(
            children, child_hists, strict=True
        ):
            level |= {
                smaller: hist,
                larger: np.where(parent_hist[0] > hist[0], parent_hist - hist, 0),
            }
    return tree, root_estimate


def _first_level(root_hist: np.ndarray, least: float) -> Level | None:
    """Return the best root split and its smaller child, or None if there is no valid split."""
    if not (best_split := _find_best_split(root_hist, least)):
        return None
    _, feature, last_bin = best_split
    left_weight, right_weight = (
        side.sum() for side in np.split(root_hist[0, feature], [last_bin + 1])
    )
    return {0: (feature, last_bin, 1)}, [1 if left_weight <= right_weight else 2]


def _find_best_split(hist: np.ndarray, least: float) -> tuple[float, int, int] | None:
    """Return (gain, feature, bin) for the largest variance reduction, taking the first on ties."""
    left = hist.cumsum(axis=-1)
    right = left[..., -1:] - left
    left_mean, right_mean = (
        total / np.maximum(weight, 1) for weight, total in (left, right)
    )
    mean_diff = np.abs(left_mean - right_mean)
    is_valid = (np.minimum(left[0], right[0]) >= least) & (
        mean_diff > _ROUNDING_TOLERANCE * np.abs(left_mean)
    )
    gains = is_valid * left[0] * right[0] * (mean_diff / left[0, 0, -1]) ** 2
    if not (max_gain := gains.max()) > 0:
        return None
    return float(max_gain), *divmod(
        int(np.argmax(gains >= max_gain * (1 - _ROUNDING_TOLERANCE))), gains.shape[1]
    )


def _make_leaf(hist: np.ndarray, scale: int) -> _Node:
    weight, residual_sum = hist.sum(axis=-1).tolist()
    return _Node(weight, scale * residual_sum / weight)


def _get_splits(tree: list[_Node]) -> Splits:
    return {node_id: node.split for node_id, node in enumerate(tree) if node.split}


def _create_arrow_dataframe(
    spark: SparkSession, rows: list[tuple], kind: pa.StructType
) -> DataFrame:
    """Create a DataFrame in bulk through Arrow, avoiding per-row conversion in Python workers."""
    return spark.createDataFrame(
        pa.Table.from_struct_array(pa.array(rows, kind))
    ).coalesce(1)


def _serialize_node(at: int, node: _Node, edges: list) -> tuple:
    # Gains are computed without sums of squares, so node impurity (variance) is unknown.
    impurity_stats = [node.weight, node.weight * node.mean, math.nan]
    common_fields = at, node.mean, math.nan, impurity_stats, int(node.weight), node.gain
    if not node.split:
        return *common_fields, -1, -1, (-1, [], -1)
    feature, last_bin, left_id = node.split
    return (
        *common_fields,
        left_id,
        left_id + 1,
        (feature, [edges[feature][last_bin]], -1),
    )
