"""Fit boosted trees on a large training set, at a cost independent of category cardinality.

``GBTClassifier`` stores and scans every vector slot of every row at every level of every tree. Here
a row is stored as one bin per feature. Each level is one Spark aggregation of the residuals by node
and bin, and a category's bin is enough to evaluate a split on its one-hot slot.

Thresholds, loss, gains and the returned model type match ``GBTClassifier``. Only tie-breaking
between splits may differ: this picks the first slot, while Spark's choice depends on rounding.
"""

from __future__ import annotations

import json
import re
import time
from collections.abc import Mapping, Sequence
from functools import partial
from operator import add

import numpy as np
from pyspark import RDD, StorageLevel
from pyspark.ml import Estimator
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from connrate.kernels import residual_sums
from connrate.session import estimate_num_partitions
from connrate.sources.files import SharedPath
from connrate.sources.local import create_local_dataframe
from connrate.sources.scratch import create_scratch_dir

_SUPPORTED_PARAMS = {"labelCol", "maxBins", "maxDepth", "maxIter", "seed", "stepSize"}

# Depth is capped because each task's histograms double in size with every level.
_MAX_DEPTH = 8

# Above this many tasks, histograms are merged on the executors before being collected.
_MAX_COLLECTED_SUMS = 64

_NODE_SCHEMA = """treeID int, nodeData struct<
    id: int, prediction: double, impurity: double, impurityStats: array<double>, rawCount: bigint,
    gain: double, leftChild: int, rightChild: int,
    split: struct<featureIndex: int, leftCategoriesOrThreshold: array<double>, numCategories: int>>
"""


def is_supported_classifier(classifier: Estimator) -> bool:
    """Return whether ``fit_boosted_trees`` supports this classifier and all its params."""
    return (
        isinstance(classifier, GBTClassifier)
        and 1 <= classifier.getMaxDepth() <= _MAX_DEPTH
        and {param.name for param in classifier.params if classifier.isSet(param)}
        <= _SUPPORTED_PARAMS
    )


def fit_boosted_trees(
    classifier: GBTClassifier,
    df: DataFrame,
    size: int,
    columns: Mapping[str, int | None],
) -> GBTClassificationModel:
    """Fit the classifier on a materialized DataFrame of ``size`` rows.

    ``df`` must contain the label and the ``columns`` returned by ``get_compact_columns``.
    """
    spark = df.sparkSession
    thresholds = [
        (
            _find_split_thresholds(classifier, df, name)
            if cardinality is None
            else np.arange(cardinality) + 0.5
        )
        for name, cardinality in columns.items()
    ]
    grower = _TreeGrower(
        thresholds, list(columns.values()), size, classifier.getMaxDepth()
    )
    blocks = (
        df.select(*columns, classifier.getLabelCol())
        .repartition(estimate_num_partitions(spark, size))
        .mapInArrow(
            partial(residual_sums.pack, thresholds), residual_sums.PACKED_SCHEMA
        )
        .rdd.map(partial(residual_sums.unpack, len(columns)))
    )
    weights = [1.0] + [classifier.getStepSize()] * (classifier.getMaxIter() - 1)
    trees, cached = [], []
    try:
        for iteration, weight in enumerate(weights):
            cached.append(blocks.persist(StorageLevel.MEMORY_AND_DISK_DESER))
            if iteration and iteration % classifier.getCheckpointInterval() == 0:
                blocks.checkpoint()
            nodes, levels, leaf_means = grower.grow(
                blocks, is_first_tree=iteration == 0
            )
            trees.append(nodes)
            if iteration:
                cached.pop(0).unpersist()
            blocks = blocks.map(
                partial(residual_sums.add_tree, levels, weight * leaf_means)
            )
    finally:
        for rdd in cached:
            rdd.unpersist()
    return _build_spark_model(spark, classifier, trees, weights, grower.slots)


def _find_split_thresholds(
    classifier: GBTClassifier, df: DataFrame, column: str
) -> np.ndarray:
    """Return the classifier's candidate split thresholds for a numeric column.

    A regression tree trained to predict the column from itself uses every candidate threshold.
    """
    tree = DecisionTreeRegressor(
        maxDepth=30, maxBins=classifier.getMaxBins(), seed=classifier.getSeed()
    )
    vector = array_to_vector(F.array(F.col(column).cast("double")))
    model = tree.fit(df.select(vector.alias("features"), F.col(column).alias("label")))
    return np.unique(
        [float(value) for value in re.findall(r"<= (\S+)\)", model.toDebugString)]
    )


class _TreeGrower:
    """Grows trees, tracking each candidate split as a bin range and as a vector slot condition."""

    def __init__(
        self,
        thresholds: Sequence[np.ndarray],
        cardinalities: Sequence[int | None],
        size: int,
        depth: int,
    ) -> None:
        self._starts = np.cumsum([0, *(len(edges) + 1 for edges in thresholds)])
        self._unit = residual_sums.residual_quantization_step(size)
        self._depth = depth
        # Split 0 is a no-op. It is chosen when no split has positive gain, making the node a leaf.
        ranges = [(0, 0, len(thresholds[0]))]
        self._tests = [(-1, [], -1)]
        self.slots = 0
        for feature, cardinality in enumerate(cardinalities):
            if cardinality is None:
                ranges += [
                    (feature, 0, last_bin)
                    for last_bin in range(len(thresholds[feature]))
                ]
                self._tests += [
                    (self.slots, [edge], -1) for edge in thresholds[feature].tolist()
                ]
                self.slots += 1
            else:
                ranges += [
                    (feature, category, category) for category in range(cardinality)
                ]
                self._tests += [
                    (self.slots + category, [1.0], 2) for category in range(cardinality)
                ]
                self.slots += cardinality
        self._ranges = np.array(ranges).T

    def grow(
        self, blocks: RDD, is_first_tree: bool
    ) -> tuple[list[dict], list[np.ndarray], np.ndarray]:
        """Grow the next tree and return its Spark ML nodes, splits per level and leaf means."""
        reduce_depth = 1 if blocks.getNumPartitions() <= _MAX_COLLECTED_SUMS else 2
        levels, best_splits = [], []
        for _ in range(self._depth):
            build_histograms = partial(
                residual_sums.bin_sums, levels, self._starts, self._unit, is_first_tree
            )
            histograms = blocks.mapPartitions(build_histograms).treeReduce(
                add, reduce_depth
            )
            splits, gains, child_stats = zip(
                *map(self._best_split, histograms), strict=True
            )
            levels.append(self._ranges[:, splits])
            best_splits += zip(splits, gains, strict=True)
        leaves = np.concatenate(child_stats) * [1, self._unit, self._unit]
        return (
            self._nodes(best_splits, leaves),
            levels,
            leaves[:, 1] / np.maximum(leaves[:, 0], 1),
        )

    def _best_split(self, histogram: np.ndarray) -> tuple[int, float, np.ndarray]:
        """Return the split with the largest variance reduction, its gain and its child stats."""
        cumulative = np.pad(histogram.cumsum(0), ((1, 0), (0, 0)))
        feature, first, last = self._ranges
        left = (
            cumulative[self._starts[feature] + last + 1]
            - cumulative[self._starts[feature] + first]
        )
        child_stats = np.stack([left, left[0] - left], 1)
        counts = child_stats[..., 0]
        means = child_stats[..., 1] / np.maximum(counts, 1) * self._unit
        gains = (counts / max(counts[0, 0], 1)).prod(1) * (
            means[:, 0] - means[:, 1]
        ) ** 2
        best = gains.argmax()
        return best, gains[best], child_stats[best]

    def _nodes(
        self,
        best_splits: Sequence[tuple[int, float]],
        leaves: np.ndarray,
        index: int = 0,
        node_id: int = 0,
    ) -> list[dict]:
        """Return the nodes of the subtree spanning ``leaves``, in preorder.

        ``index`` is the level-order position of the subtree's root in ``best_splits``.
        """
        split, gain = best_splits[index] if index < len(best_splits) else (0, 0.0)
        left = right = []
        if split:
            left_leaves, right_leaves = np.split(leaves, 2)
            left = self._nodes(best_splits, left_leaves, 2 * index + 1, node_id + 1)
            right = self._nodes(
                best_splits, right_leaves, 2 * index + 2, node_id + 1 + len(left)
            )
        count, total, sum_squares = leaves.sum(0).tolist()
        slot, values, num_categories = self._tests[split]
        node = {
            "id": node_id,
            "prediction": total / count,
            "impurity": max(0.0, sum_squares / count - (total / count) ** 2),
            "impurityStats": [count, total, sum_squares],
            "rawCount": int(count),
            "gain": gain if split else -1.0,
            "leftChild": left[0]["id"] if split else -1,
            "rightChild": right[0]["id"] if split else -1,
            "split": {
                "featureIndex": slot,
                "leftCategoriesOrThreshold": values,
                "numCategories": num_categories,
            },
        }
        return [node, *left, *right]


def _build_spark_model(
    spark: SparkSession,
    classifier: GBTClassifier,
    trees: Sequence[Sequence[dict]],
    weights: Sequence[float],
    num_features: int,
) -> GBTClassificationModel:
    """Write the trees in Spark ML's persistence format and load them as a model.

    Loading is the only way to create a Spark ML model from existing trees.
    """
    model_dir = create_scratch_dir(spark, "booster")
    regressor = DecisionTreeRegressor(
        maxDepth=classifier.getMaxDepth(),
        maxBins=classifier.getMaxBins(),
        seed=classifier.getSeed(),
    )

    def build_metadata(
        class_name: str, estimator: Estimator, **extra_metadata: int
    ) -> str:
        params = {
            param.name: value for param, value in estimator.extractParamMap().items()
        }
        metadata = {
            "class": f"org.apache.spark.ml.{class_name}",
            "timestamp": round(1000 * time.time()),
            "sparkVersion": spark.version,
            "uid": estimator.uid,
            "paramMap": params,
            "defaultParamMap": {},
        }
        return json.dumps(metadata | extra_metadata)

    SharedPath(spark, f"{model_dir}/metadata/part-00000").write_text(
        build_metadata(
            "classification.GBTClassificationModel",
            classifier,
            numFeatures=num_features,
            numTrees=len(trees),
        )
    )
    tree_metadata = build_metadata("regression.DecisionTreeRegressionModel", regressor)
    create_local_dataframe(
        spark,
        [(tree_id, tree_metadata, weight) for tree_id, weight in enumerate(weights)],
        "treeID int, metadata string, weights double",
    ).coalesce(1).write.parquet(f"{model_dir}/treesMetadata")
    nodes = [(tree_id, node) for tree_id, tree in enumerate(trees) for node in tree]
    create_local_dataframe(spark, nodes, _NODE_SCHEMA).coalesce(1).write.parquet(
        f"{model_dir}/data"
    )
    return GBTClassificationModel.load(model_dir)
