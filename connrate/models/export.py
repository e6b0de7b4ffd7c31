"""Export a fitted boosted model as a ``PortableModel`` and score with it in Spark."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassificationModel
from pyspark.sql import Column, Row, SparkSession
from pyspark.sql import functions as F

from connrate import portable
from connrate.functions.features import FEATURES
from connrate.models.encoding import FeatureSlot, describe_feature_slots
from connrate.portable import PortableModel
from connrate.sources.scratch import create_scratch_dir

# Pickle the scoring module by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(portable)


def is_boosted(model: PipelineModel) -> bool:
    """Return whether the pipeline ends in a GBT classifier and can therefore be exported."""
    return isinstance(model.stages[-1], GBTClassificationModel)


def to_portable(model: PipelineModel) -> PortableModel:
    """Return an equivalent ``PortableModel`` with the feature encoding inlined into the splits."""
    if not is_boosted(model):
        raise ValueError("only boosted trees can be exported")
    booster = model.stages[-1]
    slots = describe_feature_slots(model)
    spark = SparkSession.active()
    model_dir = f"{create_scratch_dir(spark, 'export')}/booster"
    booster.save(model_dir)
    trees = [{} for _ in booster.treeWeights]
    for tree_id, node in (
        spark.read.parquet(f"{model_dir}/data").select("treeID", "nodeData").collect()
    ):
        trees[tree_id][node.id] = node
    # Spark's weighted tree predictions sum to half the log odds, hence the factor of 2.
    weighted = zip(trees, booster.treeWeights, strict=True)
    return PortableModel(
        [_export_tree(nodes, 0, slots, 2 * weight) for nodes, weight in weighted]
    )


def portable_score(model: PortableModel) -> Column:
    """Return the exported model's connection success probability, computed with an Arrow UDF."""

    def probabilities(*columns: pa.Array) -> pa.Array:
        values = (column.to_numpy(zero_copy_only=False) for column in columns)
        return pa.array(model.probabilities(dict(zip(FEATURES, values, strict=True))))

    return F.arrow_udf(probabilities, "double")(*FEATURES)


def _export_tree(
    nodes: Mapping[int, Row], node_id: int, slots: Sequence[FeatureSlot], scale: float
) -> dict:
    node = nodes[node_id]
    if node.leftChild < 0:
        return {"log_odds": scale * node.prediction}
    slot, split_values, num_categories = node.split
    feature, by_code, default_value = slots[slot]
    left, right = (
        _export_tree(nodes, child, slots, scale)
        for child in (node.leftChild, node.rightChild)
    )
    if by_code is None:
        return {
            "feature": feature,
            "at_most": split_values[0],
            "yes": left,
            "no": right,
        }

    def goes_left(value: float) -> bool:
        return value in split_values if num_categories > 0 else value <= split_values[0]

    default_left = goes_left(default_value)
    codes = [
        code for code, value in by_code.items() if goes_left(value) != default_left
    ]
    yes, no = (right, left) if default_left else (left, right)
    return {"feature": feature, "among": codes, "yes": yes, "no": no}
