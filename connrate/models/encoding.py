"""Encode the seven features as the models' input vector.

The vector has a one-hot block per categorical feature, with a slot for each training category in
descending frequency order, followed by the four numeric features. A null or unseen category is
encoded as an all-zero block.

Spark's tree learners store and scan every slot of every row, including zeros. The 'made_share'
target encoding therefore uses one value per block: the category's connection success rate.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import accumulate
from typing import Literal, NamedTuple, get_args

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import (
    OneHotEncoder,
    OneHotEncoderModel,
    SQLTransformer,
    StringIndexer,
    StringIndexerModel,
    TargetEncoder,
    TargetEncoderModel,
    VectorAssembler,
)
from pyspark.ml.param import Params
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from connrate.functions.arithmetic import sum_columns
from connrate.functions.features import CATEGORY_FEATURES, LABEL, NUMERIC_FEATURES
from connrate.sources.local import create_local_dataframe
from connrate.sources.scratch import broadcast_if_small, materialize_with_metrics

Encoding = Literal["one_hot", "made_share"]

# Target encoding smooths each category's mean towards the global mean with this weight, in rows.
_PRIOR_ROWS = 50.0

# Prefixed to every category, as Spark ML rejects empty labels and reserves one for unseen values.
_CODE_SEPARATOR = "="


class FeatureSlot(NamedTuple):
    """The feature in one vector slot and, if it is categorical, each category's encoded value."""

    feature: str
    by_code: Mapping[str, float] | None = None
    other_codes: float = 0.0


def unpivot_categories(examples: DataFrame, *extra_exprs: str) -> DataFrame:
    """Unpivot the categorical features into ``feature`` and ``category`` columns."""
    values = ", ".join(f"'{name}', {name}" for name in CATEGORY_FEATURES)
    return examples.selectExpr(
        f"stack({len(CATEGORY_FEATURES)}, {values}) AS (feature, category)",
        *extra_exprs,
    )


def index_categories(train: DataFrame) -> DataFrame:
    """Index each feature's categories from 0 by descending frequency, then value; null is last."""
    null_categories = create_local_dataframe(
        train.sparkSession,
        [(name, None, 0) for name in CATEGORY_FEATURES],
        "feature string, category string, train_rows bigint",
    )
    values = unpivot_categories(train, "1L AS train_rows").union(null_categories)
    counts = values.groupBy("feature", "category").agg(*sum_columns("train_rows"))
    window = Window.partitionBy("feature").orderBy(
        F.isnull("category"), F.desc("train_rows"), "category"
    )
    index = (F.row_number().over(window) - 1).alias("category_index")
    return counts.select("feature", index, "category", "train_rows")


def fit_encoder(train: DataFrame, encoding: Encoding = "one_hot") -> PipelineModel:
    """Fit the pipeline that adds the ``features`` vector column."""
    if encoding not in get_args(Encoding):
        raise ValueError(f"the encoding must be one of {get_args(Encoding)}")
    non_null_counts = train.select(
        *(F.count(name).alias(name) for name in CATEGORY_FEATURES)
    ).first()
    present_features = [name for name in CATEGORY_FEATURES if non_null_counts[name]]
    input_cols = [*_suffix_column_names(present_features, "block"), *NUMERIC_FEATURES]
    assembler = VectorAssembler(inputCols=input_cols, outputCol="features")
    return Pipeline(
        stages=[*_build_encoding_stages(present_features, encoding), assembler]
    ).fit(train)


def _build_encoding_stages(features: Sequence[str], encoding: Encoding) -> list[Params]:
    """Build the stages that encode each categorical feature as its block of the vector."""
    if not features:
        return []

    def build_sql_stage(template: str) -> SQLTransformer:
        expressions = ", ".join(map(template.format, features))
        return SQLTransformer(statement=f"SELECT *, {expressions} FROM __THIS__")

    code_cols, index_cols, block_cols = (
        _suffix_column_names(features, suffix) for suffix in ("code", "index", "block")
    )
    indexing_stages = [
        build_sql_stage(f"concat('{_CODE_SEPARATOR}', {{0}}) AS {{0}}_code"),
        StringIndexer(inputCols=code_cols, outputCols=index_cols, handleInvalid="keep"),
    ]
    if encoding == "one_hot":
        return [
            *indexing_stages,
            OneHotEncoder(inputCols=index_cols, outputCols=block_cols),
        ]
    target_encoder = TargetEncoder(
        inputCols=index_cols,
        outputCols=_suffix_column_names(features, "share"),
        labelCol=LABEL,
        smoothing=_PRIOR_ROWS,
        handleInvalid="keep",
    )
    # TargetEncoder marks its output as categorical. Adding 0 drops that metadata so that trees
    # treat the values as continuous.
    return [
        *indexing_stages,
        target_encoder,
        build_sql_stage("{0}_share + 0 AS {0}_block"),
    ]


def _suffix_column_names(features: Sequence[str], suffix: str) -> list[str]:
    return [f"{name}_{suffix}" for name in features]


def get_compact_columns(encoder: PipelineModel) -> dict[str, int | None]:
    """Return the encoder's columns that represent its vector as one scalar per feature, in order.

    Category index columns map to the size of their one-hot block, and numeric columns to None.
    """
    stages = {type(stage): stage for stage in encoder.stages}
    if OneHotEncoderModel not in stages:
        return dict.fromkeys(stages[VectorAssembler].getInputCols())
    indexer = stages[StringIndexerModel]
    block_sizes = zip(
        indexer.getOutputCols(), map(len, indexer.labelsArray), strict=True
    )
    return dict(block_sizes) | dict.fromkeys(NUMERIC_FEATURES)


def describe_feature_slots(model: PipelineModel) -> list[FeatureSlot]:
    """Describe each slot of a fitted model's feature vector."""
    stages = {type(stage): stage for stage in model.stages}
    slots = []
    if indexer := stages.get(StringIndexerModel):
        for column, labels in zip(
            indexer.getInputCols(), indexer.labelsArray, strict=True
        ):
            feature = column.removesuffix("_code")
            codes = [label.removeprefix(_CODE_SEPARATOR) for label in labels]
            if target_encoder := stages.get(TargetEncoderModel):
                slots.append(_build_target_encoded_slot(target_encoder, feature, codes))
            else:
                slots += [FeatureSlot(feature, {code: 1.0}) for code in codes]
    return [*slots, *map(FeatureSlot, NUMERIC_FEATURES)]


def _build_target_encoded_slot(
    encoder: TargetEncoderModel, feature: str, codes: list[str]
) -> FeatureSlot:
    """Extract the target encodings by transforming every index; the last is for unseen values."""
    indexes = SparkSession.active().range(len(codes) + 1, numPartitions=1)
    inputs = indexes.selectExpr(
        *(f"double(id) AS {name}" for name in encoder.getInputCols())
    )
    *values, default_value = (
        row[f"{feature}_share"] for row in encoder.transform(inputs).collect()
    )
    return FeatureSlot(feature, dict(zip(codes, values, strict=True)), default_value)


def with_sparse_vector(examples: DataFrame, train: DataFrame) -> DataFrame:
    """Add the one-hot vector as ``vector_size``, the non-zero ``slots`` and ``slot_values``."""
    index, *block_sizes = materialize_with_metrics(
        index_categories(train).where("category IS NOT NULL"),
        *(f"count_if(feature = '{name}')" for name in CATEGORY_FEATURES),
    )
    *block_offsets, numeric_offset = accumulate(block_sizes, initial=0)

    df, entries = examples, []
    for name, offset in zip(CATEGORY_FEATURES, block_offsets, strict=True):
        slots = index.where(f"feature = '{name}'").selectExpr(
            f"category AS {name}", f"category_index + {offset} AS {name}_slot"
        )
        df = df.join(broadcast_if_small(slots, numeric_offset), name, "left")
        entries.append((f"{name}_slot", f"if({name}_slot IS NULL, NULL, 1D)"))
    for slot, name in enumerate(NUMERIC_FEATURES, numeric_offset):
        entries.append((f"if({name} = 0, NULL, {slot})", f"nullif(double({name}), 0D)"))

    slots, values = (", ".join(exprs) for exprs in zip(*entries, strict=True))
    return df.selectExpr(
        *examples.columns,
        f"{numeric_offset + len(NUMERIC_FEATURES)} AS vector_size",
        f"array_compact(array({slots})) AS slots",
        f"array_compact(array({values})) AS slot_values",
    )
