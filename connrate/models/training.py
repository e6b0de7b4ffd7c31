"""Fit the connection models."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, replace
from math import ceil

from pyspark.ml import Estimator, PipelineModel
from pyspark.ml.classification import (
    GBTClassifier,
    LogisticRegression,
    RandomForestClassifier,
)
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame

from connrate.functions.features import FEATURES, LABEL, NUMERIC_FEATURES
from connrate.models.boosting import fit_boosted_trees, is_supported_classifier
from connrate.models.encoding import Encoding, get_compact_columns, fit_encoder
from connrate.operators.copies import collapse_duplicates, expand_runs, split_into_runs
from connrate.session import map_concurrently
from connrate.sources.scratch import get_checkpoint_dir

# Duplicate training rows are distributed across tasks in runs of at most this many rows.
_RUN_ROWS = 100

# Average rows per training partition. Like the seed, these values affect the fitted model, so they
# are not configurable. A task stores its rows as dense vectors, at 4 bytes per element.
MOST_PARTITION_ROWS = 50_000
_MIN_PARTITION_ROWS = 5_000
_SMALL_DATASET_PARTITIONS = 8

# Above this row count, boosting uses ``fit_boosted_trees``, which never builds feature vectors.
MOST_DENSE_BOOSTING_ROWS = 100_000

# Cache each row's node ID per tree, so a forest does not traverse from the roots at every level.
# The fitted trees are unchanged. One-hot encoding leaves too little memory for this cache.
_NODE_CACHE_PARAMS = {"cacheNodeIds": True, "checkpointInterval": 25}


@dataclass(frozen=True)
class ModelSpec:
    """A classifier type, its hyperparameters, and the name used for its runs and files."""

    name: str
    classifier: type[Estimator]
    settings: Mapping[str, object]

    def with_settings(self, **overrides: object) -> ModelSpec:
        """Return a copy of this spec with the given settings overridden."""
        return replace(self, settings={**self.settings, **overrides})

    def learner(self, encoding: Encoding) -> Estimator:
        """Build an unfitted classifier configured for the given encoding."""
        use_node_cache = (
            self.classifier is RandomForestClassifier and encoding == "made_share"
        )
        cache_params = _NODE_CACHE_PARAMS if use_node_cache else {}
        return self.classifier(labelCol=LABEL, **{**cache_params, **self.settings})


# The experiment's two models, with their default sizes, learning rate and seed.
RANDOM_FOREST = ModelSpec(
    "random_forest",
    RandomForestClassifier,
    {"numTrees": 50, "maxDepth": 10, "seed": 67},
)
BOOSTED_TREES = ModelSpec(
    "gbt", GBTClassifier, {"maxIter": 50, "maxDepth": 5, "stepSize": 0.1, "seed": 67}
)


class LabelledDataset:
    """Gold rows, counted by class. They are read several times, so materialize them first."""

    def __init__(self, df: DataFrame) -> None:
        class_counts = dict(df.groupBy(LABEL).count().collect())
        self.rows = df
        self.size = sum(class_counts.values())
        self.has_both_classes = {0, 1} <= class_counts.keys()

    def fit(self, spec: ModelSpec, encoding: Encoding) -> PipelineModel:
        """Fit the encoder and one classifier, returning a pipeline that scores raw features."""
        return self.fit_each([spec], encoding)[0]

    def fit_each(
        self, specs: Sequence[ModelSpec], encoding: Encoding
    ) -> list[PipelineModel]:
        """Fit the encoder once, then fit the classifiers concurrently."""
        if not self.has_both_classes:
            raise ValueError(
                "the training rows must hold both made and missed connections"
            )
        encoder = fit_encoder(self.rows, encoding)
        compact_columns = get_compact_columns(encoder)
        classifiers = [spec.learner(encoding) for spec in specs]
        is_large = self.size > MOST_DENSE_BOOSTING_ROWS
        compact_gbts = [
            clf for clf in classifiers if is_large and is_supported_classifier(clf)
        ]
        compact_df = (
            self.encoded_rows(encoder, compact_columns) if compact_gbts else None
        )
        vectors_df = self.encoded_rows(encoder) if compact_gbts != classifiers else None

        def fit_classifier(classifier: Estimator) -> PipelineModel:
            if classifier in compact_gbts:
                model = fit_boosted_trees(
                    classifier, compact_df, self.size, compact_columns
                )
            else:
                model = classifier.fit(vectors_df)
            # Copying drops the training summary, whose Spark session is not always serializable.
            return PipelineModel([*encoder.stages, model.copy()])

        return map_concurrently(self.rows.sparkSession, fit_classifier, classifiers)

    def logistic_coefficients(self) -> dict[str, float]:
        """Return the coefficients and ``intercept`` of an unregularized logistic regression.

        Only numeric features are used. They have low cardinality, so the solver runs on
        deduplicated rows weighted by their counts.
        """
        deduped_df = collapse_duplicates(self.rows.select(*NUMERIC_FEATURES, LABEL))
        assembler = VectorAssembler(
            inputCols=list(NUMERIC_FEATURES), outputCol="features"
        )
        regression = LogisticRegression(
            labelCol=LABEL, weightCol="copies", maxIter=500, tol=1e-10
        )
        model = regression.fit(assembler.transform(deduped_df))
        coefficients = zip(
            NUMERIC_FEATURES, model.coefficients.toArray().tolist(), strict=True
        )
        return {"intercept": model.intercept, **dict(coefficients)}

    def encoded_rows(
        self, encoder: PipelineModel, columns: Iterable[str] = ("features",)
    ) -> DataFrame:
        """Return the encoded columns and labels with deterministic partitioning and row order.

        Tree learners draw random numbers by partition and position, so this makes a fit independent
        of the input file layout, the cluster and its configuration. The checkpoint preserves the
        partitions, even when one is reread after an executor is lost.
        """
        get_checkpoint_dir(self.rows.sparkSession)
        min_partitions = min(
            _SMALL_DATASET_PARTITIONS, self.size // _MIN_PARTITION_ROWS
        )
        num_partitions = max(1, min_partitions, ceil(self.size / MOST_PARTITION_ROWS))
        runs_df = split_into_runs(
            collapse_duplicates(self.rows.select(*FEATURES, LABEL)), _RUN_ROWS
        )
        sorted_df = runs_df.repartition(
            num_partitions, *runs_df.columns
        ).sortWithinPartitions(*runs_df.columns)
        return (
            encoder.transform(expand_runs(sorted_df))
            .select(*columns, LABEL)
            .checkpoint()
        )
