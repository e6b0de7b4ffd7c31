"""Track training runs with their saved models, and version them in a model registry."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping, Sequence
from itertools import chain
from typing import NamedTuple

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from connrate.functions.features import FEATURES, LABEL, LAYOVER
from connrate.models.encoding import Encoding
from connrate.models.scoring import score
from connrate.models.store import log_runs, get_run_dir, save_model, save_signature
from connrate.models.training import LabelledDataset, ModelSpec
from connrate.operators.copies import stack
from connrate.operators.evaluation import (
    WEIGHTED_METRICS,
    compute_classification_metrics,
    unpivot_metrics,
)
from connrate.session import map_concurrently, ensure_parallelism
from connrate.sources.files import SharedPath
from connrate.sources.local import create_local_dataframe
from connrate.sources.scratch import materialize


class Run(NamedTuple):
    """A logged run. Its ROC AUC is None if the training or test set is missing a class."""

    name: str
    run_id: str
    auc_roc: float | None


def train_runs(
    run_configs: Sequence[tuple[ModelSpec, LabelledDataset]],
    test: LabelledDataset,
    encoding: Encoding,
    output_dir: str,
    experiment: str,
) -> list[Run]:
    """Fit uniquely named models and save each with its settings and metrics under a new run."""
    spark = test.rows.sparkSession

    def fit_models(train: LabelledDataset) -> Iterable[tuple[str, PipelineModel]]:
        specs = [spec for spec, dataset in run_configs if dataset is train]
        return zip(
            [spec.name for spec in specs], train.fit_each(specs, encoding), strict=True
        )

    valid_datasets = dict.fromkeys(
        train for _, train in run_configs if train.has_both_classes
    )
    models = dict(
        chain.from_iterable(map_concurrently(spark, fit_models, valid_datasets))
    )
    metrics = evaluate_models(
        [spec.name for spec, _ in run_configs], models, test, WEIGHTED_METRICS
    )
    logged_df = log_runs(
        unpivot_metrics(metrics, WEIGHTED_METRICS), output_dir, experiment
    )
    auc_df = logged_df.where("metric = 'AUC_ROC'").selectExpr(
        "run_name", "string(run_id)", "metric_value"
    )
    runs = {row.run_name: Run(*row) for row in auc_df.collect()}

    def save_run(run_config: tuple[ModelSpec, LabelledDataset]) -> Run:
        spec, train = run_config
        run_dir = get_run_dir(output_dir, runs[spec.name].run_id)
        if spec.name in models:
            save_model(spark, models[spec.name], run_dir)
            save_signature(models[spec.name], train.rows, run_dir)
        settings = {"name": spec.name, "encoding": encoding, "train_rows": train.size}
        SharedPath(spark, f"{run_dir}/settings.json").write_text(
            json.dumps(settings | spec.settings)
        )
        return runs[spec.name]

    return map_concurrently(spark, save_run, run_configs)


def select_best_run(runs: Sequence[Run]) -> Run:
    """Return the run with the highest ROC AUC. Missing AUCs rank last; ties go to the first run."""
    return max(runs, key=lambda run: -1 if run.auc_roc is None else run.auc_roc)


def evaluate_models(
    names: Sequence[str],
    models: Mapping[str, PipelineModel],
    test: LabelledDataset,
    metrics: Mapping[str, str],
) -> DataFrame:
    """Return one row of metrics per name; nulls if it has no model or ``test`` lacks a class."""
    columns = list(metrics.values())
    rows = {name: (name, *[None] * len(columns)) for name in names}
    if models and test.has_both_classes:
        # Sorting speeds up scoring, as consecutive rows then take the same paths through the trees.
        inputs = ensure_parallelism(test.rows.select(*FEATURES, LABEL))
        inputs = inputs.sortWithinPartitions(LAYOVER, "dest_a")
        scored = stack(
            score(model, inputs).select(F.lit(name).alias("model_name"), LABEL, "p1")
            for name, model in models.items()
        )
        metrics_df = compute_classification_metrics(materialize(scored), ["model_name"])
        rows |= {
            row[0]: row for row in metrics_df.select("model_name", *columns).collect()
        }
    schema = ", ".join(
        ["model_name string", *(f"{column} double" for column in columns)]
    )
    return create_local_dataframe(test.rows.sparkSession, rows.values(), schema)


class ModelRegistry:
    """Tracks the versions of a named model, numbered from 1, and its champion version.

    Each version is a small immutable file that references its run. Concurrent writers are not
    supported.
    """

    def __init__(self, spark: SparkSession, output_dir: str, name: str) -> None:
        self._spark = spark
        self._folder = f"{output_dir}/registry/{name}"

    def versions(self) -> dict[int, Run]:
        """Return all versions, oldest first."""
        versions = sorted(map(int, filter(str.isdigit, self._file("versions").names())))
        return {
            n: Run(**json.loads(self._file(f"versions/{n}").read_text()))
            for n in versions
        }

    def champion(self) -> int:
        """Return the version with the highest ROC AUC."""
        return int(self._file("champion").read_text())

    def add(self, runs: Sequence[Run]) -> None:
        """Register each run as a new version and update the champion."""
        versions = self.versions()
        for version, run in enumerate(runs, max(versions, default=0) + 1):
            self._file(f"versions/{version}").write_text(json.dumps(run._asdict()))
            versions[version] = run
        version_by_run = {run: version for version, run in versions.items()}
        self._file("champion").write_text(
            str(version_by_run[select_best_run(list(version_by_run))])
        )

    def _file(self, name: str) -> SharedPath:
        return SharedPath(self._spark, f"{self._folder}/{name}")
