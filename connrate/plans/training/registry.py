"""Register every training run so that earlier model versions remain usable after retraining."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from connrate.models.encoding import Encoding
from connrate.models.runs import ModelRegistry, evaluate_models, train_runs
from connrate.models.store import load_run_model
from connrate.models.training import (
    BOOSTED_TREES,
    RANDOM_FOREST,
    LabelledDataset,
    ModelSpec,
)
from connrate.plans.gold.samples import uniform_example_sample
from connrate.session import map_concurrently
from connrate.sources.local import create_local_dataframe
from connrate.sources.readers import read_examples
from connrate.sources.scratch import resolve_output_dir


def model_run_registry(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    specs: Sequence[ModelSpec] = (RANDOM_FOREST, BOOSTED_TREES),
    encoding: Encoding = "made_share",
) -> DataFrame:
    """Add training runs to the model registry, then reload and evaluate every version.

    Each spec is trained as one run, and the last is also trained on the downsampled examples. The
    result lists each version with its logged ROC AUC and its ROC AUC after reloading by run ID.
    """
    output_path = resolve_output_dir(spark, output_dir)
    train, test = map(LabelledDataset, read_examples(spark, data_dir))
    downsampled = LabelledDataset(
        uniform_example_sample(spark, data_dir).where("data_split = 'train'")
    )
    run_configs = [(spec, train) for spec in specs]
    run_configs.append(
        (replace(specs[-1], name=f"{specs[-1].name}_thinned"), downsampled)
    )
    registry = ModelRegistry(spark, output_path, "connection_model")
    registry.add(train_runs(run_configs, test, encoding, output_path, "registry"))

    versions = registry.versions()
    champion = registry.champion()
    run_ids = [run.run_id for run in versions.values()]
    loaded_models = map_concurrently(
        spark, lambda run_id: load_run_model(spark, output_path, run_id), run_ids
    )
    models = {
        run_id: model
        for run_id, model in zip(run_ids, loaded_models, strict=True)
        if model
    }
    auc_by_run = dict(
        evaluate_models(run_ids, models, test, {"AUC_ROC": "auc_roc"}).collect()
    )
    return create_local_dataframe(
        spark,
        [
            (
                version,
                run.run_id,
                test.size,
                run.auc_roc,
                auc_by_run[run.run_id],
                version == champion,
            )
            for version, run in versions.items()
        ],
        "version int, run_id string, test_rows bigint, logged_auc double, reloaded_auc double,"
        " is_champion boolean",
    )
