"""Model persistence and run logging."""

from __future__ import annotations

import json
from collections.abc import Collection
from datetime import UTC, datetime
from uuid import uuid4
from zlib import crc32

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from connrate.functions.draws import row_hash
from connrate.functions.features import FEATURES
from connrate.models.scoring import score
from connrate.sources.files import SharedPath
from connrate.sources.readers import get_table_path
from connrate.sources.schemas import RUN_METRICS
from connrate.sources.tables import append_to_table

_NUM_INPUT_EXAMPLES = 5


def get_model_dir(output_dir: str, model_name: str) -> str:
    """Return the directory of the latest model with the given name."""
    return f"{output_dir}/models/{model_name}"


def get_run_dir(output_dir: str, run_id: int | str) -> str:
    """Return the permanent model directory of a logged run."""
    return f"{output_dir}/runs/{run_id}"


def copy_models_to_runs(
    runs_df: DataFrame, output_dir: str, model_names: Collection[str]
) -> None:
    """Copy the latest version of each named model to the directory of its run in ``runs_df``."""
    for name, run_id in set(runs_df.select("run_name", "run_id").collect()):
        if name in model_names:
            latest_path = SharedPath(
                runs_df.sparkSession, get_model_dir(output_dir, name)
            )
            latest_path.copy_to(get_run_dir(output_dir, run_id))


def load_run_model(
    spark: SparkSession, output_dir: str, run_id: int | str
) -> PipelineModel | None:
    """Load the model of a logged run, or return None if the run has no saved model."""
    run_dir = get_run_dir(output_dir, run_id)
    return load_model(run_dir) if is_saved(spark, run_dir) else None


def save_model(spark: SparkSession, model: PipelineModel, path: str) -> None:
    """Save a model with its encoding stages, overwriting any existing version."""
    model.write().overwrite().save(path)
    SharedPath(spark, f"{path}/_SAVED").write_text("")


def is_saved(spark: SparkSession, path: str) -> bool:
    """Return whether ``save_model`` finished writing to ``path``."""
    return SharedPath(spark, f"{path}/_SAVED").exists()


def load_model(path: str) -> PipelineModel:
    """Load a saved model. The training data is not required."""
    return PipelineModel.load(str(path))


def save_signature(model: PipelineModel, df: DataFrame, path: str) -> None:
    """Write the input and output schemas and a few example inputs alongside a saved model."""
    inputs_df = df.select(*FEATURES)
    examples = inputs_df.orderBy(row_hash(FEATURES)).take(_NUM_INPUT_EXAMPLES)
    signature = {
        "inputs": dict(inputs_df.dtypes),
        "outputs": dict(score(model, inputs_df).drop(*FEATURES).dtypes),
        "example_inputs": [example.asDict() for example in examples],
    }
    signature_json = json.dumps(signature, indent=2)
    SharedPath(df.sparkSession, f"{path}/signature.json").write_text(signature_json)


def log_runs(metrics_df: DataFrame, output_dir: str, experiment: str) -> DataFrame:
    """Append one run per ``model_name`` to the metrics log and return the appended rows.

    The log is a ``run_metrics`` table, so its directory can be the input of ``champion_runs``.
    """
    run_id_sql = f"shiftrightunsigned(xxhash64('{uuid4().hex}', run_name), 1)"
    runs_df = metrics_df.withColumnRenamed("model_name", "run_name").selectExpr(
        f"{run_id_sql} AS run_id",
        f"{crc32(experiment.encode())}L AS experiment_id",
        "run_name",
        "metric",
        "metric_value",
        f"TIMESTAMP_NTZ '{datetime.now(UTC):%Y-%m-%d %H:%M:%S.%f}' AS logged_at",
    )
    log_df = append_to_table(runs_df, get_table_path(output_dir, RUN_METRICS))
    return log_df.where(f"run_id = {run_id_sql}")
