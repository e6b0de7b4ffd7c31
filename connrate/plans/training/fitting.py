"""Train, evaluate, log and save the models."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from connrate.functions.features import LABEL
from connrate.models.encoding import Encoding
from connrate.models.runs import evaluate_models
from connrate.models.scoring import score
from connrate.models.store import (
    copy_models_to_runs,
    load_model,
    log_runs,
    get_model_dir,
    save_model,
    save_signature,
)
from connrate.models.training import (
    BOOSTED_TREES,
    RANDOM_FOREST,
    LabelledDataset,
    ModelSpec,
)
from connrate.operators.copies import stack
from connrate.operators.evaluation import (
    MADE_CLASS_METRICS,
    WEIGHTED_METRICS,
    compute_classification_metrics,
    unpivot_metrics,
)
from connrate.operators.gold import write_gold_tables
from connrate.plans.gold.samples import uniform_example_sample
from connrate.rules import (
    DEFAULT_PERIODS,
    DEFAULT_RULES,
    DEFAULT_SAMPLING,
    ConnectionRules,
    GoldSampling,
    Periods,
)
from connrate.session import map_concurrently, run_concurrently, ensure_parallelism
from connrate.sources.readers import read_examples, read_reports
from connrate.sources.scratch import materialize, resolve_output_dir


def train_random_forest(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    spec: ModelSpec = RANDOM_FOREST,
    encoding: Encoding = "one_hot",
) -> DataFrame:
    """Train a random forest on the stored examples, log and save it, and return its test scores."""
    return _train_on_examples(
        spark, data_dir, resolve_output_dir(spark, output_dir), spec, encoding
    )


def train_gbt(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    spec: ModelSpec = BOOSTED_TREES,
    encoding: Encoding = "one_hot",
) -> DataFrame:
    """Train a GBT model on the stored examples, log and save it, and return its test scores."""
    return _train_on_examples(
        spark, data_dir, resolve_output_dir(spark, output_dir), spec, encoding
    )


def _train_on_examples(
    spark: SparkSession,
    data_dir: str,
    output_path: str,
    spec: ModelSpec,
    encoding: Encoding,
) -> DataFrame:
    train_df, test_df = read_examples(spark, data_dir)
    model = LabelledDataset(train_df).fit(spec, encoding)
    predictions = score(model, ensure_parallelism(test_df)).select(
        "example_id", LABEL, "p1", "prediction"
    )
    scored, _ = run_concurrently(
        spark,
        lambda: materialize(predictions),
        lambda: save_model(spark, model, get_model_dir(output_path, spec.name)),
    )
    model_scores = scored.withColumn("model_name", F.lit(spec.name))
    metrics = unpivot_metrics(
        compute_classification_metrics(model_scores, ["model_name"]), WEIGHTED_METRICS
    )
    copy_models_to_runs(
        log_runs(metrics, output_path, "stored_examples"), output_path, [spec.name]
    )
    return scored


def train_serving_model(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    spec: ModelSpec = BOOSTED_TREES,
    encoding: Encoding = "made_share",
) -> DataFrame:
    """Train the serving model on downsampled examples and return its metrics for the made class.

    The model is saved as 'serving', with its signature and a few example inputs. The metrics are
    null if the train or test sample lacks a class.
    """
    output_path = resolve_output_dir(spark, output_dir)
    sample = materialize(uniform_example_sample(spark, data_dir))
    train, test = (
        LabelledDataset(sample.where(f"data_split = '{s}'")) for s in ("train", "test")
    )
    models = {"serving": train.fit(spec, encoding)} if train.has_both_classes else {}
    for name, model in models.items():
        save_model(spark, model, get_model_dir(output_path, name))
        save_signature(model, train.rows, get_model_dir(output_path, name))
    metrics = evaluate_models(["serving"], models, test, MADE_CLASS_METRICS)
    logged_runs = log_runs(
        unpivot_metrics(metrics, MADE_CLASS_METRICS), output_path, "serving"
    )
    copy_models_to_runs(logged_runs, output_path, models)
    return metrics.selectExpr(
        f"{train.size}L AS train_rows",
        f"{test.size}L AS test_rows",
        "auc_roc",
        "average_precision_made AS average_precision",
        "precision_made",
        "recall_made",
        "f1_made",
    )


def compare_models_end_to_end(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    rules: ConnectionRules = DEFAULT_RULES,
    periods: Periods = DEFAULT_PERIODS,
    sampling: GoldSampling = DEFAULT_SAMPLING,
    specs: Sequence[ModelSpec] = (BOOSTED_TREES, RANDOM_FOREST),
    encoding: Encoding = "one_hot",
) -> DataFrame:
    """Build gold tables from raw reports, train the models and return out-of-time metrics.

    The champion has the highest ROC AUC; ties go to the earliest entry in ``specs``. The metrics
    are null if either gold table lacks a class.
    """
    output_path = resolve_output_dir(spark, output_dir)
    gold_tables = write_gold_tables(
        read_reports(spark, data_dir), output_path, rules, periods, sampling
    )
    train, test = map(LabelledDataset, gold_tables)
    model_names = [spec.name for spec in specs]
    models = (
        _fit_and_save(train, specs, encoding, output_path)
        if train.has_both_classes
        else {}
    )
    metrics = evaluate_models(model_names, models, test, WEIGHTED_METRICS)
    logged_runs = log_runs(
        unpivot_metrics(metrics, WEIGHTED_METRICS), output_path, "end_to_end"
    )
    copy_models_to_runs(logged_runs, output_path, models)

    auc_by_model = dict(metrics.select("model_name", "auc_roc").collect())
    champion = max(model_names, key=lambda name: auc_by_model[name] or 0)
    return metrics.selectExpr(
        "model_name",
        f"{train.size}L AS train_rows",
        f"{test.size}L AS test_rows",
        "auc_roc",
        "auc_pr",
        "weighted_f1 AS f1_score",
        "weighted_precision",
        "weighted_recall",
    ).withColumn("is_champion", F.col("model_name") == champion)


def model_save_reload(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    specs: Sequence[ModelSpec] = (BOOSTED_TREES, RANDOM_FOREST),
    encoding: Encoding = "made_share",
) -> DataFrame:
    """Save and reload the fitted models, returning test scores from before and after the reload.

    Matching scores confirm that the feature encoding is fully persisted with the model.
    """
    output_path = resolve_output_dir(spark, output_dir)
    train_df, test_df = read_examples(spark, data_dir)
    fitted_models = _fit_and_save(
        LabelledDataset(train_df), specs, encoding, output_path
    )

    def score_fitted_and_reloaded(name: str) -> DataFrame:
        fitted_scores = score(fitted_models[name], ensure_parallelism(test_df))
        reloaded_model = load_model(get_model_dir(output_path, name))
        combined_scores = score(
            reloaded_model,
            fitted_scores.selectExpr(*test_df.columns, "p1 AS p1_fitted"),
        )
        return combined_scores.select(
            F.lit(name).alias("model_name"),
            "example_id",
            "p1_fitted",
            F.expr("p1 AS p1_reloaded"),
        )

    return stack(map_concurrently(spark, score_fitted_and_reloaded, fitted_models))


def _fit_and_save(
    train: LabelledDataset,
    specs: Sequence[ModelSpec],
    encoding: Encoding,
    output_path: str,
) -> dict[str, PipelineModel]:
    spark = train.rows.sparkSession
    models = dict(
        zip((spec.name for spec in specs), train.fit_each(specs, encoding), strict=True)
    )
    map_concurrently(
        spark,
        lambda name: save_model(spark, models[name], get_model_dir(output_path, name)),
        models,
    )
    return models
