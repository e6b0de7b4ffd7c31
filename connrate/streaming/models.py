"""Streaming jobs for scoring itinerary requests and monitoring model quality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from connrate.functions.features import LABEL, predicted_label
from connrate.models.encoding import Encoding
from connrate.models.scoring import LayoverAdvisor
from connrate.models.store import is_saved, get_model_dir
from connrate.models.training import BOOSTED_TREES
from connrate.operators.itineraries import get_valid_itineraries
from connrate.plans.serving.predictions import load_or_train_model
from connrate.rules import DEFAULT_ADVICE, LayoverAdvice
from connrate.sources.schemas import SCENARIOS, SCORES
from connrate.sources.scratch import resolve_output_dir
from connrate.streaming.batches import (
    BatchTable,
    RunningTotals,
    to_month_key,
    read_stream,
    run_batches,
)

_ADVICE_SCHEMA = (
    "scenario_id bigint, safe_layover int, reached boolean, p1_at_safe double, best_p1 double,"
    " month int"
)


def stream_scenario_risk(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    model_path: str | None = None,
    encoding: Encoding = "made_share",
    advice: LayoverAdvice = DEFAULT_ADVICE,
) -> DataFrame:
    """Recommend a safe layover exactly once for each valid incoming itinerary request.

    If ``model_path`` is not set, the first run trains and saves a model that later runs reuse.
    """
    job_dir = f"{resolve_output_dir(spark, output_dir)}/scenario_risk"
    default_model_path = get_model_dir(job_dir, BOOSTED_TREES.name)
    if model_path is None and is_saved(spark, default_model_path):
        model_path = default_model_path
    advisor = LayoverAdvisor(
        load_or_train_model(spark, data_dir, job_dir, model_path, encoding), advice
    )
    advice_table = BatchTable(spark, f"{job_dir}/answers", _ADVICE_SCHEMA)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        itineraries = get_valid_itineraries(
            batch_df.select("*", to_month_key("requested_at")), "month"
        )
        new_df, _ = advice_table.unseen(itineraries, ["scenario_id"], batch_id)
        advice_df = advisor.advise(new_df).withColumn("best_p1", F.array_max("curve"))
        columns = (
            "scenario_id",
            "safe_layover",
            "reached",
            "p1_at_safe",
            "best_p1",
            "month",
        )
        advice_table.write(advice_df.select(*columns), batch_id)

    run_batches(
        read_stream(spark, data_dir, SCENARIOS, files_per_batch), job_dir, process_batch
    )
    return advice_table.read().drop("month", "batch")


def stream_model_monitor(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Update each model's daily confusion matrix, accuracy and Brier score as scores arrive.

    Cases with a null label or score are counted as ``incomplete`` and excluded from these metrics.
    """
    monitor = RunningTotals(
        prepare=_prepare_predictions,
        keys=["case_id", "model_name"],
        group=["model_name", "score_date"],
        measures={
            "cases": ("count(*)", "sum"),
            "incomplete": (f"count_if({LABEL} IS NULL OR p1 IS NULL)", "sum"),
            "true_pos": (f"count_if(prediction = 1 AND {LABEL} = 1)", "sum"),
            "false_pos": (f"count_if(prediction = 1 AND {LABEL} = 0)", "sum"),
            "true_neg": (f"count_if(prediction = 0 AND {LABEL} = 0)", "sum"),
            "false_neg": (f"count_if(prediction = 0 AND {LABEL} = 1)", "sum"),
            "squared_error": (f"sum(pow(p1 - {LABEL}, 2))", "sum"),
        },
        finish=_with_quality_metrics,
    )
    scores = read_stream(spark, data_dir, SCORES, files_per_batch)
    return monitor.keep_current(
        scores, f"{resolve_output_dir(spark, output_dir)}/model_monitor"
    )


def _prepare_predictions(scores: DataFrame) -> DataFrame:
    return scores.select(
        *("case_id", "model_name", LABEL, "p1"),
        predicted_label().alias("prediction"),
        F.expr("CAST(scored_at AS date) AS score_date"),
        to_month_key("scored_at"),
    )


def _with_quality_metrics(totals: DataFrame) -> DataFrame:
    return totals.selectExpr(
        "* EXCEPT (squared_error)",
        "try_divide(true_pos + true_neg, cases - incomplete) AS accuracy",
        "try_divide(squared_error, cases - incomplete) AS brier",
    )
