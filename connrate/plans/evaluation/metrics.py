"""Ranking and classification metrics per model. Rows without a label or score are excluded."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from connrate.functions.arithmetic import sum_columns
from connrate.functions.features import LABEL, predicted_label
from connrate.models.store import log_runs
from connrate.operators.evaluation import (
    WEIGHTED_METRICS,
    compute_classification_metrics,
    estimate_curve_areas,
    label_counts,
    unpivot_metrics,
    compute_score_curve,
)
from connrate.rules import DEFAULT_SAMPLING, GoldSampling
from connrate.sources.readers import read_labelled_scores
from connrate.sources.scratch import resolve_output_dir

_MODEL = ["model_name"]

# Step size of the threshold sweep, in percentage points.
_SWEEP_STEP = 5


def model_report(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Compute each model's five holdout metrics and append them to the run history.

    AUC values are exact. Precision, recall and F1 are support-weighted averages over both classes.
    """
    metrics = compute_classification_metrics(
        read_labelled_scores(spark, data_dir), _MODEL
    )
    metric_rows = unpivot_metrics(metrics, WEIGHTED_METRICS)
    logged_metrics = log_runs(
        metric_rows, resolve_output_dir(spark, output_dir), "model_report"
    )
    return logged_metrics.selectExpr("run_name AS model_name", "metric", "metric_value")


def positive_class_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-class precision, recall, F1 and average precision for each model.

    Averaging over both classes hides performance on the minority class, missed connections.
    """
    cols_template = "{0}, precision_{0}, recall_{0}, f1_{0}, average_precision_{0}"
    return compute_classification_metrics(
        read_labelled_scores(spark, data_dir), _MODEL
    ).selectExpr(
        "model_name",
        f"stack(2, 1, {cols_template.format('made')}, 0, {cols_template.format('missed')})"
        " AS (positive_label, support, class_precision, class_recall, class_f1, average_precision)",
    )


def confusion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's confusion matrix, with one row for each of the four cells."""
    scores = read_labelled_scores(spark, data_dir).withColumn(
        "called", predicted_label()
    )
    model_counts = scores.groupBy(*_MODEL).agg(
        *label_counts(scores),
        F.expr(f"sum(called * {LABEL}) AS true_pos"),
        F.expr(f"sum(called * (1 - {LABEL})) AS false_pos"),
    )
    confusion_matrix = model_counts.selectExpr(
        "model_name",
        f"""stack(4, 0, 0, missed - false_pos, missed, 0, 1, false_pos, missed,
                     1, 0, made - true_pos, made, 1, 1, true_pos, made)
            AS ({LABEL}, prediction, row_count, label_rows)""",
    )
    label_share = F.try_divide("row_count", "label_rows")
    return confusion_matrix.withColumn("label_share", label_share).drop("label_rows")


def roc_pr_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's ROC and precision-recall curves, with one point per distinct score."""
    return compute_score_curve(
        read_labelled_scores(spark, data_dir), _MODEL
    ).selectExpr(
        "model_name",
        "threshold",
        "true_pos",
        "false_pos",
        "try_divide(true_pos, all_made) AS tpr",
        "try_divide(false_pos, all_missed) AS fpr",
        "true_pos / (true_pos + false_pos) AS precision_made",
    )


def auc_by_hub(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's ROC AUC and Brier score per hub to find where it underperforms."""
    scores = read_labelled_scores(spark, data_dir).where("dest_a IS NOT NULL")
    return compute_classification_metrics(scores, [*_MODEL, "dest_a"]).selectExpr(
        "model_name", "dest_a AS hub", "made", "missed", "auc_roc", "brier"
    )


def approx_curve_areas(
    spark: SparkSession,
    data_dir: str,
    *,
    roc_error: float = 0.002,
    pr_error: float = 0.005,
) -> DataFrame:
    """Estimate each model's ROC AUC and PR AUC from a histogram, within the given error bounds."""
    return estimate_curve_areas(
        read_labelled_scores(spark, data_dir), _MODEL, roc_error, pr_error
    )


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall and specificity at decision thresholds from 5% to 95%.

    A connection is classified as safe only if its score is strictly above the threshold.
    """
    scores = read_labelled_scores(spark, data_dir)
    nearest_threshold = f"rint(p1 * 100 / {_SWEEP_STEP}) * {_SWEEP_STEP}"
    max_passed_threshold = f"{nearest_threshold} - if(p1 > {nearest_threshold} / 100, 0, {_SWEEP_STEP}) AS passed"
    thresholds = f"explode(sequence({_SWEEP_STEP}, 99, {_SWEEP_STEP})) AS threshold_pct"
    counts = (
        scores.groupBy(*_MODEL, F.expr(max_passed_threshold))
        .agg(*label_counts(scores))
        .selectExpr("*", thresholds)
        .groupBy(*_MODEL, "threshold_pct")
        .agg(
            F.expr("sum(if(passed >= threshold_pct, made, 0)) AS safe_made"),
            F.expr("sum(if(passed >= threshold_pct, missed, 0)) AS safe_missed"),
            *sum_columns("made", "missed"),
        )
    )
    return counts.selectExpr(
        "* EXCEPT (made, missed)",
        "try_divide(safe_made, safe_made + safe_missed) AS precision_made",
        "try_divide(safe_made, made) AS recall_made",
        "try_divide(missed - safe_missed, missed) AS misses_caught",
    )


def calibration_table(
    spark: SparkSession, data_dir: str, *, sampling: GoldSampling = DEFAULT_SAMPLING
) -> DataFrame:
    """Compare predicted and observed success rates across ten score bins.

    Undersampling made connections biases the predicted odds downward. ``mean_corrected`` is the
    mean score after rescaling those odds by the ratio of the sampling fractions.
    """
    scaled_score = f"{sampling.missed / sampling.made}D * p1"
    return (
        read_labelled_scores(spark, data_dir)
        .groupBy(*_MODEL, F.expr("least(int(10 * p1), 9) AS score_bin"))
        .agg(
            F.expr("count(*) AS row_count"),
            F.expr("avg(p1) AS mean_p1"),
            F.expr(
                f"avg({scaled_score} / ({scaled_score} + 1 - p1)) AS mean_corrected"
            ),
            F.expr(f"avg({LABEL}) AS observed_rate"),
        )
    )
