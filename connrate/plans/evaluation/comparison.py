"""Compare models and experiment runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from connrate.functions.features import LABEL, predicted_label
from connrate.operators.evaluation import compute_score_curve
from connrate.operators.skew import salted_left_join
from connrate.sources.readers import read_labelled_scores, read_table
from connrate.sources.schemas import RUN_METRICS
from connrate.sources.scratch import materialize

# Maps each logged metric name to its output column.
_METRIC_COLUMNS = {
    "AUC_ROC": "auc_roc",
    "AUC_PR": "auc_pr",
    "F1_Score": "f1_score",
    "Precision": "precision_value",
    "Recall": "recall_value",
}


def model_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare correctness and scores for each pair of models on the cases that both scored.

    Scores are deduplicated before the self-join, so each case has at most one row per model.
    """
    scores = read_labelled_scores(spark, data_dir).select(
        "case_id", "model_name", LABEL, "p1"
    )
    is_correct = predicted_label() == F.col(LABEL)
    predictions = scores.distinct().select("case_id", "model_name", "p1", is_correct)
    predictions_a = predictions.toDF("case_id", "model_a", "p1_a", "right_a")
    predictions_b = predictions.toDF("case_id", "model_b", "p1_b", "right_b")
    return (
        predictions_a.join(predictions_b, "case_id")
        .where("model_a < model_b")
        .groupBy("model_a", "model_b")
        .agg(
            F.expr("count(*) AS shared_cases"),
            F.expr("count_if(right_a AND right_b) AS both_right"),
            F.expr("count_if(right_a AND NOT right_b) AS only_a_right"),
            F.expr("count_if(right_b AND NOT right_a) AS only_b_right"),
            F.expr("count_if(NOT right_a AND NOT right_b) AS both_wrong"),
            F.expr("avg(abs(p1_a - p1_b)) AS mean_abs_gap"),
        )
    )


def auc_gap_significance(
    spark: SparkSession, data_dir: str, *, z: float = 1.96
) -> DataFrame:
    """Test whether each pair of models differs in ROC AUC by more than ``z`` standard errors.

    Applies DeLong's test to the cases that both models scored. A case's placement value is the
    fraction of the opposite class that it is correctly ranked against. It is derived from the
    model's score curve to avoid pairwise comparisons.
    """
    model_cols = ["model_a", "model_b"]
    labelled_scores = read_labelled_scores(spark, data_dir)
    scores = labelled_scores.select("case_id", LABEL, "model_name", "p1").distinct()
    scores_a, scores_b = (
        scores.toDF("case_id", LABEL, f"model_{side}", f"p1_{side}") for side in "ab"
    )
    cases = scores_a.join(scores_b, ["case_id", LABEL]).where("model_a < model_b")
    for side in "ab":
        cases = materialize(cases.withColumnRenamed(f"p1_{side}", "p1"))
        placements = compute_score_curve(cases, model_cols).selectExpr(
            *model_cols,
            "threshold AS p1",
            "try_divide(all_missed - false_pos + missed / 2, all_missed) AS if_made",
            "try_divide(true_pos - made / 2, all_made) AS if_missed",
        )
        cases = salted_left_join(
            cases, placements, [*model_cols, "p1"], "case_id"
        ).selectExpr(
            *cases.drop("p1").columns,
            f"if({LABEL} = 1, if_made, if_missed) AS place_{side}",
        )
    made_filter, missed_filter = (
        f"FILTER (WHERE {LABEL} = {label})" for label in (1, 0)
    )
    variance = " + ".join(
        f"try_divide(var_samp(place_a - place_b) {class_filter}, count(*) {class_filter})"
        for class_filter in (made_filter, missed_filter)
    )
    agg_exprs = (
        f"count(*) {made_filter} AS made",
        f"count(*) {missed_filter} AS missed",
        f"avg(place_a) {made_filter} AS auc_a",
        f"avg(place_b) {made_filter} AS auc_b",
        f"sqrt({variance}) AS std_error",
        f"abs(avg(place_a - place_b) {made_filter}) > {z}D * sqrt({variance}) AS significant",
    )
    return cases.groupBy(*model_cols).agg(*map(F.expr, agg_exprs))


def champion_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the run with the highest ROC AUC in each experiment, with its five metrics.

    If a metric was logged more than once, the latest value is used. Ties go to the lowest run id.
    """
    metrics = read_table(spark, data_dir, RUN_METRICS).where("metric_value IS NOT NULL")
    latest_value_exprs = [
        F.expr(f"max(if(metric = '{metric}', struct(logged_at, metric_value), NULL))")
        .getField("metric_value")
        .alias(column)
        for metric, column in _METRIC_COLUMNS.items()
    ]
    runs = (
        metrics.groupBy("experiment_id", "run_id")
        .agg(*latest_value_exprs)
        .where("auc_roc IS NOT NULL")
    )
    metric_cols = _METRIC_COLUMNS.values()
    best_run = F.min(F.struct(-F.col("auc_roc"), "run_id", *metric_cols)).alias("best")
    return (
        runs.groupBy("experiment_id")
        .agg(best_run, F.expr("count(*) AS competing_runs"))
        .select(
            "experiment_id",
            "best.run_id",
            "competing_runs",
            *(f"best.{c}" for c in metric_cols),
        )
    )
