"""Exact quality measures of scored connections, for any number of models or other groups at once.

Scored rows have the label and ``p1``, the predicted probability of a made connection. Rows that
also have ``copies`` count that many times.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from connrate.functions.arithmetic import ratio_or_zero, sum_columns
from connrate.functions.features import LABEL, predicted_label
from connrate.operators.ranking import estimate_range_bounds, with_running_totals
from connrate.sources.scratch import materialize_lookup, materialize_with_metrics

# The five logged metrics: with both classes weighted by their size, and for the made class alone.
WEIGHTED_METRICS = {
    "AUC_ROC": "auc_roc",
    "AUC_PR": "auc_pr",
    "F1_Score": "weighted_f1",
    "Precision": "weighted_precision",
    "Recall": "weighted_recall",
}
MADE_CLASS_METRICS = {
    "AUC_ROC": "auc_roc",
    "AUC_PR": "average_precision_made",
    "F1_Score": "f1_made",
    "Precision": "precision_made",
    "Recall": "recall_made",
}

_CUMULATIVE_COLUMNS = {"made": "true_pos", "missed": "false_pos"}
_PRECISION = "true_pos / (true_pos + false_pos)"

# Bins per unit of log odds when scores are binned.
_BINS_PER_LOGIT = 1024


def label_counts(scored: DataFrame) -> list[Column]:
    """Aggregates that count the ``made`` and the ``missed`` rows."""
    weight = "copies" if "copies" in scored.columns else "1"
    return [
        F.expr(f"sum({weight} * {LABEL}) AS made"),
        F.expr(f"sum({weight} * (1 - {LABEL})) AS missed"),
    ]


def compute_score_curve(scored: DataFrame, group: Sequence[str]) -> DataFrame:
    """One point per group and distinct score, the ``threshold``.

    ``made`` and ``missed`` count the rows with that score, ``true_pos`` and ``false_pos`` those at
    or above it, and ``all_made`` and ``all_missed`` those of the group. Ties merge before any
    shuffle.
    """
    points = scored.groupBy(*group, F.expr("p1 AS threshold")).agg(
        *label_counts(scored)
    )
    return with_running_totals(
        points,
        group,
        "threshold",
        _CUMULATIVE_COLUMNS,
        estimate_range_bounds(scored, "p1"),
    )


def compute_classification_metrics(
    scored: DataFrame, group: Sequence[str]
) -> DataFrame:
    """Every measure for each group from one pass over its curve. Unused ones are pruned away.

    * ``made``, ``missed``: the rows of each class, and ``brier``: the mean squared error;
    * ``auc_roc``, ``auc_pr``: the areas under the curves, null if a class is absent;
    * ``precision_``, ``recall_``, ``f1_`` and ``average_precision_`` of ``made`` and ``missed``;
    * ``weighted_precision``, ``weighted_recall``, ``weighted_f1``: their means by class size.
    """
    missed_below = "(all_missed - false_pos + missed)"
    precision_below = f"{missed_below} / ({missed_below} + all_made - true_pos + made)"
    squared_error = "made * pow(1 - threshold, 2) + missed * pow(threshold, 2)"
    called_made = predicted_label("threshold")
    points = compute_score_curve(scored, group)
    sums = points.groupBy(*group).agg(
        *sum_columns("made", "missed"),
        *_curve_areas(),
        _weighted_mean("made", _PRECISION).alias("average_precision_made"),
        _weighted_mean("missed", precision_below).alias("average_precision_missed"),
        F.expr(f"sum({squared_error}) / sum(made + missed) AS brier"),
        F.sum(called_made * F.col("made")).alias("right_made"),
        F.sum((1 - called_made) * F.col("missed")).alias("right_missed"),
    )
    by_class, weighted = {}, {}
    for own, other in (("made", "missed"), ("missed", "made")):
        called = f"right_{own} + {other} - right_{other}"
        by_class[f"precision_{own}"] = ratio_or_zero(f"right_{own}", called)
        by_class[f"recall_{own}"] = ratio_or_zero(f"right_{own}", own)
        by_class[f"f1_{own}"] = ratio_or_zero(f"2 * right_{own}", f"{called} + {own}")
    for measure in ("precision", "recall", "f1"):
        by_size = f"made * {measure}_made + missed * {measure}_missed"
        weighted[f"weighted_{measure}"] = F.expr(f"({by_size}) / (made + missed)")
    return sums.withColumns(by_class).withColumns(weighted)


def unpivot_metrics(metrics: DataFrame, names: Mapping[str, str]) -> DataFrame:
    """One row per ``model_name`` and ``metric``; ``names`` maps each metric to its column."""
    entries = ", ".join(f"'{name}', {column}" for name, column in names.items())
    return metrics.selectExpr(
        "model_name", f"explode(map({entries})) AS (metric, metric_value)"
    )


def estimate_curve_areas(
    scored: DataFrame, group: Sequence[str], roc_error: float, pr_error: float
) -> DataFrame:
    """``row_count``, ``auc_roc`` and ``auc_pr`` per group, within the given absolute errors.

    Scores are binned by their log odds, so only a histogram is shuffled. Binning loses nothing but
    the order within a bin, from which a strict bound on each error follows. A group whose bound is
    too wide is measured exactly instead.
    """
    log_odds = "ln(greatest(p1, 1e-300)) - ln(greatest(1 - p1, 1e-300))"
    bins = scored.groupBy(
        *group, F.expr(f"floor(({log_odds}) * {_BINS_PER_LOGIT}) AS bin")
    ).agg(*label_counts(scored), F.expr("int(min(p1) < max(p1)) AS is_mixed"))
    best = "coalesce(try_divide(true_pos, true_pos + false_pos - missed), 0)"
    worst = "coalesce(try_divide(true_pos - made, true_pos + false_pos - made), 1)"
    roc_bound = _weighted_mean("missed", "is_mixed * try_divide(made / 2, all_made)")
    pr_bound = _weighted_mean("made", f"is_mixed * ({best} - {worst})")
    is_loose = F.coalesce((roc_bound > roc_error) | (pr_bound > pr_error), F.lit(False))
    estimates, any_loose = materialize_with_metrics(
        with_running_totals(bins, group, "bin", _CUMULATIVE_COLUMNS, cuts=())
        .groupBy(*group)
        .agg(
            F.expr("sum(made + missed) AS row_count"),
            *_curve_areas(),
            is_loose.alias("loose"),
        ),
        "any(loose)",
    )
    settled = estimates.where("NOT loose").drop("loose")
    if not any_loose:
        return settled
    loose = materialize_lookup(estimates.where("loose").select(*group))
    exact = compute_classification_metrics(
        scored.join(loose, list(group), "left_semi"), group
    )
    return settled.union(exact.selectExpr(*group, "made + missed", "auc_roc", "auc_pr"))


def _curve_areas() -> list[Column]:
    """Trapezoid areas. The precision-recall curve starts at the precision of its first point."""
    before = "try_divide(true_pos - made, true_pos + false_pos - made - missed)"
    mean_precision = f"({_PRECISION} + coalesce({before}, {_PRECISION})) / 2"
    return [
        _weighted_mean("missed", "try_divide(true_pos - made / 2, all_made)").alias(
            "auc_roc"
        ),
        _weighted_mean("made", f"if(all_missed > 0, {mean_precision}, NULL)").alias(
            "auc_pr"
        ),
    ]


def _weighted_mean(count: str, value: str) -> Column:
    """The mean of a point's value over the rows of one class; null if there are none."""
    return F.expr(f"try_divide(sum({count} * ({value})), sum({count}))")
