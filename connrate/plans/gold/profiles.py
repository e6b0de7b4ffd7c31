"""Profile model inputs: class balance, categorical encoding and feature drift."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from connrate.functions.arithmetic import share_of_group_total, sum_columns
from connrate.functions.clock import hour_of_day
from connrate.functions.features import LABEL, LAYOVER, same_airline
from connrate.models.encoding import (
    unpivot_categories,
    index_categories,
    with_sparse_vector,
)
from connrate.operators.legs import Timetable
from connrate.operators.tally import compute_partial_counts, count_connections
from connrate.rules import DEFAULT_PERIODS, DEFAULT_RULES, ConnectionRules, Periods
from connrate.sources.readers import read_all_examples, read_examples, read_reports

# Bin width, in minutes, for comparing layover distributions between periods.
_DRIFT_BIN_WIDTH = 30


def class_balance(
    spark: SparkSession,
    data_dir: str,
    *,
    rules: ConnectionRules = DEFAULT_RULES,
    periods: Periods = DEFAULT_PERIODS,
) -> DataFrame:
    """Count made and missed connections per period, for use in choosing sampling fractions.

    ``null_delay_pairs`` counts connections labelled as missed only because a delay is null.
    """
    legs = Timetable.flown(read_reports(spark, data_dir)).legs(
        rules,
        inbound=[F.expr("arr_actual IS NULL AS unknown_a")],
        outbound=[F.expr("dep_actual IS NULL AS unknown_b")],
    )
    null_delay_count = F.expr("sum(if(unknown_a OR unknown_b, pairs, 0)) AS untimed")
    split_counts = (
        compute_partial_counts(legs)
        .groupBy(periods.data_split().alias("data_split"))
        .agg(*sum_columns("pairs", "made"), null_delay_count)
    )
    class_counts = split_counts.selectExpr(
        "data_split",
        "pairs AS in_split",
        f"stack(2, 1, made, 0L, 0, pairs - made, untimed) AS ({LABEL}, counted, null_delay_pairs)",
    )
    return class_counts.where("counted > 0").selectExpr(
        "data_split",
        LABEL,
        "counted AS pairs",
        "counted / in_split AS share",
        "null_delay_pairs",
    )


def feature_drift(
    spark: SparkSession,
    data_dir: str,
    *,
    rules: ConnectionRules = DEFAULT_RULES,
    periods: Periods = DEFAULT_PERIODS,
) -> DataFrame:
    """Measure each feature's drift between the training and test periods, over all pairs.

    ``psi`` is the population stability index, smoothed by adding 0.5 to each bin count. The month
    feature is excluded because it differs between the periods by design.
    """
    timetable = Timetable.flown(read_reports(spark, data_dir), periods.span)
    split_col = periods.data_split().alias("data_split")
    # Use two small aggregations: grouping by all six features would give about one row per pair.
    carrier_col = "op_unique_carrier"
    code_legs = timetable.legs(
        rules, inbound=[carrier_col, "origin"], outbound=[carrier_col]
    )
    time_legs = timetable.legs(
        rules, outbound=[hour_of_day("dep_minute").alias("hub_congestion_hour")]
    )
    code_counts = count_connections(
        code_legs.as_scheduled(),
        split_col,
        "op_unique_carrier_a",
        "origin_a",
        F.expr("hub AS dest_a"),
        same_airline().alias("is_same_airline"),
    )
    time_counts = count_connections(
        time_legs.as_scheduled(),
        split_col,
        "hub_congestion_hour",
        F.expr(f"layover_band AS {LAYOVER}"),
        band=_DRIFT_BIN_WIDTH,
    )
    return _compute_stability_index(
        _unpivot_feature_bins(code_counts).union(_unpivot_feature_bins(time_counts))
    )


def _unpivot_feature_bins(counts: DataFrame) -> DataFrame:
    feature_cols = [
        name for name in counts.columns if name not in ("data_split", "pairs", "made")
    ]
    stack_args = ", ".join(f"'{name}', string({name})" for name in feature_cols)
    return counts.selectExpr(
        f"stack({len(feature_cols)}, {stack_args}) AS (feature, bin)",
        "if(data_split = 'train', pairs, 0) AS train",
        "if(data_split = 'test', pairs, 0) AS test",
    )


def _compute_stability_index(counts: DataFrame) -> DataFrame:
    bin_counts = (
        counts.groupBy("feature", "bin")
        .agg(*sum_columns("train", "test"))
        .where("train + test > 0")
    )
    bin_shares = bin_counts.selectExpr(
        "*", "train + 0.5D AS before", "test + 0.5D AS after"
    ).withColumns(
        {name: share_of_group_total(name, "feature") for name in ("before", "after")}
    )
    feature_stats = bin_shares.groupBy("feature").agg(
        F.expr("count(*) AS bins"),
        F.expr("count_if(train = 0) AS new_bins"),
        F.expr("sum((after - before) * ln(after / before)) AS psi"),
        *sum_columns("train", "test"),
    )
    return feature_stats.where("train > 0 AND test > 0").drop("train", "test")


def category_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the one-hot encoding index of each carrier, origin and hub in the training set.

    Each feature's last index has a null category and is reserved for null and unseen values.
    """
    train_df, _ = read_examples(spark, data_dir)
    return index_categories(train_df)


def feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each example as a sparse model input vector, stored as index and value arrays.

    The encoding is fitted on the training set only.
    """
    examples = read_all_examples(spark, data_dir)
    encoded = with_sparse_vector(examples, examples.where("data_split = 'train'"))
    return encoded.select("example_id", "vector_size", "slots", "slot_values")


def training_code_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the carriers, origins and hubs in the examples, and flag those unseen in training."""
    categories = unpivot_categories(read_all_examples(spark, data_dir), "data_split")
    counts = categories.groupBy("feature", F.expr("category AS code")).agg(
        F.expr("count_if(data_split = 'train') AS train_rows"),
        F.expr("count_if(data_split = 'test') AS test_rows"),
    )
    return counts.withColumns(
        {
            "unseen": F.expr("train_rows = 0"),
            "test_share": share_of_group_total("test_rows", "feature"),
        }
    ).where("code IS NOT NULL")
