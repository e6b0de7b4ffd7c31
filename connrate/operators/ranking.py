"""Per-group order statistics that are robust to skewed group sizes."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from math import ceil, inf

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from connrate.functions.arithmetic import sum_columns
from connrate.limits import TASK_ROWS
from connrate.session import MAX_PARTITIONS

# Range boundaries are estimated from a sample with about this many values per range.
_SAMPLES_PER_RANGE = 40


def top_n_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the top ``n`` rows of each group, ranked from 1.

    Spark applies the limit in each task before the shuffle, so few rows per group are shuffled.
    """
    rank = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_cols))
    return df.withColumn(rank_col, rank).where(f"{rank_col} <= {n}")


def compute_histogram_quantiles(
    histogram: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    count_col: str,
    percentiles: Sequence[int],
) -> DataFrame:
    """Compute each group's total count and quantiles (``p50`` etc.) from per-value counts.

    Times in whole minutes have low cardinality, so their histogram is a small, exact sketch that
    can be partially aggregated before the shuffle.
    """
    group_window = Window.partitionBy(*group_cols)
    cumulative = histogram.withColumns(
        {
            "at_or_below": F.sum(count_col).over(group_window.orderBy(value_col)),
            "in_group": F.sum(count_col).over(group_window),
        }
    )
    quantiles = [
        F.expr(
            f"min({value_col}) FILTER (WHERE 100 * at_or_below >= {percentile} * in_group) AS p{percentile}"
        )
        for percentile in percentiles
    ]
    return cumulative.groupBy(*group_cols).agg(*sum_columns(count_col), *quantiles)


def estimate_range_bounds(df: DataFrame, column: str) -> list[float]:
    """Estimate bounds that split a numeric column into ranges of up to about ``TASK_ROWS`` rows."""
    num_rows = df.count()
    num_ranges = ceil(num_rows / TASK_ROWS.of(df.sparkSession))
    if num_ranges <= 1:
        return []
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    num_ranges = min(max(num_ranges, 4 * parallelism), MAX_PARTITIONS)
    sample = df.select(column).sample(
        min(1.0, num_ranges * _SAMPLES_PER_RANGE / num_rows), seed=0
    )
    probabilities = [i / num_ranges for i in range(1, num_ranges)]
    return sorted(set(sample.approxQuantile(column, probabilities, 0.1 / num_ranges)))


def with_running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order_col: str,
    output_names: Mapping[str, str],
    cuts: Sequence[float],
) -> DataFrame:
    """Add per-group running totals in descending ``order_col`` order, plus the group totals.

    ``df`` has one row per group and value. ``output_names`` maps each count column to the name of
    its running total; its group total is named ``all_<column>``. Each range between ``cuts`` is
    summed separately, then offset by the total of higher ranges, so no task sorts a whole group.
    """

    def build_window(
        partition_cols: Sequence[str], sort_col: str, frame_end: int = Window.currentRow
    ) -> Window:
        window = Window.partitionBy(*partition_cols).orderBy(F.desc(sort_col))
        return window.rowsBetween(Window.unboundedPreceding, frame_end)

    def sum_over(aliases: Mapping[str, str], window: Window) -> dict[str, Column]:
        return {name: F.sum(column).over(window) for column, name in aliases.items()}

    total_names = {column: f"all_{column}" for column in output_names}
    if not cuts:
        full_window = build_window(group_cols, order_col, Window.unboundedFollowing)
        return df.withColumns(
            sum_over(output_names, build_window(group_cols, order_col))
            | sum_over(total_names, full_window)
        )

    bucketizer = Bucketizer(
        splits=[-inf, *cuts, inf], inputCol=order_col, outputCol="range_no"
    )
    df = bucketizer.transform(df)
    range_keys = [*group_cols, "range_no"]
    offset_names = {column: f"above_{column}" for column in output_names}
    offsets = (
        df.groupBy(*range_keys)
        .agg(*sum_columns(*output_names))
        .withColumns(
            sum_over(offset_names, build_window(group_cols, "range_no", -1))
            | sum_over(
                total_names,
                build_window(group_cols, "range_no", Window.unboundedFollowing),
            )
        )
        .drop(*output_names)
    )
    adjusted_totals = {
        name: F.expr(f"{name} + coalesce({offset_names[column]}, 0)")
        for column, name in output_names.items()
    }
    partial_totals = df.withColumns(
        sum_over(output_names, build_window(range_keys, order_col))
    )
    return (
        partial_totals.join(offsets, range_keys)
        .withColumns(adjusted_totals)
        .drop("range_no", *offset_names.values())
    )
