"""Collapse and expand arbitrarily large groups of duplicate rows."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from connrate.limits import TASK_ROWS
from connrate.operators.clustering import Clustering

_IS_LAST = "_connrate_is_last"


def stack(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name."""
    return reduce(DataFrame.unionByName, dfs)


def collapse_duplicates(
    df: DataFrame, clustering: Clustering | None = None
) -> DataFrame:
    """Deduplicate rows and record each row's number of occurrences in ``copies``.

    Duplicates are aggregated before the shuffle. An existing ``copies`` column is summed.

    With a ``clustering``, only skewed rows are pre-aggregated. The rest are deduplicated after a
    shuffle by its keys, so a downstream join or window on those keys needs no further shuffle.
    """
    if clustering is not None:
        return _collapse_clustered(df, clustering)
    group_columns = [name for name in df.columns if name != "copies"]
    count_sql = "sum(copies)" if "copies" in df.columns else "count(*)"
    return df.groupBy(*group_columns).agg(F.expr(f"{count_sql} AS copies"))


def split_into_runs(deduped_df: DataFrame, length: int) -> DataFrame:
    """Split each group into runs of at most ``length`` copies to distribute across tasks."""
    runs_df = deduped_df.withColumn(
        "first_copy", F.expr(f"explode(sequence(1L, copies, {length}L))")
    )
    return runs_df.withColumn(
        "copies", F.expr(f"least({length}L, copies - first_copy + 1)")
    )


def expand_runs(runs_df: DataFrame) -> DataFrame:
    """Explode runs into one row per duplicate, with its 1-based index in the group as ``copy``."""
    copy_index = F.expr("explode(sequence(first_copy, first_copy + copies - 1))")
    return runs_df.withColumn("copy", copy_index).drop("first_copy", "copies")


def expand_duplicates(
    deduped_df: DataFrame, clustering: Clustering | None = None
) -> DataFrame:
    """Expand whole groups like ``expand_runs``, distributing large groups across tasks.

    The shuffle is skipped if the ``clustering`` used to collapse them detected no skew.
    """
    runs_df = split_into_runs(
        deduped_df, TASK_ROWS.of(deduped_df.sparkSession) // 10 + 1
    )
    if clustering is not None and clustering.much_copied is None:
        return expand_runs(runs_df)
    return expand_runs(runs_df.repartition(*runs_df.columns))


def _collapse_clustered(df: DataFrame, clustering: Clustering) -> DataFrame:
    """Deduplicate by sorting on the keys and then on all columns in name order.

    The next step reuses this sort. A ``groupBy`` would also hold the task's rows in hash tables.
    """
    if "copies" not in df.columns:
        df = df.withColumn("copies", F.expr("1L"))
    if (is_skewed := clustering.much_copied) is not None:
        df = df.where(~is_skewed).unionByName(collapse_duplicates(df.where(is_skewed)))
    # Add zero to normalize -0.0 to 0.0, as groupBy does, so it does not matter which row is kept.
    normalized_floats = {
        name: F.col(name) + F.lit(0).cast(dtype)
        for name, dtype in df.dtypes
        if dtype in ("float", "double")
    }
    window = Window.partitionBy(*clustering.keys).orderBy(
        *sorted(df.drop("copies").columns)
    )
    peer_window = window.rangeBetween(Window.currentRow, Window.currentRow)
    is_last = F.row_number().over(window) == F.count("*").over(window)
    return (
        clustering.shuffle(df.withColumns(normalized_floats))
        .withColumns({"copies": F.sum("copies").over(peer_window), _IS_LAST: is_last})
        .where(_IS_LAST)
        .drop(_IS_LAST)
    )
