"""Deterministic sampling that is independent of row order and partitioning.

Rows are sampled by a hash of their ``keys``, which must uniquely identify each row.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from math import sqrt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from connrate.functions.draws import uniform_draw
from connrate.operators.copies import stack
from connrate.session import estimate_num_partitions
from connrate.sources.scratch import materialize


def uniform_sample(
    df: DataFrame, fraction: float, keys: Sequence[str], seed: int
) -> DataFrame:
    """Sample each row independently with probability ``fraction``."""
    _validate_fractions(fraction)
    return df.where(uniform_draw(keys, seed) < fraction)


def stratified_sample(
    df: DataFrame,
    stratum_col: str,
    fractions: Mapping[object, float],
    keys: Sequence[str],
    seed: int,
) -> DataFrame:
    """Sample each row with the probability given for its stratum, defaulting to 0."""
    _validate_fractions(*fractions.values())
    fraction_expr = F.lit(0.0)
    for stratum, fraction in fractions.items():
        fraction_expr = F.when(
            F.col(stratum_col) == stratum, float(fraction)
        ).otherwise(fraction_expr)
    return df.where(uniform_draw(keys, seed) < fraction_expr)


def exact_sample(
    df: DataFrame,
    stratum_col: str,
    stratum_sizes: Mapping[object, int],
    size: int,
    keys: Sequence[str],
    seed: int,
) -> DataFrame:
    """Sample exactly ``size`` rows per stratum, given the row counts in ``stratum_sizes``.

    Selects the rows with the smallest random values without sorting the population: takes a
    slightly larger Bernoulli sample, then drops the few excess rows with the largest values.
    """
    if size == 0:
        return df.limit(0)
    margin = 6 * sqrt(size) + 20
    while True:
        fractions = {
            stratum: min(1, (size + margin) / count)
            for stratum, count in stratum_sizes.items()
        }
        sampled = materialize(stratified_sample(df, stratum_col, fractions, keys, seed))
        counts = dict(sampled.groupBy(stratum_col).count().collect())
        undersampled = [
            stratum for stratum in stratum_sizes if counts.get(stratum, 0) < size
        ]
        if not undersampled:
            break
        if any(fractions[stratum] == 1 for stratum in undersampled):
            raise ValueError(f"a stratum has fewer than {size} rows")
        margin *= 4

    order_cols = (uniform_draw(keys, seed).desc(), *keys)
    excess = stack(
        sampled.where(F.col(stratum_col) == stratum)
        .orderBy(*order_cols)
        .limit(count - size)
        for stratum, count in counts.items()
    )
    return sampled.join(excess, list(keys), "left_anti")


def with_permuted_columns(
    df: DataFrame, columns: Sequence[str], keys: Sequence[str], seed: int, size: int
) -> DataFrame:
    """Randomly permute ``columns`` across the ``size`` rows and add them as the struct ``donor``.

    Rows are randomly assigned to task-sized partitions and randomly ordered within each. A cyclic
    shift then gives each row the values of the next, so every row is a donor exactly once.
    """
    num_partitions = estimate_num_partitions(df.sparkSession, size)
    random_value = uniform_draw(keys, seed)
    partitioned = df.withColumn(
        "ring", (random_value * num_partitions).cast("int")
    ).repartitionById(num_partitions, "ring")
    window = Window.partitionBy("ring").orderBy(random_value, *keys)
    values = F.struct(*columns)
    donor = F.coalesce(F.lead(values).over(window), F.first(values).over(window))
    return partitioned.withColumn("donor", donor).drop("ring")


def _validate_fractions(*fractions: float) -> None:
    if not all(0 <= fraction <= 1 for fraction in fractions):
        raise ValueError(f"sampling fractions must lie from 0 to 1, got {fractions}")
