"""A salted lookup join for skewed join keys."""

from __future__ import annotations

from collections.abc import Sequence
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from connrate.limits import SUMMARY_ROWS

# A key with fewer rows than this is never worth salting.
_MIN_BUCKET_ROWS = 128

_LANES = "_connrate_lanes"
_LANE = "_connrate_lane"


def salted_left_join(
    df: DataFrame, lookup: DataFrame, join_keys: Sequence[str], salt_by: Column | str
) -> DataFrame:
    """Left-join ``df`` to a ``lookup`` of any size that has few rows per key.

    Rows of a hot key are salted into buckets by a hash of ``salt_by``, and its lookup rows are
    replicated to each bucket. Buckets are sized so that at most ``SUMMARY_ROWS`` keys need more
    than one, which bounds the hot-key broadcast. ``df`` is read three times, so it should be
    materialized.
    """
    join_keys = list(join_keys)
    bucket_size = max(
        _MIN_BUCKET_ROWS, ceil(df.count() / SUMMARY_ROWS.of(df.sparkSession))
    )
    bucket_counts = df.groupBy(*join_keys).agg(
        F.ceil(F.count("*") / bucket_size).alias(_LANES)
    )
    hot_keys = F.broadcast(bucket_counts.where(F.col(_LANES) > 1))
    num_buckets = F.coalesce(_LANES, F.lit(1))

    def with_salt(side_df: DataFrame, salt: Column) -> DataFrame:
        return (
            side_df.join(hot_keys, join_keys, "left")
            .withColumn(_LANE, salt)
            .drop(_LANES)
        )

    salted_df = with_salt(df, F.pmod(F.xxhash64(salt_by), num_buckets))
    replicated_lookup = with_salt(
        lookup, F.explode(F.sequence(F.lit(0), num_buckets - 1))
    )
    return salted_df.join(replicated_lookup, [*join_keys, _LANE], "left").drop(_LANE)
