"""Partitioning that lets deduplication and the following step share one shuffle."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from connrate.session import estimate_num_partitions

# Number of hash buckets used to detect skew, regardless of table size.
_NUM_BUCKETS = 1024

# Buckets with fewer rows than this are too small to need skew handling.
_MIN_SKEWED_ROWS = 128


@dataclass(frozen=True)
class Clustering:
    """A plan for partitioning a table of ``size`` rows by ``keys``.

    ``much_copied`` is a predicate matching rows with enough duplicates to overload a task, plus the
    few other rows in their hash buckets. It is None if there is no skew, and never affects results.
    ``in_ranges`` uses range partitioning to colocate adjacent keys, at the cost of an extra scan.
    """

    keys: Sequence[str]
    size: int
    much_copied: Column | None
    in_ranges: bool

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        identity: Sequence[str],
        in_ranges: bool = False,
    ) -> Clustering:
        """Build a plan by counting rows per hash of ``identity``, the columns that identify a row.

        Distinct rows hash evenly, so a bucket over twice the average size has many duplicates.
        """
        bucket = F.pmod(F.xxhash64(*identity), _NUM_BUCKETS)
        bucket_counts = dict(df.groupBy(bucket).count().collect())
        num_rows = sum(bucket_counts.values())
        threshold = max(_MIN_SKEWED_ROWS, 2 * num_rows / _NUM_BUCKETS)
        skewed_ids = [
            bucket_id for bucket_id, count in bucket_counts.items() if count > threshold
        ]
        return cls(
            keys, num_rows, bucket.isin(skewed_ids) if skewed_ids else None, in_ranges
        )

    def shuffle(self, df: DataFrame) -> DataFrame:
        """Repartition by the keys, exceeding the default partition count for large tables."""
        num_partitions = estimate_num_partitions(df.sparkSession, self.size)
        default_partitions = int(
            df.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        partition_args = [num_partitions] if num_partitions > default_partitions else []
        repartition = df.repartitionByRange if self.in_ranges else df.repartition
        return repartition(*partition_args, *self.keys)
