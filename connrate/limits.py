"""Size thresholds at which jobs switch execution strategy, configurable through the Spark conf.

They affect how work is distributed, not the results.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class ConfigLimit:
    """An integer Spark configuration setting with a default."""

    key: str
    default: int

    def of(self, spark: SparkSession) -> int:
        """Return the session's configured value, or the default if unset."""
        return int(spark.conf.get(self.key, str(self.default)))


# Maximum rows in a summary (date strings, skewed hub-days, routes) that is collected or broadcast.
SUMMARY_ROWS = ConfigLimit("spark.connrate.summaryRows", 500_000)

# Maximum rows that a single task should hold in memory or sort.
TASK_ROWS = ConfigLimit("spark.connrate.taskRows", 1_000_000)

# Skew threshold: a hub-day with more arrivals plus departures than this is split across tasks.
CROWDED_LEGS = ConfigLimit("spark.connrate.crowdedLegs", 3_000)

# Legs per side (arrivals, departures) in a tile of a skewed hub-day when enumerating connections.
TILE_LEGS = ConfigLimit("spark.connrate.tileLegs", 2_000)

# Distinct legs per side (arrivals, departures) in a tile when only counting connections.
TALLY_CELLS = ConfigLimit("spark.connrate.tallyCells", 50_000)

# Maximum origins plus destinations for searching a month's route network as a dense matrix.
MATRIX_AIRPORTS = ConfigLimit("spark.connrate.matrixAirports", 3_000)
