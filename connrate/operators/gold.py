"""Gold tables: one row per connection, with the seven model features and the label."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from connrate.functions.clock import hour_of_day, travel_month
from connrate.functions.features import GOLD_COLUMNS, LABEL, LAYOVER, same_airline
from connrate.operators.legs import Carried, Legs, Timetable
from connrate.operators.pairing import (
    CO_PARTITION_CONF,
    PAIR_ID_COLUMNS,
    Cluster,
    pair_legs,
)
from connrate.operators.sampling import stratified_sample, uniform_sample
from connrate.rules import DEFAULT_RULES, ConnectionRules, GoldSampling, Periods
from connrate.session import configured, map_concurrently
from connrate.sources.schemas import EXAMPLES
from connrate.sources.tables import PartitionedTable, overwrite_table

GOLD_SCHEMA = ", ".join(f"{name} {EXAMPLES.required[name]}" for name in GOLD_COLUMNS)


def build_feature_legs(
    timetable: Timetable,
    rules: ConnectionRules,
    *,
    carried: Carried = (),
    copies_once: bool = False,
) -> Legs:
    """Build legs with the columns ``with_features`` needs, plus ``carried`` on both sides."""
    return timetable.legs(
        rules,
        inbound=["op_unique_carrier", "origin", travel_month(), *carried],
        outbound=["op_unique_carrier", *carried],
        copies_once=copies_once,
    )


def with_features(pairs_df: DataFrame) -> DataFrame:
    """Add the remaining gold columns to paired legs from ``build_feature_legs``.

    No feature depends on a delay.
    """
    return pairs_df.withColumns(
        {
            "dest_a": F.col("hub"),
            "is_same_airline": same_airline(),
            "hub_congestion_hour": hour_of_day("dep_minute"),
            LAYOVER: F.expr("double(layover)"),
        }
    )


def build_gold_rows(
    reports_df: DataFrame, rules: ConnectionRules = DEFAULT_RULES
) -> DataFrame:
    """Return the features and label of every same-day connection in the reports."""
    pairs_df = pair_legs(build_feature_legs(Timetable.flown(reports_df), rules))
    return with_features(pairs_df).select(*GOLD_COLUMNS)


def build_sampling_candidates(
    timetable: Timetable, rules: ConnectionRules
) -> DataFrame:
    """Return connections with their features and the sampling key, ``PAIR_ID_COLUMNS``.

    The sampling filter is pushed into the join condition, so discarded pairs are never built.
    """
    return with_features(
        pair_legs(build_feature_legs(timetable, rules), identified=True)
    )


def sample_training_connections(
    timetable: Timetable, rules: ConnectionRules, sampling: GoldSampling
) -> DataFrame:
    """Return connections with their features, undersampled by label."""
    connections_df = build_sampling_candidates(timetable, rules)
    return stratified_sample(
        connections_df, LABEL, sampling.by_label, PAIR_ID_COLUMNS, sampling.seed
    )


def write_gold_tables(
    reports_df: DataFrame,
    output_dir: str,
    rules: ConnectionRules,
    periods: Periods,
    sampling: GoldSampling,
) -> list[DataFrame]:
    """Overwrite ``train_gold`` and ``test_gold`` and read them back.

    The test table preserves the true class distribution, so its metrics are realistic.
    """

    def write_split(split: str) -> DataFrame:
        if split == "train":
            sampled_df = sample_training_connections(
                Timetable.flown(reports_df, periods.train), rules, sampling
            )
        else:
            connections_df = build_sampling_candidates(
                Timetable.flown(reports_df, periods.test), rules
            )
            sampled_df = uniform_sample(
                connections_df, sampling.test, PAIR_ID_COLUMNS, sampling.seed
            )
        gold_df = sampled_df.select(
            F.xxhash64(*PAIR_ID_COLUMNS).alias("example_id"), *GOLD_COLUMNS
        )
        return overwrite_table(gold_df, output_dir, f"{split}_gold")

    return map_concurrently(reports_df.sparkSession, write_split, ("train", "test"))


class GoldHistory:
    """A gold table of all connections, partitioned by flight date or month."""

    def __init__(self, spark: SparkSession, path: str, partition_by: Cluster) -> None:
        self._cluster = partition_by
        schema = f"{GOLD_SCHEMA}, {partition_by} date"
        self._table = PartitionedTable(spark, path, schema, (partition_by,))

    def read(self) -> DataFrame:
        """Read all stored rows."""
        return self._table.read()

    def write(self, legs: Legs, replacing: Collection[date] = ()) -> None:
        """Pair legs from ``build_feature_legs`` and overwrite the matching partitions.

        Partitions in ``replacing`` that receive no connections are cleared. Only flights are
        shuffled; the much larger set of pairs is written directly from the join.
        """
        pairs_df = with_features(pair_legs(legs, clustered_by=self._cluster))
        with configured(legs.spark, CO_PARTITION_CONF):
            self._table.replace(
                pairs_df.select(*GOLD_COLUMNS, self._cluster), replacing
            )
