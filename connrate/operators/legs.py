"""Inputs to the connection join, split into unskewed and skewed hub-days.

Flights can connect only within a hub-day, i.e. the same hub and flight date. Most hub-days are
unskewed: they have up to about ``CROWDED_LEGS`` arrivals and departures, so many fit in one task.
A skewed hub-day may hold any fraction of all flights and is distributed across many tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from connrate.limits import CROWDED_LEGS
from connrate.operators.copies import collapse_duplicates
from connrate.operators.flights import (
    FlightCalendar,
    filter_completed,
    count_by_date,
    with_minute_offsets,
)
from connrate.rules import DEFAULT_RULES, ConnectionRules, Period
from connrate.session import MAX_PARTITIONS, map_concurrently, estimate_num_partitions
from connrate.sources.local import collect_if_small, create_local_dataframe
from connrate.sources.scratch import materialize

HUB_DAY_KEYS = ("flight_date", "hub")

type HubDaySizes = Mapping[tuple[date, str], int]
type Carried = Sequence[str | Column]

# Hub-day sizes are estimated by sampling. A hub-day at the skew threshold yields this many legs.
_SAMPLES_AT_SKEW_THRESHOLD = 60

_REPORT_ID_COLUMN = "leg_report_id"


@dataclass(frozen=True)
class Timetable:
    """Flights with a date and minute offsets, plus their distribution over days and hubs.

    ``crowded`` maps each skewed hub-day to its estimated leg count. It is None if there are too
    many to broadcast; all hub-days are then treated as skewed, which is correct for any size.
    """

    flights: DataFrame
    days: Mapping[date, int]
    crowded: HubDaySizes | None

    @classmethod
    def flown(cls, reports: DataFrame, period: Period | None = None) -> Timetable:
        """Build a timetable from the completed flights in raw reports."""
        return cls.scheduled(filter_completed(reports), period)

    @classmethod
    def scheduled(cls, reports: DataFrame, period: Period | None = None) -> Timetable:
        """Build a timetable from all raw reports with a flight date, completed or not."""
        return cls.of_calendar(FlightCalendar.of(reports, period))

    @classmethod
    def of_calendar(cls, calendar: FlightCalendar) -> Timetable:
        """Build a timetable from a calendar's dated reports."""
        return cls.of_flights(
            with_minute_offsets(calendar.dated_reports()), calendar.days
        )

    @classmethod
    def of_flights(
        cls, flights: DataFrame, daily_counts: Mapping[date, int] | None = None
    ) -> Timetable:
        """Build a timetable from flights with a flight date and ``with_minute_offsets`` columns."""
        daily_counts = count_by_date(flights) if daily_counts is None else daily_counts
        return cls(
            flights,
            daily_counts,
            _find_skewed_hub_days(flights, max(daily_counts.values(), default=0)),
        )

    def during(self, period: Period) -> Timetable:
        """Filter the timetable to the given period."""
        return Timetable(
            self.flights.where(period.covers()),
            {
                day: num_flights
                for day, num_flights in self.days.items()
                if day in period
            },
            self.crowded
            and {
                key: num_legs
                for key, num_legs in self.crowded.items()
                if key[0] in period
            },
        )

    def legs(
        self,
        rules: ConnectionRules = DEFAULT_RULES,
        *,
        inbound: Carried = (),
        outbound: Carried = (),
        copies_once: bool = False,
    ) -> Legs:
        """Project each flight as an arrival at its destination and a departure from its origin.

        ``inbound`` and ``outbound`` are the passthrough columns for arrivals and departures. A
        column name gets the suffix ``_a`` or ``_b``; an expression keeps its alias. With
        ``copies_once``, rows that share a ``report_id`` count as one flight.
        """
        report_id_cols = (
            [F.col("report_id").alias(_REPORT_ID_COLUMN)] if copies_once else []
        )

        def build_side(
            airport_col: str, event: str, extra_cols: Carried, suffix: str
        ) -> DataFrame:
            aliased_cols = [
                F.expr(f"{c} AS {c}{suffix}") if isinstance(c, str) else c
                for c in extra_cols
            ]
            valid_df = self.flights.where(
                f"{airport_col} IS NOT NULL AND {event}_minute IS NOT NULL"
            )
            hub = F.expr(f"{airport_col} AS hub")
            time_cols = (f"{event}_minute", f"{event}_actual")
            return valid_df.select(
                "flight_date", hub, *time_cols, *aliased_cols, *report_id_cols
            )

        arrivals = build_side("dest", "arr", inbound, "_a")
        departures = build_side("origin", "dep", outbound, "_b")
        return Legs(arrivals, departures, rules, self.days, self.crowded)


@dataclass(frozen=True)
class Legs:
    """Arrivals and departures that may connect.

    Both sides have the join ``keys``. Arrivals also have ``arr_minute`` and ``arr_actual``, and
    departures have ``dep_minute`` and ``dep_actual``. Any other column is passed through.
    ``days`` and ``crowded`` come from the ``Timetable``.
    """

    arrivals: DataFrame
    departures: DataFrame
    rules: ConnectionRules
    days: Mapping[date, int]
    crowded: HubDaySizes | None
    keys: tuple[str, ...] = HUB_DAY_KEYS

    @property
    def spark(self) -> SparkSession:
        """The Spark session shared by both sides."""
        return self.arrivals.sparkSession

    @property
    def flight_count(self) -> int:
        """The number of flights the legs were derived from."""
        return sum(self.days.values())

    def on_both(self, transform: Callable[[DataFrame], DataFrame]) -> Legs:
        """Apply the same transformation to arrivals and departures."""
        return replace(
            self,
            arrivals=transform(self.arrivals),
            departures=transform(self.departures),
        )

    def where(
        self, arrivals: Column | str = "true", departures: Column | str = "true"
    ) -> Legs:
        """Filter each side by its own predicate."""
        return replace(
            self,
            arrivals=self.arrivals.where(arrivals),
            departures=self.departures.where(departures),
        )

    def known(self, *columns: str) -> Legs:
        """Drop legs with a null in any of the given columns that exist on their side."""

        def build_not_null_filter(df: DataFrame) -> str:
            conditions = [
                f"{name} IS NOT NULL" for name in columns if name in df.columns
            ]
            return " AND ".join(conditions) or "true"

        return self.where(
            build_not_null_filter(self.arrivals), build_not_null_filter(self.departures)
        )

    def as_scheduled(self) -> Legs:
        """Set actual times to scheduled, so more legs collapse when outcomes are not needed."""
        return replace(
            self,
            arrivals=self.arrivals.withColumn(
                "arr_actual", F.expr("double(arr_minute)")
            ),
            departures=self.departures.withColumn(
                "dep_actual", F.expr("double(dep_minute)")
            ),
        )

    def mirrored(self) -> Legs:
        """Negate all times and swap arrivals with departures, preserving the connections.

        Layovers and outcomes are unchanged, so any per-arrival aggregation can also be computed
        per departure.
        """

        def negate_times(
            df: DataFrame, source_event: str, target_event: str
        ) -> DataFrame:
            suffixes = ("minute", "actual")
            negated = {
                f"{target_event}_{suffix}": F.expr(f"0 - {source_event}_{suffix}")
                for suffix in suffixes
            }
            return df.withColumns(negated).drop(
                *(f"{source_event}_{suffix}" for suffix in suffixes)
            )

        return replace(
            self,
            arrivals=negate_times(self.departures, "dep", "arr"),
            departures=negate_times(self.arrivals, "arr", "dep"),
        )

    def split(self, above: int = 0) -> tuple[Legs, Legs | None]:
        """Return the legs of unskewed hub-days and of skewed ones (None if there are none).

        In skewed hub-days, identical legs are collapsed into one row with a ``copies`` count.
        Hub-days estimated to have at most ``above`` legs are treated as unskewed.
        """
        if self.crowded is None:
            unskewed = replace(self.where("false", "false"), days={})
            skewed = self
        elif skewed_keys := [
            hub_day for hub_day, num_legs in self.crowded.items() if num_legs > above
        ]:
            skewed_keys_df = F.broadcast(
                create_local_dataframe(
                    self.spark, skewed_keys, "flight_date date, hub string"
                )
            )
            unskewed = self.on_both(
                lambda df: df.join(skewed_keys_df, list(HUB_DAY_KEYS), "left_anti")
            )
            skewed = self.on_both(
                lambda df: df.join(skewed_keys_df, list(HUB_DAY_KEYS), "left_semi")
            )
        else:
            return self, None
        return unskewed, skewed.on_both(
            lambda df: collapse_duplicates(_deduplicate_by_report(df))
        )

    def stored(self) -> Legs:
        """Materialize both sides, for a step that reads them more than once."""
        sides = map_concurrently(
            self.spark, materialize, (self.arrivals, self.departures)
        )
        return replace(self, arrivals=sides[0], departures=sides[1])

    def colocated(self, tile_rows: int = 0, by: Sequence[str] = ()) -> Legs:
        """Co-partition both sides for the join. ``tile_rows`` is the cost of any tiles, in rows.

        Partitions of a known, bounded size use a shuffle hash join, which avoids two sorts. When
        partitioning ``by`` only the leading keys, a sort-merge join keeps the pairs in key order.
        """
        target_partitions = estimate_num_partitions(
            self.spark, self.flight_count + tile_rows
        )
        # A join uses at least the session's default partition count. If that is more than needed,
        # let AQE coalesce partitions, unless they hold tiles, which are small but compute-heavy.
        default_partitions = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        partition_args = (
            [max(target_partitions, default_partitions)]
            if tile_rows or target_partitions >= default_partitions
            else []
        )
        # Duplicates share their join keys, so deduplication reuses the join's shuffle.
        partitioned = self.on_both(
            lambda df: _deduplicate_by_report(
                df.repartition(*partition_args, *(by or self.keys))
            )
        )
        join_hint = (
            "merge" if by or target_partitions == MAX_PARTITIONS else "shuffle_hash"
        )
        return replace(partitioned, departures=partitioned.departures.hint(join_hint))


def _find_skewed_hub_days(
    flights: DataFrame, max_daily_flights: int
) -> HubDaySizes | None:
    """Detect skewed hub-days by sampling. Errors near the threshold do not affect results."""
    threshold = CROWDED_LEGS.of(flights.sparkSession)
    if max_daily_flights <= threshold:
        return {}
    fraction = min(1.0, _SAMPLES_AT_SKEW_THRESHOLD / threshold)
    sampled = flights.sample(fraction, seed=0)
    legs = sampled.selectExpr("flight_date", "explode(array(origin, dest)) AS hub")
    skewed_counts = (
        legs.groupBy(*HUB_DAY_KEYS)
        .count()
        .where(f"hub IS NOT NULL AND count > {threshold * fraction}")
    )
    rows = collect_if_small(skewed_counts)
    return (
        None
        if rows is None
        else {(day, hub): int(n / fraction) for day, hub, n in rows}
    )


def _deduplicate_by_report(df: DataFrame) -> DataFrame:
    return (
        df.distinct().drop(_REPORT_ID_COLUMN) if _REPORT_ID_COLUMN in df.columns else df
    )
