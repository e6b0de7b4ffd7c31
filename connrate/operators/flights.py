"""Transform raw on-time reports into flights with parsed dates and times."""

from __future__ import annotations

from collections import Counter
from collections.abc import Collection, Container, Iterable, Mapping
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from connrate.functions.arithmetic import sum_columns
from connrate.functions.clock import (
    arrival_minutes,
    hhmm_to_minutes,
    wrap_clock_difference,
    parse_flight_date,
    timestamp_at,
)
from connrate.rules import Period
from connrate.sources.local import collect_if_small, create_local_dataframe
from connrate.sources.scratch import broadcast_if_small

_MAX_LITERAL_DATES = 400

IS_COMPLETED = "cancelled = 0 AND diverted = 0"

# A report has complete timing data if all of these columns are non-null.
TIME_COLUMNS = (
    "dep_delay",
    "arr_delay",
    "dep_time",
    "arr_time",
    "crs_dep_time",
    "crs_arr_time",
    "crs_elapsed_time",
)
HAS_ALL_TIMES = " AND ".join(f"{name} IS NOT NULL" for name in TIME_COLUMNS)


def filter_completed(reports_df: DataFrame) -> DataFrame:
    """Keep flights that were neither cancelled nor diverted. Rows with a null flag are dropped."""
    return reports_df.where(IS_COMPLETED)


def filter_non_null_times(reports_df: DataFrame) -> DataFrame:
    """Drop reports with a null time or delay, so unknown delays are not counted as misses."""
    return reports_df.where(HAS_ALL_TIMES)


def count_by_date(
    flights_df: DataFrame, count_sql: str = "count(*)"
) -> dict[date, int]:
    """Collect row counts per flight date. The result size is bounded by the number of dates."""
    counts = flights_df.groupBy("flight_date").agg(F.expr(count_sql)).collect()
    return {flight_date: num_rows for flight_date, num_rows in counts if flight_date}


def filter_by_dates(flights_df: DataFrame, dates: Collection[date]) -> DataFrame:
    """Keep flights on the given dates. Short date lists allow Parquet predicate pushdown."""
    if len(dates) <= _MAX_LITERAL_DATES:
        literals = ", ".join(f"DATE '{day}'" for day in dates)
        return flights_df.where(f"flight_date IN ({literals or 'NULL'})")
    dates_df = create_local_dataframe(
        flights_df.sparkSession, zip(dates), "flight_date date"
    )
    return flights_df.join(
        broadcast_if_small(dates_df, len(dates)), "flight_date", "left_semi"
    )


@dataclass(frozen=True)
class FlightCalendar:
    """Reports with row counts per flight date and a lookup of date strings, each parsed once.

    Parsing costs several times more than the rest of a scan, and ten years of reports contain only
    a few thousand distinct date strings. If there are too many to broadcast, ``texts`` is None and
    every row is parsed instead.
    """

    reports: DataFrame
    days: Mapping[date, int]
    texts: Mapping[str, date] | None

    @classmethod
    def of(cls, reports_df: DataFrame, period: Period | None = None) -> FlightCalendar:
        """Build a calendar by scanning the date strings, optionally limited to ``period``."""
        if period is not None:
            years = range(period.first.year, period.last.year + 1)
            return cls.of(_prefilter_by_years(reports_df, years)).on(period)
        counts_df = (
            reports_df.groupBy("fl_date")
            .count()
            .withColumn("flight_date", parse_flight_date())
        )
        rows = collect_if_small(counts_df)
        if rows is None:
            return cls(reports_df, count_by_date(counts_df, "sum(count)"), None)
        daily_counts, date_lookup = Counter(), {}
        for date_str, num_rows, flight_date in rows:
            if flight_date:
                daily_counts[flight_date] += num_rows
                date_lookup[date_str] = flight_date
        return cls(reports_df, daily_counts, date_lookup)

    def on(self, dates: Container[date]) -> FlightCalendar:
        """Return a calendar restricted to the given flight dates."""
        daily_counts = {
            day: num_rows for day, num_rows in self.days.items() if day in dates
        }
        date_lookup = self.texts and {
            date_str: day for date_str, day in self.texts.items() if day in daily_counts
        }
        return FlightCalendar(
            _prefilter_by_years(self.reports, {day.year for day in daily_counts}),
            daily_counts,
            date_lookup,
        )

    def dated_reports(self, how: str = "inner") -> DataFrame:
        """Return reports on these dates with ``flight_date``; 'left' also keeps unmatched rows."""
        if self.texts is None:
            parsed_df = self.reports.withColumn("flight_date", parse_flight_date())
            return parsed_df if how == "left" else filter_by_dates(parsed_df, self.days)
        spark = self.reports.sparkSession
        dates_df = create_local_dataframe(
            spark, self.texts.items(), "fl_date string, flight_date date"
        )
        return self.reports.join(F.broadcast(dates_df), "fl_date", how)


def _prefilter_by_years(reports_df: DataFrame, years: Iterable[int]) -> DataFrame:
    """Filter by year on the raw date string, so Parquet predicate pushdown skips other years."""
    predicate = " OR ".join(
        f"contains(fl_date, '/{year:04} ')" for year in sorted(years)
    )
    return reports_df.where(predicate or "false")


def with_flight_date(reports_df: DataFrame) -> DataFrame:
    """Add ``flight_date``, which is null where the date string cannot be parsed."""
    return FlightCalendar.of(reports_df).dated_reports("left")


def with_minute_offsets(reports_df: DataFrame) -> DataFrame:
    """Add the scheduled and actual times as minutes from the start of the flight date.

    The columns are ``dep_minute``, ``arr_minute``, ``dep_actual`` and ``arr_actual``. Actual times
    are schedule plus delay, since reported clock times do not show which day a late flight left.
    """
    schedule = {
        "dep_minute": hhmm_to_minutes("crs_dep_time"),
        "arr_minute": arrival_minutes(),
    }
    return reports_df.withColumns(schedule).selectExpr(
        "*",
        "dep_minute + dep_delay AS dep_actual",
        "arr_minute + arr_delay AS arr_actual",
    )


def with_timeline(reports_df: DataFrame) -> DataFrame:
    """Add the flight date and the scheduled and actual timestamps."""
    return with_minute_offsets(with_flight_date(reports_df)).withColumns(
        {
            "schedule_dep": timestamp_at("dep_minute"),
            "schedule_arr": timestamp_at("arr_minute"),
            "actual_dept": timestamp_at("dep_actual"),
            "actual_arr": timestamp_at("arr_actual"),
        }
    )


def estimate_route_clock_offsets(flights_df: DataFrame) -> DataFrame:
    """Return each route's most frequent time zone offset (``shift``) and sample size (``flights``).

    A flight's local times differ by its scheduled duration plus this offset. Ties are broken by
    the smallest offset.
    """
    offset = wrap_clock_difference("arr_minute - dep_minute - crs_elapsed_time").alias(
        "shift"
    )
    return (
        flights_df.select("report_id", "origin", "dest", offset)
        .where("shift IS NOT NULL")
        .distinct()
        .groupBy("origin", "dest", "shift")
        .agg(F.expr("count(*) AS flights"))
        .groupBy("origin", "dest")
        .agg(
            F.expr("min(struct(-flights, shift)).shift AS shift"),
            *sum_columns("flights"),
        )
    )
