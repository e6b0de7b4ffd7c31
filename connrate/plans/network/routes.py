"""Multi-hop queries over the route graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from connrate.functions.arithmetic import sum_columns
from connrate.functions.clock import flight_month, timestamp_at
from connrate.operators.flights import (
    FlightCalendar,
    filter_completed,
    estimate_route_clock_offsets,
    with_minute_offsets,
)
from connrate.operators.network import (
    page_rank,
    find_reachable_airports,
    find_shortest_paths,
    accumulate_route_offsets,
)
from connrate.rules import DEFAULT_RULES, ConnectionRules
from connrate.sources.readers import read_reports
from connrate.sources.scratch import materialize


def fewest_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the minimum number of flights between each pair of airports, per month.

    Only routes flown in that month are used, and flight times are ignored.
    """
    flights = FlightCalendar.of(
        filter_completed(read_reports(spark, data_dir))
    ).dated_reports()
    return find_shortest_paths(flights.select(flight_month(), "origin", "dest"))


def earliest_arrival(
    spark: SparkSession,
    data_dir: str,
    *,
    rules: ConnectionRules = DEFAULT_RULES,
    start: str | None = None,
) -> DataFrame:
    """Compute the earliest actual arrival and fewest legs to each reachable airport, per day.

    Journeys depart from ``start`` (by default the busiest origin) and may include any number of
    made connections.
    """
    calendar = FlightCalendar.of(filter_completed(read_reports(spark, data_dir)))
    flights = with_minute_offsets(calendar.dated_reports()).dropna(
        subset=["origin", "dest", "dep_actual", "arr_actual"]
    )
    if start is None:
        departures = flights.selectExpr(
            "report_id", "origin", "1 AS flights"
        ).distinct()
        start = next(
            (row.airport for row in _find_busiest_origin(departures).collect()), ""
        )
    reachable = find_reachable_airports(flights, calendar.days, start, rules)
    return reachable.where(F.col("dest") != start).select(
        "flight_date",
        F.expr("dest AS airport"),
        timestamp_at("arr_actual").alias("earliest_arrival"),
        F.expr("legs AS fewest_legs"),
    )


def hub_rank(spark: SparkSession, data_dir: str, *, damping: float = 0.85) -> DataFrame:
    """Compute each airport's PageRank centrality, with routes weighted by flight count."""
    flights = filter_completed(read_reports(spark, data_dir)).where("origin != dest")
    return page_rank(
        flights.groupBy("origin", "dest").agg(F.expr("count(*) AS flights")), damping
    )


def airport_clock_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each airport's time zone offset relative to the busiest origin from the timetable.

    A flight's local times differ by its scheduled duration plus the offset between its airports.
    Each route's most frequent offset is summed along the shortest path from the busiest origin.
    """
    flights = with_minute_offsets(read_reports(spark, data_dir)).where("origin != dest")
    routes = materialize(estimate_route_clock_offsets(flights))
    offsets = accumulate_route_offsets(routes, _find_busiest_origin(routes))
    return offsets.withColumnRenamed("total_shift", "offset_mins")


def _find_busiest_origin(routes: DataFrame) -> DataFrame:
    """Return the ``airport`` with the most departing ``flights``, breaking ties by lowest code."""
    departure_counts = routes.groupBy(F.expr("origin AS airport")).agg(
        *sum_columns("flights")
    )
    return departure_counts.orderBy(F.desc("flights"), "airport").limit(1)
