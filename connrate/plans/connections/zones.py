"""Build connections that account for time zone differences between airports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from connrate.functions.clock import MINUTES_PER_DAY, MINUTES_PER_HALF_DAY, timestamp_at
from connrate.functions.features import LABEL, LAYOVER
from connrate.operators.flights import (
    FlightCalendar,
    filter_completed,
    estimate_route_clock_offsets,
    with_minute_offsets,
)
from connrate.operators.legs import Timetable
from connrate.operators.pairing import pair_legs
from connrate.rules import DEFAULT_RULES, ConnectionRules
from connrate.sources.readers import read_reports
from connrate.sources.scratch import materialize_lookup


def zone_aware_connections(
    spark: SparkSession, data_dir: str, *, rules: ConnectionRules = DEFAULT_RULES
) -> DataFrame:
    """Pair flights, inferring each arrival day from the duration and the route's time zone offset.

    A short westbound flight can arrive at an earlier local time than it departs, which the default
    rule treats as an overnight flight. ``days_moved`` is the correction; ties go to the earlier day.
    """
    calendar = FlightCalendar.of(read_reports(spark, data_dir))
    flights = with_minute_offsets(calendar.dated_reports())
    route_offsets = materialize_lookup(
        estimate_route_clock_offsets(flights).drop("flights")
    )
    expected_arrival = (
        f"dep_minute + shift + coalesce(crs_elapsed_time, {MINUTES_PER_HALF_DAY})"
    )
    day_offset = f"ceil(({expected_arrival} - arr_minute - {MINUTES_PER_HALF_DAY}) / {MINUTES_PER_DAY})"
    adjusted_flights = (
        filter_completed(flights)
        .join(route_offsets, ["origin", "dest"], "left")
        .withColumn("days_moved", F.expr(f"int(coalesce({day_offset}, 0))"))
        .withColumn(
            "arr_minute", F.expr(f"arr_minute + days_moved * {MINUTES_PER_DAY}")
        )
        .withColumn("arr_actual", F.expr("arr_minute + arr_delay"))
    )
    legs = Timetable.of_flights(adjusted_flights, calendar.days).legs(
        rules, inbound=["report_id", F.col("days_moved")], outbound=["report_id"]
    )
    return pair_legs(legs).select(
        "report_id_a",
        "report_id_b",
        "hub",
        timestamp_at("arr_minute").alias("schedule_arr_a"),
        "days_moved",
        F.expr(f"double(layover) AS {LAYOVER}"),
        LABEL,
    )
