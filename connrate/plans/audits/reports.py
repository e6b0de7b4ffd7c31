"""Find duplicate flight reports, inconsistent times and unknown codes."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from connrate.functions.clock import (
    MINUTES_PER_HALF_DAY,
    hhmm_to_minutes,
    lands_next_day,
    wrap_clock_difference,
    timestamp_at,
)
from connrate.operators.flights import (
    FlightCalendar,
    filter_completed,
    with_minute_offsets,
)
from connrate.sources.readers import read_lookups, read_reports
from connrate.sources.scratch import materialize_lookup


def refiled_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find flights filed under multiple report ids, which duplicates their connections.

    A flight is keyed by date, carrier, flight number and origin. ``conflicting`` is true if its
    reports disagree on a delay, a cancellation or a diversion.
    """
    flight_keys = ["flight_date", "op_unique_carrier", "op_carrier_fl_num", "origin"]
    outcome_expr = "struct(dep_delay, arr_delay, cancelled, diverted)"
    reports = FlightCalendar.of(read_reports(spark, data_dir)).dated_reports()
    hashed_reports = reports.dropna(subset=flight_keys).withColumn(
        "flight_hash", F.xxhash64(*flight_keys)
    )
    # Prefilter by hash to keep the shuffle small; the exact grouping below drops false positives.
    duplicate_flags = hashed_reports.groupBy("flight_hash").agg(
        F.expr("min(report_id) < max(report_id) AS several")
    )
    candidate_hashes = materialize_lookup(
        duplicate_flags.where("several").select("flight_hash")
    )
    return (
        hashed_reports.join(candidate_hashes, "flight_hash", "left_semi")
        .selectExpr(
            *flight_keys, "report_id", "loaded_at", f"{outcome_expr} AS outcome"
        )
        .distinct()
        .groupBy(*flight_keys)
        .agg(
            F.expr("count(*) AS reports"),
            F.expr("max(struct(loaded_at, report_id)).report_id AS latest_report_id"),
            F.expr("min(outcome) != max(outcome) AS conflicting"),
        )
        .where("reports > 1")
    )


def clock_time_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List departures and arrivals whose reported time differs from scheduled time plus delay.

    ``gap_mins`` is the reported time minus the reconstructed time, wrapped to within 12 hours.
    """
    flights = with_minute_offsets(
        FlightCalendar.of(
            filter_completed(read_reports(spark, data_dir))
        ).dated_reports()
    )
    events = flights.selectExpr(
        "report_id",
        "flight_date",
        "stack(2, 'dep', dep_actual, dep_time, 'arr', arr_actual, arr_time)"
        " AS (side, rebuilt, reported_hhmm)",
    )
    return (
        events.withColumn("reported", hhmm_to_minutes("reported_hhmm"))
        .select(
            "report_id",
            "side",
            timestamp_at("rebuilt").alias("rebuilt_time"),
            "reported_hhmm",
            wrap_clock_difference("reported - rebuilt").alias("gap_mins"),
        )
        .where("gap_mins != 0")
        .distinct()
    )


def red_eye_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count next-day arrival rollovers and incorrect arrival days per route.

    Local times have no time zone, so a short westbound flight can look like an overnight one. The
    day is incorrect if the scheduled duration differs from ``crs_elapsed_time`` by over 12 hours.
    """
    flights = with_minute_offsets(
        FlightCalendar.of(read_reports(spark, data_dir)).dated_reports()
    )
    is_wrong_day = (
        f"abs(arr_minute - dep_minute - crs_elapsed_time) > {MINUTES_PER_HALF_DAY}"
    )
    return (
        flights.dropna(subset=["origin", "dest", "dep_minute", "arr_minute"])
        .groupBy("origin", "dest")
        .agg(
            F.expr("count(*) AS flights"),
            F.count_if(lands_next_day()).alias("rolled"),
            F.expr(f"count_if({is_wrong_day}) AS wrong_day"),
        )
        .where("rolled > 0 OR wrong_day > 0")
    )


def unknown_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find airport and carrier codes in the reports that are missing from the lookup tables.

    These codes can never appear in a menu. If trimming and uppercasing one yields a known code,
    that code is returned as ``suggested_code``.
    """
    known_codes = read_lookups(spark, data_dir).select("kind", "code").distinct()
    reported_codes = read_reports(spark, data_dir).selectExpr(
        "stack(3, 'airport', origin, 'airport', dest, 'carrier', op_unique_carrier) AS (kind, code)"
    )
    counts = reported_codes.where("code IS NOT NULL").groupBy("kind", "code").count()
    normalized_code = F.translate(F.trim("code"), ascii_lowercase, ascii_uppercase)
    suggestions = known_codes.selectExpr(
        "kind", "code AS tidied", "code AS suggested_code"
    )
    return (
        counts.join(known_codes, ["kind", "code"], "left_anti")
        .withColumn("tidied", normalized_code)
        .join(suggestions, ["kind", "tidied"], "left")
        .selectExpr("kind", "code", "count AS mentions", "suggested_code")
    )
