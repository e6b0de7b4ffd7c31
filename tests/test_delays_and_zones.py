"""Hand-computed test cases for time zone offsets, delay chains, flight history and route skew."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import functions as F

from connrate.plans.connections.zones import zone_aware_connections
from connrate.plans.success.delays import flight_track_record, knock_on_delay_chains
from connrate.plans.success.misses import missed_connection_rebooking
from connrate.session import configured
from tests.made_up import report, write_tables
from tests.support import assert_same_rows, collect_tuples


def on(day):
    return {"fl_date": f"1/{day}/2024 12:00:00 AM"}


def test_westbound_flight_with_local_arrival_before_departure_connects_same_day(
    spark, tmp_path
):
    westbound = report(1, "AAA", "HUB", 1000, 950, crs_elapsed_time=50.0)
    data_dir = write_tables(
        tmp_path, ontime_reports=[westbound, report(2, "HUB", "BBB", 1100, 1200)]
    )
    expected = [(1, 2, "HUB", datetime(2024, 1, 5, 9, 50), -1, 70.0, 1)]
    assert collect_tuples(zone_aware_connections(spark, data_dir)) == expected


def test_delay_chain_spans_multiple_weeks_and_ends_at_gap(spark, tmp_path):
    delay_fields = {"tail_num": "N1", "arr_delay": 40.0, "late_aircraft_delay": 40.0}
    days = [*range(1, 21), 23]
    reports = [
        report(day, "AB"[day % 2], "BA"[day % 2], 800, 900, **delay_fields, **on(day))
        for day in days
    ]
    data_dir = write_tables(
        tmp_path, ontime_reports=[*reports, report(99, "A", "C", 945, 1100)]
    )
    expected = [(1, "B", "N1", 20, 800, 1), (23, "B", "N1", 1, 40, 0)]
    assert_same_rows(collect_tuples(knock_on_delay_chains(spark, data_dir)), expected)


def test_track_record_excludes_reports_loaded_on_travel_date(spark, tmp_path):
    def make_report(day, delay, loaded_at):
        return report(
            day, "AAA", "HUB", 800, 900, arr_delay=delay, loaded_at=loaded_at, **on(day)
        )

    reports = [
        make_report(1, 20.0, datetime(2024, 1, 2, 23, 59)),
        make_report(2, -5.0, datetime(2024, 1, 3)),
    ]
    reports += [make_report(day, None, datetime(2024, 1, 1)) for day in (3, 4)]
    track_record_df = flight_track_record(
        spark, write_tables(tmp_path, ontime_reports=reports)
    )
    no_history = (0, None, None, 0, None)
    expected = [
        (1, *no_history),
        (2, *no_history),
        (3, 1, 1.0, 20.0, 1, 1.0),
        (4, 2, 0.5, 20.0, 2, 0.5),
    ]
    assert_same_rows(collect_tuples(track_record_df), expected)


def test_skewed_route_rebookings_are_distributed_across_partitions(cramped, tmp_path):
    reports = [report(n, "AAA", "HUB", 800, 1000, arr_delay=90.0) for n in range(300)]
    reports += [report(1000 + n, "HUB", "BBB", 1100, 1300) for n in range(300)]
    data_dir = write_tables(
        tmp_path, ontime_reports=[*reports, report(2000, "HUB", "BBB", 1700, 1900)]
    )
    conf = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.enabled": "false",
    }
    with configured(cramped, conf):
        rebooked_df = missed_connection_rebooking(cramped, data_dir)
        partition_counts = (
            rebooked_df.groupBy(F.spark_partition_id(), "report_id_c").count().collect()
        )
    assert {row.report_id_c for row in partition_counts} == {2000}
    sizes = [row["count"] for row in partition_counts]
    assert sum(sizes) == 300 * 300 and max(sizes) < sum(sizes) / 3
