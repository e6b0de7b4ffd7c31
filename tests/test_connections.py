"""Test time and connection rules against hand-computed cases, and check the join's query plan."""

from __future__ import annotations

from collections import Counter
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from connrate.functions.clock import parse_flight_date
from connrate.operators.flights import filter_by_dates
from connrate.operators.legs import Timetable
from connrate.operators.pairing import pair_legs
from connrate.operators.tally import count_connections
from connrate.plans.connections.listing import (
    connection_features,
    connection_pairs,
    overnight_connection_pairs,
    pair_preview,
)
from connrate.plans.ingest.preparation import flight_timeline
from connrate.rules import DEFAULT_PERIODS, ConnectionRules, Period, Periods
from connrate.sources.local import create_local_dataframe
from connrate.sources.readers import read_reports
from tests.made_up import report, write_tables
from tests.support import assert_same_rows, collect_tuples, fetch_sql_rows


def test_parses_only_valid_dates_in_report_format(spark):
    valid_dates = {
        "1/5/2024 12:00:00 AM": date(2024, 1, 5),
        "01/05/2024 01:59:59 pm": date(2024, 1, 5),
        "2/29/2024 12:00:00 AM": date(2024, 2, 29),
        "3/10/2024 2:30:00 AM": date(2024, 3, 10),
    }
    invalid_dates = (
        *(
            "2/29/2023 12:00:00 AM",
            "13/1/2024 12:00:00 AM",
            "1/5/2024 13:00:00 PM",
            "1/5/2024",
        ),
        *(
            "1/5/2024 12:60:00 AM",
            "1/5/24 12:00:00 AM",
            "1/5/2024 12:00:00 AM\n",
            "2024-01-05",
        ),
        *("1/5/2024 12:00:00 AM ", "", None),
    )
    raw_df = create_local_dataframe(
        spark, zip([*valid_dates, *invalid_dates]), "fl_date string"
    )
    parsed = dict(collect_tuples(raw_df.select("fl_date", parse_flight_date())))
    assert parsed == valid_dates | dict.fromkeys(invalid_dates)


def test_schedules_roll_over_midnight(spark, tmp_path):
    def make_timestamp(day, hour, minute):
        return datetime(2024, 1, day, hour, minute)

    cases = [
        (945, 1300, make_timestamp(5, 9, 45), make_timestamp(5, 13, 0)),
        (9, 30, make_timestamp(5, 0, 9), make_timestamp(5, 0, 30)),
        (2300, 130, make_timestamp(5, 23, 0), make_timestamp(6, 1, 30)),
        (2200, 2400, make_timestamp(5, 22, 0), make_timestamp(6, 0, 0)),
        (2400, 130, make_timestamp(6, 0, 0), make_timestamp(6, 1, 30)),
        (900, 900, make_timestamp(5, 9, 0), make_timestamp(5, 9, 0)),
        (None, 1300, None, make_timestamp(5, 13, 0)),
        (1075, 1300, None, make_timestamp(5, 13, 0)),
        (2500, 2400, None, make_timestamp(7, 0, 0)),
    ]
    reports = [report(n, "AAA", "HUB", *case[:2]) for n, case in enumerate(cases)]
    timeline_df = flight_timeline(spark, write_tables(tmp_path, ontime_reports=reports))
    assert_same_rows(
        collect_tuples(timeline_df.select("report_id", "schedule_dep", "schedule_arr")),
        [(n, *case[2:]) for n, case in enumerate(cases)],
    )


def test_layover_limits_and_transfer_time_are_inclusive(spark, tmp_path):
    reports = [
        report(0, "AAA", "HUB", 800, 1000, arr_delay=1.0),
        report(1, "HUB", "BBB", 1029, 2300, dep_delay=60.0),
        report(2, "HUB", "BBB", 1030, 2300),
        report(3, "HUB", "BBB", 1030, 2300, dep_delay=1.0),
        report(4, "HUB", "AAA", 1600, 2300),
        report(5, "HUB", "BBB", 1601, 2300),
        report(6, "HUB", "BBB", 1200, 2300, dep_delay=None),
        report(7, "HUB", "BBB", 1200, 2300, fl_date="1/6/2024 12:00:00 AM"),
        report(8, "HUB", "BBB", 1200, 2300, diverted=None),
        report(9, "hub", "BBB", 1200, 2300),
    ]
    pairs_df = connection_pairs(spark, write_tables(tmp_path, ontime_reports=reports))
    assert_same_rows(
        collect_tuples(
            pairs_df.select("report_id_b", "scheduled_layover_mins", "made_connection")
        ),
        [(2, 30.0, 0), (3, 30.0, 1), (4, 360.0, 1), (6, 120.0, 0)],
    )


def test_overnight_pairs_cross_year_boundary(spark, tmp_path):
    reports = [
        report(0, "AAA", "HUB", 2100, 2330, fl_date="12/31/2024 12:00:00 AM"),
        report(1, "HUB", "BBB", 2400, 200, fl_date="12/31/2024 12:00:00 AM"),
        report(2, "HUB", "BBB", 530, 700, fl_date="1/1/2025 12:00:00 AM"),
        report(3, "HUB", "BBB", 531, 700, fl_date="1/1/2025 12:00:00 AM"),
    ]
    pairs_df = overnight_connection_pairs(
        spark, write_tables(tmp_path, ontime_reports=reports)
    )
    assert_same_rows(
        collect_tuples(
            pairs_df.select("report_id_b", "scheduled_layover_mins", "same_date")
        ),
        [(1, 30.0, True), (2, 360.0, False)],
    )


def test_custom_rules_apply_to_skewed_hub_days(cramped, odd_data):
    rules = ConnectionRules(min_layover=7, max_layover=601, transfer=45)
    expected = fetch_sql_rows(
        odd_data,
        """SELECT date_diff('minute', a.schedule_arr, b.schedule_dep) // 50 * 50 AS band, count(*),
                  count(*) FILTER (a.actual_arr + INTERVAL 45 MINUTE <= b.actual_dept)
           FROM flown a JOIN flown b ON a.dest = b.origin AND a.flight_date = b.flight_date
           WHERE date_diff('minute', a.schedule_arr, b.schedule_dep) BETWEEN 7 AND 601
           GROUP BY band""",
    )
    legs = Timetable.flown(read_reports(cramped, odd_data)).legs(rules)
    assert legs.crowded
    assert_same_rows(
        collect_tuples(count_connections(legs, "layover_band", band=50)), expected
    )
    grouped = pair_legs(legs).groupBy(F.expr("layover - layover % 50"))
    assert_same_rows(
        collect_tuples(grouped.agg(F.count("*"), F.sum("made_connection"))), expected
    )


def test_duplicate_flight_pairs_are_distributed_across_partitions(cramped, tmp_path):
    reports = [
        report(1, "AAA", "HUB", 800, 1000),
        report(2, "HUB", "BBB", 1100, 1300),
    ] * 150
    pairs_df = connection_features(
        cramped, write_tables(tmp_path, ontime_reports=reports)
    )
    partition_counts = Counter(collect_tuples(pairs_df.select(F.spark_partition_id())))
    assert partition_counts.total() == 150 * 150
    assert max(partition_counts.values()) < partition_counts.total() / 5


def test_preview_skips_leading_routes_without_connections(spark, tmp_path):
    unmatched = [report(n, f"A{n}", "END", 800, 1000) for n in range(50)]
    connected = [
        report(50, "ZZZ", "HUB", 800, 1000),
        report(51, "HUB", "BBB", 1100, 1300),
    ]
    preview_df = pair_preview(
        spark, write_tables(tmp_path, ontime_reports=unmatched + connected * 2)
    )
    assert collect_tuples(preview_df.select("row_no", "origin_a")) == [
        (n, "ZZZ") for n in (1, 2, 3, 4)
    ]


def test_features_plan_has_one_equi_join_two_shuffles_and_pruned_scans(
    spark, odd_data, capsys
):
    connection_features(spark, odd_data).explain("formatted")
    plan = capsys.readouterr().out
    assert plan.count(") Exchange") == 2
    assert plan.count(") ShuffledHashJoin") == 1
    assert "EqualTo(cancelled,0.0)" in plan
    for unexpected in (
        "NestedLoop",
        "Cartesian",
        "Python",
        "loaded_at",
        "weather_delay",
    ):
        assert unexpected not in plan


def test_period_filter_is_pushed_down_to_scan(spark, odd_data, capsys):
    timetable = Timetable.flown(read_reports(spark, odd_data), DEFAULT_PERIODS.test)
    timetable.flights.explain("formatted")
    assert "StringContains(fl_date,/2025 )" in capsys.readouterr().out
    assert set(timetable.days) == {date(2025, 1, 1), date(2025, 3, 31)}


@pytest.mark.parametrize("count", [0, 3, 500])
def test_filter_by_dates_handles_any_number_of_dates(spark, count):
    dates = [date(2020, 1, 1) + timedelta(n) for n in range(1000)]
    flights_df = create_local_dataframe(spark, zip(dates), "flight_date date")
    assert_same_rows(
        collect_tuples(filter_by_dates(flights_df, dates[:count])), zip(dates[:count])
    )


def test_rejects_invalid_layover_limits_and_overlapping_periods():
    with pytest.raises(ValueError, match="layover limits"):
        ConnectionRules(min_layover=90, max_layover=60)
    with pytest.raises(ValueError, match="must start after"):
        Periods(
            Period.of_months(date(2024, 1, 1), 12), Period.of_months(date(2024, 12, 1))
        )
