"""Jobs minimize shuffles and handle edge-case rows consistently across execution strategies."""

from __future__ import annotations

from datetime import datetime, timedelta
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from connrate.operators.clustering import Clustering
from connrate.operators.copies import collapse_duplicates, expand_duplicates
from connrate.plans.definitions import get_definition_sql
from connrate.plans.ingest.adoption import import_monthly_tables
from connrate.plans.ingest.loading import apply_report_revisions
from connrate.plans.success.delays import flight_track_record
from connrate.session import configured
from connrate.sources.months import union_months
from connrate.sources.readers import read_reports
from connrate.sources.schemas import CORE_COLUMNS
from connrate.sources.tables import PartitionedTable
from tests.made_up import report, write_table, write_tables
from tests.support import (
    NO_COLLECT_OR_BROADCAST_CONF,
    assert_matches_sql,
    assert_same_rows,
    collect_tuples,
    count_shuffles_with_column,
)

STATIC_PLAN_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.enabled": "false",
}


def make_report_without_id(*flight_args):
    return report(0, *flight_args) | {"report_id": None}


def register_month_table(spark, base_dir, reports):
    data_dir = write_tables(base_dir, files=3, ontime_reports=reports)
    read_reports(spark, data_dir).select(
        "report_id", *CORE_COLUMNS
    ).createOrReplaceTempView("s_jan")
    return {"2024_jan": "s_jan"}


@pytest.mark.parametrize("copies", [0, 3, 500])
def test_collapse_duplicates_matches_with_and_without_clustering(spark, copies):
    edge_cases = [
        (None, None, None),
        (1, None, -0.0),
        (1, None, 0.0),
        (1, "", -0.0),
        (1, "a", None),
    ]
    input_rows = edge_cases * min(copies, 2) + [(1, "a", 2.0)] * copies
    df = spark.createDataFrame(input_rows, "id bigint, code string, delay double")
    clustering = Clustering.of(df, ["id"], identity=df.columns)
    assert (clustering.much_copied is not None) == (copies == 500)
    collapsed_df = collapse_duplicates(df, clustering)
    assert sorted(map(repr, collect_tuples(collapsed_df))) == sorted(
        map(repr, collect_tuples(collapse_duplicates(df)))
    )
    assert_same_rows(
        collect_tuples(expand_duplicates(collapsed_df, clustering).drop("copy")),
        input_rows,
    )


def test_heavily_duplicated_row_is_spread_across_partitions_after_clustering(cramped):
    df = cramped.range(5000).selectExpr("if(id < 4000, 0, id) AS id")
    clustering = Clustering.of(df, ["id"], identity=["id"])
    assert 4000 <= df.where(clustering.much_copied).count() < 4050
    with configured(cramped, STATIC_PLAN_CONF):
        expanded_df = expand_duplicates(collapse_duplicates(df, clustering), clustering)
        partition_sizes = [
            n for _, n in expanded_df.groupBy(F.spark_partition_id()).count().collect()
        ]
    assert (
        sum(partition_sizes) == 5000 and max(partition_sizes) < sum(partition_sizes) / 3
    )


def test_import_shuffles_full_rows_once_to_assign_ids_and_once_to_count_pairs(
    spark, tmp_path
):
    reports = [
        make_report_without_id("AAA", "HUB", 800, 1000),
        make_report_without_id("HUB", "BBB", 1100, 1300),
    ]
    tables = register_month_table(spark, tmp_path, reports * 2)
    with configured(spark, STATIC_PLAN_CONF):
        assert (
            count_shuffles_with_column(union_months(spark, tables), "crs_elapsed_time")
            == 1
        )
        assert (
            count_shuffles_with_column(
                import_monthly_tables(spark, tables), "crs_elapsed_time"
            )
            == 1
        )


@pytest.mark.parametrize("copies", [2, 200])
def test_import_preserves_duplicates_null_rows_and_distinct_rows_with_same_id(
    spark, tmp_path, copies
):
    reports = [
        make_report_without_id("HUB", "BBB", 1100, 1300),
        report(7, "AAA", "HUB", 800, 1000),
    ] * copies
    reports += [
        {},
        {},
        report(8, "CCC", "HUB", 800, 1000),
        report(8, "DDD", None, 800, 1000),
    ]
    imported_df = import_monthly_tables(
        spark, register_month_table(spark, tmp_path, reports)
    )
    expected = [(None, "HUB", 0), (7, "AAA", copies)] * copies
    expected += [
        (None, None, 0),
        (None, None, 0),
        (8, "CCC", copies),
        (8, "DDD", copies),
    ]
    assert_same_rows(
        collect_tuples(imported_df.select("supplied_id", "origin", "onward_pairs")),
        expected,
    )
    assert (
        imported_df.where("supplied_id IS NULL").select("report_id").distinct().count()
        == copies + 2
    )


def test_importing_empty_month_returns_no_rows(spark, tmp_path):
    assert (
        collect_tuples(
            import_monthly_tables(spark, register_month_table(spark, tmp_path, []))
        )
        == []
    )
    assert collect_tuples(import_monthly_tables(spark, {})) == []


def flown(report_number, day_offset, delay, load_lag_days=0, **overrides):
    flight_date = datetime(1969, 6, 1) + timedelta(day_offset)
    date_fields = {
        "fl_date": f"{flight_date:%m/%d/%Y} 12:00:00 AM",
        "loaded_at": flight_date + timedelta(load_lag_days),
    }
    return (
        report(report_number, "AAA", "HUB", 800, 900, arr_delay=delay)
        | date_fields
        | overrides
    )


def test_history_is_shuffled_once_without_list_buffers(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, ontime_reports=[flown(n, n, 20.0) for n in range(5)]
    )
    with configured(spark, STATIC_PLAN_CONF):
        track_records_df = flight_track_record(spark, data_dir)
        assert count_shuffles_with_column(track_records_df, "known_from") == 1
        assert count_shuffles_with_column(track_records_df, "buf") == 0
        # One shuffle for the history, one for row counts per key and day, and one per join side.
        assert count_shuffles_with_column(track_records_df, "dest") == 4


@pytest.mark.parametrize("reports", [0, 200, 1800])
def test_track_records_span_blocks_on_low_and_high_volume_routes(
    spark, tmp_path, reports
):
    delays = (None, -5.0, 0.0, 14.0, 15.0, 15.0, 200.0)
    load_lags = (0, 0, 0, 1, 40, 89, 90, 300)
    rows = [
        flown(n, n * 3 % 599, delays[n % 7], load_lags[n % 8]) for n in range(reports)
    ]
    for n, column in enumerate(
        ("op_unique_carrier", "origin", "dest", "fl_date", "cancelled")
    ):
        for row in rows[n::41]:
            row[column] = None
    data_dir = write_tables(tmp_path, files=3, ontime_reports=rows + rows[::50])
    assert_matches_sql(
        flight_track_record(spark, data_dir),
        data_dir,
        get_definition_sql(flight_track_record),
    )


def test_distinct_reports_with_same_id_each_get_a_track_record(spark, tmp_path):
    rows = [
        flown(1, 0, 20.0, loaded_at=None),
        flown(1, 1, 0.0),
        flown(2, 2, None, report_id=None),
    ]
    track_records_df = flight_track_record(
        spark, write_tables(tmp_path, ontime_reports=rows)
    )
    expected = [(1, 0, None, None, 0, None), (1, 1, 1.0, 20.0, 1, 1.0)]
    assert_same_rows(
        collect_tuples(track_records_df), [*expected, (None, 2, 0.5, 20.0, 2, 0.5)]
    )


def make_revision(revision_id, base_report, **overrides):
    metadata = {
        "revision_id": revision_id,
        "revised_at": datetime(2024, 2, 1),
        "withdrawn": False,
    }
    return base_report | metadata | overrides


def test_reports_are_shuffled_once_on_write_and_not_reshuffled_on_merge(
    spark, tmp_path, monkeypatch
):
    reports = [report(n, "AAA", "HUB", 800, 1000) for n in range(9)]
    data_dir = write_tables(
        tmp_path,
        ontime_reports=reports,
        report_revisions=[make_revision(1, reports[0])],
    )
    original_replace = PartitionedTable.replace
    plans = []

    def capture_plan(self, df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        original_replace(self, df)

    monkeypatch.setattr(PartitionedTable, "replace", capture_plan)
    with configured(spark, STATIC_PLAN_CONF):
        apply_report_revisions(spark, data_dir)
    write_plan, merge_plan = plans
    assert write_plan.count("Exchange") == write_plan.count("Sort [") == 1
    assert "Exchange" not in merge_plan.partition("LeftAnti")[0]


@pytest.mark.parametrize(
    ("copies", "settings"), [(2, {}), (200, {}), (2, NO_COLLECT_OR_BROADCAST_CONF)]
)
def test_merge_preserves_null_rows_and_distinct_rows_with_same_id(
    spark, tmp_path, copies, settings
):
    reports = [
        report(n, origin, "HUB", 800, 1000)
        for n in (1, 2, 3)
        for origin in ("AAA", None)
    ]
    reports += [{}, make_report_without_id("BBB", "HUB", 800, 1000)]
    revisions = [
        make_revision(8, reports[2], origin="CCC"),
        make_revision(9, reports[4], withdrawn=True),
    ]
    data_dir = write_tables(
        tmp_path, 3, ontime_reports=reports * copies, report_revisions=revisions
    )
    with configured(spark, settings):
        merged_df = apply_report_revisions(spark, data_dir).select(
            "report_id", "revision_id", "origin"
        )
    unrevised_rows = [
        (1, None, "AAA"),
        (1, None, None),
        (None, None, None),
        (None, None, "BBB"),
    ]
    assert_same_rows(collect_tuples(merged_df), [*unrevised_rows, (2, 8, "CCC")])


def test_repeated_merges_do_not_add_files(spark, tmp_path):
    reports = [report(n, "AAA", "HUB", 800, 1000) for n in range(9)]
    data_dir = write_tables(tmp_path / "data", files=3, ontime_reports=reports)
    file_counts = []
    for n in range(3):
        write_table(
            Path(data_dir), "report_revisions", [make_revision(n, reports[n])], part=n
        )
        merged_df = apply_report_revisions(spark, data_dir, output_dir=tmp_path)
        assert_matches_sql(
            merged_df, data_dir, get_definition_sql(apply_report_revisions)
        )
        file_counts.append(len(merged_df.inputFiles()))
    assert max(file_counts) <= 2
