"""Jobs that persist tables can be rerun, interrupted and resumed."""

from __future__ import annotations

from collections import Counter
from datetime import date, datetime
from pathlib import Path

import pytest

from connrate.limits import TASK_ROWS
from connrate.operators.revisions import ReportTable
from connrate.plans.definitions import get_definition_sql
from connrate.plans.evaluation.comparison import champion_runs
from connrate.plans.evaluation.metrics import model_report
from connrate.plans.gold.history import (
    Backfill,
    backfill_gold_history,
    backfill_with_restart,
    refresh_revised_days,
)
from connrate.plans.ingest.loading import apply_report_revisions, load_monthly_files
from connrate.plans.ingest.preparation import out_of_time_split, validate_reports
from connrate.rules import DEFAULT_RULES, ConnectionRules
from connrate.session import configured
from connrate.sources.readers import read_reports, read_table
from connrate.sources.schemas import REVISIONS
from connrate.sources.tables import PartitionedTable
from connrate.streaming.reports import stream_report_revisions
from tests.made_up import report, write_table, write_tables
from tests.support import assert_matches_sql, assert_same_rows, collect_tuples


def list_parquet_files(directory: Path) -> set[Path]:
    return set(directory.rglob("*.parquet"))


def snapshot_mtimes(directory: Path) -> dict[Path, int]:
    return {path: path.stat().st_mtime_ns for path in directory.rglob("*")}


def make_revision(revision_id, base_report, withdrawn=False, **overrides):
    metadata = {
        "revision_id": revision_id,
        "revised_at": datetime(2024, 2, revision_id),
    }
    return base_report | metadata | {"withdrawn": withdrawn} | overrides


def test_load_is_resumable_and_idempotent(spark, odd_data, odd_rows, tmp_path):
    lines = odd_rows["report_file_lines"]
    partial_dir = write_tables(
        tmp_path / "part",
        report_file_lines=[line for line in lines if line["line_no"] < 4],
    )
    for data_dir in (partial_dir, odd_data, odd_data):
        loaded_df = load_monthly_files(spark, data_dir, output_dir=tmp_path)
    assert_matches_sql(loaded_df, odd_data, get_definition_sql(load_monthly_files))

    quarantined_df = spark.read.parquet(f"{tmp_path}/quarantined_lines")
    reason_counts = Counter(
        reason for (reason,) in collect_tuples(quarantined_df.select("reason"))
    )
    valid_header_count = 6
    assert loaded_df.count() + reason_counts.total() + valid_header_count == len(lines)
    assert set(reason_counts) == {
        *("header_missing", "header_broken_quoting", "header_repeats_dest"),
        *(
            "header_lacks_dest",
            "header_lacks_origin",
            "broken_quoting",
            "wrong_field_count",
        ),
        "malformed_number",
    }


def test_quarantines_every_rejected_row_in_large_duplicate_group(spark, tmp_path):
    valid_report = report(1, "AAA", "HUB", 800, 1000)
    invalid_report = report(2, "AAA", "HUB", 860, 1000)
    data_dir = write_tables(
        tmp_path / "data", ontime_reports=[valid_report] * 100 + [invalid_report] * 3
    )
    with configured(spark, {TASK_ROWS.key: 16}):
        summary_df = validate_reports(spark, data_dir, output_dir=tmp_path)
    assert collect_tuples(summary_df) == [("2024_jan", 103, 101, 0, 1, 0, 0, 0, 1)]
    quarantined_df = spark.read.parquet(f"{tmp_path}/quarantined_reports").select(
        "crs_dep_time", "heading"
    )
    expected = {(800, "repeated"): 99, (860, "repeated"): 2, (860, "bad_time"): 1}
    assert Counter(collect_tuples(quarantined_df)) == expected


def test_revision_merge_is_idempotent_and_skips_unaffected_partitions(spark, tmp_path):
    low_id_report = report(1, "AAA", "HUB", 800, 1000)
    high_id_report = report(10**7, "HUB", "BBB", 1100, 1300)
    data_dir = write_tables(
        tmp_path / "data",
        ontime_reports=[low_id_report, high_id_report],
        report_revisions=[
            make_revision(1, low_id_report, withdrawn=True),
            make_revision(2, low_id_report, arr_delay=9.0),
        ],
    )
    first_run_rows = collect_tuples(
        apply_report_revisions(spark, data_dir, output_dir=tmp_path)
    )
    assert {row[:2] for row in first_run_rows} == {(1, 2), (10**7, None)}
    mtimes_before = snapshot_mtimes(tmp_path)
    files_before = list_parquet_files(tmp_path / "current_reports")
    assert_same_rows(
        collect_tuples(apply_report_revisions(spark, data_dir, output_dir=tmp_path)),
        first_run_rows,
    )
    assert snapshot_mtimes(tmp_path) == mtimes_before

    write_table(
        Path(data_dir),
        "report_revisions",
        [make_revision(3, low_id_report, arr_delay=1.0)],
        part=1,
    )
    apply_report_revisions(spark, data_dir, output_dir=tmp_path)
    assert len(files_before & list_parquet_files(tmp_path / "current_reports")) == 1


@pytest.mark.parametrize(
    "job", [apply_report_revisions, stream_report_revisions, refresh_revised_days]
)
def test_rerun_ingests_newly_added_reports(spark, tmp_path, job):
    initial_reports = [
        report(1, "AAA", "HUB", 800, 1000),
        report(2, "HUB", "BBB", 1100, 1300),
    ]
    revisions = [make_revision(1, initial_reports[0], arr_delay=45.0)]
    data_dir = write_tables(
        tmp_path / "data", ontime_reports=initial_reports, report_revisions=revisions
    )
    job(spark, data_dir, output_dir=tmp_path)
    next_day = {"fl_date": "1/6/2024 12:00:00 AM"}
    new_reports = [
        row | next_day | {"report_id": row["report_id"] + 10} for row in initial_reports
    ]
    write_table(
        Path(data_dir),
        "ontime_reports",
        [*new_reports, initial_reports[1] | {"report_id": 3}],
        part=1,
    )
    assert_matches_sql(
        job(spark, data_dir, output_dir=tmp_path), data_dir, get_definition_sql(job)
    )


def test_new_split_overwrites_stored_split(spark, tmp_path):
    for report_id in (1, 2):
        reports = [report(report_id, "AAA", "HUB", 800, 1000)]
        data_dir = write_tables(tmp_path / f"data{report_id}", ontime_reports=reports)
        out_of_time_split(spark, data_dir, output_dir=tmp_path)
    assert collect_tuples(
        spark.read.parquet(f"{tmp_path}/train_reports").select("report_id")
    ) == [(2,)]


def test_rerun_recovers_rows_lost_by_interrupted_merge(
    spark, odd_data, tmp_path, monkeypatch
):
    table = ReportTable(spark, str(tmp_path))
    table.start_from(read_reports(spark, odd_data))
    original_replace = PartitionedTable.replace

    def fail_after_partial_write(self, df):
        original_replace(self, df.where("report_id % 2 = 0"))
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(PartitionedTable, "replace", fail_after_partial_write)
        table.merge(read_table(spark, odd_data, REVISIONS))
    resumed_df = apply_report_revisions(spark, odd_data, output_dir=tmp_path)
    assert_matches_sql(resumed_df, odd_data, get_definition_sql(apply_report_revisions))


def test_refresh_rewrites_only_revised_dates_and_clears_empty_partitions(
    spark, tmp_path
):
    def make_date_override(day):
        return {"fl_date": f"1/{day}/2024 12:00:00 AM"}

    arrivals = [
        report(day, "AAA", "HUB", 800, 1000, **make_date_override(day))
        for day in (1, 2, 3, 4)
    ]
    departures = [
        report(10 + day, "HUB", "BBB", 1100, 1300, **make_date_override(day))
        for day in (1, 2, 3, 4)
    ]
    data_dir = write_tables(
        tmp_path / "data",
        ontime_reports=arrivals + departures,
        report_revisions=[make_revision(1, arrivals[0], **make_date_override(2))],
    )

    def refresh():
        counts_df = refresh_revised_days(spark, data_dir, output_dir=tmp_path)
        return {
            day.day: (pairs, refreshed)
            for day, _, pairs, _, refreshed in collect_tuples(counts_df)
        }

    assert refresh() == {2: (2, True), 3: (1, False), 4: (1, False)}
    unrevised_files = list_parquet_files(
        tmp_path / "gold_by_date" / "flight_date=2024-01-04"
    )
    mtimes_before = snapshot_mtimes(tmp_path)
    assert refresh() == {2: (2, True), 3: (1, False), 4: (1, False)}
    assert snapshot_mtimes(tmp_path) == mtimes_before

    write_table(
        Path(data_dir),
        "report_revisions",
        [make_revision(2, arrivals[0], **make_date_override(3))],
        part=1,
    )
    assert refresh() == {2: (1, False), 3: (2, True), 4: (1, False)}
    assert (
        list_parquet_files(tmp_path / "gold_by_date" / "flight_date=2024-01-04")
        == unrevised_files
    )


def test_backfill_skips_completed_months_and_overwrites_incomplete_month(
    spark, odd_data, tmp_path
):
    reports_df = read_reports(spark, odd_data)
    interrupted_backfill = Backfill(reports_df, str(tmp_path), DEFAULT_RULES)
    completed_month, incomplete_month = interrupted_backfill.pending()[:2]
    interrupted_backfill.write([completed_month])
    interrupted_backfill.record([completed_month])
    Backfill(reports_df, str(tmp_path), ConnectionRules(max_layover=100)).write(
        [incomplete_month]
    )
    assert interrupted_backfill.pending()[0] == incomplete_month == date(2024, 1, 1)

    completed_files = list_parquet_files(
        tmp_path / "gold_by_month" / f"flight_month={completed_month}"
    )
    result_df = backfill_gold_history(
        spark, odd_data, output_dir=tmp_path, months_per_step=4
    )
    assert_matches_sql(result_df, odd_data, get_definition_sql(backfill_with_restart))
    all_files = list_parquet_files(tmp_path / "gold_by_month")
    assert completed_files <= all_files
    assert len(all_files) == result_df.count()


def test_run_log_retains_previous_runs_and_yields_a_champion(spark, odd_data, tmp_path):
    first_run_rows = collect_tuples(model_report(spark, odd_data, output_dir=tmp_path))
    assert_same_rows(
        collect_tuples(model_report(spark, odd_data, output_dir=tmp_path)),
        first_run_rows,
    )
    run_log_df = spark.read.parquet(f"{tmp_path}/run_metrics.parquet")
    assert Counter(
        n for _, n in collect_tuples(run_log_df.groupBy("run_id").count())
    ) == {5: 2 * len(first_run_rows) // 5}
    auc_scores = [
        value
        for _, metric, value in first_run_rows
        if metric == "AUC_ROC" and value is not None
    ]
    champion_df = champion_runs(spark, tmp_path).select("competing_runs", "auc_roc")
    assert_same_rows(
        collect_tuples(champion_df), [(2 * len(auc_scores), max(auc_scores))]
    )
