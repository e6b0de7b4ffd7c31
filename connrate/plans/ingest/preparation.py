"""Validate raw reports, derive their timestamps and split them before building connections."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from connrate.limits import SUMMARY_ROWS, TASK_ROWS
from connrate.operators.copies import (
    collapse_duplicates,
    expand_runs,
    split_into_runs,
    stack,
)
from connrate.operators.flights import (
    IS_COMPLETED,
    FlightCalendar,
    filter_completed,
    with_flight_date,
    with_minute_offsets,
    with_timeline,
)
from connrate.rules import DEFAULT_PERIODS, Period, Periods
from connrate.session import map_concurrently, estimate_num_partitions
from connrate.sources.readers import read_reports
from connrate.sources.scratch import materialize_with_metrics, resolve_output_dir
from connrate.sources.tables import overwrite_table

# Rejection reasons and their SQL predicates. A report is quarantined under the first that matches.
_REJECTION_RULES = {
    "bad_date": "flight_date IS NULL",
    "bad_time": "dep_minute IS NULL OR arr_minute IS NULL",
    "missing_code": "op_unique_carrier IS NULL OR origin IS NULL OR dest IS NULL",
    "not_completed": f"({IS_COMPLETED}) IS NOT TRUE",
    "missing_delay": "dep_delay IS NULL OR arr_delay IS NULL",
}


def validate_reports(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Quarantine invalid reports and return row counts by report month and rejection reason.

    Duplicates after the first occurrence are rejected as 'repeated'. The job fails if a core column
    is missing or has the wrong type, but never because of bad values.
    """
    reports = read_reports(spark, data_dir)
    output_path = resolve_output_dir(spark, output_dir)
    quarantined = overwrite_table(
        _find_rejected_rows(reports), output_path, "quarantined_reports"
    )
    categorized = reports.selectExpr("report_month", "'total_rows' AS heading").union(
        quarantined.select("report_month", "heading")
    )
    categories = ("total_rows", "repeated", *_REJECTION_RULES)
    count_exprs = [f"count_if(heading = '{name}') AS {name}" for name in categories]
    usable_expr = (
        "count_if(heading = 'total_rows') - count_if(heading != 'total_rows') AS usable"
    )
    return categorized.groupBy("report_month").agg(
        *map(F.expr, [*count_exprs, usable_expr])
    )


def _find_rejected_rows(reports: DataFrame) -> DataFrame:
    """Return invalid and duplicate rows with their rejection reason in ``heading``.

    A first pass finds the duplicate ids. If there are few enough to broadcast, valid unique rows
    are filtered out early, so only the remaining rows are shuffled with all their columns.
    """
    spark = reports.sparkSession
    when_clauses = " ".join(
        f"WHEN {condition} THEN '{reason}'"
        for reason, condition in _REJECTION_RULES.items()
    )
    candidates = with_minute_offsets(with_flight_date(reports)).select(
        *reports.columns, F.expr(f"CASE {when_clauses} END AS heading")
    )
    id_counts = reports.groupBy("report_id").agg(F.expr("count(*) AS filings"))
    duplicate_ids, duplicate_id_count, duplicate_row_count = materialize_with_metrics(
        id_counts.where("filings > 1"), "count(*)", "coalesce(sum(filings), 0)"
    )
    if duplicate_id_count <= SUMMARY_ROWS.of(spark):
        flagged = candidates.join(F.broadcast(duplicate_ids), "report_id", "left")
        candidates = flagged.where("heading IS NOT NULL OR filings > 1").drop("filings")

    runs = split_into_runs(collapse_duplicates(candidates), TASK_ROWS.of(spark))
    if duplicate_row_count > TASK_ROWS.of(spark):
        runs = runs.repartition(
            estimate_num_partitions(spark, duplicate_row_count),
            "report_id",
            "first_copy",
        )
    expanded = expand_runs(runs).withColumn(
        "heading", F.expr("if(copy > 1, 'repeated', heading)")
    )
    return expanded.where("heading IS NOT NULL").drop("copy")


def flight_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the scheduled and actual timestamps of every completed flight.

    Timestamps are built from the date string, the hhmm times and the delays. An arrival whose clock
    time is before the departure's is assumed to be on the next day.
    """
    return with_timeline(filter_completed(read_reports(spark, data_dir))).select(
        "report_id",
        "flight_date",
        "schedule_dep",
        "schedule_arr",
        "actual_dept",
        "actual_arr",
    )


def out_of_time_split(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    periods: Periods = DEFAULT_PERIODS,
) -> DataFrame:
    """Write the reports of the training and test periods to separate tables.

    Reports are split by flight date, not by report month. Returns row counts and date ranges per
    split and report month, including unused rows. Train and test are counted from the written tables.
    """
    reports = read_reports(spark, data_dir)
    output_path = resolve_output_dir(spark, output_dir)
    calendar = FlightCalendar.of(reports)

    def write_split(split: tuple[str, Period]) -> DataFrame:
        name, period = split
        split_reports = overwrite_table(
            calendar.on(period).dated_reports(), output_path, f"{name}_reports"
        )
        return split_reports.withColumn("data_split", F.lit(name))

    written_splits = map_concurrently(
        spark, write_split, [("train", periods.train), ("test", periods.test)]
    )
    all_reports = calendar.dated_reports("left").withColumn(
        "data_split", periods.data_split()
    )
    return (
        stack([*written_splits, all_reports.where("data_split = 'unused'")])
        .groupBy("data_split", "report_month")
        .agg(
            F.expr("count(*) AS row_count"),
            F.expr("min(flight_date) AS first_date"),
            F.expr("max(flight_date) AS last_date"),
        )
    )
