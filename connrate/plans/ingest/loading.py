"""Load monthly CSV downloads and merge revisions into the report table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from connrate.operators.csv_load import parse_report_lines
from connrate.operators.revisions import ReportTable
from connrate.sources.readers import read_reports, read_table
from connrate.sources.schemas import CORE_COLUMNS, FILE_LINES, REVISIONS
from connrate.sources.scratch import resolve_output_dir
from connrate.sources.tables import append_to_table, read_table_or_empty

_LINE_KEYS = ["file_id", "line_no"]


def load_monthly_files(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Load the lines of the monthly CSV downloads into one typed report table.

    Columns are matched by header name. Rejected files and lines go to a quarantine table with the
    reason. Only new lines are appended to each table, so the load is idempotent and resumable.
    """
    output_path = resolve_output_dir(spark, output_dir)
    parsed = parse_report_lines(read_table(spark, data_dir, FILE_LINES)).selectExpr(
        *_LINE_KEYS,
        *CORE_COLUMNS,
        "file_name",
        "reason",
        "nvl2(reason, line_text, NULL) AS line_text",
    )
    parsed.persist()
    try:
        rejected = parsed.where("reason IS NOT NULL").drop(*CORE_COLUMNS)
        _append_new_lines(rejected, f"{output_path}/quarantined_lines")
        accepted = parsed.where("reason IS NULL").select(*_LINE_KEYS, *CORE_COLUMNS)
        return _append_new_lines(accepted, f"{output_path}/loaded_reports")
    finally:
        parsed.unpersist()


def apply_report_revisions(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Merge restated, late and withdrawn reports into the report table and return its active rows.

    Each run applies only new reports and revisions, and writes nothing if there are none.
    ``revision_id`` identifies the revision that a report's values come from.
    """
    table = ReportTable(spark, resolve_output_dir(spark, output_dir))
    table.start_from(read_reports(spark, data_dir))
    table.merge(read_table(spark, data_dir, REVISIONS))
    return (
        table.read()
        .where("NOT withdrawn")
        .select("report_id", "revision_id", *CORE_COLUMNS)
    )


def _append_new_lines(df: DataFrame, path: str) -> DataFrame:
    existing = read_table_or_empty(df.sparkSession, path, df.schema)
    return append_to_table(df.join(existing, _LINE_KEYS, "left_anti"), path)
