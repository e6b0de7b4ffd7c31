"""Backfill the gold history and refresh it incrementally when reports are revised."""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import replace
from datetime import date
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from connrate.functions.draws import row_hash
from connrate.functions.features import LABEL, LAYOVER
from connrate.operators.flights import FlightCalendar, filter_completed
from connrate.operators.gold import GoldHistory, build_feature_legs
from connrate.operators.legs import Timetable
from connrate.operators.revisions import get_latest_revisions
from connrate.rules import DEFAULT_RULES, ConnectionRules, month_start
from connrate.sources.files import SharedPath
from connrate.sources.local import create_local_dataframe
from connrate.sources.readers import read_reports, read_table
from connrate.sources.schemas import CORE_COLUMNS, REVISIONS
from connrate.sources.scratch import broadcast_if_small, materialize, resolve_output_dir
from connrate.sources.tables import append_to_table, read_table_or_empty

_PAIR_COUNT_EXPRS = ("count(*) AS pairs", f"sum({LABEL}) AS made")


def refresh_revised_days(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    rules: ConnectionRules = DEFAULT_RULES,
) -> DataFrame:
    """Refresh the date-partitioned gold table, rebuilding only the partitions that changed.

    The first run loads the original reports. A manifest stores a checksum of each date's reports,
    so a run rebuilds only dates with new, revised or withdrawn reports, and writes nothing if there
    are none. Returns the table's row counts by date and hub. A date is flagged as ``refreshed`` if
    the original or current version of a revised report falls on it.
    """
    reports = read_reports(spark, data_dir).select("report_id", *CORE_COLUMNS)
    path = f"{resolve_output_dir(spark, output_dir)}/gold_by_date"
    history = GoldHistory(spark, path, "flight_date")
    manifest = SharedPath(spark, f"{path}/_SOURCES")
    if not manifest.exists():
        original_calendar = FlightCalendar.of(filter_completed(reports))
        history.write(
            build_feature_legs(
                Timetable.of_calendar(original_calendar), rules, copies_once=True
            )
        )
        manifest.write_text(
            json.dumps(_compute_daily_checksums(original_calendar, rules))
        )

    latest_revisions = materialize(
        get_latest_revisions(read_table(spark, data_dir, REVISIONS))
    )
    revised_ids = broadcast_if_small(
        latest_revisions.select("report_id"), latest_revisions.count()
    )
    upserts = latest_revisions.where("NOT withdrawn").select(*reports.columns)
    affected_reports = reports.join(revised_ids, "report_id", "left_semi").union(
        upserts
    )
    affected_days = FlightCalendar.of(affected_reports).days
    unrevised_reports = reports.join(revised_ids, "report_id", "left_anti")
    current_calendar = FlightCalendar.of(
        filter_completed(unrevised_reports.union(upserts))
    )

    old_checksums = json.loads(manifest.read_text())
    new_checksums = _compute_daily_checksums(current_calendar, rules)
    if stale_partitions := [
        day
        for day in old_checksums | new_checksums
        if old_checksums.get(day) != new_checksums.get(day)
    ]:
        # Invalidate the checksums first so the next run rebuilds these dates if this one fails.
        manifest.write_text(
            json.dumps(old_checksums | dict.fromkeys(stale_partitions, "unfinished"))
        )
        stale_days = set(map(date.fromisoformat, stale_partitions))
        timetable = Timetable.of_calendar(current_calendar.on(stale_days))
        history.write(
            build_feature_legs(timetable, rules, copies_once=True), replacing=stale_days
        )
        manifest.write_text(json.dumps(new_checksums))

    refresh_flags = create_local_dataframe(
        spark, [(day, True) for day in affected_days], "flight_date date, flag boolean"
    )
    counts = (
        history.read()
        .groupBy("flight_date", "dest_a")
        .agg(*map(F.expr, _PAIR_COUNT_EXPRS))
    )
    return counts.join(F.broadcast(refresh_flags), "flight_date", "left").selectExpr(
        "flight_date", "dest_a AS hub", "pairs", "made", "flag IS NOT NULL AS refreshed"
    )


def _compute_daily_checksums(
    calendar: FlightCalendar, rules: ConnectionRules
) -> dict[str, str]:
    """Return a checksum of the source reports and connection rules for each flight date."""
    hashes = F.xxhash64(row_hash(["report_id", *CORE_COLUMNS]), F.lit(repr(rules)))
    reports_by_date = calendar.dated_reports().groupBy("flight_date")
    checksums = reports_by_date.agg(F.sum(hashes.cast("decimal(28)"))).collect()
    return {str(day): str(checksum) for day, checksum in checksums}


class Backfill:
    """Resumable backfill that writes gold rows by month and records each completed month.

    Any month not marked complete is fully overwritten, replacing partial output from a failed run.
    """

    def __init__(
        self, reports: DataFrame, output_dir: str, rules: ConnectionRules
    ) -> None:
        self._spark = reports.sparkSession
        self._rules = rules
        self._calendar = FlightCalendar.of(filter_completed(reports))
        self._record = f"{output_dir}/gold_months_finished"
        self.history = GoldHistory(
            self._spark, f"{output_dir}/gold_by_month", "flight_month"
        )

    def pending(self) -> list[date]:
        """Return the months that have flights and are not marked complete, oldest first."""
        completed = read_table_or_empty(
            self._spark, self._record, "flight_month date"
        ).collect()
        return sorted(
            set(map(month_start, self._calendar.days)) - {row[0] for row in completed}
        )

    def write(self, months: Sequence[date]) -> None:
        """Overwrite the given months' partitions, reading only the reports for their years."""
        days = {day for day in self._calendar.days if month_start(day) in months}
        timetable = Timetable.of_calendar(self._calendar.on(days))
        self.history.write(build_feature_legs(timetable, self._rules), replacing=months)

    def record(self, months: Sequence[date]) -> None:
        """Mark the given months as complete."""
        months_df = create_local_dataframe(
            self._spark, zip(months), "flight_month date"
        )
        append_to_table(months_df.coalesce(1), self._record)

    def run(self, months_per_step: int) -> None:
        """Write and record all pending months in batches. A failure loses at most one batch."""
        for months in batched(self.pending(), months_per_step):
            self.write(months)
            self.record(months)


def backfill_gold_history(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    rules: ConnectionRules = DEFAULT_RULES,
    months_per_step: int = 12,
) -> DataFrame:
    """Backfill the month-partitioned gold table, resuming from where any previous run stopped.

    Returns monthly totals for the completed table.
    """
    backfill = Backfill(
        read_reports(spark, data_dir), resolve_output_dir(spark, output_dir), rules
    )
    backfill.run(months_per_step)
    sum_exprs = (
        "sum(is_same_airline) AS same_airline",
        f"sum(bigint({LAYOVER})) AS layover_mins",
    )
    return (
        backfill.history.read()
        .groupBy("flight_month")
        .agg(*map(F.expr, _PAIR_COUNT_EXPRS + sum_exprs))
    )


def backfill_with_restart(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    rules: ConnectionRules = DEFAULT_RULES,
) -> DataFrame:
    """Exercise backfill recovery by simulating a failure halfway through and restarting.

    The first run leaves one month partially written. The second skips the completed months,
    overwrites the partial one and writes the rest.
    """
    resolved_dir = resolve_output_dir(spark, output_dir)
    interrupted_backfill = Backfill(read_reports(spark, data_dir), resolved_dir, rules)
    pending_months = interrupted_backfill.pending()
    first_half = pending_months[: (len(pending_months) + 1) // 2]
    interrupted_backfill.write(first_half[:-1])
    interrupted_backfill.record(first_half[:-1])
    short_layover_rules = replace(
        rules, max_layover=(rules.min_layover + rules.max_layover) // 2
    )
    Backfill(read_reports(spark, data_dir), resolved_dir, short_layover_rules).write(
        first_half[-1:]
    )
    return backfill_gold_history(spark, data_dir, output_dir=resolved_dir, rules=rules)
