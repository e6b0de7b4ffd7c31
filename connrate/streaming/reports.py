"""Streaming jobs for on-time reports and their revisions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from connrate.functions.clock import timestamp_at
from connrate.functions.features import GOLD_COLUMNS
from connrate.operators.copies import stack
from connrate.operators.flights import (
    FlightCalendar,
    filter_completed,
    count_by_date,
    filter_by_dates,
    with_minute_offsets,
    with_timeline,
)
from connrate.operators.gold import GOLD_SCHEMA, build_feature_legs, with_features
from connrate.operators.legs import Timetable
from connrate.operators.pairing import pair_legs
from connrate.operators.revisions import ReportTable
from connrate.rules import DEFAULT_RULES, ConnectionRules
from connrate.sources.readers import read_reports
from connrate.sources.schemas import CORE_COLUMNS, REPORTS, REVISIONS
from connrate.sources.scratch import resolve_output_dir
from connrate.sources.tables import PartitionedTable
from connrate.streaming.batches import (
    BatchTable,
    RunningTotals,
    to_month_key,
    read_stream,
    run_batches,
    infer_output_schema,
)

_STATUS_EXPR = """
    CASE WHEN schedule_dep IS NULL OR schedule_arr IS NULL OR origin IS NULL OR dest IS NULL
              OR cancelled IS NULL OR diverted IS NULL THEN 'invalid'
         WHEN cancelled != 0 THEN 'cancelled'
         WHEN diverted != 0 THEN 'diverted'
         ELSE 'flown' END"""

_INPUT_COLUMNS = ("report_id", *CORE_COLUMNS)


def stream_report_ingest(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Append each incoming report to a flight table exactly once, with its status and load lag."""
    job_dir = f"{resolve_output_dir(spark, output_dir)}/report_ingest"
    reports = read_stream(spark, data_dir, REPORTS, files_per_batch).select(
        *_INPUT_COLUMNS, "loaded_at"
    )
    table = BatchTable(
        spark, f"{job_dir}/flights", infer_output_schema(_with_status, reports)
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.add_unseen(_with_status(batch_df), ["report_id"], batch_id)

    run_batches(reports, job_dir, process_batch)
    return table.read().drop("month", "batch")


def _with_status(reports: DataFrame) -> DataFrame:
    return with_timeline(reports).select(
        "report_id",
        "flight_date",
        "schedule_dep",
        "schedule_arr",
        F.expr(f"{_STATUS_EXPR} AS status"),
        F.expr("datediff(CAST(loaded_at AS date), flight_date) AS load_lag_days"),
        to_month_key("flight_date"),
    )


def stream_hub_traffic(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Aggregate departures, cancellations and delays by airport and hour to track congestion."""
    traffic = RunningTotals(
        prepare=_prepare_hourly_departures,
        keys=["report_id"],
        group=["airport", "hour_start"],
        measures={
            "scheduled": ("count(*)", "sum"),
            "cancellations": ("count_if(cancelled = 1)", "sum"),
            "departed": ("count(delay)", "sum"),
            "total_delay": ("sum(delay)", "sum"),
            "max_dep_delay": ("max(delay)", "max"),
        },
        finish=_with_mean_delay,
    )
    reports = read_stream(spark, data_dir, REPORTS, files_per_batch).select(
        *_INPUT_COLUMNS
    )
    return traffic.keep_current(
        reports, f"{resolve_output_dir(spark, output_dir)}/hub_traffic"
    )


def _prepare_hourly_departures(reports: DataFrame) -> DataFrame:
    flights = with_minute_offsets(FlightCalendar.of(reports).dated_reports())
    departures = flights.dropna(subset=["origin", "dep_minute"]).select(
        "report_id",
        F.expr("origin AS airport"),
        timestamp_at("dep_minute - dep_minute % 60").alias("hour_start"),
        "cancelled",
        F.expr("if(cancelled = 0, dep_delay, NULL) AS delay"),
    )
    return departures.select("*", to_month_key("hour_start"))


def _with_mean_delay(totals: DataFrame) -> DataFrame:
    means = totals.withColumn(
        "total_delay", F.expr("try_divide(total_delay, departed)")
    )
    return means.withColumnRenamed("total_delay", "mean_dep_delay")


def stream_connection_features(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    rules: ConnectionRules = DEFAULT_RULES,
) -> DataFrame:
    """Append each labelled connection to a feature table as soon as both legs have been ingested.

    Each batch joins its new arrivals to all stored departures on the same dates, and its new
    departures to arrivals from earlier batches, so every pair is emitted exactly once.
    """
    job_dir = f"{resolve_output_dir(spark, output_dir)}/connection_features"
    reports = read_stream(spark, data_dir, REPORTS, files_per_batch).select(
        *_INPUT_COLUMNS
    )
    flight_table = BatchTable(
        spark,
        f"{job_dir}/flights",
        infer_output_schema(_prepare_completed_flights, reports),
    )
    schema = f"report_id_a bigint, report_id_b bigint, {GOLD_SCHEMA}, batch bigint"
    feature_table = PartitionedTable(spark, f"{job_dir}/features", schema, ("batch",))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_df, months = flight_table.add_unseen(
            _prepare_completed_flights(batch_df), ["report_id"], batch_id
        )
        timetable = Timetable.of_flights(
            filter_by_dates(flight_table.read(months), count_by_date(new_df))
        )
        legs = build_feature_legs(timetable, rules, carried=["report_id", "batch"])
        legs_to_pair = [legs.where(arrivals=f"batch_a = {batch_id}")]
        if batch_id > 0:
            legs_to_pair.append(
                legs.where(f"batch_a < {batch_id}", f"batch_b = {batch_id}")
            )
        pairs = with_features(stack(map(pair_legs, legs_to_pair)))
        feature_table.replace(
            pairs.selectExpr(
                "report_id_a", "report_id_b", *GOLD_COLUMNS, f"{batch_id} AS batch"
            )
        )

    run_batches(reports, job_dir, process_batch)
    return feature_table.read().drop("batch")


def _prepare_completed_flights(reports: DataFrame) -> DataFrame:
    return with_minute_offsets(
        FlightCalendar.of(filter_completed(reports)).dated_reports()
    ).select(
        *("report_id", "flight_date", "op_unique_carrier", "origin", "dest"),
        *("dep_minute", "dep_actual", "arr_minute", "arr_actual"),
        to_month_key("flight_date"),
    )


def stream_report_revisions(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Merge a stream of possibly out-of-order revisions into the stored reports.

    Returns one row per report, including withdrawn reports, with its revision count.
    """
    job_dir = f"{resolve_output_dir(spark, output_dir)}/report_revisions"
    table = ReportTable(spark, job_dir)
    table.start_from(read_reports(spark, data_dir))
    revisions = read_stream(spark, data_dir, REVISIONS, files_per_batch)
    run_batches(revisions, job_dir, lambda batch_df, _: table.merge(batch_df))
    return table.read().select(
        *("report_id", "revisions", "revision_id", "withdrawn"),
        *("fl_date", "cancelled", "dep_delay", "arr_delay"),
    )
