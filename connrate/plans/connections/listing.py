"""List connections with their legs or with their features."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from connrate.functions.clock import timestamp_at
from connrate.functions.features import LABEL, LAYOVER
from connrate.operators.flights import filter_non_null_times
from connrate.operators.gold import build_gold_rows
from connrate.operators.legs import Legs, Timetable
from connrate.operators.pairing import (
    expand_overnight_arrivals,
    pair_legs,
    build_weighted_pairs,
)
from connrate.rules import DEFAULT_RULES, ConnectionRules
from connrate.sources.local import create_local_dataframe
from connrate.sources.readers import read_reports
from connrate.sources.scratch import materialize_with_metrics

_PREVIEW_COLUMNS = (
    "op_unique_carrier_a",
    "origin_a",
    "dest_a",
    "dest_b",
    "schedule_dep_a",
    "schedule_dep_b",
    LAYOVER,
    LABEL,
)

# Number of inbound routes a preview tries before falling back to pairing all flights.
_PREVIEW_ROUTES = 32


def connection_features(
    spark: SparkSession, data_dir: str, *, rules: ConnectionRules = DEFAULT_RULES
) -> DataFrame:
    """Build one labelled feature row for every possible same-day connection in the reports.

    A connection with a null delay counts as missed.
    """
    return build_gold_rows(read_reports(spark, data_dir), rules)


def connection_features_strict(
    spark: SparkSession, data_dir: str, *, rules: ConnectionRules = DEFAULT_RULES
) -> DataFrame:
    """Build the feature rows only from reports with no null times or delays."""
    return build_gold_rows(filter_non_null_times(read_reports(spark, data_dir)), rules)


def connection_pairs(
    spark: SparkSession, data_dir: str, *, rules: ConnectionRules = DEFAULT_RULES
) -> DataFrame:
    """Join each arrival to same-day departures from its hub and return details of both legs."""
    legs = _build_listing_legs(read_reports(spark, data_dir), rules, "report_id")
    arrivals = legs.arrivals.withColumn("schedule_arr_a", timestamp_at("arr_minute"))
    return _with_route_columns(pair_legs(replace(legs, arrivals=arrivals))).select(
        "report_id_a",
        "report_id_b",
        "op_unique_carrier_a",
        "op_unique_carrier_b",
        "origin_a",
        "dest_a",
        "dest_b",
        "schedule_dep_a",
        "schedule_arr_a",
        "schedule_dep_b",
        LAYOVER,
        LABEL,
    )


def overnight_connection_pairs(
    spark: SparkSession, data_dir: str, *, rules: ConnectionRules = DEFAULT_RULES
) -> DataFrame:
    """Pair flights by layover regardless of date, including connections that span midnight.

    Filtering on ``same_date`` gives exactly the same-day connections.
    """
    legs = Timetable.flown(read_reports(spark, data_dir)).legs(
        rules,
        inbound=["report_id", timestamp_at("arr_minute").alias("schedule_arr_a")],
        outbound=["report_id"],
    )
    return pair_legs(expand_overnight_arrivals(legs)).selectExpr(
        "report_id_a",
        "report_id_b",
        "hub",
        "schedule_arr_a",
        f"double(layover) AS {LAYOVER}",
        LABEL,
        "days_later = 0 AS same_date",
    )


def pair_preview(
    spark: SparkSession,
    data_dir: str,
    *,
    rules: ConnectionRules = DEFAULT_RULES,
    size: int = 10,
) -> DataFrame:
    """Return the first ``size`` connections, sorted by all preview columns.

    Reports with null times are excluded. The sort key starts with the inbound route, so pairing
    only the first few routes is almost always enough. If they yield too few connections, the job
    falls back to pairing all flights.
    """
    legs = _build_listing_legs(
        filter_non_null_times(read_reports(spark, data_dir)), rules
    )
    sort_cols = [F.asc_nulls_last(name) for name in _PREVIEW_COLUMNS]
    for candidate_legs in (_filter_to_first_routes(legs), legs):
        pairs = _with_route_columns(build_weighted_pairs(candidate_legs)).select(
            *_PREVIEW_COLUMNS, "pairs"
        )
        top_pairs, pair_count = materialize_with_metrics(
            pairs.orderBy(*sort_cols).limit(size), "sum(pairs)"
        )
        if (pair_count or 0) >= size:
            break
    exploded_pairs = top_pairs.selectExpr(
        "*", f"explode(sequence(1, least(pairs, {size})))"
    )
    row_no = F.row_number().over(Window.orderBy(*sort_cols)).alias("row_no")
    return (
        exploded_pairs.orderBy(*sort_cols).limit(size).select(row_no, *_PREVIEW_COLUMNS)
    )


def _build_listing_legs(
    reports: DataFrame, rules: ConnectionRules, *extra_cols: str
) -> Legs:
    scheduled_dep = timestamp_at("dep_minute")
    return Timetable.flown(reports).legs(
        rules,
        inbound=[
            "op_unique_carrier",
            "origin",
            scheduled_dep.alias("schedule_dep_a"),
            *extra_cols,
        ],
        outbound=[
            "op_unique_carrier",
            "dest",
            scheduled_dep.alias("schedule_dep_b"),
            *extra_cols,
        ],
    )


def _with_route_columns(pairs: DataFrame) -> DataFrame:
    return pairs.selectExpr("*", "hub AS dest_a", f"double(layover) AS {LAYOVER}")


def _filter_to_first_routes(legs: Legs) -> Legs:
    """Keep arrivals on the first inbound routes in sort order, and departures from their hubs."""
    route_cols = ("op_unique_carrier_a", "origin_a", "hub")
    sorted_routes = (
        legs.arrivals.select(*route_cols)
        .distinct()
        .orderBy(*map(F.asc_nulls_last, route_cols))
    )
    first_routes = F.broadcast(
        create_local_dataframe(
            legs.spark, sorted_routes.take(_PREVIEW_ROUTES), sorted_routes.schema
        )
    )
    join_condition = [
        legs.arrivals[name].eqNullSafe(first_routes[name]) for name in route_cols
    ]
    return replace(
        legs,
        arrivals=legs.arrivals.join(first_routes, join_condition, "left_semi"),
        departures=legs.departures.join(first_routes, "hub", "left_semi"),
    )
