"""Missed connection analysis: frequency, inbound flight exposure, delay causes and rebooking."""

from __future__ import annotations

from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from connrate.functions.arithmetic import share_of_group_total
from connrate.functions.clock import MINUTES_PER_DAY
from connrate.functions.features import layover_minutes
from connrate.limits import CROWDED_LEGS
from connrate.operators.asof import join_next_event
from connrate.operators.copies import collapse_duplicates
from connrate.operators.flights import filter_completed
from connrate.operators.legs import Legs, Timetable
from connrate.operators.pairing import find_missed_pairs
from connrate.operators.ranking import top_n_per_group
from connrate.operators.tally import compute_partial_counts, count_connections
from connrate.rules import DEFAULT_RULES, ConnectionRules
from connrate.sources.local import create_local_dataframe
from connrate.sources.readers import read_reports
from connrate.sources.schemas import DELAY_CAUSES
from connrate.sources.scratch import materialize_lookup, materialize

_INBOUND_KEYS = ["hub", "carrier_a", "fl_num_a"]
_OUTBOUND_KEYS = ["hub", "carrier_b", "fl_num_b"]
_CONNECTION_KEYS = ["hub", "carrier_a", "fl_num_a", "carrier_b", "fl_num_b"]


def riskiest_connections(
    spark: SparkSession,
    data_dir: str,
    *,
    rules: ConnectionRules = DEFAULT_RULES,
    top_n: int = 10,
) -> DataFrame:
    """Rank each hub's most frequently missed connections, keyed by carrier and flight number.

    Ties go to the connection with fewer total pairs. Only missed pairs are enumerated; total pair
    counts are then computed just for the candidates that can reach the top ``top_n``.
    """

    def flight_key_columns(side: str) -> list[Column]:
        exprs = (
            f"op_unique_carrier AS carrier_{side}",
            f"op_carrier_fl_num AS fl_num_{side}",
        )
        return list(map(F.expr, exprs))

    timetable = Timetable.flown(read_reports(spark, data_dir))
    legs = timetable.legs(
        rules, inbound=flight_key_columns("a"), outbound=flight_key_columns("b")
    ).known(*_CONNECTION_KEYS)
    per_connection = find_missed_pairs(legs).groupBy(*_CONNECTION_KEYS)
    miss_counts = materialize(per_connection.agg(F.expr("sum(pairs) AS missed")))
    top_missed = top_n_per_group(
        miss_counts, ["hub"], [F.desc("missed")], top_n, "place"
    )
    cutoffs = materialize_lookup(
        top_missed.groupBy("hub").agg(F.expr("min(missed) AS bar"))
    )
    candidates = materialize_lookup(
        miss_counts.join(cutoffs, "hub").where("missed >= bar").drop("bar")
    )

    order_by = [F.desc("missed"), "pairs", *_CONNECTION_KEYS]
    ranked = top_n_per_group(
        _with_pair_counts(candidates, legs), ["hub"], order_by, top_n, "risk_rank"
    )
    return ranked.select("hub", "risk_rank", *_CONNECTION_KEYS[1:], "pairs", "missed")


def _with_pair_counts(connections: DataFrame, legs: Legs) -> DataFrame:
    """Add a ``pairs`` count to each connection, pre-aggregating flights by date and minute."""

    def count_flights_by_minute(
        legs_df: DataFrame, join_keys: list[str], minute_col: str
    ) -> DataFrame:
        matched = legs_df.join(connections.select(*join_keys), join_keys, "left_semi")
        counts = collapse_duplicates(
            matched.select(*join_keys, "flight_date", minute_col)
        )
        return counts.withColumnRenamed("copies", f"flights_at_{minute_col}")

    return (
        count_flights_by_minute(legs.arrivals, _INBOUND_KEYS, "arr_minute")
        .join(connections, _INBOUND_KEYS)
        .join(
            count_flights_by_minute(legs.departures, _OUTBOUND_KEYS, "dep_minute"),
            [*_OUTBOUND_KEYS, "flight_date"],
        )
        .where(
            layover_minutes().between(legs.rules.min_layover, legs.rules.max_layover)
        )
        .groupBy(*connections.columns)
        .agg(F.expr("sum(flights_at_arr_minute * flights_at_dep_minute) AS pairs"))
    )


def inbound_flight_exposure(
    spark: SparkSession, data_dir: str, *, rules: ConnectionRules = DEFAULT_RULES
) -> DataFrame:
    """Count the total and missed onward connections for each completed flight.

    ``shortest_made_layover`` is the shortest successful layover. Duplicate reports count once.
    """
    reports = read_reports(spark, data_dir)
    legs = Timetable.flown(reports).legs(
        rules, inbound=[F.col("report_id")], copies_once=True
    )
    partial_counts = compute_partial_counts(legs, layovers=True).select(
        "report_id", "pairs", "made", "shortest_made"
    )
    zero_counts = filter_completed(reports).selectExpr(
        "report_id", "0L", "0L", "int(NULL)"
    )
    return (
        partial_counts.union(zero_counts)
        .groupBy("report_id")
        .agg(
            F.expr("sum(pairs) AS onward_pairs"),
            F.expr("sum(pairs - made) AS missed"),
            F.expr("min(shortest_made) AS shortest_made_layover"),
        )
    )


def missed_connection_causes(
    spark: SparkSession, data_dir: str, *, rules: ConnectionRules = DEFAULT_RULES
) -> DataFrame:
    """Attribute each hub's missed connections to the main reported cause of the inbound delay.

    The cause is 'unknown_delay' if either delay is null, or 'none_reported' if no cause is given.
    """
    max_delay_expr = f"greatest({', '.join(DELAY_CAUSES)})"
    when_clauses = " ".join(
        f"WHEN {name} > 0 AND {name} = {max_delay_expr} THEN '{name}'"
        for name in DELAY_CAUSES
    )
    cause_expr = f"CASE WHEN arr_delay IS NULL THEN 'unknown_delay' {when_clauses} ELSE 'none_reported' END"
    legs = Timetable.flown(read_reports(spark, data_dir)).legs(
        rules,
        inbound=[F.expr(f"{cause_expr} AS cause_a")],
        outbound=[F.expr("dep_delay IS NULL AS unknown_b")],
    )
    return (
        count_connections(
            legs, "hub", F.expr("if(unknown_b, 'unknown_delay', cause_a) AS cause")
        )
        .selectExpr("hub", "cause", "pairs - made AS missed")
        .where("missed > 0")
        .withColumn("share", share_of_group_total("missed", "hub"))
    )


def missed_connection_rebooking(
    spark: SparkSession,
    data_dir: str,
    *,
    rules: ConnectionRules = DEFAULT_RULES,
    max_stay_minutes: int = MINUTES_PER_DAY,
) -> DataFrame:
    """Find the next flight to the same destination, and the extra wait, for each missed connection.

    The replacement is the first actual departure after the passenger could reach the gate, at most
    ``max_stay_minutes`` after landing. Connections with an unknown delay are excluded.
    """
    timetable = Timetable.flown(read_reports(spark, data_dir))
    legs = timetable.legs(
        rules, inbound=["report_id"], outbound=["report_id", "dest"], copies_once=True
    )
    day_start_expr = f"unix_date(flight_date) * {MINUTES_PER_DAY}L"
    missed_pairs = find_missed_pairs(legs.known("arr_actual", "dep_actual")).selectExpr(
        "report_id_a",
        "report_id_b",
        "hub",
        "dest_b",
        f"{day_start_expr} + ceil(arr_actual) + {rules.transfer} AS ready",
        f"{day_start_expr} + dep_minute AS planned",
    )
    departures = timetable.flights.selectExpr(
        "origin AS hub",
        "dest AS dest_b",
        f"{day_start_expr} + floor(dep_actual) AS event_time",
        "report_id AS event_id",
    ).dropna()
    join_inputs = (
        _with_bucket_counts(df, timetable) for df in (missed_pairs, departures)
    )
    max_wait = max_stay_minutes - rules.transfer
    return join_next_event(
        *join_inputs, ["hub", "dest_b"], max_wait, "report_id_a, report_id_b"
    ).selectExpr(
        "report_id_a",
        "report_id_b",
        "event_id AS report_id_c",
        "int(event_time - planned) AS extra_wait_mins",
    )


def _with_bucket_counts(df: DataFrame, timetable: Timetable) -> DataFrame:
    """Add the bucket count ``lanes``: the hub's peak daily legs divided by the skew threshold."""
    skew_threshold = CROWDED_LEGS.of(df.sparkSession)
    if timetable.crowded is None:
        return df.withColumn(
            "lanes", F.lit(ceil(max(timetable.days.values()) / skew_threshold))
        )
    sorted_hub_days = sorted(timetable.crowded.items(), key=lambda item: item[1])
    buckets_by_hub = {
        hub: ceil(leg_count / skew_threshold) for (_, hub), leg_count in sorted_hub_days
    }
    if not buckets_by_hub:
        return df.withColumn("lanes", F.lit(1))
    lookup_df = F.broadcast(
        create_local_dataframe(
            df.sparkSession, buckets_by_hub.items(), "hub string, lanes int"
        )
    )
    return df.join(lookup_df, "hub", "left").fillna({"lanes": 1})
