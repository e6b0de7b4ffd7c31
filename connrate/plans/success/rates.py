"""Observed success rates by hub, time, carrier, layover and market.

All rates are exact. They use ``count_connections`` to avoid enumerating a busy hub's connections.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from connrate.functions.arithmetic import success_rate, sum_columns
from connrate.functions.clock import hour_of_day, travel_month
from connrate.functions.features import same_airline
from connrate.operators.flights import IS_COMPLETED
from connrate.operators.legs import Timetable
from connrate.operators.tally import (
    made_with,
    compute_partial_counts,
    count_connections,
)
from connrate.rules import DEFAULT_RULES, ConnectionRules
from connrate.sources.readers import read_reports


def hub_hour_success(
    spark: SparkSession, data_dir: str, *, rules: ConnectionRules = DEFAULT_RULES
) -> DataFrame:
    """Compute each hub's success rate and traffic by outbound departure hour.

    ``departures`` counts the distinct outbound flights in these connections.
    """
    departure_hour = hour_of_day("dep_minute").alias("hub_congestion_hour")
    legs = Timetable.flown(read_reports(spark, data_dir)).legs(
        rules, outbound=["report_id", departure_hour]
    )
    group_keys = ("hub", "hub_congestion_hour")
    return (
        count_connections(legs.mirrored(), "flight_date", *group_keys, "report_id_b")
        .groupBy(*group_keys)
        .agg(*sum_columns("pairs", "made"), F.expr("count(*) AS departures"))
        .select(*group_keys, "pairs", "made", success_rate(), "departures")
    )


def seasonal_success_totals(
    spark: SparkSession, data_dir: str, *, rules: ConnectionRules = DEFAULT_RULES
) -> DataFrame:
    """Compute the success rate by hub and travel month, with subtotals and a grand total."""
    legs = Timetable.flown(read_reports(spark, data_dir)).legs(
        rules, inbound=[travel_month()]
    )
    level_expr = (
        "elt(int(grouping_id()) + 1, 'hub_month', 'hub', 'month', 'all') AS total_level"
    )
    return (
        count_connections(legs, "hub", "travel_month")
        .cube("hub", "travel_month")
        .agg(F.expr(level_expr), *sum_columns("pairs", "made"))
        .select("total_level", "hub", "travel_month", "pairs", "made", success_rate())
    )


def carrier_transfer_matrix(
    spark: SparkSession, data_dir: str, *, rules: ConnectionRules = DEFAULT_RULES
) -> DataFrame:
    """Compute the success rate for each carrier pair, including same-airline connections."""
    legs = Timetable.flown(read_reports(spark, data_dir)).legs(
        rules,
        inbound=[F.expr("op_unique_carrier AS carrier_a")],
        outbound=[F.expr("op_unique_carrier AS carrier_b")],
    )
    carrier_keys = ("carrier_a", "carrier_b")
    return (
        count_connections(
            legs.known(*carrier_keys), *carrier_keys, "hub", layovers=True
        )
        .groupBy(*carrier_keys)
        .agg(*sum_columns("pairs", "made", "layover_total"), F.expr("count(*) AS hubs"))
        .select(
            *carrier_keys,
            same_airline(*carrier_keys).alias("is_same_airline"),
            "pairs",
            "made",
            success_rate(),
            F.expr("layover_total / pairs AS mean_layover"),
            "hubs",
        )
    )


def historical_layover_curve(
    spark: SparkSession,
    data_dir: str,
    *,
    rules: ConnectionRules = DEFAULT_RULES,
    band: int = 15,
) -> DataFrame:
    """Compute each hub's success rate by layover band, as a reference curve for the models.

    ``rate_from_here`` is the cumulative rate over the current band and all longer ones.
    """
    legs = Timetable.flown(read_reports(spark, data_dir)).legs(rules)
    window = Window.partitionBy("hub").orderBy(F.desc("layover_band"))
    cumulative_rate = F.sum("made").over(window) / F.sum("pairs").over(window)
    return count_connections(legs, "hub", "layover_band", band=band).select(
        "*", success_rate(), cumulative_rate.alias("rate_from_here")
    )


def transfer_time_sensitivity(
    spark: SparkSession,
    data_dir: str,
    *,
    rules: ConnectionRules = DEFAULT_RULES,
    transfers: Sequence[int] = (15, 30, 45, 60, 90),
) -> DataFrame:
    """Compute each hub's success rate for each gate transfer time (minutes) in ``transfers``."""
    legs = Timetable.flown(read_reports(spark, data_dir)).legs(rules)
    stack_args = ", ".join(f"{minutes}, {made_with(minutes)}" for minutes in transfers)
    return (
        count_connections(legs, "hub", transfers=transfers)
        .selectExpr(
            "hub",
            "pairs",
            f"stack({len(transfers)}, {stack_args}) AS (transfer_mins, made)",
        )
        .select("hub", "transfer_mins", "pairs", "made", success_rate())
    )


def cancellation_adjusted_success(
    spark: SparkSession, data_dir: str, *, rules: ConnectionRules = DEFAULT_RULES
) -> DataFrame:
    """Measure how much excluding cancelled and diverted flights inflates each hub's success rate.

    ``flown_rate`` covers completed flights only; ``scheduled_rate`` counts connections with a
    cancelled or diverted flight as missed.
    """
    is_completed = F.expr(f"({IS_COMPLETED}) IS TRUE")
    legs = Timetable.scheduled(read_reports(spark, data_dir)).legs(
        rules,
        inbound=[is_completed.alias("flown_a")],
        outbound=[is_completed.alias("flown_b")],
    )
    hub_counts = (
        compute_partial_counts(legs)
        .groupBy("hub")
        .agg(
            F.expr("sum(pairs) AS scheduled_pairs"),
            F.expr("sum(if(flown_a AND flown_b, pairs, 0)) AS flown_pairs"),
            F.expr("sum(if(flown_a AND flown_b, made, 0)) AS made"),
        )
    )
    return hub_counts.selectExpr(
        "*",
        "try_divide(made, flown_pairs) AS flown_rate",
        "made / scheduled_pairs AS scheduled_rate",
    )


def best_hub_per_market(
    spark: SparkSession,
    data_dir: str,
    *,
    rules: ConnectionRules = DEFAULT_RULES,
    min_pairs: int = 5,
) -> DataFrame:
    """Return the hub with the highest success rate for each origin-destination market.

    A hub needs at least ``min_pairs`` connections in the market to qualify and count towards
    ``hub_choices``. Ties go to the hub with more connections, then to the lower hub code.
    """
    timetable = Timetable.flown(read_reports(spark, data_dir))
    market_keys = ("origin_a", "dest_b")
    legs = timetable.legs(rules, inbound=["origin"], outbound=["dest"]).known(
        *market_keys
    )
    best_hub_expr = "min(struct(-made / pairs, -pairs, hub, pairs, made)) AS best"
    return (
        count_connections(legs, *market_keys, "hub")
        .where(f"origin_a != dest_b AND pairs >= {min_pairs}")
        .groupBy(F.expr("origin_a AS origin"), F.expr("dest_b AS dest"))
        .agg(F.expr(best_hub_expr), F.expr("count(*) AS hub_choices"))
        .select("origin", "dest", "best.hub", "best.pairs", "best.made", "hub_choices")
        .select("origin", "dest", "hub", "pairs", "made", success_rate(), "hub_choices")
    )
