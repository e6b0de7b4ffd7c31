"""Fast delay and connection summaries using sketches that are merged before the shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from connrate.functions.clock import flight_month, travel_month
from connrate.operators.flights import FlightCalendar, filter_completed
from connrate.operators.legs import Timetable
from connrate.operators.ranking import compute_histogram_quantiles
from connrate.operators.tally import (
    count_connections_by_hub,
    compute_partial_counts,
    count_connections,
)
from connrate.rules import DEFAULT_RULES, ConnectionRules
from connrate.session import configured
from connrate.sources.readers import read_reports
from connrate.sources.scratch import materialize

# 2^14 HyperLogLog registers give a 0.8% standard error on distinct counts in at most 16 KB.
_SKETCH_BITS = 14

# Cap in-memory sketches per task (128 MB at most); above this, Spark uses sort-based aggregation.
_SKETCH_AGGREGATION_CONF = {
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": 8_000
}


def approx_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the median, 80th and 95th percentile of arrival delay per airport and month."""
    flights = FlightCalendar.of(
        filter_completed(read_reports(spark, data_dir))
    ).dated_reports()
    histogram = (
        flights.dropna(subset=["dest", "arr_delay"])
        .groupBy(F.expr("dest AS airport"), travel_month(), "arr_delay")
        .agg(F.expr("count(*) AS flights"))
    )
    group_keys = ("airport", "travel_month")
    return compute_histogram_quantiles(
        histogram, group_keys, "arr_delay", "flights", (50, 80, 95)
    )


def approx_needed_layover(
    spark: SparkSession, data_dir: str, *, rules: ConnectionRules = DEFAULT_RULES
) -> DataFrame:
    """Compute the 80th and 95th percentile of the required layover per hub.

    A connection requires the transfer time plus the inbound arrival delay, minus the outbound
    departure delay. Connections with a null delay are excluded.
    """
    timetable = Timetable.flown(read_reports(spark, data_dir))
    legs = timetable.legs(rules, inbound=["arr_delay"], outbound=["dep_delay"])
    required_layover = F.expr(f"{rules.transfer} + arr_delay_a - dep_delay_b AS needed")
    histogram = count_connections(
        legs.known("arr_delay_a", "dep_delay_b").as_scheduled(), "hub", required_layover
    )
    return compute_histogram_quantiles(histogram, ["hub"], "needed", "pairs", (80, 95))


def approx_distinct_markets(
    spark: SparkSession, data_dir: str, *, rules: ConnectionRules = DEFAULT_RULES
) -> DataFrame:
    """Estimate how many origin-destination markets each hub connects, per month and overall.

    Each hub and month has a HyperLogLog sketch; the period 'all' is the union of a hub's sketches.
    """
    legs = Timetable.flown(read_reports(spark, data_dir)).legs(
        rules, inbound=["origin", flight_month()], outbound=["dest"]
    )
    partial_counts = compute_partial_counts(
        legs.known("origin_a", "dest_b").as_scheduled()
    )
    sketch_expr = (
        f"hll_sketch_agg(xxhash64(origin_a, dest_b), {_SKETCH_BITS}) AS sketch"
    )
    periods_expr = "explode(array(left(string(flight_month), 7), 'all')) AS period"
    markets = (
        partial_counts.where("origin_a != dest_b")
        .groupBy("hub", "flight_month")
        .agg(F.expr(sketch_expr))
        .selectExpr("hub", periods_expr, "sketch")
        .groupBy("hub", "period")
        .agg(F.expr("hll_sketch_estimate(hll_union_agg(sketch)) AS markets"))
    )
    with configured(spark, _SKETCH_AGGREGATION_CONF):
        return materialize(markets)


def approx_hub_success(
    spark: SparkSession, data_dir: str, *, rules: ConnectionRules = DEFAULT_RULES
) -> DataFrame:
    """Compute each hub's connection count and success rate in time linear in its flight count.

    Pairs are never generated: each arrival's counts come from cumulative sums of the departures.
    This costs little more than sampling and is exact, even for the smallest hub.
    """
    legs = Timetable.flown(read_reports(spark, data_dir)).legs(rules)
    return count_connections_by_hub(legs).selectExpr(
        "hub", "pairs AS est_pairs", "made / pairs AS est_success_rate"
    )
