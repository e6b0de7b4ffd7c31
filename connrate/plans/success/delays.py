"""Delay propagation analysis and point-in-time delay features."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from connrate.functions.arithmetic import sum_columns
from connrate.functions.clock import MINUTES_PER_DAY
from connrate.operators.clustering import Clustering
from connrate.operators.copies import collapse_duplicates
from connrate.operators.flights import IS_COMPLETED, FlightCalendar
from connrate.operators.legs import Timetable
from connrate.operators.skew import salted_left_join
from connrate.operators.tally import compute_partial_counts
from connrate.rules import DEFAULT_RULES, ConnectionRules
from connrate.sources.readers import read_reports
from connrate.sources.scratch import materialize

# Minimum arrival delay for a flight to count as late.
LATE_THRESHOLD_MINUTES = 15

# Each aircraft's flights are sorted in weekly partitions; histories are built in month-sized blocks.
_WEEK_MINUTES = 7 * MINUTES_PER_DAY
_BLOCK_DAYS = 32

# A flight is shuffled once for each span whose history includes it. Longer spans replicate fewer
# rows, but put more of a hot key into one task.
_SPAN_DAYS = 8 * _BLOCK_DAYS

_CHAIN_TOTALS = ("legs", "delay_mins", "broken_connections")


def knock_on_delay_chains(
    spark: SparkSession, data_dir: str, *, rules: ConnectionRules = DEFAULT_RULES
) -> DataFrame:
    """Trace each aircraft's delay chains to their root flights and count the broken connections.

    A late flight with a late-aircraft delay continues the previous flight's chain if that flight
    was late, landed at its origin and departed at most a day earlier. A connection is broken if it
    was missed but would have been made had its inbound flight been on time.
    """
    timetable = Timetable.flown(read_reports(spark, data_dir))
    late_flights = _find_delay_chain_roots(timetable.flights)
    weekly_segments = materialize(
        late_flights.join(
            _count_broken_connections(timetable, rules), "report_id", "left"
        )
        .selectExpr("*", "1 AS legs", "bigint(arr_delay) AS delay_mins")
        .groupBy("tail_num", "week", "root")
        .agg(*sum_columns(*_CHAIN_TOTALS))
    )
    # Forward-fill null roots: such segments continue the aircraft's last chain from earlier weeks.
    aircraft_window = Window.partitionBy("tail_num").orderBy("week")
    prior_weeks_window = aircraft_window.rowsBetween(Window.unboundedPreceding, -1)
    last_roots = weekly_segments.groupBy("tail_num", "week").agg(
        F.expr("max(root) AS root")
    )
    prior_roots = last_roots.select(
        "tail_num", "week", F.max("root").over(prior_weeks_window).alias("carried")
    )
    return (
        weekly_segments.join(prior_roots, ["tail_num", "week"])
        .groupBy("tail_num", F.expr("coalesce(root, carried) AS root"))
        .agg(*sum_columns(*_CHAIN_TOTALS))
        .selectExpr(
            "root.report_id AS root_report_id",
            "root.origin AS root_airport",
            "tail_num",
            "int(legs) AS legs",
            *_CHAIN_TOTALS[1:],
        )
    )


def _find_delay_chain_roots(flights: DataFrame) -> DataFrame:
    """Return late flights with their chain's ``root``, which is null if it is in an earlier week.

    Each week's last day is replicated into the next week's partition, only as input to ``lag``.
    """
    departure_expr = (
        f"unix_date(flight_date) * {MINUTES_PER_DAY}L + dep_minute AS leaves"
    )
    departure_week, next_day_week = (
        f"floor((leaves + {offset}) / {_WEEK_MINUTES})"
        for offset in (0, MINUTES_PER_DAY)
    )
    departure_window = Window.partitionBy("tail_num", "week").orderBy(
        "leaves", "report_id"
    )
    continues_chain = f"""late_aircraft_delay > 0 AND previous.arr_delay >= {LATE_THRESHOLD_MINUTES}
        AND previous.dest = origin AND leaves - previous.leaves <= {MINUTES_PER_DAY}"""
    chain_start = F.expr(
        f"if({continues_chain}, NULL, struct(leaves, report_id, origin))"
    )
    return (
        flights.dropna(subset=["tail_num", "dep_minute"])
        .selectExpr(
            "report_id",
            "tail_num",
            "origin",
            "dest",
            "arr_delay",
            "late_aircraft_delay",
            departure_expr,
        )
        .distinct()
        .withColumn(
            "week", F.expr(f"explode(sequence({departure_week}, {next_day_week}))")
        )
        .withColumn(
            "previous",
            F.lag(F.struct("leaves", "dest", "arr_delay")).over(departure_window),
        )
        .where(f"week = {departure_week} AND arr_delay >= {LATE_THRESHOLD_MINUTES}")
        .withColumn("root", F.max(chain_start).over(departure_window))
    )


def _count_broken_connections(
    timetable: Timetable, rules: ConnectionRules
) -> DataFrame:
    """Count the connections each late flight would have made on time, minus those actually made."""
    legs = timetable.legs(rules, inbound=[F.col("report_id")], copies_once=True)
    arrival_variants = (
        legs.arrivals.where(f"arr_actual >= arr_minute + {LATE_THRESHOLD_MINUTES}")
        .withColumn("on_time", F.expr("explode(array(true, false))"))
        .withColumn("arr_actual", F.expr("if(on_time, arr_minute, arr_actual)"))
    )
    per_flight = compute_partial_counts(
        replace(legs, arrivals=arrival_variants)
    ).groupBy("report_id")
    return per_flight.agg(F.expr("sum(if(on_time, made, -made)) AS broken_connections"))


def flight_track_record(
    spark: SparkSession, data_dir: str, *, days: int = 90
) -> DataFrame:
    """Compute rolling delay statistics for each flight's route and destination.

    Uses completed flights from the preceding ``days`` whose reports were loaded before the day of
    travel. The features are point-in-time correct, so they can train a model without data leakage.
    """
    route_keys = ["op_unique_carrier", "origin", "dest"]
    flights = materialize(
        FlightCalendar.of(read_reports(spark, data_dir))
        .dated_reports()
        .selectExpr(
            "report_id",
            *route_keys,
            "unix_date(flight_date) AS day",
            "unix_date(greatest(flight_date, date(loaded_at))) + 1 AS known_from",
            f"if({IS_COMPLETED}, arr_delay, NULL) AS delay",
        )
        .distinct()
    )
    binarized_delays = flights.withColumn(
        "delay",
        F.expr(f"int(delay >= {LATE_THRESHOLD_MINUTES}) * {LATE_THRESHOLD_MINUTES}D"),
    )
    route_stats = _compute_rolling_delay_stats(
        flights, route_keys, days
    ).withColumnsRenamed(
        {name: f"route_{name}" for name in ("flights", "late_rate", "p80_delay")}
    )
    hub_stats = _compute_rolling_delay_stats(binarized_delays, ["dest"], days)
    with_route_stats = materialize(
        salted_left_join(flights, route_stats, [*route_keys, "day"], "report_id")
    )
    return salted_left_join(
        with_route_stats, hub_stats, ["dest", "day"], "report_id"
    ).selectExpr(
        "report_id",
        "coalesce(route_flights, 0) AS route_flights",
        "route_late_rate",
        "route_p80_delay",
        "coalesce(flights, 0) AS hub_flights",
        "late_rate AS hub_late_rate",
    )


def _compute_rolling_delay_stats(
    flights: DataFrame, keys: Sequence[str], days: int
) -> DataFrame:
    """Compute point-in-time ``flights``, ``late_rate`` and ``p80_delay`` per key and flight day.

    Combinations of key and day with no available history are omitted.
    """
    is_known = "c -> day >= c.known_from AND day <= c.known_to"
    late_count_expr = f"aggregate(known, 0L, (n, cell) -> n + if(cell.delay >= {LATE_THRESHOLD_MINUTES}, cell.count, 0))"
    p80_expr = """aggregate(known, struct(0L AS seen, double(NULL) AS delay), (so_far, cell) ->
        if(5 * so_far.seen >= 4 * flights, so_far,
           struct(so_far.seen + cell.count AS seen, cell.delay AS delay))).delay"""
    return (
        _build_delay_histograms(flights, keys, days)
        .withColumn("day", F.explode("days"))
        .where(f"exists(cells, {is_known})")
        .withColumn("known", F.expr(f"filter(cells, {is_known})"))
        .withColumn(
            "flights", F.expr("aggregate(known, 0L, (n, cell) -> n + cell.count)")
        )
        .withColumns(
            {
                "late_rate": F.expr(f"try_divide({late_count_expr}, flights)"),
                "p80_delay": F.expr(p80_expr),
            }
        )
        .select(*keys, "day", "flights", "late_rate", "p80_delay")
    )


def _build_delay_histograms(
    flights: DataFrame, keys: Sequence[str], days: int
) -> DataFrame:
    """Return the flight ``days`` and their sorted delay histogram (``cells``) per key and block.

    Flights are pre-aggregated into counts per day and delay, so array size is bounded by the date
    range and the distinct delays, even for hot keys. Adjacent blocks' arrays mostly overlap, so
    they are filtered from one array per span after the shuffle.
    """
    spans_expr = f"explode(sequence(floor(day / {_SPAN_DAYS}), floor((day + {days}) / {_SPAN_DAYS})))"
    flights_by_span = flights.where(
        " AND ".join(f"{key} IS NOT NULL" for key in keys)
    ).selectExpr(*keys, f"{spans_expr} AS span", "day", "delay", "known_from")
    group_keys = [*keys, "span"]
    counts = collapse_duplicates(
        flights_by_span, Clustering.of(flights_by_span, group_keys, identity=group_keys)
    )
    histogram_expr = """collect_list(struct(delay, known_from, known_to, copies AS count))
        FILTER (WHERE delay IS NOT NULL AND known_from <= known_to)"""
    days_in_span_expr = (
        f"collect_set(day) FILTER (WHERE floor(day / {_SPAN_DAYS}) = span)"
    )
    block_starts_expr = (
        f"array_distinct(transform(days, day -> day - pmod(day, {_BLOCK_DAYS})))"
    )
    return (
        counts.withColumn("known_to", F.col("day") + days)
        .groupBy(*group_keys)
        .agg(
            F.expr(f"{days_in_span_expr} AS days"),
            F.expr(f"sort_array({histogram_expr}) AS cells"),
        )
        .withColumn("opens", F.expr(f"explode({block_starts_expr})"))
        .withColumn("closes", F.col("opens") + _BLOCK_DAYS)
        .selectExpr(
            *keys,
            "filter(days, day -> day >= opens AND day < closes) AS days",
            "filter(cells, c -> c.known_to >= opens AND c.known_from < closes) AS cells",
        )
    )
