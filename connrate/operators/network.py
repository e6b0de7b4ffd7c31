"""Graph traversal and ranking on the network of routes and flights.

Each search has two exact implementations. Months or days that pass a size check are each searched
within a single task, in parallel. Otherwise a breadth-first search runs as iterative joins, and
each level is materialized to the shared folder to truncate the lineage.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date
from itertools import count

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from connrate.functions.clock import MINUTES_PER_DAY
from connrate.kernels.paths import (
    compute_all_pairs_min_legs,
    find_reachable_destinations,
)
from connrate.limits import MATRIX_AIRPORTS, TASK_ROWS
from connrate.operators.copies import stack
from connrate.rules import ConnectionRules
from connrate.session import estimate_num_partitions
from connrate.sources.local import create_local_dataframe
from connrate.sources.scratch import (
    materialize_lookup,
    materialize,
    materialize_with_metrics,
)

# Checkpoint scores every few iterations; stop once the change between checkpoints is in tolerance.
_STEPS_PER_CHECKPOINT = 8
_RANK_TOLERANCE = 1e-10


def find_shortest_paths(routes: DataFrame) -> DataFrame:
    """Return the minimum ``legs`` from each ``origin`` to every other ``dest`` per ``flight_month``."""
    routes, num_routes, approx_airports = materialize_with_metrics(
        routes.select("flight_month", "origin", "dest")
        .where("origin != dest")
        .distinct(),
        "count(*)",
        "approx_count_distinct(origin) + approx_count_distinct(dest)",
    )
    spark = routes.sparkSession
    if approx_airports > MATRIX_AIRPORTS.of(spark):
        return _find_shortest_paths_by_joins(routes)

    def search_month(group_key: tuple, month_routes: pa.Table) -> pa.Table:
        paths = compute_all_pairs_min_legs(month_routes)
        return paths.add_column(0, "flight_month", pa.repeat(group_key[0], len(paths)))

    by_month = routes.repartition(
        estimate_num_partitions(spark, num_routes), "flight_month"
    ).groupBy("flight_month")
    return by_month.applyInArrow(
        search_month, "flight_month date, origin string, dest string, legs int"
    )


def _find_shortest_paths_by_joins(routes: DataFrame) -> DataFrame:
    next_hops = materialize_lookup(
        routes.selectExpr("flight_month", "origin AS via", "dest")
    )
    levels = [routes.withColumn("legs", F.lit(1))]
    while True:
        extended_paths = (
            levels[-1]
            .withColumnRenamed("dest", "via")
            .join(next_hops, ["flight_month", "via"])
        )
        candidates = (
            extended_paths.where("origin != dest").select(*routes.columns).distinct()
        )
        frontier = materialize(
            candidates.join(stack(levels), routes.columns, "left_anti")
        )
        if frontier.isEmpty():
            return stack(levels)
        levels.append(frontier.withColumn("legs", F.lit(len(levels) + 1)))


def find_reachable_airports(
    flights: DataFrame,
    daily_counts: Mapping[date, int],
    origin: str,
    rules: ConnectionRules,
) -> DataFrame:
    """Find airports reachable from ``origin`` on each date via any number of made connections.

    Returns one row per ``flight_date`` and ``dest`` with the earliest ``arr_actual`` and the fewest
    ``legs``. ``daily_counts`` is an upper bound per date; ``flights`` must not contain nulls.
    """
    spark = flights.sparkSession
    time_cols = ("dep_minute", "dep_actual", "arr_minute", "arr_actual")
    flights = flights.select("flight_date", "origin", "dest", *time_cols)
    max_task_rows = TASK_ROWS.of(spark)
    large_days = [day for day, size in daily_counts.items() if size > max_task_rows]
    join_results = []
    if large_days:
        large_days_df = F.broadcast(
            create_local_dataframe(spark, zip(large_days), "flight_date date")
        )
        large_day_flights = flights.join(large_days_df, "flight_date", "left_semi")
        join_results.append(
            _find_reachable_by_joins(large_day_flights.distinct(), origin, rules)
        )
        flights = flights.join(large_days_df, "flight_date", "left_anti")
    connection_limits = (rules.min_layover, rules.max_layover, rules.transfer)

    def search_day(group_key: tuple, day_flights: pa.Table) -> pa.Table:
        destinations = find_reachable_destinations(
            day_flights, origin, *connection_limits
        )
        return destinations.add_column(
            0, "flight_date", pa.repeat(group_key[0], len(destinations))
        )

    num_partitions = estimate_num_partitions(
        spark, sum(size for size in daily_counts.values() if size <= max_task_rows)
    )
    by_day = flights.repartition(num_partitions, "flight_date").groupBy("flight_date")
    schema = "flight_date date, dest string, arr_actual double, legs int"
    return stack([by_day.applyInArrow(search_day, schema), *join_results])


def _find_reachable_by_joins(
    flights: DataFrame, origin: str, rules: ConnectionRules
) -> DataFrame:
    """Search breadth-first, reducing each frontier to the earliest arrival per departure minute."""
    dep_minutes_expr = (
        f"sequence(arr_minute + {rules.min_layover},"
        f" least(arr_minute + {rules.max_layover}, {MINUTES_PER_DAY}))"
    )
    flagged = flights.withColumn("caught", F.col("origin") == origin)
    levels = []
    for num_legs in count(1):
        flagged, has_frontier = materialize_with_metrics(flagged, "any(caught)")
        frontier = flagged.where("caught")
        levels.append(
            frontier.selectExpr(
                "flight_date", "dest", "arr_actual", f"{num_legs} AS legs"
            )
        )
        if not has_frontier:
            break
        earliest_arrivals = (
            frontier.where(f"arr_minute + {rules.min_layover} <= {MINUTES_PER_DAY}")
            .groupBy("flight_date", F.expr("dest AS origin"), "arr_minute")
            .agg(F.expr("min(arr_actual) AS landed"))
            .repartition("flight_date", "origin")
            .withColumn("dep_minute", F.expr(f"explode({dep_minutes_expr})"))
            .groupBy("flight_date", "origin", "dep_minute")
            .agg(F.expr("min(landed) AS landed"))
        )
        unvisited = flagged.where("NOT caught")
        joined = unvisited.join(
            materialize_lookup(earliest_arrivals),
            ["flight_date", "origin", "dep_minute"],
            "left",
        )
        caught_expr = (
            f"coalesce(landed + {rules.transfer} <= dep_actual, false) AS caught"
        )
        flagged = joined.selectExpr(*flights.columns, caught_expr)
    by_destination = stack(levels).groupBy("flight_date", "dest")
    return by_destination.agg(
        F.expr("min(arr_actual) AS arr_actual"), F.expr("min(legs) AS legs")
    )


def page_rank(routes: DataFrame, damping: float) -> DataFrame:
    """Return each ``airport`` with its ``departures``, ``arrivals`` and PageRank ``score``.

    ``routes`` has one row per ``origin`` and ``dest``, weighted by its ``flights``.
    """
    if not 0 <= damping < 1:
        raise ValueError("the damping must be at least 0 and below 1")
    routes = materialize(routes)
    endpoints = routes.selectExpr(
        "stack(2, origin, flights, 0L, dest, 0L, flights) AS (airport, leaving, landing)"
    )
    totals = (F.expr("sum(leaving) AS departures"), F.expr("sum(landing) AS arrivals"))
    airports, num_airports = materialize_with_metrics(
        endpoints.groupBy("airport").agg(*totals), "count(*)"
    )
    if num_airports == 0:
        return airports.selectExpr("*", "0D AS score")

    transitions = materialize(
        _build_transitions(routes, airports, num_airports, damping)
    )
    ranks = airports.selectExpr(
        "'=' || airport AS state", f"1D / {num_airports} AS score"
    )
    delta, airport_score_sum = 1.0, 1.0
    while delta > _RANK_TOLERANCE:
        previous_ranks = ranks
        for _ in range(_STEPS_PER_CHECKPOINT):
            contributions = transitions.join(ranks.hint("shuffle_hash"), "state")
            ranks = (
                contributions.groupBy("next")
                .agg(F.expr("sum(score * chance)"))
                .toDF("state", "score")
            )
        ranks = materialize(ranks)
        joined = ranks.join(previous_ranks.toDF("state", "earlier"), "state")
        delta, airport_score_sum = joined.selectExpr(
            "sum(abs(score - earlier))", "sum(score) FILTER (WHERE state != 'jump')"
        ).first()
    scored = airports.join(ranks, F.expr("state = '=' || airport"))
    return scored.selectExpr(
        *airports.columns, f"score / {airport_score_sum}D AS score"
    )


def _build_transitions(
    routes: DataFrame, airports: DataFrame, num_airports: int, damping: float
) -> DataFrame:
    """Return the transition probability (``chance``) from each ``state`` to each ``next`` state.

    Teleports go through a dedicated ``jump`` state, so an iteration needs no global sum. That
    state scales all scores equally. Its exit probability is chosen for near-fastest convergence.
    """
    exit_probability = max(damping, 0.5)
    route_edges = routes.join(airports, F.expr("origin = airport")).selectExpr(
        "'=' || origin AS state",
        "'=' || dest AS next",
        f"{damping}D * flights / departures AS chance",
    )
    teleport_edges = airports.selectExpr(
        f"""stack(3, '=' || airport, 'jump', if(departures > 0, 1 - {damping}D, 1D),
                     'jump', '=' || airport, {exit_probability}D / {num_airports},
                     'jump', 'jump', (1 - {exit_probability}D) / {num_airports})"""
    )
    return (
        route_edges.union(teleport_edges)
        .groupBy("state", "next")
        .agg(F.expr("sum(chance) AS chance"))
    )


def accumulate_route_offsets(routes: DataFrame, root: DataFrame) -> DataFrame:
    """Traverse breadth-first from the ``airport`` in ``root``, summing ``shift`` along each path.

    Each reachable airport gets its minimum ``hops``, the predecessor ``via_airport`` whose route
    to it has the most ``flights`` (ties broken by lowest code), and the path's ``total_shift``.
    """
    root_level = root.selectExpr(
        "airport", "0 AS hops", "string(NULL) AS via_airport", "0 AS total_shift"
    )
    visited, hops = materialize(root_level), 0
    while True:
        frontier = visited.where(f"hops = {hops}").selectExpr(
            "airport AS origin", "total_shift"
        )
        hops += 1
        best_route_expr = (
            "min(struct(-flights, origin, total_shift + shift AS total_shift)) AS best"
        )
        next_level = (
            routes.join(frontier, "origin")
            .groupBy(F.expr("dest AS airport"))
            .agg(F.expr(best_route_expr))
            .join(visited, "airport", "left_anti")
            .selectExpr("airport", str(hops), "best.origin", "best.total_shift")
        )
        visited, max_hops = materialize_with_metrics(
            visited.union(next_level), "max(hops)"
        )
        if max_hops != hops:
            return visited
