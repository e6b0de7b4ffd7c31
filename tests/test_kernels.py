"""Property-based tests comparing the NumPy kernels with brute-force implementations."""

from __future__ import annotations

from collections import Counter
from itertools import pairwise, product

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from connrate.kernels.paths import (
    compute_all_pairs_min_legs,
    find_reachable_destinations,
)
from connrate.kernels.range_counts import count_tile_connections

deterministic_settings = settings(deadline=None, derandomize=True, database=None)

minutes = st.integers(-20, 40)
actual_times = (
    st.none() | st.integers(-20, 40).map(float) | st.sampled_from((-5000.0, 5000.0))
)
cells = st.lists(
    st.tuples(
        st.sampled_from(("x", "y", None)), minutes, actual_times, st.integers(1, 10**6)
    )
)
airports = st.sampled_from("ABCDEF")

TILE_SCHEMA = pa.schema(
    {
        **{"a": pa.string(), "arr_minute": pa.int32(), "arr_actual": pa.float64()},
        **{"b": pa.string(), "dep_minute": pa.int32(), "dep_actual": pa.float64()},
        "copies": pa.int64(),
    }
)


def as_records(columns, rows):
    return [dict(zip(columns, row, strict=True)) for row in rows]


@deterministic_settings
@given(cells, cells)
def test_count_tile_connections(arrivals, departures):
    band_edges, transfer_mins = [3, 10, 20, 26], 4
    expected, expected_shortest = Counter(), {}
    for (
        (a, arr_minute, arr_actual, arr_count),
        (b, dep_minute, dep_actual, dep_count),
        (start, end),
    ) in product(arrivals, departures, pairwise(band_edges)):
        if start <= (layover := dep_minute - arr_minute) < end:
            expected[a, b, start, "pairs"] += arr_count * dep_count
            expected[a, b, start, "layover_total"] += arr_count * dep_count * layover
            if (
                None not in (arr_actual, dep_actual)
                and dep_actual >= arr_actual + transfer_mins
            ):
                expected[a, b, start, "made"] += arr_count * dep_count
                expected_shortest[a, b, start] = min(
                    layover, expected_shortest.get((a, b, start), layover)
                )

    tile = as_records(("a", "arr_minute", "arr_actual", "copies"), arrivals)
    tile += as_records(("b", "dep_minute", "dep_actual", "copies"), departures)
    actual, actual_shortest = Counter(), {}
    table = pa.Table.from_pylist(tile, TILE_SCHEMA)
    for batch in count_tile_connections(
        table, ["a"], ["b"], band_edges, {"made": transfer_mins}, layovers=True
    ):
        for row in pa.table(batch).to_pylist():
            key, layover = (row["a"], row["b"], row["band_start"]), row["shortest_made"]
            actual.update(
                {(*key, name): row[name] for name in ("pairs", "made", "layover_total")}
            )
            if layover is not None:
                actual_shortest[key] = min(layover, actual_shortest.get(key, layover))
    assert (actual, actual_shortest) == (expected, expected_shortest)


@deterministic_settings
@given(st.lists(st.tuples(airports, airports), min_size=1))
def test_compute_all_pairs_min_legs(routes):
    expected = dict.fromkeys(routes, 1)
    for legs in range(2, 7):
        extended_routes = {
            (a, d) for (a, b), (c, d) in product(expected, routes) if b == c
        }
        expected = dict.fromkeys(extended_routes, legs) | expected
    actual = compute_all_pairs_min_legs(
        pa.Table.from_pylist(as_records(("origin", "dest"), routes))
    )
    assert {
        (row["origin"], row["dest"]): row["legs"] for row in actual.to_pylist()
    } == {route: legs for route, legs in expected.items() if route[0] != route[1]}


@deterministic_settings
@given(
    st.lists(
        st.tuples(airports, airports, minutes, minutes, minutes, minutes), min_size=15
    )
)
def test_find_reachable_destinations(flights):
    expected, frontier = {}, {flight for flight in flights if flight[0] == "A"}
    for legs in range(1, len(flights) + 1):
        for _, dest, _, _, _, arr_actual in frontier:
            earliest_arrival, min_legs = expected.get(dest, (arr_actual, legs))
            expected[dest] = (min(earliest_arrival, arr_actual), min_legs)
        frontier = {
            onward
            for inbound, onward in product(frontier, flights)
            if inbound[1] == onward[0]
            and 3 <= onward[2] - inbound[4] <= 25
            and onward[3] >= inbound[5] + 4
        }
    columns = ("origin", "dest", "dep_minute", "dep_actual", "arr_minute", "arr_actual")
    actual = find_reachable_destinations(
        pa.Table.from_pylist(as_records(columns, flights)), "A", 3, 25, 4
    )
    assert {
        row["dest"]: (row["arr_actual"], row["legs"]) for row in actual.to_pylist()
    } == expected
