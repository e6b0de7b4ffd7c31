"""Graph searches over one month of routes or one day of flights."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

# Sentinel distance that exceeds any path length and still fits in int16 when doubled.
_UNREACHABLE = 16_000

# Stride of the composite (airport, minute) key, large enough that no layover window spans airports.
_AIRPORT_KEY_STRIDE = 1 << 32


def compute_all_pairs_min_legs(routes: pa.Table) -> pa.Table:
    """Find the minimum ``legs`` from each ``origin`` to each other reachable ``dest``.

    Uses the Floyd-Warshall algorithm.
    """
    airports, origin, dest = _encode_airports(routes)
    legs = np.full((len(airports), len(airports)), _UNREACHABLE, np.int16)
    legs[origin, dest] = 1
    for via in np.intersect1d(origin, dest):
        np.minimum(legs, legs[:, via, None] + legs[via], out=legs)
    np.fill_diagonal(legs, _UNREACHABLE)
    src, dst = np.nonzero(legs < _UNREACHABLE)
    min_legs = pa.array(legs[src, dst], pa.int32())
    return pa.table(
        {"origin": airports.take(src), "dest": airports.take(dst), "legs": min_legs}
    )


def find_reachable_destinations(
    flights: pa.Table, start: str, min_layover: int, max_layover: int, transfer: int
) -> pa.Table:
    """Find the earliest ``arr_actual`` and minimum ``legs`` per ``dest`` reachable from ``start``.

    Runs a breadth-first search over flights. A flight is reachable if the earliest actual arrival
    among the frontier flights in its layover window leaves enough transfer time.
    """
    airports, origin, dest = _encode_airports(flights)
    dep_keys = origin * _AIRPORT_KEY_STRIDE + flights["dep_minute"].to_numpy()
    arr_keys = dest * _AIRPORT_KEY_STRIDE + flights["arr_minute"].to_numpy()
    dep_actual = flights["dep_actual"].to_numpy()
    arr_actual = flights["arr_actual"].to_numpy()

    earliest_by_dest = np.full(len(airports), np.inf)
    min_legs = np.zeros(len(airports), np.int32)
    unvisited = np.argsort(dep_keys)
    is_reachable = origin[unvisited] == airports.index(start).as_py()
    legs = 0
    while is_reachable.any():
        frontier = unvisited[is_reachable]
        unvisited = unvisited[~is_reachable]
        legs = legs + 1
        np.minimum.at(earliest_by_dest, dest[frontier], arr_actual[frontier])
        min_legs[np.isfinite(earliest_by_dest) & (min_legs == 0)] = legs

        frontier_keys, key_idx = np.unique(arr_keys[frontier], return_inverse=True)
        earliest_by_key = np.full(len(frontier_keys) + 1, np.inf)
        np.minimum.at(earliest_by_key, key_idx, arr_actual[frontier])
        windows = np.searchsorted(
            frontier_keys, dep_keys[unvisited, None] - [max_layover, min_layover - 1]
        )
        ready_times = (
            np.minimum.reduceat(earliest_by_key, windows.ravel())[::2] + transfer
        )
        is_reachable = (windows[:, 0] < windows[:, 1]) & (
            ready_times <= dep_actual[unvisited]
        )

    destinations = pa.table(
        {"dest": airports, "arr_actual": earliest_by_dest, "legs": min_legs}
    )
    return destinations.filter(min_legs > 0)


def _encode_airports(edges: pa.Table) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Dictionary-encode airports, returning the codes and each row's origin and dest indices."""
    codes = pa.concat_arrays(
        edges["origin"].chunks + edges["dest"].chunks
    ).dictionary_encode()
    origin, dest = np.split(codes.indices.to_numpy().astype(np.int64), 2)
    return codes.dictionary, origin, dest
