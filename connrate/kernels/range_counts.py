"""Count connections in one tile of a skewed hub-day without materializing the pairs.

An arrival pairs with departures in a range of scheduled minutes, and a connection is made if the
actual departure is late enough. This is a 2D range query over scheduled and actual time, which a
summed-area table of the departures answers with two lookups.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from itertools import batched, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Cap the distinct actual times per summed-area table so that it fits in the CPU cache.
_MAX_TABLE_TIMES = 256

_BATCH_ROWS = 100_000
_SENTINEL_MINUTE = 1 << 30


def count_tile_connections(
    tile: pa.Table,
    inbound_keys: Sequence[str],
    outbound_keys: Sequence[str],
    band_edges: Sequence[int],
    transfers: Mapping[str, int],
    layovers: bool,
) -> Iterator[dict[str, pa.Array]]:
    """Yield batches of counts grouped by ``inbound_keys``, ``outbound_keys`` and ``band_start``.

    Consecutive ``band_edges`` define half-open layover bands. ``transfers`` maps each output column
    of made connections to its transfer time. The tile contains both arrival and departure cells,
    each with nulls in the other side's columns.
    """
    if tile["arr_minute"].null_count in (0, len(tile)):
        return
    arrivals = _TileSide(tile, "arr", inbound_keys, unknown=np.inf)
    departures = _TileSide(tile, "dep", outbound_keys, unknown=-np.inf)
    windows = _SortedProbes(np.add.outer(band_edges, arrivals.minute))
    ready_times = {
        name: _SortedProbes(arrivals.actual + minutes)
        for name, minutes in transfers.items()
    }

    def count_group(group: int) -> dict[str, np.ndarray]:
        tables = list(_tables(departures, group, windows))
        counts = {"pairs": sum(table.count() for table in tables)}
        counts |= {
            name: sum(table.count(ready_times[name]) for table in tables)
            for name in ready_times
        }
        if layovers:
            dep_minute_total = sum(table.minute_total() for table in tables)
            counts["layover_total"] = (
                dep_minute_total - counts["pairs"] * arrivals.minute
            )
        sums = {
            name: arrivals.per_group(np.add, n * arrivals.copies)
            for name, n in counts.items()
        }
        if layovers:
            first_dep = np.min(
                [table.first_minute(ready_times["made"]) for table in tables], axis=0
            )
            sums["shortest_made"] = arrivals.per_group(
                np.minimum, first_dep - arrivals.minute
            )
        nonzero_idx = band, group_a = np.nonzero(sums["pairs"])
        index_cols = {
            "band": band,
            "group_a": group_a,
            "group_b": np.full(len(band), group),
        }
        return index_cols | {name: values[nonzero_idx] for name, values in sums.items()}

    groups_per_batch = _BATCH_ROWS // (len(arrivals.groups) * len(band_edges)) + 1
    for groups in batched(range(len(departures.groups)), groups_per_batch):
        parts = list(map(count_group, groups))
        batch = {
            name: np.concatenate([part[name] for part in parts]) for name in parts[0]
        }
        batch["band_start"] = pa.array(
            np.take(band_edges, batch.pop("band")), pa.int32()
        )
        if layovers:
            none_made = batch["made"] == 0
            batch["shortest_made"] = pa.array(
                batch["shortest_made"], pa.int32(), mask=none_made
            )
        keys = arrivals.keys_of(batch.pop("group_a")) | departures.keys_of(
            batch.pop("group_b")
        )
        yield keys | batch


class _TileSide:
    """A tile's arrivals or departures, grouped by key columns."""

    def __init__(
        self, tile: pa.Table, prefix: str, keys: Sequence[str], unknown: float
    ) -> None:
        cells = tile.filter(pc.is_valid(tile[f"{prefix}_minute"]))
        row_idx, offsets, self._keys = np.arange(len(cells)), [0, len(cells)], {}
        if keys:
            indexed = cells.append_column("row", pa.array(row_idx))
            groups = indexed.group_by(keys, use_threads=False).aggregate(
                [("row", "list")]
            )
            group_rows = groups["row_list"].combine_chunks()
            row_idx, offsets = (
                group_rows.flatten().to_numpy(),
                group_rows.offsets.to_numpy(),
            )
            self._keys = {name: groups[name].combine_chunks() for name in keys}
        self._starts = offsets[:-1]
        self.groups = [slice(*bounds) for bounds in pairwise(offsets)]
        self.minute = cells[f"{prefix}_minute"].to_numpy()[row_idx]
        self.actual = cells[f"{prefix}_actual"].fill_null(unknown).to_numpy()[row_idx]
        self.copies = cells["copies"].to_numpy()[row_idx]

    def per_group(self, reducer: np.ufunc, values: np.ndarray) -> np.ndarray:
        """Reduce a (band, cell) array to a (band, group) array."""
        return reducer.reduceat(values, self._starts, axis=1)

    def keys_of(self, group_idx: np.ndarray) -> dict[str, pa.Array]:
        """Return the key columns for the given group indices."""
        return {name: values.take(group_idx) for name, values in self._keys.items()}


class _SortedProbes:
    """Probe values, sorted once for repeated lookups across tables."""

    def __init__(self, values: np.ndarray) -> None:
        self._distinct, inverse = np.unique(values, return_inverse=True)
        self._places = inverse.reshape(values.shape)

    def below_in(self, sorted_values: np.ndarray) -> np.ndarray:
        """Count the entries of ``sorted_values`` that are less than each probe value."""
        return sorted_values.searchsorted(self._distinct).take(self._places)


class _SummedAreaTable:
    """Summed-area table over a subset of departures. Queries return one row per layover band.

    Entry (i, j) counts the departures in the first i scheduled minutes that departed at or after
    the j-th actual time.
    """

    def __init__(
        self,
        minute: np.ndarray,
        actual: np.ndarray,
        copies: np.ndarray,
        windows: _SortedProbes,
    ) -> None:
        self._minutes = np.unique(minute)
        self._times = np.unique(actual)
        counts = np.zeros((len(self._minutes) + 1, len(self._times) + 1), np.int64)
        indices = self._minutes.searchsorted(minute) + 1, self._times.searchsorted(
            actual
        )
        np.add.at(counts, indices, copies)
        counts[:, ::-1].cumsum(axis=1, out=counts[:, ::-1])
        self._sums = counts.cumsum(axis=0, out=counts)
        self._edges = windows.below_in(self._minutes)

    def count(self, ready_times: _SortedProbes | None = None) -> np.ndarray:
        """Count departures per band, optionally only those leaving at or after ``ready_times``."""
        column = ready_times.below_in(self._times) if ready_times else 0
        return np.diff(
            self._sums.take(self._edges * self._sums.shape[1] + column), axis=0
        )

    def minute_total(self) -> np.ndarray:
        """Sum the scheduled departure minutes in each band."""
        prefix_sums = np.cumsum(np.diff(self._sums[:, 0]) * self._minutes)
        return np.diff(np.append(0, prefix_sums).take(self._edges), axis=0)

    def first_minute(self, ready_times: _SortedProbes) -> np.ndarray:
        """Find the first scheduled minute at or after each band start with a feasible departure."""
        earliest = np.full(self._sums.shape, _SENTINEL_MINUTE, np.int32)
        np.copyto(
            earliest[:-1],
            self._minutes[:, None],
            where=self._sums[1:] > self._sums[:-1],
        )
        np.minimum.accumulate(earliest[::-1], out=earliest[::-1])
        return earliest[self._edges[:-1], ready_times.below_in(self._times)]


def _tables(
    departures: _TileSide, group: int, windows: _SortedProbes
) -> Iterator[_SummedAreaTable]:
    """Yield the summed-area tables that together cover one group of departures."""
    rows = departures.groups[group]
    columns = departures.minute[rows], departures.actual[rows], departures.copies[rows]
    table_ids = np.unique(columns[1]).searchsorted(columns[1]) // _MAX_TABLE_TIMES
    for table_id in range(table_ids.max() + 1):
        yield _SummedAreaTable(
            *(values[table_ids == table_id] for values in columns), windows
        )
