"""Count connections for many hub-days at once without materializing the pairs."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Stride of the composite (group, minute) key, large enough that no layover window spans groups.
_GROUP_KEY_STRIDE = 1 << 32


def count_by_hub(
    legs: pa.Table,
    keys: Sequence[str],
    min_layover: int,
    max_layover: int,
    transfer: int,
) -> pa.Table:
    """Count ``pairs`` and ``made`` per ``hub``, weighting arrivals and departures by ``copies``."""
    group_ids = np.zeros(len(legs), np.int64)
    for key in keys:
        group_ids = _dictionary_encode(
            pa.array(
                group_ids * len(legs) + _dictionary_encode(legs[key].combine_chunks())
            )
        )
    minutes = pc.coalesce(legs["dep_minute"], legs["arr_minute"]).to_numpy()
    sort_keys = group_ids * _GROUP_KEY_STRIDE + minutes
    copies = legs["copies"].to_numpy()
    is_arrival = legs["arr_minute"].is_valid().to_numpy()
    dep_idx = np.flatnonzero(~is_arrival)
    dep_idx = dep_idx[np.argsort(sort_keys[dep_idx])]
    start = np.searchsorted(sort_keys[dep_idx], sort_keys[is_arrival] + min_layover)
    end = np.searchsorted(
        sort_keys[dep_idx], sort_keys[is_arrival] + max_layover, "right"
    )

    dep_actual = legs["dep_actual"].fill_null(-np.inf).to_numpy()[dep_idx]
    ready_times = legs["arr_actual"].fill_null(np.inf).to_numpy()[is_arrival] + transfer
    times, ranks = np.unique(dep_actual, return_inverse=True)
    made = sum_range_weights_at_least(
        ranks, copies[dep_idx], start, end, np.searchsorted(times, ready_times)
    )
    cum_departures = _prefix_sums(copies[dep_idx])
    pairs = cum_departures[end] - cum_departures[start]
    counts = {"pairs": pairs * copies[is_arrival], "made": made * copies[is_arrival]}
    by_hub = pa.table({"hub": legs["hub"].filter(is_arrival), **counts}).group_by("hub")
    return by_hub.aggregate([(name, "sum") for name in counts]).rename_columns(
        ["hub", *counts]
    )


def sum_range_weights_at_least(
    values: np.ndarray,
    weights: np.ndarray,
    start: np.ndarray,
    end: np.ndarray,
    threshold: np.ndarray,
) -> np.ndarray:
    """For each range [start, end), sum the weights of the values at or above its ``threshold``.

    All range queries traverse a wavelet matrix together, one bit of the values at a time.
    """
    total = np.zeros(len(start), np.int64)
    for bit in reversed(
        range(int(max(values.max(initial=0), threshold.max(initial=0))).bit_length())
    ):
        value_bits, threshold_bits = values >> bit & 1, threshold >> bit & 1
        cum_ones, cum_weights = _prefix_sums(value_bits), _prefix_sums(
            value_bits * weights
        )
        total += np.where(threshold_bits, 0, cum_weights[end] - cum_weights[start])
        num_zeros = len(values) - cum_ones[-1]
        start, end = (
            np.where(threshold_bits, num_zeros + cum_ones[pos], pos - cum_ones[pos])
            for pos in (start, end)
        )
        sort_order = np.argsort(value_bits.astype(bool), kind="stable")
        values = values[sort_order]
        weights = weights[sort_order]
    cum_weights = _prefix_sums(weights)
    return total + cum_weights[end] - cum_weights[start]


def _dictionary_encode(values: pa.Array) -> np.ndarray:
    return values.dictionary_encode().indices.to_numpy().astype(np.int64)


def _prefix_sums(values: np.ndarray) -> np.ndarray:
    return np.append(0, np.cumsum(values))
