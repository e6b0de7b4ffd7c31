"""A run-length compressed Burrows-Wheeler transform for streaming matching statistics.

Implements the r-index of Gagie, Navarro and Prezza (2018): one entry per run of equal symbols, with
the suffix array sampled only at run boundaries. Patterns are streamed through it from right to
left, as in Boucher et al. (2021), in vectorized batches.
"""

from __future__ import annotations

import numpy as np

from connrate.llm.kernels.arrays import run_start_mask, runs, stable_argsort

# A symbol is a byte value plus 1; 0 is reserved as the text terminator.
_ALPHABET_SIZE = 257
_SYMBOLS_PER_WORD = 4


class RunLengthIndex:
    """Indexes of several text collections, stored in shared arrays.

    ``data`` and ``offsets`` must hold at least one text, and ``collection_ids`` gives each text's
    collection. A pattern matches only within its specified collection, and never across texts.
    """

    def __init__(
        self, data: np.ndarray, offsets: np.ndarray, collection_ids: np.ndarray
    ) -> None:
        symbols = np.insert(data.astype("<u2") + 1, offsets[1:], 0)
        collection_by_pos = np.repeat(collection_ids, np.diff(offsets) + 1)
        suffixes = build_suffix_array(symbols)
        suffixes = suffixes[stable_argsort(collection_by_pos[suffixes])]
        suffix_ranks = np.empty_like(suffixes)
        suffix_ranks[suffixes] = np.arange(len(suffixes))

        bwt = collection_by_pos[suffixes] * _ALPHABET_SIZE + symbols[suffixes - 1]
        starts, lengths = runs(bwt)
        run_order = stable_argsort(bwt[starts])
        starts = starts[run_order]
        lengths = lengths[run_order]
        self._rows = len(symbols)
        self._top_suffix = suffixes[0]
        # Runs are sorted by symbol, then row. An empty sentinel run at each end bounds searches.
        keys = bwt[starts] * self._rows + starts
        self._keys = np.pad(keys, 1, constant_values=(-1, np.iinfo(np.int64).max))
        self._lengths = np.pad(lengths, 1)
        self._first_samples = np.pad(suffixes[starts], 1)
        self._last_samples = np.pad(suffixes[starts + lengths - 1], 1)
        self._next_rows = suffix_ranks[self._first_samples - 1]
        padded = np.pad(symbols, (0, _SYMBOLS_PER_WORD))
        self._words = np.ndarray(len(symbols), "<u8", padded, strides=padded.strides)

    @property
    def run_count(self) -> int:
        """The number of runs, which grows with distinct content rather than with duplicates."""
        return len(self._keys) - 2

    def matching_statistics(
        self,
        data: np.ndarray,
        offsets: np.ndarray,
        collection_ids: np.ndarray,
        min_length: int = 0,
    ) -> np.ndarray:
        """Return the length of the longest indexed substring starting at each pattern byte.

        Matching stops early once a pattern cannot reach ``min_length``; remaining lengths are 0.
        """
        statistics = np.zeros(len(data), np.int32)
        start = offsets[:-1]
        cursor = offsets[1:]
        base = collection_ids * _ALPHABET_SIZE + 1
        row = np.zeros_like(cursor)
        length = np.zeros_like(cursor)
        position = np.full_like(cursor, self._top_suffix)
        while (
            active := (cursor > start) & (length + cursor - start >= min_length)
        ).any():
            if not active.all():
                state = (start, cursor, base, row, position, length)
                start, cursor, base, row, position, length = (
                    values[active] for values in state
                )
            cursor = cursor - 1
            row, position, length = self._extend(
                base + data[cursor], row, position, length
            )
            statistics[cursor] = length
        return statistics

    def _extend(
        self,
        symbol: np.ndarray,
        row: np.ndarray,
        position: np.ndarray,
        length: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Prepend a symbol to each match starting at ``position`` (suffix array index ``row``)."""
        key = symbol * self._rows + row
        run = np.searchsorted(self._keys, key, "right") - 1
        run_offset = key - self._keys[run]
        next_row = self._next_rows[run] + run_offset
        next_position = position - 1
        next_length = length + 1

        # On a mismatch, the best suffix preceded by the target symbol lies at the nearest boundary
        # of that symbol's previous or next run, which is where the suffix array is sampled.
        mismatches = np.flatnonzero(run_offset >= self._lengths[run])
        run_above = run[mismatches]
        run_below = run[mismatches] + 1
        lcp_above, lcp_below = (
            self._common_prefix(
                position[mismatches], samples[neighbor], length[mismatches]
            )
            for neighbor, samples in (
                (run_above, self._last_samples),
                (run_below, self._first_samples),
            )
        )
        lcp_above[self._keys[run_above] // self._rows != symbol[mismatches]] = -1
        lcp_below[self._keys[run_below] // self._rows != symbol[mismatches]] = -1
        last_row = self._next_rows[run_above] + self._lengths[run_above] - 1
        sample = np.where(
            lcp_above > lcp_below,
            self._last_samples[run_above],
            self._first_samples[run_below],
        )
        next_row[mismatches] = np.where(
            lcp_above > lcp_below, last_row, self._next_rows[run_below]
        )
        next_position[mismatches], next_length[mismatches] = (
            sample - 1,
            np.maximum(lcp_above, lcp_below) + 1,
        )

        unmatched = mismatches[next_length[mismatches] == 0]
        next_row[unmatched], next_position[unmatched] = 0, self._top_suffix
        return next_row, next_position, next_length

    def _common_prefix(
        self, left: np.ndarray, right: np.ndarray, limits: np.ndarray
    ) -> np.ndarray:
        prefix_lengths = np.zeros_like(limits)
        active = np.flatnonzero(limits)
        while len(active):
            matched = prefix_lengths[active]
            diff_bits = (
                self._words[left[active] + matched]
                ^ self._words[right[active] + matched]
            )
            matched += np.bitwise_count(~diff_bits & diff_bits - 1) // (
                64 // _SYMBOLS_PER_WORD
            )
            prefix_lengths[active] = matched
            active = active[(diff_bits == 0) & (matched < limits[active])]
        return np.minimum(prefix_lengths, limits)


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling, re-sorting only tied suffixes in each round."""
    size = len(symbols)
    codes = np.cumsum(np.bincount(symbols) > 0)[symbols]
    bits = int(codes.max()).bit_length()
    prefix_length = (63 - size.bit_length()) // bits
    codes = np.pad(codes, (0, prefix_length))
    keys = np.zeros(size, np.int64)
    for shift in range(prefix_length):
        keys <<= bits
        keys |= codes[shift : shift + size]

    suffixes = np.empty(size, np.int64)
    ranks = np.zeros(size + 1, np.int64)
    rows = tied = np.arange(size)
    while len(rows):
        order = stable_argsort(keys)
        tied = tied[order]
        is_group_start = run_start_mask(keys[order])
        suffixes[rows] = tied
        ranks[tied] = np.maximum.accumulate(rows * is_group_start) + 1
        unresolved = np.flatnonzero(
            ~(is_group_start & np.append(is_group_start[1:], True))
        )
        rows, tied = rows[unresolved], tied[unresolved]
        keys = (
            np.cumsum(is_group_start[unresolved]) * (size + 1)
            + ranks[np.minimum(tied + prefix_length, size)]
        )
        prefix_length *= 2
    return suffixes
