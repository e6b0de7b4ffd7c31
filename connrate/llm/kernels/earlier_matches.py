"""Find fragment windows that also occur in an earlier document."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from connrate.llm.kernels.arrays import (
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
    run_start_mask,
    runs,
    stable_argsort,
)
from connrate.llm.kernels.run_length_index import RunLengthIndex
from connrate.llm.kernels.texts import flatten_to_bytes, mix_hashes, hash_substrings


def repeated_spans(fragments: pa.RecordBatch, window: int) -> pa.RecordBatch:
    """Return the spans (``doc_id``, ``start``, ``end``) covered by duplicate windows.

    Fragments must be sorted by anchor and document. A fragment without content is a full duplicate.
    """
    doc_ids = fragments["doc_id"].to_numpy()
    starts = fragments["start"].to_numpy()
    windows = fragments["windows"].to_numpy().astype(np.int64)
    data, offsets = flatten_to_bytes(fragments["content"])
    is_duplicate = _find_repeated_windows(
        fragments["anchor"].to_numpy(), doc_ids, data, offsets, window
    )

    run_starts, run_lengths = runs(is_duplicate)
    run_starts, run_lengths = (
        run_starts[is_duplicate[run_starts]],
        run_lengths[is_duplicate[run_starts]],
    )
    matched_rows = np.searchsorted(offsets, run_starts, "right") - 1
    empty_rows = np.flatnonzero(np.diff(offsets) == 0)
    extra_starts = fragments["echoes"].take(matched_rows)
    extra_rows = np.repeat(
        matched_rows, extra_starts.value_lengths().fill_null(0).to_numpy()
    )
    span_starts = np.concatenate(
        [
            starts[matched_rows] + run_starts - offsets[matched_rows],
            starts[empty_rows],
            extra_starts.flatten().to_numpy(),
        ]
    )
    span_ends = (
        span_starts
        + np.concatenate([run_lengths, windows[empty_rows], windows[extra_rows]])
        + window
        - 1
    )
    columns = [
        doc_ids[np.concatenate([matched_rows, empty_rows, extra_rows])],
        span_starts,
        span_ends,
    ]
    return pa.record_batch(columns, ["doc_id", "start", "end"])


def _find_repeated_windows(
    anchors: np.ndarray,
    doc_ids: np.ndarray,
    data: np.ndarray,
    offsets: np.ndarray,
    window: int,
) -> np.ndarray:
    """Flag the first byte of each window found in an earlier document with the same anchor.

    All fragments are first matched against an index of each anchor's first document, which finds
    most duplicates. The remaining documents of each anchor are then bisected repeatedly, matching
    the later half against an index of the earlier half, so each pair is compared exactly once.
    Fully duplicated fragments contain no first occurrences and are dropped from later rounds.
    """
    is_duplicate = np.zeros(len(data), bool)
    lengths = np.diff(offsets)
    hashes = hash_substrings(data, slice(None, -window), slice(window, None))

    def flag_candidates(
        rows: np.ndarray, group_ids: np.ndarray, is_later: np.ndarray
    ) -> np.ndarray:
        """Flag rows with an unmatched window whose hash occurs in the other half of their group."""
        counts = lengths[rows] - window + 1
        positions = concat_ranges(offsets[rows], counts)
        positions, segment_ids = (
            positions[~is_duplicate[positions]],
            lengths_to_segment_ids(counts)[~is_duplicate[positions]],
        )
        keys = (
            mix_hashes(hashes[positions] + group_ids[segment_ids].view(np.uint64)) >> 32
        )
        order = stable_argsort(keys)
        segment_ids, (run_starts, run_lengths) = segment_ids[order], runs(keys[order])
        later_counts = np.add.reduceat(
            is_later[segment_ids], run_starts, dtype=np.int32
        )
        in_both_halves = np.repeat(
            (later_counts > 0) & (later_counts < run_lengths), run_lengths
        )
        return np.bincount(segment_ids[in_both_halves], minlength=len(rows)) > 0

    def mark_duplicates(
        rows: np.ndarray,
        group_ids: np.ndarray,
        is_later: np.ndarray,
        is_candidate: np.ndarray,
    ) -> np.ndarray:
        """Mark later windows found in earlier rows of their group; return the active-row mask."""
        build_rows = rows[is_candidate & ~is_later]
        probe_rows = rows[is_candidate & is_later]
        is_active = np.ones(len(rows), bool)
        if len(probe_rows):
            texts = data[concat_ranges(offsets[build_rows], lengths[build_rows])]
            index = RunLengthIndex(
                texts,
                lengths_to_offsets(lengths[build_rows]),
                group_ids[is_candidate & ~is_later],
            )
            positions = concat_ranges(offsets[probe_rows], lengths[probe_rows])
            probe_offsets = lengths_to_offsets(lengths[probe_rows])
            match_lengths = index.matching_statistics(
                data[positions],
                probe_offsets,
                group_ids[is_candidate & is_later],
                window,
            )
            is_duplicate[positions[match_lengths >= window]] = True
            duplicate_counts = np.add.reduceat(
                is_duplicate[positions], probe_offsets[:-1], dtype=np.int32
            )
            is_active[is_candidate & is_later] = (
                duplicate_counts <= lengths[probe_rows] - window
            )
        return is_active

    rows = np.flatnonzero(lengths)
    is_later = _rank_documents(anchors[rows], doc_ids[rows]) > 0
    run_starts, run_lengths = runs(anchors[rows])
    has_later = np.repeat(is_later[run_starts + run_lengths - 1], run_lengths)
    rows = rows[
        is_later & mark_duplicates(rows, np.zeros_like(rows), is_later, has_later)
    ]
    ranks = _rank_documents(anchors[rows], doc_ids[rows])
    for bit in reversed(range(int(ranks.max(initial=0)).bit_length())):
        split = (rows, ranks >> bit + 1, ranks >> bit & 1 == 1)
        is_active = mark_duplicates(*split, flag_candidates(*split))
        rows, ranks = rows[is_active], ranks[is_active]
    return is_duplicate


def _rank_documents(anchors: np.ndarray, doc_ids: np.ndarray) -> np.ndarray:
    """Return the zero-based dense rank of each document within its anchor."""
    global_ranks = np.cumsum(run_start_mask(anchors, doc_ids))
    return global_ranks - np.maximum.accumulate(global_ranks * run_start_mask(anchors))
