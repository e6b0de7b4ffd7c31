"""Split documents into fragments so that identical windows fall in fragments with the same anchor.

A window is any ``window`` consecutive bytes. Its anchor is its minimizer: the smallest hash among
its substrings of a fixed shorter length. A fragment is a run of adjacent windows sharing an anchor.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import groupby
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh64_intdigest

from connrate.llm.kernels.arrays import (
    lengths_to_segment_ids,
    concat_ranges,
    runs,
    stable_argsort,
)
from connrate.llm.kernels.texts import (
    to_binary_array,
    flatten_to_bytes,
    mix_hashes,
    hash_substrings,
    iter_text_slices,
)

# Fragment metadata for finding shared anchors. 'key' is the truncated anchor, or 0 if frequent.
_ENTRY_DTYPE = np.dtype(
    [("key", "<u4"), ("doc_id", "<i8"), ("start", "<i4"), ("windows", "u1")]
)
_FRAGMENT_SCHEMA = pa.schema(
    {
        "anchor": pa.int64(),
        "doc_id": pa.int64(),
        "start": pa.int32(),
        "windows": pa.int8(),
        "content": pa.binary(),
        "echoes": pa.list_(pa.int32()),
    }
)

# Shorter substrings give fewer fragments, but more anchors that are shared by chance.
_ANCHOR_FRACTION = 0.4

# Periodic text keeps the same anchor indefinitely, so cap the number of windows per fragment.
_MAX_WINDOWS = 64

# Size limit of the per-task cache of windows and fragments with frequent anchors.
_MAX_CACHED_WINDOWS = 500_000


def extract_fragments(
    docs: pa.RecordBatch, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the anchor and metadata entry of each fragment, with ``key`` not yet populated."""
    parts = [
        _extract_batch_fragments(docs[rows], window)
        for rows in iter_text_slices(docs["content"], 1 << 17)
    ]
    anchors, entries = zip(*parts, strict=True)
    return np.concatenate(anchors), np.concatenate(entries)


def census_parcels(
    batches: Iterable[pa.RecordBatch], window: int, buckets: int, frequent: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Serialize fragment metadata into one binary payload per batch and anchor bucket.

    Frequent anchors are already known to be shared, so their entries can be salted across buckets.
    """
    for docs in batches:
        anchors, entries = extract_fragments(docs, window)
        is_frequent = pc.is_in(anchors, pa.array(frequent)).to_numpy(
            zero_copy_only=False
        )
        entries["key"] = np.where(is_frequent, 0, anchors >> 32 | 1)
        bucket_hashes = mix_hashes(
            anchors + is_frequent * entries["doc_id"].view(np.uint64)
        )
        bucket_ids = ((bucket_hashes >> 32) % buckets).astype(np.int32)
        order = stable_argsort(bucket_ids)
        entry_bytes = entries.view(np.uint8).reshape(-1, _ENTRY_DTYPE.itemsize)
        starts, sizes = runs(bucket_ids[order])
        # Transpose the bytes so that ids and positions compress well in the shuffle.
        payloads = [
            entry_bytes.take(order[start : start + size], axis=0).T.tobytes()
            for start, size in zip(starts, sizes, strict=True)
        ]
        columns = [bucket_ids[order[starts]], pa.array(payloads, pa.binary())]
        yield pa.record_batch(columns, ["bucket", "parcel"])


def shared_fragments(parcels: pa.Table) -> pa.Table:
    """Return a bucket's fragments whose anchor is frequent (0) or occurs in multiple documents."""
    columns = [
        np.frombuffer(payload.as_buffer(), np.uint8).reshape(_ENTRY_DTYPE.itemsize, -1)
        for payload in parcels["parcel"]
    ]
    entries = np.ascontiguousarray(np.hstack(columns).T).view(_ENTRY_DTYPE).ravel()
    order = stable_argsort(entries["key"])
    keys = entries["key"][order]
    doc_ids = entries["doc_id"][order]
    starts, sizes = runs(keys)
    in_multiple_docs = np.logical_or.reduceat(
        doc_ids != np.repeat(doc_ids[starts], sizes), starts
    )
    shared = entries[order[np.repeat(in_multiple_docs, sizes) | (keys == 0)]]
    anchors = parcels["bucket"][0].as_py() << 32 | shared["key"].astype(np.int64)
    return pa.table(
        {
            "anchor": np.where(shared["key"] == 0, 0, anchors),
            "doc_id": shared["doc_id"].copy(),
            "start": shared["start"].copy(),
            "windows": shared["windows"].astype(np.int8),
        }
    )


def cut_fragments(
    batches: Iterable[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Yield the fragments listed in each document's ``wanted`` column, with their content."""
    first_seen: dict[bytes, int] = {}
    for docs in (
        batch[rows] for batch in batches for rows in iter_text_slices(batch["content"])
    ):
        data, offsets = flatten_to_bytes(docs["content"])
        rows = lengths_to_segment_ids(docs["wanted"].value_lengths().to_numpy())
        anchors, starts, windows = (
            field.to_numpy() for field in docs["wanted"].flatten().flatten()
        )
        lengths = windows.astype(np.int64) + window - 1
        content = to_binary_array(
            data[concat_ranges(offsets[rows] + starts, lengths)], lengths
        )
        # Use empty lists because the JVM is very slow to write long runs of null lists to Arrow.
        empty_lists = pa.repeat(
            pa.scalar([], _FRAGMENT_SCHEMA.field("echoes").type), len(rows)
        )
        columns = [
            anchors,
            docs["doc_id"].take(rows),
            starts,
            windows,
            content,
            empty_lists,
        ]
        fragments = pa.record_batch(columns, _FRAGMENT_SCHEMA)
        yield fragments.filter(anchors != 0)
        if len(first_seen) > _MAX_CACHED_WINDOWS:
            first_seen.clear()
        rekeyed = list(
            _split_skewed_fragments(fragments.filter(anchors == 0), window, first_seen)
        )
        yield pa.RecordBatch.from_struct_array(
            pa.array(rekeyed, pa.struct(_FRAGMENT_SCHEMA))
        )


def _split_skewed_fragments(
    fragments: pa.RecordBatch, window: int, first_seen: dict[bytes, int]
) -> Iterator[tuple]:
    """Re-key windows with frequent anchors by content hash, deduplicating within the task.

    Content seen in an earlier document of this task is a known duplicate and is emitted as null.
    A window that repeats within a document is emitted once, with its other offsets in ``echoes``.
    """

    def compute_shuffle_key(content: bytes, seed: int = 0) -> int:
        return xxh64_intdigest(content, seed) >> 1

    fields = (
        fragments[name].to_pylist()
        for name in ("doc_id", "start", "windows", "content")
    )
    for doc_id, doc_fragments in groupby(
        zip(*fields, strict=True), lambda fragment: fragment[0]
    ):
        new_window_starts: dict[bytes, list[int]] = {}
        for _, start, windows, content in doc_fragments:
            if first_seen.setdefault(content, doc_id) < doc_id:
                yield compute_shuffle_key(
                    content, abs(doc_id)
                ), doc_id, start, windows, None, []
                continue
            for offset in range(windows):
                window_bytes = content[offset : offset + window]
                if first_seen.setdefault(window_bytes, doc_id) < doc_id:
                    yield compute_shuffle_key(
                        window_bytes, abs(doc_id)
                    ), doc_id, start + offset, 1, None, []
                else:
                    new_window_starts.setdefault(window_bytes, []).append(
                        start + offset
                    )
        for window_bytes, (start, *duplicate_starts) in new_window_starts.items():
            yield compute_shuffle_key(
                window_bytes
            ), doc_id, start, 1, window_bytes, duplicate_starts


def _extract_batch_fragments(
    docs: pa.RecordBatch, window: int
) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = flatten_to_bytes(docs["content"])
    if len(data) < window:
        return np.empty(0, np.uint64), np.empty(0, _ENTRY_DTYPE)
    covered = anchor_length = ceil(_ANCHOR_FRACTION * window)
    min_hashes = hash_substrings(data, slice(None, -covered), slice(covered, None))
    while covered < window:
        step = min(covered - anchor_length + 1, window - covered)
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        covered = covered + step

    is_start = np.append(True, min_hashes[1:] != min_hashes[:-1])
    is_start[offsets[offsets < len(min_hashes)]] = True
    starts = np.flatnonzero(is_start)
    rows = lengths_to_segment_ids(np.diff(np.searchsorted(starts, offsets)))
    ends = np.minimum(
        np.append(starts[1:], len(min_hashes)), offsets[rows + 1] - window + 1
    )
    fragment_counts = np.maximum(0, -((starts - ends) // _MAX_WINDOWS))
    run_ids = lengths_to_segment_ids(fragment_counts)
    starts = starts[run_ids] + _MAX_WINDOWS * concat_ranges(0, fragment_counts)

    entries = np.zeros(len(starts), _ENTRY_DTYPE)
    entries["doc_id"] = docs["doc_id"].to_numpy()[rows[run_ids]]
    entries["start"] = starts - offsets[rows[run_ids]]
    entries["windows"] = np.minimum(_MAX_WINDOWS, ends[run_ids] - starts)
    return mix_hashes(min_hashes[starts]), entries
