"""A read-only map with string keys, stored as an Arrow IPC file sorted by 64-bit digest."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from connrate.llm.kernels.arrays import lengths_to_segment_ids, concat_ranges

# Storage overhead per entry, excluding the key and value strings: one digest and two offsets.
ENTRY_BYTES = 16


def serialize_digests(entries: pa.Table) -> bytes:
    """Serialize ``(digest, key, value)`` rows to Arrow IPC. Rows must be sorted by digest."""
    columns = [entries[name].combine_chunks() for name in ("digest", "key", "value")]
    batch = pa.record_batch(columns, ["digest", "key", "value"])
    sink = pa.BufferOutputStream()
    with pa.ipc.new_file(sink, batch.schema) as writer:
        writer.write_batch(batch)
    return sink.getvalue().to_pybytes()


class DigestArray:
    """A memory-mapped digest file. Pages load on demand and are shared by all workers on a host."""

    def __init__(self, path: str) -> None:
        digests, self._keys, self._values = pa.ipc.open_file(
            pa.memory_map(path)
        ).get_batch(0)
        self._digests = digests.to_numpy()

    def lookup(self, digests: pa.Array, keys: pa.Array) -> pa.Array:
        """Return each key's value, or null if absent. Keys are compared to rule out collisions."""
        digests = digests.to_numpy()
        starts = np.searchsorted(self._digests, digests)
        counts = np.searchsorted(self._digests, digests, "right") - starts
        entry_ids = concat_ranges(starts, counts)
        query_ids = lengths_to_segment_ids(counts)
        is_match = pc.equal(self._keys.take(entry_ids), keys.take(query_ids)).to_numpy(
            zero_copy_only=False
        )
        matched_ids = np.full(len(digests), -1)
        matched_ids[query_ids[is_match]] = entry_ids[is_match]
        return self._values.take(pa.array(matched_ids, mask=matched_ids < 0))
