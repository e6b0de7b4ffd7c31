"""Compute SimHash fingerprints and link near duplicates within each grid cell."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import repeat

import numpy as np
import pyarrow as pa
from xxhash import xxh64_intdigest

from connrate.llm.kernels.arrays import runs
from connrate.llm.kernels.forests import build_root_links, union_sets

_SHINGLE_SEED = 42

# Number of fingerprints compared against the rest of their cell per batch.
_STRIP_SIZE = 128


def fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    """Compute each text's SimHash: the bits set in more than half of its shingle hashes."""
    bits = np.zeros((len(texts), 64), bool)
    for row, text in enumerate(texts.cast(pa.binary()).fill_null(b"").to_pylist()):
        words = text.lower().split()
        shifted_words = (
            words[start:] for start in range(min(shingle_words, len(words)))
        )
        shingles = map(b" ".join, zip(*shifted_words, strict=False))
        hashes = np.fromiter(
            map(xxh64_intdigest, shingles, repeat(_SHINGLE_SEED)), np.uint64
        )
        bit_counts = (
            np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64).sum(0, np.int32)
        )
        bits[row] = 2 * bit_counts > len(hashes)
    return pa.array(np.packbits(bits).view(np.int64))


def links_in_cells(
    cells: pa.RecordBatch, segments: Sequence[int], max_distance: int
) -> pa.RecordBatch:
    """Return edges spanning the connected components of near-duplicate fingerprints in each cell.

    Rows must be sorted by ``cell``. Each edge points to the first row of its component, so there
    are always fewer edges than rows, regardless of cell density.
    """
    simhashes = cells["fingerprint"].to_numpy().view(np.uint64)
    popcount_codes = encode_unary_popcounts(simhashes, segments)
    roots = np.arange(len(cells))
    starts, sizes = runs(cells["cell"].to_numpy())
    for start, size in zip(starts[sizes > 1], sizes[sizes > 1], strict=True):
        cell = slice(start, start + size)
        roots[cell] = start + _find_cell_roots(
            simhashes[cell], popcount_codes[cell], max_distance
        )
    return build_root_links(cells["node"].to_numpy(), roots)


def encode_unary_popcounts(
    simhashes: np.ndarray, segments: Sequence[int]
) -> np.ndarray:
    """Encode segment popcounts in unary, so Hamming distance gives their Manhattan distance."""
    codes = np.zeros_like(simhashes)
    one = np.uint64(1)
    for mask in segments:
        codes = (
            codes << mask.bit_count()
            | (one << np.bitwise_count(simhashes & mask)) - one
        )
    return codes


def _find_cell_roots(
    simhashes: np.ndarray, popcount_codes: np.ndarray, max_distance: int
) -> np.ndarray:
    roots = np.arange(len(simhashes))
    for start in range(0, len(simhashes), _STRIP_SIZE):
        lower_bounds = np.bitwise_count(
            popcount_codes[start : start + _STRIP_SIZE, None] ^ popcount_codes[start:]
        )
        left, right = np.divmod(
            np.flatnonzero(lower_bounds <= max_distance), lower_bounds.shape[1]
        )
        is_match = (
            np.bitwise_count(simhashes[start + left] ^ simhashes[start + right])
            <= max_distance
        )
        roots = union_sets(roots, start + left[is_match], start + right[is_match])
    return roots
