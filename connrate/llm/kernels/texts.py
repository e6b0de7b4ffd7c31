"""Convert Arrow text columns to flat arrays of bytes, words and hashes."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from connrate.llm.kernels.arrays import lengths_to_offsets, concat_ranges

# An odd number with well-mixed bits: 2^64 divided by the golden ratio.
HASH_MULTIPLIER = 0x9E3779B97F4A7C15

_IS_WORD_BYTE = bytes(byte > 127 or chr(byte).isalnum() for byte in range(256))


def iter_text_slices(texts: pa.Array, target_bytes: int = 1 << 20) -> Iterator[slice]:
    """Yield row slices of about ``target_bytes`` each. Longer texts are never split."""
    starts = lengths_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy() + 1)[
        :-1
    ]
    split_points = np.flatnonzero(np.diff(starts // target_bytes)) + 1
    return (
        slice(*bounds) for bounds in pairwise([0, *split_points.tolist(), len(texts)])
    )


def flatten_to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their offsets. Nulls are treated as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from concatenated bytes and the length of each value."""
    buffers = [None, pa.py_buffer(lengths_to_offsets(lengths)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(lengths), buffers).cast(
        pa.binary()
    )


def tokenize_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return a flat array of lowercased words and each text's offset into it.

    Splits on whitespace and punctuation, including that of Latin-1, U+2000 to U+2FFF and CJK text.
    """
    data, offsets = flatten_to_bytes(pc.utf8_lower(texts))
    in_word = np.frombuffer(bytearray(data).translate(_IS_WORD_BYTE), bool)
    lead_positions = np.flatnonzero(data >= 0xC2)
    first_byte = data[lead_positions]
    second_byte = data[lead_positions + 1]
    is_three_byte_separator = (first_byte == 0xE2) | (first_byte == 0xE3) & (
        second_byte == 0x80
    )
    in_word[
        concat_ranges(
            lead_positions, 2 * (first_byte == 0xC2) + 3 * is_three_byte_separator
        )
    ] = False

    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    inclusive_ends = np.flatnonzero(in_word & ~continues_word[1:])
    words = to_binary_array(data[in_word], inclusive_ends - starts + 1).view(
        pa.string()
    )
    return words, np.searchsorted(starts, offsets)


def hash_substrings(
    data: np.ndarray, starts: np.ndarray | slice, ends: np.ndarray | slice
) -> np.ndarray:
    """Return a 64-bit polynomial hash of each ``data[start:end]``. High bits are better mixed."""
    powers = np.cumprod(np.full(len(data) + 1, HASH_MULTIPLIER, np.uint64))
    prefix_sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(powers[:-1] * data, out=prefix_sums[1:])
    hashes = prefix_sums[ends] - prefix_sums[starts]
    hashes *= powers[::-1][starts]
    hashes *= pow(HASH_MULTIPLIER, -len(data), 1 << 64)
    return hashes


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Like ``tokenize_words``, but return a hash in place of each word."""
    words, offsets = tokenize_words(texts)
    data, bounds = flatten_to_bytes(words)
    return mix_hashes(hash_substrings(data, bounds[:-1], bounds[1:])), offsets


def hash_trigrams(word_hashes: np.ndarray) -> np.ndarray:
    """Hash each sliding window of three consecutive word hashes."""
    return mix_hashes(
        mix_hashes(mix_hashes(word_hashes[:-2]) + word_hashes[1:-1]) + word_hashes[2:]
    )


def mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to 64-bit values."""
    return (hashes ^ hashes >> 32) * HASH_MULTIPLIER
