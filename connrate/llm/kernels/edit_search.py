"""Search texts for items by word-level edit distance, using the CGK embedding.

The embedding (Chakraborty, Goldenberg and Koucky, 2016) is a random walk over a window. Each step
emits the current word, then advances or stays based on a random bit determined by step and word.
Two walks misaligned by an edit resynchronize and then stay aligned, so a small edit distance maps
to a small Hamming distance. Bits sampled from the embedding's coordinates form the LSH keys.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from connrate.llm.kernels.arrays import (
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
)
from connrate.llm.kernels.texts import mix_hashes, hash_trigrams, hash_words

# Window sizes in words. Each item is embedded at the largest size that does not exceed its length.
_WIDTHS = np.array([1, 3, 5, 8, 10, 12, 15, 19, 24, 30, 38, 48])

# The embedding's distortion grows with the number of edits, so longer items are indexed in parts.
# If an item matches within a given edit rate, at least one of its parts does too.
_MAX_PART_LENGTH = 60

# LSH keys per walk, coordinates sampled per key, and bits taken from each coordinate.
_KEYS_PER_WALK, _COORDINATES, _BITS = 4, 3, 21

# Number of edited windows used to estimate recall, and the maximum number of walks to try.
_TRIALS, _MOST_WALKS = 300, 2_048

# Number of (window, walk) pairs embedded per batch.
_BATCH_SIZE = 1 << 16


@dataclass(frozen=True)
class RandomWalks:
    """Random walks over windows of ``width`` words, and the steps sampled for their LSH keys."""

    width: int
    coins: np.ndarray
    sampled_steps: np.ndarray

    @classmethod
    def draw(cls, width: int, num_walks: int, rng: np.random.Generator) -> RandomWalks:
        """Generate random walks. Each key samples one coordinate from each third of its walk."""
        stratum_size = -(-width // 2)
        multipliers = (
            rng.integers(
                1 << 64,
                size=(_COORDINATES * stratum_size, num_walks, 1),
                dtype=np.uint64,
            )
            | 1
        )
        step_offsets = rng.integers(
            stratum_size, size=(_COORDINATES, num_walks, _KEYS_PER_WALK)
        )
        return cls(
            width,
            multipliers,
            step_offsets + stratum_size * np.arange(_COORDINATES)[:, None, None],
        )

    @classmethod
    def for_recall(
        cls, width: int, edits: int, recall: float, seed: int
    ) -> RandomWalks:
        """Return the fewest walks that reach ``recall`` on windows with ``edits`` random edits."""
        rng = np.random.default_rng([seed, width])
        num_walks = 32
        originals = rng.integers(
            1 << 64, size=(_TRIALS, width + edits), dtype=np.uint64
        )
        edited = np.array(
            [_apply_random_edits(words, width, edits, rng) for words in originals],
            np.uint64,
        )
        starts = width * np.arange(_TRIALS)
        while num_walks <= _MOST_WALKS:
            walks = cls.draw(width, num_walks, rng)
            original_keys, edited_keys = (
                walks.keys(windows[:, :width].ravel(), starts, starts + width)
                for windows in (originals, edited)
            )
            cumulative_recall = np.logical_or.accumulate(
                (original_keys == edited_keys).any(axis=1)
            ).mean(axis=1)
            if cumulative_recall[-1] >= recall:
                min_walks = np.argmax(cumulative_recall >= recall) + 1
                return cls(
                    width,
                    walks.coins[:, :min_walks],
                    walks.sampled_steps[:, :min_walks],
                )
            num_walks *= 4
        raise ValueError(
            f"a recall of {recall} is out of reach at {edits} edits in {width} words"
        )

    @property
    def count(self) -> int:
        """The number of walks."""
        return self.coins.shape[1]

    def keys(
        self, words: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Return LSH keys for the zero-padded windows at ``starts``, shaped (walk, key, window)."""
        positions = starts[:, None] + np.arange(len(self.coins) + 1)
        in_window = positions < np.minimum(ends, starts + self.width)[:, None]
        padded = (words.take(positions, mode="clip") * in_window).ravel()
        cursors = np.tile(np.arange(len(starts)) * positions.shape[1], (self.count, 1))
        embedding = np.empty((len(self.coins), *cursors.shape), np.uint64)
        for step_words, multipliers in zip(embedding, self.coins, strict=True):
            padded.take(cursors, out=step_words, mode="clip")
            cursors += (step_words * multipliers).view(np.int64) < 0

        keys = np.uint64(0)
        walk_ids = np.arange(self.count)[:, None]
        for steps in self.sampled_steps:
            keys = keys << _BITS | embedding[steps, walk_ids] >> 64 - _BITS
        table_ids = np.arange(self.count * _KEYS_PER_WALK, dtype=np.uint64)
        return keys ^ mix_hashes(table_ids).reshape(self.count, _KEYS_PER_WALK, 1)

    def keyed_windows(
        self, words: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield all LSH keys and their window indices in batches of bounded size."""
        batch_size = max(1, _BATCH_SIZE // self.count)
        for batch_start in range(0, len(starts), batch_size):
            window_ids = np.arange(
                batch_start, min(batch_start + batch_size, len(starts))
            )
            keys = self.keys(words, starts[window_ids], ends[window_ids])
            yield keys.ravel(), np.broadcast_to(window_ids, keys.shape).ravel()


@dataclass(frozen=True)
class _PartHashTables:
    """LSH tables for the item parts of one window width, stored as sorted keys.

    An edit changes at most three word trigrams. A match therefore has at least ``least_trigrams``
    of these parts' trigrams within ``span`` words, so windows with fewer need not be embedded.
    """

    walks: RandomWalks
    keys: np.ndarray
    parts: np.ndarray
    span: int
    least_trigrams: int


class ItemIndex:
    """Index of items with at least ``min_words`` words, tolerating ``edit_rate`` edits per word."""

    def __init__(
        self,
        items: pa.Array,
        edit_rate: float,
        recall: float,
        min_words: int,
        seed: int = 0,
    ) -> None:
        self._words, self._offsets = hash_words(items)
        self._edit_rate = edit_rate
        item_lengths = np.diff(self._offsets)
        part_counts = np.where(
            item_lengths >= min_words, -(-item_lengths // _MAX_PART_LENGTH), 0
        )
        self._items = lengths_to_segment_ids(part_counts)
        part_numbers = concat_ranges(0, part_counts)
        self._shifts = (
            part_numbers * item_lengths[self._items] // part_counts[self._items]
        )
        part_lengths = (part_numbers + 1) * item_lengths[self._items] // part_counts[
            self._items
        ] - self._shifts
        part_starts = self._offsets[self._items] + self._shifts

        self._drop_bits = 64 - max(16, (8 * len(self._words)).bit_length())
        self._trigram_widths = np.zeros(1 << 64 - self._drop_bits, np.uint16)
        self._tables: dict[int, _PartHashTables] = {}
        trigrams = self._trigrams(self._words)
        width_ids = np.digitize(part_lengths, _WIDTHS) - 1
        for width_id in np.unique(width_ids).tolist():
            part_ids = np.flatnonzero(width_ids == width_id)
            starts = part_starts[part_ids]
            lengths = part_lengths[part_ids]
            edits = self._edits(part_lengths[part_ids])
            self._trigram_widths[
                trigrams[concat_ranges(starts, np.maximum(0, lengths - 2))]
            ] |= (1 << width_id)
            walks = RandomWalks.for_recall(
                int(_WIDTHS[width_id]), int(edits.max()), recall, seed
            )
            batches = zip(
                *walks.keyed_windows(self._words, starts, starts + lengths), strict=True
            )
            keys, window_ids = map(np.concatenate, batches)
            order = np.argsort(keys)
            key_part_ids = part_ids.astype(np.int32)[window_ids]
            span = (lengths + edits).max()
            min_trigrams = (lengths - 2 - 3 * edits).min()
            self._tables[width_id] = _PartHashTables(
                walks, keys[order], key_part_ids[order], span, min_trigrams
            )

    def search(self, texts: pa.Array) -> dict[tuple[int, int], int]:
        """Return the minimum verified edit distance per match, keyed by text and item index."""
        words, offsets = hash_words(texts)
        matches: dict[tuple[int, int], int] = {}
        for text_id, item_id, block_id in sorted(set(self._candidates(words, offsets))):
            pattern = self._words[self._offsets[item_id] : self._offsets[item_id + 1]]
            length = len(pattern)
            max_edits = int(self._edits(len(pattern)))
            if min_distance := matches.get((text_id, item_id), max_edits + 1):
                bounds = slice(
                    max(0, block_id * length - max_edits),
                    (block_id + 2) * length + 2 * max_edits,
                )
                region = words[offsets[text_id] : offsets[text_id + 1]][bounds]
                if (
                    distance := substring_edit_distance(
                        pattern.tolist(), region.tolist()
                    )
                ) < min_distance:
                    matches[text_id, item_id] = distance
        return matches

    def _candidates(
        self, words: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[int, int, int]]:
        """Yield each LSH collision's text, item, and the item-sized block where the item starts."""
        width_masks = self._trigram_widths[self._trigrams(words)]
        text_ids = lengths_to_segment_ids(np.diff(offsets))
        for width_id, tables in self._tables.items():
            cumulative_hits = lengths_to_offsets(
                np.pad(width_masks >> width_id & 1, (0, tables.span + 2))
            )
            span_hits = (
                cumulative_hits[tables.span : tables.span + len(words)]
                - cumulative_hits[: len(words)]
            )
            starts = np.flatnonzero(span_hits >= tables.least_trigrams)
            ends = offsets[text_ids[starts] + 1]
            trigram_ends = np.maximum(
                starts, np.minimum(ends, starts + tables.span) - 2
            )
            is_candidate = (
                cumulative_hits[trigram_ends] - cumulative_hits[starts]
                >= tables.least_trigrams
            )
            starts = starts[is_candidate]
            ends = ends[is_candidate]

            for keys, window_ids in tables.walks.keyed_windows(words, starts, ends):
                bucket_starts = np.searchsorted(tables.keys, keys)
                matched = np.flatnonzero(
                    tables.keys.take(bucket_starts, mode="clip") == keys
                )
                counts = (
                    np.searchsorted(tables.keys, keys[matched], "right")
                    - bucket_starts[matched]
                )
                part_ids = tables.parts[concat_ranges(bucket_starts[matched], counts)]
                positions = np.repeat(starts[window_ids[matched]], counts)
                item_ids = self._items[part_ids]
                item_starts = np.maximum(
                    0, positions - offsets[text_ids[positions]] - self._shifts[part_ids]
                )
                block_ids = item_starts // (
                    self._offsets[item_ids + 1] - self._offsets[item_ids]
                )
                yield from zip(
                    text_ids[positions].tolist(),
                    item_ids.tolist(),
                    block_ids.tolist(),
                    strict=True,
                )

    def _trigrams(self, words: np.ndarray) -> np.ndarray:
        return (hash_trigrams(words) >> self._drop_bits).view(np.int64)

    def _edits(self, num_words: np.ndarray | int) -> np.ndarray:
        return np.floor(self._edit_rate * num_words + 1e-9).astype(np.int64)


def substring_edit_distance(pattern: Sequence[int], text: Sequence[int]) -> int:
    """Return the minimum edit distance from the pattern to any text substring (Myers, 1999)."""
    symbol_masks: dict[int, int] = {}
    for pos, symbol in enumerate(pattern):
        symbol_masks[symbol] = symbol_masks.get(symbol, 0) | 1 << pos
    min_distance = distance = len(pattern)
    full_mask = (1 << len(pattern)) - 1
    last_bit = len(pattern) - 1
    vert_pos, vert_neg = full_mask, 0
    for symbol in text:
        match_mask = symbol_masks.get(symbol, 0)
        diag_zero = (
            ((match_mask & vert_pos) + vert_pos ^ vert_pos) | match_mask | vert_neg
        )
        horiz_pos = vert_neg | ~(diag_zero | vert_pos)
        horiz_neg = vert_pos & diag_zero
        distance += (horiz_pos >> last_bit & 1) - (horiz_neg >> last_bit & 1)
        vert_pos = (horiz_neg << 1 | ~(diag_zero | horiz_pos << 1)) & full_mask
        vert_neg = horiz_pos << 1 & diag_zero
        min_distance = min(min_distance, distance)
    return min_distance


def _apply_random_edits(
    words: np.ndarray, width: int, edits: int, rng: np.random.Generator
) -> list[int]:
    """Return the first ``width`` words after random substitutions, insertions and deletions."""
    edited = words.tolist()
    for pos, edit_type, word in rng.integers(
        [width, 3, 1 << 63], size=(edits, 3)
    ).tolist():
        edited[pos : pos + (edit_type != 1)] = [word] * (edit_type != 2)
    return edited[:width]
