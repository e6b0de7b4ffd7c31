"""Pack a pool of documents into sequences of several window sizes, batched into training steps."""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator, Sequence
from itertools import batched, pairwise
from typing import NamedTuple

# Maximum number of candidate pieces tried, longest first, to fill a gap exactly without a split.
_MAX_ATTEMPTS = 48


class Piece(NamedTuple):
    """A span of ``length`` tokens in a document, beginning at token offset ``start``."""

    length: int
    document: int
    start: int


class PackedSequence(NamedTuple):
    """A packed sequence with its assigned training step and data-parallel rank."""

    window: int
    step: int
    rank: int
    pieces: list[Piece]


def pack_pool(
    lengths: Sequence[int], windows: Sequence[int], ranks: int
) -> Iterator[PackedSequence]:
    """Pack documents of the given lengths into ``windows`` (sorted ascending), largest tier first.

    A piece belongs to the smallest window it fits in. Each tier adds sequences until its own pieces
    are packed and its last step is full, using shorter pieces to fill all gaps. Only the final
    sequence and step of the pool can be incomplete.
    """
    max_window = windows[-1]
    pending = sorted(
        Piece(min(max_window, length - start), document, start)
        for document, length in enumerate(lengths)
        for start in range(0, length, max_window)
    )
    step = 0
    for window, smaller_window in pairwise([*reversed(windows), 0]):
        batch_size = ranks * max_window // window
        sequences = []
        while pending and (
            pending[-1].length > smaller_window or len(sequences) % batch_size
        ):
            sequences.append(_fill_window(pending, window))
        # A step takes as long as its slowest rank, so batch sequences of similar cost and assign
        # them to ranks in zigzag order to balance the load.
        sequences.sort(key=_attention_cost, reverse=True)
        for batch in batched(sequences, batch_size):
            for i, pieces in enumerate(batch):
                cycle, slot = divmod(i, ranks)
                yield PackedSequence(
                    window, step, ranks - 1 - slot if cycle % 2 else slot, pieces
                )
            step += 1


def _attention_cost(pieces: Sequence[Piece]) -> int:
    return sum(piece.length**2 for piece in pieces)


def _fill_window(pending: list[Piece], window: int) -> list[Piece]:
    """Pop the longest piece, then others until the window is full, splitting one if none fits."""
    pieces = [pending.pop()]
    gap = window - pieces[0].length
    while gap and pending:
        if candidate_count := bisect_left(pending, (gap + 1,)):
            candidates = range(candidate_count - 1, -1, -1)[:_MAX_ATTEMPTS]
            exact_fits = (
                i for i in candidates if _can_fill_gap(pending, gap - pending[i].length)
            )
            pieces.append(pending.pop(next(exact_fits, candidate_count - 1)))
        else:
            length, document, start = pending.pop()
            insort(pending, Piece(length - gap, document, start))
            pieces.append(Piece(gap, document, start + length - gap))
        gap -= pieces[-1].length
    return pieces


def _can_fill_gap(pending: list[Piece], gap: int) -> bool:
    index = bisect_left(pending, (gap,))
    return gap == 0 or (index < len(pending) and pending[index].length == gap)
