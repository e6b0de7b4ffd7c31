"""Exact top-k search by dot product over a block-max inverted index."""

from __future__ import annotations

import numpy as np

from connrate.llm.kernels.arrays import (
    lengths_to_segment_ids,
    concat_ranges,
    runs,
    stable_argsort,
)

# Round scores to this many decimals so that floating-point summation order cannot break ties.
_DECIMALS = 12


class BlockMaxIndex:
    """Inverted index over sparse vectors with positive weights, with one posting list per term.

    Each block covers ``block_size`` consecutive vector ids. A cell is the part of a posting list
    within one block, and stores its maximum weight. A query uses these maxima to compute an upper
    bound on each block's scores, and skips blocks that cannot contribute to the top k.
    """

    def __init__(
        self,
        offsets: np.ndarray,
        terms: np.ndarray,
        weights: np.ndarray,
        block_size: int = 32,
    ) -> None:
        term_order = stable_argsort(terms)
        self._vectors = lengths_to_segment_ids(np.diff(offsets))[term_order]
        self._weights = weights[term_order]
        self._starts, self._sizes = runs(terms[term_order], self._vectors // block_size)
        self._terms = terms[term_order][self._starts]
        self._blocks = self._vectors[self._starts] // block_size
        self._maxima = np.maximum.reduceat(self._weights, self._starts)

    def search(
        self, terms: np.ndarray, weights: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return ids and scores of the top ``k`` vectors with a query term. Lower ids win ties."""
        starts = np.searchsorted(self._terms, terms)
        sizes = np.searchsorted(self._terms, terms, "right") - starts
        cells = concat_ranges(starts, sizes)
        query_weights = np.repeat(weights, sizes)
        blocks = self._blocks[cells]
        upper_bounds = np.bincount(blocks, query_weights * self._maxima[cells])
        pending = np.argsort(-upper_bounds)[: np.count_nonzero(upper_bounds)]

        top_ids = np.empty(0, np.int64)
        scores = np.empty(0)
        batch_size = k
        while len(pending):
            in_batch = np.zeros(len(upper_bounds), bool)
            in_batch[pending[:batch_size]] = True
            batch_ids, batch_scores = self._scores(
                cells[in_batch[blocks]], query_weights[in_batch[blocks]]
            )
            top_ids = np.append(top_ids, batch_ids)
            scores = np.append(scores, batch_scores)
            order = np.lexsort((top_ids, -scores))[:k]
            top_ids = top_ids[order]
            scores = scores[order]
            pending = pending[batch_size:]
            batch_size = 4 * batch_size
            if len(top_ids) == k:
                pending = pending[
                    upper_bounds[pending] >= scores[-1] - 10.0**-_DECIMALS
                ]
        return top_ids, scores

    def _scores(
        self, cells: np.ndarray, query_weights: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        postings = concat_ranges(self._starts[cells], self._sizes[cells])
        products = self._weights[postings] * np.repeat(
            query_weights, self._sizes[cells]
        )
        vector_ids, inverse = np.unique(self._vectors[postings], return_inverse=True)
        return vector_ids, np.bincount(inverse, products).round(_DECIMALS)
