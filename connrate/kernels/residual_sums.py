"""Build gradient-boosting residual histograms by tree node and feature bin, block by block.

A block of rows consists of three arrays: bin indices by feature and row, labels (-1 or 1), and
margins (the weighted sum of the predictions of the trees fitted so far).

A tree is a list of levels. Each level stores a split feature and an inclusive bin range per node.
Rows at node n go to node 2n of the next level if their bin is in range, otherwise to 2n + 1.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa

Block = tuple[np.ndarray, np.ndarray, np.ndarray]

PACKED_SCHEMA = "bins binary, labels binary"

_BLOCK_ROWS = 2**16


def residual_quantization_step(num_rows: int) -> float:
    """Return the quantization step that makes residual sums exact and order-independent.

    A squared residual is at most 16. Quantized sums must fit a double per block and a long overall.
    """
    return 16 * max(_BLOCK_ROWS / 2**53, 2 ** num_rows.bit_length() / 2**63)


def pack(
    thresholds: Sequence[np.ndarray], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Bin the features and serialize each block to one record. The label column must be last."""
    bin_type = np.min_scalar_type(max(map(len, thresholds)))
    for batch in batches:
        for start in range(0, batch.num_rows, _BLOCK_ROWS):
            *values, raw_labels = (
                col.to_numpy() for col in batch.slice(start, _BLOCK_ROWS).columns
            )
            bins = np.array(list(map(np.searchsorted, thresholds, values)), bin_type)
            labels = (2 * raw_labels - 1).astype(np.int8)
            yield pa.record_batch(
                {"bins": [bins.tobytes()], "labels": [labels.tobytes()]}
            )


def unpack(features: int, record: tuple[bytes, bytes]) -> Block:
    """Deserialize a packed record into a block with margins initialized to zero."""
    bins, labels = record
    num_rows = len(labels)
    bin_matrix = np.frombuffer(bins, f"u{len(bins) // (features * num_rows)}").reshape(
        features, num_rows
    )
    return bin_matrix, np.frombuffer(labels, np.int8), np.zeros(num_rows)


def add_tree(
    levels: Sequence[np.ndarray], leaf_margins: np.ndarray, block: Block
) -> Block:
    """Return the block with the tree's predictions added to its margins."""
    bins, labels, margins = block
    return bins, labels, margins + leaf_margins[_nodes(levels, bins)]


def bin_sums(
    levels: Sequence[np.ndarray],
    starts: np.ndarray,
    unit: float,
    is_first_tree: bool,
    blocks: Iterable[Block],
) -> Iterator[np.ndarray]:
    """Sum row counts, residuals and squared residuals per bin for each node below ``levels``.

    The bins of all features are concatenated, with offsets given by ``starts``. The first tree
    fits the labels directly, and later trees fit the negative gradient of the logistic loss.
    """
    node_count = 2 ** len(levels)
    sums = np.zeros((3, starts[-1] * node_count), np.int64)
    for bins, labels, margins in blocks:
        residuals = labels * (
            1.0 if is_first_tree else 4 / (1 + np.exp(2 * labels * margins))
        )
        stat_weights = (None, np.rint(residuals / unit), np.rint(residuals**2 / unit))
        nodes = _nodes(levels, bins)
        for feature_bins, start in zip(bins, starts[:-1] * node_count, strict=True):
            flat_idx = feature_bins * np.intp(node_count) + nodes
            for total, weights in zip(sums, stat_weights, strict=True):
                histogram = np.bincount(flat_idx, weights)
                total[start : start + len(histogram)] += histogram.astype(
                    np.int64, copy=False
                )
    yield sums.reshape(3, -1, node_count).T


def _nodes(levels: Sequence[np.ndarray], bins: np.ndarray) -> np.ndarray:
    row_idx = np.arange(bins.shape[1])
    nodes = np.zeros_like(row_idx)
    for feature, min_bin, max_bin in levels:
        row_bins = bins.take((feature * len(row_idx)).take(nodes) + row_idx)
        nodes = 2 * nodes + (
            (row_bins < min_bin.take(nodes)) | (row_bins > max_bin.take(nodes))
        )
    return nodes
