"""Group near-duplicate documents by SimHash, without missing any matching fingerprint pair.

A fingerprint is split into segments, and the bit count of each is one coordinate of a point.
Flipping a bit moves the point by one step, so the Manhattan distance between two points is a lower
bound on the Hamming distance between their fingerprints.

The range join on the points uses d + 1 grids with cells d + 1 wide, shifted so that each step
crosses a cell boundary in exactly one grid. Points at most d steps apart therefore share a cell in
some grid. Within a cell, candidates are selected by Manhattan distance and their fingerprints are
compared exactly. Oversized cells are subdivided the same way, using different bit segments.
"""

from __future__ import annotations

import random
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from connrate.llm.components import find_connected_components
from connrate.llm.kernels.fingerprints import fingerprints, links_in_cells
from connrate.llm.kernels.forests import LINKS_SCHEMA
from connrate.llm.tasks import map_text_batches, map_sorted_groups
from connrate.operators.copies import stack
from connrate.operators.skew import salted_left_join
from connrate.sources.scratch import (
    broadcast_if_small,
    materialize,
    materialize_with_metrics,
)

_BATCH_ROWS = 100_000


@dataclass(frozen=True)
class SimHashSettings:
    """Near-duplicate criteria, plus join tuning options that do not affect the result.

    Cells with more than ``cell_rows`` fingerprints are subdivided, up to ``grid_levels`` nested
    grids. Cells that are still oversized are compared tile by tile.
    """

    shingle_words: int = 4
    max_distance: int = 4
    segment_bits: int = 2
    cell_rows: int = 8_192
    grid_levels: int = 4

    def segments(self, level: int) -> list[int]:
        """Return the segment bit masks for a grid level."""
        bits = random.Random(level).sample(range(64), 64)
        width = self.segment_bits
        return [
            sum(1 << bit for bit in bits[i : i + width]) for i in range(0, 64, width)
        ]


def find_near_duplicate_groups(
    docs: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Return the ``fingerprint``, ``component_id`` and row count ``n_rows`` for each ``doc_id``.

    Words are split on ASCII whitespace, and only A-Z is lowercased. A text with too few words forms
    a single shingle. A text that is null or has no words gets fingerprint 0 and is matched like any
    other. The component id is the smallest id in the connected component. Rows with a null id are
    dropped; rows that share an id are treated as one document with their minimum fingerprint.
    """
    fingerprint = map_text_batches(
        partial(fingerprints, shingle_words=settings.shingle_words), "bigint"
    )
    doc_fingerprints = materialize(
        docs.where("doc_id IS NOT NULL")
        .select(F.col("doc_id").cast("bigint"), fingerprint.alias("fingerprint"))
        .groupBy("doc_id")
        .agg(F.expr("min(fingerprint) AS fingerprint"), F.expr("count(*) AS n_rows"))
    )
    nodes = materialize(
        doc_fingerprints.groupBy("fingerprint").agg(F.expr("min(doc_id) AS node"))
    )
    components = nodes.join(
        find_connected_components(find_near_duplicate_links(nodes, settings)),
        "node",
        "left",
    )
    lookup = components.selectExpr(
        "fingerprint", "coalesce(component, node) AS component_id"
    )
    doc_components = salted_left_join(
        doc_fingerprints, lookup, ["fingerprint"], "doc_id"
    )
    return doc_components.select("doc_id", "fingerprint", "component_id", "n_rows")


def drop_near_duplicates(
    docs: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Keep one row for each group's smallest ``doc_id``, plus rows with a null id, all unchanged.

    The texts are shuffled only if there are too many ids to drop for a broadcast join.
    """
    groups = find_near_duplicate_groups(docs, settings).withColumn(
        "stays", F.expr("doc_id = component_id")
    )
    duplicates, num_duplicates, num_repeated_ids = materialize_with_metrics(
        groups.where("NOT stays OR n_rows > 1"), "count(*)", "count_if(stays)"
    )

    def filter_docs_by_id(lookup: DataFrame, row_count: int, how: str) -> DataFrame:
        ids = broadcast_if_small(lookup.select("doc_id"), row_count)
        return docs.join(ids, docs["doc_id"] == ids["doc_id"], how)

    unique_docs = filter_docs_by_id(duplicates, num_duplicates, "left_anti")
    if not num_repeated_ids:
        return unique_docs
    repeated_id_rows = filter_docs_by_id(
        duplicates.where("stays"), num_repeated_ids, "left_semi"
    )
    row_structs = repeated_id_rows.select(F.struct("*").alias("row"))
    deduplicated = row_structs.groupBy("row.doc_id").agg(
        F.expr("min_by(row, to_json(row)) AS row")
    )
    return unique_docs.union(deduplicated.select("row.*"))


def find_near_duplicate_links(nodes: DataFrame, settings: SimHashSettings) -> DataFrame:
    """Return links that connect all near-duplicate pairs, directly or transitively.

    ``nodes`` must be materialized, with a ``node`` and a distinct ``fingerprint`` per row. Each
    node has at most one link per cell, to the smallest node reachable within that cell. This avoids
    hot keys when links are partitioned by their larger endpoint, regardless of group size.
    """
    pending = nodes.selectExpr("node", "fingerprint", "0L AS cell")
    finalized = []
    for level in range(settings.grid_levels):
        cell_assignments = _assign_grid_cells(
            pending, settings.segments(level), settings.max_distance
        )
        num_parts = F.expr(f"ceil(count(*) / {settings.cell_rows}) AS parts")
        oversized_cells, num_oversized = materialize_with_metrics(
            cell_assignments.groupBy("cell").agg(num_parts).where("parts > 1"),
            "count(*)",
        )
        if not num_oversized:
            finalized.append(cell_assignments)
            break
        flagged = cell_assignments.join(
            broadcast_if_small(oversized_cells, num_oversized), "cell", "left"
        )
        finalized.append(flagged.where("parts IS NULL").drop("parts"))
        pending = materialize(flagged.where("parts IS NOT NULL"))
    else:
        finalized.append(_split_cells_into_tiles(pending))

    find_links = partial(
        links_in_cells,
        segments=settings.segments(0),
        max_distance=settings.max_distance,
    )
    cells = stack(finalized).repartition("cell")
    return map_sorted_groups(
        cells, ["cell", "node"], find_links, LINKS_SCHEMA, _BATCH_ROWS
    )


def _assign_grid_cells(
    nodes: DataFrame, segments: list[int], max_distance: int
) -> DataFrame:
    """Replicate each row once per shifted grid and assign it to a subcell of its current cell."""
    coordinates, offset = [], 0
    for mask in segments:
        bit_count_sql = (
            f"bit_count(fingerprint & {int.from_bytes(mask.to_bytes(8), signed=True)}L)"
        )
        coordinates.append(
            f"({bit_count_sql} + {offset} + grid) div {max_distance + 1}"
        )
        offset += mask.bit_count()
    return nodes.withColumn(
        "grid", F.expr(f"explode(sequence(0, {max_distance}))")
    ).selectExpr(
        "node", "fingerprint", f"xxhash64(cell, grid, {', '.join(coordinates)}) AS cell"
    )


def _split_cells_into_tiles(nodes: DataFrame) -> DataFrame:
    """Hash each cell's rows into ``parts`` buckets and create a cell for each pair of buckets."""
    replicated = nodes.selectExpr(
        "*",
        "pmod(xxhash64(node), parts) AS own",
        "explode(sequence(0, parts - 1)) AS other",
    )
    return replicated.where("own != other").selectExpr(
        "node",
        "fingerprint",
        "xxhash64(cell, least(own, other), greatest(own, other)) AS cell",
    )
