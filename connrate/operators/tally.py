"""Count connections and their outcomes at a cost that scales with flights rather than pairs.

Connections grow quadratically with a hub's daily flights, so reports must not enumerate them. In
an unskewed hub-day each flight has a bounded number of matches, and a join is the cheapest way to
count them. Skewed hub-days avoid the join: identical legs are pre-aggregated into cells before the
shuffle, and each arrival looks up its counts in a prefix-sum table. Both strategies are exact.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import astuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from connrate.functions.arithmetic import sum_columns
from connrate.functions.features import LABEL, made_connection
from connrate.kernels.range_counts import count_tile_connections
from connrate.kernels.window_counts import count_by_hub
from connrate.limits import TALLY_CELLS
from connrate.operators.legs import Legs
from connrate.operators.pairing import join_unskewed
from connrate.operators.tiles import tile_legs
from connrate.session import estimate_num_partitions

_LEG_MEASURES = ("arr_minute", "arr_actual", "dep_minute", "dep_actual", "copies")


def made_with(transfer: int) -> str:
    """Return the column name for the count of connections made with the given transfer time."""
    return f"made_with_{transfer}"


def count_connections(
    legs: Legs,
    *group_cols: str | Column,
    band: int | None = None,
    transfers: Sequence[int] = (),
    layovers: bool = False,
) -> DataFrame:
    """Aggregate the output of ``compute_partial_counts`` for each group that has a connection."""
    partial_counts = compute_partial_counts(
        legs, band=band, transfers=transfers, layovers=layovers
    )
    agg_exprs = sum_columns("pairs", "made", *map(made_with, transfers))
    if layovers:
        agg_exprs += [
            *sum_columns("layover_total"),
            F.expr("min(shortest_made) AS shortest_made"),
        ]
    return partial_counts.groupBy(*group_cols).agg(*agg_exprs)


def compute_partial_counts(
    legs: Legs,
    *,
    band: int | None = None,
    transfers: Sequence[int] = (),
    layovers: bool = False,
) -> DataFrame:
    """Compute partial connection counts for the caller to group and aggregate.

    Each row represents at least one connection and has both legs' keys and passthrough columns:

    * ``pairs`` counts all connections, ``made`` the successful ones, and ``made_with(t)`` those
      that succeed with each alternative transfer time in ``transfers``;
    * with ``band``, ``layover_band`` is the layover rounded down to a multiple of ``band``;
    * with ``layovers``, ``layover_total`` is the sum of the layovers, and ``shortest_made`` is the
      minimum layover among made connections, or null if there are none.

    Cost scales with the cardinality of the departures' passthrough columns. If it is much higher
    than that of the arrivals, pass ``legs.mirrored()``.
    """
    transfer_times = {
        "made": legs.rules.transfer,
        **{made_with(t): t for t in transfers},
    }
    unskewed_legs, skewed_cells = legs.split()
    counts = _count_by_join(unskewed_legs, transfer_times, layovers)
    if skewed_cells is not None:
        start = legs.rules.min_layover
        end = legs.rules.max_layover + 1
        inner_edges = range(start - start % band + band, end, band) if band else ()
        skewed_counts = _count_in_tiles(
            skewed_cells, [start, *inner_edges, end], transfer_times, layovers
        )
        counts = counts.unionByName(skewed_counts)
    if band:
        counts = counts.withColumn(
            "layover_band", F.expr(f"band_start - band_start % {band}")
        )
    return counts.drop("band_start")


def count_connections_by_hub(legs: Legs) -> DataFrame:
    """Count ``pairs`` and ``made`` for each hub that has a connection, without joining legs.

    Unskewed hub-days and the tiles of skewed ones are hash-partitioned into task-sized batches.
    Each batch sorts its departures, then counts those in each arrival's window in logarithmic time.
    """

    def union_sides(subset: Legs) -> DataFrame:
        return subset.arrivals.unionByName(subset.departures, allowMissingColumns=True)

    unskewed_legs, skewed_cells = legs.split()
    legs_df = union_sides(unskewed_legs).selectExpr("*", "1L AS copies", "0L AS tile")
    row_count = 2 * legs.flight_count
    if skewed_cells is not None:
        tiling = tile_legs(skewed_cells.stored(), TALLY_CELLS.of(legs.spark))
        legs_df = legs_df.unionByName(union_sides(tiling.legs))
        row_count = row_count + tiling.rows
    keys = [*legs.keys, "tile"]
    rule_values = astuple(legs.rules)

    def count_batch(batch: pa.Table) -> pa.Table:
        return count_by_hub(batch, keys, *rule_values)

    num_batches = estimate_num_partitions(legs.spark, row_count)
    return (
        legs_df.withColumn("batch", F.pmod(F.hash(*keys), num_batches))
        .repartitionById(num_batches, "batch")
        .groupBy("batch")
        .applyInArrow(count_batch, "hub string, pairs bigint, made bigint")
        .where("pairs > 0")
        .groupBy("hub")
        .agg(*sum_columns("pairs", "made"))
    )


def _count_by_join(
    unskewed_legs: Legs, transfer_times: Mapping[str, int], layovers: bool
) -> DataFrame:
    exprs = {"band_start": F.col("layover"), "pairs": F.expr("1L")}
    exprs |= {
        name: made_connection(t).cast("bigint") for name, t in transfer_times.items()
    }
    if layovers:
        exprs["layover_total"] = F.expr("bigint(layover)")
        exprs["shortest_made"] = F.expr(f"if({LABEL} = 1, layover, NULL)")
    return (
        join_unskewed(unskewed_legs)
        .withColumns(exprs)
        .drop(*_LEG_MEASURES, "layover", LABEL)
    )


def _count_in_tiles(
    cells: Legs,
    band_edges: list[int],
    transfer_times: Mapping[str, int],
    layovers: bool,
) -> DataFrame:
    inbound_cols = [
        name for name in cells.arrivals.columns if name not in _LEG_MEASURES
    ]
    outbound_cols = [
        name
        for name in cells.departures.columns
        if name not in (*_LEG_MEASURES, *inbound_cols)
    ]
    tile_size = TALLY_CELLS.of(cells.spark)
    if cells.crowded and max(cells.crowded.values()) <= tile_size:
        tiled = cells
        row_count = sum(cells.crowded.values())
    else:
        tiled, row_count, _ = tile_legs(cells.stored(), tile_size)
    legs_df = tiled.arrivals.unionByName(tiled.departures, allowMissingColumns=True)

    output_types = {
        name: dtype
        for name, dtype in legs_df.dtypes
        if name in (*inbound_cols, *outbound_cols)
    }
    output_types |= {
        "band_start": "int",
        **dict.fromkeys(("pairs", *transfer_times), "bigint"),
    }
    output_types |= (
        {"layover_total": "bigint", "shortest_made": "int"} if layovers else {}
    )

    def count_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tile = pa.Table.from_batches(batches)
        return map(
            pa.record_batch,
            count_tile_connections(
                tile, inbound_cols, outbound_cols, band_edges, transfer_times, layovers
            ),
        )

    tiles = legs_df.repartition(
        estimate_num_partitions(cells.spark, row_count), *tiled.keys
    ).groupBy(*tiled.keys)
    return tiles.applyInArrow(
        count_tile, ", ".join(f"{name} {dtype}" for name, dtype in output_types.items())
    )
