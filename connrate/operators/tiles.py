"""Partition a join into tiles to handle keys that may be skewed on both sides."""

from __future__ import annotations

from dataclasses import replace
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from connrate.functions.draws import row_hash
from connrate.operators.legs import Legs
from connrate.sources.scratch import broadcast_if_small, materialize_with_metrics


class Tiling(NamedTuple):
    """Legs with ``tile`` as the last join key, plus their row and candidate pair counts."""

    legs: Legs
    rows: int
    meetings: int


def tile_legs(legs: Legs, stripe_size: int, weight_expr: str = "1") -> Tiling:
    """Salt both sides of each join key by hashing rows into stripes of about ``stripe_size``.

    Each combination of an arrival stripe and a departure stripe forms one tile, so an arrival and
    a departure with the same key share exactly one tile. Rows must be distinct within each side.
    Each row contributes ``weight_expr`` to the size of its stripe.
    """
    keys = list(legs.keys)
    weights = legs.arrivals.selectExpr(*keys, f"{weight_expr} AS a", "0 AS b").union(
        legs.departures.selectExpr(*keys, "0", weight_expr)
    )
    key_sizes = weights.groupBy(*keys).agg(
        F.expr("sum(a) AS size_a"), F.expr("sum(b) AS size_b")
    )
    stripe_counts = {
        f"stripes_{side}": F.expr(f"ceil(size_{side} / {stripe_size})") for side in "ab"
    }
    layout, key_count, row_count, pair_count = materialize_with_metrics(
        key_sizes.where("size_a > 0 AND size_b > 0").withColumns(stripe_counts),
        "count(*)",
        "sum(1D * size_a * stripes_b + 1D * size_b * stripes_a)",
        "sum(1D * size_a * size_b)",
    )
    layout = broadcast_if_small(layout.select(*keys, *stripe_counts), key_count)

    def assign_tiles(df: DataFrame, side: str, other_side: str) -> DataFrame:
        return (
            df.join(layout, keys)
            .withColumn(
                f"stripe_{side}", F.pmod(row_hash(df.columns), F.col(f"stripes_{side}"))
            )
            .withColumn(
                f"stripe_{other_side}",
                F.expr(f"explode(sequence(0L, stripes_{other_side} - 1))"),
            )
            .selectExpr(*df.columns, "stripe_a * stripes_b + stripe_b AS tile")
        )

    arrivals = assign_tiles(legs.arrivals, "a", "b")
    departures = assign_tiles(legs.departures, "b", "a")
    tiled = replace(
        legs, arrivals=arrivals, departures=departures, keys=(*keys, "tile")
    )
    return Tiling(tiled, int(row_count or 0), int(pair_count or 0))
