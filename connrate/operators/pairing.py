"""The connection join, which matches each arrival to the departures in its layover window.

Unskewed hub-days are joined on the hub-day key alone. Skewed ones are binned into time slots to
limit comparisons to legs close in time, and each slot is split into tiles of bounded size. No hot
hub, date, minute or duplicate group then lands on a single task. Both kinds share one join.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import replace
from datetime import date, timedelta
from itertools import product
from math import ceil
from typing import Literal, NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from connrate.functions.clock import MINUTES_PER_DAY, flight_month
from connrate.functions.draws import row_hash
from connrate.functions.features import LABEL, layover_minutes, made_connection
from connrate.limits import CROWDED_LEGS, TASK_ROWS, TILE_LEGS
from connrate.operators.copies import collapse_duplicates, expand_runs, split_into_runs
from connrate.operators.legs import HUB_DAY_KEYS, Legs
from connrate.operators.tiles import Tiling, tile_legs
from connrate.rules import ConnectionRules

# Columns that uniquely identify a pair, even among duplicates. Used as sampling keys.
PAIR_ID_COLUMNS = ("identity_a", "identity_b")

# Lets a join reuse a partitioning on a subset of its keys, which clustered pairs rely on.
CO_PARTITION_CONF = {"spark.sql.requireAllClusterKeysForCoPartition": "false"}

type Cluster = Literal["flight_date", "flight_month"]

# A hub-day is tiled when its leg count exceeds this multiple of the skew threshold.
_TILING_SKEW_FACTOR = 3

_SLOT_MINUTES = 60
_NO_TILE = -1
_PARTITIONING_COLUMNS = ("slot", "first_slot", "tile", "lane", "flight_month")

# Number of leg comparisons that cost as much as shuffling one row.
_COMPARISONS_PER_ROW = 50


class Interval(NamedTuple):
    """An inclusive range of minutes, with bounds given as SQL expressions."""

    first: str
    last: str


def pair_legs(
    legs: Legs, *, identified: bool = False, clustered_by: Cluster | None = None
) -> DataFrame:
    """Return one row per connection with the columns of both legs, ``layover`` and the label.

    ``identified`` adds ``PAIR_ID_COLUMNS``, which depend only on the legs, not on their physical
    layout. With ``clustered_by``, each date or month is produced in order by a few tasks, so under
    ``CO_PARTITION_CONF`` a table partitioned that way is written without shuffling the pairs.
    """
    unskewed, skewed = _split_by_skew(legs)
    if skewed is None and not identified:
        return _join_partitioned_legs(_co_partition_legs(unskewed, None, clustered_by))

    tiling = None
    if skewed is not None:
        run_length = ceil(TILE_LEGS.of(legs.spark) / 10)
        runs = skewed.on_both(lambda df: split_into_runs(df, run_length))
        tiling = _tile_by_time_slot(
            runs, _get_layover_intervals(legs.rules), weight="copies"
        )
    unit_runs = unskewed.on_both(
        lambda df: df.selectExpr("*", "1L AS copies", "1L AS first_copy")
    )
    partitioned = _co_partition_legs(unit_runs, tiling, clustered_by)
    if identified:
        return _join_partitioned_legs(partitioned.on_both(_with_leg_id))
    return _join_partitioned_legs(
        partitioned.on_both(lambda df: expand_runs(df).drop("copy"))
    )


def build_weighted_pairs(
    legs: Legs, intervals: tuple[Interval, Interval] | None = None
) -> DataFrame:
    """Return connections like ``pair_legs``, with each row representing ``pairs`` duplicates."""
    unskewed, skewed = _split_by_skew(legs)
    if skewed is None:
        return join_unskewed(unskewed).selectExpr("*", "1L AS pairs")
    tiling = _tile_by_time_slot(skewed, intervals or _get_layover_intervals(legs.rules))
    unit_weight_legs = unskewed.on_both(lambda df: df.selectExpr("*", "1L AS copies"))
    joined = _join_partitioned_legs(
        _co_partition_legs(unit_weight_legs, tiling)
    ).selectExpr("*", "copies_a * copies_b AS pairs")
    return joined.drop("copies_a", "copies_b")


def find_missed_pairs(legs: Legs) -> DataFrame:
    """Return the missed connections from ``build_weighted_pairs``.

    In skewed hub-days, only legs whose delays bring them close together are compared.
    """
    return build_weighted_pairs(legs, _get_miss_intervals(legs.rules)).where(
        f"{LABEL} = 0"
    )


def join_unskewed(legs: Legs) -> DataFrame:
    """Join the legs of hub-days that are known to be unskewed."""
    return _join_partitioned_legs(legs.colocated())


def expand_overnight_arrivals(legs: Legs) -> Legs:
    """Replicate each arrival to the later flight dates that its layover window overlaps.

    ``flight_date`` becomes the departure's date, and ``days_later`` holds the offset in days.
    """
    max_offset_expr = (
        f"int((arr_minute + {legs.rules.max_layover}) div {MINUTES_PER_DAY})"
    )
    shifted_cols = {
        "flight_date": F.expr("date_add(flight_date, days_later)"),
        "arr_minute": F.expr(f"arr_minute - days_later * {MINUTES_PER_DAY}"),
        "arr_actual": F.expr(f"arr_actual - days_later * {MINUTES_PER_DAY}"),
    }
    arrivals = (
        legs.arrivals.withColumn(
            "days_later", F.expr(f"explode(sequence(0, {max_offset_expr}))")
        )
        .withColumns(shifted_cols)
        .where(f"arr_minute + {legs.rules.min_layover} <= {MINUTES_PER_DAY}")
    )
    day_offsets = [
        timedelta(days) for days in range(3 + legs.rules.max_layover // MINUTES_PER_DAY)
    ]
    skewed_sizes = None if legs.crowded is None else Counter()
    for ((day, hub), size), offset in product(
        (legs.crowded or {}).items(), day_offsets
    ):
        shifted_key = min(day, date.max - offset) + offset, hub
        skewed_sizes[shifted_key] = max(skewed_sizes[shifted_key], size)
    return replace(legs, arrivals=arrivals, crowded=skewed_sizes)


def _split_by_skew(legs: Legs) -> tuple[Legs, Legs | None]:
    """Split off heavily skewed hub-days. Pairs are enumerated anyway, so only these merit tiling."""
    unskewed, skewed = legs.split(
        above=_TILING_SKEW_FACTOR * CROWDED_LEGS.of(legs.spark)
    )
    return unskewed, skewed and skewed.stored()


def _co_partition_legs(
    unskewed: Legs, tiling: Tiling | None, clustered_by: Cluster | None = None
) -> Legs:
    """Union the unskewed legs with any tiled legs and co-partition both sides for the join."""
    legs, tile_rows = unskewed, 0
    if tiling is not None:
        placeholder_cols = [
            f"{_NO_TILE}L AS {name}" for name in ("slot", "first_slot", "tile")
        ]
        untiled = unskewed.on_both(lambda df: df.selectExpr("*", *placeholder_cols))
        tiled = tiling.legs
        legs = replace(
            untiled,
            arrivals=untiled.arrivals.unionByName(
                tiled.arrivals, allowMissingColumns=True
            ),
            departures=untiled.departures.unionByName(
                tiled.departures, allowMissingColumns=True
            ),
            keys=tiled.keys,
        )
        tile_rows = tiling.rows + tiling.meetings // _COMPARISONS_PER_ROW
    if clustered_by is None:
        return legs.colocated(tile_rows)
    return _assign_buckets(legs, clustered_by).colocated(
        tile_rows, by=(clustered_by, "lane")
    )


def _assign_buckets(legs: Legs, clustered_by: Cluster) -> Legs:
    """Hash each date or month into the fewest task-sized buckets (``lane``), plus one per tile."""
    num_days = 31 if clustered_by == "flight_month" else 1
    max_flights = sum(sorted(legs.days.values())[-num_days:])
    bucket_expr = f"pmod(xxhash64(flight_date, hub), {max_flights // TASK_ROWS.of(legs.spark) + 1})"
    if "tile" in legs.keys:
        bucket_expr = (
            f"if(tile = {_NO_TILE}, {bucket_expr}, xxhash64(flight_date, hub, tile))"
        )
    extra_cols = [
        F.expr(f"{bucket_expr} AS lane"),
        *([flight_month()] if num_days > 1 else []),
    ]
    join_keys = tuple(dict.fromkeys((clustered_by, "lane", *legs.keys)))
    return replace(legs.on_both(lambda df: df.select("*", *extra_cols)), keys=join_keys)


def _join_partitioned_legs(legs: Legs) -> DataFrame:
    """Join co-partitioned legs, suffixing shared non-key columns with ``_a`` and ``_b``."""
    rules, join_keys = legs.rules, list(legs.keys)
    shared_cols = set(legs.arrivals.columns) & set(legs.departures.columns) - set(
        join_keys
    )
    arrivals = legs.arrivals.withColumnsRenamed(
        {name: f"{name}_a" for name in shared_cols}
    )
    departures = legs.departures.withColumnsRenamed(
        {name: f"{name}_b" for name in shared_cols}
    )
    condition = f"layover >= {rules.min_layover} AND layover <= {rules.max_layover}"
    if "slot" in join_keys:
        # Two legs may share several slots. Keep only the first to avoid duplicate pairs.
        condition += " AND slot = greatest(first_slot_a, first_slot_b)"
    return (
        arrivals.join(departures, join_keys)
        .withColumns(
            {"layover": layover_minutes(), LABEL: made_connection(rules.transfer)}
        )
        .where(condition)
        .drop("slot", "tile", "lane", "first_slot_a", "first_slot_b")
    )


def _with_leg_id(runs: DataFrame) -> DataFrame:
    """Add a 64-bit ``identity`` to each leg, hashed from its columns and duplicate index."""
    numbered = expand_runs(collapse_duplicates(runs))
    leg_id = row_hash(sorted(set(numbered.columns) - set(_PARTITIONING_COLUMNS)))
    return numbered.withColumn("identity", leg_id).drop("copy")


def _tile_by_time_slot(
    legs: Legs, intervals: tuple[Interval, Interval], weight: str = "1"
) -> Tiling:
    """Explode each leg into the time slots that its interval overlaps, then tile each slot."""

    def explode_slots(df: DataFrame, interval: Interval) -> DataFrame:
        first_slot, last_slot = (
            f"floor(({minute}) / {_SLOT_MINUTES})" for minute in interval
        )
        slot_expr = f"explode(sequence({first_slot}, {last_slot})) AS slot"
        return df.selectExpr("*", f"{first_slot} AS first_slot", slot_expr)

    arrivals, departures = map(
        explode_slots, (legs.arrivals, legs.departures), intervals
    )
    slotted = replace(
        legs, arrivals=arrivals, departures=departures, keys=(*HUB_DAY_KEYS, "slot")
    )
    return tile_legs(slotted, TILE_LEGS.of(legs.spark), weight)


def _get_layover_intervals(rules: ConnectionRules) -> tuple[Interval, Interval]:
    """Return intervals for an arrival's layover window and a departure's scheduled minute."""
    window = Interval(
        f"arr_minute + {rules.min_layover}", f"arr_minute + {rules.max_layover}"
    )
    return window, Interval("dep_minute", "dep_minute")


def _get_miss_intervals(rules: ConnectionRules) -> tuple[Interval, Interval]:
    """Return intervals that overlap for every missed connection, with few false positives.

    An arrival's runs from the start of its layover window until passengers reach the next gate.
    A departure's extends back by how early it left. A null delay misses the whole window.
    """
    (window_start, window_end), _ = _get_layover_intervals(rules)
    gate_time = f"least(arr_actual + {rules.transfer}, {window_end})"
    departure_time = f"greatest(dep_actual, dep_minute - {rules.window_minutes})"
    return (
        Interval(window_start, f"greatest({window_start}, {gate_time})"),
        Interval(f"least({departure_time}, dep_minute)", "dep_minute"),
    )
