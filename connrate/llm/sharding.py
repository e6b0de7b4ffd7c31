"""Partition records into evenly sized shards using a fixed ring of virtual slots.

A record's slot is derived from a hash and never changes. Only the small slot-to-shard map is
planned, versioned and updated, so rebalancing moves whole slots, and as few as possible.

The functions take ``records`` with a ``doc_id``, a ``size`` in bytes (null counts as 0) and a
``group_key`` of any type. Records with equal keys, including null, share a slot and therefore a
shard. The exception is a group too large for one shard, which is salted by ``doc_id``.
"""

from __future__ import annotations

import heapq
import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from connrate.sources.tables import read_table_or_empty

_MAP_SCHEMA = (
    "shard_count int, shards array<int>, spread_groups array<bigint>, version int"
)

# Approximate number of buckets across all shards. Each bucket's rows are numbered independently.
_NUM_BUCKETS = 16_384


@dataclass(frozen=True)
class SlotMap:
    """A versioned slot-to-shard mapping, with the hashes of the groups that are salted."""

    version: int
    shard_count: int
    shards: tuple[int, ...]
    spread_groups: tuple[int, ...] = ()

    def slot(self) -> Column:
        """Return an expression for a record's virtual slot."""
        group_hash = F.xxhash64("group_key")
        is_salted = F.array_contains(
            _array_literal(self.spread_groups, "bigint"), group_hash
        )
        slot_hash = F.when(is_salted, F.xxhash64("group_key", "doc_id")).otherwise(
            group_hash
        )
        return F.pmod(slot_hash, len(self.shards)).cast("int")

    def shard(self) -> Column:
        """Return an expression for a record's shard."""
        return _array_literal(self.shards, "int")[self.slot()]


class SlotMapStore:
    """A Parquet table of all versions of a slot map. Stored versions are immutable."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark, self._folder = spark, path

    def add(self, slot_map: SlotMap) -> None:
        """Write a new version, raising an error if it already exists."""
        self._spark.range(1, numPartitions=1).select(
            F.lit(slot_map.shard_count).alias("shard_count"),
            _array_literal(slot_map.shards, "int").alias("shards"),
            _array_literal(slot_map.spread_groups, "bigint").alias("spread_groups"),
        ).write.parquet(f"{self._folder}/version={slot_map.version}")

    def get(self, version: int | None = None) -> SlotMap | None:
        """Return the given version (the latest by default), or None if it does not exist."""
        versions = read_table_or_empty(self._spark, self._folder, _MAP_SCHEMA)
        candidates = (
            versions if version is None else versions.where(F.col("version") == version)
        )
        row = candidates.orderBy(F.desc("version")).first()
        if row is None:
            return None
        return SlotMap(
            row.version, row.shard_count, tuple(row.shards), tuple(row.spread_groups)
        )


def plan_shards(
    records: DataFrame, shard_count: int, slot_count: int = 4096
) -> SlotMap:
    """Build an initial slot map that gives each shard about the same number of bytes."""
    return rebalance(SlotMap(0, 0, (-1,) * slot_count), records, shard_count)


def rebalance(slot_map: SlotMap, records: DataFrame, shard_count: int) -> SlotMap:
    """Return the next slot map version, balanced for the current records and ``shard_count``.

    Records move only out of shards that are removed or exceed the target size. Ties go to the
    lower slot and shard. If there are no records, slots are assigned round-robin.
    """
    if not 1 <= shard_count <= len(slot_map.shards):
        raise ValueError(
            "there must be at least one shard, and no more shards than slots"
        )
    sum_bytes = F.expr("coalesce(sum(size), 0) AS bytes")
    target_bytes = records.agg(sum_bytes).first().bytes / shard_count
    group_sizes = records.groupBy(F.xxhash64("group_key").alias("group")).agg(sum_bytes)
    # Safe to collect: fewer than shard_count groups can exceed the target shard size.
    oversized = {
        row.group for row in group_sizes.where(F.col("bytes") > target_bytes).collect()
    }
    new_map = replace(
        slot_map,
        version=slot_map.version + 1,
        shard_count=shard_count,
        spread_groups=tuple(sorted(oversized.union(slot_map.spread_groups))),
    )
    slot_bytes = dict(records.groupBy(new_map.slot()).agg(sum_bytes).collect())
    return replace(
        new_map, shards=_rebalance_slots(slot_map.shards, slot_bytes, shard_count)
    )


def with_placement(records: DataFrame, slot_map: SlotMap) -> DataFrame:
    """Add ``placement``: the ``virtual_slot``, ``shard`` and zero-based ``position`` in the shard.

    Positions are contiguous, in a pseudo-random order determined by the ids and keys; duplicate
    rows get adjacent positions. Each shard is numbered in many buckets, so no task sorts a whole
    shard, even if many records have a null id. ``records`` is read twice.
    """
    # Hash twice: with a null id, the first hash equals the one that selects the record's slot.
    sort_key = F.xxhash64(F.xxhash64("doc_id", "group_key"))
    bucketed = records.select(
        F.struct("*").alias("record"),
        slot_map.slot().alias("virtual_slot"),
        slot_map.shard().alias("shard"),
        F.pmod(sort_key, max(1, _NUM_BUCKETS // slot_map.shard_count)).alias("lane"),
        sort_key.alias("draw"),
    )
    running_count = F.sum("count").over(Window.partitionBy("shard").orderBy("lane"))
    bucket_counts = bucketed.groupBy("shard", "lane").count()
    bucket_offsets = bucket_counts.withColumn(
        "lane_start", running_count - F.col("count")
    )
    bucket_row_number = F.row_number().over(
        Window.partitionBy("shard", "lane").orderBy("draw")
    )
    position = (F.col("lane_start") + bucket_row_number - 1).alias("position")
    record = F.col("record").withField(
        "placement", F.struct("virtual_slot", "shard", position)
    )
    joined = bucketed.join(F.broadcast(bucket_offsets), ["shard", "lane"])
    return joined.select(record.alias("record")).select("record.*")


def write_shards(records: DataFrame, slot_map: SlotMap, path: str) -> None:
    """Write the records to a new Parquet table with one partition ``shard=N`` per shard."""
    sharded = records.withColumns(
        {"virtual_slot": slot_map.slot(), "shard": slot_map.shard()}
    )
    sharded.hint("rebalance", "shard").write.partitionBy("shard").parquet(path)


def _rebalance_slots(
    shards: Sequence[int], slot_bytes: Mapping[int, int], shard_count: int
) -> tuple[int, ...]:
    """Keep each shard's largest slots up to its target; move the rest to the least loaded shard."""
    target_bytes = sum(slot_bytes.values()) / shard_count
    assignments = [slot % shard_count for slot in range(len(shards))]
    loads = [0] * shard_count
    unassigned = []
    for slot in sorted(slot_bytes, key=lambda slot: (-slot_bytes[slot], slot)):
        current_shard = shards[slot]
        if (
            0 <= current_shard < shard_count
            and loads[current_shard] + slot_bytes[slot] <= target_bytes
        ):
            assignments[slot] = current_shard
            loads[current_shard] += slot_bytes[slot]
        else:
            unassigned.append(slot)

    load_heap = sorted(zip(loads, range(shard_count), strict=True))
    for slot in unassigned:
        load, assignments[slot] = load_heap[0]
        heapq.heapreplace(load_heap, (load + slot_bytes[slot], assignments[slot]))
    return tuple(assignments)


def _array_literal(values: Sequence[int], element_type: str) -> Column:
    """Build an array literal from one JSON string, since a JVM call per element takes seconds."""
    return F.from_json(F.lit(json.dumps(values)), f"array<{element_type}>")
