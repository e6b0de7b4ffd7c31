"""Test that shards are balanced, contiguously numbered and rebalance with little data movement."""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.errors import AnalysisException

from connrate.llm.jobs import shard_assignments
from connrate.llm.sharding import (
    SlotMapStore,
    plan_shards,
    rebalance,
    with_placement,
    write_shards,
)
from connrate.sources.local import create_local_dataframe
from tests.llm.support import assert_extra_columns_preserved, with_conflicting_columns
from tests.support import get_test_data_dir

REGULAR_ROWS = [(n, 50 + n * 7 % 100, f"text {n // 2}") for n in range(4000)]
HOT_KEY_ROWS = [(n, 100, "copied") for n in range(4000, 6000)]
EDGE_CASE_ROWS = [
    (None, 10, "no id"),
    (6000, None, None),
    (7, 99, "twice"),
    (7, 99, "twice"),
]


def make_records(spark, rows):
    return with_conflicting_columns(
        create_local_dataframe(
            spark, rows, "doc_id bigint, size bigint, group_key string"
        )
    )


def assert_balanced_and_contiguous(placements, shard_count, tolerance):
    sizes = Counter()
    positions_by_shard = defaultdict(list)
    for size, shard, position in placements:
        sizes[shard] += size or 0
        positions_by_shard[shard].append(position)
    assert sorted(sizes) == list(range(shard_count))
    assert max(sizes.values()) <= (1 + tolerance) * min(sizes.values())
    assert all(
        sorted(positions) == list(range(len(positions)))
        for positions in positions_by_shard.values()
    )


def test_groups_are_colocated_unless_larger_than_a_shard(spark):
    records_df = make_records(spark, REGULAR_ROWS + HOT_KEY_ROWS + EDGE_CASE_ROWS)
    sharded_df = with_placement(records_df, plan_shards(records_df, 8))
    rows = sharded_df.select(
        "size", "placement.shard", "placement.position", "group_key"
    ).collect()
    assert len(rows) == records_df.count()
    assert_balanced_and_contiguous((row[:3] for row in rows), 8, 0.01)
    shards_per_group = Counter(
        key for key, _ in {(row.group_key, row.shard) for row in rows}
    )
    assert {key for key, count in shards_per_group.items() if count > 1} == {"copied"}
    assert_extra_columns_preserved(sharded_df, "placement")


@pytest.mark.parametrize(
    ("shard_count", "moved_share"), [(8, 0), (9, 1 / 9), (7, 1 / 8)]
)
def test_rebalance_data_movement_is_near_minimal(spark, shard_count, moved_share):
    records_df = make_records(spark, REGULAR_ROWS)
    initial_map = plan_shards(records_df, 8)
    rebalanced_map = rebalance(initial_map, records_df, shard_count)
    rows = records_df.select(
        "size", initial_map.shard(), rebalanced_map.shard()
    ).collect()
    moved_size = sum(
        size for size, old_shard, new_shard in rows if old_shard != new_shard
    )
    assert moved_size / sum(row.size for row in rows) == pytest.approx(
        moved_share, abs=0.01
    )
    sizes = [
        sum(size for size, _, shard in rows if shard == n) for n in range(shard_count)
    ]
    assert rebalanced_map.version == 2 and max(sizes) < 1.02 * min(sizes)


def test_slot_map_planned_on_empty_input_distributes_new_records(spark, tmp_path):
    slot_map = plan_shards(make_records(spark, []), 4)
    assert with_placement(make_records(spark, []), slot_map).collect() == []
    write_shards(make_records(spark, REGULAR_ROWS), slot_map, str(tmp_path / "shards"))
    counts = dict(
        spark.read.parquet(str(tmp_path / "shards")).groupBy("shard").count().collect()
    )
    assert (
        sum(counts.values()) == len(REGULAR_ROWS)
        and min(counts[n] for n in range(4)) > 800
    )


def test_job_stores_new_slot_map_version_per_run_without_python_udfs(spark, tmp_path):
    data_dir = get_test_data_dir("sf0.01")
    shard_assignments(spark, data_dir, output_dir=str(tmp_path), shard_count=15)
    result_df = shard_assignments(spark, data_dir, output_dir=str(tmp_path))
    assert not any(
        operator in result_df._jdf.queryExecution().toString()
        for operator in ("Python", "Arrow")
    )
    rows = result_df.collect()
    assert_balanced_and_contiguous(
        ((row.size, row.shard, row.slot) for row in rows), 16, 0.02
    )
    texts = (
        spark.read.parquet(f"{data_dir}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    expected = {
        (n, len(text.encode()) + 1, zlib.crc32(text.encode())) for n, text in texts
    }
    assert {(row.doc_id, row.size, row.text_crc32) for row in rows} == expected

    store = SlotMapStore(spark, f"{tmp_path}/slot_maps")
    assert (store.get(1).shard_count, store.get().shard_count, store.get(3)) == (
        15,
        16,
        None,
    )
    with pytest.raises(AnalysisException):
        store.add(store.get())
