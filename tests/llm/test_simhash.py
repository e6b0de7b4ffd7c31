"""Test near-duplicate grouping against brute-force pairwise fingerprint comparison."""

from __future__ import annotations

import random

import pytest
from xxhash import xxh64_intdigest

from connrate.llm.components import find_connected_components
from connrate.llm.jobs import simhash_components
from connrate.llm.simhash import (
    SimHashSettings,
    drop_near_duplicates,
    find_near_duplicate_groups,
    find_near_duplicate_links,
)
from connrate.session import configured
from connrate.sources.local import create_local_dataframe
from tests.llm.support import assert_extra_columns_preserved, documents, make_text
from tests.support import LOW_LIMITS_CONF, get_test_data_dir, collect_tuples


def fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3)) if words
    ]
    hashes = [xxh64_intdigest(shingle, 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components |= dict.fromkeys(merged := components[a] | components[b], merged)
    return {node: min(component) for node, component in components.items()}


def reference_simhash_components(fingerprints):
    edges = [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 4
    ]
    return reference_connected_components(fingerprints, edges)


def test_job_matches_brute_force(spark):
    data_dir = get_test_data_dir("sf0.001")
    texts = collect_tuples(
        spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    )
    fingerprints = {doc_id: fingerprint(text) for doc_id, text in texts}
    expected = [
        (n, f"{fingerprints[n]:016x}", root)
        for n, root in reference_simhash_components(fingerprints).items()
    ]
    assert sorted(collect_tuples(simhash_components(spark, data_dir))) == sorted(
        expected
    )


@pytest.mark.parametrize(
    "layout",
    [
        {},
        {"cell_rows": 12, "grid_levels": 2},
        {"segment_bits": 8, "cell_rows": 40, "grid_levels": 1},
    ],
)
def test_components_match_brute_force_across_grid_layouts(spark, layout):
    rng, values = random.Random(1), set()
    for size in [2] * 300 + [150]:
        centre = rng.getrandbits(64)
        bit_flips = (
            rng.sample(range(64), rng.choice([3, 4, 4, 5])) for _ in range(size - 1)
        )
        values |= {
            centre,
            *(centre ^ sum(1 << bit for bit in bits) for bits in bit_flips),
        }
    fingerprints = dict(enumerate(values))
    signed_rows = [
        (node, value - (value >> 63 << 64)) for node, value in fingerprints.items()
    ]
    nodes_df = create_local_dataframe(
        spark, signed_rows, "node bigint, fingerprint bigint"
    )
    edges = collect_tuples(
        find_near_duplicate_links(nodes_df, SimHashSettings(**layout))
    )
    assert reference_connected_components(
        fingerprints, edges
    ) == reference_simhash_components(fingerprints)


def test_connected_components_handles_chain_and_star_graphs_across_tasks(spark):
    shuffled = random.Random(0).sample(range(400), 400)
    edges = [
        *zip(shuffled, shuffled[1:], strict=False),
        *((n, n + 1) for n in range(500, 560)),
    ]
    edges += [(2000, leaf) for leaf in range(1000, 1400)]
    with configured(spark, LOW_LIMITS_CONF):
        actual = collect_tuples(
            find_connected_components(
                create_local_dataframe(spark, edges, "node long, parent long")
            )
        )
    expected = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert sorted(actual) == sorted(
        (node, root) for node, root in expected.items() if node != root
    )


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    long_text = make_text(1, 50_000)
    rows = [
        (9, long_text),
        (4, long_text + " x"),
        (3, None),
        (5, ""),
        (6, " \n"),
        (7, "Two É"),
        (8, "two É"),
    ]
    rows += [
        (10, "two é"),
        (11, make_text(2)),
        (11, make_text(2)),
        (None, make_text(2)),
    ]
    rows += [(n, make_text(3)) for n in range(100, 500)]
    deduplicated_df = drop_near_duplicates(documents(spark, rows))
    assert sorted(row.doc_id or 0 for row in deduplicated_df.collect()) == [
        0,
        3,
        4,
        7,
        10,
        11,
        100,
    ]
    assert_extra_columns_preserved(deduplicated_df)


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicate_groups(documents(spark, [])).collect() == []


def test_large_group_edges_are_not_skewed_to_one_node(spark):
    # Every fingerprint has two bits set, so all pairs are near-duplicates. The largest ID is first.
    fingerprints = [1 << high | 1 << low for high in range(30) for low in range(high)]
    rows = [(-i, bits) for i, bits in enumerate(fingerprints)]
    nodes_df = spark.createDataFrame(rows, "node bigint, fingerprint bigint")
    settings = SimHashSettings()
    max_endpoints = [
        max(edge) for edge in find_near_duplicate_links(nodes_df, settings).collect()
    ]
    assert len(set(max_endpoints)) == len(fingerprints) - 1
    assert max(map(max_endpoints.count, max_endpoints)) <= settings.max_distance + 1
