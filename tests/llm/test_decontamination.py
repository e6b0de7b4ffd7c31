"""Test that decontamination detects exact and edited benchmark items without false positives."""

from __future__ import annotations

import re

import pytest

from connrate.llm.decontamination import LeakSettings, drop_leaks, with_leaks
from connrate.llm.jobs import benchmark_leaks
from connrate.sources.local import create_local_dataframe
from tests.llm.support import assert_extra_columns_preserved, documents, make_text
from tests.support import get_test_data_dir, collect_tuples

BENCHMARK_ITEMS = [
    (1, make_text(1, 20)),
    (2, make_text(2, 40)),
    (3, make_text(3, 400)),
    (4, "the"),
    (5, None),
    (6, ""),
]
BENCHMARK_ITEMS += [BENCHMARK_ITEMS[0], (7, make_text(2, 40)), (None, make_text(8, 6))]


def replace_words(text, *positions):
    return " ".join(
        "other" if i in positions else word for i, word in enumerate(text.split())
    )


# Document texts with their expected (item ID, edit count) matches.
CASES = [
    (make_text(1, 20), [(1, 0)]),
    (make_text(1, 20), [(1, 0)]),
    (
        f"{make_text(10)} {make_text(1, 20).upper().replace(' ', ',\n')} {make_text(11)}",
        [(1, 0)],
    ),
    (
        f"{make_text(12)} {replace_words(make_text(2, 40), 9, 30)} {make_text(1, 20)}",
        [(1, 0), (2, 2), (7, 2)],
    ),
    (
        f"{make_text(13)} {replace_words(make_text(3, 400), *range(5, 400, 20))}",
        [(3, 20)],
    ),
    (f"{make_text(14, 100_000)} {make_text(8, 6)}", [(None, 0)]),
    (replace_words(make_text(1, 20), 14, 15, 16, 17), []),
    (" ".join(make_text(2, 40).split()[:20]), []),
    (" ".join(make_text(2, 40).split()[20:]), []),
    (make_text(15), []),
    ("", []),
    (None, []),
]


def benchmark(spark, items):
    return create_local_dataframe(spark, items, "item_id bigint, text string")


@pytest.fixture(scope="module")
def docs(spark):
    return documents(spark, [(doc_id, text) for doc_id, (text, _) in enumerate(CASES)])


@pytest.mark.parametrize("index_bytes", [1 << 20, 400])
def test_single_and_multi_pass_detect_same_leaks(spark, docs, index_bytes):
    result_df = with_leaks(
        docs, benchmark(spark, BENCHMARK_ITEMS), LeakSettings(index_bytes=index_bytes)
    )
    rows = sorted(result_df.select("doc_id", "leaks").collect())
    assert [list(map(tuple, row.leaks)) for row in rows] == [
        leaks for _, leaks in CASES
    ]
    assert_extra_columns_preserved(result_df, "leaks")


def test_keeps_only_clean_rows_when_ids_are_null(spark, docs):
    null_id_df = documents(spark, [(None, text) for text, _ in CASES])
    clean_df = drop_leaks(null_id_df, benchmark(spark, BENCHMARK_ITEMS))
    assert clean_df.columns == docs.columns
    assert [row.text for row in clean_df.collect()] == [
        text for text, leaks in CASES if not leaks
    ]


def test_handles_empty_tables(spark, docs):
    assert drop_leaks(docs, benchmark(spark, [])).count() == len(CASES)
    assert (
        with_leaks(
            documents(spark, []), benchmark(spark, BENCHMARK_ITEMS[3:6])
        ).collect()
        == []
    )


def test_job_exact_matches_agree_with_substring_search(spark):
    def read_normalized(table, id_column):
        rows = collect_tuples(
            spark.read.parquet(f"{data_dir}/{table}.parquet").select(id_column, "text")
        )
        return [
            (row_id, f" {' '.join(re.findall(r'\w+', text.lower()))} ")
            for row_id, text in rows
        ]

    data_dir = get_test_data_dir("sf0.01")
    texts = read_normalized("documents", "doc_id")
    items = read_normalized("benchmark", "item_id")
    exact_matches = {
        (doc_id, item_id)
        for doc_id, text in texts
        for item_id, item_text in items
        if item_text in text
    }
    rows = benchmark_leaks(spark, data_dir).collect()
    assert {
        (r.doc_id, item_id) for r in rows for item_id, edits in r.leaks if not edits
    } == exact_matches
    assert exact_matches and sum(row.contaminated for row in rows) < 1.3 * len(
        exact_matches
    )
