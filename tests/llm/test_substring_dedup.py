"""Test substring deduplication against a brute-force set of all windows in earlier documents."""

from __future__ import annotations

import random
import re
from hashlib import sha256
from itertools import compress

import pytest

from connrate.llm.jobs import removed_repeats
from connrate.llm.substring_dedup import remove_duplicate_substrings
from tests.llm.support import documents, make_text
from tests.support import get_test_data_dir, collect_tuples


def reference_substring_dedup(texts, window):
    """Yield each document's ID, size in bytes, removed spans and retained bytes."""
    seen = set()
    for doc_id in sorted(texts):
        data = (texts[doc_id] or "").encode()
        windows = [data[i : i + window] for i in range(len(data) - window + 1)]
        keep_mask = bytearray(b"\1" * len(data))
        for i, window_bytes in enumerate(windows):
            if window_bytes in seen:
                keep_mask[i : i + window] = bytes(window)
        seen.update(windows)
        spans = [match.span() for match in re.finditer(b"\0+", keep_mask)]
        yield doc_id, len(data), spans, bytes(compress(data, keep_mask))


def assert_matches_reference(spark, texts, window, extra_rows=()):
    result = remove_duplicate_substrings(
        documents(spark, [*texts.items(), *extra_rows]), window
    ).collect()
    actual = [
        (n, size, list(map(tuple, spans)), bytes(retained))
        for n, size, spans, retained in result
    ]
    assert sorted(actual) == list(reference_substring_dedup(texts, window))


def test_handles_edge_case_rows_and_minimum_length_matches(spark):
    passage = "".join(random.Random(0).choices("abcdefgh", k=50))
    texts = {5: f"<{passage}>", -3: f"({passage})", 6: f"[{passage[:49]}]"}
    texts |= {7: None, 8: "", 9: "tiny", 10: "tiny"}
    texts |= {
        11: make_text(1) * 3,
        12: make_text(1) * 3,
        13: "é" * 500,
        14: "è" + "é" * 30 + "ê",
    }
    texts |= {
        15: passage[:25],
        16: passage[25:],
        17: passage,
        18: make_text(2, 40_000) + make_text(1),
    }
    texts |= {1 << 60: make_text(2, 40_000)[1000:]}
    assert_matches_reference(
        spark, texts, 50, [(11, texts[11]), (9, "a"), (None, make_text(2))]
    )


@pytest.mark.parametrize(("letters", "window"), [("ab", 14), ("abcdef", 5)])
def test_handles_overlapping_matches_in_random_texts(spark, letters, window):
    rng = random.Random(window)
    texts = {
        n * 37 % 401: "".join(rng.choices(letters, k=rng.randrange(90)))
        for n in range(400)
    }
    assert_matches_reference(spark, texts, window)


def test_handles_substring_shared_by_most_documents(spark):
    texts = {
        n: f"{make_text(n, 8)} {make_text(-1, 12 + n % 3)} {make_text(n + 5000, 8)}"
        for n in range(900)
    }
    texts |= {n: texts[n] + " so on" * (10 + n % 30) for n in range(0, 900, 2)}
    assert_matches_reference(spark, texts, 50)


def test_handles_empty_input(spark):
    assert_matches_reference(spark, {}, 50)


def test_job_matches_brute_force(spark):
    data_dir = get_test_data_dir("sf0.001")
    texts = dict(
        collect_tuples(
            spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
        )
    )
    expected = [
        (doc_id, size, size - len(retained), len(spans), sha256(retained).hexdigest())
        for doc_id, size, spans, retained in reference_substring_dedup(texts, 50)
    ]
    assert sorted(collect_tuples(removed_repeats(spark, data_dir))) == expected
