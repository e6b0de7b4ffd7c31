"""Test the NumPy kernels against pure-Python reference implementations."""

from __future__ import annotations

import os
import random
import re
from collections import Counter
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from connrate.llm.kernels.anchors import extract_fragments
from connrate.llm.kernels.arrays import lengths_to_offsets, stable_argsort
from connrate.llm.kernels.block_max import BlockMaxIndex
from connrate.llm.kernels.digest_array import DigestArray, serialize_digests
from connrate.llm.kernels.edit_search import ItemIndex, substring_edit_distance
from connrate.llm.kernels.feistel import KeyedShift
from connrate.llm.kernels.fingerprints import encode_unary_popcounts
from connrate.llm.kernels.run_length_index import RunLengthIndex, build_suffix_array
from connrate.llm.kernels.terms import (
    OOV_TOKEN,
    count_terms,
    count_document_frequencies,
)
from connrate.llm.kernels.texts import flatten_to_bytes, tokenize_words
from connrate.llm.kernels.tiers import pack_pool
from connrate.llm.kernels.tokens import TextEncoder
from connrate.llm.simhash import SimHashSettings
from tests.llm.support import make_text

examples = settings(max_examples=60, deadline=None, database=None)
small_alphabet_text = st.text("ab\0", max_size=25)


@examples
@given(st.lists(st.none() | st.text("aB1é Ü,\n“—。中")))
def test_tokenize_words_extracts_alphanumeric_runs(texts):
    words, offsets = tokenize_words(pa.array(["skipped", *texts], pa.string())[1:])
    actual = [words[start:end].to_pylist() for start, end in pairwise(offsets)]
    assert actual == [re.findall(r"\w+", (text or "").lower()) for text in texts]


def test_stable_argsort_handles_keys_too_wide_to_pack_with_index():
    assert stable_argsort(np.array([1 << 62, 3, 1 << 62, 0])).tolist() == [3, 1, 0, 2]


def test_terms_include_words_and_prefix_stems():
    texts = pa.array(["Foolish fool, fools!", "A fool", None])
    frequencies = [
        row
        for batch in count_document_frequencies(texts, np.array([1, 0, 0]))
        for row in batch.to_pylist()
    ]
    assert {row["term"]: (row["examples"], row["toxic"]) for row in frequencies} == {
        "a": (1, 0),
        **dict.fromkeys(["fool", "foo*"], (2, 1)),
        **dict.fromkeys(["foolish", "fools", "fool*", "foolis*"], (1, 1)),
    }
    counts = count_terms(texts, pa.array([OOV_TOKEN, "fool*", "fools"])).to_pylist()
    pairs = [[tuple(entry.values()) for entry in row] for row in counts]
    assert pairs == [[(0, 1), (1, 2), (2, 1)], [], []]


@pytest.mark.parametrize("block", [1, 4, 32])
def test_block_max_search_matches_brute_force(block):
    rng = np.random.default_rng(block)
    vectors = rng.integers(1, 4, (600, 30)) * (rng.random((600, 30)) < 0.1) / 4
    rows, terms = np.nonzero(vectors)
    offsets = lengths_to_offsets(np.bincount(rows, minlength=600))
    index = BlockMaxIndex(offsets, terms, vectors[rows, terms], block)
    for query in vectors[:80]:
        scores = vectors @ query
        top_rows = [
            row for row in np.argsort(-scores, kind="stable")[:5] if scores[row]
        ]
        actual_rows, actual_scores = index.search(
            np.flatnonzero(query), query[query > 0], 5
        )
        assert (actual_rows.tolist(), actual_scores.tolist()) == (
            top_rows,
            scores[top_rows].tolist(),
        )


@pytest.mark.parametrize("segment_bits", [2, 5, 16])
def test_unary_code_distance_equals_manhattan_and_lower_bounds_hamming(segment_bits):
    segments = SimHashSettings(segment_bits=segment_bits).segments(0)
    fingerprints = np.random.default_rng(0).integers(1 << 64, size=50, dtype=np.uint64)
    encoded = zip(
        fingerprints.tolist(),
        encode_unary_popcounts(fingerprints, segments).tolist(),
        strict=True,
    )
    for (a, code_a), (b, code_b) in pairwise(encoded):
        manhattan = sum(
            abs((a & mask).bit_count() - (b & mask).bit_count()) for mask in segments
        )
        assert (code_a ^ code_b).bit_count() == manhattan <= (a ^ b).bit_count()


@examples
@given(st.lists(st.integers(0, 2), min_size=1, max_size=12), st.integers(1, 30))
def test_suffix_array_matches_naive_sort(period, repeats):
    symbols = period * repeats
    expected = sorted(range(len(symbols)), key=lambda start: symbols[start:])
    assert build_suffix_array(np.array(symbols)).tolist() == expected


@examples
@given(
    *[
        st.lists(
            st.tuples(small_alphabet_text, st.integers(0, 2)), min_size=1, max_size=6
        )
    ]
    * 2
)
def test_matching_statistics_returns_longest_matches_within_collection(texts, patterns):
    def to_arrays(pairs):
        strings, collections = zip(*pairs, strict=True)
        return *flatten_to_bytes(pa.array(strings)), np.array(collections)

    def longest_match_length(suffix, collection):
        candidates = [
            text for text, text_collection in texts if text_collection == collection
        ]
        sizes = range(1, len(suffix) + 1)
        return sum(any(suffix[:size] in text for text in candidates) for size in sizes)

    actual = RunLengthIndex(*to_arrays(texts)).matching_statistics(*to_arrays(patterns))
    assert actual.tolist() == [
        longest_match_length(p[i:], collection)
        for p, collection in patterns
        for i in range(len(p))
    ]


def test_duplicate_texts_do_not_increase_index_run_count():
    def count_runs(copies):
        data, offsets = flatten_to_bytes(pa.array([make_text(1)] * copies))
        return RunLengthIndex(data, offsets, np.zeros(copies, np.int64)).run_count

    assert count_runs(50) == count_runs(1)


@pytest.mark.parametrize("window", [2, 7, 50])
def test_fragments_cover_each_window_once_and_equal_windows_share_anchor(window):
    texts = [
        make_text(1),
        "",
        "ab" * 200,
        "x",
        make_text(2) + make_text(1),
        "z" * window,
    ]
    contents = [text.encode() for text in texts]
    docs = pa.record_batch({"doc_id": range(len(texts)), "content": contents})
    anchor_by_window, positions = {}, []
    for anchor, fragment in zip(*extract_fragments(docs, window), strict=True):
        for start in range(fragment["start"], fragment["start"] + fragment["windows"]):
            positions.append((fragment["doc_id"], start))
            window_bytes = contents[fragment["doc_id"]][start : start + window]
            assert anchor_by_window.setdefault(window_bytes, anchor) == anchor
    assert positions == [
        (n, i) for n, c in enumerate(contents) for i in range(len(c) - window + 1)
    ]


def test_digest_lookup_resolves_hash_collisions(tmp_path):
    entries = pa.table(
        {"digest": [-5, 7, 7, 9], "key": list("abcd"), "value": [1, 2, 3, 4]}
    )
    (tmp_path / "digests").write_bytes(serialize_digests(entries))
    lookup = DigestArray(str(tmp_path / "digests")).lookup
    actual = lookup(pa.array([7, 7, 7, -5, 99]), pa.array(list("cbxad")))
    assert actual.to_pylist() == [3, 2, None, 1, None]


@pytest.mark.parametrize("size", [2, 10, 97, 256])
def test_keyed_shift_is_reversible_permutation_without_fixed_points(size):
    permuted = [KeyedShift(b"key", 1).number(value, size, "t") for value in range(size)]
    assert sorted(permuted) == list(range(size))
    assert all(value != shifted for value, shifted in enumerate(permuted))
    assert [
        KeyedShift(b"key", -1).number(shifted, size, "t") for shifted in permuted
    ] == list(range(size))


@examples
@given(
    st.lists(st.integers(0, 3), min_size=1, max_size=70), st.lists(st.integers(0, 3))
)
def test_substring_edit_distance_matches_dynamic_programming(pattern, text):
    row = [0] * (len(text) + 1)
    for symbol in pattern:
        prev_row, row = row, [row[0] + 1]
        for i, text_symbol in enumerate(text):
            row.append(
                min(
                    prev_row[i] + (symbol != text_symbol),
                    prev_row[i + 1] + 1,
                    row[-1] + 1,
                )
            )
    assert substring_edit_distance(pattern, text) == min(row)


def test_item_search_meets_target_recall_at_max_edit_distance():
    rng = random.Random(5)
    sizes = [rng.choice([7, 14, 21, 34, 47, 60, 150]) for _ in range(200)]
    items = [
        re.findall(r"\w+", make_text(seed, size).lower())
        for seed, size in enumerate(sizes)
    ]
    texts = []
    for i, words in enumerate(map(list, items)):
        for _ in range(len(words) * 15 // 100):
            pos = rng.randrange(len(words))
            edit_type = rng.randrange(3)
            words[pos : pos + (edit_type != 0)] = ["other"] * (edit_type != 1)
        texts.append(
            f"{make_text(1000 + i, 30)} {' '.join(words)} {make_text(2000 + i, 30)}"
        )

    matches = ItemIndex(pa.array(map(" ".join, items)), 0.15, 0.95, 5).search(
        pa.array(texts)
    )
    assert len(matches) >= 0.95 * len(items)
    for (text_idx, item_idx), distance in matches.items():
        words = re.findall(r"\w+", texts[text_idx].lower())
        assert text_idx == item_idx and distance == substring_edit_distance(
            items[item_idx], words
        )


@pytest.mark.parametrize(
    ("name", "by_words"), [("word_bpe_49k", True), ("byte_bpe_50k", False)]
)
def test_cached_word_encoding_matches_full_text_tokenization(name, by_words):
    tokenizer_json = Path(os.environ["TOKENIZER_DIR"], f"{name}.json").read_text(
        encoding="utf-8"
    )
    parts = [
        *"aZé'sΣİ.,!?1 \n\x1c\xa0\u0301\u030c中ªJ",
        "'re",
        "<|endoftext|>",
        "<|ENDOFTEXT|>",
    ]
    rng = random.Random(0)
    texts = [
        None,
        *("".join(rng.choices(parts, k=rng.randrange(25))) for _ in range(2000)),
    ]
    encoder = TextEncoder(tokenizer_json)
    tokenizer = Tokenizer.from_str(tokenizer_json)
    assert encoder.by_words == by_words
    for text, ids in zip(texts, encoder.encode(pa.array(texts)), strict=True):
        expected = tokenizer.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(ids, "<u4").tolist() == expected, text


def test_pack_pool_fills_windows_and_balances_steps_with_few_splits():
    lengths = (
        (1 + np.random.default_rng(0).lognormal(5.5, 1.2, 4000)).astype(int).tolist()
    )
    packed = list(pack_pool(lengths, (512, 1024, 2048, 4096), ranks=4))
    pieces = [piece for seq in packed for piece in seq.pieces]
    assert sum(piece.length for piece in pieces) == sum(lengths)
    assert len(pieces) < 1.05 * len(lengths)
    assert sum(sum(p.length for p in seq.pieces) != seq.window for seq in packed) <= 1
    assert {seq.window for seq in packed} == {512, 1024, 2048, 4096}

    token_counts = Counter()
    cost = np.zeros((packed[-1].step + 1, 4))
    for window, step, rank, seq_pieces in packed:
        token_counts[step, rank] += window
        cost[step, rank] += sum(piece.length**2 for piece in seq_pieces)
    assert {
        count for (step, _), count in token_counts.items() if step < packed[-1].step
    } == {4096}
    assert len({(seq.step, seq.window) for seq in packed}) == len(cost)
    assert cost.max(axis=1).sum() < 1.06 * cost.mean(axis=1).sum()
