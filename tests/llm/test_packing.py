"""Test that sequence packing preserves every document's token IDs."""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from connrate.llm.inputs import load_tokenizer_json
from connrate.llm.jobs import packed_pieces
from connrate.llm.packing import PackingSettings, pack_documents
from tests.llm.support import documents, make_text
from tests.support import get_test_data_dir, collect_tuples


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_str(load_tokenizer_json())
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]


def test_edge_case_tokens_are_packed_once_regardless_of_partitioning(spark, ids_of):
    rows = [(n, make_text(n, 5 + n % 60)) for n in range(150)]
    rows += [
        (150, None),
        (151, ""),
        (152, make_text(0, 20_000)),
        (None, make_text(1)),
        rows[3],
    ]
    settings = PackingSettings(windows=(32, 64, 128), ranks=2, pool_bytes=50_000)
    docs_df = documents(spark, rows)
    sequences = sorted(
        pack_documents(docs_df, load_tokenizer_json(), settings).collect()
    )
    packed_tokens = Counter()
    for sequence in sequences:
        ids = np.frombuffer(sequence.input_ids, "<u4").tolist()
        assert (
            sum(piece.length for piece in sequence.pieces)
            == len(ids)
            <= sequence.window
        )
        for doc_id, start, length, _, offset in sequence.pieces:
            packed_tokens.update(
                (doc_id, start + i, ids[offset + i]) for i in range(length)
            )
    assert packed_tokens == Counter(
        (n, *pair) for n, text in rows for pair in enumerate(ids_of(text))
    )
    repacked_df = pack_documents(
        docs_df.repartition(5), load_tokenizer_json(), settings
    )
    assert sorted(repacked_df.collect()) == sequences


def test_heavily_duplicated_rows_are_distributed_across_pools(spark, ids_of):
    rows = (
        [(n, make_text(n, 20)) for n in range(200)]
        + [(7, make_text(7, 20))] * 900
        + [(None, "")] * 900
    )
    settings = PackingSettings(windows=(64, 128), ranks=2, pool_bytes=8_000)
    pool_tokens, doc_tokens = Counter(), Counter()
    for sequence in pack_documents(
        documents(spark, rows), load_tokenizer_json(), settings
    ).collect():
        for piece in sequence.pieces:
            pool_tokens[sequence.sequence_id >> 32] += piece.length
            doc_tokens[piece.doc_id] += piece.length
    assert doc_tokens == {
        n: count * len(ids_of(t)) for (n, t), count in Counter(rows).items()
    }
    assert len(pool_tokens) > 10 and max(
        pool_tokens.values()
    ) < 2 * pool_tokens.total() / len(pool_tokens)


def test_job_fills_windows_and_reports_correct_checksums(spark, ids_of):
    data_dir = get_test_data_dir("sf0.001")
    texts = collect_tuples(
        spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    )
    ids_by_doc = {doc_id: np.array(ids_of(text), "<u4") for doc_id, text in texts}
    sequence_lengths, windows = defaultdict(int), {}
    for piece in sorted(
        packed_pieces(spark, data_dir).collect(), key=lambda piece: piece.offset
    ):
        token_ids = ids_by_doc[piece.doc_id]
        assert piece.ids_crc32 == zlib.crc32(
            token_ids[piece.start : piece.start + piece.length]
        )
        assert (piece.doc_tokens, piece.offset) == (
            len(token_ids),
            sequence_lengths[piece.sequence_id],
        )
        sequence_lengths[piece.sequence_id] += piece.length
        windows[piece.sequence_id] = piece.window
    assert sum(sequence_lengths.values()) == sum(map(len, ids_by_doc.values()))
    assert (
        sum(
            sequence_lengths[sequence_id] != window
            for sequence_id, window in windows.items()
        )
        <= 1
    )


def test_empty_input_returns_no_sequences(spark):
    assert pack_documents(documents(spark, []), load_tokenizer_json()).collect() == []


def test_window_sizes_must_divide_largest_window():
    with pytest.raises(ValueError, match="divide"):
        PackingSettings(windows=(48, 128))
