"""End-to-end tests for the corpus pipeline, using documents that exercise every stage."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from tokenizers import Tokenizer

import corpus_pipeline
from connrate.llm.inputs import get_pseudonym_key, load_tokenizer_json
from connrate.llm.kernels.feistel import KeyedShift
from connrate.llm.kernels.personal_formats import replace_personal_data
from tests.llm.support import CONFLICTING_COLUMNS, make_text

# The toxic term and the card number are synthetic test data.
CLEAN_DOCS = {n: make_text(n) for n in range(60)} | {
    60: None,
    61: f"{make_text(61)} 4111111111111111",
}
TOXIC_DOCS = {n: f"{make_text(n)} grumblewort" for n in range(100, 125)}
DUPLICATE_DOCS = {200: make_text(1), 201: make_text(2).replace(" ", "\n"), 202: ""}
CONTAMINATED_DOCS = {300: f"{make_text(300, 30_000)} {make_text(-999, 25)}"}


def write_data_dir(data_dir, rows):
    def write(name, records, **column_types):
        records = [dict(zip(column_types, record, strict=False)) for record in records]
        pq.write_table(
            pa.Table.from_pylist(records, pa.schema(column_types)),
            data_dir / f"{name}.parquet",
        )

    extra_columns = dict.fromkeys(CONFLICTING_COLUMNS, pa.string())
    labels = [
        (doc_id, int(doc_id in TOXIC_DOCS)) for doc_id, _ in rows if doc_id != 124
    ]
    write("documents", rows, doc_id=pa.int64(), text=pa.string(), **extra_columns)
    write("labels", labels, doc_id=pa.int64(), toxic=pa.int32())
    write("benchmark", [(0, make_text(-999, 25))], item_id=pa.int64(), text=pa.string())
    return str(data_dir)


def test_pipeline_applies_all_stages(spark, tmp_path):
    rows = [
        *(CLEAN_DOCS | TOXIC_DOCS | DUPLICATE_DOCS | CONTAMINATED_DOCS).items(),
        (3, make_text(3)),
        (None, make_text(400)),
    ]
    tokens_by_doc = {}
    for sequence in corpus_pipeline.run(
        spark, write_data_dir(tmp_path, rows)
    ).collect():
        token_ids = np.frombuffer(sequence.input_ids, "<u4").tolist()
        for doc_id, start, length, _, offset in sequence.pieces:
            tokens_by_doc.setdefault(doc_id, []).extend(
                enumerate(token_ids[offset : offset + length], start)
            )

    tokenizer = Tokenizer.from_str(load_tokenizer_json())
    shift = KeyedShift(get_pseudonym_key(spark), 1)
    expected = CLEAN_DOCS | {
        None: make_text(400),
        61: replace_personal_data(CLEAN_DOCS[61], shift)[0],
    }
    assert tokens_by_doc.keys() == expected.keys() and expected[61] != CLEAN_DOCS[61]
    for doc_id, text in expected.items():
        token_ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        assert sorted(tokens_by_doc[doc_id]) == list(enumerate([*token_ids, 2]))


def test_empty_corpus_returns_no_sequences(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_data_dir(tmp_path, [])).collect() == []
