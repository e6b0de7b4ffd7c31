"""Test toxicity scores against brute-force nearest neighbours and held-out labels."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pytest

from connrate.llm.jobs import toxicity_scores
from connrate.llm.toxicity import (
    ToxicitySettings,
    drop_toxic,
    fit_toxicity,
    with_toxicity,
)
from connrate.sources.local import create_local_dataframe
from tests.llm.support import assert_extra_columns_preserved, documents, make_text
from tests.support import get_test_data_dir, reference_roc_auc

# Synthetic insults used as toxic terms.
INSULTS = ["grumblewort", "snarfle", "dunderpate", "muckworm"]


def make_toxic_text(seed):
    return f"{make_text(seed)} {INSULTS[seed % 4]} " + f"{INSULTS[seed % 3]} " * (
        1 + seed % 7
    )


TEXTS = {n: make_toxic_text(n) if n % 5 == 0 else make_text(n) for n in range(300)}
EDGE_CASE_ROWS = [
    (300, None),
    (301, ""),
    (None, make_toxic_text(1)),
    (5, make_toxic_text(5)),
]
EDGE_CASE_ROWS += [(302, make_text(7, 60_000) + make_toxic_text(2))]
LABELS = [
    *((n, int(n % 5 == 0)) for n in range(200)),
    (None, 1),
    (201, None),
    (300, 0),
    (0, 1),
]


def labels(spark, rows):
    return create_local_dataframe(spark, rows, "doc_id bigint, toxic int")


@pytest.fixture(scope="module")
def docs(spark):
    return documents(spark, [*TEXTS.items(), *EDGE_CASE_ROWS])


@pytest.fixture(scope="module")
def model(spark, docs):
    return fit_toxicity(docs, labels(spark, LABELS), ToxicitySettings(neighbours=5))


def test_evidence_matches_exact_nearest_neighbours(docs, model):
    rows = with_toxicity(docs, model).select("doc_id", "text", "toxicity.*").collect()

    vocabulary = model.vocabulary.to_pylist()

    def count_terms(text):
        terms = Counter()
        for word in re.findall(r"\w+", (text or "").lower()):
            forms = {
                word,
                *(word[:size] + "*" for size in (3, 4, 6) if len(word) > size),
            }
            terms.update(forms.intersection(vocabulary) or "*")
        return [terms[term] * (terms.keys() != {"*"}) for term in vocabulary]

    term_counts = np.array([count_terms(row.text) for row in rows])
    idf = 1 + np.log((1 + len(rows)) / (1 + (term_counts > 0).sum(axis=0)))
    idf[0] = 1
    vectors = (term_counts > 0) * (1 + np.log(np.maximum(term_counts, 1))) * idf
    vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)
    vectors_by_id = dict(zip((row.doc_id for row in rows), vectors, strict=True))
    for row, vector in zip(rows, vectors, strict=True):
        similarities = {
            doc_id: vectors_by_id[doc_id] @ vector for doc_id in model.example_ids
        }
        top_k = sorted(filter(None, similarities.values()), reverse=True)[:5]
        assert [match.similarity for match in row.evidence] == pytest.approx(top_k)
        assert [similarities[match.example] for match in row.evidence] == pytest.approx(
            top_k
        )
        assert (row.score > 0.5) == any(
            insult in (row.text or "") for insult in INSULTS
        )


def test_drops_only_toxic_rows_and_preserves_columns(docs, model):
    clean_df = drop_toxic(docs, model, 0.3)
    assert clean_df.columns == docs.columns
    assert sorted(row.doc_id for row in clean_df.collect()) == [
        *(n for n in TEXTS if n % 5),
        300,
        301,
    ]
    assert_extra_columns_preserved(with_toxicity(docs, model), "toxicity")


def test_model_respects_size_limits_and_deduplicates_examples(spark):
    duplicates = [(1000 + n, make_toxic_text(0)) for n in range(100)]
    labels_df = labels(spark, LABELS + [(doc_id, 1) for doc_id, _ in duplicates])
    settings = ToxicitySettings(max_examples=200, max_postings=40)
    model = fit_toxicity(
        documents(spark, [*TEXTS.items(), *duplicates]), labels_df, settings
    )
    assert 0 < len(model.vocabulary) - 1 < 2 * len(INSULTS)
    assert len(model.example_ids) < 40 and sum(model.example_ids >= 1000) <= 1


def test_model_fitted_on_empty_corpus_flags_nothing(spark, docs):
    model = fit_toxicity(documents(spark, []), labels(spark, []))
    assert with_toxicity(documents(spark, []), model).collect() == []
    assert drop_toxic(docs, model, 0.001).count() == docs.count()


def test_holdout_scores_meet_auc_f1_and_calibration_thresholds(spark):
    data_dir = get_test_data_dir("sf0.1")
    holdout_df = toxicity_scores(spark, data_dir).where("held_out")
    table = holdout_df.join(
        spark.read.parquet(f"{data_dir}/labels.parquet"), "doc_id"
    ).toArrow()
    toxic, score, predicted = (
        table[name].to_numpy() for name in ("toxic", "score", "predicted")
    )
    assert reference_roc_auc(toxic, score) > 0.97
    assert 2 * (toxic & predicted).sum() / (toxic.sum() + predicted.sum()) > 0.93
    assert (
        np.mean((score - toxic) ** 2) < 0.02 and abs(score.mean() - toxic.mean()) < 0.02
    )
    neighbour_ids = {
        match["example"]
        for evidence in table["evidence"].to_pylist()
        for match in evidence
    }
    assert neighbour_ids and neighbour_ids.isdisjoint(table["doc_id"].to_pylist())
