"""Score toxicity with a weighted k-nearest-neighbours vote over labelled examples.

With a full vocabulary, similarity reflects topic rather than toxicity. The vectors therefore use
only terms that are significantly more frequent in toxic examples, plus one out-of-vocabulary (OOV)
token. Neighbours are the exact top k by TF-IDF cosine similarity, retrieved from a block-max index
and returned as evidence.

The model is fitted on a bounded sample of the labelled documents, and its document frequencies are
counted over the whole corpus. Scoring is then one pass over the texts without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from connrate.llm.kernels.arrays import lengths_to_offsets, lengths_to_segment_ids
from connrate.llm.kernels.block_max import BlockMaxIndex
from connrate.llm.kernels.terms import (
    COUNTS_TYPE,
    OOV_TOKEN,
    count_terms,
    family_keys,
    count_document_frequencies,
    compute_tfidf_vectors,
)
from connrate.llm.kernels.texts import iter_text_slices
from connrate.llm.tasks import map_text_batches, share
from connrate.sources.scratch import materialize, materialize_with_metrics

_VERDICT_TYPE = """struct<
    score: double, evidence: array<struct<example: bigint, similarity: double, toxic: int>>>"""

# A term must multiply the odds of toxicity by this much to enter the vocabulary.
_MIN_ODDS_RATIO = 5

# Tolerated fraction of false positives among the selected vocabulary terms.
_FALSE_DISCOVERY_RATE = 0.1

# Weight of the base-rate prior in the vote, which limits the influence of distant neighbours.
_PRIOR_WEIGHT = 0.25


@dataclass(frozen=True)
class ToxicitySettings:
    """The number of neighbours and the size limits for the model sent to every executor."""

    neighbours: int = 15
    max_examples: int = 200_000
    max_terms: int = 20_000
    max_postings: int = 5_000_000


@dataclass(frozen=True)
class ToxicityModel:
    """An index of labelled examples, with a logistic calibration from vote to probability."""

    vocabulary: pa.Array
    idf: np.ndarray
    index: BlockMaxIndex
    example_ids: np.ndarray
    labels: np.ndarray
    neighbours: int
    base_rate: float
    calibration: tuple[float, float] = (0.0, 0.0)

    def verdicts(self, texts: pa.Array) -> pa.Array:
        """Return the calibrated score and the nearest-neighbour evidence for each text."""
        votes, evidence = self.votes(count_terms(texts, self.vocabulary))
        scores = _sigmoid(np.polyval(self.calibration, votes))
        return pa.StructArray.from_arrays([scores, evidence], ["score", "evidence"])

    def votes(
        self, counts: pa.Array, query_ids: np.ndarray | None = None
    ) -> tuple[np.ndarray, pa.Array]:
        """Return each row's toxic vote fraction, weighted by squared cosine, and its neighbours.

        If ``query_ids`` is given, each example is excluded from its own neighbours (leave-one-out).
        """
        offsets, terms, weights = compute_tfidf_vectors(counts, self.idf)
        indices = [np.empty(0, np.int64)]
        cosines = [np.empty(0)]
        lengths = np.zeros(len(counts), np.int64)
        for row in np.flatnonzero(np.diff(offsets)):
            entries = slice(offsets[row], offsets[row + 1])
            hits, scores = self.index.search(
                terms[entries], weights[entries], self.neighbours + 1
            )
            mask = (
                slice(None)
                if query_ids is None
                else self.example_ids[hits] != query_ids[row]
            )
            indices.append(hits[mask][: self.neighbours])
            cosines.append(scores[mask][: self.neighbours])
            lengths[row] = len(indices[-1])

        indices = np.concatenate(indices)
        cosines = np.concatenate(cosines)
        rows = lengths_to_segment_ids(lengths)
        toxic_weight = np.bincount(rows, cosines**2 * self.labels[indices], len(counts))
        total_weight = np.bincount(rows, cosines**2, len(counts))
        neighbours = pa.StructArray.from_arrays(
            [self.example_ids[indices], cosines, self.labels[indices]],
            ["example", "similarity", "toxic"],
        )
        votes = (toxic_weight + _PRIOR_WEIGHT * self.base_rate) / (
            total_weight + _PRIOR_WEIGHT
        )
        return votes, pa.ListArray.from_arrays(lengths_to_offsets(lengths), neighbours)


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, settings: ToxicitySettings = ToxicitySettings()
) -> ToxicityModel:
    """Fit the model on the documents listed in ``labels`` (``doc_id``, ``toxic`` 0 or 1).

    Null ids and labels are ignored, and an id with both labels is toxic. Duplicate and
    near-duplicate examples count once. Without any toxic example, every text scores close to 0.
    """
    examples, num_examples, num_toxic = materialize_with_metrics(
        _sample_distinct_examples(docs, labels, settings.max_examples),
        "count(*)",
        "count_if(toxic = 1)",
    )
    base_rate = num_toxic / max(1, num_examples)
    vocabulary = pa.array(
        [OOV_TOKEN, *_select_toxic_terms(examples, base_rate, settings)]
    )
    term_counts = map_text_batches(
        lambda texts: count_terms(texts, vocabulary), COUNTS_TYPE
    )
    idf = _compute_idf(docs, term_counts, len(vocabulary))

    vectors = materialize(
        examples.select("doc_id", "toxic", term_counts.alias("counts"))
    )
    # Cluster examples by their most frequent term to keep the block-max bounds tight.
    main_term = F.expr(
        "array_max(transform(counts, c -> (c.term > 0, c.count, c.term))).term"
    )
    indexed = (
        vectors.where("size(counts) > 0").withColumn("main_term", main_term).toArrow()
    )
    indexed = indexed.sort_by([("main_term", "ascending"), ("doc_id", "ascending")])
    model = ToxicityModel(
        vocabulary,
        idf,
        BlockMaxIndex(*compute_tfidf_vectors(indexed["counts"].combine_chunks(), idf)),
        indexed["doc_id"].to_numpy(),
        indexed["toxic"].to_numpy(),
        settings.neighbours,
        base_rate,
    )
    return replace(model, calibration=_fit_platt_scaling(model, vectors))


def with_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``toxicity``: a ``score`` from 0 to 1, and the nearest examples as ``evidence``.

    Each row is scored independently on its full text, so duplicates get the same score. A text that
    is null, empty or has no vocabulary terms gets no evidence and the same score as training
    examples without such terms. Similarity ties are broken deterministically by index order.
    """
    shared_model = share(docs.sparkSession, model)
    verdicts = map_text_batches(
        lambda texts: shared_model.value.verdicts(texts), _VERDICT_TYPE
    )
    return docs.withColumn("toxicity", verdicts)


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float) -> DataFrame:
    """Return the rows that score below ``threshold``, without adding columns."""
    shared_model = share(docs.sparkSession, model)
    score = map_text_batches(
        lambda texts: shared_model.value.verdicts(texts).field("score"), "double"
    )
    return docs.where(score < threshold)


def _sample_distinct_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Sample up to ``max_examples`` labelled texts by lowest id hash, then drop near duplicates."""
    valid_labels = labels.selectExpr(
        "bigint(doc_id) AS doc_id", "int(toxic) AS toxic"
    ).dropna()
    doc_labels = valid_labels.groupBy("doc_id").agg(
        F.expr("int(max(toxic) > 0) AS toxic")
    )
    sample = doc_labels.orderBy(F.xxhash64("doc_id")).limit(max_examples)
    return (
        docs.selectExpr("bigint(doc_id) AS doc_id", "make_valid_utf8(text) AS text")
        .join(F.broadcast(sample), "doc_id")
        .withColumn("family", map_text_batches(family_keys, "bigint"))
        .groupBy("family", "toxic")
        .agg(F.expr("min(struct(doc_id, text)) AS first"))
        .select("first.doc_id", "toxic", "first.text")
    )


def _select_toxic_terms(
    examples: DataFrame, base_rate: float, settings: ToxicitySettings
) -> list[str]:
    """Return the terms significantly associated with toxicity, most significant first."""
    if base_rate in (0, 1):
        return []
    counts = examples.mapInArrow(
        _count_batch_frequencies, "term string, examples bigint, toxic bigint"
    )
    per_term = counts.groupBy("term").agg(
        F.expr("sum(examples) AS n"), F.expr("sum(toxic) AS k")
    )
    candidates, num_tests = materialize_with_metrics(
        per_term.where("n > 2"), "count(*)"
    )
    # By the Chernoff bound, the p-value of k toxic examples out of n is at most exp(-surprise).
    surprise = f"k * ln(k / n / {base_rate}D) + coalesce((n - k) * ln((1 - k / n) / {1 - base_rate}D), 0)"
    top_terms = (
        candidates.where(
            f"k >= (n - k) * {_MIN_ODDS_RATIO * base_rate / (1 - base_rate)}D"
        )
        .withColumn("surprise", F.expr(surprise))
        .orderBy(F.desc("surprise"), "term")
        .limit(settings.max_terms)
        .toArrow()
    )
    ranks = np.arange(1, len(top_terms) + 1)
    significant = (
        np.exp(-top_terms["surprise"].to_numpy()) * num_tests
        <= _FALSE_DISCOVERY_RATE * ranks
    )
    within_limit = np.cumsum(top_terms["n"].to_numpy()) <= settings.max_postings
    return top_terms["term"].to_pylist()[
        : min(ranks[significant].max(initial=0), within_limit.sum())
    ]


def _count_batch_frequencies(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in iter_text_slices(batch["text"], 4 << 20):
            yield from count_document_frequencies(
                batch["text"][rows], batch["toxic"][rows].to_numpy()
            )


def _compute_idf(docs: DataFrame, term_counts: Column, vocab_size: int) -> np.ndarray:
    frequencies = np.zeros(vocab_size)
    if vocab_size > 1:
        doc_counts = (
            docs.select(F.explode(term_counts).alias("entry"))
            .groupBy("entry.term")
            .count()
            .toArrow()
        )
        frequencies[doc_counts["term"].to_numpy()] = doc_counts["count"].to_numpy()
    # Term 0 is the OOV token, which is treated as present in every document.
    frequencies[0] = docs.count()
    return 1 + np.log((1 + frequencies[0]) / (1 + frequencies))


def _fit_platt_scaling(model: ToxicityModel, vectors: DataFrame) -> tuple[float, float]:
    """Fit Platt scaling on leave-one-out votes and return the slope and intercept."""
    if model.base_rate == 0:
        return 0.0, -20.0
    shared_model = share(vectors.sparkSession, model)

    def leave_one_out_vote(term_counts: pa.Array, ids: pa.Array) -> pa.Array:
        return pa.array(
            shared_model.value.votes(term_counts, ids.to_numpy())[0].round(3)
        )

    vote = F.arrow_udf(leave_one_out_vote, "double")("counts", "doc_id").alias("vote")
    histogram = vectors.select(vote, "toxic").groupBy("vote", "toxic").count().collect()
    votes, labels, counts = np.array(sorted(histogram)).T
    positives = counts @ labels
    negatives = counts @ (1 - labels)
    targets = np.where(labels, (positives + 1) / (positives + 2), 1 / (negatives + 2))
    design = np.vander(votes, 2)
    coefficients = np.zeros(2)
    for _ in range(50):
        fitted = _sigmoid(design @ coefficients)
        hessian = design.T * (counts * fitted * (1 - fitted)) @ design + 1e-3 * np.eye(
            2
        )
        coefficients += np.linalg.solve(
            hessian, design.T @ (counts * (targets - fitted))
        )
    return float(coefficients[0]), float(coefficients[1])


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))
