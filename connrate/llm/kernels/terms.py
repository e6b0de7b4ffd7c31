"""Term extraction and weighting. Terms are words and the stems shared by their inflected forms."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from connrate.llm.kernels.arrays import (
    lengths_to_offsets,
    lengths_to_segment_ids,
    run_start_mask,
)
from connrate.llm.kernels.texts import tokenize_words, hash_trigrams, hash_words

# A stem is a prefix of one of these lengths, taken from a longer word, plus an asterisk: 'idio*'.
_STEM_LENGTHS = (3, 4, 6)

# Placeholder term for all out-of-vocabulary words.
OOV_TOKEN = "*"

COUNTS_TYPE = "array<struct<term: bigint, count: bigint>>"


def count_terms(texts: pa.Array, vocabulary: pa.Array) -> pa.Array:
    """Return the term frequencies of each text, keyed by vocabulary index.

    The vocabulary starts with ``OOV_TOKEN``, which is counted only in texts that contain some other
    term. It lets a vector's direction distinguish a long text with a single vocabulary word from a
    text that consists mostly of such words.
    """
    forms, word_ids, row_ids = _extract_word_forms(texts)
    terms = np.array(
        [pc.index_in(form, vocabulary).fill_null(-1) for form in forms], np.int64
    )
    in_vocab = (terms >= 0).any(axis=0)[word_ids]
    terms = terms[:, word_ids[in_vocab]]
    matched_rows = row_ids[in_vocab]
    oov_rows = row_ids[
        ~in_vocab & (np.bincount(matched_rows, minlength=len(texts)) > 0)[row_ids]
    ]
    size = len(vocabulary)
    pairs = np.append((matched_rows * size + terms)[terms >= 0], oov_rows * size)
    unique_pairs, counts = np.unique(pairs, return_counts=True)
    entries = pa.StructArray.from_arrays(
        [unique_pairs % size, counts], ["term", "count"]
    )
    offsets = lengths_to_offsets(
        np.bincount(unique_pairs // size, minlength=len(texts))
    )
    return pa.ListArray.from_arrays(offsets, entries)


def count_document_frequencies(
    texts: pa.Array, labels: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Yield each ``term`` with its total (``examples``) and ``toxic`` document frequencies."""
    forms, word_ids, row_ids = _extract_word_forms(texts)
    for form in map(pc.dictionary_encode, forms):
        terms, size = form.indices.fill_null(-1).to_numpy()[word_ids], len(
            form.dictionary
        )
        pairs = np.sort((row_ids * size + terms)[terms >= 0])
        term_rows, term_ids = np.divmod(pairs[run_start_mask(pairs)], max(1, size))
        counts = (
            np.bincount(ids, minlength=size)
            for ids in (term_ids, term_ids[labels[term_rows] == 1])
        )
        yield pa.record_batch([form.dictionary, *counts], ["term", "examples", "toxic"])


def compute_tfidf_vectors(
    counts: pa.Array, idf: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Convert term counts to L2-normalized TF-IDF vectors, as offsets, terms and weights."""
    sizes = counts.value_lengths().to_numpy()
    terms, frequencies = (field.to_numpy() for field in counts.flatten().flatten())
    weights = (1 + np.log(frequencies)) * idf[terms]
    row_ids = lengths_to_segment_ids(sizes)
    return (
        lengths_to_offsets(sizes),
        terms,
        weights / np.sqrt(np.bincount(row_ids, weights**2))[row_ids],
    )


def family_keys(texts: pa.Array) -> pa.Array:
    """Return the MinHash of each text's word trigrams, which near-duplicates tend to share."""
    word_hashes, offsets = hash_words(texts)
    trigrams = hash_trigrams(word_hashes)
    keys = [
        (
            trigrams[start : end - 2].min()
            if end - start > 2
            else word_hashes[start:end].sum()
        )
        for start, end in zip(offsets[:-1], offsets[1:], strict=True)
    ]
    return pa.array(np.array(keys, np.uint64).view(np.int64))


def _extract_word_forms(
    texts: pa.Array,
) -> tuple[list[pa.Array], np.ndarray, np.ndarray]:
    """Return the distinct words and their stems, plus each token's dictionary and row indices."""
    words, offsets = tokenize_words(texts)
    words = words.dictionary_encode()
    forms = [words.dictionary]
    for stem_length in _STEM_LENGTHS:
        prefixes = pc.utf8_slice_codeunits(words.dictionary, 0, stem_length)
        stems = pc.binary_join_element_wise(prefixes, "*", "")
        forms.append(pc.if_else(pc.equal(prefixes, words.dictionary), None, stems))
    return forms, words.indices.to_numpy(), lengths_to_segment_ids(np.diff(offsets))
