"""Test text statistics against a pure-Python reference and quality verdicts against labels."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from connrate.llm.jobs import quality_verdicts
from connrate.llm.quality import fit_references, with_quality
from tests.llm.support import assert_extra_columns_preserved, documents, make_text
from tests.support import get_test_data_dir

# Synthetic low-quality text: all caps, a navigation menu, symbol noise, keyword spam and numbers.
LOW_QUALITY_TEXTS = [
    make_text(1).upper().replace(" ", "!! "),
    make_text(2).replace(" ", " | "),
    make_text(3).replace(" ", "$$$ "),
    " ".join(word for word in make_text(4, 600).split() if len(word) > 4),
    "1 2 3 4 5 6 7 8 9 10 11",
]
EDGE_CASE_TEXTS = [
    None,
    "",
    " \n\n",
    "a b c d e",
    "x " * 6,
    "a\n\n \n \na\r\na\nb 😀\xa0#<",
    make_text(5) * 2,
]
EDGE_CASE_TEXTS += [make_text(6, 60_000), "ab c d e f g a bc d e f g c d e f g"]


def reference_statistics(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if line.strip(" \t\v\f\r")]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    counts = Counter(ngrams)
    repeated_positions = {
        i + offset
        for i, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(5)
    }
    symbol_count = sum(character in "#*$%&|<>" for character in text)
    base_failed = len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words)
    duplicate_lines = len(lines) - len(set(lines))
    return (
        len(words),
        len("".join(words)),
        symbol_count,
        duplicate_lines,
        len(repeated_positions),
        base_failed,
    )


@pytest.fixture(scope="module")
def references(spark):
    texts = [
        make_text(n) if n % 2 else make_text(n).replace("the", "der")
        for n in range(100)
    ]
    docs_df = documents(spark, [*enumerate(texts), (None, make_text(0)), (1, None)])
    return fit_references(
        docs_df.withColumn("lang", F.expr("decode(doc_id % 2, 0, 'de', 1, 'en')"))
    )


def test_statistics_and_distances_match_python_reference(spark, references):
    texts = [
        *LOW_QUALITY_TEXTS,
        *EDGE_CASE_TEXTS,
        make_text(7),
        make_text(7),
        make_text(8, 12),
    ]
    scored_df = with_quality(documents(spark, enumerate(texts)), references)
    rows = scored_df.select("quality.*").collect()
    assert [row[:6] for row in rows] == [
        reference_statistics(text or "") for text in texts
    ]
    retained_texts = [text for text, row in zip(texts, rows, strict=True) if row.kept]
    assert retained_texts == [EDGE_CASE_TEXTS[7], *texts[-3:]]
    assert_extra_columns_preserved(scored_df, "quality")

    english = references[1]
    words = re.findall(r"\w+", make_text(7).lower())
    counts = [words.count(word) for word in english.words]
    p = np.array([*counts, len(words) - sum(counts)]) / len(words)
    q = np.array(english.word_shares)
    js_divergence = (
        sum(dist @ np.log2(np.maximum(2 * dist / (p + q), 1e-99)) for dist in (p, q))
        / 2
    )
    assert (rows[-2].language, rows[-2].word_distance) == (
        "en",
        pytest.approx(js_divergence**0.5),
    )


def test_only_base_rules_apply_without_references(spark):
    empty_df = documents(spark, []).withColumn("lang", F.lit("en"))
    assert fit_references(empty_df) == [] and with_quality(empty_df, []).collect() == []
    scored_df = with_quality(
        documents(spark, [(1, LOW_QUALITY_TEXTS[0]), (2, "short")]), []
    )
    assert [row.quality.kept for row in scored_df.collect()] == [True, False]


def test_job_matches_labels_without_python_udfs_or_shuffle(spark):
    data_dir = get_test_data_dir("sf0.01")
    verdicts_df = quality_verdicts(spark, data_dir)
    plan = verdicts_df._jdf.queryExecution().executedPlan().toString()
    assert not any(operator in plan for operator in ("Python", "Arrow", "Exchange"))
    labels = {
        row.doc_id: row.quality
        for row in spark.read.parquet(f"{data_dir}/labels.parquet").collect()
    }
    confusion_matrix = Counter(
        (labels.get(r.doc_id), r.kept)
        for r in verdicts_df.collect()
        if not r.base_failed
    )
    assert confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] <= 0.1 * confusion_matrix[0, False]
