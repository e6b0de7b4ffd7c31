"""Score document quality by comparing text histograms with per-language references.

Each language reference holds two distributions: character classes and the most common words. A
document is compared with the nearest reference by Jensen-Shannon distance. The character histogram
detects all-caps text, symbol noise and menus; the word histogram detects word lists and keyword
stuffing. Everything is a native Spark expression, and scoring requires no shuffle.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from connrate.functions.binding import evaluate_once
from connrate.llm.text_statistics import (
    CLASS_COUNT,
    count_character_classes,
    extract_alphabetic_words,
    word_counts,
    word_statistics,
)
from connrate.operators.ranking import compute_histogram_quantiles, top_n_per_group
from connrate.sources.scratch import materialize

_REFERENCES_TYPE = """array<struct<
    lang: string, class_shares: array<double>, words: array<string>, word_shares: array<double>>>"""


@dataclass(frozen=True)
class LanguageReference:
    """A language's reference distributions. The last ``word_shares`` bin covers all other words."""

    lang: str
    class_shares: Sequence[float]
    words: Sequence[str]
    word_shares: Sequence[float]


@dataclass(frozen=True)
class QualityRules:
    """Thresholds that a document must meet to pass the quality filter.

    The two histogram checks apply only to texts with at least ``min_class_words`` and
    ``min_histogram_words`` words, respectively. Short texts have more sampling noise, so each
    squared distance threshold is raised by ``noise_allowance`` times the expected divergence of a
    random sample with the same word count.
    """

    min_words: int = 10
    max_repeat_percent: int = 20
    max_class_distance: float = 0.14
    max_word_distance: float = 0.2
    min_class_words: int = 10
    min_histogram_words: int = 50
    noise_allowance: float = 2.0


def fit_references(
    docs: DataFrame,
    common_words: int = 16,
    min_words: int = 1_000,
    max_languages: int = 200,
) -> list[LanguageReference]:
    """Fit references for the largest ``lang`` groups with at least ``min_words`` words in total.

    The corpus only needs to be mostly prose: each character class frequency is the median across
    texts, which is robust to outliers. Rows with a null language or null or empty text are ignored.
    Ties in word frequency are broken alphabetically.
    """
    texts = (
        docs.select(F.col("lang").cast("string"), "text").dropna().where("text != ''")
    )
    words = texts.select(
        "lang", F.explode(extract_alphabetic_words(F.col("text"))).alias("word")
    )
    vocabulary = materialize(words.groupBy("lang", "word").count())
    lang_sizes = vocabulary.groupBy("lang").agg(F.expr("sum(count) AS size"))
    ranked_langs = lang_sizes.where(F.col("size") >= min_words).orderBy(
        F.desc("size"), "lang"
    )
    word_totals = dict(ranked_langs.limit(max_languages).collect())

    lang_filter = F.col("lang").isin(list(word_totals))
    by_frequency = [F.desc("count"), "word"]
    top_words = top_n_per_group(
        vocabulary.where(lang_filter), ["lang"], by_frequency, common_words, "rank"
    )
    top_word_rows = sorted(top_words.select("rank", "lang", "word", "count").collect())
    class_medians = sorted(_compute_median_shares(texts.where(lang_filter)).collect())

    def build_reference(lang: str) -> LanguageReference:
        counts = {
            word: count
            for _, row_lang, word, count in top_word_rows
            if row_lang == lang
        }
        class_bins = [
            share + 0.5 for _, row_lang, share in class_medians if row_lang == lang
        ]
        word_bins = [*counts.values(), word_totals[lang] - sum(counts.values())]
        return LanguageReference(
            lang,
            _normalize_counts(class_bins),
            list(counts),
            _normalize_counts(word_bins),
        )

    return list(map(build_reference, sorted(word_totals)))


def with_quality(
    docs: DataFrame,
    references: Sequence[LanguageReference],
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Add a ``quality`` struct with ``word_statistics``, language distances and pass/fail flags.

    ``base_failed`` is true if a text has too few words or too many repeated words. ``kept`` is true
    if it passes the base rules and both histogram checks. ``language`` is the reference with the
    smallest word distance, with ties broken alphabetically; the row's own ``lang`` is ignored. Null
    text is treated as empty and fails. Without references, the language and distances are null and
    only the base rules apply. Each row is scored independently on its full text.
    """

    def score_text(text: Column) -> Column:
        return evaluate_once(
            word_statistics(text),
            lambda stats: evaluate_once(
                _find_nearest_language(text, references),
                lambda nearest: _apply_quality_rules(stats, nearest, rules),
            ),
        )

    return docs.withColumn(
        "quality", evaluate_once(F.coalesce("text", F.lit("")), score_text)
    )


def js_distance(counts: Column, probabilities: Column) -> Column:
    """Return a histogram's Jensen-Shannon distance (0 to 1) to a distribution, or null if empty."""

    def kl_term(p: Column, q: Column) -> Column:
        return F.when(p == 0, 0.0).otherwise(p * F.log2(2 * p / (p + q)) / 2)

    def normalize(values: Column) -> Column:
        return evaluate_once(
            _array_sum(values),
            lambda total: F.transform(values, lambda n: F.try_divide(n, total)),
        )

    terms = F.zip_with(
        evaluate_once(counts, normalize),
        probabilities,
        lambda p, q: kl_term(p, q) + kl_term(q, p),
    )
    return F.sqrt(F.abs(_array_sum(terms)))


def _compute_median_shares(texts: DataFrame) -> DataFrame:
    """Compute the median share per character ``class`` and ``lang``, floored to basis points."""
    shares = evaluate_once(
        count_character_classes(F.col("text")),
        lambda counts: F.transform(
            counts, lambda count: F.floor(10_000.0 * count / _array_sum(counts))
        ),
    )
    text_shares = texts.select("lang", F.posexplode(shares).alias("class", "share"))
    histogram = text_shares.groupBy("class", "lang", "share").count()
    return compute_histogram_quantiles(
        histogram, ["class", "lang"], "share", "count", [50]
    ).drop("count")


def _find_nearest_language(
    text: Column, references: Sequence[LanguageReference]
) -> Column:
    """Return the nearest ``reference`` by word distance, both distances and ``size`` in words."""
    reference_array = F.from_json(
        F.lit(json.dumps(list(map(asdict, references)))), _REFERENCES_TYPE
    )
    vocabulary = sorted({word for reference in references for word in reference.words})

    def find_nearest_by_words(words: Column) -> Column:
        def score_reference(counts: Column, language: Column) -> Column:
            lang_counts = F.transform(
                language["words"], lambda word: F.nvl(counts[word], F.lit(0))
            )
            histogram = evaluate_once(
                lang_counts,
                lambda n: F.array_append(n, F.size(words) - _array_sum(n).cast("int")),
            )
            return F.struct(
                js_distance(histogram, language["word_shares"]).alias("word_distance"),
                language.alias("reference"),
                F.size(words).alias("size"),
            )

        counts = word_counts(F.filter(words, lambda word: word.isin(vocabulary)))
        return evaluate_once(
            counts,
            lambda n: F.array_min(
                F.transform(reference_array, lambda ref: score_reference(n, ref))
            ),
        )

    def with_class_distance(nearest: Column) -> Column:
        distance = js_distance(
            count_character_classes(text), nearest["reference"]["class_shares"]
        )
        return nearest.withField("class_distance", distance)

    return evaluate_once(
        evaluate_once(extract_alphabetic_words(text), find_nearest_by_words),
        with_class_distance,
    )


def _apply_quality_rules(stats: Column, nearest: Column, rules: QualityRules) -> Column:
    def exceeds_threshold(
        field: str,
        threshold: float,
        size: Column,
        min_size: int,
        num_bins: Column | int,
    ) -> Column:
        noise = rules.noise_allowance * (num_bins - 1) / (8 * log(2) * size)
        return F.when(
            size >= max(1, min_size), nearest[field] ** 2 > threshold**2 + noise
        )

    num_words = stats["n_words"]
    num_bins = F.size(nearest["reference"]["word_shares"])
    is_class_outlier = exceeds_threshold(
        "class_distance",
        rules.max_class_distance,
        num_words,
        rules.min_class_words,
        CLASS_COUNT,
    )
    is_word_outlier = exceeds_threshold(
        "word_distance",
        rules.max_word_distance,
        nearest["size"],
        rules.min_histogram_words,
        num_bins,
    )
    is_repetitive = 100 * stats["n_repeat_words"] > rules.max_repeat_percent * num_words
    base_failed = (num_words < rules.min_words) | is_repetitive
    return (
        stats.withField("base_failed", base_failed)
        .withField(
            "kept",
            ~base_failed & ~(is_class_outlier | is_word_outlier).eqNullSafe(True),
        )
        .withField("language", nearest["reference"]["lang"])
        .withField("class_distance", nearest["class_distance"])
        .withField("word_distance", nearest["word_distance"])
    )


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda total, value: total + value)


def _normalize_counts(counts: Sequence[int]) -> list[float]:
    return [count / sum(counts) for count in counts]
