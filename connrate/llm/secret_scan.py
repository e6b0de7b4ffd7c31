"""Detect credentials in text using known patterns and the variable names they are assigned to.

A lexer extracts assignments from source code, shell, JSON, YAML, INI and XML, including setters,
calls and name/value entries. It propagates constants through variables, concatenation and
interpolation, so ``a = "..."`` followed by ``db_password = a`` reports the literal. Spark scores
each constant by its target name and by the length and character mix of its value.
"""

from __future__ import annotations

import re

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from connrate.functions.binding import evaluate_once
from connrate.llm.kernels.assignments import (
    ASSIGNMENT_HINT_PATTERN,
    extract_assignments,
)
from connrate.llm.tasks import map_text_batches

# Patterns reported regardless of context, as (regex, minimum length of its last capture group).
_SECRET_PATTERNS = {
    "assign": (
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        8,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 16),
    "hex": (r"([0-9a-f]{32,})", 32),
}
PATTERN_KINDS = tuple(_SECRET_PATTERNS)
_KINDS = (*PATTERN_KINDS, "literal")

# Confidence that a variable holds a secret, based on its snake_case name. The first match applies.
_NAME_WEIGHTS = (
    (
        r"(^|_)public_|_(id|name|type|file|path|dir|url|uri|len|length|count|size|field|env)$",
        0.0,
    ),
    (
        r"pass(word|wd|phrase)|secret|credential|(api|private|access|signing|master)_?key",
        1.0,
    ),
    (
        r"(^|_)(token|pwd|pw|bearer|authorization|(encryption|license|session)_key)(_|$)",
        0.9,
    ),
    (r"(^|_)(pass|key|auth|salt|dsn|connection_string)$", 0.6),
)

_LEXED_TYPE = """struct<
    forms: array<struct<kind: string, start: bigint, end: bigint>>,
    assigned: array<struct<name: string, value: struct<
        length: bigint, kinds: int, quoted: boolean, placeholder: boolean,
        literals: array<struct<start: bigint, end: bigint>>>>>>"""


def with_secrets(docs: DataFrame, min_score: float = 0.5) -> DataFrame:
    """Add ``secrets``: spans with ``start``, ``kind``, ``end``, ``score`` and the target ``name``.

    Offsets are in code points, and the end is exclusive. The kinds are ``assign``, ``access`` and
    ``hex`` for pattern matches, which score 1, and ``literal`` for an assigned constant that scores
    at least ``min_score``. Spans are sorted by start, then by kind in the order above. Spans of
    different kinds may overlap. A literal assigned to several targets is reported once, with the
    highest score; ties go to the alphabetically last name.

    Each row is scanned independently in linear time. Null or empty text produces no spans.
    """
    lexed_type = to_arrow_type(StructType.fromDDL(_LEXED_TYPE))
    lexed = map_text_batches(
        lambda texts: pa.array(_lex(texts), lexed_type), _LEXED_TYPE
    )

    def build_spans(lex_result: Column) -> Column:
        pattern_spans = F.transform(
            lex_result["forms"],
            lambda match: _build_span(match, match["kind"], F.lit(1.0), F.lit(None)),
        )
        candidates = _keep_best_span_per_start(
            F.flatten(F.transform(lex_result["assigned"], _score_literals))
        )
        literal_spans = F.filter(candidates, lambda span: span["score"] >= min_score)
        sorted_spans = F.sort_array(F.concat(pattern_spans, literal_spans))
        return F.transform(sorted_spans, lambda span: span.dropFields("precedence"))

    return docs.withColumn("secrets", evaluate_once(lexed, build_spans))


def _lex(texts: pa.Array) -> list[tuple[list, list]]:
    """Extract pattern matches and assignments per text, using a fast Arrow regex as a prefilter."""

    def iter_matching_texts(pattern: str) -> zip:
        indices = pc.indices_nonzero(pc.match_substring_regex(texts, pattern))
        return zip(indices.to_pylist(), texts.take(indices).to_pylist(), strict=True)

    results = [([], []) for _ in range(len(texts))]
    for kind, (pattern, min_length) in _SECRET_PATTERNS.items():
        for i, text in iter_matching_texts(pattern):
            matches = re.finditer(pattern, text, re.ASCII)
            results[i][0].extend(
                (kind, *match.span())
                for match in matches
                if len(match[1]) >= min_length
            )
    for i, text in iter_matching_texts(ASSIGNMENT_HINT_PATTERN):
        results[i][1].extend(
            (name, tuple(value)) for name, value in extract_assignments(text)
        )
    return results


def _score_literals(assigned: Column) -> Column:
    name, value = assigned["name"], assigned["value"]
    return evaluate_once(
        F.round(_name_weight(name) * _value_weight(value), 3),
        lambda score: F.transform(
            value["literals"],
            lambda literal: _build_span(literal, F.lit("literal"), score, name),
        ),
    )


def _name_weight(name: Column) -> Column:
    def lookup_weight(snake_name: Column) -> Column:
        cases = (
            F.when(snake_name.rlike(pattern), weight)
            for pattern, weight in _NAME_WEIGHTS
        )
        return F.coalesce(*cases, F.lit(0.0))

    return evaluate_once(
        F.lower(F.regexp_replace(name, "(?<=[a-z0-9])(?=[A-Z])|[.-]", "_")),
        lookup_weight,
    )


def _value_weight(value: Column) -> Column:
    """Score a value by length and character mix, penalizing phrases, identifiers and placeholders."""
    has_whitespace = F.bit_get(value["kinds"], F.lit(4)) == 1
    is_alphabetic = value["kinds"] < 4
    num_char_classes = F.bit_count(value["kinds"].bitwiseAND(15))
    return (
        F.when(value["placeholder"] | (value["length"] < 6), 0.0)
        .when(has_whitespace | is_alphabetic & ~value["quoted"], 0.3)
        .otherwise(
            F.least(F.lit(1.0), 0.35 + 0.15 * num_char_classes + value["length"] / 100)
        )
    )


def _keep_best_span_per_start(spans: Column) -> Column:
    def keep_last_per_start(sorted_spans: Column) -> Column:
        return F.filter(
            sorted_spans,
            lambda span, i: ~span["start"].eqNullSafe(
                F.get(sorted_spans, i + 1)["start"]
            ),
        )

    return evaluate_once(F.sort_array(spans), keep_last_per_start)


def _build_span(offsets: Column, kind: Column, score: Column, name: Column) -> Column:
    """Build a span struct. The field order determines how spans are sorted."""
    return F.struct(
        offsets["start"].alias("start"),
        F.array_position(F.lit(list(_KINDS)), kind).alias("precedence"),
        kind.alias("kind"),
        offsets["end"].alias("end"),
        score.alias("score"),
        name.cast("string").alias("name"),
    )
