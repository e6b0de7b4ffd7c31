"""Counts that describe one text, as expressions that need neither Python nor a shuffle."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from connrate.functions.binding import evaluate_once

_WORD_CHARACTER = r"[^\x20\x09-\x0D]"

# Classes of characters: small and caseless letters, blanks, punctuation of sentences, capitals,
# digits, and marks of emphasis. Whatever is left, the symbols, is one more class.
_CHARACTER_CLASSES = (
    r"[a-z\p{Ll}\p{Lo}\p{Lm}\p{M}]",
    r"[\s\p{Z}]",
    r"""[.,;:'"()\p{Pd}\p{Pi}\p{Pf}\x{3001}\x{3002}\x{FF0C}]""",
    r"[\p{Lu}\p{Lt}]",
    r"\p{N}",
    r"[!?]",
)
CLASS_COUNT = len(_CHARACTER_CLASSES) + 1


def word_statistics(text: Column, window: int = 5) -> Column:
    """A struct of counts over the words, which ASCII white space separates. The text is not null.

    ``n_dup_lines`` counts the lines with a word that equal an earlier line. ``n_repeat_words``
    counts the words in runs of ``window`` words that occur twice or more, the first time included.
    """

    def repeats(lines: Column) -> Column:
        return F.size(lines) - F.size(F.array_distinct(lines))

    def counts(words: Column) -> Column:
        lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(_WORD_CHARACTER))
        measured = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")),
            "n_dup_lines": evaluate_once(lines, repeats),
            "n_repeat_words": F.when(
                F.size(words) > window, _count_repeated_words(words, window)
            ),
        }
        return F.struct(
            *(
                F.nvl(count, F.lit(0)).cast("bigint").alias(name)
                for name, count in measured.items()
            )
        )

    return evaluate_once(
        F.regexp_extract_all(text, F.lit(f"{_WORD_CHARACTER}+"), 0), counts
    )


def count_character_classes(
    text: Column, classes: Sequence[str] = _CHARACTER_CLASSES
) -> Column:
    """The number of characters in each class, which is sought in what the earlier ones left."""
    if not classes:
        return F.array(F.length(text))
    return evaluate_once(
        F.regexp_replace(text, f"{classes[0]}+", ""),
        lambda rest: F.array_prepend(
            count_character_classes(rest, classes[1:]), F.length(text) - F.length(rest)
        ),
    )


def extract_alphabetic_words(text: Column) -> Column:
    """The runs of letters, in lower case."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{M}]+"), 0)


def word_counts(words: Column) -> Column:
    """A map from each of the words to how often it occurs."""

    def between_run_ends(ordered: Column) -> Column:
        places = F.transform(
            ordered,
            lambda word, at: F.when(~word.eqNullSafe(F.get(ordered, at + 1)), at + 1),
        )
        return evaluate_once(
            F.array_compact(places),
            lambda ends: F.map_from_arrays(
                F.transform(ends, lambda end: F.get(ordered, end - 1)),
                F.transform(
                    ends, lambda end, at: end - F.nvl(F.get(ends, at - 1), F.lit(0))
                ),
            ),
        )

    return evaluate_once(F.sort_array(words), between_run_ends)


def _count_repeated_words(words: Column, window: int) -> Column:
    """Windows are sorted by a short hash, and only those that share one are compared as text."""

    def words_from(start: Column) -> list[Column]:
        return [F.get(words, start + step) for step in range(window)]

    def hash_and_start(start: Column) -> Column:
        return F.shiftleft(F.hash(*words_from(start)).cast("bigint"), 32) + start

    def text_and_start(packed: Column) -> Column:
        start = packed.bitwiseAND(0x7FFFFFFF).cast("int")
        return F.struct(
            F.concat_ws(" ", *words_from(start)).alias("text"), start.alias("start")
        )

    def covered(starts: Column) -> Column:
        steps = F.transform(
            starts, lambda s, at: F.least(F.lit(window), F.get(starts, at + 1) - s)
        )
        return F.aggregate(steps, F.lit(0), lambda total, step: total + step)

    hashed = F.transform(F.sequence(F.lit(0), F.size(words) - window), hash_and_start)
    suspects = F.transform(
        _filter_to_duplicate_keys(hashed, lambda each: F.shiftright(each, 32)),
        text_and_start,
    )
    return evaluate_once(
        F.sort_array(
            _filter_to_duplicate_keys(suspects, lambda each: each["text"])["start"]
        ),
        covered,
    )


def _filter_to_duplicate_keys(
    values: Column, key: Callable[[Column], Column]
) -> Column:
    """The values whose ``key``, by which they sort, is also that of another value."""

    def twins(ordered: Column) -> Column:
        def has_twin(value: Column, at: Column) -> Column:
            return key(value).isin(
                key(F.get(ordered, at - 1)), key(F.get(ordered, at + 1))
            )

        return F.filter(ordered, has_twin)

    return evaluate_once(F.sort_array(values), twins)
