"""Parse JSON responses from a model serving endpoint."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from connrate.functions.binding import evaluate_once

_STRICT_JSON_OPTIONS = {
    "allowNonNumericNumbers": "false",
    "allowSingleQuotes": "false",
    "columnNameOfCorruptRecord": "unreadable",
}
_END_MARKER = "end_of_response"


def parse_response_probabilities(response: Column) -> Column:
    """The probabilities of a made connection in ``{"predictions": [...]}``; null if unusable.

    An entry is a number, a list of class probabilities whose second one counts, or an object with
    either of those as its ``probability``. The first entry decides which form all must have.
    """

    def decode_by_format(first: Column) -> Column:
        has_probability_array = F.get_json_object(first, "$.probability").startswith(
            "["
        )
        return (
            F.when(
                first.startswith("["),
                _decode(response, in_object=False, per_class=True),
            )
            .when(
                ~first.startswith("{"),
                _decode(response, in_object=False, per_class=False),
            )
            .when(
                has_probability_array, _decode(response, in_object=True, per_class=True)
            )
            .otherwise(_decode(response, in_object=True, per_class=False))
        )

    decoded = evaluate_once(
        F.get_json_object(response, "$.predictions[0]"), decode_by_format
    )
    return evaluate_once(
        decoded, lambda values: F.when(_is_nonempty_without_nulls(values), values)
    )


def _decode(response: Column, in_object: bool, per_class: bool) -> Column:
    """Parse probabilities in the given entry format, with null for entries that have none."""
    value_type = "array<double>" if per_class else "double"
    entry_type = f"struct<probability: {value_type}>" if in_object else value_type
    schema = f"parts array<struct<predictions: array<{entry_type}>, {_END_MARKER}: int>>, unreadable string"
    # The parser ignores trailing content after the top-level object. To detect it, wrap the
    # response in an array that must contain only the response and an end marker.
    num_bytes = F.octet_length(response)
    end_marker = F.concat(
        F.lit(f',{{"{_END_MARKER}":'), num_bytes.cast("string"), F.lit("}]}")
    )
    envelope = F.concat(F.lit('{"parts":['), response, end_marker)

    def extract_probabilities(parsed: Column) -> Column:
        parts = parsed["parts"]
        is_complete = (F.size(parts) == 2) & (F.get(parts, 1)[_END_MARKER] == num_bytes)
        entries = F.get(parts, 0)["predictions"]
        values = entries["probability"] if in_object else entries
        if per_class:
            values = F.transform(
                values,
                lambda probs: F.when(
                    _is_nonempty_without_nulls(probs), F.get(probs, 1)
                ),
            )
        return F.when(parsed["unreadable"].isNull() & is_complete, values)

    return evaluate_once(
        F.from_json(envelope, schema, _STRICT_JSON_OPTIONS), extract_probabilities
    )


def _is_nonempty_without_nulls(values: Column) -> Column:
    """Check that an array is non-empty and has no nulls. Relies on nulls sorting first."""
    return F.get(F.sort_array(values), 0).isNotNull()
