"""Strict parsing of individual CSV lines.

Spark's CSV reader tolerates malformed quoting and accepts numbers such as ``1e3`` or ``+5``. Loads
that quarantine malformed lines need to reject these, so the grammar is defined explicitly here.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Possessive quantifiers keep the regex engine from recursing, regardless of field length.
_FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",]*+)'
_NUMBER_PATTERNS = {"int": r"-?[0-9]{1,9}+", "double": r"-?[0-9]{1,9}+(?:\.[0-9]++)?"}


def split_fields(line: Column) -> Column:
    """Split a CSV line into unquoted fields, or return null if its quoting is malformed."""
    terminated = F.concat(line, F.lit(","))
    fields = F.regexp_extract_all(terminated, F.lit(rf"({_FIELD_PATTERN}),"), 1)
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        terminated.rlike(rf"\A(?:{_FIELD_PATTERN},)++\z"), F.transform(fields, _unquote)
    )


def are_plain_numbers(column_types: Mapping[str, str]) -> Column:
    """Check that each string column is empty or a plain decimal of its type, 'int' or 'double'."""
    pattern = ",".join(
        f"(?:{_NUMBER_PATTERNS[dtype]})?" for dtype in column_types.values()
    )
    return F.concat_ws(",", *column_types).rlike(rf"\A{pattern}\z")


def _unquote(field: Column) -> Column:
    unquoted = F.replace(
        F.substr(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.startswith('"'), unquoted).otherwise(field)
