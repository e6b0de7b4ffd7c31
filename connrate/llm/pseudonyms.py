"""Replace personal data (PII) with keyed, format-preserving pseudonyms.

Card numbers, IBANs, phone numbers, social security numbers, IP addresses, dates and email local
parts are validated and then permuted among the valid values of their format by a Feistel network.
For a given key, the mapping is collision-free and consistent across documents and runs, with no
lookup table stored. It runs in a single pass over the texts, without a shuffle.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from connrate.llm.kernels.feistel import KeyedShift
from connrate.llm.kernels.personal_formats import replace_personal_data
from connrate.llm.tasks import map_text_batches

_SPANS_TYPE = "array<struct<kind: string, start: bigint, end: bigint>>"
_REPLACED_TYPE = f"struct<text: string, spans: {_SPANS_TYPE}>"


def pseudonymize(docs: DataFrame, key: bytes, spans_as: str | None = None) -> DataFrame:
    """Pseudonymize PII in ``text``, optionally recording the replaced spans in ``spans_as``.

    Each span has a ``kind`` and ``start`` and ``end`` offsets in code points. Text length is
    preserved. Null and empty texts, values that fail validation and all other columns are
    unchanged. When valid values overlap, the leftmost is replaced. Rows are processed
    independently, so duplicate rows remain identical. All representations of a value get the same
    pseudonym, except that numeric dates and dates with a month name are separate formats.
    """
    return _apply_keyed_shift(docs, key, 1, spans_as)


def depseudonymize(docs: DataFrame, key: bytes) -> DataFrame:
    """Reverse ``pseudonymize``. Anyone with the key can do this, so it must be kept secret.

    Pseudonyms are detected in the same way as original values. One that happens to form another
    valid value with adjacent digits, such as a grouped card number following a year, is misparsed
    and is not restored.
    """
    return _apply_keyed_shift(docs, key, -1, None)


def _apply_keyed_shift(
    docs: DataFrame, key: bytes, step: int, spans_as: str | None
) -> DataFrame:
    if not key:
        raise ValueError("the key must not be empty")
    replaced = _build_replacement_column(KeyedShift(key, step))
    columns = {"text": F.coalesce(replaced["text"], "text")}
    if spans_as:
        columns[spans_as] = F.coalesce(replaced["spans"], F.array().cast(_SPANS_TYPE))
    return docs.withColumns(columns)


def _build_replacement_column(shift: KeyedShift) -> Column:
    """Build a struct column holding the replaced text and its spans.

    Texts without a digit or an @ stay in the JVM and yield null.
    """
    arrow_type = to_arrow_type(StructType.fromDDL(_REPLACED_TYPE))

    def replace(texts: pa.Array) -> pa.Array:
        replaced = [
            text and replace_personal_data(text, shift) for text in texts.to_pylist()
        ]
        return pa.array(replaced, arrow_type)

    return map_text_batches(
        replace, _REPLACED_TYPE, F.when(F.col("text").rlike("[0-9@]"), F.col("text"))
    )
