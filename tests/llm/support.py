"""Synthetic documents for testing the corpus operators."""

from __future__ import annotations

import random
from collections.abc import Iterable
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from connrate.sources.local import create_local_dataframe

_SYLLABLES = "ba ke li mo nu ra se ti vo zu fé gö".split()
_RARE_WORDS = ["".join(parts) for parts in product(_SYLLABLES, repeat=3)]
_COMMON_WORDS = "the of and to a in".split()

# Names that the operators use for output and intermediate columns.
CONFLICTING_COLUMNS = """
    anchor best cell content count counts doc draw family fingerprint host keys lane leaks n_rows
    page path placement pool quality rank record row score secrets shard spans start toxic toxicity
    node url_verdict virtual_slot word""".split() + ["odd.name"]


def make_text(seed: int, num_words: int = 80) -> str:
    """Generate seeded random sentences in which about a third of the words are stop words."""
    rng = random.Random(seed)
    words = [
        rng.choice(_COMMON_WORDS if rng.random() < 0.3 else _RARE_WORDS)
        for _ in range(num_words)
    ]
    sentences = (
        " ".join(words[i : i + 12]).capitalize() for i in range(0, num_words, 12)
    )
    return ". ".join(sentences) + "."


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Create a DataFrame of ``doc_id`` and ``text``, plus a string column per conflicting name."""
    return with_conflicting_columns(
        create_local_dataframe(spark, list(rows), "doc_id bigint, text string")
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Coalesce to two partitions and add each conflicting column with the value 'extra'."""
    return df.coalesce(2).select(
        "*", *(F.lit("extra").alias(name) for name in CONFLICTING_COLUMNS)
    )


def assert_extra_columns_preserved(df: DataFrame, *replaced: str) -> None:
    """Assert that column names are unique and conflicting columns are intact, unless replaced."""
    assert len(set(df.columns)) == len(df.columns)
    row = df.first()
    assert all(
        row[name] == "extra" for name in CONFLICTING_COLUMNS if name not in replaced
    )
