"""Detect documents that contain exact or approximate matches of benchmark items.

Matching uses word-level edit distance (insertions, deletions and substitutions) and ignores case,
punctuation and whitespace. Item-sized windows are embedded with CGK random walks and looked up with
bit-sampling LSH. Walks are repeated until the measured recall at the maximum allowed distance meets
the target. Every candidate is then verified by exact edit distance, so there are no false
positives, and exact matches are never missed.

The index is distributed to the executors to avoid shuffling the documents.
"""

from __future__ import annotations

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from connrate.llm.kernels.edit_search import ItemIndex
from connrate.llm.tasks import map_text_batches, share
from connrate.sources.scratch import materialize, materialize_with_metrics

_LEAKS_TYPE = "array<struct<item: bigint, edits: int>>"


@dataclass(frozen=True)
class LeakSettings:
    """Match thresholds and index size limit for benchmark leak detection.

    An item of n words matches with up to floor(``edit_rate`` * n) edits. Items with fewer than
    ``min_words`` words are too short to indicate a leak and are ignored. A benchmark with more
    than ``index_bytes`` of text is searched in multiple passes over the documents.
    """

    edit_rate: float = 0.15
    recall: float = 0.95
    min_words: int = 5
    index_bytes: int = 16 << 20


def with_leaks(
    docs: DataFrame, benchmark: DataFrame, settings: LeakSettings = LeakSettings()
) -> DataFrame:
    """Add a ``leaks`` column of (``item``, ``edits``) matches, sorted by item.

    ``benchmark`` has the columns ``item_id`` and ``text``. Each document's full text is searched
    independently, and null or empty text has no leaks. Benchmark rows are deduplicated, and an item
    without an ID is reported as null.
    """
    annotated_doc = F.col("doc").withField("leaks", F.col("leaks")).alias("doc")
    return (
        _search_leaks(docs, benchmark, settings).select(annotated_doc).select("doc.*")
    )


def drop_leaks(
    docs: DataFrame, benchmark: DataFrame, settings: LeakSettings = LeakSettings()
) -> DataFrame:
    """Filter out documents with benchmark leaks, leaving the other rows unchanged."""
    return (
        _search_leaks(docs, benchmark, settings)
        .where("size(leaks) = 0")
        .select("doc.*")
    )


def _search_leaks(
    docs: DataFrame, benchmark: DataFrame, settings: LeakSettings
) -> DataFrame:
    """Return each input row as a ``doc`` struct alongside its ``leaks`` array."""
    df = docs.select(
        F.struct("*").alias("doc"), F.array().cast(_LEAKS_TYPE).alias("leaks")
    )
    items, chunk_ids = _chunk_benchmark(benchmark, settings.index_bytes)
    for pass_idx, chunk_id in enumerate(chunk_ids):
        matches = _build_leaks_column(
            items.where(F.col("portion") == chunk_id), settings
        )
        # Materialize between passes so that a task never holds multiple indexes at once.
        df = (materialize(df) if pass_idx else df).withColumn(
            "leaks", F.concat("leaks", matches)
        )
    return df.withColumn("leaks", F.sort_array("leaks"))


def _chunk_benchmark(
    benchmark: DataFrame, chunk_bytes: int
) -> tuple[DataFrame, list[int]]:
    """Split the distinct items into chunks that exceed ``chunk_bytes`` by at most one item."""
    items, total_bytes = materialize_with_metrics(
        benchmark.where("text IS NOT NULL")
        .selectExpr("bigint(item_id) AS item_id", "make_valid_utf8(text) AS text")
        .distinct(),
        "coalesce(sum(octet_length(text)), 0)",
    )
    num_buckets = 1 + total_bytes // (8 * chunk_bytes)
    bucket_window = Window.partitionBy("lane").orderBy("item_id", "text")
    byte_offset = F.sum(F.octet_length("text")).over(bucket_window) - F.octet_length(
        "text"
    )
    chunked = items.withColumn(
        "lane", F.pmod(F.xxhash64("item_id", "text"), num_buckets)
    ).withColumn(
        "portion", F.floor(byte_offset / chunk_bytes) * num_buckets + F.col("lane")
    )
    chunk_id_rows = chunked.select("portion").distinct().collect()
    return chunked, sorted(row.portion for row in chunk_id_rows)


def _build_leaks_column(items: DataFrame, settings: LeakSettings) -> Column:
    table = items.select("item_id", "text").toArrow()
    texts = table["text"].combine_chunks()
    index = ItemIndex(texts, settings.edit_rate, settings.recall, settings.min_words)
    shared_index = share(items.sparkSession, (index, table["item_id"].to_pylist()))

    def search_batch(texts: pa.Array) -> pa.Array:
        index, item_ids = shared_index.value
        leaks = [[] for _ in range(len(texts))]
        for (text_idx, item_idx), edits in index.search(texts).items():
            leaks[text_idx].append((item_ids[item_idx], edits))
        return pa.array(
            leaks, pa.list_(pa.struct({"item": pa.int64(), "edits": pa.int32()}))
        )

    return map_text_batches(search_batch, _LEAKS_TYPE, "doc.text")
