"""Remove long substrings from each document that also occur in an earlier document.

A large corpus cannot be indexed on a single machine, so Spark partitions it by content:

1. Split documents into fragments, such that equal windows have equal anchors.
2. Count the anchors alone, without the text, to find candidate duplicate fragments.
3. Shuffle only the candidates, by anchor. Tasks build run-length indexes of earlier fragments and
   probe them with later ones. A matching statistic covering a full window marks a duplicate.
4. Join the duplicate spans back to their documents.

Anchors are only partition keys; duplicates are confirmed by comparing bytes. The texts are shuffled
once, by ``doc_id``, and every step reuses that shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from connrate.functions.draws import uniform_draw
from connrate.limits import SUMMARY_ROWS
from connrate.llm.kernels.anchors import (
    census_parcels,
    cut_fragments,
    extract_fragments,
    shared_fragments,
)
from connrate.llm.kernels.earlier_matches import repeated_spans
from connrate.llm.tasks import map_sorted_groups
from connrate.session import MAX_PARTITIONS

_FRAGMENT_SCHEMA = "anchor bigint, doc_id bigint, start int, windows tinyint"

# Bytes of input text per anchor-counting bucket, and number of fragments matched per batch.
_BUCKET_BYTES = 32 << 20
_MATCH_BATCH_ROWS = 40_000

# An anchor is frequent if it occurs at least once per this many bytes of a task's input text.
_BYTES_PER_FREQUENT_ANCHOR = 256

# Expected number of occurrences of each frequent anchor in the skew detection sample.
_SAMPLED_HITS = 16


def remove_duplicate_substrings(docs: DataFrame, window: int = 50) -> DataFrame:
    """Remove every substring of ``window`` bytes that also occurs in a smaller ``doc_id``.

    Returns one row per document with ``doc_id``, ``n_bytes``, the maximal removed ``spans``
    (``start``, ``end`` as UTF-8 byte offsets) and the remaining bytes as ``kept``, which may contain
    partial multi-byte characters. Windows are matched against the original input and never cross
    document boundaries. Repeats within a single document are preserved.

    Null text is treated as empty. Rows with a null id are dropped, and rows that share an id are
    treated as one document with their lexicographically greatest text.
    """
    if window < 2:
        raise ValueError("a window has at least two bytes")
    spark = docs.sparkSession
    texts = docs.where("doc_id IS NOT NULL").selectExpr(
        "bigint(doc_id) AS doc_id", "binary(coalesce(text, '')) AS content"
    )
    total_bytes = texts.selectExpr("sum(length(content))").first()[0] or 0
    num_buckets = max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        ceil(total_bytes / _BUCKET_BYTES),
    )
    num_partitions = min(num_buckets, MAX_PARTITIONS)

    corpus = (
        texts.repartition(num_partitions, "doc_id")
        .groupBy("doc_id")
        .agg(F.max("content"))
    )
    corpus = corpus.toDF("doc_id", "content")
    # Skip matching for exact duplicates: they are removed whole and never hold a first occurrence.
    canonical_ids = corpus.groupBy(F.unhex(F.sha2("content", 256))).agg(
        F.expr("min(doc_id) AS doc_id")
    )
    canonical_ids = (
        canonical_ids.where("doc_id IS NOT NULL")
        .select("doc_id")
        .repartition(num_partitions, "doc_id")
    )

    skewed_anchors = _find_skewed_anchors(
        texts, window, total_bytes / num_buckets / _BYTES_PER_FREQUENT_ANCHOR
    )
    bucket_anchors = partial(
        census_parcels, window=window, buckets=num_buckets, frequent=skewed_anchors
    )
    candidates = (
        corpus.join(canonical_ids, "doc_id", "left_semi")
        .mapInArrow(bucket_anchors, "bucket int, parcel binary")
        .repartitionById(num_partitions, "bucket")
        .groupBy("bucket")
        .applyInArrow(shared_fragments, _FRAGMENT_SCHEMA)
        .repartition(num_partitions, "doc_id")
        .groupBy("doc_id")
        .agg(F.expr("collect_list(struct(anchor, start, windows)) AS wanted"))
    )
    fragments = corpus.join(candidates, "doc_id").mapInArrow(
        partial(cut_fragments, window=window),
        f"{_FRAGMENT_SCHEMA}, content binary, echoes array<int>",
    )
    matches = map_sorted_groups(
        fragments.repartition(num_partitions, "anchor"),
        ["anchor", "doc_id"],
        partial(repeated_spans, window=window),
        "doc_id bigint, start bigint, end bigint",
        _MATCH_BATCH_ROWS,
    )
    spans = _merged(matches.repartition(num_partitions, "doc_id"))
    flagged_docs = corpus.join(
        canonical_ids.withColumn("is_first", F.lit(True)), "doc_id", "left"
    )
    return _remove_spans(flagged_docs.join(spans, "doc_id", "left"), window)


def _find_skewed_anchors(
    texts: DataFrame, window: int, min_occurrences: float
) -> np.ndarray:
    """Find anchors that would overload a task. Like range bounds, they affect only partitioning."""

    def extract_anchors(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                [extract_fragments(batch, window)[0].view(np.int64)], ["anchor"]
            )

    sample_rate = _SAMPLED_HITS / max(min_occurrences, 8 * _SAMPLED_HITS)
    sample = texts.where(uniform_draw(["doc_id"], seed=0) < sample_rate)
    counts = (
        sample.mapInArrow(extract_anchors, "anchor bigint").groupBy("anchor").count()
    )
    top_anchors = counts.where(F.col("count") >= _SAMPLED_HITS).orderBy(
        F.desc("count"), "anchor"
    )
    anchor_table = top_anchors.limit(SUMMARY_ROWS.of(texts.sparkSession)).toArrow()
    return anchor_table["anchor"].to_numpy().view(np.uint64)


def _merged(matches: DataFrame) -> DataFrame:
    """Merge each document's overlapping or adjacent matches into a sorted ``spans`` array."""
    window_spec = Window.partitionBy("doc_id").orderBy("start")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    span_id = F.count_if(F.col("start") > F.col("reach")).over(
        window_spec.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        matches.withColumn("reach", prev_max_end)
        .withColumn("span", span_id)
        .groupBy("doc_id", "span")
        .agg(F.expr("min(start) AS start"), F.expr("max(end) AS end"))
        .groupBy("doc_id")
        .agg(F.expr("sort_array(collect_list(struct(start, end))) AS spans"))
    )


def _remove_spans(flagged_docs: DataFrame, window: int) -> DataFrame:
    full_span = "array(struct(0L AS start, bigint(length(content)) AS end))"
    exact_duplicate_spans = (
        f"filter({full_span}, span -> is_first IS NULL AND span.end >= {window})"
    )
    remaining_segments = """zip_with(
        array_prepend(spans.end, 0L),
        array_append(spans.start, n_bytes),
        (low, high) -> string(substring(content, int(low) + 1, int(high - low))))"""
    return flagged_docs.selectExpr(
        "doc_id",
        "content",
        "bigint(length(content)) AS n_bytes",
        f"nvl(spans, {exact_duplicate_spans}) AS spans",
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "spans",
        f"binary(concat_ws('', {remaining_segments})) AS kept",
    )
