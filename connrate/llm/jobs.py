"""Jobs that run each operator over a full table in a data directory and return a compact report.

Texts, spans and token ids are summarized as counts and digests so that runs are easy to compare.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from connrate.llm.decontamination import with_leaks
from connrate.llm.inputs import (
    BENCHMARK,
    DOCUMENTS,
    PAGES,
    TOXICITY_THRESHOLD,
    is_held_out,
    get_pseudonym_key,
    load_tokenizer_json,
    load_training_labels,
)
from connrate.llm.packing import ID_BYTES, pack_documents
from connrate.llm.pseudonyms import pseudonymize
from connrate.llm.quality import fit_references, with_quality
from connrate.llm.secret_scan import PATTERN_KINDS, with_secrets
from connrate.llm.sharding import SlotMapStore, plan_shards, rebalance, with_placement
from connrate.llm.simhash import find_near_duplicate_groups
from connrate.llm.substring_dedup import remove_duplicate_substrings
from connrate.llm.toxicity import fit_toxicity, with_toxicity
from connrate.llm.url_filter import with_url_verdict
from connrate.sources.local import create_local_dataframe
from connrate.sources.readers import read_table
from connrate.sources.scratch import materialize, resolve_output_dir

# Default URL rules as (verdict, host, path prefix).
URL_RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity using a model trained without the held-out labels."""
    docs_df = read_table(spark, data_dir, DOCUMENTS)
    model = fit_toxicity(docs_df, load_training_labels(spark, data_dir))
    return with_toxicity(docs_df, model).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "toxicity.score",
        (F.col("toxicity.score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
        "toxicity.evidence",
    )


def shard_assignments(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    shard_count: int = 16,
) -> DataFrame:
    """Assign each document a shard and position, balancing bytes and co-locating identical texts.

    The slot map is stored in ``output_dir``. Later runs rebalance it and write a new version.
    """
    records_df = materialize(
        read_table(spark, data_dir, DOCUMENTS).selectExpr(
            "doc_id",
            "coalesce(octet_length(text), 0) + 1L AS size",
            "crc32(coalesce(text, '')) AS text_crc32",
            "xxhash64(coalesce(text, '')) AS group_key",
        )
    )
    store = SlotMapStore(spark, f"{resolve_output_dir(spark, output_dir)}/slot_maps")
    if latest_map := store.get():
        slot_map = rebalance(latest_map, records_df, shard_count)
    else:
        slot_map = plan_shards(records_df, shard_count)
    store.add(slot_map)
    return with_placement(records_df, slot_map).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "placement.shard",
        "placement.position AS slot",
        "int(NULL) AS grown_shard",
        "placement.virtual_slot",
        f"{slot_map.version} AS map_version",
    )


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the lowest id in its near-duplicate group."""
    return find_near_duplicate_groups(
        read_table(spark, data_dir, DOCUMENTS)
    ).selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, *, tokenizer_path: str | None = None
) -> DataFrame:
    """Pack all documents into training sequences and return the location of each piece."""
    docs_df = read_table(spark, data_dir, DOCUMENTS)
    sequences_df = pack_documents(docs_df, load_tokenizer_json(tokenizer_path))
    ids_expr = (
        f"substring(input_ids, int({ID_BYTES} * offset + 1), int({ID_BYTES} * length))"
    )
    return sequences_df.select("*", F.inline("pieces")).selectExpr(
        "doc_id",
        "start",
        "length",
        f"crc32({ids_expr}) AS ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "window",
        "step_id",
        "rank",
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the secrets in each document. The digest covers only ``PATTERN_KINDS`` matches."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column | str) -> Column:
        formatted = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(formatted, ",")

    return with_secrets(read_table(spark, data_dir, DOCUMENTS)).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in PATTERN_KINDS
        ),
        F.sha2(format_spans(filter_by_kind(*PATTERN_KINDS)), 256).alias("base_sha256"),
        format_spans("secrets").alias("spans"),
    )


def removed_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate substrings against earlier documents and report removal stats per document."""
    return remove_duplicate_substrings(
        read_table(spark, data_dir, DOCUMENTS)
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def url_verdicts(
    spark: SparkSession,
    data_dir: str,
    *,
    url_rules: Sequence[tuple[str, str, str]] = URL_RULES,
) -> DataFrame:
    """Allow or block each page using the longest matching URL rule, defaulting to allow."""
    rules_df = create_local_dataframe(
        spark, url_rules, "verdict string, host string, path string"
    )
    pages_df = read_table(spark, data_dir, PAGES).select("page_id", "url")
    return with_url_verdict(pages_df, rules_df).select("page_id", "url_verdict.*")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assess document quality using word counts and distance from the corpus's languages."""
    docs_df = read_table(spark, data_dir, DOCUMENTS)
    return with_quality(docs_df, fit_references(docs_df)).select("doc_id", "quality.*")


def pseudonymized_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with PII pseudonymized, along with the replacement spans."""
    docs_df = read_table(spark, data_dir, DOCUMENTS)
    return pseudonymize(docs_df, get_pseudonym_key(spark), spans_as="spans").selectExpr(
        "doc_id", "text", "bigint(size(spans)) AS n_replaced", "spans"
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the benchmark items found in each document and their edit distances."""
    docs_df, benchmark_df = (
        read_table(spark, data_dir, table) for table in (DOCUMENTS, BENCHMARK)
    )
    return with_leaks(docs_df.select("doc_id", "text"), benchmark_df).selectExpr(
        "doc_id",
        "size(leaks) > 0 AS contaminated",
        "bigint(size(leaks)) AS n_items",
        "array_min(leaks.edits) AS min_edits",
        "leaks",
    )
