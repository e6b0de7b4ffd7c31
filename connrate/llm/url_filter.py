"""Allow or block pages by rules on the host and path of their URL.

Spark generates the candidate rule keys for each URL and hashes them with xxhash64. Tasks probe a
memory-mapped array of the rules' sorted digests by binary search, and confirm each hit against the
stored rule. The pages are not shuffled.
"""

from __future__ import annotations

from uuid import uuid4

import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from connrate.functions.binding import evaluate_once
from connrate.llm.kernels.arrays import lengths_to_offsets
from connrate.llm.kernels.digest_array import (
    ENTRY_BYTES,
    DigestArray,
    serialize_digests,
)
from connrate.operators.skew import salted_left_join
from connrate.sources.files import SharedPath
from connrate.sources.scratch import (
    materialize,
    materialize_with_metrics,
    create_scratch_dir,
)

_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def with_url_verdict(
    pages: DataFrame,
    rules: DataFrame,
    default: str = "allow",
    max_index_bytes: int = 256 << 20,
) -> DataFrame:
    """Add ``url_verdict``: the ``host`` and ``path`` of ``url``, its ``rule`` and ``verdict``.

    ``rules`` has ``host``, ``path`` (empty, null or starting with a slash) and ``verdict``, 'allow'
    or 'block'; rows without a host or a valid verdict are ignored. A rule matches its host and all
    subdomains if its path is a prefix of the URL's path. The longest match takes precedence, and
    'block' wins ties. If nothing matches, the rule is null and the verdict is ``default``.

    The host runs from the first ``://`` to ``/``, ``?`` or ``#``, with A-Z lower-cased, and the
    path from there to ``?`` or ``#``. Both are empty for a null URL or one without ``://``. Every
    row gets a verdict, including duplicates. If the digest array would exceed ``max_index_bytes``,
    the rules are joined instead of being sent to every executor, with the same result.
    """
    rule_key = F.concat(_ascii_lower(F.col("host")), F.coalesce("path", F.lit("")))
    entries, index_bytes, depths, lengths = materialize_with_metrics(
        rules.where("host != '' AND verdict IN ('allow', 'block')")
        .groupBy(rule_key.alias("key"))
        .agg(
            F.expr("max(verdict) AS value"),
            F.expr("max(size(split(host, '[.]'))) AS depth"),
            F.expr("max(length(coalesce(path, ''))) AS length"),
        ),
        f"coalesce(sum(octet_length(key) + octet_length(value) + {ENTRY_BYTES}), 0)",
        "collect_set(depth)",
        "collect_set(length)",
    )
    regex = "://([^/?#]*)([^?#]*)"
    host, path = (
        F.regexp_extract(F.coalesce("url", F.lit("")), regex, group) for group in (1, 2)
    )
    parsed = pages.select(F.struct("*"), _ascii_lower(host), path).toDF(
        "page", "host", "path"
    )
    match_rules = (
        _match_by_digest_array if index_bytes <= max_index_bytes else _match_by_join
    )
    matched = match_rules(parsed, _build_candidate_keys(depths, lengths), entries)
    verdict = F.coalesce("best.verdict", F.lit(default)).alias("verdict")
    annotated = F.col("page").withField(
        "url_verdict", F.struct("host", "path", "best.rule", verdict)
    )
    return matched.select(annotated.alias("page")).select("page.*")


def _build_candidate_keys(depths: list[int], lengths: list[int]) -> Column:
    """Combine each host suffix with each path prefix, for the depths and lengths used by rules."""

    def sizes_up_to(sizes: list[int], limit: Column) -> Column:
        return evaluate_once(
            limit, lambda n: F.filter(F.lit(sizes).cast("array<int>"), lambda s: s <= n)
        )

    host_depth = F.size(F.split("host", "[.]"))
    domains = F.transform(
        sizes_up_to(depths, host_depth),
        lambda depth: F.call_function("substring_index", "host", F.lit("."), -depth),
    )
    path_prefixes = F.transform(
        sizes_up_to(lengths, F.length("path")), lambda size: F.left("path", size)
    )
    return evaluate_once(
        path_prefixes,
        lambda paths: F.flatten(
            F.transform(
                domains,
                lambda domain: F.transform(paths, lambda p: F.concat(domain, p)),
            )
        ),
    )


def _match_by_digest_array(
    parsed: DataFrame, possible: Column, entries: DataFrame
) -> DataFrame:
    spark = parsed.sparkSession
    filename = f"url-rules-{uuid4().hex}.arrow"
    index_file = SharedPath(
        spark, f"{create_scratch_dir(spark, 'url-rules')}/{filename}"
    )
    hashed = entries.select(F.xxhash64("key").alias("digest"), "key", "value")
    index_file.write_bytes(serialize_digests(hashed.orderBy("digest").toArrow()))
    spark.sparkContext.addFile(str(index_file))

    def lookup_verdicts(digests: pa.Array, keys: pa.Array) -> pa.Array:
        values = DigestArray(SparkFiles.get(filename)).lookup(
            digests.flatten(), keys.flatten()
        )
        return pa.ListArray.from_arrays(
            lengths_to_offsets(keys.value_lengths().to_numpy()), values
        )

    digests = F.transform("keys", lambda key: F.xxhash64(key))
    verdicts = F.arrow_udf(lookup_verdicts, "array<string>")(digests, "keys")
    best_match = F.array_max(F.zip_with("keys", verdicts, _rule_priority))
    return parsed.withColumn("keys", possible).withColumn("best", best_match)


def _match_by_join(
    parsed: DataFrame, possible: Column, entries: DataFrame
) -> DataFrame:
    distinct_urls = parsed.select("host", "path").distinct()
    candidates = materialize(distinct_urls.withColumn("key", F.explode(possible)))
    joined = salted_left_join(candidates, entries, ["key"], F.concat("host", "path"))
    best_match = F.max(_rule_priority(F.col("key"), F.col("value"))).alias("best")
    best_per_url = joined.groupBy("host", "path").agg(best_match)
    return salted_left_join(parsed, best_per_url, ["host", "path"], F.to_json("page"))


def _rule_priority(rule: Column, verdict: Column) -> Column:
    """Return a struct that sorts higher for higher-priority rules, or null if there is no match."""
    priority = F.struct(
        F.length(rule).alias("size"), verdict.alias("verdict"), rule.alias("rule")
    )
    return F.when(verdict.isNotNull(), priority)


def _ascii_lower(host: Column) -> Column:
    return F.translate(host, _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower())
