"""Pack tokenized documents into training sequences of several context sizes.

Short documents are cheaper to train on in short windows, so each goes to the smallest tier it fits
in. Gaps in long windows are filled from the shorter tiers. Sequences of the same tier and similar
attention cost are then batched into steps that all have the same number of tokens.

One shuffle hash-partitions the documents into pools of bounded size, and each pool is tokenized and
packed within a task. Token ids are never shuffled, and the result does not depend on the input
partitioning. Heavily duplicated rows are spread across many pools to avoid skew.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import accumulate
from math import ceil

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from connrate.llm.kernels.tiers import pack_pool
from connrate.llm.kernels.tokens import TextEncoder
from connrate.llm.tasks import share
from connrate.operators.copies import collapse_duplicates
from connrate.session import MAX_PARTITIONS
from connrate.sources.scratch import broadcast_if_small, materialize_with_metrics

ID_BYTES = 4

# Estimated size of a row in its pool, with a fixed overhead because even empty text yields a piece.
_ROW_BYTES = "(coalesce(octet_length(text), 0) + 16)"

# Duplicate rows are grouped into runs, sized so that at least this many fit in a pool.
_RUNS_PER_POOL = 16

_SEQUENCES_SCHEMA = """
    sequence_id bigint, window int, step_id bigint, rank int, input_ids binary,
    pieces array<struct<
        doc_id: bigint, start: bigint, length: bigint, doc_tokens: bigint, offset: bigint>>"""


@dataclass(frozen=True)
class PackingSettings:
    """Window sizes, end-of-document token id and number of data-parallel ranks.

    The longest window sets each rank's token budget per step. A pool holds about ``pool_bytes`` of
    text and produces at most one partially filled sequence.
    """

    windows: tuple[int, ...] = (512, 1024, 2048, 4096)
    end_id: int = 2
    ranks: int = 8
    pool_bytes: int = 8 << 20

    def __post_init__(self) -> None:
        is_ascending = list(self.windows) == sorted(set(self.windows))
        if not is_ascending or any(
            size < 1 or self.windows[-1] % size for size in self.windows
        ):
            raise ValueError(
                "the windows must ascend, and each must divide the longest"
            )


def pack_documents(
    docs: DataFrame, tokenizer_json: str, settings: PackingSettings = PackingSettings()
) -> DataFrame:
    """Tokenize and pack documents, returning one row per sequence.

    ``tokenizer_json`` is the content of a ``tokenizers`` file. ``input_ids`` holds the token ids as
    little-endian unsigned 32-bit integers, without padding. Each entry in ``pieces`` maps
    ``length`` tokens from ``start`` in a document to ``offset`` in the sequence.

    Every token is in exactly one piece, regardless of text length. A null or empty text yields only
    the end-of-document token. All rows are packed, including duplicates and rows with a null
    ``doc_id``; ties in length are broken by ``doc_id``.
    """
    encoder = share(docs.sparkSession, TextEncoder(tokenizer_json))
    schema = StructType.fromDDL(_SEQUENCES_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def pack(pool: pa.Table) -> pa.Table:
        return pa.Table.from_pylist(
            _build_sequences(pool, encoder.value, settings), arrow_schema
        )

    return (
        _assign_pools(docs, settings.pool_bytes)
        .groupBy("pool")
        .applyInArrow(pack, schema)
    )


def _assign_pools(docs: DataFrame, pool_bytes: int) -> DataFrame:
    """Return each ``doc_id`` and ``text`` with its assigned ``pool``, partitioned by pool.

    Duplicate rows hash to the same pool, and random assignment would change on task retry. Skewed
    duplicates are therefore counted, split into salted runs, and expanded again after the shuffle.
    """
    rows = docs.selectExpr("bigint(doc_id) AS doc_id", "make_valid_utf8(text) AS text")
    runs = rows.selectExpr("*", "xxhash64(doc_id, text) AS draw", "1L AS copies")
    run_bytes = pool_bytes // _RUNS_PER_POOL
    key_sizes, total_bytes, hot_key_count = materialize_with_metrics(
        runs.groupBy("draw").agg(
            F.expr(f"sum({_ROW_BYTES}) AS bytes"),
            F.expr(f"count(*) > 1 AND sum({_ROW_BYTES}) > {run_bytes} AS is_heavy"),
        ),
        "coalesce(sum(bytes), 1)",
        "count_if(is_heavy)",
    )
    if hot_key_count:
        hot_keys = broadcast_if_small(
            key_sizes.where("is_heavy").select("draw"), hot_key_count
        )
        groups = collapse_duplicates(runs.join(hot_keys, "draw", "left_semi"))
        runs = runs.join(hot_keys, "draw", "left_anti").unionByName(
            _split_into_runs(groups, run_bytes)
        )
    pool_count = ceil(total_bytes / pool_bytes)
    return (
        runs.selectExpr(
            f"int(pmod(draw, {pool_count})) AS pool", "doc_id", "text", "copies"
        )
        .repartitionById(min(pool_count, MAX_PARTITIONS), "pool")
        .withColumn("copy", F.expr("explode(sequence(1L, copies))"))
        .drop("copies", "copy")
    )


def _split_into_runs(groups: DataFrame, run_bytes: int) -> DataFrame:
    """Split each duplicate group into runs of about ``run_bytes``, salting ``draw`` per run."""
    sized = groups.withColumn(
        "most", F.expr(f"greatest(1L, {run_bytes}L div {_ROW_BYTES})")
    )
    return sized.withColumn(
        "first", F.expr("explode(sequence(0L, copies - 1, most))")
    ).selectExpr(
        "doc_id",
        "text",
        "xxhash64(draw, first) AS draw",
        "least(most, copies - first) AS copies",
    )


def _build_sequences(
    pool: pa.Table, encoder: TextEncoder, settings: PackingSettings
) -> list[dict]:
    pool = pool.sort_by([("doc_id", "ascending"), ("text", "ascending")])
    base_id = pool["pool"][0].as_py() << 32
    doc_ids = pool["doc_id"].to_pylist()
    end_token = settings.end_id.to_bytes(ID_BYTES, "little")
    token_ids = [
        encoded + end_token for encoded in encoder.encode(pool["text"].combine_chunks())
    ]
    lengths = [len(encoded) // ID_BYTES for encoded in token_ids]

    rows = []
    for window, step, rank, pieces in pack_pool(
        lengths, settings.windows, settings.ranks
    ):
        offsets = accumulate((piece.length for piece in pieces), initial=0)
        parts = (
            token_ids[doc][ID_BYTES * start : ID_BYTES * (start + size)]
            for size, doc, start in pieces
        )
        rows.append(
            {
                "sequence_id": base_id + len(rows),
                "window": window,
                "step_id": base_id + step,
                "rank": rank,
                "input_ids": b"".join(parts),
                "pieces": [
                    (doc_ids[doc], start, size, lengths[doc], offset)
                    for (size, doc, start), offset in zip(pieces, offsets, strict=False)
                ],
            }
        )
    return rows
