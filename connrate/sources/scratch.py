"""Materialize intermediate results to shared storage so that they survive executor loss."""

from __future__ import annotations

import tempfile
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from connrate.limits import SUMMARY_ROWS
from connrate.sources.files import TemporaryFolder

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named in ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="connrate-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def create_scratch_dir(spark: SparkSession, purpose: str) -> str:
    """Create a directory under the checkpoint directory that lasts until the application ends."""
    return str(TemporaryFolder(spark, get_checkpoint_dir(spark), purpose))


def resolve_output_dir(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir``, falling back to a scratch directory for a trial run."""
    return str(output_dir) if output_dir else create_scratch_dir(spark, "output")


def materialize(rows: DataFrame) -> DataFrame:
    """Compute a DataFrame once and truncate its lineage via temporary Parquet files."""
    spark = rows.sparkSession
    path = create_scratch_dir(spark, "step")
    rows.write.mode("append").parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_with_metrics(
    rows: DataFrame, *agg_exprs: str
) -> tuple[DataFrame, *tuple[Any, ...]]:
    """Materialize a DataFrame and return it with the values of the given SQL aggregates."""
    materialized_df = materialize(rows)
    return materialized_df, *materialized_df.selectExpr(*agg_exprs).first()


def broadcast_if_small(rows: DataFrame, row_count: int) -> DataFrame:
    """Add a broadcast hint if ``row_count`` is at most ``SUMMARY_ROWS``.

    Larger DataFrames use a shuffle join, where adaptive query execution handles skewed keys.
    """
    return (
        F.broadcast(rows) if row_count <= SUMMARY_ROWS.of(rows.sparkSession) else rows
    )


def materialize_lookup(rows: DataFrame) -> DataFrame:
    """Materialize the smaller side of a join and broadcast it if it is within the row limit."""
    return broadcast_if_small(*materialize_with_metrics(rows, "count(*)"))
