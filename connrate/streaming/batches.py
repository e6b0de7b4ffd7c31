"""Stream a table and write its rows exactly once, regardless of batch boundaries or replays."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from connrate.sources.files import SharedPath
from connrate.sources.local import create_local_dataframe
from connrate.sources.readers import get_table_path
from connrate.sources.schemas import TableSchema
from connrate.sources.tables import PartitionedTable

type Transformation = Callable[[DataFrame], DataFrame]

# Input bytes per core in each micro-batch, used when files_per_batch is not set.
_BYTES_PER_CORE = 512 << 20


def read_stream(
    spark: SparkSession, data_dir: str, table: TableSchema, files_per_batch: int | None
) -> DataFrame:
    """Read an input table's files as a stream, using its declared schema."""
    path = get_table_path(data_dir, table)
    if SharedPath(spark, path).is_file():
        # The file source treats a plain path as a directory, but accepts a glob matching one file.
        path = f"{path[:-1]}[{path[-1]}]"
    reader = spark.readStream.schema(table.ddl).option("maxFileAge", "36500d")
    if files_per_batch:
        return reader.option("maxFilesPerTrigger", files_per_batch).parquet(path)
    batch_bytes = _BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    return reader.option("maxBytesPerTrigger", batch_bytes).parquet(path)


def run_batches(
    stream: DataFrame, folder: str, handle: Callable[[DataFrame, int], None]
) -> None:
    """Call ``handle`` with each available micro-batch and its ID, checkpointing under ``folder``.

    On restart, an interrupted batch is replayed with the same rows and batch ID.
    """
    writer = stream.writeStream.foreachBatch(handle).trigger(availableNow=True)
    writer.option(
        "checkpointLocation", f"{folder}/checkpoint"
    ).start().awaitTermination()


def infer_output_schema(prepare: Transformation, stream: DataFrame) -> StructType:
    """Infer the output schema of ``prepare`` from an empty batch, since it may run Spark jobs."""
    return prepare(
        create_local_dataframe(stream.sparkSession, [], stream.schema)
    ).schema


def to_month_key(column: str) -> Column:
    """Derive the ``month`` partition key as yyyymm, or 0 for a null date."""
    return F.expr(f"coalesce(year({column}) * 100 + month({column}), 0) AS month")


class BatchIncrement(NamedTuple):
    """A micro-batch's previously unseen rows and the month partitions that the batch affects."""

    rows: DataFrame
    months: list[int]


class BatchTable:
    """A table partitioned by ``month`` and ``batch``, the micro-batch ID.

    Writes are idempotent: a replayed batch overwrites its own partitions.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType | str
    ) -> None:
        ddl = schema if isinstance(schema, str) else schema.toDDL()
        self._table = PartitionedTable(
            spark, path, f"{ddl}, batch bigint", ("month", "batch")
        )

    def read(self, months: Sequence[int] | None = None) -> DataFrame:
        """Read the full table, or only the given months."""
        return self._table.read(months)

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Write a micro-batch to its partitions."""
        self._table.replace(
            df.hint("rebalance", "month").withColumn("batch", F.lit(batch_id))
        )

    def unseen(
        self, df: DataFrame, keys: Sequence[str], batch_id: int
    ) -> BatchIncrement:
        """Drop exact duplicates and rows whose ``keys`` were written by an earlier batch.

        The table scan is pruned to the batch's months and its min/max range of the first key.
        """
        key_ranges = df.groupBy("month").agg(F.min(keys[0]), F.max(keys[0])).collect()
        if not key_ranges:
            return BatchIncrement(df, [])
        months, min_keys, max_keys = zip(*key_ranges, strict=True)
        in_range = F.col(keys[0]).between(min(min_keys), max(max_keys))
        seen_df = self.read(months).where(f"batch < {batch_id}").where(in_range)
        return BatchIncrement(
            df.distinct().join(seen_df, list(keys), "left_anti"), list(months)
        )

    def add_unseen(
        self, df: DataFrame, keys: Sequence[str], batch_id: int
    ) -> BatchIncrement:
        """Write the rows returned by ``unseen`` and read them back."""
        new_df, months = self.unseen(df, keys, batch_id)
        self.write(new_df, batch_id)
        return BatchIncrement(self.read(months).where(f"batch = {batch_id}"), months)


@dataclass(frozen=True)
class RunningTotals:
    """Incremental aggregates by ``group`` over a stream that is deduplicated on ``keys``.

    ``prepare`` transforms a micro-batch into the rows to aggregate, including their ``month``.
    ``measures`` maps each measure name to its SQL aggregate and the function that merges its
    partial aggregates. ``finish`` transforms the merged aggregates into result rows.
    """

    prepare: Transformation
    keys: Sequence[str]
    group: Sequence[str]
    measures: Mapping[str, tuple[str, str]]
    finish: Transformation

    def keep_current(self, stream: DataFrame, folder: str) -> DataFrame:
        """Update the result table after each available micro-batch, and return it.

        Each batch writes partial aggregates of its new rows. The affected months are then rebuilt
        from the partial aggregates of all batches, which are much smaller than the input rows.
        """
        spark = stream.sparkSession
        empty_df = create_local_dataframe(
            spark, [], infer_output_schema(self.prepare, stream)
        )
        empty_totals_df = self._totals_of(empty_df)
        seen_table = BatchTable(spark, f"{folder}/seen", empty_df.schema)
        increments_table = BatchTable(
            spark, f"{folder}/increments", empty_totals_df.schema
        )
        schema = self.finish(empty_totals_df).schema
        result_table = PartitionedTable(spark, f"{folder}/result", schema, ("month",))

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            new_df, months = seen_table.add_unseen(
                self.prepare(batch_df), self.keys, batch_id
            )
            increments_table.write(self._totals_of(new_df), batch_id)
            updated_df = self.finish(self._merged(increments_table.read(months)))
            result_table.replace(updated_df.hint("rebalance", "month"))

        run_batches(stream, folder, process_batch)
        return result_table.read().drop("month")

    def _totals_of(self, df: DataFrame) -> DataFrame:
        agg_exprs = [
            f"{aggregate} AS {name}" for name, (aggregate, _) in self.measures.items()
        ]
        return df.groupBy("month", *self.group).agg(*map(F.expr, agg_exprs))

    def _merged(self, totals: DataFrame) -> DataFrame:
        merge_exprs = [
            f"{merge}({name}) AS {name}" for name, (_, merge) in self.measures.items()
        ]
        return totals.groupBy("month", *self.group).agg(*map(F.expr, merge_exprs))
