"""Read and write job output tables, stored as plain Parquet so that other tools can read them."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from connrate.session import configured, map_concurrently
from connrate.sources.files import SharedPath
from connrate.sources.local import create_local_dataframe
from connrate.sources.readers import CATALOG_PREFIX

_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def read_table_or_empty(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read a Parquet table, or return an empty DataFrame if the path does not exist."""
    if not SharedPath(spark, path).exists():
        return create_local_dataframe(spark, [], schema)
    return spark.read.schema(schema).parquet(path)


def overwrite_table(df: DataFrame, output_dir: str, name: str) -> DataFrame:
    """Overwrite a table and read it back. A ``catalog:PREFIX`` location writes a managed table."""
    spark = df.sparkSession
    writer = df.write.mode("overwrite")
    if output_dir.startswith(CATALOG_PREFIX):
        table_name = output_dir.removeprefix(CATALOG_PREFIX) + name
        writer.saveAsTable(table_name)
        return spark.table(table_name)
    writer.parquet(f"{output_dir}/{name}")
    return read_table_or_empty(spark, f"{output_dir}/{name}", df.schema)


def append_to_table(df: DataFrame, path: str) -> DataFrame:
    """Append rows to a table and return the full table."""
    df.write.mode("append").parquet(path)
    return read_table_or_empty(df.sparkSession, path, df.schema)


@dataclass(frozen=True)
class PartitionedTable:
    """A Parquet table that is read and overwritten by the values of its first partition column."""

    spark: SparkSession
    path: str
    schema: StructType | str
    partition_by: tuple[str, ...]

    def read(self, partition_values: Collection | None = None) -> DataFrame:
        """Read the full table, or only the given partitions without listing files in the others."""
        if partition_values is None:
            paths = [self.path] if SharedPath(self.spark, self.path).exists() else []
        else:
            paths = self._folders_of(partition_values)
        if not paths:
            return create_local_dataframe(self.spark, [], self.schema)
        reader = self.spark.read.schema(self.schema).option("basePath", self.path)
        # Cap listing parallelism, as by default Spark launches one task per partition listed.
        with configured(
            self.spark,
            {_LISTING_PARALLELISM_KEY: self.spark.sparkContext.defaultParallelism},
        ):
            return reader.parquet(*paths)

    def append(self, df: DataFrame) -> None:
        """Append rows to their partitions."""
        df.write.mode("append").partitionBy(*self.partition_by).parquet(self.path)

    def replace(self, df: DataFrame, partition_values: Collection = ()) -> None:
        """Overwrite the partitions in ``df`` and truncate any others in ``partition_values``."""
        previous_files = self._files_of(partition_values)
        writer = df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy(*self.partition_by).parquet(self.path)
        stale_files = previous_files & self._files_of(partition_values)
        stale_dirs = {
            unquote(file.split("/")[-1 - len(self.partition_by)])
            for file in stale_files
        }
        empty_df = df.drop(*self.partition_by).limit(0)
        paths = [f"{self.path}/{name}" for name in stale_dirs]
        map_concurrently(
            self.spark, lambda path: empty_df.write.parquet(path, "overwrite"), paths
        )

    def _folders_of(self, partition_values: Collection) -> list[str]:
        requested = {f"{self.partition_by[0]}={value}" for value in partition_values}
        existing = requested and requested & SharedPath(self.spark, self.path).names()
        return [f"{self.path}/{name}" for name in sorted(existing)]

    def _files_of(self, partition_values: Collection) -> set[str]:
        return (
            set(self.read(partition_values).inputFiles()) if partition_values else set()
        )
