"""Read input tables from a directory of Parquet tables or from the Spark catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from connrate.sources.schemas import (
    AIRPORTS,
    CARRIERS,
    EXAMPLES,
    REPORTS,
    SCORES,
    TableSchema,
)

CATALOG_PREFIX = "catalog:"
GOLD_PREFIX = "gold:"


def get_table_path(data_dir: str, schema: TableSchema) -> str:
    """Return the path of a table's Parquet file or directory under ``data_dir``."""
    return f"{data_dir}/{schema.name}.parquet"


def read_table(spark: SparkSession, data_dir: str, schema: TableSchema) -> DataFrame:
    """Read an input table and validate it against its declared schema.

    ``data_dir`` is a directory, or ``catalog:PREFIX`` for the catalog tables and views whose names
    start with that prefix, as in ``catalog:flights.``.
    """
    location = str(data_dir).removeprefix(GOLD_PREFIX)
    if location.startswith(CATALOG_PREFIX):
        return schema.conform(
            spark.table(location.removeprefix(CATALOG_PREFIX) + schema.name)
        )
    return schema.conform(spark.read.parquet(get_table_path(location, schema)))


def read_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the on-time reports, the input to most jobs."""
    return read_table(spark, data_dir, REPORTS)


def read_all_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labelled examples.

    If ``data_dir`` starts with ``gold:``, union the train and test tables that
    ``build_gold_tables`` wrote to that location.
    """
    if not str(data_dir).startswith(GOLD_PREFIX):
        return read_table(spark, data_dir, EXAMPLES)
    location = data_dir.removeprefix(GOLD_PREFIX)
    if location.startswith(CATALOG_PREFIX):
        prefix, read = location.removeprefix(CATALOG_PREFIX), spark.table
    else:
        prefix, read = f"{location}/", spark.read.parquet
    train_df, test_df = (
        read(f"{prefix}{split}_gold").selectExpr("*", f"'{split}' AS data_split")
        for split in ("train", "test")
    )
    return EXAMPLES.conform(train_df.unionByName(test_df))


def read_examples(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the labelled examples and return the train and test splits."""
    examples = read_all_examples(spark, data_dir)
    return examples.where("data_split = 'train'"), examples.where("data_split = 'test'")


def read_labelled_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the holdout scores, excluding rows with a null label or score."""
    scores = read_table(spark, data_dir, SCORES)
    return scores.where("made_connection IS NOT NULL AND p1 IS NOT NULL")


def read_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the airport and carrier lookups into one table of ``kind``, ``code`` and ``name``."""
    airports = read_table(spark, data_dir, AIRPORTS).selectExpr(
        "'airport' AS kind", "code", "name"
    )
    carriers = read_table(spark, data_dir, CARRIERS).selectExpr(
        "'carrier'", "code", "description"
    )
    return airports.union(carriers)
