"""Union the monthly report tables in the catalog and assign an ID to every flight."""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from functools import reduce
from zlib import crc32

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from connrate.operators.clustering import Clustering
from connrate.operators.copies import collapse_duplicates, expand_duplicates
from connrate.rules import Period
from connrate.sources.schemas import CORE_COLUMNS, REPORTS, SchemaError

# Month abbreviations used in the monthly report table names.
MONTH_NAMES = (
    "jan",
    "feb",
    "mar",
    "apr",
    "may",
    "jun",
    "jul",
    "aug",
    "sep",
    "oct",
    "nov",
    "dec",
)

# Generated IDs occupy the lowest quarter of the bigint range. Each one packs a hash of the month
# label, a hash bucket within that month and a row number within that bucket.
_MONTH_BITS, _LANE_BITS, _NUMBER_BITS = 22, 8, 32
_LOWEST_ID = -(1 << 63)
_LOWEST_SUPPLIED_ID = -(1 << 62)

_BUCKET_OFFSET_COLUMN = "_connrate_lane_start"


def get_month_labels(period: Period) -> list[str]:
    """Return the labels of a period's monthly tables, such as ``2024_jan``."""
    return [f"{month.year}_{MONTH_NAMES[month.month - 1]}" for month in period.months()]


def get_month_table_names(
    prefix: str, labels: Sequence[str], bare_year: int | None = None
) -> dict[str, str]:
    """Map each label to the table name ``prefix + label``, omitting the year for ``bare_year``."""
    return {label: prefix + label.removeprefix(f"{bare_year}_") for label in labels}


def union_months(spark: SparkSession, tables: Mapping[str, str]) -> DataFrame:
    """Union monthly tables, keyed by label, by column name. ``report_month`` holds the label.

    Every table must have the core columns, which are cast to their declared types. Other columns
    are null for the months that lack them. ``supplied_id`` holds the source ``report_id``. Rows
    without one get a unique, deterministic ID that depends only on the rows of the same month.
    """
    if not tables:
        raise ValueError("name at least one month")
    validate_month_labels(tables)
    unioned_df = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True),
        (_read_month(spark, label, name) for label, name in tables.items()),
    )
    is_reserved = F.col("supplied_id") < _LOWEST_SUPPLIED_ID
    id_check = F.when(is_reserved, F.raise_error("report ids below -2^62 are reserved"))
    with_id_df = unioned_df.where("supplied_id IS NOT NULL")
    return with_id_df.withColumn(
        "report_id", id_check.otherwise(F.col("supplied_id"))
    ).unionByName(_with_new_ids(unioned_df.where("supplied_id IS NULL")))


def validate_month_labels(labels: Collection[str]) -> None:
    """Reject month labels whose hashes collide, as their generated IDs would overlap."""
    if len({crc32(label.encode()) % (1 << _MONTH_BITS) for label in labels}) < len(
        labels
    ):
        raise ValueError("two month labels have the same hash; rename one of them")


def _read_month(spark: SparkSession, label: str, name: str) -> DataFrame:
    if not spark.catalog.tableExists(name):
        raise SchemaError(f"the table {name} of the month {label} is missing")
    df = spark.table(name)
    source_columns = [column.lower() for column in df.columns]
    if missing := [column for column in CORE_COLUMNS if column not in source_columns]:
        raise SchemaError(
            f"table {name}: {'; '.join(f'{col} is missing' for col in missing)}"
        )
    types = {**REPORTS.optional, **CORE_COLUMNS}
    column_exprs = [
        (
            f"CAST({column} AS {types[column]}) AS {column}"
            if column in types
            else f"`{column}`"
        )
        for column in source_columns
        if column not in ("report_month", "report_id", "supplied_id")
    ]
    id_expr = f"bigint({'report_id' if 'report_id' in source_columns else 'NULL'}) AS supplied_id"
    return df.selectExpr(id_expr, *column_exprs).withColumn(
        "report_month", F.lit(label)
    )


def _with_new_ids(df: DataFrame) -> DataFrame:
    """Assign deterministic IDs by sorting on row values. The same sort collapses duplicates."""
    bucket = F.pmod(F.xxhash64(*CORE_COLUMNS), 1 << _LANE_BITS)
    month_hash = F.crc32("report_month") % (1 << _MONTH_BITS)
    offset = (
        F.shiftleft(F.shiftleft(month_hash, _LANE_BITS) + bucket, _NUMBER_BITS)
        + _LOWEST_ID
    )
    bucketed_df = df.withColumn(_BUCKET_OFFSET_COLUMN, offset)
    clustering = Clustering.of(
        bucketed_df, [_BUCKET_OFFSET_COLUMN], identity=list(CORE_COLUMNS)
    )
    window = Window.partitionBy(_BUCKET_OFFSET_COLUMN).orderBy(
        *sorted(bucketed_df.columns)
    )
    first_id = F.col(_BUCKET_OFFSET_COLUMN) + (
        F.sum("copies").over(window) - F.col("copies")
    )
    collapsed_df = (
        collapse_duplicates(bucketed_df, clustering)
        .withColumn("report_id", first_id)
        .drop(_BUCKET_OFFSET_COLUMN)
    )
    expanded_df = expand_duplicates(collapsed_df, clustering)
    return expanded_df.withColumn("report_id", F.expr("report_id + copy")).drop("copy")
