"""Small driver-side tables: static lookups and size-limited summaries."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.types import StructType

from connrate.limits import SUMMARY_ROWS


def collect_if_small(df: DataFrame) -> list[Row] | None:
    """Collect all rows to the driver, or return None if there are more than ``SUMMARY_ROWS``."""
    limit = SUMMARY_ROWS.of(df.sparkSession)
    rows = df.take(limit + 1)
    return rows if len(rows) <= limit else None


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from local rows, using Arrow to avoid starting a Python worker."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    columns = list(zip(*rows, strict=True)) or [()] * len(struct)
    return spark.createDataFrame(
        pa.table(list(map(pa.array, columns)), struct.names), struct
    )
