"""Helpers for comparing results."""

from __future__ import annotations

import math
import os
import re
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import numpy as np
from pyspark.sql import DataFrame

from connrate import limits
from connrate.plans.definitions import with_shared_relations

# Limits low enough that the synthetic tables trigger the code paths for hot keys and large groups.
LOW_LIMITS_CONF = {
    limits.CROWDED_LEGS.key: 14,
    limits.TILE_LEGS.key: 12,
    limits.TALLY_CELLS.key: 20,
    limits.TASK_ROWS.key: 150,
    limits.MATRIX_AIRPORTS.key: 4,
}

# Prevent summaries from being collected to the driver or broadcast.
NO_COLLECT_OR_BROADCAST_CONF = {
    limits.SUMMARY_ROWS.key: 1,
    "spark.sql.autoBroadcastJoinThreshold": -1,
}

_SPARK_TYPES = {
    "BIGINT": "bigint",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "DOUBLE": "double",
    "DOUBLE[]": "array<double>",
    "INTEGER": "int",
    "INTEGER[]": "array<int>",
    "TIMESTAMP": "timestamp_ntz",
    "VARCHAR": "string",
}


def get_test_data_dir(scale: str) -> str:
    """Return the directory of the shared test tables for a scale factor."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def run_sql(
    data_dir: str | Path, sql: str
) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Run a DuckDB query over ``data_dir`` and return its (column, Spark type) pairs and rows."""
    with duckdb.connect() as conn:
        for table in Path(data_dir).glob("*.parquet"):
            source = table / "*.parquet" if table.is_dir() else table
            conn.execute(f"CREATE VIEW {table.stem} AS SELECT * FROM '{source}'")
        result = conn.sql(sql)
        types = [_SPARK_TYPES.get(str(dtype), str(dtype)) for dtype in result.types]
        return list(zip(result.columns, types, strict=True)), result.fetchall()


def fetch_sql_rows(data_dir: str | Path, sql: str) -> list[tuple]:
    """Return the rows of a query that may reference the shared relations, such as ``pairs``."""
    return run_sql(data_dir, with_shared_relations(sql))[1]


def assert_matches_sql(df: DataFrame, data_dir: str | Path, sql: str) -> None:
    """Assert that the DataFrame has the same columns, types and rows as the query result."""
    expected_dtypes, expected_rows = run_sql(data_dir, sql)
    assert df.dtypes == expected_dtypes
    assert_same_rows(collect_tuples(df), expected_rows)


def collect_tuples(df: DataFrame) -> list[tuple]:
    """Collect all rows as plain tuples."""
    return list(
        zip(*(column.to_pylist() for column in df.toArrow().columns), strict=True)
    )


def count_shuffles_with_column(df: DataFrame, column: str) -> int:
    """Count the planned shuffles that include ``column``. Call before ``df`` is executed."""
    explain = df.sparkSession._jvm.PythonSQLUtils.explainString
    plan = explain(df._jdf.queryExecution(), "formatted")
    exchange_inputs = re.findall(r"\(\d+\) Exchange\nInput \[\d+\]: (.*)", plan)
    return sum(bool(re.search(rf"\b{column}#", columns)) for columns in exchange_inputs)


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that rows match in any order, counting duplicates, within floating-point tolerance."""
    actual, expected = (
        sorted(map(tuple, rows), key=_row_sort_key) for rows in (actual, expected)
    )
    for got, wanted in zip(actual, expected, strict=False):
        assert got == wanted or _is_close(got, wanted), f"got {got}, expected {wanted}"
    assert len(actual) == len(expected)


def assert_plausible_count(count: int, expected: float) -> None:
    """Assert that a sample size is within about five standard deviations of the expected size."""
    assert abs(count - expected) <= 5 * math.sqrt(expected) + 3


def reference_roc_auc(labels: Sequence[int], scores: Sequence[float]) -> float:
    """Compute ROC AUC by comparing the scores of every positive-negative pair."""
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    return (
        float(np.sign(scores[labels == 1, None] - scores[labels == 0]).mean() + 1) / 2
    )


def _row_sort_key(row: tuple) -> tuple:
    non_float_key = [
        (value is None, str(value)) for value in row if not isinstance(value, float)
    ]
    return non_float_key, [
        float(f"{value:.8g}") for value in row if isinstance(value, float)
    ]


def _is_close(got: object, wanted: object) -> bool:
    if isinstance(got, list | tuple) and isinstance(wanted, list | tuple):
        return len(got) == len(wanted) and all(map(_is_close, got, wanted))
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-11)
    return got == wanted
