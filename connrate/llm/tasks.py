"""Broadcast and Arrow batching helpers for operators that run on Python workers."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from connrate.llm.kernels.texts import iter_text_slices


class _SelfContainedPickle:
    """Unpickles to the wrapped value. A plain broadcast would import its class on the executor."""

    def __init__(self, value: object) -> None:
        self._pickled = cloudpickle.dumps(value)

    def __reduce__(self) -> tuple:
        return pickle.loads, (self._pickled,)


def share(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast an object of bounded size. Each Python worker loads it once for many tasks."""
    return spark.sparkContext.broadcast(_SelfContainedPickle(value))


def map_text_batches(
    func: Callable[[pa.Array], pa.Array], return_type: str, text: Column | str = "text"
) -> Column:
    """Apply ``func`` to a text column as an Arrow UDF, in batches of about one megabyte."""

    def apply_in_slices(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[row_slice]) for row_slice in iter_text_slices(texts)]
        )

    return F.arrow_udf(apply_in_slices, return_type)(F.make_valid_utf8(text))


def map_sorted_groups(
    df: DataFrame,
    sort_cols: list[str],
    func: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
    batch_rows: int,
) -> DataFrame:
    """Sort each partition and apply ``func`` to batches of about ``batch_rows`` rows.

    Rows with the same value in the first of ``sort_cols`` are never split across batches. This suits
    many small groups, where the overhead of one call per group would dominate.
    """

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return map(func, _rebatch_by_key(batches, sort_cols[0], batch_rows))

    return df.sortWithinPartitions(*sort_cols).mapInArrow(process_partition, schema)


def _rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str, batch_rows: int
) -> Iterator[pa.RecordBatch]:
    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        while len(batch):
            rows_to_take = batch_rows - sum(map(len, buffer))
            if rows_to_take <= 0:
                same_group = pc.equal(batch[key], buffer[-1][key][-1])
                rows_to_take = same_group.true_count
            if rows_to_take:
                buffer.append(batch[:rows_to_take])
                batch = batch[rows_to_take:]
            else:
                yield pa.concat_batches(buffer)
                buffer = []
    if buffer:
        yield pa.concat_batches(buffer)
