"""Deterministic pseudorandom numbers derived from a seed and a row hash.

Unlike ``rand`` and ``DataFrame.sample``, they do not depend on partitioning or input order, so a
task retried after an executor failure samples exactly the same rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

_MANTISSA_BITS = 53


def row_hash(keys: Sequence[str], seed: int = 0) -> Column:
    """Return a 64-bit hash of the key columns, including a null indicator for each."""
    hash_inputs = ", ".join(f"{key}, {key} IS NULL" for key in keys)
    return F.expr(f"xxhash64({seed}L, {hash_inputs})")


def uniform_draw(keys: Sequence[str], seed: int) -> Column:
    """Return a uniform value in [0, 1), independent across rows with different ``keys``."""
    return (
        F.shiftrightunsigned(row_hash(keys, seed), 64 - _MANTISSA_BITS)
        * 2.0**-_MANTISSA_BITS
    )
