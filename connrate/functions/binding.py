"""Let-binding for reusing an expensive subexpression within a column expression."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row, no matter how often ``func`` references it.

    A separate column does not guarantee this: the optimizer may inline its definition into a
    filter or into the lambda of a higher-order array function.
    """
    return F.transform(F.array(value), lambda bound: func(bound))[0]
