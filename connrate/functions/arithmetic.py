"""Numeric column expressions shared across reports."""

from __future__ import annotations

from pyspark.sql import Column, Window
from pyspark.sql import functions as F


def sum_columns(*columns: str) -> list[Column]:
    """Return a sum aggregate for each column, keeping its name. Empty input sums to 0."""
    return [F.expr(f"coalesce(sum({name}), 0) AS {name}") for name in columns]


def ratio_or_zero(numerator: str, denominator: str) -> Column:
    """Divide two SQL expressions, returning 0 when the denominator is 0."""
    return F.expr(f"coalesce(try_divide({numerator}, {denominator}), 0D)")


def share_of_group_total(column: str, *group_cols: str) -> Column:
    """Return each row's share of its group total. Intended for summaries with small groups."""
    return F.try_divide(column, F.sum(column).over(Window.partitionBy(*group_cols)))


def success_rate() -> Column:
    """Return the connection success rate, ``made`` divided by ``pairs``."""
    return F.expr("made / pairs AS success_rate")
