"""Definitions of the seven connection features, the label and the predicted class.

The expressions operate on a pair of legs: inbound flight A (``arr_minute``, ``arr_actual``, columns
suffixed ``_a``) and outbound flight B (``dep_minute``, ``dep_actual``, columns suffixed ``_b``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Model inputs, in feature vector order.
CATEGORY_FEATURES = ("op_unique_carrier_a", "origin_a", "dest_a")
NUMERIC_FEATURES = (
    "hub_congestion_hour",
    "travel_month",
    "scheduled_layover_mins",
    "is_same_airline",
)
FEATURES = CATEGORY_FEATURES + NUMERIC_FEATURES
LAYOVER = "scheduled_layover_mins"
LABEL = "made_connection"

# Columns of the gold training and test tables, in schema order.
NUMERIC_GOLD_COLUMNS = (
    "is_same_airline",
    "hub_congestion_hour",
    "travel_month",
    "scheduled_layover_mins",
    LABEL,
)
GOLD_COLUMNS = CATEGORY_FEATURES + NUMERIC_GOLD_COLUMNS


def layover_minutes() -> Column:
    """Return the whole minutes between A's scheduled arrival and B's scheduled departure."""
    return F.expr("dep_minute - arr_minute")


def made_connection(transfer: int) -> Column:
    """Return 1 if B departed at least ``transfer`` minutes after A landed, 0 if not or unknown."""
    return F.expr(f"if(dep_actual >= arr_actual + {transfer}, 1, 0)")


def same_airline(
    carrier_a: str = "op_unique_carrier_a", carrier_b: str = "op_unique_carrier_b"
) -> Column:
    """Return 1 if both carriers are non-null and equal, otherwise 0."""
    return F.expr(f"if({carrier_a} = {carrier_b}, 1, 0)")


def predicted_label(score: str = "p1") -> Column:
    """Return 1 if the success probability is strictly above 0.5, otherwise 0. Nulls propagate."""
    return F.expr(f"int({score} > 0.5D)")
