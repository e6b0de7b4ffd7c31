"""Prepare requested itineraries for scoring and find the safe layover on each layover curve."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from connrate.functions.features import LAYOVER
from connrate.rules import LayoverAdvice


def menus(lookups_df: DataFrame, train_df: DataFrame) -> DataFrame:
    """Return lookup entries for the training origins and carriers, numbered by display label."""
    train_codes_df = train_df.selectExpr(
        "stack(2, 'airport', origin_a, 'carrier', op_unique_carrier_a) AS (kind, code)"
    ).distinct()
    entries_df = lookups_df.join(
        train_codes_df, ["kind", "code"], "left_semi"
    ).distinct()
    window = Window.partitionBy("kind").orderBy(F.asc_nulls_last("label"), "code")
    return entries_df.selectExpr("*", "code || ' - ' || name AS label").select(
        "kind",
        F.row_number().over(window).alias("menu_position"),
        "code",
        "name",
        "label",
    )


def get_valid_itineraries(scenarios_df: DataFrame, *extra_columns: str) -> DataFrame:
    """Return the distinct valid requests with ``scenario_id`` and all features except the layover.

    A null ``same_airline`` defaults to 1.
    """
    itineraries_df = scenarios_df.selectExpr(
        "scenario_id",
        "carrier AS op_unique_carrier_a",
        "origin AS origin_a",
        "hub AS dest_a",
        "coalesce(same_airline, 1) AS is_same_airline",
        "hub_departure_hour AS hub_congestion_hour",
        "travel_month",
        *extra_columns,
    )
    return itineraries_df.where(
        """op_unique_carrier_a IS NOT NULL AND origin_a IS NOT NULL AND dest_a IS NOT NULL
           AND is_same_airline IN (0, 1)
           AND hub_congestion_hour BETWEEN 0 AND 23
           AND travel_month BETWEEN 1 AND 12"""
    ).distinct()


def expand_by_layover(itineraries_df: DataFrame, layovers: Iterable[int]) -> DataFrame:
    """Explode each itinerary into one complete model input row per layover."""
    literals = ", ".join(f"{minutes}D" for minutes in layovers)
    return itineraries_df.selectExpr("*", f"explode(array({literals})) AS {LAYOVER}")


def with_safe_layover(curves_df: DataFrame, advice: LayoverAdvice) -> DataFrame:
    """Find the first safe layover in ``curve``, the probabilities for a prefix of the layover grid.

    Adds ``safe_layover``; ``reached``, false if the fallback was used; ``p1_at_safe``; and
    ``falls_back``, true if a longer layover becomes unsafe again. All are null for a null curve.
    """
    is_safe = f"p -> p > {advice.threshold}D"
    first_safe_position = (
        f"int(array_position(transform(curve, {is_safe}), true)) AS place"
    )
    safe_layover = f"{advice.grid.start} + {advice.grid.step} * (place - 1)"
    stays_safe = f"forall(slice(curve, place, size(curve)), {is_safe})"
    return curves_df.selectExpr("*", first_safe_position).selectExpr(
        *curves_df.columns,
        f"if(place = 0, {advice.fallback}, {safe_layover}) AS safe_layover",
        "place > 0 AS reached",
        "get(curve, place - 1) AS p1_at_safe",
        f"if(place = 0, false, NOT {stays_safe}) AS falls_back",
    )
