"""Serving jobs that do not require a trained model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from connrate.functions.arithmetic import sum_columns
from connrate.functions.features import LAYOVER
from connrate.operators.itineraries import (
    expand_by_layover,
    menus,
    get_valid_itineraries,
)
from connrate.operators.legs import Timetable
from connrate.operators.tally import count_connections
from connrate.rules import DEFAULT_ADVICE, DEFAULT_RULES, ConnectionRules, LayoverAdvice
from connrate.sources.readers import (
    read_examples,
    read_lookups,
    read_reports,
    read_table,
)
from connrate.sources.schemas import SCENARIOS
from connrate.sources.scratch import materialize_lookup


def selection_menus(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the airports and carriers that a traveller can choose, as sorted display labels.

    Only codes that appear as an origin or a carrier in the training data are included.
    """
    train, _ = read_examples(spark, data_dir)
    return menus(read_lookups(spark, data_dir), train)


def scenario_grid(
    spark: SparkSession,
    data_dir: str,
    *,
    rules: ConnectionRules = DEFAULT_RULES,
    advice: LayoverAdvice = DEFAULT_ADVICE,
) -> DataFrame:
    """Expand each valid itinerary into one model input row per layover in the grid.

    A row is flagged ``extrapolated`` if its layover is outside the training range.
    """
    itineraries = get_valid_itineraries(read_table(spark, data_dir, SCENARIOS))
    return expand_by_layover(itineraries, advice.grid).selectExpr(
        "scenario_id",
        LAYOVER,
        *itineraries.drop("scenario_id").columns,
        f"{LAYOVER} NOT BETWEEN {rules.min_layover} AND {rules.max_layover} AS extrapolated",
    )


def historical_safe_layover(
    spark: SparkSession,
    data_dir: str,
    *,
    rules: ConnectionRules = DEFAULT_RULES,
    advice: LayoverAdvice = DEFAULT_ADVICE,
    band: int = 15,
    min_pairs: int = 10,
) -> DataFrame:
    """Estimate each itinerary's safe layover from historical connections for its hub and carrier.

    The safe layover is the shortest band with at least ``min_pairs`` connections and a success rate
    above ``advice.threshold``. If no band qualifies, the fallback is used and ``reached`` is false.
    """
    timetable = Timetable.flown(read_reports(spark, data_dir))
    legs = timetable.legs(
        rules, inbound=[F.expr("op_unique_carrier AS carrier")]
    ).known("carrier")
    is_safe = f"pairs >= {min_pairs} AND made / pairs > {advice.threshold}D"
    history = materialize_lookup(
        count_connections(legs, "hub", "carrier", "layover_band", band=band)
        .groupBy("hub", "carrier")
        .agg(
            *sum_columns("pairs"),
            F.expr(f"min(layover_band) FILTER (WHERE {is_safe}) AS safe"),
        )
    )
    requests = read_table(spark, data_dir, SCENARIOS).select(
        "scenario_id", "hub", "carrier"
    )
    return (
        requests.distinct()
        .join(history, ["hub", "carrier"], "left")
        .selectExpr(
            "scenario_id",
            "coalesce(pairs, 0) AS history_pairs",
            f"coalesce(safe, {advice.fallback}) AS safe_layover",
            "safe IS NOT NULL AS reached",
        )
    )
