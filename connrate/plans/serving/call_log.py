"""Parse and analyse the model responses in the serving endpoint's call log."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from connrate.functions.responses import parse_response_probabilities
from connrate.operators.itineraries import with_safe_layover
from connrate.rules import DEFAULT_ADVICE, LayoverAdvice
from connrate.session import ensure_parallelism
from connrate.sources.readers import read_table
from connrate.sources.schemas import ENDPOINT_CALLS
from connrate.sources.scratch import materialize_with_metrics, resolve_output_dir
from connrate.sources.tables import overwrite_table

_log = logging.getLogger(__name__)


def decode_endpoint_responses(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    advice: LayoverAdvice = DEFAULT_ADVICE,
) -> DataFrame:
    """Parse logged responses, in any supported JSON format, into one probability per layover.

    Calls with an unusable response are written to ``unusable_calls`` along with the raw response.
    """
    calls = _read_calls_with_curve(spark, data_dir, advice).selectExpr(
        "call_id", "curve", "if(curve IS NULL, response, NULL) AS response"
    )
    decoded, unusable_count = materialize_with_metrics(
        calls.distinct(), "count_if(curve IS NULL)"
    )
    output_path = resolve_output_dir(spark, output_dir)
    overwrite_table(
        decoded.where("curve IS NULL").drop("curve"), output_path, "unusable_calls"
    )
    _log.info(
        "%d calls have an unusable response; see %s/unusable_calls",
        unusable_count,
        output_path,
    )
    return decoded.selectExpr("call_id", "posexplode(curve) AS (place, p1)").selectExpr(
        "call_id",
        f"{advice.grid.start} + {advice.grid.step} * place AS layover_mins",
        "p1",
    )


def served_safe_layover(
    spark: SparkSession, data_dir: str, *, advice: LayoverAdvice = DEFAULT_ADVICE
) -> DataFrame:
    """Derive the safe layover served for each call, and whether it was the fallback value.

    ``falls_back`` flags curves that no longer meet the safety threshold at some longer layover.
    """
    outcome_expr = "CASE WHEN reached THEN 'reached' WHEN NOT reached THEN 'default' ELSE 'unusable' END"
    return (
        with_safe_layover(_read_calls_with_curve(spark, data_dir, advice), advice)
        .selectExpr(
            "call_id", f"{outcome_expr} AS outcome", "safe_layover", "falls_back"
        )
        .distinct()
    )


def _read_calls_with_curve(
    spark: SparkSession, data_dir: str, advice: LayoverAdvice
) -> DataFrame:
    calls = read_table(spark, data_dir, ENDPOINT_CALLS).select("call_id", "response")
    curve = F.slice(
        parse_response_probabilities(F.col("response")), 1, len(advice.grid)
    )
    return ensure_parallelism(calls).withColumn("curve", curve)
