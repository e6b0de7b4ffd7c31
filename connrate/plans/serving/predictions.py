"""Batch inference and export jobs for saved models.

Each job takes the ``model_path`` of a model saved by a training job. If it is omitted, the job
first trains a model on the stored examples with the given ``encoding`` and saves it.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from connrate.functions.features import LABEL
from connrate.models.encoding import Encoding
from connrate.models.export import portable_score, to_portable
from connrate.models.scoring import LayoverAdvisor, score
from connrate.models.store import load_model, get_model_dir, save_model
from connrate.models.training import BOOSTED_TREES, LabelledDataset
from connrate.operators.gold import build_feature_legs, with_features
from connrate.operators.itineraries import get_valid_itineraries, with_safe_layover
from connrate.operators.legs import Timetable
from connrate.operators.pairing import pair_legs
from connrate.portable import PortableModel
from connrate.rules import (
    DEFAULT_ADVICE,
    DEFAULT_PERIODS,
    DEFAULT_RULES,
    DEFAULT_SAMPLING,
    ConnectionRules,
    GoldSampling,
    LayoverAdvice,
    Periods,
)
from connrate.sources.files import SharedPath
from connrate.sources.readers import read_examples, read_reports, read_table
from connrate.sources.schemas import SCENARIOS
from connrate.sources.scratch import resolve_output_dir
from connrate.sources.tables import overwrite_table


def load_or_train_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    model_path: str | None,
    encoding: Encoding,
) -> PipelineModel:
    """Load the model at ``model_path``, or train, save and reload boosted trees if it is None."""
    if model_path is None:
        train, _ = read_examples(spark, data_dir)
        model_path = get_model_dir(output_dir, BOOSTED_TREES.name)
        save_model(
            spark, LabelledDataset(train).fit(BOOSTED_TREES, encoding), model_path
        )
    return load_model(model_path)


def itinerary_risk(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    model_path: str | None = None,
    encoding: Encoding = "made_share",
    advice: LayoverAdvice = DEFAULT_ADVICE,
) -> DataFrame:
    """Predict each valid itinerary's success probability per layover and its shortest safe layover.

    If no layover in the grid is safe, the fallback is used and ``reached`` is false.
    """
    model = load_or_train_model(
        spark, data_dir, resolve_output_dir(spark, output_dir), model_path, encoding
    )
    itineraries = get_valid_itineraries(read_table(spark, data_dir, SCENARIOS))
    recommendations = LayoverAdvisor(model, advice).advise(itineraries)
    return recommendations.select("scenario_id", "curve", "safe_layover", "reached")


def calibrated_itinerary_risk(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    model_path: str | None = None,
    encoding: Encoding = "made_share",
    rules: ConnectionRules = DEFAULT_RULES,
    sampling: GoldSampling = DEFAULT_SAMPLING,
    advice: LayoverAdvice = DEFAULT_ADVICE,
) -> DataFrame:
    """Predict calibrated success probabilities and the safe layover for each valid itinerary.

    Undersampling the made connections biases the odds in ``raw_curve`` downwards; ``curve`` corrects
    for this. The safe layover is flagged ``extrapolated`` if it is below the training range.
    """
    model_kwargs = {
        "output_dir": output_dir,
        "model_path": model_path,
        "encoding": encoding,
    }
    uncalibrated = itinerary_risk(spark, data_dir, advice=advice, **model_kwargs)
    odds_factor = sampling.missed / sampling.made
    calibrated_expr = f"transform(curve, p -> {odds_factor}D * p / ({odds_factor - 1}D * p + 1)) AS curve"
    curves = uncalibrated.selectExpr(
        "scenario_id", "curve AS raw_curve", calibrated_expr
    )
    return with_safe_layover(curves, advice).selectExpr(
        *curves.columns,
        "safe_layover",
        "reached",
        f"safe_layover < {rules.min_layover} AS extrapolated",
    )


def score_holdout_connections(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    model_path: str | None = None,
    encoding: Encoding = "made_share",
    rules: ConnectionRules = DEFAULT_RULES,
    periods: Periods = DEFAULT_PERIODS,
) -> DataFrame:
    """Score every connection in the test period, without sampling, and write the predictions.

    Pairs are scored in the same tasks that generate them. Duplicate reports are counted once.
    """
    output_path = resolve_output_dir(spark, output_dir)
    model = load_or_train_model(spark, data_dir, output_path, model_path, encoding)
    timetable = Timetable.flown(read_reports(spark, data_dir), periods.test)
    legs = build_feature_legs(timetable, rules, carried=["report_id"], copies_once=True)
    scored = score(model, with_features(pair_legs(legs)))
    predictions = scored.select("report_id_a", "report_id_b", LABEL, "p1", "prediction")
    return overwrite_table(predictions, output_path, "holdout_predictions")


def export_portable_model(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    model_path: str | None = None,
    encoding: Encoding = "made_share",
) -> DataFrame:
    """Export the boosted trees and their encoding to one JSON file for scoring without Spark.

    The file, ``portable_model.json``, is read by ``connrate.portable``. As a parity check, returns
    each test example's score from both the Spark model and the reloaded export.
    """
    output_path = resolve_output_dir(spark, output_dir)
    model = load_or_train_model(spark, data_dir, output_path, model_path, encoding)
    export_file = SharedPath(spark, f"{output_path}/portable_model.json")
    export_file.write_text(to_portable(model).to_json())
    portable_score_col = portable_score(
        PortableModel.from_json(export_file.read_text())
    )
    _, test = read_examples(spark, data_dir)
    return (
        score(model, test)
        .withColumn("p1_portable", portable_score_col)
        .selectExpr(
            "example_id",
            "p1 AS p1_spark",
            "p1_portable",
            "abs(p1 - p1_portable) AS difference",
        )
    )
