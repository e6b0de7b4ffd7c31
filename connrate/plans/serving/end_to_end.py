"""End-to-end pipeline from raw reports to layover advice."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from connrate.models.encoding import Encoding
from connrate.models.runs import select_best_run, train_runs
from connrate.models.scoring import LayoverAdvisor
from connrate.models.store import load_run_model
from connrate.models.training import (
    BOOSTED_TREES,
    RANDOM_FOREST,
    LabelledDataset,
    ModelSpec,
)
from connrate.operators.gold import write_gold_tables
from connrate.operators.itineraries import menus, get_valid_itineraries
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
from connrate.sources.readers import read_lookups, read_reports, read_table
from connrate.sources.schemas import SCENARIOS
from connrate.sources.scratch import resolve_output_dir
from connrate.sources.tables import overwrite_table


def reports_to_advice(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    rules: ConnectionRules = DEFAULT_RULES,
    periods: Periods = DEFAULT_PERIODS,
    sampling: GoldSampling = DEFAULT_SAMPLING,
    specs: Sequence[ModelSpec] = (BOOSTED_TREES, RANDOM_FOREST),
    encoding: Encoding = "made_share",
    advice: LayoverAdvice = DEFAULT_ADVICE,
) -> DataFrame:
    """Build gold tables and menus, train and log models, and score itineraries with the best model.

    The best model has the highest ROC AUC, with ties broken by order in ``specs``, and is loaded by
    run id. If the training data lacks a class, curves are null and the fallback layover is used.
    """
    output_path = resolve_output_dir(spark, output_dir)
    gold_tables = write_gold_tables(
        read_reports(spark, data_dir), output_path, rules, periods, sampling
    )
    train, test = map(LabelledDataset, gold_tables)
    overwrite_table(
        menus(read_lookups(spark, data_dir), train.rows), output_path, "menus"
    )
    training_inputs = [(spec, train) for spec in specs]
    best_run = select_best_run(
        train_runs(training_inputs, test, encoding, output_path, "reports_to_advice")
    )

    itineraries = get_valid_itineraries(read_table(spark, data_dir, SCENARIOS))
    if model := load_run_model(spark, output_path, best_run.run_id):
        recommendations = LayoverAdvisor(model, advice).advise(itineraries)
    else:
        recommendations = itineraries.selectExpr(
            "scenario_id",
            "CAST(NULL AS array<double>) AS curve",
            f"{advice.fallback} AS safe_layover",
            "false AS reached",
        )
    return recommendations.select(
        "scenario_id",
        F.lit(best_run.name).alias("model_name"),
        F.lit(best_run.run_id).alias("run_id"),
        F.lit(train.size).cast("bigint").alias("train_rows"),
        F.lit(best_run.auc_roc).cast("double").alias("auc_roc"),
        "curve",
        "safe_layover",
        "reached",
    )
