"""Test model training, metric parity with Spark's evaluators, persistence and export."""

from __future__ import annotations

import json
import subprocess
import sys
from datetime import date
from pathlib import Path

import numpy as np
import pytest
from pyspark.ml.evaluation import (
    BinaryClassificationEvaluator,
    MulticlassClassificationEvaluator,
)
from pyspark.ml.functions import vector_to_array

import connrate
from connrate.functions.features import FEATURES, LABEL, LAYOVER, NUMERIC_FEATURES
from connrate.models.encoding import fit_encoder, with_sparse_vector
from connrate.models.scoring import score
from connrate.models.store import load_model, load_run_model
from connrate.models.training import BOOSTED_TREES, RANDOM_FOREST
from connrate.plans.gold.samples import build_gold_tables
from connrate.plans.serving.advice import scenario_grid
from connrate.plans.serving.predictions import (
    export_portable_model,
    itinerary_risk,
    score_holdout_connections,
)
from connrate.plans.training.experiments import (
    feature_importance,
    numeric_baseline_model,
    rolling_backtest,
    tune_gbt,
)
from connrate.plans.training.fitting import (
    compare_models_end_to_end,
    model_save_reload,
    train_gbt,
    train_random_forest,
    train_serving_model,
)
from connrate.rules import GoldSampling
from connrate.sources.readers import read_examples
from connrate.streaming.models import stream_scenario_risk
from tests.made_up import write_tables
from tests.support import (
    assert_plausible_count,
    assert_same_rows,
    get_test_data_dir,
    reference_roc_auc,
    collect_tuples,
    fetch_sql_rows,
)

# Small models for tests that exercise the surrounding pipeline rather than model quality.
FEW_TREES = BOOSTED_TREES.with_settings(maxIter=4)
SMALL_FOREST = RANDOM_FOREST.with_settings(numTrees=8, maxDepth=5)


@pytest.fixture(scope="module")
def trained(spark, odd_data, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("trained")
    return output_dir, train_gbt(spark, odd_data, output_dir=output_dir, spec=FEW_TREES)


@pytest.fixture(scope="module")
def model_path(trained):
    return f"{trained[0]}/models/gbt"


def read_logged_metrics(spark, output_dir):
    metrics_df = spark.read.parquet(f"{output_dir}/run_metrics.parquet")
    return {
        row[:2]: row[2]
        for row in collect_tuples(
            metrics_df.select("run_name", "metric", "metric_value")
        )
    }


@pytest.mark.parametrize("job", [train_gbt, train_random_forest])
def test_full_model_holdout_auc_is_comparable_to_layover_baseline(spark, job):
    data_dir = get_test_data_dir("sf0.01")
    test_rows = fetch_sql_rows(
        data_dir,
        """SELECT example_id, made_connection, scheduled_layover_mins
           FROM connection_examples WHERE data_split = 'test'""",
    )
    scored_rows = collect_tuples(job(spark, data_dir))
    assert_same_rows((row[:2] for row in scored_rows), (row[:2] for row in test_rows))
    assert all(
        0 <= p1 <= 1 and prediction == (p1 > 0.5) for *_, p1, prediction in scored_rows
    )
    model_auc = reference_roc_auc(
        [row[1] for row in scored_rows], [row[2] for row in scored_rows]
    )
    baseline_auc = reference_roc_auc(
        [row[1] for row in test_rows], [row[2] for row in test_rows]
    )
    assert model_auc >= baseline_auc - 0.07


def test_logged_metrics_match_spark_evaluators(spark, trained):
    output_dir, scored_df = trained
    scored_df = scored_df.selectExpr(
        "made_connection AS label", "p1", "double(prediction)"
    )
    binary_evaluator = BinaryClassificationEvaluator(rawPredictionCol="p1", numBins=0)
    multiclass_evaluator = MulticlassClassificationEvaluator()
    evaluators = {
        "AUC_ROC": (binary_evaluator, "areaUnderROC"),
        "AUC_PR": (binary_evaluator, "areaUnderPR"),
        "F1_Score": (multiclass_evaluator, "f1"),
        "Precision": (multiclass_evaluator, "weightedPrecision"),
        "Recall": (multiclass_evaluator, "weightedRecall"),
    }
    expected = {
        ("gbt", metric): evaluator.setMetricName(name).evaluate(scored_df)
        for metric, (evaluator, name) in evaluators.items()
    }
    assert read_logged_metrics(spark, output_dir) == pytest.approx(expected, abs=1e-12)


def test_training_is_independent_of_row_order_and_test_labels(
    spark, odd_rows, trained, tmp_path
):
    flipped_rows = [
        row
        | {"made_connection": row["made_connection"] ^ (row["data_split"] == "test")}
        for row in reversed(odd_rows["connection_examples"])
    ]
    rescored_df = train_gbt(
        spark, write_tables(tmp_path, connection_examples=flipped_rows), spec=FEW_TREES
    )
    assert_same_rows(
        *(
            collect_tuples(df.select("example_id", "p1"))
            for df in (rescored_df, trained[1])
        )
    )


@pytest.mark.parametrize("carrier", ["op_unique_carrier_a", "string(NULL)"])
def test_sparse_vector_columns_match_encoder_output(spark, odd_data, carrier):
    train_df, test_df = read_examples(spark, odd_data)
    train_df = train_df.selectExpr(
        "* EXCEPT (op_unique_carrier_a)", f"{carrier} AS op_unique_carrier_a"
    )
    encoded_df = fit_encoder(train_df).transform(with_sparse_vector(test_df, train_df))
    for size, indices, values, dense in collect_tuples(
        encoded_df.select(
            "vector_size", "slots", "slot_values", vector_to_array("features")
        )
    ):
        assert (size, indices) == (len(dense), np.flatnonzero(dense).tolist())
        assert values == [dense[index] for index in indices]


def test_single_class_training_data_raises_or_returns_null_metrics(
    spark, odd_rows, tmp_path
):
    positive_rows = [
        row for row in odd_rows["connection_examples"] if row["made_connection"]
    ]
    data_dir = write_tables(tmp_path, connection_examples=positive_rows)
    with pytest.raises(ValueError, match="both made and missed"):
        train_gbt(spark, data_dir)
    assert collect_tuples(train_serving_model(spark, data_dir))[0][2:] == (None,) * 5
    assert {
        row[1:3] for row in collect_tuples(numeric_baseline_model(spark, data_dir))
    } == {(None, None)}
    assert collect_tuples(feature_importance(spark, data_dir)) == [
        (name, None, None, None, rank) for rank, name in enumerate(sorted(FEATURES), 1)
    ]
    best_trial_df = (
        tune_gbt(spark, data_dir)
        .where("is_best")
        .select("max_depth", "rounds", "auc_roc")
    )
    assert collect_tuples(best_trial_df) == [(3, 10, None)]
    assert_same_rows(
        collect_tuples(compare_models_end_to_end(spark, data_dir)),
        [("gbt", 0, 0, *[None] * 5, True), ("random_forest", 0, 0, *[None] * 5, False)],
    )
    assert collect_tuples(rolling_backtest(spark, data_dir)) == [
        (date(2025, month, 1), 0, 0, 0, 0, None) for month in (1, 2, 3)
    ]


def test_save_reload_preserves_scores_and_overwrites_existing_model(
    spark, odd_data, tmp_path
):
    stale_dir = tmp_path / "models" / "gbt" / "older"
    stale_dir.mkdir(parents=True)
    specs = (FEW_TREES, SMALL_FOREST)
    scores = collect_tuples(
        model_save_reload(spark, odd_data, output_dir=tmp_path, specs=specs)
    )
    assert len({row[:2] for row in scores}) == len(scores) == 2 * 500
    assert all(
        abs(fitted_p1 - reloaded_p1) <= 1e-12 for *_, fitted_p1, reloaded_p1 in scores
    )
    assert not stale_dir.exists()


def test_end_to_end_comparison_logs_and_saves_both_models(spark, tmp_path):
    result = compare_models_end_to_end(
        spark,
        get_test_data_dir("sf0.01"),
        output_dir=tmp_path,
        sampling=GoldSampling(missed=1, made=0.05, test=0.5),
        specs=(FEW_TREES, SMALL_FOREST),
    ).collect()
    metrics = read_logged_metrics(spark, tmp_path)
    test_df = spark.read.parquet(f"{tmp_path}/test_gold")
    assert len(metrics) == 10
    for row in result:
        rescored_df = score(load_model(f"{tmp_path}/models/{row.model_name}"), test_df)
        labels, scores = zip(
            *collect_tuples(rescored_df.select("made_connection", "p1")), strict=True
        )
        assert row.auc_roc == metrics[row.model_name, "AUC_ROC"] > 0.62
        assert row.auc_roc == pytest.approx(reference_roc_auc(labels, scores))
        assert row.test_rows == len(labels)
        assert row.is_champion == (
            row.auc_roc == max(other.auc_roc for other in result)
        )


def test_trains_on_gold_tables(spark, odd_data, tmp_path):
    sampling = GoldSampling(missed=0.5, made=0.2, test=1)
    gold_df = build_gold_tables(spark, odd_data, output_dir=tmp_path, sampling=sampling)
    scored_df = train_gbt(spark, f"gold:{tmp_path}", spec=FEW_TREES)
    ids, labels, scores, _ = zip(*collect_tuples(scored_df), strict=True)
    assert len(set(ids)) == gold_df.where("data_split = 'test'").count()
    assert reference_roc_auc(labels, scores) > 0.5


def test_serving_model_is_saved_with_its_signature(spark, tmp_path):
    # Replicate the test examples with new IDs so that a 1% sample still has 2,000 rows.
    data_dir = str(tmp_path / "data")
    spark.read.parquet(
        f"{get_test_data_dir('sf0.1')}/connection_examples.parquet"
    ).selectExpr(
        "explode(sequence(10 * example_id, 10 * example_id + if(data_split = 'test', 9, 0)))"
        " AS example_id",
        "* EXCEPT (example_id)",
    ).write.parquet(
        f"{data_dir}/connection_examples.parquet"
    )
    (row,) = train_serving_model(spark, data_dir, output_dir=tmp_path).collect()
    split_counts = dict(
        fetch_sql_rows(
            data_dir, "SELECT data_split, count(*) FROM connection_examples GROUP BY 1"
        )
    )
    assert_plausible_count(row.train_rows, 0.1 * split_counts["train"])
    assert_plausible_count(row.test_rows, 0.01 * split_counts["test"])
    assert min(row.train_rows, row.test_rows) >= 2000 and row.auc_roc >= 0.75
    assert row.f1_made == pytest.approx(
        2 / (1 / row.precision_made + 1 / row.recall_made)
    )
    assert (
        read_logged_metrics(spark, tmp_path)["serving", "AUC_PR"]
        == row.average_precision
    )
    signature = json.loads(
        (tmp_path / "models" / "serving" / "signature.json").read_text()
    )
    assert signature["outputs"] == {"p1": "double", "prediction": "int"}
    assert [tuple(example) for example in signature["example_inputs"]] == [FEATURES] * 5
    run_id = spark.read.parquet(f"{tmp_path}/run_metrics.parquet").first().run_id
    assert load_run_model(spark, tmp_path, run_id).stages[-1].getNumTrees == 50


def test_batch_and_streaming_risk_match_scored_layover_grid(
    spark, odd_data, model_path
):
    scored_df = score(load_model(model_path), scenario_grid(spark, odd_data))
    points = collect_tuples(
        scored_df.select("scenario_id", "scheduled_layover_mins", "p1")
    )
    curves = {}
    for scenario, layover, p1 in sorted(points):
        curves.setdefault(scenario, {})[int(layover)] = p1
    safe_layovers = {
        scenario: next((layover for layover, p1 in curve.items() if p1 > 0.8), None)
        for scenario, curve in curves.items()
    }
    assert None in safe_layovers.values() and len(set(safe_layovers.values())) > 1

    assert_same_rows(
        collect_tuples(itinerary_risk(spark, odd_data, model_path=model_path)),
        [
            (scenario, list(curves[scenario].values()), mins or 90, bool(mins))
            for scenario, mins in safe_layovers.items()
        ],
    )
    assert_same_rows(
        collect_tuples(
            stream_scenario_risk(
                spark, odd_data, model_path=model_path, files_per_batch=2
            )
        ),
        [
            (
                scenario,
                mins or 90,
                bool(mins),
                curves[scenario].get(mins),
                max(curves[scenario].values()),
            )
            for scenario, mins in safe_layovers.items()
        ],
    )


def test_all_holdout_connections_are_scored_from_features_only(
    spark, odd_data, model_path
):
    pairs = fetch_sql_rows(
        odd_data,
        f"""SELECT DISTINCT report_id_a, report_id_b, made_connection, {", ".join(FEATURES)}
            FROM pairs WHERE data_split = 'test'""",
    )
    pairs_df = spark.createDataFrame(pairs, ["a", "b", "made_connection", *FEATURES])
    expected = collect_tuples(score(load_model(model_path), pairs_df).drop(*FEATURES))
    scored_df = score_holdout_connections(spark, odd_data, model_path=model_path)
    assert_same_rows(collect_tuples(scored_df), expected)


def test_exported_model_reproduces_scores_without_spark(
    spark, odd_data, odd_rows, model_path, tmp_path
):
    comparison_df = export_portable_model(
        spark, odd_data, output_dir=tmp_path, model_path=model_path
    )
    scores = {
        example_id: p1
        for example_id, p1, *_ in collect_tuples(
            comparison_df.where("difference < 1e-12")
        )
    }
    assert len(scores) == 500

    example = next(
        row for row in odd_rows["connection_examples"] if row["data_split"] == "test"
    )
    script = f"""
import sys
from connrate.portable import PortableModel
model = PortableModel.from_json(open(sys.argv[1]).read())
print(model.layover_curve({example!r}, [5, {example["scheduled_layover_mins"]}])[1])
assert "pyspark" not in sys.modules
"""
    command = [sys.executable, "-c", script, tmp_path / "portable_model.json"]
    stdout = subprocess.check_output(command, cwd=Path(connrate.__file__).parents[1])
    assert float(stdout) == pytest.approx(scores[example["example_id"]], abs=1e-12)


def test_target_encoding_uses_one_dimension_per_feature_and_is_exportable(
    spark, odd_data, tmp_path
):
    scored_df = train_gbt(
        spark, odd_data, output_dir=tmp_path, spec=FEW_TREES, encoding="made_share"
    )
    _, labels, scores, _ = zip(*collect_tuples(scored_df), strict=True)
    _, test_df = read_examples(spark, odd_data)
    baseline_inputs = zip(*collect_tuples(test_df.select(LABEL, LAYOVER)), strict=True)
    assert reference_roc_auc(labels, scores) > reference_roc_auc(*baseline_inputs)
    importances = (
        load_model(f"{tmp_path}/models/gbt").stages[-1].featureImportances.toArray()
    )
    assert dict(zip(FEATURES, importances, strict=True))["dest_a"] > 0.05
    comparison_df = export_portable_model(
        spark, odd_data, model_path=f"{tmp_path}/models/gbt"
    )
    assert_same_rows(
        collect_tuples(comparison_df.select("example_id", "p1_portable")),
        collect_tuples(scored_df.select("example_id", "p1")),
    )


def test_tuning_auc_of_truncated_ensemble_matches_standalone_fit(
    spark, odd_data, odd_rows, tmp_path
):
    grid = {"depths": (2, 5), "tree_counts": (4, 6), "encoding": "one_hot"}
    trials = tune_gbt(spark, odd_data, output_dir=tmp_path, **grid).collect()
    assert [row.is_best for row in trials].count(True) == 1
    assert max(trials, key=lambda row: row.auc_roc).is_best
    assert sorted(read_logged_metrics(spark, tmp_path).values()) == sorted(
        row.auc_roc for row in trials
    )

    month_split_rows = [
        row | {"data_split": "train" if row["travel_month"] < 10 else "test"}
        for row in odd_rows["connection_examples"]
        if row["data_split"] == "train"
    ]
    data_dir = write_tables(tmp_path / "by_month", connection_examples=month_split_rows)
    _, labels, scores, _ = zip(
        *collect_tuples(train_gbt(spark, data_dir, spec=FEW_TREES)), strict=True
    )
    (trial,) = (row for row in trials if (row.max_depth, row.rounds) == (5, 4))
    assert (trial.fit_rows, trial.validation_rows) == (
        len(month_split_rows) - len(labels),
        len(labels),
    )
    assert trial.auc_roc == pytest.approx(reference_roc_auc(labels, scores))


def test_feature_importance_ranks_informative_features_first(spark, odd_data, trained):
    importance_df = feature_importance(
        spark, odd_data, spec=FEW_TREES, encoding="one_hot"
    )
    ranked = importance_df.sort("importance_rank").collect()
    assert [row.feature for row in ranked[:2]] == ["scheduled_layover_mins", "dest_a"]
    assert ranked[0].base_auc == pytest.approx(
        read_logged_metrics(spark, trained[0])["gbt", "AUC_ROC"]
    )
    assert all(abs(row.importance) < 0.02 for row in ranked[2:])


def test_backtest_trains_on_trailing_twelve_month_window(spark):
    data_dir = get_test_data_dir("sf0.01")
    sampling = GoldSampling(missed=1, made=0.05)
    result = rolling_backtest(
        spark, data_dir, sampling=sampling, spec=FEW_TREES
    ).collect()
    assert [row.test_month for row in result] == [
        date(2025, month, 1) for month in (1, 2, 3)
    ]
    for row in result:
        counts = fetch_sql_rows(
            data_dir,
            f"""SELECT date_diff('month', flight_date, DATE '{row.test_month}') > 0 AS is_train,
                       count(*), count_if(made_connection = 0)
                FROM pairs
                WHERE date_diff('month', flight_date, DATE '{row.test_month}') BETWEEN 0 AND 12
                GROUP BY is_train""",
        )
        (_, *test_counts), (_, train_pairs, train_missed) = sorted(counts)
        assert (row.train_pairs, row.test_pairs, row.test_missed) == (
            train_pairs,
            *test_counts,
        )
        assert_plausible_count(
            row.train_rows - train_missed, 0.05 * (train_pairs - train_missed)
        )
        assert row.auc_roc > 0.6


def test_baseline_coefficients_match_newtons_method(spark, odd_data, odd_rows):
    train_rows = [
        row for row in odd_rows["connection_examples"] if row["data_split"] == "train"
    ]
    inputs = np.array(
        [[1, *(row[name] for name in NUMERIC_FEATURES)] for row in train_rows]
    )
    labels = np.array([row["made_connection"] for row in train_rows])
    coefficients = np.zeros(5)
    for _ in range(25):
        p1 = 1 / (1 + np.exp(-inputs @ coefficients))
        coefficients += np.linalg.solve(
            inputs.T * (p1 * (1 - p1)) @ inputs, inputs.T @ (labels - p1)
        )
    actual = {
        term: value
        for term, value, *_ in collect_tuples(numeric_baseline_model(spark, odd_data))
    }
    expected = dict(zip(("intercept", *NUMERIC_FEATURES), coefficients, strict=True))
    assert actual == pytest.approx(expected, abs=1e-4)
