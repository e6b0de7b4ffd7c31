"""Test model quality with default hyperparameters and model reuse from saved runs."""

from __future__ import annotations

import json
from unittest.mock import Mock

import numpy as np
import pytest
from pyspark.sql import functions as F

from connrate.models import training
from connrate.models.encoding import fit_encoder
from connrate.models.runs import train_runs
from connrate.models.scoring import score
from connrate.models.store import load_run_model
from connrate.models.training import BOOSTED_TREES, RANDOM_FOREST, LabelledDataset
from connrate.plans.evaluation.comparison import champion_runs
from connrate.plans.serving.end_to_end import reports_to_advice
from connrate.plans.serving.predictions import (
    calibrated_itinerary_risk,
    itinerary_risk,
    score_holdout_connections,
)
from connrate.plans.training.experiments import tune_gbt
from connrate.plans.training.fitting import model_save_reload, train_random_forest
from connrate.plans.training.registry import model_run_registry
from connrate.rules import GoldSampling
from connrate.session import configured
from connrate.sources.readers import read_examples
from tests.made_up import write_tables
from tests.support import (
    LOW_LIMITS_CONF,
    NO_COLLECT_OR_BROADCAST_CONF,
    assert_same_rows,
    get_test_data_dir,
    reference_roc_auc,
    collect_tuples,
    fetch_sql_rows,
)

SMALL_MODELS = (
    BOOSTED_TREES.with_settings(maxIter=3),
    RANDOM_FOREST.with_settings(numTrees=4),
)
ALTERNATE_LAYOUT_CONF = (
    LOW_LIMITS_CONF | NO_COLLECT_OR_BROADCAST_CONF | {"spark.sql.shuffle.partitions": 3}
)


@pytest.fixture(scope="module")
def data():
    return get_test_data_dir("sf0.01")


@pytest.fixture(scope="module")
def saved(spark, data, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("saved")
    return f"{output_dir}/models/gbt", collect_tuples(
        model_save_reload(spark, data, output_dir=output_dir)
    )


def compute_layover_baseline_auc(data, from_clause):
    rows = fetch_sql_rows(
        data, f"SELECT made_connection, scheduled_layover_mins FROM {from_clause}"
    )
    return reference_roc_auc(*zip(*rows, strict=True))


def test_reloaded_model_auc_is_comparable_to_layover_baseline(data, saved):
    labels = dict(
        fetch_sql_rows(
            data, "SELECT example_id, made_connection FROM connection_examples"
        )
    )
    min_auc = (
        compute_layover_baseline_auc(
            data, "connection_examples WHERE data_split = 'test'"
        )
        - 0.07
    )
    for name in ("gbt", "random_forest"):
        scored_rows = [
            (labels[example_id], p1)
            for model, example_id, _, p1 in saved[1]
            if model == name
        ]
        assert reference_roc_auc(*zip(*scored_rows, strict=True)) >= min_auc


def test_success_probability_rises_with_layover_and_is_config_independent(
    spark, data, saved
):
    with configured(spark, ALTERNATE_LAYOUT_CONF):
        retrained_rows = collect_tuples(itinerary_risk(spark, data))
    assert_same_rows(
        retrained_rows, collect_tuples(itinerary_risk(spark, data, model_path=saved[0]))
    )
    mean_p1 = dict(
        zip(
            range(5, 185, 2),
            np.mean([row[1] for row in retrained_rows], 0),
            strict=True,
        )
    )
    assert mean_p1[183] - mean_p1[31] >= 0.2


def test_calibrated_curves_match_observed_success_rate(spark, data, saved):
    rows = calibrated_itinerary_risk(spark, data, model_path=saved[0]).collect()
    for row in rows:
        assert row.curve == pytest.approx(
            [25 * p / (24 * p + 1) for p in row.raw_curve]
        )
        safe_layover = next(
            (5 + 2 * i for i, p in enumerate(row.curve) if p > 0.8), None
        )
        assert row[3:] == (
            safe_layover or 90,
            bool(safe_layover),
            (safe_layover or 90) < 30,
        )
    ((success_rate,),) = fetch_sql_rows(
        data,
        """SELECT avg(made_connection) FROM connection_examples
           WHERE data_split = 'test' AND scheduled_layover_mins BETWEEN 46 AND 76""",
    )
    assert np.mean([row.curve[(61 - 5) // 2] for row in rows]) == pytest.approx(
        success_rate, abs=0.1
    )


def test_holdout_auc_is_comparable_to_layover_baseline(spark, data, saved):
    scored_df = score_holdout_connections(spark, data, model_path=saved[0])
    auc = reference_roc_auc(
        *zip(*collect_tuples(scored_df.select("made_connection", "p1")), strict=True)
    )
    assert (
        auc
        >= compute_layover_baseline_auc(data, "pairs WHERE data_split = 'test'") - 0.1
    )


def test_best_tuned_auc_is_comparable_to_layover_baseline(spark, data):
    validation_source = (
        "connection_examples WHERE data_split = 'train' AND travel_month >= 10"
    )
    best_trial = tune_gbt(spark, data).where("is_best").first()
    assert (
        best_trial.auc_roc
        >= compute_layover_baseline_auc(data, validation_source) - 0.05
    )


def test_training_partitions_are_bounded_and_scores_are_layout_independent(
    spark, odd_data, monkeypatch
):
    def train_and_score():
        return collect_tuples(
            train_random_forest(spark, odd_data, spec=SMALL_MODELS[1])
        )

    monkeypatch.setattr(training, "MOST_PARTITION_ROWS", 100)
    train = LabelledDataset(read_examples(spark, odd_data)[0])
    encoded_df = train.encoded_rows(fit_encoder(train.rows))
    partition_sizes = [
        size for _, size in encoded_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert len(partition_sizes) == 10 and max(partition_sizes) < 140
    with configured(spark, ALTERNATE_LAYOUT_CONF):
        alternate_layout_scores = train_and_score()
    assert_same_rows(alternate_layout_scores, train_and_score())


def test_registry_appends_versions_and_preserves_earlier_runs(
    spark, odd_data, tmp_path
):
    first, second = (
        model_run_registry(spark, odd_data, output_dir=tmp_path, specs=[spec]).collect()
        for spec in SMALL_MODELS
    )
    assert [row.version for row in second] == [1, 2, 3, 4]
    assert [row[:4] for row in second[:2]] == [row[:4] for row in first]
    assert all(
        row.reloaded_auc == pytest.approx(row.logged_auc, abs=1e-9) for row in second
    )
    (champion,) = (row for row in second if row.is_champion)
    assert champion.logged_auc == max(row.logged_auc for row in second)
    assert str(champion_runs(spark, tmp_path).first().run_id) == champion.run_id
    run_dir = tmp_path / "runs" / first[0].run_id
    assert json.loads((run_dir / "settings.json").read_text())["maxIter"] == 3
    assert (
        len(json.loads((run_dir / "signature.json").read_text())["example_inputs"]) == 5
    )


def test_runs_share_encoder_and_random_forest_caches_node_ids(
    spark, odd_data, tmp_path, monkeypatch
):
    train, test = map(LabelledDataset, read_examples(spark, odd_data))
    monkeypatch.setattr(
        training, "fit_encoder", fit_encoder_spy := Mock(wraps=fit_encoder)
    )
    run_inputs = [(spec, train) for spec in SMALL_MODELS]
    _, run = train_runs(run_inputs, test, "made_share", str(tmp_path), "shared")
    forest = load_run_model(spark, tmp_path, run.run_id)
    assert (fit_encoder_spy.call_count, forest.stages[-1].getCacheNodeIds()) == (
        1,
        True,
    )

    uncached_forest = train.fit(
        SMALL_MODELS[1].with_settings(cacheNodeIds=False), "made_share"
    )
    actual, expected = (
        sorted(
            collect_tuples(
                score(model, test.rows).select("example_id", "made_connection", "p1")
            )
        )
        for model in (forest, uncached_forest)
    )
    assert actual == expected
    _, labels, scores = zip(*expected, strict=True)
    assert run.auc_roc == pytest.approx(reference_roc_auc(labels, scores), abs=1e-12)


def test_end_to_end_advice_matches_saved_champion_model(spark, data, tmp_path):
    sampling = GoldSampling(missed=1, made=0.05, test=0.5)
    advice_df = reports_to_advice(
        spark, data, output_dir=tmp_path, sampling=sampling, specs=SMALL_MODELS
    )
    rows = advice_df.collect()
    champion = champion_runs(spark, tmp_path).first()
    assert {(row.run_id, row.auc_roc) for row in rows} == {
        (str(champion.run_id), champion.auc_roc)
    }
    assert champion.auc_roc >= 0.62 and champion.competing_runs == 2
    expected_df = itinerary_risk(
        spark, data, model_path=f"{tmp_path}/runs/{champion.run_id}"
    )
    assert_same_rows(((row[0], *row[5:]) for row in rows), collect_tuples(expected_df))
    assert not spark.read.parquet(f"{tmp_path}/menus").isEmpty()


def test_advice_falls_back_to_default_without_training_rows(spark, odd_rows, tmp_path):
    data_dir = write_tables(tmp_path / "data", scenarios=odd_rows["scenarios"])
    rows = reports_to_advice(spark, data_dir, output_dir=tmp_path).collect()
    assert {(row.model_name, *row[3:]) for row in rows} == {
        ("gbt", 0, None, None, 90, False)
    }
    assert load_run_model(spark, tmp_path, rows[0].run_id) is None
