"""Test that boosting on large datasets matches Spark ML without materializing dense vectors."""

from __future__ import annotations

import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassifier, RandomForestClassifier

from connrate.functions.features import LABEL
from connrate.models import training
from connrate.models.boosting import is_supported_classifier
from connrate.models.encoding import fit_encoder
from connrate.models.export import portable_score, to_portable
from connrate.models.scoring import score, staged_scores
from connrate.models.store import load_model, save_model
from connrate.models.training import BOOSTED_TREES, LabelledDataset
from connrate.session import configured

THREE_TREES = BOOSTED_TREES.with_settings(maxIter=3)


def make_connections(spark, num_rows, origins=300):
    """Generate synthetic connections with null carrier codes and duplicate feature rows."""
    ids_df = spark.range(num_rows).selectExpr("id", "id % 11000 AS n")
    return ids_df.selectExpr(
        "id",
        "nullif(concat('C', pmod(hash(n, 1), 9)), 'C0') AS op_unique_carrier_a",
        f"concat('O', pmod(hash(n, 2), {origins})) AS origin_a",
        "concat('H', pmod(hash(n, 3), 12)) AS dest_a",
        "pmod(hash(n, 4), 24) AS hub_congestion_hour",
        "1 + pmod(hash(n, 5), 12) AS travel_month",
        "30D + pmod(hash(n, 6), 331) AS scheduled_layover_mins",
        "pmod(hash(n, 7), 2) AS is_same_airline",
        "int(scheduled_layover_mins > pmod(hash(id), 250) + if(dest_a < 'H3', 90, 0))"
        " AS made_connection",
    )


def collect_scores(model, df):
    return [p1 for _, p1 in sorted(score(model, df).select("id", "p1").collect())]


def treat_as_large(monkeypatch):
    monkeypatch.setattr(training, "MOST_DENSE_BOOSTING_ROWS", 0)


def test_large_dataset_fits_same_tree_without_dense_vectors(spark, monkeypatch):
    train = LabelledDataset(make_connections(spark, 120_000))
    spec = BOOSTED_TREES.with_settings(maxIter=1)
    encoder = fit_encoder(train.rows)
    dense_model = GBTClassifier(labelCol=LABEL, **spec.settings).fit(
        train.encoded_rows(encoder)
    )
    monkeypatch.setattr(
        GBTClassifier, "fit", lambda *_: pytest.fail("fitted on dense vectors")
    )
    model = train.fit(spec, "one_hot")
    eval_df = make_connections(spark, 11_000)
    assert model.stages[-1].numFeatures == dense_model.numFeatures == 8 + 300 + 12 + 4
    importances = model.stages[-1].featureImportances.toArray()
    assert importances == pytest.approx(
        dense_model.featureImportances.toArray(), abs=1e-9
    )
    expected = collect_scores(PipelineModel([*encoder.stages, dense_model]), eval_df)
    assert collect_scores(model, eval_df) == pytest.approx(expected, abs=1e-9)


@pytest.mark.parametrize(
    ("encoding", "count", "spec"),
    [
        ("one_hot", 12_000, THREE_TREES),
        ("made_share", 12_000, THREE_TREES),
        (
            "one_hot",
            500,
            BOOSTED_TREES.with_settings(maxIter=12, maxDepth=1, stepSize=0.3),
        ),
    ],
)
def test_training_set_scores_match_spark_ml(spark, monkeypatch, encoding, count, spec):
    # Avoid rare categories: they cause tied splits, which either implementation picks arbitrarily.
    train = LabelledDataset(make_connections(spark, count, origins=15))
    expected = collect_scores(train.fit(spec, encoding), train.rows)
    treat_as_large(monkeypatch)
    assert collect_scores(train.fit(spec, encoding), train.rows) == pytest.approx(
        expected, abs=1e-9
    )


def test_scores_are_unchanged_by_partitioning_save_and_export(
    spark, monkeypatch, tmp_path
):
    treat_as_large(monkeypatch)
    train = LabelledDataset(make_connections(spark, 60))
    eval_df = make_connections(spark, 400)
    model = train.fit(THREE_TREES, "one_hot")
    expected = collect_scores(model, eval_df)
    with configured(spark, {"spark.connrate.taskRows": 10}):
        assert collect_scores(train.fit(THREE_TREES, "one_hot"), eval_df) == expected
    save_model(spark, model, str(tmp_path / "model"))
    assert collect_scores(load_model(tmp_path / "model"), eval_df) == expected
    portable_scores_df = eval_df.select("id", portable_score(to_portable(model)))
    for scores_df in (
        portable_scores_df,
        staged_scores(model, eval_df, [3]).select("id", "p1"),
    ):
        assert [p1 for _, p1 in sorted(scores_df.collect())] == pytest.approx(
            expected, abs=1e-12
        )


def test_unsupported_settings_and_classifiers_fall_back_to_spark_ml(spark):
    assert is_supported_classifier(GBTClassifier(**BOOSTED_TREES.settings))
    assert not is_supported_classifier(GBTClassifier(subsamplingRate=0.5))
    assert not is_supported_classifier(GBTClassifier(maxDepth=20))
    assert not is_supported_classifier(RandomForestClassifier())
