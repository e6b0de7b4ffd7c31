"""Streaming results match a single batch run regardless of micro-batch boundaries and restarts."""

from __future__ import annotations

import pytest
from pyspark.errors import StreamingQueryException

from connrate.models.store import get_model_dir, save_model
from connrate.models.training import BOOSTED_TREES, LabelledDataset
from connrate.plans.serving.predictions import itinerary_risk
from connrate.sources.readers import read_examples
from connrate.streaming import batches, models, reports
from tests.support import assert_same_rows, collect_tuples

STREAMS = (
    reports.stream_report_ingest,
    reports.stream_hub_traffic,
    reports.stream_connection_features,
    reports.stream_report_revisions,
    models.stream_model_monitor,
)


@pytest.fixture
def run_with_a_stop(spark, odd_data, tmp_path, monkeypatch):
    """Run a job one file per batch, failing between the second batch's write and commit, then restart."""
    original_run_batches = batches.run_batches
    processed_batch_ids = []

    def run_batches_failing_once(stream_df, directory, batch_handler):
        def process_and_fail_once(batch_df, batch_id):
            batch_handler(batch_df, batch_id)
            processed_batch_ids.append(batch_id)
            if processed_batch_ids == [0, 1]:
                raise InterruptedError

        original_run_batches(stream_df, directory, process_and_fail_once)

    def run_job(job):
        with pytest.raises(StreamingQueryException, match="InterruptedError"):
            job(spark, odd_data, output_dir=tmp_path, files_per_batch=1)
        job(spark, odd_data, output_dir=tmp_path, files_per_batch=1)
        noop_rerun_df = job(spark, odd_data, output_dir=tmp_path, files_per_batch=1)
        assert processed_batch_ids == [0, 1, 1, 2]
        return noop_rerun_df

    for module in (batches, models, reports):
        monkeypatch.setattr(module, "run_batches", run_batches_failing_once)
    return run_job


def test_stream_scores_requests_exactly_once_with_saved_model(
    spark, odd_data, tmp_path, run_with_a_stop
):
    train_df, _ = read_examples(spark, odd_data)
    model = LabelledDataset(train_df).fit(
        BOOSTED_TREES.with_settings(maxIter=2), "one_hot"
    )
    model_path = get_model_dir(f"{tmp_path}/scenario_risk", BOOSTED_TREES.name)
    save_model(spark, model, model_path)
    stream_result_df = run_with_a_stop(models.stream_scenario_risk).drop("p1_at_safe")
    batch_result_df = itinerary_risk(spark, odd_data, model_path=model_path)
    assert_same_rows(
        collect_tuples(stream_result_df),
        collect_tuples(
            batch_result_df.selectExpr(
                "scenario_id", "safe_layover", "reached", "array_max(curve)"
            )
        ),
    )
