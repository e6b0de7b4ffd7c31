"""Test that every job with a SQL definition matches it, regardless of execution strategy."""

from __future__ import annotations

import pytest

from connrate.jobs import discover_jobs
from connrate.plans.definitions import get_definition_sql
from connrate.session import configured
from tests.support import (
    NO_COLLECT_OR_BROADCAST_CONF,
    assert_matches_sql,
    get_test_data_dir,
)

JOBS = {name: job for name, job in discover_jobs().items() if get_definition_sql(job)}

# Together these jobs cover all variants of tiled join, tile count, range sum and level-wise search.
SKEW_HANDLING_JOBS = (
    "auc_by_hub",
    "auc_gap_significance",
    "backfill_with_restart",
    "best_hub_per_market",
    "carrier_transfer_matrix",
    "class_balance",
    "connection_pairs",
    "earliest_arrival",
    "feature_drift",
    "fewest_legs",
    "historical_safe_layover",
    "hub_hour_success",
    "inbound_flight_exposure",
    "knock_on_delay_chains",
    "missed_connection_rebooking",
    "overnight_connection_pairs",
    "pair_preview",
    "refresh_revised_days",
    "riskiest_connections",
    "roc_pr_curve",
    "transfer_time_sensitivity",
    "zone_aware_connections",
)
SUMMARY_DEPENDENT_JOBS = (
    "connection_features",
    "feature_vectors",
    "historical_layover_curve",
    "load_monthly_files",
    "out_of_time_split",
    "validate_reports",
)
# These jobs make a data-dependent decision or write a table before returning.
DATA_DEPENDENT_JOBS = (
    "apply_report_revisions",
    "airport_clock_offsets",
    "backfill_with_restart",
    "earliest_arrival",
    "feature_vectors",
    "fewest_legs",
    "pair_preview",
    "refresh_revised_days",
    "seasonal_success_totals",
    "stream_connection_features",
    "stream_hub_traffic",
    "validate_reports",
)


def assert_job_matches_definition(spark, name, data_dir):
    assert_matches_sql(
        JOBS[name](spark, data_dir), data_dir, get_definition_sql(JOBS[name])
    )


@pytest.mark.parametrize("name", JOBS)
def test_matches_definition_on_edge_case_data(spark, odd_data, name):
    assert_job_matches_definition(spark, name, odd_data)


@pytest.mark.parametrize(
    "name", ["connection_features", "load_monthly_files", "model_report"]
)
def test_matches_definition_on_shared_tables(spark, name):
    assert_job_matches_definition(spark, name, get_test_data_dir("sf0.01"))


@pytest.mark.parametrize("name", SKEW_HANDLING_JOBS)
def test_matches_definition_when_skewed_groups_are_split(cramped, odd_data, name):
    assert_job_matches_definition(cramped, name, odd_data)


@pytest.mark.parametrize("name", SUMMARY_DEPENDENT_JOBS)
def test_matches_definition_with_broadcast_disabled(cramped, odd_data, name):
    with configured(cramped, NO_COLLECT_OR_BROADCAST_CONF):
        assert_job_matches_definition(cramped, name, odd_data)
