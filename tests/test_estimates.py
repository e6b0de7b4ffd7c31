"""Check aggregates without a SQL definition against brute-force results, within error bounds."""

from __future__ import annotations

import json
from collections import defaultdict
from math import ceil

import numpy as np
import pytest

from connrate.limits import CROWDED_LEGS
from connrate.plans.definitions import get_definition_sql
from connrate.plans.evaluation.metrics import approx_curve_areas, model_report
from connrate.plans.network.routes import hub_rank
from connrate.plans.serving.call_log import (
    decode_endpoint_responses,
    served_safe_layover,
)
from connrate.plans.success.estimates import (
    approx_delay_quantiles,
    approx_distinct_markets,
    approx_hub_success,
    approx_needed_layover,
)
from connrate.session import configured
from tests.made_up import report, write_tables
from tests.support import (
    LOW_LIMITS_CONF,
    NO_COLLECT_OR_BROADCAST_CONF,
    assert_same_rows,
    collect_tuples,
    run_sql,
    fetch_sql_rows,
)

parametrize_layouts = pytest.mark.parametrize(
    "limits",
    [{}, {CROWDED_LEGS.key: 1}, LOW_LIMITS_CONF],
    ids=["quiet", "crowded", "tiled"],
)


def reference_quantiles(rows, percentiles):
    groups = defaultdict(list)
    for *group_key, value in rows:
        groups[tuple(group_key)].append(value)
    for group_key, values in groups.items():
        ranks = (ceil(percentile * len(values) / 100) - 1 for percentile in percentiles)
        yield (*group_key, len(values), *(sorted(values)[rank] for rank in ranks))


def test_delay_quantiles(spark, odd_data):
    delays = fetch_sql_rows(
        odd_data, "SELECT dest, month(flight_date), arr_delay FROM flown"
    )
    expected = reference_quantiles(
        (row for row in delays if None not in row), (50, 80, 95)
    )
    assert_same_rows(collect_tuples(approx_delay_quantiles(spark, odd_data)), expected)


@parametrize_layouts
def test_needed_layover(spark, odd_data, limits):
    needed_layovers = fetch_sql_rows(
        odd_data, "SELECT hub, 30 + layover - time_left FROM pairs"
    )
    expected = reference_quantiles(
        (row for row in needed_layovers if None not in row), (80, 95)
    )
    with configured(spark, limits):
        assert_same_rows(
            collect_tuples(approx_needed_layover(spark, odd_data)), expected
        )


@parametrize_layouts
def test_distinct_markets(spark, odd_data, limits):
    exact = fetch_sql_rows(
        odd_data,
        """SELECT hub, period, count(DISTINCT (origin_a, dest_b))
           FROM (SELECT *, unnest([strftime(flight_date, '%Y-%m'), 'all']) AS period FROM pairs)
           WHERE origin_a != dest_b GROUP BY ALL""",
    )
    with configured(spark, limits):
        estimates = {
            row[:2]: row[2]
            for row in collect_tuples(approx_distinct_markets(spark, odd_data))
        }
    assert estimates == pytest.approx(
        {row[:2]: row[2] for row in exact}, rel=0.05, abs=2
    )


def test_distinct_markets_sketch_is_accurate_at_high_cardinality(spark, tmp_path):
    february = {"fl_date": "2/5/2024 12:00:00 AM"}
    reports = [report(n, f"A{n}", "HUB", 800, 1000) for n in range(300)]
    reports += [
        report(1000 + n, f"A{n}", "HUB", 800, 1000, **february) for n in range(200, 400)
    ]
    reports += [report(2000 + n, "HUB", f"B{n}", 1100, 1300) for n in range(300)]
    reports += [
        report(3000 + n, "HUB", f"B{n}", 1100, 1300, **february) for n in range(300)
    ]
    markets_df = approx_distinct_markets(
        spark, write_tables(tmp_path, ontime_reports=reports)
    )
    expected = {"2024-01": 90_000, "2024-02": 60_000, "all": 120_000}
    assert dict(collect_tuples(markets_df.drop("hub"))) == pytest.approx(
        expected, rel=0.05
    )


@parametrize_layouts
def test_hub_success(spark, odd_data, limits):
    exact = fetch_sql_rows(
        odd_data, "SELECT hub, count(*), avg(made_connection) FROM pairs GROUP BY hub"
    )
    with configured(spark, limits):
        assert_same_rows(collect_tuples(approx_hub_success(spark, odd_data)), exact)


def test_hub_success_plan_contains_only_date_joins(spark, odd_data):
    plan = (
        approx_hub_success(spark, odd_data)
        ._jdf.queryExecution()
        .optimizedPlan()
        .toString()
    )
    assert all("fl_date" in line for line in plan.splitlines() if "Join" in line)


def test_approx_auc_is_accurate_including_single_bin_scores(spark, odd_data):
    exact = {
        row[:2]: row[2]
        for row in run_sql(odd_data, get_definition_sql(model_report))[1]
    }
    row_counts = dict(
        fetch_sql_rows(odd_data, "SELECT model_name, count(*) FROM scores GROUP BY ALL")
    )
    estimates = collect_tuples(approx_curve_areas(spark, odd_data))
    assert_same_rows((row[:2] for row in estimates), row_counts.items())
    for model_name, _, auc_roc, auc_pr in estimates:
        assert auc_roc == pytest.approx(exact[model_name, "AUC_ROC"], abs=0.002)
        assert auc_pr == pytest.approx(exact[model_name, "AUC_PR"], abs=0.005)


def reference_page_rank(data_dir, damping):
    edges = fetch_sql_rows(
        data_dir, "SELECT origin, dest FROM flown WHERE origin != dest"
    )
    airports = sorted({code for edge in edges for code in edge})
    adjacency = np.zeros((len(airports), len(airports)))
    for origin, dest in edges:
        adjacency[airports.index(origin), airports.index(dest)] += 1
    transitions = np.where(adjacency.any(axis=1, keepdims=True), adjacency, 1)
    transitions /= transitions.sum(axis=1, keepdims=True)
    teleport = np.full(len(airports), (1 - damping) / len(airports))
    scores = np.linalg.solve(np.eye(len(airports)) - damping * transitions.T, teleport)
    departures, arrivals = (adjacency.sum(axis).astype(int).tolist() for axis in (1, 0))
    return zip(airports, departures, arrivals, scores.tolist(), strict=True)


def test_hub_rank_matches_reference_page_rank(spark, odd_data, empty_data):
    assert_same_rows(
        collect_tuples(hub_rank(spark, odd_data)), reference_page_rank(odd_data, 0.85)
    )
    assert hub_rank(spark, empty_data).isEmpty()


def test_hub_rank_handles_dangling_node_without_broadcasts(spark, tmp_path):
    routes = ["AB", "AB", "BA", "BC", "CA", "AD", "EA"]
    reports = [report(n, *route, 800, 900) for n, route in enumerate(routes)]
    data_dir = write_tables(tmp_path, ontime_reports=reports)
    with configured(spark, NO_COLLECT_OR_BROADCAST_CONF):
        assert_same_rows(
            collect_tuples(hub_rank(spark, data_dir)),
            reference_page_rank(data_dir, 0.85),
        )


def reference_decode_response(response):
    def reject_non_finite(constant):
        raise ValueError(constant)

    def is_number(value):
        return type(value) in (int, float)

    def parse_prediction(entry):
        value = entry.get("probability") if isinstance(entry, dict) else entry
        if isinstance(value, list) and len(value) > 1 and all(map(is_number, value)):
            return (isinstance(entry, dict), "list"), float(value[1])
        if is_number(value):
            return (isinstance(entry, dict), "number"), float(value)
        raise ValueError(entry)

    try:
        entries = json.loads(response, parse_constant=reject_non_finite)["predictions"]
        formats, values = zip(*map(parse_prediction, entries), strict=True)
    except (ValueError, TypeError, KeyError):
        return None
    return (
        list(zip(range(5, 185, 2), values, strict=False))
        if len(set(formats)) == 1
        else None
    )


@pytest.fixture(scope="module")
def curves(odd_rows):
    calls = odd_rows["endpoint_calls"]
    return {
        call["call_id"]: reference_decode_response(call["response"]) for call in calls
    }


def test_responses_are_decoded_or_quarantined(spark, odd_data, curves, tmp_path):
    decoded_df = decode_endpoint_responses(spark, odd_data, output_dir=tmp_path)
    expected = [
        (call_id, *point) for call_id, curve in curves.items() for point in curve or ()
    ]
    assert_same_rows(collect_tuples(decoded_df), expected)
    unusable_df = spark.read.parquet(f"{tmp_path}/unusable_calls").select("call_id")
    assert_same_rows(
        collect_tuples(unusable_df),
        [(call_id,) for call_id, curve in curves.items() if not curve],
    )


def test_served_safe_layover(spark, odd_data, curves):
    def get_expected_advice(curve):
        if curve is None:
            return "unusable", None, None
        safe_layover = next((layover for layover, p1 in curve if p1 > 0.8), None)
        if safe_layover is None:
            return "default", 90, False
        return (
            "reached",
            safe_layover,
            any(p1 <= 0.8 for layover, p1 in curve if layover > safe_layover),
        )

    expected = [
        (call_id, *get_expected_advice(curve)) for call_id, curve in curves.items()
    ]
    assert_same_rows(collect_tuples(served_safe_layover(spark, odd_data)), expected)
