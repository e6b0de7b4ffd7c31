"""Test that samples are correctly sized subsets of the connections, regardless of input layout."""

from __future__ import annotations

from collections import Counter

import pytest

from connrate.functions.features import GOLD_COLUMNS, NUMERIC_GOLD_COLUMNS
from connrate.operators.sampling import (
    exact_sample,
    stratified_sample,
    with_permuted_columns,
)
from connrate.plans.gold.samples import (
    balanced_class_sample,
    build_gold_tables,
    exploration_sample,
    explore_connections,
    uniform_example_sample,
)
from connrate.rules import GoldSampling
from connrate.session import configured
from connrate.sources.schemas import SchemaError
from tests.made_up import report, write_tables
from tests.support import (
    LOW_LIMITS_CONF,
    assert_plausible_count,
    assert_same_rows,
    get_test_data_dir,
    collect_tuples,
    fetch_sql_rows,
)

ALL_GOLD_ROWS_SQL = f"SELECT data_split, {', '.join(GOLD_COLUMNS)} FROM pairs WHERE data_split != 'unused'"


def test_gold_tables_are_stratified_by_split_and_label(spark, tmp_path):
    data_dir = get_test_data_dir("sf0.1")
    sample = Counter(
        collect_tuples(build_gold_tables(spark, data_dir, output_dir=tmp_path))
    )
    population = Counter(fetch_sql_rows(data_dir, ALL_GOLD_ROWS_SQL))
    assert sample <= population
    rates = {
        ("train", 0): 0.05,
        ("train", 1): 0.002,
        ("test", 0): 0.1,
        ("test", 1): 0.1,
    }
    for stratum, rate in rates.items():
        sample_size, population_size = (
            sum(n for row, n in row_counts.items() if (row[0], row[-1]) == stratum)
            for row_counts in (sample, population)
        )
        assert_plausible_count(sample_size, rate * population_size)
    stored_df = spark.read.parquet(f"{tmp_path}/train_gold", f"{tmp_path}/test_gold")
    assert stored_df.count() == sample.total()


def test_gold_tables_overwrite_managed_catalog_tables(spark, odd_data):
    build_gold_tables(spark, odd_data, output_dir="catalog:default.")
    full_sampling = GoldSampling(missed=1, made=1, test=1)
    gold_df = build_gold_tables(
        spark, odd_data, output_dir="catalog:default.", sampling=full_sampling
    )
    assert_same_rows(
        collect_tuples(gold_df), fetch_sql_rows(odd_data, ALL_GOLD_ROWS_SQL)
    )
    assert spark.catalog.getTable("default.train_gold").tableType == "MANAGED"


def test_gold_tables_are_independent_of_file_count_row_order_and_skew_limits(
    spark, odd_data, odd_rows, tmp_path
):
    sampling = GoldSampling(missed=0.5, made=0.3, test=0.5)
    expected = collect_tuples(build_gold_tables(spark, odd_data, sampling=sampling))
    reordered_dir = write_tables(
        tmp_path, files=2, ontime_reports=odd_rows["ontime_reports"][::-1]
    )
    with configured(spark, LOW_LIMITS_CONF):
        assert_same_rows(
            collect_tuples(build_gold_tables(spark, reordered_dir, sampling=sampling)),
            expected,
        )


def test_gold_tables_reject_invalid_report_schema(spark, odd_data):
    reports_df = spark.read.parquet(f"{odd_data}/ontime_reports.parquet").drop("dest")
    reports_df.withColumn(
        "dep_time", reports_df.dep_time.cast("string")
    ).createOrReplaceTempView("faulty_ontime_reports")
    with pytest.raises(
        SchemaError, match="dest is missing; dep_time is string, expected int"
    ):
        build_gold_tables(spark, "catalog:faulty_")


def test_duplicate_pairs_are_sampled_independently(spark, tmp_path):
    reports = [
        report(1, "AAA", "HUB", 800, 1000),
        report(2, "HUB", "BBB", 1100, 1300),
    ] * 300
    sample_df = exploration_sample(
        spark, write_tables(tmp_path, ontime_reports=reports)
    )
    assert_plausible_count(sample_df.count(), 0.01 * 300 * 300)


def test_exploration_reports_stage_counts_and_writes_sample(spark, odd_data, tmp_path):
    (summary,) = collect_tuples(
        explore_connections(spark, odd_data, output_dir=tmp_path)
    )
    (stage_counts,) = fetch_sql_rows(
        odd_data,
        "SELECT count(*), count_if(is_flown), count_if(is_flown AND is_fully_timed) FROM reports",
    )
    columns = ", ".join(NUMERIC_GOLD_COLUMNS)
    pairs = fetch_sql_rows(
        odd_data, f"SELECT {columns} FROM pairs WHERE is_fully_timed"
    )
    made_count = sum(row[-1] for row in pairs)
    stored_rows = collect_tuples(spark.read.parquet(f"{tmp_path}/exploration_sample"))
    assert summary == (
        *stage_counts,
        len(pairs),
        made_count,
        len(pairs) - made_count,
        len(stored_rows),
    )
    assert_plausible_count(len(stored_rows), 0.01 * len(pairs))
    assert Counter(stored_rows) <= Counter(pairs)
    assert_same_rows(collect_tuples(exploration_sample(spark, odd_data)), stored_rows)


def test_empty_input_produces_empty_samples(spark, empty_data):
    assert collect_tuples(explore_connections(spark, empty_data)) == [(0,) * 7]
    assert build_gold_tables(spark, empty_data).isEmpty()
    assert balanced_class_sample(spark, empty_data).isEmpty()


@pytest.mark.parametrize("most", [100, 1_000_000])
def test_balanced_sample_has_equal_class_counts(spark, odd_data, most):
    population = fetch_sql_rows(
        odd_data,
        """SELECT DISTINCT report_id_a, report_id_b, hub, scheduled_layover_mins, made_connection
           FROM pairs WHERE data_split = 'train'""",
    )
    class_size = min(most, *Counter(row[-1] for row in population).values())
    sample = collect_tuples(balanced_class_sample(spark, odd_data, most_per_class=most))
    assert Counter(row[-1] for row in sample) == {0: class_size, 1: class_size}
    assert Counter(sample) <= Counter(population)
    made_at_hub = [row[2] == "HUB" for row in population if row[-1] == 1]
    assert_plausible_count(
        sum(row[2] == "HUB" for row in sample if row[-1] == 1),
        class_size * sum(made_at_hub) / len(made_at_hub),
    )


def test_exact_sample_retries_when_first_pass_returns_too_few_rows(spark):
    df = spark.range(4000).selectExpr("id", "id % 2 AS kind")
    expected_df = exact_sample(df, "kind", {0: 2000, 1: 2000}, 50, ["id"], seed=3)
    retried_df = exact_sample(df, "kind", {0: 2000, 1: 20_000}, 50, ["id"], seed=3)
    assert expected_df.count() == 100
    assert_same_rows(collect_tuples(retried_df), collect_tuples(expected_df))


def test_examples_are_downsampled_by_split(spark):
    data_dir = get_test_data_dir("sf0.1")
    sample = collect_tuples(uniform_example_sample(spark, data_dir))
    examples = fetch_sql_rows(data_dir, "SELECT * FROM connection_examples")
    assert Counter(sample) <= Counter(examples)
    for split, rate in (("train", 0.1), ("test", 0.01)):
        sample_size, population_size = (
            sum(row[1] == split for row in rows) for rows in (sample, examples)
        )
        assert_plausible_count(sample_size, rate * population_size)


def test_stratified_sample_excludes_strata_without_a_fraction(spark):
    df = spark.range(100).selectExpr("id", "nullif(id % 3, 2) AS kind")
    assert stratified_sample(df, "kind", {0: 1}, ["id"], seed=1).count() == 34


def test_column_permutation_preserves_values_and_has_no_fixed_points(cramped):
    permuted_df = with_permuted_columns(
        cramped.range(1000), ["id"], ["id"], seed=5, size=1000
    )
    permutation = dict(collect_tuples(permuted_df.select("id", "donor.id")))
    assert sorted(permutation.values()) == list(range(1000))
    assert all(row_id != permuted_id for row_id, permuted_id in permutation.items())
