"""Test the CLI, monthly table ingestion and checkpoint directory configuration."""

from __future__ import annotations

from types import SimpleNamespace

import pytest

from connrate.cli import main
from connrate.jobs import discover_jobs
from connrate.plans.ingest.adoption import import_monthly_tables
from connrate.plans.success.misses import inbound_flight_exposure
from connrate.rules import Periods
from connrate.session import configured
from connrate.sources.months import (
    get_month_labels,
    get_month_table_names,
    union_months,
)
from connrate.sources.readers import read_reports
from connrate.sources.schemas import CORE_COLUMNS, SchemaError
from connrate.sources.scratch import materialize, get_checkpoint_dir
from tests.made_up import report, write_tables
from tests.support import collect_tuples


@pytest.fixture
def command(spark, monkeypatch):
    monkeypatch.setattr("connrate.cli.build_session", lambda *_: spark)
    return lambda command_line: main(command_line.split())


@pytest.fixture
def two_flights(tmp_path):
    reports = [report(1, "AAA", "HUB", 800, 1000), report(2, "HUB", "BBB", 1100, 1300)]
    return write_tables(tmp_path / "data", ontime_reports=reports)


def test_cli_lists_all_jobs_with_descriptions(command, capsys):
    command("list")
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(discover_jobs())
    assert all(line.endswith(".") for line in lines)


def test_cli_flags_override_job_rules(spark, command, two_flights, tmp_path):
    command(
        f"run connection_features --data {two_flights} --transfer 61 --result {tmp_path}/rows"
    )
    rows = collect_tuples(spark.read.parquet(f"{tmp_path}/rows"))
    assert rows == [("X1", "AAA", "HUB", 1, 11, 1, 60.0, 0)]


def test_cli_rejects_flag_unsupported_by_job(command, capsys):
    with pytest.raises(SystemExit):
        command("run hub_rank --data anywhere --train-year 2023")
    assert "hub_rank does not take --train-year" in capsys.readouterr().err


def test_union_months_ignores_column_case_order_and_integer_width(
    spark, command, two_flights, tmp_path
):
    reports_df = read_reports(spark, two_flights)
    first_month, second_month, *other_months = get_month_labels(
        Periods.for_year(2024, 1).span
    )
    assert (first_month, other_months[-1]) == ("2024_jan", "2025_jan")
    uppercase_exprs = [
        f"{'bigint' if dtype == 'int' else dtype}({name}) AS {name.upper()}"
        for name, dtype in reversed(CORE_COLUMNS.items())
    ]
    reports_df.where("report_id = 1").selectExpr(
        *uppercase_exprs
    ).createOrReplaceTempView(f"m_{first_month}")
    reports_df.where("report_id = 2").createOrReplaceTempView(f"m_{second_month}")
    for label in other_months:
        reports_df.limit(0).createOrReplaceTempView(f"m_{label}")

    union_df = union_months(
        spark, get_month_table_names("m_", [first_month, second_month])
    )
    rows = collect_tuples(union_df.select("report_month", "supplied_id", "origin"))
    assert set(rows) == {("2024_jan", None, "AAA"), ("2024_feb", 2, "HUB")}
    command(
        f"run connection_features --monthly-tables m_ --test-months 1 --result {tmp_path}/rows"
    )
    assert spark.read.parquet(f"{tmp_path}/rows").count() == 1

    reports_df.drop("dest").createOrReplaceTempView(f"m_{second_month}")
    with pytest.raises(SchemaError, match="dest is missing"):
        union_months(spark, get_month_table_names("m_", [first_month, second_month]))


def test_imported_flights_get_stable_ids_and_are_not_deduplicated(
    spark, two_flights, tmp_path
):
    def import_months(*labels):
        imported_df = import_monthly_tables(
            spark, get_month_table_names("a_", labels, 2024), output_dir=tmp_path
        )
        return sorted(
            collect_tuples(
                imported_df.select(
                    "report_month", "origin", "onward_pairs", "report_id"
                )
            )
        )

    reports_df = read_reports(spark, two_flights)
    without_ids_df = reports_df.union(reports_df.where("report_id = 2")).select(
        *CORE_COLUMNS
    )
    without_ids_df.createOrReplaceTempView("a_jan")
    january_rows = import_months("2024_jan")
    assert [row[1:3] for row in january_rows] == [("AAA", 2), ("HUB", 0), ("HUB", 0)]
    assert inbound_flight_exposure(spark, tmp_path).count() == 3

    without_ids_df.repartition(3).createOrReplaceTempView("a_jan")
    reports_df.union(reports_df).where("report_id = 1").createOrReplaceTempView(
        "a_2025_jan"
    )
    assert (
        import_months("2025_jan", "2024_jan")
        == january_rows + [("2025_jan", "AAA", 2, 1)] * 2
    )
    with pytest.raises(SchemaError, match="a_feb of the month 2024_feb is missing"):
        import_months("2024_feb")


def test_materialize_writes_to_checkpoint_dir(spark):
    materialized_df = materialize(spark.range(3))
    assert all(
        spark.conf.get("spark.checkpoint.dir") in file
        for file in materialized_df.inputFiles()
    )


def test_cluster_requires_explicit_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="set spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_spark_conf_is_restored_on_context_exit(spark):
    with configured(
        spark, {"spark.sql.shuffle.partitions": 3, "spark.connrate.taskRows": 5}
    ):
        assert spark.conf.get("spark.sql.shuffle.partitions") == "3"
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"
    assert spark.conf.get("spark.connrate.taskRows", None) is None
