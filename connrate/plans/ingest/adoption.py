"""Import existing monthly catalog tables into the report table."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from connrate.operators.clustering import Clustering
from connrate.operators.copies import collapse_duplicates, expand_duplicates
from connrate.operators.legs import Timetable
from connrate.operators.tally import count_connections
from connrate.rules import DEFAULT_RULES, ConnectionRules
from connrate.sources.months import validate_month_labels, union_months
from connrate.sources.readers import get_table_path
from connrate.sources.schemas import CORE_COLUMNS, REPORTS
from connrate.sources.scratch import resolve_output_dir
from connrate.sources.tables import PartitionedTable

_METADATA_COLUMNS = {
    "report_id": "bigint",
    "supplied_id": "bigint",
    "report_month": "string",
}
_COLUMNS = _METADATA_COLUMNS | CORE_COLUMNS


def import_monthly_tables(
    spark: SparkSession,
    tables: Mapping[str, str],
    *,
    output_dir: str | None = None,
    rules: ConnectionRules = DEFAULT_RULES,
) -> DataFrame:
    """Import catalog tables, keyed by month label, into one report table with stable ids.

    ``output_dir`` can then be used as the pairing jobs' ``data_dir``. Re-importing a month
    overwrites its partition. Returns every stored row with its ``onward_pairs`` count.
    """
    path = get_table_path(resolve_output_dir(spark, output_dir), REPORTS)
    schema = ", ".join(f"{name} {data_type}" for name, data_type in _COLUMNS.items())
    target_table = PartitionedTable(spark, path, schema, ("report_month",))
    if tables:
        existing_months = (
            target_table.read().select("report_month").distinct().collect()
        )
        validate_month_labels({*tables, *(label for (label,) in existing_months)})
        incoming_reports = union_months(spark, tables).select(*_COLUMNS)
        target_table.replace(incoming_reports.hint("rebalance", "report_month"), tables)

    reports = target_table.read()
    legs = Timetable.flown(reports).legs(rules, inbound=[F.col("report_id")])
    clustering = Clustering.of(reports, ["report_id"], identity=["report_id"])
    with_counts = collapse_duplicates(reports, clustering).join(
        count_connections(legs, "report_id"), "report_id", "left"
    )
    with_onward_pairs = with_counts.withColumn(
        "onward_pairs", F.expr("coalesce(pairs div copies, 0)")
    )
    return expand_duplicates(with_onward_pairs, clustering).select(
        *_COLUMNS, "onward_pairs"
    )
