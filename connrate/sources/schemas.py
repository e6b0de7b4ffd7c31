"""Schema definitions for the input tables."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame


class SchemaError(ValueError):
    """Raised when a table is missing a required column or a column has the wrong type."""


@dataclass(frozen=True)
class TableSchema:
    """A table's name, its required columns, and the optional columns that only some jobs read."""

    name: str
    required: Mapping[str, str]
    optional: Mapping[str, str] = field(default_factory=dict)

    @property
    def ddl(self) -> str:
        """The required and optional columns as a DDL schema string."""
        columns = {**self.required, **self.optional}
        return ", ".join(f"{name} {type_name}" for name, type_name in columns.items())

    def conform(self, df: DataFrame) -> DataFrame:
        """Validate columns and types, and return the DataFrame with lowercase column names."""
        actual_types = {name.lower(): type_name for name, type_name in df.dtypes}
        errors = [
            f"{name} is missing" for name in self.required if name not in actual_types
        ]
        errors += [
            f"{name} is {actual_types[name]}, expected {type_name}"
            for name, type_name in {**self.required, **self.optional}.items()
            if actual_types.get(name, type_name) != type_name
        ]
        if errors:
            raise SchemaError(f"table {self.name}: {'; '.join(errors)}")
        return df if df.columns == list(actual_types) else df.toDF(*actual_types)


# The 13 on-time report columns used to build connections.
CORE_COLUMNS = {
    "fl_date": "string",
    "op_unique_carrier": "string",
    "origin": "string",
    "dest": "string",
    "crs_dep_time": "int",
    "dep_time": "int",
    "dep_delay": "double",
    "crs_arr_time": "int",
    "arr_time": "int",
    "arr_delay": "double",
    "cancelled": "double",
    "diverted": "double",
    "crs_elapsed_time": "double",
}

# Minutes of arrival delay by reported cause.
DELAY_CAUSES = (
    "carrier_delay",
    "weather_delay",
    "nas_delay",
    "security_delay",
    "late_aircraft_delay",
)

REPORTS = TableSchema(
    "ontime_reports",
    CORE_COLUMNS,
    {
        "report_id": "bigint",
        "report_month": "string",
        "tail_num": "string",
        "loaded_at": "timestamp_ntz",
        "op_carrier_fl_num": "int",
        **dict.fromkeys(DELAY_CAUSES, "double"),
    },
)
REVISIONS = TableSchema(
    "report_revisions",
    {
        "revision_id": "bigint",
        "report_id": "bigint",
        "revised_at": "timestamp_ntz",
        "withdrawn": "boolean",
        **CORE_COLUMNS,
    },
)
FILE_LINES = TableSchema(
    "report_file_lines",
    {
        "file_id": "bigint",
        "file_name": "string",
        "line_no": "int",
        "line_text": "string",
    },
)
AIRPORTS = TableSchema("airport_codes", {"code": "string", "name": "string"})
CARRIERS = TableSchema("unique_carriers", {"code": "string", "description": "string"})
EXAMPLES = TableSchema(
    "connection_examples",
    {
        "example_id": "bigint",
        "data_split": "string",
        "op_unique_carrier_a": "string",
        "origin_a": "string",
        "dest_a": "string",
        "is_same_airline": "int",
        "hub_congestion_hour": "int",
        "travel_month": "int",
        "scheduled_layover_mins": "double",
        "made_connection": "int",
    },
)
SCORES = TableSchema(
    "holdout_scores",
    {
        "case_id": "bigint",
        "model_name": "string",
        "scored_at": "timestamp_ntz",
        "dest_a": "string",
        "made_connection": "int",
        "p1": "double",
    },
)
SCENARIOS = TableSchema(
    "scenarios",
    {
        "scenario_id": "bigint",
        "requested_at": "timestamp_ntz",
        "carrier": "string",
        "origin": "string",
        "hub": "string",
        "same_airline": "int",
        "hub_departure_hour": "int",
        "travel_month": "int",
    },
)
ENDPOINT_CALLS = TableSchema(
    "endpoint_calls", {"call_id": "bigint", "response": "string"}
)
RUN_METRICS = TableSchema(
    "run_metrics",
    {
        "run_id": "bigint",
        "experiment_id": "bigint",
        "run_name": "string",
        "metric": "string",
        "metric_value": "double",
        "logged_at": "timestamp_ntz",
    },
)
