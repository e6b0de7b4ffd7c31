"""Parse the lines of monthly CSV downloads into typed reports, using each file's own header."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from connrate.functions.csv_fields import are_plain_numbers, split_fields
from connrate.session import ensure_parallelism
from connrate.sources.schemas import CORE_COLUMNS
from connrate.sources.scratch import materialize_lookup


def parse_report_lines(lines_df: DataFrame) -> DataFrame:
    """Add the typed core columns to each valid line and a rejection ``reason`` to the rest.

    An invalid header rejects its whole file; valid header lines are dropped. Headers are joined to
    the lines without grouping by file, so a file of any size is parsed in parallel.
    """
    joined_df = ensure_parallelism(lines_df).join(
        materialize_lookup(_parse_file_headers(lines_df)), "file_id", "left"
    )
    body_df = joined_df.where("line_no != 1 OR header_fault IS NOT NULL")
    fields_df = body_df.withColumn(
        "fields", split_fields(F.col("line_text"))
    ).selectExpr(
        *lines_df.columns,
        """CASE WHEN header_fault IS NOT NULL THEN header_fault
                WHEN field_count IS NULL THEN 'header_missing'
                WHEN line_no < 1 THEN 'before_header'
                WHEN fields IS NULL THEN 'broken_quoting'
                WHEN size(fields) != field_count THEN 'wrong_field_count' END AS reason""",
        *(f"get(fields, at_{name}) AS {name}" for name in CORE_COLUMNS),
    )
    numeric_columns = {
        name: dtype for name, dtype in CORE_COLUMNS.items() if dtype != "string"
    }
    malformed_reason = F.when(~are_plain_numbers(numeric_columns), "malformed_number")
    cast_exprs = [
        f"CASE WHEN reason IS NULL AND {name} != '' THEN CAST({name} AS {dtype}) END AS {name}"
        for name, dtype in CORE_COLUMNS.items()
    ]
    validated_df = fields_df.withColumn(
        "reason", F.coalesce("reason", malformed_reason)
    )
    return validated_df.selectExpr(*lines_df.columns, "reason", *cast_exprs)


def _parse_file_headers(lines_df: DataFrame) -> DataFrame:
    """Return the field count, core column positions and any validation error for each header."""
    headers_df = lines_df.where("line_no = 1").withColumn(
        "fields", split_fields(F.col("line_text"))
    )
    lowercase = f"translate(field, '{ascii_uppercase}', '{ascii_lowercase}')"
    names_df = headers_df.selectExpr(
        "file_id", f"transform(fields, field -> {lowercase}) AS names"
    )
    required = f"array{tuple(CORE_COLUMNS)}"
    missing = f"array_except({required}, names)"
    duplicated = (
        f"filter({required}, name -> size(array_remove(names, name)) < size(names) - 1)"
    )
    return names_df.selectExpr(
        "file_id",
        "size(names) AS field_count",
        f"""coalesce(CASE WHEN names IS NULL THEN 'header_broken_quoting' END,
                     'header_lacks_' || get({missing}, 0),
                     'header_repeats_' || get({duplicated}, 0)) AS header_fault""",
        *(
            f"int(array_position(names, '{name}')) - 1 AS at_{name}"
            for name in CORE_COLUMNS
        ),
    )
