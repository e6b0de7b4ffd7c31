"""Small synthetic input tables that deliberately include edge cases and malformed rows."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from datetime import date, datetime, timedelta
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

from connrate.sources import schemas
from connrate.sources.schemas import CORE_COLUMNS, DELAY_CAUSES, TableSchema

TABLES = {
    table.name: table
    for table in vars(schemas).values()
    if isinstance(table, TableSchema)
}

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "double": pa.float64(),
    "int": pa.int32(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}

# The last two values sort in opposite orders by code point and by UTF-16 code unit.
_EDGE_CASE_CODES = (None, "", "aaa", "AAA ", "O'X", "Ａ", "\U0001f6eb")
_AIRPORTS = ("HUB", "HUB", "HUB", "AAA", "BBB", "CCC", "DDD", "EEE", "FFF")
_CARRIERS = ("X1", "X1", "X2", "X3")

# Year and period boundaries, a leap day, and North American DST transitions.
_DAYS = tuple(
    map(
        date.fromisoformat,
        (
            *(
                "2023-12-31",
                "2024-01-01",
                "2024-02-29",
                "2024-03-01",
                "2024-03-10",
                "2024-11-03",
            ),
            *(
                "2024-12-31",
                "2024-12-31",
                "2024-12-31",
                "2025-01-01",
                "2025-03-31",
                "2025-04-01",
            ),
        ),
    )
)
_EDGE_CASE_DATES = (
    None,
    "",
    "unknown",
    "2/30/2024 12:00:00 AM",
    "2024-01-01",
    " 1/1/2024 12:00:00 AM",
)
_EDGE_CASE_TIMES = (None, 0, 2400, 2400, 2359, 1260, 2401, -5, 2_000_000_000)
_EDGE_CASE_DELAYS = (None, None, None, -400.0, 1500.0, 5000.0, 99_999.0, -99_999.0)
_START = datetime(2025, 1, 1)


def write_table(
    data_dir: Path, name: str, rows: Sequence[Mapping], part: int = 0
) -> None:
    """Write rows as one Parquet part file of a table. Missing columns are filled with null."""
    columns = {**TABLES[name].required, **TABLES[name].optional}
    schema = pa.schema(
        {column: _ARROW_TYPES[dtype] for column, dtype in columns.items()}
    )
    (data_dir / f"{name}.parquet").mkdir(parents=True, exist_ok=True)
    table = pa.Table.from_pylist(list(rows), schema)
    pq.write_table(table, data_dir / f"{name}.parquet" / f"part-{part}.parquet")


def write_tables(data_dir: Path, files: int = 1, **tables: Sequence[Mapping]) -> str:
    """Write each table round-robin across ``files`` part files. Omitted tables are empty."""
    for name in TABLES:
        for part in range(files):
            write_table(data_dir, name, tables.get(name, [])[part::files], part)
    return str(data_dir)


def report(
    report_id: int, origin: str, dest: str, dep_hhmm: int, arr_hhmm: int, **overrides
) -> dict:
    """Build a report for a completed, on-time flight on 2024-01-05, applying ``overrides``."""
    return {
        "report_id": report_id,
        "report_month": "2024_jan",
        "loaded_at": datetime(2024, 1, 6),
        "fl_date": "1/5/2024 12:00:00 AM",
        "op_unique_carrier": "X1",
        "op_carrier_fl_num": report_id % 10_000,
        "origin": origin,
        "dest": dest,
        **dict.fromkeys(("crs_dep_time", "dep_time"), dep_hhmm),
        **dict.fromkeys(("crs_arr_time", "arr_time"), arr_hhmm),
        **dict.fromkeys(("dep_delay", "arr_delay", "cancelled", "diverted"), 0.0),
        "crs_elapsed_time": 60.0,
        **overrides,
    }


def make_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Generate all input tables with nulls, ties, duplicates, hot keys and boundary values."""
    rng = Random(seed)
    reports = [_make_edge_case_report(rng, 7_001 * n - 50_000) for n in range(900)]
    duplicated_report = report(
        -1, "HUB", "AAA", 1500, 1700, fl_date="12/31/2024 12:00:00 AM"
    )
    tables = {
        "ontime_reports": _with_duplicates(rng, reports) + [duplicated_report] * 40,
        "report_revisions": _with_duplicates(rng, _make_revisions(rng, reports)),
        "report_file_lines": _make_file_lines(),
        "airport_codes": _make_lookup(rng, _AIRPORTS[2:-1], "name"),
        "unique_carriers": _make_lookup(rng, _CARRIERS[1:-1], "description"),
        "connection_examples": [_make_example(rng, n) for n in range(1500)],
        "holdout_scores": _with_duplicates(rng, _scores(rng)),
        "scenarios": _with_duplicates(rng, [_make_scenario(rng, n) for n in range(60)]),
        "endpoint_calls": _with_duplicates(rng, _make_endpoint_calls(rng)),
        "run_metrics": _with_duplicates(
            rng, [_make_run_metric(rng) for _ in range(250)]
        ),
    }
    for rows in tables.values():
        rng.shuffle(rows)
    return tables


def _maybe_edge_case(
    rng: Random, default: object, edge_cases: Sequence, probability: float = 0.05
) -> object:
    return rng.choice(edge_cases) if rng.random() < probability else default


def _code(rng: Random, codes: Sequence[str]) -> str | None:
    return _maybe_edge_case(rng, rng.choice(codes), _EDGE_CASE_CODES, 0.08)


def _with_duplicates(rng: Random, rows: list[dict]) -> list[dict]:
    return rows + rng.choices(rows, k=len(rows) // 10)


def _make_edge_case_report(rng: Random, report_id: int) -> dict:
    def make_hhmm(minute: int) -> int:
        return _maybe_edge_case(
            rng, minute % 1440 // 60 * 100 + minute % 60, _EDGE_CASE_TIMES
        )

    day = rng.choice(_DAYS)
    date_variants = (
        f"{day:%m/%d/%Y} 03:04:05 pm",
        f"{day.month}/{day:%d/%Y} 1:00:00 Am",
        *_EDGE_CASE_DATES,
    )
    # With 15-minute steps, times often fall exactly on a connection threshold or one minute off.
    dep_minute = rng.randrange(0, 1440, 15) + rng.choice((0, 0, 0, 1))
    elapsed = rng.randrange(30, 300, 15)
    tz_offset = rng.choice((0, 0, 0, 60, -60))
    dep_delay = rng.choice((0, 0, 0, -15, 15, 30, 45, 120, 240))
    arr_delay = dep_delay + rng.choice((0, 0, 1, -15, 30))
    arr_minute = dep_minute + elapsed + tz_offset
    return {
        "report_id": report_id,
        "report_month": _maybe_edge_case(rng, f"{day:%Y_%b}".lower(), ("2024_jun",)),
        "loaded_at": datetime(day.year, day.month, day.day)
        + timedelta(rng.choice((-1, 1, 40))),
        "fl_date": _maybe_edge_case(
            rng, f"{day.month}/{day.day}/{day.year} 12:00:00 AM", date_variants, 0.1
        ),
        "op_unique_carrier": _code(rng, _CARRIERS),
        "op_carrier_fl_num": _maybe_edge_case(rng, rng.randrange(4), (None,)),
        "tail_num": (None, "", "N1", "N1", "N2")[report_id % 5],
        "origin": _code(rng, _AIRPORTS),
        "dest": _code(rng, _AIRPORTS),
        "crs_dep_time": make_hhmm(dep_minute),
        "dep_time": make_hhmm(dep_minute + dep_delay),
        "dep_delay": _maybe_edge_case(rng, float(dep_delay), _EDGE_CASE_DELAYS),
        "crs_arr_time": make_hhmm(arr_minute),
        "arr_time": make_hhmm(arr_minute + arr_delay),
        "arr_delay": _maybe_edge_case(rng, float(arr_delay), _EDGE_CASE_DELAYS),
        "cancelled": _maybe_edge_case(rng, 0.0, (1.0, None, 2.0)),
        "diverted": _maybe_edge_case(rng, 0.0, (1.0, None)),
        "crs_elapsed_time": _maybe_edge_case(
            rng, float(elapsed), (None, -30.0, 5000.0)
        ),
        **{
            cause: rng.choice((None, None, 0.0, -3.0, 15.0, 30.0))
            for cause in DELAY_CAUSES
        },
    }


def _make_revisions(rng: Random, reports: list[dict]) -> list[dict]:
    revised_ids = [
        row["report_id"] for row in reports if "/2024" in (row["fl_date"] or "")
    ][:30]
    rows = [
        _make_edge_case_report(rng, rng.choice([*revised_ids, 3, 4, 5]))
        for _ in range(130)
    ]
    return [
        row
        | {
            "revision_id": 7 * n % 131,
            "revised_at": _START + timedelta(hours=rng.randrange(3)),
            "withdrawn": rng.random() < 0.25,
        }
        for n, row in enumerate(rows)
        if "/2025" not in (row["fl_date"] or "")
    ]


def _make_file_lines() -> list[dict]:
    header = ",".join(CORE_COLUMNS)
    line = "1/5/2024 12:00:00 AM,X1,AAA,HUB,0945,950,5.00,1300,1255,-5,0.00,0,195"
    numbers = (
        "",
        '""',
        '"7"',
        '"1,2"',
        "-0",
        "1.",
        ".5",
        "1.50",
        "+5",
        "1e3",
        " 5",
        "٣",
        "NaN",
    )
    numbers += ("123456789", "1234567890")
    codes = ('"A,B"', '"A""B"', '""""', '""', " A ", 'A"B', '"A', '"A"B', '"A" ')
    codes += ('"' + 'x,""' * 4000 + '"',)
    reordered_lines = [
        ",".join(reversed(text.split(","))) for text in (header.upper(), line)
    ]
    files = [
        [header, line, line, "", header, line + ",", line.rpartition(",")[0], "," * 12],
        [
            header,
            *(line.replace(old, new) for old in ("0945", "5.00") for new in numbers),
        ],
        [header, *(line.replace("AAA", code) for code in codes)],
        [
            f'"City, State",,{reordered_lines[0]},note,note',
            f'"Nowhere, XX",,{reordered_lines[1]},a,b',
        ],
        ['"' + header.replace(",", '","') + '"', '"' + line.replace(",", '","') + '"'],
        [header.replace("dest", "destination"), line],
        [header + ",DEST", line + ",BBB"],
        [header + ',"open', line + ",x"],
        [header.replace(",origin", ", origin"), line],
        [None, header, line],
        [header],
    ]
    return [
        {
            "file_id": file_id,
            "file_name": "month.csv",
            "line_no": line_no,
            "line_text": text,
        }
        for file_id, lines in enumerate(files)
        for line_no, text in enumerate(lines, 1)
        if text is not None
    ]


def _make_lookup(rng: Random, codes: Sequence[str], name_column: str) -> list[dict]:
    names = (None, "", " Padded ", "Zürich Field", "Plain Field", "\U0001f6eb", "Ａ")
    return [
        {"code": code, name_column: rng.choice(names)}
        for code in (*codes, "UNUSED", "", "Ａ", "\U0001f6eb")
        for _ in range(3)
    ]


def _make_example(rng: Random, example_id: int) -> dict:
    is_test = example_id % 3 == 0
    layover = rng.randrange(30, 361)
    hub = rng.choice(_AIRPORTS)
    return {
        "example_id": example_id,
        "data_split": "test" if is_test else "train",
        "op_unique_carrier_a": _code(rng, _CARRIERS + ("NEW",) * is_test),
        "origin_a": _code(rng, (*_AIRPORTS, "__unknown")),
        "dest_a": hub,
        "is_same_airline": rng.randrange(2),
        "hub_congestion_hour": rng.randrange(24),
        "travel_month": rng.randrange(1, 13),
        "scheduled_layover_mins": float(layover),
        "made_connection": int(layover > rng.gauss(200 if hub == "HUB" else 110, 50)),
    }


def _scores(rng: Random) -> list[dict]:
    models = {
        "smooth": lambda label: rng.betavariate(2 + label, 2),
        "Tied": lambda label: min(1, (rng.randrange(18) + 3 * label) / 20),
        "crowded": lambda label: 0.7 + (rng.random() + label / 2) * 1e-9,
        "Ａ": lambda label: 0.5,
        "\U0001f6eb": lambda label: rng.random() if label else None,
        "only_missed": lambda label: None if label else rng.random(),
        "never_scored": lambda label: None,
    }
    return [
        {
            "case_id": case_id,
            "model_name": name,
            "scored_at": _START + timedelta(hours=5 * case_id),
            "dest_a": _code(rng, _AIRPORTS),
            "made_connection": _maybe_edge_case(rng, label, (None,)),
            "p1": _maybe_edge_case(rng, score_fn(label), (None,)),
        }
        for case_id, label in enumerate(rng.choices((0, 1, 1), k=200))
        for name, score_fn in models.items()
        if rng.random() < 0.8
    ]


def _make_scenario(rng: Random, scenario_id: int) -> dict:
    return {
        "scenario_id": scenario_id,
        "requested_at": _START + timedelta(days=scenario_id),
        "carrier": _code(rng, _CARRIERS),
        "origin": _code(rng, _AIRPORTS),
        "hub": _code(rng, _AIRPORTS),
        "same_airline": rng.choice((0, 1, 1, 1, None, None, 2)),
        "hub_departure_hour": _maybe_edge_case(
            rng, rng.choice((0, 12, 23)), (None, -1, 24), 0.1
        ),
        "travel_month": _maybe_edge_case(rng, rng.choice((1, 12)), (None, 0, 13), 0.1),
    }


def _make_endpoint_calls(rng: Random) -> list[dict]:
    formatters = (
        lambda p: p,
        lambda p: [1 - p, p],
        lambda p: {"probability": p},
        lambda p: {"prediction": 1, "probability": [1 - p, p, 0]},
    )
    curves = [[rng.random() for _ in range(size)] for size in (1, 8, 90, 95)]
    curves += [
        [0.8] * 90,
        [0.1] * 90 + [0.9],
        [0.1] * 89 + [0.9, 0.1],
        [0, 1, 1],
        [-2, 1e-30, 7],
    ]
    responses = [
        json.dumps(
            {"id": {"predictions": 1}, "predictions": [*map(formatter, curve)]},
            indent=indent,
        )
        for formatter, indent in zip(formatters, (None, 1, None, "\t"), strict=True)
        for curve in curves
    ]
    edge_case_predictions = (
        *(
            "[]",
            "null",
            "0.9",
            '"[0.9]"',
            "{}",
            "[null]",
            "[0.9, null]",
            '["0.9"]',
            '[0.9, "NaN"]',
        ),
        *(
            '[0.9, ""]',
            "[NaN]",
            "[true]",
            "[0.9, [0.1, 0.9]]",
            "[[0.1, 0.9], 0.9]",
            "[[0.9]]",
        ),
        *(
            "[[null, 0.9]]",
            '[["a", 0.9]]',
            "[[0.1, 0.9], []]",
            "[[[0.1, 0.9], [0.1, 0.9]]]",
        ),
        *(
            '[{"prediction": 1}]',
            '[{"Probability": 0.9}]',
            '[{"probability": "0.9"}]',
            "[0.9,]",
        ),
        *(
            '[{"probability": 0.9}, {"probability": [0.1, 0.9]}]',
            '[{"probability": 0.9}, null]',
        ),
        *(
            '[{"probability": 0.9}, 0.9]',
            '[{"probability": [0.9]}]',
            "[" + "0.9, " * 90 + "null]",
        ),
    )
    responses += [f'{{"predictions": {text}}}' for text in edge_case_predictions]
    valid = '{"predictions": [0.9]}'
    responses += [
        None,
        "",
        "null",
        "[0.9]",
        f"[{valid}]",
        valid[:-1],
        valid[:-2],
        f" {valid}\n",
    ]
    responses += [
        valid + "x",
        valid + "}",
        valid + valid,
        valid.upper(),
        valid.replace('"', "'"),
    ]
    responses += [valid + ',"x":1', valid + "," + valid, valid + '],"x":[1']
    return [
        {"call_id": call_id, "response": text} for call_id, text in enumerate(responses)
    ]


def _make_run_metric(rng: Random) -> dict:
    metrics = ("AUC_ROC", "auc_roc", "AUC_PR", "F1_Score", "Precision", "Recall")
    return {
        "run_id": rng.randrange(6),
        "experiment_id": rng.choice((1, 1, 1, 2, 3, 4, 5, 6, 7)),
        "run_name": "run",
        "metric": rng.choice(metrics),
        "metric_value": rng.choice((None, 0.0, 0.5, 0.75, 0.75)),
        "logged_at": _START + timedelta(seconds=rng.randrange(2)),
    }
