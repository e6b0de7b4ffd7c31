"""Command-line interface for listing and running jobs."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Sequence
from typing import get_args

from connrate.jobs import Job, discover_jobs, get_option_names
from connrate.models.encoding import Encoding
from connrate.rules import DEFAULT_PERIODS, ConnectionRules, Periods
from connrate.session import build_session
from connrate.sources.months import (
    get_month_labels,
    get_month_table_names,
    union_months,
)
from connrate.sources.readers import CATALOG_PREFIX
from connrate.sources.schemas import REPORTS
from connrate.sources.scratch import materialize

# Maps each CLI flag to the job option it sets.
_FLAG_TO_OPTION = {
    "output": "output_dir",
    "model": "model_path",
    "encoding": "encoding",
    "files_per_batch": "files_per_batch",
    "min_layover": "rules",
    "max_layover": "rules",
    "transfer": "rules",
    "train_year": "periods",
    "test_months": "periods",
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the requested command."""
    jobs = discover_jobs()
    parser = _build_parser(jobs)
    args = parser.parse_args(argv)
    if args.command == "list":
        for name, job in jobs.items():
            print(f"{name:31}{job.__doc__.splitlines()[0]}")
        return

    job = jobs[args.job]
    try:
        periods = _resolve_periods(args)
        options = _build_job_options(job, args, periods)
    except ValueError as exc:
        parser.error(str(exc))
    logging.basicConfig()
    logging.getLogger("connrate").setLevel(logging.INFO)
    spark = build_session(f"connrate {args.job}", args.master)
    if args.monthly_tables:
        tables = get_month_table_names(
            args.monthly_tables, get_month_labels(periods.span), args.bare_year
        )
        materialize(union_months(spark, tables)).createOrReplaceTempView(REPORTS.name)
    result_df = job(spark, args.data or CATALOG_PREFIX, **options)
    if args.result:
        result_df.write.parquet(args.result)
    else:
        result_df.show(truncate=40)


def _build_parser(jobs: dict[str, Job]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "connrate", description="Flight-connection jobs on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the jobs")
    run = subparsers.add_parser("run", help="run one job")
    run.add_argument("job", choices=jobs, metavar="JOB")
    source_group = run.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--data",
        help="folder of the input tables, or catalog:PREFIX; after gold:, its gold tables are the"
        " examples",
    )
    source_group.add_argument(
        "--monthly-tables",
        metavar="PREFIX",
        help="stack the catalog tables PREFIX2024_jan ... of the training and test period",
    )
    run.add_argument(
        "--bare-year", type=int, help="the year of monthly tables named PREFIXjan ..."
    )
    run.add_argument(
        "--output", help="folder for the tables and models that the job keeps"
    )
    run.add_argument(
        "--result", help="new folder for the result; without it, a few rows are shown"
    )
    run.add_argument("--model", help="a saved model to use instead of training one")
    run.add_argument(
        "--encoding", choices=get_args(Encoding), help="how a model takes the codes"
    )
    run.add_argument("--master", help="Spark master, if not given to spark-submit")
    run.add_argument(
        "--files-per-batch", type=int, help="input files in one batch of a stream"
    )
    run.add_argument("--min-layover", type=int, help="shortest layover in minutes")
    run.add_argument("--max-layover", type=int, help="longest layover in minutes")
    run.add_argument("--transfer", type=int, help="minutes needed to change gates")
    run.add_argument("--train-year", type=int, help="the year that models learn from")
    run.add_argument(
        "--test-months", type=int, help="months of the next year that test them"
    )
    return parser


def _resolve_periods(args: argparse.Namespace) -> Periods:
    return Periods.for_year(
        args.train_year or DEFAULT_PERIODS.train.first.year,
        args.test_months or len(DEFAULT_PERIODS.test.months()),
    )


def _build_job_options(
    job: Job, args: argparse.Namespace, periods: Periods
) -> dict[str, object]:
    """Build the job's keyword options from CLI flags. Raise ValueError if a flag has no effect."""
    set_flags = {
        flag: vars(args)[flag]
        for flag in _FLAG_TO_OPTION
        if vars(args)[flag] is not None
    }
    rule_args = {
        flag: value
        for flag, value in set_flags.items()
        if _FLAG_TO_OPTION[flag] == "rules"
    }
    composite_options = {"rules": ConnectionRules(**rule_args), "periods": periods}
    options = {}
    for flag, value in set_flags.items():
        option = _FLAG_TO_OPTION[flag]
        if option in get_option_names(job):
            options[option] = composite_options.get(option, value)
        elif not (option == "periods" and args.monthly_tables):
            raise ValueError(f"{job.__name__} does not take --{flag.replace('_', '-')}")
    return options
