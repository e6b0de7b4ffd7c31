"""Connection sampling jobs for the gold train/test tables and exploratory analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from connrate.functions.features import LABEL, LAYOVER, NUMERIC_GOLD_COLUMNS
from connrate.operators.flights import (
    IS_COMPLETED,
    HAS_ALL_TIMES,
    filter_non_null_times,
)
from connrate.operators.gold import build_sampling_candidates, write_gold_tables
from connrate.operators.legs import Timetable
from connrate.operators.pairing import PAIR_ID_COLUMNS, pair_legs
from connrate.operators.sampling import exact_sample, stratified_sample, uniform_sample
from connrate.operators.tally import count_connections
from connrate.rules import (
    DEFAULT_PERIODS,
    DEFAULT_RULES,
    DEFAULT_SAMPLING,
    ConnectionRules,
    GoldSampling,
    Periods,
)
from connrate.session import run_concurrently
from connrate.sources.readers import read_all_examples, read_reports
from connrate.sources.schemas import EXAMPLES
from connrate.sources.scratch import resolve_output_dir
from connrate.sources.tables import overwrite_table

# Sampling fraction and seed for exploratory modelling.
EXPLORATION_FRACTION = 0.01
EXPLORATION_SEED = 42

# Per-split fractions and seed used to downsample the stored examples for the serving model.
DOWNSAMPLING_FRACTIONS = {"train": 0.1, "test": 0.01}
DOWNSAMPLING_SEED = 65


def build_gold_tables(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    rules: ConnectionRules = DEFAULT_RULES,
    periods: Periods = DEFAULT_PERIODS,
    sampling: GoldSampling = DEFAULT_SAMPLING,
) -> DataFrame:
    """Write the undersampled training table and the sampled test table, and return their union.

    Set ``output_dir`` to ``catalog:PREFIX`` to write them as managed catalog tables.
    """
    output_path = resolve_output_dir(spark, output_dir)
    train, test = write_gold_tables(
        read_reports(spark, data_dir), output_path, rules, periods, sampling
    )
    examples = train.selectExpr("'train' AS data_split", "*").union(
        test.selectExpr("'test'", "*")
    )
    return examples.drop("example_id")


def exploration_sample(
    spark: SparkSession, data_dir: str, *, rules: ConnectionRules = DEFAULT_RULES
) -> DataFrame:
    """Sample 1% of connections from reports with no null times, with numeric features and label."""
    return _sample_for_exploration(
        Timetable.flown(filter_non_null_times(read_reports(spark, data_dir))), rules
    )


def explore_connections(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    rules: ConnectionRules = DEFAULT_RULES,
) -> DataFrame:
    """Return a one-row summary of row counts per cleaning stage and connection counts per label.

    Also writes ``exploration_sample`` to a table of the same name.
    """
    reports = read_reports(spark, data_dir)
    timetable = Timetable.flown(filter_non_null_times(reports))
    output_path = resolve_output_dir(spark, output_dir)
    (pair_count, made_count), sample = run_concurrently(
        spark,
        lambda: count_connections(timetable.legs(rules)).first(),
        lambda: overwrite_table(
            _sample_for_exploration(timetable, rules), output_path, "exploration_sample"
        ),
    )
    return reports.selectExpr(
        "count(*) AS raw_rows",
        f"count_if({IS_COMPLETED}) AS completed_rows",
        f"count_if({IS_COMPLETED} AND {HAS_ALL_TIMES}) AS non_null_rows",
        f"{pair_count}L AS pairs",
        f"{made_count}L AS made",
        f"{pair_count - made_count}L AS missed",
        f"{sample.count()}L AS sampled_rows",
    )


def _sample_for_exploration(timetable: Timetable, rules: ConnectionRules) -> DataFrame:
    connections = build_sampling_candidates(timetable, rules)
    sample = uniform_sample(
        connections, EXPLORATION_FRACTION, PAIR_ID_COLUMNS, EXPLORATION_SEED
    )
    return sample.select(*NUMERIC_GOLD_COLUMNS)


def balanced_class_sample(
    spark: SparkSession,
    data_dir: str,
    *,
    rules: ConnectionRules = DEFAULT_RULES,
    periods: Periods = DEFAULT_PERIODS,
    most_per_class: int = 1_000_000,
    seed: int = DEFAULT_SAMPLING.seed,
) -> DataFrame:
    """Sample exactly equal numbers of made and missed connections from the training period.

    The per-class size is the minority class count, capped at ``most_per_class``, so no sampling
    fraction needs tuning. Duplicate reports are counted once.
    """
    timetable = Timetable.flown(read_reports(spark, data_dir), periods.train)
    pair_count, made_count = count_connections(
        timetable.legs(rules, copies_once=True)
    ).first()
    class_counts = {0: pair_count - made_count, 1: made_count}
    id_columns = ("report_id_a", "report_id_b")
    legs = timetable.legs(
        rules, inbound=["report_id"], outbound=["report_id"], copies_once=True
    )
    connections = pair_legs(legs).selectExpr(
        *id_columns, "hub", f"double(layover) AS {LAYOVER}", LABEL
    )
    rows_per_class = min(most_per_class, *class_counts.values())
    return exact_sample(
        connections, LABEL, class_counts, rows_per_class, id_columns, seed
    )


def uniform_example_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample the stored examples to 10% of the training rows and 1% of the test rows."""
    examples = read_all_examples(spark, data_dir).select(*EXAMPLES.required)
    return stratified_sample(
        examples,
        "data_split",
        DOWNSAMPLING_FRACTIONS,
        ["example_id"],
        DOWNSAMPLING_SEED,
    )
