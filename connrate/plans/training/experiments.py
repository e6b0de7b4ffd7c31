"""Model experiments: hyperparameter tuning, feature importance, backtesting and a baseline."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from connrate.functions.clock import flight_month
from connrate.functions.features import FEATURES, GOLD_COLUMNS, LABEL, NUMERIC_FEATURES
from connrate.models.encoding import Encoding
from connrate.models.scoring import score, staged_scores
from connrate.models.store import log_runs
from connrate.models.training import BOOSTED_TREES, LabelledDataset, ModelSpec
from connrate.operators.copies import collapse_duplicates, stack
from connrate.operators.evaluation import (
    compute_classification_metrics,
    unpivot_metrics,
)
from connrate.operators.gold import (
    build_feature_legs,
    sample_training_connections,
    with_features,
)
from connrate.operators.legs import Timetable
from connrate.operators.pairing import build_weighted_pairs
from connrate.operators.sampling import with_permuted_columns
from connrate.operators.tally import count_connections
from connrate.rules import (
    DEFAULT_PERIODS,
    DEFAULT_RULES,
    DEFAULT_SAMPLING,
    ConnectionRules,
    GoldSampling,
    Period,
    Periods,
    month_start,
)
from connrate.session import map_concurrently
from connrate.sources.local import create_local_dataframe
from connrate.sources.readers import read_examples, read_reports
from connrate.sources.scratch import materialize, resolve_output_dir


def tune_gbt(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    depths: Sequence[int] = (3, 5),
    tree_counts: Sequence[int] = (10, 25, 50),
    first_validation_month: int = 10,
    encoding: Encoding = "made_share",
) -> DataFrame:
    """Grid-search GBT depth and tree count, validating on the last months of the training year.

    The test set is not used. A smaller ensemble is a prefix of a larger one, so each depth is
    fitted only once. Each combination is logged as a run; ties go to the smaller model.
    """
    train_df, _ = read_examples(spark, data_dir)
    train = LabelledDataset(train_df.where(f"travel_month < {first_validation_month}"))
    validation = LabelledDataset(
        train_df.where(f"travel_month >= {first_validation_month}")
    )
    run_name_format = "gbt_depth%d_trees%d"
    param_grid = {
        run_name_format % (depth, num_trees): (depth, num_trees)
        for num_trees, depth in product(sorted(tree_counts), sorted(depths))
    }
    auc_by_run = {}
    if train.has_both_classes and validation.has_both_classes:
        specs = [
            BOOSTED_TREES.with_settings(maxDepth=d, maxIter=max(tree_counts))
            for d in depths
        ]
        scored = stack(
            staged_scores(model, validation.rows, tree_counts).selectExpr(
                f"printf('{run_name_format}', {depth}, trees) AS variant", LABEL, "p1"
            )
            for depth, model in zip(
                depths, train.fit_each(specs, encoding), strict=True
            )
        )
        auc_by_run = _compute_roc_auc_by_variant(scored)

    best_run = max(param_grid, key=lambda name: auc_by_run.get(name, 0))
    results = create_local_dataframe(
        spark,
        [
            (
                name,
                depth,
                num_trees,
                train.size,
                validation.size,
                auc_by_run.get(name),
                name == best_run,
            )
            for name, (depth, num_trees) in param_grid.items()
        ],
        "model_name string, max_depth int, rounds int, fit_rows bigint, validation_rows bigint,"
        " auc_roc double, is_best boolean",
    )
    output_path = resolve_output_dir(spark, output_dir)
    log_runs(unpivot_metrics(results, {"AUC_ROC": "auc_roc"}), output_path, "tuning")
    return results.drop("model_name")


def feature_importance(
    spark: SparkSession,
    data_dir: str,
    *,
    spec: ModelSpec = BOOSTED_TREES,
    encoding: Encoding = "made_share",
    seed: int = 67,
) -> DataFrame:
    """Compute the permutation importance of each feature on the test set.

    Importance is the drop in ROC AUC when the feature's values are permuted across the test rows.
    All eight variants are scored and evaluated in one pass.
    """
    train, test = map(LabelledDataset, read_examples(spark, data_dir))
    auc_by_variant = {}
    if train.has_both_classes and test.has_both_classes:
        permuted = with_permuted_columns(
            test.rows, FEATURES, ["example_id"], seed, test.size
        )
        variants = permuted.withColumn(
            "variant", F.explode(F.lit(["base", *FEATURES]))
        ).selectExpr(
            "variant",
            LABEL,
            *(
                f"if(variant = '{name}', donor.{name}, {name}) AS {name}"
                for name in FEATURES
            ),
        )
        auc_by_variant = _compute_roc_auc_by_variant(
            score(train.fit(spec, encoding), variants)
        )

    base_auc = auc_by_variant.get("base")
    importances = {
        name: base_auc - auc_by_variant[name] for name in FEATURES if auc_by_variant
    }
    ranked = sorted(FEATURES, key=lambda name: (-importances.get(name, 0), name))
    return create_local_dataframe(
        spark,
        [
            (name, base_auc, auc_by_variant.get(name), importances.get(name), rank)
            for rank, name in enumerate(ranked, 1)
        ],
        "feature string, base_auc double, shuffled_auc double, importance double,"
        " importance_rank int",
    )


def rolling_backtest(
    spark: SparkSession,
    data_dir: str,
    *,
    rules: ConnectionRules = DEFAULT_RULES,
    periods: Periods = DEFAULT_PERIODS,
    sampling: GoldSampling = DEFAULT_SAMPLING,
    spec: ModelSpec = BOOSTED_TREES,
    encoding: Encoding = "made_share",
    train_months: int = 12,
) -> DataFrame:
    """Retrain before each month of the test period to check model performance over time.

    Each model is trained on undersampled data from the preceding ``train_months`` and tested on all
    connections in its month. The training windows overlap, so they share one materialized sample.
    """
    train_windows = {
        month: Period.of_months(month_start(month, -train_months), train_months)
        for month in periods.test.months()
    }
    first_window = train_windows[min(train_windows)]
    last_window = train_windows[max(train_windows)]
    full_period = Period(first_window.first, Period.of_months(max(train_windows)).last)
    timetable = Timetable.flown(read_reports(spark, data_dir), full_period)
    monthly_df = count_connections(
        timetable.legs(rules, inbound=[flight_month()]), "flight_month"
    )
    counts = {
        month: (pairs, pairs - made) for month, pairs, made in monthly_df.collect()
    }
    sampled_connections = sample_training_connections(
        timetable.during(Period(first_window.first, last_window.last)), rules, sampling
    )
    sample = materialize(sampled_connections.select("flight_date", *GOLD_COLUMNS))

    def backtest_month(month: date) -> tuple:
        train = LabelledDataset(sample.where(train_windows[month].covers()))
        train_pairs = sum(
            pairs for m, (pairs, _) in counts.items() if m in train_windows[month]
        )
        pairs, missed = counts.get(month, (0, 0))
        auc = None
        if train.has_both_classes and 0 < missed < pairs:
            legs = build_feature_legs(timetable.during(Period.of_months(month)), rules)
            test_df = with_features(build_weighted_pairs(legs)).selectExpr(
                *GOLD_COLUMNS, "pairs AS copies"
            )
            scored = score(train.fit(spec, encoding), collapse_duplicates(test_df))
            (auc,) = _compute_roc_auc_by_variant(
                scored.selectExpr("*", "'month' AS variant")
            ).values()
        return month, train_pairs, pairs, missed, train.size, auc

    return create_local_dataframe(
        spark,
        map_concurrently(spark, backtest_month, train_windows),
        "test_month date, train_pairs bigint, test_pairs bigint, test_missed bigint,"
        " train_rows bigint, auc_roc double",
    )


def numeric_baseline_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a logistic regression on the four numeric features as an interpretable baseline.

    Coefficients are log odds per unit of the feature; null if the training set lacks a class.
    """
    train = LabelledDataset(read_examples(spark, data_dir)[0])
    coefficients = train.logistic_coefficients() if train.has_both_classes else {}
    terms = [
        (term, coefficients.get(term)) for term in ("intercept", *NUMERIC_FEATURES)
    ]
    return create_local_dataframe(
        spark, terms, "term string, coefficient double"
    ).selectExpr("*", "exp(coefficient) AS odds_ratio", f"{train.size}L AS train_rows")


def _compute_roc_auc_by_variant(scored: DataFrame) -> dict[str, float]:
    """Collect the ROC AUC for each ``variant``. Assumes a bounded number of variants."""
    columns = [
        name for name in ("variant", LABEL, "p1", "copies") if name in scored.columns
    ]
    metrics = compute_classification_metrics(
        materialize(scored.select(*columns)), ["variant"]
    )
    return dict(metrics.select("variant", "auc_roc").collect())
