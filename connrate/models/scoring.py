"""Score connections and itineraries with a fitted model."""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from connrate.functions.features import FEATURES, LAYOVER, predicted_label
from connrate.models.export import is_boosted, to_portable
from connrate.operators.itineraries import expand_by_layover, with_safe_layover
from connrate.operators.skew import salted_left_join
from connrate.rules import LayoverAdvice
from connrate.session import estimate_num_partitions
from connrate.sources.scratch import materialize, materialize_with_metrics


def score(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Add ``p1``, the connection success probability, and ``prediction`` to raw features."""
    p1 = vector_to_array(F.col("probability"))[1].alias("p1")
    scored = model.transform(df).select(*df.columns, p1)
    return scored.withColumn("prediction", predicted_label())


def staged_scores(
    model: PipelineModel, df: DataFrame, tree_counts: Sequence[int]
) -> DataFrame:
    """Score each row with the first n trees of a boosted model, for every n in ``tree_counts``.

    The result has one row per input row and n, with n as ``trees`` and the score as ``p1``. Each
    tree is evaluated only once, regardless of how many counts are requested.
    """
    *encoder_stages, booster = model.stages
    scored = PipelineModel(encoder_stages).transform(df)
    terms = []
    for tree_id, (tree, weight) in enumerate(
        zip(booster.trees, booster.treeWeights, strict=True)
    ):
        scored = tree.copy({tree.predictionCol: f"tree_{tree_id}"}).transform(scored)
        terms.append(f"{weight}D * tree_{tree_id}")
    # Spark's weighted tree predictions sum to half the log odds, hence the factor of 2.
    stage_exprs = (
        f"{n}, 1 / (1 + exp(-2 * ({' + '.join(terms[:n])})))" for n in tree_counts
    )
    return scored.selectExpr(
        *df.columns,
        f"stack({len(tree_counts)}, {', '.join(stage_exprs)}) AS (trees, p1)",
    )


class LayoverAdvisor:
    """Scores itineraries at every layover in a grid and recommends a safe layover.

    A tree's score changes only at its split thresholds, so only the first grid layover between two
    adjacent thresholds is scored. This is exact and several times cheaper. Itineraries are
    deduplicated before scoring, and their categorical features are encoded once for all layovers.
    """

    def __init__(self, model: PipelineModel, advice: LayoverAdvice) -> None:
        thresholds = (
            to_portable(model).thresholds(LAYOVER) if is_boosted(model) else advice.grid
        )
        bins = [bisect_left(thresholds, layover) for layover in advice.grid]
        distinct_bins = sorted(set(bins))
        *encoder_stages, assembler, classifier = model.stages
        self._code_encoder = PipelineModel(encoder_stages)
        self._scorer = PipelineModel([assembler, classifier])
        self._advice = advice
        self._layovers = [advice.grid[bins.index(bin_id)] for bin_id in distinct_bins]
        self._places = [distinct_bins.index(bin_id) for bin_id in bins]

    def advise(self, itineraries: DataFrame) -> DataFrame:
        """Add ``curve`` and the ``with_safe_layover`` columns to ``get_valid_itineraries`` rows."""
        requests = materialize(itineraries)
        features = [name for name in FEATURES if name != LAYOVER]
        curves = self._curves(requests.select(*features).distinct())
        joined = salted_left_join(requests, curves, features, "scenario_id")
        return with_safe_layover(
            joined.select(*requests.columns, "curve"), self._advice
        )

    def _curves(self, itineraries: DataFrame) -> DataFrame:
        itineraries, count = materialize_with_metrics(itineraries, "count(*)")
        num_partitions = estimate_num_partitions(
            itineraries.sparkSession, count * len(self._layovers)
        )
        repartitioned = itineraries.repartition(num_partitions, *itineraries.columns)
        encoded = self._code_encoder.transform(repartitioned)
        points = F.expr(f"sort_array(collect_list(struct({LAYOVER}, p1))) AS points")
        indices = ", ".join(map(str, self._places))
        return (
            score(self._scorer, expand_by_layover(encoded, self._layovers))
            .groupBy(*itineraries.columns)
            .agg(points)
            .withColumn(
                "curve",
                F.expr(f"transform(array({indices}), place -> points[place].p1)"),
            )
            .drop("points")
        )
