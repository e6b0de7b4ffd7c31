"""Distributed connected components for graphs of any size and topology."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from connrate.limits import TASK_ROWS
from connrate.llm.kernels.forests import LINKS_SCHEMA, to_stars
from connrate.llm.tasks import map_sorted_groups
from connrate.operators.skew import salted_left_join
from connrate.sources.scratch import materialize


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Given edges (``node``, ``parent``), label each ``node`` with its smallest reachable node.

    That node is the ``component`` ID and has no output row of its own. The algorithm alternates
    the small-star and large-star operations of Kiveris et al. (2014): each task converts its local
    edges to stars, then each edge is repointed to its grandparent. Even long chains converge in a
    few iterations, and every iteration is materialized.
    """
    oriented = edges.selectExpr(
        "greatest(node, parent) AS node", "least(node, parent) AS parent"
    )
    forest = _build_local_stars(oriented)
    while not _has_converged(forest):
        grandparents = (
            forest.groupBy("node").agg(F.min("parent")).toDF("parent", "grandparent")
        )
        joined = salted_left_join(forest, grandparents, ["parent"], "node")
        forest = _build_local_stars(
            joined.selectExpr("node", "coalesce(grandparent, parent) AS parent")
        )
    return forest.distinct().withColumnRenamed("parent", "component")


def _build_local_stars(edges: DataFrame) -> DataFrame:
    batch_rows = TASK_ROWS.of(edges.sparkSession)
    by_node = edges.repartition("node")
    return materialize(
        map_sorted_groups(by_node, ["node"], to_stars, LINKS_SCHEMA, batch_rows)
    )


def _has_converged(forest: DataFrame) -> bool:
    """Check that every node has at most one parent and every parent is a root."""
    memberships = forest.selectExpr("explode(array(node, parent)) AS member", "parent")
    consistency = memberships.groupBy("member").agg(
        F.expr("min(parent) = max(parent) AS agreed")
    )
    return consistency.where("NOT agreed").count() == 0
