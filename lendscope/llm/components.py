"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendscope.llm.runtime import StepMaterializer


def connected_components(links: DataFrame, materializer: StepMaterializer) -> DataFrame:
    """Return each ``node`` and its ``component`` (the smallest reachable node), given ``left``/``right`` edges.

    The smallest node of each component is omitted. The iteration count grows only logarithmically with component size.
    Minima are aggregated before each shuffle and materialized before each join, so Spark can split skewed join keys.
    """
    edges = links.filter("left <> right").selectExpr(
        "greatest(left, right) AS node", "least(left, right) AS parent"
    )
    edges = materializer.keep(edges.distinct())
    while not _is_star_forest(edges):
        edges = _large_star(edges, materializer)
        if _is_star_forest(edges):
            break
        edges = _small_star(edges, materializer)
    return edges.withColumnRenamed("parent", "component")


def _large_star(edges: DataFrame, materializer: StepMaterializer) -> DataFrame:
    """Redirect each edge from its parent to that parent's smallest neighbour."""
    min_parents = _get_min_parents(edges, materializer).withColumnRenamed(
        "node", "parent"
    )
    redirected = edges.join(min_parents, "parent", "left").selectExpr(
        "node", "coalesce(lowest, parent) AS parent"
    )
    return materializer.keep(redirected.distinct())


def _small_star(edges: DataFrame, materializer: StepMaterializer) -> DataFrame:
    """Connect each node and all of its parents to the smallest parent."""
    df = edges.join(_get_min_parents(edges, materializer), "node")
    return materializer.keep(
        df.selectExpr(
            "if(parent = lowest, node, parent) AS node", "lowest AS parent"
        ).distinct()
    )


def _get_min_parents(edges: DataFrame, materializer: StepMaterializer) -> DataFrame:
    return materializer.keep(edges.groupBy("node").agg(F.min("parent").alias("lowest")))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a parent has no other edge."""
    endpoints = edges.selectExpr(
        "stack(2, node, true, parent, false) AS (node, has_parent)"
    )
    nodes = endpoints.groupBy("node").agg(
        F.expr("any(has_parent) AND count(*) > 1 AS is_unsettled")
    )
    return nodes.filter("is_unsettled").isEmpty()
