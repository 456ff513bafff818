"""Connected components of an undirected graph."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.joins import lookup_join, lookup_join_all
from starmart.operators.windows import with_group_aggregates
from starmart.runtime import materialize, materialize_if_large


def build_group_edges(
    df: DataFrame, group_keys: Sequence[str], node_column: str
) -> DataFrame:
    """Build edges (``a``, ``b``) connecting each node to its group's minimum node rather than to every other node."""
    return with_group_aggregates(df, group_keys, a=f"min({node_column})").selectExpr(
        "a", f"{node_column} AS b"
    )


def with_connected_component(
    df: DataFrame, node_column: str, edges: DataFrame
) -> DataFrame:
    """Add a ``component`` column: a representative node shared by all nodes connected through ``edges``.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020). Every node merges into the lowest-hash
    node among itself and its neighbours. Each iteration removes a constant fraction of the nodes in
    expectation, regardless of graph shape, so even a long chain takes O(log n) iterations.
    """
    contractions = []
    edges = _deduplicate_edges(edges)
    while not edges.isEmpty():
        contraction = materialize_if_large(
            _find_min_neighbours(edges, seed=len(contractions))
        )
        contractions.append(contraction)
        remapped_edges = lookup_join_all(
            edges, {end: contraction.toDF(end, f"new_{end}") for end in "ab"}
        )
        edges = _deduplicate_edges(
            remapped_edges.selectExpr("new_a AS a", "new_b AS b")
        )

    # Propagate component labels through the contractions in reverse order, starting with the smallest.
    components = edges.toDF("node", "component")
    for contraction in reversed(contractions):
        resolved_df = lookup_join(
            contraction, components.toDF("target", "component"), ["target"]
        )
        components = materialize_if_large(
            resolved_df.selectExpr("node", "coalesce(component, target) AS component")
        )
    labelled_df = lookup_join(
        df, components.toDF(node_column, "component"), [node_column]
    )
    return labelled_df.withColumn("component", F.coalesce("component", node_column))


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    return materialize(
        edges.where("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _find_min_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    hashed_endpoints = ", ".join(
        f"struct(xxhash64({seed}, {end}) AS priority, {end} AS node)" for end in "ab"
    )
    candidates = edges.selectExpr(
        "explode(array(a, b)) AS node", f"least({hashed_endpoints}) AS offer"
    )
    return candidates.groupBy("node").agg(F.expr("min(offer).node AS target"))
