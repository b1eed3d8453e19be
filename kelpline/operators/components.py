"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from kelpline.operators.joins import join_lookup
from kelpline.sources.scratch import checkpoint


def _assign_merge_targets(edges: DataFrame, iteration: int) -> DataFrame:
    """Set each node's ``component`` to the node with this iteration's lowest hash among itself and its neighbours."""
    a, b = col("a"), col("b")
    min_endpoint = least(
        *(
            struct(
                xxhash64(lit(iteration), endpoint).alias("order"),
                endpoint.alias("node"),
            )
            for endpoint in (a, b)
        )
    )
    endpoints = edges.select(
        explode(array(a, b)).alias("node"), min_endpoint.alias("first")
    )
    return endpoints.groupBy("node").agg(F.min("first")["node"].alias("component"))


def _contract_edges(edges: DataFrame, merge_targets: DataFrame) -> DataFrame:
    for endpoint in ("a", "b"):
        edges = join_lookup(
            edges, merge_targets.toDF(endpoint, f"merged_{endpoint}"), [endpoint]
        )
    a, b = col("merged_a"), col("merged_b")
    return (
        edges.filter(a != b)
        .select(least(a, b).alias("a"), greatest(a, b).alias("b"))
        .distinct()
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the undirected edges (a, b) with a representative node of its ``component``.

    Each iteration shrinks the graph by a constant fraction on average, so even a long chain converges in
    a logarithmic number of iterations, and no component is ever collected into a single task.
    """
    merge_history = []
    edges = checkpoint(edges.select("a", "b"))
    while not edges.isEmpty():
        merge_history.append(
            checkpoint(_assign_merge_targets(edges, len(merge_history)))
        )
        edges = checkpoint(_contract_edges(edges, merge_history[-1]))

    labels = merge_history.pop() if merge_history else edges.toDF("node", "component")
    for merge_targets in reversed(merge_history):
        joined = join_lookup(
            merge_targets, labels.toDF("component", "later"), ["component"], "left"
        )
        labels = joined.select(
            "node", coalesce("later", "component").alias("component")
        )
    return labels
