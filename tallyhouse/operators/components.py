"""Connected components of a graph represented as an edge list."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.combining import (
    is_broadcastable,
    join_aggregate,
    materialize_with_size,
)
from tallyhouse.sources.workspace import MaterializedTable, materialize


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    both_directions = "array(struct(node, other), struct(other AS node, node AS other))"
    return edges.filter("node != other").selectExpr(f"inline({both_directions})")


def _select_representatives(edges: DataFrame, seed: int) -> DataFrame:
    """Label each node with the node that has the lowest hash among itself and its neighbours.

    Seed 0 orders by node ID instead, which contracts a star around its smallest node in one step.
    """

    def build_sort_key(node_col: str) -> Column:
        node_hash = F.xxhash64(F.lit(seed), node_col) if seed else F.lit(0)
        return F.struct(node_hash.alias("draw"), F.col(node_col).alias("id"))

    min_sort_key = F.least(build_sort_key("node"), F.min(build_sort_key("other")))
    return edges.groupBy("node").agg(min_sort_key["id"].alias("label"))


def _contract_edges(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Replace each endpoint with its representative, dropping self-loops and duplicate edges."""
    source_relabelled = join_aggregate(edges, labels, ["node"]).selectExpr(
        "other AS node", "label AS other"
    )
    relabelled = join_aggregate(source_relabelled, labels, ["node"]).selectExpr(
        "label AS node", "other"
    )
    return relabelled.filter("node != other").distinct()


def connected_components(edges: DataFrame, may_broadcast: bool = True) -> DataFrame:
    """Map each connected `node` to a `component`, identified by an arbitrary member node.

    `edges` has two columns of the same orderable type; self-loops and nulls are ignored. Randomized
    contraction runs until no edges remain (Bögeholz, Brand and Todor, "In-database connected
    component analysis", ICDE 2020). The iteration count is logarithmic in the size of the largest
    component, even for a chain, and each iteration processes only the remaining edges. The result
    is exact. Iterations are materialized eagerly, so executor loss recomputes only part of one.

    Labels are broadcast once the graph is small enough, unless `may_broadcast` is false.
    """

    def maybe_broadcast(labels: DataFrame, graph: MaterializedTable) -> DataFrame:
        return (
            F.broadcast(labels) if may_broadcast and is_broadcastable(graph) else labels
        )

    levels = []
    graph = materialize_with_size(
        _symmetrize_edges(edges.toDF("node", "other")).distinct()
    )
    components = graph.table.selectExpr("node", "node AS component").filter(
        F.lit(False)
    )
    graphs = [graph]
    while graph.rows:
        labels = _select_representatives(graph.table, seed=len(levels))
        graph = materialize_with_size(
            _contract_edges(graph.table, maybe_broadcast(labels, graph))
        )
        levels.append((labels, graph))
        graphs.append(graph)

    for labels, contracted in reversed(levels):
        label_components = maybe_broadcast(
            components.withColumnRenamed("node", "label"), contracted
        )
        resolved = join_aggregate(labels, label_components, ["label"], "left")
        components = resolved.selectExpr(
            "node", "coalesce(component, label) AS component"
        )
    components = materialize(components)
    for graph in graphs:
        graph.release()
    return components
