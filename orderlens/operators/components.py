"""Connected components of a graph of any size and diameter.

Uses randomised contraction (Bögeholz, Brand and Todor, "In-database connected component
analysis", ICDE 2020). Each iteration merges every node into its representative, the member of its
neighbourhood with the lowest priority, until no edges remain. The number of iterations is
logarithmic in the size of the graph, even for long chains.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.functions.columns import build_struct
from orderlens.operators.joins import GROUP_ROWS, join_groups, lookup, summarize_groups
from orderlens.workspace import materialize, release, scratch_scope

_EDGE_COLUMNS = ("node", "neighbour")
# A star graph contracts in two passes with fixed priorities, so they are only reseeded that often.
# The initial priorities are the node IDs, so the minimum node becomes its component's label.
_PASSES_PER_DRAW = 2


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` that has an edge to another with the minimum node of its ``component``.

    ``edges`` has the columns ``node`` and ``neighbour``; direction and duplicates are ignored. The
    result is materialized, and intermediate data is cleaned up before returning.
    """
    with scratch_scope(edges.sparkSession) as retain:
        graph = _materialize_graph(edges)
        if graph.isEmpty():
            return graph.toDF("node", "component").limit(0)
        return retain(_contract(graph, depth=0))


def _materialize_graph(edges: DataFrame) -> DataFrame:
    return materialize(
        edges.filter(F.col("node") != F.col("neighbour"))
        .select(
            F.least(*_EDGE_COLUMNS).alias("node"),
            F.greatest(*_EDGE_COLUMNS).alias("neighbour"),
        )
        .distinct()
    )


def _contract(graph: DataFrame, depth: int) -> DataFrame:
    representatives = materialize(
        _choose_leaders(graph, draw=depth // _PASSES_PER_DRAW)
    )
    contracted = _materialize_graph(_relabel_edges(graph, representatives))
    release(graph)

    labels = representatives.select("node", F.col("leader").alias("component"))
    if not contracted.isEmpty():
        merged_labels = _contract(contracted, depth + 1).toDF("component", "merged")
        labels = lookup(labels, merged_labels, ["component"], spread_by="node")
        labels = labels.select(
            "node", F.coalesce("merged", "component").alias("component")
        )
    return _relabel_with_min_node(labels) if depth == _PASSES_PER_DRAW else labels


def _choose_leaders(graph: DataFrame, draw: int) -> DataFrame:
    def sort_key(name: str) -> Column:
        return (
            build_struct(priority=F.xxhash64(F.lit(draw), name), node=name)
            if draw
            else F.col(name)
        )

    symmetric_edges = graph.union(graph.select("neighbour", "node"))
    minima = summarize_groups(
        symmetric_edges, ["node"], best=F.min(sort_key("neighbour"))
    )
    leader = F.least("best", sort_key("node"))
    return minima.select(
        "node", GROUP_ROWS, (leader["node"] if draw else leader).alias("leader")
    )


def _relabel_edges(graph: DataFrame, representatives: DataFrame) -> DataFrame:
    """Replace both endpoints with their representatives, swapping endpoints after each join."""
    edges = graph.withColumn("edge", F.xxhash64(*_EDGE_COLUMNS))
    for _ in _EDGE_COLUMNS:
        joined = join_groups(edges, representatives, ["node"], spread_by="edge")
        edges = joined.select("neighbour", "leader", "edge").toDF(
            *_EDGE_COLUMNS, "edge"
        )
    return edges


def _relabel_with_min_node(labels: DataFrame) -> DataFrame:
    min_nodes = summarize_groups(labels, ["component"], least=F.min("node"))
    joined = join_groups(labels, min_nodes, ["component"], spread_by="node")
    return joined.select("node", F.col("least").alias("component"))
