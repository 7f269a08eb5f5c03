"""Connected components by randomised contraction.

Each pass merges every node into its lowest-priority neighbour and rewrites the edges between the
merged nodes. With random priorities, the graph shrinks by a constant factor per pass in
expectation, so even a long chain needs only a logarithmic number of passes (Bögeholz, Brand and
Todor, "In-database connected component analysis", 2020).
"""

from pyspark.sql import DataFrame

from tallyport.folders import Scratch
from tallyport.functions.expressions import named_columns
from tallyport.session import checkpointed


def connected_components(edges: DataFrame) -> DataFrame:
    """Label the connected components of undirected ``edges(a, b)``, ignoring edges with a null end.

    Returns ``(node, component)`` for each node that has an edge to another node. ``component`` is
    an arbitrary member of the node's component. Edges of high-degree nodes are partially
    aggregated before the shuffle.
    """
    with Scratch(edges.sparkSession) as scratch:
        edges = scratch.keep(_deduplicate_edges(edges))
        mappings = []
        while (edge_count := edges.count()) or not mappings:
            scratch.size_for(edge_count)
            mapping = scratch.keep(_compute_merge_targets(edges, seed=len(mappings)))
            mappings.append(mapping)
            edges = scratch.keep(
                _deduplicate_edges(
                    _relabel(_relabel(edges, "a", mapping), "b", mapping)
                )
            )
        labels = mappings.pop()
        while mappings:
            labels = _relabel(mappings.pop(), "component", labels)
        return checkpointed(labels)


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.filter("a <> b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _relabel(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    targets = mapping.selectExpr(f"node AS {column}", "component AS _target")
    return df.join(targets, column, "left").selectExpr(
        f"* EXCEPT ({column}, _target)", f"coalesce(_target, {column}) AS {column}"
    )


def _compute_merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to the lowest-priority node among itself and its neighbours.

    The first pass (seed 0) orders by node ID, which collapses stars centred on their smallest ID.
    """

    def sort_key_expr(node_col: str) -> str:
        priority = f"xxhash64({node_col}, {seed})" if seed else "0"
        return f"struct({priority} AS priority, {node_col} AS id)"

    return (
        edges.selectExpr("stack(2, a, b, b, a) AS (node, neighbour)")
        .groupBy("node")
        .agg(
            *named_columns(
                component=f"min(least({sort_key_expr('node')}, {sort_key_expr('neighbour')})).id"
            )
        )
    )
