"""Connected components of a graph given as an edge list with the columns `node` and `neighbour`.

The algorithms rely on min aggregations and joins, so a node's adjacency list is never collected in one place.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from skyledger.functions import exprs
from skyledger.plans.frames import union_all
from skyledger.plans.joins import lookup_join
from skyledger.plans.scratch import IterationCheckpoints, materialize

STEPS_PER_PASS = 5


def connected_components(nodes: DataFrame, input_edges: DataFrame) -> DataFrame:
    """Label each `node` with its connected component's minimum node as `component`, and add the component's `size`.

    Edges are treated as undirected. Uses the large-star/small-star algorithm of Kiveris et al., "Connected
    Components in MapReduce and Beyond" (2014), which converges in few iterations even on long chains.
    """
    edges = materialize(
        input_edges.where("node <> neighbour")
        .selectExpr(
            "greatest(node, neighbour) AS node", "least(node, neighbour) AS neighbour"
        )
        .distinct()
    )
    checkpoints = IterationCheckpoints(nodes.sparkSession)
    while not _is_star_forest(edges):
        with checkpoints.next():
            edges = materialize(_small_star(_large_star(edges)))
    return _stars_to_components(nodes, edges)


def strong_components(nodes: DataFrame, input_edges: DataFrame) -> DataFrame:
    """Find the strongly connected components of a directed graph, with the same schema as `connected_components`.

    If a node's minimum upstream and downstream nodes are equal, that minimum identifies its component.
    Nodes that differ in either minimum belong to different components, so the edges between them are dropped
    before the next iteration runs on the remaining graph.
    """
    edges = input_edges.where("node <> neighbour").select("node", "neighbour")
    star_edge_dfs = [edges.limit(0)]
    while not edges.isEmpty():
        min_reachable = _find_min_reachable_nodes(edges)
        resolved_nodes = min_reachable.where(
            "upstream = downstream AND upstream < node"
        )
        star_edge_dfs.append(resolved_nodes.selectExpr("node", "upstream AS neighbour"))
        unresolved_nodes = min_reachable.where("upstream <> downstream")
        same_label_edges = edges.join(unresolved_nodes, "node").join(
            unresolved_nodes.withColumnRenamed("node", "neighbour"),
            ["neighbour", "upstream", "downstream"],
            "left_semi",
        )
        edges = materialize(same_label_edges.select("node", "neighbour"))
    return _stars_to_components(nodes, union_all(star_edge_dfs))


def _stars_to_components(nodes: DataFrame, star_edges: DataFrame) -> DataFrame:
    """Derive component ids and sizes from `star_edges`, which link each non-root node to its component's minimum."""
    members = lookup_join(nodes, star_edges, "node").selectExpr(
        "node", "coalesce(neighbour, node) AS component"
    )
    sizes = star_edges.groupBy(expr("neighbour AS component")).agg(
        expr("count(*) + 1 AS size")
    )
    return lookup_join(members, sizes, "component").fillna({"size": 1})


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr(
        "stack(2, node, neighbour, neighbour, node) AS (node, neighbour)"
    )


def _with_min_neighbour(edges: DataFrame) -> DataFrame:
    return lookup_join(
        edges,
        edges.groupBy("node").agg(expr("min(neighbour) AS lowest")),
        "node",
        how="inner",
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of its neighbourhood, including the node itself."""
    edges_with_min = _with_min_neighbour(_symmetrize_edges(edges)).where(
        "neighbour > node"
    )
    return edges_with_min.selectExpr(
        "neighbour AS node", "least(node, lowest) AS neighbour"
    ).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    edges_with_min = _with_min_neighbour(edges)
    return edges_with_min.selectExpr(
        "if(neighbour = lowest, node, neighbour) AS node", "lowest AS neighbour"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    degrees = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(*exprs("count(*) AS degree", "min(neighbour) AS lowest"))
    )
    return degrees.where("lowest < node AND degree > 1").isEmpty()


def _find_min_reachable_nodes(edges: DataFrame) -> DataFrame:
    """For each node in `edges`, find the minimum node that reaches it (`upstream`) and that it reaches (`downstream`)."""
    bidirectional_edges = edges.selectExpr(
        "stack(2, node, neighbour, true, neighbour, node, false) AS (node, neighbour, forward)"
    )
    nodes = _symmetrize_edges(edges).select("node").distinct()
    labels = nodes.selectExpr(
        "node", "explode(array(true, false)) AS forward", "node AS label"
    )
    checkpoints = IterationCheckpoints(edges.sparkSession)
    while True:
        # Give each node a self-loop, plus an edge from its current label to shorten long chains (pointer jumping).
        shortcuts = labels.selectExpr(
            "explode(array(node, label)) AS sender", "node AS neighbour", "forward"
        )
        with checkpoints.next():
            propagation_edges = materialize(
                bidirectional_edges.unionByName(
                    shortcuts.withColumnRenamed("sender", "node")
                )
            )
            for _ in range(STEPS_PER_PASS):
                incoming_labels = propagation_edges.join(
                    labels, ["node", "forward"]
                ).groupBy(*exprs("neighbour AS node", "forward"))
                labels = incoming_labels.agg(
                    *exprs(
                        "min(label) AS label",
                        "min(if(node = neighbour, label, NULL)) AS previous",
                    )
                )
            labels = materialize(labels)
        if labels.where("label < previous").isEmpty():
            pivot_exprs = exprs(
                "min(if(forward, label, NULL)) AS upstream",
                "min(if(forward, NULL, label)) AS downstream",
            )
            return materialize(labels.groupBy("node").agg(*pivot_exprs))
