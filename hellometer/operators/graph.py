"""Graph algorithms as iterative joins. Each iteration is materialized to shared storage to avoid recomputation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from hellometer.session import materialize


def connected_components(nodes_df: DataFrame, edges_df: DataFrame) -> DataFrame:
    """Label each ``node`` with its connected ``component``, treating (src, dst) edges as undirected.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020). Each iteration merges every node into the
    node with the lowest hash among itself and its neighbours. This removes a constant fraction of the nodes in
    expectation, so even a long chain converges in O(log n) iterations over a shrinking graph.
    """
    mappings = []
    edges_df = materialize(edges_df.filter("src != dst"), "edges")
    while not edges_df.isEmpty():
        mapping_df = _find_min_neighbours(edges_df, seed=len(mappings))
        mappings.append(mapping_df)
        contracted_df = (
            edges_df.join(
                mapping_df.selectExpr("node AS src", "component AS one"), "src"
            )
            .join(mapping_df.selectExpr("node AS dst", "component AS other"), "dst")
            .filter("one != other")
            .selectExpr("least(one, other) AS src", "greatest(one, other) AS dst")
        )
        edges_df = materialize(contracted_df.distinct(), "edges")

    # Propagate labels from the final, smallest graph back to the input nodes.
    labels_df, *earlier_mappings = [
        *reversed(mappings),
        nodes_df.selectExpr("node", "node AS component"),
    ]
    for mapping_df in earlier_mappings:
        parent_labels_df = labels_df.selectExpr(
            "node AS component", "component AS merged_into"
        )
        labels_df = mapping_df.join(parent_labels_df, "component", "left").selectExpr(
            "node", "coalesce(merged_into, component) AS component"
        )
    return labels_df


def _find_min_neighbours(edges_df: DataFrame, seed: int) -> DataFrame:
    endpoints_df = edges_df.selectExpr(
        "explode(array(src, dst)) AS node",
        f"""least(struct(xxhash64({seed}, src) AS hash, src AS id),
                  struct(xxhash64({seed}, dst) AS hash, dst AS id)) AS lower_end""",
    )
    return endpoints_df.groupBy("node").agg(expr("min(lower_end).id AS component"))


def find_highest_reachable(
    nodes_df: DataFrame, edges_df: DataFrame, graph_keys: Sequence[str]
) -> DataFrame:
    """Find each ``node``'s highest reachable ``target`` over directed (src, dst) edges, and the minimum ``hops``.

    The ``graph_keys`` columns identify independent graphs. Each iteration propagates newly improved routes backward
    along the edges, until convergence. It also propagates them along known routes (pointer jumping), which doubles
    the distance covered per iteration on a long chain.
    """
    keys = [*graph_keys, "node"]
    routes_df = frontier_df = nodes_df.selectExpr(*keys, "node AS target", "0 AS hops")
    direct_edges_df = edges_df.selectExpr(
        *graph_keys, "src", "dst AS node", "1 AS length"
    )
    while True:
        shortcuts_df = routes_df.filter("hops > 1").selectExpr(
            *graph_keys, "node", "target", "hops"
        )
        candidates_df = frontier_df.join(
            direct_edges_df.union(shortcuts_df), keys
        ).selectExpr(*graph_keys, "src", "target", "hops + length", "false")
        best_routes_df = (
            routes_df.selectExpr(*keys, "target", "hops", "true AS known")
            .union(candidates_df)
            .groupBy(*keys)
            .agg(expr("max(struct(target, -hops AS shortness, known)) AS route"))
            .selectExpr(
                *keys, "route.target", "-route.shortness AS hops", "route.known"
            )
        )
        routes_df = materialize(best_routes_df, "routes")
        frontier_df = routes_df.filter("NOT known")
        if frontier_df.isEmpty():
            return routes_df.drop("known")
