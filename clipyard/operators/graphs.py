"""Algorithms on undirected graphs.

``edges`` has the columns ``a`` and ``b``, with one row per edge, ``a < b`` and no nulls.
"""

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    expr,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from clipyard.operators.lookups import count_by_key
from clipyard.operators.sets import union_all
from clipyard.operators.skew import splittable_join
from clipyard.sources.scratch import materialize, materialize_with_metrics

# Number of breadth-first search (BFS) levels run as one Spark query before truncating the lineage.
_LEVELS_PER_PASS = 4

# Pruning the BFS edges is worth the rewrite once this fraction of their nodes is fully processed.
_SHRINK_SHARE = 0.25

# Maximum number of hops between a node and the node it is merged into.
_CONTRACTION_RADIUS = 4


def undirected_edges(pairs: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Build undirected edges from id pairs, dropping duplicates, nulls and self-loops."""
    return (
        pairs.filter(col(src_col) != col(dst_col))
        .select(
            least(src_col, dst_col).alias("a"), greatest(src_col, dst_col).alias("b")
        )
        .distinct()
    )


def _explode_arcs(*column_pairs: tuple[str, str]) -> Column:
    """Generate one row of ``node`` and ``neighbour`` per pair of column names."""
    arcs = ", ".join(
        f"struct({src} AS node, {dst} AS neighbour)" for src, dst in column_pairs
    )
    return expr(f"inline(array({arcs}))")


def to_directed_edges(edges: DataFrame) -> DataFrame:
    """Expand each edge into two rows of ``node`` and ``neighbour``, one per direction."""
    return edges.select(_explode_arcs(("a", "b"), ("b", "a")))


def _with_self_loops(edges: DataFrame) -> DataFrame:
    """Expand edges like ``to_directed_edges``, adding a self-loop for each endpoint."""
    return edges.select(_explode_arcs(("a", "a"), ("a", "b"), ("b", "a"), ("b", "b")))


def _join_endpoint_values(edges: DataFrame, node_values: DataFrame) -> DataFrame:
    """Join a (node, value) table to both endpoints, adding ``a_value`` and ``b_value``."""
    for endpoint in ("a", "b"):
        edges = splittable_join(
            edges, node_values.toDF(endpoint, f"{endpoint}_value"), endpoint
        )
    return edges


def triangles_per_edge(edges: DataFrame) -> DataFrame:
    """Return every edge with ``n_triangles``, the number of common neighbours of its endpoints.

    Each edge is oriented towards its higher-degree endpoint. With m edges, this bounds every node's
    out-degree by sqrt(2m) regardless of its degree, so the adjacency lists are safe to collect. Each
    triangle is found exactly once, by intersecting the adjacency lists of an edge's endpoints.
    """
    edges = materialize(edges)
    a_is_source = col("a_value") <= col("b_value")
    oriented_edges = materialize(
        _join_endpoint_values(
            edges, count_by_key(to_directed_edges(edges), "node", "degree")
        ).select(
            when(a_is_source, col("a")).otherwise(col("b")).alias("a"),
            when(a_is_source, col("b")).otherwise(col("a")).alias("b"),
        )
    )
    adjacency_lists = oriented_edges.groupBy("a").agg(collect_list("b"))
    triangles = _join_endpoint_values(oriented_edges, adjacency_lists).select(
        "a", "b", explode(array_intersect("a_value", "b_value")).alias("c")
    )
    triangle_edges = triangles.select(
        _explode_arcs(("a", "b"), ("a", "c"), ("b", "c"))
    ).select(
        least("node", "neighbour").alias("a"), greatest("node", "neighbour").alias("b")
    )
    # Union with the original edges to retain those that are not part of any triangle.
    return (
        edges.union(triangle_edges)
        .groupBy("a", "b")
        .agg((F.count("*") - 1).alias("n_triangles"))
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` that has an edge with its ``component``, labelled by a member's id.

    Uses randomized contraction (Bögeholz, Brand and Todor, 2020): every node is merged into the
    node with the lowest hash within a few hops, until no edges remain. The graph shrinks by a
    constant factor per pass, so even a long chain needs only a logarithmic number of passes.
    """
    edges = materialize(edges)
    contractions = []
    for seed in count():
        node_mapping = materialize(_find_min_hash_neighbour(edges, seed))
        contractions.append(node_mapping)
        contracted = undirected_edges(
            _join_endpoint_values(edges, node_mapping), "a_value", "b_value"
        )
        edges, metrics = materialize_with_metrics(contracted, edges=F.count("*"))
        if metrics["edges"] == 0:
            break
    components = contractions.pop()
    for node_mapping in reversed(contractions):
        final_labels = components.toDF("component", "final")
        components = splittable_join(
            node_mapping, final_labels, "component", "left"
        ).select("node", coalesce("final", "component").alias("component"))
    return materialize(components)


def _find_min_hash_neighbour(edges: DataFrame, seed: int) -> DataFrame:
    """Map each ``node`` to ``component``, the lowest-hash node within the contraction radius."""
    min_hash_node = min_by("component", xxhash64(lit(seed), "component")).alias(
        "component"
    )
    arcs = _with_self_loops(edges)
    labels = arcs.toDF("node", "component").groupBy("node").agg(min_hash_node)
    for _ in range(_CONTRACTION_RADIUS - 1):
        neighbour_labels = splittable_join(
            arcs, labels.toDF("neighbour", "component"), "neighbour"
        )
        labels = neighbour_labels.groupBy("node").agg(min_hash_node)
    return labels


def shortest_paths(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Return ``node``, ``distance`` and ``via`` for every node reachable from ``sources.node``.

    ``via`` is the lowest-id predecessor on a shortest path, or null for a source. In a breadth-first
    search, the neighbours of a level are unvisited, in that level or in the previous one, so each
    pass carries over only the last two levels instead of the full visited set. When a pass completes
    much of the graph, those arcs are pruned so that the long tail of passes joins only the rest.
    """
    n_nodes = count_if(col("node") == col("neighbour"))
    arcs, arc_metrics = materialize_with_metrics(
        _with_self_loops(edges).distinct(), nodes=n_nodes
    )
    recent_nodes = sources.select(
        "node", lit(0).alias("distance"), lit(None).cast("bigint").alias("via")
    )
    visited_dfs = [recent_nodes]
    for start_level in count(0, _LEVELS_PER_PASS):
        end_level = start_level + _LEVELS_PER_PASS
        for level in range(start_level, end_level):
            recent_nodes = _visit_neighbours(recent_nodes, arcs, level)
        is_processed = col("distance") < end_level - 1
        recent_nodes, pass_metrics = materialize_with_metrics(
            recent_nodes,
            frontier=count_if(col("distance") == end_level),
            behind=count_if(is_processed),
        )
        visited_dfs.append(recent_nodes.filter(col("distance") > start_level))
        if pass_metrics["frontier"] == 0:
            return union_all(visited_dfs)
        if pass_metrics["behind"] >= _SHRINK_SHARE * arc_metrics["nodes"]:
            remaining_arcs = splittable_join(
                arcs, recent_nodes.filter(is_processed).select("node"), "node", "anti"
            )
            arcs, arc_metrics = materialize_with_metrics(remaining_arcs, nodes=n_nodes)
        recent_nodes = recent_nodes.filter(~is_processed)


def _visit_neighbours(
    recent_nodes: DataFrame, arcs: DataFrame, level: int
) -> DataFrame:
    """Return the recently visited nodes together with the next BFS level.

    Visited nodes are retained through their self-loops, so ``recent_nodes`` is read once and the
    query plan of a pass grows linearly instead of doubling with every level.
    """
    return (
        splittable_join(arcs, recent_nodes, "node")
        .filter(f"node = neighbour OR distance = {level}")
        .groupBy("neighbour")
        .agg(
            expr("min(distance) FILTER (WHERE node = neighbour) AS known_distance"),
            expr("min(via) FILTER (WHERE node = neighbour) AS known_via"),
            expr("min(node) AS lowest_sender"),
        )
        .selectExpr(
            "neighbour AS node",
            f"coalesce(known_distance, {level + 1}) AS distance",
            "if(known_distance IS NULL, lowest_sender, known_via) AS via",
        )
    )
