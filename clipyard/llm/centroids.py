"""Compute subtree totals over a forest of parent edges using centroid decomposition.

A node's ``mass`` is the sum of the positive weights in its subtree. Nodes with more than half of
their component's mass form a path from the component root to the centroid. The centroid's subtree
total is added to each node on that path, and the centroid is removed. Each remaining component has
at most half the mass, so the number of levels is logarithmic regardless of tree shape. A node
contributes to each ancestor exactly once, at the level that separates them.
"""

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    pmod,
    struct,
    when,
    xxhash64,
)

from clipyard.operators.sets import union_all
from clipyard.operators.skew import ROWS_PER_TASK, splittable_join
from clipyard.session import get_shuffle_partitions
from clipyard.sources.scratch import materialize, materialize_with_metrics


def compute_subtree_totals(
    nodes: DataFrame, paths: DataFrame, measures: Sequence[str], task_mass: int = 1024
) -> DataFrame:
    """Sum the integer ``measures`` over the subtree of each ``node``, including the node itself.

    ``nodes`` must also contain ``parent``, ``depth``, ``mass``, ``top`` (the tree's root),
    ``top_mass`` (the root's mass), and ``path`` (the ID of one path through the node). ``paths``
    lists each ``node`` and ``parent`` along every such ``path`` from a root, so a single join
    determines which side of a centroid a node is on. Spark splits components until their mass is
    at most ``task_mass``, then each task decomposes many components at a time in memory.
    """
    is_large = col("top_mass") > task_mass
    columns = ["node", "parent", "depth", "path", "mass", "top", "top_mass", *measures]
    nodes = nodes.select(columns)
    n_nodes, n_large = nodes.agg(count("*"), count_if(is_large)).first()
    increments = []
    small_components = [nodes.filter(~is_large)]
    while n_large:
        split = materialize(_split_at_centroids(nodes.filter(is_large), paths))
        increments.append(_compute_path_increments(split, measures))
        nodes, metrics = materialize_with_metrics(
            _remaining_parts(split).select(columns), large=count_if(is_large)
        )
        n_large = metrics["large"]
        small_components.append(nodes.filter(~is_large))
    n_bins = max(
        4 * get_shuffle_partitions(nodes.sparkSession),
        math.ceil(n_nodes / ROWS_PER_TASK),
    )
    increments.append(
        _decompose_in_tasks(union_all(small_components), measures, n_bins)
    )
    return (
        union_all(increments)
        .groupBy("node")
        .agg(*(F.sum(name).alias(name) for name in measures))
    )


def _is_on_centroid_path() -> Column:
    return 2 * col("mass") > col("top_mass")


def _split_at_centroids(nodes: DataFrame, paths: DataFrame) -> DataFrame:
    """Add each component's ``centroid`` and, for its descendants, the ``branch`` they belong to."""
    deepest = F.max(struct("depth", "node", "mass")).alias("centroid")
    centroids = materialize(
        nodes.filter(_is_on_centroid_path()).groupBy("top").agg(deepest)
    )
    nodes = splittable_join(nodes, centroids, "top")
    children = nodes.filter(col("parent") == col("centroid.node")).select(
        "top", "node", struct("node", "mass").alias("branch")
    )
    centroid_edges = splittable_join(
        paths, centroids.selectExpr("centroid.node AS parent"), "parent"
    )
    join_key = struct("top", "path").alias("way")
    branches = splittable_join(centroid_edges.select("path", "node"), children, "node")
    return splittable_join(
        nodes.select("*", join_key), branches.select(join_key, "branch"), "way", "left"
    ).withColumn("branch", when(col("depth") > col("centroid.depth"), col("branch")))


def _compute_path_increments(split: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Return the centroid's subtree totals for each node on its path to the component root."""
    subtree_nodes = split.filter(
        isnotnull("branch") | (col("node") == col("centroid.node"))
    )
    totals = subtree_nodes.groupBy("top").agg(
        *(F.sum(name).alias(name) for name in measures)
    )
    path_nodes = split.filter(_is_on_centroid_path()).select("top", "node")
    return splittable_join(path_nodes, totals, "top").drop("top")


def _remaining_parts(split: DataFrame) -> DataFrame:
    """Remove centroids, make each branch a component, and update the remaining nodes' mass."""
    removed_mass = col("centroid.mass")
    return split.filter(col("node") != col("centroid.node")).withColumns(
        {
            "mass": col("mass")
            - when(_is_on_centroid_path(), removed_mass).otherwise(0),
            "top": coalesce("branch.node", "top"),
            "top_mass": coalesce("branch.mass", col("top_mass") - removed_mass),
        }
    )


def _decompose_in_tasks(
    nodes: DataFrame, measures: Sequence[str], n_bins: int
) -> DataFrame:
    def decompose_bin(forest: pa.Table) -> pa.Table:
        parents = pc.index_in(forest["parent"], forest["node"]).fill_null(-1).to_numpy()
        parents = np.where(parents < 0, np.arange(len(parents)), parents)
        values = np.column_stack([forest[name].to_numpy() for name in measures])
        totals = _decompose(parents, forest["mass"].to_numpy().copy(), values)
        return pa.table({"node": forest["node"], **dict(zip(measures, totals.T))})

    bins = nodes.select(
        pmod(xxhash64("top"), n_bins).alias("bin"), "node", "parent", "mass", *measures
    )
    schema = nodes.select("node", *measures).schema.toNullable()
    return bins.groupBy("bin").applyInArrow(decompose_bin, schema)


def _find_component_roots(parents: np.ndarray) -> np.ndarray:
    """Find each node's component root by pointer jumping. A root is its own parent."""
    while not np.array_equal(grandparents := parents[parents], parents):
        parents = grandparents
    return parents


def _decompose(parents: np.ndarray, mass: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Run a vectorized centroid decomposition on all components. Removed nodes have zero mass."""
    node_indices = np.arange(len(parents))
    totals = np.zeros_like(values)
    while mass.any():
        roots = _find_component_roots(parents)
        on_path = 2 * mass > mass[roots]
        is_centroid = on_path.copy()
        is_centroid[parents[on_path & (parents != node_indices)]] = False
        parents = np.where(is_centroid, node_indices, parents)
        in_subtree = is_centroid[_find_component_roots(parents)]
        increments = np.zeros_like(values)
        removed_mass = np.zeros_like(mass)
        np.add.at(increments, roots[in_subtree], values[in_subtree])
        removed_mass[roots[is_centroid]] = mass[is_centroid]
        totals[on_path] += increments[roots[on_path]]
        mass[on_path] -= removed_mass[roots[on_path]]
        parents = np.where(is_centroid[parents], node_indices, parents)
    return totals
