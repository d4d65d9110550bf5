"""Traversal of parent-child hierarchies of any depth, tolerating missing parents and cycles.

Both traversals use pointer jumping: each node points to a distant ancestor, and each pass follows
four such pointers. Depth d therefore takes about log4(d) passes, without building any node's full
ancestor list. Finished nodes are removed from the working set.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    lit,
    posexplode,
    try_sum,
    when,
)

from clipyard.functions.logic import all_not_null, is_true
from clipyard.operators.sets import union_all
from clipyard.operators.skew import splittable_join
from clipyard.sources.scratch import materialize_with_metrics

_JUMPS_PER_PASS = 4


def nearest_marked_ancestor(
    nodes: DataFrame, parent_col: str, marked: Column
) -> DataFrame:
    """Find each node's nearest marked ancestor, returning ``id``, ``ancestor_id`` and ``hops``.

    A marked node is its own ancestor, at 0 hops. A node is omitted if its path ends or cycles
    without reaching a marked node.
    """
    marked = is_true(marked)
    pointers = nodes.select(
        "id",
        when(marked, col("id")).otherwise(col(parent_col)).alias("ancestor_id"),
        when(marked, 0).otherwise(1).cast("bigint").alias("hops"),
        marked.alias("arrived"),
    ).filter(all_not_null("ancestor_id"))
    resolved = []
    while True:
        pointers, metrics = materialize_with_metrics(
            pointers, arrived=count_if("arrived"), total=count("*")
        )
        resolved.append(pointers.filter("arrived"))
        # Each pass resolves at least the node nearest to a marked ancestor, if any remain.
        if metrics["arrived"] in (0, metrics["total"]):
            return union_all(resolved).drop("arrived")
        unresolved = pointers.filter(~col("arrived"))
        pointers = _follow_pointers(unresolved, union_all([*resolved, unresolved]))


def _follow_pointers(unresolved: DataFrame, pointers: DataFrame) -> DataFrame:
    """Advance unresolved nodes along their ancestors' pointers, dropping those whose path ends."""
    next_pointers = pointers.toDF("ancestor_id", "next_id", "next_hops", "next_arrived")
    for _ in range(_JUMPS_PER_PASS - 1):
        unresolved = splittable_join(
            unresolved, next_pointers, "ancestor_id"
        ).selectExpr(
            "id",
            "next_id AS ancestor_id",
            "hops + next_hops AS hops",
            "next_arrived AS arrived",
        )
    return unresolved


def count_descendants(nodes: DataFrame, parent_col: str) -> DataFrame:
    """Return ``id`` and ``n_descendants`` for every node; the count is null for nodes in a cycle.

    At stride s, ``up`` is a node's s-th ancestor and ``size`` counts the nodes fewer than s levels
    below it, including itself. Propagating ``size`` to the ancestors at s, 2s and 3s establishes
    the same invariant for stride 4s.
    """
    state = nodes.select(
        "id",
        col(parent_col).alias("up"),
        lit(1).cast("bigint").alias("size"),
        lit(True).alias("exists"),
    )
    is_growing = col("strides_below") == _JUMPS_PER_PASS
    finished = []
    while True:
        state, metrics = materialize_with_metrics(
            _propagate_subtree_sizes(state),
            just_short=count_if(col("strides_below") == _JUMPS_PER_PASS - 1),
        )
        # A tree four strides high contains a subtree exactly three strides high. Once no such
        # subtree remains, any node whose size is still growing must be in a cycle.
        if metrics["just_short"] == 0:
            break
        is_active = is_growing | isnotnull("up")
        finished.append(state.filter(~is_active))
        state = state.filter(is_active)
    return (
        union_all([*finished, state])
        .filter("exists")
        .select("id", when(~is_growing, col("size") - 1).alias("n_descendants"))
    )


def _propagate_subtree_sizes(state: DataFrame) -> DataFrame:
    """Run one ``count_descendants`` pass; ``strides_below`` is the observed height in strides."""
    edges = state.filter(all_not_null("up")).selectExpr("id AS tip", "up AS next_up")
    paths = state.selectExpr("id AS up_0", "up AS up_1", "size", "exists")
    for step in range(1, _JUMPS_PER_PASS):
        # Terminated paths use their own id as the join key to avoid null-key skew.
        keyed_paths = paths.withColumn("tip", coalesce(f"up_{step}", "up_0"))
        paths = splittable_join(keyed_paths, edges, "tip", "left").selectExpr(
            *paths.columns, f"if(up_{step} IS NULL, NULL, next_up) AS up_{step + 1}"
        )
    ancestors = array([f"up_{step}" for step in range(_JUMPS_PER_PASS + 1)])
    strides = col("strides")
    return (
        paths.select("*", posexplode(ancestors).alias("strides", "id"))
        .filter(all_not_null("id"))
        .groupBy("id")
        .agg(
            F.max(when(strides == 0, col(f"up_{_JUMPS_PER_PASS}"))).alias("up"),
            # Sizes in a cycle are unbounded. Overflow is harmless, as they are never reported.
            try_sum(when(strides < _JUMPS_PER_PASS, col("size"))).alias("size"),
            bool_or((strides == 0) & col("exists")).alias("exists"),
            F.max(strides).alias("strides_below"),
        )
    )
