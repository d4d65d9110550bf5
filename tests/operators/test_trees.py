import random
from collections import Counter

import pytest
from pyspark.sql.functions import col

from clipyard.operators.trees import count_descendants, nearest_marked_ancestor
from tests.support import sort_rows, collect_sorted


def _make_chain(start_id, length, parent=None):
    return {
        start_id: parent,
        **{n: n - 1 for n in range(start_id + 1, start_id + length)},
    }


def _random_parents(count):
    rng = random.Random(11)
    return {
        n: rng.choice((None, *[rng.randrange(-5, count)] * 30)) for n in range(count)
    }


TREE_SHAPES = {
    "lone nodes": {1: None, 2: 99, 3: 3},
    "chains around each stride": {
        node: parent
        for length in (2, 3, 4, 5, 12, 13, 16, 17, 49, 64, 65)
        for node, parent in _make_chain(100 * length, length).items()
    },
    "deep chain": _make_chain(1, 1100, parent=0),
    "long tail below a long ring": {
        **_make_chain(1, 37, parent=37),
        **_make_chain(100, 90, parent=5),
    },
    "random": _random_parents(400),
}


def _ancestor_path(parents, node):
    """Return the node and its ancestors, nearest first, stopping if a cycle is detected."""
    path = {}
    while node in parents and node not in path:
        path[node] = None
        node = parents[node]
    return list(path)


@pytest.mark.parametrize("shape", TREE_SHAPES)
def test_nearest_marked_ancestor_matches_naive_traversal(frame, shape):
    parents = TREE_SHAPES[shape]
    marked = {
        node
        for node in parents
        if node == 1 or node % 1300 == 0 or node in (6400, 6500)
    }
    expected = []
    for node in parents:
        path = enumerate(_ancestor_path(parents, node))
        expected += [
            (node, ancestor, hops) for hops, ancestor in path if ancestor in marked
        ][:1]

    nodes_df = frame("id bigint, parent bigint", *parents.items())
    result_df = nearest_marked_ancestor(nodes_df, "parent", col("id").isin(marked))
    assert collect_sorted(result_df) == sort_rows(expected)


@pytest.mark.parametrize("shape", TREE_SHAPES)
def test_count_descendants_matches_naive_traversal(frame, shape):
    parents = TREE_SHAPES[shape]
    paths = {node: _ancestor_path(parents, node) for node in parents}
    counts = Counter(ancestor for path in paths.values() for ancestor in path[1:])
    expected = [
        (n, None if parents[path[-1]] == n else counts[n]) for n, path in paths.items()
    ]

    nodes_df = frame("id bigint, parent bigint", *parents.items())
    assert collect_sorted(count_descendants(nodes_df, "parent")) == sort_rows(expected)
