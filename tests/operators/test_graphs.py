import random
from collections import defaultdict
from itertools import combinations

import pytest

from clipyard.operators import graphs
from tests.support import sort_rows, collect_sorted

_RNG = random.Random(2)

# A star with extra random edges, a path starting at its hub, a clique, and a disconnected cycle.
PAIRS = [
    *((0, n) for n in range(1, 120)),
    *((_RNG.randrange(200), _RNG.randrange(200)) for _ in range(250)),
    *((-n, -n - 1) for n in range(17)),
    *combinations(range(300, 309), 2),
    *((1000 + n, 1000 + (n + 1) % 60) for n in range(60)),
    *((5, 0), (7, 7), (None, 3)),
]

NEIGHBOURS = defaultdict(set)
for one, other in PAIRS:
    if None not in (one, other) and one != other:
        NEIGHBOURS[one].add(other)
        NEIGHBOURS[other].add(one)


def _distances(sources):
    distances, frontier, level = {}, set(sources), 0
    while frontier:
        distances.update(dict.fromkeys(frontier, level))
        frontier = {
            n for node in frontier for n in NEIGHBOURS.get(node, ())
        } - distances.keys()
        level += 1
    return distances


@pytest.fixture
def edges(frame):
    return graphs.undirected_edges(frame("x bigint, y bigint", *PAIRS), "x", "y")


def test_triangles_per_edge_match_common_neighbour_counts(edges):
    expected = [
        (a, b, len(neighbours & NEIGHBOURS[b]))
        for a, neighbours in NEIGHBOURS.items()
        for b in neighbours
        if a < b
    ]
    assert collect_sorted(graphs.triangles_per_edge(edges)) == sort_rows(expected)


def test_connected_components_match_bfs_reachability(edges):
    members = defaultdict(list)
    for node, component in collect_sorted(graphs.connected_components(edges)):
        members[component].append(node)
    assert sum(map(len, members.values())) == len(NEIGHBOURS)
    assert members == {
        component: sorted(_distances([component])) for component in members
    }


@pytest.mark.parametrize("sources", [[0], [-9, 300], [5000]])
def test_shortest_paths_match_bfs(frame, edges, sources):
    distances = _distances(sources)

    def get_predecessor(node):
        predecessors = (
            n for n in NEIGHBOURS.get(node, ()) if distances[n] == distances[node] - 1
        )
        return min(predecessors, default=None)

    paths_df = graphs.shortest_paths(edges, frame("node bigint", *zip(sources)))
    assert collect_sorted(paths_df) == sort_rows(
        (node, distance, get_predecessor(node)) for node, distance in distances.items()
    )
