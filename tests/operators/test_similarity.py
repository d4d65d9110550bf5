import random
from itertools import combinations

import pytest

from clipyard.operators import similarity, skew
from tests.support import sort_rows, collect_sorted


def _make_memberships_df(frame, sets):
    rows = [(set_id, member) for set_id, members in sets.items() for member in members]
    return frame("set_id bigint, member bigint", *rows)


@pytest.mark.parametrize(
    ("threshold", "min_size", "rows_per_task"),
    [(0.2, 5, 20), (0.5, 1, 10**6), (1.0, 2, 10**6)],
)
def test_find_similar_sets_matches_brute_force(
    frame, monkeypatch, threshold, min_size, rows_per_task
):
    monkeypatch.setattr(skew, "ROWS_PER_TASK", rows_per_task)
    rng = random.Random(4)
    sets = {
        set_id: {
            int(rng.expovariate(0.05))
            for _ in range(rng.choice((1, 3, 5, 6, 9, 30, 80)))
        }
        for set_id in range(120)
    }
    sets.update(
        {
            -1: {1, 2, 3},
            -2: {1, 2, 3},
            -3: set(range(500, 506)),
            -4: set(range(504, 510)),
        }
    )
    expected = [
        (a, b, jaccard)
        for a, b in combinations(sorted(s for s in sets if len(sets[s]) >= min_size), 2)
        if (jaccard := len(sets[a] & sets[b]) / len(sets[a] | sets[b])) >= threshold
    ]
    result_df = similarity.find_similar_sets(
        _make_memberships_df(frame, sets), threshold, min_size
    )
    assert expected and collect_sorted(result_df) == sort_rows(expected)


def test_member_shared_by_all_sets_generates_no_candidate_pairs(frame):
    sets = {n: {-1, *range(10 * n, 10 * n + 4)} for n in range(2000)}
    ranked_df = similarity._rank_members(_make_memberships_df(frame, sets), min_size=5)
    assert similarity._find_candidate_pairs(
        ranked_df, threshold=0.2, min_size=5
    ).isEmpty()


def test_prefix_join_scales_linearly_despite_members_shared_by_all_sets(frame):
    def count_prefix_pairs(n_sets):
        """Count prefix pairs for sets that share 6 members with all sets and 14 with one other."""
        sets = {
            n: {*range(-6, 0), *range(n // 2 * 14, n // 2 * 14 + 14)}
            for n in range(n_sets)
        }
        ranked_df = similarity._rank_members(
            _make_memberships_df(frame, sets), min_size=5
        )
        return similarity._generate_prefix_pairs(
            ranked_df, threshold=0.2, min_size=5
        ).count()

    assert count_prefix_pairs(4000) == 4 * count_prefix_pairs(1000) <= 4000 * 2 * 14
