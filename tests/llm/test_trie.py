"""Test the prefix trie against a reference that materializes prefixes. All turns are synthetic."""

import math
from unittest.mock import patch

import pytest

from clipyard.llm import centroids
from clipyard.llm.tables import CONVERSATIONS
from clipyard.llm.trie import build_trie, with_end_digests, with_last_turns
from tests.llm.plain_conversations import (
    EDGE_CASE_TURNS,
    group_by_conversation,
    reference_trie,
    random_turns,
    sha256,
)
from tests.support import sort_rows, plan_of, collect_sorted, watching_actions

COLUMNS = (
    "conv_id depth parent_conv_id n_convs n_children n_leaves saved_tokens".split()
)


def assert_matches_reference_trie(trie, rows, empty_conv_ids=()) -> None:
    turns_by_conv = {
        conv_id: [row[1:] for row in turns]
        for conv_id, turns in group_by_conversation(rows, sha256).items()
    }
    expected = reference_trie(dict.fromkeys(empty_conv_ids, []) | turns_by_conv)
    assert collect_sorted(with_end_digests(trie), *COLUMNS, "ends_sha256") == sort_rows(
        expected
    )


def test_trie_matches_hand_computed_example(frame):
    rows = [(conv_id, 0, "user", "How are you") for conv_id in (1, 2, 3)]
    rows += [(conv_id, 1, "assistant", "Very well") for conv_id in (2, 3)] + [
        (4, 0, "user", "Hi")
    ]
    turns = frame(CONVERSATIONS, *rows)
    assert collect_sorted(
        with_last_turns(build_trie(turns).nodes, turns), *COLUMNS, "text"
    ) == [
        (1, 0, None, 4, 2, 2, 8, None),
        (1, 1, 1, 3, 1, 1, 8, "How are you"),
        (2, 2, 1, 2, 0, 1, 2, "Very well"),
        (4, 1, 1, 1, 0, 1, 0, "Hi"),
    ]


@pytest.mark.parametrize("sizes", [{}, {"block_turns": 4, "task_mass": 9}])
def test_distributed_and_task_local_builds_match_reference_on_edge_cases(frame, sizes):
    rows = EDGE_CASE_TURNS + random_turns(3, [1, 2, 3, 4] * 40 + [30])
    rows += [
        (conv_id, *row[1:])
        for conv_id in (-(2**40), 70_000, 2**40)
        for row in rows[-30:-8]
    ]
    conflicting_columns = (
        "node",
        "parent",
        "position",
        "depth",
        "mass",
        "content",
        "high",
        "n_turns",
    )
    turns = frame(CONVERSATIONS, *rows).selectExpr(
        "*", *(f"'x' AS {name}" for name in conflicting_columns)
    )
    conv_ids = frame("conv_id bigint", (5,), (5000,), (5000,), (-9,))
    assert_matches_reference_trie(
        build_trie(turns.repartition(3), conv_ids, **sizes), rows, (5, 5000, -9)
    )


def test_deep_unbalanced_trie_has_logarithmic_decomposition_depth(frame):
    rows = [
        (length, turn, "user", "on we go" if turn < length else "stop")
        for length in (3, 200, 201, 640, 1000)
        for turn in range(length + 1)
    ]
    plans = []
    with (
        patch.object(
            centroids, "_remaining_parts", wraps=centroids._remaining_parts
        ) as level_spy,
        watching_actions(lambda df: plans.append(plan_of(df))),
    ):
        trie = build_trie(frame(CONVERSATIONS, *rows), block_turns=64, task_mass=300)
    assert "NestedLoop" not in "".join(plans) and "Cartesian" not in "".join(plans)
    assert 1 < level_spy.call_count <= math.ceil(math.log2(len(rows) / 300))
    assert_matches_reference_trie(trie, rows)


def test_empty_input_produces_at_most_a_root_node(frame):
    assert_matches_reference_trie(build_trie(frame(CONVERSATIONS)), [])
    assert_matches_reference_trie(
        build_trie(frame(CONVERSATIONS), frame("conv_id bigint", (2,))), [], [2]
    )
