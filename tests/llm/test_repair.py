"""Test conversation repair against exhaustive search. All turns are synthetic."""

from itertools import product

import pytest

from clipyard.llm.repair import plan_repairs, build_repair_report, get_repaired_turns
from clipyard.llm.tables import CONVERSATIONS
from tests.llm.plain_conversations import (
    EDGE_CASE_TURNS,
    brute_force_repair,
    dynamic_programming_repair,
    group_by_conversation,
    reference_report,
    random_turns,
)
from tests.support import sort_rows, plan_of, collect_sorted


def expected_report(rows) -> list[tuple]:
    return sort_rows(
        reference_report(*item) for item in group_by_conversation(rows).items()
    )


def generate_all_turn_patterns(length: int) -> list[tuple]:
    turn_templates = product(("system", "user", "assistant", "tool"), ("{}.", "{}", ""))
    return [
        (length * 10**6 + pattern_index, turn, role, text.format(turn))
        for pattern_index, pattern in enumerate(product(turn_templates, repeat=length))
        for turn, (role, text) in enumerate(pattern)
    ]


def test_repair_matches_hand_computed_example(frame):
    turns = frame(
        CONVERSATIONS,
        (1, 0, "system", "Be brief."),
        (1, 2, "assistant", "Hello."),
        (1, 3, "user", "Why"),
        (1, 3, "user", "Why"),
        (1, 4, "user", "Because."),
    )
    plan = plan_repairs(turns)
    assert collect_sorted(build_repair_report(plan).drop("repaired_sha256")) == [
        (1, 1, 0, 1, 1, 3, 8, "KIKKDR")
    ]
    assert collect_sorted(get_repaired_turns(plan), "turn", "role", "text") == [
        (0, "system", "Be brief."),
        (1, "user", ""),
        (2, "assistant", "Hello."),
        (3, "user", "Why"),
        (4, "assistant", "Because."),
    ]


def test_dynamic_programming_repair_matches_brute_force():
    rows = (
        generate_all_turn_patterns(1)
        + generate_all_turn_patterns(2)
        + random_turns(1, [3] * 12)
    )
    for turns in group_by_conversation(rows).values():
        assert dynamic_programming_repair(turns) == brute_force_repair(turns)


def test_all_patterns_up_to_three_turns_match_reference(frame):
    rows = (
        generate_all_turn_patterns(1)
        + generate_all_turn_patterns(2)
        + generate_all_turn_patterns(3)
    )
    report = build_repair_report(plan_repairs(frame(CONVERSATIONS, *rows)))
    assert collect_sorted(report) == expected_report(rows)


@pytest.mark.parametrize("block_turns", [4, 256])
def test_edge_case_and_long_conversations_match_reference_across_block_sizes(
    frame, block_turns
):
    rows = (
        EDGE_CASE_TURNS
        + random_turns(2, [*range(1, 30), 150])
        + [(800, 1, "user", "Again.")] * 9
    )
    conflicting_columns = (
        "position",
        "block",
        "fault",
        "kind",
        "edits",
        "run",
        "entry",
        "conversation",
    )
    turns = frame(CONVERSATIONS, *rows).selectExpr(
        "*", *(f"'x' AS {name}" for name in conflicting_columns)
    )
    plan = plan_repairs(turns.repartition(3), block_turns)
    assert collect_sorted(build_repair_report(plan)) == expected_report(rows)
    assert collect_sorted(get_repaired_turns(plan)) == sort_rows(
        (conv_id, turn_index, *turn)
        for conv_id, conv_turns in group_by_conversation(rows).items()
        for turn_index, turn in enumerate(dynamic_programming_repair(conv_turns)[2])
    )


def test_gap_count_is_null_on_overflow(frame):
    turns = frame(
        CONVERSATIONS, (1, -(2**63), "user", "A."), (1, 2**63 - 1, "assistant", "B.")
    )
    assert collect_sorted(
        build_repair_report(plan_repairs(turns)), "gaps", "audit"
    ) == [(None, "KK")]


def test_short_conversations_are_shuffled_once(frame):
    assert (
        plan_of(plan_repairs(frame(CONVERSATIONS, *EDGE_CASE_TURNS))).count("Exchange")
        == 1
    )


def test_empty_input_returns_no_rows(frame):
    plan = plan_repairs(frame(CONVERSATIONS))
    assert build_repair_report(plan).count() == get_repaired_turns(plan).count() == 0
