"""Pure-Python reference implementations of the conversation operators, and synthetic turns."""

import hashlib
import random
import re
from collections import defaultdict
from itertools import product

EDGE_CASE_TURNS = [
    (None, None, None, None),
    (None, 1, "user", "Who am I?"),
    (-3, None, "assistant", "First."),
    (-3, None, "user", "Tie."),
    (-3, 7, "", "No role!"),
    *[(900, 0, "user", "Twice.")] * 2,
    (900, 0, "tool", "é😀 \x00?\t\n"),
    (901, 5, "system", " \t\n\v\f\r"),
    (902, 0, "supervisor", "Alone."),
    (903, 0, "user", "long " * 40_000),
    (903, 1, "assistant", None),
    (904, None, "user", "No number."),
]


def random_turns(seed: int, lengths) -> list[tuple]:
    """Generate conversations of the given lengths.

    Texts come from a small pool to produce duplicate turns and shared prefixes.
    """
    rng, rows = random.Random(seed), []
    for conv_id, length in enumerate(lengths):
        for turn in sorted(rng.sample(range(length + 2), length)):
            role = rng.choice(["user", "assistant"] * 3 + ["system", "tool"])
            text = rng.choice(
                ["", "Yes it is.", f"Say {rng.randrange(length + 1)}", f"{turn}!"]
            )
            rows.append((conv_id, turn, role, text))
    return rows


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def group_by_conversation(rows, text_sort_key=lambda text: text) -> dict:
    """Map each conversation id to its sorted ``(turn, role, text)`` tuples."""
    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn, role or "", text or ""))
    for turns in conversations.values():
        turns.sort(
            key=lambda row: (row[0] is not None, row[0], row[1], text_sort_key(row[2]))
        )
    return conversations


def reference_trie(conversations: dict) -> list[tuple]:
    """Build trie nodes by enumerating the prefixes of each conversation's ``(role, text)`` list."""
    ids_by_prefix = defaultdict(list)
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            ids_by_prefix[tuple(turns[:depth])].append(conv_id)
    child_counts = defaultdict(int)
    leaf_counts = defaultdict(int)
    words_saved = defaultdict(int)
    for node in sorted(ids_by_prefix, key=len, reverse=True):
        leaf_counts[node] += not child_counts[node]
        if node:
            words_saved[node] += (len(ids_by_prefix[node]) - 1) * len(
                node[-1][1].encode().split()
            )
            child_counts[node[:-1]] += 1
            leaf_counts[node[:-1]] += leaf_counts[node]
            words_saved[node[:-1]] += words_saved[node]
    sorted_ids = {
        node: sorted(set(conv_ids) - {None}) for node, conv_ids in ids_by_prefix.items()
    }
    return [
        (
            *(min(sorted_ids[node], default=None), len(node)),
            min(sorted_ids[node[:-1]], default=None) if node else None,
            *(
                len(ids_by_prefix[node]),
                child_counts[node],
                leaf_counts[node],
                words_saved[node],
            ),
            sha256(
                ",".join(
                    str(c)
                    for c in sorted_ids[node]
                    if len(conversations[c]) == len(node)
                )
            ),
        )
        for node in ids_by_prefix
    ]


def find_faults(turns) -> list:
    faults, seen = [], set()
    for _, role, text in turns:
        last_char = text.rstrip(" \t\n\v\f\r")[-1:]
        truncated = None if last_char in ".!?" else "truncated"
        faults.append(
            "blank"
            if not last_char
            else "duplicate" if (role, text) in seen else truncated
        )
        seen.add((role, text))
    return faults


def _candidate_edits(turns) -> list[list[tuple]]:
    """List the candidate ``(cost, audit, output turns)`` edits for each gap and turn, in order."""
    role_sequences = [
        [],
        ["user"],
        ["assistant"],
        ["user", "assistant"],
        ["assistant", "user"],
    ]
    inserts = [
        (2 * len(roles), "I" * len(roles), [(r, "") for r in roles])
        for roles in role_sequences
    ]
    choices = [inserts]
    for (_, role, text), fault in zip(turns, find_faults(turns)):
        edits, penalty = [(3, "D", [])], fault == "truncated"
        if fault in (None, "truncated"):
            edits.append((0 + penalty, "K", [(role, text)]))
            edits += [
                (2 + penalty, "R", [(new_role, text)])
                for new_role in ("user", "assistant")
            ]
        choices += [edits, inserts]
    return choices


def _role_initials(turns) -> str:
    return "".join(role[:1] or "?" for role, _ in turns)


def brute_force_repair(turns) -> tuple:
    """Return the optimal repair's ``(cost, audit, turns)`` by trying every combination of edits."""
    repairs = (
        (sum(costs), "".join(audits), sum(outputs, []))
        for costs, audits, outputs in (
            zip(*edits) for edits in product(*_candidate_edits(turns))
        )
    )
    return min(r for r in repairs if re.fullmatch("(s?(ua)+)?", _role_initials(r[2])))


def dynamic_programming_repair(turns) -> tuple:
    """Find the optimal repair for any length by extending the best partial repair per last role."""
    best_by_role = {"": (0, "", [])}
    for choices in _candidate_edits(turns):
        candidates = defaultdict(list)
        for (last_role, (cost, audit, repaired)), (edit_cost, edits, added) in product(
            best_by_role.items(), choices
        ):
            tail = (last_role or "^") + _role_initials(added)
            if all(
                a + b in ("^s", "^u", "su", "ua", "au") for a, b in zip(tail, tail[1:])
            ):
                candidates[tail[-1].strip("^")].append(
                    (cost + edit_cost, audit + edits, repaired + added)
                )
        # An audit string that is a prefix of another costs less, so pruning early is safe.
        best_by_role = {
            last_role: min(repairs) for last_role, repairs in candidates.items()
        }
    return min(
        repair for last_role, repair in best_by_role.items() if last_role in ("", "a")
    )


def reference_report(conv_id, turns) -> tuple:
    turn_numbers = {turn for turn, _, _ in turns} - {None}
    initials = _role_initials(row[1:] for row in turns)
    faults = find_faults(turns)
    cost, audit, repaired = dynamic_programming_repair(turns)
    return (
        conv_id,
        (
            max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
            if turn_numbers
            else 0
        ),
        *map(faults.count, ("blank", "duplicate", "truncated")),
        sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])),
        *(cost, audit, sha256("\n".join(f"{role}:{text}" for role, text in repaired))),
    )
