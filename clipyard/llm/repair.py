"""Repair conversation structure with minimum-cost edits.

A valid conversation is either empty, or an optional system turn followed by user/assistant pairs.
Roles are matched by their first letter. The edits are Keep, Rerole (change to the expected role),
Delete, and Insert (add an empty turn with the expected role). A conversation's audit string is the
first letters of its edits. Ties in cost are broken by the lexicographically smallest audit string.
"""

import hashlib
import math
from collections.abc import Callable, Iterator, Sequence
from functools import lru_cache
from itertools import compress, groupby, islice, product
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrays_zip,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count_if,
    expr,
    lag,
    length,
    lit,
    max_by,
    posexplode,
    regexp_count,
    sha2,
    size,
    sort_array,
    struct,
    substring,
    try_subtract,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from clipyard.llm.conversations import (
    number_turns,
    normalize_turns,
    with_running_sha256,
)
from clipyard.llm.hirschberg import Transition, Span, merge_spans, route
from clipyard.operators.skew import splittable_join
from clipyard.sources.scratch import materialize

EDIT_COSTS = {"K": 0, "R": 2, "D": 3, "I": 2}
TRUNCATION_COST = 1

FAULTS = ("blank", "duplicate", "truncated")

_STATES = _START, _AFTER_SYSTEM, _AFTER_USER, _AFTER_ASSISTANT = range(4)

# The inserts needed to complete a conversation, keyed by the state after its last turn.
_CLOSING_EDITS = {
    _START: "",
    _AFTER_SYSTEM: "II",
    _AFTER_USER: "I",
    _AFTER_ASSISTANT: "",
}

# The search depends only on a turn's role initial ("?" for unknown roles) and its fault.
_TURN_KINDS = list(product("sua?", (None, *FAULTS)))

_PATTERN_CACHE_SIZE = 2**14
_ROW_BATCH_SIZE = 2048

_PLAN_SCHEMA = "fault string, edits string, cost bigint, repaired array<struct<role:string, text:string>>"
_SPAN_SCHEMA = (
    "array<struct<source: bigint, target: bigint, cost: bigint, rank: bigint>>"
)
_PARTIAL_REPORT_SCHEMA = (
    "position bigint, blank bigint, duplicate bigint, truncated bigint, cost bigint,"
    " lowest bigint, highest bigint, n_numbers bigint, initials string, audit string,"
    " piece string, whole_sha256 string"
)


def _next_state(state: int) -> int:
    return _AFTER_ASSISTANT if state == _AFTER_USER else _AFTER_USER


def _edit_cost(edits: str, fault: str | None = None) -> int:
    stays_truncated = fault == "truncated" and "D" not in edits
    return sum(EDIT_COSTS[edit] for edit in edits) + TRUNCATION_COST * stays_truncated


def _find_best_edits(initial: str, fault: str | None) -> dict[tuple[int, int], str]:
    """Return a turn's minimum-cost edits for each feasible (source, target) state pair.

    Two inserts before a turn lead back to the same expected role, so at most one is considered.
    """
    options = []
    for source, insert in product(_STATES, ("", "I")):
        state = _next_state(source) if insert else source
        options.append((source, state, insert + "D"))
        if fault in (None, "truncated"):
            has_expected_role = initial == ("a" if state == _AFTER_USER else "u")
            options.append(
                (
                    source,
                    _next_state(state),
                    insert + ("K" if has_expected_role else "R"),
                )
            )
            if state == _START and initial == "s":
                options.append((source, _AFTER_SYSTEM, "K"))
    options.sort(
        key=lambda option: (_edit_cost(option[2], fault), option[2]), reverse=True
    )
    return {(source, target): edits for source, target, edits in options}


def _build_turn_span(best_edits: dict[tuple[int, int], str], fault: str | None) -> Span:
    audits = sorted(best_edits.values())
    return [
        Transition(*states, _edit_cost(edits, fault), audits.index(edits))
        for states, edits in best_edits.items()
    ]


_TURN_EDITS = [_find_best_edits(*kind) for kind in _TURN_KINDS]
_TURN_SPANS = [
    _build_turn_span(best_edits, fault)
    for best_edits, (_, fault) in zip(_TURN_EDITS, _TURN_KINDS)
]


def plan_repairs(turns: DataFrame, block_turns: int = 256) -> DataFrame:
    """Return each row's ``conv_id``, ``turn``, ``role`` and ``text`` with its planned repair.

    Rows are ordered by turn (nulls first), then by role and text. ``position`` is the zero-based
    index among the conversation's ``n_turns`` rows. ``fault`` is the first match among blank,
    duplicate (same role and text as an earlier row) and truncated (does not end in ".", "!" or
    "?"). Blank and duplicate rows are always deleted. ``edits`` is the row's part of the audit
    string, ``cost`` is the cost of those edits, and ``repaired`` holds the replacement turns.

    A null role or text is treated as empty, rows with a null ``conv_id`` form one conversation, and
    a repeated row is a duplicate. Other columns are dropped, and empty input gives empty output. A
    conversation longer than ``block_turns`` is split into blocks, which are solved in separate
    tasks with the same result.
    """
    if block_turns < 2:
        raise ValueError("A block must hold at least two turns")
    numbered = number_turns(
        normalize_turns(turns), ["turn", "role", "text"], block_turns
    )
    short_df = _with_default_boundary_states(
        numbered.short.withColumn("said_before", lit(False))
    )
    short_plan = _plan_blocks(short_df, block_turns)
    if numbered.long is None:
        return short_plan
    long_df = _with_block_boundary_states(numbered.long, numbered.longest, block_turns)
    return short_plan.unionByName(_plan_blocks(long_df, block_turns))


def _role_initial(role: str) -> str:
    return role[0] if role.startswith(("s", "u", "a")) else "?"


def _classify_turn(role: str, text: str, said_before: bool) -> int:
    """Return the index of a turn's kind in ``_TURN_KINDS``."""
    last_char = text.rstrip(" \t\n\v\f\r")[-1:]
    faults = compress(FAULTS, (not last_char, said_before, last_char not in ".!?"))
    return _TURN_KINDS.index((_role_initial(role), next(faults, None)))


def _with_default_boundary_states(df: DataFrame) -> DataFrame:
    """Set ``entry`` to the start state and ``exit`` to null, which allows any exit state."""
    return df.withColumns({"entry": lit(_START), "exit": lit(None).cast("int")})


def _collect_ordered(order_col: str, value_col: str) -> Column:
    """Collect a group's values into an array sorted by ``order_col``. Groups must be bounded."""
    return sort_array(collect_list(struct(order_col, value_col)))[value_col]


def _get_spans(run: Sequence[int | list[dict]]) -> list[Span]:
    """Convert a run of turns (kind indices) or blocks (transition lists) to spans."""
    return [
        _TURN_SPANS[item] if isinstance(item, int) else [Transition(**t) for t in item]
        for item in run
    ]


def _find_best_path(
    run: Sequence[int | list[dict]], entry: int, last: int | None
) -> list[int]:
    """Return the states before, between and after a run's spans on the minimum-cost path.

    If ``last`` is None, the path may end in any state.
    """
    closing_costs = {
        state: _edit_cost(edits) for state, edits in _CLOSING_EDITS.items()
    }
    return [
        entry,
        *route(_get_spans(run), entry, closing_costs if last is None else {last: 0}),
    ]


def _best_path_states(run: Column) -> Column:
    @arrow_udf("array<int>")
    def find_paths(runs: pa.Array, entries: pa.Array, exits: pa.Array) -> pa.Array:
        paths = map(
            _find_best_path, runs.to_pylist(), entries.to_pylist(), exits.to_pylist()
        )
        return pa.array(paths, pa.list_(pa.int32()))

    return find_paths(run, "entry", "exit")


def _merge_run_spans(run: Column) -> Column:
    """Merge the spans of a run into a single span."""

    @arrow_udf(_SPAN_SCHEMA)
    def merge_runs(runs: pa.Array) -> pa.Array:
        merged = [merge_spans(_get_spans(items)) for items in runs.to_pylist()]
        return pa.array(
            merged, pa.list_(pa.struct(dict.fromkeys(Transition._fields, pa.int64())))
        )

    return merge_runs(run)


def _with_block_boundary_states(
    df: DataFrame, max_turns: int, block_turns: int
) -> DataFrame:
    """Add ``said_before`` and each block's ``entry`` and ``exit`` states to long conversations."""

    @arrow_udf("tinyint")
    def classify_turns(*columns: pa.Array) -> pa.Array:
        return pa.array(
            map(_classify_turn, *(column.to_pylist() for column in columns)), pa.int8()
        )

    block_keys = {
        "conversation": struct("conv_id"),
        "block": expr(f"position div {block_turns}"),
    }
    df = df.withColumn(
        "said", struct("conv_id", "role", sha2("text", 256).alias("text"))
    )
    first_occurrences = df.groupBy("said").agg(F.min("position").alias("first_said"))
    df = materialize(
        splittable_join(df, first_occurrences, "said")
        .withColumns({"said_before": col("position") > col("first_said"), **block_keys})
        .withColumn("kind", classify_turns("role", "text", "said_before"))
        .drop("said", "first_said")
    )
    blocks = df.groupBy(*block_keys).agg(
        _collect_ordered("position", "kind").alias("run")
    )
    boundary_states = _compute_boundary_states(
        blocks, math.ceil(max_turns / block_turns), block_turns
    )
    return df.join(boundary_states, list(block_keys)).repartition(*block_keys)


def _compute_boundary_states(
    blocks: DataFrame, max_blocks: int, fan_in: int
) -> DataFrame:
    """Compute the ``entry`` and ``exit`` state of each block from its ``run``.

    Each block is reduced to one span, and every ``fan_in`` spans form a parent block. Once a single
    block remains, the search runs over the whole conversation, then top-down within each block.
    """
    spans = blocks.select(
        "conversation", "block", _merge_run_spans(col("run")).alias("span")
    )
    parents = spans.groupBy(
        "conversation", expr(f"block div {fan_in}").alias("above")
    ).agg(_collect_ordered("block", "span").alias("run"))
    parents = parents.withColumnRenamed("above", "block")
    if max_blocks <= fan_in:
        parents = _with_default_boundary_states(parents)
    else:
        parents = materialize(parents)
        boundary_states = _compute_boundary_states(
            parents, math.ceil(max_blocks / fan_in), fan_in
        )
        parents = parents.join(boundary_states, ["conversation", "block"])
    state_pairs = arrays_zip(
        F.slice("states", 1, size("run")), F.slice("states", 2, size("run"))
    )
    return (
        parents.withColumn("states", _best_path_states(col("run")))
        .select(
            "conversation", "block", posexplode(state_pairs).alias("within", "ends")
        )
        .select("conversation", col("block") * fan_in + col("within"), "ends.*")
        .toDF("conversation", "block", "entry", "exit")
    )


def _plan_blocks(df: DataFrame, block_turns: int) -> DataFrame:
    """Plan repairs block by block.

    All rows of a block must be in one partition. A task holds only a few blocks in memory at once.
    """
    passthrough_cols = ["conv_id", "turn", "role", "text", "position", "n_turns"]
    schema = StructType(
        [
            *df.select(passthrough_cols).schema.toNullable(),
            *StructType.fromDDL(_PLAN_SCHEMA),
        ]
    )
    arrow_schema = to_arrow_schema(schema)

    def plan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Cache the search, since most conversations share a few patterns of roles and faults.
        find_path = lru_cache(_PATTERN_CACHE_SIZE)(_find_best_path)
        turns = (row for batch in batches for row in batch.to_pylist())
        blocks = groupby(
            turns, key=lambda row: (row["conv_id"], row["position"] // block_turns)
        )
        planned = (
            row for _, block in blocks for row in _plan_block(list(block), find_path)
        )
        while batch_rows := list(islice(planned, _ROW_BATCH_SIZE)):
            yield pa.RecordBatch.from_pylist(batch_rows, arrow_schema)

    df = df.select(*passthrough_cols, "said_before", "entry", "exit")
    return df.sortWithinPartitions("conv_id", "position").mapInArrow(
        plan_partition, schema
    )


def _plan_block(
    rows: list[dict], find_path: Callable[..., list[int]]
) -> Iterator[dict]:
    """Find the best path between a block's boundary states and derive each row's edits from it."""
    kinds, seen = [], set()
    for row in rows:
        dedup_key = row["role"], row["text"]
        kinds.append(
            _classify_turn(*dedup_key, row["said_before"] or dedup_key in seen)
        )
        seen.add(dedup_key)
    states = find_path(tuple(kinds), rows[0]["entry"], rows[0]["exit"])
    for row, kind, source, target in zip(rows, kinds, states, states[1:]):
        (_, fault), edits = _TURN_KINDS[kind], _TURN_EDITS[kind][source, target]
        if row["position"] == row["n_turns"] - 1:
            edits += _CLOSING_EDITS[target]
        row.update(fault=fault, edits=edits, cost=_edit_cost(edits, fault))
        yield row | {
            "repaired": list(_apply_edits(row["role"], row["text"], edits, source))
        }


def _apply_edits(
    role: str, text: str, edits: str, state: int
) -> Iterator[tuple[str, str]]:
    """Apply a row's edits starting from ``state`` and yield the resulting (role, text) turns."""
    for edit in edits.replace("D", ""):
        expected_role = "assistant" if state == _AFTER_USER else "user"
        yield role if edit == "K" else expected_role, "" if edit == "I" else text
        state = (
            _AFTER_SYSTEM
            if edit == "K" and _role_initial(role) == "s"
            else _next_state(state)
        )


def get_repaired_turns(plan: DataFrame) -> DataFrame:
    """Return the repaired turns as ``conv_id``, zero-based ``turn``, ``role`` and ``text``."""
    turns = plan.select("conv_id", "position", posexplode("repaired")).select(
        "conv_id", struct("position", "pos").alias("order"), "col.*"
    )
    numbered = number_turns(materialize(turns), ["order"]).all()
    return numbered.select("conv_id", col("position").alias("turn"), "role", "text")


def build_repair_report(plan: DataFrame) -> DataFrame:
    """Summarize the faults and repairs of each conversation.

    ``gaps`` counts the turn numbers missing between the minimum and maximum (null on 64-bit
    overflow), each fault has a count, and ``illegal`` counts invalid role transitions between
    adjacent turns. ``repaired_sha256`` hashes the repaired turns as ``role:text`` lines.

    Segments of consecutive rows are pre-aggregated within each partition, so only one row per
    segment is shuffled. A conversation's text is shuffled only if it has several segments.
    """
    schema = StructType(
        [plan.schema["conv_id"], *StructType.fromDDL(_PARTIAL_REPORT_SCHEMA)]
    )
    arrow_schema = to_arrow_schema(schema)

    def aggregate_segments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [
                row | {"shift": row["position"] - idx}
                for idx, row in enumerate(batch.to_pylist())
            ]
            segments = groupby(rows, key=itemgetter("conv_id", "shift"))
            reports = [_build_partial_report(list(segment)) for _, segment in segments]
            yield pa.RecordBatch.from_pylist(reports, arrow_schema)

    partial_reports = plan.drop("text").mapInArrow(aggregate_segments, schema)
    window = Window.partitionBy("conv_id").orderBy("position")
    initials = concat_ws("", lag(substring("initials", -1, 1)).over(window), "initials")
    n_valid_transitions = regexp_count("initials", lit("[sa](?=u)|u(?=a)"))
    n_distinct_turns = F.sum("n_numbers") - count_if(
        col("lowest") == col("highest_before")
    )
    turn_range = try_subtract(F.max("highest"), F.min("lowest"))
    return (
        with_running_sha256(partial_reports, "conv_id", "position", "\n")
        .withColumns(
            {"initials": initials, "highest_before": lag("highest").over(window)}
        )
        .groupBy("conv_id")
        .agg(
            when(n_distinct_turns > 0, turn_range - (n_distinct_turns - 1))
            .otherwise(0)
            .alias("gaps"),
            *(F.sum(fault).alias(fault) for fault in FAULTS),
            F.sum(length("initials") - 1 - n_valid_transitions).alias("illegal"),
            F.sum("cost").alias("cost"),
            array_join(_collect_ordered("position", "audit"), "").alias("audit"),
            max_by(coalesce("whole_sha256", "sha256"), "position").alias(
                "repaired_sha256"
            ),
        )
    )


def _build_partial_report(rows: list[dict]) -> dict:
    first_row = rows[0]
    turn_numbers = {row["turn"] for row in rows} - {None}
    lines = ["{role}:{text}".format(**turn) for row in rows for turn in row["repaired"]]
    if len(rows) == first_row["n_turns"]:
        content = {
            "whole_sha256": hashlib.sha256("\n".join(lines).encode()).hexdigest()
        }
    else:
        content = {"piece": "\n".join(lines) if lines else None}
    return content | {
        "conv_id": first_row["conv_id"],
        "position": first_row["position"],
        **{fault: sum(row["fault"] == fault for row in rows) for fault in FAULTS},
        "cost": sum(row["cost"] for row in rows),
        "lowest": min(turn_numbers, default=None),
        "highest": max(turn_numbers, default=None),
        "n_numbers": len(turn_numbers),
        "initials": "".join(_role_initial(row["role"]) for row in rows),
        "audit": "".join(row["edits"] for row in rows),
    }
