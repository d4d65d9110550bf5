import random
from itertools import groupby
from operator import itemgetter

import pytest
from pyspark.sql.functions import desc

from clipyard.operators.numbering import number_groups, number_rows, top_n_per_group
from clipyard.session import temporary_settings
from tests.support import sort_rows, collect_sorted

_RNG = random.Random(5)
ROWS = [
    (_RNG.choice((0, 0, 1, 2, 3, None)), n)
    for n in _RNG.sample(range(-500, 9000), 4000)
]
EXPECTED_POSITIONS = [
    (*row, position)
    for _, group in groupby(reversed(sort_rows(ROWS)), itemgetter(0))
    for position, row in enumerate(group, start=1)
]


@pytest.fixture
def rows(spark, frame):
    """Yield ROWS as a DataFrame, with AQE coalescing disabled to keep multiple partitions."""
    with temporary_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield frame("key int, n int", *ROWS)


def test_row_numbers_are_consecutive_across_partitions(rows):
    numbered_df = number_rows(rows, ["key", "n"], start=2**40)
    assert len(numbered_df.inputFiles()) > 1
    assert collect_sorted(numbered_df) == [
        (*row, n) for n, row in enumerate(sort_rows(ROWS), start=2**40)
    ]


def test_number_rows_handles_empty_input(rows):
    assert collect_sorted(number_rows(rows.limit(0), ["n"])) == []


@pytest.mark.parametrize("hot", [[], [0], [0, 3, 99]])
def test_group_positions_are_independent_of_hot_keys(rows, hot):
    assert collect_sorted(number_groups(rows, "key", [desc("n")], hot)) == sort_rows(
        EXPECTED_POSITIONS
    )


@pytest.mark.parametrize("limit", [3, 1100])
def test_top_n_per_group_below_and_above_limit_pushdown_threshold(rows, limit):
    expected = [
        row for row in EXPECTED_POSITIONS if row[0] is not None and row[2] <= limit
    ]
    assert collect_sorted(
        top_n_per_group(rows, "key", [desc("n")], limit)
    ) == sort_rows(expected)


def test_small_limit_is_applied_before_shuffle(rows):
    plan = (
        top_n_per_group(rows, "key", ["n"], 3)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert plan.index("Exchange") < plan.index("3, Partial")
