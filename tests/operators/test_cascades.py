from graphlib import CycleError

import pytest
from pyspark.sql.functions import col

from clipyard.errors import ConstraintError
from clipyard.operators import cascades
from clipyard.schema.spec import Field, Table, group_by_dependency_level
from clipyard.schema.tables import BIGINT
from tests.support import collect_sorted


def _make_table(name, **parents):
    foreign_keys = (
        Field(column, BIGINT, references=parent) for column, parent in parents.items()
    )
    return Table(name, (Field("id", BIGINT), *foreign_keys))


# Diamond dependency: notes reference people both directly and through posts.
PEOPLE = _make_table("people")
POSTS = _make_table("posts", author="people")
NOTES = _make_table("notes", author="people", post="posts")


@pytest.fixture
def tables(frame):
    return {
        NOTES: frame(
            NOTES.schema, (1, 1, 10), (2, 2, 10), (3, 1, 20), (4, 2, 20), (5, None, 99)
        ),
        POSTS: frame(POSTS.schema, (10, 1), (20, 2), (30, None), (40, 99)),
        PEOPLE: frame(PEOPLE.schema, (1,), (2,), (3,)),
    }


@pytest.fixture
def key_map(frame):
    return lambda *pairs: frame("old_id bigint, new_id bigint", *pairs)


def test_dependency_levels_order_parents_before_children():
    assert group_by_dependency_level([NOTES, PEOPLE, POSTS]) == [
        [PEOPLE],
        [POSTS],
        [NOTES],
    ]
    with pytest.raises(CycleError):
        group_by_dependency_level([_make_table("a", to="b"), _make_table("b", to="a")])


def test_cascade_delete_follows_all_paths_and_keeps_null_and_dangling_foreign_keys(
    tables,
):
    remaining = cascades.cascade_delete(tables, {PEOPLE: col("id") == 1})
    assert collect_sorted(remaining[PEOPLE]) == [(2,), (3,)]
    assert collect_sorted(remaining[POSTS]) == [(20, 2), (30, None), (40, 99)]
    assert collect_sorted(remaining[NOTES]) == [(4, 2, 20), (5, None, 99)]


def test_cascade_delete_does_not_affect_parent_tables(tables):
    remaining = cascades.cascade_delete(tables, {POSTS: col("id") == 20})
    assert remaining[PEOPLE].count() == 3
    assert collect_sorted(remaining[NOTES], "id") == [(1,), (2,), (5,)]


def test_cascade_rekey_swaps_ids(tables, key_map):
    rekeyed = cascades.cascade_rekey(tables, PEOPLE, key_map((1, 2), (2, 1)))
    assert collect_sorted(rekeyed[POSTS]) == [(10, 2), (20, 1), (30, None), (40, 99)]
    assert collect_sorted(rekeyed[NOTES], "id", "author") == [
        (1, 2),
        (2, 1),
        (3, 2),
        (4, 1),
        (5, None),
    ]


def test_cascade_rekey_of_missing_id_leaves_orphans_unchanged(tables, key_map):
    rekeyed = cascades.cascade_rekey(tables, PEOPLE, key_map((99, 1)))
    assert collect_sorted(rekeyed[POSTS]) == collect_sorted(tables[POSTS])


@pytest.mark.parametrize(
    "pairs", [[(1, 2)], [(1, 7), (2, 7)], [(1, 7), (1, 8)], [(1, None)]]
)
def test_cascade_rekey_rejects_primary_key_violations(tables, key_map, pairs):
    with pytest.raises(ConstraintError):
        cascades.cascade_rekey(tables, PEOPLE, key_map(*pairs))


def test_restrict_delete_and_rekey_are_atomic(tables, key_map):
    people, posts = tables[PEOPLE], tables[POSTS]
    for blocked in (
        cascades.restrict_delete(people, col("id") > 1, posts, "author"),
        cascades.restrict_rekey(people, key_map((2, 7), (3, 8)), posts, "author"),
    ):
        assert collect_sorted(blocked.parents) == [(1,), (2,), (3,)]
        assert collect_sorted(blocked.blockers) == [(20, 2)]

    deleted = cascades.restrict_delete(people, col("id") == 3, posts, "author")
    rekeyed = cascades.restrict_rekey(
        people, key_map((1, 1), (3, 8), (99, 5)), posts, "author"
    )
    assert collect_sorted(deleted.parents) == [(1,), (2,)]
    assert collect_sorted(rekeyed.parents) == [(1,), (2,), (8,)]
