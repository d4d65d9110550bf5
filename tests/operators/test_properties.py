"""Property-based tests for operator invariants."""

from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col

from clipyard.operators import rules
from clipyard.operators.cascades import cascade_delete
from clipyard.operators.changes import assign_ids, move_rows
from clipyard.schema.spec import Field, Table
from clipyard.schema.tables import BIGINT
from clipyard.sources.raw import create_local_dataframe
from tests.support import sort_rows, collect_sorted

PEOPLE = Table("people", (Field("id", BIGINT),))
POSTS = Table(
    "posts", (Field("id", BIGINT), Field("person_id", BIGINT, references="people"))
)
VOTES = Table(
    "votes",
    (
        Field("person_id", BIGINT, required=True, references="people"),
        Field("post_id", BIGINT, required=True, references="posts"),
    ),
    primary_key=("person_id", "post_id"),
    row_id=None,
)

ids = st.integers(-1, 7)
references = st.none() | ids
id_sets = st.sets(ids, min_size=3)
posts_by_id = st.dictionaries(ids, references, min_size=4)
vote_rows = st.lists(st.tuples(references, references), min_size=30, max_size=80)


def _make_ids_df(spark, values):
    return create_local_dataframe(spark, zip(values), "id bigint")


@given(id_sets, id_sets)
def test_move_rows_leaves_each_row_in_exactly_one_table(
    spark, source_ids, selected_ids
):
    source_df, target_df = move_rows(
        _make_ids_df(spark, source_ids),
        _make_ids_df(spark, [99]),
        _make_ids_df(spark, selected_ids),
    )
    assert collect_sorted(source_df) == sort_rows(zip(source_ids - selected_ids))
    assert collect_sorted(target_df) == sort_rows(zip(source_ids & selected_ids | {99}))


@given(id_sets, posts_by_id, vote_rows)
def test_enforce_constraints_validates_all_rows_and_accepts_each_valid_key_once(
    spark, people, posts, votes
):
    parents = {
        "people": _make_ids_df(spark, people),
        "posts": _make_ids_df(spark, posts),
    }
    raw_df = create_local_dataframe(spark, votes, VOTES.schema)
    validated_rows = collect_sorted(rules.enforce_constraints(raw_df, VOTES, parents))
    assert [row[:2] for row in validated_rows] == sort_rows(votes)
    valid_keys = {
        (person, post) for person, post in votes if person in people and post in posts
    }
    assert [
        (person, post) for person, post, code, _ in validated_rows if code is None
    ] == sorted(valid_keys)


@given(id_sets, posts_by_id, vote_rows, ids)
def test_cascade_delete_removes_exactly_the_dependent_rows(
    spark, people, posts, votes, cutoff_id
):
    deleted_people = {person for person in people if person <= cutoff_id}
    deleted_posts = {post for post, person in posts.items() if person in deleted_people}
    tables = {
        PEOPLE: _make_ids_df(spark, people),
        POSTS: create_local_dataframe(spark, posts.items(), POSTS.schema),
        VOTES: create_local_dataframe(spark, votes, VOTES.schema),
    }
    remaining = cascade_delete(tables, {PEOPLE: col("id") <= cutoff_id})
    assert collect_sorted(remaining[POSTS], "id") == sort_rows(
        zip(posts.keys() - deleted_posts)
    )
    assert collect_sorted(remaining[VOTES]) == sort_rows(
        vote
        for vote in votes
        if vote[0] not in deleted_people and vote[1] not in deleted_posts
    )


@given(st.lists(references, min_size=10, max_size=40))
def test_assign_ids_generates_consecutive_ids_without_collisions(spark, supplied_ids):
    batch_df = create_local_dataframe(
        spark, enumerate(supplied_ids), "seq int, id bigint"
    )
    new_ids = iter(range(max(value or 0 for value in [0, *supplied_ids]) + 1, 100))
    expected = [next(new_ids) if value is None else value for value in supplied_ids]
    assert collect_sorted(assign_ids(batch_df, ["seq"])) == list(enumerate(expected))
