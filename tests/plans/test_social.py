import pytest

from clipyard.plans import social
from tests.support import make_records, collect_sorted


@pytest.fixture
def data(make_data):
    """User 1 is friends with users 2 and 3. User 4 sends the most messages but has no friends."""
    message_pairs = [(1, 2), (2, 1), (1, 2), (2, 1), (3, 1), (1, 3), *[(4, 1)] * 4]
    return make_data(
        users=make_records(
            "id firstname", (1, "John"), (2, "Jack"), (3, "Ann"), (4, None)
        ),
        friend_requests=make_records(
            "initiator_user_id target_user_id status",
            (1, 2, "approved"),
            (3, 1, "approved"),
            (4, 1, "requested"),
        ),
        messages=make_records(
            "id from_user_id to_user_id",
            *((n, *pair) for n, pair in enumerate(message_pairs))
        ),
    )


def test_top_correspondent_with_and_without_user_filter(spark, data):
    columns = ("user_id", "firstname", "n_messages")
    all_rows = collect_sorted(social.top_correspondent(spark, data), *columns)
    assert all_rows == [(1, "Jack", 2), (2, "John", 2), (3, "John", 1)]
    assert (
        collect_sorted(social.top_correspondent(spark, data, user_id=1), *columns)
        == all_rows[:1]
    )


def test_friend_distance_from_given_user(spark, data):
    distances_df = social.friend_distance(spark, data, user_id=2)
    assert collect_sorted(distances_df) == [(1, 1, 2), (2, 0, None), (3, 2, 1)]


def test_busiest_senders_respects_limit(spark, data):
    ranking_df = social.busiest_senders(spark, data, limit=2)
    assert collect_sorted(ranking_df, "position", "user_id", "n_messages") == [
        (1, 4, 4),
        (2, 1, 3),
    ]
