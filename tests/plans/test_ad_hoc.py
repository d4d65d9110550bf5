"""Compare ad hoc SQL queries on the raw tables with the same queries run in DuckDB."""

import pytest

from clipyard.plans.ad_hoc import prepare_sql
from clipyard.schema.tables import USERS
from tests.support import assert_matches_sql, collect_sorted, write_rows

STATEMENTS = {
    "aliases, comparisons and lists": """
        SELECT u.id AS user_id, coalesce(firstname, 'nobody') AS name FROM users u
        WHERE id >= 2 AND id != 7 AND id NOT IN (5, 1, 2) AND lastname IS NOT NULL
          AND is_deleted = false
    """,
    "correlated count": """
        SELECT c_custkey FROM customer
        WHERE (SELECT count(*) FROM orders WHERE o_custkey = c_custkey) > 0
    """,
    "scalar lookup": """
        SELECT seq, (SELECT category_name FROM categories c WHERE c.id = p.category_id) AS name
        FROM products p
    """,
    "nested membership": """
        SELECT count(*) AS n FROM video_comments WHERE video_id IN (
            SELECT id FROM videos WHERE channel_id IN (SELECT id FROM channels WHERE user_id = 1))
    """,
    "union and scalar filter": """
        SELECT id FROM users WHERE id > (SELECT min(id) FROM users) AND id IN (
            SELECT initiator_user_id FROM friend_requests WHERE target_user_id = 1
            UNION SELECT target_user_id FROM friend_requests WHERE initiator_user_id = 1)
    """,
    "three-way join, grouped": """
        SELECT c.id, count(v.created_at) AS n, max(s.created_at) AS latest
        FROM videos v JOIN channels c ON v.channel_id = c.id
        JOIN channel_subscriptions s ON s.channel_id = c.id
        GROUP BY c.id HAVING count(*) > 20
    """,
    "sort by a condition, limited": """
        SELECT seq FROM products WHERE stock_value >= 0
        ORDER BY stock_value = 0, stock_value, seq LIMIT 30
    """,
}


@pytest.fixture(scope="module")
def session(spark, odd_dir):
    sql_session = spark.newSession()
    prepare_sql(sql_session, odd_dir)
    return sql_session


@pytest.mark.parametrize("name", STATEMENTS)
def test_statement_matches_duckdb(session, odd_dir, name):
    assert_matches_sql(session.sql(STATEMENTS[name]), STATEMENTS[name], odd_dir)


def test_prepare_sql_skips_missing_tables(spark, tmp_path):
    write_rows(tmp_path / "users.parquet", USERS, [{"id": 1, "username": "zeb7"}])
    session = spark.newSession()
    prepare_sql(session, str(tmp_path))
    result_df = session.sql(
        "SELECT full_name_of(1), greeting(TIMESTAMP_NTZ '2019-10-01 12:00:00')"
    )
    assert collect_sorted(result_df) == [('"zeb7"', "Добрый день")]
    assert not session.catalog.tableExists("videos")
