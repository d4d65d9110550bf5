"""The two user profile views.

They are defined as SQL strings, so the same definition works as a session view over raw tables and
as a persistent view over loaded tables.
"""

from pyspark.sql import DataFrame, SparkSession

from clipyard.plans.routines import FULL_NAME_SQL
from clipyard.schema.tables import USER_DATA, USERS
from clipyard.sources.catalog import create_session_view, create_view
from clipyard.sources.raw import read_table

_PROFILE_VIEW_SQL = f"""
    SELECT p.user_id, {FULL_NAME_SQL} AS fullname, u.email,
           p.gender, p.birthday, p.country, p.hometown, p.bio, u.is_deleted
    FROM {{user_data}} p JOIN {{users}} u ON u.id = p.user_id
"""
_GENDER_VIEW_SQL = "SELECT gender, count(*) AS total FROM {user_data} GROUP BY gender"


def full_user_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create and return a session view of users with a profile: full name, email and details."""
    profiles = spark.sql(
        _PROFILE_VIEW_SQL,
        users=read_table(spark, data_dir, USERS),
        user_data=read_table(spark, data_dir, USER_DATA),
    )
    return create_session_view("full_user_info", profiles)


def gender_aggregate_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create and return a session view of profile counts per raw gender value, including null."""
    totals = spark.sql(
        _GENDER_VIEW_SQL, user_data=read_table(spark, data_dir, USER_DATA)
    )
    return create_session_view("gender_aggregate_info", totals)


def publish_profile_views(spark: SparkSession, namespace: str) -> None:
    """Create both views in a namespace that contains the ``users`` and ``user_data`` tables."""
    tables = {table.name: f"{namespace}.{table.name}" for table in (USERS, USER_DATA)}
    create_view(
        spark, f"{namespace}.full_user_info", _PROFILE_VIEW_SQL.format(**tables)
    )
    create_view(
        spark, f"{namespace}.gender_aggregate_info", _GENDER_VIEW_SQL.format(**tables)
    )
