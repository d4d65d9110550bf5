"""SQL user-defined functions for queries and views: ``greeting`` and ``full_name_of``."""

from pyspark.sql import DataFrame, SparkSession

from clipyard.schema.tables import USERS
from clipyard.sources.catalog import create_function

GREETING = "greeting"
FULL_NAME_OF = "full_name_of"

# (start hour, end hour, greeting) for each part of the day. Both bounds are inclusive.
_GREETINGS = (
    (0, 5, "Доброй ночи"),
    (6, 11, "Доброе утро"),
    (12, 17, "Добрый день"),
    (18, 23, "Добрый вечер"),
)

# Formats a full name from the users columns, e.g. Kel "zeb7" Oth. A null first or last name is
# omitted, and a null username yields null.
FULL_NAME_SQL = """
    CASE WHEN username IS NOT NULL
         THEN concat_ws(' ', firstname, concat('"', username, '"'), lastname) END
"""


def register_greeting(spark: SparkSession, name: str = GREETING) -> None:
    """Register ``greeting(time)``. It takes the time as an argument and never reads the clock."""
    branches = " ".join(
        f"WHEN hour(moment) BETWEEN {start_hour} AND {end_hour} THEN '{greeting}'"
        for start_hour, end_hour, greeting in _GREETINGS
    )
    create_function(
        spark, name, "moment TIMESTAMP_NTZ", "STRING", f"CASE {branches} END"
    )


def _define_full_name(spark: SparkSession, name: str, table: str) -> None:
    """Define a function that looks up a full name by user id in a table or view; null if unknown.

    The aggregate and the null-safe comparison make Spark plan each call as an outer equi-join that
    it can split on a skewed id. A plain lookup would become a nested loop join over all users.
    """
    body = f"(SELECT max({FULL_NAME_SQL}) FROM {table} WHERE id IS NOT NULL AND id <=> wanted_id)"
    create_function(spark, name, "wanted_id BIGINT", "STRING", body)


def register_full_name(users: DataFrame) -> None:
    """Register a session-scoped ``full_name_of(user id)`` function backed by ``users``."""
    view_name = f"{FULL_NAME_OF}_users"
    users.createOrReplaceTempView(view_name)
    _define_full_name(users.sparkSession, FULL_NAME_OF, view_name)


def create_persistent_functions(spark: SparkSession, namespace: str) -> None:
    """Create or replace both functions in a namespace, which must contain a ``users`` table."""
    register_greeting(spark, f"{namespace}.{GREETING}")
    _define_full_name(spark, f"{namespace}.{FULL_NAME_OF}", f"{namespace}.{USERS.name}")
