"""A persistent view of channel owners that later sessions can query by name."""

from pyspark.sql import DataFrame, SparkSession

from clipyard.plans.routines import FULL_NAME_OF, create_persistent_functions
from clipyard.schema.tables import CHANNELS, USERS
from clipyard.session import run_concurrently
from clipyard.sources.catalog import create_table, create_view, reset_namespace
from clipyard.sources.inserts import insert_into
from clipyard.sources.raw import read_table
from clipyard.sources.runs import resumable
from clipyard.sources.scratch import make_unique_path

OWNER_VIEW = "channel_owners"


def publish_channel_owners(
    users: DataFrame, channels: DataFrame, namespace: str, out_dir: str | None = None
) -> None:
    """Recreate a namespace with both tables, the persistent functions and ``channel_owners``.

    The view is not materialized. It calls ``full_name_of``, which reads the namespace's users
    table, so it reflects later inserts. Each call writes to a new directory, so reruns do not
    duplicate rows.
    """
    spark = users.sparkSession
    base_path = make_unique_path(spark, "owners", parent=out_dir)
    reset_namespace(spark, namespace, f"{base_path}/{namespace}.db")
    tables = {USERS.name: users, CHANNELS.name: channels}
    for name, df in tables.items():
        create_table(spark, f"{namespace}.{name}", df.schema, f"{base_path}/{name}")
    run_concurrently(
        spark, lambda name: insert_into(f"{namespace}.{name}", tables[name]), tables
    )
    create_persistent_functions(spark, namespace)
    view_sql = f"""
        SELECT id AS channel_id, channel_name, {namespace}.{FULL_NAME_OF}(user_id) AS owner_name
        FROM {namespace}.{CHANNELS.name}
    """
    create_view(spark, f"{namespace}.{OWNER_VIEW}", view_sql)


@resumable
def channel_owners(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    namespace: str = "directory",
) -> DataFrame:
    """Publish and return the persistent view of channels and their owners' full names, if known."""
    users = read_table(spark, data_dir, USERS)
    channels = read_table(spark, data_dir, CHANNELS)
    publish_channel_owners(users, channels, namespace, out_dir)
    return spark.table(f"{namespace}.{OWNER_VIEW}")
