"""Session setup for ad hoc SQL queries."""

from pyspark.sql import SparkSession

from clipyard.plans.routines import register_full_name, register_greeting
from clipyard.schema.tables import USERS
from clipyard.sources.raw import read_table, list_raw_tables


def prepare_sql(spark: SparkSession, data_dir: str) -> None:
    """Register a temp view per raw table, plus the ``greeting`` and ``full_name_of`` functions."""
    register_greeting(spark)
    for table in list_raw_tables(spark, data_dir):
        df = read_table(spark, data_dir, table)
        df.createOrReplaceTempView(table.name)
        if table == USERS:
            register_full_name(df)
