"""Load the video site's raw tables and enforce their constraints."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from clipyard.operators.rules import validate_and_append, enforce_constraints
from clipyard.operators.sets import count_by_table, union_all
from clipyard.operators.violations import find_invalid_values
from clipyard.schema.spec import Table, group_by_dependency_level
from clipyard.schema.tables import (
    CATEGORIES,
    CHANNEL_SUBSCRIPTIONS,
    CHANNELS,
    COMMENT_LIKES,
    LOADED_VIDEOS,
    USER_DATA,
    USERS,
    VIDEO_CATEGORY_LINKS,
    VIDEO_COMMENTS,
)
from clipyard.session import run_concurrently, run_actions_concurrently
from clipyard.sources.catalog import publish_tables
from clipyard.sources.raw import read_table
from clipyard.sources.runs import resumable
from clipyard.sources.store import Step, TableStore, quarantine_table_name

SITE_TABLES = (
    USERS,
    CATEGORIES,
    USER_DATA,
    CHANNELS,
    LOADED_VIDEOS,
    VIDEO_COMMENTS,
    CHANNEL_SUBSCRIPTIONS,
    COMMENT_LIKES,
    VIDEO_CATEGORY_LINKS,
)

# Values that were loaded although they are too long, out of range or malformed JSON.
VALUE_WARNINGS = "value_warnings"


def _load_concurrently(step: Step, data_dir: str, tables: Sequence[Table]) -> None:
    def load_table(table: Table) -> None:
        parents = {parent: step.read(parent) for parent in table.foreign_keys.values()}
        raw_df = read_table(step.spark, data_dir, table)
        validate_and_append(
            step, table.name, enforce_constraints(raw_df, table, parents)
        )

    run_concurrently(step.spark, load_table, tables)


def load_tables(store: TableStore, data_dir: str, tables: Sequence[Table]) -> None:
    """Load raw tables in dependency order, quarantining rejected rows with the rule they violated.

    Foreign keys are checked against the loaded parent tables, so rejections cascade. Each
    dependency level is one step, and reruns skip completed steps.
    """
    for level_tables in group_by_dependency_level(tables):
        step_name = "-".join(["load", *(table.name for table in level_tables)])
        if not store.has_run(step_name):
            with store.step(step_name) as step:
                _load_concurrently(step, data_dir, level_tables)


def _find_value_warnings(store: TableStore) -> DataFrame:
    return union_all(
        find_invalid_values(store.read(table.name), table, check_json=True)
        for table in SITE_TABLES
        if table.length_limits
    )


def _row_counts(store: TableStore, data_dir: str) -> DataFrame:
    return count_by_table(
        (table.name, measure, df)
        for table in SITE_TABLES
        for measure, df in (
            ("n_read", read_table(store.spark, data_dir, table)),
            ("n_loaded", store.read(table.name)),
            ("n_rejected", store.read(quarantine_table_name(table.name))),
        )
    )


@resumable
def video_db_load(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    namespace: str = "video_db",
    collation: str | None = None,
) -> DataFrame:
    """Load the site's nine tables into a fresh namespace, quarantining constraint violations.

    Enforces not-null, uniqueness and foreign key constraints. Values that exceed their limits are
    loaded but reported in ``value_warnings``. Returns read, loaded and rejected counts per table.

    Emails and channel names must be unique case-insensitively, or under ``collation`` if given.
    For example, ``UNICODE_CI_AI`` also makes the comparison accent-insensitive.
    """
    store = TableStore(spark, out_dir)
    load_tables(
        store, data_dir, [table.unique_under(collation) for table in SITE_TABLES]
    )
    *_, counts = run_actions_concurrently(
        spark,
        lambda: store.save(
            "check-values", {VALUE_WARNINGS: _find_value_warnings(store)}
        ),
        lambda: publish_tables(store, namespace, [table.name for table in SITE_TABLES]),
        lambda: _row_counts(store, data_dir),
    )
    return counts
