"""Append-only audit log of inserts into users, categories and products, partitioned by date."""

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, lit

from clipyard.clock import SNAPSHOT_TIME, moment
from clipyard.operators import rules
from clipyard.operators.changes import assign_ids
from clipyard.operators.numbering import number_rows
from clipyard.operators.sets import union_all
from clipyard.schema.spec import Table
from clipyard.schema.tables import CATEGORIES, PRODUCTS, USERS
from clipyard.session import run_actions_concurrently
from clipyard.sources.catalog import publish_tables
from clipyard.sources.days import DatePartitionSpec
from clipyard.sources.raw import read_tables
from clipyard.sources.runs import resumable
from clipyard.sources.scratch import materialize
from clipyard.sources.store import Step, TableStore, quarantine_table_name

AUDIT_LOG = "audit_log"
AUDIT_REPORT = "audit_report"

LOG_PARTITIONING = DatePartitionSpec("added_at", "added_date")

_LOG_COLUMNS = ("id", "added_at", "tablename", "row_id", "name_field")

# Maps each audited table to its name column. Tables are logged in this order.
NAME_COLUMNS = {USERS: "username", CATEGORIES: "category_name", PRODUCTS: "name"}


def build_log_entries(
    table: Table, df: DataFrame, id_column: str, added_at: Column
) -> DataFrame:
    """Build one log entry per inserted row. Supports streaming DataFrames."""
    return df.select(
        lit(table.name).alias("tablename"),
        col(id_column).alias("row_id"),
        col(NAME_COLUMNS[table]).alias("name_field"),
        added_at.alias("added_at"),
    )


def build_ingest_log_entries(table: Table, df: DataFrame, as_of: datetime) -> DataFrame:
    """Build one log entry per raw row, using its event time or ``as_of`` if that is null.

    Product entries reference ``seq``, as the id may not be assigned yet. Supports streaming input.
    """
    time_column = "received_at" if table == PRODUCTS else "created_at"
    return build_log_entries(
        table, df, table.row_id, coalesce(time_column, moment(as_of))
    )


def _insert_shop_rows(
    step: Step, categories: DataFrame, products: DataFrame
) -> dict[Table, DataFrame]:
    """Insert all categories, then the products with a known category and an unused or null id."""
    inserted = {CATEGORIES: step.append(CATEGORIES.name, categories)}
    existing = step.read(PRODUCTS.name) if PRODUCTS.name in step else None
    validated = rules.reject_where(products, rules.not_null(*PRODUCTS.required_columns))
    validated = rules.reject_unknown_references(
        validated, "category_id", step.read(CATEGORIES.name)
    )
    if existing is not None:
        validated = rules.reject_existing_rows(validated, ["id"], existing)
    validated = materialize(rules.reject_duplicates(validated, [col("id")], ["seq"]))
    accepted = validated.filter(rules.is_valid()).select(PRODUCTS.columns)
    inserted[PRODUCTS], _ = run_actions_concurrently(
        step.spark,
        lambda: step.append(PRODUCTS.name, assign_ids(accepted, ["seq"], existing)),
        lambda: step.append(
            quarantine_table_name(PRODUCTS.name), validated.filter(~rules.is_valid())
        ),
    )
    return inserted


def insert_and_log(
    store: TableStore,
    step_name: str,
    batches: Mapping[Table, DataFrame],
    as_of: datetime,
) -> None:
    """Insert a batch into each audited table and log the inserted rows in a single step.

    Users and categories are not validated. Log ids continue from the last entry, ordered by table
    and then by the id of the inserted row.
    """
    if store.has_run(step_name):
        return
    n_logged = store.read(AUDIT_LOG).count() if AUDIT_LOG in store else 0
    with store.step(step_name) as step:
        users, inserted = run_actions_concurrently(
            store.spark,
            lambda: step.append(USERS.name, batches[USERS]),
            lambda: _insert_shop_rows(step, batches[CATEGORIES], batches[PRODUCTS]),
        )
        inserted[USERS] = users
        entries = union_all(
            build_log_entries(table, inserted[table], "id", moment(as_of)).withColumn(
                "turn", lit(index)
            )
            for index, table in enumerate(NAME_COLUMNS)
        )
        numbered = number_rows(entries, ["turn", "row_id"], "id", start=n_logged + 1)
        step.append_by_day(AUDIT_LOG, numbered.select(*_LOG_COLUMNS), LOG_PARTITIONING)


@resumable
def insert_audit_log(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: datetime = SNAPSHOT_TIME,
) -> DataFrame:
    """Insert users, categories and products, and return the audit log of the inserted rows.

    Products with an unknown category or a duplicate id are quarantined and not logged.
    """
    store = TableStore(spark, out_dir)
    insert_and_log(
        store, "insert-and-log", read_tables(spark, data_dir, NAME_COLUMNS), as_of
    )
    return store.read(AUDIT_LOG)


def _count_entries_per_day(audit_log: DataFrame) -> DataFrame:
    return audit_log.groupBy("tablename", LOG_PARTITIONING.name).agg(
        count("*").alias("n_entries"), count("name_field").alias("n_named")
    )


@resumable
def audit_log_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: datetime = SNAPSHOT_TIME,
    cut_offs: Sequence[datetime] = (datetime(2019, 9, 1), datetime(2019, 9, 16, 12)),
    namespace: str = "audit",
) -> DataFrame:
    """Log all raw rows in time-based batches, counting entries per table and day after each batch.

    The log is published as ``<namespace>.audit_log``, and earlier batches are never rewritten.
    Filtering on ``added_date`` prunes partitions.
    """
    raw_tables = read_tables(spark, data_dir, NAME_COLUMNS)
    entries = union_all(
        build_ingest_log_entries(table, df, as_of) for table, df in raw_tables.items()
    )
    cutoff_flags = (
        (col("added_at") >= moment(cutoff)).cast("int") for cutoff in cut_offs
    )
    entry_batch_id = sum(cutoff_flags, lit(1))
    store = TableStore(spark, out_dir)
    for batch_id in range(1, len(cut_offs) + 2):
        if not store.has_run(f"log-{batch_id}"):
            with store.step(f"log-{batch_id}") as step:
                batch = LOG_PARTITIONING.cluster(
                    entries.filter(entry_batch_id == batch_id)
                )
                step.append_by_day(AUDIT_LOG, batch, LOG_PARTITIONING)
        publish_tables(store, namespace, [AUDIT_LOG])
        if not store.has_run(f"report-{batch_id}"):
            counts = _count_entries_per_day(spark.table(f"{namespace}.{AUDIT_LOG}"))
            with store.step(f"report-{batch_id}") as step:
                step.append(
                    AUDIT_REPORT, counts.select(lit(batch_id).alias("after_batch"), "*")
                )
    return store.read(AUDIT_REPORT)
