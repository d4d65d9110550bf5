"""Incremental upserts that maintain one current row per product.

Change detection compares each version with the previous one, which naively needs a product's full
history in one task. Instead, each run of consecutive versions is aggregated into one row holding
its first and last values and its change count. Adjacent runs can be merged, so a long history is
aggregated in parallel, and a stored product is treated as its earliest run.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    isnotnull,
    isnull,
    lag,
    lit,
    max_by,
    min_by,
    spark_partition_id,
    struct,
    when,
)

from clipyard.errors import SQLSTATE_BUSINESS_RULE_VIOLATION
from clipyard.operators import rules
from clipyard.operators.batches import split_by_range
from clipyard.schema.tables import PRODUCTS
from clipyard.session import run_actions_concurrently
from clipyard.sources.raw import read_table
from clipyard.sources.runs import resumable
from clipyard.sources.store import TableStore, quarantine_table_name

CURRENT_PRODUCTS = "current_products"
PRODUCTS_WITHOUT_ID = "products_without_id"
APPLIED_VERSIONS = "applied_versions"
REJECTED_VERSIONS = quarantine_table_name(CURRENT_PRODUCTS)

_VALUE_COLUMNS = ("name", "description", "price", "category_id", "stock_value")


def _merge_runs(runs: DataFrame, within: Sequence[str] = ("id",)) -> DataFrame:
    """Merge the consecutive runs in each group into a single run."""
    previous_values = lag("last_values").over(
        Window.partitionBy(*within).orderBy("last_seq")
    )
    starts_with_change = col("opens_with_change")
    changed_at = coalesce("updated_at", when(starts_with_change, col("created_at")))
    seq_if_changed = when(starts_with_change | (col("n_changes") > 0), col("last_seq"))
    return (
        runs.withColumn(
            "opens_with_change",
            previous_values.isNotNull()
            & ~previous_values.eqNullSafe(col("first_values")),
        )
        .groupBy(*within)
        .agg(
            F.max("last_seq").alias("last_seq"),
            min_by("first_values", "last_seq").alias("first_values"),
            max_by("last_values", "last_seq").alias("last_values"),
            min_by("created_at", "last_seq").alias("created_at"),
            (F.sum("n_changes") + count_if(starts_with_change)).alias("n_changes"),
            max_by(changed_at, seq_if_changed).alias("updated_at"),
        )
    )


def _aggregate_partition_runs(versions: DataFrame) -> DataFrame:
    """Aggregate to one run per product and range partition, spreading hot keys across tasks."""
    single_version_runs = versions.repartitionByRange("id", "seq").select(
        "id",
        spark_partition_id().alias("range"),
        col("seq").alias("last_seq"),
        struct(*_VALUE_COLUMNS).alias("first_values"),
        struct(*_VALUE_COLUMNS).alias("last_values"),
        col("received_at").alias("created_at"),
        lit(0).alias("n_changes"),
        lit(None).cast("timestamp_ntz").alias("updated_at"),
    )
    return _merge_runs(single_version_runs, ["id", "range"]).drop("range")


def _deduplicate(rows: DataFrame) -> DataFrame:
    return rows.distinct()


def _split_new_and_late(
    store: TableStore, batch: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split a batch into rows above the ``seq`` high-water mark and late rows, dropping replays.

    Parquet statistics let the scan skip applied rows below the batch's minimum ``seq``.
    """
    if APPLIED_VERSIONS in store:
        applied = store.read(APPLIED_VERSIONS)
        applied = applied.filter(col("seq") >= batch.agg(F.min("seq")).first()[0])
        if (high_water_mark := applied.agg(F.max("seq")).first()[0]) is not None:
            is_new = col("seq") > high_water_mark
            return batch.filter(is_new), batch.filter(~is_new).join(
                applied, "seq", "anti"
            )
    return batch, batch.limit(0)


def upsert_products(store: TableStore, step_name: str, batch: DataFrame) -> None:
    """Upsert a batch of product versions, writing rows with a null id to a separate table.

    Batches must arrive in ascending ``seq`` ranges. Rows that were already applied are skipped. A
    row that first arrives after a higher ``seq`` is quarantined as ``out_of_order``.
    """
    if store.has_run(step_name):
        return
    new_rows, late_rows = _split_new_and_late(store, batch)
    runs = _aggregate_partition_runs(new_rows.filter(isnotnull("id")))
    rejected = rules.reject_where(
        late_rows,
        rules.Rule(SQLSTATE_BUSINESS_RULE_VIOLATION, "out_of_order", lit(True)),
    )
    with store.step(step_name) as step:
        run_actions_concurrently(
            store.spark,
            lambda: step.merge(CURRENT_PRODUCTS, runs, _merge_runs),
            lambda: step.append(PRODUCTS_WITHOUT_ID, new_rows.filter(isnull("id"))),
            lambda: step.merge(APPLIED_VERSIONS, new_rows.select("seq")),
            lambda: step.merge(REJECTED_VERSIONS, rejected, _deduplicate),
        )


def read_rejected_versions(store: TableStore) -> DataFrame:
    """Return the deduplicated rows that were rejected as out of order."""
    return store.read(REJECTED_VERSIONS, _deduplicate)


def read_current_products(store: TableStore) -> DataFrame:
    """Return each product's latest values, creation time, change count and last update time."""
    return store.read(CURRENT_PRODUCTS, _merge_runs).select(
        "id", "last_values.*", "created_at", "n_changes", "updated_at"
    )


@resumable
def products_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, batches: int = 2
) -> DataFrame:
    """Upsert products by id in arrival order, setting ``updated_at`` only when values change."""
    store = TableStore(spark, out_dir)
    product_batches = split_by_range(
        read_table(spark, data_dir, PRODUCTS), "seq", batches
    )
    for batch_id, batch in enumerate(product_batches, start=1):
        upsert_products(store, f"products-{batch_id}-of-{batches}", batch)
    return read_current_products(store)
