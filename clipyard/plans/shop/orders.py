"""Jobs for buyers and their orders."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from clipyard.clock import moment
from clipyard.errors import SQLSTATE_INTEGRITY_VIOLATION
from clipyard.operators import rules
from clipyard.operators.changes import delete_where
from clipyard.operators.lookups import attach_counts, count_tables_by_key, count_by_key
from clipyard.schema.tables import BIGINT, CUSTOMERS, ORDERS, TIME
from clipyard.sources.catalog import create_table, reset_namespace
from clipyard.sources.raw import read_table, table_path
from clipyard.sources.runs import resumable
from clipyard.sources.scratch import make_unique_path
from clipyard.sources.store import TableStore

REJECTED_DELETES = "refused_deletes"

_ARCHIVED_ORDERS = (
    StructType().add("id", BIGINT).add("user_id", BIGINT).add("created_at", TIME)
)


def _get_buyers_with_order_counts(
    spark: SparkSession, data_dir: str, more_than: int
) -> DataFrame:
    """Return buyers with over ``more_than`` orders, aggregating before the join to avoid skew."""
    orders = read_table(spark, data_dir, ORDERS).select(
        col("o_custkey").alias("c_custkey")
    )
    counts = count_by_key(orders, "c_custkey", "n_orders").filter(
        col("n_orders") > more_than
    )
    customers = read_table(spark, data_dir, CUSTOMERS).select("c_custkey", "c_name")
    return customers.join(counts, "c_custkey")


def users_with_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the customers who have placed at least one order."""
    return _get_buyers_with_order_counts(spark, data_dir, more_than=0).drop("n_orders")


def frequent_buyers(
    spark: SparkSession, data_dir: str, more_than: int = 10
) -> DataFrame:
    """List the customers with more than a given number of orders."""
    return _get_buyers_with_order_counts(spark, data_dir, more_than)


def validate_orders(orders: DataFrame, buyers: DataFrame) -> DataFrame:
    """Reject orders whose buyer id is null (``not_null``) or unmatched (``unknown_buyer``)."""
    orders = orders.withColumnRenamed("o_custkey", "buyer_id")
    validated = rules.reject_where(orders, rules.not_null("buyer_id"))
    validated = rules.reject_unknown_references(validated, "buyer_id", buyers)
    return validated.withColumnRenamed("buyer_id", "o_custkey")


@resumable
def orders_checked_insert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Insert orders, quarantining those with a null or unknown customer key."""
    store = TableStore(spark, out_dir)
    if not store.has_run("insert-orders"):
        buyers = read_table(spark, data_dir, CUSTOMERS).withColumnRenamed(
            "c_custkey", "id"
        )
        validated = validate_orders(read_table(spark, data_dir, ORDERS), buyers)
        with store.step("insert-orders") as step:
            rules.validate_and_append(step, ORDERS.name, validated)
    return rules.read_with_quarantine(store, ORDERS.name).select(
        "o_orderkey", "o_custkey", rules.is_valid().alias("accepted"), "error_message"
    )


@resumable
def buyers_restrict_delete(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    ordered_before: datetime = datetime(2001, 1, 1),
) -> DataFrame:
    """Purge expired orders and then buyers, rejecting the delete for buyers who still have orders.

    Orders with a null date are kept. Writes the remaining orders and buyers and ``refused_deletes``
    in one step. Returns every buyer with purged and remaining order counts and the delete status.
    """
    buyers = read_table(spark, data_dir, CUSTOMERS)
    orders = read_table(spark, data_dir, ORDERS)
    is_expired = col("o_orderdate") < moment(ordered_before)
    buyer_key = "o_custkey AS c_custkey"
    store = TableStore(spark, out_dir)
    if not store.has_run("purge-buyers"):
        with store.step("purge-buyers") as step:
            remaining = step.replace(ORDERS.name, delete_where(orders, is_expired))
            order_counts = count_by_key(
                remaining.selectExpr(buyer_key), "c_custkey", "n_orders"
            )
            blocked = order_counts.join(buyers, "c_custkey", "semi")
            restrict_rule = rules.Rule(
                SQLSTATE_INTEGRITY_VIOLATION, "has_orders", lit(True)
            )
            rejected = step.replace(
                REJECTED_DELETES, rules.reject_where(blocked, restrict_rule)
            )
            step.replace(CUSTOMERS.name, buyers.join(rejected, "c_custkey", "semi"))

    counts = count_tables_by_key(
        "c_custkey",
        n_purged=orders.filter(is_expired).selectExpr(buyer_key),
        n_orders=store.read(ORDERS.name).selectExpr(buyer_key),
        n_stored=store.read(CUSTOMERS.name),
    )
    error_codes = store.read(REJECTED_DELETES).select("c_custkey", "error_code")
    return (
        attach_counts(buyers.select("c_custkey"), "c_custkey", counts)
        .join(error_codes, "c_custkey", "left")
        .selectExpr(
            "c_custkey", "n_purged", "n_orders", "n_stored = 0 AS deleted", "error_code"
        )
    )


def orders_insert_select(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    statuses: Sequence[str] = ("F", "P"),
    source_namespace: str = "shop",
    archive_namespace: str = "shop_archive",
) -> DataFrame:
    """Copy orders to the ``orders`` table of an archive namespace, with one insert per status.

    The source table points at the raw files, which are never modified. Each run recreates the
    archive in a new directory, so reruns do not create duplicates.
    """
    run_dir = make_unique_path(spark, "orders", parent=out_dir)
    source_table = f"{source_namespace}.orders"
    archive_table = f"{archive_namespace}.orders"
    for namespace in (source_namespace, archive_namespace):
        reset_namespace(spark, namespace, f"{run_dir}/{namespace}.db")
    create_table(spark, source_table, ORDERS.schema, table_path(data_dir, ORDERS))
    create_table(spark, archive_table, _ARCHIVED_ORDERS, f"{run_dir}/orders")
    for status in statuses:
        orders = spark.table(source_table).filter(col("o_orderstatus") == status)
        orders.select("o_orderkey", "o_custkey", "o_orderdate").write.insertInto(
            archive_table
        )
    return spark.table(archive_table)
