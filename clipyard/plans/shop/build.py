"""End-to-end pipeline that loads, audits and publishes the shop tables."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from clipyard.clock import SNAPSHOT_TIME, moment
from clipyard.errors import SQLSTATE_INVALID_CAST
from clipyard.functions.numbers import parse_integer
from clipyard.operators import rules
from clipyard.operators.changes import assign_ids
from clipyard.operators.columns import convert_column, fails_to_convert
from clipyard.operators.lookups import attach_counts, count_tables_by_key
from clipyard.operators.sets import union_all
from clipyard.plans.shop.audit import AUDIT_LOG, LOG_PARTITIONING
from clipyard.plans.shop.inserts import name_or_description_rule
from clipyard.plans.shop.orders import validate_orders
from clipyard.schema.tables import CATEGORIES, CUSTOMERS, ORDERS, PRODUCTS
from clipyard.session import run_actions_concurrently
from clipyard.sources.catalog import create_view, publish_tables
from clipyard.sources.raw import read_tables
from clipyard.sources.runs import resumable
from clipyard.sources.scratch import materialized_for
from clipyard.sources.store import Step, TableStore, quarantine_table_name

BUYERS = "buyers"
BUYERS_WITH_ORDERS = "buyers_with_orders"
PRODUCT_VIEW = "products_with_category"

# Maps each audited table to its name column.
_NAME_COLUMNS = {
    BUYERS: "name",
    CATEGORIES.name: "category_name",
    PRODUCTS.name: "name",
}


def validate_products(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Validate text fields, category and price. For duplicate ids, accept the first valid row."""
    validated = rules.reject_where(
        products, name_or_description_rule(), rules.not_null(*PRODUCTS.required_columns)
    )
    validated = rules.reject_unknown_references(validated, "category_id", categories)
    price_rule = rules.Rule(
        SQLSTATE_INVALID_CAST, "bad_price", fails_to_convert("price", parse_integer)
    )
    validated = rules.reject_where(validated, price_rule)
    key = [col("id")]
    return rules.reject_duplicates(
        validated, key, ["seq"], contested=rules.find_duplicate_keys(products, key)
    )


def _insert_products(step: Step, products: DataFrame) -> None:
    validated = validate_products(products, step.read(CATEGORIES.name))
    with materialized_for(step.spark, validated) as validated:
        accepted = validated.filter(rules.is_valid()).select(PRODUCTS.columns)
        converted = convert_column(accepted, "price", parse_integer)
        run_actions_concurrently(
            step.spark,
            lambda: step.append(PRODUCTS.name, assign_ids(converted, ["seq"])),
            lambda: step.append(
                quarantine_table_name(PRODUCTS.name),
                validated.filter(~rules.is_valid()),
            ),
        )


def _load_tables(step: Step, data_dir: str, as_of: datetime) -> None:
    """Load the four tables and the audit log in one step, so rows and entries commit atomically."""
    raw = read_tables(step.spark, data_dir, [CUSTOMERS, CATEGORIES, ORDERS, PRODUCTS])
    buyers, _ = run_actions_concurrently(
        step.spark,
        lambda: step.append(
            BUYERS, raw[CUSTOMERS].selectExpr("c_custkey AS id", "c_name AS name")
        ),
        lambda: step.append(CATEGORIES.name, raw[CATEGORIES]),
    )
    run_actions_concurrently(
        step.spark,
        lambda: rules.validate_and_append(
            step, ORDERS.name, validate_orders(raw[ORDERS], buyers)
        ),
        lambda: _insert_products(step, raw[PRODUCTS]),
    )
    entries = union_all(
        step.read(table)
        .select(moment(as_of), lit(table), "id", name_column)
        .toDF("added_at", "tablename", "row_id", "name_field")
        for table, name_column in _NAME_COLUMNS.items()
    )
    step.append_by_day(AUDIT_LOG, entries, LOG_PARTITIONING)


def _publish_catalog(store: TableStore, namespace: str) -> None:
    publish_tables(
        store, namespace, [*_NAME_COLUMNS, ORDERS.name, AUDIT_LOG, BUYERS_WITH_ORDERS]
    )
    view_sql = f"""
        SELECT product.id, product.name, product.price, category.category_name
        FROM {namespace}.{PRODUCTS.name} AS product
        JOIN {namespace}.{CATEGORIES.name} AS category ON category.id = product.category_id
    """
    create_view(store.spark, f"{namespace}.{PRODUCT_VIEW}", view_sql)


def _summarize_tables(store: TableStore, namespace: str) -> DataFrame:
    """Return each stored buyer, category and product with its child row and log entry counts."""
    products = store.read(PRODUCTS.name)
    audit_log = store.read(AUDIT_LOG)

    def summarize(table: str, df: DataFrame, foreign_keys: DataFrame) -> DataFrame:
        entries = audit_log.filter(col("tablename") == table).selectExpr("row_id AS id")
        counts = count_tables_by_key(
            "id", n_dependents=foreign_keys.toDF("id"), n_logged=entries
        )
        return attach_counts(df, "id", counts).withColumn("table_name", lit(table))

    categories = store.read(CATEGORIES.name).selectExpr("id", "category_name AS name")
    product_view = store.spark.table(f"{namespace}.{PRODUCT_VIEW}")
    summaries = [
        summarize(
            BUYERS, store.read(BUYERS), store.read(ORDERS.name).select("o_custkey")
        ),
        summarize(CATEGORIES.name, categories, products.select("category_id")),
        summarize(PRODUCTS.name, product_view, products.select("id").limit(0)),
    ]
    return union_all(summaries, fill_missing=True).select(
        "table_name", "id", "name", "price", "category_name", "n_dependents", "n_logged"
    )


@resumable
def shop_build(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: datetime = SNAPSHOT_TIME,
    namespace: str = "online_shop",
) -> DataFrame:
    """Load and audit the shop tables, find the buyers with orders and publish to the catalog.

    Rejected orders and products are quarantined with the rule they violated. Returns every loaded
    buyer, category and product with its counts of dependent orders or products and of log entries.
    """
    store = TableStore(spark, out_dir)
    if not store.has_run("load"):
        with store.step("load") as step:
            _load_tables(step, data_dir, as_of)
    buyer_ids = store.read(ORDERS.name).selectExpr("o_custkey AS id").distinct()
    store.save(
        "report", {BUYERS_WITH_ORDERS: store.read(BUYERS).join(buyer_ids, "id", "semi")}
    )
    _publish_catalog(store, namespace)
    return _summarize_tables(store, namespace)
