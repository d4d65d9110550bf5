"""Stateless streaming jobs that audit inserts and validate products."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import when
from pyspark.sql.streaming import StreamingQuery

from clipyard.clock import SNAPSHOT_TIME
from clipyard.operators import rules
from clipyard.operators.sets import union_all
from clipyard.plans.shop.audit import AUDIT_LOG, build_ingest_log_entries
from clipyard.plans.shop.inserts import name_or_description_rule
from clipyard.schema.tables import CATEGORIES, PRODUCTS, TEXT, USERS
from clipyard.streaming.sinks import append_to_files


def start_audit_log(
    users: DataFrame,
    categories: DataFrame,
    products: DataFrame,
    out_dir: str,
    every: str | None = None,
    as_of: datetime = SNAPSHOT_TIME,
) -> StreamingQuery:
    """Log every row from the three streams with its own timestamp, falling back to ``as_of``.

    Products are identified by ``seq`` because they may not have an id yet.
    """
    streams = {USERS: users, CATEGORIES: categories, PRODUCTS: products}
    entries = union_all(
        build_ingest_log_entries(table, df, as_of) for table, df in streams.items()
    )
    return append_to_files(entries, out_dir, AUDIT_LOG, every, partition_by="tablename")


def read_audit_log(spark: SparkSession, out_dir: str) -> DataFrame:
    """Read the audit log entries written so far."""
    schema = (
        "row_id bigint, name_field string, added_at timestamp_ntz, tablename string"
    )
    entries = spark.read.schema(schema).parquet(f"{out_dir}/{AUDIT_LOG}")
    return entries.select("tablename", "row_id", "name_field", "added_at")


def start_product_validation(
    products: DataFrame, categories: DataFrame, out_dir: str, every: str | None = None
) -> StreamingQuery:
    """Route each incoming product to the ``accepted`` or ``rejected`` partition of one table.

    A valid product has a name or a description and references one of the static ``categories``.
    """
    not_null_rule = rules.not_null(*PRODUCTS.required_columns)
    validated = rules.reject_where(products, name_or_description_rule(), not_null_rule)
    routed = rules.reject_unknown_references(
        validated, "category_id", categories
    ).withColumn("outcome", when(rules.is_valid(), "accepted").otherwise("rejected"))
    return append_to_files(
        routed, out_dir, PRODUCTS.name, every, partition_by="outcome"
    )


def read_validated_products(spark: SparkSession, out_dir: str) -> DataFrame:
    """Read the products processed so far, with their ``outcome`` and any rejection reason."""
    schema = PRODUCTS.schema
    for name in (*rules.ERROR_COLUMNS, "outcome"):
        schema = schema.add(name, TEXT)
    return spark.read.schema(schema).parquet(f"{out_dir}/{PRODUCTS.name}")
