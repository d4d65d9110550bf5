"""Product inserts: validation, atomic statements and id generation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull, lit, min_by, when

from clipyard.errors import SQLSTATE_TRANSACTION_ROLLBACK
from clipyard.operators import rules
from clipyard.operators.changes import assign_ids
from clipyard.operators.rules import Rule
from clipyard.operators.skew import splittable_join
from clipyard.schema.tables import CATEGORIES, PRODUCTS
from clipyard.sources.raw import read_table
from clipyard.sources.runs import resumable
from clipyard.sources.store import TableStore


def name_or_description_rule() -> Rule:
    """Return a rule that rejects products whose name and description are both null."""
    return rules.not_all_null(
        ["name", "description"], "Both name and desc can't be null"
    )


@resumable
def products_validated_insert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, strict: bool = False
) -> DataFrame:
    """Insert products, quarantining each row that has neither a name nor a description.

    With ``strict``, an invalid row raises ``ConstraintError`` before anything is written.
    """
    store = TableStore(spark, out_dir)
    if not store.has_run("insert-products"):
        validated = rules.reject_where(
            read_table(spark, data_dir, PRODUCTS), name_or_description_rule()
        )
        with store.step("insert-products") as step:
            rules.validate_and_append(
                step, PRODUCTS.name, validated, "fail" if strict else "quarantine"
            )
    return rules.read_with_quarantine(store, PRODUCTS.name).select(
        "seq",
        "name",
        "description",
        rules.is_valid().alias("accepted"),
        *rules.ERROR_COLUMNS
    )


def validate_statements(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Validate products, rejecting an entire statement if any of its rows is invalid.

    Invalid rows keep their own error. The statement's other rows are marked ``rolled_back``.
    """
    validated = rules.reject_where(
        products,
        name_or_description_rule(),
        rules.within_lengths(PRODUCTS.length_limits),
        rules.not_null(*PRODUCTS.required_columns),
    )
    validated = rules.reject_unknown_references(validated, "category_id", categories)
    failed = validated.filter(~rules.is_valid()).select(
        "statement_id", lit(True).alias("_failed")
    )
    flagged = splittable_join(validated, failed.distinct(), "statement_id", "left")
    rollback_rule = Rule(SQLSTATE_TRANSACTION_ROLLBACK, "rolled_back", col("_failed"))
    return rules.reject_where(flagged, rollback_rule).drop("_failed")


@resumable
def products_statement_rollback(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Apply multi-row inserts atomically, quarantining the whole statement if any row is invalid.

    Returns one row per statement with its first invalid row, if any, and that row's error code.
    """
    store = TableStore(spark, out_dir)
    if not store.has_run("insert-statements"):
        products = read_table(spark, data_dir, PRODUCTS)
        validated = validate_statements(
            products, read_table(spark, data_dir, CATEGORIES)
        )
        with store.step("insert-statements") as step:
            rules.validate_and_append(step, PRODUCTS.name, validated)
    invalid_seq = when(col("error_code") != SQLSTATE_TRANSACTION_ROLLBACK, col("seq"))
    return (
        rules.read_with_quarantine(store, PRODUCTS.name)
        .groupBy("statement_id")
        .agg(
            count("*").alias("n_rows"),
            count_if(rules.is_valid()).alias("n_inserted"),
            F.min(invalid_seq).alias("first_bad_seq"),
            min_by("error_code", invalid_seq).alias("error_code"),
        )
    )


def products_assign_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign consecutive ids, in arrival order, to products with a null id."""
    products = read_table(spark, data_dir, PRODUCTS)
    return assign_ids(
        products.select("seq", "id", isnull("id").alias("assigned")), ["seq"]
    )
