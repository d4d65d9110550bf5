"""Product listings by category, and category deletes and id updates with RESTRICT semantics."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    expr,
    isnull,
    least,
    lit,
    when,
)

from clipyard.operators.cascades import (
    RestrictResult,
    remap_ids,
    restrict_delete,
    restrict_rekey,
)
from clipyard.operators.changes import count_children
from clipyard.operators.lookups import count_by_key, flag_matched, filter_matched
from clipyard.operators.numbering import number_rows
from clipyard.operators.skew import splittable_join
from clipyard.schema.tables import CATEGORIES, CATEGORY_ID_CHANGES, PRODUCTS
from clipyard.sources.catalog import create_session_view
from clipyard.sources.raw import read_table
from clipyard.sources.runs import resumable
from clipyard.sources.scratch import materialize
from clipyard.sources.store import TableStore

# Table of the products that blocked the most recent category change.
BLOCKING_PRODUCTS = "blocking_products"


def products_with_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create and return a session view of each product's name, price and category name."""
    categories = read_table(spark, data_dir, CATEGORIES).select(
        col("id").alias("category_id"), "category_name"
    )
    joined = splittable_join(
        read_table(spark, data_dir, PRODUCTS), categories, "category_id"
    ).select("seq", col("name").alias("product_name"), "price", "category_name")
    return create_session_view("products_with_category", joined)


def products_in_listed_order(
    spark: SparkSession, data_dir: str, category_ids: Sequence[int] = (5, 1, 2)
) -> DataFrame:
    """Number the products in ``category_ids``, ordered by position in that list, then ``seq``."""
    products = (
        read_table(spark, data_dir, PRODUCTS)
        .filter(col("category_id").isin(list(category_ids)))
        .select("seq", "category_id", "name")
    )
    category_position = array_position(lit(list(category_ids)), col("category_id"))
    return number_rows(products, [category_position, "seq"])


def _save_restrict_result(
    store: TableStore, step_name: str, result: RestrictResult
) -> None:
    store.save(
        step_name, {CATEGORIES.name: result.parents, BLOCKING_PRODUCTS: result.blockers}
    )


def delete_categories(
    store: TableStore, step_name: str, condition: Column, products: DataFrame
) -> None:
    """Delete the matching stored categories, or none of them if a product references any."""
    categories = store.read(CATEGORIES.name)
    _save_restrict_result(
        store,
        step_name,
        restrict_delete(categories, condition, products, "category_id"),
    )


def rekey_categories(
    store: TableStore, step_name: str, key_map: DataFrame, products: DataFrame
) -> None:
    """Remap the stored category ids in ``key_map``, or none of them if a product references any."""
    categories = store.read(CATEGORIES.name)
    _save_restrict_result(
        store, step_name, restrict_rekey(categories, key_map, products, "category_id")
    )


@resumable
def categories_restrict_delete(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Atomically purge the soft-deleted categories and report what blocks the delete.

    Returns one row per targeted category, with its product count and whether it was deleted.
    """
    categories = read_table(spark, data_dir, CATEGORIES)
    products = read_table(spark, data_dir, PRODUCTS)
    store = TableStore(spark, out_dir)
    store.save("open-categories", {CATEGORIES.name: categories})
    delete_categories(store, "purge-categories", col("is_deleted"), products)

    targets = categories.filter("is_deleted").select("id")
    counts = count_children(
        targets, store.read(BLOCKING_PRODUCTS), "category_id", "n_products"
    )
    return flag_matched(counts, "id", store.read(CATEGORIES.name), "kept").select(
        "id",
        "n_products",
        (col("n_products") > 0).alias("blocked"),
        (~col("kept")).alias("deleted"),
    )


def validate_id_changes(
    changes: DataFrame, categories: DataFrame, products: DataFrame
) -> DataFrame:
    """Add ``n_products`` and ``outcome`` to each id change. Outcomes, in order of precedence:

    - ``skipped``: the old id is null, unknown or equal to the new one;
    - ``not_null``: the new id is null;
    - ``conflict``: the new id is in use, or an earlier change has the same old or new id;
    - ``blocked``: a product references the category;
    - ``rolled_back``: another change in the same statement failed;
    - ``changed``.
    """
    product_counts = count_by_key(
        products.selectExpr("category_id AS old_id"), "old_id", "n_products"
    )
    validated = splittable_join(changes, product_counts, "old_id", "left").fillna(
        0, ["n_products"]
    )
    validated = flag_matched(validated, "new_id", categories, "taken")
    validated = flag_matched(validated, "old_id", categories, "known")
    validated = materialize(
        validated.withColumn("skipped", expr("NOT known OR old_id <=> new_id"))
    )
    candidates = validated.filter(~col("skipped"))
    for column in ("old_id", "new_id"):
        min_seqs = candidates.groupBy(column).agg(
            F.min("seq").alias(f"first_with_{column}")
        )
        validated = splittable_join(validated, min_seqs, column, "left")
    is_duplicate = col("seq") > least("first_with_old_id", "first_with_new_id")
    row_outcome = (
        when(col("skipped"), "skipped")
        .when(isnull("new_id"), "not_null")
        .when(col("taken") | is_duplicate, "conflict")
        .when(col("n_products") > 0, "blocked")
    )
    validated = validated.withColumn("outcome", row_outcome)
    failed_statements = (
        validated.filter("outcome <> 'skipped'").select("statement_id").distinct()
    )
    failed_statements = failed_statements.withColumn("fate", lit("rolled_back"))
    outcome = coalesce("outcome", "fate", lit("changed"))
    return splittable_join(validated, failed_statements, "statement_id", "left").select(
        *changes.columns, "n_products", outcome.alias("outcome")
    )


@resumable
def categories_restrict_rekey(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Apply each requested key map atomically, provided no product references its categories.

    Writes the categories, the validated changes and ``blocking_products`` in one step. Returns each
    change with its outcome and ``id_after``, the category's id in the output table.
    """
    changes, categories, products = (
        read_table(spark, data_dir, table)
        for table in (CATEGORY_ID_CHANGES, CATEGORIES, PRODUCTS)
    )
    is_changed = col("outcome") == "changed"
    store = TableStore(spark, out_dir)
    if not store.has_run("rekey-categories"):
        with store.step("rekey-categories") as step:
            validated = validate_id_changes(changes, categories, products)
            validated = step.replace(CATEGORY_ID_CHANGES.name, validated)
            blocked_ids = validated.filter("outcome = 'blocked'").selectExpr(
                "old_id AS id"
            )
            step.replace(
                BLOCKING_PRODUCTS, filter_matched(products, "category_id", blocked_ids)
            )
            step.replace(
                CATEGORIES.name,
                remap_ids(categories, "id", validated.filter(is_changed)),
            )

    validated = store.read(CATEGORY_ID_CHANGES.name)
    id_map = categories.selectExpr("id AS old_id", "id AS id_after")
    id_map = remap_ids(id_map, "id_after", validated.filter(is_changed))
    stored_id_map = filter_matched(id_map, "id_after", store.read(CATEGORIES.name))
    return splittable_join(validated, stored_id_map, "old_id", "left")
