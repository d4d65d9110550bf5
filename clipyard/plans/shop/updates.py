"""Full-table product updates. Each job writes the entire table as ``products``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from clipyard.functions.numbers import parse_integer
from clipyard.functions.text import is_blank
from clipyard.operators import rules
from clipyard.operators.columns import convert_column, fails_to_convert
from clipyard.plans.shop.inserts import name_or_description_rule
from clipyard.schema.tables import PRODUCTS
from clipyard.sources.raw import read_table
from clipyard.sources.runs import resumable
from clipyard.sources.store import TableStore


@resumable
def products_alter_price(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Convert the ``price`` column from string to integer, preserving its name and position.

    Values are never rounded or truncated. A string that is not a valid 64-bit integer becomes null,
    is saved to ``unparsed_prices`` and is flagged as ``unparsed`` in the result.
    """
    products = read_table(spark, data_dir, PRODUCTS).withColumn(
        "unparsed", fails_to_convert("price", parse_integer)
    )
    converted = convert_column(products, "price", parse_integer)
    TableStore(spark, out_dir).save(
        "alter-price",
        {
            PRODUCTS.name: converted.drop("unparsed"),
            "unparsed_prices": products.filter("unparsed").select("seq", "price"),
        },
    )
    return converted.select("seq", "name", "price", "category_id", "unparsed")


@resumable
def products_guarded_update(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Set blank names and descriptions to null, rejecting updates that would leave both null.

    Rejected rows keep their original values and are recorded in ``refused_updates``. Returns every
    row with its ``outcome``: ``untouched``, ``updated`` or ``refused``.
    """
    name = col("name")
    description = col("description")
    products = read_table(spark, data_dir, PRODUCTS).withColumn(
        "matched", is_blank(name) | is_blank(description)
    )
    updates = {
        "name": when(~is_blank(name), name),
        "description": when(~is_blank(description), description),
    }
    validated = rules.validate_and_update(
        products, col("matched"), updates, name_or_description_rule()
    )
    TableStore(spark, out_dir).save(
        "clear-blanks",
        {
            PRODUCTS.name: validated.select(PRODUCTS.columns),
            "refused_updates": validated.filter(~rules.is_valid()).drop("matched"),
        },
    )
    outcome = when(~col("matched"), "untouched").when(rules.is_valid(), "updated")
    return validated.select(
        "seq", name, description, outcome.otherwise("refused").alias("outcome")
    )
