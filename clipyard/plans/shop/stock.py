"""Stock level reports. Rows are not deduplicated by product id."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, log

from clipyard.functions.numbers import exact_mean, product_from_logs, signed_product
from clipyard.operators.numbering import number_rows
from clipyard.schema.tables import PRODUCTS
from clipyard.sources.raw import read_table


def stock_zero_last(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number products by ascending stock, with nulls first and zero stock last."""
    stock = read_table(spark, data_dir, PRODUCTS).select("seq", "stock_value")
    return number_rows(stock, [col("stock_value") == 0, "stock_value", "seq"])


def stock_above_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the products whose stock is above the mean of the whole table."""
    products = read_table(spark, data_dir, PRODUCTS)
    mean_stock = products.agg(exact_mean(col("stock_value"))).scalar()
    return products.filter(col("stock_value") > mean_stock).select(
        "seq", "name", "stock_value", mean_stock.alias("mean_stock")
    )


def stock_log_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Multiply all positive factors by summing their logarithms; a null factor counts as 1.

    ``log_sum`` remains valid even when ``product`` overflows a double and becomes null.
    """
    factor = coalesce("value_for_multiplication", lit(1))
    return (
        read_table(spark, data_dir, PRODUCTS)
        .filter(factor > 0)
        .agg(count("*").alias("n_factors"), F.sum(log(factor)).alias("log_sum"))
        .withColumn("product", product_from_logs(col("log_sum")))
    )


def stock_true_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Multiply the factors of each insert statement, including zero and negative values."""
    factor = col("value_for_multiplication")
    return (
        read_table(spark, data_dir, PRODUCTS)
        .groupBy("statement_id")
        .agg(count(factor).alias("n_factors"), signed_product(factor).alias("product"))
    )
