"""Schemas and readers for the corpus tables."""

from pyspark.sql import DataFrame, SparkSession

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")

DOCUMENTS = "doc_id bigint, text string, lang string, source string, n_chars bigint"
PAGES = "page_id bigint, url string, html string"
EMBEDDINGS = "vec_id bigint, embedding array<double>"
CONVERSATIONS = "conv_id bigint, turn bigint, role string, text string"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(DOCUMENTS).parquet(f"{data_dir}/documents.parquet")


def read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(PAGES).parquet(f"{data_dir}/pages.parquet")


def read_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the embeddings as doubles, regardless of their stored precision."""
    return spark.read.schema(EMBEDDINGS).parquet(f"{data_dir}/embeddings.parquet")


def read_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(CONVERSATIONS).parquet(f"{data_dir}/conversations.parquet")
