"""Viewer segmentation based on the categories of liked videos."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_list,
    explode,
    from_json,
    lit,
    sort_array,
    struct,
    to_json,
    transform,
)
from pyspark.sql.types import StructType

from clipyard.operators.numbering import number_rows
from clipyard.operators.skew import splittable_join
from clipyard.plans.relations import first_calls, is_like
from clipyard.schema.tables import CATEGORIES, LIKE_CALLS, VIDEOS
from clipyard.sources.raw import read_table
from clipyard.sources.scratch import materialize_with_metrics


def _sparse_vector(size: int, indices: Column, values: Column) -> Column:
    """Build an MLlib sparse vector column, using a JSON round trip to avoid a Python UDF."""
    fields = {"type": lit(0), "size": lit(size), "indices": indices, "values": values}
    vector = struct(*(value.alias(name) for name, value in fields.items())).alias(
        "vector"
    )
    return from_json(
        to_json(struct(vector)), StructType().add("vector", VectorUDT())
    ).vector


def build_preference_vectors(
    likes: DataFrame, videos: DataFrame, categories: DataFrame
) -> DataFrame:
    """Return ``user_id``, ``n_points`` and ``taste``, the fraction of points in each category.

    A like adds one point to each of its video's categories found in ``categories``. ``taste`` is a
    sparse vector with one dimension per category, with no limit on the number of categories.
    """
    category_indices = number_rows(
        categories.selectExpr("id AS category_id"), ["category_id"], "axis", start=0
    )
    video_categories = videos.select("id", array_distinct("category_ids")).toDF(
        "video_id", "ids"
    )
    category_likes = splittable_join(likes, video_categories, "video_id").select(
        "user_id", explode("ids").alias("category_id")
    )
    proportions = transform("by_axis.count", lambda count: count / col("n_points"))
    preference_vector = _sparse_vector(
        categories.count(), col("by_axis.axis"), proportions
    )
    return (
        splittable_join(
            category_likes.groupBy("user_id", "category_id").count(),
            category_indices,
            "category_id",
        )
        .groupBy("user_id")
        .agg(
            F.sum("count").alias("n_points"),
            sort_array(collect_list(struct("axis", "count"))).alias("by_axis"),
        )
        .select("user_id", "n_points", preference_vector.alias("taste"))
    )


def viewer_segments(
    spark: SparkSession, data_dir: str, segments: int = 10, seed: int = 1
) -> DataFrame:
    """Cluster users with likes by category preference using k-means; segment ids start at 0."""
    calls, videos, categories = (
        read_table(spark, data_dir, table) for table in (LIKE_CALLS, VIDEOS, CATEGORIES)
    )
    likes = first_calls(calls).filter(is_like())
    viewers, metrics = materialize_with_metrics(
        build_preference_vectors(likes, videos, categories), users=F.count("*")
    )
    if metrics["users"] == 0:
        return viewers.select("user_id", "n_points", lit(0).alias("segment"))
    vectors = viewers.withColumnRenamed("taste", "features")
    # The block solver fails when there are fewer distinct vectors than segments.
    k_means = KMeans(
        k=segments, seed=seed, tol=0.01, solver="row", predictionCol="segment"
    )
    model = k_means.fit(vectors)
    return model.transform(vectors).select("user_id", "n_points", "segment")
