"""Reports on the friendship graph."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from clipyard.operators.graphs import (
    connected_components,
    shortest_paths,
    triangles_per_edge,
)
from clipyard.operators.lookups import filter_matched
from clipyard.operators.skew import splittable_join
from clipyard.plans.relations import friend_lists, friendships
from clipyard.schema.tables import FRIEND_REQUESTS, USERS
from clipyard.sources.raw import read_table


def _known_user_friendships(users: DataFrame, requests: DataFrame) -> DataFrame:
    return filter_matched(filter_matched(friendships(requests), "a", users), "b", users)


def friend_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each user's friend list from directed friend requests."""
    return friend_lists(read_table(spark, data_dir, FRIEND_REQUESTS))


def mutual_friends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count mutual friends for each friendship, with the lower id as ``user_id``."""
    edges = friendships(read_table(spark, data_dir, FRIEND_REQUESTS))
    return triangles_per_edge(edges).toDF("user_id", "friend_id", "n_mutual")


def friend_circles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group users into circles (connected components), each identified by its lowest user id.

    A user with no friends forms a circle of size 1. Edges to unknown user ids are ignored.
    """
    users = read_table(spark, data_dir, USERS)
    edges = _known_user_friendships(users, read_table(spark, data_dir, FRIEND_REQUESTS))
    members = connected_components(edges).withColumnRenamed("node", "user_id")
    circles = members.groupBy("component").agg(
        F.min("user_id").alias("circle_id"), count("*").alias("circle_size")
    )
    return (
        users.select(col("id").alias("user_id"))
        .join(splittable_join(members, circles, "component"), "user_id", "left")
        .select(
            "user_id",
            coalesce("circle_id", "user_id").alias("circle_id"),
            coalesce("circle_size", lit(1)).alias("circle_size"),
        )
    )


def friend_distance(
    spark: SparkSession, data_dir: str, user_id: int | None = None
) -> DataFrame:
    """Compute the shortest-path distance from a source user to every reachable user.

    The source defaults to the lowest user id. ``via_id`` is the lowest-id friend one hop closer to
    the source; following it reconstructs a shortest path.
    """
    users = read_table(spark, data_dir, USERS)
    edges = _known_user_friendships(users, read_table(spark, data_dir, FRIEND_REQUESTS))
    ids = users.select(col("id").alias("node"))
    start = (
        ids.orderBy("node").limit(1)
        if user_id is None
        else ids.filter(col("node") == user_id)
    )
    return shortest_paths(edges, start).toDF("user_id", "distance", "via_id")
