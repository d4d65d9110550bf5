"""User clustering by preference, with a probability distribution over videos for each cluster.

The model is a mixture of multinomials, fitted by expectation-maximization. The E-step and M-step
are each a join and a partial aggregation over the likes, so skew from popular videos or very active
users is spread over many tasks. Matrix factorization would hold all likes of a popular video in one
block, and would need a cross join of users and videos to generate recommendations.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_position,
    count,
    desc,
    expr,
    lit,
    posexplode,
)

from clipyard.operators.lookups import count_by_key
from clipyard.operators.skew import splittable_join
from clipyard.sources.scratch import materialize_with_metrics

# Weight of the global popularity prior, relative to the like count of an average cluster.
_SMOOTHING = 0.5

# Boost to a user's initial log-odds of belonging to a cluster if they liked its seed video.
_SEED_EVIDENCE = 20


class PreferenceClusterModel(NamedTuple):
    """A fitted multinomial mixture model.

    ``members`` holds each ``user_id`` with their most likely ``group`` and its ``confidence``.
    ``chances`` holds each ``group`` and liked ``video_id`` with ``chance``, the probability that a
    like from that cluster is for that video.
    """

    members: DataFrame
    chances: DataFrame


def _array_per_cluster(sql_template: str, n_clusters: int) -> Column:
    """Build an array with one SQL expression per cluster index ``{g}``.

    Unlike a higher-order function with a lambda, the unrolled expression supports codegen.
    """
    return expr(
        f"array({', '.join(sql_template.format(g=g) for g in range(n_clusters))})"
    )


def _compute_membership_weights(
    likes: DataFrame, log_likelihoods: DataFrame, cluster_sizes: list[float]
) -> DataFrame:
    """Compute each user's cluster ``weights`` from the per-video log-likelihoods (E-step)."""
    n_clusters = len(cluster_sizes)
    return (
        splittable_join(likes, log_likelihoods, "video_id")
        .groupBy("user_id")
        .agg(_array_per_cluster("sum(evidence[{g}])", n_clusters).alias("evidence"))
        .withColumn("sizes", lit(cluster_sizes))
        .withColumn(
            "scores",
            _array_per_cluster("evidence[{g}] + log1p(sizes[{g}])", n_clusters),
        )
        .withColumn("best", array_max("scores"))
        .withColumn("odds", _array_per_cluster("exp(scores[{g}] - best)", n_clusters))
        .withColumn(
            "all_odds", expr(" + ".join(f"odds[{g}]" for g in range(n_clusters)))
        )
        .select(
            "user_id",
            _array_per_cluster("odds[{g}] / all_odds", n_clusters).alias("weights"),
        )
    )


def _compute_video_probabilities(
    likes: DataFrame, weights: DataFrame, n_clusters: int
) -> tuple[DataFrame, list[float]]:
    """Compute each cluster's video probabilities and expected like count (M-step)."""
    weighted_counts, totals = materialize_with_metrics(
        splittable_join(likes, weights, "user_id")
        .groupBy("video_id")
        .agg(
            _array_per_cluster("sum(weights[{g}])", n_clusters).alias("own"),
            (count("*") * (_SMOOTHING / n_clusters)).alias("borrowed"),
        ),
        own=_array_per_cluster("sum(own[{g}])", n_clusters),
        borrowed=F.sum("borrowed"),
    )
    smoothed_sizes = [size + totals["borrowed"] for size in totals["own"]]
    probabilities = weighted_counts.withColumn("sizes", lit(smoothed_sizes)).select(
        "video_id",
        _array_per_cluster("(own[{g}] + borrowed) / sizes[{g}]", n_clusters).alias(
            "chances"
        ),
    )
    return probabilities, totals["own"]


def fit_preference_clusters(
    likes: DataFrame, n_clusters: int, iterations: int
) -> PreferenceClusterModel:
    """Fit the model to a non-empty DataFrame of distinct ``user_id`` and ``video_id`` pairs.

    Initialization is deterministic: each cluster is seeded with the users who liked one of the most
    popular videos.
    """
    if iterations < 1:
        raise ValueError("There must be at least one iteration")
    popularity = count_by_key(likes, "video_id", "n_likes")
    seed_ids = [
        row.video_id
        for row in popularity.orderBy(desc("n_likes"), "video_id").take(n_clusters)
    ]
    n_clusters = len(seed_ids)
    seed_log_odds = _array_per_cluster(
        f"double(video_id = seeds[{{g}}]) * {_SEED_EVIDENCE}", n_clusters
    )
    log_likelihoods = popularity.withColumn("seeds", lit(seed_ids)).withColumn(
        "evidence", seed_log_odds
    )
    memberships = _compute_membership_weights(
        likes, log_likelihoods, [1.0] * n_clusters
    )
    for _ in range(iterations):
        probabilities, cluster_sizes = _compute_video_probabilities(
            likes, memberships, n_clusters
        )
        log_likelihoods = probabilities.withColumn(
            "evidence", _array_per_cluster("ln(chances[{g}])", n_clusters)
        )
        memberships = _compute_membership_weights(likes, log_likelihoods, cluster_sizes)

    confidence = array_max("weights")
    cluster_id = (array_position("weights", confidence) - 1).cast("int")
    return PreferenceClusterModel(
        memberships.select(
            "user_id", cluster_id.alias("group"), confidence.alias("confidence")
        ),
        probabilities.select(
            "video_id", posexplode("chances").alias("group", "chance")
        ),
    )
