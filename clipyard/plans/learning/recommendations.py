"""Top-N video recommendations by preference cluster, excluding videos the user has reacted to."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    col,
    count,
    count_if,
    desc,
    explode,
    lit,
    sequence,
    struct,
)

from clipyard.clock import moment
from clipyard.operators.lookups import count_by_key
from clipyard.operators.numbering import top_n_per_group
from clipyard.operators.skew import splittable_join
from clipyard.plans.learning.taste_groups import (
    PreferenceClusterModel,
    fit_preference_clusters,
)
from clipyard.plans.relations import first_calls, is_like
from clipyard.schema.tables import LIKE_CALLS
from clipyard.sources.raw import create_local_dataframe, read_table
from clipyard.sources.runs import resumable
from clipyard.sources.scratch import materialize, materialize_with_metrics
from clipyard.sources.store import TableStore

RECOMMENDATIONS = "recommendations"
RECOMMENDATION_QUALITY = "recommendation_quality"

_SCHEMA = "user_id bigint, position bigint, video_id bigint, score double"

# Cluster rankings are joined to users in pages of this many videos.
_PAGE_SIZE = 16


def recommend_unseen_videos(
    model: PreferenceClusterModel, seen: DataFrame, limit: int
) -> DataFrame:
    """Return each member's exact top ``limit`` videos not in ``seen``, or all if fewer remain.

    For a user who has seen n videos, these are within the top n + ``limit`` of their cluster's
    ranking. Each user is joined only to that prefix, so the cost scales with the number of
    reactions rather than users times videos.
    """
    members = model.members.join(count_by_key(seen, "user_id", "n_seen"), "user_id")
    members, metrics = materialize_with_metrics(members, seen=F.max("n_seen"))
    sort_order = [desc("chance"), "video_id"]
    rankings = materialize(
        top_n_per_group(model.chances, "group", sort_order, metrics["seen"] + limit)
    )
    pages = rankings.selectExpr(
        f"struct(group, ceil(position / {_PAGE_SIZE}) AS number) AS page",
        "position AS rank",
        "video_id",
        "chance",
    )
    max_rank = col("n_seen") + limit
    user_pages = members.withColumn(
        "number", explode(sequence(lit(1), ceil(max_rank / _PAGE_SIZE)))
    )
    candidates = (
        splittable_join(
            user_pages.withColumn("page", struct("group", "number")), pages, "page"
        )
        .filter(col("rank") <= max_rank)
        .join(seen, ["user_id", "video_id"], "anti")
    )
    score = col("confidence") * col("chance")
    return top_n_per_group(candidates, "user_id", ["rank"], limit).select(
        "user_id", "position", "video_id", score.alias("score")
    )


def compute_hit_rate(recommendations: DataFrame, holdout_likes: DataFrame) -> DataFrame:
    """Return one row with the user count and the fraction who liked a recommended video.

    Only users with both recommendations and a holdout like are counted.
    """
    join_keys = ["user_id", "video_id"]
    return (
        holdout_likes.select(join_keys)
        .join(recommendations, join_keys, "left")
        .groupBy("user_id")
        .agg((count("position") > 0).cast("int").alias("hit"))
        .join(recommendations.filter(col("position") == 1), "user_id", "semi")
        .agg(count("*").alias("n_users"), avg("hit").alias("hit_share"))
    )


@resumable
def video_recommendations(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    learn_before: datetime = datetime(2019, 8, 1),
    limit: int = 10,
    groups: int = 16,
    iterations: int = 2,
) -> DataFrame:
    """Train on the likes before a cutoff and recommend videos to each user with such a like.

    Writes ``recommendations``, and the hit rate on holdout likes to ``recommendation_quality``.
    """
    store = TableStore(spark, out_dir)
    if store.has_run("recommend"):
        return store.read(RECOMMENDATIONS)
    is_train = col("called_at") < moment(learn_before)
    reactions, metrics = materialize_with_metrics(
        first_calls(read_table(spark, data_dir, LIKE_CALLS)).drop("call_id"),
        early_likes=count_if(is_train & is_like()),
    )
    train_df = reactions.filter(is_train)
    if metrics["early_likes"]:
        model = fit_preference_clusters(train_df.filter(is_like()), groups, iterations)
        recommendations = recommend_unseen_videos(
            model, train_df.select("user_id", "video_id"), limit
        )
    else:
        recommendations = create_local_dataframe(spark, [], _SCHEMA)
    with store.step("recommend") as step:
        saved_recommendations = step.replace(RECOMMENDATIONS, recommendations)
        holdout_likes = reactions.filter(~is_train & is_like())
        step.replace(
            RECOMMENDATION_QUALITY,
            compute_hit_rate(saved_recommendations, holdout_likes),
        )
    return saved_recommendations
