"""Dislike and unsubscribe prediction jobs.

Both jobs train on the rows before a cutoff and score the rest. They write ``predictions``, and
evaluation metrics for the holdout set to ``prediction_quality``.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, date_diff

from clipyard.clock import moment
from clipyard.functions.logic import all_not_null
from clipyard.plans.learning.propensity import predict_later_rows, prediction_quality
from clipyard.plans.relations import first_calls
from clipyard.schema.tables import CHANNEL_SUBSCRIPTIONS, LIKE_CALLS
from clipyard.sources.raw import read_table
from clipyard.sources.runs import resumable
from clipyard.sources.store import TableStore

PREDICTIONS = "predictions"
PREDICTION_QUALITY = "prediction_quality"


def _predict(
    store: TableStore,
    df: DataFrame,
    keys: Sequence[str],
    risk_factors: Sequence[str] = (),
) -> DataFrame:
    step_name = "-".join(["predict-by", *keys])
    if not store.has_run(step_name):
        with store.step(step_name) as step:
            predictions = step.replace(
                PREDICTIONS, predict_later_rows(df, keys, risk_factors)
            )
            step.replace(PREDICTION_QUALITY, prediction_quality(predictions))
    return store.read(PREDICTIONS)


@resumable
def dislike_prediction(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    learn_before: datetime = datetime(2019, 8, 1),
) -> DataFrame:
    """Predict whether a reaction is a dislike, based on user and video reaction history."""
    reactions = (
        first_calls(read_table(spark, data_dir, LIKE_CALLS))
        .filter(all_not_null("is_dislike"))
        .select(
            "user_id",
            "video_id",
            col("is_dislike").alias("outcome"),
            (col("called_at") < moment(learn_before)).alias("is_past"),
        )
    )
    predictions = _predict(
        TableStore(spark, out_dir), reactions, ["user_id", "video_id"]
    )
    return predictions.withColumnsRenamed(
        {"outcome": "is_dislike", "probability": "p_dislike"}
    )


@resumable
def unsubscribe_prediction(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    learn_before: datetime = datetime(2019, 1, 1),
) -> DataFrame:
    """Predict subscription churn based on user and channel subscription history.

    A subscription starts at its earliest row and has ended only if all its rows are unsubscribed.
    Age is also a feature: older subscriptions have had longer to churn, so their unadjusted rate
    would be far too high for recent ones.
    """
    started_at = F.min("created_at")
    cutoff = moment(learn_before)
    subscriptions = (
        read_table(spark, data_dir, CHANNEL_SUBSCRIPTIONS)
        .filter(all_not_null("user_id", "channel_id", "created_at", "is_unsubbed"))
        .groupBy("user_id", "channel_id")
        .agg(
            bool_and("is_unsubbed").alias("outcome"),
            (started_at < cutoff).alias("is_past"),
            (date_diff(cutoff, started_at) / 365).alias("years_before_cut_off"),
        )
    )
    keys = ["user_id", "channel_id"]
    risk_factors = ["years_before_cut_off"]
    predictions = _predict(
        TableStore(spark, out_dir), subscriptions, keys, risk_factors
    )
    return predictions.withColumnsRenamed(
        {"outcome": "has_ended", "probability": "p_ended"}
    )
