"""Binary propensity model using logistic regression on target-encoded id columns.

Each id column yields one feature: the log-odds of the id's historical positive rate, smoothed
toward the global rate. Unseen ids get exactly the global rate. The encodings stay in DataFrames,
so the model itself holds just one coefficient per feature.
"""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import Matrices
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    exp,
    lit,
    log,
    try_divide,
    zeroifnull,
)

from clipyard.operators.numbering import number_rows
from clipyard.operators.skew import splittable_join
from clipyard.sources.scratch import materialize_with_metrics

# Smoothing strength: the global rate counts as this many rows in each id's rate.
_PRIOR_ROWS = 10


def _log_odds(key: str, global_rate: float) -> Column:
    """Return the smoothed log-odds, using leave-one-out on training rows to avoid leakage."""
    n_rows = coalesce(f"{key}_rows", lit(0)) - col("is_past").cast("int")
    n_true = coalesce(f"{key}_true", lit(0)) - (col("is_past") & col("outcome")).cast(
        "int"
    )
    smoothed_rate = (n_true + _PRIOR_ROWS * global_rate) / (n_rows + _PRIOR_ROWS)
    return log(smoothed_rate / (1 - smoothed_rate))


def _fit_probability_model(train_df: DataFrame, features: list[Column]) -> Column:
    """Fit a logistic regression and return the predicted probability as a column expression.

    Identical training rows are collapsed into one weighted sample.
    """
    sample_counts = train_df.groupBy(array(features).alias("cell"), "outcome").count()
    weighted_samples = sample_counts.select(
        array_to_vector("cell").alias("features"),
        col("outcome").cast("double").alias("label"),
        "count",
    )
    # Keep coefficients non-negative so a higher historical rate or risk never lowers a prediction.
    lower_bounds = Matrices.dense(1, len(features), [0.0] * len(features))
    model = LogisticRegression(
        weightCol="count",
        regParam=1e-3,
        tol=1e-4,
        lowerBoundsOnCoefficients=lower_bounds,
    ).fit(weighted_samples)
    terms = (
        float(weight) * feature for weight, feature in zip(model.coefficients, features)
    )
    return 1 / (1 + exp(-sum(terms, lit(model.intercept))))


def predict_later_rows(
    df: DataFrame, keys: Sequence[str], risk_factors: Sequence[str] = ()
) -> DataFrame:
    """Train on ``is_past`` rows and return ``keys``, ``outcome`` and ``probability`` for the rest.

    ``df`` must have the key columns and the non-null booleans ``outcome`` and ``is_past``.
    ``risk_factors`` are non-null numeric columns, roughly unit-scaled, that increase the odds.
    """
    train_df = df.filter("is_past")
    for key in keys:
        key_stats = train_df.groupBy(key).agg(
            count("*").alias(f"{key}_rows"), count_if("outcome").alias(f"{key}_true")
        )
        df = splittable_join(df, key_stats, key, "left")
    df, metrics = materialize_with_metrics(
        df, past=count_if("is_past"), true=count_if(col("is_past") & col("outcome"))
    )
    global_rate = (metrics["true"] + 1) / (metrics["past"] + 2)
    if 0 < metrics["true"] < metrics["past"]:
        features = [
            *(_log_odds(key, global_rate) for key in keys),
            *map(col, risk_factors),
        ]
        probability = _fit_probability_model(df.filter("is_past"), features)
    else:
        probability = lit(global_rate)
    return df.filter(~col("is_past")).select(
        *keys, "outcome", probability.alias("probability")
    )


def prediction_quality(predictions: DataFrame) -> DataFrame:
    """Return one row with ``n_rows``, the actual and predicted positive rates, and the ROC AUC.

    The AUC is computed exactly from the ranks of the positive rows, with tied probabilities
    assigned their mean rank. It is null unless both classes are present.
    """
    # The tie-breaker lets rows with the same probability span range partitions, avoiding skew.
    scored = predictions.selectExpr(
        "outcome", "probability", "monotonically_increasing_id() AS n"
    )
    rank_stats = (
        number_rows(scored, ["probability", "n"], "rank")
        .groupBy("probability")
        .agg(count("*"), count_if("outcome"), avg("rank"))
        .toDF("probability", "n_rows", "n_true", "mean_rank")
    )
    n_rows = zeroifnull(F.sum("n_rows"))
    n_true = F.sum("n_true").cast("double")
    u_statistic = F.sum(col("n_true") * col("mean_rank")) - n_true * (n_true + 1) / 2
    return rank_stats.agg(
        n_rows.alias("n_rows"),
        try_divide(n_true, n_rows).alias("actual_rate"),
        try_divide(F.sum(col("probability") * col("n_rows")), n_rows).alias(
            "predicted_rate"
        ),
        try_divide(u_statistic, n_true * (n_rows - n_true)).alias("area_under_roc"),
    )
