"""Detect bot accounts that cannot be identified by name."""

import math
from functools import partial

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from repotide.concurrency import run_concurrently
from repotide.functions.names import VALID_REVIEW_STATES, is_bot
from repotide.functions.times import HOUR, MINUTE, hour_of_week, seconds_between
from repotide.models.fitting import MAX_ITERATIONS, warn_if_max_iter_reached
from repotide.operators.combine import union_by_name
from repotide.operators.turnaround import PR_KEY, drop_undated_reviews
from repotide.sources.scratch import materialize


def review_behaviour(prs: DataFrame, reviews: DataFrame, min_reviews: int) -> DataFrame:
    """Build a `behaviour` array of latency, time-of-day and review state features per reviewer.

    Only reviewers with at least `min_reviews` distinct, timestamped reviews are included.
    """

    def fraction_where(condition: Column) -> Column:
        return F.avg(condition.cast("int"))

    latency = F.abs(seconds_between("created_at", "submitted_at"))
    hour_angle = hour_of_week("submitted_at") * (2 * math.pi / 24)
    hour_concentration = F.hypot(F.avg(F.cos(hour_angle)), F.avg(F.sin(hour_angle)))
    features = F.array(
        F.avg(F.log1p(latency)),
        F.stddev_pop(F.log1p(latency)),
        fraction_where(latency < 10 * MINUTE),
        fraction_where(latency < HOUR),
        hour_concentration,
        *(fraction_where(F.col("state") == state) for state in VALID_REVIEW_STATES),
    )
    return (
        drop_undated_reviews(reviews)
        .distinct()
        .withColumnRenamed("pr_number", "number")
        .join(prs, PR_KEY)
        .groupBy("reviewer")
        .agg(
            F.count("*").alias("distinct_reviews"),
            F.min("submitted_at").alias("first_review_at"),
            features.alias("behaviour"),
        )
        .filter(F.col("distinct_reviews") >= min_reviews)
    )


def detect_untagged_bots(
    prs: DataFrame,
    reviews: DataFrame,
    min_reviews: int = 5,
    num_folds: int = 4,
    max_iterations: int = MAX_ITERATIONS,
) -> DataFrame:
    """Score each reviewer from 0 to 1 by behavioural similarity to accounts `tagged` as bots.

    Untagged bots are mislabelled, and a model trained on them would learn to score them as human,
    so predictions are made out of fold. Account names affect only the label: folds are assigned by
    hashing the timestamp of the account's first review.
    """
    accounts = materialize(
        review_behaviour(prs, reviews, min_reviews).withColumns(
            {
                "tagged": is_bot("reviewer"),
                "fold": F.pmod(F.hash("first_review_at"), F.lit(num_folds)),
            }
        ),
        "review-behaviour",
    ).withColumns(
        {
            "features": array_to_vector(F.col("behaviour")),
            "label": F.col("tagged").cast("double"),
        }
    )
    tasks = [
        partial(_score_fold, accounts, fold, max_iterations)
        for fold in range(num_folds)
    ]
    return union_by_name(*run_concurrently(prs.sparkSession, tasks))


def _score_fold(accounts: DataFrame, fold: int, max_iterations: int) -> DataFrame:
    train_df = accounts.filter(F.col("fold") != fold)
    holdout_df = accounts.filter(F.col("fold") == fold)
    positive_rate = train_df.agg(F.avg("label")).first()[0] or 0.0
    if 0 < positive_rate < 1:
        model = LogisticRegression(regParam=0.01, maxIter=max_iterations, tol=1e-4).fit(
            train_df
        )
        warn_if_max_iter_reached(model)
        terms = (
            F.col("behaviour")[i] * float(w) for i, w in enumerate(model.coefficients)
        )
        score = 1 / (1 + F.exp(-sum(terms, F.lit(model.intercept))))
    else:
        score = F.lit(positive_rate)
    return holdout_df.select(
        "reviewer", "distinct_reviews", "tagged", score.alias("bot_score")
    )
