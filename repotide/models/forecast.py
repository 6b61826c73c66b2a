"""Forecast weekly commit counts per repo."""

from datetime import datetime

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from repotide.functions.arithmetic import floor_div, total
from repotide.functions.times import WEEK, add_seconds, seconds_between, utc_date
from repotide.sources.scratch import materialize

# Trailing window sizes for the rolling mean features, computed on log commit counts.
_WINDOW_WEEKS = (1, 4, 13, 26, 52)

# The mean over this window is the baseline that the ridge penalty shrinks forecasts towards.
_PRIOR_WINDOW_WEEKS = 13
_RIDGE_PENALTY = 10.0


def forecast_weekly_commits(
    commits: DataFrame, origin: datetime, horizon: int = 4
) -> DataFrame:
    """Return forecast and actual commit counts for the `horizon` weeks starting at `origin`.

    Only repos active before `origin` are included. Most have too little data for their own model,
    so one ridge regression is pooled across all repos. It uses log counts, ln(1 + commits), and
    predicts the residual from the 13-week mean. It is trained on all earlier weeks that have a
    commit in the preceding year and a known outcome.
    """
    week = floor_div(seconds_between(F.lit(origin), "committed_at"), WEEK).alias("week")
    counts = materialize(commits.groupBy("repo", week).count(), "weekly-commits")
    examples = _build_examples(counts.filter(F.col("week") < 0), horizon)

    features = [F.col(f"level_{window_size}") for window_size in _WINDOW_WEEKS]
    features.append(F.signum(features[-1]))
    prior = F.col(f"level_{_PRIOR_WINDOW_WEEKS}")
    weights = _fit_ridge(
        examples.filter(F.col("week") < -horizon), features, F.col("outcome") - prior
    )
    log_forecast = sum(
        (feature * weight for feature, weight in zip(features, weights)), prior
    )
    forecast = F.round(F.expm1(F.greatest(log_forecast, F.lit(0.0))), 6)
    return (
        examples.filter(F.col("week") == -1)
        .select("repo", forecast.alias("forecast"))
        .withColumn("week", F.explode(F.sequence(F.lit(0), F.lit(horizon - 1))))
        .join(
            counts.filter(F.col("week").between(0, horizon - 1)),
            ["repo", "week"],
            "left",
        )
        .select(
            "repo",
            utc_date(add_seconds(F.lit(origin), F.col("week") * WEEK)).alias(
                "week_start"
            ),
            F.coalesce("count", F.lit(0)).alias("actual"),
            "forecast",
        )
    )


def _build_examples(history: DataFrame, horizon: int) -> DataFrame:
    """Compute rolling mean features and the `outcome` label for each repo and week.

    `outcome` is the mean log count over the next `horizon` weeks. Each repo has a row for every
    week within a year after a commit, and for the week before the forecast origin.
    """
    repo_window = Window.partitionBy("repo").orderBy("week")
    week = F.col("week")
    next_active_week = F.col("following")
    week_range = F.sequence(
        week, F.least(next_active_week, week + max(_WINDOW_WEEKS), F.lit(0)) - 1
    )
    final_range = F.array_union(week_range, F.array(F.lit(-1).cast("bigint")))
    filled_week = F.explode(
        F.when(next_active_week.isNull(), final_range).otherwise(week_range)
    ).alias("covered")
    log_count = F.when(F.col("covered") == week, F.log1p("count")).otherwise(0.0)

    def rolling_mean(start: int, end: int) -> Column:
        window_sum = F.sum("level").over(repo_window.rangeBetween(start, end))
        return F.coalesce(window_sum, F.lit(0.0)) / (end - start + 1)

    features = {
        f"level_{window_size}": rolling_mean(1 - window_size, 0)
        for window_size in _WINDOW_WEEKS
    }
    return (
        history.withColumn("following", F.lead(week).over(repo_window))
        .select("*", filled_week)
        .select("repo", F.col("covered").alias("week"), log_count.alias("level"))
        .withColumns({**features, "outcome": rolling_mean(1, horizon)})
    )


def _fit_ridge(
    examples: DataFrame, features: list[Column], label: Column
) -> list[float]:
    """Fit ridge regression via the normal equations, aggregating their sums in a single pass."""
    products = (
        total(left * right) for left in features for right in (*features, label)
    )
    sums = np.reshape(examples.agg(*products).first(), (len(features), -1))
    return np.linalg.solve(
        sums[:, :-1] + _RIDGE_PENALTY * np.eye(len(features)), sums[:, -1]
    ).tolist()
