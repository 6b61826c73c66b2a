"""Reviewer recommendations for new pull requests."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repotide.functions.names import UNKNOWN_REVIEWER
from repotide.functions.times import DAY, seconds_between
from repotide.operators.combine import join_summary, union_by_name
from repotide.operators.ordering import top_per_group
from repotide.operators.turnaround import (
    PR_KEY,
    exclude_self_reviews,
    candidate_reviews,
)
from repotide.sources.scratch import materialize

# Weights are scaled to integers so that sums and ties do not depend on row order.
_WEIGHT_SCALE = 1_000_000


def review_affinities(
    prs: DataFrame, reviews: DataFrame, until: datetime, half_life_days: float
) -> DataFrame:
    """Return a time-decayed count of PRs reviewed before `until`, per repo, author and reviewer."""
    until = F.lit(until)
    latest_reviews = (
        candidate_reviews(reviews)
        .filter(F.col("submitted_at") < until)
        .groupBy(*PR_KEY, "reviewer")
        .agg(F.max("submitted_at").alias("reviewed_at"))
    )
    decay = F.pow(0.5, seconds_between("reviewed_at", until) / (half_life_days * DAY))
    weight = F.greatest(F.ceil(decay * _WEIGHT_SCALE), F.lit(1))
    return (
        exclude_self_reviews(latest_reviews, prs.filter(F.col("created_at") < until))
        .filter(F.col("reviewer") != UNKNOWN_REVIEWER)
        .groupBy("repo", "author", "reviewer")
        .agg(F.sum(weight).alias("weight"))
    )


def recommend_reviewers(
    prs: DataFrame,
    reviews: DataFrame,
    split_at: datetime,
    k: int = 3,
    half_life_days: float = 180,
    repo_prior: float = 3,
) -> DataFrame:
    """Recommend up to `k` of the repo's past reviewers for each PR created at or after `split_at`.

    A candidate's score is their affinity with the author in this repo, plus a prior: their share of
    the repo's reviews, weighted as `repo_prior` pull requests in total. Candidates who have never
    reviewed the author differ only by that prior, so only the repo's top `k + 1` can qualify. This
    is equivalent to scoring every candidate but avoids a cross join of authors and reviewers.
    """
    affinities = materialize(
        review_affinities(prs, reviews, split_at, half_life_days), "affinity"
    )
    per_reviewer = affinities.groupBy("repo", "reviewer").agg(
        F.sum("weight").alias("reviewed")
    )
    per_repo = affinities.groupBy("repo").agg(F.sum("weight").alias("all_reviewed"))
    priors = join_summary(per_reviewer, per_repo, ["repo"]).select(
        "repo",
        "reviewer",
        (repo_prior * F.col("reviewed") / F.col("all_reviewed")).alias("score"),
    )

    new_prs = prs.filter(F.col("created_at") >= F.lit(split_at))
    author_key = ["repo", "author"]
    rank_order = [F.desc("score"), "reviewer"]
    top_reviewers = top_per_group(priors, ["repo"], rank_order, k + 1).drop("position")
    affinity_scores = affinities.join(priors, ["repo", "reviewer"]).select(
        *author_key,
        "reviewer",
        (F.col("score") + F.col("weight") / _WEIGHT_SCALE).alias("score"),
    )
    candidates = (
        union_by_name(
            join_summary(
                new_prs.select(*author_key).distinct(), top_reviewers, ["repo"]
            ),
            affinity_scores,
        )
        .filter(F.col("reviewer") != F.col("author"))
        .groupBy(*author_key, "reviewer")
        .agg(F.max("score").alias("score"))
    )
    return join_summary(
        new_prs, top_per_group(candidates, author_key, rank_order, k), author_key
    ).select(*PR_KEY, "position", "reviewer")
