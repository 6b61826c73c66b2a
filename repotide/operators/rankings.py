"""Contributor rankings. Names are matched exactly, and ties are broken by ascending name."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from repotide.functions.arithmetic import row_count
from repotide.functions.names import NO_AUTHOR, UNKNOWN_REVIEWER
from repotide.operators.combine import union_by_name
from repotide.operators.ordering import number_rows, top_per_group
from repotide.operators.turnaround import human_reviews
from repotide.schemas import REVIEWS

# Row limits for the reviewer chart and for each contributor list.
TOP_REVIEWERS = 10
TOP_CONTRIBUTORS = 20


def _top_k_by_count(
    df: DataFrame, group_col: str, k: int, weight_col: str | None = None
) -> DataFrame:
    return (
        df.groupBy(group_col)
        .agg(row_count(weight_col))
        .orderBy(F.desc("count"), group_col)
        .limit(k)
    )


def _fill_unknown_reviewer(reviews: DataFrame) -> DataFrame:
    return reviews.fillna({"reviewer": UNKNOWN_REVIEWER})


def top_reviewers(
    reviews: DataFrame, k: int = TOP_REVIEWERS, weight_col: str | None = None
) -> DataFrame:
    """Return the top `k` reviewers by row count or total weight, including bots and duplicates."""
    return _top_k_by_count(_fill_unknown_reviewer(reviews), "reviewer", k, weight_col)


def top_human_reviewers(reviews: DataFrame, k: int = TOP_CONTRIBUTORS) -> DataFrame:
    """Return the top `k` reviewers by row count, excluding bots."""
    return top_reviewers(human_reviews(reviews), k)


def top_commit_authors(commits: DataFrame, k: int = TOP_CONTRIBUTORS) -> DataFrame:
    """Return the top `k` authors by commit count."""
    return _top_k_by_count(commits, "author", k)


def top_pr_authors(prs: DataFrame, k: int = TOP_CONTRIBUTORS) -> DataFrame:
    """Return the top `k` logins by pull request count, excluding unknown authors."""
    return _top_k_by_count(prs.filter(F.col("author") != NO_AUTHOR), "author", k)


def reviewer_share(reviews: DataFrame, k: int = TOP_REVIEWERS) -> DataFrame:
    """Return the top `k` reviewers and their shares of the top-`k` total, for the reviewer chart."""
    top_k_total = F.sum("count").over(Window.partitionBy())
    return top_reviewers(reviews, k).withColumn("share", F.col("count") / top_k_total)


def reviewer_activity(reviews: DataFrame) -> DataFrame:
    """Rank all reviewers by row count, returning `position` and total and deduplicated counts."""
    review_counts = _fill_unknown_reviewer(reviews).groupBy(*REVIEWS.columns).count()
    reviewer_totals = review_counts.groupBy("reviewer").agg(
        F.sum("count").alias("count"), F.count("*").alias("distinct_count")
    )
    ranked = number_rows(reviewer_totals, [F.desc("count"), "reviewer"])
    return ranked.select("reviewer", "position", "count", "distinct_count")


def contributions(commits: DataFrame, prs: DataFrame, reviews: DataFrame) -> DataFrame:
    """Return one (`repo`, `section`, `name`) row per commit, pull request and review."""
    sources = (
        ("commits", commits, "author"),
        ("prs", prs, "author"),
        ("reviews", reviews, "reviewer"),
    )
    return union_by_name(
        *(
            df.select(
                "repo", F.lit(section).alias("section"), F.col(name_col).alias("name")
            )
            for section, df, name_col in sources
        )
    )


def repo_top_contributors(
    commits: DataFrame, prs: DataFrame, reviews: DataFrame, k: int = TOP_CONTRIBUTORS
) -> DataFrame:
    """Return the top `k` contributors per repo and section, with their share of the top-`k` total."""
    group_keys = ["repo", "section"]
    counts = (
        contributions(
            commits, prs.filter(F.col("author") != NO_AUTHOR), human_reviews(reviews)
        )
        .groupBy(*group_keys, "name")
        .count()
    )
    share = F.col("count") / F.sum("count").over(Window.partitionBy(*group_keys))
    return top_per_group(counts, group_keys, [F.desc("count"), "name"], k).select(
        *group_keys, "position", "name", "count", share.alias("share")
    )
