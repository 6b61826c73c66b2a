"""Review graph analytics: author-reviewer pairs, PageRank, k-cores and communities."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from repotide.functions.names import is_known_login, is_human_login
from repotide.graph.communities import communities
from repotide.graph.cores import core_numbers
from repotide.graph.pagerank import pagerank
from repotide.operators.combine import join_summary, disable_broadcast
from repotide.operators.turnaround import (
    PR_KEY,
    exclude_self_reviews,
    candidate_reviews,
)


def review_links(prs: DataFrame, reviews: DataFrame) -> DataFrame:
    """Return one row per human-authored pull request and known reviewer, excluding self-reviews."""
    reviewers = (
        candidate_reviews(reviews)
        .filter(is_known_login("reviewer"))
        .select(*PR_KEY, "reviewer")
    )
    return exclude_self_reviews(
        reviewers.distinct(),
        prs.filter(is_human_login("author")).select(*PR_KEY, "author"),
    )


def _edges(prs: DataFrame, reviews: DataFrame) -> DataFrame:
    return review_links(prs, reviews).select("author", "reviewer").toDF("src", "dst")


def review_pairs(prs: DataFrame, reviews: DataFrame) -> DataFrame:
    """Count reviewed pull requests and repos for each (author, reviewer) pair.

    `dependence` is the pair's share of the author's reviewed pull requests. `reverse_pr_count` is
    the pull request count with the roles swapped.
    """
    links = review_links(prs, reviews)
    author_totals = links.groupBy("author").agg(
        F.count_distinct(*PR_KEY).alias("reviewed")
    )
    pairs = links.groupBy("author", "reviewer").agg(
        F.count("*").alias("pr_count"), F.count_distinct("repo").alias("repo_count")
    )
    pair_window = Window.partitionBy(
        F.least("author", "reviewer"), F.greatest("author", "reviewer")
    )
    return join_summary(pairs, author_totals, ["author"]).select(
        *pairs.columns,
        (F.col("pr_count") / F.col("reviewed")).alias("dependence"),
        (F.sum("pr_count").over(pair_window) - F.col("pr_count")).alias(
            "reverse_pr_count"
        ),
    )


def reviewer_influence_rank(
    prs: DataFrame, reviews: DataFrame, iterations: int = 20
) -> DataFrame:
    """Compute PageRank over author-to-reviewer edges, weighted by pull request count."""
    edges = _edges(prs, reviews).groupBy("src", "dst").agg(F.count("*").alias("weight"))
    return pagerank(edges, iterations).toDF("login", "score", "prs_reviewed")


def review_network_cores(prs: DataFrame, reviews: DataFrame) -> DataFrame:
    """Return each login's partner count and k-core number; high core numbers suggest maintainers."""
    return core_numbers(_edges(prs, reviews)).toDF("login", "partners", "core_number")


def review_communities(prs: DataFrame, reviews: DataFrame) -> DataFrame:
    """Assign each login to a review graph community, labeled with the login that sorts first."""
    members = communities(_edges(prs, reviews)).toDF("login", "partners", "group")
    community_stats = members.groupBy("group").agg(
        F.min("login").alias("community"), F.count("*").alias("community_size")
    )
    return join_summary(members, disable_broadcast(community_stats), ["group"]).drop(
        "group"
    )
