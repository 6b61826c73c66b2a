"""Shared-history detection and contributor identity resolution from commit listings."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from repotide.functions.names import ascii_lower
from repotide.graph.components import connected_components
from repotide.operators.combine import sum_by_keys, join_summary
from repotide.operators.volume import count_increments
from repotide.schemas import ARRIVAL_ORDER
from repotide.sources.scratch import Workspace, materialize

SIGNATURE = ("name", "email", "login")


def _count_commit_attributions(records: DataFrame, commits: DataFrame) -> DataFrame:
    """Count the `shas` listed by each `repo`, grouped by the `credited_repo` they are attributed to.

    A SHA is attributed to the repo it is stored under. If it is not stored, it is attributed to the
    first repo that listed it and also counted in `unstored`. Each listing joins only to that repo,
    so the row count is linear rather than quadratic in the number of forks sharing a commit.
    """
    with Workspace(records.sparkSession, "listings") as workspace:
        listings = workspace.save(
            records.groupBy("sha", "repo").agg(
                F.min(F.struct(*ARRIVAL_ORDER)).alias("arrival")
            )
        )
        attributions = (
            listings.groupBy("sha")
            .agg(F.min_by("repo", "arrival").alias("first_repo"))
            .join(
                commits.select("sha", F.col("repo").alias("stored_repo")), "sha", "left"
            )
        )
        return materialize(
            join_summary(listings, attributions, ["sha"])
            .groupBy(
                "repo", F.coalesce("stored_repo", "first_repo").alias("credited_repo")
            )
            .agg(
                F.count("*").alias("shas"),
                F.count_if(F.isnull("stored_repo")).alias("unstored"),
            ),
            "credits",
        )


def commits_credited_elsewhere(records: DataFrame, commits: DataFrame) -> DataFrame:
    """Return the count and share of each repo's listed commits attributed to each other repo."""
    attributions = _count_commit_attributions(records, commits).withColumnRenamed(
        "shas", "shared_commits"
    )
    repo_totals = attributions.groupBy("repo").agg(
        F.sum("shared_commits").alias("listed_commits")
    )
    cross_repo_attributions = attributions.filter(
        F.col("repo") != F.col("credited_repo")
    )
    return (
        join_summary(cross_repo_attributions, repo_totals, ["repo"])
        .drop("unstored")
        .withColumn("share", F.col("shared_commits") / F.col("listed_commits"))
    )


def fork_families(records: DataFrame, commits: DataFrame) -> DataFrame:
    """Assign each repo with commits to a fork family: a connected component of shared commits."""
    attributions = _count_commit_attributions(records, commits)
    components = connected_components(
        attributions.select("repo", "credited_repo").toDF("src", "dst")
    )
    # Each SHA is attributed to exactly one repo, so per-repo counts sum to the family total.
    unstored_count = F.when(F.col("repo") == F.col("credited_repo"), F.col("unstored"))
    commit_counts = sum_by_keys(
        ["repo"],
        count_increments(commits, "commits", "repo"),
        attributions.select("repo", unstored_count.alias("commits")),
    )
    members = materialize(
        commit_counts.join(
            components.toDF("repo", "component"), "repo", "left"
        ).withColumn("component", F.coalesce("component", "repo")),
        "family-members",
    )
    families = members.groupBy("component").agg(
        F.min("repo").alias("family"),
        F.count("*").alias("family_repos"),
        F.sum("commits").alias("family_commits"),
    )
    return join_summary(members, families, ["component"]).drop("component", "commits")


def _identity_node(field: str) -> Column:
    """Build a node ID for an email or login, prefixed to avoid collisions; null if it is empty."""
    return F.when(F.col(field) != "", F.concat(F.lit(f"{field}:"), field))


def contributor_identities(records: DataFrame) -> DataFrame:
    """Resolve each (name, email, login) author signature to a contributor identity.

    Emails and logins are graph nodes, and a signature with both forms an edge between them. This
    avoids pairwise comparison of signatures, however many share an email. Names are too ambiguous
    to use as edges.
    """
    lowercased_cols = (
        ascii_lower(F.coalesce(name, F.lit(""))).alias(name)
        for name in ("email", "login")
    )
    commit_authors = materialize(
        records.select(
            F.col("author").alias("name"), *lowercased_cols, "sha"
        ).distinct(),
        "signed-commits",
    )
    components = connected_components(
        commit_authors.select(
            _identity_node("email").alias("src"), _identity_node("login").alias("dst")
        )
    )
    node = F.coalesce(
        _identity_node("email"),
        _identity_node("login"),
        F.concat(F.lit("name:"), "name"),
    )
    resolved_commits = (
        commit_authors.withColumn("node", node)
        .join(components, "node", "left")
        .withColumn("identity", F.coalesce("component", "node"))
    )
    signatures = resolved_commits.select("identity", *SIGNATURE).distinct()
    identities = signatures.groupBy("identity").agg(
        F.min(F.struct(*SIGNATURE)).alias("smallest"),
        F.count("*").alias("signature_count"),
    )
    commit_counts = resolved_commits.groupBy("identity").agg(
        F.count_distinct("sha").alias("commit_count")
    )
    return join_summary(
        signatures, identities.join(commit_counts, "identity"), ["identity"]
    ).select(
        *SIGNATURE,
        *(F.col(f"smallest.{field}").alias(f"identity_{field}") for field in SIGNATURE),
        "signature_count",
        "commit_count",
    )
