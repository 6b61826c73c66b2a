"""Exact set-similarity join on repo teams (author sets), with prefix and positional filtering.

The filters follow Xiao, Wang, Lin and Yu (WWW 2008). The overlap of two teams is bounded by the number
of members in either team who are at least as frequent as their rarest shared member. Candidate pairs
are therefore generated only from authors whose bound allows the required overlap. An author found in
a third of all repos, being the most frequent in each, generates no candidates.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from repotide.functions.arithmetic import ceil_div
from repotide.functions.names import is_human_author
from repotide.operators.combine import join_summary, union_by_name
from repotide.sources.scratch import Workspace, materialize

# Skewed join keys with more rows than this on one side are salted across several tasks.
BLOCK_ROWS = 1000

# Floating-point tolerance, so the filters do not drop a pair that is exactly at the threshold.
_EPSILON = 1e-9


def similar_repos_by_contributors(
    commits: DataFrame, threshold: float = 0.25, min_team_size: int = 3
) -> DataFrame:
    """Return all repo pairs whose human authors have a Jaccard similarity of at least `threshold`.

    Repos with identical teams, such as mirrors, are deduplicated before the similarity join.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1")
    with Workspace(commits.sparkSession, "similar-repos") as workspace:
        authors = commits.filter(is_human_author("author")).select("repo", "author")
        repo_authors = workspace.save(authors.distinct())
        repo_teams = materialize(
            _assign_repo_teams(repo_authors, min_team_size), "teams"
        )
        members = workspace.save(_shared_members(repo_authors, repo_teams))
        similar_pairs = materialize(
            _find_similar_teams(members, threshold, min_team_size), "alike-teams"
        )
    identical_pairs = repo_teams.filter(
        (F.col("repo") == F.col("team")) & (F.col("copies") > 1)
    ).select(
        "team",
        F.col("team").alias("other_team"),
        F.col("size").alias("shared_authors"),
        F.lit(1.0).alias("similarity"),
    )
    return _expand_to_repo_pairs(
        union_by_name(similar_pairs, identical_pairs), repo_teams
    )


def _assign_repo_teams(repo_authors: DataFrame, min_team_size: int) -> DataFrame:
    """Return each repo with its team's `size`, first repo (`team`) and repo count (`copies`)."""
    fingerprint = F.struct(
        *(F.bit_xor(F.xxhash64(F.lit(seed), "author")) for seed in (0, 1))
    )
    repos = (
        repo_authors.groupBy("repo")
        .agg(F.count("*").alias("size"), fingerprint.alias("fingerprint"))
        .filter(F.col("size") >= min_team_size)
    )
    teams = repos.groupBy("fingerprint").agg(
        F.min("repo").alias("team"), F.count("*").alias("copies")
    )
    return join_summary(repos, teams, ["fingerprint"]).drop("fingerprint")


def _shared_members(repo_authors: DataFrame, repo_teams: DataFrame) -> DataFrame:
    """Return members of multiple teams, with their frequency (`spread`) and overlap bound (`room`).

    `room` counts the team's members with at least that frequency. It is summed over distinct
    frequencies rather than authors, which keeps the window partition small even for a huge team.
    """
    teams = repo_teams.filter(F.col("repo") == F.col("team"))
    members = repo_authors.join(teams, "repo").select("team", "size", "author")
    author_frequencies = members.groupBy("author").agg(F.count("*").alias("spread"))
    shared_members = join_summary(
        members, author_frequencies.filter(F.col("spread") > 1), ["author"]
    )
    overlap_bound = F.sum("count").over(
        Window.partitionBy("team").orderBy(F.desc("spread"))
    )
    bounds = (
        shared_members.groupBy("team", "spread")
        .count()
        .select("team", "spread", overlap_bound.alias("room"))
    )
    return shared_members.join(bounds, ["team", "spread"])


def _find_similar_teams(
    members: DataFrame, threshold: float, min_team_size: int
) -> DataFrame:
    def required_overlap(size_a: Column, size_b: Column | int) -> Column:
        return threshold / (1 + threshold) * (size_a + size_b) - _EPSILON

    size = F.col("size")
    other_size = F.col("other_size")
    overlap_bound = F.col("room")
    smaller_prefixes = members.filter(overlap_bound >= required_overlap(size, size))
    larger_prefixes = members.filter(
        overlap_bound
        >= F.greatest(
            required_overlap(size, min_team_size), threshold * size - _EPSILON
        )
    ).withColumnsRenamed(
        {"team": "other_team", "size": "other_size", "room": "other_room"}
    )
    candidates = (
        smaller_prefixes.withColumn("block", _explode_blocks("spread"))
        .join(
            larger_prefixes.withColumn("block", _assign_block("other_team", "spread")),
            ["author", "block"],
        )
        .filter(F.struct("size", "team") < F.struct("other_size", "other_team"))
        .filter(F.least("room", "other_room") >= required_overlap(size, other_size))
        .select("team", "size", "other_team", "other_size")
        .distinct()
    )
    team_authors = members.select("team", "author")
    overlap = F.col("shared_authors")
    return (
        candidates.join(team_authors, "team")
        .join(team_authors.toDF("other_team", "author"), ["other_team", "author"])
        .groupBy(*candidates.columns)
        .agg(F.count("*").alias("shared_authors"))
        .withColumn("similarity", overlap / (size + other_size - overlap))
        .drop("size", "other_size")
        .filter(F.col("similarity") >= threshold)
    )


def _expand_to_repo_pairs(team_pairs: DataFrame, repo_teams: DataFrame) -> DataFrame:
    """Expand team pairs into unique repo pairs."""
    repo_counts = repo_teams.filter(F.col("repo") == F.col("team")).select(
        "team", "copies"
    )
    salted_repos = repo_teams.select("team", "repo", _assign_block("repo", "copies"))
    return (
        team_pairs.join(repo_counts.toDF("other_team", "other_copies"), "other_team")
        .withColumn("block", _explode_blocks("other_copies"))
        .join(repo_teams, "team")
        .join(
            salted_repos.toDF("other_team", "other_repo", "block"),
            ["other_team", "block"],
        )
        .filter(
            (F.col("team") != F.col("other_team"))
            | (F.col("repo") < F.col("other_repo"))
        )
        .select(
            F.least("repo", "other_repo").alias("repo_a"),
            F.greatest("repo", "other_repo").alias("repo_b"),
            "shared_authors",
            "similarity",
        )
    )


def _assign_block(id_col: str, key_count_col: str) -> Column:
    return F.pmod(F.xxhash64(id_col), ceil_div(key_count_col, BLOCK_ROWS))


def _explode_blocks(key_count_col: str) -> Column:
    return F.explode(F.sequence(F.lit(0), ceil_div(key_count_col, BLOCK_ROWS) - 1))
