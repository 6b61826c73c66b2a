"""Test the similarity join against a brute-force pairwise comparison."""

import random
from itertools import combinations

import pytest

from repotide.operators import similarity
from repotide.schemas import COMMITS
from tests.support import commit, make_df, rows


@pytest.mark.parametrize(
    ("threshold", "min_team"), [(0.25, 3), (0.1, 3), (1 / 3, 1), (1.0, 3)]
)
def test_finds_all_pairs_meeting_jaccard_threshold(
    spark, monkeypatch, threshold, min_team
):
    monkeypatch.setattr(similarity, "BLOCK_ROWS", 4)
    rng = random.Random(0)
    authors = [f"p{i}" for i in range(60)]
    teams = {
        f"o/{i:03d}": {
            "root",
            *rng.choices(authors, [1 / (n + 1) for n in range(60)], k=i % 14),
        }
        for i in range(150)
    }
    teams |= {f"mirror/{i}": teams["o/005"] for i in range(10)}
    commits = [
        commit(f"{repo}{author}", author=author, repo=repo)
        for repo, team in teams.items()
        for author in (*team, "", "ci[bot]")
    ]
    expected = [
        (
            repo_a,
            repo_b,
            len(team_a & team_b),
            len(team_a & team_b) / len(team_a | team_b),
        )
        for (repo_a, team_a), (repo_b, team_b) in combinations(sorted(teams.items()), 2)
        if min(len(team_a), len(team_b)) >= min_team
        and len(team_a & team_b) / len(team_a | team_b) >= threshold
    ]
    result_df = similarity.similar_repos_by_contributors(
        make_df(spark, COMMITS, commits), threshold, min_team
    )
    assert rows(result_df) == expected
