"""Fork family and identity resolution tests with hand-computed results and fake names and emails."""

from repotide.plans import audits, people, repos
from tests.support import commit, commit_record, response, rows, write_export


def test_fork_family_includes_mirror_without_unique_commits(spark, tmp_path):
    folder = write_export(
        tmp_path,
        commits=[commit("a", repo="o/origin"), commit("z", repo="o/alone")],
        commit_pages=[
            response([commit_record("a")] * 2, repo="a/mirror"),
            response([commit_record("a"), commit_record("b")], repo="o/fork"),
            response([commit_record("b")], repo="o/fork-of-fork"),
            response([{"sha": "b"}], repo="o/incomplete"),
            response([{}], repo="o/no-sha"),
        ],
    )
    family_repos = ("a/mirror", "o/fork", "o/fork-of-fork", "o/incomplete", "o/origin")
    assert rows(repos.fork_families(spark, folder)) == sorted(
        [
            ("o/alone", "o/alone", 1, 1),
            *((repo, "a/mirror", 5, 2) for repo in family_repos),
        ]
    )
    assert rows(audits.commits_credited_elsewhere(spark, folder)) == [
        ("a/mirror", "o/origin", 1, 1, 1.0),
        ("o/fork", "o/origin", 1, 2, 0.5),
        ("o/fork-of-fork", "o/fork", 1, 1, 1.0),
    ]


def test_identity_resolution_matches_only_on_email_or_login(spark, tmp_path):
    records = [
        commit_record("a", name="Ann", email="Ann@example.org", login="ANN"),
        commit_record("a", name="A.", email="work@example.org", login="ann"),
        commit_record("b", name="Annie", email="work@example.org"),
        commit_record("c", name="Ann"),
        commit_record("d", name="Bob"),
        commit_record("e", name="Cy", email="ann"),
    ]
    folder = write_export(tmp_path, commit_pages=[response(records), response(records)])
    ann_identity = ("A.", "work@example.org", "ann", 3, 2)
    assert rows(people.contributor_identities(spark, folder)) == [
        ("A.", "work@example.org", "ann", *ann_identity),
        ("Ann", "", "", "Ann", "", "", 1, 1),
        ("Ann", "ann@example.org", "ann", *ann_identity),
        ("Annie", "work@example.org", "", *ann_identity),
        ("Bob", "", "", "Bob", "", "", 1, 1),
        ("Cy", "ann", "", "Cy", "ann", "", 1, 1),
    ]
