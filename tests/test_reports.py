"""Test the published JSON reports against hand-calculated values."""

import json

import pytest

from repotide.jobs import publish, publish_owners
from repotide.operators import rendering
from repotide.plans.loading import collect_and_publish_reports
from repotide.plans.sql import load_statement
from repotide.schemas import STORE_TABLES
from repotide.scope import Scope
from repotide.sources.store import Store, open_tables
from tests.support import (
    SimulatedCrash,
    at,
    commit,
    pr,
    review,
    rows,
    crash_at_commit,
    write_export,
)


@pytest.fixture(scope="module")
def state(spark, tmp_path_factory):
    export_dir = write_export(
        tmp_path_factory.mktemp("store"),
        pull_requests=[
            pr(1, merged=at(hours=4, seconds=-1)),
            pr(2, merged=at(hours=4)),
            pr(3, author="bob", merged=at(hours=24)),
            pr(4, author="", merged=at(hours=168)),
            pr(1, "o/b", "deps[bot]"),
            pr(1, "o/c", "bob", merged=at(hours=-1)),
        ],
        reviews=[
            review(1, "ann", at(minutes=10)),
            review(1, "CI[BOT]", at(minutes=20)),
            review(1, "bob", at(minutes=30), "DISMISSED"),
            review(1, "bob", at(hours=1)),
            review(2, "Ann", at(hours=2), "CHANGES_REQUESTED"),
            review(3, "cy", None),
            review(3, "ann", at(hours=9)),
            review(4, "unknown", at(hours=3), "COMMENTED"),
            review(4, "cy", None, "PENDING"),
            review(99, "bob", at(hours=1)),
            review(1, "ann", at(minutes=615), repo="o/b"),
            review(1, "cy", None, repo="o/c"),
        ],
        commits=[
            commit("a", at(days=3, hours=23)),
            commit("b", at(days=4)),
            commit("c", at(days=4, minutes=59), author=""),
        ],
        weekly_code_stats=[
            ("o/a", 259200, 2**32, 1),
            ("o/b", 259200, 1, 2),
            ("o/c", 262800, 0, 0),
        ],
    )
    return open_tables(spark, export_dir)


def documents(snapshot):
    return {
        name: json.loads(text)
        for name, _, text in rows(publish.read_published_pages(snapshot))
    }


def make_count_records(field, counts):
    return [{field: name, "count": count} for name, count in counts.items()]


def test_publishes_all_seven_reports(state, tmp_path):
    review_counts = {"ann": 3, "bob": 3, "cy": 3, "Ann": 1}
    assert documents(
        publish.publish_reports(state, str(tmp_path), tz="Asia/Tokyo")
    ) == {
        "summary": {"pr_count": 6, "commit_count": 3, "avg_lead_time_hours": 39.8},
        "timeseries": {
            "weekly_commits": make_count_records(
                "week", {"2026-W00": 1, "2026-W01": 2}
            ),
            "reviewer_activity": make_count_records(
                "reviewer", {**review_counts, "CI[BOT]": 1, "unknown": 1}
            ),
        },
        "heatmap": [
            {"dow": 1, "hour": 8, "count": 1},
            {"dow": 1, "hour": 9, "count": 2},
        ],
        "pr-distribution": make_count_records(
            "bucket", {"0-4h": 2, "4-12h": 1, "1-3d": 1, "7d+": 1}
        ),
        "review-turnaround": {
            "avg_hours": 6.2,
            "by_repo": [
                {"repo": "o/a", "avg_hours": 2.0},
                {"repo": "o/b", "avg_hours": 10.3},
            ],
        },
        "code-churn": [
            {"week": "1970-01-04", "additions": 2**32 + 1, "deletions": 3},
            {"week": "1970-01-04", "additions": 0, "deletions": 0},
        ],
        "contributors": {
            "commits": make_count_records("author", {"Ann": 2, "": 1}),
            "prs": make_count_records("author", {"ann": 2, "bob": 2, "deps[bot]": 1}),
            "reviews": make_count_records("reviewer", {**review_counts, "unknown": 1}),
        },
    }


def test_empty_store_publishes_zeros_and_empty_lists(spark, tmp_path):
    empty_snapshot = Store(spark, f"{tmp_path}/store").create().snapshot()
    assert documents(publish.publish_reports(empty_snapshot, f"{tmp_path}/site")) == {
        "summary": {"pr_count": 0, "commit_count": 0, "avg_lead_time_hours": 0},
        "timeseries": {"weekly_commits": [], "reviewer_activity": []},
        "heatmap": [],
        "pr-distribution": [],
        "review-turnaround": {"avg_hours": 0, "by_repo": []},
        "code-churn": [],
        "contributors": {"commits": [], "prs": [], "reviews": []},
    }


def test_failed_publish_preserves_previous_version(spark, state, tmp_path):
    published_snapshot = publish.publish_reports(state, f"{tmp_path}/site")
    expected = documents(published_snapshot)
    with crash_at_commit("before"), pytest.raises(SimulatedCrash):
        publish.publish_reports(state, f"{tmp_path}/site", tz="Asia/Tokyo")
    assert documents(open_tables(spark, f"{tmp_path}/site")) == expected


def test_dashboard_panels_are_in_display_order(state, tmp_path):
    publish.write_dashboard(state, str(tmp_path))

    def read_panel(name):
        data_points = json.loads((tmp_path / name / "page-00001.json").read_text())
        return [tuple(point.values()) for point in data_points]

    assert read_panel("cards") == [
        ("pr_count", 6, None),
        ("commit_count", 3, None),
        ("avg_lead_time_hours", 39.8, None),
    ]
    assert read_panel("weeks") == [("2026-W00", 1, None), ("2026-W01", 2, None)]
    assert read_panel("reviewers")[::5] == [("ann", 3, 3 / 12), ("unknown", 1, 1 / 12)]
    assert [label for label, _, _ in read_panel("lead_times")] == [
        "0-4h",
        "4-12h",
        "1-3d",
        "7d+",
    ]
    assert len(read_panel("heatmap")) == 168
    assert read_panel("heatmap")[22:25] == [
        ("Sun 22:00", 0, 0.05),
        ("Sun 23:00", 1, 0.575),
        ("Mon 00:00", 2, 1.0),
    ]


def test_paginates_long_lists_into_complete_documents(state, tmp_path, monkeypatch):
    monkeypatch.setattr(rendering, "PAGE_ROWS", 1)

    def write_and_read_pages(report):
        report.write(state, f"{tmp_path}/{report.name}")
        files = sorted((tmp_path / report.name).glob("page-*.json"))
        return [json.loads(file.read_text()) for file in files]

    assert write_and_read_pages(publish.REVIEW_TURNAROUND) == [
        {"avg_hours": 6.2, "by_repo": [{"repo": "o/a", "avg_hours": 2.0}]},
        {"avg_hours": 6.2, "by_repo": [{"repo": "o/b", "avg_hours": 10.3}]},
    ]
    churn_pages = write_and_read_pages(publish.CODE_CHURN)
    assert [[week["deletions"] for week in page] for page in churn_pages] == [[3], [0]]
    expected_entries = [{"file": f"page-0000{page}.json", "rows": 1} for page in (1, 2)]
    index = json.loads((tmp_path / "code-churn/index.json").read_text())
    assert index == {"rows": 2, "pages": expected_entries}


def test_owner_pages_match_reports_filtered_by_owner(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(rendering, "PAGE_ROWS", 2)
    monkeypatch.setattr(publish_owners, "OWNERS_PER_SHELF", 1)
    repos = ["o/a", "o/b", "o/c", "o-x/a", "o"]
    export_dir = write_export(
        tmp_path / "export",
        pull_requests=[
            pr(1, repo, merged=at(hours=9 * n)) for n, repo in enumerate(repos)
        ],
        reviews=[
            review(1, "bob", at(hours=n), repo=repo) for n, repo in enumerate(repos)
        ],
        commits=[commit(n, at(days=9 * n), repo=repo) for n, repo in enumerate(repos)],
        weekly_code_stats=[("lines/only", 0, 1, 2)],
    )
    snapshot = open_tables(spark, export_dir)
    owner_reports = publish_owners.publish_owner_reports(snapshot, f"{tmp_path}/owners")
    for owner in ("o", "lines"):
        scoped_reports = publish.publish_reports(
            snapshot.within(Scope(owner)), f"{tmp_path}/{owner}"
        )
        pages_df = publish_owners.read_owner_pages(owner_reports, owner)
        assert rows(
            pages_df.selectExpr("replace(report, '_', '-')", "page", "json")
        ) == rows(publish.read_published_pages(scoped_reports))
    assert rows(publish_owners.read_owner_pages(owner_reports, "nobody")) == []
