"""Test query boundary conditions against hand-calculated results."""

from datetime import date

import pytest

from repotide.plans.catalog import QUERIES
from tests.support import (
    NEW_YEAR,
    at,
    commit,
    commit_record,
    pr,
    pull_record,
    response,
    review,
    rows,
    write_export,
)

DAY = 86_400
LATER, LAST = at(days=1), at(days=2)


@pytest.fixture
def result(spark, tmp_path):
    return lambda name, **tables: rows(
        QUERIES[name](spark, write_export(tmp_path, **tables))
    )


def test_requests_to_retry(result):
    pull_pages = [
        *(
            response("[]", page_no=1),
            response("", LATER, status=502),
            response("[", LAST),
        ),
        *(response("", status=403, page_no=2), response("[]", page_no=2)),
        *(response("", status=502, page_no=3), response("[]", LAST, page_no=3)),
        response("", status=403, page_no=4),
    ]
    stats_pages = [
        *(
            response("{}", repo="o/counting", status=202),
            response("[]", repo="o/counting"),
        ),
        response(None, repo="o/empty", status=204),
        *(
            response([[0, 1, -1]], repo="o/slow"),
            response("{}", LAST, "o/slow", status=202),
        ),
    ]
    assert result(
        "requests_to_retry", pull_pages=pull_pages, code_frequency_pages=stats_pages
    ) == [
        ("o/a", "pull_pages", None, 1, NEW_YEAR, 2, 200, "bad_body"),
        ("o/a", "pull_pages", None, 4, None, 1, 403, "rate_limited"),
        ("o/counting", "code_frequency_pages", None, None, None, 1, 200, "no_weeks"),
        ("o/slow", "code_frequency_pages", None, None, NEW_YEAR, 1, 202, "not_ready"),
    ]


def test_collection_health(result):
    assert result(
        "collection_health",
        collection_runs=[(NEW_YEAR, 30)],
        pull_pages=[
            response("{}", status=403),
            response([{}, {}]),
            response("[{}", page_no=2),
        ],
        review_pages=[response("[]"), response(None, pr_number=2, saved_at=LAST)],
        code_frequency_pages=[response("[]"), response([[0, 1, -1]], LATER)],
    ) == [
        (NEW_YEAR, "o/a", True, 6, 1, 3, 2, 2, False, LAST),
        (LATER, "o/a", False, 1, 0, 1, 1, 0, True, LATER),
    ]


def test_pull_request_history(result):
    titles_by_day = {
        0: ["draft", "a"],
        2: ["a"],
        3: ["b"],
        4: ["a"],
        9: ["of an unfinished run"],
    }
    pages = [
        response([pull_record(1, title=title) for title in titles], at(days=day))
        for day, titles in titles_by_day.items()
    ]
    runs = [(at(days=day), 30) for day in range(5)]
    assert result("pull_request_history", collection_runs=runs, pull_pages=pages) == [
        ("o/a", 1, 1, "a", "ann", None, NEW_YEAR, at(days=3)),
        ("o/a", 1, 2, "b", "ann", None, at(days=3), at(days=4)),
        ("o/a", 1, 3, "a", "ann", None, at(days=4), None),
    ]


def test_reconciliation(result):
    run = at(days=30)
    stored_prs = [
        pr(1, merged=LATER),
        pr(2),
        pr(3, created=at(seconds=-1)),
        pr(1, "o/b"),
        pr(1, "o/c"),
    ]
    api_prs = [
        pull_record(1, login="first"),
        pull_record(1, title="new"),
        pull_record(4),
        {},
    ]
    assert result(
        "reconcile_store_with_responses",
        collection_runs=[(run, 30)],
        pull_requests=stored_prs,
        pull_pages=[
            response(api_prs, run),
            response([], run, "o/b"),
            response("[", run, "o/c"),
        ],
        commits=[commit("a")],
        commit_pages=[response([commit_record("a", name="A.")], run, "fork/a")],
    ) == [
        ("commits", "o/a", "a", "author", "Ann", "A."),
        ("pull_requests", "o/a", "1", "merged_at", "2026-01-02T00:00:00Z", None),
        ("pull_requests", "o/a", "1", "title", "t", "new"),
        ("pull_requests", "o/a", "2", "not_listed", None, None),
        ("pull_requests", "o/a", "4", "not_stored", None, None),
        ("pull_requests", "o/b", "1", "not_listed", None, None),
    ]


def test_merge_progress_curve(result):
    prs = [
        pr(1, merged=at(seconds=-5)),
        pr(2, merged=at(days=1)),
        pr(3, created=at(days=3)),
        pr(4, merged=at(days=1, seconds=1)),
        pr(5, merged=at(days=4)),
    ]
    assert result("merge_progress_curve", pull_requests=prs) == [
        ("o/a", 0, 5, 1, pytest.approx(0.2)),
        ("o/a", 1, 4, 1, pytest.approx(0.4)),
        ("o/a", 2, 2, 1, pytest.approx(0.7)),
        ("o/a", 4, 1, 1, 1.0),
    ]


def test_lookback_blind_spots(result):
    prs = [pr(days, merged=at(days=days)) for days in (10, 30, 80)]
    prs += [pr(1), pr(1, "o/b", merged=LAST)]
    assert result("lookback_blind_spots", pull_requests=prs) == [
        ("o/a", 30, 3, 1, 960, 480)
    ]


def test_review_coverage_at_merge(result):
    changes_requested = "CHANGES_REQUESTED"
    reviews = [
        *(review(1, "bob", NEW_YEAR), review(1, "bob", NEW_YEAR, changes_requested)),
        *(review(2, "bob", NEW_YEAR, changes_requested), review(2, "bob", LATER)),
        *(review(3, "bob", NEW_YEAR), review(3, "bob", LATER, "COMMENTED")),
        *(
            review(4, "bob", NEW_YEAR, "COMMENTED"),
            review(4, "bob", at(days=1, seconds=1)),
        ),
        *(
            review(5, "ann", NEW_YEAR),
            review(5, "ci[BOT]", NEW_YEAR),
            review(5, "bob", None),
        ),
    ]
    prs = [*(pr(number, merged=LATER) for number in range(1, 6)), pr(6)]
    actual = result("review_coverage_at_merge", pull_requests=prs, reviews=reviews * 2)
    assert actual == [("o/a", 5, 1, 2, 1, 1, 0.4)]


def test_review_backlog_daily(result):
    prs = [
        pr(1),
        pr(2, created=at(hours=12), merged=at(days=2, seconds=1)),
        pr(3, merged=NEW_YEAR),
    ]
    reviews = [
        review(1, "bob", LAST),
        review(1, "cy", None),
        review(1, "ann", NEW_YEAR),
    ]
    assert result(
        "review_backlog_daily", pull_requests=[*prs, pr(1, "o/b")], reviews=reviews
    ) == [
        ("o/a", date(2026, 1, 1), 1, 0),
        ("o/a", date(2026, 1, 2), 2, DAY),
        ("o/a", date(2026, 1, 3), 1, 1.5 * DAY),
        *(("o/b", date(2026, 1, day + 1), 1, day * DAY) for day in range(30)),
    ]


def test_churn_spikes(result):
    churn = [1, 2, 3, 4, 0, 5, 6, 7, 900, 45, 54]
    stats = [
        ("o/a", week, lines // 2, lines - lines // 2)
        for week, lines in enumerate(churn)
    ]
    assert result("churn_spikes", weekly_code_stats=stats) == [("o/a", 9, 45, 4.5, 10)]


def test_commit_streaks(result):
    timestamps = [
        NEW_YEAR,
        at(days=1, seconds=-1),
        LATER,
        at(days=5),
        at(days=6),
        at(days=8),
    ]
    commits = [
        *(commit(sha, ts) for sha, ts in enumerate(timestamps)),
        commit("x", author=""),
    ]
    assert result("commit_streaks", commits=commits) == [
        ("", 1, 1, date(2026, 1, 1), 0),
        ("Ann", 5, 2, date(2026, 1, 1), 3),
    ]


def test_newcomer_experience(result):
    prs = [pr(3, merged=LATER), pr(4), pr(1, created=LATER)]
    prs += [pr(7, author=""), pr(8, author="a[bot]")]
    reviews = [
        review(3, "bob", LATER),
        review(3, "cy", None),
        review(4, "bob", at(hours=3)),
    ]
    reviews += [review(1, "bob", at(hours=22)), review(1, "ann", NEW_YEAR)]
    assert result("newcomer_experience", pull_requests=prs, reviews=reviews) == [
        ("o/a", "first", 1, 1, 0, None),
        ("o/a", "later", 2, 0, 2, 0.5),
    ]


# NEW_YEAR (2026-01-01) is a Thursday, so the next week starts four days later.
PR_OUTCOME_TABLES = {
    "pull_requests": [
        *(pr(1, merged=at(days=4)), pr(2, merged=at(days=-9))),
        *(pr(3), pr(4), pr(5), pr(6), pr(3, repo="o/b")),
    ],
    "pull_request_closures": [
        *(("o/a", 1, LATER), ("o/a", 1, at(days=4)), ("o/a", 1, at(days=30))),
        *(("o/a", 3, NEW_YEAR), ("o/a", 3, NEW_YEAR), ("o/a", 3, at(days=18))),
        *(("o/a", 4, None), ("o/a", 5, at(seconds=-1)), ("o/a", 99, LATER)),
    ],
}


def test_pull_request_outcomes(result):
    assert result("pull_request_outcomes", **PR_OUTCOME_TABLES) == [
        ("o/a", 1, "merged", NEW_YEAR, at(days=4), 1),
        ("o/a", 2, "merged", NEW_YEAR, at(days=-9), 0),
        ("o/a", 3, "abandoned", NEW_YEAR, at(days=18), 1),
        ("o/a", 4, "abandoned", NEW_YEAR, None, 0),
        ("o/a", 5, "abandoned", NEW_YEAR, None, 0),
        ("o/a", 6, "open", NEW_YEAR, None, 0),
        ("o/b", 3, "open", NEW_YEAR, None, 0),
    ]


def test_abandoned_work_by_repo(result):
    reviews = [
        *(review(3, "bob", LATER), review(3, "bob", LATER), review(3, "cy", None)),
        *(review(4, "ann", LATER), review(5, "ci[bot]", LATER)),
        *(review(1, "bob", LATER), review(6, "bob", LATER)),
    ]
    assert result("abandoned_work_by_repo", reviews=reviews, **PR_OUTCOME_TABLES) == [
        ("o/a", 2, 3, 1, 0.6, 18 * 24.0, 2, 2),
        ("o/b", 0, 0, 1, None, None, 0, 0),
    ]


def test_open_pull_requests_weekly(result):
    assert result("open_pull_requests_weekly", **PR_OUTCOME_TABLES) == [
        ("o/a", date(2025, 12, 29), 6, 1, 2, 3),
        ("o/a", date(2026, 1, 5), 0, 1, 0, 2),
        ("o/a", date(2026, 1, 19), 0, 0, 1, 1),
        ("o/b", date(2025, 12, 29), 1, 0, 0, 1),
    ]
