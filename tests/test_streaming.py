"""Test that streaming views are correct after each batch, despite out-of-order data and crashes."""

import os
import random
import shutil
from uuid import uuid4

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from repotide.jobs import ingest
from repotide.operators import volume
from repotide.operators.combine import sum_by_keys
from repotide.schemas import COLLECTION_RUNS, COMMITS, PULL_REQUESTS, REVIEWS
from repotide.sources.landing import Landing
from repotide.sources.store import Store, open_tables
from repotide.sources.streams import file_stream
from repotide.streaming.landed import CodeChurn, PullRequestState, WeeklyCommits
from repotide.streaming.leaderboard import ReviewerLeaderboard
from repotide.streaming.sessions import CommitSessions
from repotide.streaming.summaries import SummaryChanges
from repotide.streaming.waiting import OverdueReviewAlerts, ReviewTurnaround
from tests.awkward import generate_edge_case_tables
from tests.support import (
    make_arrow_table,
    assert_matches_sql,
    at,
    commit,
    pr,
    review,
    rows,
    crash_at_commit,
    write_export,
)

VIEWS = {
    "stream_pull_request_state": PullRequestState,
    "stream_weekly_commits": WeeklyCommits,
    "stream_code_churn": CodeChurn,
    "stream_reviewer_leaderboard": ReviewerLeaderboard,
    "stream_review_turnaround": ReviewTurnaround,
    "stream_overdue_review_alerts": OverdueReviewAlerts,
    "stream_commit_sessions": CommitSessions,
    "stream_summary_changes": SummaryChanges,
}


class Inbox:
    """File stream sources for tests, with one input directory per table."""

    def __init__(self, spark, base_dir, *tables):
        self._folders = {table: base_dir / f"inbox-{table.name}" for table in tables}
        for path in self._folders.values():
            path.mkdir()
        self.streams = [
            file_stream(spark, str(path), t) for t, path in self._folders.items()
        ]

    def deliver(self, table, records):
        """Write a Parquet file atomically by renaming a hidden file, which file streams ignore."""
        staging_path = self._folders[table] / ".arriving"
        pq.write_table(make_arrow_table(table, records), staging_path)
        staging_path.rename(staging_path.with_name(f"{uuid4().hex}.parquet"))
        return self.streams


@pytest.mark.parametrize("name", VIEWS)
def test_view_matches_sql_after_each_batch_despite_crashes(spark, tmp_path, name):
    view_type = VIEWS[name]
    input_tables = VIEWS[name].inputs
    tables = generate_edge_case_tables(seed=7)
    for table in set(input_tables) - {COLLECTION_RUNS}:
        random.Random(0).shuffle(tables[table.name])
    full_export_dir = write_export(tmp_path / "everything", **tables)
    view_args = {
        WeeklyCommits: [open_tables(spark, full_export_dir)],
        CodeChurn: [open_tables(spark, full_export_dir)],
        SummaryChanges: [
            Landing(spark, full_export_dir),
            open_tables(spark, full_export_dir),
        ],
    }.get(view_type, [])
    inbox = Inbox(spark, tmp_path, *input_tables)

    def refresh():
        return view_type(spark, f"{tmp_path}/view", *view_args).refresh(*inbox.streams)

    delivered = {table.name: [] for table in input_tables}
    for quarter, crash_point in enumerate([None, "before", "after", None], start=1):
        for table in input_tables:
            cumulative_rows = tables[table.name][
                : len(tables[table.name]) * quarter // 4
            ]
            inbox.deliver(table, cumulative_rows[len(delivered[table.name]) :])
            delivered[table.name] = cumulative_rows
        if crash_point:
            with crash_at_commit(crash_point), pytest.raises(StreamingQueryException):
                refresh()
        partial_export_dir = write_export(
            tmp_path / f"quarter-{quarter}", **(tables | delivered)
        )
        assert_matches_sql(refresh(), name, partial_export_dir)


def test_summaries_match_store_when_run_markers_arrive_in_reverse_order(
    spark, tmp_path
):
    tables = generate_edge_case_tables(seed=7)
    export_dir = write_export(tmp_path / "export", **tables)
    landing = Landing(spark, write_export(tmp_path / "live"))
    seed = open_tables(spark, export_dir)
    store = Store(spark, f"{tmp_path}/store").create(seed=seed)
    view = SummaryChanges(spark, f"{tmp_path}/view", landing, seed)
    inbox = Inbox(spark, tmp_path, COLLECTION_RUNS)
    markers = tables["collection_runs"]
    for offset in (2, 0):
        write_export(landing.folder, **tables | {"collection_runs": markers[offset:]})
        view.refresh(*inbox.deliver(COLLECTION_RUNS, markers[offset:][:2]))
        snapshot = ingest.load_runs(
            landing, store, landing.finished_runs(), [PULL_REQUESTS, COMMITS]
        )
    prs_df = volume.pull_request_increments(snapshot.pull_requests, "repo")
    expected_df = sum_by_keys(
        ["repo"],
        prs_df,
        volume.count_increments(snapshot.commits, "commit_count", "repo"),
    )
    assert rows(view.current()) == rows(expected_df.select(*view.figures.columns))


def test_alert_is_raised_updated_and_retracted(spark, tmp_path):
    inbox = Inbox(spark, tmp_path, PULL_REQUESTS, REVIEWS)
    view = OverdueReviewAlerts(spark, f"{tmp_path}/view", deadline_seconds=3600)
    due_at = at(hours=1)

    def run_batch(table, *records):
        return rows(view.refresh(*inbox.deliver(table, records)))

    assert run_batch(REVIEWS, review(1, "ann", at(minutes=1))) == []
    assert run_batch(PULL_REQUESTS, pr(1), pr(2, created=due_at)) == []
    assert run_batch(PULL_REQUESTS, pr(3, created=at(minutes=61))) == [
        ("o/a", 1, "ann", due_at, None)
    ]
    assert run_batch(REVIEWS, review(1, "bob", at(hours=2))) == [
        ("o/a", 1, "ann", due_at, at(hours=2))
    ]
    assert run_batch(REVIEWS, review(1, "cy", due_at)) == []


def test_late_arriving_commit_merges_two_sessions(spark, tmp_path):
    inbox = Inbox(spark, tmp_path, COMMITS)
    view = CommitSessions(spark, f"{tmp_path}/view")
    commits = [
        commit(1, at(hours=0)),
        commit(2, at(hours=4), repo="o/b"),
        commit(3, at(hours=5)),
    ]
    assert len(rows(view.refresh(*inbox.deliver(COMMITS, commits)))) == 2
    merged_df = view.refresh(*inbox.deliver(COMMITS, [commit(4, at(hours=2))]))
    assert rows(merged_df) == [("Ann", at(hours=0), at(hours=5), 4, 2)]


def test_file_with_old_modification_time_is_processed(spark, tmp_path):
    inbox = Inbox(spark, tmp_path, COMMITS)
    view = CommitSessions(spark, f"{tmp_path}/view")
    view.refresh(*inbox.deliver(COMMITS, [commit(1)]))
    restored_path = tmp_path / "inbox-commits/restored.parquet"
    pq.write_table(make_arrow_table(COMMITS, [commit(2)]), restored_path)
    os.utime(restored_path, (86_400, 86_400))
    assert rows(view.refresh(*inbox.streams).select("commit_count")) == [(2,)]


def test_running_view_processes_new_files(spark, tmp_path):
    inbox = Inbox(spark, tmp_path, REVIEWS)
    view = ReviewerLeaderboard(spark, f"{tmp_path}/v", k=1)
    query = view.start(*inbox.streams, every="100 milliseconds")
    try:
        for login, pr_numbers in (("bob", [1]), ("bob", [1]), ("cy", [1, 2])):
            inbox.deliver(
                REVIEWS, [review(number, login, at(days=1)) for number in pr_numbers]
            )
            query.processAllAvailable()
            assert rows(view.result()) == [("2026-01", 1, login, len(pr_numbers))]
    finally:
        query.stop()


def test_view_cannot_resume_with_different_config(spark, tmp_path):
    CommitSessions(spark, str(tmp_path), gap_seconds=60)
    with pytest.raises(ValueError, match="gap_seconds"):
        CommitSessions(spark, str(tmp_path), gap_seconds=61)


def test_view_cannot_resume_without_checkpoint(spark, tmp_path):
    streams = Inbox(spark, tmp_path, COMMITS).deliver(COMMITS, [commit(1)])
    CommitSessions(spark, f"{tmp_path}/view").refresh(*streams)
    shutil.copytree(
        tmp_path / "view", tmp_path / "copy", ignore=shutil.ignore_patterns("_prog*")
    )
    with pytest.raises(FileNotFoundError, match="_progress"):
        CommitSessions(spark, f"{tmp_path}/copy").refresh(*streams)


def test_live_stream_continues_after_multi_batch_replay(spark, tmp_path):
    history_dir = write_export(
        tmp_path / "history", commits=[commit(i, at(hours=i)) for i in range(8)]
    )
    view = CommitSessions(spark, f"{tmp_path}/view")
    replayed_df = view.replay(open_tables(spark, history_dir), batches=4)
    assert rows(replayed_df.select("commit_count")) == [(8,)]
    assert view.store.snapshot().facts["batch_id"] == 3
    live_streams = Inbox(spark, tmp_path, COMMITS).deliver(
        COMMITS, [commit(8, at(hours=8))]
    )
    assert rows(view.refresh(*live_streams)) == [
        ("Ann", at(hours=0), at(hours=8), 9, 1)
    ]
