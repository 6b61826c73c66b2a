"""Streaming views, each built by replaying the input tables over several micro-batches."""

from pyspark.sql import DataFrame, SparkSession

from repotide.plans.inputs import open_input_landing, open_input_tables
from repotide.sources.scratch import new_scratch_path
from repotide.streaming.landed import CodeChurn, PullRequestState, WeeklyCommits
from repotide.streaming.leaderboard import ReviewerLeaderboard
from repotide.streaming.sessions import CommitSessions
from repotide.streaming.summaries import SummaryChanges
from repotide.streaming.waiting import OverdueReviewAlerts, ReviewTurnaround


def stream_pull_request_state(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest state of each pull request, handling out-of-order responses."""
    view = PullRequestState(spark, new_scratch_path(spark, "pull-request-state"))
    return view.replay(open_input_tables(spark, folder))


def stream_weekly_commits(spark: SparkSession, folder: str) -> DataFrame:
    """Count stored and incoming commits per week, deduplicated by SHA."""
    tables = open_input_tables(spark, folder)
    view = WeeklyCommits(spark, new_scratch_path(spark, "weekly-commits"), seed=tables)
    return view.replay(tables)


def stream_code_churn(spark: SparkSession, folder: str) -> DataFrame:
    """Return lines changed per week. A restated week overwrites its earlier counts."""
    tables = open_input_tables(spark, folder)
    view = CodeChurn(spark, new_scratch_path(spark, "code-churn"), seed=tables)
    return view.replay(tables)


def stream_reviewer_leaderboard(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten reviewers per month by deduplicated review count."""
    view = ReviewerLeaderboard(spark, new_scratch_path(spark, "leaderboard"))
    return view.replay(open_input_tables(spark, folder))


def stream_review_turnaround(spark: SparkSession, folder: str) -> DataFrame:
    """Return review turnaround per repo, even if reviews arrive before their pull requests."""
    view = ReviewTurnaround(spark, new_scratch_path(spark, "turnaround"))
    return view.replay(open_input_tables(spark, folder))


def stream_overdue_review_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Return an alert for each pull request with no qualifying review or merge within 24 hours."""
    view = OverdueReviewAlerts(spark, new_scratch_path(spark, "alerts"))
    return view.replay(open_input_tables(spark, folder))


def stream_commit_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Sessionize each author's commits using a two-hour inactivity gap."""
    view = CommitSessions(spark, new_scratch_path(spark, "sessions"))
    return view.replay(open_input_tables(spark, folder))


def stream_summary_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the updated summary of each repo whose metrics changed, per finished run."""
    tables = open_input_tables(spark, folder)
    view = SummaryChanges(
        spark,
        new_scratch_path(spark, "summaries"),
        open_input_landing(spark, folder),
        tables,
    )
    return view.replay(tables)
