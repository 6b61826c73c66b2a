"""Streaming views that process landed responses without waiting for their run to finish.

Records are ordered by run, response and position, so results do not depend on delivery order.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repotide.functions.times import date_label
from repotide.operators import merge, normalize
from repotide.operators.combine import sum_by_keys
from repotide.operators.volume import commits_per_week, count_increments
from repotide.schemas import (
    ARRIVAL_ORDER,
    CODE_FREQUENCY_PAGES,
    COMMIT_PAGES,
    COMMITS,
    PULL_PAGES,
    PULL_REQUESTS,
    WEEKLY_CODE_STATS,
    Table,
)
from repotide.sources.pages import page_entries
from repotide.sources.scratch import Workspace
from repotide.sources.store import Update
from repotide.streaming.view import LiveView

_ARRIVAL_DDL = "run_at timestamp, response_id bigint, position int"
_AUTO_BUCKETED_SCAN_SETTING = "spark.sql.sources.bucketing.autoBucketedScan.enabled"


class PullRequestState(LiveView):
    """The latest state of each pull request in a `pull_pages` stream.

    The merge is a plain aggregation, so Spark manages the state and emits the changed rows.
    """

    inputs = (PULL_PAGES,)
    output = Table(
        "pull_request_state",
        "repo string, number bigint, title string, author string, created_at timestamp,"
        " merged_at timestamp, last_run_at timestamp, sightings bigint",
        key=PULL_REQUESTS.key,
        upserted=True,
    )
    output_mode = "update"

    def events(self, responses_df: DataFrame) -> DataFrame:
        records_df = normalize.normalize_pull_requests(
            page_entries(responses_df, PULL_PAGES)
        )
        latest_df = merge.latest_pull_requests(records_df.filter("complete"))
        return latest_df.withColumnRenamed("run_at", "last_run_at").select(
            *self.output.columns
        )

    def apply(self, batch_df: DataFrame, update: Update, workspace: Workspace) -> None:
        update.add(self.output, batch_df)


class WeeklyCommits(LiveView):
    """Weekly commit counts from the seed and a `commit_pages` stream, deduplicated by SHA.

    If an earlier record for a SHA arrives with a different date, the commit moves to that week.
    """

    inputs = (COMMIT_PAGES,)
    output = Table("weekly_commits", "week string, count bigint, new_count bigint")
    landed = Table(
        "landed_commits",
        f"sha string, committed_at timestamp, {_ARRIVAL_DDL}",
        key=COMMITS.key,
        upserted=True,
    )
    state = (COMMITS, landed)

    def initialize(self, update: Update) -> None:
        seed_counts_df = commits_per_week(update.before.commits)
        update.replace(self.output, seed_counts_df.withColumn("new_count", F.lit(0)))

    def events(self, responses_df: DataFrame) -> DataFrame:
        return normalize.normalize_commits(page_entries(responses_df, COMMIT_PAGES))

    def apply(self, batch_df: DataFrame, update: Update, workspace: Workspace) -> None:
        existing_df = update.joinable(self.landed).select(
            "sha",
            F.struct(*ARRIVAL_ORDER).alias("held"),
            F.col("committed_at").alias("moved_from"),
        )
        changes_df = workspace.save(
            merge.first_commits(batch_df)
            .join(update.joinable(COMMITS), "sha", "left_anti")
            .join(existing_df, "sha", "left")
            .filter(F.isnull("held") | (F.struct(*ARRIVAL_ORDER) < F.col("held")))
            .select(*self.landed.columns, "moved_from")
        )
        update.add(self.landed, changes_df)
        superseded_df = changes_df.select(
            F.col("moved_from").alias("committed_at")
        ).dropna()
        deltas_df = commits_per_week(changes_df).unionByName(
            commits_per_week(superseded_df).withColumn("count", -F.col("count"))
        )
        totals_df = sum_by_keys(
            ["week"],
            update.read(self.output),
            deltas_df.withColumn("new_count", F.col("count")),
        )
        update.replace(self.output, totals_df.filter(F.col("count") > 0))


class CodeChurn(LiveView):
    """Weekly line changes across all repos, seeded and then updated from `code_frequency_pages`."""

    inputs = (CODE_FREQUENCY_PAGES,)
    output = Table(
        "code_churn",
        "week_ts bigint, week string, additions bigint, deletions bigint, repo_count bigint",
    )
    # Seed rows have null arrival columns, so any streamed record with the same key replaces them.
    weeks = Table(
        WEEKLY_CODE_STATS.name,
        f"{WEEKLY_CODE_STATS.ddl}, {_ARRIVAL_DDL}",
        key=WEEKLY_CODE_STATS.key,
        upserted=True,
        restated=True,
    )
    state = (weeks,)
    _counts = ("additions", "deletions")

    def initialize(self, update: Update) -> None:
        self._add(
            update,
            count_increments(
                update.read(self.weeks), "repo_count", "week_ts", *self._counts
            ),
        )

    def events(self, responses_df: DataFrame) -> DataFrame:
        return normalize.normalize_code_frequency(
            page_entries(responses_df, CODE_FREQUENCY_PAGES)
        )

    def apply(self, batch_df: DataFrame, update: Update, workspace: Workspace) -> None:
        # Force bucketed scans, or Spark ignores the bucketing of the saved changes and reshuffles
        # them into the same buckets. This only affects the streaming query's cloned session.
        batch_df.sparkSession.conf.set(_AUTO_BUCKETED_SCAN_SETTING, "false")
        join_key = list(self.weeks.key)
        arrival_order = F.struct(*ARRIVAL_ORDER)
        existing_df = update.joinable(self.weeks).select(
            *join_key,
            F.struct(arrival_order.alias("arrival"), *self._counts).alias("held"),
        )
        changes_df = workspace.save(
            merge.latest_weekly_stats(batch_df)
            .join(existing_df, join_key, "left")
            .filter(
                F.isnull("held.arrival.run_at")
                | (arrival_order > F.col("held.arrival"))
            ),
            key=join_key,
            buckets=update.state().buckets(self.weeks),
        )
        update.add(self.weeks, changes_df)
        deltas = (
            (F.col(name) - F.coalesce(f"held.{name}", F.lit(0))).alias(name)
            for name in self._counts
        )
        is_new = F.isnull("held").cast("int").alias("repo_count")
        self._add(
            update,
            workspace.without_buckets(changes_df).select("week_ts", *deltas, is_new),
        )

    def _add(self, update: Update, deltas_df: DataFrame) -> None:
        totals_df = sum_by_keys(
            ["week_ts"], update.read(self.output).drop("week"), deltas_df
        )
        update.replace(self.output, totals_df.withColumn("week", date_label("week_ts")))
