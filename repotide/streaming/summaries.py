"""Change feed of per-repo summary metrics for each finished run."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from repotide.concurrency import run_concurrently
from repotide.jobs.ingest import Batch
from repotide.jobs.parts import get_missing_parts, record_parts
from repotide.operators import merge
from repotide.operators.combine import sum_by_keys
from repotide.operators.turnaround import PR_KEY
from repotide.operators.volume import pull_request_increments, count_increments
from repotide.schemas import COLLECTION_RUNS, COMMITS, PULL_REQUESTS, Table
from repotide.sources.landing import Landing
from repotide.sources.scratch import Workspace
from repotide.sources.store import Snapshot, Update
from repotide.streaming.refresh import get_runs_to_ingest
from repotide.streaming.view import LiveView, accumulate

_METRICS = ("pr_count", "merged_count", "commit_count", "lead_seconds")
_METRICS_DDL = ", ".join(f"{name} bigint" for name in _METRICS)


class SummaryChanges(LiveView):
    """Updated metrics for the repos changed by each run in a marker stream.

    The seed is aggregated once. Metrics are then updated incrementally, with all runs in a batch
    processed in one pass. A run whose marker arrives late inserts previously unseen records but
    never overwrites data from a newer run.
    """

    inputs = (COLLECTION_RUNS,)
    output = Table("summary_changes", f"run_at timestamp, repo string, {_METRICS_DDL}")
    figures = Table(
        "summaries", f"repo string, {_METRICS_DDL}", key=("repo",), upserted=True
    )
    # `seen_at` is the latest run that listed the pull request. It is null for seed rows.
    timings = Table(
        PULL_REQUESTS.name,
        "repo string, number bigint, created_at timestamp, merged_at timestamp, seen_at timestamp",
        key=PULL_REQUESTS.key,
        upserted=True,
    )
    state = (figures, timings, COMMITS)

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        landing: Landing,
        seed: Snapshot | None = None,
    ):
        super().__init__(spark, path, seed)
        self._landing = landing

    def initialize(self, update: Update) -> None:
        seed_metrics = _aggregate_metrics(
            update.read(self.timings), update.read(COMMITS), "repo"
        )
        update.replace(self.figures, sum_by_keys(["repo"], *seed_metrics))

    def events(self, markers_df: DataFrame) -> DataFrame:
        return markers_df

    def apply(self, batch_df: DataFrame, update: Update, workspace: Workspace) -> None:
        parts = get_missing_parts(
            update.before, PULL_REQUESTS, get_runs_to_ingest(self._landing, batch_df)
        )
        if not parts:
            return

        def materialize_and_add(table: Table, df: DataFrame) -> DataFrame:
            df = workspace.save(df)
            update.add(table, df)
            return df

        run_batch = Batch(self._landing, parts)
        latest_prs_df = _get_latest_pull_requests(
            update.joinable(self.timings), run_batch.pull_requests()
        )
        existing_df = update.joinable(COMMITS)
        new_commits_df = merge.first_commits(run_batch.commits()).join(
            existing_df, "sha", "left_anti"
        )
        tasks = [
            partial(materialize_and_add, self.timings, latest_prs_df),
            partial(materialize_and_add, COMMITS, new_commits_df),
        ]
        prs_df, commits_df = run_concurrently(self.store.spark, tasks)
        changes_df = update.add(
            self.output,
            accumulate(
                update, self.figures, _compute_cumulative_deltas(prs_df, commits_df)
            ),
        )
        latest_df = changes_df.groupBy("repo").agg(
            F.max_by(F.struct(*_METRICS), "run_at").alias("latest")
        )
        update.add(self.figures, latest_df.select("repo", "latest.*"))
        record_parts(update, PULL_REQUESTS, parts)

    def current(self) -> DataFrame:
        """Return the current metrics for every repo."""
        return self.store.snapshot().read(self.figures)


def _get_latest_pull_requests(
    existing_df: DataFrame, records_df: DataFrame
) -> DataFrame:
    """Return the latest row per pull request in `records_df`, with its transitions in `steps`."""
    order_in_run = F.struct("response_id", "position")
    run_window = Window.partitionBy(*PR_KEY).orderBy("run_at")
    merge_state = F.struct("merged_at")
    previous_df = existing_df.select(
        *PR_KEY,
        "seen_at",
        F.col("created_at").alias("stored_at"),
        merge_state.alias("stored"),
    )
    transition = F.when(
        ~F.col("now").eqNullSafe(F.col("was")), F.struct("run_at", "was", "now")
    )
    return (
        records_df.groupBy(*PR_KEY, "run_at")
        .agg(
            F.min_by("created_at", order_in_run).alias("dated"),
            F.max_by(merge_state, order_in_run).alias("now"),
        )
        .join(previous_df, PR_KEY, "left")
        .filter(F.isnull("seen_at") | (F.col("run_at") > F.col("seen_at")))
        .withColumn(
            "created_at", F.coalesce("stored_at", F.first("dated").over(run_window))
        )
        .withColumn("was", F.coalesce(F.lag("now").over(run_window), "stored"))
        .groupBy(*PR_KEY, "created_at")
        .agg(
            F.max_by("now.merged_at", "run_at").alias("merged_at"),
            F.max("run_at").alias("seen_at"),
            F.collect_list(transition).alias("steps"),
        )
    )


def _compute_cumulative_deltas(prs_df: DataFrame, commits_df: DataFrame) -> DataFrame:
    """Return cumulative deltas within the batch for each run that changes a repo's metrics."""
    keys = ["repo", "run_at"]
    transitions_df = prs_df.select("repo", "created_at", F.inline("steps"))
    added_df = transitions_df.select(*keys, "created_at", "now.*")
    superseded_df = transitions_df.filter(F.isnotnull("was")).select(
        *keys, "created_at", "was.*"
    )
    reversals_df = pull_request_increments(superseded_df, *keys)
    reversals_df = reversals_df.withColumns(
        {name: -F.col(name) for name in reversals_df.columns if name not in keys}
    )
    cumulative_window = Window.partitionBy("repo").orderBy("run_at")
    return (
        sum_by_keys(
            keys, *_aggregate_metrics(added_df, commits_df, *keys), reversals_df
        )
        .filter(F.greatest(*(F.col(name) != 0 for name in _METRICS)))
        .withColumns({name: F.sum(name).over(cumulative_window) for name in _METRICS})
    )


def _aggregate_metrics(
    prs_df: DataFrame, commits_df: DataFrame, *keys: str
) -> tuple[DataFrame, DataFrame]:
    return pull_request_increments(prs_df, *keys), count_increments(
        commits_df, "commit_count", *keys
    )
