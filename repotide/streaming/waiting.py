"""Live views of time to first review, built from separate `pull_requests` and `reviews` streams.

Events may arrive out of order with unbounded delay. Instead of buffering both sides of a join, the
views keep one fixed-size state row per pull request: its attributes and two earliest responders.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from repotide.functions.durations import report_hours
from repotide.functions.times import HOUR, add_seconds, seconds_between
from repotide.operators.combine import sum_by_keys, union_by_name
from repotide.operators.turnaround import (
    PR_KEY,
    drop_undated_reviews,
    earliest_responders,
    first_response_time,
    response_times,
)
from repotide.schemas import PULL_REQUESTS, REVIEWS, Table
from repotide.sources.scratch import Workspace
from repotide.sources.store import RETRACTED, Update
from repotide.streaming.view import LiveView, accumulate

WAITS = Table(
    "waits",
    "repo string, number bigint, author string, created_at timestamp, merged_at timestamp,"
    " leader string, leader_second bigint, runner_up_second bigint",
    key=tuple(PR_KEY),
    upserted=True,
)

_PR_COLUMNS = ("merged_at", "created_at", "author")


def _union_prs_and_reviews(prs: DataFrame, reviews: DataFrame) -> DataFrame:
    return union_by_name(
        prs.select(*PR_KEY, F.struct(*_PR_COLUMNS).alias("facts")),
        response_times(reviews),
    )


def _upsert_waits(batch: DataFrame, update: Update, workspace: Workspace) -> DataFrame:
    """Upsert a batch into `WAITS` and return the affected rows, with previous values in `was`."""
    batch = workspace.cache(batch)
    prs = (
        batch.filter(F.isnotnull("facts"))
        .groupBy(*PR_KEY)
        .agg(F.max("facts").alias("facts"))
    )
    responders = earliest_responders(batch.filter(F.isnotnull("reviewer")))
    state_struct = F.struct(*_PR_COLUMNS, "leader", "leader_second", "runner_up_second")
    previous_state = update.joinable(WAITS).select(*PR_KEY, state_struct.alias("was"))

    batch_first = F.when(F.isnotnull("leader"), F.struct("leader_second", "leader"))
    previous_first = F.when(
        F.isnotnull("was.leader"), F.struct("was.leader_second", "was.leader")
    )
    first_responder = F.least(batch_first, previous_first)
    # If the batch and stored first responders differ, the later is a candidate second responder.
    superseded_time = F.when(
        F.col("leader") != F.col("was.leader"),
        F.greatest("leader_second", "was.leader_second"),
    )
    runner_up_time = F.least(
        "runner_up_second", "was.runner_up_second", superseded_time
    )
    pr_attributes = F.coalesce(
        "facts", F.struct(*(f"was.{name}" for name in _PR_COLUMNS))
    )
    upserted = workspace.save(
        prs.join(responders, PR_KEY, "full")
        .join(previous_state, PR_KEY, "left")
        .withColumns(
            {
                "facts": pr_attributes,
                "first": first_responder,
                "runner_up_second": runner_up_time,
            }
        )
        .select(*PR_KEY, "facts.*", "first.*", "runner_up_second", "was")
    )
    update.add(WAITS, upserted)
    return upserted


class ReviewTurnaround(LiveView):
    """Mean hours to the first qualifying review and count of reviewed pull requests, per repo."""

    inputs = (PULL_REQUESTS, REVIEWS)
    output = Table(
        "turnaround",
        "repo string, pr_count bigint, avg_hours double, seconds bigint",
        key=("repo",),
        upserted=True,
    )
    state = (WAITS,)

    def events(self, prs: DataFrame, reviews: DataFrame) -> DataFrame:
        return _union_prs_and_reviews(prs, reviews)

    def apply(self, batch: DataFrame, update: Update, workspace: Workspace) -> None:
        def compute_deltas(waits: DataFrame, sign: int) -> DataFrame:
            seconds = sign * seconds_between("created_at", first_response_time())
            reviewed = waits.filter(seconds.isNotNull())
            return reviewed.select(
                "repo", F.lit(sign).alias("pr_count"), seconds.alias("seconds")
            )

        upserted = _upsert_waits(batch, update, workspace)
        deltas = sum_by_keys(
            ["repo"],
            compute_deltas(upserted, 1),
            compute_deltas(upserted.select("repo", "was.*"), -1),
        )
        totals = accumulate(update, self.output, deltas)
        avg_hours = report_hours(F.col("seconds"), F.col("pr_count"))
        update.add(
            self.output,
            totals.withColumns(
                {"avg_hours": avg_hours, RETRACTED: F.col("pr_count") == 0}
            ),
        )

    def result(self) -> DataFrame:
        return super().result().drop("seconds")


class OverdueReviewAlerts(LiveView):
    """One alert per pull request with neither a dated qualifying review nor a merge by its deadline.

    The clock uses event time (the latest `created_at` seen), not processing time, so a replay raises
    the same alerts. An alert is retracted if a late-arriving review met the deadline.
    """

    inputs = (PULL_REQUESTS, REVIEWS)
    output = Table(
        "alerts",
        "repo string, number bigint, author string, due_at timestamp, answered_at timestamp",
        key=tuple(PR_KEY),
        upserted=True,
    )
    state = (WAITS,)

    def __init__(
        self, spark: SparkSession, folder: str, deadline_seconds: int = 24 * HOUR
    ):
        super().__init__(spark, folder, deadline_seconds=deadline_seconds)
        self._deadline = deadline_seconds

    def events(self, prs: DataFrame, reviews: DataFrame) -> DataFrame:
        return _union_prs_and_reviews(prs, drop_undated_reviews(reviews))

    def apply(self, batch: DataFrame, update: Update, workspace: Workspace) -> None:
        upserted = _upsert_waits(batch, update, workspace)
        previous_clock = update.before.facts.get("clock")
        max_event_time = F.greatest(
            F.unix_seconds(F.max("created_at")), F.lit(previous_clock)
        )
        clock = upserted.agg(max_event_time).first()[0]
        if clock is None:
            return
        pending = update.read(WAITS).filter(~self._is_due(previous_clock))
        new_alerts = self._alerts(union_by_name(upserted.drop("was"), pending), clock)
        previous_alerts = self._alerts(
            upserted.select(*PR_KEY, "was.*"), previous_clock
        )
        # For a key in both sets, the new alert sorts first and takes precedence over the retraction.
        changes = (
            new_alerts.withColumn(RETRACTED, F.lit(False))
            .unionByName(previous_alerts.withColumn(RETRACTED, F.lit(True)))
            .groupBy(*PR_KEY)
            .agg(
                F.min(F.struct(RETRACTED, "author", "due_at", "answered_at")).alias(
                    "change"
                )
            )
        )
        update.add(self.output, changes.select(*PR_KEY, "change.*"))
        update.record(clock=clock)

    def _is_due(self, clock: int | None) -> Column:
        if clock is None:
            return F.lit(False)
        return F.col("created_at") < F.timestamp_seconds(F.lit(clock - self._deadline))

    def _alerts(self, waits: DataFrame, clock: int | None) -> DataFrame:
        met_deadline = F.least("merged_at", "answered_at") <= F.col("due_at")
        return (
            waits.filter(self._is_due(clock))
            .withColumn("due_at", add_seconds("created_at", self._deadline))
            .withColumn("answered_at", first_response_time())
            .filter(~met_deadline.eqNullSafe(True))
            .select(*self.output.columns)
        )
