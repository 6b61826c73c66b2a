"""Sessionization of a commit stream."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from repotide.functions.arithmetic import floor_div
from repotide.functions.names import is_human_author
from repotide.functions.times import HOUR, seconds_between
from repotide.operators.combine import join_summary, union_by_name
from repotide.schemas import COMMITS, Table
from repotide.sources.scratch import Workspace
from repotide.sources.store import RETRACTED, Update
from repotide.streaming.view import LiveView


class CommitSessions(LiveView):
    """Sessions per human author, in which consecutive commits are at most `gap_seconds` apart.

    Spark's session windows need a watermark to emit changes, which would drop a late commit that
    merges two old sessions. Instead, each batch recomputes only the sessions it could affect.
    """

    inputs = (COMMITS,)
    output = Table(
        "sessions",
        "author string, started_at timestamp, ended_at timestamp, commit_count bigint,"
        " repo_count bigint",
        key=("author", "started_at"),
        upserted=True,
    )
    # Commit counts per session and repo, so distinct repo counts stay exact when sessions merge.
    shares = Table(
        "session_repos",
        "author string, started_at timestamp, repo string, ended_at timestamp, commit_count bigint",
        key=("author", "started_at", "repo"),
        upserted=True,
    )
    state = (shares,)

    def __init__(self, spark: SparkSession, path: str, gap_seconds: int = 2 * HOUR):
        super().__init__(spark, path, gap_seconds=gap_seconds)
        self._gap = gap_seconds

    def events(self, commits_df: DataFrame) -> DataFrame:
        return commits_df.filter(is_human_author("author")).select(
            "author", "repo", "committed_at"
        )

    def apply(self, batch_df: DataFrame, update: Update, workspace: Workspace) -> None:
        new_df = workspace.save(
            batch_df.groupBy("author", "repo", self._slot("committed_at")).agg(
                F.min("committed_at").alias("started_at"),
                F.max("committed_at").alias("ended_at"),
                F.count("*").alias("commit_count"),
            )
        )
        intervals_df = workspace.save(
            union_by_name(new_df, self._reopened(update.joinable(self.shares), new_df))
        )
        changes_df = update.add(self.shares, self._merge(intervals_df))
        sessions_df = changes_df.groupBy(*self.output.key, RETRACTED).agg(
            F.max("ended_at").alias("ended_at"),
            F.sum("commit_count").alias("commit_count"),
            F.count("*").alias("repo_count"),
        )
        update.add(self.output, sessions_df)

    def _reopened(self, existing_df: DataFrame, new_df: DataFrame) -> DataFrame:
        """Return stored rows within the session gap of their author's range of new commits.

        Rows are first filtered at the scan using the batch's overall time range, before the join.
        """
        bounds = F.min("started_at").alias("earliest"), F.max("ended_at").alias(
            "latest"
        )
        within_gap = self._follows("ended_at", "earliest") & self._follows(
            "latest", "started_at"
        )
        batch_range = new_df.agg(F.struct(*bounds)).scalar()
        candidates_df = existing_df.withColumns(
            {name: batch_range[name] for name in ("earliest", "latest")}
        )
        candidates_df = candidates_df.filter(within_gap).select(*self.shares.columns)
        return (
            join_summary(
                candidates_df, new_df.groupBy("author").agg(*bounds), ["author"]
            )
            .filter(within_gap)
            .select(
                *self.shares.columns,
                self._slot("started_at"),
                F.lit(True).alias("stored")
            )
        )

    def _merge(self, intervals_df: DataFrame) -> DataFrame:
        """Return upserts for sessions with new commits and tombstones for the ones they supersede.

        Intervals that start in the same time slot belong to the same session. The window therefore
        runs over an author's slots instead of their commits, so the time range bounds its size.
        """
        slot_window = Window.partitionBy("author").orderBy("slot")
        previous_end = F.max("last").over(
            slot_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        is_session_start = ~self._follows(previous_end, "first").eqNullSafe(True)
        session_window = Window.partitionBy("author", "start")
        slots_df = (
            intervals_df.groupBy("author", "slot")
            .agg(
                F.min("started_at").alias("first"),
                F.max("ended_at").alias("last"),
                F.bool_or(F.isnull("stored")).alias("grew"),
            )
            .withColumn("opening", F.when(is_session_start, F.col("first")))
            .withColumn("start", F.max("opening").over(slot_window))
            .withColumns(
                {
                    "end": F.max("last").over(session_window),
                    "grew": F.max("grew").over(session_window),
                }
            )
            .filter("grew")
        )
        upsert = F.struct(
            F.col("start").alias("started_at"), F.lit(False).alias(RETRACTED)
        )
        tombstone = F.struct("started_at", F.lit(True).alias(RETRACTED))
        start_changed = F.col("stored") & (F.col("started_at") != F.col("start"))
        changes = F.when(start_changed, F.array(upsert, tombstone)).otherwise(
            F.array(upsert)
        )
        return (
            intervals_df.join(slots_df, ["author", "slot"])
            .select("author", "repo", "end", "commit_count", F.inline(changes))
            .groupBy(*self.shares.key, RETRACTED)
            .agg(
                F.max("end").alias("ended_at"),
                F.sum("commit_count").alias("commit_count"),
            )
        )

    def _slot(self, timestamp_column: str) -> Column:
        return floor_div(F.unix_seconds(timestamp_column), self._gap + 1).alias("slot")

    def _follows(self, end: Column | str, start: str) -> Column:
        return seconds_between(end, start) <= self._gap
