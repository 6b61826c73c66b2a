"""Monthly leaderboard of human reviewers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repotide.functions.times import month_label, month_number
from repotide.operators.combine import union_by_name
from repotide.operators.ordering import top_per_group
from repotide.operators.rankings import TOP_REVIEWERS
from repotide.operators.turnaround import drop_undated_reviews, human_reviews
from repotide.schemas import REVIEWS, Table
from repotide.sources.scratch import Workspace
from repotide.sources.store import Update
from repotide.streaming.view import LiveView, accumulate


def deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the first micro-batch that contains it. Requires update mode.

    Unlike `dropDuplicates`, partial aggregation combines duplicates before the shuffle, so heavily
    repeated rows do not cause skew. The timestamp is fixed per micro-batch and stable on replay.
    """
    return (
        stream_df.withColumn("batch_at", F.current_timestamp())
        .groupBy(*stream_df.columns)
        .agg((F.min("batch_at") == F.max("batch_at")).alias("is_first"))
        .filter("is_first")
        .drop("is_first")
    )


class ReviewerLeaderboard(LiveView):
    """The top `k` human reviewers per UTC month by distinct dated reviews in a `reviews` stream."""

    inputs = (REVIEWS,)
    output = Table(
        "leaderboard", "month string, position int, reviewer string, count bigint"
    )
    counts = Table(
        "monthly_reviews",
        "month string, reviewer string, count bigint",
        key=("month", "reviewer"),
        upserted=True,
    )
    state = (counts,)
    output_mode = "update"

    def __init__(self, spark: SparkSession, path: str, k: int = TOP_REVIEWERS):
        super().__init__(spark, path, k=k)
        self._k = k

    def events(self, reviews_df: DataFrame) -> DataFrame:
        return deduplicate_stream(drop_undated_reviews(human_reviews(reviews_df)))

    def apply(self, batch_df: DataFrame, update: Update, workspace: Workspace) -> None:
        deltas_df = batch_df.groupBy(
            month_number("submitted_at").alias("month"), "reviewer"
        ).count()
        deltas_df = deltas_df.withColumn("month", month_label("month"))
        updated_counts_df = update.add(
            self.counts, accumulate(update, self.counts, deltas_df)
        )
        # Counts never decrease, so only the current top k and this batch's reviewers can qualify.
        candidates_df = (
            union_by_name(update.read(self.output), updated_counts_df)
            .groupBy(*self.counts.key)
            .agg(F.max("count").alias("count"))
        )
        top_k_df = top_per_group(
            candidates_df, ["month"], [F.desc("count"), "reviewer"], self._k
        )
        update.replace(self.output, top_k_df)
