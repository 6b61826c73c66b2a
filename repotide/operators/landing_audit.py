"""Audit raw responses for gaps, rejects and overwritten values that the store does not show."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from repotide.functions.arithmetic import total
from repotide.operators.combine import union_by_name
from repotide.operators.normalize import VALIDATORS, LINEAGE_COLUMNS
from repotide.schemas import (
    CODE_FREQUENCY_PAGES,
    PULL_REQUESTS,
    WEEKLY_CODE_STATS,
    Table,
)
from repotide.sources.pages import (
    NO_CONTENT,
    NOT_READY,
    OK,
    RATE_LIMITED,
    is_record,
    page_entries,
    parse_pages,
)

_REQUEST_KEY = ("repo", "source", "pr_number", "page_no")


def get_rejected_entries(
    validated: DataFrame, source: Table, *extra_columns: Column
) -> DataFrame:
    """Return the entries that failed validation, with their lineage columns and `reason`."""
    return validated.filter(F.isnotnull("fault")).select(
        F.lit(source.name).alias("source"),
        *LINEAGE_COLUMNS,
        F.col("fault").alias("reason"),
        *extra_columns,
    )


def rejects_with_text(responses: Mapping[Table, DataFrame]) -> DataFrame:
    """Return every invalid response and incomplete record with its `raw_text` and source `file`."""
    json_path = F.format_string("$[%d]", F.col("position") - 1)
    record_text = F.call_function("get_json_object", F.col("body"), json_path)
    raw_text = (
        F.when(is_record(), record_text).otherwise(F.col("body")).alias("raw_text")
    )
    return union_by_name(
        *(
            get_rejected_entries(
                VALIDATORS[source](page_entries(df, source)),
                source,
                raw_text,
                F.col("file"),
            )
            for source, df in responses.items()
        )
    )


def _summarize_requests(responses: Mapping[Table, DataFrame]) -> DataFrame:
    """Aggregate all attempts of each request per run. A repo's code stats are a single request.

    Corrupt lines whose request cannot be identified are skipped and left to the quarantine.
    """
    attempts = union_by_name(
        *(
            parse_pages(df.dropna(subset=["run_at", "org", "repo_name"]), source)
            .withColumns(
                {"source": F.lit(source.name), "records": F.array_size("records")}
            )
            .drop("body")
            for source, df in responses.items()
        )
    )
    return attempts.groupBy("run_at", *_REQUEST_KEY).agg(
        F.count("*").alias("responses"),
        F.count_if(F.col("status") == RATE_LIMITED).alias("rate_limited"),
        F.count("records").alias("good_pages"),
        total("records").alias("records"),
        F.max("saved_at").alias("saved_at"),
        F.max_by("status", "response_id").alias("last_status"),
        F.max_by(F.isnotnull("records"), "response_id").alias("last_was_good"),
    )


def collection_health(
    responses: Mapping[Table, DataFrame], markers: DataFrame
) -> DataFrame:
    """Return fetch metrics per run and repo, including how many requests never succeeded."""
    is_code_stats = F.col("source") == CODE_FREQUENCY_PAGES.name
    count_columns = ("responses", "rate_limited", "good_pages", "records")
    metrics = {
        **{name: F.sum(name) for name in count_columns},
        "lost_pages": F.count_if(~is_code_stats & (F.col("good_pages") == 0)),
        "has_code_stats": F.bool_or(is_code_stats & (F.col("records") > 0)),
        "last_saved_at": F.max("saved_at"),
    }
    return (
        _summarize_requests(responses)
        .groupBy("run_at", "repo")
        .agg(*(metric.alias(name) for name, metric in metrics.items()))
        .join(
            markers.select("run_at", F.lit(True).alias("marked")).distinct(),
            "run_at",
            "left",
        )
        .select("run_at", "repo", F.isnotnull("marked").alias("finished"), *metrics)
    )


def requests_to_retry(responses: Mapping[Table, DataFrame]) -> DataFrame:
    """Return the requests that failed in the latest run that attempted them, for retrying.

    A list request succeeds with any valid page. A code stats request needs either a record, since
    the API returns `[]` while it is still computing, or status 204, which confirms that the repo
    has no stats. `failed_runs` counts the runs since the last success, and `reason` describes the
    latest attempt.
    """
    status = F.col("last_status")
    is_code_stats = F.col("source") == CODE_FREQUENCY_PAGES.name
    stats_ready = (F.col("records") > 0) | (status == NO_CONTENT)
    succeeded = F.when(is_code_stats, stats_ready).otherwise(F.col("good_pages") > 0)
    last_success = F.max(F.when(succeeded, F.col("run_at"))).over(
        Window.partitionBy(*_REQUEST_KEY)
    )
    reason = (
        F.when(status.isNull(), "damaged_line")
        .when(status == NOT_READY, "not_ready")
        .when(status == RATE_LIMITED, "rate_limited")
        .when(status != OK, "bad_status")
        .when(F.col("last_was_good"), "no_weeks")
        .otherwise("bad_body")
    )
    return (
        _summarize_requests(responses)
        .withColumn("last_success_at", last_success)
        .filter(
            F.isnull("last_success_at") | (F.col("run_at") > F.col("last_success_at"))
        )
        .groupBy(*_REQUEST_KEY, "last_success_at")
        .agg(
            F.count("*").alias("failed_runs"),
            F.max_by(status, "run_at").alias("last_status"),
            F.max_by(reason, "run_at").alias("reason"),
        )
    )


def _latest_state_per_run(
    records: DataFrame, table: Table, *value_columns: str
) -> DataFrame:
    """Deduplicate to one row per key and run, with the latest values in a `state` struct."""
    latest_state = F.max_by(
        F.struct(*value_columns), F.struct("response_id", "position")
    )
    return records.groupBy(*table.key, "run_at").agg(latest_state.alias("state"))


def pull_request_history(records: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with a new `version` when title, author or merge time changes."""
    key = PULL_REQUESTS.key
    run_window = Window.partitionBy(*key).orderBy("run_at")
    return (
        _latest_state_per_run(records, PULL_REQUESTS, "title", "author", "merged_at")
        .withColumn("previous", F.lag("state").over(run_window))
        .filter(~F.col("state").eqNullSafe(F.col("previous")))
        .select(
            *key,
            F.row_number().over(run_window).alias("version"),
            "state.*",
            F.col("run_at").alias("valid_from"),
            F.lead("run_at").over(run_window).alias("valid_to"),
        )
    )


def code_stats_restatements(records: DataFrame, stats: DataFrame) -> DataFrame:
    """Return each run's changes to weekly counts, relative to the previous run or the store."""
    key = WEEKLY_CODE_STATS.key
    count_columns = ("additions", "deletions")
    stored = stats.select(*key, F.struct(*count_columns).alias("state"))
    run_window = Window.partitionBy(*key).orderBy(F.asc_nulls_first("run_at"))
    changes = (
        (F.col(f"state.{name}") - F.col(f"previous.{name}")).alias(f"{name}_change")
        for name in count_columns
    )
    return (
        union_by_name(
            _latest_state_per_run(records, WEEKLY_CODE_STATS, *count_columns), stored
        )
        .withColumn("previous", F.lag("state").over(run_window))
        .filter(F.col("state") != F.col("previous"))
        .select(*key, "run_at", "state.*", *changes)
    )
