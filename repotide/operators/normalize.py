"""Normalize raw entries into flat, typed records and filter them for each run.

The `check_*` functions keep every entry and set `fault` to its first validation failure. Loading
and quarantine both use their output, so the two stay consistent.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from repotide.functions.names import NO_AUTHOR, UNKNOWN_REVIEWER
from repotide.functions.times import days_before, parse_time
from repotide.operators.combine import join_summary, disable_broadcast
from repotide.schemas import (
    CODE_FREQUENCY_PAGES,
    COMMIT_PAGES,
    PULL_PAGES,
    REVIEW_PAGES,
)
from repotide.sources.landing import MANUAL_LOOKBACK_DAYS
from repotide.sources.pages import is_record

# Columns that trace a record back to its position in a saved response.
LINEAGE_COLUMNS = ("response_id", "position", "run_at", "repo")


def _validate_entries(
    raw: DataFrame, fields: dict[str, Column], fault_conditions: dict[str, Column]
) -> DataFrame:
    reasons = (
        F.when(is_record() & condition, reason)
        for reason, condition in fault_conditions.items()
    )
    fault = F.coalesce("fault", *reasons)
    return raw.withColumns(fields).withColumn("fault", fault).drop("record")


def check_pull_requests(raw: DataFrame) -> DataFrame:
    fields = {
        "number": F.col("record.number"),
        "title": F.col("record.title"),
        "author": F.coalesce("record.user.login", F.lit(NO_AUTHOR)),
        "created_at": parse_time("record.created_at"),
        "merged_at": parse_time("record.merged_at"),
    }
    fault_conditions = {
        "no_number": F.isnull("number"),
        "no_title": F.isnull("title"),
        "bad_created_at": F.isnull("created_at"),
    }
    return _validate_entries(raw, fields, fault_conditions)


def check_commits(raw: DataFrame) -> DataFrame:
    fields = {
        "sha": F.col("record.sha"),
        "author": F.col("record.commit.author.name"),
        "committed_at": parse_time("record.commit.author.date"),
        "email": F.col("record.commit.author.email"),
        "login": F.col("record.author.login"),
    }
    fault_conditions = {
        "no_sha": F.isnull("sha"),
        "no_author_name": F.isnull("author"),
        "bad_author_date": F.isnull("committed_at"),
    }
    return _validate_entries(raw, fields, fault_conditions)


def check_reviews(raw: DataFrame) -> DataFrame:
    """Validate reviews. Missing keys get defaults, while explicit JSON nulls fail validation."""
    login, submitted_at, state = (
        F.col(f"record.{key}") for key in ("user.login", "submitted_at", "state")
    )
    fields = {
        "reviewer": F.coalesce(login.cast("string"), F.lit(UNKNOWN_REVIEWER)),
        "submitted_at": parse_time(submitted_at.cast("string")),
        "state": F.coalesce(state.cast("string"), F.lit("")),
    }
    fault_conditions = {
        "null_login": F.is_variant_null(login),
        "null_submitted_at": F.is_variant_null(submitted_at),
        "null_state": F.is_variant_null(state),
    }
    return _validate_entries(raw, fields, fault_conditions)


def check_code_frequency(raw: DataFrame) -> DataFrame:
    """Extract weekly line counts, converting the API's negative deletions to positive values."""
    fields = {
        "week_ts": F.get("record", 0),
        "additions": F.get("record", 1),
        "deletions": F.abs(F.get("record", 2)),
    }
    return _validate_entries(raw, fields, {})


VALIDATORS = {
    PULL_PAGES: check_pull_requests,
    REVIEW_PAGES: check_reviews,
    COMMIT_PAGES: check_commits,
    CODE_FREQUENCY_PAGES: check_code_frequency,
}


def filter_valid(validated_df: DataFrame) -> DataFrame:
    """Return the entries that passed validation."""
    return validated_df.filter(F.isnull("fault")).drop("fault")


def normalize_pull_requests(raw: DataFrame) -> DataFrame:
    """Flatten all pull request records into typed columns; `complete` flags the valid ones."""
    fields = ("number", "title", "author", "created_at", "merged_at")
    records = check_pull_requests(raw).filter(is_record())
    return records.select(
        *LINEAGE_COLUMNS, *fields, F.isnull("fault").alias("complete")
    )


def normalize_commits(raw: DataFrame) -> DataFrame:
    """Return valid commit records with the git author name and date."""
    return filter_valid(check_commits(raw)).select(
        *LINEAGE_COLUMNS, "sha", "author", "committed_at"
    )


def normalize_reviews(raw: DataFrame) -> DataFrame:
    """Return valid review records with defaults for missing fields."""
    fields = ("pr_number", "reviewer", "submitted_at", "state")
    return filter_valid(check_reviews(raw)).select(*LINEAGE_COLUMNS, *fields)


def normalize_code_frequency(raw: DataFrame) -> DataFrame:
    """Unpack each [week, additions, deletions] array into named columns."""
    return filter_valid(check_code_frequency(raw)).select(
        *LINEAGE_COLUMNS, "week_ts", "additions", "deletions"
    )


def _within_lookback(
    timestamp_col: str, as_of: Column | datetime, days: Column | int | None
) -> Column:
    """Build the lookback predicate. A null `days` matches every row."""
    return F.lit(days).isNull() | (
        F.col(timestamp_col) >= days_before(F.lit(as_of), days)
    )


def recent_pull_requests(
    prs: DataFrame,
    as_of: Column | datetime,
    days: Column | int | None = MANUAL_LOOKBACK_DAYS,
) -> DataFrame:
    """Return pull requests created at or after `as_of` minus `days`, with no upper bound."""
    return prs.filter(_within_lookback("created_at", as_of, days))


def recent_commits(
    commits: DataFrame,
    as_of: Column | datetime,
    days: Column | int | None = MANUAL_LOOKBACK_DAYS,
) -> DataFrame:
    """Return commits dated at or after `as_of` minus `days`, with no upper bound."""
    return commits.filter(_within_lookback("committed_at", as_of, days))


def _review_keys(reviews: DataFrame, prs: DataFrame) -> list[str]:
    """Return the join keys. Collected records join within a run; stored rows have no `run_at`."""
    run_key = (
        ["run_at"] if "run_at" in reviews.columns and "run_at" in prs.columns else []
    )
    return ["repo", "pr_number", *run_key]


def reviews_for_pull_requests(reviews: DataFrame, prs: DataFrame) -> DataFrame:
    """Return reviews with a match in `prs`. Duplicates in `prs` do not duplicate reviews."""
    join_keys = _review_keys(reviews, prs)
    distinct_prs = (
        prs.withColumnRenamed("number", "pr_number").select(*join_keys).distinct()
    )
    matched_reviews = join_summary(
        reviews, disable_broadcast(distinct_prs), join_keys, "left_semi"
    )
    return matched_reviews.select(*reviews.columns)


def with_review_count(
    prs: DataFrame, reviews: DataFrame, output_col: str = "review_count"
) -> DataFrame:
    """Set `output_col` to each pull request's unfiltered row count in `reviews`."""
    join_keys = _review_keys(reviews, prs)
    passthrough_cols = [column for column in prs.columns if column != output_col]
    keyed_prs = prs.withColumn("pr_number", F.col("number"))
    prs_with_counts = join_summary(
        keyed_prs,
        disable_broadcast(reviews.groupBy(*join_keys).count()),
        join_keys,
        "left",
    )
    return prs_with_counts.select(
        *passthrough_cols, F.coalesce("count", F.lit(0)).alias(output_col)
    )
