"""Reconcile stored rows against the latest source API records, with no lookback filter applied.

Each finding is a row (`table_name`, `repo`, `item`, `finding`, `stored_value`, `seen_value`):

- `not_stored`: a run listed the item, but it is missing from the store.
- `not_listed`: no run listed a stored item, even though it falls within the lookback window of a
  run that fetched a valid page for its repo.
- A field name: the stored value differs from the latest source value. This covers fields that
  loads never update, such as the title.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from repotide.functions.times import DAY, time_text
from repotide.operators.combine import join_summary, union_by_name
from repotide.operators.normalize import VALIDATORS
from repotide.schemas import (
    ARRIVAL_ORDER,
    COMMIT_PAGES,
    COMMITS,
    PULL_PAGES,
    PULL_REQUESTS,
    Table,
)
from repotide.sources.landing import Run
from repotide.sources.pages import is_record, page_entries
from repotide.sources.scratch import Workspace, materialize

_MIN_EPOCH_SECONDS = -(2**63)


def pull_request_findings(
    prs: DataFrame, responses: DataFrame, runs: Sequence[Run]
) -> DataFrame:
    """Compare the stored pull requests with the `responses` of `runs`."""
    fields = ("created_at", "title", "author", "merged_at")
    return _reconcile_table(
        PULL_REQUESTS, prs, _parse_and_validate(responses, PULL_PAGES), runs, fields
    )


def commit_findings(
    commits: DataFrame, responses: DataFrame, runs: Sequence[Run]
) -> DataFrame:
    """Compare the stored commits with the `responses` of `runs`, by SHA across all repos."""
    fields = ("committed_at", "author")
    return _reconcile_table(
        COMMITS, commits, _parse_and_validate(responses, COMMIT_PAGES), runs, fields
    )


def _parse_and_validate(responses: DataFrame, page_table: Table) -> DataFrame:
    return VALIDATORS[page_table](
        page_entries(responses, page_table, with_empty_pages=True)
    )


def _reconcile_table(
    table: Table,
    stored_df: DataFrame,
    entries: DataFrame,
    runs: Sequence[Run],
    fields: Sequence[str],
) -> DataFrame:
    """Diff stored rows against source entries. `fields[0]` must be the lookback timestamp column."""
    join_keys = list(table.key)
    value_struct = F.struct("repo", *fields)
    with Workspace(stored_df.sparkSession, "reconcile") as workspace:
        required_cols = dict.fromkeys(
            [*join_keys, "repo", *fields, *ARRIVAL_ORDER, "fault"]
        )
        entries = workspace.cache(
            entries.select(*required_cols).filter(is_record() | F.isnull("fault"))
        )
        latest_records = (
            entries.filter(is_record() & F.isnull("fault"))
            .groupBy(*join_keys)
            .agg(F.max_by(value_struct, F.struct(*ARRIVAL_ORDER)).alias("seen"))
        )
        cutoffs = {run.id: _cutoff(run) for run in runs}
        stored_ts = F.unix_seconds(f"stored.{fields[0]}")
        in_any_lookback = stored_ts >= min(cutoffs.values(), default=0)
        has_mismatch = F.greatest(*(_differs(field) for field in fields))
        diff_df = workspace.save(
            stored_df.select(*join_keys, value_struct.alias("stored"))
            .join(latest_records, join_keys, "full")
            .filter(F.when(F.isnull("seen"), in_any_lookback).otherwise(has_mismatch))
            .withColumn("repo", F.coalesce("stored.repo", "seen.repo"))
        )
        cutoff_map = F.map_from_arrays(
            F.lit(list(cutoffs)), F.lit(list(cutoffs.values()))
        )
        repo_cutoffs = entries.groupBy("repo").agg(
            F.min(cutoff_map.cast("map<long, long>")[F.unix_seconds("run_at")]).alias(
                "reach"
            )
        )
        unmatched_df = join_summary(
            diff_df.filter(F.isnull("seen")), repo_cutoffs, ["repo"]
        )
        field_mismatches = F.array_compact(
            F.array(*(_field_mismatch(table, field) for field in fields))
        )
        findings = union_by_name(
            diff_df.filter(F.isnull("stored")).withColumn(
                "finding", F.lit("not_stored")
            ),
            unmatched_df.filter(stored_ts >= F.col("reach")).withColumn(
                "finding", F.lit("not_listed")
            ),
            diff_df.dropna(subset=["stored", "seen"]).select(
                "*", F.inline(field_mismatches)
            ),
        ).select(
            F.lit(table.name).alias("table_name"),
            "repo",
            F.col(join_keys[-1]).cast("string").alias("item"),
            "finding",
            "stored_value",
            "seen_value",
        )
        return materialize(findings, "findings")


def _cutoff(run: Run) -> int:
    return (
        _MIN_EPOCH_SECONDS
        if run.lookback_days is None
        else run.id - run.lookback_days * DAY
    )


def _differs(field: str) -> Column:
    return ~F.col(f"stored.{field}").eqNullSafe(F.col(f"seen.{field}"))


def _field_mismatch(table: Table, field: str) -> Column:
    format_value = time_text if table.types[field] == "timestamp" else F.col
    value_cols = (
        format_value(f"{side}.{field}").alias(f"{side}_value")
        for side in ("stored", "seen")
    )
    return F.when(_differs(field), F.struct(F.lit(field).alias("finding"), *value_cols))
