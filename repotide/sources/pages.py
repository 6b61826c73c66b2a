"""Parse saved API responses into records.

A response is a valid page if its status is 200 and its body is exactly one well-formed JSON array.
Each array element is a record. An invalid response does not fail the job and yields no records, not
even those that precede the malformed part of its body.
"""

import secrets
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from repotide.schemas import (
    CODE_FREQUENCY_PAGES,
    COMMIT_PAGES,
    PULL_PAGES,
    RECORD_TYPES,
    REVIEW_PAGES,
    Table,
)
from repotide.sources.landing import Landing, Run

# HTTP status codes handled during a load.
OK = 200
NOT_READY = 202
NO_CONTENT = 204
RATE_LIMITED = 403

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "damage",
}

# A single-record sentinel page for each response type, with a placeholder for a nonce.
_SENTINEL_TEMPLATES = {
    PULL_PAGES: '[{"number":%d}]',
    REVIEW_PAGES: '[{"state":%d}]',
    COMMIT_PAGES: '[{"sha":"%d"}]',
    CODE_FREQUENCY_PAGES: "[[%d]]",
}


def parse_pages(responses_df: DataFrame, table: Table) -> DataFrame:
    """Add `repo` and the parsed `records`, which is null unless the response is a valid page.

    Spark's parser ignores content after the first JSON value and accepts a single object as an
    array. To detect this, the body is wrapped in an array between two sentinels holding a random
    nonce. The result is `[sentinel, body, sentinel]` only if the body was exactly one JSON value.
    """
    sentinel = _SENTINEL_TEMPLATES[table] % secrets.randbits(63)
    envelope = F.concat(
        F.lit(f'{{"bodies":[{sentinel},'), F.col("body"), F.lit(f",{sentinel}]}}")
    )
    schema = f"bodies array<array<{RECORD_TYPES[table]}>>, damage string"
    parsed = F.from_json(
        F.when(F.col("status") == OK, envelope), schema, _STRICT_JSON_OPTIONS
    )
    has_start_sentinel, has_end_sentinel = (
        F.to_json(F.get("parsed.bodies", index)) == sentinel for index in (0, 2)
    )
    is_valid = (
        F.col("parsed.damage").isNull()
        & (F.size("parsed.bodies") == 3)
        & has_start_sentinel
        & has_end_sentinel
    )
    return responses_df.withColumn("parsed", parsed).select(
        *responses_df.columns,
        F.concat("org", F.lit("/"), "repo_name").alias("repo"),
        F.when(is_valid, F.get("parsed.bodies", 1)).alias("records"),
    )


def page_entries(
    responses_df: DataFrame, table: Table, with_empty_pages: bool = False
) -> DataFrame:
    """Explode responses into one row per record or invalid response, with the response columns.

    A record row has the raw `record` and its 1-based `position` on the page. An invalid response
    has position 0 and an error reason in `fault`. If `with_empty_pages` is set, valid empty pages
    are also included, with position 0 and a null `fault`.
    """
    status = F.col("status")
    error_reason = (
        F.when(status.isNull(), "damaged_line")
        .when(status == NOT_READY, "not_ready")
        .when(status != OK, "bad_status")
        .when(F.col("records").isNull(), "bad_body")
    )
    response_columns = [
        column for column in responses_df.columns if column not in ("org", "repo_name")
    ]
    # Making `fault` depend on the exploded index blocks predicate pushdown through the explode.
    # A pushed-down filter would be rewritten in terms of the body and reparse it several times.
    entry_columns = {
        "position": F.coalesce(F.col("index") + 1, F.lit(0)),
        "fault": F.when(F.isnull("index"), F.col("fault")),
    }
    return (
        parse_pages(responses_df, table)
        .select(*response_columns, "repo", "records", error_reason.alias("fault"))
        .select(
            *response_columns,
            "repo",
            "fault",
            F.posexplode_outer("records").alias("index", "record"),
        )
        .withColumns(entry_columns)
        .filter(is_record() | F.isnotnull("fault") | F.lit(with_empty_pages))
        .drop("index")
    )


def is_record() -> Column:
    """Return a filter for record entries, excluding invalid responses and empty pages."""
    return F.col("position") > 0


def read_pull_requests(
    landing: Landing, runs: Sequence[Run] | None = None
) -> DataFrame:
    """Read entries from saved pull request pages."""
    return page_entries(landing.read(PULL_PAGES, runs), PULL_PAGES)


def read_reviews(landing: Landing, runs: Sequence[Run] | None = None) -> DataFrame:
    """Read entries from saved review pages, each with the requested `pr_number`."""
    return page_entries(landing.read(REVIEW_PAGES, runs), REVIEW_PAGES)


def read_commits(landing: Landing, runs: Sequence[Run] | None = None) -> DataFrame:
    """Read entries from saved commit pages."""
    return page_entries(landing.read(COMMIT_PAGES, runs), COMMIT_PAGES)


def read_code_frequency(
    landing: Landing, runs: Sequence[Run] | None = None
) -> DataFrame:
    """Read saved code frequency entries, whose records are `[week_ts, additions, deletions]`."""
    return page_entries(landing.read(CODE_FREQUENCY_PAGES, runs), CODE_FREQUENCY_PAGES)
