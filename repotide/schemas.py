"""Explicit schemas for all input tables. Readers never use schema inference."""

from dataclasses import dataclass, replace


@dataclass(frozen=True)
class Table:
    """A table definition with a flat schema.

    `key` is the primary key, if any. Writes to an `upserted` table replace rows with the same key;
    all other tables are append-only. An upserted table is `restated` if every batch replaces a
    large share of its rows, in which case it is bucketed at a much smaller file size.
    """

    name: str
    ddl: str
    key: tuple[str, ...] = ()
    nullable: tuple[str, ...] = ()
    upserted: bool = False
    restated: bool = False

    @property
    def types(self) -> dict[str, str]:
        return dict(field.split() for field in self.ddl.split(","))

    @property
    def columns(self) -> list[str]:
        return list(self.types)

    @property
    def required(self) -> list[str]:
        return [column for column in self.columns if column not in self.nullable]


PULL_REQUESTS = Table(
    "pull_requests",
    "repo string, number bigint, title string, author string, created_at timestamp,"
    " merged_at timestamp, review_count bigint",
    key=("repo", "number"),
    nullable=("merged_at",),
    upserted=True,
)
COMMITS = Table(
    "commits",
    "sha string, repo string, author string, committed_at timestamp",
    key=("sha",),
)
REVIEWS = Table(
    "reviews",
    "repo string, pr_number bigint, reviewer string, submitted_at timestamp, state string",
    nullable=("submitted_at",),
)
WEEKLY_CODE_STATS = Table(
    "weekly_code_stats",
    "repo string, week_ts bigint, additions bigint, deletions bigint",
    key=("repo", "week_ts"),
    upserted=True,
)
STORE_TABLES = (PULL_REQUESTS, COMMITS, REVIEWS, WEEKLY_CODE_STATS)

# The reviews table when it is known to have no duplicates, so all columns form a composite key.
DISTINCT_REVIEWS = replace(REVIEWS, key=tuple(REVIEWS.columns))

# Auxiliary table with one row each time a close event was collected. Merges count as close events.
CLOSURES = Table(
    "pull_request_closures",
    "repo string, pr_number bigint, closed_at timestamp",
    nullable=("closed_at",),
)

COLLECTION_RUNS = Table(
    "collection_runs", "run_at timestamp, lookback_days int", key=("run_at",)
)


def _response_table(name: str, request_columns: str) -> Table:
    return Table(
        name,
        f"response_id bigint, run_at timestamp, org string, repo_name string, {request_columns},"
        " status int, saved_at timestamp, body string",
        key=("response_id",),
        nullable=("body",),
    )


PULL_PAGES = _response_table("pull_pages", "page_no bigint")
REVIEW_PAGES = _response_table("review_pages", "pr_number bigint, page_no bigint")
COMMIT_PAGES = _response_table("commit_pages", "page_no bigint")
CODE_FREQUENCY_PAGES = _response_table("code_frequency_pages", "attempt bigint")
PAGE_TABLES = (PULL_PAGES, REVIEW_PAGES, COMMIT_PAGES, CODE_FREQUENCY_PAGES)

# Element schema of each response body. Review fields are variants to distinguish a JSON null from a
# missing key. Timestamps stay strings here so that a malformed one cannot invalidate the whole page.
RECORD_TYPES = {
    PULL_PAGES: (
        "struct<number: bigint, title: string, user: struct<login: string>,"
        " created_at: string, merged_at: string>"
    ),
    REVIEW_PAGES: "struct<user: struct<login: variant>, submitted_at: variant, state: variant>",
    COMMIT_PAGES: (
        "struct<sha: string,"
        " commit: struct<author: struct<name: string, email: string, date: string>>,"
        " author: struct<login: string>>"
    ),
    CODE_FREQUENCY_PAGES: "array<bigint>",
}

# Sort columns that order collected records from earliest to latest.
ARRIVAL_ORDER = ("run_at", "response_id", "position")

OLD_PULL_REQUESTS = Table(
    "old_pull_requests",
    "id bigint, repo string, number bigint, title string, created_at string, merged_at string,"
    " review_count bigint",
    key=("id",),
    nullable=("merged_at", "review_count"),
)
OLD_REVIEWS = Table(
    "old_reviews",
    "id bigint, repo string, pr_number bigint, reviewer string, submitted_at string",
    key=("id",),
)

# The location and rejection reason of each response (position 0) or record that failed to load.
REJECTS = Table(
    "rejects",
    "source string, response_id bigint, position int, run_at timestamp, repo string, reason string",
    key=("source", "response_id", "position"),
)

# Each run's digest as of load time, for all repos or scoped to one `owner` or `repo`.
DIGESTS = Table(
    "digests",
    "run_at timestamp, section string, position int, label string, value double, owner string,"
    " repo string, version bigint",
    nullable=("owner", "repo"),
)

# Legacy store rows with an unparseable required timestamp, quarantined as JSON.
UNREADABLE_ROWS = Table("unreadable_rows", "table_name string, original string")
