"""Helpers for building small test inputs and comparing results."""

import json
import math
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from itertools import count
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from repotide import schemas
from repotide.plans.sql import load_statement
from repotide.sources.store import Update

INPUT_TABLES = (
    *schemas.STORE_TABLES,
    *schemas.PAGE_TABLES,
    schemas.CLOSURES,
    schemas.COLLECTION_RUNS,
    schemas.OLD_PULL_REQUESTS,
    schemas.OLD_REVIEWS,
)
NEW_YEAR = datetime(2026, 1, 1, tzinfo=UTC)

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "timestamp": pa.timestamp("us", "UTC"),
}
_response_ids = count(1)


def at(**offset):
    """Return midnight UTC on 2026-01-01 plus the given `timedelta` offset."""
    return NEW_YEAR + timedelta(**offset)


def text(timestamp):
    return timestamp and timestamp.strftime("%Y-%m-%dT%H:%M:%SZ")


def make_arrow_table(table, rows):
    schema = pa.schema(
        [(name, _ARROW_TYPES[data_type]) for name, data_type in table.types.items()]
    )
    records = [
        row if isinstance(row, dict) else dict(zip(table.columns, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def make_df(spark, table, rows=()):
    """Create a DataFrame from tuples or dicts. `table` is a `Table` or a DDL schema string."""
    table = schemas.Table("rows", table) if isinstance(table, str) else table
    return spark.createDataFrame(make_arrow_table(table, rows))


def write_export(folder, **rows_by_table):
    """Write all input tables to `folder` as Parquet. Omitted tables are written empty."""
    Path(folder).mkdir(parents=True, exist_ok=True)
    for table in INPUT_TABLES:
        rows = rows_by_table.pop(table.name, ())
        pq.write_table(make_arrow_table(table, rows), f"{folder}/{table.name}.parquet")
    assert not rows_by_table
    return str(folder)


def pr(
    number,
    repo="o/a",
    author="ann",
    created=NEW_YEAR,
    merged=None,
    title="t",
    reviews=0,
):
    return (repo, number, title, author, created, merged, reviews)


def review(pr_number, reviewer, submitted_at, state="APPROVED", repo="o/a"):
    return (repo, pr_number, reviewer, submitted_at, state)


def commit(sha, committed_at=NEW_YEAR, author="Ann", repo="o/a"):
    return (str(sha), repo, author, committed_at)


def response(body, run=NEW_YEAR, repo="o/a", status=200, **overrides):
    """Build a saved response row for any endpoint, with an increasing ID. Lists are JSON-encoded."""
    org, name = repo.split("/")
    return {
        "response_id": next(_response_ids),
        "run_at": run,
        "org": org,
        "repo_name": name,
        "status": status,
        "saved_at": run,
        "body": json.dumps(body) if isinstance(body, list) else body,
        **{"page_no": 1, "pr_number": 1, "attempt": 1},
        **overrides,
    }


def pull_record(number, created=NEW_YEAR, merged=None, title="t", login="ann"):
    timestamps = {"created_at": text(created), "merged_at": text(merged)}
    return {"number": number, "title": title, "user": {"login": login}, **timestamps}


def review_record(login, submitted_at=NEW_YEAR, state="APPROVED"):
    return {
        "user": {"login": login},
        "submitted_at": text(submitted_at),
        "state": state,
    }


def commit_record(sha, date=NEW_YEAR, name="Ann", email="", login=None):
    author = {"name": name, "email": email, "date": text(date)}
    return {"sha": sha, "commit": {"author": author}, "author": {"login": login}}


@contextmanager
def settings(spark, changes):
    original_conf = {key: spark.conf.get(key) for key in changes}
    try:
        for key, value in changes.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


@contextmanager
def nothing_is_small(spark):
    """Force large-table code paths by disabling auto-broadcast and lowering size thresholds."""
    with (
        settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}),
        patch("repotide.sources.store.LARGE_TABLE_BYTES", 0),
        patch("repotide.operators.rolling.SMALL_WINDOW", 2),
    ):
        yield


def get_executed_plan(result):
    return result._jdf.queryExecution().executedPlan().toString()


class SimulatedCrash(Exception):
    """Raised to simulate a process crash."""


def crash_at_commit(crash_point):
    """Return a patch that crashes a job immediately 'before' or 'after' it commits."""
    original_commit = Update.commit

    def commit_with_crash(update):
        if crash_point == "after":
            original_commit(update)
        raise SimulatedCrash

    return patch.object(Update, "commit", commit_with_crash)


def _to_tuples(table):
    def normalize_timezone(value):
        return value.astimezone(UTC) if isinstance(value, datetime) else value

    return list(
        zip(
            *(
                [normalize_timezone(value) for value in column.to_pylist()]
                for column in table.columns
            )
        )
    )


def _sorted(tuples):
    def sort_key(row):
        values = (
            round(value, 6) if isinstance(value, float) else value for value in row
        )
        return [(value is not None, value) for value in values]

    return sorted(tuples, key=sort_key)


def collect_in_order(result):
    """Collect a DataFrame as tuples, preserving row order and converting timestamps to UTC."""
    return _to_tuples(result.toArrow())


def rows(result):
    return _sorted(collect_in_order(result))


def open_duckdb(folder):
    """Open a DuckDB connection with a view for each input table in `folder`."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for table in INPUT_TABLES:
        connection.read_parquet(f"{folder}/{table.name}.parquet").create_view(
            table.name
        )
    return connection


def assert_matches_sql(result, name, folder):
    """Assert that the columns and rows match the query's reference SQL run in DuckDB on `folder`."""
    expected = open_duckdb(folder).sql(load_statement(name)).to_arrow_table()
    assert result.columns == expected.column_names
    actual_rows = rows(result)
    expected_rows = _sorted(_to_tuples(expected))
    assert len(actual_rows) == len(expected_rows)
    for left, right in zip(actual_rows, expected_rows):
        assert left == right or all(
            map(_values_equal, left, right)
        ), f"{left} != {right}"


def _values_equal(left, right):
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-12, abs_tol=1e-12)
    return left == right
